"""SentencePiece encoding and decoding of whole documents.

A piece of the model never continues past a white-space marker, so a text falls
apart into marked words ("▁word") that can be segmented one by one.  Every task
keeps a table of the distinct words it has met: each is segmented once, and the
ids of a text are joined back from the table by position.  The table is emptied
when it is full, which costs repeated work and changes nothing else.
"""

from __future__ import annotations

import hashlib
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MARK = "▁"
TABLE_WORDS = 400_000
_WORDS = re.compile(f"{MARK}+[^{MARK}]*")


def read_model(path: str) -> bytes:
    """The model file's bytes, which travel to the tasks with their code."""
    with open(path, "rb") as file:
        return file.read()


class Codec:
    """Encodes and decodes texts exactly as the sentencepiece library does."""

    def __init__(self, model: bytes):
        import sentencepiece

        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = (self.library.id_to_piece(i) for i in range(self.library.get_piece_size()))
        crossing = any(MARK in piece.lstrip(MARK) for piece in pieces)
        # The rule needs a model that keeps texts as they are: white space marked, nothing else altered.
        plain = self.library.encode(" a  bÅﬁ \n\tc ", out_type=str)
        kept = "".join(plain) == f"{MARK}{MARK}a{MARK}{MARK}bÅﬁ{MARK}\n\tc{MARK}" or \
            self.library.decode(self.library.encode(" a  bÅﬁ \n\tc ")) == " a  bÅﬁ \n\tc "
        self.splits = kept and not crossing
        self.begin = array("I", [self.library.bos_id()]).tobytes()
        self.end = array("I", [self.library.eos_id()]).tobytes()
        self.table: dict[str, bytes] = {}

    def split(self, text: str) -> list[str]:
        """The marked words of a text, each without its first marker."""
        if "  " in text or MARK in text or text[0] == " ":
            return [word[1:] for word in _WORDS.findall(MARK + text.replace(" ", MARK))]
        return text.split(" ")

    def learn(self, new: set[str]) -> None:
        words = list(new)
        for word, ids in zip(words, self.library.encode(words, num_threads=1)):
            self.table[word] = array("I", ids).tobytes()
        if "" in new:  # a marker alone, which the library drops as an empty text
            self.table[""] = array("I", [self.library.piece_to_id(MARK)]).tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text with begin and end ids, as little-endian 32-bit integers."""
        if not self.splits:
            return [b"".join((self.begin, array("I", ids).tobytes(), self.end))
                    for ids in self.library.encode(texts, num_threads=1)]
        found = [self.split(text) if text else [] for text in texts]
        new = set().union(*found)
        if len(self.table) + len(new) > TABLE_WORDS:
            self.table = {}
        self.learn(new.difference(self.table))
        return [b"".join((self.begin, *map(self.table.__getitem__, words), self.end)) for words in found]

    def decode(self, ids: bytes) -> str:
        return self.library.decode(np.frombuffer(ids, "<u4").tolist())


@lru_cache(maxsize=1)
def worker_codec(model: bytes) -> Codec:
    """One loaded model for all tasks that a Python worker runs; its table lasts for one task."""
    return Codec(model)


def encode_documents(docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text",
                     keep_ids: bool = True) -> DataFrame:
    """Encode every whole text and decode the ids again.

    Returns ``id_col``, ``n_tokens``, ``ids_sha256`` (of the ids as little-endian
    32-bit integers), ``decoded_sha256`` and, with ``keep_ids``, ``token_ids``.
    One row per input row; a null text counts as empty and gives the begin and end
    ids alone.  Other columns of ``docs`` are ignored, whatever their names.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = worker_codec(model)
        for batch in batches:
            for low in range(0, max(1, len(batch)), 256):
                part = batch.slice(low, 256)
                lengths, digests, decoded, kept = [], [], [], []
                for ids in codec.encode([text or "" for text in part.column(1).to_pylist()]):
                    lengths.append(len(ids) // 4)
                    digests.append(hashlib.sha256(ids).hexdigest())
                    decoded.append(hashlib.sha256(codec.decode(ids).encode()).hexdigest())
                    if keep_ids:
                        kept.append(np.frombuffer(ids, "<i4"))
                columns = [part.column(0), pa.array(lengths, pa.int64()), pa.array(digests, pa.string()),
                           pa.array(decoded, pa.string())]
                names = ["id", "n_tokens", "ids_sha256", "decoded_sha256"]
                if keep_ids:
                    columns.append(pa.array(kept, pa.list_(pa.int32())))
                    names.append("token_ids")
                yield pa.RecordBatch.from_arrays(columns, names=names)
        codec.table = {}

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    schema = (f"id {source.schema['id'].dataType.simpleString()}, n_tokens long, ids_sha256 string, "
              "decoded_sha256 string" + ", token_ids array<int>" * keep_ids)
    return source.mapInArrow(run, schema).withColumnRenamed("id", id_col)
