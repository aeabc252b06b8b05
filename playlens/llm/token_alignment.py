"""Alignment of the tokens that two tokenizers make of the same text.

Both token sequences cover the same bytes, so they can be merged like two sorted
lists of token ends.  The merge runs in lockstep: one NumPy state vector holds a
pointer pair for every document of a block (long documents hold several, a fixed
number of bytes apart), every step moves all of them on by one link, and finished
ones leave the vector.

How often each id pair is linked in the whole corpus is counted in Spark.  A block
brings its distinct pairs only once, and gets back the counts of just those.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlens.llm.textblocks import stored

MARK = "▁"
SECTION = 1 << 20
LANE = 1 << 10
TABLE_WORDS = 400_000
TABLE_TOKENS = 8_000_000
PAIRS_PER_ROW = 1 << 10
#: Token ids take 20 bits each in the key of a pair.
ID_BITS = 20
#: Both tokenizers start a new token here, whatever surrounds it.
_CUT = re.compile(f"(?<![ {MARK}]) (?=[^\\s{MARK}])")


def byte_level_alphabet() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for: printable
    Latin-1 characters for themselves, the others numbered from 256 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in plain]
    return {chr(byte): byte for byte in plain} | {chr(256 + k): byte for k, byte in enumerate(others)}


class TokenPair:
    """Two tokenizers and the tokens of every distinct word that a task has met."""

    def __init__(self, first: bytes, second: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        import sentencepiece
        from tokenizers import Tokenizer

        self.first = Tokenizer.from_str(first.decode())
        self.first.encode_special_tokens = True
        self.second = sentencepiece.SentencePieceProcessor(model_proto=second)
        letters = byte_level_alphabet()
        entries = json.loads(first)["model"]["vocab"]
        self.first_bytes = [b""] * (max(entries.values()) + 1)
        for entry, number in entries.items():
            self.first_bytes[number] = bytes(letters.get(c, 0) for c in entry)
        count = self.second.get_piece_size()
        self.second_bytes = [
            bytes([int(self.second.id_to_piece(i)[3:5], 16)]) if self.second.is_byte(i)
            else self.second.id_to_piece(i).replace(MARK, " ").encode() for i in range(count)]
        self.sizes = [np.array([len(own) for own in side], np.int64) for side in (self.first_bytes, self.second_bytes)]
        self.digits, self.widths = _decimals(max(len(self.first_bytes), count))
        self.clear()

    def clear(self) -> None:
        """Forget all words; they are tokenized again when they come up."""
        self.table: dict[str, int] = {}
        self.tokens = [array("i"), array("i")]
        self.starts = [array("q", [0]), array("q", [0])]
        self.whole = bytearray()

    def learn(self, new: list[str]) -> None:
        """Tokenize words, each with the space before it, and note whether the tokens give it back."""
        found = self.first.encode_batch_fast([" " + word for word in new], add_special_tokens=False)
        for word, own, other in zip(new, found, self.second.encode(new, num_threads=1)):
            self.table[word] = len(self.table)
            kept = (" " + word).encode()
            ids = own.ids
            self.whole.append(b"".join(map(self.first_bytes.__getitem__, ids)) == kept
                              == b"".join(map(self.second_bytes.__getitem__, other)))
            for side, part in enumerate((ids, other)):
                self.tokens[side].extend(part)
                self.starts[side].append(len(self.tokens[side]))

    def numbers(self, words: list[str]) -> np.ndarray:
        """The table rows of ``words``; new ones are added."""
        new = set(words).difference(self.table)
        if new:
            self.learn(list(new))
        return np.fromiter(map(self.table.__getitem__, words), np.int64, len(words))

    def spread(self, side: int, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The tokens of table rows one after another, and how many each row has."""
        starts = np.frombuffer(self.starts[side], np.int64)
        counts = starts[rows + 1] - starts[rows]
        places = np.repeat(starts[rows] - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())
        return np.array(np.frombuffer(self.tokens[side], np.int32)[places], np.int64), counts


@lru_cache(maxsize=1)
def worker_pair(first: bytes, second: bytes) -> TokenPair:
    """One loaded pair for all tasks that a Python worker runs; its table lasts for one task."""
    return TokenPair(first, second)


def _decimals(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Every number below ``count`` as a row of digits after one free column, and the digits' number."""
    texts = [str(number).encode() for number in range(count)]
    width = max(map(len, texts))
    cells = np.frombuffer(b"".join(b"\0" + text.ljust(width, b"\0") for text in texts), np.uint8)
    return cells.reshape(count, width + 1), np.array(list(map(len, texts)))


def merge_lanes(ends_a: np.ndarray, ends_b: np.ndarray, opens: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge two token sequences that end at the same byte.

    ``opens`` are the bytes at which the lanes start, ascending from 0.  Returns
    the token numbers of all links, and the first sequence's tokens after which
    both have an end.
    """
    i, j = np.searchsorted(ends_a, opens, "right"), np.searchsorted(ends_b, opens, "right")
    i_stop, j_stop = np.append(i[1:], len(ends_a)), np.append(j[1:], len(ends_b))
    live = (i < i_stop) | (j < j_stop)
    links_a, links_b, cuts = [], [], []
    while live.any():
        if not live.all():
            i, j, i_stop, j_stop = i[live], j[live], i_stop[live], j_stop[live]
        links_a.append(i)
        links_b.append(j)
        end_a, end_b = ends_a[i], ends_b[j]
        cuts.append(i[end_a == end_b])
        i, j = i + (end_a <= end_b), j + (end_b <= end_a)
        live = (i < i_stop) | (j < j_stop)
    empty = [np.zeros(0, np.int64)]
    return np.concatenate(links_a or empty), np.concatenate(links_b or empty), np.sort(np.concatenate(cuts or empty))


def _parts(texts: list[str | None]) -> Iterator[tuple[np.ndarray, list[str]]]:
    """(rows, words) for all texts in parts of about equal length, also across the
    words of one long text.  A word lacks its leading space."""
    counts, words, size = [], [], 0
    for row, text in enumerate(texts):
        text = " " + text if text else ""
        low = 0
        while low < len(text):
            cut = _CUT.search(text, low + SECTION) if len(text) - low > SECTION else None
            high = cut.start() if cut else len(text)
            head, *others = _CUT.split(text[low:high])
            own = [head[1:], *others] if head else others
            counts.append((row, len(own)))
            words += own
            size += high - low
            low = high
            if size >= SECTION:
                yield np.repeat(*np.array(counts).T), words
                counts, words, size = [], [], 0
    if words:
        yield np.repeat(*np.array(counts).T), words


class _Batch:
    """What is known of the documents of one Arrow batch."""

    def __init__(self, pair: TokenPair, rows: int, keep_groups: bool):
        self.pair, self.keep_groups = pair, keep_groups
        self.counts = np.zeros((4, rows), np.int64)
        self.broken = np.zeros(rows, bool)
        self.begun = np.zeros(rows, bool)
        self.hashes = [hashlib.sha256() for _ in range(rows)]
        self.groups: list[list[bytes]] = [[] for _ in range(rows)]
        self.links: list[tuple[np.ndarray, np.ndarray]] = []

    def add(self, rows: np.ndarray, words: np.ndarray) -> None:
        """Align words (numbers of the pair's table) that stand in the given rows."""
        whole = np.frombuffer(self.pair.whole, np.uint8).astype(bool)
        self.broken[rows[~whole[words]]] = True
        kept = ~self.broken[rows]
        rows, words = rows[kept], words[kept]
        if not len(rows):
            return
        (ids_a, n_a), (ids_b, n_b) = self.pair.spread(0, words), self.pair.spread(1, words)
        rows_a, rows_b = np.repeat(rows, n_a), np.repeat(rows, n_b)
        ends_a, ends_b = np.cumsum(self.pair.sizes[0][ids_a]), np.cumsum(self.pair.sizes[1][ids_b])
        firsts = np.flatnonzero(np.diff(rows_a, prepend=-1))
        bytes_before = np.append(np.append(0, ends_a)[firsts], ends_a[-1])
        opens = np.concatenate([np.arange(low, high, LANE) for low, high in zip(bytes_before, bytes_before[1:])])
        links_a, links_b, cuts_a = merge_lanes(ends_a, ends_b, opens)
        cuts_b = np.searchsorted(ends_b, ends_a[cuts_a])
        size = len(self.broken)
        for count, owner in zip(self.counts, (rows_a, rows_b, rows_a[cuts_a], rows_a[links_a])):
            count += np.bincount(owner, minlength=size)
        pairs = ids_a[links_a] << ID_BITS | ids_b[links_b]
        self.links.append(np.unique(rows_a[links_a] << 2 * ID_BITS | pairs, return_counts=True))
        self._write_groups(rows_a, ids_a, ids_b, cuts_a, cuts_b)

    def _write_groups(self, rows_a: np.ndarray, ids_a: np.ndarray, ids_b: np.ndarray, cuts_a: np.ndarray,
                      cuts_b: np.ndarray) -> None:
        """Append the groups of this part to their documents' texts ``a1,a2|b1;a3|b2,b3``."""
        heads_a, heads_b = np.append(0, cuts_a[:-1] + 1), np.append(0, cuts_b[:-1] + 1)
        sizes_a, sizes_b = cuts_a + 1 - heads_a, cuts_b + 1 - heads_b
        places_a = np.arange(len(ids_a)) + np.repeat(heads_b, sizes_a)
        places_b = np.arange(len(ids_b)) + np.repeat(cuts_a + 1, sizes_b)
        ids = np.empty(len(ids_a) + len(ids_b), np.int64)
        ids[places_a], ids[places_b] = ids_a, ids_b
        signs = np.full(len(ids), ord(","), np.uint8)
        signs[places_a[heads_a]], signs[places_b[heads_b]] = ord(";"), ord("|")
        firsts = np.flatnonzero(np.diff(rows_a, prepend=-1))
        owners = rows_a[firsts]
        opening = places_a[firsts]
        signs[opening[~self.begun[owners]]] = 0
        self.begun[owners] = True
        cells = self.pair.digits[ids]
        cells[:, 0] = signs
        shown = np.arange(cells.shape[1]) <= self.pair.widths[ids][:, None]
        shown[:, 0] = signs != 0
        text = cells[shown].tobytes()
        bounds = np.append(np.append(0, np.cumsum(shown.sum(1)))[opening], len(text))
        for row, low, high in zip(owners.tolist(), bounds.tolist(), bounds[1:].tolist()):
            self.hashes[row].update(text[low:high])
            if self.keep_groups:
                self.groups[row].append(text[low:high])

    def result(self, ids: pa.Array, block: int) -> Iterator[pa.RecordBatch]:
        """A row per document with the places and numbers of its pairs, then the block's distinct pairs.

        Spark reads thousands of rows at a time, so no row holds more than one document
        or ``PAIRS_PER_ROW`` pairs.
        """
        self.counts[:, self.broken] = 0
        held = self.counts[0] > 0
        keys = np.concatenate([keys for keys, _ in self.links] or [np.zeros(0, np.int64)])
        times = np.concatenate([times for _, times in self.links] or [np.zeros(0, np.int64)])
        owners = keys >> 2 * ID_BITS
        kept = ~self.broken[owners]
        owners, times = owners[kept], times[kept]
        pairs, entries = np.unique(keys[kept] & ((1 << 2 * ID_BITS) - 1), return_inverse=True)
        totals = np.bincount(entries, times, len(pairs)).astype(np.int64)
        order = np.argsort(owners, kind="stable")
        columns = [ids, *map(pa.array, self.counts),
                   pa.array([own.hexdigest() if some else "" for own, some in zip(self.hashes, held)], pa.string())]
        names = ["id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"]
        if self.keep_groups:
            columns.append(pa.array([b"".join(own).decode() if some else "" for own, some in zip(self.groups, held)],
                                    pa.string()))
            names.append("groups")
        docs = pa.StructArray.from_arrays(columns, names=names)
        bounds = np.append(0, np.cumsum(np.bincount(owners, minlength=len(ids)))).astype(np.int32)
        held_pairs = [pa.ListArray.from_arrays(bounds, pa.array(own[order].astype(np.int32))) for own in (entries, times)]
        firsts = np.arange(0, len(pairs), PAIRS_PER_ROW, dtype=np.int32)
        cuts = np.append(firsts, len(pairs)).astype(np.int32)
        chunks = [pa.ListArray.from_arrays(cuts, pa.array(own)) for own in (pairs, totals)]
        for rows, own in ((len(ids), [docs, *held_pairs, None, None, None]),
                          (len(firsts), [None, None, None, pa.array(firsts), *chunks])):
            kinds = (docs.type, *(part.type for part in held_pairs), pa.int32(), *(part.type for part in chunks))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(rows, block, np.int64))]
                + [pa.nulls(rows, kind) if part is None else part for part, kind in zip(own, kinds)],
                names=["block", "doc", "entries", "times", "first", "pairs", "totals"])


def _weigh(block: pa.Table, scores: pa.Table) -> pa.Table:
    """Add the corpus-wide counts of a block's pairs up for each of its documents."""
    docs, held = block.column("doc").combine_chunks(), block.column("entries").combine_chunks()
    owners = np.repeat(np.arange(len(docs)), held.value_lengths().to_numpy())
    entries, times = held.flatten().to_numpy(), block.column("times").combine_chunks().flatten().to_numpy()
    place = scores.column("place").to_numpy()
    total, best = np.zeros(len(place), np.int64), np.zeros(len(place), np.int64)
    total[place], best[place] = scores.column("total").to_numpy(), scores.column("best").to_numpy()
    sums = np.zeros((2, len(docs)), np.int64)
    np.add.at(sums[0], owners, times * (total == best)[entries])
    np.add.at(sums[1], owners, times * total[entries])
    names = [field.name for field in docs.type]
    return pa.Table.from_arrays(docs.flatten() + [pa.array(sums[0]), pa.array(sums[1])],
                                names=[*names, "n_best", "count_sum"])


def align_tokens(docs: DataFrame, first: bytes, second: bytes, id_col: str = "doc_id", text_col: str = "text",
                 keep_groups: bool = False) -> DataFrame:
    """Align the tokens of a byte-level BPE (``first``, a tokenizers JSON file) with
    those of a SentencePiece model (``second``) in every whole text.

    Both see the text with one space before it.  Where both have a token end, the
    text is cut into groups; tokens that share a byte are linked.  Returns per row
    ``id_col``, ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``groups_sha256`` (of
    the groups as ``a1,a2|b1;a3|b2,b3``), with ``keep_groups`` also that text as
    ``groups``, ``count_sum`` (over the links, how often their id pair is linked in
    all texts) and ``n_best`` (links whose pair is the most frequent one of its
    second id, ties included).

    A null or empty text has no tokens and gives zeros and empty strings; so does a
    text that the tokens do not give back byte for byte, such as one with a literal
    "▁".  Repeated rows each give a row and count each.  Other columns are ignored.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    doc = (f"id: {kind}, n_a: bigint, n_b: bigint, n_groups: bigint, n_links: bigint, groups_sha256: string"
           + ", groups: string" * keep_groups)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = worker_pair(first, second)
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            found = _Batch(pair, len(batch), keep_groups)
            for rows, words in _parts(batch.column(1).to_pylist()):
                found.add(rows, pair.numbers(words))
                if len(pair.table) > TABLE_WORDS or max(map(len, pair.tokens)) > TABLE_TOKENS:
                    pair.clear()
            yield from found.result(batch.column(0), block)
            block += 1
        pair.clear()

    blocks = stored(source.mapInArrow(
        run, f"block long, doc struct<{doc}>, entries array<int>, times array<int>, first int, pairs array<long>, "
             "totals array<long>"))
    held = blocks.where("first is not null").select(
        "block", "first", F.posexplode(F.arrays_zip("pairs", "totals")).alias("at", "own")).select(
        "block", (F.col("first") + F.col("at")).alias("place"), F.col("own.pairs").alias("pair"),
        F.col("own.totals").alias("n"))
    totals = held.groupBy("pair").agg(F.sum("n").alias("total"))
    other = F.col("pair").bitwiseAND((1 << ID_BITS) - 1)
    # One row for each id of the second vocabulary, however large the corpus.
    best = totals.groupBy(other.alias("other")).agg(F.max("total").alias("best"))
    scores = held.join(totals, "pair").withColumn("other", other).join(F.broadcast(best), "other").select(
        F.col("block").alias("home"), "place", "total", "best")
    rows = blocks.where("first is null").select("block", "doc", "entries", "times")
    found = rows.groupBy("block").cogroup(scores.groupBy("home")).applyInArrow(
        _weigh, doc.replace(":", "") + ", n_best long, count_sum long")
    return found.withColumnRenamed("id", id_col)
