"""Find credentials in documents, also under nested encodings.

The text itself is scanned first.  Then a worklist takes it apart: percent
escapes, Unicode escapes and base64 (plain or compressed) are each undone in place,
which gives further layers that are scanned and taken apart in turn until nothing
new appears.  A layer that was seen before is not taken up again, so encodings that
lead back to themselves end.  Every character of a layer knows the span of the
original text that it came from, and findings are reported there.
"""

from __future__ import annotations

import base64
import bz2
import hashlib
import lzma
import re
import zlib
from bisect import bisect_right
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex")
_ASSIGN = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
#: A compressed layer that unpacks to more than this is counted as unread instead of filling the memory.
UNPACKED_BYTES = 64 << 20

#: Of each, the first alternatives are escaped escape signs (%2525... or \\x5cx5c...), undone at once.
_PERCENT = re.compile(r"%(?:25)+|(?:%[0-9A-Fa-f]{2})+")
_ESCAPES = re.compile(r"\\(?:x5[Cc])+(?=x)|\\(?:u005[Cc])+(?=u)|(?:\\u[0-9A-Fa-f]{4})+|(?:\\x[0-9A-Fa-f]{2})+")
#: A line break within wrapped base64, also written as an escape.
_BREAK = re.compile(r"(?:\r?\n|(?:\\r)?\\n)[ \t]*")
_BASE64 = re.compile(rf"[A-Za-z0-9+/_-]{{16,}}(?:{_BREAK.pattern}[A-Za-z0-9+/_-]+)*={{0,2}}")
#: Base64 is judged in blocks of so many characters.
BLOCK = 256

#: Bytes that are no UTF-8, as Python keeps them.
_INVALID = re.compile(r"[\udc80-\udcff]")

Span = tuple[int, int, int]  # start, number of the kind, end


def scan(text: str) -> list[Span]:
    """The credentials that stand in a text as they are, by start."""
    found = [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if m.end(1) - m.start(1) >= 6]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    return sorted(found)


class Layer:
    """A text whose character i came from ``lows[i]`` up to ``highs[i]`` of the original."""

    def __init__(self, text: str, lows: np.ndarray, highs: np.ndarray):
        self.text, self.lows, self.highs = text, lows, highs

    def rewrite(self, pattern: re.Pattern, decode: Callable[[str], tuple[str, np.ndarray, np.ndarray] | None]) -> Layer | None:
        """Replace every match that ``decode`` understands.

        ``decode`` gives the new text and, for each of its characters, the start and
        end within the match.
        """
        pieces, lows, highs, done = [], [], [], 0
        for match in pattern.finditer(self.text):
            new = decode(match[0])
            if new is None:
                continue
            start = match.start()
            pieces += [self.text[done:start], new[0]]
            lows += [self.lows[done:start], self.lows[start + new[1]]]
            highs += [self.highs[done:start], self.highs[start + new[2] - 1]]
            done = match.end()
        if not pieces:
            return None
        return Layer("".join([*pieces, self.text[done:]]), np.concatenate([*lows, self.lows[done:]]),
                     np.concatenate([*highs, self.highs[done:]]))


def _placed(data: bytes, encoding: str) -> tuple[str, np.ndarray]:
    """Decoded text and the number of bytes before each of its characters, and at its end."""
    if encoding == "utf-8":  # every invalid byte gives one character
        text = data.decode(encoding, "surrogateescape")
        sizes = [len(c.encode(encoding, "surrogateescape")) for c in text] if len(text) < len(data) else None
        text = _INVALID.sub("�", text)
    else:
        text = data.decode(encoding, "replace")
        sizes = [len(c.encode(encoding, "replace")) if c != "�" else 1 for c in text]
    if sizes is None:
        return text, np.arange(len(data) + 1)
    return text, np.minimum(np.concatenate([[0], np.cumsum(sizes)]), len(data)).astype(np.int64)


def _percent(run: str) -> tuple[str, np.ndarray, np.ndarray]:
    if run.startswith("%25"):
        return "%", np.array([0]), np.array([len(run)])
    text, places = _placed(bytes.fromhex(run.replace("%", "")), "utf-8")
    return text, np.minimum(places[:-1] * 3, len(run) - 3), np.maximum(places[1:] * 3, 3)


def _escapes(run: str) -> tuple[str, np.ndarray, np.ndarray]:
    if run[4:5] == "x" or run[6:7] == "u":
        return "\\", np.array([0]), np.array([len(run)])
    if run[1] == "x":
        text, places = _placed(bytes.fromhex(run.replace("\\x", "")), "utf-8")
        return text, np.minimum(places[:-1] * 4, len(run) - 4), np.maximum(places[1:] * 4, 4)
    text, places = _placed(bytes.fromhex(run.replace("\\u", "")), "utf-16-be")
    return text, np.minimum(places[:-1] * 3, len(run) - 6), np.maximum(places[1:] * 3, 6)


def _tool(data: bytes) -> zlib._Decompress | bz2.BZ2Decompressor | lzma.LZMADecompressor | None:
    """What unpacks data that starts like this, if it is compressed."""
    if data[:3] == b"\x1f\x8b\x08" or data[:1] == b"\x78" and len(data) > 1 and (data[0] << 8 | data[1]) % 31 == 0:
        return zlib.decompressobj(47)
    if data[:3] == b"BZh" and data[4:10] in (b"1AY&SY", b"\x17rE8P\x90"):
        return bz2.BZ2Decompressor()
    if data[:6] == b"\xfd7zXZ\x00":
        return lzma.LZMADecompressor(memlimit=UNPACKED_BYTES * 2)
    return None


def _unpack(data: bytes) -> tuple[bytes, int, bool]:
    """What all members of a compressed stream hold, the bytes they take, and whether they were read to the end.

    Of a broken stream this is what precedes the break, of one too large it is nothing.
    """
    out, size, done = [], 0, 0
    while (tool := _tool(data[done:done + 16])) is not None and (done == 0 or data[done:done + 1] != b"\x78"):
        at = done
        while not tool.eof:
            held = getattr(tool, "unconsumed_tail", b"")
            more = held or (data[at:at + 4096] if getattr(tool, "needs_input", True) else b"")
            at += 0 if held else len(more)
            try:
                new = tool.decompress(more, UNPACKED_BYTES - size)
            except (zlib.error, OSError, EOFError, lzma.LZMAError):
                return b"".join(out), len(data) if size else 0, False
            out.append(new)
            size += len(new)
            if size >= UNPACKED_BYTES:
                return b"", len(data), False
            if not (new or more or tool.eof):
                return b"".join(out), len(data) if size else 0, False
        done = at - len(tool.unused_data)
    return b"".join(out), done, True


def _decoded(body: str) -> bytes:
    body = body[:-1] if len(body) % 4 == 1 else body
    return base64.b64decode(body + "=" * (-len(body) % 4))


class _Judge:
    """Tells text from other data in base64 that may start at any character."""

    def __init__(self, body: str, cuts: list[int]):
        self.body, self.cuts = body, cuts
        self.sums: dict[int, np.ndarray] = {}

    def share(self, start: int, low: int, high: int) -> tuple[int, int]:
        """Of the characters ``low`` to ``high``, decoded from ``start`` on, the number of
        control characters and invalid bytes, and that of all bytes."""
        phase = start % 4
        if phase not in self.sums:
            text = _decoded(self.body[phase:]).decode("utf-8", "surrogateescape")
            codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
            invalid = (codes >= 0xDC80) & (codes <= 0xDCFF)
            strange = invalid | (codes < 0x20) & ((codes < 9) | (codes > 13)) | (codes >= 0x7F) & (codes < 0xA0)
            sizes = np.where(invalid, 1, 1 + (codes >= 0x80) + (codes >= 0x800) + (codes >= 0x10000))
            self.sums[phase] = np.concatenate([[0], np.cumsum(np.repeat(strange, sizes))])
        sums = self.sums[phase]
        a, b = (min((k - phase) * 3 // 4, len(sums) - 1) for k in (low, high))
        return int(sums[b] - sums[a]), b - a

    def readable(self, start: int, low: int, high: int) -> bool:
        """Whether this is text, perhaps with a few strange characters; half of any other data is strange."""
        strange, size = self.share(start, low, high)
        return size > 0 and strange <= max(1, size // 8)

    def text_end(self, start: int) -> int:
        """How far there is text from ``start`` on; other characters may follow after a cut."""
        end = start
        while end < len(self.body):
            stop = min(end + BLOCK, len(self.body))
            if self.share(start, end, stop)[0]:
                inner = self.cuts[bisect_right(self.cuts, end):bisect_right(self.cuts, stop)][::-1]
                for cut in inner:
                    if not self.share(start, end, cut)[0] and not self.readable(start, cut, stop):
                        return cut
                if not self.readable(start, end, stop):
                    return next((cut for cut in inner if self.readable(start, end, cut)), end)
            end = stop
        return end


def _base64(run: str, unread: set[bytes]) -> tuple[str, np.ndarray, np.ndarray] | None:
    """Decode base64, joined across line breaks; it may start anew after a slash or a line break."""
    lines, done = [], 0
    for gap in _BREAK.finditer(run):
        lines.append((done, gap.start()))
        done = gap.end()
    lines.append((done, len(run.rstrip("="))))
    given = "".join(run[a:b] for a, b in lines)
    places = np.concatenate([np.arange(a, b) for a, b in lines])
    body = given.replace("-", "+").replace("_", "/")
    cuts = sorted({0, len(body), *np.cumsum([b - a for a, b in lines]).tolist(),
                   *(k for m in re.finditer("/", given) for k in m.span())})
    judge = _Judge(body, cuts)
    pieces, lows, highs, done, taken = [], [], [], 0, 0
    ahead, coming = len(body), iter([*cuts, len(body)])
    cut = next(coming)
    while min(cut, ahead) < len(body):
        start = min(cut, ahead)
        # After a stretch that is no text, the same base64 may go on with text.
        ahead = start + BLOCK if start == ahead else ahead
        cut = next(coming) if start == cut else cut
        if start < taken or len(body) - start < 16:
            continue
        text, end = None, start
        if _tool(_decoded(body[start:start + 24])) is not None:
            data = _decoded(body[start:])
            out, size, whole = _unpack(data)
            if not whole and (size or data[:1] != b"\x78"):
                unread.add(hashlib.sha256(data).digest())
            if out:
                text, end = out.decode("utf-8", "replace"), min(len(body), -(-size * 4 // 3))
        if text is None:
            end = judge.text_end(start)
            if end - start < 16:
                continue
            ahead = end + BLOCK - (end - start) % 4
        low = int(places[start])
        high = len(run) if end == len(body) else int(places[end - 1]) + 1
        if text is None:
            text, at = _placed(_decoded(body[start:end]), "utf-8")
            first = places[np.minimum(start + at[:-1] * 4 // 3, end - 1)]
            last = places[np.minimum(start - (-at[1:] * 4 // 3), end) - 1] + 1
        else:
            first, last = np.full(len(text), low), np.full(len(text), high)
        pieces += [run[done:low], text]
        lows += [np.arange(done, low), first]
        highs += [np.arange(done, low) + 1, last]
        done, taken = high, end
    if not pieces:
        return None
    rest = np.arange(done, len(run))
    return "".join([*pieces, run[done:]]), np.concatenate([*lows, rest]), np.concatenate([*highs, rest + 1])


def scan_layers(text: str) -> tuple[list[Span], int]:
    """Credentials found under encodings, at their place in ``text``, and the number of
    compressed parts not read to their end."""
    unread: set[bytes] = set()
    steps = ((_PERCENT, _percent), (_ESCAPES, _escapes), (_BASE64, lambda run: _base64(run, unread)))
    if "%" not in text and "\\" not in text and not _BASE64.search(text):
        return [], 0
    found: set[Span] = set()
    seen = {hashlib.sha256(text.encode("utf-8", "surrogatepass")).digest()}
    waiting = [Layer(text, np.arange(len(text)), np.arange(1, len(text) + 1))]
    while waiting:
        layer = waiting.pop()
        if layer.text is not text:
            found.update((int(layer.lows[a:b].min()), kind, int(layer.highs[a:b].max()))
                         for a, kind, b in scan(layer.text))
        for pattern, decode in steps:
            new = layer.rewrite(pattern, decode)
            if new is not None:
                digest = hashlib.sha256(new.text.encode("utf-8", "surrogatepass")).digest()
                if digest not in seen:
                    seen.add(digest)
                    waiting.append(new)
    return sorted(found), len(unread)


def _joined(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: ``id_col``, ``n_assign``, ``n_access``, ``n_hex``,
    ``base_spans``, ``spans`` and ``n_unread``.

    The counts and ``base_spans`` cover credentials in the text as it stands; ``spans``
    adds those found under encodings.  A span is ``kind:start:end`` in code points, end
    exclusive; spans are ordered by start, then kind, and joined by commas.
    ``n_unread`` counts compressed parts that are too large to unpack, broken or cut off;
    the last two are scanned up to the break.  Null and empty texts
    have no spans.  Other columns of ``docs`` are ignored, whatever their names.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for value in batch.column(1):
                text = value.as_py() or ""
                base = scan(text)
                hidden, unread = scan_layers(text)
                kinds = [span[1] for span in base]
                rows.append((*(kinds.count(k) for k in range(3)), _joined(base),
                             _joined(sorted({*base, *hidden})) if hidden else _joined(base), unread))
            kinds = [pa.int64()] * 3 + [pa.string()] * 2 + [pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array([row[k] for row in rows], kind) for k, kind in enumerate(kinds))],
                names=["id", "n_assign", "n_access", "n_hex", "base_spans", "spans", "n_unread"])

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    schema = (f"id {texts.schema['id'].dataType.simpleString()}, n_assign long, n_access long, n_hex long, "
              "base_spans string, spans string, n_unread long")
    return texts.mapInArrow(run, schema).withColumnRenamed("id", id_col)
