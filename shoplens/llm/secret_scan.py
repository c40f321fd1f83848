"""Secrets in text, also where they are wrapped: URL escapes, Unicode escapes, base64 and compressed layers
are undone again and again until nothing new appears; every layer is scanned, and what it holds is reported
at the place in the original text that it came from."""

from __future__ import annotations

import binascii
import re
import zlib
from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.text import id_and_text, map_texts

#: Pattern, group whose length counts, and least length of each kind, in the order of equal starts.
KINDS = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 6),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile(r"[0-9a-f]+"), 0, 24),
}
NAMES = re.compile(r"passw|secret|token|api_?key", re.I | re.A)
ESCAPES = re.compile(r"(?:%[0-9A-Fa-f]{2})+|(?:\\u[0-9A-Fa-f]{4})+|(?:\\x[0-9A-Fa-f]{2})+")
#: Base64 letters of the shortest secret ("token=" and six more).
BASE64_LEAST = 16
BASE64_LINE = re.compile(r"[A-Za-z0-9+/_-]+")
#: Runs of base64 letters with nothing but a line break and indentation between them, or one long run.
BASE64 = re.compile(r"[A-Za-z0-9+/_-]++(?:[\x20\t]*\r?\n[\x20\t]*[A-Za-z0-9+/_-]++)++={0,2}|[A-Za-z0-9+/_-]{%d,}+={0,2}" % BASE64_LEAST)
#: How gzip data begins in base64, and zlib data after something that isn't a part of it.
PACKED = re.compile(r"H4sI|(?<=[/_-])e[AFJN]")
#: Unpacked data is scanned in windows of so many bytes, which have so many in common.
WINDOW, OVERLAP = 1 << 20, 1 << 12
MARK = "[SECRET]"
FOUND = "doc_id long, findings array<struct<kind: string, start: int, end: int, depth: int>>"

Place = Callable[[int, int], tuple[int, int]]


def _runs(letters: bytes) -> bytes:
    """A table that turns ``letters`` into 1 and all other bytes into 0, to look for long runs quickly."""
    return bytes(49 if b in letters else 48 for b in range(256))


HEX_RUN = _runs(b"0123456789abcdef")
#: A run of readable bytes as long as the shortest secret.
READABLE_RUN, READABLE = _runs(bytes(range(32, 127))), b"1" * 12


def scan(text: str, data: bytes) -> Iterator[tuple[str, int, int]]:
    """(kind, start, end) of the secrets that stand in a text as they are; ``data`` is the text in UTF-8."""
    worth = {"assign": NAMES.search(text), "access": "AKIA" in text, "hex": b"1" * 24 in data.translate(HEX_RUN)}
    for kind, (pattern, group, least) in KINDS.items():
        if worth[kind]:
            yield from ((kind, m.start(), m.end()) for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least)


def _unescape(run: str) -> tuple[str, int]:
    """The text of a run of escapes and the length of one escaped unit. Bytes that are no text become surrogates."""
    if run[0] == "%":
        return bytes.fromhex(run.replace("%", "")).decode("utf-8", "surrogateescape"), 3
    if run[1] == "u":
        return bytes.fromhex(run.replace("\\u", "")).decode("utf-16-be", "surrogatepass"), 6
    return bytes.fromhex(run.replace("\\x", "")).decode("utf-8", "surrogateescape"), 4


def escaped_layer(text: str) -> tuple[str, Place] | None:
    """The text with its escapes undone, and where its characters were before."""
    out, starts, ends, at = [], [], [], 0
    for m in ESCAPES.finditer(text):
        plain = _unescape(m[0])
        out.append(text[at : m.start()])
        starts += range(at, m.start())
        ends += range(at + 1, m.start() + 1)
        place = m.start()
        for c in plain[0]:
            units = len(c.encode("utf-16-be", "surrogatepass")) // 2 if plain[1] == 6 else len(c.encode("utf-8", "surrogateescape"))
            starts.append(place)
            place += units * plain[1]
            ends.append(place)
        out.append(plain[0])
        at = m.end()
    if not out:
        return None
    out.append(text[at:])
    starts += range(at, len(text))
    ends += range(at + 1, len(text) + 1)
    return "".join(out), lambda a, b: (starts[a], ends[b - 1])


def _inflate(pieces: Iterable[bytes]) -> Iterator[bytes]:
    """What a gzip or zlib stream holds, in small pieces, up to where it is damaged."""
    stream = zlib.decompressobj(47)
    try:
        for piece in pieces:
            for k in range(0, len(piece), 64):
                yield stream.decompress(piece[k : k + 64])
                if stream.eof:
                    return
    except zlib.error:
        pass


def _unpacked(data: bytes) -> Iterator[bytes]:
    """Bytes, then windows of what is left as gzip and zlib layers around them are undone one after the other, also of
    data that unpacks to itself. No layer is held whole, whatever it grows to."""
    yield data
    seen, head, depth = {xxhash.xxh3_128_digest(data)}, data[:7], 0
    while head[:2] == b"\x1f\x8b" or head[:1] == b"\x78" and len(head) > 6:
        depth += 1
        pieces: Iterable[bytes] = [data]
        for _ in range(depth):
            pieces = _inflate(pieces)
        head, window, whole = b"", bytearray(), xxhash.xxh3_128()
        for piece in pieces:
            whole.update(piece)
            window += piece
            head = head if len(head) > 6 else (head + piece)[:7]
            if len(window) >= WINDOW:
                yield bytes(window)
                del window[:-OVERLAP]
        yield bytes(window)
        if whole.digest() in seen:
            return
        seen.add(whole.digest())


def _base64_spans(text: str) -> Iterator[tuple[int, int, str]]:
    """(start, end, letters) of strings that may be base64. The lines of a broken string are equally long, save the
    last, which may be shorter, and the first, which may have something before it. After full lines only, the first
    word of the next line counts as the last one."""
    for m in BASE64.finditer(text):
        lines = [x.span() for x in BASE64_LINE.finditer(text, *m.span())]
        sizes = [end - start for start, end in lines]
        first = 0
        while first < len(lines):
            last = first + 1
            while last < len(lines) and sizes[last] == sizes[first]:
                last += 1
            stop = last + (last < len(lines) and sizes[last] < sizes[first])
            for begin in sorted({first, max(0, first - 1)}, reverse=True):
                letters = "".join(text[a:b] for a, b in lines[begin:stop])
                if len(letters) >= BASE64_LEAST:
                    yield lines[begin][0], m.end() if stop == len(lines) else lines[stop - 1][1], letters
            first = last


def base64_layers(text: str) -> Iterator[tuple[str, Place]]:
    """Texts that stand in base64, compressed or not; all of such a text comes from its whole string. Bytes that
    are no text stay in it as marks, so that what is readable around them can be scanned. A path or name before such
    a string may look like a part of it, so it is read from each of its first four letters, and from where packed data begins."""
    clear = set()  # ends of strings that need nothing before them
    for start, end, letters in _base64_spans(text):
        if letters.isalpha() and letters[1:].islower():
            continue
        packed = {m.start() for m in PACKED.finditer(letters)}
        for first in [0] if end in clear else sorted({0, 1, 2, 3} | packed):
            body = letters[first : len(letters) - ((len(letters) - first) % 4 == 1)].replace("-", "+").replace("_", "/")
            data = binascii.a2b_base64(body + "=" * (-len(body) % 4))
            if first in packed or READABLE in data.translate(READABLE_RUN):
                if not first:
                    clear.add(end)
            elif first:
                continue
            for plain in _unpacked(data):
                yield plain.decode("utf-8", "replace"), lambda a, b, span=(start, end): span


def _outermost(found: dict[tuple[str, int, int], int]) -> list[tuple[str, int, int, int]]:
    """Findings without those of the same kind and depth inside another: a line of a broken string may show
    a part of what the whole string holds."""
    out, reach = [], {}
    for (kind, start, end), depth in sorted(found.items(), key=lambda f: (f[0][1], -f[0][2])):
        if not depth or end > reach.get((kind, depth), -1):
            out.append((kind, start, end, depth))
            reach[kind, depth] = end
    return out


def findings(text: str) -> list[tuple[str, int, int, int]]:
    """(kind, start, end, depth) of all secrets of a text by start and kind; depth is the number of layers undone.

    A layer is known by its text and its place, so copies of a wrapped secret are each found, and layers that lead
    back to themselves end.
    """
    found: dict[tuple[str, int, int], int] = {}
    seen = {(xxhash.xxh3_128_digest(text.encode("utf-8", "surrogatepass")), 0, len(text))}

    def inner(layer: str, place: Place, depth: int) -> Iterator[tuple[str, Place, int]]:
        """The layers that stand in this one, read one at a time."""
        escaped = [escaped_layer(layer)] if "%" in layer or "\\" in layer else []
        for plain, origin in chain(filter(None, escaped), base64_layers(layer)):
            key = (xxhash.xxh3_128_digest(plain.encode("utf-8", "surrogatepass")), *place(*origin(0, len(plain)))) if plain else None
            if key and key not in seen:
                seen.add(key)
                yield plain, lambda a, b, g=origin: place(*g(a, b)), depth + 1

    work = [iter([(text, lambda a, b: (a, b), 0)])]
    while work:
        step = next(work[-1], None)
        if step is None:
            work.pop()
            continue
        layer, place, depth = step
        for kind, a, b in scan(layer, layer.encode("utf-8", "surrogatepass")):
            key = (kind, *place(a, b))
            found[key] = min(depth, found.get(key, depth))
        work.append(inner(*step))
    order = list(KINDS)
    return sorted(_outermost(found), key=lambda x: (x[1], order.index(x[0]), x[2]))


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, findings) for every row: kind, start and end in code points (end exclusive), and how many
    layers were undone to see it (0: it stands in the text as it is). Null and empty texts have no findings;
    repeated rows stay repeated."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        item = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("depth", pa.int32())])
        for batch in batches:
            rows = [[dict(zip(("kind", "start", "end", "depth"), f)) for f in findings(t)] for t in batch["text"].to_pylist()]
            yield pa.record_batch([batch["doc_id"], pa.array(rows, pa.list_(item))], names=["doc_id", "findings"])

    return map_texts(id_and_text(docs, id_col, text_col), work, FOUND)


def hide(text: str | None) -> str | None:
    """The text with every secret, wrapped ones included, replaced by a mark."""
    if not text:
        return text
    out, at = [], 0
    for _, start, end, _ in findings(text):
        if start >= at:
            out += [text[at:start], MARK]
        at = max(at, end)
    return "".join([*out, text[at:]])


def redact(text: Column) -> Column:
    """``hide`` for a text column; null stays null."""
    return F.arrow_udf(lambda s: pa.array(map(hide, s.to_pylist()), pa.string()), "string")(text)
