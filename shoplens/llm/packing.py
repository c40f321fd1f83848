"""Packing token sequences with the harmonic rule: a piece of more than capacity/(j+1) and at most
capacity/j tokens belongs to class j, and a sequence of class j takes exactly j pieces. Each task fills
its own sequences, so nothing is shuffled and a lost task is simply run again."""

from __future__ import annotations

import json
import os
import re
from array import array
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
import regex
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame

from shoplens.llm.byte_level import alphabet
from shoplens.llm.text import id_and_text, map_texts

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space that the pattern's engine can't be trusted with: it goes back over it letter by letter and gives up.
LONG_SPACE = 100_000
SPACES = regex.compile(r"\p{White_Space}{%d,}" % LONG_SPACE)
END_OF_DOCUMENT = 1
#: A rest below this many tokens is not cut again: its class wastes at most a token or two per piece.
SHORT = 64
#: Words whose ids a task remembers.
REMEMBERED = 400_000
PIECES = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, token_ids binary"


class WordIds(dict):
    """Ids, as bytes, of words with a space before them.

    A byte-level BPE never joins text across a space that has a visible character on either side, so a text
    can be cut there and each word encoded once.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        to_byte = {c: b for b, c in alphabet().items()}
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = {bytes(map(to_byte.__getitem__, t)): i for t, i in spec["model"]["vocab"].items() if t not in special}
        self.codec = tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
        self.special = tuple(special)

    def encode(self, text: str) -> bytes:
        """Ids of any text. Very long white space is one word to the pattern, except for its last character if a word
        follows, so it is cut out and encoded as it is."""
        out, at = [], 0
        for run in SPACES.finditer(text) if len(text) > LONG_SPACE else ():
            end = run.end() if run.end() == len(text) or text.startswith(self.special, run.end()) else run.end() - 1
            out += [self.encode_short(text[at : run.start()]), array("I", self.codec._encode_single_piece(text[run.start() : end])).tobytes()]
            at = end
        return b"".join([*out, self.encode_short(text[at:])])

    def encode_short(self, text: str) -> bytes:
        if any(t in text for t in self.special):
            return array("I", self.codec.encode(text, allowed_special="all")).tobytes()
        return array("I", self.codec.encode_ordinary(text)).tobytes()

    def __missing__(self, word: str) -> bytes:
        ids = self.encode(" " + word)
        if len(self) < REMEMBERED:
            self[word] = ids
        return ids

    def of_text(self, text: str) -> bytes:
        if "  " in text or text.endswith(" ") or re.search(r" [^\S ]", text):
            return self.encode(text)
        first, *rest = text.split(" ")
        return self.encode(first) + b"".join(map(self.__getitem__, rest))


def cuts(length: int, capacity: int) -> Iterator[tuple[int, int]]:
    """(class, tokens) of the pieces of a document: whole sequences first, then the largest capacity/j that
    still fits, until the rest is short."""
    while length >= SHORT:
        j = -(-capacity // length)
        yield j, capacity // j
        length -= capacity // j
    if length:
        yield capacity // length, length


class Packer:
    """Fills the sequences of one task. Pieces wait until their sequence is full, so at most one sequence of
    each class is held in memory."""

    def __init__(self, capacity: int, task: int):
        self.capacity, self.next_id = capacity, task << 32
        self.waiting: dict[int, list[tuple]] = defaultdict(list)
        self.rows: list[tuple] = []

    def close(self, pieces: list[tuple]) -> None:
        offset = 0
        for doc, start, length, total, ids in pieces:
            self.rows.append((doc, start, length, total, self.next_id, offset, ids))
            offset += length
        self.next_id += 1

    def add(self, doc: int, ids: bytes) -> None:
        total, start = len(ids) // 4, 0
        for j, n in cuts(total, self.capacity):
            self.waiting[j].append((doc, start, n, total, ids[4 * start : 4 * (start + n)]))
            start += n
            if len(self.waiting[j]) == j:
                self.close(self.waiting.pop(j))

    def finish(self) -> None:
        """Pieces that are left over share sequences across classes and are cut where one is full. What
        remains at the very end is cut into lengths that are powers of two, which need no padding."""
        left = [p for j in sorted(self.waiting) for p in self.waiting[j]]
        tokens, room, bin_ = sum(p[2] for p in left), 0, []
        for doc, start, length, total, ids in left:
            done = 0
            while done < length:
                if not room:
                    room = self.capacity if tokens >= self.capacity else 1 << (tokens.bit_length() - 1)
                    tokens -= room
                n = min(room, length - done)
                bin_.append((doc, start + done, n, total, ids[4 * done : 4 * (done + n)]))
                done, room = done + n, room - n
                if not room:
                    self.close(bin_)
                    bin_ = []
        self.waiting.clear()

    def take(self) -> pa.RecordBatch:
        types = (pa.int64(),) * 6 + (pa.binary(),)
        columns = zip(*self.rows) if self.rows else [()] * 7
        names = [f.split()[0] for f in PIECES.split(", ")]
        batch = pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], names=names)
        self.rows = []
        return batch


def pack(docs: DataFrame, tokenizer: str, capacity: int = 2048, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenise every text, close it with id 1, and pack it into sequences of at most ``capacity`` tokens.

    One row per piece: the document, where the piece starts in it and how long it is, the document's tokens,
    its sequence and place there, and its ids as little-endian 32-bit numbers. ``tokenizer`` is the path of a
    byte-level BPE file that every worker can read. A null or empty text has only the closing id. Repeated
    rows are packed as often as they occur; an empty table gives no rows.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, packer = WordIds(tokenizer), Packer(capacity, TaskContext.get().partitionId())
        end = array("I", [END_OF_DOCUMENT]).tobytes()
        for batch in batches:
            for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                packer.add(doc, words.of_text(text) + end)
            yield packer.take()
        packer.finish()
        yield packer.take()

    return map_texts(id_and_text(docs, id_col, text_col), work, PIECES)
