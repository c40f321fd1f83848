"""BPE encoding by speculation: greedy longest matches propose the tokens of a word, and the proposal holds
if every two neighbours would stay as they are when encoded alone. Only words that fail this are merged
step by step."""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterable, Iterator
from functools import lru_cache
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from shoplens.llm.byte_level import alphabet
from shoplens.llm.text import id_and_text, map_texts

PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+")
#: Letters from which on a word is merged with a heap.
LONG_WORD = 100
#: Words that a task remembers with their tokens.
REMEMBERED = 400_000
ENCODED = "doc_id long, token_ids string, decoded string"


class WordBpe:
    """A vocabulary file whose last token of each word carries an end mark."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model = spec["model"]
        self.end, self.vocab = model["end_of_word_suffix"], model["vocab"]
        self.token = {i: t for t, i in self.vocab.items()} | {t["id"]: t["content"] for t in spec["added_tokens"]}
        self.number = {i: str(i) for i in self.token}
        self.ranks = {tuple(m if isinstance(m, list) else m.split(" ")): k for k, m in enumerate(model["merges"])}
        #: The longest token that begins with the same three letters.
        self.reach: dict[str, int] = {}
        for token in self.vocab:
            self.reach[token[:3]] = max(len(token), self.reach.get(token[:3], 2))
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.letters = alphabet()
        self._learn_merges()

    def _learn_merges(self) -> None:
        """The merges as arrays: which token each pair gives, and the two parts of each token (itself if single)."""
        made = sorted((self.vocab[a + b], self.vocab[a], self.vocab[b]) for a, b in self.ranks)
        if [m[0] for m in made] != [self.vocab[a + b] for a, b in self.ranks]:
            raise ValueError("the vocabulary must number its tokens in the order of its merges")
        token, left, right = np.array(made, np.int64).reshape(-1, 3).T
        order = np.argsort(left << 32 | right)
        self.pairs, self.results = (left << 32 | right)[order], token[order]
        self.single = int(token.min(initial=len(self.vocab)))
        self.left, self.right = np.arange(max(self.token) + 1), np.arange(max(self.token) + 1)
        self.left[token], self.right[token] = left, right
        self.sound = np.ones(len(self.left), bool)
        self.sound[token] = self.hold(left, right, token)
        while (parts := self.sound & self.sound[self.left] & self.sound[self.right]).sum() < self.sound.sum():
            self.sound = parts

    def hold(self, left: np.ndarray, right: np.ndarray, limit: np.ndarray | int = 1 << 40) -> np.ndarray:
        """Whether neighbours stay two tokens when encoded together, for many pairs at once.

        Merges are undone from the last one back. If what then meets at the border could have been merged before
        the merge just undone, the two tokens would never have come about.
        """
        out, at = np.ones(len(left), bool), np.arange(len(left))
        limit = np.broadcast_to(limit, len(left))
        while len(at):
            pair = left << 32 | right
            place = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
            merged = (self.pairs[place] == pair) & (self.results[place] < limit)
            out[at[merged]] = False
            more = ~merged & (np.maximum(left, right) >= self.single)
            at, left, right = at[more], left[more], right[more]
            later = left > right
            limit = np.where(later, left, right + 1)
            left, right = np.where(later, self.right[left], left), np.where(later, right, self.left[right])
        return out

    def merge(self, symbols: list[str]) -> list[int]:
        """Exact encoding: merge the pair of lowest rank, the leftmost of equal ones, until none is left."""
        if len(symbols) > LONG_WORD:
            return self.merge_long(symbols)
        rank, never = self.ranks.get, len(self.ranks)
        ranks = [rank(p, never) for p in zip(symbols, symbols[1:])]
        while ranks and (low := min(ranks)) < never:
            k = ranks.index(low)
            symbols[k : k + 2] = [symbols[k] + symbols[k + 1]]
            del ranks[k]
            if k:
                ranks[k - 1] = rank((symbols[k - 1], symbols[k]), never)
            if k < len(ranks):
                ranks[k] = rank((symbols[k], symbols[k + 1]), never)
        return [self.vocab[s] for s in symbols]

    def merge_long(self, symbols: list[str]) -> list[int]:
        """The same for a long word. Pairs wait in a heap and know their symbols, so outdated ones are seen."""
        after, before = list(range(1, len(symbols) + 1)), list(range(-1, len(symbols) - 1))
        waiting = []

        def wait(k: int) -> None:
            if 0 <= k and after[k] < len(symbols) and (rank := self.ranks.get((symbols[k], symbols[after[k]]))) is not None:
                heappush(waiting, (rank, k, after[k], len(symbols[k]), len(symbols[after[k]])))

        for k in range(len(symbols)):
            wait(k)
        while waiting:
            _, k, other, *sizes = heappop(waiting)
            if after[k] != other or [len(symbols[k]), len(symbols[other])] != sizes:
                continue
            symbols[k], symbols[other], after[k] = symbols[k] + symbols[other], "", after[other]
            if after[k] < len(symbols):
                before[after[k]] = k
            wait(before[k])
            wait(k)
        return [self.vocab[s] for s in symbols if s]

    def symbols(self, text: str) -> list[str]:
        """The single characters of a token or word, the end mark with the last one."""
        if text.endswith(self.end) and len(text) > len(self.end):
            body = text[: -len(self.end)]
            return [*body[:-1], body[-1] + self.end]
        return list(text)

    def propose(self, word: str) -> list[int]:
        """Longest matches from the left; ``word`` has its end mark."""
        out, at, size, vocab, reach = [], 0, len(word), self.vocab.get, self.reach.get
        last = size - len(self.end)
        while at < last:
            stop = at + reach(word[at : at + 3], 2)
            if stop >= last:
                stop = size if stop >= size else last - 1
            while (token := vocab(word[at:stop])) is None:
                stop = last - 1 if stop == size else stop - 1
            out.append(token)
            at = stop
        return out

    def encode(self, words: list[str]) -> list[list[int]]:
        """Tokens of many words at once, each with its end mark."""
        proposed = [self.propose(w) for w in words]
        if not proposed:
            return []
        sizes = np.fromiter(map(len, proposed), np.int64, len(proposed))
        right = np.fromiter((t for p in proposed for t in p), np.int64, int(sizes.sum()))
        first = np.cumsum(sizes) - sizes
        holds = self.sound[right]
        inner = np.ones(len(right), bool)
        inner[first] = False
        inner = np.flatnonzero(inner)
        kinds, place = np.unique(right[inner - 1] << 32 | right[inner], return_inverse=True)
        holds[inner] &= self.hold(kinds >> 32, kinds & 0xFFFFFFFF)[place]
        good = np.logical_and.reduceat(holds, first)
        return [p if ok else self.merge(self.symbols(w)) for w, p, ok in zip(words, proposed, good.tolist())]


class Chunks(dict):
    """What stands between spaces, with its ids and its tokens as text."""

    def __init__(self, bpe: WordBpe):
        self.bpe = bpe
        self.parts = regex.compile("|".join(f"({regex.escape(t)})" for t in bpe.special)) if bpe.special else None

    def words(self, chunk: str) -> Iterator[str | int]:
        """The words of a chunk in byte letters, special tokens as their ids."""
        for part in filter(None, self.parts.split(chunk) if self.parts else [chunk]):
            if part in self.bpe.special:
                yield self.bpe.special[part]
                continue
            # Lower case is taken letter by letter, so a final capital sigma becomes the common small one.
            plain = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
            for piece in PIECES.findall(plain):
                plain_letters = piece.isascii() and piece.isalnum()
                yield (piece if plain_letters else "".join(map(self.bpe.letters.__getitem__, piece.encode("utf-8")))) + self.bpe.end

    def prepare(self, chunks: list[str]) -> None:
        """Know all of ``chunks``. Once too many are remembered, the others go."""
        needed = set(chunks)
        if len(self) > REMEMBERED:
            for chunk in [c for c in self if c not in needed]:
                del self[chunk]
        self.learn(needed.difference(self))

    def learn(self, chunks: Iterable[str]) -> None:
        end = self.bpe.end
        # most chunks are plain words, which need no pattern
        found = {c: [c.lower() + end] if c.isascii() and c.isalpha() else list(self.words(c)) for c in chunks}
        words = list({w for ws in found.values() for w in ws if isinstance(w, str)})
        ids = dict(zip(words, self.bpe.encode(words)))
        number, token = self.bpe.number, self.bpe.token
        for chunk, ws in found.items():
            tokens = ids.get(ws[0]) if len(ws) == 1 else None
            if tokens is None:
                tokens = [t for w in ws for t in ([w] if isinstance(w, int) else ids[w])]
            self[chunk] = (" ".join([number[t] for t in tokens]), " ".join([token[t] for t in tokens]))


@lru_cache(maxsize=1)
def known_chunks(tokenizer: str) -> Chunks:
    """What a worker process has learnt so far; its next task goes on from there."""
    return Chunks(WordBpe(tokenizer))


def encode(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text and decode it again: (doc_id, token_ids, decoded), the ids in decimal with a space
    between them, the decoded text as the vocabulary without a decoder writes it, token by token.

    ``tokenizer`` is the path of a vocabulary with word ends that every worker can read. Null, empty and
    blank texts give two empty strings; repeated rows stay repeated.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = known_chunks(tokenizer)
        for batch in batches:
            # every different chunk is looked up once; the texts are put together from their places among them
            texts = pc.split_pattern(pc.replace_substring_regex(batch["text"], "[\\t-\\r]", " "), " ")
            places = texts.flatten().dictionary_encode()
            kinds = places.dictionary.to_pylist()
            chunks.prepare(kinds)
            found = [chunks[kind] for kind in kinds]
            filled = np.fromiter((bool(ids) for ids, _ in found), bool, len(found))[places.indices.to_numpy()]
            kept = places.indices.filter(pa.array(filled))
            offsets = texts.offsets.to_numpy()
            offsets = pa.array(np.concatenate([[0], np.cumsum(filled)])[offsets - offsets[0]].astype(np.int32))
            joined = [pc.binary_join(pa.ListArray.from_arrays(offsets, pa.array([f[side] for f in found], pa.string()).take(kept)), " ") for side in (0, 1)]
            yield pa.record_batch([batch["doc_id"], *joined], names=["doc_id", "token_ids", "decoded"])

    return map_texts(id_and_text(docs, id_col, text_col), work, ENCODED)
