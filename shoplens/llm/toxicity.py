"""Toxicity scores from a learned lexicon. Terms and word stems that mark labelled toxic texts form a trie;
every word is matched against it by an automaton that allows one edit, so misspellings are caught, and the
words around a match tell abuse from quotation."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.text import id_and_text, map_texts

#: At most so many labelled texts of each class are read to learn from, chosen by the hash of their id.
TRAINING_ROWS = 20_000
#: At most so many terms are kept, those with the strongest association first.
LEXICON = 5_000
STEMS = (4, 5, 6)
MIN_TEXTS, MIN_CONTEXTS, MIN_ODDS = 5, 5, np.log(25)
EDGES = ".,;:!?()[]{}\"'“”„«»‘’*_|#$%&"
QUOTES = set("\"“”„«»")
#: Words that introduce what somebody else said.
REPORTING = {"said", "says", "called", "quote", "quoted", "wrote", "sagte", "schrieb", "dit", "écrit", "dijo", "escribió"}
WINDOW = 3
REMEMBERED = 500_000
FEATURES = 5


def plain(word: str) -> str:
    return word.strip(EDGES).lower()


def terms(words: list[str]) -> Iterator[str]:
    """Whole words, and stems as their letters with a * after them."""
    for word in words:
        yield word
        yield from (word[:n] + "*" for n in STEMS if len(word) > n)


class Trie:
    """A lexicon as nested dictionaries by letter; ``TERM`` and ``STEM`` hold weights and are longer than any letter."""

    TERM, STEM = "term", "stem"

    def __init__(self, weights: dict[str, float]):
        self.root: dict = {}
        for term, weight in weights.items():
            node = self.root
            for letter in term.rstrip("*"):
                node = node.setdefault(letter, {})
            node[self.STEM if term.endswith("*") else self.TERM] = weight

    def exact(self, word: str) -> float:
        """The largest weight among the word itself and stems that it begins with."""
        node, best = self.root, 0.0
        for letter in word:
            node = node.get(letter)
            if node is None:
                return best
            best = max(best, node.get(self.STEM, 0.0))
        return max(best, node.get(self.TERM, 0.0))

    def near(self, word: str) -> float:
        """The largest weight of a whole term one edit away: the automaton walks the trie with the word and may
        once skip a letter of either side or take another one."""
        best, work = 0.0, [(self.root, 0, True)]
        while work:
            node, at, free = work.pop()
            if at == len(word) and not free:
                best = max(best, node.get(self.TERM, 0.0))
            if at < len(word) and (child := node.get(word[at])):
                work.append((child, at + 1, free))
            if free:
                work += [(c, i, False) for k, c in node.items() if len(k) == 1 for i in (at, at + 1) if i <= len(word)]
                if at < len(word):
                    work.append((node, at + 1, False))
        return best


class Matches(dict):
    """What each word, as written, contributes: None, or (weight, whether it is spelt as in the lexicon)."""

    def __init__(self, trie: Trie):
        self.trie = trie

    def __missing__(self, raw: str) -> tuple[float, bool] | None:
        word = plain(raw)
        if weight := self.trie.exact(word):
            hit = (weight, True)
        else:
            hit = (weight, False) if len(word) >= 5 and (weight := self.trie.near(word)) else None
        if len(self) < REMEMBERED:
            self[raw] = hit
        return hit


def features(text: str, matches: Matches) -> list[float]:
    """Matches as abuse, as quotation and with a misspelling, the strongest weight, and a constant."""
    words = text.split()
    hits = [(k, h) for k, h in enumerate(map(matches.__getitem__, words)) if h]
    abuse = quoted = misspelt = strongest = 0.0
    for k, (weight, exact) in hits:
        around = words[max(0, k - WINDOW) : k + WINDOW + 1]
        said = QUOTES & set(words[k]) or any(plain(w) in REPORTING for w in around) or (
            any(QUOTES & set(w[:1]) for w in around[: WINDOW + 1]) and any(QUOTES & set(w[-2:]) for w in around[-WINDOW - 1 :]))
        if not exact:
            misspelt += 1
        elif said:
            quoted += 1
        else:
            abuse, strongest = abuse + 1, max(strongest, weight)
    return [np.log1p(abuse), np.log1p(quoted), np.log1p(misspelt), strongest, 1.0]


@dataclass
class Model:
    weights: dict[str, float]
    coefficients: np.ndarray


def _term_counts(texts: DataFrame) -> DataFrame:
    """Per term: toxic and clean texts with it, and the variety of words before it in toxic texts, as 64 bits.
    A term of many copies of one text always follows the same word."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, contexts = (Counter(), Counter()), {}
            for text, toxic in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist()):
                words = [plain(w) for w in text.split()]
                counts[toxic].update(set(terms(words)))
                if toxic:
                    for before, word in zip(["", *words], words):
                        bit = 1 << (xxhash.xxh3_64_intdigest(before) & 63)
                        for t in terms([word]):
                            contexts[t] = contexts.get(t, 0) | bit
            found = list(counts[0].keys() | counts[1].keys())
            bits = np.array([contexts.get(t, 0) for t in found], np.uint64).view(np.int64)
            yield pa.record_batch([pa.array(found, pa.string()), pa.array([counts[1][t] for t in found], pa.int64()),
                                   pa.array([counts[0][t] for t in found], pa.int64()), pa.array(bits)], names=["term", "toxic", "clean", "contexts"])

    parts = map_texts(texts, work, "term string, toxic long, clean long, contexts long")
    return parts.groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"), F.bit_count(F.bit_or("contexts")).alias("contexts"))


def _fit(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Logistic regression with a small ridge penalty, by Newton steps."""
    b = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ b, -30, 30)))
        slope = x.T @ (weight * (y - p)) - 0.1 * b
        b += np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(b)), slope)
    return b


def train(docs: DataFrame, labels: DataFrame) -> Model:
    """Learn from ``labels`` (doc_id, toxic 0 or 1) and the texts of ``docs``.

    Reads at most ``TRAINING_ROWS`` texts of each class. Rows with a null label or id are left out; without
    texts of both classes the model has no terms and scores every text 0.
    """
    known = labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("toxic").cast("int").alias("toxic")).where("toxic in (0, 1)").dropna()
    sizes = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return Model({}, np.array([0.0] * (FEATURES - 1) + [-30.0]))
    chosen = [known.where(F.col("toxic") == c).orderBy(F.xxhash64("doc_id")).limit(TRAINING_ROWS) for c in (0, 1)]
    texts = id_and_text(docs).join(F.broadcast(chosen[0].unionAll(chosen[1])), "doc_id")
    used = {c: min(n, TRAINING_ROWS) for c, n in sizes.items()}
    odds = F.log((F.col("toxic") + 0.5) / used[1]) - F.log((F.col("clean") + 0.5) / used[0])
    strong = _term_counts(texts).withColumn("odds", odds).where((F.col("toxic") >= MIN_TEXTS) & (F.col("contexts") >= MIN_CONTEXTS) & (F.col("odds") >= float(MIN_ODDS)))
    weights = {r["term"]: r["odds"] for r in strong.orderBy(F.desc("odds"), "term").limit(LEXICON).collect() if r["term"].strip("*")}

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matches = Matches(Trie(weights))
        for batch in batches:
            x = [features(t, matches) for t in batch["text"].to_pylist()]
            yield pa.record_batch([batch["toxic"], pa.array(x, pa.list_(pa.float64()))], names=["toxic", "x"])

    rows = map_texts(texts, work, "toxic int, x array<double>").toArrow()
    y = rows["toxic"].to_numpy().astype(float)
    share = np.where(y == 1, sizes[1] / used[1], sizes[0] / used[0])
    return Model(weights, _fit(np.array(rows["x"].to_pylist()).reshape(-1, FEATURES), y, share))


def score(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, score) for every row, from 0 to 1; only the text counts. Null and empty texts get the score of
    a text without any match; repeated rows stay repeated."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matches = Matches(Trie(model.weights))
        for batch in batches:
            x = np.array([features(t, matches) for t in batch["text"].to_pylist()]).reshape(-1, FEATURES)
            p = 1 / (1 + np.exp(-np.clip(x @ model.coefficients, -30, 30)))
            yield pa.record_batch([batch["doc_id"], pa.array(p)], names=["doc_id", "score"])

    return map_texts(id_and_text(docs, id_col, text_col), work, "doc_id long, score double")
