"""Shared helpers of the text operators: Arrow batches in and out of tasks, words and their hashes."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bytes of text that a task handles at once; a longer text is a slice of its own.
SLICE_BYTES = 8_000_000
#: The same for work that keeps several numbers for each word of a slice.
SMALL_SLICE = 4_000_000


def id_and_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The two columns that the operators read, a null text as an empty one. Other columns of ``docs`` stay out."""
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that the texts of each slice hold about ``size`` bytes."""
    for batch in batches:
        if not batch.num_rows:
            continue
        texts = batch.column(batch.schema.get_field_index(column))
        sizes = np.cumsum([0 if n is None else n for n in pc.binary_length(texts).to_pylist()])
        begin = 0
        while begin < batch.num_rows:
            before = sizes[begin - 1] if begin else 0
            end = max(begin + 1, int(np.searchsorted(sizes, before + size, side="right")))
            yield batch.slice(begin, end - begin)
            begin = end


def map_texts(docs: DataFrame, work: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str, size: int = SLICE_BYTES) -> DataFrame:
    """Run ``work`` over slices of (doc_id, text) in every task; ``size`` is smaller where a word takes much memory."""

    def sliced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from work(slices(batches, size=size))
        release()

    return docs.mapInArrow(sliced, schema)


def release() -> None:
    """Give back the memory that Arrow and the C library keep for later. Spark uses a Python worker again for other tasks and lets some
    stand idle; each would otherwise hold what its largest task had needed."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def runs(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Rows sorted by ``key``, cut so that no key is split over two tables."""
    kept: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch[key].to_numpy()
        if not len(keys):
            continue
        last = int(np.searchsorted(keys, keys[-1]))
        if last or kept and kept[-1][key][-1].as_py() != keys[0]:
            if last == 0:
                yield pa.Table.from_batches(kept)
                kept = []
            else:
                yield pa.Table.from_batches([*kept, batch.slice(0, last)])
                kept = []
        kept.append(batch.slice(last))
    if kept:
        yield pa.Table.from_batches(kept)
        kept = []
    release()


def word_hashes(text: bytes) -> np.ndarray:
    """64-bit hashes of the words of a UTF-8 text, A-Z lower-cased; words end at ASCII white space."""
    words = text.lower().split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers (the finaliser of splitmix64, a bijection)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of ``size`` words, in order; fewer words give one run, no word none."""
    if not len(words):
        return words
    size = min(size, len(words))
    out = np.zeros(len(words) - size + 1, np.uint64)
    for k in range(size):
        out = mix(out + words[k : k + len(out)] + np.uint64(0x9E3779B97F4A7C15))
    return out


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often ``body`` names it."""
    return F.element_at(F.transform(F.array(value), body), 1)
