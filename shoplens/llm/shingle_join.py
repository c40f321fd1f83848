"""Near duplicates by the Jaccard similarity of their five-word shingles, without missing a link.

Two sets that are similar enough differ in few shingles. Shingles are hashed into segments whose number depends on
a set's size band; with more non-empty segments than possible differences, one segment must be equal in both
sets. Shingles that very many texts hold go to segments of their own, which come last and are compared with one
shingle missing on either side: such a segment absorbs two differences. A document therefore leaves signatures
of only as many segments as its greatest number of differences asks for. Candidates that share a signature are
compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.components import connected_components
from shoplens.llm.text import SMALL_SLICE, id_and_text, map_texts, mix, runs, shingle_hashes, word_hashes
from shoplens.sources.writers import run_folder

WORDS = 5
#: Below sets of this size every shingle is a segment.
SMALL = 128
#: A shingle is common if at least so many texts hold it; the most common ones are kept, up to a fixed number.
COMMON_TEXTS, COMMON = 64, 1 << 20
#: Signatures with more documents than this compare all with the first, and the others only where that leaves
#: different components.
LARGE = 32


def shingles(text: bytes) -> np.ndarray:
    """The set of a text, sorted."""
    return np.unique(shingle_hashes(word_hashes(text), WORDS))


def similar(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether intersection / union is at least 0.75; empty sets are similar to nothing."""
    if not len(a) or not len(b) or 4 * min(len(a), len(b)) < 3 * max(len(a), len(b)):
        return False
    both = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * both >= 75 * (len(a) + len(b) - both)


def differences(a: int, b: int) -> int:
    """The most shingles in which similar sets of these sizes can differ."""
    return (a + b) // 7


def signatures(tokens: np.ndarray, common: np.ndarray) -> np.ndarray:
    """Signatures of a set in the band of its size and, where a smaller partner may lie below, in that one too."""
    n = len(tokens)
    if not n:
        return tokens
    own = n.bit_length() - 1
    bands = [(own, differences(n, 4 * n // 3))]
    if own and 3 * n < 4 << own:
        bands.append((own - 1, differences(n, (1 << own) - 1)))
    place = np.searchsorted(common, tokens)
    is_common = common[np.minimum(place, len(common) - 1)] == tokens if len(common) else np.zeros(n, bool)
    spread, out = mix(tokens + np.uint64(1)), []
    for band, most in bands:
        if 1 << band < SMALL:
            segment = spread >> np.uint64(1)
        else:
            segment = np.where(is_common, spread % np.uint64(1 << band >> 1), spread % np.uint64(1 << band))
        segment = segment | is_common.astype(np.uint64) << np.uint64(63)
        order = np.argsort(segment)
        segment, values = segment[order], tokens[order]
        first = np.flatnonzero(np.concatenate([[True], segment[1:] != segment[:-1]]))
        sizes = np.diff(np.append(first, n))
        one_off = (segment[first] >> np.uint64(63) == 1) & (sizes > 1)
        used = int(np.searchsorted(np.cumsum(1 + one_off), most + 1)) + 1
        names = mix(segment[first] ^ np.uint64(band) << np.uint64(56))
        sums = np.add.reduceat(values, first)
        out.append(mix(sums[:used] ^ names[:used]))
        less = np.repeat(one_off & (np.arange(len(first)) < used), sizes)
        out.append(mix((np.repeat(sums, sizes) - values)[less] ^ np.repeat(names, sizes)[less]))
    return np.concatenate(out)


def parity(tokens: np.ndarray) -> bytes:
    """A bit per hash value, turned over by each shingle that has it. Two sets differ in at least as many
    shingles as their bits do."""
    bits = 64 << max(0, (4 * len(tokens) - 1).bit_length() - 6)
    flips = np.bincount((mix(tokens) % np.uint64(bits)).astype(np.int64), minlength=bits) & 1
    return np.packbits(flips.astype(np.uint8)).tobytes()


def fold(bits: np.ndarray, size: int) -> np.ndarray:
    """Parity bits as if they had been made with fewer bits."""
    while len(bits) > size:
        bits = bits[: len(bits) // 2] ^ bits[len(bits) // 2 :]
    return bits


def _profiles(texts: DataFrame) -> DataFrame:
    """A row for each text: doc_id, the size n of its set, a number (same) that only equal sets share, and the parity
    bits. Rows without these count the shingles (token) that more than three texts of a slice hold."""
    names = ["doc_id", "n", "same", "bits", "token", "texts"]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingles(t) for t in batch["text"].cast(pa.binary()).to_pylist()]
            same = mix(np.array([mix(s).sum(dtype=np.uint64) for s in sets], np.uint64)).view(np.int64)
            none = pa.nulls(len(sets), pa.int64())
            yield pa.record_batch([batch["doc_id"], pa.array([len(s) for s in sets], pa.int64()), pa.array(same), pa.array([parity(s) for s in sets], pa.binary()), none, none], names=names)
            found, n = np.unique(np.concatenate(sets), return_counts=True)
            found, n = found[n > 3].view(np.int64), n[n > 3]
            none = pa.nulls(len(found), pa.int64())
            yield pa.record_batch([none, none, none, pa.nulls(len(found), pa.binary()), pa.array(found), pa.array(n)], names=names)

    return map_texts(texts, work, "doc_id long, n long, same long, bits binary, token long, texts long", SMALL_SLICE)


def _common(profiles: DataFrame) -> np.ndarray:
    """The shingles that most texts hold, sorted; at most ``COMMON``. They only steer the work: any choice gives
    the same links, so those that are rare in each slice of a task need not be counted."""
    counts = profiles.where("token is not null").groupBy("token").agg(F.sum("texts").alias("n")).where(F.col("n") >= COMMON_TEXTS)
    return np.sort(counts.orderBy(F.desc("n"), "token").limit(COMMON).select("token").toArrow()["token"].to_numpy().view(np.uint64))


def _signature_rows(texts: DataFrame, common: np.ndarray) -> DataFrame:
    """(signature, doc_id); of equal sets in a task only the first leaves any."""
    shared = texts.sparkSession.sparkContext.broadcast(common)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[bytes] = set()
        for batch in batches:
            ids, found = [], []
            for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"].cast(pa.binary()).to_pylist()):
                tokens = shingles(text)
                key = tokens[:2].tobytes() + tokens[-2:].tobytes() + mix(tokens).sum(dtype=np.uint64).tobytes()
                if key not in seen:
                    seen.add(key)
                    found.append(signatures(tokens, shared.value))
                    ids.append(np.full(len(found[-1]), doc, np.int64))
            if found:
                yield pa.record_batch([pa.array(np.concatenate(found).view(np.int64)), pa.array(np.concatenate(ids))], names=["signature", "doc_id"])

    return map_texts(texts, work, "signature long, doc_id long", SMALL_SLICE)


def _meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of documents with a common signature; of large groups only those with the first document (large = true).
    Near copies have many signatures in common, which make the same group again and again: a task returns it once."""
    known: set[int] = set()
    for table in runs(batches, "signature"):
        keys, docs = table["signature"].to_numpy(), table["doc_id"].to_numpy()
        first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        sizes = np.diff(np.append(first, len(keys)))
        a, b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for size in np.unique(sizes[(sizes > 1) & (sizes <= LARGE)]):
            members = docs[first[sizes == size][:, None] + np.arange(size)]
            i, j = np.triu_indices(size, 1)
            a.append(members[:, i].ravel())
            b.append(members[:, j].ravel())
        stars = [(np.zeros(0, np.int64),) * 2]
        for begin, size in zip(first[sizes > LARGE], sizes[sizes > LARGE]):
            members = docs[begin : begin + size]
            name = xxhash.xxh3_64_intdigest(members.tobytes())
            if name not in known:
                known.add(name)
                stars.append((np.full(size - 1, members[0]), members[1:]))
        for is_large, pairs in ((False, np.stack([np.concatenate(a), np.concatenate(b)])), (True, np.concatenate([np.stack(s) for s in stars], axis=1))):
            x, y = np.unique(np.sort(pairs, axis=0)[:, pairs[0] != pairs[1]], axis=1)
            if len(x):
                yield pa.record_batch([pa.array(np.full(len(x), is_large)), pa.array(x), pa.array(y)], names=["large", "a", "b"])


def _representatives(pairs: DataFrame, profiles: DataFrame) -> DataFrame:
    """(large, a, b, fit): pairs with the first document of each set in place of its copies; ``fit`` tells whether the
    sizes of the sets allow a link."""
    size = lambda c: profiles.select(F.col("doc_id").alias(c), F.col("first").alias(f"{c}_first"), F.col("n").alias(f"{c}_n"))
    rows = pairs.join(size("a"), "a").join(size("b"), "b").where("a_first != b_first")
    fit = F.expr("4 * least(a_n, b_n) >= 3 * greatest(a_n, b_n)")
    return rows.select("large", F.col("a_first").alias("a"), F.col("b_first").alias("b"), fit.alias("fit")).where("large or fit").distinct()


def _near(pairs: DataFrame, profiles: DataFrame) -> DataFrame:
    """Pairs (a, b) of representatives that their sizes and parity bits don't rule out."""
    fit = pairs.where("fit").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    side = lambda c: profiles.select(F.col("doc_id").alias(c), F.col("n").alias(f"{c}_n"), F.col("bits").alias(f"{c}_bits"))
    rows = fit.join(side("a"), "a").join(side("b"), "b")

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for n, m, x, y in zip(*(batch[c].to_pylist() for c in ("a_n", "b_n", "a_bits", "b_bits"))):
                size = min(len(x), len(y))
                off = fold(np.frombuffer(x, np.uint8), size) ^ fold(np.frombuffer(y, np.uint8), size)
                keep.append(int(np.bitwise_count(off).sum()) <= differences(n, m))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return rows.select("a", "b", "a_n", "b_n", "a_bits", "b_bits").mapInArrow(work, "a long, b long")


def _verify(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs whose texts are similar. A document with many partners is compared in several tasks."""
    parts = pairs.groupBy("a").agg(F.ceil(F.count("*") / 500).alias("parts"))
    dealt = pairs.join(parts, "a").withColumn("part", F.pmod(F.xxhash64("b"), F.col("parts")))
    sides = dealt.select("a", "part", F.col("b").alias("doc_id")).unionAll(dealt.select("a", "part", F.col("a").alias("doc_id")).distinct())

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        head, tokens = None, None
        for batch in batches:
            a, b = [], []
            for first, doc, text in zip(batch["a"].to_pylist(), batch["doc_id"].to_pylist(), batch["text"].cast(pa.binary()).to_pylist()):
                if first == doc:
                    head, tokens = first, shingles(text)
                elif head == first and similar(tokens, shingles(text)):
                    a.append(first)
                    b.append(doc)
            yield pa.record_batch([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    rows = texts.join(sides, "doc_id").repartition("a", "part").sortWithinPartitions("a", "part", F.col("doc_id") != F.col("a"))
    return rows.select("a", "doc_id", "text").mapInArrow(work, "a long, b long")


def _across(groups: DataFrame, labels: DataFrame, profiles: DataFrame) -> DataFrame:
    """Pairs of large groups (signature, node) whose documents are still in different components."""
    rows = groups.join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))
    mixed = rows.groupBy("signature").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high").select("signature")
    own = profiles.select(F.col("doc_id").alias("node"), "n", "bits")
    rows = rows.join(mixed, "signature").join(own, "node").repartition("signature").sortWithinPartitions("signature", "component")

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in runs(batches, "signature"):
            keys, out = table["signature"].to_numpy(), []
            node, component, n, bits = (table[c].to_numpy() for c in ("node", "component", "n", "bits"))
            starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
            for begin, end in zip(starts, [*starts[1:], len(keys)]):
                size = min(map(len, bits[begin:end]))
                folded = np.stack([fold(np.frombuffer(x, np.uint8), size) for x in bits[begin:end]])
                folded = folded.view(np.uint64)
                for i in range(1, end - begin):
                    before = int(np.searchsorted(component[begin:end], component[begin + i]))
                    off = np.bitwise_count(folded[:before] ^ folded[i]).sum(1)
                    near = np.flatnonzero(off <= (n[begin : begin + before] + n[begin + i]) // 7)
                    out += [(int(node[begin + i]), int(node[begin + k])) for k in near]
            a, b = zip(*set(out)) if out else ((), ())
            yield pa.record_batch([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    return rows.select("signature", "node", "component", "n", "bits").mapInArrow(work, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_shingles, component_id) for each id: the size of its set and the smallest id that links lead to.

    Two documents link if their sets of five-word shingles, words lower-cased in A-Z, share at least 0.75 of
    their union. A text of fewer words is one shingle; null, empty and blank texts have none and link with
    nothing. Rows that repeat an id count once, with the greatest text; rows without an id are left out.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "shingles")
    texts = id_and_text(docs, id_col, text_col).where("doc_id is not null")
    _profiles(texts).write.parquet(f"{folder}/profiles")
    profiles = spark.read.parquet(f"{folder}/profiles")
    if profiles.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").head(1):
        texts = texts.groupBy("doc_id").agg(F.max("text").alias("text"))
        _profiles(texts).write.parquet(f"{folder}/profiles-of-ids")
        profiles = spark.read.parquet(f"{folder}/profiles-of-ids")
    common = _common(profiles)
    profiles = profiles.where("doc_id is not null")
    firsts = profiles.where("n > 0").groupBy("same", "n").agg(F.min("doc_id").alias("first"))
    profiles = profiles.join(firsts, ["same", "n"], "left").select("doc_id", "n", F.coalesce("first", "doc_id").alias("first"), "bits").checkpoint()

    met = _signature_rows(texts, common).repartition("signature").sortWithinPartitions("signature", "doc_id").mapInArrow(_meet, "large boolean, a long, b long")
    met.write.parquet(f"{folder}/met")
    met = spark.read.parquet(f"{folder}/met")
    pairs = _representatives(met.distinct(), profiles).checkpoint()
    near = _near(pairs, profiles).checkpoint()
    # Large groups with the same first document are one group from here on: near copies make very many that hardly differ.
    groups = pairs.where("large").select(F.col("a").alias("signature"), F.explode(F.array("a", "b")).alias("node")).distinct()
    # only texts that may be compared are stored and shuffled again
    asked = near.select(F.col("a").alias("doc_id")).unionAll(near.select("b")).unionAll(groups.select("node")).distinct()
    texts.join(asked, "doc_id", "left_semi").write.option("compression", "zstd").parquet(f"{folder}/candidates")
    texts = spark.read.parquet(f"{folder}/candidates")

    links = _verify(near, texts).checkpoint()
    labels = connected_components(links)
    more = _across(groups, labels, profiles).checkpoint()
    if more.head(1):
        labels = connected_components(links.unionAll(_verify(more, texts)).checkpoint())
    labels = labels.withColumnRenamed("node", "first")
    return profiles.join(labels, "first", "left").select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "first").alias("component_id"))
