"""Exact copies, the filter audit and vector codes against brute force. All texts and vectors are made up."""

import hashlib
import random
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplens.llm import ball_trees, exact_copies, filter_audit, groups, vector_codes

DOCS = "doc_id long, text string, lang string, row string, recipe string, group_size int"


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefghiklmnoprstu") for _ in range(rng.randint(2, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def odd(spark):
    """Copies, near copies, null and empty texts, repeated and missing ids, a text of 6 MB, and clashing column names."""
    long = prose(1, 3000)
    rows = [(1, long, "en"), (2, long, "fr"), (3, long + " ", "en"), (4, None, "en"), (5, "", None), (5, "", None), (None, "alone", "en"),
            (None, long, "en"), (6, "alone", ""), (7, "x" * 6_000_000, "en"), (8, "x" * 6_000_000, "en"), (9, "ALONE # " * 300, "de")]
    rows += [(100 + i, "the same for all", "en") for i in range(50)]
    return spark.createDataFrame([(*r, "x", "x", 1) for r in rows], DOCS)


def weak_at_first(chunk, seed):
    return exact_copies.fingerprint(F.substring(chunk, 1, 20) if seed == 0 else chunk, seed)


@pytest.mark.parametrize("identify", [exact_copies.fingerprint, weak_at_first])
def test_one_row_of_equal_texts_is_kept(odd, identify):
    got = exact_copies.find_copies(odd, identify=identify).collect()
    texts = defaultdict(list)
    for row in odd.collect():
        texts[hashlib.sha256((row.text or "").encode()).hexdigest()].append(row.doc_id)
    assert len(got) == odd.count()
    for digest, ids in texts.items():
        own = [r for r in got if r.text_sha256 == digest]
        keep = max((i for i in ids if i is not None), default=None)
        assert {(r.keep_id, r.group_size) for r in own} == {(keep, len(ids))}
        assert [r.doc_id for r in own if r.kept] == [keep]


def test_chunks_of_different_texts_are_told_apart(odd):
    assert exact_copies.verified_seed(odd, weak_at_first) == 1
    assert exact_copies.find_copies(odd.limit(0)).count() == 0


def test_chunks_give_the_text_back_and_meet_again_after_an_insertion(spark):
    text = prose(2, 4000)
    changed = text[:5000] + " inserted" + text[5000:]
    both = spark.createDataFrame([(text,), (changed,)], "text string").select(exact_copies.chunks(F.col("text")).alias("c")).collect()
    first, second = both[0].c, both[1].c
    assert "".join(first) == text and "".join(second) == changed
    assert len(set(first) - set(second)) <= 2


def test_groups_reach_all_their_rows_once(spark):
    rows = spark.range(5000).select("id", F.when(F.col("id") < 2000, -1).otherwise(F.col("id") % 1500).alias("k"))
    sizes = rows.groupBy("k").agg(F.count(F.lit(1)).alias("group_size"))
    got = groups.attach(rows, sizes, ["k"]).collect()
    expected = Counter(r.k for r in got)
    assert sorted(r.id for r in got) == list(range(5000)) and all(r.group_size == expected[r.k] for r in got)


def test_audit_equals_a_run_of_every_order(spark, odd):
    labels = spark.createDataFrame([(1, 1, 0), (2, 1, 1), (2, 0, 0), (9, 0, 1), (None, 1, 1)], "doc_id long, quality int, toxic int")
    rows = filter_audit.judged(odd, labels)
    docs = [(r.part, {f for b, f in enumerate("ABCDE") if r.failed >> b & 1}, r.good, r.toxic) for r in rows.collect()]
    # by hand: document 2 repeats 1 and 8 repeats 7; row 5 stands twice, after 4; 49 of the 50 equal texts repeat the first
    assert sum("E" in failed for _, failed, _, _ in docs) == 1 + 1 + 2 + 49
    assert ("de", {"B", "C", "D"}, 0, 1) in docs and ("fr", {"E"}, 1, 1) in docs and len(docs) == odd.count()
    got = {(r.part, r.filter_order, r.step): r for r in filter_audit.audit(rows).collect()}
    parts = {d[0] for d in docs}
    assert len(got) == 600 * len(parts)
    shapley = Counter()
    for part in parts:
        for order in permutations("ABCDE"):
            left = [d for d in docs if d[0] == part]
            for step, name in enumerate(order, 1):
                gone = [d for d in left if name in d[1]]
                left = [d for d in left if name not in d[1]]
                row = got[part, "".join(order), step]
                fails = sum(name in d[1] for d in docs if d[0] == part)
                unique = sum({name} == d[1] for d in docs if d[0] == part)
                assert (row.kept, row.removed, row.redundant, row.unique_fails) == (len(left), len(gone), fails - len(gone), unique)
                assert (row.good_lost, row.toxic_lost) == (sum(d[2] for d in gone), sum(d[3] for d in gone))
                shapley[part, name] += len(gone)
    assert all(r.shapley == shapley[part, order[step - 1]] for (part, order, step), r in got.items())
    assert filter_audit.audit(rows.limit(0)).count() == 0


@pytest.mark.parametrize("spread, width", [(2, 2), (300, 8), (30_000, 3)])
def test_trees_find_the_nearest_entry(spread, width):
    rng = np.random.default_rng(spread)
    rows = (rng.normal(size=(9, width))[rng.integers(0, 9, 3000)] * 4 * spread + rng.normal(size=(3000, width)) * spread).astype(np.int64)
    entries = np.concatenate([rows[:12], rows[3:5]])
    tree = ball_trees.build(rows)
    owner, sums, counts = ball_trees.nearest(tree, entries)
    expected = ((rows[:, None] - entries) ** 2).sum(axis=2).argmin(axis=1)
    assert (owner[tree.row_points] == expected).all()
    assert all((sums[e] == rows[expected == e].sum(axis=0)).all() and counts[e] == (expected == e).sum() for e in range(len(entries)))


def test_codes_equal_plain_rounds(spark, monkeypatch):
    monkeypatch.setattr(vector_codes, "BLOCK", 100)
    rng = np.random.default_rng(5)
    vectors = np.concatenate([rng.normal(size=(400, 16)), np.repeat(rng.normal(size=(1, 16)), 200, axis=0)])
    rows = [(i, v.tolist(), [1, 2, None][i % 3]) for i, v in enumerate(vectors)]
    bad = [None, [], [1.0] * 15 + [None], [1.0] * 15 + [float("nan")], [1.0] * 15 + [float("inf")], [1e30] * 16, [1.0] * 8]
    frame = spark.createDataFrame(rows + [(900 + i, v, 1) for i, v in enumerate(bad)], "vec_id long, embedding array<double>, label int")
    codes, books = vector_codes.compress(frame.repartition(3))
    whole = np.floor(vectors * 4096).astype(np.int64)
    errors, expected = np.zeros(len(whole), int), []
    for part, book in zip(np.split(whole, 8, axis=1), books):
        entries = part[:16].copy()
        for _ in range(6):
            owner = ((part[:, None] - entries) ** 2).sum(axis=2).argmin(axis=1)
            entries = np.array([part[owner == e].sum(axis=0) // (owner == e).sum() if (owner == e).any() else entries[e] for e in range(16)])
        assert (entries == book).all()
        distance = ((part[:, None] - entries) ** 2).sum(axis=2)
        errors += distance.min(axis=1)
        expected.append(distance.argmin(axis=1))
    got = {r.vec_id: r for r in codes.collect()}
    assert set(got) == set(range(600))
    by_label = {k: sum(int(errors[i]) for i in range(600) if i % 3 == k) for k in range(3)}
    for i, row in got.items():
        assert (row.code, row.error, row.label_error) == ("".join(f"{e[i]:02x}" for e in expected), errors[i], by_label[i % 3])


def test_codes_of_few_or_no_vectors(spark):
    frame = spark.createDataFrame([(1, [0.5] * 8, None), (2, [0.25] * 8, None), (2, [0.25] * 8, None)], "vec_id long, embedding array<float>, label int")
    codes, books = vector_codes.compress(frame)
    assert books.shape == (8, 3, 1) and [r.error for r in codes.collect()] == [0, 0, 0]
    codes, books = vector_codes.compress(frame.limit(0))
    assert codes.count() == 0 and vector_codes.numbers(books) == ""
