"""Texts that once stopped a job, and the stages of the corpus pipeline. All texts are made up."""

import base64
import gzip
import os
import random
import time
import tracemalloc
import zlib
from array import array

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from shoplens.llm import licences, packing, secret_scan, shingle_join, toxicity, word_bpe
from shoplens.llm.text import map_texts, runs
from shoplens.sources import run_folder
from tests.llm.test_text_operators import path, prose

SPACES = packing.LONG_SPACE


@pytest.mark.parametrize("text", [
    " " * 1_000_000 + "x", "a" + "\n" * SPACES + "b", "a" + " " * SPACES, " " * SPACES + "<|endoftext|>" + " " * (SPACES + 1) + "\tb", "x" * 1_000_000])
def test_packing_encodes_long_runs_like_the_library(text):
    ids = packing.WordIds(path("byte_bpe_50k.json")).of_text(text)
    assert ids == array("I", Tokenizer.from_file(path("byte_bpe_50k.json")).encode(text, add_special_tokens=False).ids).tobytes()


def test_long_words_are_merged_exactly_and_in_time(spark):
    rng = random.Random(6)
    words = ["".join(rng.choice(letters) for _ in range(n)) for letters in ("acgt", "ab", "étranger") for n in (99, 101, 3000)]
    texts = [*words, " ".join(words), "".join(rng.choice("acgt") for _ in range(1_000_000)), "\t\v a \r\n b\f ", "   "]
    codec = Tokenizer.from_file(path("word_bpe_49k.json"))
    start = time.monotonic()
    rows = word_bpe.encode(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), path("word_bpe_49k.json")).collect()
    assert time.monotonic() - start < 120
    for row in rows:
        ids = codec.encode(texts[row.doc_id], add_special_tokens=False).ids
        assert (row.token_ids, row.decoded) == (" ".join(map(str, ids)), codec.decode(ids, skip_special_tokens=False))


def test_a_star_inside_a_word_is_a_letter():
    trie = toxicity.Trie({"brute*": 2.0, "scum": 3.0, "sc*m": 1.0})
    assert (trie.exact("brute*x"), trie.exact("brutes"), trie.exact("sc*m"), trie.exact("sc*")) == (2.0, 2.0, 1.0, 0.0)
    assert trie.near("s*um") == 3.0 and trie.near("brute*x") == 0.0


def test_wrapped_secrets_after_a_path_or_name():
    """The credentials are invented for the test."""
    secret = b"password=hunter2hunter2"
    for data in (secret, gzip.compress(secret), zlib.compress(secret), gzip.compress(gzip.compress(secret))):
        wrapped = base64.b64encode(data).decode()
        for before in ("", "https://example.com/r/", "x/", "id_", "ab/", "abc/"):
            assert [f[0] for f in secret_scan.findings(f"see {before}{wrapped} there")] == ["assign"], before
            assert wrapped not in secret_scan.hide(f"see {before}{wrapped} there")


def test_data_that_grows_when_unpacked_is_scanned_in_windows():
    """The credential is invented for the test and lies behind 60 MB of zeros."""
    text = base64.b64encode(gzip.compress(b"0 " * 30_000_000 + b"password=hunter2hunter2 " + b"0 " * 1000)).decode()
    tracemalloc.start()
    assert [f[0] for f in secret_scan.findings(text)] == ["assign"]
    assert tracemalloc.get_traced_memory()[1] < 30_000_000
    tracemalloc.stop()


def test_very_many_licence_notices_take_time_in_proportion():
    notices = [licences.SENTENCES[k] for k in ("mit.grant", "mit.notice")]
    start = time.monotonic()
    assert [m[0] for m in licences.match(". ".join(notices * 3000))] == ["MIT"] * 3000
    assert time.monotonic() - start < 20


def test_a_large_group_is_returned_once(spark):
    texts = [prose(1, 60) + f" end{i}" for i in range(60)] + [prose(2, 60)]
    got = shingle_join.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in got} == {i: 0 for i in range(60)} | {60: 60}


def test_near_copies_leave_few_rows_however_many_signatures_they_share():
    """Each of 60 signatures is missing from another one of 60 documents."""
    rows = np.array([(k, doc) for k in range(60) for doc in range(60) if doc != k])
    batch = pa.record_batch([pa.array(rows[:, 0]), pa.array(rows[:, 1])], names=["signature", "doc_id"])
    pairs = {(r["large"], r["a"], r["b"]) for b in shingle_join._meet(iter([batch])) for r in b.to_pylist()}
    assert pairs == {(True, 0, k) for k in range(1, 60)} | {(True, 1, k) for k in range(2, 60)}


def test_texts_of_large_groups_link_to_others_than_the_first(spark):
    """All texts share their first half with document 0; the second halves make two further groups."""
    half, others = prose(5, 60), [prose(k, 60) for k in (6, 7)]
    texts = [half] + [f"{half} {others[k % 2]} end{k}" for k in range(80)]
    got = shingle_join.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in got} == {0: 0} | {k + 1: 1 + k % 2 for k in range(80)}


class OneTask:
    """Stands for a table of which one task gets all batches; a step returns its own batches at once."""

    def __init__(self, *batches):
        self.batches = batches

    def repartition(self, *_):
        return self

    sortWithinPartitions = repartition

    def mapInArrow(self, work, schema):
        return list(work(iter(self.batches)))


def test_tasks_give_back_what_arrow_keeps(monkeypatch):
    given, pool = [], pa.default_memory_pool()
    monkeypatch.setattr(pa, "default_memory_pool", lambda: type("Pool", (), {"release_unused": lambda _: given.append(pool.release_unused())})())
    batch = pa.record_batch([pa.array([1, 2]), pa.array(["a", "b"])], names=["doc_id", "text"])
    assert map_texts(OneTask(batch), lambda batches: batches, "doc_id long, text string") == [batch]
    assert len(given) == 1 and len(list(runs(iter([batch]), "doc_id"))) == 2 and len(given) == 2


def test_every_document_of_the_pipeline_is_accounted_for(spark):
    """Missing and repeated ids cost no text; of near copies one stays; later stages keep all they get."""
    good = [prose(i, 120) for i in range(8)]
    rows = [(1, good[0]), (1, good[1]), (2, good[2]), (2, good[2]), (None, good[3]), (None, good[4]), (3, good[5]), (4, good[5] + " end"), (5, "too short"),
            (6, good[6] + " password=hunter2hunter2"), (7, good[7])]
    docs = spark.createDataFrame([(i, t, "en", "web", len(t)) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    expected = [{t for _, t in rows if t != "too short"}, {*good[:6], rows[9][1], good[7]}]
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        folder = run_folder(spark, "stage")
        stage(spark, docs, "").write.parquet(folder)
        columns, docs = docs.columns, spark.read.parquet(folder)
        texts = [r.text for r in docs.collect()]
        assert docs.columns == columns, name
        if number < 2:
            assert set(texts) == expected[number], name
        assert len(texts) == (10 if number == 0 else 8), name
    assert not any("hunter2" in t for t in texts)
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, "")
    assert packed.select("doc_id").distinct().count() == 6 and os.environ["TOKENIZER_DIR"]
