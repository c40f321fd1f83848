"""Operators on texts against brute force, the tokenizers library and exact round trips. All texts are made up."""

import os
import random
import re
import zlib
from array import array

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shoplens.llm import licences, packing, quality_rules, secret_scan, shingle_join, toxicity, vector_search, word_bpe

SCHEMA = "doc_id long, text string, lang string, failures string"
WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def prose(seed, n=80):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefghiklmnoprstu") for _ in range(rng.randint(2, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def odd(spark):
    """Nulls, empty and blank texts, copies, a repeated row, a long text, and a column whose name operators use too."""
    base = prose(1)
    rows = [(1, base, "en", "x"), (2, base, "en", None), (3, base + " one more", None, "x"), (4, None, "en", "x"), (5, "", "en", "x"),
            (6, " \n\t ", "en", "x"), (7, "Σ one  two\n\n", "en", "x"), (7, "Σ one  two\n\n", "en", "x"), (None, prose(2), "en", "x"),
            (8, "go " * 3000, "en", "x"), (9, prose(3, 4000) + " " + base, "en", "x"), (10, "the the the the", "en", "x")]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture()
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_quality_measurements_equal_a_count_by_hand(odd, empty):
    for row in odd.join(quality_rules.ledger(odd).withColumnRenamed("failures", "bits"), "doc_id").collect():
        words = WORDS.findall(row.text or "")
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        again = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)} if len(words) < 500 else None
        assert (row.measurements.n_words, row.measurements.word_chars) == (len(words), sum(map(len, words)))
        assert again is None or row.measurements.n_repeat_words == len(again)
        assert bool(row.bits & 1) == (len(words) < 50)
    kept = quality_rules.keep_good(odd)
    assert kept.columns == odd.columns and {r.doc_id for r in kept.collect()} == {1, 2, 3, None, 9}
    assert {r.rule: r.failed for r in quality_rules.ablations(quality_rules.ledger(odd), "base").collect()}["few_words"] == 6
    assert quality_rules.keep_good(empty).count() == 0


def test_packing_keeps_every_token_once(odd, empty):
    codec = Tokenizer.from_file(path("byte_bpe_50k.json"))
    pieces = packing.pack(odd.where("doc_id is not null").dropDuplicates(["doc_id"]), path("byte_bpe_50k.json"), capacity=256).collect()
    texts = {r.doc_id: r.text or "" for r in odd.collect()}
    for doc in {p.doc_id for p in pieces}:
        own = sorted((p for p in pieces if p.doc_id == doc), key=lambda p: p.start)
        assert b"".join(p.token_ids for p in own) == array("I", [*codec.encode(texts[doc], add_special_tokens=False).ids, 1]).tobytes()
        assert [p.start for p in own] == list(np.cumsum([0, *(p.length for p in own)])[:-1])
    for sequence in {p.sequence_id for p in pieces}:
        own = sorted((p for p in pieces if p.sequence_id == sequence), key=lambda p: p.offset)
        assert [p.offset for p in own] == list(np.cumsum([0, *(p.length for p in own)])[:-1])
        assert sum(p.length for p in own) <= 256
    assert packing.pack(empty, path("byte_bpe_50k.json")).count() == 0


def test_bpe_equals_the_library(odd, empty):
    codec = Tokenizer.from_file(path("word_bpe_49k.json"))
    for row, text in zip(word_bpe.encode(odd, path("word_bpe_49k.json")).collect(), [r.text or "" for r in odd.collect()]):
        ids = codec.encode(text, add_special_tokens=False).ids
        assert (row.token_ids, row.decoded) == (" ".join(map(str, ids)), codec.decode(ids, skip_special_tokens=False))
    assert word_bpe.encode(empty, path("word_bpe_49k.json")).count() == 0


def test_secrets_are_found_in_plain_sight_and_wrapped(odd, empty):
    """The credentials are invented for the test."""
    import base64
    import gzip
    from urllib.parse import quote

    secret = "password=hunter2hunter2"
    assert secret_scan.findings(f"é {secret}") == [("assign", 2, 25, 0)]
    assert secret_scan.findings("token=abc token=abcdef") == [("assign", 10, 22, 0)]
    for wrapped in (quote(quote(secret, safe="")), base64.b64encode(gzip.compress(secret.encode())).decode()):
        text = f"see {wrapped} there"
        (kind, start, end, depth), = secret_scan.findings(text)
        assert kind == "assign" and 4 <= start < end <= 4 + len(wrapped) and depth > 0
        assert "hunter2" not in secret_scan.hide(text)
        assert [f[1] >= len(wrapped) for f in secret_scan.findings(f"{wrapped} {wrapped}")] == [False, True]
    assert secret_scan.find_secrets(odd).where(F.size("findings") > 0).count() == 0
    assert odd.select(secret_scan.redact(F.col("text")).alias("t")).where("t is null").count() == 1
    assert secret_scan.find_secrets(empty).count() == 0


def test_short_broken_and_partly_readable_layers_are_scanned():
    """The credentials are invented for the test, and so is the damage to the data around them."""
    import base64
    import gzip

    short = base64.b64encode(b"token=hunter2").decode()
    assert secret_scan.findings(f"see {short} there") == [("assign", 4, 4 + len(short), 1)]
    noise = random.Random(5).randbytes(150).hex(" ").encode()
    for data in (noise + b"\npassword=hunter2hunter2", gzip.compress(noise + b" password=hunter2hunter2 ")):
        for width in (76, 64, 10):
            letters = base64.b64encode(data).decode()
            for gap in ("\n", "\r\n", "\n    "):
                lines = gap.join(letters[k : k + width] for k in range(0, len(letters), width))
                for text in (f"some words\n{lines}\n\nmore words", f"data: {lines}"):
                    assert [f[0] for f in secret_scan.findings(text)] == ["assign"]
                    assert secret_scan.hide(text).replace(secret_scan.MARK, "").strip() in ("some words\n\n\nmore words", "data:")
    for data in (b"\x00\x01password=hunter2hunter2\x00", b"\xff\xfe password=hunter2hunter2 \xe9"):
        escaped = "".join(f"%{b:02X}" for b in data)
        for wrapped in (base64.b64encode(data).decode(), escaped):
            assert [f[0] for f in secret_scan.findings(f"see {wrapped} there")] == ["assign"]
    cut = gzip.compress(noise + b" password=hunter2hunter2 " + noise)[:-12] + b"broken off"
    assert [f[0] for f in secret_scan.findings(base64.b64encode(cut).decode())] == ["assign"]


def test_licences_need_their_sentences_in_order(odd, empty):
    notice = "Some heading\nLicensed under the Apache License, Version 2.0."
    assert [(m[0], notice[m[1] : m[2]]) for m in licences.match(notice)] == [("Apache-2.0", "Licensed under the Apache License, Version 2.0")]
    both = [licences.SENTENCES[k] for k in ("mit.grant", "mit.notice")]
    assert [m[0] for m in licences.match(". ".join(both))] == ["MIT"]
    assert licences.match(". ".join(both[::-1])) == []
    assert licences.find_licences(odd).count() == licences.find_licences(empty).count() == 0


def test_licences_in_the_headers_of_source_files():
    """The wording is that of the licences' own instructions; the programs around it are made up."""
    apache = """Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0
"""
    gpl3 = """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version.
"""
    gpl2 = gpl3.replace("software:", "software;").replace("Foundation,", "Foundation;").replace("version 3", "version 2")
    mpl = "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy of the MPL was not distributed\n"
    asf = apache.replace("Licensed under", "The ASF licenses this file\nto you under")
    for header, licence in ((apache, "Apache-2.0"), (asf, "Apache-2.0"), (gpl3, "GPL-3.0"), (gpl2, "GPL-2.0"), (mpl, "MPL-2.0"), ("Licensed under the MIT License\n", "MIT")):
        for mark in ("", "# ", " * "):
            text = "".join(mark + line + "\n" for line in ["Copyright 2020 Some Body", "", *header.splitlines()]) + "import os\n"
            assert [m[0] for m in licences.match(text)] == [licence]
    assert licences.match(apache)[0][3] == ["name:Apache-2.0", "apache.comply"]
    for tag, names in (("MIT", ["MIT"]), ("GPL-2.0-or-later", ["GPL-2.0"]), ("(MIT OR Apache-2.0)", ["Apache-2.0", "MIT"]), ("Other-1.0", [])):
        text = f"/* SPDX-License-Identifier: {tag} */\nint main() {{ return 0; }}"
        assert [m[0] for m in licences.match(text)] == names


def test_near_duplicates_equal_brute_force(spark, odd, empty):
    rng, rows = random.Random(4), []
    for base in range(12):
        words = prose(base, rng.choice([12, 60, 200, 400])).split()
        for _ in range(50 if base == 3 else 6):
            changed = [w if rng.random() > 0.02 * base / 6 else "changed" for w in words]
            rows.append((len(rows), " ".join(changed), "en", None))
    for docs in (spark.createDataFrame(rows, SCHEMA), odd):
        texts = {r.doc_id: (r.text or "").lower().split() for r in docs.collect() if r.doc_id is not None}
        sets = {d: {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set() for d, w in texts.items()}
        group = {d: d for d in sets}
        for a in sorted(sets):
            for b in sorted(sets):
                if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    low, high = sorted((group[a], group[b]))
                    group = {d: low if g == high else g for d, g in group.items()}
        found = {r.doc_id: (r.n_shingles, r.component_id) for r in shingle_join.near_duplicates(docs).collect()}
        assert found == {d: (len(s), group[d]) for d, s in sets.items()}
    assert shingle_join.near_duplicates(empty).count() == 0


def test_top_k_equals_brute_force(spark):
    rng = np.random.default_rng(1)
    rows = [(i, [float(x) for x in rng.normal(size=8) * rng.choice([0.1, 1, 3])]) for i in range(300)]
    rows += [(300 + i, rows[5][1]) for i in range(30)] + [(400, None), (401, [float("nan")] * 8), (402, [None] * 8), (403, [1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    usable = {i: np.floor(1024 * np.array(v + [0.0] * (8 - len(v)))) for i, v in rows if v and None not in v and np.isfinite(v).all()}
    asked = vectors.where("vec_id % 20 = 5 or vec_id = 400")
    found = {}
    for r in vector_search.top_k(vectors, asked).collect():
        found.setdefault(r.query_id, {})[r.rank] = (r.vec_id, r.score)
    for q in (r.vec_id for r in asked.collect() if r.vec_id in usable):
        best = sorted(((-int(usable[q] @ v), i) for i, v in usable.items() if i != q))[:10]
        assert [found[q][k] for k in range(1, 11)] == [(i, -s) for s, i in best]
    assert vector_search.top_k(vectors.limit(0), asked.limit(0)).count() == 0


def test_toxicity_on_held_out_labels(spark, sf001, odd, empty):
    """Learns on three quarters of the labelled documents and is held against the rest."""
    where = sf001.replace("sf0.01", "sf0.1")
    docs, labels = (spark.read.parquet(f"{where}/{t}.parquet") for t in ("documents", "labels"))
    held = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = toxicity.train(docs, labels.where(~held))
    rows = toxicity.score(docs, model).join(labels.where(held), "doc_id").collect()
    right = sum((r.score >= 0.3) == bool(r.toxic) for r in rows) / len(rows)
    caught = [r.score >= 0.3 for r in rows if r.toxic]
    assert right > 0.95 and sum(caught) / len(caught) > 0.8
    term = max((t for t in model.weights if "*" not in t and len(t) > 5), key=model.weights.get)
    assert toxicity.Trie(model.weights).near(term[:2] + term[3:]) > 0
    assert toxicity.score(odd, model).count() == 12
    assert toxicity.train(empty, labels.limit(0)).weights == {}


def test_checksum_of_little_endian_ids(spark):
    ids = array("I", [1, 50000]).tobytes()
    assert spark.range(1).select(F.crc32(F.lit(ids))).first()[0] == zlib.crc32(ids)
