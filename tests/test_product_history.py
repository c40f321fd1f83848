"""Product history in one pass against one run per extract in plain Python. All rows are made up."""

import random
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from shoplens.operators import history
from shoplens.plans import refresh
from shoplens.sources.schemas import SOURCE_SCHEMAS
from tests.rows import product, ts

TIMES = [ts(2024, 1 + i, 1) for i in range(8)]


@pytest.fixture(scope="module")
def extracts():
    """Products that come and go, change prices and brands (NULL too), and are touched with and without a change."""
    rng, rows = random.Random(4), []
    for i in range(60):
        updated = TIMES[0] - timedelta(days=9)
        for time in TIMES:
            if rng.random() < 0.3:
                continue
            if rng.random() < 0.5:
                updated = time - timedelta(days=rng.randint(-3, 3))
            stamp = None if rng.random() < 0.2 else updated
            rows.append(product(i, retail=float(rng.randint(1, 2)), brand=rng.choice(["Acme", None]), sku=str(rng.random()), updated_at=stamp, extracted_at=time))
    return rows


def _frame(spark, rows):
    schema = SOURCE_SCHEMAS["product_extracts"]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def _run_by_run(rows, by_time):
    """(product, from, to, price, sku) after one run per extract."""
    closed, held = [], {}
    for time in TIMES:
        now = {r["id"]: r for r in rows if r["extracted_at"] == time}
        for i in set(held) - set(now):
            closed.append((*held.pop(i), time))
        for i, row in now.items():
            new = (i, row["updated_at"] if by_time else time, row["retail_price"], row["brand"], row["sku"])
            if i not in held:
                if new[1]:
                    held[i] = new
            elif (new[1] and new[1] > held[i][1]) if by_time else new[2:4] != held[i][2:4]:
                closed.append((*held[i], new[1]))
                held[i] = new
    return sorted([*closed, *((*v, None) for v in held.values())], key=repr)


def _versions(df, sku=True):
    plain = lambda t: None if t is None else refresh.EPOCH + timedelta(microseconds=t)
    rows = df.withColumns({c: F.unix_micros(c) for c in ("valid_from", "valid_to")}).collect()
    return sorted([(r.product_id, plain(r.valid_from), r.retail_price, r.brand, *([r.sku] if sku else []), plain(r.valid_to)) for r in rows], key=repr)


def test_one_pass_equals_a_run_per_extract(spark, extracts):
    expected = _run_by_run(extracts, by_time=False)
    rows, empty = history.catalogue_rows(_frame(spark, extracts)), spark.createDataFrame([], history.SNAPSHOT_SCHEMA)
    assert _versions(history.scd2_snapshots(empty, rows, TIMES)) == expected
    # in two parts, the second one on the stored versions of the first, and the last extract twice
    first = history.scd2_snapshots(empty, rows.where(F.col("_as_of") < F.lit(TIMES[5])), TIMES[:5])
    second = history.scd2_snapshots(first, rows.where(F.col("_as_of") >= F.lit(TIMES[5])), TIMES[5:])
    again = history.scd2_snapshots(second, rows.where(F.col("_as_of") == F.lit(TIMES[-1])), TIMES[-1:])
    assert _versions(second) == _versions(again) == expected


def test_update_times_drive_the_other_history(spark, extracts, scratch):
    expected = [(*r[:4], r[5]) for r in _run_by_run(extracts, by_time=True)]
    frame = _frame(spark, extracts)
    assert _versions(refresh.product_history_by_updated_at(spark, frame, scratch + "/a"), sku=False) == sorted(expected, key=repr)
    half = refresh.product_history_by_updated_at(spark, frame.where(F.col("extracted_at") < F.lit(TIMES[3])), scratch + "/b")
    both = refresh.product_history_by_updated_at(spark, frame.where(F.col("extracted_at") >= F.lit(TIMES[3])), scratch + "/c", half)
    assert _versions(both, sku=False) == sorted(expected, key=repr)


def test_products_can_stay_open_when_they_are_missing(spark):
    empty = spark.createDataFrame([], history.SNAPSHOT_SCHEMA)
    rows = _frame(spark, [product(1, extracted_at=TIMES[0]), product(2, extracted_at=TIMES[1]), product(1, extracted_at=TIMES[2])])
    out = history.scd2_snapshots(empty, history.catalogue_rows(rows), TIMES[:3], close_deleted=False)
    assert [(r.product_id, r.valid_to) for r in out.orderBy("product_id").collect()] == [(1, None), (2, None)]
