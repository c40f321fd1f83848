"""Builders of small raw tables for hand-computed cases. All rows are made up for the tests."""

from __future__ import annotations

from datetime import datetime, timezone

from shoplens.sources.schemas import SOURCE_SCHEMAS


def ts(*parts):
    return datetime(*parts, tzinfo=timezone.utc)


def table(spark, name, rows: list[dict]):
    schema = SOURCE_SCHEMAS[name]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def user(i, created=ts(2020, 1, 1), **kw):
    base = dict(id=i, first_name="Ann", last_name="Lee", email=f"u{i}@example.com", age=30, gender="F",
                state="Ohio", country="USA", latitude=1.0, longitude=2.0, traffic_source="Search", created_at=created)
    base.update(kw)
    return base


def order(i, user_id, created, status="Complete", **kw):
    base = dict(order_id=i, user_id=user_id, status=status, gender="F", created_at=created, returned_at=None,
                shipped_at=None, delivered_at=None, num_of_item=1, loaded_at=created)
    base.update(kw)
    return base


def item(i, order_id, user_id, product_id, price, created, status="Complete", **kw):
    base = dict(id=i, order_id=order_id, user_id=user_id, product_id=product_id, inventory_item_id=i, status=status,
                created_at=created, shipped_at=None, delivered_at=None, returned_at=None, sale_price=price)
    base.update(kw)
    return base


def product(i, cost=5.0, retail=10.0, **kw):
    base = dict(id=i, cost=cost, category="Clothing", name=f"P{i}", brand="Acme", retail_price=retail,
                department="Women", sku=f"S{i}", distribution_center_id=1)
    base.update(kw)
    return base
