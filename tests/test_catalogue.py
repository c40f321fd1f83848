"""Published names: views follow the raw tables, tables keep their rows until the next run. All rows are made up."""

from shoplens.plans import catalogue
from tests.rows import item, order, product, table, ts, user


def _add(spark, folder, i):
    at = ts(2024, 6, i)
    rows = {"shop_users": [user(i)], "shop_orders": [order(i, i, at)], "shop_order_items": [item(i, i, i, i, 10.0, at)], "shop_products": [product(i)],
            "web_events": [dict(id=i, created_at=at, loaded_at=at, event_type="home")]}
    for name, content in rows.items():
        table(spark, name, content).coalesce(1).write.mode("append").parquet(f"{folder}/{name}.parquet")


def test_views_are_live_and_tables_wait_for_the_next_run(spark, scratch):
    _add(spark, scratch, 1)
    first = {r.relation_name: (r.kind, r.row_count) for r in catalogue.publish_layers(spark, scratch, f"{scratch}/a").collect()}
    assert first == {n: ("view", 1) for n in catalogue.VIEWS} | {n: ("table", 1) for n in catalogue.TABLES}
    _add(spark, scratch, 2)
    catalogue.refresh_views(spark)
    assert spark.table("stage_orders").count() == 2 and spark.sql("select * from fct_orders").count() == 1
    for folder in ("b", "b"):
        again = {r.relation_name: r.row_count for r in catalogue.publish_layers(spark, scratch, f"{scratch}/{folder}").collect()}
        assert {again[n] for n in (*catalogue.VIEWS, "dim_users", "dim_products", "fct_orders", "fct_daily_revenue")} == {2}
    assert {r.order_id for r in spark.table("fct_orders").collect()} == {1, 2}
