"""Declared schemas of the raw shop tables and the two lookups."""

from __future__ import annotations

from pyspark.sql import types as T

_TYPES = {
    "BIGINT": T.LongType(),
    "STRING": T.StringType(),
    "DOUBLE": T.DoubleType(),
    "TIMESTAMP": T.TimestampType(),
    "DECIMAL(38,9)": T.DecimalType(38, 9),
}


def struct_of(columns: str) -> T.StructType:
    """A StructType from ``"name TYPE, name TYPE"`` using the few types the tables declare."""
    fields = []
    for part in columns.split(", "):
        name, kind = part.split(" ", 1)
        fields.append(T.StructField(name, _TYPES[kind], True))
    return T.StructType(fields)

SOURCE_DDL: dict[str, str] = {
    "shop_users": (
        "id BIGINT, first_name STRING, last_name STRING, email STRING, age BIGINT, gender STRING, "
        "state STRING, country STRING, latitude DOUBLE, longitude DOUBLE, traffic_source STRING, "
        "created_at TIMESTAMP"
    ),
    "shop_orders": (
        "order_id BIGINT, user_id BIGINT, status STRING, gender STRING, created_at TIMESTAMP, "
        "returned_at TIMESTAMP, shipped_at TIMESTAMP, delivered_at TIMESTAMP, num_of_item BIGINT, "
        "loaded_at TIMESTAMP"
    ),
    "shop_order_items": (
        "id BIGINT, order_id BIGINT, user_id BIGINT, product_id BIGINT, inventory_item_id BIGINT, "
        "status STRING, created_at TIMESTAMP, shipped_at TIMESTAMP, delivered_at TIMESTAMP, "
        "returned_at TIMESTAMP, sale_price DOUBLE"
    ),
    "shop_products": (
        "id BIGINT, cost DOUBLE, category STRING, name STRING, brand STRING, retail_price DOUBLE, "
        "department STRING, sku STRING, distribution_center_id BIGINT"
    ),
    "product_extracts": (
        "id BIGINT, cost DOUBLE, category STRING, name STRING, brand STRING, retail_price DOUBLE, "
        "department STRING, sku STRING, distribution_center_id BIGINT, updated_at TIMESTAMP, "
        "extracted_at TIMESTAMP"
    ),
    "web_events": (
        "id BIGINT, user_id BIGINT, sequence_number BIGINT, session_id STRING, created_at TIMESTAMP, "
        "ip_address STRING, city STRING, state STRING, postal_code STRING, browser STRING, "
        "traffic_source STRING, uri STRING, event_type STRING, loaded_at TIMESTAMP"
    ),
    "segment_rules": "segment_id STRING, segment_name STRING, min_orders BIGINT, min_value DECIMAL(38,9)",
    "category_tree": "category_id STRING, category_name STRING, parent_category STRING",
}

SOURCE_SCHEMAS: dict[str, T.StructType] = {name: struct_of(ddl) for name, ddl in SOURCE_DDL.items()}

RAW_TABLES = (
    "shop_users",
    "shop_orders",
    "shop_order_items",
    "shop_products",
    "product_extracts",
    "web_events",
)
