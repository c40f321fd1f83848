"""Staging: cleanse and type the raw tables, add classifications and quality flags.

Each staged table keeps one row per raw row inside the analysis window; no
row is repaired or dropped for being dirty, it is flagged instead so that
downstream models decide what to exclude.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.config import DEFAULT_CONFIG, RunConfig
from shoplens.functions import blank, elapsed_days, elapsed_hours, flag, ladder, r2

# Customer acquisition channels: the lower-cased sign-up source, whole value, mapped to a channel.
CHANNEL_SOURCES = [
    (("google", "search", "organic"), "Organic Search"),
    (("facebook", "instagram", "social"), "Social Media"),
    (("email",), "Email"),
    (("youtube", "video"), "Video"),
    (("display", "banner"), "Display"),
]

# Category groups: first match of a substring of the lower-cased raw category.
CATEGORY_GROUP_PATTERNS = [
    (("apparel", "clothing"), "Apparel"),
    (("shoe", "footwear"), "Footwear"),
    (("accessori", "jewelry"), "Accessories"),
    (("home", "decor"), "Home & Decor"),
    (("sport", "outdoor"), "Sports & Outdoors"),
]

# Brand tiers: exact, case-sensitive brand names.
PREMIUM_BRANDS = ("Calvin Klein", "Diesel", "Hugo Boss")
POPULAR_BRANDS = ("Adidas", "Nike", "Levi's")

# Event categories: exact, case-sensitive event types.
EVENT_CATEGORIES = [
    (("home",), "Navigation"),
    (("department", "category", "brand"), "Browse"),
    (("product",), "Product View"),
    (("cart",), "Add to Cart"),
    (("purchase",), "Purchase"),
]

# Browser families: first match of a substring of the lower-cased browser name.
BROWSER_FAMILIES = [("chrome", "Chrome"), ("safari", "Safari"), ("firefox", "Firefox"), ("edge", "Edge")]

EMAIL_PATTERN = r"^[^@]+@[^@]+\.[^@]+$"


def date_window(df: DataFrame, ts: str, cfg: RunConfig = DEFAULT_CONFIG) -> DataFrame:
    """Keep rows with ``start <= ts <= end``, both bounds at midnight UTC.

    The end bound is the end date at 00:00:00, so later times on the last day are
    dropped, as are NULL times. The bare column is compared with literals, so the
    filter reaches the Parquet scan.
    """
    return df.where(F.col(ts).between(F.lit(cfg.window_start), F.lit(cfg.window_end)))


def latest_n(df: DataFrame, ts: str, key: str, n: int | None) -> DataFrame:
    """Development cut: the newest ``n`` rows by ``ts``, ties by smaller ``key``.

    Planned as a top-k (``TakeOrderedAndProject``): each task keeps its own best ``n``
    and only those are merged, so no task sorts the whole table.
    """
    if not n:
        return df
    return df.orderBy(F.col(ts).desc_nulls_last(), F.col(key).asc()).limit(n)


def _calendar(prefix: str, ts: Column) -> dict[str, Column]:
    return {
        f"{prefix}_hour": F.hour(ts).cast("long"),
        f"{prefix}_day_of_week": F.dayofweek(ts).cast("long"),
    }


# ----------------------------------------------------------------------------- users


def user_age_bands(df: DataFrame) -> DataFrame:
    """``generation`` and ``age_group`` from age. Under-18s fall in 18-24; NULL age in 65+."""
    age = F.col("age")
    generation = ladder(
        [
            (age.between(13, 17), "Gen Z (13 - 17)"),
            (age.between(18, 24), "Gen Z (18 - 24)"),
            (age.between(25, 40), "Millennial"),
            (age.between(41, 56), "Gen X"),
            (age.between(57, 75), "Boomer"),
            (age > 75, "Silent"),
        ],
        "Unknown",
    )
    age_group = ladder(
        [
            (age < 25, "18-24"),
            (age < 35, "25-34"),
            (age < 45, "35-44"),
            (age < 55, "45-54"),
            (age < 65, "55-64"),
        ],
        "65+",
    )
    return df.withColumns({"generation": generation, "age_group": age_group})


def user_region_channel(df: DataFrame) -> DataFrame:
    """``is_domestic`` (country exactly USA), ``region`` and ``acquisition_channel``."""
    domestic = flag(F.col("country") == F.lit("USA"))
    source = F.lower(F.col("traffic_source"))
    channel = ladder([(source.isin(*values), label) for values, label in CHANNEL_SOURCES], "Other")
    return df.withColumns(
        {
            "is_domestic": domestic,
            "region": F.when(domestic, F.col("state")).otherwise(F.col("country")),
            "acquisition_channel": channel,
        }
    )


def user_quality_flags(df: DataFrame) -> DataFrame:
    email = F.col("email")
    return df.withColumns(
        {
            "has_invalid_email": flag(email.isNull() | (email == "") | ~email.rlike(EMAIL_PATTERN)),
            "has_invalid_age": flag((F.col("age") < 13) | (F.col("age") > 120)),
            "has_missing_name": flag(F.col("first_name").isNull() & F.col("last_name").isNull()),
            "has_missing_coordinates": flag(F.col("latitude").isNull() | F.col("longitude").isNull()),
        }
    )


def stage_users(users: DataFrame, cfg: RunConfig = DEFAULT_CONFIG) -> DataFrame:
    """Staged accounts inside the analysis window.

    ``full_name`` is first name, one space, last name with a NULL part read as
    empty, so the space is always there (``concat_ws`` would drop it).
    """
    base = latest_n(date_window(users, "created_at", cfg), "created_at", "id", cfg.max_records)
    base = base.select(
        F.col("id").alias("user_id"),
        "first_name",
        "last_name",
        F.concat(
            F.coalesce(F.col("first_name"), F.lit("")),
            F.lit(" "),
            F.coalesce(F.col("last_name"), F.lit("")),
        ).alias("full_name"),
        "email",
        "age",
        "gender",
        "state",
        "country",
        "latitude",
        "longitude",
        "traffic_source",
        F.col("created_at").alias("registration_date"),
    )
    return base.transform(user_age_bands).transform(user_region_channel).transform(user_quality_flags)


# ---------------------------------------------------------------------------- orders


def order_fulfilment_times(df: DataFrame) -> DataFrame:
    """Whole elapsed hours and days between the order's timestamps; negatives are kept."""
    created, shipped, delivered = F.col("order_date"), F.col("shipped_at"), F.col("delivered_at")
    return df.withColumns(
        {
            "hours_to_ship": elapsed_hours(created, shipped),
            "hours_in_transit": elapsed_hours(shipped, delivered),
            "total_delivery_hours": elapsed_hours(created, delivered),
            "delivery_days": elapsed_days(created, delivered),
        }
    )


def order_calendar(df: DataFrame) -> DataFrame:
    """Calendar parts of ``order_date`` in UTC; Sunday is day 1."""
    ts = F.col("order_date")
    hour = F.hour(ts)
    dow = F.dayofweek(ts)
    return df.withColumns(
        {
            "order_hour": hour.cast("long"),
            "order_day_of_week": dow.cast("long"),
            "order_month": F.month(ts).cast("long"),
            "order_quarter": F.quarter(ts).cast("long"),
            "order_year": F.year(ts).cast("long"),
            "order_day_name": F.date_format(ts, "EEEE"),
            "order_time_of_day": ladder(
                [(hour.between(6, 11), "Morning"), (hour.between(12, 17), "Afternoon"), (hour.between(18, 21), "Evening")],
                "Night",
            ),
            "is_weekend": flag(dow.isin(1, 7)),
        }
    )


def order_quality_flags(df: DataFrame, cfg: RunConfig = DEFAULT_CONFIG) -> DataFrame:
    return df.withColumns(
        {
            "has_missing_user": flag(F.col("user_id").isNull()),
            "has_invalid_item_count": flag(F.col("item_count") <= 0),
            "is_future_order": flag(F.col("order_date") > F.lit(cfg.as_of)),
        }
    )


def _status_flags(status: Column, shipped: Column, delivered: Column, returned: Column) -> dict[str, Column]:
    return {
        "is_returned": flag(returned.isNotNull()),
        "is_shipped": flag(shipped.isNotNull()),
        "is_delivered": flag(delivered.isNotNull()),
        "is_complete": flag(status == F.lit("Complete")),
        "is_cancelled": flag(status == F.lit("Cancelled")),
    }


def stage_orders(orders: DataFrame, cfg: RunConfig = DEFAULT_CONFIG) -> DataFrame:
    """Staged order headers inside the analysis window; status is kept exactly as given."""
    base = latest_n(date_window(orders, "created_at", cfg), "created_at", "order_id", cfg.max_records)
    base = base.select(
        "order_id",
        "user_id",
        F.col("status").alias("order_status"),
        F.col("gender").alias("customer_gender"),
        F.col("num_of_item").alias("item_count"),
        F.col("created_at").alias("order_date"),
        "created_at",
        "shipped_at",
        "delivered_at",
        "returned_at",
    ).withColumns(
        _status_flags(F.col("order_status"), F.col("shipped_at"), F.col("delivered_at"), F.col("returned_at"))
    )
    return (
        base.transform(order_fulfilment_times)
        .transform(order_calendar)
        .transform(lambda d: order_quality_flags(d, cfg))
    )


# ----------------------------------------------------------------------- order lines


def item_quality_flags(df: DataFrame) -> DataFrame:
    price = F.col("sale_price")
    return df.withColumns(
        {
            "has_invalid_price": flag(price <= 0),
            "has_extreme_price": flag(price > 10000),
            "has_missing_product": flag(F.col("product_id").isNull()),
            "has_missing_user": flag(F.col("user_id").isNull()),
        }
    )


def stage_order_items(items: DataFrame, cfg: RunConfig = DEFAULT_CONFIG) -> DataFrame:
    """Staged order lines inside the window; one line is one unit, repeated rows stay repeated."""
    base = latest_n(date_window(items, "created_at", cfg), "created_at", "id", cfg.max_records)
    base = base.select(
        F.col("id").alias("order_item_id"),
        "order_id",
        "user_id",
        "product_id",
        "inventory_item_id",
        F.col("status").alias("item_status"),
        F.col("created_at").alias("order_item_date"),
        F.col("shipped_at").alias("item_shipped_date"),
        F.col("delivered_at").alias("item_delivered_date"),
        F.col("returned_at").alias("item_returned_date"),
        "sale_price",
        F.lit(1).cast("long").alias("quantity"),
        F.col("sale_price").alias("line_total"),
        F.lit(0.0).alias("discount_amount"),
    ).withColumns(
        _status_flags(
            F.col("item_status"),
            F.col("item_shipped_date"),
            F.col("item_delivered_date"),
            F.col("item_returned_date"),
        )
    )
    base = base.withColumns(
        {
            "days_to_ship_item": elapsed_days(F.col("order_item_date"), F.col("item_shipped_date")),
            "days_in_transit_item": elapsed_days(F.col("item_shipped_date"), F.col("item_delivered_date")),
        }
    )
    return base.transform(item_quality_flags)


# -------------------------------------------------------------------------- products


def product_margins(df: DataFrame) -> DataFrame:
    retail, cost = F.col("retail_price"), F.col("cost")
    margin = retail - cost
    return df.withColumns(
        {
            "margin_amount": margin,
            "margin_percentage": F.when(retail > 0, r2(margin / retail * F.lit(100.0))).otherwise(F.lit(0.0)),
            "margin_tier": ladder(
                [(margin > 100, "Premium"), (margin > 50, "High"), (margin > 20, "Standard"), (margin > 5, "Economy")],
                "Low",
            ),
            "price_category": ladder(
                [(retail >= 200, "Luxury"), (retail >= 100, "Premium"), (retail >= 50, "Mid-Range"), (retail >= 20, "Budget")],
                "Economy",
            ),
        }
    )


def _contains_any(text: Column, needles) -> Column:
    cond = None
    for needle in needles:
        c = text.contains(needle)
        cond = c if cond is None else (cond | c)
    return cond


def product_taxonomy(df: DataFrame) -> DataFrame:
    category = F.lower(F.col("category"))
    brand = F.col("brand")
    return df.withColumns(
        {
            "category_group": ladder(
                [(_contains_any(category, needles), label) for needles, label in CATEGORY_GROUP_PATTERNS], "Other"
            ),
            "brand_tier": ladder(
                [(brand.isin(*PREMIUM_BRANDS), "Premium"), (brand.isin(*POPULAR_BRANDS), "Popular")], "Standard"
            ),
        }
    )


def product_quality_flags(df: DataFrame) -> DataFrame:
    cost, retail = F.col("cost"), F.col("retail_price")
    return df.withColumns(
        {
            "has_invalid_cost": flag(cost <= 0),
            "has_invalid_price": flag(retail <= 0),
            "has_negative_margin": flag(retail < cost),
            "has_extreme_values": flag((cost > 5000) | (retail > 10000)),
            "has_missing_name": flag(blank(F.col("product_name"))),
        }
    )


def stage_products(products: DataFrame) -> DataFrame:
    """Typed current catalogue with margins, tiers, taxonomy and quality flags; no row dropped."""
    base = products.select(
        F.col("id").alias("product_id"),
        F.col("name").alias("product_name"),
        "category",
        "brand",
        "department",
        "sku",
        "distribution_center_id",
        "cost",
        "retail_price",
    )
    return base.transform(product_margins).transform(product_taxonomy).transform(product_quality_flags)


# ---------------------------------------------------------------------------- events


def event_classification(df: DataFrame) -> DataFrame:
    event_type = F.col("event_type")
    browser = F.lower(F.col("browser"))
    return df.withColumns(
        {
            "event_category": ladder(
                [(event_type.isin(*types), label) for types, label in EVENT_CATEGORIES], "Other"
            ),
            "browser_family": ladder([(browser.contains(n), label) for n, label in BROWSER_FAMILIES], "Other"),
        }
    )


def stage_events(events: DataFrame, cfg: RunConfig = DEFAULT_CONFIG) -> DataFrame:
    """Staged clickstream inside the window. Sessions are taken as given, never derived.

    Row-wise only (no aggregation or ordering unless a development cut is set), so
    it also runs on a streaming DataFrame.
    """
    base = latest_n(date_window(events, "created_at", cfg), "created_at", "id", cfg.max_records)
    ts = F.col("created_at")
    base = base.select(
        F.col("id").alias("event_id"),
        "user_id",
        "session_id",
        "sequence_number",
        ts.alias("event_timestamp"),
        "ip_address",
        "city",
        "state",
        "postal_code",
        "browser",
        "traffic_source",
        "uri",
        "event_type",
        *[c.alias(n) for n, c in _calendar("event", ts).items()],
        F.coalesce(F.col("state"), F.lit("Unknown")).alias("user_state"),
        F.coalesce(F.col("city"), F.lit("Unknown")).alias("user_city"),
        flag(F.col("user_id").isNull()).alias("has_missing_user"),
        flag(F.col("session_id").isNull()).alias("has_missing_session"),
    )
    return base.transform(event_classification)
