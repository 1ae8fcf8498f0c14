"""Declared schemas of the raw layer.

Reads never infer types: each table is checked against these column names and
types, so a renamed or retyped column fails the load instead of turning into
nulls further down a job.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*cols: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in cols])


L, I, D, S, DT, TS = LongType(), IntegerType(), DoubleType(), StringType(), DateType(), TimestampType()

RAW_SCHEMAS: dict[str, StructType] = {
    "zip_areas": _schema(("zip", L), ("city", S), ("region", S), ("district", S)),
    "promotions": _schema(
        ("promo_id", S), ("promo_name", S), ("promo_type", S), ("discount_value", D),
        ("start_date", DT), ("end_date", DT), ("applicable_category", S),
        ("promo_channel", S), ("stackable_flag", I), ("min_order_value", L),
    ),
    "products": _schema(
        ("product_id", L), ("product_name", S), ("category", S), ("segment", S),
        ("size", S), ("color", S), ("price", D), ("cogs", D),
    ),
    "customers": _schema(
        ("customer_id", L), ("zip", L), ("signup_date", DT), ("gender", S),
        ("age_group", S), ("acquisition_channel", S),
    ),
    "shop_orders": _schema(
        ("order_id", L), ("order_date", DT), ("customer_id", L), ("zip", L),
        ("order_status", S), ("payment_method", S), ("device_type", S),
        ("order_source", S), ("loaded_at", TS),
    ),
    "order_lines": _schema(
        ("order_id", L), ("line_no", I), ("product_id", L), ("quantity", I),
        ("unit_price", D), ("discount_amount", D), ("promo_id", S), ("promo_id_2", S),
        ("loaded_at", TS),
    ),
    "payments": _schema(
        ("order_id", L), ("payment_method", S), ("payment_value", D), ("installments", I),
    ),
    "shipments": _schema(
        ("order_id", L), ("ship_date", DT), ("delivery_date", DT), ("shipping_fee", D),
    ),
    "order_returns": _schema(
        ("return_id", S), ("order_id", L), ("product_id", L), ("return_date", DT),
        ("return_reason", S), ("return_quantity", I), ("refund_amount", D),
    ),
    "reviews": _schema(
        ("review_id", S), ("order_id", L), ("product_id", L), ("customer_id", L),
        ("review_date", DT), ("rating", I), ("review_title", S),
    ),
    "inventory": _schema(
        ("snapshot_date", DT), ("product_id", L), ("product_name", S), ("category", S),
        ("segment", S), ("stock_on_hand", I), ("units_received", I), ("units_sold", I),
        ("stockout_days", I), ("days_of_supply", D), ("fill_rate", D),
        ("sell_through_rate", D), ("stockout_flag", I), ("overstock_flag", I),
        ("reorder_flag", I),
    ),
    "web_traffic": _schema(
        ("date", DT), ("traffic_source", S), ("sessions", L), ("unique_visitors", L),
        ("page_views", L), ("bounce_rate", D), ("avg_session_duration_sec", D),
    ),
}

# The twelve raw tables in load order.
RAW_TABLES: tuple[str, ...] = tuple(RAW_SCHEMAS)
