"""Joins over time: the latest snapshot at an event, and all periods that an event falls into.

Both cut time into months, so that rows meet by equality of the month (and key) and Spark can hash them.
A product with a tenth of all sales is spread over as many groups as there are months.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.operators.base import distinct_lines, distinct_orders


def _month(day: str | Column) -> Column:
    return F.trunc(day, "month")


def _months(first: Column, last: Column) -> Column:
    return F.explode(F.sequence(_month(first), _month(last), F.expr("interval 1 month")))


def latest_snapshot(events: DataFrame, snapshots: DataFrame, key: str, at: str, since: str, values: Sequence[str]) -> DataFrame:
    """``events`` with ``since`` and ``values`` of the key's latest snapshot that is not after the day ``at``.

    Every event appears once, with nulls where there is no such snapshot. ``snapshots`` has one row per key
    and day. Each snapshot holds until the next one and is carried into every month it reaches, so a
    month has the snapshot it began with and those taken in it.
    """
    following = Window.partitionBy(key).orderBy(since)
    last = events.agg(F.max(at).alias("_last"))
    held = (snapshots.select(key, since, *values).withColumn("_until", F.lead(since).over(following))
            .crossJoin(F.broadcast(last)).where(F.col(since) <= F.col("_last"))
            .withColumn("_month", _months(F.col(since), F.least(F.date_sub("_until", 1), "_last")))
            .drop("_last").withColumnRenamed(key, "_key"))
    inside = (F.col("_key") == F.col(key)) & (F.col("_month") == _month(at)) & (F.col(since) <= F.col(at)) & \
        (F.col("_until").isNull() | (F.col("_until") > F.col(at)))
    return events.join(held, inside, "left").drop("_key", "_month", "_until")


def open_periods(events: DataFrame, periods: DataFrame, at: str, first: str, last: str) -> DataFrame:
    """Every event with every period that contains its day; events outside all periods don't appear."""
    binned = periods.where(F.col(first) <= F.col(last)).withColumn("_month", _months(F.col(first), F.col(last)))
    return events.join(binned, (F.col("_month") == _month(at)) & F.col(at).between(F.col(first), F.col(last))).drop("_month")


def _dated(lines: DataFrame, orders: DataFrame, how: str) -> DataFrame:
    return distinct_lines(lines).join(distinct_orders(orders).select("order_id", "order_date"), "order_id", how)


def line_stock(lines: DataFrame, orders: DataFrame, inventory: DataFrame) -> DataFrame:
    """Each order line with its product's latest stock at the time of the order."""
    snapshots = inventory.dropDuplicates(["product_id", "snapshot_date"])
    dated = _dated(lines, orders, "left").select("order_id", "line_no", "product_id", "order_date")
    found = latest_snapshot(dated, snapshots, "product_id", "order_date", "snapshot_date", ["stock_on_hand", "days_of_supply", "stockout_flag"])
    return found.withColumn("snapshot_age", F.date_diff("order_date", "snapshot_date"))


def open_campaigns(lines: DataFrame, orders: DataFrame, products: DataFrame, promotions: DataFrame) -> DataFrame:
    """Each order line with each campaign it could have used on its day, and whether it ``used`` it."""
    dated = _dated(lines, orders, "inner").select("order_id", "line_no", "product_id", "order_date", F.array("promo_id", "promo_id_2").alias("taken"))
    sold = dated.join(products.select("product_id", "category"), "product_id", "left")
    campaigns = promotions.select("promo_id", "start_date", "end_date", "applicable_category")
    met = open_periods(sold, campaigns, "order_date", "start_date", "end_date") \
        .where(F.col("applicable_category").isNull() | (F.col("applicable_category") == F.col("category")))
    used = F.exists("taken", lambda p: p.eqNullSafe(F.col("promo_id")))
    return met.select("order_id", "line_no", "promo_id", "order_date", used.alias("used"))
