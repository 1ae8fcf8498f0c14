"""Shared fact derivations used across the analyses.

* ``distinct_orders`` / ``distinct_lines`` drop re-delivered copies. Copies
  share their natural key (``order_id``; ``order_id, line_no``), so each
  de-duplication is one shuffle on ``order_id``, which leaves both tables
  hash-partitioned on ``order_id``: the join of lines to orders that follows
  reuses that partitioning instead of shuffling again.
* ``ledger`` is the daily revenue and COGS built from lines of all orders.
* ``delivered_lines`` and ``daily_base`` are the delivered, training-period
  view the forecasting analyses use.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.columns import div_or_zero, fill_gaps, gross

TRAIN_END = _dt.date(2021, 12, 31)


def distinct_orders(orders: DataFrame) -> DataFrame:
    """Order headers with re-delivered exact copies removed (one row per order_id)."""
    return orders.dropDuplicates(["order_id"])


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Order lines with exact copies removed; cart duplicates (other line_no) stay.

    Lines are hash-partitioned on ``order_id`` alone: that clustering also
    satisfies the de-duplication on (order_id, line_no), the join to orders and
    any grouping that starts with order_id (cart merging), so the largest table
    is shuffled once. A cart holds a handful of lines, so no order is a hot key.

    The session's number of shuffle partitions is named outright. Adaptive execution
    would otherwise merge partitions by their compressed size, and one task would need
    many times that in memory to de-duplicate, join and group its lines.
    """
    n = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return lines.repartition(n, "order_id").dropDuplicates(["order_id", "line_no"])


def order_paid(payments: DataFrame, out: str = "paid") -> DataFrame:
    """Paid amount per order: the sum of its payment rows (split payments add up)."""
    return payments.groupBy("order_id").agg(F.sum("payment_value").alias(out))


def lines_with_orders(lines: DataFrame, orders: DataFrame, order_cols: list[str] | None = None) -> DataFrame:
    """Distinct lines inner-joined to their distinct order (lines without an order drop out)."""
    cols = ["order_id"] + [c for c in (order_cols or ["order_date"]) if c != "order_id"]
    return distinct_lines(lines).join(distinct_orders(orders).select(*cols), "order_id")


def ledger(lines: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Daily ledger per order_date over distinct lines of all orders.

    revenue = sum quantity x unit_price; cogs = sum quantity x product cogs, a
    line whose product is unknown adding 0. Columns: date, revenue, cogs,
    n_lines, units.
    """
    lo = lines_with_orders(lines, orders)
    costed = lo.join(products.select("product_id", "cogs"), "product_id", "left")
    return costed.groupBy(F.col("order_date").alias("date")).agg(
        F.sum(gross()).alias("revenue"),
        F.coalesce(F.sum(F.col("quantity") * F.col("cogs")), F.lit(0.0)).alias("cogs"),
        F.count(F.lit(1)).alias("n_lines"),
        F.sum("quantity").cast("long").alias("units"),
    )


def delivered_lines(lines: DataFrame, orders: DataFrame, products: DataFrame,
                    train_end: _dt.date | None = TRAIN_END, status: str = "delivered") -> DataFrame:
    """Distinct lines of delivered orders dated up to ``train_end``, joined to known products.

    Adds gross = quantity x unit_price, cogs = quantity x product cogs and
    profit = gross - cogs, with the order's date and customer.
    """
    # filter before de-duplicating: copies are identical, and the filter then reaches the Parquet scan
    cond = F.col("order_status") == status
    if train_end is not None:
        cond = cond & (F.col("order_date") <= F.lit(train_end))
    o = distinct_orders(orders.where(cond))
    lo = distinct_lines(lines).join(o.select("order_id", "order_date", "customer_id"), "order_id")
    p = products.select("product_id", F.col("cogs").alias("_unit_cogs"), "category", "segment")
    return (
        lo.join(p, "product_id")
        .withColumn("gross", gross())
        .withColumn("cogs", F.col("quantity") * F.col("_unit_cogs"))
        .withColumn("profit", F.col("gross") - F.col("cogs"))
        .drop("_unit_cogs")
    )


def daily_base(dl: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Dense daily series of delivered lines from the first to the last line date, one for each of ``keys``.

    Days without lines are kept with 0 in every measure (discount_mean stays
    null when a day has no discount values; it is 0 on empty days).
    """
    daily = dl.groupBy(*keys, F.col("order_date").alias("date")).agg(
        F.sum("gross").alias("revenue"),
        F.sum("cogs").alias("cogs"),
        F.sum("profit").alias("profit"),
        F.sum("quantity").cast("long").alias("units"),
        F.countDistinct("order_id").alias("n_orders"),
        F.countDistinct("customer_id").alias("n_customers"),
        F.coalesce(F.sum("discount_amount"), F.lit(0.0)).alias("discount_sum"),
        F.avg("discount_amount").alias("discount_mean"),
        F.avg(F.col("promo_id").isNotNull().cast("double")).alias("promo_rate"),
        F.lit(True).alias("_has_lines"),
    )
    # empty days are filled from the aggregated days themselves: no second pass over the lines
    dense = fill_gaps(daily, "date", keys=keys)
    zero = F.lit(0.0)
    out = dense.select(
        *keys, "date",
        F.coalesce("revenue", zero).alias("revenue"),
        F.coalesce("cogs", zero).alias("cogs"),
        F.coalesce("profit", zero).alias("profit"),
        F.coalesce("units", F.lit(0).cast("long")).alias("units"),
        F.coalesce("n_orders", F.lit(0).cast("long")).alias("n_orders"),
        F.coalesce("n_customers", F.lit(0).cast("long")).alias("n_customers"),
        F.coalesce("discount_sum", zero).alias("discount_sum"),
        F.when(F.col("_has_lines").isNull(), zero).otherwise(F.col("discount_mean")).alias("discount_mean"),
        F.coalesce("promo_rate", zero).alias("promo_rate"),
    )
    return out.select(
        "*",
        div_or_zero("revenue", "n_orders").alias("aov"),
        div_or_zero("units", "n_orders").alias("items_per_order"),
        (F.lit(100.0) * div_or_zero("profit", "revenue")).alias("margin_pct"),
    )


def delivered_daily_base(lines: DataFrame, orders: DataFrame, products: DataFrame,
                         train_end: _dt.date | None = TRAIN_END) -> DataFrame:
    return daily_base(delivered_lines(lines, orders, products, train_end))
