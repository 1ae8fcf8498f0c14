"""Cheap estimates for very large histories: mergeable sketches instead of exact sets.

* distinct buyers per month and source with a HyperLogLog sketch, whose state is
  bounded per group whatever the number of buyers;
* order-value quantiles per year with the Greenwald-Khanna summary behind
  ``percentile_approx``; with accuracy A the returned value's rank is within
  n / A of the exact rank.

* quantiles of any span of months, and buyers that any two groups share, from
  sketches stored once per month or group and merged on demand.

All are partial aggregates merged after the shuffle, so no group's values
are ever gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.operators.base import distinct_orders, order_paid


def approx_monthly_buyers(orders: DataFrame, log_size: int = 16) -> DataFrame:
    """Per month and order source: exact distinct orders and an estimate of the distinct buyers.

    The sketch has 2^``log_size`` registers at most and a relative error of about
    1 / 2^(``log_size`` / 2). While a group has few buyers, it lists them, which is next to exact.
    """
    keys = ["month", "order_source"]
    # null customers aren't buyers, and the sketch leaves them out
    return orders.select("order_id", "customer_id", "order_source", F.trunc("order_date", "month").alias("month")).groupBy(*keys).agg(
        F.countDistinct("order_id").alias("n_orders"),
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", log_size)), F.lit(0)).cast("double").alias("approx_buyers"))


def approx_order_value_quantiles(payments: DataFrame, orders: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per order year: paid orders and approximate q25, q50, q75, q99 of order value (rank error <= n / accuracy)."""
    o = distinct_orders(orders).select("order_id", F.year("order_date").alias("year"))
    v = order_paid(payments, "order_value").join(o, "order_id")
    q = F.percentile_approx("order_value", [0.25, 0.5, 0.75, 0.99], accuracy)
    return v.groupBy("year").agg(F.count(F.lit(1)).alias("n_orders"), q.alias("_q")).select(
        "year", "n_orders", F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"),
        F.col("_q")[2].alias("q75"), F.col("_q")[3].alias("q99"))


def monthly_value_sketches(payments: DataFrame, orders: DataFrame, size: int = 1_000) -> DataFrame:
    """``month``, ``n_orders`` (paid ones) and a KLL ``sketch`` of their values, whose rank error is about 3 / ``size``."""
    dated = distinct_orders(orders).select("order_id", F.trunc("order_date", "month").alias("month"))
    return order_paid(payments, "value").join(dated, "order_id").where("value is not null").groupBy("month").agg(
        F.count(F.lit(1)).alias("n_orders"), F.kll_sketch_agg_double("value", size).alias("sketch"))


def values_of_spans(summaries: DataFrame, size: int = 1_000) -> DataFrame:
    """Paid orders and estimated q50 and q95 of their value for every span between two months of ``summaries``."""
    month = summaries.select("month")  # one row per month of the calendar
    spans = month.select(F.col("month").alias("first_month")).join(
        F.broadcast(month.select(F.col("month").alias("last_month"))), F.col("first_month") <= F.col("last_month"))
    held = spans.join(F.broadcast(summaries), F.col("month").between(F.col("first_month"), F.col("last_month")))
    return held.groupBy("first_month", "last_month").agg(F.sum("n_orders").alias("n_orders"), F.kll_merge_agg_double("sketch", size).alias("s")).select(
        "first_month", "last_month", "n_orders", *[F.kll_sketch_get_quantile_double("s", F.lit(q)).alias(n) for n, q in (("q50", 0.5), ("q95", 0.95))])


def buyer_sketches(orders: DataFrame, log_size: int = 16) -> DataFrame:
    """``group`` and a theta ``sketch`` of its buyers, for each calendar quarter and each order source.

    Up to 2^``log_size`` buyers a group is exact; above, unions are off by about 1 / 2^(``log_size`` / 2).
    """
    quarter = F.concat(F.lit("quarter "), F.year("order_date"), F.lit("-"), F.quarter("order_date"))
    groups = F.explode(F.array(quarter, F.concat(F.lit("source "), "order_source"))).alias("group")
    return orders.select("customer_id", groups).where("group is not null").groupBy("group").agg(F.theta_sketch_agg("customer_id", log_size).alias("sketch"))


def shared_members(summaries: DataFrame, log_size: int = 16) -> DataFrame:
    """Estimated members in both and in either of any two groups of ``summaries``."""
    a, b = (summaries.select(F.col("group").alias(f"group_{x}"), F.col("sketch").alias(x)) for x in "ab")
    number = lambda sketch: F.theta_sketch_estimate(sketch).cast("double")
    # quarters and sources are few, whatever the number of orders
    return a.join(F.broadcast(b), F.col("group_a") < F.col("group_b")).select(
        "group_a", "group_b", number(F.theta_intersection("a", "b")).alias("shared"), number(F.theta_union("a", "b", log_size)).alias("either"))
