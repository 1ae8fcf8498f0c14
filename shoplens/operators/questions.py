"""Short business questions, each answered as a ranked table.

Top-1 questions return every group with a ``rank`` (ties broken on the group
key), so "top n" is ``rank <= n``. The ranked tables have one row per value
of a low-cardinality attribute (segment, region, method, size...), so their
windows rank a handful of rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.columns import count_if, net, pct
from shoplens.operators.base import distinct_lines, distinct_orders

SIZES = ("S", "M", "L", "XL")


def _ranked(df: DataFrame, *order: Column) -> DataFrame:
    return df.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def best_margin_segment(products: DataFrame) -> DataFrame:
    m = F.try_divide(F.col("price") - F.col("cogs"), F.col("price"))
    g = products.where(F.col("price") != 0).groupBy("segment").agg(F.avg(m).alias("mean_margin"))
    return _ranked(g, F.col("mean_margin").desc(), F.col("segment").asc())


def top_return_reason(returns: DataFrame, products: DataFrame, category: str = "Streetwear") -> DataFrame:
    p = products.where(F.col("category") == category).select("product_id")
    g = returns.join(p, "product_id", "left_semi").groupBy("return_reason").agg(F.count(F.lit(1)).alias("n_returns"))
    return _ranked(g, F.col("n_returns").desc(), F.col("return_reason").asc_nulls_last())


def lowest_bounce_source(web: DataFrame) -> DataFrame:
    g = web.groupBy("traffic_source").agg(F.avg("bounce_rate").alias("mean_bounce"))
    return _ranked(g, F.col("mean_bounce").asc(), F.col("traffic_source").asc())


def promo_line_share(lines: DataFrame) -> DataFrame:
    a = distinct_lines(lines).agg(F.count(F.lit(1)).alias("n_lines"), count_if(F.col("promo_id").isNotNull()).alias("promo_lines"))
    return a.withColumn("promo_pct", pct("promo_lines", "n_lines"))


def most_active_age_group(customers: DataFrame, orders: DataFrame) -> DataFrame:
    j = distinct_orders(orders).select("order_id", "customer_id").join(
        customers.select("customer_id", "age_group"), "customer_id").where(F.col("age_group").isNotNull())
    g = j.groupBy("age_group").agg(F.count(F.lit(1)).alias("n_orders"), F.countDistinct("customer_id").alias("n_buyers"))
    g = g.withColumn("orders_per_buyer", F.col("n_orders") / F.col("n_buyers"))
    return _ranked(g, F.col("orders_per_buyer").desc(), F.col("age_group").asc())


def top_revenue_region(orders: DataFrame, lines: DataFrame, zip_areas: DataFrame) -> DataFrame:
    o = distinct_orders(orders.where(F.col("order_status") != "cancelled")).select("order_id", "zip") \
        .join(F.broadcast(zip_areas.select("zip", "region")), "zip")
    l = distinct_lines(lines).select("order_id", net().alias("_net"))
    g = l.join(o, "order_id").groupBy("region").agg(F.sum("_net").alias("net_revenue"))
    return _ranked(g, F.col("net_revenue").desc(), F.col("region").asc())


def top_cancelled_payment(orders: DataFrame) -> DataFrame:
    g = distinct_orders(orders.where(F.col("order_status") == "cancelled")).groupBy("payment_method").agg(
        F.count(F.lit(1)).alias("n_orders"))
    return _ranked(g, F.col("n_orders").desc(), F.col("payment_method").asc())


def highest_return_size(returns: DataFrame, lines: DataFrame, products: DataFrame, sizes=SIZES) -> DataFrame:
    p = products.where(F.col("size").isin(*sizes)).select("product_id", "size")
    r = returns.select("product_id").join(p, "product_id").groupBy("size").agg(F.count(F.lit(1)).alias("return_count"))
    l = distinct_lines(lines).select("product_id").join(p, "product_id").groupBy("size").agg(F.count(F.lit(1)).alias("line_count"))
    g = r.join(l, "size").withColumn("return_rate", F.col("return_count") / F.col("line_count"))
    return _ranked(g, F.col("return_rate").desc(), F.col("size").asc())


def best_installment_plan(payments: DataFrame) -> DataFrame:
    g = payments.groupBy("installments").agg(F.count(F.lit(1)).alias("n_payments"), F.avg("payment_value").alias("mean_payment"))
    return _ranked(g, F.col("mean_payment").desc(), F.col("installments").asc())


def distinct_values(df: DataFrame, col: str) -> DataFrame:
    """Distinct values of a column, null included."""
    return df.select(col).distinct()
