"""Measures at every level of a few dimensions at once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.columns import gross
from shoplens.operators.base import distinct_lines, distinct_orders


def revenue_cube(lines: DataFrame, orders: DataFrame, products: DataFrame, customers: DataFrame, zip_areas: DataFrame) -> DataFrame:
    """Delivered revenue, orders and buyers by region, category and channel, with all subtotals and the grand total.

    A column that a row sums over is null and marked as such, because null is also a group: the unknown ones.
    """
    delivered = (distinct_orders(orders.where(F.col("order_status") == "delivered")).select("order_id", "customer_id", "zip")
                 .join(zip_areas.select("zip", "region"), "zip", "left")
                 .join(customers.select("customer_id", "acquisition_channel"), "customer_id", "left").drop("zip"))
    sold = distinct_lines(lines).join(delivered, "order_id").join(products.select("product_id", "category"), "product_id", "left")
    flags = {"all_regions": "region", "all_categories": "category", "all_channels": "acquisition_channel"}
    of_order = ["customer_id", "region", "acquisition_channel"]
    # an order has one region and one channel: a row per order and category, and one per order, count each order once at any level
    by_category = sold.groupBy("order_id", *of_order, "category").agg(F.sum(gross()).alias("revenue"))
    parts = by_category.groupBy("order_id", *of_order).agg(F.collect_list(F.struct("category", "revenue")).alias("parts"), F.sum("revenue").alias("revenue"))
    total = F.struct(F.lit(True).alias("all_categories"), F.lit(None).cast("string").alias("category"), F.col("revenue").alias("revenue"))
    each = F.transform("parts", lambda p: F.struct(F.lit(False).alias("all_categories"), p["category"].alias("category"), p["revenue"].alias("revenue")))
    counted = parts.select(*of_order, F.inline(F.concat(F.array(total), each)))
    # then a row per buyer in each group, so that buyers are counted without holding them
    buyers = counted.groupBy(*of_order, "all_categories", "category").agg(F.sum("revenue").alias("revenue"), F.count(F.lit(1)).alias("n_orders"))
    levels = F.explode(F.array(*[F.struct(F.lit(r).alias("all_regions"), F.lit(c).alias("all_channels")) for r in (False, True) for c in (False, True)]))
    spread = buyers.withColumn("level", levels).select(
        "customer_id", "level.*", "all_categories", "category", "revenue", "n_orders",
        F.when(~F.col("level.all_regions"), F.col("region")).alias("region"), F.when(~F.col("level.all_channels"), F.col("acquisition_channel")).alias("acquisition_channel"))
    group = [*flags, *flags.values()]
    once = spread.groupBy("customer_id", *group).agg(F.sum("revenue").alias("revenue"), F.sum("n_orders").alias("n_orders"))
    return once.groupBy(*group).agg(F.sum("revenue").alias("revenue"), F.sum("n_orders").alias("n_orders"), F.count("customer_id").alias("n_customers"))
