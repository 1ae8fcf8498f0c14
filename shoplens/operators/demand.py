"""Monthly demand of many products at once, most of which sell rarely: forecasts and profiles.

A product's units follow its own level times the season of its category. Few sales say little about
a season, so products share their category's, and small categories lean on the whole shop's. A level
is the product's recent sales over what the season made of those months; a product with
little history leans on the average level of its category. Nothing is fitted per product, so a forecast
costs a few grouped sums, however many products there are.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.operators import timeseries as ts
from shoplens.operators.base import lines_with_orders

WINDOW_MONTHS = 36


def monthly_units(lines: DataFrame, orders: DataFrame, before: _dt.date) -> DataFrame:
    """``product_id``, ``month`` and ``units`` of orders dated before ``before``; months without sales are absent."""
    dated = lines_with_orders(lines, orders.where(F.col("order_date") < F.lit(before)))
    return dated.groupBy("product_id", F.trunc("order_date", "month").alias("month")).agg(F.sum("quantity").cast("long").alias("units"))


def demand_forecast(units: DataFrame, products: DataFrame, start: _dt.date, months: int, half_life: float = 6.0,
                    season_units: float = 5000.0, level_months: float = 0.1) -> DataFrame:
    """``product_id``, ``month`` and ``units`` for every product and each of ``months`` months from ``start``, a first of month.

    Sales count half as much for every ``half_life`` months they lie back, and not at all after three years. A
    category's season weighs as its units against ``season_units`` of the whole shop's; a product's level weighs
    as its months on sale against ``level_months`` of its category's average.
    """
    ago = F.months_between(F.lit(start), "month").cast("int")
    catalogue = products.select("product_id", "category")
    recent = units.where((F.col("month") < F.lit(start)) & (ago <= WINDOW_MONTHS)).join(catalogue, "product_id")
    recent = recent.select("product_id", "category", "month", "units", F.pow(F.lit(0.5), (ago - 1) / half_life).alias("weight"))

    # seasons: one row per category and calendar month
    grid = products.sparkSession.range(1, 13).select(F.col("id").cast("int").alias("moy"))
    by_month = recent.groupBy("category", F.month("month").alias("moy")).agg(F.sum("units").alias("u"))
    shop = by_month.groupBy("moy").agg(F.sum("u").alias("shop_u"))
    both = catalogue.select("category").distinct().crossJoin(grid).join(shop, "moy", "left").join(
        by_month.withColumnRenamed("category", "of"), (F.col("of").eqNullSafe(F.col("category"))) & (by_month["moy"] == grid["moy"]), "left") \
        .select("category", grid["moy"], F.coalesce("u", F.lit(0)).alias("u"), F.coalesce("shop_u", F.lit(0)).alias("shop_u"))
    sums = both.groupBy(F.col("category").alias("of")).agg(F.sum("u").alias("all_u"), F.sum("shop_u").alias("all_shop"))
    mixed = F.col("u") + season_units * F.coalesce(F.try_divide("shop_u", "all_shop"), F.lit(1 / 12))
    seasons = both.join(sums, F.col("category").eqNullSafe(F.col("of"))).select(
        "category", "moy", (12 * mixed / (F.col("all_u") + season_units)).alias("season"))

    # what a product sold since month f would have sold at level 1: one row per category and first month
    window = products.sparkSession.range(1, WINDOW_MONTHS + 1).select(
        F.add_months(F.lit(start), -F.col("id").cast("int")).alias("m"), F.pow(F.lit(0.5), (F.col("id") - 1) / half_life).alias("w"))
    past = window.join(seasons, F.month("m") == F.col("moy")).select("category", "m", (F.col("w") * F.col("season")).alias("reach"))
    reach = past.select("category", F.col("m").alias("first")).join(past.withColumnRenamed("category", "of"), F.col("of").eqNullSafe(F.col("category")) & (F.col("m") >= F.col("first"))) \
        .groupBy(F.col("category").alias("of"), "first").agg(F.sum("reach").alias("reach"))

    first_sale = units.where(F.col("month") < F.lit(start)).groupBy("product_id").agg(F.min("month").alias("first_sale"))
    sold = recent.groupBy("product_id").agg(F.sum(F.col("units") * F.col("weight")).alias("sold"))
    oldest = F.add_months(F.lit(start), -WINDOW_MONTHS)
    each = catalogue.join(first_sale, "product_id", "left").join(sold, "product_id", "left").select(
        "product_id", "category", F.coalesce("sold", F.lit(0.0)).alias("sold"), F.greatest(F.coalesce("first_sale", oldest), oldest).alias("since"))
    each = each.join(reach, F.col("category").eqNullSafe(F.col("of")) & (F.col("since") == F.col("first"))).drop("of", "first", "since")
    average = each.groupBy(F.col("category").alias("of")).agg((F.sum("sold") / F.sum("reach")).alias("average"))
    level = (F.col("sold") + level_months * F.col("average")) / (F.col("reach") + level_months)
    levels = each.join(average, F.col("category").eqNullSafe(F.col("of"))).select("product_id", "category", level.alias("level"))

    ahead = products.sparkSession.range(months).select(F.add_months(F.lit(start), F.col("id").cast("int")).alias("month"))
    plan = ahead.join(seasons.withColumnRenamed("category", "of"), F.month("month") == F.col("moy"))
    # the middle of a Poisson count lies about a third below its mean, and misses least
    expected = F.greatest(F.col("level") * F.col("season") - 1 / 3, F.lit(0.0))
    return levels.join(F.broadcast(plan), F.col("category").eqNullSafe(F.col("of"))).select("product_id", "month", expected.alias("units"))


def forecast_errors(forecast: DataFrame, units: DataFrame) -> DataFrame:
    """Mean absolute error of ``forecast`` and of the seasonal naive one: each product's units a year before."""
    earlier = units.select("product_id", F.add_months("month", 12).alias("month"), F.col("units").alias("naive"))
    both = forecast.join(units.withColumnRenamed("units", "sold"), ["product_id", "month"], "left").join(earlier, ["product_id", "month"], "left")
    sold, naive = F.coalesce("sold", F.lit(0)), F.coalesce("naive", F.lit(0))
    return both.agg(F.avg(F.abs(F.col("units") - sold)).alias("mean_error"), F.avg(F.abs(naive - sold)).alias("naive_error"))


def monthly_product_revenue(delivered: DataFrame) -> DataFrame:
    """``product_id``, ``month`` and ``revenue`` of delivered lines; months without sales are absent."""
    return delivered.groupBy("product_id", F.trunc("order_date", "month").alias("month")).agg(F.sum("gross").alias("revenue"))


def demand_profile(monthly: DataFrame, last_month: _dt.date | None) -> DataFrame:
    """One row per product: size, slope, growth, strength of trend and season, and peak month of its monthly revenue.

    Each product's series runs from its own first month to ``last_month``, with 0 where it sold nothing, and is
    judged by itself: other products don't change its row. Growth, strengths and peak need two years of history.
    Effects that differ by less than a millionth of the mean month count as equal; the earliest calendar month wins.
    """
    keys, end = ["product_id"], F.lit(last_month).cast("date")
    sold = monthly.groupBy(*keys).agg(F.min("month").alias("first_month"), F.map_from_entries(F.collect_list(F.struct("month", "revenue"))).alias("sold"))
    series = sold.select(*keys, "first_month", "sold", F.explode(F.sequence("first_month", end, F.expr("interval 1 month"))).alias("month")).select(
        *keys, "first_month", "month", F.coalesce(F.element_at("sold", F.col("month")), F.lit(0.0)).alias("revenue"))

    ago = F.months_between(end, "month").cast("int")
    year = lambda first: F.sum(F.when((ago >= first) & (ago < first + 12), F.col("revenue")))
    sums = series.groupBy(*keys, "first_month").agg(
        F.count(F.lit(1)).cast("int").alias("n_months"), F.sum("revenue").alias("revenue"),
        F.regr_slope("revenue", -ago.cast("double")).alias("slope"), year(0).alias("late"), year(12).alias("early"))
    growth = F.when((F.col("n_months") >= 24) & (F.col("early") > 0), 100 * (F.col("late") - F.col("early")) / F.col("early"))

    parts = ts.additive_decomposition(series, keys=keys)
    strength = lambda name: F.max(F.when(F.col("component") == name, F.col("strength"))).alias(f"{name}_strength")
    strengths = ts.decomposition_strength(parts, keys).groupBy(*keys).agg(strength("trend"), strength("seasonal"))
    effects = parts.groupBy(*keys).agg(F.collect_set(F.struct("month_of_year", "seasonal")).alias("effects"), F.avg("revenue").alias("mean"))
    top = F.array_max(F.transform("effects", lambda e: e["seasonal"])) - F.col("mean") * 1e-6
    peaks = effects.select(*keys, F.array_min(F.transform(F.filter("effects", lambda e: e["seasonal"] >= top), lambda e: e["month_of_year"])).alias("peak_month"))
    return sums.join(strengths, keys, "left").join(peaks, keys, "left").select(
        *keys, "first_month", "n_months", "revenue", "slope", growth.alias("yoy_pct"), "trend_strength", "seasonal_strength", "peak_month")
