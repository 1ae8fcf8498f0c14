"""Forecast, decomposition and estimate jobs over a raw-layer folder."""

from __future__ import annotations

import datetime as _dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators import demand, repurchase
from shoplens.operators import forecasting as fc
from shoplens.operators import sketches
from shoplens.operators.base import delivered_lines, distinct_orders
from shoplens.operators.decomposition import stl_by_key
from shoplens.operators.timeseries import dense_months_by_key
from shoplens.sources import Catalog, new_run_dir, read_back, write_csv, write_parquet

log = logging.getLogger("shoplens")

HORIZON_DAYS = 548
HOLDOUT_CUT = _dt.date(2021, 12, 31)


def forecast_daily_revenue(spark: SparkSession, root: str, horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """Forecast revenue and COGS for the days after the history ends.

    First scores a refit on history up to 2021-12-31 over 2022 against the
    seasonal naive forecast (written and logged), then fits on the full
    history and writes the forecast as Date, Revenue, COGS.
    """
    cat = Catalog(spark, root)
    labels = fc.daily_ledger_labels(cat["order_lines"], cat["shop_orders"], cat["products"])
    out = new_run_dir(spark, "forecast")
    write_parquet(labels, f"{out}/labels.parquet")
    labels = read_back(spark, f"{out}/labels.parquet")
    holdout = fc.evaluate_holdout(labels, HOLDOUT_CUT)
    write_parquet(holdout, f"{out}/holdout.parquet", single_file=True)
    for r in read_back(spark, f"{out}/holdout.parquet").collect():
        log.info("holdout %s: model MAE %.1f, seasonal naive MAE %.1f", r["target"], r["model_mae"], r["naive_mae"])
    start = labels.agg(F.date_add(F.max("date"), 1).alias("d")).first()["d"]
    forecast = fc.fit_and_forecast(labels, fc.future_days(spark, start, horizon_days))
    write_parquet(forecast, f"{out}/forecast.parquet", sort_by=["date"], single_file=True)
    written = read_back(spark, f"{out}/forecast.parquet")
    write_csv(written.select(F.col("date").alias("Date"), F.col("revenue").alias("Revenue"), F.col("cogs").alias("COGS")),
              f"{out}/submission.csv", single_file=True, sort_by=["Date"])
    return written


def forecast_holdout_report(spark: SparkSession, root: str) -> DataFrame:
    """Mean absolute error of the 2022 holdout forecast against the seasonal naive forecast."""
    cat = Catalog(spark, root)
    labels = fc.daily_ledger_labels(cat["order_lines"], cat["shop_orders"], cat["products"])
    return fc.evaluate_holdout(labels, HOLDOUT_CUT)


def forecast_product_demand(spark: SparkSession, root: str, start: _dt.date = _dt.date(2023, 1, 1), months: int = 18) -> DataFrame:
    """Forecast monthly units of every product from ``start``, for stock planning, and write the forecast.

    The last year before ``start`` is held out first: the error of a forecast from the history before
    it, and of each product's units a year earlier, are written beside the forecast and logged.
    """
    cat = Catalog(spark, root)
    out = new_run_dir(spark, "demand")
    write_parquet(demand.monthly_units(cat["order_lines"], cat["shop_orders"], start), f"{out}/history.parquet")
    units, held_out = read_back(spark, f"{out}/history.parquet"), start.replace(year=start.year - 1)
    tried = demand.demand_forecast(units.where(F.col("month") < F.lit(held_out)), cat["products"], held_out, 12)
    write_parquet(demand.forecast_errors(tried, units), f"{out}/holdout.parquet", single_file=True)
    log.info("demand holdout: %s", read_back(spark, f"{out}/holdout.parquet").first().asDict())
    write_parquet(demand.demand_forecast(units, cat["products"], start, months), f"{out}/forecast.parquet")
    return read_back(spark, f"{out}/forecast.parquet")


def product_demand_profile(spark: SparkSession, root: str) -> DataFrame:
    """Trend, season, peak month and growth of every product's monthly revenue, to steer buying per product."""
    cat = Catalog(spark, root)
    path = f"{new_run_dir(spark, 'demand-profile')}/monthly.parquet"
    write_parquet(demand.monthly_product_revenue(delivered_lines(cat["order_lines"], cat["shop_orders"], cat["products"])), path)
    monthly = read_back(spark, path)
    return demand.demand_profile(monthly, monthly.agg(F.max("month")).first()[0])


def score_repeat_buyers(spark: SparkSession, root: str, as_of: _dt.date = _dt.date(2022, 12, 31), days: int = 90) -> DataFrame:
    """Every buyer's chance of ordering in the ``days`` days after ``as_of``, for choosing whom to win back.

    The last ``days`` days are held out first; how well they were foretold is written beside the scores and logged.
    """
    out = new_run_dir(spark, "repeat-buyers")
    write_parquet(distinct_orders(Catalog(spark, root)["shop_orders"]).select("customer_id", "order_date"), f"{out}/orders.parquet")
    orders, held_out = read_back(spark, f"{out}/orders.parquet"), as_of - _dt.timedelta(days=days)
    write_parquet(repurchase.score_quality(repurchase.repurchase_scores(orders, held_out, days), orders, held_out, days), f"{out}/holdout.parquet", single_file=True)
    log.info("repeat buyers holdout: %s", read_back(spark, f"{out}/holdout.parquet").first().asDict())
    write_parquet(repurchase.repurchase_scores(orders, as_of, days).select("customer_id", "probability"), f"{out}/scores.parquet")
    return read_back(spark, f"{out}/scores.parquet")


def stl_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Robust STL (period 12) of monthly delivered revenue, one fit per product category."""
    cat = Catalog(spark, root)
    dl = delivered_lines(cat["order_lines"], cat["shop_orders"], cat["products"])
    d = dl.withColumn("month", F.trunc("order_date", "month"))
    m = d.groupBy("category", "month").agg(F.sum("gross").alias("revenue"))
    return stl_by_key(dense_months_by_key(m, "category"), ["category"])


def approx_monthly_buyers(spark: SparkSession, root: str) -> DataFrame:
    """Per month and order source: exact distinct orders and the distinct buyers, estimated where large."""
    return sketches.approx_monthly_buyers(Catalog(spark, root)["shop_orders"])


def approx_order_value_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Per order year: paid orders and approximate q25, q50, q75, q99 of order value (rank error <= n / accuracy)."""
    cat = Catalog(spark, root)
    return sketches.approx_order_value_quantiles(cat["payments"], cat["shop_orders"])


def _summary(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    path = f"{new_run_dir(spark, 'summaries')}/{name}.parquet"
    write_parquet(df, path)
    return read_back(spark, path)


def order_value_any_span(spark: SparkSession, root: str) -> DataFrame:
    """Median and 95th percentile of order value for every span of months, from one stored summary per month."""
    cat = Catalog(spark, root)
    return sketches.values_of_spans(_summary(spark, sketches.monthly_value_sketches(cat["payments"], cat["shop_orders"]), "order_values"))


def shared_buyers(spark: SparkSession, root: str) -> DataFrame:
    """Buyers that any two quarters or order sources have in common, from one stored summary per group."""
    return sketches.shared_members(_summary(spark, sketches.buyer_sketches(Catalog(spark, root)["shop_orders"]), "buyers"))
