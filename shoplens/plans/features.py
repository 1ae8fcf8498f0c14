"""Forecasting feature jobs over a raw-layer folder, and the wide feature table export."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators import features as ft
from shoplens.operators.base import daily_base, delivered_lines
from shoplens.sources import Catalog, materialize, new_run_dir, read_back, write_csv, write_parquet

log = logging.getLogger("shoplens")


def _dl_base(spark: SparkSession, root: str) -> tuple[Catalog, DataFrame, DataFrame]:
    cat = Catalog(spark, root)
    dl = delivered_lines(cat["order_lines"], cat["shop_orders"], cat["products"])
    return cat, dl, daily_base(dl)


def calendar_features(spark: SparkSession, root: str) -> DataFrame:
    """Calendar parts, local season, shopping-event windows and Fourier terms per date."""
    _, _, base = _dl_base(spark, root)
    return ft.calendar_features(base.select("date"))


def lag_features(spark: SparkSession, root: str) -> DataFrame:
    """c_lag_L = the value L rows earlier; revenue_last_week/month/year alias lags 7, 30, 365."""
    return ft.lag_features(_dl_base(spark, root)[2])


def change_features(spark: SparkSession, root: str) -> DataFrame:
    """Differences at 1, 7, 30 rows and fractional changes at 1, 7 (null on a 0 base). Includes the same day."""
    return ft.change_features(_dl_base(spark, root)[2])


def rolling_features(spark: SparkSession, root: str) -> DataFrame:
    """Lagged means and sample std of each column; revenue min/max; revenue_cv_30; expanding mean."""
    return ft.rolling_features(_dl_base(spark, root)[2])


def ewm_features(spark: SparkSession, root: str) -> DataFrame:
    """y[0] null, y[1] = x[0], y[t] = (1 - a) y[t-1] + a x[t-1] with a = 2 / (span + 1)."""
    return ft.ewm_features(_dl_base(spark, root)[2])


def category_share_features(spark: SparkSession, root: str) -> DataFrame:
    """Per date and feature (share_<dim>_<value>): value's share of the day's gross and its lagged mean 7."""
    _, dl, base = _dl_base(spark, root)
    return ft.category_share_features(dl, base)


def price_feature(spark: SparkSession, root: str) -> DataFrame:
    """Daily mean unit price of delivered lines and its mean over the previous seven days."""
    _, dl, base = _dl_base(spark, root)
    return ft.price_feature(dl, base)


def customer_activity_features(spark: SparkSession, root: str) -> DataFrame:
    """Active buyers, signups and share of first-order lines per date, with lagged means."""
    cat, dl, base = _dl_base(spark, root)
    return ft.customer_activity_features(dl, base, cat["customers"])


def traffic_features(spark: SparkSession, root: str) -> DataFrame:
    """Lagged daily sessions, their lagged means and the 7-to-30-day ratio."""
    cat, _, base = _dl_base(spark, root)
    return ft.traffic_features(base, cat["web_traffic"])


def promo_activity_features(spark: SparkSession, root: str) -> DataFrame:
    """Campaigns active per day, its lag, and lagged means of the promotion rate."""
    cat, _, base = _dl_base(spark, root)
    return ft.promo_activity_features(base, cat["promotions"])


def stock_features(spark: SparkSession, root: str) -> DataFrame:
    """Total stock of the latest snapshot on or before each date (0 before the first), lag 1, lagged mean 7."""
    cat, _, base = _dl_base(spark, root)
    return ft.stock_features(base, cat["inventory"])


def feature_table(cat: Catalog, warmup_days: int = 365) -> DataFrame:
    """The dense daily base joined on date with every feature group, rows after the warm-up year.

    Share features are pivoted wide over the (bounded, listed) category and
    segment names. Every group is one row per date, so the joins are between
    day tables a few thousand rows long.
    """
    # every feature group reads these two, so each is computed once and checkpointed
    dl = materialize(delivered_lines(cat["order_lines"], cat["shop_orders"], cat["products"]).select(
        "order_id", "customer_id", "order_date", "product_id", "quantity", "unit_price", "discount_amount", "promo_id",
        "category", "segment", "gross", "cogs", "profit"))
    base = materialize(daily_base(dl))
    shares = materialize(ft.category_share_features(dl, base))
    names = sorted(r["feature"] for r in shares.select("feature").distinct().collect())
    wide_shares = shares.groupBy("date").pivot("feature", names).agg(F.first("share")).join(
        shares.groupBy("date").pivot("feature", names).agg(F.first("share_lag7_mean"))
        .select("date", *[F.col(n).alias(f"{n}_lag7_mean") for n in names]), "date")
    groups = [
        ft.calendar_features(base.select("date")),
        ft.lag_features(base),
        ft.change_features(base),
        ft.rolling_features(base),
        ft.ewm_features(base),
        wide_shares,
        ft.price_feature(dl, base),
        ft.customer_activity_features(dl, base, cat["customers"]),
        ft.traffic_features(base, cat["web_traffic"]),
        ft.promo_activity_features(base, cat["promotions"]),
        ft.stock_features(base, cat["inventory"]),
    ]
    out = base
    for g in groups:
        out = out.join(g, "date", "left")
    first = base.agg(F.min("date").alias("_first"))
    return out.crossJoin(first).where(F.col("date") > F.date_add("_first", warmup_days)).drop("_first")


def build_feature_table(spark: SparkSession, root: str) -> DataFrame:
    """Build the wide daily feature table after a 365-day warm-up and export it as Parquet and CSV."""
    table = feature_table(Catalog(spark, root))
    out = new_run_dir(spark, "features")
    write_parquet(table, f"{out}/feature_table.parquet", sort_by=["date"], single_file=True)
    written = read_back(spark, f"{out}/feature_table.parquet")
    write_csv(written, f"{out}/feature_table.csv", single_file=True, sort_by=["date"])
    log.info("feature table: %d columns written to %s", len(written.columns), out)
    return written
