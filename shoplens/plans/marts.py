"""Mart builds, daily measures and enrichments as jobs over a raw-layer folder."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators import marts
from shoplens.operators.base import delivered_lines as _delivered_lines
from shoplens.plans.layers import load_cleaned_layer, write_cleaned_layer
from shoplens.sources import Catalog, new_run_dir, publish, published, read_back, write_parquet

log = logging.getLogger("shoplens")


def _transaction_master(cat: Mapping[str, DataFrame], by_year: bool = False) -> DataFrame:
    return marts.transaction_master(cat["order_lines"], cat["shop_orders"], cat["customers"], cat["zip_areas"],
                                    cat["products"], cat["payments"], cat["shipments"], cat["promotions"], by_year)


def _returns_enriched(cat: Mapping[str, DataFrame]) -> DataFrame:
    return marts.returns_enriched(cat["order_returns"], cat["shop_orders"], cat["customers"], cat["zip_areas"], cat["products"])


def _reviews_enriched(cat: Mapping[str, DataFrame]) -> DataFrame:
    return marts.reviews_enriched(cat["reviews"], cat["shop_orders"], cat["customers"], cat["zip_areas"], cat["products"])


def _daily_summary(cat: Mapping[str, DataFrame]) -> DataFrame:
    return marts.daily_summary(cat["order_lines"], cat["shop_orders"], cat["products"], cat["web_traffic"],
                               cat["order_returns"], cat["shipments"], cat["payments"], cat["inventory"], cat.get("sales"))


def _write(spark: SparkSession, name: str, df: DataFrame, out: str | None = None, **kw) -> DataFrame:
    path = f"{out or new_run_dir(spark, 'marts')}/{name}.parquet"
    write_parquet(df, path, **kw)
    publish(spark, f"mart {name}", path)
    log.info("mart %s written to %s", name, path)
    return read_back(spark, path)


def load_mart(spark: SparkSession, name: str) -> DataFrame:
    """The current version of a mart by its name, such as ``transaction_master``."""
    m = read_back(spark, published(spark, f"mart {name}"))
    return m.select(*marts.TRANSACTION_MASTER_COLUMNS) if name == "transaction_master" else m


def _write_transaction_master(spark: SparkSession, cat: Mapping[str, DataFrame], out: str | None = None) -> DataFrame:
    # partitioned by order year so that time-bounded readers prune whole years
    m = _write(spark, "transaction_master", _transaction_master(cat, by_year=True), out, partition_by=["order_year"], gathered=True)
    return m.select(*marts.TRANSACTION_MASTER_COLUMNS)


def build_transaction_master(spark: SparkSession, root: str) -> DataFrame:
    """Write the line-grain mart (ZSTD Parquet, by order year) and log rows, distinct orders and date span."""
    m = _write_transaction_master(spark, Catalog(spark, root))
    stats = m.agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("order_id").alias("orders"),
                  F.min("order_date").alias("first"), F.max("order_date").alias("last")).first()
    log.info("transaction_master: %s", stats.asDict())
    return m


def _changed_years(old: Mapping[str, DataFrame], new: Mapping[str, DataFrame]) -> list[int | None]:
    """Order years whose lines differ between two states of the raw layer, ``new`` having all rows of ``old``.

    Exact copies of known rows change nothing. A line without an order belongs to the year None.
    """
    keys = ["order_id", "line_no"]
    known = old["shop_orders"].select("order_id").distinct()
    years = new["shop_orders"].select("order_id", F.year("order_date").alias("order_year")).distinct()
    fresh = new["order_lines"].select(*keys).distinct().join(old["order_lines"].select(*keys), keys, "left_anti")
    # a line that waited for its order leaves one year and enters another
    waited = old["order_lines"].select("order_id").join(known, "order_id", "left_anti").join(years, "order_id").distinct()
    entered = fresh.join(years, "order_id", "left").select("order_year").union(waited.select("order_year"))
    return [r[0] for r in entered.union(waited.select(F.lit(None).cast("int"))).distinct().collect()]  # one row per year


def _lines_of_years(cat: Mapping[str, DataFrame], years: list[int | None]) -> dict[str, DataFrame]:
    """The layer with only those order lines, and orders, that belong to ``years``."""
    orders = cat["shop_orders"].where(F.year("order_date").isin([y for y in years if y is not None]))
    lines = cat["order_lines"].join(orders.select("order_id").distinct(), "order_id", "left_semi")
    if None in years:
        lines = lines.unionByName(cat["order_lines"].join(cat["shop_orders"].select("order_id"), "order_id", "left_anti"))
    return dict(cat) | {"shop_orders": orders, "order_lines": lines}


def refresh_transaction_mart(spark: SparkSession, root: str, since: str = "2022-02-01T00:00:00Z") -> DataFrame:
    """Write the line-grain mart as of ``since``, take in what landed later, and report both states by order year.

    Only years whose lines changed are written again, each in its place; the files of the others stay as they
    are. Columns: order_year (null for lines whose order hasn't landed), n_rows_before, n_rows, revenue, rewritten.
    """
    new = dict(Catalog(spark, root))
    then = {t: new[t].where(F.col("loaded_at") < F.lit(since).cast("timestamp")) for t in ("shop_orders", "order_lines")}
    path = f"{new_run_dir(spark, 'marts')}/transaction_master.parquet"
    write_parquet(_transaction_master(new | then, by_year=True), path, partition_by=["order_year"], gathered=True)
    schema = read_back(spark, path).schema

    def per_year() -> DataFrame:
        return spark.read.schema(schema).parquet(path).groupBy("order_year").agg(F.count(F.lit(1)).alias("n_rows"), F.sum("line_revenue").alias("revenue"))

    before = spark.createDataFrame([(r["order_year"], r["n_rows"]) for r in per_year().collect()], "year int, n_rows_before long")
    years = _changed_years(new | then, new)
    if years:
        part = _transaction_master(_lines_of_years(new, years), by_year=True)
        if None in years:  # a year that ends up without rows isn't written below
            part.where("order_year is null").drop("order_year").write.mode("overwrite").option("compression", "zstd") \
                .parquet(f"{path}/order_year=__HIVE_DEFAULT_PARTITION__")
        part.where("order_year is not null").write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
            .option("compression", "zstd").partitionBy("order_year").parquet(path)
    log.info("transaction_master: years written again: %s", years)
    rewritten = F.coalesce(F.col("order_year").isin([y for y in years if y is not None]), F.lit(None in years))
    return per_year().join(before, F.col("order_year").eqNullSafe(F.col("year")), "left").select(
        "order_year", F.coalesce("n_rows_before", F.lit(0)).cast("long").alias("n_rows_before"), "n_rows", "revenue", rewritten.alias("rewritten"))


def build_returns_enriched(spark: SparkSession, root: str) -> DataFrame:
    """Write the return-grain mart (ZSTD Parquet) and return it read back."""
    return _write(spark, "returns_enriched", _returns_enriched(Catalog(spark, root)))


def build_reviews_enriched(spark: SparkSession, root: str) -> DataFrame:
    """Write the review-grain mart (ZSTD Parquet) and return it read back."""
    return _write(spark, "reviews_enriched", _reviews_enriched(Catalog(spark, root)))


def build_daily_summary(spark: SparkSession, root: str) -> DataFrame:
    """Write the day-grain mart sorted by date (one small, ordered file)."""
    return _write(spark, "daily_summary", _daily_summary(Catalog(spark, root)), sort_by=["date"], single_file=True)


def build_customer_master(spark: SparkSession, root: str) -> DataFrame:
    """Write the customer-grain mart (ZSTD Parquet) and return it read back."""
    cat = Catalog(spark, root)
    return _write(spark, "customer_master", marts.customer_master(
        cat["customers"], cat["zip_areas"], cat["shop_orders"], cat["payments"], cat["order_lines"], cat["order_returns"], cat["reviews"]))


def build_all_marts(spark: SparkSession, cat: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Write the four marts of a layer's tables into one run folder, concurrently, and return them read back."""
    from concurrent.futures import ThreadPoolExecutor

    out = new_run_dir(spark, "marts")
    jobs = {
        "transaction_master": lambda: _write_transaction_master(spark, cat, out),
        "returns_enriched": lambda: _write(spark, "returns_enriched", _returns_enriched(cat), out),
        "reviews_enriched": lambda: _write(spark, "reviews_enriched", _reviews_enriched(cat), out),
        "daily_summary": lambda: _write(spark, "daily_summary", _daily_summary(cat), out, sort_by=["date"], single_file=True),
    }
    with ThreadPoolExecutor(max_workers=len(jobs)) as pool:
        futures = {name: pool.submit(fn) for name, fn in jobs.items()}
        return {name: f.result() for name, f in futures.items()}


def mart_statistics(spark: SparkSession, root: str) -> DataFrame:
    """Rows, distinct ids, date span and mean rating or total revenue of each mart."""
    m = build_all_marts(spark, Catalog(spark, root))
    return marts.mart_stats(m["transaction_master"], m["returns_enriched"], m["reviews_enriched"], m["daily_summary"])


def rebuild_marts_from_cleaned(spark: SparkSession, root: str) -> DataFrame:
    """Clean the raw layer, build the four marts from the cleaned tables, and measure them as loaded by name."""
    write_cleaned_layer(spark, root)
    cleaned = load_cleaned_layer(spark)
    # a cleaned order has one line per product, which can number its lines
    build_all_marts(spark, cleaned | {"order_lines": cleaned["order_lines"].withColumns(
        {"line_no": F.col("product_id"), "loaded_at": F.lit(None).cast("timestamp")})})
    return marts.mart_stats(*[load_mart(spark, m) for m in ("transaction_master", "returns_enriched", "reviews_enriched", "daily_summary")])


def daily_order_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per order date: orders, distinct buyers and orders per status."""
    return marts.daily_order_counts(Catalog(spark, root)["shop_orders"])


def daily_item_measures(spark: SparkSession, root: str) -> DataFrame:
    """Per order date: units, gross revenue, discounts, distinct products and promotion usage."""
    cat = Catalog(spark, root)
    return marts.daily_item_measures(cat["order_lines"], cat["shop_orders"])


def daily_traffic_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per date: summed sessions, visitors and views; plain means of bounce rate and duration."""
    return marts.daily_traffic_totals(Catalog(spark, root)["web_traffic"])


def daily_return_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per return date: return rows, units returned and refund total."""
    return marts.daily_return_totals(Catalog(spark, root)["order_returns"])


def daily_shipment_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per ship date: shipment rows with mean and total shipping fee."""
    return marts.daily_shipment_totals(Catalog(spark, root)["shipments"])


def daily_payment_means(spark: SparkSession, root: str) -> DataFrame:
    """Per order date: mean payment value and mean instalments of the day's payments."""
    cat = Catalog(spark, root)
    return marts.daily_payment_means(cat["payments"], cat["shop_orders"])


def prior_month_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Every calendar day from the first to the last order date with the prior month-end totals."""
    cat = Catalog(spark, root)
    return marts.prior_month_inventory_days(cat["shop_orders"], cat["inventory"])


def enrich_orders_paid(spark: SparkSession, root: str) -> DataFrame:
    """Distinct orders with paid total (null when unpaid), calendar fields and delivery region."""
    cat = Catalog(spark, root)
    return marts.enrich_orders(cat["shop_orders"], cat["payments"], cat["zip_areas"])


def enrich_line_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Distinct lines with net item_revenue, item_profit, discount_rate and is_discounted."""
    cat = Catalog(spark, root)
    return marts.enrich_items(cat["order_lines"], cat["products"])


def shipment_delivery_times(spark: SparkSession, root: str) -> DataFrame:
    """Shipment rows with delivery time in days."""
    return marts.enrich_shipments(Catalog(spark, root)["shipments"])


DELIVERED_LINE_COLUMNS = ["order_id", "line_no", "product_id", "customer_id", "order_date", "quantity", "unit_price",
                          "discount_amount", "promo_id", "promo_id_2", "gross", "cogs", "profit"]


def delivered_lines(spark: SparkSession, root: str) -> DataFrame:
    """Distinct lines of delivered training orders with gross revenue, cost, profit, date and customer."""
    cat = Catalog(spark, root)
    return _delivered_lines(cat["order_lines"], cat["shop_orders"], cat["products"]).select(*DELIVERED_LINE_COLUMNS)


def order_economics(spark: SparkSession, root: str) -> DataFrame:
    """Per order of delivered lines: gross, cogs, profit, units, distinct products, discount, margin %."""
    cat = Catalog(spark, root)
    return marts.order_economics(_delivered_lines(cat["order_lines"], cat["shop_orders"], cat["products"]))
