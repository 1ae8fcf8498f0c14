"""Jobs over whole layers: load, catalogue, clean, validate, split and audit.

Every job takes the Spark session and the folder holding the raw tables
(one Parquet file or folder per table) and returns a DataFrame; jobs that
write do so into a new run folder of their own (see ``shoplens.sources.sinks``).
"""

from __future__ import annotations

import datetime as _dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators import cleaning, profiling, validation
from shoplens.operators.base import TRAIN_END, distinct_orders
from shoplens.sources import RAW_TABLES, Catalog, new_run_dir, publish, published, table_path, write_tables

log = logging.getLogger("shoplens")


def load_raw_tables(spark: SparkSession, root: str) -> DataFrame:
    """Read the twelve raw tables with enforced schemas; rows and columns per table plus TOTAL."""
    cat = Catalog(spark, root)
    return profiling.table_overview({n: cat[n] for n in RAW_TABLES})


def schema_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Every column of every raw table with its stored position and type."""
    return profiling.schema_catalog({n: spark.read.parquet(table_path(root, n)) for n in RAW_TABLES})


CHANGED_BY_CLEANING = ("shop_orders", "order_lines", "customers", "inventory", "promotions", "sales")


def write_cleaned_layer(spark: SparkSession, root: str, out_dir: str | None = None) -> tuple[str, dict[str, DataFrame]]:
    """Apply every cleaning rule and write the cleaned layer; returns its folder and its tables.

    Only tables that cleaning changes are written. Tables passed through
    unchanged are not copied: the layer's manifest points at their raw
    location, so a petabyte of untouched facts is never rewritten.
    """
    cat = Catalog(spark, root)
    raw = {n: cat[n] for n in RAW_TABLES}
    cleaned = cleaning.clean(raw)
    out = out_dir or new_run_dir(spark, "cleaned")
    written = write_tables(spark, {n: cleaned[n] for n in CHANGED_BY_CLEANING}, out)
    manifest = [(n, f"{out}/{n}.parquet") for n in CHANGED_BY_CLEANING] + \
               [(n, table_path(root, n)) for n in RAW_TABLES if n not in CHANGED_BY_CLEANING]
    spark.createDataFrame(manifest, "table_name string, path string").coalesce(1).write.mode("overwrite").json(f"{out}/_manifest")
    publish(spark, "cleaned layer", out)
    layer = {n: cat[n] for n in RAW_TABLES if n not in CHANGED_BY_CLEANING}
    layer.update(written)
    return out, layer


def load_cleaned_layer(spark: SparkSession, folder: str | None = None) -> dict[str, DataFrame]:
    """All tables of a cleaned layer, the current one by default, wherever its manifest says they lie."""
    manifest = spark.read.json(f"{folder or published(spark, 'cleaned layer')}/_manifest").collect()  # one row per table
    return {r["table_name"]: spark.read.parquet(r["path"]) for r in manifest}


def clean_raw_layer(spark: SparkSession, root: str) -> DataFrame:
    """Write the cleaned layer and report rows affected per rule."""
    cat = Catalog(spark, root)
    raw = {n: cat[n] for n in RAW_TABLES}
    out, cleaned = write_cleaned_layer(spark, root)
    log.info("cleaned layer written to %s", out)
    return cleaning.cleaning_report(raw, cleaned)


def validate_cleaned_layer(spark: SparkSession, root: str) -> DataFrame:
    """Clean the raw layer, then run the eighteen checks on the written cleaned layer."""
    cat = Catalog(spark, root)
    _, cleaned = write_cleaned_layer(spark, root)
    result = validation.run_checks(spark, validation.cleaned_layer_checks(cleaned, cat["order_lines"]))
    rows = result.collect()
    passed = sum(1 for r in rows if r["passed"])
    log.info("validation: %d/%d checks passed", passed, len(rows))
    return result


def split_train_validation(spark: SparkSession, root: str, cut: _dt.date = TRAIN_END) -> DataFrame:
    """Cut orders at ``cut``; lines, payments, shipments and customers follow their orders.

    Each table and layer is written to its own folder; the result counts rows
    per table and layer from the written files.
    """
    cat = Catalog(spark, root)
    o = cat["shop_orders"]
    is_train = F.col("order_date") <= F.lit(cut)
    layers = {"train": o.where(is_train), "validation": o.where(~is_train)}
    out = new_run_dir(spark, "split")
    counts = []
    for layer, orders in layers.items():
        keys = distinct_orders(orders).select("order_id", "customer_id")
        tables = {
            "shop_orders": orders,
            "order_lines": cat["order_lines"].join(keys.select("order_id"), "order_id", "left_semi"),
            "payments": cat["payments"].join(keys.select("order_id"), "order_id", "left_semi"),
            "shipments": cat["shipments"].join(keys.select("order_id"), "order_id", "left_semi"),
            "customers": cat["customers"].join(keys.select("customer_id"), "customer_id", "left_semi"),
            "web_traffic": cat["web_traffic"].where((F.col("date") <= F.lit(cut)) if layer == "train" else (F.col("date") > F.lit(cut))),
            "inventory": cat["inventory"].where(
                (F.col("snapshot_date") <= F.lit(cut)) if layer == "train" else (F.col("snapshot_date") > F.lit(cut))),
        }
        written = write_tables(spark, tables, f"{out}/{layer}")
        counts += [df.agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("table_name"), F.lit(layer).alias("layer"), "n_rows") for name, df in written.items()]
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result


def audit_raw_data(spark: SparkSession, root: str) -> DataFrame:
    """One long report of the raw layer: sizes, profiles, keys, orphans, duplicates, anomalies, time order, lead times.

    Rows: section, table_name, item, metric, value (as double). Each section is
    one of the single-purpose reports, stacked.
    """
    from shoplens.operators import operations

    cat = Catalog(spark, root)
    t = {n: cat[n] for n in RAW_TABLES}

    def long(df: DataFrame, section: str, table: str | None, item: str | None, metrics: list[str]) -> DataFrame:
        tcol = F.col(table).cast("string") if table else F.lit(None).cast("string")
        icol = F.col(item).cast("string") if item else F.lit(None).cast("string")
        return df.select(F.lit(section).alias("section"), tcol.alias("table_name"), icol.alias("item"), F.explode(F.array(
            *[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics])).alias("m")) \
            .select("section", "table_name", "item", "m.metric", "m.value")

    parts = [
        long(profiling.table_overview(t), "sizes", "table_name", None, ["n_rows", "n_columns"]),
        long(profiling.column_profile(t), "columns", "table_name", "column_name", ["non_null", "nulls", "null_pct", "n_distinct"]),
        long(profiling.key_uniqueness(t), "keys", "table_name", "key_columns", ["dup_rows", "dup_nonnull", "dup_groups"]),
        long(profiling.orphan_keys(t), "foreign_keys", "child", "parent", ["orphan_keys", "orphan_rows"]),
        long(profiling.duplicate_rows(t), "duplicates", "table_name", None, ["dup_rows", "dup_pct"]),
        long(profiling.order_anomalies(t["shop_orders"], t["payments"], t["order_returns"], t["shipments"]),
             "order_anomalies", None, "anomaly", ["n_orders", "pct_of_orders"]),
        long(profiling.temporal_order(t["shop_orders"], t["customers"], t["shipments"], t["order_returns"], t["reviews"]),
             "time_order", None, "check_name", ["n_checked", "n_violations", "violation_pct"]),
        long(operations.lead_times(t["shop_orders"], t["shipments"], t["order_returns"]), "lead_times", None, "measure",
             ["n", "mean_days", "median_days", "max_days"]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
