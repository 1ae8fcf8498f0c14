"""Layers and marts are loaded by name, and writing again replaces what readers see."""

import pytest

from shoplens.plans import layers, marts
from shoplens.sources import RAW_TABLES, published


def test_rebuilt_marts_load_by_name_and_repeat(spark, sf_small):
    first = {r["mart"]: r for r in marts.rebuild_marts_from_cleaned(spark, sf_small).collect()}
    before = published(spark, "mart returns_enriched")
    second = {r["mart"]: r for r in marts.rebuild_marts_from_cleaned(spark, sf_small).collect()}
    assert set(first) == {"transaction_master", "returns_enriched", "reviews_enriched", "daily_summary"}
    assert all((a.n_rows, a.n_ids, a.first_date, a.last_date) == (b.n_rows, b.n_ids, b.first_date, b.last_date)
               and a.total_revenue == pytest.approx(b.total_revenue) for a, b in ((first[m], second[m]) for m in first))
    assert published(spark, "mart returns_enriched") != before
    raw = spark.read.parquet(f"{sf_small}/order_returns.parquet").count()
    assert first["returns_enriched"].n_rows == raw == marts.load_mart(spark, "returns_enriched").count()


def test_cleaned_layer_holds_every_table(spark, sf_small):
    folder, written = layers.write_cleaned_layer(spark, sf_small)
    loaded = layers.load_cleaned_layer(spark)
    assert set(loaded) == {*RAW_TABLES, "sales"} and loaded.keys() == layers.load_cleaned_layer(spark, folder).keys()
    assert "is_unrefunded" in loaded["shop_orders"].columns and loaded["order_lines"].columns == written["order_lines"].columns
    with pytest.raises(LookupError):
        published(spark, "nothing of this name")


def test_audit_stacks_all_reports(spark, sf_small):
    rows = layers.audit_raw_data(spark, sf_small).collect()
    assert {r.section for r in rows} == {"sizes", "columns", "keys", "foreign_keys", "duplicates", "order_anomalies", "time_order", "lead_times"}
    lines = spark.read.parquet(f"{sf_small}/order_lines.parquet").count()
    assert [r.value for r in rows if (r.section, r.table_name, r.metric) == ("sizes", "order_lines", "n_rows")] == [lines]
