"""Hand-computed cases for the operators, on small frames built here (made-up rows, odd values included)."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplens.functions.stats import exact_quantiles, global_positions, quantiles_from_counts, rank_quartile, sample_skewness
from shoplens.operators.base import distinct_lines
from shoplens.operators.cubes import revenue_cube
from shoplens.operators import cleaning, customers, features, marts, products, profiling, timeseries
from shoplens.sources import RAW_SCHEMAS, SchemaMismatch, enforce_schema

D = dt.date


def make(spark, table, rows):
    """A raw-table frame from dicts; columns not given are null."""
    schema = RAW_SCHEMAS[table]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def series(spark, values, start=D(2020, 1, 1), col="revenue"):
    return spark.createDataFrame([(start + dt.timedelta(days=i), float(v)) for i, v in enumerate(values)], f"date date, {col} double")


def by(df, key):
    return {r[key]: r for r in df.collect()}


def test_unrefunded_flag_uses_key_sets(spark):
    orders = make(spark, "shop_orders", [
        {"order_id": i, "order_date": D(2020, 1, 1), "customer_id": 1, "order_status": "cancelled"} for i in (1, 2, 3, 4)
    ] + [{"order_id": 4, "order_date": D(2020, 1, 1), "customer_id": 1, "order_status": "cancelled"}])  # re-delivered copy
    payments = make(spark, "payments", [{"order_id": 1, "payment_value": 5.0}, {"order_id": 2, "payment_value": 5.0},
                                        {"order_id": 4, "payment_value": 1.0}, {"order_id": 4, "payment_value": 2.0}])
    returns = make(spark, "order_returns", [{"return_id": "R1", "order_id": 2, "product_id": 9}])
    shipments = make(spark, "shipments", [])
    out = by(cleaning.flag_order_anomalies(orders, payments, returns, shipments), "order_id")
    assert [out[i]["is_unrefunded"] for i in (1, 2, 3, 4)] == [1, 0, 0, 1]
    assert len(out) == 4


def test_health_index_supply_bands(spark):
    rows = [{"snapshot_date": D(2020, 1, 31), "product_id": i, "stockout_flag": 0, "overstock_flag": 0, "fill_rate": 1.0,
             "days_of_supply": d} for i, d in enumerate([6.0, 7.0, 30.0, 90.0, 365.0, 600.0, None])]
    out = cleaning.inventory_health(make(spark, "inventory", rows)).orderBy("product_id").collect()
    assert [r["inventory_health_index"] for r in out] == [75.0, 75.0, 100.0, 100.0, 80.0, 80.0, 80.0]


def test_signup_repair(spark):
    cust = make(spark, "customers", [
        {"customer_id": 1, "zip": 1, "signup_date": D(2020, 5, 1)}, {"customer_id": 2, "zip": 1, "signup_date": D(2020, 1, 1)},
        {"customer_id": 3, "zip": 1, "signup_date": D(2020, 1, 1)}, {"customer_id": 4, "zip": 1, "signup_date": None}])
    orders = make(spark, "shop_orders", [{"order_id": 1, "customer_id": 1, "order_date": D(2020, 3, 1)},
                                         {"order_id": 2, "customer_id": 2, "order_date": D(2020, 3, 1)},
                                         {"order_id": 3, "customer_id": 4, "order_date": D(2020, 3, 1)}])
    out = by(cleaning.repair_signup(cust, orders), "customer_id")
    assert out[1]["signup_date"] == D(2020, 3, 1) and out[1]["signup_date_original"] == D(2020, 5, 1)
    assert out[2]["signup_date"] == D(2020, 1, 1)
    assert out[3]["signup_date"] == D(2020, 1, 1)
    assert out[4]["signup_date"] is None


def test_cart_merge_first_non_null_and_total_quantity(spark):
    lines = make(spark, "order_lines", [
        {"order_id": 1, "line_no": 1, "product_id": 7, "quantity": 1, "unit_price": 10.0, "promo_id": None},
        {"order_id": 1, "line_no": 2, "product_id": 7, "quantity": 2, "unit_price": 12.0, "promo_id": "P1", "discount_amount": 3.0},
        {"order_id": 1, "line_no": 2, "product_id": 7, "quantity": 2, "unit_price": 12.0, "promo_id": "P1", "discount_amount": 3.0},
        {"order_id": 1, "line_no": 3, "product_id": 8, "quantity": 0, "unit_price": 5.0}])
    out = by(cleaning.merge_cart_duplicates(lines), "product_id")
    assert out[7]["quantity"] == 3 and out[7]["promo_id"] == "P1" and out[7]["unit_price"] == 10.0
    assert out[7]["discount_amount"] == 3.0 and out[8]["discount_amount"] == 0.0
    assert sum(r["quantity"] for r in out.values()) == 3


def test_orphan_reported_when_parent_has_null(spark):
    tables = {
        "shop_orders": make(spark, "shop_orders", [{"order_id": 1, "customer_id": 5}, {"order_id": 2, "customer_id": None}]),
        "customers": make(spark, "customers", [{"customer_id": None, "zip": 1}, {"customer_id": 1, "zip": 1}]),
    }
    out = profiling.orphan_keys(tables, [("shop_orders", "customer_id", "customers", "customer_id")]).first()
    assert (out["orphan_keys"], out["orphan_rows"]) == (1, 1)


def test_transaction_master_sunday_and_zero_quantity(spark):
    t = {name: make(spark, name, []) for name in RAW_SCHEMAS}
    t["shop_orders"] = make(spark, "shop_orders", [{"order_id": 1, "order_date": D(2023, 1, 1), "customer_id": 1}])
    t["order_lines"] = make(spark, "order_lines", [{"order_id": 1, "line_no": 1, "product_id": 1, "quantity": 0, "unit_price": 10.0},
                                                   {"order_id": 2, "line_no": 1, "product_id": 1, "quantity": 1, "unit_price": 1.0}])
    m = marts.transaction_master(t["order_lines"], t["shop_orders"], t["customers"], t["zip_areas"], t["products"],
                                 t["payments"], t["shipments"], t["promotions"])
    rows = by(m, "order_id")
    assert len(m.columns) == 49 and len(rows) == 2  # the line without an order is kept
    assert rows[1]["order_dow"] == 0 and rows[1]["gross_margin"] == 0.0


def test_prior_month_snapshot_exact_date(spark):
    inv = make(spark, "inventory", [{"snapshot_date": D(2020, 2, 29), "product_id": 1, "stock_on_hand": 7},
                                    {"snapshot_date": D(2020, 1, 31), "product_id": 1, "stock_on_hand": 3}])
    days = spark.createDataFrame([(D(2020, 3, 31),)], "date date")
    r = marts.prior_month_inventory(days, inv).first()
    assert r["inv_snapshot_date"] == D(2020, 2, 29) and r["inv_stock_on_hand"] == 7
    r = marts.prior_month_inventory(days, inv.where(F.col("snapshot_date") != D(2020, 2, 29))).first()
    assert r["inv_stock_on_hand"] is None


def test_centred_window_of_four(spark):
    s = series(spark, [1, 2, 4, 8, 16, 32])
    out = s.select("date", timeseries.centred_mean("revenue", 4).alias("m")).orderBy("date").collect()
    assert [r["m"] for r in out] == [None, None, 3.75, 7.5, 15.0, None]


def test_sample_skewness(spark):
    s = series(spark, [1, 2, 4, 8, 16, 32])
    assert s.agg(sample_skewness("revenue")).first()[0] == pytest.approx(1.499693, abs=1e-6)


def test_ewm_recursion(spark):
    out = features.ewm_features(series(spark, [1, 2, 4, 8, 16, 32]), spans=(7,)).orderBy("date").collect()
    got = [r["revenue_ewm_7"] for r in out]
    assert got[0] is None
    assert got[1:] == pytest.approx([1, 1.25, 1.9375, 3.453125, 6.58984375], rel=1e-12)


def test_ewm_matches_recursion_on_long_series(spark):
    rng = np.random.default_rng(3)
    x = rng.gamma(2.0, 100.0, 800)
    out = features.ewm_features(series(spark, x), spans=(30,)).orderBy("date").collect()
    a, y = 2 / 31, [None, x[0]]
    for t in range(2, len(x)):
        y.append((1 - a) * y[-1] + a * x[t - 1])
    got = [r["revenue_ewm_30"] for r in out]
    assert got[0] is None
    assert got[1:] == pytest.approx(y[1:], rel=1e-12)


def test_rank_quartiles_of_six(spark):
    df = spark.createDataFrame([(i, 6) for i in range(1, 7)], "rk int, n int")
    assert [r[0] for r in df.orderBy("rk").select(rank_quartile("rk", "n")).collect()] == [1, 1, 2, 3, 4, 4]


def test_equal_recency_scores_all_one(spark):
    orders = make(spark, "shop_orders", [{"order_id": i, "customer_id": i, "order_date": D(2021, 5, 1)} for i in range(1, 6)])
    payments = make(spark, "payments", [{"order_id": i, "payment_value": float(i)} for i in range(1, 6)])
    out = customers.rfm_rules(orders, payments).collect()
    assert {r["r_score"] for r in out} == {1}


def test_abc_classes(spark):
    lines = make(spark, "order_lines", [{"order_id": 1, "line_no": i, "product_id": p, "quantity": 1, "unit_price": v}
                                        for i, (p, v) in enumerate([(1, 80.0), (2, 15.0), (3, 5.0)])])
    prods = make(spark, "products", [{"product_id": p} for p in (1, 2, 3)])
    out = by(products.abc_classify(lines, prods), "product_id")
    assert [out[p]["abc"] for p in (1, 2, 3)] == ["A", "B", "C"]


def test_elasticity_keeps_levels_with_thirty_lines(spark):
    el = spark.createDataFrame(
        [(i, D(2020, 1, 1 + i % 20), "Tops", 100.0, 30.0, 0.0) for i in range(40)]
        + [(100 + i, D(2020, 2, 1 + i % 20), "Tops", 90.0, 20.0, 10.0) for i in range(29)]
        + [(200 + i, D(2020, 3, 1 + i % 20), "Tops", 80.0, 10.0, 20.0) for i in range(30)],
        "order_id long, order_date date, category string, gross double, profit double, level double")
    assert [r["level"] for r in products.discount_elasticity(el).collect()] == [20.0]


def test_active_promotions_inclusive(spark):
    promos = make(spark, "promotions", [{"promo_id": "A", "start_date": D(2020, 1, 1), "end_date": D(2020, 1, 3)},
                                        {"promo_id": "B", "start_date": D(2020, 1, 3), "end_date": D(2020, 1, 4)}])
    out = features.active_promotions(promos).orderBy("date").collect()
    assert [r["active_promos"] for r in out] == [1, 1, 2, 1]


def test_constant_column_is_dropped_without_error(spark):
    df = spark.createDataFrame([(float(i), 5.0, float(i * i)) for i in range(10)], "revenue double, flat double, sq double")
    m = profiling.correlation_matrix(df, ["revenue", "flat", "sq"]).collect()
    assert {r["col_a"] for r in m} == {"revenue", "sq"} and len(m) == 4


def test_global_positions_with_ties_match_brute_force(spark):
    rng = np.random.default_rng(7)
    vals = [(int(i), float(rng.integers(0, 20))) for i in range(2000)]
    df = spark.createDataFrame(vals, "id long, v double").repartition(13)
    out = global_positions(df, [F.col("v").desc(), F.col("id").asc()], "pos", running=["v"]).collect()
    expected = sorted(vals, key=lambda r: (-r[1], r[0]))
    got = sorted(out, key=lambda r: r["pos"])
    assert [(r["id"], r["v"]) for r in got] == expected
    assert [r["v_running"] for r in got] == pytest.approx(np.cumsum([v for _, v in expected]).tolist())


def test_exact_quantiles_match_numpy(spark):
    rng = np.random.default_rng(11)
    rows = [("a" if i % 3 else "b", float(x)) for i, x in enumerate(rng.normal(size=999))] + [("c", 4.0)]
    df = spark.createDataFrame(rows, "k string, x double")
    out = by(exact_quantiles(df, "x", {"q1": 0.25, "med": 0.5, "q99": 0.99}, ["k"]), "k")
    for k in ("a", "b", "c"):
        xs = np.array([x for kk, x in rows if kk == k])
        assert out[k]["n"] == len(xs)
        for name, p in (("q1", 0.25), ("med", 0.5), ("q99", 0.99)):
            assert out[k][name] == pytest.approx(float(np.percentile(xs, p * 100)), rel=1e-12)


def test_quantiles_from_counts_match_numpy(spark):
    xs = [0, 0, 1, 3, 3, 3, 7, 10, 10, 42]
    counts = spark.createDataFrame([(v, xs.count(v)) for v in set(xs)], "v int, c long")
    r = quantiles_from_counts(counts, "v", "c", {"med": 0.5, "q9": 0.9}).first()
    assert r["med"] == pytest.approx(np.percentile(xs, 50)) and r["q9"] == pytest.approx(np.percentile(xs, 90))


def test_lag_features_ignore_later_days(spark):
    vals = [float(v) for v in range(1, 400)]
    base = series(spark, vals).withColumn("n_orders", F.lit(1)).withColumn("units", F.lit(2)).withColumn("aov", F.col("revenue"))
    changed = base.withColumn("revenue", F.when(F.col("date") == D(2020, 6, 1), F.lit(-1.0)).otherwise(F.col("revenue")))
    cut = F.col("date") <= D(2020, 6, 1)
    a = features.lag_features(base).where(cut).orderBy("date").collect()
    b = features.lag_features(changed).where(cut).orderBy("date").collect()
    assert a == b
    r1 = features.rolling_features(base).where(cut).orderBy("date").collect()
    r2 = features.rolling_features(changed).where(cut).orderBy("date").collect()
    assert r1 == r2


def test_schema_is_enforced(spark):
    good = make(spark, "zip_areas", [{"zip": 1, "city": "a", "region": "b", "district": "c"}])
    with pytest.raises(SchemaMismatch):
        enforce_schema(good.drop("city"), RAW_SCHEMAS["zip_areas"], "zip_areas")
    with pytest.raises(SchemaMismatch):
        enforce_schema(good.withColumn("zip", F.col("zip").cast("string")), RAW_SCHEMAS["zip_areas"], "zip_areas")


def test_histogram_edges(spark):
    df = spark.createDataFrame([(float(v),) for v in [0, 1, 2, 3, 4, 10]], "x double")
    h = profiling.histogram(df, "x", 5).orderBy("bin").collect()
    assert [r["n"] for r in h] == [2, 2, 1, 0, 1]
    assert h[-1]["upper"] == 10.0 and math.isclose(h[0]["lower"], 0.0)


def test_column_profile_counts_match_duckdb(spark, sf_mid):
    import duckdb

    from shoplens.plans import analyses

    prof = {(r["table_name"], r["column_name"]): r for r in analyses.column_profile(spark, sf_mid).collect()}
    assert len(prof) == sum(len(s.fields) for s in RAW_SCHEMAS.values())
    con = duckdb.connect()
    for table, schema in RAW_SCHEMAS.items():
        for f in schema.fields:
            nn, nd, n = con.execute(
                f"SELECT count({f.name}), count(DISTINCT {f.name}), count(*) FROM read_parquet('{sf_mid}/{table}.parquet')").fetchone()
            r = prof[(table, f.name)]
            assert (r["non_null"], r["n_distinct"], r["nulls"]) == (nn, nd, n - nn), (table, f.name)


@pytest.mark.parametrize("job_name", ["daily_base_series", "product_pareto", "repurchase_gaps", "rfm_additive_segments"])
def test_results_do_not_depend_on_partition_count(spark, sf_small, job_name):
    from shoplens.plans import analyses

    job = getattr(analyses, job_name)
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = sorted(tuple(r) for r in job(spark, sf_small).collect())
        spark.conf.set("spark.sql.shuffle.partitions", "11")
        b = sorted(tuple(r) for r in job(spark, sf_small).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert len(a) == len(b)
    for ra, rb in zip(a, b):
        for x, y in zip(ra, rb):
            assert x == pytest.approx(y, rel=1e-9) if isinstance(x, float) else x == y


def test_densify_per_key_fills_gaps(spark):
    df = spark.createDataFrame([("a", D(2020, 1, 1), 1.0), ("a", D(2020, 1, 4), 2.0), ("b", D(2020, 1, 2), 5.0)],
                               "k string, date date, v double")
    out = sorted((r["k"], r["date"], r["v"]) for r in timeseries.densify(df, "date", ["v"], ["k"]).collect())
    assert out == [("a", D(2020, 1, 1), 1.0), ("a", D(2020, 1, 2), 0.0), ("a", D(2020, 1, 3), 0.0),
                   ("a", D(2020, 1, 4), 2.0), ("b", D(2020, 1, 2), 5.0)]


def test_castable_check_counts_nulls_and_bad_text(spark):
    from shoplens.operators.validation import castable_violations

    # made-up text dates, one malformed and one missing
    df = spark.createDataFrame([("2020-01-01",), ("not a date",), (None,), ("2021-02-28",)], "order_date string")
    assert castable_violations(df, "order_date", "date").first()[0] == 2


def test_approximate_profile_is_close(spark, sf_small):
    from shoplens.sources import Catalog

    cat = Catalog(spark, sf_small)
    exact = {r["column_name"]: r["n_distinct"] for r in profiling.column_profile({"order_lines": cat["order_lines"]}).collect()}
    approx = {r["column_name"]: r["n_distinct"] for r in
              profiling.column_profile({"order_lines": cat["order_lines"]}, approximate=True).collect()}
    for c, n in exact.items():
        assert abs(approx[c] - n) <= max(2, 0.05 * n)


def test_checks_pass_on_cleaned_and_fail_on_corrupted_layer(spark, sf_small):
    from shoplens.operators import validation
    from shoplens.sources import RAW_TABLES, Catalog

    cat = Catalog(spark, sf_small)
    raw = {n: cat[n] for n in RAW_TABLES}
    cleaned = cleaning.clean(raw)
    ok = {r["check_id"]: r["passed"] for r in validation.run_checks(spark, validation.cleaned_layer_checks(cleaned, raw["order_lines"])).collect()}
    assert len(ok) == 18
    for check in ("I.1b", "I.2b", "I.3b", "II.1b", "II.2b", "III.1a", "III.2", "III.3", "IV.1", "IV.2", "IV.3"):
        assert ok[check], check
    # deliberately corrupted copy of the cleaned layer: flags wiped, raw cart lines put back, a null category
    broken = dict(cleaned)
    broken["shop_orders"] = cleaned["shop_orders"].withColumn("is_unrefunded", F.lit(0))
    broken["order_lines"] = raw["order_lines"].select("order_id", "product_id", "quantity", "unit_price", "discount_amount",
                                                      "promo_id", "promo_id_2")
    broken["promotions"] = raw["promotions"]
    bad = {r["check_id"]: r["passed"] for r in validation.run_checks(spark, validation.cleaned_layer_checks(broken, raw["order_lines"])).collect()}
    assert not bad["I.1b"] and not bad["III.2"] and not bad["III.3"] and not bad["IV.1"]


def test_year_month_overlay_and_sales_enrichment(spark):
    monthly = spark.createDataFrame([(D(2020, 1, 1), 5.0), (D(2020, 2, 1), 7.0), (D(2021, 1, 1), 3.0)], "month date, revenue double")
    out = by(timeseries.year_month_overlay(monthly), "year")
    assert out[2020]["m01"] == 5.0 and out[2020]["m02"] == 7.0 and out[2021]["m02"] is None
    led = spark.createDataFrame([(D(2020, 3, 5), 100.0, 80.0), (D(2020, 3, 6), 0.0, 5.0)], "date date, revenue double, cogs double")
    r = by(marts.enrich_sales(led), "date")
    assert r[D(2020, 3, 5)]["margin"] == pytest.approx(0.2) and r[D(2020, 3, 6)]["margin"] is None
    assert r[D(2020, 3, 6)]["month"] == D(2020, 3, 1)


def test_paid_cohorts_in_percent(spark):
    orders = make(spark, "shop_orders", [{"order_id": 1, "customer_id": 1, "order_date": D(2020, 1, 5), "order_status": "pending"},
                                         {"order_id": 2, "customer_id": 1, "order_date": D(2020, 2, 5), "order_status": "cancelled"},
                                         {"order_id": 3, "customer_id": 2, "order_date": D(2020, 1, 9), "order_status": "delivered"}])
    payments = make(spark, "payments", [{"order_id": 1, "payment_value": 1.0}, {"order_id": 2, "payment_value": 1.0}])
    out = customers.cohort_retention(orders, status=None, until=None, payments=payments, as_percent=True).collect()
    assert sorted((r["offset"], r["active"], r["retention"]) for r in out) == [(0, 1, 100.0), (1, 1, 100.0)]


def test_fill_gaps_days_and_months(spark):
    from shoplens.functions.columns import fill_gaps

    days = spark.createDataFrame([(D(2020, 1, 30), 1.0), (D(2020, 2, 2), 2.0)], "date date, v double")
    got = sorted((r["date"], r["v"]) for r in fill_gaps(days, "date").collect())
    assert got == [(D(2020, 1, 30), 1.0), (D(2020, 1, 31), None), (D(2020, 2, 1), None), (D(2020, 2, 2), 2.0)]
    months = spark.createDataFrame([(D(2020, 11, 1), 1.0), (D(2021, 2, 1), 2.0)], "month date, v double")
    got = sorted((r["month"], r["v"]) for r in fill_gaps(months, "month", unit="month").collect())
    assert [m for m, _ in got] == [D(2020, 11, 1), D(2020, 12, 1), D(2021, 1, 1), D(2021, 2, 1)]
    assert [v for _, v in got] == [1.0, None, None, 2.0]


def test_partition_settings_scale_with_input():
    from shoplens.session import partition_settings

    small = partition_settings(10 * 1024 ** 2)
    big = partition_settings(100 * 1024 ** 4)
    assert int(small["spark.sql.shuffle.partitions"]) == 8
    assert int(big["spark.sql.shuffle.partitions"]) == 409600


def test_distinct_lines_stay_spread_out(spark):
    """Few bytes of compressed lines can need much memory, so their partitions are not merged."""
    lines = make(spark, "order_lines", [{"order_id": i, "line_no": 1} for i in range(100)] * 2)
    out = distinct_lines(lines)
    assert out.count() == 100
    assert out.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_revenue_cube_counts_each_level_afresh(spark):
    """One buyer with two orders in two regions, one of them with two categories, and a buyer and an area that are unknown."""
    orders = make(spark, "shop_orders", [{"order_id": i, "customer_id": c, "zip": z, "order_status": "delivered"} for i, c, z in [(1, 1, 10), (2, 1, 20), (3, 9, 99)]])
    lines = make(spark, "order_lines", [{"order_id": o, "line_no": n, "product_id": p, "quantity": 1, "unit_price": 5.0} for o, n, p in [(1, 1, 1), (1, 2, 2), (2, 1, 1), (3, 1, 7)]])
    got = revenue_cube(lines, orders, make(spark, "products", [{"product_id": 1, "category": "A"}, {"product_id": 2, "category": "B"}]),
                       make(spark, "customers", [{"customer_id": 1, "acquisition_channel": "web"}]),
                       make(spark, "zip_areas", [{"zip": 10, "region": "East"}, {"zip": 20, "region": "West"}]))
    found = {tuple(r)[:6]: tuple(r)[6:] for r in got.collect()}
    assert len(found) == got.count()
    assert found[True, True, True, None, None, None] == (20.0, 3, 2)
    assert found[True, False, True, None, "A", None] == (10.0, 2, 1)
    assert found[False, True, True, "East", None, None] == (10.0, 1, 1)
    assert found[False, False, False, None, None, None] == (5.0, 1, 1)
    assert found[True, True, False, None, None, "web"] == (15.0, 2, 1)
