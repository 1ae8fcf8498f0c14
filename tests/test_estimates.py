"""Queries without an exact SQL statement: checked against brute force, invariants or held-out accuracy."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplens.operators.decomposition import stl, stl_by_key
from shoplens.plans import features, forecasting
from shoplens.plans import analyses
from shoplens.sources import Catalog


def test_approx_buyers_within_five_percent(spark, sf_mid):
    got = {(r["month"], r["order_source"]): r for r in forecasting.approx_monthly_buyers(spark, sf_mid).collect()}
    o = Catalog(spark, sf_mid)["shop_orders"]
    exact = o.groupBy(F.trunc("order_date", "month").alias("month"), "order_source").agg(
        F.countDistinct("customer_id").alias("b"), F.countDistinct("order_id").alias("n")).collect()
    assert len(exact) == len(got)
    for r in exact:
        g = got[(r["month"], r["order_source"])]
        assert g["n_orders"] == r["n"]
        assert abs(g["approx_buyers"] - r["b"]) <= 0.05 * r["b"]


def test_approx_quantiles_rank_error_within_one_percent(spark, sf_mid):
    cat = Catalog(spark, sf_mid)
    got = {r["year"]: r for r in forecasting.approx_order_value_quantiles(spark, sf_mid).collect()}
    o = cat["shop_orders"].dropDuplicates(["order_id"]).select("order_id", F.year("order_date").alias("year"))
    v = cat["payments"].groupBy("order_id").agg(F.sum("payment_value").alias("x")).join(o, "order_id")
    by_year: dict[int, list[float]] = {}
    for r in v.collect():
        by_year.setdefault(r["year"], []).append(r["x"])
    assert set(by_year) == set(got)
    for year, xs in by_year.items():
        xs = np.sort(np.array(xs))
        n = len(xs)
        assert got[year]["n_orders"] == n
        for col, p in (("q25", 0.25), ("q50", 0.5), ("q75", 0.75), ("q99", 0.99)):
            est = got[year][col]
            target = p * (n - 1)
            lo, hi = np.searchsorted(xs, est, "left"), np.searchsorted(xs, est, "right") - 1
            assert est in xs
            assert min(abs(lo - target), abs(hi - target), 0 if lo <= target <= hi else n) <= 0.01 * n + 1


def test_stl_recombines_and_recovers_a_planted_season(spark):
    rng = np.random.default_rng(5)
    months = [dt.date(2015 + i // 12, i % 12 + 1, 1) for i in range(96)]
    season = {c: a * np.sin(2 * np.pi * np.arange(96) / 12) for c, a in (("Tops", 30.0), ("Shoes", 5.0))}
    rows = [(c, m, float(200 + 0.8 * i + season[c][i] + rng.normal(0, 1))) for c in season for i, m in enumerate(months)]
    rows += [("Short", months[i], 1.0) for i in range(10)]  # too short to fit: skipped
    df = spark.createDataFrame(rows, "category string, month date, revenue double")
    out = stl_by_key(df, ["category"]).collect()
    assert {r["category"] for r in out} == {"Tops", "Shoes"}
    for c in ("Tops", "Shoes"):
        rs = sorted((r for r in out if r["category"] == c), key=lambda r: r["month"])
        assert all(math.isclose(r["trend"] + r["seasonal"] + r["residual"], r["revenue"], abs_tol=1e-6) for r in rs)
        est = np.array([r["seasonal"] for r in rs])
        assert np.abs(est[12:-12] - season[c][12:-12]).max() < 0.15 * np.abs(season[c]).max() + 1.5


def test_stl_matches_additive_parts_on_noise_free_series():
    t = np.arange(60)
    y = 50 + 2 * t + 10 * np.cos(2 * np.pi * t / 12)
    trend, seas, resid = stl(y, 12)
    assert np.allclose(trend + seas + resid, y)
    assert np.abs(seas[12:48] - 10 * np.cos(2 * np.pi * t[12:48] / 12)).max() < 1.0


def test_forecast_beats_seasonal_naive_on_holdout(spark, sf_mid):
    rows = {r["target"]: r for r in forecasting.forecast_holdout_report(spark, sf_mid).collect()}
    assert set(rows) == {"revenue", "cogs"}
    for r in rows.values():
        assert r["n_days"] == 365 and r["beats_naive"], r


def test_forecast_covers_the_horizon(spark, sf_small):
    out = forecasting.forecast_daily_revenue(spark, sf_small).orderBy("date").collect()
    assert len(out) == 548
    last = Catalog(spark, sf_small)["shop_orders"].agg(F.max("order_date")).first()[0]
    assert out[0]["date"] == last + dt.timedelta(days=1)
    assert all(r["revenue"] >= 0 and r["cogs"] >= 0 and math.isfinite(r["revenue"]) and math.isfinite(r["cogs"]) for r in out)


def test_feature_table_keeps_days_after_warmup_only(spark, sf_small):
    table = features.build_feature_table(spark, sf_small)
    cat = Catalog(spark, sf_small)
    base = analyses.daily_base_series(spark, sf_small)
    first = base.agg(F.min("date")).first()[0]
    assert table.agg(F.min("date")).first()[0] > first + dt.timedelta(days=365)
    assert table.count() == base.where(F.col("date") > F.lit(first + dt.timedelta(days=365))).count()
    assert len(table.columns) > 150 and "revenue_lag_1" in table.columns
    assert cat is not None


def test_order_values_of_any_span(spark, sf_mid):
    cat = Catalog(spark, sf_mid)
    months = cat["shop_orders"].distinct().select("order_id", F.trunc("order_date", "month").alias("month"))
    paid = cat["payments"].groupBy("order_id").agg(F.sum("payment_value").alias("x")).join(months, "order_id").toPandas()
    got = forecasting.order_value_any_span(spark, sf_mid).collect()
    n = paid["month"].nunique()
    assert len(got) == n * (n + 1) // 2
    for r in got[::15]:
        x = paid["x"][(paid["month"] >= r.first_month) & (paid["month"] <= r.last_month)]
        assert r.n_orders == len(x)
        for value, q in ((r.q50, 0.5), (r.q95, 0.95)):
            assert (x < value).mean() <= q + 0.01 and (x <= value).mean() >= q - 0.01


def test_shared_buyers(spark, sf_mid):
    o = Catalog(spark, sf_mid)["shop_orders"].toPandas()
    days = o["order_date"].map(lambda d: f"quarter {d.year}-{(d.month + 2) // 3}")
    groups = {g: set(c) for by in (days, "source " + o["order_source"]) for g, c in o.groupby(by)["customer_id"]}
    got = forecasting.shared_buyers(spark, sf_mid).collect()
    assert {(r.group_a, r.group_b) for r in got} == {(a, b) for a in groups for b in groups if a < b}
    for r in got:
        a, b = groups[r.group_a], groups[r.group_b]
        assert abs(r.shared - len(a & b)) <= 0.02 * len(a | b) and abs(r.either - len(a | b)) <= 0.02 * len(a | b)
