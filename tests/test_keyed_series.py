"""Two series in one call give what two calls give."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from shoplens.operators import features, profiling, timeseries as ts

from shoplens.operators.base import daily_base

from .conftest import assert_same_rows


@pytest.fixture(scope="module")
def months(spark):
    rows = [(k, dt.date(2015 + i // 12, i % 12 + 1, 1), 100.0 * n + i * n + 30 * math.sin(i * n)) for n, k in ((1, "a"), (2, "b")) for i in range(40)]
    return spark.createDataFrame(rows, "k string, month date, revenue double")


@pytest.fixture(scope="module")
def days(spark):
    rows = [(k, dt.date(2020, 1, 1) + dt.timedelta(days=i), 50.0 * n + 20 * math.cos(i / n)) for n, k in ((1, "a"), (2, "b")) for i in range(150)]
    return spark.createDataFrame(rows, "k string, date date, revenue double")


CASES = {
    "growth": lambda m, d, **k: ts.period_growth(m, **k), "yoy": lambda m, d, **k: ts.yoy_growth(m, **k),
    "averages": lambda m, d, **k: ts.moving_averages(d, **k), "classical": lambda m, d, **k: ts.classical_decomposition(m, **k),
    "strength": lambda m, d, **k: ts.decomposition_strength(ts.additive_decomposition(m, **k), **k),
    "profile": lambda m, d, **k: ts.seasonal_profile(ts.additive_decomposition(m, **k), **k),
    "fit": lambda m, d, **k: profiling.linear_fit(d.withColumn("t", F.unix_date("date")), "t", "revenue", "fit", **k),
    "ewm": lambda m, d, **k: features.ewm_features(d, **k),
    "lags": lambda m, d, **k: ts.lead_lag_correlation(d.withColumnRenamed("revenue", "x"), d.withColumn("y", F.sqrt("revenue")), 3, **k),
}


@pytest.mark.parametrize("name", CASES)
def test_keys_keep_series_apart(months, days, name):
    both = CASES[name](months, days, keys=["k"])
    for k in "ab":
        alone = CASES[name](months.where(F.col("k") == k).drop("k"), days.where(F.col("k") == k).drop("k"))
        assert_same_rows([tuple(r) for r in both.where(F.col("k") == k).select(*alone.columns).collect()], [tuple(r) for r in alone.collect()])


def test_daily_base_fills_each_series(spark):
    schema = "category string, order_date date, gross double, cogs double, profit double, quantity int, order_id long, customer_id long, discount_amount double, promo_id string"
    day = lambda k, d, v: (k, dt.date(2020, 1, d), v, 1.0, v - 1, 1, d, 1, None, None)
    dl = spark.createDataFrame([day("a", 1, 5.0), day("a", 4, 6.0), day("b", 3, 7.0), day("b", 4, 8.0)], schema)
    got = {(r.category, r.date.day): r.revenue for r in daily_base(dl, ["category"]).collect()}
    assert got == {("a", 1): 5.0, ("a", 2): 0.0, ("a", 3): 0.0, ("a", 4): 6.0, ("b", 3): 7.0, ("b", 4): 8.0}


def test_ewm_keeps_the_oldest_value(spark):
    values = [7.0] + [0.0] * 400
    d = spark.createDataFrame([(dt.date(2020, 1, 1) + dt.timedelta(days=i), v) for i, v in enumerate(values)], "date date, revenue double")
    got = [r.revenue_ewm_7 for r in features.ewm_features(d).orderBy("date").collect()]
    assert got[0] is None and all(g == pytest.approx(7.0 * 0.75 ** i, rel=1e-12) for i, g in enumerate(got[1:]))
