"""Property tests: the distributed ordering helpers agree with a sort in Python on random inputs."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shoplens.functions.stats import exact_quantiles, global_positions, quantiles_from_counts

values = st.lists(st.one_of(st.none(), st.integers(-50, 50)), min_size=1, max_size=120)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(vals=values, parts=st.integers(1, 9))
def test_positions_and_running_sums(spark, vals, parts):
    rows = [(i, None if v is None else float(v)) for i, v in enumerate(vals)]
    df = spark.createDataFrame(rows, "id long, v double").repartition(parts).fillna(0.0, ["v"])
    got = sorted(global_positions(df, [F.col("v").desc(), F.col("id").asc()], "p", running=["v"]).collect(), key=lambda r: r["p"])
    expected = sorted(((i, 0.0 if v is None else v) for i, v in rows), key=lambda t: (-t[1], t[0]))
    assert [r["p"] for r in got] == list(range(len(rows)))
    assert [(r["id"], r["v"]) for r in got] == expected
    assert [r["v_running"] for r in got] == pytest.approx(np.cumsum([v for _, v in expected]).tolist())


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(vals=values, groups=st.integers(1, 3))
def test_exact_and_frequency_quantiles(spark, vals, groups):
    rows = [(f"g{i % groups}", None if v is None else float(v)) for i, v in enumerate(vals)]
    df = spark.createDataFrame(rows, "k string, v double")
    probs = {"a": 0.0, "b": 0.1, "c": 0.5, "d": 0.99, "e": 1.0}
    exact = {r["k"]: r for r in exact_quantiles(df, "v", probs, ["k"]).collect()}
    counts = df.where(F.col("v").isNotNull()).groupBy("k", "v").agg(F.count(F.lit(1)).alias("c"))
    freq = {r["k"]: r for r in quantiles_from_counts(counts, "v", "c", probs, ["k"]).collect()}
    for k in {k for k, v in rows if v is not None}:
        xs = np.array([v for kk, v in rows if kk == k and v is not None])
        for name, p in probs.items():
            want = float(np.percentile(xs, p * 100))
            assert exact[k][name] == pytest.approx(want, abs=1e-9)
            assert freq[k][name] == pytest.approx(want, abs=1e-9)
