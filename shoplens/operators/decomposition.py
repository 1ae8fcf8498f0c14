"""Robust STL decomposition (Cleveland, Cleveland, McRae and Terpenning, 1990), one fit per series.

Spark aggregates the facts into one monthly series per key (category,
region...), whose length is bounded by the calendar; ``groupBy(keys)
.applyInPandas`` then fits each series in a Python worker with the NumPy
routines below. Only the small per-key series cross into Python.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _next_odd(x: float) -> int:
    n = int(np.ceil(x))
    return n if n % 2 == 1 else n + 1


def _loess(y: np.ndarray, q: int, weights: np.ndarray | None, at: np.ndarray, degree: int = 1) -> np.ndarray:
    """Local linear (or constant) regression of y on 1..n, evaluated at positions ``at``, q nearest points."""
    n = len(y)
    x = np.arange(1, n + 1, dtype=float)
    w_rob = np.ones(n) if weights is None else weights
    out = np.empty(len(at))
    for k, x0 in enumerate(at):
        dist = np.abs(x - x0)
        if q <= n:
            h = np.partition(dist, q - 1)[q - 1]
        else:
            h = dist.max() + (q - n) / 2.0
        h = max(h, 1e-12)
        u = dist / h
        tri = np.where(u < 1, (1 - u ** 3) ** 3, 0.0)
        w = tri * w_rob
        sw = w.sum()
        if sw <= 0:
            # every neighbour was down-weighted as an outlier: fit without the robustness weights
            w = tri
            sw = w.sum()
        if degree == 0:
            out[k] = (w * y).sum() / sw
            continue
        xm = (w * x).sum() / sw
        ym = (w * y).sum() / sw
        sxx = (w * (x - xm) ** 2).sum()
        slope = (w * (x - xm) * (y - ym)).sum() / sxx if sxx > 1e-12 * max(1.0, h * h) else 0.0
        out[k] = ym + slope * (x0 - xm)
    return out


def _moving_average(x: np.ndarray, w: int) -> np.ndarray:
    c = np.cumsum(np.insert(x, 0, 0.0))
    return (c[w:] - c[:-w]) / w


def stl(y: np.ndarray, period: int, seasonal: int = 7, robust: bool = True,
        inner: int | None = None, outer: int | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Additive STL: returns (trend, seasonal, residual) with y = trend + seasonal + residual."""
    y = np.asarray(y, dtype=float)
    n = len(y)
    ns = _next_odd(max(seasonal, 3))
    nt = _next_odd(1.5 * period / (1 - 1.5 / ns))
    nl = _next_odd(period)
    inner = inner if inner is not None else (2 if robust else 5)
    outer = outer if outer is not None else (15 if robust else 0)
    trend = np.zeros(n)
    season = np.zeros(n)
    rw = np.ones(n)
    for it in range(outer + 1):
        for _ in range(inner):
            detr = y - trend
            cycle = np.empty(n + 2 * period)
            for pos in range(period):
                idx = np.arange(pos, n, period)
                sub = detr[idx]
                m = len(sub)
                at = np.arange(0, m + 2, dtype=float)  # one point before and after the subseries
                cycle[pos::period][: m + 2] = _loess(sub, ns, rw[idx], at)[: len(cycle[pos::period][: m + 2])]
            low = _moving_average(_moving_average(_moving_average(cycle, period), period), 3)
            low = _loess(low, nl, None, np.arange(1, n + 1, dtype=float))
            season = cycle[period:period + n] - low
            trend = _loess(y - season, nt, rw, np.arange(1, n + 1, dtype=float))
        if it < outer:
            r = np.abs(y - season - trend)
            h = 6 * np.median(r)
            u = r / h if h > 0 else np.zeros(n)
            rw = np.where(u < 1, (1 - u ** 2) ** 2, 0.0)
    return trend, season, y - trend - season


STL_SCHEMA = "month date, revenue double, trend double, seasonal double, residual double"


def stl_by_key(monthly: DataFrame, keys: Sequence[str], value: str = "revenue", period: int = 12,
               seasonal: int = 7, robust: bool = True) -> DataFrame:
    """Fit STL to each key's monthly series (columns keys..., month, value); series shorter than 2 periods are skipped."""
    keys = list(keys)
    fields = ", ".join(f"{k} {t}" for k, t in monthly.select(*keys).dtypes)
    schema = f"{fields}, {STL_SCHEMA}"

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("month")
        if len(pdf) < 2 * period:
            return pd.DataFrame(columns=keys + ["month", "revenue", "trend", "seasonal", "residual"])
        t, s, r = stl(pdf[value].to_numpy(dtype=float), period, seasonal, robust)
        out = pdf[keys + ["month"]].copy()
        out["revenue"] = pdf[value].to_numpy(dtype=float)
        out["trend"], out["seasonal"], out["residual"] = t, s, r
        return out

    return monthly.select(*keys, "month", F.col(value).cast("double").alias(value)).groupBy(*keys).applyInPandas(fit, schema)
