"""Time-series analyses of daily and monthly series.

The series here are calendar series: one row per day or month of the history
(about 3,650 days for ten years whatever the data volume), produced by
aggregations that are partial before their shuffle. Windows over them are
therefore bounded by the calendar; windows that run over entities (customers,
products) never appear here. With ``keys``, a table holds several series, one per
combination of the key columns, and each is analysed on its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.columns import (
    count_if,
    div_or_zero,
    fill_gaps,
    pct,
    safe_div,
    week_of_month,
    weekday_monday0,
)
from shoplens.functions.stats import pearson
from shoplens.operators.base import distinct_orders


def _with(df: DataFrame, per_series: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Join one row per series to all its rows."""
    return df.join(per_series, list(keys)) if keys else df.crossJoin(per_series)


def densify(df: DataFrame, date_col: str, values: Sequence[str], keys: Sequence[str] = (), unit: str = "day",
            fill=0) -> DataFrame:
    """Insert the missing periods between each key's first and last date, filling ``values`` with ``fill``.

    The spine is built per key from a min/max aggregate, so its size is the
    calendar span times the number of keys, never a cross product with the data.
    """
    keys = list(keys)
    step = F.expr(f"interval 1 {unit}")
    bounds = df.groupBy(*keys).agg(F.min(date_col).alias("_lo"), F.max(date_col).alias("_hi"))
    spine = bounds.select(*keys, F.explode(F.sequence("_lo", "_hi", step)).alias(date_col))
    j = spine.join(df.select(*keys, date_col, *values), [*keys, date_col], "left")
    return j.select(*keys, date_col, *[F.coalesce(F.col(v), F.lit(fill)).alias(v) for v in values])


def monthly_from_daily(daily: DataFrame, sums: Sequence[str] = ("revenue", "cogs", "profit", "units", "n_orders")) -> DataFrame:
    """Monthly sums of a daily series, every month from the first to the last kept (0 when empty)."""
    d = daily.withColumn("month", F.trunc("date", "month"))
    agg = d.groupBy("month").agg(*[F.sum(c).alias(c) for c in sums])
    out = fill_gaps(agg, "month", unit="month")
    cols = []
    for c in sums:
        dtype = dict(daily.dtypes)[c]
        zero = F.lit(0).cast("long") if dtype in ("bigint", "int") else F.lit(0.0)
        cols.append(F.coalesce(F.col(c).cast("long") if dtype in ("bigint", "int") else F.col(c), zero).alias(c))
    return out.select("month", F.year("month").alias("year"), F.month("month").alias("month_of_year"), *cols)


def full_window_mean(col: str, lo: int, hi: int, order: str = "date", keys: Sequence[str] = ()):
    """Mean over rows lo..hi around each row in ``order``; null unless all hi - lo + 1 rows exist."""
    frame = Window.partitionBy(*keys).orderBy(order).rowsBetween(lo, hi)
    return F.when(F.count(col).over(frame) == hi - lo + 1, F.avg(col).over(frame))


def trailing_mean(col: str, w: int, order: str = "date", keys: Sequence[str] = ()):
    return full_window_mean(col, -(w - 1), 0, order, keys)


def centred_mean(col: str, w: int, order: str = "date", keys: Sequence[str] = ()):
    """Centred mean; an even window covers w/2 rows before through w/2 - 1 rows after (pandas ``center=True``)."""
    return full_window_mean(col, -(w // 2), (w - 1) // 2 if w % 2 else w // 2 - 1, order, keys)


def dense_months_by_key(monthly: DataFrame, key: str, value: str = "revenue", month: str = "month") -> DataFrame:
    """Each key's series over every month from the overall first to the last month, 0 where absent.

    The bounds come from a window over the (key, month) aggregate and each
    key's months are gathered into a map of at most one entry per calendar
    month, so the aggregate is used once and never re-derived for a spine.
    """
    everything = Window.partitionBy()
    m = monthly.select(key, month, value, F.min(month).over(everything).alias("_lo"), F.max(month).over(everything).alias("_hi"))
    per_key = m.groupBy(key, "_lo", "_hi").agg(F.map_from_entries(F.collect_list(F.struct(month, value))).alias("_by_month"))
    months = per_key.select(key, "_by_month", F.explode(F.sequence("_lo", "_hi", F.expr("interval 1 month"))).alias(month))
    return months.select(key, month, F.coalesce(F.element_at("_by_month", F.col(month)), F.lit(0.0)).alias(value))


def year_month_overlay(monthly: DataFrame, col: str = "revenue") -> DataFrame:
    """One row per year with one column per calendar month (m01 .. m12), for comparing years.

    The pivot values are the twelve months, listed, so Spark needs no extra
    pass to discover them.
    """
    labelled = monthly.withColumn("_m", F.format_string("m%02d", F.month("month")))
    return labelled.groupBy(F.year("month").alias("year")).pivot("_m", [f"m{i:02d}" for i in range(1, 13)]).agg(F.sum(col))


def moving_averages(daily: DataFrame, col: str = "revenue", keys: Sequence[str] = ()) -> DataFrame:
    """Trailing ma3, ma30 and centred cma30, cma90; null unless the window is full."""
    return daily.select(*keys, "date", col, trailing_mean(col, 3, keys=keys).alias("ma3"), trailing_mean(col, 30, keys=keys).alias("ma30"),
                        centred_mean(col, 30, keys=keys).alias("cma30"), centred_mean(col, 90, keys=keys).alias("cma90"))


def monthly_pnl(ledger_days: DataFrame) -> DataFrame:
    """Monthly ledger revenue, cost, profit, margin %, and margin against the mean monthly margin."""
    m = ledger_days.groupBy(F.trunc("date", "month").alias("month")).agg(
        F.sum("revenue").alias("revenue"), F.sum("cogs").alias("cogs"))
    m = m.withColumn("profit", F.col("revenue") - F.col("cogs")).withColumn("margin_pct", pct("profit", "revenue"))
    mean = m.agg(F.avg("margin_pct").alias("_mean"))
    return m.crossJoin(F.broadcast(mean)).select("month", "revenue", "cogs", "profit", "margin_pct",
                                                 (F.col("margin_pct") - F.col("_mean")).alias("margin_vs_mean"))


def period_growth(monthly: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Percent change of revenue on the previous month and on the previous year (rows in date order)."""
    months = monthly.select(*keys, F.lit("month").alias("grain"), F.col("month").alias("period_start"), "revenue")
    years = monthly.groupBy(*keys, F.trunc("month", "year").alias("period_start")).agg(F.sum("revenue").alias("revenue")) \
        .select(*keys, F.lit("year").alias("grain"), "period_start", "revenue")
    both = months.unionByName(years)
    prev = F.lag("revenue").over(Window.partitionBy(*keys, "grain").orderBy("period_start"))
    return both.select(*keys, "grain", "period_start", "revenue",
                       (F.lit(100.0) * F.try_divide(F.col("revenue") - prev, prev)).alias("growth_pct"))


def yoy_growth(monthly: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Revenue against the same calendar month a year earlier (only when that revenue is above 0)."""
    prev = monthly.select(*keys, F.add_months("month", 12).alias("month"), F.col("revenue").alias("prev_year_revenue"))
    j = monthly.select(*keys, "month", "revenue").join(prev, [*keys, "month"], "left")
    return j.select(*keys, "month", "revenue", "prev_year_revenue",
                    F.when(F.col("prev_year_revenue") > 0,
                           F.lit(100.0) * (F.col("revenue") - F.col("prev_year_revenue")) / F.col("prev_year_revenue"))
                    .alias("yoy_pct"))


def centred_trend(monthly: DataFrame, col: str = "revenue", period: int = 12, keys: Sequence[str] = ()) -> DataFrame:
    """Centred 2 x period moving average; null for the first and last period/2 rows. Adds ``_n`` (series length)."""
    half = period // 2
    w = Window.partitionBy(*keys).orderBy("month")
    frame = w.rowsBetween(-half, half)
    full = F.count(col).over(frame) == period + 1
    trend = (F.sum(col).over(frame) - 0.5 * F.lag(col, half).over(w) - 0.5 * F.lead(col, half).over(w)) / period
    return monthly.select(*keys, "month", col, F.when(full, trend).alias("trend"),
                          F.month("month").alias("_pos"), F.count(F.lit(1)).over(Window.partitionBy(*keys)).alias("_n"))


def classical_decomposition(monthly: DataFrame, col: str = "revenue", period: int = 12, keys: Sequence[str] = ()) -> DataFrame:
    """Multiplicative decomposition: trend x seasonal index x residual; empty below 2 periods of data."""
    t = centred_trend(monthly, col, period, keys).where(F.col("_n") >= 2 * period)
    valid = F.col("trend").isNotNull() & (F.col("trend") != 0)
    raw = t.where(valid).groupBy(*keys, "_pos").agg(F.avg(F.col(col) / F.col("trend")).alias("_raw"))
    norm = _with(raw, raw.groupBy(*keys).agg(F.avg("_raw").alias("_m")), keys).select(*keys, "_pos", (F.col("_raw") / F.col("_m")).alias("seasonal"))
    j = t.join(norm, [*keys, "_pos"], "left")
    return j.select(*keys, "month", col, "trend", "seasonal",
                    F.when(valid, F.try_divide(F.col(col), F.col("trend") * F.col("seasonal"))).alias("residual"))


def additive_decomposition(monthly: DataFrame, col: str = "revenue", period: int = 12, keys: Sequence[str] = ()) -> DataFrame:
    """Additive decomposition with the centred trend; seasonal effects shifted to average 0."""
    t = centred_trend(monthly, col, period, keys).where(F.col("_n") >= 2 * period)
    raw = t.where(F.col("trend").isNotNull()).groupBy(*keys, "_pos").agg(F.avg(F.col(col) - F.col("trend")).alias("_raw"))
    norm = _with(raw, raw.groupBy(*keys).agg(F.avg("_raw").alias("_m")), keys).select(*keys, "_pos", (F.col("_raw") - F.col("_m")).alias("seasonal"))
    j = t.join(norm, [*keys, "_pos"], "left")
    return j.select(*keys, "month", F.col("_pos").alias("month_of_year"), col, "trend", "seasonal",
                    (F.col(col) - F.col("trend") - F.col("seasonal")).alias("residual"))


def decomposition_strength(parts: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """max(0, 1 - var(R) / var(component + R)) for trend and seasonal; 0 when the denominator is 0."""
    p = parts.where(F.col("trend").isNotNull())
    agg = p.groupBy(*keys).agg(F.var_pop("residual").alias("_vr"), F.var_pop(F.col("trend") + F.col("residual")).alias("_vt"),
                F.var_pop(F.col("seasonal") + F.col("residual")).alias("_vs"), F.count(F.lit(1)).alias("_n"))

    def strength(den: str):
        return F.when(F.col(den) > 0, F.greatest(F.lit(0.0), 1 - F.col("_vr") / F.col(den))).otherwise(F.lit(0.0))

    rows = agg.where(F.col("_n") > 0).select(*keys, F.explode(F.array(
        F.struct(F.lit("trend").alias("component"), strength("_vt").alias("strength")),
        F.struct(F.lit("seasonal").alias("component"), strength("_vs").alias("strength")),
    )).alias("s")).select(*keys, "s.*")
    return rows.withColumn("is_strong", F.col("strength") > 0.64)


def seasonal_profile(parts: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Seasonal effect per calendar month, with the peak and trough months (ties: lowest month)."""
    eff = parts.select(*keys, "month_of_year", F.col("seasonal").alias("effect")).distinct()
    peak = eff.groupBy(*keys).agg(F.min_by("month_of_year", F.struct(-F.col("effect"), F.col("month_of_year"))).alias("_peak"),
                   F.min_by("month_of_year", F.struct(F.col("effect"), F.col("month_of_year"))).alias("_trough"))
    return _with(eff, peak, keys).select(*keys, "month_of_year", "effect", (F.col("month_of_year") == F.col("_peak")).alias("is_peak"),
                                      (F.col("month_of_year") == F.col("_trough")).alias("is_trough"))


def calendar_profile(daily: DataFrame, col: str = "revenue") -> DataFrame:
    """Mean by weekday (Monday 0), day of month and week of month, with best, worst and their ratio."""
    d = daily.select(col, F.explode(F.array(
        F.struct(F.lit("weekday").alias("dimension"), weekday_monday0("date").alias("value")),
        F.struct(F.lit("day_of_month").alias("dimension"), F.dayofmonth("date").alias("value")),
        F.struct(F.lit("week_of_month").alias("dimension"), week_of_month("date").alias("value")),
    )).alias("k")).select("k.dimension", "k.value", col)
    m = d.groupBy("dimension", "value").agg(F.count(F.lit(1)).alias("n_days"), F.avg(col).alias("mean_revenue"))
    ext = m.groupBy("dimension").agg(
        F.min_by("value", F.struct(-F.col("mean_revenue"), F.col("value"))).alias("_best"),
        F.min_by("value", F.struct(F.col("mean_revenue"), F.col("value"))).alias("_worst"),
        F.max("mean_revenue").alias("_bm"), F.min("mean_revenue").alias("_wm"))
    return m.join(ext, "dimension").select(
        "dimension", "value", "n_days", "mean_revenue", (F.col("value") == F.col("_best")).alias("is_best"),
        (F.col("value") == F.col("_worst")).alias("is_worst"), safe_div("_bm", "_wm").alias("best_worst_ratio"))


def spike_days(ledger_days: DataFrame, q: float = 0.99, col: str = "revenue") -> DataFrame:
    """Days at or above the q quantile (linear interpolation) of daily values."""
    th = ledger_days.agg(F.percentile(col, q).alias("threshold"))
    return ledger_days.crossJoin(F.broadcast(th)).where(F.col(col) >= F.col("threshold")).select("date", col, "threshold")


EVENT_DAYS = {"11-11": (11, 11), "12-12": (12, 12)}


def event_day_lift(ledger_days: DataFrame, col: str = "revenue", half_width: int = 7) -> DataFrame:
    """Lift of each 11 Nov and 12 Dec over the mean of ledger days within +-7 calendar days (itself included)."""
    w = Window.orderBy(F.unix_date("date")).rangeBetween(-half_width, half_width)
    d = ledger_days.select("date", col, F.avg(col).over(w).alias("window_mean"))
    ev = F.when((F.month("date") == 11) & (F.dayofmonth("date") == 11), "11-11") \
        .when((F.month("date") == 12) & (F.dayofmonth("date") == 12), "12-12")
    out = d.withColumn("event", ev).where(F.col("event").isNotNull())
    return out.select("date", "event", col, "window_mean", safe_div(col, "window_mean").alias("lift")) \
        .withColumn("notable", F.col("lift") > 1.5)


def lead_lag_correlation(x_daily: DataFrame, y_daily: DataFrame, max_lag: int = 30, keys: Sequence[str] = ()) -> DataFrame:
    """Pearson r of (x[t+L], y[t]) over dates where both exist and are positive, L in -max_lag..max_lag.

    A positive lag pairs later x with earlier y.
    """
    spark = x_daily.sparkSession
    lags = spark.range(-max_lag, max_lag + 1).select(F.col("id").cast("int").alias("lag"))
    y = y_daily.where(F.col("y") > 0).select(*keys, F.col("date").alias("_t"), "y")
    x = x_daily.where(F.col("x") > 0).select(*keys, F.col("date").alias("_xd"), "x")
    pairs = y.crossJoin(F.broadcast(lags)).withColumn("_xd", F.date_add("_t", F.col("lag"))).join(x, [*keys, "_xd"])
    r = pairs.groupBy(*keys, "lag").agg(F.count(F.lit(1)).alias("n_pairs"), pearson("x", "y").alias("r"))
    every = _with(lags, y_daily.select(*keys).distinct(), ()) if keys else lags
    full = every.join(r, [*keys, "lag"], "left").select(*keys, "lag", F.coalesce("n_pairs", F.lit(0)).cast("long").alias("n_pairs"),
                                             F.when(F.col("n_pairs") >= 2, F.col("r")).alias("r"))
    best = full.where(F.col("r").isNotNull()).groupBy(*keys).agg(F.min_by("lag", F.struct(-F.col("r"), F.col("lag"))).alias("_best"))
    return (full.join(best, list(keys), "left") if keys else full.crossJoin(best)).select(*keys, "lag", "n_pairs", "r", F.coalesce(F.col("lag") == F.col("_best"), F.lit(False)).alias("is_best"))


def monthly_status_rates(orders: DataFrame) -> DataFrame:
    """Monthly share of distinct orders cancelled and returned."""
    o = distinct_orders(orders)
    m = o.groupBy(F.trunc("order_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n_orders"), count_if(F.col("order_status") == "cancelled").alias("_c"),
        count_if(F.col("order_status") == "returned").alias("_r"))
    return m.select("month", "n_orders", pct("_c", "n_orders").alias("cancelled_pct"), pct("_r", "n_orders").alias("returned_pct")) \
        .withColumn("lost_pct", F.col("cancelled_pct") + F.col("returned_pct"))


def signup_trend(customers: DataFrame, train_end=None) -> DataFrame:
    """Monthly signups (dense), 3-month mean (null for the first two) and the overall monthly mean."""
    c = customers.where(F.col("signup_date").isNotNull())
    if train_end is not None:
        c = c.where(F.col("signup_date") <= F.lit(train_end))
    m = c.groupBy(F.trunc("signup_date", "month").alias("month")).agg(F.count(F.lit(1)).alias("signups"))
    dense = fill_gaps(m, "month", unit="month").select(
        "month", F.coalesce("signups", F.lit(0)).cast("long").alias("signups"))
    w = Window.orderBy("month")
    frame = w.rowsBetween(-2, 0)
    return dense.select("month", "signups", F.when(F.count("signups").over(frame) == 3, F.avg("signups").over(frame)).alias("ma3"),
                        F.avg("signups").over(Window.partitionBy()).alias("overall_mean"))


def volume_vs_aov(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Monthly order count, paid revenue (payments of those orders) and AOV over all orders."""
    o = distinct_orders(orders).select("order_id", F.trunc("order_date", "month").alias("month"))
    paid = payments.groupBy("order_id").agg(F.sum("payment_value").alias("_paid"))
    m = o.join(paid, "order_id", "left").groupBy("month").agg(
        F.count(F.lit(1)).alias("n_orders"), F.coalesce(F.sum("_paid"), F.lit(0.0)).alias("paid_revenue"))
    return m.withColumn("aov", div_or_zero("paid_revenue", "n_orders"))


def traffic_trend(web: DataFrame) -> DataFrame:
    """Monthly total sessions and mean bounce rate, with the mean of monthly sessions."""
    m = web.groupBy(F.trunc("date", "month").alias("month")).agg(
        F.sum("sessions").cast("long").alias("sessions"), F.avg("bounce_rate").alias("bounce_rate_mean"))
    return m.withColumn("mean_monthly_sessions", F.avg("sessions").over(Window.partitionBy()))
