"""Daily forecasting features over the dense daily series.

All features are window expressions over the daily series in date order.
"Lagged mean w" is the mean over rows t-w .. t-1, partial at the start, so a
day's features never read that day or later (lag-safe), except the change
features, which include the same day on purpose. The series has one row per
calendar day, so a window over it is bounded by the calendar; several series
(per store, per category) are supported through ``keys``.

EWM is recursive; it runs inside blocks of rows and is carried from block to
block, which keeps its cost near linear in the series length.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.columns import TWO_PI, safe_div, week_of_month, weekday_monday0

LAGS = (1, 2, 3, 7, 14, 21, 28, 30, 60, 90, 365)
ROLL_WINDOWS = (3, 7, 14, 30, 60, 90)


def _w(keys: Sequence[str] = (), order: str = "date") -> Window:
    return Window.partitionBy(*keys).orderBy(order) if keys else Window.orderBy(order)


def lagged_mean(c: str | Column, w: int, keys: Sequence[str] = ()) -> Column:
    """Mean over the previous w rows (partial at the start, null on the first row)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.avg(col).over(_w(keys).rowsBetween(-w, -1))


def calendar_features(days: DataFrame) -> DataFrame:
    """Calendar parts, local season, shopping-event windows and Fourier terms per date."""
    d, m, dom, doy = F.col("date"), F.month("date"), F.dayofmonth("date"), F.dayofyear("date")
    wd = weekday_monday0("date")
    md = m * 100 + dom
    cols = [
        "date", F.year(d).alias("year"), m.alias("month"), F.quarter(d).alias("quarter"), wd.alias("weekday"),
        dom.alias("day_of_month"), doy.alias("day_of_year"), F.weekofyear(d).alias("iso_week"),
        F.when(wd >= 5, 1).otherwise(0).alias("is_weekend"),
        F.when(dom == 1, 1).otherwise(0).alias("is_month_start"),
        F.when(d == F.last_day(d), 1).otherwise(0).alias("is_month_end"),
        F.when(d == F.trunc(d, "quarter"), 1).otherwise(0).alias("is_quarter_start"),
        F.when(d == F.date_sub(F.add_months(F.trunc(d, "quarter"), 3), 1), 1).otherwise(0).alias("is_quarter_end"),
        week_of_month(d).alias("week_of_month"),
        F.when(m.between(3, 8), "hot_rainy").when(m.between(9, 11), "cool").otherwise("cold").alias("season"),
        F.when(md.between(115, 215), 1).otherwise(0).alias("is_tet"),
        F.when(md.between(1109, 1113), 1).otherwise(0).alias("is_1111"),
        F.when(md.between(1210, 1214), 1).otherwise(0).alias("is_1212"),
    ]
    for k in (1, 2, 3):
        ang = F.lit(TWO_PI * k) * doy / F.lit(365.25)
        cols += [F.sin(ang).alias(f"doy_sin_{k}"), F.cos(ang).alias(f"doy_cos_{k}")]
    for k in (1, 2):
        ang = F.lit(TWO_PI * k) * wd / F.lit(7.0)
        cols += [F.sin(ang).alias(f"dow_sin_{k}"), F.cos(ang).alias(f"dow_cos_{k}")]
    for k in (1, 2):
        ang = F.lit(TWO_PI * k) * dom / F.lit(30.44)
        cols += [F.sin(ang).alias(f"dom_sin_{k}"), F.cos(ang).alias(f"dom_cos_{k}")]
    return days.select(*cols)


def lag_features(daily: DataFrame, cols=("revenue", "n_orders", "units", "aov"), lags=LAGS, keys: Sequence[str] = ()) -> DataFrame:
    """c_lag_L = the value L rows earlier; revenue_last_week/month/year alias lags 7, 30, 365."""
    w = _w(keys)
    out = [F.lag(F.col(c).cast("double"), L).over(w).alias(f"{c}_lag_{L}") for c in cols for L in lags]
    out += [F.lag(F.col("revenue").cast("double"), L).over(w).alias(name)
            for name, L in (("revenue_last_week", 7), ("revenue_last_month", 30), ("revenue_last_year", 365))]
    return daily.select(*keys, "date", *out)


def change_features(daily: DataFrame, col: str = "revenue", keys: Sequence[str] = ()) -> DataFrame:
    """Differences at 1, 7, 30 rows and fractional changes at 1, 7 (null on a 0 base). Includes the same day."""
    w = _w(keys)
    x = F.col(col).cast("double")
    out = [(x - F.lag(x, L).over(w)).alias(f"{col}_diff_{L}") for L in (1, 7, 30)]
    out += [F.try_divide(x - F.lag(x, L).over(w), F.lag(x, L).over(w)).alias(f"{col}_pct_{L}") for L in (1, 7)]
    return daily.select(*keys, "date", *out)


def rolling_features(daily: DataFrame, cols=("revenue", "n_orders", "units"), windows=ROLL_WINDOWS, keys: Sequence[str] = ()) -> DataFrame:
    """Lagged means and sample std of each column; revenue min/max; revenue_cv_30; expanding mean."""
    base = _w(keys)
    out = []
    for c in cols:
        x = F.col(c).cast("double")
        for w in windows:
            frame = base.rowsBetween(-w, -1)
            out += [F.avg(x).over(frame).alias(f"{c}_mean_{w}"), F.stddev_samp(x).over(frame).alias(f"{c}_std_{w}")]
    r = F.col("revenue").cast("double")
    for w in windows:
        frame = base.rowsBetween(-w, -1)
        out += [F.min(r).over(frame).alias(f"revenue_min_{w}"), F.max(r).over(frame).alias(f"revenue_max_{w}")]
    f30 = base.rowsBetween(-30, -1)
    out.append(F.try_divide(F.stddev_samp(r).over(f30), F.avg(r).over(f30)).alias("revenue_cv_30"))
    out.append(F.avg(r).over(base.rowsBetween(Window.unboundedPreceding, -1)).alias("revenue_expanding_mean"))
    return daily.select(*keys, "date", *out)


def ewm_features(daily: DataFrame, col: str = "revenue", spans=(7, 30), keys: Sequence[str] = (), block: int = 64) -> DataFrame:
    """y[0] null, y[1] = x[0], y[t] = (1 - a) y[t-1] + a x[t-1] with a = 2 / (span + 1).

    The series is cut into blocks of ``block`` rows. Inside a block the recursion is a
    weighted running sum; the value that it has reached is carried from block to block, so
    all earlier rows count, however old.
    """
    keys = list(keys)
    rows = daily.select(*keys, "date", F.col(col).cast("double").alias("_x"), (F.row_number().over(_w(keys)) - 1).alias("_t"))
    rows = rows.withColumn("_b", F.floor(F.col("_t") / block)).withColumn("_j", F.col("_t") % block)
    inside = Window.partitionBy(*keys, "_b").orderBy("_j")
    before = inside.rowsBetween(Window.unboundedPreceding, -1)
    earlier = _w(keys, "_b").rowsBetween(Window.unboundedPreceding, -1)
    out = rows
    for s in spans:
        if s <= 1:
            out = out.withColumn(f"{col}_ewm_{s}", F.lag("_x").over(_w(keys)))
            continue
        a = 2.0 / (s + 1)
        keep = F.lit(1 - a)
        # the first value counts in full, as if it had been the mean all along
        share = F.when(F.col("_t") == 0, F.col("_x")).otherwise(F.lit(a) * F.col("_x")) * F.pow(keep, -F.col("_j"))
        out = out.withColumn("_s", share)
        ends = out.groupBy(*keys, "_b").agg((F.sum("_s") * F.pow(keep, F.lit(block - 1))).alias("_end"))
        carried = ends.select(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)], F.col("_b").alias("_at"), F.aggregate(
            F.collect_list("_end").over(earlier), F.lit(0.0), lambda y, end: y * F.pow(keep, F.lit(block)) + end).alias("_carry"))
        same = F.col("_b") == F.col("_at")
        for i, k in enumerate(keys):
            same = same & F.col(k).eqNullSafe(F.col(f"_k{i}"))
        here = F.coalesce(F.sum("_s").over(before), F.lit(0.0)) * F.pow(keep, F.col("_j") - 1)
        out = out.join(carried, same).withColumn(
            f"{col}_ewm_{s}", F.when(F.col("_t") > 0, here + F.col("_carry") * F.pow(keep, F.col("_j")))
        ).drop("_at", "_carry", "_s", *[f"_k{i}" for i in range(len(keys))])
    return out.select(*keys, "date", *[f"{col}_ewm_{s}" for s in spans])


def category_share_features(dl: DataFrame, days: DataFrame, dims=("category", "segment")) -> DataFrame:
    """Per date and feature (share_<dim>_<value>): value's share of the day's gross and its lagged mean 7."""
    day_total = dl.groupBy(F.col("order_date").alias("date")).agg(F.sum("gross").alias("_day"))
    frames = []
    for dim in dims:
        per = dl.groupBy(F.col("order_date").alias("date"), F.col(dim).alias("_value")).agg(F.sum("gross").alias("_g"))
        values = per.select("_value").distinct()
        grid = days.select("date").crossJoin(F.broadcast(values))
        j = grid.join(per, ["date", "_value"], "left").join(day_total, "date", "left")
        name = F.concat(F.lit(f"share_{dim}_"), F.regexp_replace(F.lower("_value"), " ", "_"))
        share = F.when(F.col("_day") > 0, F.coalesce("_g", F.lit(0.0)) / F.col("_day"))
        frames.append(j.select("date", name.alias("feature"), share.alias("share")))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.withColumn("share_lag7_mean", F.avg("share").over(Window.partitionBy("feature").orderBy("date").rowsBetween(-7, -1)))


def price_feature(dl: DataFrame, days: DataFrame) -> DataFrame:
    p = dl.groupBy(F.col("order_date").alias("date")).agg(F.avg("unit_price").alias("_p"))
    j = days.select("date").join(p, "date", "left").select("date", F.coalesce("_p", F.lit(0.0)).alias("avg_price"))
    return j.withColumn("avg_price_lag7_mean", lagged_mean("avg_price", 7))


def customer_activity_features(dl: DataFrame, days: DataFrame, customers: DataFrame) -> DataFrame:
    """Active buyers, signups and share of first-order lines per date, with lagged means."""
    first = dl.groupBy("customer_id").agg(F.min("order_date").alias("_first"))
    l = dl.select("order_date", "customer_id").join(first, "customer_id")
    act = l.groupBy(F.col("order_date").alias("date")).agg(
        F.countDistinct("customer_id").alias("_a"), F.avg((F.col("order_date") == F.col("_first")).cast("double")).alias("_nr"))
    su = customers.where(F.col("signup_date").isNotNull()).groupBy(F.col("signup_date").alias("date")).agg(F.count(F.lit(1)).alias("_s"))
    j = days.select("date").join(act, "date", "left").join(su, "date", "left").select(
        "date", F.coalesce("_a", F.lit(0)).cast("long").alias("active"), F.coalesce("_s", F.lit(0)).cast("long").alias("signups"),
        F.coalesce("_nr", F.lit(0.0)).alias("new_ratio"))
    return j.select("*", lagged_mean("active", 7).alias("active_mean_7"), lagged_mean("active", 30).alias("active_mean_30"),
                    lagged_mean("signups", 7).alias("signups_mean_7"), lagged_mean("signups", 30).alias("signups_mean_30"),
                    lagged_mean("new_ratio", 7).alias("new_ratio_mean_7"))


def traffic_features(days: DataFrame, web: DataFrame, col: str = "sessions") -> DataFrame:
    s = web.groupBy(F.col("date")).agg(F.sum(col).alias("_s"))
    j = days.select("date").join(s, "date", "left").select("date", F.coalesce("_s", F.lit(0)).cast("double").alias("_x"))
    w = _w()
    out = j.select("date", F.lag("_x", 1).over(w).alias(f"{col}_lag_1"), F.lag("_x", 3).over(w).alias(f"{col}_lag_3"),
                   lagged_mean("_x", 7).alias(f"{col}_mean_7"), lagged_mean("_x", 14).alias(f"{col}_mean_14"),
                   lagged_mean("_x", 30).alias(f"{col}_mean_30"))
    return out.withColumn(f"{col}_ratio_7_30", safe_div(f"{col}_mean_7", f"{col}_mean_30"))


def active_promotions(promotions: DataFrame) -> DataFrame:
    """Campaigns active per calendar day, both ends inclusive (interval expanded to days)."""
    days = promotions.where(F.col("end_date") >= F.col("start_date")).select(
        F.explode(F.sequence("start_date", "end_date", F.expr("interval 1 day"))).alias("date"))
    return days.groupBy("date").agg(F.count(F.lit(1)).alias("active_promos"))


def promo_activity_features(daily: DataFrame, promotions: DataFrame) -> DataFrame:
    a = active_promotions(promotions)
    j = daily.select("date", "promo_rate").join(a, "date", "left").withColumn(
        "active_promos", F.coalesce("active_promos", F.lit(0)).cast("long"))
    return j.select("date", "active_promos", F.lag("active_promos", 1).over(_w()).alias("active_promos_lag_1"),
                    lagged_mean("promo_rate", 7).alias("promo_rate_mean_7"), lagged_mean("promo_rate", 30).alias("promo_rate_mean_30"))


def stock_features(days: DataFrame, inventory: DataFrame, col: str = "stock_on_hand") -> DataFrame:
    """Total stock of the latest snapshot on or before each date (0 before the first), lag 1, lagged mean 7."""
    snaps = inventory.groupBy(F.col("snapshot_date").alias("date")).agg(F.sum(col).cast("long").alias("_tot"))
    last_day = days.agg(F.max("date").alias("_hi"))
    # snapshot rows and day rows in one date order; a day takes the last snapshot total seen so far
    events = snaps.crossJoin(last_day).where(F.col("date") <= F.col("_hi")).select(
        "date", "_tot", F.lit(0).alias("_is_day"))
    spine = days.select("date", F.lit(None).cast("long").alias("_tot"), F.lit(1).alias("_is_day"))
    u = events.unionByName(spine)
    carried = F.last("_tot", ignorenulls=True).over(Window.orderBy("date", "_is_day").rowsBetween(Window.unboundedPreceding, 0))
    s = u.select("date", "_is_day", F.coalesce(carried, F.lit(0)).cast("long").alias("stock")).where(F.col("_is_day") == 1)
    return s.select("date", "stock", F.lag("stock", 1).over(_w()).alias("stock_lag_1"), lagged_mean("stock", 7).alias("stock_mean_7"))
