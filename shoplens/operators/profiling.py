"""Profiling, data-quality audits and distribution statistics of the raw layer.

Per-table reports run one aggregate per table and stack the results with
``unionByName``; per-column statistics are computed in that single aggregate
and turned into rows with an array of structs, never by looping actions over
columns.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.columns import count_if, fill_gaps, pct
from shoplens.functions.stats import exact_quantiles, global_positions, pearson, sample_skewness
from shoplens.operators.base import distinct_orders, order_paid


def _stack(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _rows(structs: list[Column]) -> Column:
    return F.explode(F.array(*structs))


# ---------------------------------------------------------------- table level

def table_overview(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows (as stored) and declared columns per table, plus a TOTAL row."""
    per = _stack([
        df.agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("table_name"), "n_rows", F.lit(len(df.columns)).alias("n_columns"))
        for name, df in tables.items()
    ])
    total = per.agg(F.sum("n_rows").cast("long").alias("n_rows"), F.sum("n_columns").cast("int").alias("n_columns")) \
        .select(F.lit("TOTAL").alias("table_name"), "n_rows", "n_columns")
    return per.unionByName(total)


def schema_catalog(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per table and column: position (1-based) and Spark simple type name."""
    spark = next(iter(tables.values())).sparkSession
    rows = [(name, f.name, i + 1, f.dataType.simpleString())
            for name, df in tables.items() for i, f in enumerate(df.schema.fields)]
    return spark.createDataFrame(rows, "table_name string, column_name string, position int, data_type string")


def _as_text(c: str, dtype: str) -> Column:
    """Value rendered as text for distinct counting; -0.0 is folded into 0.0 as typed grouping does."""
    col = F.col(c)
    if dtype in ("double", "float"):
        col = F.when(col == 0, F.lit(0.0)).otherwise(col)
    return col.cast("string")


def column_profile(tables: Mapping[str, DataFrame], approximate: bool = False, rsd: float = 0.01) -> DataFrame:
    """Type, non-null and null counts, exact distinct count, smallest value and text cardinality.

    Counts and typed minima come from one plain aggregate per table. Distinct
    counts come from one long frame of (table, column, value) cells grouped
    twice, which is a single shuffle of partially aggregated cells instead of
    one expanded copy of every row per column. With ``approximate`` the
    distinct counts are HyperLogLog++ estimates (relative error ``rsd``)
    computed in the same per-table aggregate, with no shuffle of the values.
    """
    frames, cells = [], []
    for name, df in tables.items():
        fields = df.schema.fields
        aggs = [F.count(F.lit(1)).alias("_rows")]
        for i, f in enumerate(fields):
            aggs += [F.count(F.col(f.name)).alias(f"nn{i}"), F.min(F.col(f.name)).cast("string").alias(f"mn{i}")]
        structs = [F.struct(
            F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col(f"nn{i}").alias("non_null"), F.col(f"mn{i}").alias("sample_value"),
        ) for i, f in enumerate(fields)]
        frames.append(df.agg(*aggs).select(F.lit(name).alias("table_name"), "_rows", _rows(structs).alias("c")))
        cells.append(df.select(_rows([F.struct(F.lit(f.name).alias("column_name"), _as_text(f.name, f.dataType.simpleString()).alias("v"))
                                      for f in fields]).alias("x")).select(F.lit(name).alias("table_name"), "x.*"))
    s = _stack(frames)
    if approximate:
        distinct = _stack(cells).groupBy("table_name", "column_name").agg(F.approx_count_distinct("v", rsd).alias("_nd"))
    else:
        distinct = _stack(cells).where(F.col("v").isNotNull()).groupBy("table_name", "column_name", "v") \
            .agg(F.count(F.lit(1)).alias("_n")).groupBy("table_name", "column_name").agg(F.count(F.lit(1)).alias("_nd"))
    nulls = F.col("_rows") - F.col("c.non_null")
    prof = s.select(
        "table_name", "c.column_name", "c.data_type",
        F.col("c.non_null").cast("long").alias("non_null"), nulls.cast("long").alias("nulls"),
        pct(nulls, "_rows").alias("null_pct"), "c.sample_value")
    j = prof.join(distinct, ["table_name", "column_name"], "left").withColumn("n_distinct", F.coalesce("_nd", F.lit(0)).cast("long"))
    return j.select(
        "table_name", "column_name", "data_type", "non_null", "nulls", "null_pct", "n_distinct", "sample_value",
        F.when(F.col("data_type") == "string",
               F.when(F.col("n_distinct") > 50, "HIGH").when(F.col("n_distinct") > 10, "MEDIUM").otherwise("LOW"))
        .alias("cardinality"))


def missing_values(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Columns with at least one null: count and share of the table's rows."""
    frames = []
    for name, df in tables.items():
        aggs = [F.count(F.lit(1)).alias("_rows")] + [count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(df.columns)]
        structs = [F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("n_null")) for i, c in enumerate(df.columns)]
        frames.append(df.agg(*aggs).select(F.lit(name).alias("table_name"), "_rows", _rows(structs).alias("c")))
    s = _stack(frames)
    return s.where(F.col("c.n_null") > 0).select(
        "table_name", "c.column_name", F.col("c.n_null").cast("long").alias("n_null"), pct("c.n_null", "_rows").alias("null_pct"))


def duplicate_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows identical in every column to an earlier row (nulls equal), per table."""
    frames = []
    for name, df in tables.items():
        # equal rows are counted before the shuffle; only different ones reach the second count
        d = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies")).agg(
            F.coalesce(F.sum("_copies"), F.lit(0)).cast("long").alias("n_rows"), F.count(F.lit(1)).alias("_distinct"))
        frames.append(d.select(F.lit(name).alias("table_name"), "n_rows", (F.col("n_rows") - F.col("_distinct")).alias("dup_rows")))
    s = _stack(frames)
    return s.select("table_name", "n_rows", "dup_rows", pct("dup_rows", "n_rows").alias("dup_pct"))


KEYS = {
    "promotions": ["promo_id"], "products": ["product_id"], "customers": ["customer_id"], "zip_areas": ["zip"],
    "shop_orders": ["order_id"], "payments": ["order_id"], "order_returns": ["return_id"],
    "reviews": ["review_id"], "order_lines": ["order_id", "product_id"],
}


def key_uniqueness(tables: Mapping[str, DataFrame], keys: Mapping[str, Sequence[str]] = KEYS) -> DataFrame:
    """Duplicate keys three ways: surplus rows, surplus non-null rows, keys held by several rows.

    One grouping per table: counts per key value, then a global aggregate of
    those counts, so the key set is never gathered in one place.
    """
    frames = []
    for name, key in keys.items():
        df = tables[name]
        no_null = F.lit(True)
        for k in key:
            no_null = no_null & F.col(k).isNotNull()
        per_key = df.groupBy(*key).agg(F.count(F.lit(1)).alias("_n")).withColumn("_nn", no_null)
        frames.append(per_key.agg(
            F.sum("_n").cast("long").alias("n_rows"),
            (F.sum("_n") - F.count(F.lit(1))).cast("long").alias("dup_rows"),
            (F.coalesce(F.sum(F.when(F.col("_nn"), F.col("_n"))), F.lit(0)) - count_if(F.col("_nn"))).cast("long").alias("dup_nonnull"),
            count_if(F.col("_n") > 1).alias("dup_groups"),
        ).select(F.lit(name).alias("table_name"), F.lit(",".join(key)).alias("key_columns"),
                 "n_rows", "dup_rows", "dup_nonnull", "dup_groups"))
    return _stack(frames)


RELATIONS = [
    ("shop_orders", "customer_id", "customers", "customer_id"),
    ("shop_orders", "zip", "zip_areas", "zip"),
    ("order_lines", "order_id", "shop_orders", "order_id"),
    ("order_lines", "product_id", "products", "product_id"),
    ("order_lines", "promo_id", "promotions", "promo_id"),
    ("payments", "order_id", "shop_orders", "order_id"),
    ("shipments", "order_id", "shop_orders", "order_id"),
    ("order_returns", "order_id", "shop_orders", "order_id"),
    ("reviews", "order_id", "shop_orders", "order_id"),
    ("reviews", "customer_id", "customers", "customer_id"),
]


def orphan_keys(tables: Mapping[str, DataFrame], relations=RELATIONS) -> DataFrame:
    """Distinct non-null child keys absent from the parent, and the child rows carrying them.

    Child rows are counted per key value before the anti join, so the join
    moves one row per distinct key rather than every child row.
    """
    frames = []
    for child, ccol, parent, pcol in relations:
        per_key = tables[child].where(F.col(ccol).isNotNull()).groupBy(F.col(ccol).alias("_k")).agg(
            F.count(F.lit(1)).alias("_rows"))
        parents = tables[parent].select(F.col(pcol).alias("_k")).where(F.col("_k").isNotNull()).distinct()
        orphans = per_key.join(parents, "_k", "left_anti")
        frames.append(orphans.agg(
            F.count(F.lit(1)).alias("orphan_keys"), F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("orphan_rows"),
        ).select(F.lit(f"{child}.{ccol}").alias("child"), F.lit(f"{parent}.{pcol}").alias("parent"),
                 "orphan_keys", "orphan_rows"))
    return _stack(frames)


def temporal_order(orders: DataFrame, customers: DataFrame, shipments: DataFrame,
                   returns: DataFrame, reviews: DataFrame) -> DataFrame:
    """Records dated before the event they depend on, per check, over pairs with both dates."""
    o = distinct_orders(orders).select("order_id", "customer_id", "order_date")

    def check(name: str, df: DataFrame, early: str, late: str) -> DataFrame:
        pairs = df.where(F.col(early).isNotNull() & F.col(late).isNotNull())
        return pairs.agg(F.count(F.lit(1)).alias("n_checked"), count_if(F.col(late) < F.col(early)).alias("n_violations")) \
            .select(F.lit(name).alias("check_name"), "n_checked", "n_violations")

    frames = [
        check("order_before_signup", o.join(customers.select("customer_id", "signup_date"), "customer_id"),
              "signup_date", "order_date"),
        check("ship_before_order", shipments.join(o.select("order_id", "order_date"), "order_id"), "order_date", "ship_date"),
        check("delivery_before_ship", shipments, "ship_date", "delivery_date"),
        check("return_before_order", returns.join(o.select("order_id", "order_date"), "order_id"), "order_date", "return_date"),
        check("review_before_order", reviews.join(o.select("order_id", "order_date"), "order_id"), "order_date", "review_date"),
    ]
    return _stack(frames).withColumn("violation_pct", pct("n_violations", "n_checked"))


def order_anomalies(orders: DataFrame, payments: DataFrame, returns: DataFrame, shipments: DataFrame) -> DataFrame:
    """Raw-layer orders whose status contradicts payments, returns or shipments."""
    o = distinct_orders(orders).select("order_id", "order_status")

    def keys(df: DataFrame, name: str) -> DataFrame:
        return df.select("order_id").distinct().withColumn(name, F.lit(True))

    j = o.join(keys(payments, "_paid"), "order_id", "left").join(keys(returns, "_ret"), "order_id", "left") \
        .join(keys(shipments, "_ship"), "order_id", "left")
    st = F.col("order_status")
    wide = j.agg(
        F.count(F.lit(1)).alias("_all"),
        count_if((st == "cancelled") & F.col("_paid").isNotNull() & F.col("_ret").isNull()).alias("paid_cancelled_no_return"),
        count_if((st == "returned") & F.col("_ret").isNull()).alias("returned_no_return"),
        count_if(st.isin("shipped", "delivered") & F.col("_ship").isNull()).alias("shipped_or_delivered_no_shipment"),
    )
    names = ["paid_cancelled_no_return", "returned_no_return", "shipped_or_delivered_no_shipment"]
    return wide.select("_all", _rows([F.struct(F.lit(n).alias("anomaly"), F.col(n).alias("n_orders")) for n in names]).alias("a")) \
        .select("a.anomaly", "a.n_orders", pct("a.n_orders", "_all").alias("pct_of_orders"))


# ------------------------------------------------------------- distributions

CATEGORICALS = [
    ("products", ["category", "segment", "size", "color"]),
    ("customers", ["gender", "age_group", "acquisition_channel"]),
    ("zip_areas", ["region", "city"]),
    ("shop_orders", ["order_status", "payment_method", "device_type", "order_source"]),
    ("order_returns", ["return_reason"]),
]


def value_frequencies(tables: Mapping[str, DataFrame], columns=CATEGORICALS) -> DataFrame:
    """Frequency, share and rank of each non-null value of the categorical columns."""
    frames = []
    for name, cols in columns:
        df = tables[name]
        if name == "shop_orders":
            df = distinct_orders(df)
        long = df.select(_rows([F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in cols]).alias("v")) \
            .select("v.column_name", "v.value").where(F.col("value").isNotNull())
        frames.append(long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
                      .withColumn("table_name", F.lit(name)))
    counts = _stack(frames)
    w = Window.partitionBy("table_name", "column_name")
    return counts.select(
        "table_name", "column_name", "value", "n",
        pct("n", F.sum("n").over(w)).alias("share_pct"),
        F.row_number().over(w.orderBy(F.col("n").desc(), F.col("value").asc())).alias("rank"),
    )


NUMERIC_COLUMNS = [
    ("products", ["price", "cogs"]), ("payments", ["payment_value"]), ("order_lines", ["quantity", "unit_price"]),
    ("shipments", ["shipping_fee"]), ("order_returns", ["refund_amount"]), ("reviews", ["rating"]),
]


def numeric_summary(tables: Mapping[str, DataFrame], columns=NUMERIC_COLUMNS) -> DataFrame:
    """Count, mean, sample std, min, quartiles (linear interpolation) and max per column.

    Values of all columns are stacked into one long frame so that a single
    distributed sort yields every column's exact quartiles.
    """
    from shoplens.operators.base import distinct_lines

    frames = []
    for name, cols in columns:
        df = distinct_lines(tables[name]) if name == "order_lines" else tables[name]
        frames.append(df.select(_rows([F.struct(F.lit(name).alias("table_name"), F.lit(c).alias("column_name"),
                                                F.col(c).cast("double").alias("v")) for c in cols]).alias("x"))
                      .select("x.*").where(F.col("v").isNotNull()))
    long = _stack(frames)
    keys = ["table_name", "column_name"]
    moments = long.groupBy(*keys).agg(F.avg("v").alias("mean"), F.stddev_samp("v").alias("std"),
                                      F.min("v").alias("min"), F.max("v").alias("max"))
    q = exact_quantiles(long, "v", {"q25": 0.25, "q50": 0.5, "q75": 0.75}, keys)
    return q.join(moments, keys).select(*keys, "n", "mean", "std", "min", "q25", "q50", "q75", "max")


def histogram(values: DataFrame, col: str, bins: int = 50, count_name: str = "n") -> DataFrame:
    """Equal-width histogram from min to max; bin b is [lower, upper), the last bin closed; empty bins kept."""
    spark = values.sparkSession
    v = values.select(F.col(col).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    bounds = v.agg(F.min("_v").alias("_lo"), F.max("_v").alias("_hi")).withColumn(
        "_w", (F.col("_hi") - F.col("_lo")) / F.lit(float(bins)))
    b = F.when(F.col("_w") > 0, F.least(F.floor((F.col("_v") - F.col("_lo")) / F.col("_w")).cast("int") + 1, F.lit(bins))).otherwise(1)
    counts = v.crossJoin(F.broadcast(bounds)).groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias(count_name))
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin")).crossJoin(F.broadcast(bounds))
    return grid.join(counts, "bin", "left").select(
        "bin", (F.col("_lo") + (F.col("bin") - 1) * F.col("_w")).alias("lower"),
        (F.col("_lo") + F.col("bin") * F.col("_w")).alias("upper"),
        F.coalesce(F.col(count_name), F.lit(0)).cast("long").alias(count_name))


def order_values(payments: DataFrame) -> DataFrame:
    """Order value = sum of payment_value per order_id."""
    return order_paid(payments, "order_value")


def box_stats(daily: DataFrame, value: str = "revenue", date_col: str = "date") -> DataFrame:
    """Quartiles, IQR, whiskers at the last value within 1.5 IQR, and outliers; overall and per year.

    The input is a daily series (one row per day), so each period holds at most
    a few thousand values and the exact ``percentile`` aggregate is bounded.
    """
    d = daily.select(F.col(value).cast("double").alias("v"), F.year(date_col).cast("string").alias("_year"))
    periods = d.select(F.explode(F.array(F.lit("all"), F.col("_year"))).alias("period"), "v")
    stats = periods.groupBy("period").agg(
        F.count(F.lit(1)).alias("n_days"), F.percentile("v", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("_q"))
    stats = stats.select("period", "n_days", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
                         F.col("_q")[2].alias("q3")).withColumn("iqr", F.col("q3") - F.col("q1"))
    lo_fence = F.col("q1") - 1.5 * F.col("iqr")
    hi_fence = F.col("q3") + 1.5 * F.col("iqr")
    whiskers = periods.join(stats, "period").groupBy("period").agg(
        F.min(F.when(F.col("v") >= lo_fence, F.col("v"))).alias("whisker_low"),
        F.max(F.when(F.col("v") <= hi_fence, F.col("v"))).alias("whisker_high"),
    )
    out = stats.join(whiskers, "period")
    n_out = periods.join(out.select("period", "whisker_low", "whisker_high"), "period").groupBy("period").agg(
        count_if((F.col("v") < F.col("whisker_low")) | (F.col("v") > F.col("whisker_high"))).alias("n_outliers"))
    return out.join(n_out, "period").select("period", "n_days", "q1", "median", "q3", "iqr", "whisker_low",
                                            "whisker_high", "n_outliers")


def skew_report(measures: Mapping[str, DataFrame]) -> DataFrame:
    """Bias-corrected skewness of each measure (a frame with column ``v``), raw and after log1p."""
    frames = [df.agg(F.count("v").alias("n"), sample_skewness(F.col("v")).alias("skew"),
                     sample_skewness(F.log1p("v")).alias("log1p_skew")).select(F.lit(name).alias("measure"), "*")
              for name, df in measures.items()]
    s = _stack(frames)
    return s.withColumn("label", F.when(F.abs("skew") > 1, "high").when(F.abs("skew") > 0.5, "moderate").otherwise("low"))


def iqr_outliers(values: DataFrame, id_col: str, value: str, k: float = 1.5) -> DataFrame:
    """Rows strictly outside [q1 - k iqr, q3 + k iqr], ranked by value descending (ties by id)."""
    q = exact_quantiles(values, value, {"q1": 0.25, "q3": 0.75})
    fenced = values.crossJoin(F.broadcast(q.select("q1", "q3"))).withColumn("_iqr", F.col("q3") - F.col("q1"))
    lo, hi = F.col("q1") - k * F.col("_iqr"), F.col("q3") + k * F.col("_iqr")
    out = fenced.where((F.col(value) < lo) | (F.col(value) > hi)).select(
        id_col, value, F.when(F.col(value) < lo, "low").otherwise("high").alias("side"))
    ranked = global_positions(out, [F.col(value).desc(), F.col(id_col).asc()], "_pos")
    return ranked.select(id_col, value, "side", (F.col("_pos") + 1).cast("int").alias("rank"))


def zscore_outliers(daily: DataFrame, value: str = "revenue", t: float = 3.0) -> DataFrame:
    """Days with |z| > t, z from the mean and population standard deviation."""
    stats = daily.agg(F.avg(value).alias("_mu"), F.stddev_pop(value).alias("_sd"))
    z = daily.crossJoin(F.broadcast(stats)).select("date", value, F.try_divide(F.col(value) - F.col("_mu"), F.col("_sd")).alias("z"))
    return z.where((F.abs("z") > t) & F.col("z").isNotNull())


BASE_MEASURES = ["revenue", "cogs", "profit", "units", "n_orders", "n_customers", "discount_sum", "discount_mean",
                 "promo_rate", "aov", "items_per_order", "margin_pct"]


def correlation_matrix(df: DataFrame, cols: Sequence[str] = BASE_MEASURES) -> DataFrame:
    """Pairwise Pearson r in long form (both orders, diagonal 1); constant columns omitted.

    Each row is exploded into one (a, b, x, y) row per ordered column pair, so
    the whole matrix, each column's spread included, is one grouped aggregate
    of small expressions with no self-joins; pairs use complete observations,
    like pandas.
    """
    cols = list(cols)
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), F.col(a).cast("double").alias("x"),
                 F.col(b).cast("double").alias("y")) for a in cols for b in cols])).alias("p")).select("p.*")
    g = long.groupBy("col_a", "col_b").agg(pearson("x", "y").alias("_r"), F.stddev_pop("x").alias("_sa"),
                                           F.stddev_pop("y").alias("_sb"))
    r = F.when(F.col("col_a") == F.col("col_b"), F.lit(1.0)).otherwise(F.col("_r"))
    return g.where((F.col("_sa") > 0) & (F.col("_sb") > 0)).select("col_a", "col_b", r.alias("r"))


def target_correlations(df: DataFrame, target: str = "revenue", cols: Sequence[str] = BASE_MEASURES) -> DataFrame:
    """Measures ranked by |r| with the target; Strong > 0.7, Moderate > 0.4, else Weak."""
    m = correlation_matrix(df, cols).where((F.col("col_a") == target) & (F.col("col_b") != target))
    # one row per measure: the unpartitioned window ranks at most len(cols) rows
    by_strength = Window.orderBy(F.col("abs_r").desc(), F.col("feature").asc())
    return m.select(F.col("col_b").alias("feature"), "r", F.abs("r").alias("abs_r")).select(
        "*", F.row_number().over(by_strength).alias("rank"),
        F.when(F.col("abs_r") > 0.7, "Strong").when(F.col("abs_r") > 0.4, "Moderate").otherwise("Weak").alias("strength"),
    )


def linear_fit(df: DataFrame, x: str, y: str, name: str, keys: Sequence[str] = ()) -> DataFrame:
    """Ordinary least squares y = intercept + slope x, with point count and squared Pearson r, for each of ``keys``."""
    return df.groupBy(*keys).agg(
        F.regr_count(F.col(y).cast("double"), F.col(x).cast("double")).alias("n_points"),
        F.regr_slope(F.col(y).cast("double"), F.col(x).cast("double")).alias("slope"),
        F.regr_intercept(F.col(y).cast("double"), F.col(x).cast("double")).alias("intercept"),
        F.pow(pearson(x, y), 2).alias("r2"),
    ).select(F.lit(name).alias("fit_name"), "*")


def dense_daily_values(df: DataFrame, date_col: str, value: str) -> DataFrame:
    """Sum ``value`` per date over every date from first to last, 0 on empty dates."""
    daily = df.groupBy(F.col(date_col).alias("date")).agg(F.sum(value).alias("_v"))
    return fill_gaps(daily, "date").select(
        "date", F.coalesce("_v", F.lit(0.0)).alias("v"))


__all__ = [
    "table_overview", "schema_catalog", "column_profile", "missing_values", "duplicate_rows", "key_uniqueness",
    "orphan_keys", "temporal_order", "order_anomalies", "value_frequencies", "numeric_summary", "histogram",
    "order_values", "box_stats", "skew_report", "iqr_outliers", "zscore_outliers", "correlation_matrix",
    "target_correlations", "linear_fit", "dense_daily_values",
]
