"""Customer and channel analyses: RFM, cohorts, repeat buying, gaps, channel views.

Customer-level rankings and quartile edges use the distributed ordering
helpers (range partitions plus offsets); consecutive-order gaps are found by
laying orders in one global (customer, date, id) order and pairing each
row with the next one, so a customer with a huge order history is still
spread over many tasks.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.columns import count_if, gross, pct, safe_div
from shoplens.functions.stats import exact_quantiles, global_positions, quantiles_from_counts, rank_quartile, with_next
from shoplens.operators.base import TRAIN_END, distinct_lines, distinct_orders, order_paid

QUARTILE_EDGES = {"e0": 0.0, "e1": 0.25, "e2": 0.5, "e3": 0.75, "e4": 1.0}


def _value_bin(c: str) -> F.Column:
    v = F.col(c)
    return F.when(v <= F.col("e1"), 1).when(v <= F.col("e2"), 2).when(v <= F.col("e3"), 3).otherwise(4)


def _edges(df: DataFrame, cols: dict[str, str]) -> DataFrame:
    """Quartile edges of several columns in one distributed pass; one row, ``<prefix>e0`` .. ``<prefix>e4``.

    ``cols`` maps a column to the prefix of its edge columns. The columns are
    stacked into one keyed frame so that a single range-partitioned sort serves
    all of them.
    """
    long = df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("_m"), F.col(c).cast("double").alias("_x"))
                                         for c in cols])).alias("s")).select("s.*")
    e = exact_quantiles(long, "_x", QUARTILE_EDGES, ["_m"])
    return e.agg(*[F.max(F.when(F.col("_m") == c, F.col(k))).alias(prefix + k)
                   for c, prefix in cols.items() for k in QUARTILE_EDGES])


def _rank_scores(df: DataFrame, id_col: str, cols: dict[str, str]) -> DataFrame:
    """Rank quartiles of several columns (rank ascending, ties by id) from one global ordering.

    Rows of all columns are stacked with the column name as the leading sort
    key; a row's rank is its global position minus its column's first position.
    """
    long = df.select(id_col, F.explode(F.array(*[F.struct(F.lit(c).alias("_m"), F.col(c).cast("double").alias("_x"))
                                                 for c in cols])).alias("s")).select(id_col, "s.*")
    pos = global_positions(long, [F.col("_m").asc(), F.col("_x").asc(), F.col(id_col).asc()], "_p")
    firsts = pos.groupBy("_m").agg(F.min("_p").alias("_first"), F.count(F.lit(1)).alias("_n"))
    ranked = pos.join(F.broadcast(firsts), "_m").withColumn("_rk", F.col("_p") - F.col("_first") + 1)
    scored = ranked.select(id_col, "_m", rank_quartile("_rk", "_n").alias("_q"))
    return scored.groupBy(id_col).agg(*[F.max(F.when(F.col("_m") == c, F.col("_q"))).alias(out) for c, out in cols.items()])


def rfm_additive(orders: DataFrame, lines: DataFrame, as_of: _dt.date = TRAIN_END) -> DataFrame:
    """Delivered training customers: R by value quartile of recency (reversed), F and M by rank quartile."""
    o = distinct_orders(orders.where((F.col("order_status") == "delivered") & (F.col("order_date") <= F.lit(as_of))))
    rev = distinct_lines(lines).groupBy("order_id").agg(F.sum(gross()).alias("_rev"))
    o = o.select("order_id", "customer_id", "order_date").join(rev, "order_id", "left")
    per = o.groupBy("customer_id").agg(
        F.datediff(F.lit(as_of), F.max("order_date")).alias("recency"), F.count(F.lit(1)).alias("frequency"),
        F.coalesce(F.sum("_rev"), F.lit(0.0)).alias("monetary"))
    edges = _edges(per, {"recency": ""})
    scored = per.crossJoin(F.broadcast(edges)).withColumn("r_score", (5 - _value_bin("recency")).cast("int")) \
        .drop(*QUARTILE_EDGES)
    scored = scored.join(_rank_scores(per, "customer_id", {"frequency": "f_score", "monetary": "m_score"}), "customer_id")
    total = F.col("r_score") + F.col("f_score") + F.col("m_score")
    seg = F.when(total >= 10, "Champions").when(total >= 8, "Loyal").when(total >= 6, "Potential") \
        .when(total >= 4, "At Risk").otherwise("Lost")
    return scored.select("customer_id", "recency", "frequency", "monetary", "r_score", "f_score", "m_score",
                         total.cast("int").alias("rfm_score"), seg.alias("segment"))


def rfm_rules(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Every buying customer, paid value, as of the last order date; rule-based segment labels."""
    o = distinct_orders(orders).select("order_id", "customer_id", "order_date")
    as_of = o.agg(F.max("order_date").alias("_as_of"))
    paid = order_paid(payments, "_paid")
    per = o.join(paid, "order_id", "left").groupBy("customer_id").agg(
        F.max("order_date").alias("_last"), F.count(F.lit(1)).alias("frequency"),
        F.coalesce(F.sum("_paid"), F.lit(0.0)).alias("monetary"))
    per = per.crossJoin(as_of).withColumn("recency", F.datediff("_as_of", "_last")).drop("_last", "_as_of")
    edges = _edges(per, {"recency": "", "monetary": "m_"})

    def repeats(prefix: str) -> F.Column:
        e = [F.col(prefix + k) for k in QUARTILE_EDGES]
        return (e[0] == e[1]) | (e[1] == e[2]) | (e[2] == e[3]) | (e[3] == e[4])

    s = per.crossJoin(F.broadcast(edges))
    r_bin = _value_bin("recency")
    m_bin = F.when(F.col("monetary") <= F.col("m_e1"), 1).when(F.col("monetary") <= F.col("m_e2"), 2) \
        .when(F.col("monetary") <= F.col("m_e3"), 3).otherwise(4)
    f = F.col("frequency")
    s = s.select("customer_id", "recency", "frequency", "monetary",
                 F.when(repeats(""), 1).otherwise(5 - r_bin).cast("int").alias("r_score"),
                 F.when(f == 1, 1).when(f == 2, 2).when(f <= 4, 3).otherwise(4).cast("int").alias("f_score"),
                 F.when(repeats("m_"), 1).otherwise(m_bin).cast("int").alias("m_score"))
    r, fs, m = F.col("r_score"), F.col("f_score"), F.col("m_score")
    seg = F.when((r >= 3) & (fs >= 3) & (m >= 3), "Champions").when((r >= 3) & (fs >= 2), "Loyal Customers") \
        .when(r >= 3, "Recent/New").when(fs >= 3, "At Risk").otherwise("Hibernating / Lost")
    return s.select("customer_id", "recency", "frequency", "monetary", "r_score", "f_score", "m_score",
                    F.concat(r.cast("string"), fs.cast("string"), m.cast("string")).alias("rfm_code"), seg.alias("segment"))


def rfm_summary(rfm: DataFrame) -> DataFrame:
    """Per segment: customers, mean recency, frequency, monetary, total and shares."""
    s = rfm.groupBy("segment").agg(
        F.count(F.lit(1)).alias("n_customers"), F.avg("recency").alias("mean_recency"),
        F.avg("frequency").alias("mean_frequency"), F.avg("monetary").alias("mean_monetary"),
        F.sum("monetary").alias("total_monetary"))
    tot = s.agg(F.sum("n_customers").alias("_nc"), F.sum("total_monetary").alias("_tm"))
    return s.crossJoin(tot).select("segment", "n_customers", "mean_recency", "mean_frequency", "mean_monetary",
                                   "total_monetary", pct("n_customers", "_nc").alias("customer_share_pct"),
                                   pct("total_monetary", "_tm").alias("revenue_share_pct"))


def _month_index(c: str) -> F.Column:
    return F.year(c) * 12 + F.month(c)


def cohort_retention(orders: DataFrame, status: str | None = "delivered", until: _dt.date | None = TRAIN_END,
                     payments: DataFrame | None = None, as_percent: bool = False) -> DataFrame:
    """Active customers per first-order-month cohort and month offset, over the cohort size.

    By default delivered orders up to ``until`` and a fraction; passing
    ``payments`` keeps only paid orders (any status with ``status=None``) and
    ``as_percent`` scales retention to percent.
    """
    o = orders
    if status:
        o = o.where(F.col("order_status") == status)
    if until:
        o = o.where(F.col("order_date") <= F.lit(until))
    o = distinct_orders(o)
    if payments is not None:
        o = o.join(payments.select("order_id").distinct(), "order_id", "left_semi")
    first = o.groupBy("customer_id").agg(F.trunc(F.min("order_date"), "month").alias("cohort"))
    j = o.select("customer_id", "order_date").join(first, "customer_id")
    cells = j.groupBy("cohort", (_month_index("order_date") - _month_index("cohort")).alias("offset")).agg(
        F.countDistinct("customer_id").alias("active"))
    size = cells.where(F.col("offset") == 0).select("cohort", F.col("active").alias("cohort_size"))
    scale = 100.0 if as_percent else 1.0
    return cells.join(size, "cohort").select("cohort", F.col("offset").cast("int").alias("offset"), "active",
                                             "cohort_size", (F.lit(scale) * safe_div("active", "cohort_size")).alias("retention"))


def retention_curve(retention: DataFrame) -> DataFrame:
    return retention.groupBy("offset").agg(F.count(F.lit(1)).alias("n_cohorts"), F.avg("retention").alias("mean_retention"))


def repeat_and_clv(orders: DataFrame, customers: DataFrame, payments: DataFrame) -> DataFrame:
    """Repeat buyers over registered customers and over buyers; paid revenue per registered customer."""
    o = distinct_orders(orders)
    per = o.groupBy("customer_id").agg(F.count(F.lit(1)).alias("_n"))
    b = per.agg(F.count(F.lit(1)).alias("buyers"), count_if(F.col("_n") > 1).alias("repeat_buyers"))
    reg = customers.agg(F.count(F.lit(1)).alias("registered"))
    paid = payments.join(o.select("order_id"), "order_id", "left_semi").agg(F.sum("payment_value").alias("paid_revenue"))
    return reg.crossJoin(b).crossJoin(paid).select(
        "registered", "buyers", "repeat_buyers", pct("repeat_buyers", "registered").alias("repeat_pct_registered"),
        pct("repeat_buyers", "buyers").alias("repeat_pct_buyers"), "paid_revenue",
        safe_div("paid_revenue", "registered").alias("clv"))


def order_gaps(orders: DataFrame) -> DataFrame:
    """Days from each order to the same customer's next order (orders by date, ties by order_id).

    Orders lie in one global (customer, date, order_id) order; the row after an order is
    the customer's next one if it has the same customer. No per-customer window is needed.
    """
    o = distinct_orders(orders).select("customer_id", "order_date", "order_id")
    return with_next(o, o.columns).where(F.col("customer_id") == F.col("next.customer_id")) \
        .select("customer_id", "order_id", F.datediff("next.order_date", "order_date").alias("gap_days"))


def join_spells(spells: DataFrame, max_gap_days: int = 30) -> DataFrame:
    """Buying spells of one customer that lie at most ``max_gap_days`` days apart, joined into one.

    A spell has ``customer_id``, ``first_date``, ``last_date`` and ``n_orders``; a single order is one too. Joining
    parts first and then their results gives the same spells.
    """
    reach = F.concat(((F.datediff("last_date", "first_date") + max_gap_days) * 24 + 12).cast("string"), F.lit(" hours"))
    session = F.session_window(F.col("first_date").cast("timestamp_ntz"), reach)
    return spells.groupBy("customer_id", session).agg(
        F.min("first_date").alias("first_date"), F.max("last_date").alias("last_date"), F.sum("n_orders").alias("n_orders")).drop("session_window")


def repurchase_gaps(orders: DataFrame) -> DataFrame:
    """Gap length histogram with the cumulative share of gaps up to each length."""
    g = order_gaps(orders).groupBy("gap_days").agg(F.count(F.lit(1)).alias("n_gaps"))
    w = Window.orderBy("gap_days")
    return g.select(F.col("gap_days").cast("int").alias("gap_days"), "n_gaps",
                    pct(F.sum("n_gaps").over(w.rowsBetween(Window.unboundedPreceding, 0)),
                        F.sum("n_gaps").over(Window.partitionBy())).alias("cum_share_pct"))


def median_order_gap(orders: DataFrame) -> DataFrame:
    """Number of gaps and their median (gap lengths are calendar-bounded, so a frequency table suffices)."""
    g = order_gaps(orders).groupBy("gap_days").agg(F.count(F.lit(1)).alias("_c"))
    return quantiles_from_counts(g, "gap_days", "_c", {"median_gap": 0.5}).select(
        F.col("n").cast("long").alias("n_gaps"), "median_gap")


def signup_lag(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Share of customers who ordered before signup, and days from repaired signup to first order."""
    first = orders.groupBy("customer_id").agg(F.min("order_date").alias("_first"))
    c = customers.select("customer_id", "signup_date").join(first, "customer_id", "left")
    repaired = F.when(F.col("_first") < F.col("signup_date"), F.col("_first")).otherwise(F.col("signup_date"))
    c = c.withColumn("_lag", F.when(F.col("_first").isNotNull() & F.col("signup_date").isNotNull(),
                                    F.datediff("_first", repaired)))
    head = c.agg(F.count(F.lit(1)).alias("n_customers"), count_if(F.col("_first") < F.col("signup_date")).alias("n_before"),
                 F.avg("_lag").alias("mean_lag_days"))
    counts = c.where(F.col("_lag").isNotNull()).groupBy("_lag").agg(F.count(F.lit(1)).alias("_c"))
    med = quantiles_from_counts(counts, "_lag", "_c", {"median_lag_days": 0.5}).select("median_lag_days")
    return head.crossJoin(med).select("n_customers", "n_before", pct("n_before", "n_customers").alias("pct_before"),
                                      "mean_lag_days", "median_lag_days")


def revenue_by_demographic(dl: DataFrame, customers: DataFrame) -> DataFrame:
    """Delivered gross revenue by gender and by age group, with shares of the non-null total."""
    j = dl.select("customer_id", "gross").join(customers.select("customer_id", "gender", "age_group"), "customer_id", "left")
    long = j.select("gross", F.explode(F.array(
        F.struct(F.lit("gender").alias("dimension"), F.col("gender").alias("value")),
        F.struct(F.lit("age_group").alias("dimension"), F.col("age_group").alias("value")),
    )).alias("k")).select("k.dimension", "k.value", "gross").where(F.col("value").isNotNull())
    g = long.groupBy("dimension", "value").agg(F.sum("gross").alias("revenue"))
    return g.select("dimension", "value", "revenue", pct("revenue", F.sum("revenue").over(Window.partitionBy("dimension"))).alias("share_pct"))


def _orders_with_paid(orders: DataFrame, payments: DataFrame) -> DataFrame:
    return distinct_orders(orders).join(order_paid(payments, "paid"), "order_id", "left")


def channel_scorecard(customers: DataFrame, orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Per acquisition channel, buyers only: count, mean orders, mean and total paid, share."""
    per = _orders_with_paid(orders, payments).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("_n"), F.coalesce(F.sum("paid"), F.lit(0.0)).alias("_paid"))
    j = per.join(customers.select("customer_id", "acquisition_channel"), "customer_id").where(
        F.col("acquisition_channel").isNotNull())
    g = j.groupBy(F.col("acquisition_channel").alias("channel")).agg(
        F.count(F.lit(1)).alias("n_buyers"), F.avg("_n").alias("mean_orders"), F.avg("_paid").alias("mean_paid"),
        F.sum("_paid").alias("total_paid"))
    return g.withColumn("share_pct", pct("total_paid", F.sum("total_paid").over(Window.partitionBy())))


def source_quadrant(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Order sources placed by volume and order value against the plain means over sources."""
    g = _orders_with_paid(orders, payments).groupBy("order_source").agg(
        F.count(F.lit(1)).alias("n_orders"), F.avg("paid").alias("aov"), F.coalesce(F.sum("paid"), F.lit(0.0)).alias("total_paid"))
    means = g.agg(F.avg("n_orders").alias("_mn"), F.avg("aov").alias("_ma"))
    hi_n, hi_a = F.col("n_orders") >= F.col("_mn"), F.col("aov") >= F.col("_ma")
    q = F.when(hi_n & hi_a, "Stars").when(hi_a, "Growth").when(hi_n, "Cash Cow").otherwise("Review")
    return g.crossJoin(means).select("order_source", "n_orders", "aov", "total_paid", q.alias("quadrant"))


def device_summary(orders: DataFrame, payments: DataFrame) -> DataFrame:
    g = _orders_with_paid(orders, payments).groupBy("device_type").agg(
        F.count(F.lit(1)).alias("n_orders"), F.avg("paid").alias("mean_paid"), F.coalesce(F.sum("paid"), F.lit(0.0)).alias("total_paid"))
    return g.withColumn("order_share_pct", pct("n_orders", F.sum("n_orders").over(Window.partitionBy())))


def payment_summary(payments: DataFrame) -> DataFrame:
    return payments.groupBy("payment_method").agg(
        F.count(F.lit(1)).alias("n_payments"), F.avg("payment_value").alias("mean_value"),
        F.avg("installments").alias("mean_installments"))
