"""Analyses as jobs over a raw-layer folder: audits, distributions, time series,
customers, products, promotions, operations and business questions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators import customers as cu
from shoplens.operators import initiatives as ini
from shoplens.operators import operations as op
from shoplens.operators import products as pr
from shoplens.operators import profiling as pf
from shoplens.operators import questions as qs
from shoplens.operators import temporal as tm
from shoplens.operators import timeseries as ts
from shoplens.functions.columns import gross
from shoplens.operators import cubes
from shoplens.operators.base import TRAIN_END, daily_base, delivered_lines, distinct_lines, distinct_orders, ledger
from shoplens.sources import RAW_TABLES, Catalog


def _raw(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    cat = Catalog(spark, root)
    return {n: cat[n] for n in RAW_TABLES}


def _dl(cat: Catalog) -> DataFrame:
    return delivered_lines(cat["order_lines"], cat["shop_orders"], cat["products"])


def _base(cat: Catalog) -> DataFrame:
    return daily_base(_dl(cat))


def _ledger(cat: Catalog) -> DataFrame:
    return ledger(cat["order_lines"], cat["shop_orders"], cat["products"])


def _monthly(cat: Catalog) -> DataFrame:
    return ts.monthly_from_daily(_base(cat))


# ------------------------------------------------------------------ audits

def key_uniqueness_report(spark: SparkSession, root: str) -> DataFrame:
    """Duplicate keys three ways: surplus rows, surplus non-null rows, keys held by several rows."""
    return pf.key_uniqueness(_raw(spark, root))


def orphan_key_report(spark: SparkSession, root: str) -> DataFrame:
    """Distinct non-null child keys absent from the parent, and the child rows carrying them."""
    return pf.orphan_keys(_raw(spark, root))


def temporal_order_report(spark: SparkSession, root: str) -> DataFrame:
    """Records dated before the event they depend on, per check, over pairs with both dates."""
    c = Catalog(spark, root)
    return pf.temporal_order(c["shop_orders"], c["customers"], c["shipments"], c["order_returns"], c["reviews"])


def order_anomaly_audit(spark: SparkSession, root: str) -> DataFrame:
    """Raw-layer orders whose status contradicts payments, returns or shipments."""
    c = Catalog(spark, root)
    return pf.order_anomalies(c["shop_orders"], c["payments"], c["order_returns"], c["shipments"])


def duplicate_row_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows identical in every column to an earlier row (nulls equal), per table."""
    return pf.duplicate_rows(_raw(spark, root))


def column_profile(spark: SparkSession, root: str) -> DataFrame:
    """Type, non-null and null counts, exact distinct count, smallest value and text cardinality."""
    return pf.column_profile(_raw(spark, root))


def missing_value_report(spark: SparkSession, root: str) -> DataFrame:
    """Columns with at least one null: count and share of the table's rows."""
    return pf.missing_values(_raw(spark, root))


def value_frequencies(spark: SparkSession, root: str) -> DataFrame:
    """Frequency, share and rank of each non-null value of the categorical columns."""
    return pf.value_frequencies(_raw(spark, root))


def numeric_summary(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, sample std, min, quartiles (linear interpolation) and max per column."""
    return pf.numeric_summary(_raw(spark, root))


def order_value_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Equal-width histogram from min to max; bin b is [lower, upper), the last bin closed; empty bins kept."""
    return pf.histogram(pf.order_values(Catalog(spark, root)["payments"]), "order_value", 50, "n_orders")


def yearly_box_stats(spark: SparkSession, root: str) -> DataFrame:
    """Quartiles, IQR, whiskers at the last value within 1.5 IQR, and outliers; overall and per year."""
    return pf.box_stats(_ledger(Catalog(spark, root)))


def skewness_report(spark: SparkSession, root: str) -> DataFrame:
    """Bias-corrected skewness of daily delivered training revenue and of paid order value, raw and after log1p."""
    c = Catalog(spark, root)
    daily = pf.dense_daily_values(_dl_without_product_filter(c), "order_date", "gross")
    ov = pf.order_values(c["payments"]).select(F.col("order_value").alias("v"))
    return pf.skew_report({"daily_revenue": daily.select("v"), "order_value": ov})


def _dl_without_product_filter(c: Catalog) -> DataFrame:
    """Delivered training lines with gross, whether or not their product is known."""
    o = distinct_orders(c["shop_orders"].where((F.col("order_status") == "delivered") & (F.col("order_date") <= F.lit(TRAIN_END))))
    return distinct_lines(c["order_lines"]).join(o.select("order_id", "order_date"), "order_id").withColumn("gross", gross())


def iqr_outlier_orders(spark: SparkSession, root: str) -> DataFrame:
    """Rows strictly outside [q1 - k iqr, q3 + k iqr], ranked by value descending (ties by id)."""
    return pf.iqr_outliers(pf.order_values(Catalog(spark, root)["payments"]), "order_id", "order_value")


def zscore_outlier_days(spark: SparkSession, root: str) -> DataFrame:
    """Days whose dense daily delivered training revenue is more than three population deviations from the mean."""
    daily = pf.dense_daily_values(_dl_without_product_filter(Catalog(spark, root)), "order_date", "gross")
    return pf.zscore_outliers(daily.withColumnRenamed("v", "revenue"))


def daily_correlation_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Pairwise Pearson r in long form (both orders, diagonal 1); constant columns omitted."""
    return pf.correlation_matrix(_base(Catalog(spark, root)))


def target_correlation_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Measures ranked by |r| with the target; Strong > 0.7, Moderate > 0.4, else Weak."""
    return pf.target_correlations(_base(Catalog(spark, root)))


def linear_trend_fits(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares lines of daily revenue on orders and on units, and of monthly order value on order count."""
    c = Catalog(spark, root)
    base = _base(c)
    monthly = ts.volume_vs_aov(c["shop_orders"], c["payments"])
    return (pf.linear_fit(base, "n_orders", "revenue", "revenue_on_orders")
            .unionByName(pf.linear_fit(base, "units", "revenue", "revenue_on_units"))
            .unionByName(pf.linear_fit(monthly, "n_orders", "aov", "aov_on_volume")))


# ------------------------------------------------------------- time series

def daily_base_series(spark: SparkSession, root: str) -> DataFrame:
    """Dense daily series of delivered training lines with zero-filled empty days."""
    return _base(Catalog(spark, root))


def monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Monthly sums of the dense daily series, every month from the first to the last kept."""
    return _monthly(Catalog(spark, root))


def moving_averages(spark: SparkSession, root: str) -> DataFrame:
    """Trailing ma3, ma30 and centred cma30, cma90; null unless the window is full."""
    return ts.moving_averages(_base(Catalog(spark, root)))


def monthly_pnl(spark: SparkSession, root: str) -> DataFrame:
    """Monthly ledger revenue, cost, profit, margin %, and margin against the mean monthly margin."""
    return ts.monthly_pnl(_ledger(Catalog(spark, root)))


def period_growth(spark: SparkSession, root: str) -> DataFrame:
    """Percent change of revenue on the previous month and on the previous year (rows in date order)."""
    return ts.period_growth(_monthly(Catalog(spark, root)))


def yoy_growth(spark: SparkSession, root: str) -> DataFrame:
    """Revenue against the same calendar month a year earlier (only when that revenue is above 0)."""
    return ts.yoy_growth(_monthly(Catalog(spark, root)))


def classical_decomposition(spark: SparkSession, root: str) -> DataFrame:
    """Multiplicative decomposition: trend x seasonal index x residual; empty below 2 periods of data."""
    return ts.classical_decomposition(_monthly(Catalog(spark, root)))


def decomposition_strength(spark: SparkSession, root: str) -> DataFrame:
    """max(0, 1 - var(R) / var(component + R)) for trend and seasonal; 0 when the denominator is 0."""
    return ts.decomposition_strength(ts.additive_decomposition(_monthly(Catalog(spark, root))))


def seasonal_profile(spark: SparkSession, root: str) -> DataFrame:
    """Seasonal effect per calendar month, with the peak and trough months (ties: lowest month)."""
    return ts.seasonal_profile(ts.additive_decomposition(_monthly(Catalog(spark, root))))


def calendar_profile(spark: SparkSession, root: str) -> DataFrame:
    """Mean by weekday (Monday 0), day of month and week of month, with best, worst and their ratio."""
    return ts.calendar_profile(_base(Catalog(spark, root)))


def spike_days(spark: SparkSession, root: str) -> DataFrame:
    """Days at or above the q quantile (linear interpolation) of daily values."""
    return ts.spike_days(_ledger(Catalog(spark, root)))


def event_day_lift(spark: SparkSession, root: str) -> DataFrame:
    """Lift of each 11 Nov and 12 Dec over the mean of ledger days within +-7 calendar days (itself included)."""
    return ts.event_day_lift(_ledger(Catalog(spark, root)))


def lead_lag_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Pearson r of (x[t+L], y[t]) over dates where both exist and are positive, L in -max_lag..max_lag."""
    c = Catalog(spark, root)
    x = c["web_traffic"].groupBy("date").agg(F.sum("sessions").cast("double").alias("x"))
    y = _base(c).select("date", F.col("revenue").alias("y"))
    return ts.lead_lag_correlation(x, y)


def monthly_status_rates(spark: SparkSession, root: str) -> DataFrame:
    """Monthly share of distinct orders cancelled and returned."""
    return ts.monthly_status_rates(Catalog(spark, root)["shop_orders"])


def signup_trend(spark: SparkSession, root: str) -> DataFrame:
    """Monthly signups (dense), 3-month mean (null for the first two) and the overall monthly mean."""
    return ts.signup_trend(Catalog(spark, root)["customers"], TRAIN_END)


def volume_vs_aov(spark: SparkSession, root: str) -> DataFrame:
    """Monthly order count, paid revenue (payments of those orders) and AOV over all orders."""
    c = Catalog(spark, root)
    return ts.volume_vs_aov(c["shop_orders"], c["payments"])


def traffic_trend(spark: SparkSession, root: str) -> DataFrame:
    """Monthly total sessions and mean bounce rate, with the mean of monthly sessions."""
    return ts.traffic_trend(Catalog(spark, root)["web_traffic"])


# --------------------------------------------------------------- customers

def rfm_additive_segments(spark: SparkSession, root: str) -> DataFrame:
    """Delivered training customers: R by value quartile of recency (reversed), F and M by rank quartile."""
    c = Catalog(spark, root)
    return cu.rfm_additive(c["shop_orders"], c["order_lines"])


def rfm_rule_segments(spark: SparkSession, root: str) -> DataFrame:
    """Every buying customer, paid value, as of the last order date; rule-based segment labels."""
    c = Catalog(spark, root)
    return cu.rfm_rules(c["shop_orders"], c["payments"])


def rfm_segment_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per segment: customers, mean recency, frequency, monetary, total and shares."""
    return cu.rfm_summary(rfm_additive_segments(spark, root))


def cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """Active customers per first-order-month cohort and month offset, over the cohort size."""
    return cu.cohort_retention(Catalog(spark, root)["shop_orders"])


def retention_curve(spark: SparkSession, root: str) -> DataFrame:
    """Mean cohort retention per month offset, empty cells skipped."""
    return cu.retention_curve(cohort_retention(spark, root))


def repeat_rate_and_clv(spark: SparkSession, root: str) -> DataFrame:
    """Repeat buyers over registered customers and over buyers; paid revenue per registered customer."""
    c = Catalog(spark, root)
    return cu.repeat_and_clv(c["shop_orders"], c["customers"], c["payments"])


def repurchase_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Gap length histogram with the cumulative share of gaps up to each length."""
    return cu.repurchase_gaps(Catalog(spark, root)["shop_orders"])


def signup_lag(spark: SparkSession, root: str) -> DataFrame:
    """Share of customers who ordered before signup, and days from repaired signup to first order."""
    c = Catalog(spark, root)
    return cu.signup_lag(c["customers"], c["shop_orders"])


def revenue_by_demographic(spark: SparkSession, root: str) -> DataFrame:
    """Delivered gross revenue by gender and by age group, with shares of the non-null total."""
    c = Catalog(spark, root)
    return cu.revenue_by_demographic(_dl(c), c["customers"])


def channel_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Per acquisition channel, buyers only: count, mean orders, mean and total paid, share."""
    c = Catalog(spark, root)
    return cu.channel_scorecard(c["customers"], c["shop_orders"], c["payments"])


def source_quadrant(spark: SparkSession, root: str) -> DataFrame:
    """Order sources placed by volume and order value against the plain means over sources."""
    c = Catalog(spark, root)
    return cu.source_quadrant(c["shop_orders"], c["payments"])


def device_summary(spark: SparkSession, root: str) -> DataFrame:
    """Orders, mean and total paid value and share of orders per device type."""
    c = Catalog(spark, root)
    return cu.device_summary(c["shop_orders"], c["payments"])


def payment_method_summary(spark: SparkSession, root: str) -> DataFrame:
    """Payment count, mean value and mean instalments per payment method."""
    return cu.payment_summary(Catalog(spark, root)["payments"])


# -------------------------------------------------- products and promotions

def catalog_margins(spark: SparkSession, root: str) -> DataFrame:
    """Per segment: products, mean price, mean cost and mean unit margin % (null margin for price 0)."""
    return pr.catalog_margins(Catalog(spark, root)["products"])


def revenue_by_product_dim(spark: SparkSession, root: str) -> DataFrame:
    """Delivered revenue, units, orders, mean price, profit, share and margin per category and segment."""
    return pr.revenue_by_product_dim(_dl(Catalog(spark, root)))


def category_mix(spark: SparkSession, root: str) -> DataFrame:
    """Per category over all orders: net revenue, units, mean line margin %, distinct products, share."""
    c = Catalog(spark, root)
    return pr.category_mix(c["order_lines"], c["products"])


def top_category_trend(spark: SparkSession, root: str) -> DataFrame:
    """Monthly delivered revenue of the n largest categories (dense months) with a 3-month mean."""
    return pr.top_category_trend(_dl(Catalog(spark, root)))


def product_pareto(spark: SparkSession, root: str) -> DataFrame:
    """Products by delivered revenue (desc, ties by id) with cumulative share; in_core within the cut."""
    c = Catalog(spark, root)
    return pr.product_pareto(c["order_lines"], c["shop_orders"], c["products"])


def cross_sell_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of products bought together, and how much more often than by chance."""
    return pr.cross_sell_pairs(Catalog(spark, root)["order_lines"])


def abc_classification(spark: SparkSession, root: str) -> DataFrame:
    """A/B/C classes by cumulative share of net revenue over all orders, with class counts and shares."""
    c = Catalog(spark, root)
    return pr.abc_classify(c["order_lines"], c["products"])


def size_color_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Mean sell-through and stockout rate per size and colour over the full grid (empty cells 0)."""
    c = Catalog(spark, root)
    return pr.size_color_matrix(c["inventory"], c["products"])


def size_returns(spark: SparkSession, root: str) -> DataFrame:
    """Units returned for size reasons ('size' in the reason, any case), per product size."""
    c = Catalog(spark, root)
    return pr.size_returns(c["order_returns"], c["products"])


def promo_usage(spark: SparkSession, root: str) -> DataFrame:
    """Delivered lines with and without a promotion: units, revenue, discount, profit, two-promo lines."""
    return pr.promo_usage(_dl(Catalog(spark, root)))


def promo_comparison(spark: SparkSession, root: str) -> DataFrame:
    """All lines with and without a promotion: orders, mean net revenue, quantity and discount."""
    return pr.promo_comparison(Catalog(spark, root)["order_lines"])


def promo_rate_trend(spark: SparkSession, root: str) -> DataFrame:
    """Monthly share of delivered training lines carrying a promotion."""
    return pr.promo_rate_trend(_dl(Catalog(spark, root)))


def promo_type_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per promotion type (first promotion): units, revenue, discount, profit and discount depth."""
    c = Catalog(spark, root)
    return pr.promo_type_summary(_dl(c), c["promotions"])


def top_promotions(spark: SparkSession, root: str) -> DataFrame:
    """The n campaigns with the most delivered revenue (ties by promo_id), with units and discount."""
    c = Catalog(spark, root)
    return pr.top_promotions(_dl(c), c["promotions"])


def _elasticity_lines(c: Catalog) -> DataFrame:
    return pr.elasticity_lines(c["order_lines"], c["shop_orders"], c["products"], c["promotions"])


def discount_elasticity(spark: SparkSession, root: str) -> DataFrame:
    """Per category and discount level against level 0: lift %, elasticity, margin and profit change."""
    return pr.discount_elasticity(_elasticity_lines(Catalog(spark, root)))


def discount_scenarios(spark: SparkSession, root: str) -> DataFrame:
    """What-if table: revenue, margin and profit change per category and discount from mean elasticity."""
    return pr.discount_scenarios(_elasticity_lines(Catalog(spark, root)))


# -------------------------------------------------------------- operations

def lead_times(spark: SparkSession, root: str) -> DataFrame:
    """Mean, median and max days: order to ship, ship to delivery, order to return."""
    c = Catalog(spark, root)
    return op.lead_times(c["shop_orders"], c["shipments"], c["order_returns"])


def returns_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Return rows and lost line value (whole net line, not the refund) per category, plus TOTAL."""
    c = Catalog(spark, root)
    return op.returns_by_category(c["order_returns"], c["order_lines"], c["products"])


def return_size_stats(spark: SparkSession, root: str) -> DataFrame:
    """Return rows, median quantity (frequency table: quantities are small integers) and mean refund."""
    return op.return_size_stats(Catalog(spark, root)["order_returns"])


def rating_by_delivery_time(spark: SparkSession, root: str) -> DataFrame:
    """Mean rating per delivery time lo..hi days, where at least ``min_reviews`` reviews exist."""
    c = Catalog(spark, root)
    return op.rating_by_delivery_time(c["reviews"], c["shipments"])


def region_performance(spark: SparkSession, root: str) -> DataFrame:
    """Per region of the order's area: orders, paid revenue and mean delivery days."""
    c = Catalog(spark, root)
    return op.region_performance(c["shop_orders"], c["zip_areas"], c["payments"], c["shipments"])


def delivery_speed_bands(spark: SparkSession, root: str) -> DataFrame:
    """Shipments and mean fee per delivery-speed band (left-open, right-closed); empty bands kept."""
    c = Catalog(spark, root)
    return op.delivery_speed_bands(c["shop_orders"], c["zip_areas"], c["shipments"])


def bullwhip_products(spark: SparkSession, root: str) -> DataFrame:
    """Product-months with both stockout and overstock (max of flags), their share, total reorder flags."""
    return op.bullwhip(Catalog(spark, root)["inventory"])


def profit_waterfall(spark: SparkSession, root: str) -> DataFrame:
    """Gross revenue less product cost, discounts and shipping fees, with running totals."""
    c = Catalog(spark, root)
    return op.profit_waterfall(c["order_lines"], c["products"], c["shipments"])


def executive_kpis(spark: SparkSession, root: str) -> DataFrame:
    """One-row executive summary (paid revenue, orders, buyers, AOV, margin, returns, delivery, repeat)."""
    c = Catalog(spark, root)
    return op.executive_kpis(c["shop_orders"], c["payments"], c["order_lines"], c["products"], c["order_returns"], c["shipments"])


def domain_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Headline figures of the acquisition, product and operations views, in one row."""
    c = Catalog(spark, root)
    return op.domain_kpis(c["customers"], c["web_traffic"], c["products"], c["order_lines"], c["shop_orders"],
                          c["shipments"], c["reviews"])


def health_scores(spark: SparkSession, root: str) -> DataFrame:
    """Five business health scores from the executive KPIs row."""
    return op.health_scores(executive_kpis(spark, root))


def opportunity_sizing(spark: SparkSession, root: str) -> DataFrame:
    """How many orders or products ten kinds of loss touch, what they cost, and how steady they are."""
    c = Catalog(spark, root)
    return ini.size_initiatives(c["shop_orders"], c["order_lines"], c["products"], c["payments"], c["shipments"],
                                c["order_returns"], c["inventory"])


def rice_ranking(spark: SparkSession, root: str) -> DataFrame:
    """The remedies for these losses ranked by reach, impact and confidence, at equal effort."""
    return ini.rank_initiatives(opportunity_sizing(spark, root))


# -------------------------------------------------------- business questions

def median_order_gap(spark: SparkSession, root: str) -> DataFrame:
    """Number of gaps and their median (gap lengths are calendar-bounded, so a frequency table suffices)."""
    return cu.median_order_gap(Catalog(spark, root)["shop_orders"])


def best_margin_segment(spark: SparkSession, root: str) -> DataFrame:
    """Product segments ranked by mean unit margin ratio."""
    return qs.best_margin_segment(Catalog(spark, root)["products"])


def top_return_reason(spark: SparkSession, root: str) -> DataFrame:
    """Return reasons of Streetwear products ranked by count."""
    c = Catalog(spark, root)
    return qs.top_return_reason(c["order_returns"], c["products"])


def lowest_bounce_source(spark: SparkSession, root: str) -> DataFrame:
    """Traffic sources ranked by mean bounce rate, lowest first."""
    return qs.lowest_bounce_source(Catalog(spark, root)["web_traffic"])


def promo_line_share(spark: SparkSession, root: str) -> DataFrame:
    """Share of distinct order lines carrying a promotion."""
    return qs.promo_line_share(Catalog(spark, root)["order_lines"])


def most_active_age_group(spark: SparkSession, root: str) -> DataFrame:
    """Age groups ranked by orders per ordering customer."""
    c = Catalog(spark, root)
    return qs.most_active_age_group(c["customers"], c["shop_orders"])


def top_revenue_region(spark: SparkSession, root: str) -> DataFrame:
    """Regions ranked by net line revenue of orders that were not cancelled."""
    c = Catalog(spark, root)
    return qs.top_revenue_region(c["shop_orders"], c["order_lines"], c["zip_areas"])


def top_cancelled_payment(spark: SparkSession, root: str) -> DataFrame:
    """Payment methods ranked by cancelled orders."""
    return qs.top_cancelled_payment(Catalog(spark, root)["shop_orders"])


def highest_return_size(spark: SparkSession, root: str) -> DataFrame:
    """Product sizes ranked by return rows per order line."""
    c = Catalog(spark, root)
    return qs.highest_return_size(c["order_returns"], c["order_lines"], c["products"])


def best_installment_plan(spark: SparkSession, root: str) -> DataFrame:
    """Instalment plans ranked by mean payment value."""
    return qs.best_installment_plan(Catalog(spark, root)["payments"])


def distinct_age_groups(spark: SparkSession, root: str) -> DataFrame:
    """Distinct age group values of customers, null included."""
    return qs.distinct_values(Catalog(spark, root)["customers"], "age_group")


# ------------------------------------------------------------ added views

def monthly_revenue_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Monthly delivered revenue laid out one row per year, one column per calendar month."""
    return ts.year_month_overlay(_monthly(Catalog(spark, root)))


def paid_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """Cohort retention over paid orders of any status and all dates, in percent."""
    c = Catalog(spark, root)
    return cu.cohort_retention(c["shop_orders"], status=None, until=None, payments=c["payments"], as_percent=True)


def daily_ledger_margins(spark: SparkSession, root: str) -> DataFrame:
    """The daily ledger of all orders with profit, margin and month."""
    from shoplens.operators import marts as mt

    return mt.enrich_sales(_ledger(Catalog(spark, root)).select("date", "revenue", "cogs"))


# ------------------------------------------------- lines over time, cubes

def line_stock_at_order(spark: SparkSession, root: str) -> DataFrame:
    """Every order line with its product's latest known stock on the day of the order."""
    cat = Catalog(spark, root)
    return tm.line_stock(cat["order_lines"], cat["shop_orders"], cat["inventory"])


def line_open_campaigns(spark: SparkSession, root: str) -> DataFrame:
    """Every campaign that an order line could have used on its day, and whether it did."""
    cat = Catalog(spark, root)
    return tm.open_campaigns(cat["order_lines"], cat["shop_orders"], cat["products"], cat["promotions"])


def revenue_cube(spark: SparkSession, root: str) -> DataFrame:
    """Delivered revenue, orders and buyers by region, category and channel, at every level."""
    cat = Catalog(spark, root)
    return cubes.revenue_cube(cat["order_lines"], cat["shop_orders"], cat["products"], cat["customers"], cat["zip_areas"])
