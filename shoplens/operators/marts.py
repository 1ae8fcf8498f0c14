"""Denormalised marts, daily measures and enrichments.

Join plan of the line-grain mart: order-level context (customer, payments,
shipments) is assembled at order grain first, which is about
half the row count of lines and narrower, and then joined to the lines on
``order_id``. Lines and orders are both hash-partitioned on ``order_id`` by
their de-duplication, so that join needs no further shuffle. Fixed-size
lookup tables (delivery areas, promotions) are broadcast; products and
customers are left to Spark's size-checked join selection, with adaptive skew
handling for the best-selling product.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.columns import count_if, date_spine, gross, pct, safe_div, weekday_monday0, weekday_sunday0
from shoplens.operators.base import distinct_lines, distinct_orders, order_paid

STATUSES = ("delivered", "cancelled", "returned", "shipped", "pending")

TRANSACTION_MASTER_COLUMNS = [
    "order_id", "product_id", "quantity", "unit_price", "discount_amount", "promo_id", "promo_id_2",
    "order_date", "customer_id", "zip", "order_status", "order_payment_method", "device_type", "order_source",
    "customer_signup_date", "gender", "age_group", "acquisition_channel", "city", "region", "district",
    "product_name", "category", "segment", "size", "color", "list_price", "cogs", "payment_value", "installments",
    "ship_date", "delivery_date", "shipping_fee", "promo1_name", "promo1_type", "promo1_discount_value",
    "promo2_name", "promo2_type", "promo2_discount_value", "line_revenue", "line_cogs", "gross_profit",
    "gross_margin", "processing_days", "delivery_days", "order_year", "order_month", "order_quarter", "order_dow",
]


def _promo(promotions: DataFrame, key: str, prefix: str) -> DataFrame:
    # promotions are a fixed-size campaign list (tens of rows at every scale): broadcast
    return F.broadcast(promotions.select(
        F.col("promo_id").alias(key), F.col("promo_name").alias(f"{prefix}_name"),
        F.col("promo_type").alias(f"{prefix}_type"), F.col("discount_value").alias(f"{prefix}_discount_value")))


def order_context(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Distinct orders with their customer's profile.

    Only ids travel to the customers, and only the profile back to the orders,
    which stay where their de-duplication put them.
    """
    distinct = distinct_orders(orders).drop("loaded_at", "customer_id").withColumnRenamed("payment_method", "order_payment_method")
    buyers = with_customer(distinct_orders(orders).select("order_id", "customer_id"), customers)
    return distinct.join(buyers, "order_id", "left")


def with_customer(rows: DataFrame, customers: DataFrame) -> DataFrame:
    """Rows with an order's customer_id, joined to the customer's profile."""
    c = customers.select("customer_id", F.col("signup_date").alias("customer_signup_date"), "gender", "age_group",
                         "acquisition_channel")
    return rows.join(c, "customer_id", "left")


def with_payment_and_shipment(rows: DataFrame, payments: DataFrame, shipments: DataFrame) -> DataFrame:
    """Rows with an order_id, repeated per payment and shipment of the order."""
    return (rows.join(payments.select("order_id", "payment_value", "installments"), "order_id", "left")
            .join(shipments.select("order_id", "ship_date", "delivery_date", "shipping_fee"), "order_id", "left"))


def transaction_master(lines: DataFrame, orders: DataFrame, customers: DataFrame, zip_areas: DataFrame,
                       products: DataFrame, payments: DataFrame, shipments: DataFrame, promotions: DataFrame,
                       by_year: bool = False) -> DataFrame:
    """Line-grain mart of 49 columns; every distinct line kept, repeated per payment and shipment match.

    ``by_year`` gathers the rows of each order year in few tasks, for writing the mart by year. They move
    before areas, products, promotions and derived columns are added, when a row is less than half as wide.
    """
    octx = with_payment_and_shipment(order_context(orders, customers), payments, shipments)
    rows = distinct_lines(lines).drop("line_no", "loaded_at").join(octx, "order_id", "left")
    if by_year:
        rows = rows.withColumn("order_year", F.year("order_date")).hint("rebalance", "order_year").drop("order_year")
    return _master_columns(rows, zip_areas, products, promotions)


def ordered_lines_master(ordered: DataFrame, customers: DataFrame, zip_areas: DataFrame, products: DataFrame,
                         payments: DataFrame, shipments: DataFrame, promotions: DataFrame) -> DataFrame:
    """The line-grain mart of distinct lines that already have their order: a ``line`` and an ``order`` struct per row."""
    order = ["order_date", "customer_id", "zip", "order_status", "device_type", "order_source"]
    rows = ordered.select("line.*", *[f"order.{c}" for c in order], F.col("order.payment_method").alias("order_payment_method")).drop("line_no", "loaded_at")
    return _master_columns(with_payment_and_shipment(with_customer(rows, customers), payments, shipments), zip_areas, products, promotions)


def _master_columns(rows: DataFrame, zip_areas: DataFrame, products: DataFrame, promotions: DataFrame) -> DataFrame:
    """Lines in their order's context, joined to delivery area, product and promotions, with the derived columns of the mart."""
    z = F.broadcast(zip_areas.select("zip", "city", "region", "district"))
    p = products.select("product_id", "product_name", "category", "segment", "size", "color",
                        F.col("price").alias("list_price"), "cogs")
    j = (rows.join(z, "zip", "left").join(p, "product_id", "left")
         .join(_promo(promotions, "promo_id", "promo1"), "promo_id", "left")
         .join(_promo(promotions, "promo_id_2", "promo2"), "promo_id_2", "left"))
    rev = gross()
    line_cogs = F.col("quantity") * F.col("cogs")
    j = j.select(
        "*",
        rev.alias("line_revenue"), line_cogs.alias("line_cogs"), (rev - line_cogs).alias("gross_profit"),
        F.when(rev > 0, (rev - line_cogs) / rev).otherwise(F.lit(0.0)).alias("gross_margin"),
        F.datediff("ship_date", "order_date").alias("processing_days"),
        F.datediff("delivery_date", "ship_date").alias("delivery_days"),
        F.year("order_date").alias("order_year"), F.month("order_date").alias("order_month"),
        F.quarter("order_date").alias("order_quarter"), weekday_sunday0("order_date").alias("order_dow"),
    )
    return j.select(*TRANSACTION_MASTER_COLUMNS)


RETURNS_ENRICHED_COLUMNS = [
    "return_id", "order_id", "product_id", "return_date", "return_reason", "return_quantity", "refund_amount",
    "order_date", "customer_id", "order_status", "device_type", "order_source", "gender", "age_group", "region",
    "city", "product_name", "category", "segment", "size", "color", "list_price", "cogs", "days_to_return",
]


def returns_enriched(returns: DataFrame, orders: DataFrame, customers: DataFrame, zip_areas: DataFrame,
                     products: DataFrame) -> DataFrame:
    """Return-grain mart: each return with its order, the order's customer and area, and product."""
    o = distinct_orders(orders).select("order_id", "order_date", "customer_id", "zip", "order_status", "device_type",
                                       "order_source")
    c = customers.select("customer_id", "gender", "age_group")
    z = F.broadcast(zip_areas.select("zip", "region", "city"))
    p = products.select("product_id", "product_name", "category", "segment", "size", "color",
                        F.col("price").alias("list_price"), "cogs")
    j = (returns.join(o, "order_id", "left").join(c, "customer_id", "left").join(z, "zip", "left")
         .join(p, "product_id", "left").withColumn("days_to_return", F.datediff("return_date", "order_date")))
    return j.select(*RETURNS_ENRICHED_COLUMNS)


REVIEWS_ENRICHED_COLUMNS = [
    "review_id", "order_id", "product_id", "customer_id", "review_date", "rating", "review_title", "order_date",
    "device_type", "order_source", "gender", "age_group", "region", "city", "product_name", "category", "segment",
    "size", "color", "days_to_review",
]


def reviews_enriched(reviews: DataFrame, orders: DataFrame, customers: DataFrame, zip_areas: DataFrame,
                     products: DataFrame) -> DataFrame:
    """Review-grain mart; demographics come from the customer named on the review."""
    o = distinct_orders(orders).select("order_id", "order_date", "zip", "device_type", "order_source")
    c = customers.select("customer_id", "gender", "age_group")
    z = F.broadcast(zip_areas.select("zip", "region", "city"))
    p = products.select("product_id", "product_name", "category", "segment", "size", "color")
    j = (reviews.join(o, "order_id", "left").join(c, "customer_id", "left").join(z, "zip", "left")
         .join(p, "product_id", "left").withColumn("days_to_review", F.datediff("review_date", "order_date")))
    return j.select(*REVIEWS_ENRICHED_COLUMNS)


# ----------------------------------------------------------- daily measures

def daily_order_counts(orders: DataFrame) -> DataFrame:
    """Per order date: orders, distinct buyers and orders per status."""
    o = distinct_orders(orders)
    return o.groupBy("order_date").agg(
        F.count(F.lit(1)).alias("n_orders"), F.countDistinct("customer_id").alias("n_customers"),
        *[count_if(F.col("order_status") == s).alias(f"n_{s}") for s in STATUSES],
    )


def _product_days(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Sums and counts of distinct lines per order date and product."""
    sold = distinct_lines(lines.select("order_id", "line_no", "product_id", "quantity", "unit_price", "discount_amount",
                                       F.col("promo_id").isNotNull().alias("in_promo")))
    lo = sold.join(distinct_orders(orders).select("order_id", "order_date"), "order_id")
    return lo.groupBy("order_date", "product_id").agg(
        F.sum("quantity").alias("units"), F.sum(gross()).alias("gross_revenue"), F.sum("discount_amount").alias("discount"),
        F.count("discount_amount").alias("n_discounts"), count_if(F.col("in_promo")).alias("promo_lines"),
        F.count(F.lit(1)).alias("n_lines"))


def _item_measures(product_days: DataFrame, *more: Column) -> DataFrame:
    return product_days.groupBy("order_date").agg(
        F.sum("units").cast("long").alias("units"),
        F.sum("gross_revenue").alias("gross_revenue"),
        F.coalesce(F.sum("discount"), F.lit(0.0)).alias("discount_total"),
        safe_div(F.sum("discount"), F.sum("n_discounts")).alias("discount_mean"),
        F.count("product_id").alias("n_products"),
        F.sum("promo_lines").alias("promo_lines"),
        F.sum("n_lines").alias("n_lines"),
        *more,
    ).withColumn("promo_pct", pct("promo_lines", "n_lines"))


def daily_item_measures(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Per order date: units, gross revenue, discounts, distinct products and promotion usage."""
    return _item_measures(_product_days(lines, orders))


def daily_sales(lines: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """The daily item measures with revenue and cogs of the daily ledger, from one pass over the lines."""
    # as in the ledger, a product that is listed twice counts twice
    listed = products.groupBy("product_id").agg(F.sum("cogs").alias("unit_cogs"), F.count(F.lit(1)).alias("n_listed"))
    return _item_measures(
        _product_days(lines, orders).join(listed, "product_id", "left"),
        F.sum(F.col("gross_revenue") * F.coalesce("n_listed", F.lit(1))).alias("revenue"),
        F.coalesce(F.sum(F.col("units") * F.col("unit_cogs")), F.lit(0.0)).alias("cogs"))


def daily_traffic_totals(web: DataFrame) -> DataFrame:
    """Per date: summed sessions, visitors and views; plain means of bounce rate and duration."""
    return web.groupBy("date").agg(
        F.sum("sessions").cast("long").alias("sessions"),
        F.sum("unique_visitors").cast("long").alias("unique_visitors"),
        F.sum("page_views").cast("long").alias("page_views"),
        F.avg("bounce_rate").alias("bounce_rate_mean"),
        F.avg("avg_session_duration_sec").alias("session_duration_mean"),
    )


def daily_return_totals(returns: DataFrame) -> DataFrame:
    return returns.groupBy("return_date").agg(
        F.count(F.lit(1)).alias("n_returns"), F.sum("return_quantity").cast("long").alias("return_units"),
        F.sum("refund_amount").alias("refund_total"))


def daily_shipment_totals(shipments: DataFrame) -> DataFrame:
    return shipments.groupBy("ship_date").agg(
        F.count(F.lit(1)).alias("n_shipments"), F.avg("shipping_fee").alias("shipping_fee_mean"),
        F.coalesce(F.sum("shipping_fee"), F.lit(0.0)).alias("shipping_fee_total"))


def daily_payment_means(payments: DataFrame, orders: DataFrame) -> DataFrame:
    j = payments.join(distinct_orders(orders).select("order_id", "order_date"), "order_id")
    return j.groupBy("order_date").agg(F.avg("payment_value").alias("payment_value_mean"),
                                       F.avg("installments").alias("installments_mean"))


INVENTORY_TOTALS = ["inv_stock_on_hand", "inv_units_received", "inv_units_sold", "inv_stockout_flags",
                    "inv_overstock_flags", "inv_fill_rate_mean", "inv_stockout_days_mean", "inv_sell_through_mean"]


def snapshot_totals(inventory: DataFrame) -> DataFrame:
    """Inventory totals per month-end snapshot date."""
    return inventory.groupBy(F.col("snapshot_date").alias("inv_snapshot_date")).agg(
        F.sum("stock_on_hand").cast("long").alias("inv_stock_on_hand"),
        F.sum("units_received").cast("long").alias("inv_units_received"),
        F.sum("units_sold").cast("long").alias("inv_units_sold"),
        F.sum("stockout_flag").cast("long").alias("inv_stockout_flags"),
        F.sum("overstock_flag").cast("long").alias("inv_overstock_flags"),
        F.avg("fill_rate").alias("inv_fill_rate_mean"),
        F.avg("stockout_days").alias("inv_stockout_days_mean"),
        F.avg("sell_through_rate").alias("inv_sell_through_mean"),
    )


def prior_month_inventory(days: DataFrame, inventory: DataFrame, date_col: str = "date") -> DataFrame:
    """Attach to each day the totals of exactly the previous month-end snapshot (nulls if it is missing)."""
    d = days.withColumn("inv_snapshot_date", F.last_day(F.add_months(F.col(date_col), -1)))
    return d.join(snapshot_totals(inventory), "inv_snapshot_date", "left")


def prior_month_inventory_days(orders: DataFrame, inventory: DataFrame) -> DataFrame:
    """Every calendar day from the first to the last order date with the prior month-end totals."""
    days = date_spine(orders, "order_date", "date")
    return prior_month_inventory(days, inventory).select("date", "inv_snapshot_date", *INVENTORY_TOTALS)


DAILY_SUMMARY_ZERO_FILL = {"n_returns": 0, "return_units": 0, "refund_total": 0.0, "n_shipments": 0,
                           "shipping_fee_total": 0.0}


def daily_summary(lines: DataFrame, orders: DataFrame, products: DataFrame, web: DataFrame, returns: DataFrame,
                  shipments: DataFrame, payments: DataFrame, inventory: DataFrame, sales: DataFrame | None = None) -> DataFrame:
    """Day-grain mart over ledger days: calendar fields plus every daily measure.

    ``sales`` is the daily ledger if it exists already; else it is derived from the lines.

    Every input is first aggregated to one row per day (a few thousand rows
    for ten years), so the seven joins are between small day tables.
    """
    if sales is None:
        sold = daily_sales(lines, orders, products).withColumnRenamed("order_date", "date")
        # lines without a date count in revenue and cogs only: every other measure is one of a day
        sold = sold.select("date", "revenue", "cogs", *[F.when(F.col("date").isNotNull(), F.col(c)).alias(c)
                                                        for c in sold.columns if c not in ("date", "revenue", "cogs")])
    else:
        items = daily_item_measures(lines, orders).withColumnRenamed("order_date", "date")
        sold = sales.select("date", "revenue", "cogs").join(items, "date", "left")
    base = sold.select("*", F.year("date").alias("year"), F.month("date").alias("month"),
                       F.quarter("date").alias("quarter"), weekday_sunday0("date").alias("day_of_week"))
    parts = [
        daily_order_counts(orders).withColumnRenamed("order_date", "date"),
        daily_traffic_totals(web),
        daily_return_totals(returns).withColumnRenamed("return_date", "date"),
        daily_shipment_totals(shipments).withColumnRenamed("ship_date", "date"),
        daily_payment_means(payments, orders).withColumnRenamed("order_date", "date"),
    ]
    out = base
    for p in parts:
        out = out.join(p, "date", "left")
    out = prior_month_inventory(out, inventory).drop("inv_snapshot_date")
    out = out.fillna(DAILY_SUMMARY_ZERO_FILL)
    return out.select(*DAILY_SUMMARY_COLUMNS)


DAILY_SUMMARY_COLUMNS = [
    "date", "revenue", "cogs", "year", "month", "quarter", "day_of_week", "n_orders", "n_customers", "n_delivered",
    "n_cancelled", "n_returned", "n_shipped", "n_pending", "units", "gross_revenue", "discount_total", "discount_mean",
    "n_products", "promo_lines", "n_lines", "promo_pct", "sessions", "unique_visitors", "page_views",
    "bounce_rate_mean", "session_duration_mean", "n_returns", "return_units", "refund_total", "n_shipments",
    "shipping_fee_mean", "shipping_fee_total", "payment_value_mean", "installments_mean", *INVENTORY_TOTALS,
]


def mart_stats(transaction_master_df: DataFrame, returns_df: DataFrame, reviews_df: DataFrame,
               daily_df: DataFrame) -> DataFrame:
    """Rows, distinct ids, date span and mean rating or total revenue of each mart."""
    null_d, null_f = F.lit(None).cast("double"), F.lit(None).cast("double")

    def stat(name, df, id_col, date_col, rating=None, revenue=None):
        # ids are counted by themselves: only they are shuffled, without a set of sums for each
        ids = df.agg(F.countDistinct(id_col).alias("n_ids"))
        return df.agg(
            F.count(F.lit(1)).alias("n_rows"), F.min(date_col).alias("first_date"), F.max(date_col).alias("last_date"),
            (F.avg(rating) if rating else null_d).alias("mean_rating"),
            (F.sum(revenue) if revenue else null_f).alias("total_revenue"),
        ).crossJoin(ids).select(F.lit(name).alias("mart"), "n_rows", "n_ids", "first_date", "last_date", "mean_rating", "total_revenue")

    return (stat("transaction_master", transaction_master_df, "order_id", "order_date", revenue="line_revenue")
            .unionByName(stat("returns_enriched", returns_df, "return_id", "return_date"))
            .unionByName(stat("reviews_enriched", reviews_df, "review_id", "review_date", rating="rating"))
            .unionByName(stat("daily_summary", daily_df, "date", "date", revenue="revenue")))


def customer_master(customers: DataFrame, zip_areas: DataFrame, orders: DataFrame, payments: DataFrame, lines: DataFrame,
                    returns: DataFrame, reviews: DataFrame) -> DataFrame:
    """Customer-grain mart: one row per account with its area, orders, payments, purchases, returns and reviews.

    Payments, lines and returns are summed per order first, so several rows of one
    order never multiply each other.
    """
    bought = distinct_lines(lines).groupBy("order_id").agg(F.sum("quantity").alias("units"), F.sum(gross()).alias("gross_revenue"))
    back = returns.groupBy("order_id").agg(F.count(F.lit(1)).alias("n_returns"), F.sum("refund_amount").alias("refund_total"))
    per_order = (distinct_orders(orders).join(order_paid(payments), "order_id", "left").join(bought, "order_id", "left")
                 .join(back, "order_id", "left"))
    history = per_order.groupBy("customer_id").agg(
        F.min("order_date").alias("first_order_date"), F.max("order_date").alias("last_order_date"), F.count(F.lit(1)).alias("n_orders"),
        *[count_if(F.col("order_status") == s).alias(f"n_{s}") for s in ("delivered", "cancelled")],
        F.sum("paid").alias("paid_total"), F.sum("units").cast("long").alias("units"), F.sum("gross_revenue").alias("gross_revenue"),
        F.sum("n_returns").cast("long").alias("n_returns"), F.sum("refund_total").alias("refund_total"))
    written = reviews.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n_reviews"), F.avg("rating").alias("mean_rating"))
    places = F.broadcast(zip_areas.select("zip", "region", "city"))
    zeros = ["n_orders", "n_delivered", "n_cancelled", "paid_total", "units", "gross_revenue", "n_returns", "refund_total", "n_reviews"]
    return (customers.join(places, "zip", "left").join(history, "customer_id", "left").join(written, "customer_id", "left")
            .fillna(0, subset=zeros).select(
                "customer_id", "signup_date", "gender", "age_group", "acquisition_channel", "region", "city", "first_order_date",
                "last_order_date", "n_orders", "n_delivered", "n_cancelled", "paid_total", "units", "gross_revenue", "n_returns",
                "refund_total", "n_reviews", "mean_rating"))


# ------------------------------------------------------------- enrichments

def enrich_orders(orders: DataFrame, payments: DataFrame, zip_areas: DataFrame) -> DataFrame:
    """Distinct orders with paid total (null when unpaid), calendar fields and delivery region."""
    o = distinct_orders(orders)
    z = F.broadcast(zip_areas.select("zip", "region", "district"))
    j = o.join(order_paid(payments, "total_amount"), "order_id", "left").join(z, "zip", "left")
    dow = weekday_monday0("order_date")
    return j.select(*o.columns, "total_amount", F.trunc("order_date", "month").alias("order_month"),
                    F.quarter("order_date").alias("order_quarter"), F.year("order_date").alias("order_year"),
                    dow.alias("day_of_week"), F.when(dow >= 5, 1).otherwise(0).alias("is_weekend"),
                    "region", "district")


def enrich_items(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Distinct lines with net item_revenue, item_profit, discount_rate and is_discounted."""
    l = distinct_lines(lines)
    j = l.join(products.select("product_id", F.col("cogs").alias("_cogs")), "product_id", "left")
    disc = F.coalesce(F.col("discount_amount"), F.lit(0.0))
    item_rev = gross() - disc
    return j.select(*l.columns, item_rev.alias("item_revenue"),
                    (item_rev - F.col("quantity") * F.col("_cogs")).alias("item_profit"),
                    safe_div(disc, gross()).alias("discount_rate"),
                    F.when(disc > 0, 1).otherwise(0).alias("is_discounted"))


def enrich_sales(ledger_days: DataFrame) -> DataFrame:
    """Daily ledger with profit, margin (profit / revenue, null on zero revenue) and month."""
    return ledger_days.select(
        "*", (F.col("revenue") - F.col("cogs")).alias("profit"),
        safe_div(F.col("revenue") - F.col("cogs"), "revenue").alias("margin"),
        F.trunc("date", "month").alias("month"))


def enrich_shipments(shipments: DataFrame) -> DataFrame:
    return shipments.withColumn("delivery_time", F.datediff("delivery_date", "ship_date"))


def order_economics(dl: DataFrame) -> DataFrame:
    """Per order of delivered lines: gross, cogs, profit, units, distinct products, discount, margin %."""
    return dl.groupBy("order_id").agg(
        F.sum("gross").alias("gross"), F.sum("cogs").alias("cogs"), F.sum("profit").alias("profit"),
        F.sum("quantity").cast("long").alias("units"), F.countDistinct("product_id").alias("n_products"),
        F.sum(F.coalesce(F.col("discount_amount"), F.lit(0.0))).alias("discount"),
    ).withColumn("margin_pct", pct("profit", "gross"))
