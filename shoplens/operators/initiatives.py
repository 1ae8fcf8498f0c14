"""Where money is lost, and which remedy is worth most for its effort.

Every remedy answers one kind of loss that the facts show directly: a refund, an
order that never paid, a line sold below cost, stock that nobody buys. Losses are first
laid out as one long table of (initiative, unit, month, money) and then summed once, so
each fact table is read once and all remedies are measured alike.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.columns import net, np_round
from shoplens.operators.base import distinct_lines, distinct_orders, order_paid

#: Return reasons with a remedy of their own, in their cleaned spelling.
RETURN_REMEDIES = {"wrong_size": "better_size_advice", "defective": "supplier_quality_checks",
                   "not_as_described": "truer_product_pages"}
ORDER_REMEDIES = {"cancelled": "fewer_cancellations", "unpaid": "payment_reminders", "below_cost": "price_floor",
                  "stacked": "no_stacked_promotions", "late": "faster_delivery"}
STOCK_REMEDIES = {"stockout": "earlier_reorders", "idle": "clear_idle_stock"}


def return_losses(returns: DataFrame) -> DataFrame:
    """Refunds by the remedy for their reason; differences in case, spaces and underscores don't matter."""
    reason = F.regexp_replace(F.lower(F.trim("return_reason")), r"[\s_]+", "_")
    remedy = F.coalesce(*[F.when(reason == k, v) for k, v in RETURN_REMEDIES.items()])
    return returns.select(remedy.alias("initiative"), F.col("order_id").alias("unit"), F.trunc("return_date", "month").alias("month"),
                          F.coalesce("refund_amount", F.lit(0.0)).alias("money")).where("initiative is not null")


def order_losses(orders: DataFrame, lines: DataFrame, products: DataFrame, payments: DataFrame, shipments: DataFrame,
                 late_after: int) -> DataFrame:
    """Losses of single orders: up to one per order and remedy.

    cancelled: the order's merchandise value. unpaid: the same for orders, neither
    cancelled nor pending, without any payment. below_cost: what its lines lack to their unit
    cost. stacked: discounts on lines with a second promotion. late: the shipping
    fee of an order under way for more than ``late_after`` days, which is what waiving it costs.
    """
    costed = distinct_lines(lines).join(products.select("product_id", "cogs"), "product_id", "left")
    cost_gap = F.col("quantity") * F.col("cogs") - net()
    value = costed.groupBy("order_id").agg(
        F.sum(net()).alias("value"), F.sum(F.greatest(cost_gap, F.lit(0.0))).alias("below_cost"),
        F.sum(F.when(F.col("promo_id_2").isNotNull(), F.col("discount_amount"))).alias("stacked"))
    trips = shipments.groupBy("order_id").agg(F.max(F.datediff("delivery_date", "ship_date")).alias("days"), F.sum("shipping_fee").alias("fee"))
    o = (distinct_orders(orders).select("order_id", "order_date", "order_status").join(value, "order_id", "left")
         .join(order_paid(payments), "order_id", "left").join(trips, "order_id", "left"))
    closed = F.col("order_status").isin("cancelled", "pending")
    money = {"cancelled": F.when(F.col("order_status") == "cancelled", F.col("value")),
             "unpaid": F.when(~closed & F.col("paid").isNull(), F.col("value")),
             "below_cost": F.when((F.col("order_status") != "cancelled") & (F.col("below_cost") > 0), F.col("below_cost")),
             "stacked": F.when((F.col("order_status") != "cancelled") & (F.col("stacked") > 0), F.col("stacked")),
             "late": F.when(F.col("days") > late_after, F.coalesce("fee", F.lit(0.0)))}
    found = F.explode(F.array(*[F.struct(F.lit(ORDER_REMEDIES[k]).alias("initiative"), m.alias("money")) for k, m in money.items()]))
    return o.select(F.col("order_id").alias("unit"), F.trunc("order_date", "month").alias("month"), found.alias("f")).where(
        "f.money is not null").select("f.initiative", "unit", "month", "f.money")


def stock_losses(products: DataFrame, inventory: DataFrame, idle_months: int) -> DataFrame:
    """Losses of single products.

    stockout: the margin on what would have sold on the days without stock, at the month's own
    pace. idle: the cost of the latest stock of products that sold nothing in their last
    ``idle_months`` snapshots; products without any snapshot have sold nothing and count with 0.
    """
    p = products.select("product_id", "price", "cogs")
    latest = Window.partitionBy("product_id").orderBy(F.col("snapshot_date").desc())
    # one product has one snapshot a month, so these windows are small
    seen = inventory.select("product_id", "snapshot_date", "stock_on_hand", "units_sold", "stockout_days", F.row_number().over(latest).alias("age"))
    missed = F.col("units_sold") * F.col("stockout_days") / F.greatest(F.lit(1), 30 - F.col("stockout_days"))
    out = seen.where("stockout_days > 0").join(p, "product_id").select(
        F.lit(STOCK_REMEDIES["stockout"]).alias("initiative"), F.col("product_id").alias("unit"), F.trunc("snapshot_date", "month").alias("month"),
        (missed * F.greatest(F.col("price") - F.col("cogs"), F.lit(0.0))).alias("money"))
    recent = seen.where(F.col("age") <= idle_months).groupBy("product_id").agg(
        F.sum("units_sold").alias("sold"), F.max("snapshot_date").alias("day"), F.min_by("stock_on_hand", "age").alias("stock"))
    idle = p.join(recent, "product_id", "left").where("coalesce(sold, 0) = 0").select(
        F.lit(STOCK_REMEDIES["idle"]).alias("initiative"), F.col("product_id").alias("unit"), F.trunc("day", "month").alias("month"),
        (F.coalesce("stock", F.lit(0)) * F.col("cogs")).alias("money"))
    return out.unionByName(idle)


def size_initiatives(orders: DataFrame, lines: DataFrame, products: DataFrame, payments: DataFrame, shipments: DataFrame,
                     returns: DataFrame, inventory: DataFrame, late_after: int = 7, idle_months: int = 6) -> DataFrame:
    """One row per remedy: ``affected`` units, ``reach``, ``impact`` and ``confidence``.

    ``reach`` is the share of all orders (or products, for stock) that the loss touches and
    ``impact`` the money lost. ``confidence`` says how steady the loss is: the share of its
    months, from the first to the last, that lose at least half the monthly mean.
    """
    losses = return_losses(returns).unionByName(order_losses(orders, lines, products, payments, shipments, late_after)) \
        .unionByName(stock_losses(products, inventory, idle_months))
    monthly = losses.groupBy("initiative", "month").agg(F.sum("money").alias("money"))
    total = monthly.groupBy("initiative").agg(
        F.sum("money").alias("impact"), (F.months_between(F.max("month"), F.min("month")) + 1).alias("months"))
    steady = monthly.join(F.broadcast(total), "initiative").groupBy("initiative", "impact", "months").agg(
        F.sum((2 * F.col("money") >= F.col("impact") / F.col("months")).cast("int")).alias("steady"))
    touched = losses.groupBy("initiative").agg(F.countDistinct("unit").alias("affected"))
    sizes = orders.agg(F.countDistinct("order_id").alias("n_orders")).crossJoin(products.agg(F.count(F.lit(1)).alias("n_products")))
    names = [*RETURN_REMEDIES.values(), *ORDER_REMEDIES.values(), *STOCK_REMEDIES.values()]
    listed = orders.sparkSession.createDataFrame([(n, n in STOCK_REMEDIES.values()) for n in names], "initiative string, stock boolean")
    everyone = F.when(F.col("stock"), F.col("n_products")).otherwise(F.col("n_orders"))
    return (listed.join(steady, "initiative", "left").join(touched, "initiative", "left").crossJoin(sizes)
            .select("initiative", F.coalesce("affected", F.lit(0)).alias("affected"),
                    F.coalesce(F.try_divide("affected", everyone), F.lit(0.0)).alias("reach"), F.coalesce("impact", F.lit(0.0)).alias("impact"),
                    F.coalesce(F.try_divide("steady", "months"), F.lit(0.0)).alias("confidence")))


def rank_initiatives(sized: DataFrame, effort: Mapping[str, float] | None = None) -> DataFrame:
    """Scale reach and impact to 1-10, multiply by confidence, divide by effort, and rank the results.

    ``effort`` comes from whoever would do the work; initiatives it doesn't name take 1. Equal
    values throughout scale to 5.5, the middle.
    """
    given = effort or {}
    if any(v <= 0 for v in given.values()):
        raise ValueError("effort must be positive")
    work = F.coalesce(*[F.when(F.col("initiative") == k, F.lit(float(v))) for k, v in given.items()], F.lit(1.0))
    # one row per initiative: windows over the whole table hold ten rows
    everything = Window.partitionBy()

    def scaled(c: str):
        low, high = F.min(c).over(everything), F.max(c).over(everything)
        return F.coalesce(1 + 9 * F.try_divide(F.col(c) - low, high - low), F.lit(5.5))

    scored = sized.withColumns({"reach_score": scaled("reach"), "impact_score": scaled("impact"), "effort": work})
    scored = scored.withColumn("score", np_round(F.col("reach_score") * F.col("impact_score") * F.col("confidence") / F.col("effort"), 2))
    return scored.withColumn("rank", F.row_number().over(Window.orderBy(F.col("score").desc(), "initiative")))
