"""Cleaning rules for the raw layer.

Each rule is a lazy operator that adds flags or repairs values; ``clean``
composes them into the cleaned layer. Flags built from another table use a
left join to that table's distinct keys, so several payment, return or
shipment rows for one order never add order rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.columns import count_if, flag, np_round
from shoplens.operators.base import distinct_lines, distinct_orders, ledger

GHOST_STATUSES = ("shipped", "delivered", "returned")


def _has_key(orders: DataFrame, other: DataFrame, name: str) -> DataFrame:
    keys = other.select("order_id").distinct().withColumn(name, F.lit(True))
    return orders.join(keys, "order_id", "left")


def flag_order_anomalies(orders: DataFrame, payments: DataFrame, returns: DataFrame,
                         shipments: DataFrame, ghost_statuses: Sequence[str] = GHOST_STATUSES) -> DataFrame:
    """Distinct orders plus is_unrefunded, missing_return_data and ghost_shipment (0/1).

    * is_unrefunded: cancelled, has a payment row, has no return row;
    * missing_return_data: returned, has no return row;
    * ghost_shipment: status in ``ghost_statuses`` and no shipment row.
    """
    o = distinct_orders(orders)
    cols = o.columns
    o = _has_key(o, payments, "_paid")
    o = _has_key(o, returns, "_ret")
    o = _has_key(o, shipments, "_ship")
    status = F.col("order_status")
    return o.select(
        *cols,
        flag((status == "cancelled") & F.col("_paid").isNotNull() & F.col("_ret").isNull()).alias("is_unrefunded"),
        flag((status == "returned") & F.col("_ret").isNull()).alias("missing_return_data"),
        flag(status.isin(*ghost_statuses) & F.col("_ship").isNull()).alias("ghost_shipment"),
    )


def flag_loss_days(ledger_days: DataFrame) -> DataFrame:
    """Ledger days with gross_profit = revenue - cogs and is_loss_leader_day (profit < 0)."""
    return ledger_days.select(
        "date", "revenue", "cogs",
        (F.col("revenue") - F.col("cogs")).alias("gross_profit"),
        flag((F.col("revenue") - F.col("cogs")) < 0).alias("is_loss_leader_day"),
    )


def supply_score(days_of_supply: str = "days_of_supply"):
    """Days-of-supply part of the health index (0-25), 5 for an unknown supply."""
    d = F.least(F.greatest(F.col(days_of_supply), F.lit(0.0)), F.lit(500.0))
    return (
        F.when(F.col(days_of_supply).isNull(), F.lit(5.0))
        .when(d < 7, F.lit(0.0))
        .when(d < 30, F.lit(25.0) * (d - 7) / 23)
        .when(d <= 90, F.lit(25.0))
        .when(d <= 365, F.lit(25.0) - F.lit(20.0) * (d - 90) / 275)
        .otherwise(F.lit(5.0))
    )


def inventory_health(inventory: DataFrame) -> DataFrame:
    """Inventory rows plus inventory_health_index (0-100, 1 dp, half to even) and dual_flag_anomaly."""
    fill = F.least(F.greatest(F.col("fill_rate"), F.lit(0.0)), F.lit(1.0))
    score = (
        F.lit(25.0) * (1 - F.col("stockout_flag"))
        + F.lit(25.0) * (1 - F.col("overstock_flag"))
        + F.lit(25.0) * fill
        + supply_score()
    )
    return inventory.select(
        "*",
        np_round(score, 1).alias("inventory_health_index"),
        flag((F.col("stockout_flag") == 1) & (F.col("overstock_flag") == 1)).alias("dual_flag_anomaly"),
    )


def repair_signup(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Move signup_date back to the first order date when that is earlier; keep signup_date_original.

    A null signup stays null (``when``, not ``least``, which would fill it).
    """
    first = orders.groupBy("customer_id").agg(F.min("order_date").alias("_first_order"))
    c = customers.join(first, "customer_id", "left")
    repaired = F.when(F.col("_first_order") < F.col("signup_date"), F.col("_first_order")).otherwise(F.col("signup_date"))
    return c.select(
        "customer_id", "zip", repaired.alias("signup_date"), "gender", "age_group", "acquisition_channel",
        F.col("signup_date").alias("signup_date_original"),
    )


def merge_cart_duplicates(lines: DataFrame) -> DataFrame:
    """One line per (order_id, product_id).

    quantity and discount_amount (null as 0) are summed; unit_price, promo_id
    and promo_id_2 each take the value of the lowest line_no where that column
    is not null. The group aggregate is partial before the shuffle, so a hot
    product never gathers its lines in one task.
    """
    d = distinct_lines(lines)

    def first_non_null(c: str):
        return F.min_by(F.col(c), F.when(F.col(c).isNotNull(), F.col("line_no"))).alias(c)

    return d.groupBy("order_id", "product_id").agg(
        F.sum("quantity").cast("long").alias("quantity"),
        first_non_null("unit_price"),
        F.sum(F.coalesce(F.col("discount_amount"), F.lit(0.0))).alias("discount_amount"),
        first_non_null("promo_id"),
        first_non_null("promo_id_2"),
    ).select("order_id", "product_id", "quantity", "unit_price", "discount_amount", "promo_id", "promo_id_2")


def fill_promotion_category(promotions: DataFrame, default: str = "All Categories") -> DataFrame:
    """A campaign without a category applies to all categories and says so."""
    return promotions.withColumn("applicable_category", F.coalesce(F.col("applicable_category"), F.lit(default)))


def fill_demographics(customers: DataFrame, default: str = "Unknown") -> DataFrame:
    """Null gender, age group and acquisition channel become ``default`` (for display)."""
    return customers.fillna(default, subset=["gender", "age_group", "acquisition_channel"])


def clean(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The cleaned layer: every rule applied, other tables passed through unchanged."""
    t = tables
    out = dict(t)
    out["shop_orders"] = flag_order_anomalies(t["shop_orders"], t["payments"], t["order_returns"], t["shipments"])
    out["order_lines"] = merge_cart_duplicates(t["order_lines"])
    out["customers"] = repair_signup(t["customers"], t["shop_orders"])
    out["inventory"] = inventory_health(t["inventory"])
    out["promotions"] = fill_promotion_category(t["promotions"])
    out["sales"] = flag_loss_days(ledger(t["order_lines"], t["shop_orders"], t["products"]))
    return out


def cleaning_report(raw: dict[str, DataFrame], cleaned: dict[str, DataFrame]) -> DataFrame:
    """Rows affected per rule, one aggregate per table (each table is scanned once)."""
    o = cleaned["shop_orders"].agg(
        F.sum("is_unrefunded").cast("long").alias("unrefunded"),
        F.sum("missing_return_data").cast("long").alias("missing_return"),
        F.sum("ghost_shipment").cast("long").alias("ghost_shipment"),
    )
    s = cleaned["sales"].agg(F.sum("is_loss_leader_day").cast("long").alias("loss_day"))
    i = cleaned["inventory"].agg(F.sum("dual_flag_anomaly").cast("long").alias("dual_flag"))
    c = cleaned["customers"].agg(
        count_if(F.col("signup_date") < F.col("signup_date_original")).alias("signup_repaired"))
    lines = distinct_lines(raw["order_lines"]).agg(F.count(F.lit(1)).alias("_raw")).crossJoin(
        cleaned["order_lines"].agg(F.count(F.lit(1)).alias("_clean"))
    ).select((F.col("_raw") - F.col("_clean")).cast("long").alias("cart_merged"))
    p = raw["promotions"].agg(count_if(F.col("applicable_category").isNull()).alias("category_filled"))
    wide = o.crossJoin(s).crossJoin(i).crossJoin(c).crossJoin(lines).crossJoin(p)
    rules = ["unrefunded", "missing_return", "ghost_shipment", "loss_day", "dual_flag",
             "signup_repaired", "cart_merged", "category_filled"]
    return wide.select(
        F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.coalesce(F.col(r), F.lit(0)).cast("long").alias("rows_affected"))
                            for r in rules])).alias("r")
    ).select("r.rule", "r.rows_affected")
