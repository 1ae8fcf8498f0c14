"""Single cleaning rules as jobs over a raw-layer folder (each returns one cleaned table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators import cleaning
from shoplens.operators.base import ledger
from shoplens.sources import Catalog


def flag_order_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Distinct orders plus is_unrefunded, missing_return_data and ghost_shipment (0/1)."""
    c = Catalog(spark, root)
    return cleaning.flag_order_anomalies(c["shop_orders"], c["payments"], c["order_returns"], c["shipments"])


def flag_loss_days(spark: SparkSession, root: str) -> DataFrame:
    """Ledger days with gross_profit = revenue - cogs and is_loss_leader_day (profit < 0)."""
    c = Catalog(spark, root)
    return cleaning.flag_loss_days(ledger(c["order_lines"], c["shop_orders"], c["products"]))


def inventory_health_index(spark: SparkSession, root: str) -> DataFrame:
    """Inventory rows plus inventory_health_index (0-100, 1 dp, half to even) and dual_flag_anomaly."""
    return cleaning.inventory_health(Catalog(spark, root)["inventory"])


def repair_signup_dates(spark: SparkSession, root: str) -> DataFrame:
    """Move signup_date back to the first order date when that is earlier; keep signup_date_original."""
    c = Catalog(spark, root)
    return cleaning.repair_signup(c["customers"], c["shop_orders"])


def merge_cart_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """One line per (order_id, product_id)."""
    return cleaning.merge_cart_duplicates(Catalog(spark, root)["order_lines"])


def fill_promotion_category(spark: SparkSession, root: str) -> DataFrame:
    """A campaign without a category applies to all categories and says so."""
    return cleaning.fill_promotion_category(Catalog(spark, root)["promotions"])


def fill_customer_demographics(spark: SparkSession, root: str) -> DataFrame:
    """Customers with unknown gender, age group or acquisition channel labelled as such."""
    return cleaning.fill_demographics(Catalog(spark, root)["customers"])
