"""Post-cleaning checks.

Each check is a count that must be 0 or must be above 0. Checks on one table
are fused into a single aggregate, so the cleaned layer is scanned once per
table. ``run_checks`` evaluates the check groups one by one so that a group
that errors is reported as failed instead of aborting the others.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.columns import count_if
from shoplens.operators.cleaning import GHOST_STATUSES

POSITIVE = "positive"
ZERO = "zero"


@dataclass(frozen=True)
class CheckGroup:
    """A one-row aggregate whose columns are check values, with each check's expectation."""

    frame: DataFrame
    expect: dict[str, str]


def _key_flags(orders: DataFrame, payments: DataFrame, returns: DataFrame, shipments: DataFrame) -> DataFrame:
    def keys(df: DataFrame, name: str) -> DataFrame:
        return df.select("order_id").distinct().withColumn(name, F.lit(True))

    return (orders.join(keys(payments, "_paid"), "order_id", "left")
            .join(keys(returns, "_ret"), "order_id", "left")
            .join(keys(shipments, "_ship"), "order_id", "left"))


def cleaned_layer_checks(cleaned: dict[str, DataFrame], raw_lines: DataFrame) -> list[CheckGroup]:
    """The eighteen checks over a cleaned layer (plus the raw order lines for IV.1)."""
    o = _key_flags(cleaned["shop_orders"], cleaned["payments"], cleaned["order_returns"], cleaned["shipments"])
    st = F.col("order_status")
    orders = CheckGroup(o.agg(
        count_if(F.col("is_unrefunded") == 1).alias("I.1a"),
        count_if((st == "cancelled") & F.col("_paid").isNotNull() & F.col("_ret").isNull()
                 & (F.col("is_unrefunded") != 1)).alias("I.1b"),
        count_if(F.col("missing_return_data") == 1).alias("I.2a"),
        count_if((st == "returned") & F.col("_ret").isNull() & (F.col("missing_return_data") != 1)).alias("I.2b"),
        count_if(F.col("ghost_shipment") == 1).alias("II.1a"),
        count_if(st.isin(*GHOST_STATUSES) & F.col("_ship").isNull() & (F.col("ghost_shipment") != 1)).alias("II.1b"),
    ), {"I.1a": POSITIVE, "I.1b": ZERO, "I.2a": POSITIVE, "I.2b": ZERO, "II.1a": POSITIVE, "II.1b": ZERO})

    s = cleaned["sales"]
    sales = CheckGroup(s.agg(
        count_if(F.col("is_loss_leader_day") == 1).alias("I.3a"),
        count_if((F.col("revenue") < F.col("cogs")) & (F.col("is_loss_leader_day") != 1)).alias("I.3b"),
        count_if(F.abs(F.col("gross_profit") - (F.col("revenue") - F.col("cogs"))) > 0.01).alias("IV.2"),
    ), {"I.3a": POSITIVE, "I.3b": ZERO, "IV.2": ZERO})

    inv = cleaned["inventory"]
    inventory = CheckGroup(inv.agg(
        count_if(F.col("inventory_health_index").isNotNull()).alias("II.2a"),
        count_if((F.col("inventory_health_index") < 0) | (F.col("inventory_health_index") > 100)).alias("II.2b"),
        count_if(F.col("dual_flag_anomaly") == 1).alias("II.2c"),
    ), {"II.2a": POSITIVE, "II.2b": ZERO, "II.2c": POSITIVE})

    c = cleaned["customers"]
    customers = CheckGroup(c.agg(count_if(F.col("signup_date_original").isNotNull()).alias("III.1b")),
                           {"III.1b": POSITIVE})

    before_signup = cleaned["shop_orders"].select("customer_id", "order_date").join(
        c.select("customer_id", "signup_date"), "customer_id")
    signup = CheckGroup(before_signup.agg(count_if(F.col("order_date") < F.col("signup_date")).alias("III.1a")),
                        {"III.1a": ZERO})

    cl = cleaned["order_lines"]
    grain = CheckGroup(
        cl.groupBy("order_id", "product_id").count().agg(count_if(F.col("count") > 1).alias("III.2")),
        {"III.2": ZERO})

    promos = CheckGroup(cleaned["promotions"].agg(count_if(F.col("applicable_category").isNull()).alias("III.3")),
                        {"III.3": ZERO})

    reduction = CheckGroup(
        cl.agg(F.count(F.lit(1)).alias("_c")).crossJoin(raw_lines.agg(F.count(F.lit(1)).alias("_r")))
        .select(F.when(F.col("_c") < F.col("_r"), 0).otherwise(1).cast("long").alias("IV.1")),
        {"IV.1": ZERO})

    orphans = CheckGroup(
        cl.select("order_id").join(cleaned["shop_orders"].select("order_id"), "order_id", "left_anti")
        .agg(F.count(F.lit(1)).alias("IV.3")),
        {"IV.3": ZERO})
    return [orders, sales, inventory, customers, signup, grain, promos, reduction, orphans]


def castable_violations(df: DataFrame, col: str, type_name: str, check_id: str | None = None) -> DataFrame:
    """Rows whose ``col`` is null or does not convert to ``type_name`` (one-row count).

    Useful on layers read as text (CSV) before declared types are applied.
    """
    bad = F.col(col).isNull() | F.expr(f"try_cast({col} AS {type_name})").isNull()
    return df.agg(count_if(bad).alias(check_id or f"{col}_not_{type_name}"))


def raw_value_checks(orders: DataFrame, products: DataFrame, traffic: DataFrame) -> DataFrame:
    """Rows that break basic rules, per rule: ``check_name``, ``n_rows`` and ``n_bad``.

    ``order_date`` may be text; null and text that names no day of the calendar are bad.
    """
    day = F.col("order_date").cast("string")
    rules = {
        "order_date_not_a_date": (orders, ~F.coalesce(day.rlike(r"^\d{4}-\d{2}-\d{2}$") & day.try_cast("date").isNotNull(), F.lit(False))),
        "cogs_not_below_price": (products, F.col("cogs") >= F.col("price")),
        "bounce_rate_out_of_range": (traffic, ~F.col("bounce_rate").between(0, 1)),
    }
    counts = [df.agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(bad).alias("n_bad"))
              .select(F.lit(name).alias("check_name"), "n_rows", "n_bad") for name, (df, bad) in rules.items()]
    return reduce(DataFrame.union, counts)


CHECK_ORDER = ["I.1a", "I.1b", "I.2a", "I.2b", "I.3a", "I.3b", "II.1a", "II.1b", "II.2a", "II.2b", "II.2c",
               "III.1a", "III.1b", "III.2", "III.3", "IV.1", "IV.2", "IV.3"]


def run_checks(spark: SparkSession, groups: list[CheckGroup]) -> DataFrame:
    """Evaluate the check groups; one row per check: check_id, value, passed.

    Each group is one small aggregate action; a group that raises marks its
    checks failed with a null value.
    """
    rows = []
    for group in groups:
        try:
            values = group.frame.first().asDict()
        except Exception:
            values = {k: None for k in group.expect}
        for check_id, expect in group.expect.items():
            v = values.get(check_id)
            ok = v is not None and ((v > 0) if expect == POSITIVE else (v == 0))
            rows.append((check_id, None if v is None else int(v), bool(ok)))
    rank = {c: i for i, c in enumerate(CHECK_ORDER)}
    rows.sort(key=lambda r: rank.get(r[0], len(rank)))
    return spark.createDataFrame(rows, "check_id string, value bigint, passed boolean")
