"""Column helpers shared by the operators: safe ratios, money measures, calendar parts.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_div(num: str | Column, den: str | Column) -> Column:
    """num / den, null when den is 0 or null (ANSI division would raise)."""
    return F.try_divide(col(num).cast("double"), col(den).cast("double"))


def div_or_zero(num: str | Column, den: str | Column) -> Column:
    """num / den, 0 when den is 0 or null."""
    return F.coalesce(safe_div(num, den), F.lit(0.0))


def pct(num: str | Column, den: str | Column) -> Column:
    """100 x num / den, null when den is 0."""
    return F.lit(100.0) * safe_div(num, den)


def zero_if_null(c: str | Column) -> Column:
    return F.coalesce(col(c), F.lit(0))


def gross(quantity: str = "quantity", unit_price: str = "unit_price") -> Column:
    """Gross line revenue: quantity x unit_price."""
    return col(quantity).cast("double") * col(unit_price)


def net(quantity: str = "quantity", unit_price: str = "unit_price",
        discount: str = "discount_amount") -> Column:
    """Net line revenue: gross minus the line discount (null discount counts 0)."""
    return gross(quantity, unit_price) - F.coalesce(col(discount), F.lit(0.0))


def flag(cond: Column) -> Column:
    """0/1 integer flag; a null condition gives 0."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def count_if(cond: Column) -> Column:
    """Rows meeting ``cond`` (null counts as not met), as bigint."""
    return F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))).cast("long")


def np_round(c: str | Column, digits: int) -> Column:
    """NumPy-style rounding: scale, round half to even on the scaled double, unscale."""
    scale = float(10 ** digits)
    return F.rint(col(c) * F.lit(scale)) / F.lit(scale)


def month_start(c: str | Column) -> Column:
    return F.trunc(col(c), "month")


def weekday_monday0(c: str | Column) -> Column:
    """Weekday with Monday 0 ... Sunday 6."""
    return F.weekday(col(c))


def weekday_sunday0(c: str | Column) -> Column:
    """Weekday with Sunday 0 ... Saturday 6."""
    return F.dayofweek(col(c)) - F.lit(1)


def week_of_month(c: str | Column) -> Column:
    return F.floor((F.dayofmonth(col(c)) - F.lit(1)) / F.lit(7)).cast("int") + F.lit(1)


def date_spine(df: DataFrame, date_col: str, out_col: str = "date", keys: list[str] | None = None) -> DataFrame:
    """Every calendar date from the first to the last value of ``date_col`` (per key).

    Built from a one-row (or one-row-per-key) min/max aggregate exploded into a
    sequence, so its size is the calendar span, not the data size.
    """
    keys = keys or []
    bounds = df.groupBy(*keys).agg(F.min(date_col).alias("_lo"), F.max(date_col).alias("_hi"))
    return bounds.select(
        *keys, F.explode(F.sequence(F.col("_lo"), F.col("_hi"), F.expr("interval 1 day"))).alias(out_col)
    )


def fill_gaps(daily: DataFrame, date_col: str = "date", unit: str = "day", keys: Sequence[str] = ()) -> DataFrame:
    """Add the missing periods between the first and last row of a per-period table; new rows have nulls.

    With ``keys``, each combination of their values is a series of its own.

    Each row is exploded into itself plus the empty periods up to the next
    row, using a window over the aggregated table (one row per period), so the
    input that produced it is not scanned a second time for its bounds.
    """
    step = F.expr(f"interval 1 {unit}")
    nxt = F.lead(date_col).over(Window.partitionBy(*keys).orderBy(date_col))
    upto = F.coalesce(F.col("_next") - step, F.col(date_col)) if unit != "day" else F.coalesce(F.date_sub("_next", 1), F.col(date_col))
    with_next = daily.withColumn("_next", nxt)
    exploded = with_next.withColumn("_period", F.explode(F.sequence(F.col(date_col), upto, step)))
    values = [c for c in daily.columns if c != date_col and c not in keys]
    return exploded.select(
        *keys, F.col("_period").alias(date_col),
        *[F.when(F.col("_period") == F.col(date_col), F.col(c)).alias(c) for c in values])


def month_spine(df: DataFrame, month_col: str, out_col: str = "month", keys: list[str] | None = None) -> DataFrame:
    """Every first-of-month from the first to the last month of ``month_col`` (per key)."""
    keys = keys or []
    bounds = df.groupBy(*keys).agg(F.min(month_col).alias("_lo"), F.max(month_col).alias("_hi"))
    return bounds.select(
        *keys, F.explode(F.sequence(F.col("_lo"), F.col("_hi"), F.expr("interval 1 month"))).alias(out_col)
    )


TWO_PI = 2.0 * math.pi
