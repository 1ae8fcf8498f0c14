"""Distributed ordering statistics: global positions, exact quantiles, running sums.

An unpartitioned window (``Window.orderBy(x)``) moves every row into one task.
These helpers instead range-partition the rows on the full sort key, number
rows inside each range, and add the row counts of the earlier ranges, which
form a table of one row per partition (a proven size bound, safe to
broadcast). The ranged rows are checkpointed first so that the partition
contents used for the counts and for the numbering are the same rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.sources.sinks import ensure_checkpoint_dir

_PID = "_pid"


def _num_ranges(df: DataFrame) -> int:
    try:
        return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    except Exception:
        return 8


def global_positions(df: DataFrame, order: Sequence[Column], pos_col: str = "_pos",
                     running: Sequence[str] = ()) -> DataFrame:
    """Add the 0-based position of each row in the total order ``order``.

    ``order`` must be a total order (end it with a unique id) for positions to
    be deterministic. For each column in ``running`` a ``<col>_running`` column
    holds the sum of that column over all rows up to and including this one.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    ranged = df.repartitionByRange(_num_ranges(df), *order).withColumn(_PID, F.spark_partition_id())
    ranged = ranged.checkpoint(eager=True)

    part_aggs = [F.count(F.lit(1)).alias("_cnt")] + [F.sum(c).alias(f"_s_{c}") for c in running]
    before = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranged.groupBy(_PID).agg(*part_aggs).select(
        _PID,
        F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_off"),
        *[F.coalesce(F.sum(f"_s_{c}").over(before), F.lit(0)).alias(f"_o_{c}") for c in running],
    )
    within = Window.partitionBy(_PID).orderBy(*order)
    upto = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    numbered = ranged.withColumn("_local", F.row_number().over(within))
    for c in running:
        numbered = numbered.withColumn(f"_r_{c}", F.sum(c).over(upto))
    out = numbered.join(F.broadcast(offsets), _PID).withColumn(pos_col, F.col("_off") + F.col("_local") - 1)
    for c in running:
        out = out.withColumn(f"{c}_running", F.col(f"_r_{c}") + F.col(f"_o_{c}"))
    drop = [_PID, "_local", "_off"] + [f"_r_{c}" for c in running] + [f"_o_{c}" for c in running]
    return out.drop(*drop)


def with_next(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``next``, the ``keys`` of the row that follows in their order; null for the last row.

    Rows are dealt to tasks by range; the last row of a range is followed by the first of the next one.
    """
    ensure_checkpoint_dir(df.sparkSession)
    ranged = df.repartitionByRange(_num_ranges(df), *keys).withColumn(_PID, F.spark_partition_id()).checkpoint(eager=True)
    key = F.struct(*keys)
    after = ranged.groupBy(_PID).agg(F.min(key).alias("_first")).select(_PID, F.lead("_first").over(Window.orderBy(_PID)).alias("_after"))
    following = ranged.withColumn("next", F.lead(key).over(Window.partitionBy(_PID).orderBy(*keys)))
    return following.join(F.broadcast(after), _PID).withColumn("next", F.coalesce("next", "_after")).drop(_PID, "_after")


def exact_quantiles(df: DataFrame, value: str, probs: dict[str, float],
                    keys: Sequence[str] = ()) -> DataFrame:
    """Quantiles by linear interpolation between order statistics (pandas' default).

    Returns one row per key group with ``n`` and one column per entry of
    ``probs``. Nulls in ``value`` are ignored. Equal values are counted first, so
    a value that most rows share is one row, and the distinct values are then
    positioned across tasks: no group and no value is ever held in one task.
    """
    keys = list(keys)
    counts = df.select(*keys, F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull()) \
        .groupBy(*keys, "_v").agg(F.count(F.lit(1)).alias("_c"))
    order = [F.col(k).asc_nulls_first() for k in keys] + [F.col("_v").asc()]
    pos = global_positions(counts, order, "_gpos", running=["_c"]).withColumn("_start", F.col("_c_running") - F.col("_c"))
    # position of a value within its key group = global position - the group's first position
    groups = pos.groupBy(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)]).agg(
        F.min("_start").alias("_first"), F.sum("_c").alias("n"))
    same = F.lit(True)
    for i, k in enumerate(keys):
        same = same & F.col(k).eqNullSafe(F.col(f"_k{i}"))
    j = pos.join(groups, same)
    picks = []
    for name, p in probs.items():
        rank = F.lit(float(p)) * (F.col("n") - 1)
        for side, at in (("lo", F.floor(rank)), ("hi", F.ceil(rank))):
            place = F.col("_first") + at
            picks.append(F.max(F.when((F.col("_start") <= place) & (place < F.col("_c_running")), F.col("_v"))).alias(f"_{side}_{name}"))
    found = j.groupBy(*keys, "n").agg(*picks)
    return found.select(*keys, "n", *[
        (F.col(f"_lo_{name}") + (F.lit(float(p)) * (F.col("n") - 1) - F.floor(F.lit(float(p)) * (F.col("n") - 1)))
         * (F.col(f"_hi_{name}") - F.col(f"_lo_{name}"))).alias(name) for name, p in probs.items()])


def value_quartile_score(c: str, e0: str, e1: str, e2: str, e3: str) -> Column:
    """Bin 1-4 of ``c`` between quartile edges: (edge k-1, edge k], bin 1 also holds the minimum."""
    v = F.col(c)
    return (
        F.when(v <= F.col(e1), 1)
        .when(v <= F.col(e2), 2)
        .when(v <= F.col(e3), 3)
        .otherwise(4)
    )


def rank_quartile(rank: str, n: str) -> Column:
    """pandas ``qcut(rank, 4)`` on ranks 1..n: max(1, ceil(4 (rank - 1) / (n - 1))); 1 when n = 1."""
    r, cnt = F.col(rank).cast("double"), F.col(n).cast("double")
    return (
        F.when(cnt <= 1, F.lit(1))
        .otherwise(F.greatest(F.lit(1), F.ceil(F.lit(4.0) * (r - 1) / (cnt - 1)).cast("int")))
        .cast("int")
    )


def pearson(x: str | Column, y: str | Column) -> Column:
    """Pearson r over complete pairs, null for a constant side (plain ``corr`` raises under ANSI)."""
    xc = F.col(x) if isinstance(x, str) else x
    yc = F.col(y) if isinstance(y, str) else y
    both = xc.isNotNull() & yc.isNotNull()
    xs, ys = F.when(both, xc.cast("double")), F.when(both, yc.cast("double"))
    return F.try_divide(F.covar_pop(xs, ys), F.stddev_pop(xs) * F.stddev_pop(ys))


def sample_skewness(c: str | Column) -> Column:
    """Adjusted Fisher-Pearson sample skewness (pandas ``skew``), null below 3 values or for constants."""
    v = F.col(c) if isinstance(c, str) else c
    n = F.count(v).cast("double")
    # Spark's skewness is the biased g1 = m3 / m2^1.5; scale it to the sample estimate
    return F.when((n > 2) & (F.var_pop(v) > 0), F.skewness(v) * F.sqrt(n * (n - 1)) / (n - 2))


def quantiles_from_counts(counts: DataFrame, value: str, count: str, probs: dict[str, float],
                          keys: Sequence[str] = ()) -> DataFrame:
    """Exact interpolated quantiles from a frequency table (one row per distinct value).

    Used for integer day measures (gaps, lead times, delivery days), whose
    distinct values are bounded by the calendar however many rows produced
    them, so the frequency table stays small while the data grows.
    """
    keys = list(keys)
    w = Window.partitionBy(*keys).orderBy("_v") if keys else Window.orderBy("_v")
    cum = counts.select(*keys, F.col(value).cast("double").alias("_v"), F.col(count).alias("_c")).where(
        F.col("_v").isNotNull()).withColumn("_end", F.sum("_c").over(w.rowsBetween(Window.unboundedPreceding, 0))) \
        .withColumn("_start", F.col("_end") - F.col("_c"))
    totals = cum.groupBy(*keys).agg(F.sum("_c").alias("n"))
    probs_df = counts.sparkSession.createDataFrame([(k, float(p)) for k, p in probs.items()], "_q string, _p double")
    t = totals.crossJoin(F.broadcast(probs_df)).withColumn("_h", F.col("_p") * (F.col("n") - 1)) \
        .withColumn("_lo", F.floor("_h")).withColumn("_hi", F.ceil("_h")).withColumn("_frac", F.col("_h") - F.col("_lo"))
    j = cum.join(t, keys) if keys else cum.crossJoin(t)
    # position p (0-based) holds value v when _start <= p < _end
    picked = j.groupBy(*keys, "_q", "_frac").agg(
        F.max(F.when((F.col("_start") <= F.col("_lo")) & (F.col("_lo") < F.col("_end")), F.col("_v"))).alias("_vlo"),
        F.max(F.when((F.col("_start") <= F.col("_hi")) & (F.col("_hi") < F.col("_end")), F.col("_v"))).alias("_vhi"),
    ).select(*keys, "_q", (F.col("_vlo") + F.col("_frac") * (F.col("_vhi") - F.col("_vlo"))).alias("_val"))
    wide = picked.groupBy(*keys).agg(*[F.max(F.when(F.col("_q") == k, F.col("_val"))).alias(k) for k in probs])
    return totals.join(wide, keys, "left") if keys else totals.crossJoin(wide)
