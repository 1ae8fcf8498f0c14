"""Daily revenue and COGS forecast with Spark MLlib.

The label is the daily ledger (all orders, days without orders 0). Features
are known in advance for every future day: a growth trend, yearly Fourier
terms, weekday and month indicators, and the shop's event windows (11.11,
12.12, Tet). No feature reads a value on or after the first forecast day, so
the model forecasts any horizon in one pass. The fit is a Poisson
regression, trained by MLlib (one partial aggregate per partition and
iteration) on all days, older ones weighing less.

``evaluate_holdout`` refits on history up to a cut and scores the next
period against the seasonal naive forecast (the value 364 days earlier).
"""

from __future__ import annotations

import datetime as _dt
import math

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.columns import date_spine, weekday_monday0
from shoplens.operators.base import ledger

FOURIER_K = 6


def daily_ledger_labels(lines: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Dense daily revenue and cogs from the first to the last order date, 0 on days without orders."""
    led = ledger(lines, orders, products).select("date", "revenue", "cogs")
    spine = date_spine(orders, "order_date", "date")
    return spine.join(led, "date", "left").select(
        "date", F.coalesce("revenue", F.lit(0.0)).alias("revenue"), F.coalesce("cogs", F.lit(0.0)).alias("cogs"))


def future_days(spark: SparkSession, start: _dt.date, n_days: int) -> DataFrame:
    return spark.range(n_days).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("date"))


FEATURES: list[str] = (
    ["t"] + [f"{f}{k}" for k in range(1, FOURIER_K + 1) for f in ("ys", "yc")]
    + [f"dow{i}" for i in range(1, 7)] + [f"m{i}" for i in range(2, 13)]
    + ["ev1111", "ev1111_near", "ev1212", "ev1212_near", "tet", "month_start", "month_end", "payday"]
)


def calendar_design(days: DataFrame, start: _dt.date) -> DataFrame:
    """Feature columns computed from the date and the history's first day ``start``.

    ``t`` is the logarithm of the time since then: sales that grow steadily, rather than
    by the same factor each year, follow a straight line over it.
    """
    d = F.col("date")
    doy, m, dom = F.dayofyear(d), F.month(d), F.dayofmonth(d)
    wd = weekday_monday0(d)
    md = m * 100 + dom
    cols = [F.log(F.greatest(F.datediff(d, F.lit(start)), F.lit(0)) / F.lit(30.0) + 1).alias("t")]
    for k in range(1, FOURIER_K + 1):
        ang = F.lit(2 * math.pi * k) * doy / F.lit(365.25)
        cols += [F.sin(ang).alias(f"ys{k}"), F.cos(ang).alias(f"yc{k}")]
    cols += [(wd == i).cast("double").alias(f"dow{i}") for i in range(1, 7)]
    cols += [(m == i).cast("double").alias(f"m{i}") for i in range(2, 13)]
    cols += [
        (md == 1111).cast("double").alias("ev1111"), md.between(1108, 1114).cast("double").alias("ev1111_near"),
        (md == 1212).cast("double").alias("ev1212"), md.between(1209, 1215).cast("double").alias("ev1212_near"),
        md.between(115, 215).cast("double").alias("tet"), (dom <= 3).cast("double").alias("month_start"),
        (d == F.last_day(d)).cast("double").alias("month_end"), dom.between(24, 28).cast("double").alias("payday"),
    ]
    return days.select("*", *cols)


def _fit(train: DataFrame, start: _dt.date, target: str, level: float, reg: float):
    """A weighted Poisson regression with a logarithmic link; days without sales are ordinary labels of 0.

    Labels are multiples of ``level``, the mean, which keeps the fit stable at any size of business.
    """
    data = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(calendar_design(train, start)) \
        .withColumn("label", F.greatest(F.col(target), F.lit(0.0)) / F.lit(level))
    glm = GeneralizedLinearRegression(family="poisson", link="log", featuresCol="features", labelCol="label", weightCol="weight",
                                      regParam=reg, maxIter=50)
    return glm.fit(data)


def fit_and_forecast(history: DataFrame, future: DataFrame, targets=("revenue", "cogs"), reg: float = 0.001,
                     half_life_days: float = 1500.0) -> DataFrame:
    """Fit one model per target on all of ``history`` and predict every day of ``future``.

    A day's weight halves with every ``half_life_days`` before the last one. That keeps the
    trend local, as the level of a decade is not log-linear, and no day is left out.
    """
    start, last = history.agg(F.min("date"), F.max("date")).first()
    weighted = history.withColumn("weight", F.pow(F.lit(0.5), F.datediff(F.lit(last), "date") / F.lit(half_life_days)))
    design = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(calendar_design(future.select("date"), start))
    out = design.select("date", "features")
    for target in targets:
        level = history.agg(F.avg(F.greatest(F.col(target), F.lit(0.0)))).first()[0]
        if not level:  # nothing was ever sold
            out = out.withColumn(target, F.lit(0.0))
            continue
        model = _fit(weighted, start, target, level, reg)
        out = model.setPredictionCol(f"_p_{target}").transform(out)
        out = out.withColumn(target, F.col(f"_p_{target}") * F.lit(level)).drop(f"_p_{target}")
    return out.select("date", *targets)


def evaluate_holdout(labels: DataFrame, cut: _dt.date, targets=("revenue", "cogs"), **fit_args) -> DataFrame:
    """Fit up to ``cut``, forecast the following year, and compare MAE with the seasonal naive forecast."""
    train = labels.where(F.col("date") <= F.lit(cut))
    test = labels.where((F.col("date") > F.lit(cut)) & (F.col("date") <= F.lit(cut + _dt.timedelta(days=365))))
    pred = fit_and_forecast(train, test.select("date"), targets, **fit_args)
    naive = labels.select(F.date_add("date", 364).alias("date"), *[F.col(t).alias(f"_n_{t}") for t in targets])
    j = test.join(pred.select("date", *[F.col(t).alias(f"_f_{t}") for t in targets]), "date").join(naive, "date", "left")
    rows = [j.agg(F.avg(F.abs(F.col(f"_f_{t}") - F.col(t))).alias("model_mae"),
                  F.avg(F.abs(F.col(f"_n_{t}") - F.col(t))).alias("naive_mae"),
                  F.count(F.lit(1)).alias("n_days")).select(F.lit(t).alias("target"), "*") for t in targets]
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out.withColumn("beats_naive", F.col("model_mae") < F.col("naive_mae"))
