"""Chance that a buyer orders again soon, from the dates of earlier orders.

One logistic regression serves all buyers. It learns from what buyers did after the same
day of earlier years, so the season of the days ahead is part of what it learns.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.columns import count_if

FEATURES = ["orders", "last", "age", "pace", "recent", "this_year", "season"]


def buyer_histories(orders: DataFrame, dates: Sequence[_dt.date], days: int) -> DataFrame:
    """``FEATURES`` of every buyer on each of ``dates``, and whether an order followed within ``days`` days (``again``).

    ``orders`` has one row per order. Only orders up to a date enter its features.
    """
    each = orders.select("customer_id", "order_date", F.explode(F.array(*map(F.lit, dates))).alias("as_of"))
    ago = F.datediff("as_of", "order_date")
    past = F.when(ago >= 0, ago)
    sums = each.where(ago >= -days).groupBy("customer_id", "as_of").agg(
        F.count(past).alias("n_orders"), F.min(past).alias("_last"), F.max(past).alias("_age"), count_if(past < days).alias("_recent"),
        count_if(past < 365).alias("_year"), count_if((past < 365) & (past >= 365 - days)).alias("_season"),
        F.max((ago < 0).cast("double")).alias("again"))
    return sums.where("n_orders > 0").select(
        "customer_id", "as_of", "n_orders", "again", F.log1p("n_orders").alias("orders"), F.log1p("_last").alias("last"), F.log1p("_age").alias("age"),
        F.log(F.col("n_orders") / (F.col("_age") + 365)).alias("pace"), F.log1p("_recent").alias("recent"),
        F.log1p("_year").alias("this_year"), F.log1p("_season").alias("season"))


def repurchase_scores(orders: DataFrame, as_of: _dt.date, days: int = 90, years: int = 3) -> DataFrame:
    """``customer_id``, ``n_orders`` and ``probability`` of an order in the ``days`` days after ``as_of``, for all who ordered by then.

    Learns from the same day of the ``years`` years before. If nobody had ordered by then, all get 0.5.
    """
    known = orders.where(F.col("order_date") <= F.lit(as_of))
    train = buyer_histories(known, [as_of - _dt.timedelta(days=365 * y) for y in range(1, years + 1)], days)
    now = buyer_histories(known, [as_of], days)
    if train.isEmpty():
        return now.select("customer_id", "n_orders", F.lit(0.5).alias("probability"))
    model = Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"),
                             LogisticRegression(labelCol="again", regParam=1e-4, maxIter=50)]).fit(train)
    return model.transform(now).select("customer_id", "n_orders", vector_to_array("probability")[1].alias("probability"))


def score_quality(scores: DataFrame, orders: DataFrame, as_of: _dt.date, days: int = 90) -> DataFrame:
    """How well ``scores`` foretold the ``days`` days after ``as_of``, beside simple baselines; one row.

    ``ranking`` is the share of pairs of a buyer who came back and one who didn't that the scores put in order,
    ``naive_ranking`` that of the number of orders so far. ``error`` is the mean squared error, ``naive_error`` that of
    giving everybody the true share.
    """
    after = orders.where(F.datediff("order_date", F.lit(as_of)).between(1, days)).select("customer_id").distinct().withColumn("again", F.lit(1.0))
    seen = scores.join(after, "customer_id", "left").fillna(0.0, ["again"]).withColumn("n_orders", F.col("n_orders").cast("double"))
    ranking = {name: BinaryClassificationEvaluator(rawPredictionCol=c, labelCol="again", numBins=0).evaluate(seen)
               for name, c in (("ranking", "probability"), ("naive_ranking", "n_orders"))}
    return seen.agg(*[F.lit(v).alias(k) for k, v in ranking.items()], F.avg(F.pow(F.col("probability") - F.col("again"), F.lit(2))).alias("error"),
                    F.var_pop("again").alias("naive_error"))
