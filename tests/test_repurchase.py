"""Repeat-buyer scores: held-out quality, every buyer scored, nothing read from the future."""

import datetime as dt

import pytest

from shoplens.operators.base import distinct_orders
from shoplens.operators.repurchase import repurchase_scores, score_quality
from shoplens.sources import Catalog

CUT = dt.date(2022, 10, 2)


def test_held_out_quarter_beats_the_baselines(spark, sf_mid):
    orders = distinct_orders(Catalog(spark, sf_mid)["shop_orders"]).select("customer_id", "order_date").cache()
    scores = repurchase_scores(orders, CUT).cache()
    quality = score_quality(scores, orders, CUT).first()
    assert quality.ranking > quality.naive_ranking + 0.01 and quality.error < quality.naive_error
    known = orders.where("order_date <= '2022-10-02'")
    assert scores.count() == known.select("customer_id").distinct().count()
    assert scores.where("probability between 0 and 1").count() == scores.count()
    blind = {r.customer_id: r.probability for r in repurchase_scores(known, CUT).collect()}
    assert {r.customer_id: r.probability for r in scores.collect()} == pytest.approx(blind, abs=1e-6)


def test_short_and_empty_histories(spark):
    orders = spark.createDataFrame([(1, CUT), (1, CUT), (2, dt.date(2022, 9, 1)), (3, dt.date(2022, 11, 1))], "customer_id long, order_date date")
    assert {(r.customer_id, r.n_orders, r.probability) for r in repurchase_scores(orders, CUT).collect()} == {(1, 2, 0.5), (2, 1, 0.5)}
    assert repurchase_scores(orders.limit(0), CUT).count() == 0
