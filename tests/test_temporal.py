"""Joins over time against plain loops, on made-up days."""

import datetime as dt
import random

from shoplens.operators.temporal import latest_snapshot, open_periods

from .conftest import assert_same_rows

DAY = dt.date(2020, 12, 15)


def day(rng, span=500):
    return DAY + dt.timedelta(days=rng.randrange(span))


def test_latest_snapshot(spark):
    rng = random.Random(3)
    taken = {(k, day(rng)): i for i in range(60) for k in (rng.randrange(6),)}
    events = [(i, rng.randrange(8) or None, day(rng) if i % 20 else None) for i in range(400)]
    events += [(900, 1, min(d for k, d in taken if k == 1)), (901, 1, DAY - dt.timedelta(days=1))]
    want = []
    for i, key, at in events:
        known = [(d, v) for (k, d), v in taken.items() if k == key and at is not None and d <= at]
        want.append((i, key, at, *(max(known) if known else (None, None))))
    got = latest_snapshot(spark.createDataFrame(events, "id int, key int, at date"),
                          spark.createDataFrame([(k, d, v) for (k, d), v in taken.items()], "key int, since date, stock int"), "key", "at", "since", ["stock"])
    assert_same_rows([tuple(r) for r in got.select("id", "key", "at", "since", "stock").collect()], want)


def test_open_periods(spark):
    rng = random.Random(5)
    periods = [(i, a, a + dt.timedelta(days=rng.choice([-3, 0, 1, 40, 400]))) for i in range(50) for a in (day(rng),)]
    events = [(i, day(rng) if i % 20 else None) for i in range(200)]
    want = [(i, p) for i, at in events for p, first, last in periods if at and first <= at <= last]
    got = open_periods(spark.createDataFrame(events, "id int, at date"), spark.createDataFrame(periods, "period int, first date, last date"), "at", "first", "last")
    assert_same_rows([tuple(r) for r in got.select("id", "period").collect()], want)
