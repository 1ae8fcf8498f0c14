"""Streams give the batch results however the rows land: many files, any order, stops and replays."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shoplens.operators import marts
from shoplens.operators.base import distinct_orders, ledger
from shoplens.sources import Catalog, new_run_dir
from shoplens.sources.schemas import RAW_SCHEMAS
from shoplens.streaming import jobs

from .conftest import assert_same_rows


def land(df, path, half):
    """Half of the rows in shuffled order in several files; both halves hold late rows and copies of each other's."""
    df.where(F.pmod(F.xxhash64("order_id", "loaded_at"), F.lit(2)) == half).union(df.where(F.pmod("order_id", F.lit(50)) == 0)) \
        .orderBy(F.xxhash64("order_id")).repartition(5).write.parquet(f"{path}/{half}")


@pytest.fixture(scope="module")
def landed(spark, sf_small):
    cat, work = Catalog(spark, sf_small), new_run_dir(spark, "test-streams")

    def run(name, step, *tables):
        """Land half, run; land the rest, run twice; the last run finds nothing new."""
        for half in (0, 1):
            for t in tables:
                land(cat[t], f"{work}/{name}/{t}", half)
            step(*[f"{work}/{name}/{t}" for t in tables], f"{work}/{name}/state")
        return step(*[f"{work}/{name}/{t}" for t in tables], f"{work}/{name}/state"), f"{work}/{name}/state"

    return cat, run


def rows(df, *columns):
    return [tuple(r) for r in df.select(*columns or df.columns).collect()]


def test_daily_counts(spark, landed):
    cat, run = landed
    _, state = run("counts", lambda path, state: jobs.daily_order_counts_stream(spark, path, state, files_per_batch=3), "shop_orders")
    want = marts.daily_order_counts(cat["shop_orders"])
    assert_same_rows(rows(jobs.daily_order_counts_result(spark, state), *want.columns), rows(want))


def test_ledger(spark, landed):
    cat, run = landed
    _, state = run("ledger", lambda path, state: jobs.ledger_stream(spark, path, state, files_per_batch=3), "order_lines")
    want = ledger(cat["order_lines"], cat["shop_orders"], cat["products"])
    got = jobs.ledger_result(spark, cat["shop_orders"], cat["products"], state)
    assert_same_rows(rows(got, "order_date", "revenue", "cogs", "n_lines", "units"), rows(want, "date", "revenue", "cogs", "n_lines", "units"))


def test_line_mart(spark, landed):
    cat, run = landed
    others = [cat[t] for t in ("customers", "zip_areas", "products", "payments", "shipments", "promotions")]
    got, _ = run("mart", lambda lines, orders, state: jobs.transaction_master_stream(spark, lines, orders, *others, state), "order_lines", "shop_orders")
    assert_same_rows(rows(got), rows(marts.transaction_master(cat["order_lines"], cat["shop_orders"], *others)))


def spells_of(orders, gap=30):
    """A plain loop over (customer, date) pairs."""
    spells = []
    for customer, date in sorted(orders):
        if spells and spells[-1][0] == customer and (date - spells[-1][2]).days <= gap:
            spells[-1] = (customer, spells[-1][1], date, spells[-1][3] + 1)
        else:
            spells.append((customer, date, date, 1))
    return spells


def test_buying_spells(spark, landed):
    cat, run = landed
    _, state = run("spells", lambda path, state: jobs.buying_spells_stream(spark, path, state, files_per_batch=2), "shop_orders")
    want = spells_of(rows(distinct_orders(cat["shop_orders"]), "customer_id", "order_date"))
    assert sorted(rows(jobs.buying_spells(spark, state), "customer_id", "first_date", "last_date", "n_orders")) == want


def test_late_orders_join_spells(spark):
    work = new_run_dir(spark, "test-spells")
    day = lambda n: dt.date(2021, 3, 1) + dt.timedelta(n)
    batches = [[(1, day(0)), (1, day(60)), (2, day(0))], [(1, day(30)), (2, day(31)), (3, day(5))], [(1, day(91)), (2, day(0))]]
    for i, batch in enumerate(batches):
        landed = [(10 * i + j, d, c, None, "x", "card", "mobile", "direct", dt.datetime(2022, 1, 1)) for j, (c, d) in enumerate(batch)]
        spark.createDataFrame(landed, RAW_SCHEMAS["shop_orders"]).write.parquet(f"{work}/landing/{i}")
        jobs.buying_spells_stream(spark, f"{work}/landing", work)
    assert sorted(rows(jobs.buying_spells(spark, work), "customer_id", "first_date", "last_date", "n_orders")) == [
        (1, day(0), day(60), 3), (1, day(91), day(91), 1), (2, day(0), day(0), 2), (2, day(31), day(31), 1), (3, day(5), day(5), 1)]


def test_order_upserts(spark, landed):
    cat, run = landed
    _, state = run("upsert", lambda path, state: jobs.upsert_orders_stream(spark, path, state, files_per_batch=2), "shop_orders")
    assert_same_rows(rows(jobs.orders_table(spark, state)), rows(distinct_orders(cat["shop_orders"])))


def test_later_rows_replace_earlier_ones(spark):
    work = new_run_dir(spark, "test-upserts")
    assert jobs.orders_table(spark, work).count() == 0
    order = lambda i, at, status: (i, dt.date(2021, 1, 1), 1, None, status, "card", "mobile", "direct", dt.datetime(2021, 1, at))
    batches = [[order(1, 2, "b"), order(2, 1, "x")], [order(1, 1, "a"), order(3, 1, None)], [order(2, 5, "y")], [order(2, 5, "y")]]
    for i, batch in enumerate(batches):
        spark.createDataFrame(batch, RAW_SCHEMAS["shop_orders"]).write.parquet(f"{work}/landing/{i}")
        jobs.upsert_orders_stream(spark, f"{work}/landing", work)
    got = jobs.orders_table(spark, work).collect()
    assert sorted((r.order_id, r.loaded_at.day, r.order_status) for r in got) == [(1, 2, "b"), (2, 5, "y"), (3, 1, None)]


def test_streams_keep_their_keys_on_disk(spark, sf_small):
    """Also in a session whose own setting is the store in memory, which stays as it was."""
    work = new_run_dir(spark, "test-store")
    land(Catalog(spark, sf_small)["shop_orders"], f"{work}/orders", 0)
    before = spark.conf.get(jobs.STATE_STORE)
    in_memory = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    spark.conf.set(jobs.STATE_STORE, in_memory)
    try:
        jobs.buying_spells_stream(spark, f"{work}/orders", f"{work}/state")
        assert spark.conf.get(jobs.STATE_STORE) == in_memory
    finally:
        spark.conf.set(jobs.STATE_STORE, before)
    assert "RocksDB" in "".join(r.value for r in spark.read.text(f"{work}/state/checkpoint/offsets/0").collect())
