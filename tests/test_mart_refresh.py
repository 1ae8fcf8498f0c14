"""Refreshing the line-grain mart by year: what changes, what moves, and what stays on disk. The rows are made up."""

import datetime as dt
import os
import re

import pytest

from shoplens.operators.base import ledger
from shoplens.plans import marts
from shoplens.sources import RAW_TABLES, Catalog, new_run_dir
from shoplens.sources.schemas import RAW_SCHEMAS

EARLY, LATE = dt.datetime(2022, 1, 5), dt.datetime(2022, 3, 5)


def order(i, year, at):
    return i, dt.date(year, 6, 1), 1, None, "delivered", "card", "mobile", "direct", at


def line(i, n, at):
    return i, n, 5, 2, 10.0, None, None, None, at


@pytest.fixture
def layer(spark):
    rows = {
        "shop_orders": [order(1, 2019, EARLY), order(1, 2019, LATE), order(2, 2020, EARLY), order(3, 2021, LATE), order(4, 2018, LATE), order(5, 2020, LATE)],
        "order_lines": [line(1, 1, EARLY), line(1, 1, LATE), line(2, 1, EARLY), line(2, 2, LATE), line(3, 1, EARLY), line(4, 1, LATE), line(9, 1, EARLY)]}
    root = new_run_dir(spark, "test-refresh")
    for t in RAW_TABLES:
        spark.createDataFrame(rows.get(t, []), RAW_SCHEMAS[t]).write.parquet(f"{root}/{t}.parquet")
    return root


def test_only_changed_years_are_written_again(spark, layer, monkeypatch):
    folders = []
    monkeypatch.setattr(marts, "new_run_dir", lambda *a: folders.append(new_run_dir(*a)) or folders[-1])
    files = lambda: {os.path.join(d, f) for d, _, fs in os.walk(folders[0]) for f in fs if f.endswith(".parquet")}
    seen, changed = [], marts._changed_years
    monkeypatch.setattr(marts, "_changed_years", lambda *a: seen.append(files()) or changed(*a))
    got = {r.order_year: tuple(r)[1:] for r in marts.refresh_transaction_mart(spark, layer).collect()}
    # 2019 only got copies; order 3's line had waited without a year; order 5 has no lines; line 9 still waits
    assert got == {2018: (0, 1, 20.0, True), 2019: (1, 1, 20.0, False), 2020: (1, 2, 40.0, True), 2021: (0, 1, 20.0, True), None: (2, 1, 20.0, True)}
    kept = seen[0] & files()
    assert {f.split("order_year=")[1].split("/")[0] for f in kept} == {"2019"}
    full = spark.read.parquet(f"{folders[0]}/transaction_master.parquet").select(*marts.marts.TRANSACTION_MASTER_COLUMNS)
    want = marts._transaction_master(Catalog(spark, layer))
    assert sorted(map(repr, full.collect())) == sorted(map(repr, want.collect()))


def test_nothing_new_rewrites_nothing(spark, layer):
    rows = marts.refresh_transaction_mart(spark, layer, since="2030-01-01T00:00:00Z").collect()
    assert rows and not any(r.rewritten for r in rows) and all(r.n_rows == r.n_rows_before for r in rows)


def test_rows_move_to_their_year_before_they_are_widened(spark, layer, capsys):
    """The shuffle by year carries no column of areas, products or promotions, and none that is derived."""
    marts._transaction_master(Catalog(spark, layer), by_year=True).explain("extended")
    plan = capsys.readouterr().out.split("== Optimized Logical Plan ==")[1].split("== Physical Plan ==")[0]
    moved = set(re.findall(r"(\w+)#", plan.split("RebalancePartitions")[1].split("\n")[1]))
    assert {"order_id", "product_id", "promo_id", "zip", "customer_signup_date", "shipping_fee"} <= moved
    assert not moved & {"region", "product_name", "promo_name", "promo1_name", "line_revenue", "order_month"}


def exchanges(df, capsys):
    """Columns that each shuffle moves, with what it is dealt out by."""
    df.explain("formatted")
    found = re.findall(r"Exchange\nInput \[\d+\]: \[(.*?)\]\nArguments: (\w+\(\w+)", capsys.readouterr().out)
    return [(by, set(re.findall(r"(\w+)#", columns))) for columns, by in found]


def test_only_ids_of_orders_move_to_customers(spark, layer, capsys):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        moved = exchanges(marts._transaction_master(Catalog(spark, layer)), capsys)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    to_customers = [columns for by, columns in moved if by == "hashpartitioning(customer_id" and "order_id" in columns]
    assert to_customers == [{"order_id", "customer_id"}]


def test_daily_summary_shuffles_lines_once(spark, layer, capsys):
    moved = exchanges(marts._daily_summary(Catalog(spark, layer)), capsys)
    assert sum("line_no" in columns for _, columns in moved) == 1


def test_daily_summary_has_the_ledger_of_products_listed_twice(spark, layer):
    cat = dict(Catalog(spark, layer))
    cat["products"] = spark.createDataFrame([(5, "Shirt", "Tops", "Standard", "M", "navy", 12.0, c) for c in (4.0, 6.0)], RAW_SCHEMAS["products"])
    want = ledger(cat["order_lines"], cat["shop_orders"], cat["products"])
    got = {r.date: r for r in marts._daily_summary(cat).collect()}
    assert {d: (r.revenue, r.cogs) for d, r in got.items()} == {r.date: (r.revenue, r.cogs) for r in want.collect()}
    day = got[dt.date(2020, 6, 1)]
    assert (day.revenue, day.cogs, day.gross_revenue, day.n_lines, day.n_products) == (80.0, 40.0, 40.0, 2, 1)
