"""Product demand: held-out error, every product and month covered, and nothing read from the future."""

import datetime as dt

import pytest

from shoplens.operators.demand import demand_forecast, demand_profile, forecast_errors, monthly_units
from shoplens.sources import Catalog

START = dt.date(2022, 1, 1)


@pytest.mark.parametrize("size", ["small", "mid"])
def test_held_out_year_beats_the_year_before(spark, sf_small, sf_mid, size):
    cat = Catalog(spark, sf_small if size == "small" else sf_mid)
    units = monthly_units(cat["order_lines"], cat["shop_orders"], dt.date(2023, 1, 1)).cache()
    forecast = demand_forecast(units, cat["products"], START, 12)
    errors = forecast_errors(forecast, units).first()
    assert errors.mean_error < 0.9 * errors.naive_error
    assert forecast.distinct().count() == forecast.count() == 12 * cat["products"].count()
    blind = demand_forecast(units.where("month < '2022-01-01'"), cat["products"], START, 12)
    values = lambda df: {(r.product_id, r.month): r.units for r in df.collect()}
    assert values(forecast) == pytest.approx(values(blind))


def test_products_with_little_or_no_history(spark):
    month = lambda n: dt.date(2019 + n // 12, n % 12 + 1, 1)
    units = [(1, month(n), 20 if n % 12 == 11 else 4) for n in range(36)] + [(2, month(35), 10), (9, month(30), 5)]
    products = spark.createDataFrame([(1, "a"), (2, "a"), (3, "a"), (4, "b"), (5, None)], "product_id long, category string")
    rows = demand_forecast(spark.createDataFrame(units, "product_id long, month date, units long"), products, START, 12, season_units=1.0).collect()
    got = {(r.product_id, r.month.month): r.units for r in rows}
    assert len(rows) == 60 and all(u >= 0 for u in got.values())
    assert 2.5 < got[1, 6] < 5 and 15 < got[1, 12] < 22  # its season
    assert got[3, 6] < 1 and got[2, 6] > 1  # sold nothing for years; came out last month
    none = demand_forecast(spark.createDataFrame([], "product_id long, month date, units long"), products, START, 2).collect()
    assert {r.units for r in none} == {0.0} and len(none) == 10


def test_profile_of_one_product_ignores_all_others(spark):
    month = lambda n: dt.date(2019 + n // 12, n % 12 + 1, 1)
    rows = [(1, month(n), 100.0 + n + (60 if n % 12 == 10 else 0)) for n in range(36)]  # grows, peaks in November
    rows += [(2, month(n), 7.0) for n in range(6, 36)] + [(3, month(35), 5.0), (4, month(20), 9.0)] + [(5, month(n), 0.0) for n in range(30)]
    monthly = spark.createDataFrame(rows, "product_id long, month date, revenue double")
    got = {r.product_id: r for r in demand_profile(monthly, month(35)).collect()}
    assert got[1].peak_month == 11 and got[1].trend_strength > 0.9 and got[1].seasonal_strength > 0.9
    assert got[1].slope > 0 and got[1].yoy_pct == pytest.approx(100 * 144 / (12 * 117.5 + 60))
    assert got[2].peak_month == 1 and got[2].yoy_pct == 0 and got[2].n_months == 30
    assert tuple(got[3])[1:] == (month(35), 1, 5.0, None, None, None, None, None)
    assert got[4].n_months == 16 and got[4].slope < 0 and got[4].peak_month is None
    assert tuple(got[5])[3:] == (0.0, 0.0, None, 0.0, 0.0, 1)
    for product, row in got.items():
        assert tuple(demand_profile(monthly.where(f"product_id = {product}"), month(35)).first()) == pytest.approx(tuple(row), nan_ok=True)
    assert demand_profile(monthly.limit(0), None).count() == 0
