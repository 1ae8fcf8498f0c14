"""Hand-computed losses for each initiative, on rows made up here."""

import datetime as dt

import pytest

from shoplens.operators.initiatives import rank_initiatives, size_initiatives

from .test_edge_cases import by, make

D = dt.date


@pytest.fixture(scope="module")
def sized(spark):
    day = D(2020, 3, 5)
    order = lambda i, status="delivered", on=day: {"order_id": i, "order_date": on, "order_status": status, "customer_id": 1}
    line = lambda i, product, price, **more: {"order_id": i, "line_no": 1, "product_id": product, "quantity": 2, "unit_price": price, **more}
    orders = make(spark, "shop_orders", [order(1), order(1), order(2, "cancelled"), order(3), order(4, "pending"), order(5), order(6), order(7),
                                         order(8), order(9), order(10)])
    lines = make(spark, "order_lines", [line(1, 1, 10.0), line(2, 1, 30.0), line(3, 1, 12.0), line(4, 1, 10.0), line(5, 1, 3.0),
                                        line(6, 1, 10.0, promo_id="A", promo_id_2="B", discount_amount=4.0), line(6, 1, 10.0, promo_id="A", promo_id_2="B", discount_amount=4.0)])
    products = make(spark, "products", [{"product_id": i, "price": 10.0, "cogs": 5.0} for i in (1, 2, 3, 4)])
    payments = make(spark, "payments", [{"order_id": i, "payment_value": 1.0} for i in (1, 5, 6, 7, 8, 9, 10)])
    shipments = make(spark, "shipments", [{"order_id": 1, "ship_date": day, "delivery_date": D(2020, 3, 20), "shipping_fee": 2.5},
                                          {"order_id": 5, "ship_date": day, "delivery_date": D(2020, 3, 6), "shipping_fee": 9.0}])
    returns = make(spark, "order_returns", [
        {"return_id": f"R{i}", "order_id": i, "return_date": D(2020, m, 1), "return_reason": r, "refund_amount": a}
        for i, m, r, a in [(1, 1, "Wrong size", 6.0), (5, 3, "wrong_size ", 6.0), (6, 1, "DEFECTIVE", 7.0), (7, 1, "changed_mind", 50.0),
                           (8, 1, "not_as_described", None), (9, 1, None, 3.0)]])
    snapshot = lambda p, m, stock, sold, out=0: {"product_id": p, "snapshot_date": D(2020, m, 28), "stock_on_hand": stock, "units_sold": sold, "stockout_days": out}
    inventory = make(spark, "inventory", [snapshot(1, 1, 5, 20, 10), snapshot(1, 2, 5, 20), snapshot(2, 1, 9, 0), snapshot(2, 2, 8, 0), snapshot(3, 2, 1, 1)])
    return size_initiatives(orders, lines, products, payments, shipments, returns, inventory)


@pytest.mark.parametrize("name, affected, reach, impact", [
    ("better_size_advice", 2, 0.2, 12.0), ("supplier_quality_checks", 1, 0.1, 7.0), ("truer_product_pages", 1, 0.1, 0.0),
    ("fewer_cancellations", 1, 0.1, 60.0), ("payment_reminders", 1, 0.1, 24.0), ("price_floor", 1, 0.1, 4.0),
    ("no_stacked_promotions", 1, 0.1, 4.0), ("faster_delivery", 1, 0.1, 2.5),
    ("earlier_reorders", 1, 0.25, 50.0),  # 20 sold in 20 days, so 10 missed, at a margin of 5
    ("clear_idle_stock", 2, 0.5, 40.0),  # product 2 has 8 left at a cost of 5; product 4 has no stock
])
def test_losses(sized, name, affected, reach, impact):
    row = by(sized, "initiative")[name]
    assert (row.affected, row.reach, row.impact) == (affected, pytest.approx(reach), pytest.approx(impact))


def test_confidence_is_the_share_of_steady_months(sized):
    rows = by(sized, "initiative")
    assert rows["better_size_advice"].confidence == pytest.approx(2 / 3)  # January and March of three months
    assert rows["fewer_cancellations"].confidence == 1.0


def test_ranking_uses_the_callers_effort(sized):
    plain = by(rank_initiatives(sized), "initiative")
    assert sorted(r["rank"] for r in plain.values()) == list(range(1, 11))
    assert plain["fewer_cancellations"].impact_score == 10.0 and plain["clear_idle_stock"].reach_score == 10.0
    costly = by(rank_initiatives(sized, {"fewer_cancellations": 4.0}), "initiative")
    assert costly["fewer_cancellations"].score == pytest.approx(plain["fewer_cancellations"].score / 4, abs=0.01)
    with pytest.raises(ValueError):
        rank_initiatives(sized, {"price_floor": 0})
