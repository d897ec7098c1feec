"""Price indices and repurchases, by values worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from builders import order, product, write_inputs
from pricewise import jobs


def at(month, day=1, year=2024):
    return dt.datetime(year, month, day)


def test_indices_follow_items_priced_in_both_months(spark):
    tx = [order("1", "A", 10.0, 1, at(1)), order("2", "A", 30.0, 9, at(1, 31)), order("3", "A", 40.0, 1, at(2)),
          order("4", "B", 1.0, 1, at(2)), order("5", "A", 10.0, 1, at(3)), order("6", "B", 1.0, 1, at(3)),
          order("7", "A", 99.0, 1, at(5)), order("8", "unknown", 5.0, 1, at(7)), order("9", "A", 5.0, 1, None)]
    seen = [("S", 2.0, at(2)), ("S", 4.0, at(2)), ("S", 6.0, at(3)), ("S", float("inf"), at(3)), ("S", float("nan"), at(3)),
            ("S", 0.0, at(3)), ("S", 7.0, None), ("T", 1.0, at(12)), ("T", 3.0, at(1, year=2025))]
    data = write_inputs(spark, {"transactions": tx, "product_metadata": [product("A"), product("B")], "competitor_pricing": seen})
    # A: 20, 40, 10, then a gap. In March A falls to a quarter and B stays, so the index halves.
    expected = [(at(1), 0, 100, 0, 100), (at(2), 1, 200, 0, 100), (at(3), 2, 100, 1, 200), (at(5), 0, 100, 0, 200),
                (at(12), 0, 100, 0, 200), (at(1, year=2025), 0, 100, 1, 600)]
    found = jobs.price_index_vs_market(spark, data).collect()
    assert [(r.month, r.own_items, r.market_items) for r in found] == [(m.date(), own, market) for m, own, _, market, _ in expected]
    assert [x for r in found for x in (r.own_index, r.market_index)] == pytest.approx([x for e in expected for x in (e[2], e[4])])


def test_repurchases_after_dearer_and_cheaper_purchases(spark):
    day = dt.timedelta(days=1)
    start, last = at(1), at(1) + 300 * day
    tx = [order("1", "A", 10.0, 1, start), order("2", "A", 11.0, 1, start + 10 * day), order("3", "A", 11.0, 1, start + 100 * day),
          order("4", "A", 5.0, 1, start + 191 * day), order("5", "A", 5.0, 1, start + 210 * day, user="U2"),
          order("6", "A", 6.0, 1, start + 210 * day, user="U2"), order("6", "A", 6.0, 1, start + 210 * day, user="U2"),
          order("7", "A", 1.0, 1, last, user="U3"), order("8", "A", 2.0, 1, last, user=None), order("9", "A", 2.0, 1, None)]
    data = write_inputs(spark, {"transactions": tx, "product_metadata": [product("A")]})
    # U1 pays 10% more and returns after 90 days, pays the same and returns after 91, pays half and stays away.
    # U2 pays 20% more for a second order at the same time, just 90 days before the last one.
    found = {r.price_move: (r.cases, r.repurchased, r.repurchase_rate) for r in jobs.repurchase_after_price_change(spark, data).collect()}
    assert sorted(found.values()) == [(1, 0, 0.0), (1, 0, 0.0), (2, 1, 0.5)] and len(found) == 3


def test_no_rows_without_orders(spark):
    data = write_inputs(spark, {"product_metadata": [product("A")]})
    assert jobs.price_index_vs_market(spark, data).count() == 0 == jobs.repurchase_after_price_change(spark, data).count()
