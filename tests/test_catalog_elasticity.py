"""Elasticity of the whole catalog: exact lines worked out by hand, and held-out accuracy."""

from __future__ import annotations

import datetime as dt

import pytest

from builders import order, product, write_inputs
from pricewise import jobs

BEFORE, AFTER = dt.datetime(2024, 6, 1), dt.datetime(2025, 6, 1)


def sold(pid, prices_and_units, ts=BEFORE, times=2):
    return [order(f"{pid}-{ts.year}-{n}-{i}", pid, float(price), units, ts) for n in range(times) for i, (price, units) in enumerate(prices_and_units)]


def found(spark, tx, catalog):
    data = write_inputs(spark, {"transactions": tx, "product_metadata": catalog})
    return data, {r.product_id: (r.category, r.elasticity, r.elasticity_2024) for r in jobs.whole_catalog_elasticity(spark, data).collect()}


def test_products_without_price_changes_borrow_from_the_others(spark):
    # Around a price of 20: A sells 15 and 5 units (slope -2), B 25 and 15 (slope -1).
    tx = sold("A", [(15, 15), (25, 5)]) + sold("B", [(15, 25), (25, 15)]) + sold("same", [(9, 1), (9, 4)]) + sold("once", [(7, 3)], times=1)
    tx += sold("other", [(3, 2)], times=1) + sold("new", [(5, 1)], AFTER) + sold("undated", [(5, 1)], times=1)
    tx[-1] = (*tx[-1][:5], None, tx[-1][6])
    catalog = [product(p) for p in ("A", "B", "same", "once", "new", "undated", "unsold")] + [product("other", "Shake")]
    assert found(spark, tx, catalog)[1] == {
        "A": ("Protein Bar", -2.0, -2.0), "B": ("Protein Bar", -1.0, -1.0), "same": ("Protein Bar", -1.5, -1.5),
        "once": ("Protein Bar", -1.5, -1.5), "other": ("Shake", -1.5, -1.5), "new": ("Protein Bar", -1.5, None),
        "undated": ("Protein Bar", -1.5, None)}


def test_later_orders_leave_the_earlier_estimate_alone(spark):
    data, rows = found(spark, sold("A", [(15, 15), (25, 5)]) + sold("A", [(15, 10), (25, 10)], AFTER), [product("A")])
    assert rows["A"][2] == -2.0 < rows["A"][1] < 0
    # 2025 sold 10 each; -2 expects 15 and 5, fixed demand 10.
    assert {r.products: (r.orders, r.catalog_error, r.banded_error) for r in jobs.whole_catalog_errors(spark, data).collect()} == {
        "all": (4, 25.0, 0.0), "without banded estimate": (4, 25.0, 0.0)}


def test_nothing_varies_or_nothing_sold(spark):
    assert found(spark, sold("A", [(15, 15)]), [product("A")])[1] == {"A": ("Protein Bar", 0.0, 0.0)}
    data, rows = found(spark, [], [product("A")])
    assert rows == {} and jobs.whole_catalog_errors(spark, data).count() == 0


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_predicts_the_next_year_better_than_fixed_demand(spark, folder, request):
    errors = {r.products: r for r in jobs.whole_catalog_errors(spark, request.getfixturevalue(folder)).collect()}
    few = errors["without banded estimate"]
    assert few.orders >= 500 and few.catalog_error <= 0.95 * few.banded_error
    assert errors["all"].catalog_error <= 1.03 * errors["all"].banded_error
