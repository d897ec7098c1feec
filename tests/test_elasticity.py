"""The elasticity model against a plain sort of each product's orders."""

from __future__ import annotations

import math
import random

import pytest

from pricewise.operators import elasticity


@pytest.fixture(scope="module")
def orders() -> list[tuple]:
    """Products with many orders at few prices, with distinct prices, and with one to six orders."""
    rng = random.Random(3)
    rows = []
    for product, n, prices in (("hot", 900, 7), ("spread", 120, 10_000), ("flat", 30, 1), ("six", 6, 3), ("one", 1, 1)):
        for _ in range(n):
            price = 1 + rng.randrange(prices) / 4
            rows.append((product, "Bar", f"{product}-{len(rows) * 7919 % 10_007:05d}", price, 1 + rng.randrange(20)))
    return rows


@pytest.fixture(scope="module")
def master(spark, orders):
    return spark.createDataFrame(orders, "product_id string, category string, order_id string, price double, quantity long")


def banded(orders: list[tuple]) -> dict[str, list[list[tuple]]]:
    """(price, order id, quantity) of each product's trimmed orders in four bands."""
    found = {}
    for product in {row[0] for row in orders}:
        rows = sorted((price, order, units) for p, _, order, price, units in orders if p == product)
        low, high = (rows[max(1, math.ceil(len(rows) * p / 100)) - 1][0] for p in (5, 95))
        rows = [row for row in rows if low <= row[0] <= high]
        size, more = divmod(len(rows), 4)
        ends = [b * size + min(b, more) for b in range(5)]
        found[product] = [rows[a:b] for a, b in zip(ends, ends[1:])]
    return found


def test_every_order_gets_the_band_of_its_place(master, orders):
    want = sorted((order, number) for bands in banded(orders).values()
                  for number, band in enumerate(bands, 1) for _, order, _ in band)
    found = elasticity.price_bands(elasticity.trim_price_outliers(master))
    assert sorted((r.order_id, r.price_band) for r in found.collect()) == want


def test_band_statistics_and_model(master, orders):
    stats, model = {}, {}
    for product, bands in banded(orders).items():
        full = {n: band for n, band in enumerate(bands, 1) if len(band) >= 5}
        steps = []
        for n, band in full.items():
            mean, units = sum(row[0] for row in band) / len(band), sum(row[2] for row in band)
            stats[product, n] = (pytest.approx(mean), units, len(band))
            if n - 1 in full:
                before = full[n - 1]
                if before[0][0] != band[-1][0]:
                    earlier = sum(row[0] for row in before) / len(before)
                    change = math.log(units / sum(row[2] for row in before))
                    steps.append((max(-4, min(4, change / math.log(mean / earlier))), min(len(band), len(before))))
        if steps:
            mean = sum(step * weight for step, weight in steps) / sum(weight for _, weight in steps)
            model[product] = pytest.approx(max(-3, min(3, mean)), abs=1e-4)
    found = elasticity.band_stats(elasticity.banded_cells(master)).collect()
    assert {(r.product_id, r.price_band): (r.band_price, r.band_qty, r.band_orders) for r in found} == stats
    fitted = elasticity.fit_elasticity(master).collect()
    assert {r.product_id: r.elasticity for r in fitted} == model
    assert {"hot", "spread"} == set(model)


def test_a_hot_product_is_split_over_tasks(spark):
    """With broadcasts off, adaptive execution splits the join that trims the orders."""
    rows = spark.range(200_000, numPartitions=8).selectExpr(
        "if(id % 10 < 8, 'hot', concat('p', id % 1000)) as product_id", "'Bar' as category",
        "uuid() as order_id", "cast(id % 97 as double) as price", "1L as quantity")
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100KB",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50KB"}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        trimmed = elasticity.trim_price_outliers(rows)
        trimmed.collect()
        assert "skew=true" in trimmed._jdf.queryExecution().executedPlan().toString()
    finally:
        for key in settings:
            spark.conf.unset(key)


@pytest.mark.parametrize("most", [100, 0])
def test_only_orders_at_wanted_prices_are_shuffled(spark, master, orders, most):
    prices = spark.createDataFrame([("hot", 1.25, "a"), ("flat", 1.0, "b"), ("six", 99.0, "c")], "product_id string, price double, name string")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        found = elasticity._orders_at(master, prices, ["product_id", "price"], most)
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert ("BroadcastHashJoin" in plan and "LeftSemi" in plan) == (most > 0)
        assert sorted((r.order_id, r.name) for r in found.collect()) == sorted(
            (row[2], {"hot": "a", "flat": "b"}[row[0]]) for row in orders if (row[0], row[3]) in {("hot", 1.25), ("flat", 1.0)})
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
