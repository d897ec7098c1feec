"""Hand-made inputs with answers derived by hand from the job's rules."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from builders import T0, order, product, write_inputs
from pricewise import jobs
from pricewise.config import PricingConfig
from pricewise.operators import cleaning, rules
from pricewise.operators.signals import market_quartiles

DAY = dt.timedelta(days=1)


def rows(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]


def test_invalid_earliest_row_drops_the_order(spark):
    folder = write_inputs(spark, {"transactions": [
        order("O1", "P1", -5.0, 1, T0), order("O1", "P1", 10.0, 1, T0 + DAY)]})
    assert jobs.clean_transactions(spark, folder).count() == 0
    assert rows(jobs.dedup_orders(spark, folder), "order_id", "price") == [("O1", -5.0)]


def test_null_timestamp_ranks_last_and_null_ids_are_one_order(spark):
    folder = write_inputs(spark, {"transactions": [
        order("O1", "P1", 7.0, 1, None), order("O1", "P1", 9.0, 1, T0),
        order(None, "P1", 3.0, 1, T0 + DAY), order(None, "P1", 4.0, 1, T0)]})
    got = sorted(rows(jobs.dedup_orders(spark, folder), "order_id", "price"), key=lambda r: (r[0] is None, r))
    assert got == [("O1", 9.0), (None, 4.0)]


def test_ties_on_time_break_by_product_then_price(spark):
    folder = write_inputs(spark, {"transactions": [
        order("O1", "P2", 1.0, 1, T0), order("O1", "P1", 9.0, 1, T0), order("O1", "P1", 8.0, 2, T0)]})
    assert rows(jobs.dedup_orders(spark, folder), "product_id", "price") == [("P1", 8.0)]


def test_price_bounds(spark):
    folder = write_inputs(spark, {"transactions": [
        order(f"O{i}", "P1", p, 1) for i, p in enumerate([0.0, 0.01, 4999.99, 5000.0, None])]})
    assert sorted(r[0] for r in rows(jobs.filter_valid_orders(spark, folder), "price")) == [0.01, 4999.99]


def test_revenue_rounds_the_binary_value(spark):
    folder = write_inputs(spark, {"transactions": [order("O1", "P1", 1.005, 1), order("O2", "P1", 0.285, 1),
                                                   order("O3", "P1", 2.675, 3)]})
    got = dict(rows(jobs.clean_transactions(spark, folder), "order_id", "revenue"))
    assert got == {"O1": 1.0, "O2": 0.28, "O3": 8.02}  # 2.675 * 3 is 8.02499...9 in binary


def test_categories_and_claims(spark):
    folder = write_inputs(spark, {"product_metadata": [
        product("P1", "Proten Shake", "HIGH PROTEIN"), product("P2", "Protein bar ", "highprotein"),
        product("P3", None, None), product("P4", " ", "Plant-Based, low sugar"),
        product("P5", " Supplement ", "x"), product("P6", "Travel\t", "sugar free")]})
    got = {r.product_id: (r.category, r.is_high_protein, r.is_plant_based, r.is_low_sugar)
           for r in jobs.clean_product_metadata(spark, folder).collect()}
    assert got == {"P1": ("Protein Shake", 1, 0, 0), "P2": ("Protein bar", 0, 0, 0),
                   "P3": ("Unknown", 0, 0, 0), "P4": ("", 0, 1, 1), "P5": ("Supplement", 0, 0, 0),
                   "P6": ("Travel\t", 0, 0, 0)}


def test_tiers_and_join_multiplicity(spark):
    folder = write_inputs(spark, {
        "transactions": [order("O1", "P1", 10.0, 1, user="U1"), order("O2", "P1", 10.0, 1, user="U2"),
                         order("O3", "P1", 10.0, 1, user="U1"), order("O4", "PX", 10.0, 1)],
        "product_metadata": [product("P1")],
        "consumer_insights": [("U1", "Athlete", "Low"), ("U1", "Athlete ", "Low")],
        "geography_occasion": [("O1", "A", " Tier 2", "Gym"), ("O2", "B", "tier 1", None),
                               ("O3", "C", None, "Gym")],
    })
    got = sorted(rows(jobs.build_master_view(spark, folder), "order_id", "persona", "tier_rank"),
                 key=lambda r: (r[0], str(r[1])))
    # U1 has two profiles, so O1 and O3 appear twice; O4's product is unknown.
    assert got == [("O1", "Athlete", 2), ("O1", "Athlete", 2), ("O2", None, 99),
                   ("O3", "Athlete", 99), ("O3", "Athlete", 99)]


def _orders_at(prices_quantities, pid="P1", start=0):
    out, i = [], start
    for price, qty, n in prices_quantities:
        for _ in range(n):
            out.append(order(f"O{i:05d}", pid, price, qty, T0 + dt.timedelta(minutes=i)))
            i += 1
    return out


def test_unit_elasticity_end_to_end(spark):
    tx = _orders_at([(10.0, 8, 5), (20.0, 4, 5), (40.0, 2, 5), (80.0, 1, 5)])
    folder = write_inputs(spark, {"transactions": tx, "product_metadata": [product("P1")],
                                  "competitor_pricing": [("C1", 20.0, T0), ("C2", 40.0, T0)]})
    model = jobs.fit_product_elasticity(spark, folder).collect()
    assert [(r.elasticity, r.estimation_confidence, r.avg_price, r.total_revenue, r.total_units)
            for r in model] == [(-1.0, 15, 37.5, 1600.0, 75)]
    rec = jobs.price_recommendations(spark, folder).collect()[0]
    assert rec.demand_cliff_price == 20.0
    assert rec.recommended_price == 37.5
    assert rec.revenue_impact == 1212.5
    assert rec.action == "MAINTAIN"
    assert rec.risk_level == "MEDIUM — approaching demand cliff"


def test_too_few_orders_gives_no_estimate(spark):
    prices = [(10.0 + i, 1 + i % 3, 1) for i in range(17)]
    folder = write_inputs(spark, {"transactions": _orders_at(prices), "product_metadata": [product("P1")]})
    assert jobs.fit_product_elasticity(spark, folder).count() == 0
    missing = jobs.missing_estimate_products(spark, folder).collect()
    assert [(m.master_rows, m.distinct_prices) for m in missing] == [(17, 17)]
    prices = [(10.0 + i, 1 + i % 3, 1) for i in range(18)]
    folder = write_inputs(spark, {"transactions": _orders_at(prices), "product_metadata": [product("P1")]})
    model = jobs.fit_product_elasticity(spark, folder).collect()
    assert [r.estimation_confidence for r in model] == [5]


def test_constant_price_has_no_model_row_and_defaults_to_zero(spark):
    folder = write_inputs(spark, {"transactions": _orders_at([(19.99, 2, 23)]), "product_metadata": [product("P1")]})
    assert jobs.fit_product_elasticity(spark, folder).count() == 0
    assert [r.elasticity for r in jobs.price_recommendations(spark, folder).collect()] == [0.0]


def test_step_and_final_clamps(spark):
    tx = _orders_at([(10.00, 1, 5), (10.01, 2, 5), (10.02, 1, 5), (10.03, 2, 5)])
    folder = write_inputs(spark, {"transactions": tx, "product_metadata": [product("P1")]})
    steps = sorted(rows(jobs.step_elasticity(spark, folder), "price_band", "step_elasticity"))
    assert steps == [(1, 4.0), (2, -4.0), (3, 4.0)]
    assert [r.elasticity for r in jobs.fit_product_elasticity(spark, folder).collect()] == [1.3333]
    tx = _orders_at([(10.00, 8, 5), (10.01, 4, 5), (10.02, 2, 5), (10.03, 1, 5)])
    folder = write_inputs(spark, {"transactions": tx, "product_metadata": [product("P1")]})
    assert [r.elasticity for r in jobs.fit_product_elasticity(spark, folder).collect()] == [-3.0]


def test_equal_prices_straddle_bands_by_order_id(spark):
    # 10 orders at one price then 10 at a higher one: the 5/5/5/5 cut splits each
    # price group by order id; band 1 holds the five smallest ids.
    tx = _orders_at([(5.0, 1, 10), (6.0, 3, 10)])
    folder = write_inputs(spark, {"transactions": tx, "product_metadata": [product("P1")]})
    bands = {r.order_id: r.price_band for r in jobs.price_bands(spark, folder).collect()}
    assert [bands[f"O{i:05d}"] for i in range(20)] == [1] * 5 + [2] * 5 + [3] * 5 + [4] * 5


def test_cliff_threshold_and_gaps(spark):
    tx = _orders_at([(10.0, 33, 3), (20.0, 25, 3), (30.0, 18, 3)])  # 99, 75, 54 units
    folder = write_inputs(spark, {"transactions": tx, "product_metadata": [product("P1")]})
    changes = sorted(rows(jobs.band_volume_change(spark, folder), "price_band", "change_pct"))
    assert changes[0] == (10.0, None)
    assert rows(jobs.demand_cliff(spark, folder), "cliff_price") == [(30.0,)]
    tx = _orders_at([(10.0, 25, 4), (20.0, 25, 3), (30.0, 25, 3)])  # 100 -> 75 is exactly -25%
    folder = write_inputs(spark, {"transactions": tx, "product_metadata": [product("P1")]})
    assert jobs.demand_cliff(spark, folder).count() == 0
    tx = _orders_at([(10.0, 33, 3), (20.0, 1, 2), (50.0, 20, 3)])  # the sparse band is skipped
    folder = write_inputs(spark, {"transactions": tx, "product_metadata": [product("P1")]})
    assert rows(jobs.demand_cliff(spark, folder), "cliff_price") == [(50.0,)]


@pytest.mark.parametrize("tier1,other,points", [(40.0, 60.0, 0), (41.0, 59.0, 2)])
def test_tier1_share(spark, tier1, other, points):
    tx = [order("O1", "P1", tier1, 1), order("O2", "P1", other, 1), order("O3", "P1", 10.0, 1)]
    geo = [("O1", "S", "Tier 1", None), ("O2", "S", "Tier 2", None)]
    folder = write_inputs(spark, {"transactions": tx, "product_metadata": [product("P1")],
                                  "geography_occasion": geo})
    # O3 has no geography row, so it does not count.
    assert rows(jobs.geo_bonus(spark, folder), "geo_bonus_pp") == [(points,)]


def test_discrete_quartile_and_empty_market(spark):
    means = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,)], "avg_comp_price double")
    assert [tuple(r) for r in market_quartiles(means).collect()] == [(1.0, 3.0)]
    empty = spark.createDataFrame([], "avg_comp_price double")
    assert [tuple(r) for r in market_quartiles(empty).collect()] == [(None, None)]
    folder = write_inputs(spark, {"transactions": [order("O1", "P1", 10.0, 1)],
                                  "product_metadata": [product("P1")],
                                  "competitor_pricing": [("C1", None, T0), ("C1", 0.0, T0)]})
    assert rows(jobs.competitor_bonus(spark, folder), "comp_bonus_pp") == [(0,)]
    assert rows(jobs.competitor_benchmark(spark, folder), "market_avg_price") == [(None,)]


def test_clamp_and_floor(spark):
    signals = spark.createDataFrame(
        [("P1", 100.0, 50, 0.0, 200.0, 0, 0, 0)],
        "product_id string, current_price double, current_units bigint, elasticity double, "
        "cliff_price double, trend_bonus_pp int, geo_bonus_pp int, comp_bonus_pp int")
    cfg = PricingConfig(base_points=(-30.0, -30.0, -30.0, -30.0))
    out = rules.recommended_price(rules.price_adjustment(signals, cfg), cfg).collect()[0]
    assert (out.raw_adj_pp, out.total_adj_pp, out.recommended_price) == (-30.0, -20.0, 80.0)


def test_action_and_risk_boundaries(spark):
    df = spark.createDataFrame([(8.0,), (2.0,), (-2.0,), (-8.0,), (8.01,)], "price_change_pct double")
    got = [r[0] for r in df.select(rules.pricing_action(F.col("price_change_pct"))).collect()]
    assert got == ["SLIGHT RAISE", "MAINTAIN", "SLIGHT REDUCE", "REDUCE PRICE", "RAISE PRICE"]
    risk = spark.createDataFrame(
        [(2.0, -0.06, 50.0, 100.0), (2.01, -0.06, 50.0, 100.0), (3.0, -0.05, 96.0, 100.0), (0.1, 0.0, 10.0, 100.0)],
        "elasticity double, pct_price_change double, recommended_price double, cliff_price double")
    got = [r[0] for r in risk.select(rules.risk_level()).collect()]
    assert got == ["MEDIUM — review after 2 weeks", "HIGH — monitor weekly",
                   "MEDIUM — approaching demand cliff", "LOW — safe to implement"]


def test_dedup_then_validate_order_is_kept_by_cleaning_module(spark):
    tx = spark.createDataFrame([order("O1", "P1", 10.0, 1, T0 + DAY), order("O1", "P1", 0.0, 1, T0)],
                               "order_id string, user_id string, product_id string, price double, "
                               "quantity bigint, timestamp timestamp_ntz, channel string")
    assert cleaning.clean_transactions(tx).count() == 0
    assert cleaning.filter_valid_orders(tx).count() == 1


def test_rules_on_one_product_by_hand(spark):
    # -6 base (|e| = 3) + 3 trend - 2 competitor = -5 points: 105.54 * 0.95 = 100.263 -> 100.26;
    # d = -0.0500284, units 2015 * (1 + 3 * 0.0500284) = 2317.4 -> 2317; |d| > 0.05 and |e| > 2.
    signals = spark.createDataFrame(
        [("P1", 105.54, 100000.0, 2015, -3.0, 500.0, 3, 0, -2)],
        "product_id string, current_price double, current_revenue double, current_units bigint, "
        "elasticity double, cliff_price double, trend_bonus_pp int, geo_bonus_pp int, comp_bonus_pp int")
    r = rules.apply_rules(signals).collect()[0]
    assert (r.total_adj_pp, r.recommended_price, r.expected_units) == (-5.0, 100.26, 2317.0)
    assert (r.price_change_pct, r.action, r.risk_level) == (-5.0, "SLIGHT REDUCE", "HIGH — monitor weekly")
    assert r.pct_price_change == -0.050028


def test_repeated_catalog_product_fails_the_trend_lookup(spark):
    # The catalog promises one row per product id; a repeat would multiply the
    # product's orders and make its trend lookup ambiguous, so the job stops.
    folder = write_inputs(spark, {"transactions": [order("O1", "P1", 10.0, 1)],
                                  "product_metadata": [product("P1", "Bar", "vegan"), product("P1", "Shake")]})
    with pytest.raises(Exception, match="product_id repeats in the catalog"):
        jobs.trend_bonus(spark, folder).collect()
