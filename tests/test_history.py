"""Comparing years and recorded runs, by values worked out by hand."""

from __future__ import annotations

import datetime as dt

from builders import order, product, write_inputs
from pricewise import jobs
from pricewise.operators import history, insights
from pricewise.plans.history import RunHistory
from pricewise.plans.run import PricingRun

OLD, NEW = dt.datetime(2024, 12, 31, 23, 59, 59, 999999), dt.datetime(2025, 1, 1)


def rows(pid, prices, quantity, ts):
    return [order(f"{pid}-{ts.year}-{i}", pid, price, quantity, ts) for i, price in enumerate(prices)]


def test_revenue_bridge(spark):
    tx = (rows("A", [10.0, 10.0], 2, OLD) + rows("A", [12.0], 5, NEW) + rows("B", [7.0], 1, OLD) + rows("C", [3.0], 4, NEW)
          + rows("D", [1.0], 1, OLD) + [order("x", "A", 99.0, 9, None), order("y", "A", 99.0, 9, dt.datetime(2026, 1, 1))])
    data = write_inputs(spark, {"transactions": tx, "product_metadata": [
        product("A"), product("B"), product("C"), product("D", "Shake"), product("E", "Unsold")]})
    # A: 40 from 4 units at 10, then 60 from 5 units at 12.
    assert sorted(tuple(r) for r in jobs.revenue_bridge(spark, data).collect()) == [
        ("Protein Bar", 47.0, 72.0, 10.0, 10.0, 12.0, -7.0), ("Shake", 1.0, 0.0, 0.0, 0.0, 0.0, -1.0)]


def test_backtest_fits_the_earlier_year_only(spark):
    # Ten orders at each price; three times the units at half the price.
    earlier = [r for price, units in ((10.0, 6), (10.5, 6), (20.0, 2), (21.0, 2)) for r in rows(f"A{price}", [price] * 10, units, OLD)]
    earlier = [(oid, user, "A", *rest) for oid, user, _, *rest in earlier]
    later = rows("A", [12.0, 13.0], 50, NEW) + rows("N", [5.0], 1, NEW)
    catalog = [product("A"), product("N")]
    found = jobs.demand_backtest(spark, write_inputs(spark, {"transactions": earlier + later, "product_metadata": catalog})).collect()
    alone = PricingRun(spark, write_inputs(spark, {"transactions": earlier, "product_metadata": catalog})).model.collect()
    assert len(found) == len(alone) == 1 and found[0].elasticity == alone[0].elasticity < 0
    row = found[0]
    # Mean of 10, 10.5, 20 and 21 is 15.375, which rounds to 15.38.
    assert (row.price_before, row.price_after, row.units_before, row.units_after) == (15.38, 12.5, 160, 100)
    assert row.projected_units == round(160 * (1 + row.elasticity * (12.5 - 15.38) / 15.38))
    assert row.error_pct == row.projected_units - 100
    errors = history.backtest_errors(spark.createDataFrame(found)).first()
    assert tuple(errors) == (1, abs(row.error_pct), 60.0)


def test_later_sessions_compare_recorded_runs(spark):
    cut = dt.datetime(2025, 10, 1)
    tx = rows("A", [10.0], 1, OLD) + rows("B", [10.0], 1, OLD) + rows("B", [30.0], 1, cut) + rows("C", [5.0], 1, cut) + [order("n", "A", 10.0, 1, None)]
    data = write_inputs(spark, {"transactions": tx, "product_metadata": [product(p) for p in "ABC"]})
    found = {r.product_id: r for r in jobs.recommendation_changes(spark, data).collect()}
    assert {p: r.status for p, r in found.items()} == {"A": "unchanged", "B": "changed", "C": "new"}
    assert found["C"].old_price is None is found["C"].price_diff and found["C"].old_action is None
    assert found["B"].price_diff == round(found["B"].new_price - found["B"].old_price, 2) > 0
    later = RunHistory(spark, data)
    earlier, current = later.versions()
    assert [(r.data_until, r.products) for r in later.runs().orderBy("version").collect()] == [(cut, 2), (None, 3)]
    assert {r.status for r in later.changes(current, current).collect()} == {"unchanged"}
    assert later.model(earlier).count() == 0


def test_channels(spark):
    tx = [order("1", "A", 2.0, 1, channel=" Online"), order("2", "A", 3.0, 2, channel="online "), order("3", "A", 1.0, 1, channel=None),
          order("4", "A", 1.0, 1, channel=" "), order("5", "A", 1.0, 3, channel="on line")]
    data = write_inputs(spark, {"transactions": tx, "product_metadata": [product("A")]})
    assert [tuple(r) for r in jobs.channel_mix_report(spark, data).collect()] == [
        ("online", 2, 3, 8.0), ("on line", 1, 3, 3.0), ("", 1, 1, 1.0), (None, 1, 1, 1.0)]


def test_the_market_mean_keeps_half_cents(spark):
    """Three means of 1.12, 1.12 and 1.13 with one of 1.13 are 1.125 on average."""
    means = spark.createDataFrame([(f"s{i}", mean) for i, mean in enumerate([3.37 / 3] * 3 + [1.13])], "sku string, avg_comp_price double")
    master = spark.createDataFrame([("Bar", 1.0)], "category string, price double")
    assert insights.competitor_benchmark(master, means).first().market_avg_price == 1.13


def test_one_csv_file_is_replaced_by_a_rerun(spark, tmp_path):
    def delivered(folder, price):
        # Made-up rows: columns in another order, padding, a quoted line break and an empty category.
        (folder / "transactions.csv").write_text("channel,price,quantity,timestamp,order_id,user_id,product_id\n"
                                                 f"web,{price},2,2024-05-01 10:00:00.000001,O1,U1,P1\nweb,3.5,1,,O2,,P2\n")
        (folder / "product_metadata.csv").write_text('category,product_id,claims,ingredient_tags,pack_size\n" Bar\nnew",P1,,,\n"",P2,,,Single\n')
        (folder / "consumer_insights.csv").write_text("user_id,persona,income_bracket\n")
        (folder / "geography_occasion.csv").write_text("order_id,state,city_tier,occasion\n")
        (folder / "competitor_pricing.csv").write_text("competitor_product_id,price,timestamp\n")

    inputs, output = tmp_path / "in", tmp_path / "out"
    inputs.mkdir()
    for price in (10.25, 12.0):
        delivered(inputs, price)
        found = {r.product_id: (r.category, r.pack_size, r.current_price) for r in jobs.csv_pricing_run(spark, str(inputs), str(output)).collect()}
        assert found == {"P1": ("Bar\nnew", None, price), "P2": ("Unknown", "Single", 3.5)}
        assert (output / "price_recommendations.csv").read_text().startswith("product_id,category,pack_size,current_price")
    assert {p.name for p in output.iterdir() if not p.name.startswith(".")} == {"price_recommendations.csv", "tables"}


def test_run_up_to_a_time_reads_the_joined_orders_of_the_whole_run(spark):
    cut = dt.datetime(2025, 10, 1)
    day = dt.timedelta(days=1)
    data = write_inputs(spark, {
        "transactions": [order("1", "A", 2.0, 1, cut - day), order("1", "A", 3.0, 1, cut + day), order("2", "A", -1.0, 1, cut - day),
                         order("2", "A", 4.0, 1, cut), order("3", "A", 5.0, 1, cut), order("4", "A", 6.0, 1, None),
                         order("4", "A", 7.0, 1, cut - day)],
        "product_metadata": [product("A")]})
    earlier, whole = PricingRun(spark, data, until=cut), PricingRun(spark, data)
    assert sorted((r.order_id, r.price) for r in earlier.master.collect()) == [("1", 2.0), ("4", 7.0)]
    assert sorted((r.order_id, r.price) for r in whole.master.collect()) == [("1", 2.0), ("3", 5.0), ("4", 7.0)]
    assert earlier.master.inputFiles() == whole.master.inputFiles()
