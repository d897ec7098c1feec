"""Reports over a handful of orders, with every expected value worked out by hand."""

from __future__ import annotations

import pytest

from builders import T0, order, product, write_inputs
from pricewise import jobs
from pricewise.functions import round_exact_cents, utrim
from pricewise.sources.raw import SchemaMismatch, read_raw_table
from pricewise.streaming.orders import table_stream


@pytest.fixture(scope="module")
def folder(spark):
    return write_inputs(spark, {
        "transactions": [
            order("O1", "P1", 10.0, 2, user="U1"), order("O2", "P1", 12.0, 1, user="U2"), order("O3", "P2", 5.0, 4, user="U1"),
            order("O4", "P2", 7.0, 1, user="U9"), order("O5", "PX", 7.0, 1), order("O6", "P1", -7.0, 1)],
        "product_metadata": [product("P1", "Protein Bar "), product("P2", None)],
        "consumer_insights": [("U1", "Foodie", "High"), ("U2", None, "Low"), ("U3", "Foodie", "Low"), ("U3", "Foodie", "Low")],
        "geography_occasion": [("O1", "Ohio", "Tier 1", "Gift"), ("O2", "Ohio", "Tier 2", "Gift"),
                               ("O3", "Iowa", "Tier 1", "Snack"), ("O77", "Iowa", "Tier 1", "Snack")],
        "competitor_pricing": [("C1", 10.0, T0), ("C1", 20.0, T0), ("C1", None, T0), ("C2", 30.0, T0), ("C2", 0.0, T0)]})


EXPECTED = {
    "category_performance": [("Protein Bar", 2, 32.0, 11.0), ("Unknown", 2, 27.0, 6.0)],
    "persona_spend": [("Foodie", 1, 40.0, 7.5), ("unclassified", 1, 12.0, 12.0)],
    "top_states": [("Iowa", 1, 1, 20.0), ("Ohio", 1, 1, 20.0), ("Ohio", 2, 1, 12.0)],
    "occasion_volume": [("Gift", 3, 32.0), ("Snack", 4, 20.0)],
    "competitor_benchmark": [("Protein Bar", 11.0, 22.5), ("Unknown", 6.0, 22.5)],
    "current_metrics": [("P1", "Protein Bar", "Single", 11.0, 32.0, 3), ("P2", "Unknown", "Single", 6.0, 27.0, 5)],
    "product_totals": [("P1", 11.0, 32.0, 3), ("P2", 6.0, 27.0, 5)],
    "competitor_sku_stats": [("C1", 3, 2, 15.0, 10.0, 20.0, T0, T0), ("C2", 2, 1, 30.0, 30.0, 30.0, T0, T0)],
    "repeated_dimension_keys": [("consumer_insights", "U3", 2, 1)],
    "unmatched_dimension_keys": [("consumer_insights", 1), ("geography_occasion", 1)],
    "order_rejection_report": [("duplicate_order", 0), ("invalid_price_or_quantity", 1), ("unknown_product", 1), ("kept", 4)],
    "market_quartiles": [(15.0, 30.0)],
    "stream_competitor_market": [(2, 22.5, 15.0, 30.0)],
    "master_row_check": [(4, 2)],
}


@pytest.mark.parametrize("name", EXPECTED)
def test_report(spark, folder, name):
    found = [tuple(r) for r in getattr(jobs, name)(spark, folder).collect()]
    assert sorted(found) == sorted(EXPECTED[name])


def test_rejected_orders_have_their_reasons(spark, folder):
    assert {(r.order_id, r.reason) for r in jobs.rejected_orders(spark, folder).collect()} == {
        ("O5", "unknown_product"), ("O6", "invalid_price_or_quantity")}


def test_cents_follow_the_binary_value(spark):
    # 17.005 and 1.005 are stored just below the half, 0.125 and 2.675 * 200 on or above it.
    cases = {17.005: 17.0, 1.005: 1.0, 0.125: 0.13, 0.375: 0.38, -0.125: -0.13, 3.0: 3.0, 4999.994999: 4999.99, 0.0: 0.0}
    df = spark.createDataFrame([(v,) for v in cases] + [(None,)], "v double")
    assert {r.v: r.c for r in df.select("v", round_exact_cents("v").alias("c")).collect()} == cases | {None: None}


def test_trimming_stops_at_line_breaks(spark):
    df = spark.createDataFrame([("  Gym \n",), (" Gym　",)], "t string").select(utrim("t").alias("t"))
    assert [r.t for r in df.collect()] == ["Gym \n", "Gym"]


def test_a_folder_named_by_a_uri_streams_and_shows_new_rows(spark, folder):
    uri = f"file://{folder}"
    stream = table_stream(spark, uri, "transactions")
    query = stream.writeStream.format("memory").queryName("by_uri").trigger(availableNow=True).start()
    query.awaitTermination()
    assert spark.table("by_uri").count() == 6
    grown = write_inputs(spark, {"transactions": [order("O1", "P1", 10.0, 2)], "product_metadata": [product("P1")]})
    assert jobs.master_row_check(spark, f"file://{grown}").first()[0] == 1
    spark.createDataFrame([order("O9", "P1", 11.0, 1)], spark.read.parquet(f"{grown}/transactions.parquet").schema) \
        .write.mode("append").parquet(f"{grown}/transactions.parquet")
    assert jobs.master_row_check(spark, f"file://{grown}").first()[0] == 2


def test_csv_columns_are_found_by_name(spark, tmp_path):
    (tmp_path / "consumer_insights.csv").write_text("user_id,income_bracket,persona\nU1,High,Foodie\n")
    assert [tuple(r) for r in read_raw_table(spark, str(tmp_path), "consumer_insights", "csv").collect()] == [("U1", "Foodie", "High")]
    (tmp_path / "consumer_insights.csv").write_text("user_id,income\nU1,High\n")
    with pytest.raises(SchemaMismatch, match="missing column persona"):
        read_raw_table(spark, str(tmp_path), "consumer_insights", "csv")
    (tmp_path / "competitor_pricing.csv").write_text("price,competitor_product_id,timestamp\ncheap,S1,\n")
    with pytest.raises(Exception, match="price can't be cheap"):
        read_raw_table(spark, str(tmp_path), "competitor_pricing", "csv").collect()
    (tmp_path / "consumer_insights.csv").write_text('user_id,persona,income_bracket\nU1,"Food\nie",High\n')
    assert [tuple(r) for r in read_raw_table(spark, str(tmp_path), "consumer_insights", "csv").collect()] == [("U1", "Food\nie", "High")]
