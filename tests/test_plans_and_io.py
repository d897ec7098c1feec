"""Plan shape (no Python UDFs, pushdown, no unbounded cross joins) and sources and sinks."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from pyspark.sql import functions as F

from builders import order, product, write_inputs
from pricewise import jobs, schemas
from pricewise.operators import cleaning
from pricewise.plans.run import PricingRun
from pricewise.sources.export import read_csv, write_csv
from pricewise.sources.raw import SchemaMismatch, read_raw_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["price_recommendations", "category_performance", "elasticity_by_category",
                                  "rejected_orders", "what_if_recommendations"])
def test_no_python_udfs_in_plans(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan


def test_filters_and_columns_reach_the_scan(spark, sf001):
    tx = read_raw_table(spark, sf001, "transactions")
    plan = _plan(cleaning.filter_valid_orders(tx).select("order_id", "price"))
    assert "PushedFilters: [IsNotNull(price), IsNotNull(quantity), GreaterThan(price,0.0)" in plan
    cats = _plan(jobs.category_performance(spark, sf001))
    assert "ReadSchema: struct<order_id:string,price:double,revenue:double,category:string>" in cats


def test_schema_mismatch_fails(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.createDataFrame([("O1", "1")], "order_id string, price string").write.parquet(
        os.path.join(folder, "transactions.parquet"))
    with pytest.raises(SchemaMismatch):
        read_raw_table(spark, folder, "transactions")


def test_ingest_counts_every_stored_row(spark):
    tx = [order("O1", "P1", 10.0, 1), order("O1", "P1", 10.0, 1), order("", " P1", 0.0, None)]
    folder = write_inputs(spark, {"transactions": tx, "product_metadata": [product("P1")]})
    got = {r.table_name: r.stored_rows for r in jobs.ingest_raw_tables(spark, folder).collect()}
    assert got == {"transactions": 3, "product_metadata": 1, "consumer_insights": 0,
                   "geography_occasion": 0, "competitor_pricing": 0}


def test_csv_round_trip_keeps_text_exactly(spark):
    # Made-up awkward text: padding, quotes, commas, the em dash, empty and null.
    rows = [("P1", "  Bar, \"big\" ", None), ("P2", "", "HIGH — monitor weekly"), ("P3", None, "x\ty"),
            ("P4", "two\nlines", "a"), ("product_id", "category", "risk_level")]
    df = spark.createDataFrame(rows, "product_id string, category string, risk_level string")
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "out")
    write_csv(df.orderBy("product_id"), path)
    back = read_csv(spark, path, df.schema).orderBy("product_id").collect()
    assert [tuple(r) for r in back] == rows


def test_export_files_joined_are_one_csv_with_one_header(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "out")
    numbers = spark.range(1000).select(F.col("id"), (F.col("id") / 8).alias("share"))
    write_csv(numbers.repartition(5).orderBy(F.desc("id")), path)
    files = sorted(f for f in os.listdir(path) if f.startswith("part-"))
    text = "".join(open(os.path.join(path, f), encoding="utf-8").read() for f in files)
    assert text.splitlines() == ["id,share"] + [f"{i},{i / 8}" for i in reversed(range(1000))]


def test_export_reads_back_the_recommendations(spark, sf001):
    exported = jobs.export_recommendations(spark, sf001)
    assert exported.schema == schemas.RECOMMENDATIONS
    assert [tuple(r) for r in exported.collect()] == [tuple(r) for r in jobs.price_recommendations(spark, sf001).collect()]


def test_rejections_account_for_every_raw_row(spark, odd_dir):
    report = {r.reason: r.rows for r in jobs.order_rejection_report(spark, odd_dir).collect()}
    raw = read_raw_table(spark, odd_dir, "transactions").count()
    assert sum(report.values()) == raw
    assert jobs.rejected_orders(spark, odd_dir).count() == raw - report["kept"]


@pytest.mark.parametrize("name", ["price_recommendations", "band_volume_change", "elasticity_by_category"])
def test_no_unpartitioned_windows(spark, sf001, name):
    import re

    plan = _plan(getattr(jobs, name)(spark, sf001))
    assert not re.search(r"Window \[[^\n]*\], \[\], \[", plan)


def test_csv_inputs_read_with_declared_or_inferred_types(spark):
    from pricewise.sources.raw import read_csv_table

    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    path = os.path.join(folder, "product_metadata.csv")
    # Made-up catalog rows: a quoted comma, padding and an empty field.
    with open(path, "w", encoding="utf-8") as out:
        out.write('product_id,category,claims,ingredient_tags,pack_size\n'
                  'P1,Protein bar ,"High-Protein, vegan",,Single\n'
                  'P2,Proten Shake,plant based,whey,4-Pack\n')
    declared = read_raw_table(spark, folder, "product_metadata", fmt="csv").collect()
    assert [tuple(r) for r in declared] == [("P1", "Protein bar ", "High-Protein, vegan", None, "Single"),
                                            ("P2", "Proten Shake", "plant based", "whey", "4-Pack")]
    inferred = read_csv_table(spark, path)
    assert inferred.columns == ["product_id", "category", "claims", "ingredient_tags", "pack_size"]
    assert inferred.count() == 2


def test_later_sessions_read_the_stored_tables_until_an_input_changes(spark):
    tx = [order(f"O{i}", "P1", 10.0 + i, 1) for i in range(3)]
    folder = write_inputs(spark, {"transactions": tx, "product_metadata": [product("P1")]})
    first = PricingRun(spark, folder)
    assert first.master.count() == 3
    # A run of its own, as another session would make it, also for another spelling of the folder.
    second = PricingRun(spark, f"file://{folder}/")
    assert second.master.inputFiles() == first.master.inputFiles()
    rebuilt = PricingRun(spark, folder, rebuild=True)
    assert rebuilt.master.inputFiles() != first.master.inputFiles()
    assert PricingRun(spark, folder).master.inputFiles() == rebuilt.master.inputFiles()
    spark.createDataFrame([order("O9", "P1", 5.0, 1)], schemas.TRANSACTIONS).write.mode("append").parquet(
        os.path.join(folder, "transactions.parquet"))
    assert PricingRun(spark, folder).master.count() == 4


def test_whole_job_from_csv_into_an_output_folder(spark):
    tx = [order(f"O{i}", "P1", 10.0 + i % 7, 1 + i % 3) for i in range(60)]
    parquet = write_inputs(spark, {"transactions": tx, "product_metadata": [product("P1", "Protein\nBar")]})
    folder, output = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(2))
    for name in schemas.RAW_TABLES:
        read_raw_table(spark, parquet, name).write.options(header=True, escape='"').csv(os.path.join(folder, f"{name}.csv"))
    got = jobs.full_refresh_run(spark, folder, output=output).collect()
    assert [r.category for r in got] == ["Protein\nBar"]
    assert got == jobs.price_recommendations(spark, parquet).collect()
    assert {"reports", "exports", "price_recommendations"} <= set(os.listdir(output))


def test_orders_are_shuffled_once_to_be_joined(spark):
    n = 4000
    folder = write_inputs(spark, {
        "transactions": [order(f"O{i % (n - 5)}", f"P{i % 7}", 10.0, 1, user=f"U{i % 900}") for i in range(n)],
        "product_metadata": [product(f"P{i}") for i in range(7)],
        "consumer_insights": [(f"U{i % 899}", f"persona {i}", "Low") for i in range(900)],
        "geography_occasion": [(f"O{i}", f"state {i}", "Tier 1", "Gym") for i in range(n)]})
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "4000")
    try:
        plan = PricingRun(spark, folder).master_plan()._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    # Orders and their geography, each once; nothing by buyer.
    assert plan.count("hashpartitioning(order_id") == 2
    assert "hashpartitioning(user_id" not in plan
    joined = jobs.build_master_view(spark, folder)
    twice = joined.where("user_id = 'U0'").groupBy("order_id").count().where("count = 2").count()
    assert twice == joined.where("user_id = 'U0'").select("order_id").distinct().count() > 0
    assert {r.persona for r in joined.where("user_id = 'U0'").collect()} == {"persona 0", "persona 899"}


def test_crowded_order_ids_keep_their_earliest_row(spark):
    start = dt.datetime(2024, 3, 1)
    rows = [order(None if i % 2 else f"O{i % 6}", "P1", 1.0 + i, 1, start - dt.timedelta(hours=i)) for i in range(60)]
    tx = spark.createDataFrame(rows, schemas.TRANSACTIONS)
    assert cleaning._crowded(tx, "order_id", 1000) is None
    found = {r.order_id: r.price for r in cleaning.dedup_orders(tx, most=20).collect()}
    assert found == {r.order_id: r.price for r in cleaning.dedup_orders(tx).collect()} == {None: 60.0, "O0": 55.0, "O2": 57.0, "O4": 59.0}


def test_large_order_tables_are_dealt_out_in_small_shares(spark):
    tx = spark.createDataFrame([order(f"O{n % 4000}", "P", 1.0, n) for n in range(8000)], schemas.TRANSACTIONS)
    kept = cleaning.dedup_orders(tx, per_task=100)
    shares = [r["count"] for r in kept.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(shares) == 4000 and max(shares) <= 100
    assert {(r.order_id, r.quantity) for r in kept.collect()} == {(f"O{n}", n) for n in range(4000)}


def test_the_view_of_clean_orders_stores_none(spark):
    folder = write_inputs(spark, {"transactions": [order("O1", "P1", 10.0, 2), order("O1", "P1", 10.0, 3), order("O2", "P1", -1.0, 1)],
                                  "product_metadata": [product("P1")]})
    jobs.full_refresh_run(spark, folder)
    assert PricingRun(spark, folder).store.versions("kept_orders") == []
    assert [(r.order_id, r.quantity, r.revenue) for r in spark.table("clean_transactions").collect()] == [("O1", 2, 20.0)]
