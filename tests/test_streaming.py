"""Streams fed file by file, with late rows, stops and restarts, end where the batch jobs end."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from builders import T0, order, product, write_inputs
from pricewise import jobs, schemas
from pricewise.plans.run import PricingRun
from pricewise.sources.store import TableStore, list_dirs, stored_bytes
from pricewise.streaming import orders
from pricewise.streaming.orders import newest_entries, write_snapshot
from pricewise.streaming import category_revenue_stream, clean_orders_stream, daily_category_revenue_stream

H = dt.timedelta(hours=1)


def _feed(spark, folder, files):
    """Each batch of rows as one single Parquet file named transactions_partNNN.parquet."""
    import pyarrow as pa
    import pyarrow.parquet as pq

    arrow_schema = pa.schema([("order_id", pa.string()), ("user_id", pa.string()), ("product_id", pa.string()),
                              ("price", pa.float64()), ("quantity", pa.int64()),
                              ("timestamp", pa.timestamp("us")), ("channel", pa.string())])
    for i, rows in enumerate(files):
        path = os.path.join(folder, f"transactions_part{i:03d}.parquet")
        if not os.path.exists(path):
            pq.write_table(pa.Table.from_pylist([dict(zip(arrow_schema.names, r)) for r in rows],
                                                schema=arrow_schema), path)


def _dims(spark, folder):
    for name, rows in {"product_metadata": [product("P1", "Bar"), product("P2", "Shake")],
                       "consumer_insights": [("U1", "A", "Low"), ("U1", "A", "Low")],
                       "geography_occasion": [("O1", "S", "Tier 1", "Gym")],
                       "competitor_pricing": []}.items():
        spark.createDataFrame(rows, schemas.RAW_TABLES[name]).write.parquet(os.path.join(folder, f"{name}.parquet"))


def test_late_rows_replace_kept_rows_and_resume(spark):
    # Made-up order feed: O1 arrives, then a late row with an earlier time that is
    # invalid (the order disappears), O2 arrives and is corrected by a late earlier row
    # in another product, O3 has no timestamp and then gets one.
    files = [
        [order("O1", "P1", 10.0, 1, T0 + 5 * H), order("O2", "P1", 20.0, 2, T0 + 3 * H),
         order("O3", "P2", 5.0, 1, None)],
        [order("O1", "P1", -1.0, 1, T0 + H), order("O4", "P2", 7.5, 4, T0 + 26 * H)],
        [order("O2", "P2", 30.0, 1, T0 + H), order("O3", "P2", 6.0, 2, T0 + 2 * H),
         order(None, "P1", 9.0, 1, T0), order("O5", "PX", 3.0, 1, T0)],
    ]
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _dims(spark, folder)
    store = TableStore(spark, os.path.basename(folder))
    _feed(spark, folder, files[:2])
    run = PricingRun(spark, folder)
    dims = {"products": run.clean_products, "consumers": run.clean_consumers, "geography": run.clean_geography}
    # First run consumes two files, then the stream is restarted after the third arrives.
    category_revenue_stream(spark, folder, store, dims, files_per_batch=1)
    clean_orders_stream(spark, folder, store, files_per_batch=1)
    _feed(spark, folder, files)
    clean = clean_orders_stream(spark, folder, store, files_per_batch=1)
    # The batch jobs over the same rows, and what they give by hand: O1's earliest row is
    # invalid, O2 and O3 take their late earlier rows, O5 has no product in the catalog.
    whole = write_inputs(spark, {"transactions": [row for part in files for row in part]})
    assert sorted(map(tuple, clean.collect()), key=str) == sorted(
        map(tuple, jobs.clean_transactions(spark, whole).collect()), key=str)
    assert {(r.order_id, r.revenue) for r in clean.collect()} == {
        ("O2", 30.0), ("O3", 12.0), ("O4", 30.0), (None, 9.0), ("O5", 3.0)}
    cats = category_revenue_stream(spark, folder, store, dims, files_per_batch=1)
    daily = daily_category_revenue_stream(spark, folder, store, dims, files_per_batch=1)
    # 30 + 12 + 30 + 9, twice: the buyer has two profile rows.
    assert sum(r.revenue for r in cats.collect()) == 162.0
    assert sum(r.revenue for r in daily.collect()) == 162.0
    # Running again with nothing new changes nothing.
    again = clean_orders_stream(spark, folder, store, files_per_batch=1)
    assert sorted(map(tuple, again.collect()), key=str) == sorted(map(tuple, clean.collect()), key=str)


def test_correction_after_a_catalog_change_moves_the_order(spark):
    # Made-up feed: O1 costs 10; its product then moves to another category and a late,
    # earlier row corrects the price to 12. O2 is not corrected and stays where it was.
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _dims(spark, folder)
    store = TableStore(spark, os.path.basename(folder))
    run = PricingRun(spark, folder)
    dims = {"products": run.clean_products, "consumers": run.clean_consumers.limit(0), "geography": run.clean_geography}
    first = [order("O1", "P1", 10.0, 1, T0 + H), order("O2", "P1", 5.0, 1)]
    _feed(spark, folder, [first])
    before = category_revenue_stream(spark, folder, store, dims)
    assert [(r.category, r.orders, r.revenue) for r in before.collect()] == [("Bar", 2, 15.0)]
    _feed(spark, folder, [first, [order("O1", "P1", 12.0, 1, T0)]])
    moved = spark.createDataFrame([product("P1", "Snack")], schemas.PRODUCT_METADATA)
    after = category_revenue_stream(spark, folder, store, dims | {"products": moved})
    assert [(r.category, r.orders, r.revenue) for r in after.collect()] == [("Snack", 1, 12.0), ("Bar", 1, 5.0)]


def test_reports_read_the_last_snapshot_and_newer_batches(spark):
    # Made-up feed: O1 is corrected after the first snapshot, O3 comes after the second.
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _dims(spark, folder)
    store = TableStore(spark, os.path.basename(folder))
    base = store.path("streams/clean_orders")
    files = [[order("O1", "P1", 10.0, 1, T0 + H), order("O2", "P1", 5.0, 1)], [order("O4", "P1", 1.0, 1)],
             [order("O1", "P1", 12.0, 1, T0)], [order("O3", "P2", 3.0, 1)]]

    def prices(count):
        _feed(spark, folder, files[:count])
        return {r.order_id: r.price for r in clean_orders_stream(spark, folder, store, files_per_batch=1).collect()}

    def batches_read():
        return {part.split("batch=")[1].split("/")[0] for part in newest_entries(spark, base).inputFiles() if "batch=" in part}

    assert not write_snapshot(spark, base, 1)
    assert prices(2) == {"O1": 10.0, "O2": 5.0, "O4": 1.0}
    assert not write_snapshot(spark, base, 3) and len(batches_read()) == 2
    assert write_snapshot(spark, base, 2) and not batches_read()
    assert not write_snapshot(spark, base, 1)
    assert prices(3) == {"O1": 12.0, "O2": 5.0, "O4": 1.0} and batches_read() == {"2"}
    assert write_snapshot(spark, base, 1)
    assert prices(4) == {"O1": 12.0, "O2": 5.0, "O4": 1.0, "O3": 3.0} and batches_read() == {"3"}


def test_reading_the_log_never_gathers_a_batch_in_one_task(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _dims(spark, folder)
    _feed(spark, folder, [[order("O1", "P1", 1.0, 1)], [order("O1", "P1", 2.0, 1, T0 - H), order("O2", "P1", 3.0, 1)]])
    store = TableStore(spark, os.path.basename(folder))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        cleaned = clean_orders_stream(spark, folder, store, files_per_batch=1)
        plan = cleaned._jdf.queryExecution().executedPlan().toString()
        assert sorted((r.order_id, r.price) for r in cleaned.collect()) == [("O1", 2.0), ("O2", 3.0)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "SortMergeJoin" not in plan and "BroadcastHashJoin" in plan


def _adaptive_in_batches(spark, monkeypatch, report):
    """The setting under which micro-batches join their orders, where Spark may split a hot buyer's orders."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _dims(spark, folder)
    _feed(spark, folder, [[order("O1", "P1", 10.0, 1)], [order("O2", "P1", 5.0, 2)]])
    run = PricingRun(spark, folder)
    dims = {"products": run.clean_products, "consumers": run.clean_consumers, "geography": run.clean_geography}
    seen, join = [], orders._contributions

    def noted(kept, *others):
        seen.append(kept.sparkSession.conf.get("spark.sql.adaptive.enabled"))
        return join(kept, *others)

    monkeypatch.setattr(orders, "_contributions", noted)
    rows = report(spark, folder, TableStore(spark, os.path.basename(folder)), dims, files_per_batch=1).collect()
    # U1 has two profiles, so each order counts twice.
    assert [(r.category, r.orders, r.revenue) for r in rows] == [("Bar", 2, 40.0)]
    return seen


def test_category_stream_joins_adaptively(spark, monkeypatch):
    assert _adaptive_in_batches(spark, monkeypatch, category_revenue_stream) == ["true", "true"]


def test_daily_stream_joins_adaptively(spark, monkeypatch):
    assert _adaptive_in_batches(spark, monkeypatch, daily_category_revenue_stream) == ["true", "true"]


def test_a_large_feed_gets_more_state_partitions(spark, monkeypatch):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _dims(spark, folder)
    _feed(spark, folder, [[order("O1", "P1", 10.0, 1, T0)], [order("O2", "P1", 20.0, 2, T0)]])
    monkeypatch.setattr(orders, "BYTES_PER_PARTITION", -(-stored_bytes(spark, f"{folder}/transactions*.parquet") // 11))
    store, run = TableStore(spark, os.path.basename(folder)), PricingRun(spark, folder)
    daily = daily_category_revenue_stream(spark, folder, store, {
        "products": run.clean_products, "consumers": run.clean_consumers, "geography": run.clean_geography})
    assert [(r.orders, r.units, r.revenue) for r in daily.collect()] == [(2, 6, 100.0)]
    state = [n for n in list_dirs(spark, os.path.join(store.path("streams/daily_category_revenue"), "checkpoint", "state", "0")) if n.isdigit()]
    assert len(state) == 11 and spark.conf.get("spark.sql.shuffle.partitions") == "8"
