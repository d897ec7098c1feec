"""Order feed processed as a stream.

The kept row of every order id (earliest timestamp, then the fixed tie
order, null ids as one order) is state of a streaming aggregation: min()
of the ordered row struct, emitted in update mode whenever a new row changes
it. A late row with an earlier time therefore replaces the kept row, and an
invalid earliest row makes the order disappear from the cleaned result,
exactly as in the batch job.

Each micro-batch appends its changed orders to a changelog partitioned by batch
id and attempt (`batch=<id>/attempt=<time>-<id>`). Readers take the newest
committed attempt of each batch, so a batch replayed after a stop counts once and
nothing is ever deleted. The last entry of every order id is what counts; a
micro-batch reads no earlier ones. Once enough batches have been written, the
newest entry of every order is stored as a snapshot (`snapshots/through=<batch id>-<id>`);
reports then read the last snapshot and the batches after it.

Report streams log what an order adds to the report: its amounts, and the
categories that its product had at that time. A correction therefore takes away
just what was added, also when the catalog has changed since.

Progress (offsets and state) lives in the stream's checkpoint folder; a
restarted stream resumes after the last committed batch without losing or
double-counting rows. The state, one row per order, is on the executors' disks
(RocksDB) unless the session names another state store.
"""

from __future__ import annotations

import os
import time
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewise import schemas
from pricewise.config import DEFAULT, PricingConfig
from pricewise.functions import round_half_away
from pricewise.operators import cleaning
from pricewise.sources.store import TableStore, cut_lineage, is_dir, latest_complete, list_dirs, path_exists, stored_bytes

TX_COLUMNS = [f.name for f in schemas.TRANSACTIONS.fields]
# New files that one micro-batch reads at most; the rest go to the next ones.
FILES_PER_BATCH = 1000
# Batches after the last snapshot that make a stream write the next one.
BATCHES_PER_SNAPSHOT = 50
# Size of the stored feed, at the stream's first start, for which its state gets one more partition.
BYTES_PER_PARTITION = 16 << 20
_SNAPSHOT = "through="
_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_ADAPTIVE = "spark.sql.adaptive.enabled"
_PARTITIONS = "spark.sql.shuffle.partitions"


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state in RocksDB, if the session names no state store."""
    unset = spark.conf.get(_STATE_STORE, None) is None
    if unset:
        spark.conf.set(_STATE_STORE, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        yield
    finally:
        if unset:
            spark.conf.unset(_STATE_STORE)


@contextmanager
def partitions_for(spark: SparkSession, size: int) -> Iterator[None]:
    """Streams first started inside deal their state over enough partitions for `size` bytes of stored feed.

    Spark never splits them later, and a restarted stream keeps its number.
    """
    before = spark.conf.get(_PARTITIONS)
    spark.conf.set(_PARTITIONS, max(int(before), -(-size // BYTES_PER_PARTITION)))
    try:
        yield
    finally:
        spark.conf.set(_PARTITIONS, before)


@contextmanager
def adaptive_as_in(spark: SparkSession, batch: DataFrame) -> Iterator[None]:
    """What is done with `batch` inside runs with the adaptive execution of `spark`.

    A stream runs in a session of its own, where it is off. Joins would then bring
    all orders of a hot product or buyer to one task.
    """
    own = batch.sparkSession.conf
    before = own.get(_ADAPTIVE)
    own.set(_ADAPTIVE, spark.conf.get(_ADAPTIVE))
    try:
        yield
    finally:
        own.set(_ADAPTIVE, before)


def table_stream(spark: SparkSession, data_dir: str, name: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """A raw table read as a stream, file by file in arrival order.

    `<data_dir>/<name>.parquet` may be a folder of Parquet files (new files
    are picked up as they land) or a single file; files named
    `<name>*.parquet` directly in `data_dir` are then the feed.
    """
    reader = spark.readStream.schema(schemas.RAW_TABLES[name]).option("maxFilesPerTrigger", files_per_batch)
    folder = os.path.join(data_dir, f"{name}.parquet")
    if is_dir(spark, folder):
        return reader.parquet(folder)
    return reader.option("pathGlobFilter", f"{name}*.parquet").parquet(data_dir)


def transactions_stream(spark: SparkSession, data_dir: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """The raw order feed as a stream."""
    return table_stream(spark, data_dir, "transactions", files_per_batch)


def kept_row_updates(stream: DataFrame) -> DataFrame:
    """Streaming aggregation: the current kept row of every order id."""
    first = F.min(cleaning._first_row_struct(cleaning.DEDUP_ORDER)).alias("_first")
    return stream.groupBy("order_id").agg(first)


def _flatten(updates: DataFrame) -> DataFrame:
    return updates.select("order_id", *[F.col(f"_first.{c}").alias(c) for c in TX_COLUMNS if c != "order_id"]) \
        .select(*TX_COLUMNS)


def _latest_per_order(log: DataFrame) -> DataFrame:
    """The newest logged row of every order id with its batch (max by batch id, combined map-side)."""
    others = [c for c in log.columns if c not in ("order_id", "batch")]
    return (log.groupBy("order_id").agg(F.max("batch").alias("batch"), F.max_by(F.struct(*others), "batch").alias("_row"))
            .select("order_id", "batch", "_row.*"))


def committed(log: DataFrame) -> DataFrame:
    """Rows of the newest attempt of every batch in a batch/attempt-partitioned log.

    The attempts, one row a batch, are broadcast: a join that shuffles would bring a whole batch to one task.
    """
    newest = log.select("batch", "attempt").distinct().groupBy("batch").agg(F.max("attempt").alias("attempt"))
    return log.join(F.broadcast(newest), ["batch", "attempt"], "left_semi").drop("attempt")


def batch_output_path(folder: str, batch_id: int) -> str:
    """A new folder for one attempt at writing a micro-batch's output."""
    return os.path.join(folder, f"batch={batch_id}", f"attempt={time.time_ns():020d}-{uuid.uuid4().hex[:8]}")


def read_log(spark: SparkSession, folder: str) -> DataFrame | None:
    if not path_exists(spark, folder):
        return None
    return committed(spark.read.parquet(folder))


def _newer_batches(spark: SparkSession, base: str) -> tuple[str | None, list[int]]:
    """The last complete snapshot, and the ids of the batches logged after it."""
    snapshot = latest_complete(spark, os.path.join(base, "snapshots"), _SNAPSHOT)
    through = int(os.path.basename(snapshot)[len(_SNAPSHOT):].split("-")[0]) if snapshot else -1
    logged = [int(name.removeprefix("batch=")) for name in list_dirs(spark, os.path.join(base, "changelog")) if name.startswith("batch=")]
    return snapshot, sorted(n for n in logged if n > through)


def newest_entries(spark: SparkSession, base: str) -> DataFrame | None:
    """The newest entry of every order id in the stream's folder `base`; None before the first batch."""
    snapshot, newer = _newer_batches(spark, base)
    parts = [spark.read.parquet(snapshot)] if snapshot else []
    if newer:
        changelog = os.path.join(base, "changelog")
        parts.append(committed(spark.read.option("basePath", changelog).parquet(
            *[os.path.join(changelog, f"batch={n}") for n in newer])))
    if not parts:
        return None
    if len(parts) == 1 and len(newer) <= 1:
        return parts[0]  # A snapshot alone, or a single batch, has each order once.
    return _latest_per_order(parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1]))


def write_snapshot(spark: SparkSession, base: str, batches: int = BATCHES_PER_SNAPSHOT) -> bool:
    """Store the newest entry of every order id if `batches` or more were logged since the last snapshot.

    To be called while the stream is at rest: a batch that may still be
    replayed must not be in a snapshot. One that is stopped part-way is never read.
    """
    _, newer = _newer_batches(spark, base)
    if len(newer) < max(1, batches):
        return False
    newest_entries(spark, base).write.parquet(
        os.path.join(base, "snapshots", f"{_SNAPSHOT}{newer[-1]:020d}-{uuid.uuid4().hex[:8]}"))
    return True


def current_kept_rows(spark: SparkSession, base: str) -> DataFrame:
    """The kept raw row of every order id as of the last written batch of the stream in `base`."""
    entries = newest_entries(spark, base)
    if entries is None:
        return spark.createDataFrame([], schemas.TRANSACTIONS)
    return entries.select(*TX_COLUMNS)


def _run_order_stream(spark: SparkSession, data_dir: str, base: str, files_per_batch: int,
                      entry: Callable[[DataFrame], DataFrame] = lambda kept: kept) -> None:
    """Log `entry` of all changed kept rows in `base` until everything available is read (resumable)."""
    changelog = os.path.join(base, "changelog")

    def handle(batch: DataFrame, batch_id: int) -> None:
        with adaptive_as_in(spark, batch):
            entry(_flatten(batch)).write.parquet(batch_output_path(changelog, batch_id))

    with state_on_disk(spark), partitions_for(spark, stored_bytes(spark, os.path.join(data_dir, "transactions*.parquet"))):
        (kept_row_updates(transactions_stream(spark, data_dir, files_per_batch))
         .writeStream.outputMode("update")
         .foreachBatch(handle)
         .option("checkpointLocation", os.path.join(base, "checkpoint"))
         .trigger(availableNow=True)
         .start()
         .awaitTermination())
    write_snapshot(spark, base)


def clean_orders_stream(spark: SparkSession, data_dir: str, store: TableStore,
                        cfg: PricingConfig = DEFAULT, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Stream the order feed into the kept-row changelog; return the cleaned orders."""
    base = store.path("streams/clean_orders")
    _run_order_stream(spark, data_dir, base, files_per_batch)
    return cleaning.with_revenue(cleaning.filter_valid_orders(current_kept_rows(spark, base), cfg))


def _matches(dims: dict[str, DataFrame]) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Each product's categories, and the buyers and orders with several profiles or geography rows.

    They are stored once for all micro-batches. Joins then broadcast them on their
    measured size, or else split the orders of a hot product or buyer over many tasks.
    """
    categories = (dims["products"].groupBy("product_id", "category").agg(F.count(F.lit(1)).alias("n"))
                  .groupBy("product_id").agg(F.collect_list(F.struct("category", "n")).alias("categories")))
    profiles = dims["consumers"].groupBy("user_id").agg(F.count(F.lit(1)).alias("profiles")).where("profiles > 1")
    places = dims["geography"].groupBy("order_id").agg(F.count(F.lit(1)).alias("places")).where("places > 1")
    return cut_lineage(categories), cut_lineage(profiles), cut_lineage(places)


def _contributions(kept: DataFrame, matches: tuple[DataFrame, DataFrame, DataFrame], cfg: PricingConfig) -> DataFrame:
    """What each kept row adds to the joined table, one row per order.

    An order appears there once per matching catalog, profile and geography row;
    without a profile or geography row it still counts once. `categories` has its
    product's categories with their catalog rows, and is null for orders that are
    invalid or not in the catalog, which add nothing.
    """
    valid = cleaning.is_valid_order(cfg)
    amounts = cleaning.with_revenue(kept.withColumns({
        c: F.when(valid, F.col(c)) for c in ("price", "quantity", "product_id")}))
    categories, profiles, places = matches
    return (amounts.join(categories, "product_id", "left").join(profiles, "user_id", "left")
            .join(places, "order_id", "left")
            .select("order_id", F.to_date("order_ts").alias("day"), "price", "quantity", "revenue", "categories",
                    (F.coalesce("profiles", F.lit(1)) * F.coalesce("places", F.lit(1))).alias("copies")))


def _report_stream(spark: SparkSession, data_dir: str, base: str, dims: dict[str, DataFrame],
                   keys: list[str], cfg: PricingConfig, files_per_batch: int) -> DataFrame | None:
    """Orders, units and sums per key over the newest contribution of every order."""
    matches = _matches(dims)
    _run_order_stream(spark, data_dir, base, files_per_batch, lambda kept: _contributions(kept, matches, cfg))
    entries = newest_entries(spark, base)
    if entries is None:
        return None
    rows = F.col("copies") * F.col("c.n")
    return (entries.select("*", F.explode("categories").alias("c"))
            .select("order_id", "day", "c.category", "price", "quantity", "revenue", rows.alias("n"))
            .groupBy(*keys)
            .agg(F.count("order_id").alias("orders"), F.sum(F.col("quantity") * F.col("n")).alias("units"),
                 F.sum(F.col("revenue").cast("decimal(38,6)") * F.col("n")).alias("revenue_sum"),
                 F.sum(F.col("price").cast("decimal(38,6)") * F.col("n")).alias("price_sum"),
                 F.sum("n").alias("rows")))


def category_revenue_stream(spark: SparkSession, data_dir: str, store: TableStore, dims: dict[str, DataFrame],
                            cfg: PricingConfig = DEFAULT, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Category orders, revenue and mean price, maintained from the order stream."""
    totals = _report_stream(spark, data_dir, store.path("streams/category_revenue"), dims,
                            ["category"], cfg, files_per_batch)
    if totals is None:
        return spark.createDataFrame([], "category string, orders bigint, revenue double, avg_price double")
    return (totals.select(
        "category", F.col("orders").cast("long").alias("orders"),
        round_half_away(F.col("revenue_sum").cast("double"), 2).alias("revenue"),
        round_half_away(F.col("price_sum").cast("double") / F.col("rows"), 2).alias("avg_price"))
        .orderBy(F.desc("revenue"), F.asc("category")))


def daily_category_revenue_stream(spark: SparkSession, data_dir: str, store: TableStore,
                                  dims: dict[str, DataFrame], cfg: PricingConfig = DEFAULT,
                                  files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Revenue, units and orders per category and event day, late rows in their own day."""
    totals = _report_stream(spark, data_dir, store.path("streams/daily_category_revenue"), dims,
                            ["category", "day"], cfg, files_per_batch)
    if totals is None:
        return spark.createDataFrame([], "category string, day date, orders bigint, units bigint, revenue double")
    return (totals.where(F.col("day").isNotNull())
            .select("category", "day", F.col("orders").cast("long").alias("orders"),
                    F.col("units").cast("long").alias("units"),
                    round_half_away(F.col("revenue_sum").cast("double"), 2).alias("revenue")))

