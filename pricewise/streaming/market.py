"""Competitor observations processed as a stream.

Per-SKU sums and counts of valid prices are the state of a streaming
aggregation (update mode); each micro-batch appends the changed SKU totals
to a changelog partitioned by batch id and attempt; readers keep the newest
attempt of each batch, so a replayed batch counts once. The market
statistics are computed from the newest totals of every SKU.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewise.config import DEFAULT, PricingConfig
from pricewise.functions import exact_mean
from pricewise.operators.order_stats import discrete_percentiles
from pricewise.sources.store import TableStore
from pricewise.streaming.orders import FILES_PER_BATCH, batch_output_path, read_log, state_on_disk, table_stream


def competitor_market_stream(spark: SparkSession, data_dir: str, store: TableStore,
                             cfg: PricingConfig = DEFAULT, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """One row: SKUs with a valid price, mean of SKU means, and the discrete quartiles."""
    base = store.path("streams/competitor_market")
    changelog = os.path.join(base, "changelog")
    valid = F.when(F.col("price") > 0, F.col("price"))
    totals = table_stream(spark, data_dir, "competitor_pricing", files_per_batch).groupBy("competitor_product_id").agg(
        F.sum(valid.cast("decimal(38,6)")).alias("price_sum"), F.count(valid).alias("valid_n"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.write.parquet(batch_output_path(changelog, batch_id))

    with state_on_disk(spark):
        (totals.writeStream.outputMode("update").foreachBatch(handle)
         .option("checkpointLocation", os.path.join(base, "checkpoint"))
         .trigger(availableNow=True).start().awaitTermination())

    logged = read_log(spark, changelog)
    if logged is None:
        logged = spark.createDataFrame([], "competitor_product_id string, price_sum decimal(38,6), "
                                           "valid_n bigint, batch int")
    latest = (logged.groupBy("competitor_product_id")
              .agg(F.max_by(F.struct("price_sum", "valid_n"), F.col("batch")).alias("t"))
              .where(F.col("t.valid_n") > 0)
              .select("competitor_product_id",
                      (F.col("t.price_sum").cast("double") / F.col("t.valid_n")).alias("avg_comp_price")))
    stats = latest.agg(F.count(F.lit(1)).alias("skus"), exact_mean("avg_comp_price", places=16).alias("market_avg_price"))
    quartiles = discrete_percentiles(latest, "avg_comp_price", {"q25": cfg.market_low, "q75": cfg.market_high})
    return stats.crossJoin(F.broadcast(quartiles)).select("skus", "market_avg_price", "q25", "q75")
