"""A catalogue of stored pricing runs, and what changed from one to another.

Each recorded run keeps its elasticity model and its recommendations under a
version of its own. Any later session finds them by input folder, without
reading or hashing the inputs again, and can compare two of them even after the
inputs were replaced.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewise.functions import round_half_away
from pricewise.plans import recommend
from pricewise.plans.run import PricingRun, digest
from pricewise.sources.store import TableStore, full_path

_RUNS = "version string, data_until timestamp_ntz, config string, products long"


class RunHistory:
    """The recorded runs of one input folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        where = full_path(spark, data_dir)
        self.spark = spark
        self.store = TableStore(spark, f"history-{os.path.basename(where.rstrip('/'))}-{digest(where)}")

    def record(self, run: PricingRun) -> str:
        """Store the run's model and recommendations; the name of the new version.

        The summary is written last, so a run that was stopped part-way is never listed.
        """
        target = self.store.new_version("runs")
        run.model.write.parquet(os.path.join(target, "model"))
        recs = recommend.price_recommendations(run.signals, run.cfg)
        recs.write.parquet(os.path.join(target, "recommendations"))
        version = os.path.basename(target)
        count = self.recommendations(version).count()
        self.spark.createDataFrame([(version, run.until, digest(run.cfg), count)], _RUNS).coalesce(1).write.parquet(
            os.path.join(target, "summary"))
        return version

    def versions(self) -> list[str]:
        """Names of the recorded runs, oldest first."""
        return self.store.versions("runs", "summary")

    def runs(self) -> DataFrame:
        """One row for each recorded run: its version, the end of its data, its configuration and its size."""
        found = [os.path.join(self.store.path("runs"), v, "summary") for v in self.versions()]
        return self.spark.read.schema(_RUNS).parquet(*found) if found else self.spark.createDataFrame([], _RUNS)

    def _table(self, version: str, name: str) -> DataFrame:
        return self.spark.read.parquet(os.path.join(self.store.path("runs"), version, name))

    def model(self, version: str) -> DataFrame:
        return self._table(version, "model")

    def recommendations(self, version: str) -> DataFrame:
        return self._table(version, "recommendations")

    def changes(self, old: str, new: str) -> DataFrame:
        """What the newer of two recorded runs recommends differently."""
        return recommendation_changes(self.recommendations(old), self.recommendations(new))


def recommendation_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """One row for each product of `new`: whether it is new, and whether its price or action changed."""
    before = old.select("product_id", F.lit(True).alias("known"), F.col("recommended_price").alias("old_price"), F.col("action").alias("old_action"))
    after = new.select("product_id", F.col("recommended_price").alias("new_price"), F.col("action").alias("new_action"))
    same = F.col("old_price").eqNullSafe(F.col("new_price")) & F.col("old_action").eqNullSafe(F.col("new_action"))
    status = F.when(F.col("known").isNull(), "new").when(same, "unchanged").otherwise("changed")
    return after.join(before, "product_id", "left").select(
        "product_id", status.alias("status"), "old_price", "new_price",
        round_half_away(F.col("new_price") - F.col("old_price"), 2).alias("price_diff"), "old_action", "new_action")
