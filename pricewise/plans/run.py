"""One pricing run over a folder of raw inputs.

`PricingRun` reads the five raw tables, cleans them, and materialises the
joined analysis table and the elasticity model once in the shared store, so
every report and the recommendations read the same stored tables instead of
recomputing the joins (the joined table feeds more than ten reports).
The store's folder follows from the inputs and the configuration, so later
sessions find these tables and build them again only after an input changed.
Cleaned tables and the joined table are also published as temporary views
for SQL users.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os
import threading
from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewise.config import DEFAULT, PricingConfig
from pricewise import schemas
from pricewise.operators import cleaning, elasticity, master as master_ops, signals as sig
from pricewise.sources.raw import input_format, read_raw_table, table_path
from pricewise.sources.store import TableStore, content_signature, full_path

ROW_ID = "_row_id"
# To be raised by changes of the code that change what stored tables hold.
TABLES_VERSION = 3
_RUNS: dict[tuple, "PricingRun"] = {}
_LOCK = threading.Lock()


def digest(*parts: object) -> str:
    return hashlib.sha1(repr(parts).encode()).hexdigest()[:12]


def _input_signature(spark: SparkSession, data_dir: str, fmt: str) -> tuple:
    return tuple(content_signature(spark, table_path(data_dir, name, fmt)) for name in schemas.RAW_TABLES)


class PricingRun:
    """Lazily built tables of one run; the joined table and model are stored once.

    They are kept in `<storage root>/pricewise/<input folder's name>-<digest of
    its path and the configuration>/<digest of its content>/`. With `rebuild`,
    the run stores a newer version of each instead of reading an earlier one.
    With `until`, the run sees only orders and competitor prices before that time.
    """

    def __init__(self, spark: SparkSession, data_dir: str, cfg: PricingConfig = DEFAULT, rebuild: bool = False,
                 until: dt.datetime | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self.cfg = cfg
        self.rebuild = rebuild
        self.until = until
        self.fmt = input_format(spark, data_dir)
        self.raw_tables: dict[str, DataFrame] = {}
        where = full_path(spark, data_dir)
        self.store = TableStore(spark, os.path.join(
            f"{os.path.basename(where.rstrip('/'))}-{digest(TABLES_VERSION, where, cfg, *([until] if until else []))}",
            digest(_input_signature(spark, data_dir, self.fmt))))

    @classmethod
    def shared(cls, spark: SparkSession, data_dir: str, cfg: PricingConfig = DEFAULT) -> "PricingRun":
        """The run for this session, folder and config, reused while the inputs are unchanged."""
        run = cls(spark, data_dir, cfg)
        with _LOCK:
            return _RUNS.setdefault((spark.sparkContext.applicationId, run.store.base), run)

    def stored(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """The run's table `name`, built unless an earlier session stored it."""
        return self.store.save(build(), name) if self.rebuild else self.store.load_or_save(name, build)

    # Raw inputs.
    def raw(self, name: str) -> DataFrame:
        if name in self.raw_tables:
            return self.raw_tables[name]
        table = read_raw_table(self.spark, self.data_dir, name, self.fmt)
        if self.until is not None and "timestamp" in table.columns:
            return table.where(F.col("timestamp") < F.lit(self.until.isoformat()).cast("timestamp_ntz"))
        return table

    # Cleaned inputs.
    @cached_property
    def kept_orders(self) -> DataFrame:
        """The earliest raw row of every order id, stored once.

        The quarantine, the rejection report and all jobs on clean orders start
        from it. The joined table deduplicates by itself, as it can then join
        the orders to their geography without another shuffle.
        """
        return self.stored("kept_orders", lambda: cleaning.dedup_orders(self.raw("transactions")))

    @cached_property
    def clean_transactions(self) -> DataFrame:
        return cleaning.with_revenue(cleaning.filter_valid_orders(self.kept_orders, self.cfg))

    @cached_property
    def clean_products(self) -> DataFrame:
        return cleaning.clean_product_metadata(self.raw("product_metadata"), self.cfg)

    @cached_property
    def clean_consumers(self) -> DataFrame:
        return cleaning.clean_consumer_insights(self.raw("consumer_insights"))

    @cached_property
    def clean_geography(self) -> DataFrame:
        return cleaning.clean_geography_occasion(self.raw("geography_occasion"), self.cfg)

    @cached_property
    def competitor_means(self) -> DataFrame:
        return cleaning.clean_competitor_pricing(self.raw("competitor_pricing"))

    @cached_property
    def planned_orders(self) -> DataFrame:
        """The clean orders as a plan over the raw ones; nothing of it is stored."""
        return cleaning.clean_transactions(self.raw("transactions"), self.cfg)

    def master_plan(self) -> DataFrame:
        return master_ops.join_orders(self.planned_orders, self.clean_products,
                                      self.clean_consumers, self.clean_geography)

    @cached_property
    def master(self) -> DataFrame:
        """The joined table without its buyers' profiles, written once to the store and read back.

        A run up to a time reads the earlier orders in the table of the whole run: an
        order's kept row is its earliest, so later rows never change which one that is.

        The stored copy carries `_row_id`, unique per row and fixed once
        written; the elasticity model uses it as the last tie-break, which
        makes every sort key unique (rows equal in price and order id are
        interchangeable copies, so any fixed order among them is valid).
        """
        if self.until is not None:
            whole = PricingRun.shared(self.spark, self.data_dir, self.cfg)
            return whole.master.where(F.col("order_ts") < F.lit(self.until.isoformat()).cast("timestamp_ntz"))
        return self.stored("joined_orders", lambda: self.master_plan().withColumn(
            ROW_ID, F.monotonically_increasing_id()))

    @cached_property
    def profiled_master(self) -> DataFrame:
        """The joined table with its buyers' profiles, for reports by persona and for SQL."""
        return master_ops.with_profiles(self.master, self.clean_consumers)

    @cached_property
    def metrics(self) -> DataFrame:
        """Totals per product, from one pass over the joined table, which the price, trend, city and market signals share."""
        return self.stored("product_metrics", lambda: sig.product_metrics(self.master))

    @cached_property
    def model(self) -> DataFrame:
        """The stored elasticity model, also published as a view."""
        model = self.stored("product_elasticity", lambda: elasticity.product_elasticity(self.master, self.cfg))
        model.createOrReplaceTempView("product_elasticity")
        return model

    @cached_property
    def signals(self) -> DataFrame:
        """Per-product pricing signals (one row per joined product), stored once per run."""
        from pricewise.plans import recommend

        return self.stored("pricing_signals", lambda: recommend.signal_inputs(
            self.metrics, self.master, self.clean_products, self.model, self.competitor_means, self.cfg))

    def publish_views(self) -> None:
        """Register the cleaned tables and the joined table by name for SQL.

        Clean orders are read from the store if a job has put them there. Otherwise
        they are worked out when a statement reads them, not stored for the view.
        """
        stored = not self.rebuild and self.store.current("kept_orders")
        (self.clean_transactions if stored else self.planned_orders).createOrReplaceTempView("clean_transactions")
        self.clean_products.createOrReplaceTempView("clean_product_metadata")
        self.clean_consumers.createOrReplaceTempView("clean_consumer_insights")
        self.clean_geography.createOrReplaceTempView("clean_geography_occasion")
        self.competitor_means.createOrReplaceTempView("clean_competitor_pricing")
        self.profiled_master.drop(ROW_ID).createOrReplaceTempView("master_view")
