"""Ingest, export and the full refresh of the pricing job.

The full refresh stores the raw inputs, builds the joined table once,
replaces the stored elasticity model, writes the reports and the top-k
list, exports the recommendations as CSV and returns them. Every write
replaces the earlier version, so a rerun after a stop part-way gives the
same stored outputs. A failing step raises; nothing continues with a stale
model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewise import schemas
from pricewise.config import DEFAULT, PricingConfig
from pricewise.operators import elasticity, insights
from pricewise.plans import recommend
from pricewise.plans.run import PricingRun
from pricewise.sources.export import read_csv, write_csv
from pricewise.sources.raw import read_raw_table
from pricewise.sources.store import TableStore


def store_raw_tables(run: PricingRun) -> dict[str, DataFrame]:
    """Store each raw input with its declared schema as table `raw/<name>`; the stored tables."""
    return {name: run.store.save(read_raw_table(run.spark, run.data_dir, name, run.fmt), f"raw/{name}")
            for name in schemas.RAW_TABLES}


def stored_row_counts(stored: dict[str, DataFrame]) -> DataFrame:
    """One row per stored table with its row count, counted from the stored files."""
    out = None
    for name, df in stored.items():
        row = df.agg(F.count(F.lit(1)).alias("stored_rows")).select(
            F.lit(name).alias("table_name"), "stored_rows")
        out = row if out is None else out.unionByName(row)
    return out


def export_recommendations(spark: SparkSession, recs: DataFrame, store: TableStore,
                           name: str = "exports/price_recommendations_csv") -> DataFrame:
    """Write recommendations as a new headed UTF-8 CSV version and read it back, in order."""
    target = store.new_version(name)
    write_csv(recs, target)
    # The committer writes _SUCCESS last, so readers of the newest version see a whole file set.
    return (read_csv(spark, target, schemas.RECOMMENDATIONS)
            .orderBy(F.desc("revenue_impact"), F.asc("product_id")))


def full_refresh(spark: SparkSession, data_dir: str, cfg: PricingConfig = DEFAULT,
                 output: str | None = None) -> DataFrame:
    """The whole job from raw inputs to stored model, reports and exported recommendations.

    The stored tables are those that other jobs read. Reports, recommendations
    and their export are stored beside them, or in the folder `output`.
    """
    run = PricingRun(spark, data_dir, cfg, rebuild=True)
    store = TableStore(spark, folder=output) if output else run.store
    run.raw_tables = store_raw_tables(run)
    master = run.master           # built once, stored
    model = run.model             # replaces the stored model
    run.publish_views()
    reports = {
        "category_performance": insights.category_performance(master),
        "persona_spend": insights.persona_spend(run.profiled_master),
        "top_states": insights.top_states(master, cfg),
        "occasion_volume": insights.occasion_volume(master),
        "competitor_benchmark": insights.competitor_benchmark(master, run.competitor_means),
        "most_sensitive_products": elasticity.most_sensitive_products(model, cfg),
        "master_row_check": insights.master_row_check(master),
    }
    for name, df in reports.items():
        store.save(df, f"reports/{name}")
    recs = store.save(recommend.price_recommendations(run.signals, cfg), "price_recommendations")
    return export_recommendations(spark, recs.orderBy(F.desc("revenue_impact"), F.asc("product_id")), store)
