"""The price recommendation plan and its scenario and corrected variants."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewise.config import DEFAULT, PricingConfig
from pricewise.operators import demand, rules, signals as sig
from pricewise.schemas import RECOMMENDATION_COLUMNS


def signal_inputs(metrics: DataFrame, master: DataFrame, clean_products: DataFrame, model: DataFrame,
                  competitor_means: DataFrame, cfg: PricingConfig = DEFAULT) -> DataFrame:
    """Per-product signals: bonuses from the product metrics, demand cliffs from the joined table."""
    current = sig.current_metrics(metrics)
    cliffs = demand.demand_cliff(demand.band_volume_change(demand.demand_bands(master, cfg)), cfg)
    quartiles = sig.market_quartiles(competitor_means, cfg)
    return sig.pricing_signals(
        current, model, cliffs,
        sig.trend_bonus(current, clean_products, cfg),
        sig.geo_bonus(metrics, cfg),
        sig.competitor_bonus(current, quartiles, cfg))


def price_recommendations(signals: DataFrame, cfg: PricingConfig = DEFAULT) -> DataFrame:
    """One recommendation per product, highest revenue impact first."""
    return (rules.apply_rules(signals, cfg)
            .select(*RECOMMENDATION_COLUMNS)
            .orderBy(F.desc("revenue_impact"), F.asc("product_id")))


SCENARIO_CLIFF_RATIOS = (0.80, 0.88, 0.95)
SCENARIO_FLOOR_RATIOS = (0.80, 0.90)


def what_if(spark: SparkSession, signals: DataFrame, cfg: PricingConfig = DEFAULT,
            cliff_ratios: tuple[float, ...] = SCENARIO_CLIFF_RATIOS,
            floor_ratios: tuple[float, ...] = SCENARIO_FLOOR_RATIOS) -> DataFrame:
    """Recommendations under every pair of cliff-cap and floor ratios.

    The scenario grid is a fixed handful of rows, broadcast to every task,
    so each product is priced under all scenarios in one pass.
    """
    grid = spark.createDataFrame([(c, f) for c in cliff_ratios for f in floor_ratios],
                                 "cliff_ratio double, floor_ratio double")
    priced = rules.apply_rules(signals.crossJoin(F.broadcast(grid)), cfg,
                               cliff_ratio=F.col("cliff_ratio"), floor_ratio=F.col("floor_ratio"))
    return priced.select("cliff_ratio", "floor_ratio", "product_id", "recommended_price",
                         "expected_units", "revenue_impact", "action")
