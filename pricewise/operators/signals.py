"""Per-product pricing inputs: current metrics, bonuses and the market quartiles.

`product_metrics` is one aggregation over the joined table that yields the
current metrics, the untrimmed totals and the Tier-1 revenue share at once,
so the recommendation plan scans the joined table for them only once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewise.config import DEFAULT, PricingConfig
from pricewise.functions import exact_mean, exact_sum, round_half_away
from pricewise.operators.order_stats import discrete_percentiles


def product_metrics(master: DataFrame) -> DataFrame:
    """Per product, category and pack size: price and revenue totals and tier revenue."""
    tiered = F.col("tier_rank").isNotNull()
    return master.groupBy("product_id", "category", "pack_size").agg(
        exact_mean("price").alias("mean_price"),
        exact_sum("revenue").alias("sum_revenue"),
        F.sum("quantity").alias("sum_units"),
        exact_sum(F.when(tiered & (F.col("tier_rank") == 1), F.col("revenue"))).alias("tier1_revenue"),
        exact_sum(F.when(tiered, F.col("revenue"))).alias("tiered_revenue"),
    )


def current_metrics(metrics: DataFrame) -> DataFrame:
    """Current price (unweighted mean), revenue and units, all rows untrimmed."""
    return metrics.select(
        "product_id", "category", "pack_size",
        round_half_away("mean_price", 2).alias("current_price"),
        round_half_away("sum_revenue", 2).alias("current_revenue"),
        F.col("sum_units").alias("current_units"))


def trend_bonus(current: DataFrame, clean_products: DataFrame, cfg: PricingConfig = DEFAULT) -> DataFrame:
    """Points for a high-protein or plant-based claim (they do not add up).

    The catalog has one row per product_id; a repeated id would multiply
    rows, so it fails the job instead, as a scalar lookup would.
    """
    flags = (clean_products.groupBy("product_id")
             .agg(F.count(F.lit(1)).alias("_rows"),
                  F.max(F.when((F.col("is_high_protein") == 1) | (F.col("is_plant_based") == 1), 1)
                        .otherwise(0)).alias("_trend")))
    joined = current.select("product_id").join(flags, "product_id", "left")
    points = (F.when(F.col("_rows") > 1,
                     F.raise_error(F.concat(F.lit("product_id repeats in the catalog: "), F.col("product_id"))))
              .when(F.col("_trend") == 1, F.lit(cfg.trend_points)).otherwise(F.lit(0)))
    return joined.select("product_id", points.cast("int").alias("trend_bonus_pp"))


def geo_bonus(metrics: DataFrame, cfg: PricingConfig = DEFAULT) -> DataFrame:
    """Points when Tier-1 cities bring strictly more than the share of revenue."""
    share = F.try_divide(F.col("tier1_revenue") * F.lit(100.0), F.col("tiered_revenue"))
    points = F.when(F.coalesce(share > F.lit(cfg.geo_share_pct), F.lit(False)), F.lit(cfg.geo_points)) \
        .otherwise(F.lit(0))
    return metrics.select("product_id", points.cast("int").alias("geo_bonus_pp"))


def market_quartiles(competitor_means: DataFrame, cfg: PricingConfig = DEFAULT) -> DataFrame:
    """One row: discrete lower and upper quartiles of SKU means (nulls for no market)."""
    return discrete_percentiles(competitor_means, "avg_comp_price", {"q25": cfg.market_low, "q75": cfg.market_high})


def competitor_bonus(current: DataFrame, quartiles: DataFrame, cfg: PricingConfig = DEFAULT) -> DataFrame:
    """Points for pricing strictly below the market q25, minus points above q75.

    `quartiles` is a single row, so the cross join is with one broadcast row.
    """
    price = F.col("current_price")
    points = (F.when(price < F.col("q25"), F.lit(cfg.comp_low_points))
              .when(price > F.col("q75"), F.lit(cfg.comp_high_points))
              .otherwise(F.lit(0)))
    return (current.select("product_id", "current_price").crossJoin(F.broadcast(quartiles))
            .select("product_id", points.cast("int").alias("comp_bonus_pp")))


def pricing_signals(current: DataFrame, model: DataFrame, cliffs: DataFrame,
                    trend: DataFrame, geo: DataFrame, comp: DataFrame) -> DataFrame:
    """Current metrics with elasticity (0 when unmodelled), cliff (2x price when none) and bonuses."""
    return (current
            .join(model.select("product_id", "elasticity"), "product_id", "left")
            .join(cliffs.select("product_id", "cliff_price"), "product_id", "left")
            .join(trend, "product_id", "left")
            .join(geo, "product_id", "left")
            .join(comp, "product_id", "left")
            .select("product_id", "category", "pack_size", "current_price", "current_revenue",
                    "current_units",
                    F.coalesce(F.col("elasticity"), F.lit(0.0)).alias("elasticity"),
                    F.coalesce(F.col("cliff_price"), F.col("current_price") * F.lit(2.0)).alias("cliff_price"),
                    "trend_bonus_pp", "geo_bonus_pp", "comp_bonus_pp",
                    F.col("elasticity").isNotNull().alias("has_estimate")))
