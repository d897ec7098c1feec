"""Approximate variants for very large inputs.

Sketches (HyperLogLog++ for distinct counts, Greenwald-Khanna summaries
for quantiles) are fixed-size aggregation buffers that combine map-side,
so they replace a shuffle on (group, id) or an exact rank selection by one
partial aggregation, at a bounded error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewise.config import DEFAULT, PricingConfig
from pricewise.operators import elasticity, insights

# Relative standard deviation of the distinct-count sketches (the reports
# allow 5% error; 1% keeps even the tail of the error distribution inside it).
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile sketches: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_market_quartiles(competitor_means: DataFrame, cfg: PricingConfig = DEFAULT,
                            accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """One row: approximate lower and upper quartiles of the SKU means (null for no market)."""
    lo = cfg.market_low[0] / cfg.market_low[1]
    hi = cfg.market_high[0] / cfg.market_high[1]
    q = F.percentile_approx("avg_comp_price", [lo, hi], accuracy)
    return competitor_means.agg(q.alias("_q")).select(
        F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q75"))


def approx_category_orders(master: DataFrame) -> DataFrame:
    return insights.category_performance(master, approx_rsd=DISTINCT_RSD)


def approx_persona_customers(master: DataFrame) -> DataFrame:
    return insights.persona_spend(master, approx_rsd=DISTINCT_RSD)


def approx_trim_bounds(master: DataFrame, unit: list[str], cfg: PricingConfig = DEFAULT,
                       accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per unit, approximate 5th and 95th price percentiles from one partial aggregation."""
    lo = cfg.trim_low[0] / cfg.trim_low[1]
    hi = cfg.trim_high[0] / cfg.trim_high[1]
    q = F.percentile_approx("price", [lo, hi], accuracy)
    return master.groupBy(*unit).agg(q.alias("_q")).select(
        *unit, F.col("_q")[0].alias("p5"), F.col("_q")[1].alias("p95"))


def approx_trimmed_elasticity(master: DataFrame, cfg: PricingConfig = DEFAULT) -> DataFrame:
    """Product elasticity with sketch-based 5th/95th percentile trimming.

    Trimming is the one step of the estimator that needs order statistics
    of every product's prices; here it is a single partial aggregation of
    quantile sketches, whose rank error (at most n / 10,000) only moves the
    trim bounds by a few orders on very hot products. Banding and the
    weighted steps are then exactly those of the product model.
    """
    unit = ["product_id"]
    fitted = elasticity.fit_elasticity(master, unit, ["order_id"], cfg, ["category"], approx_trim_bounds(master, unit, cfg))
    return (fitted.join(elasticity.product_totals(master), "product_id", "inner")
            .select("product_id", "category", "elasticity", "estimation_confidence",
                    "avg_price", "total_revenue", "total_units"))
