"""Business reports over the joined analysis table.

Each is one grouped aggregation: partial aggregates are combined map-side,
so a category or state holding a third of all rows costs one partial row
per task before the shuffle. Distinct counts add one more shuffle on
(group, id), of orders only those with several joined rows; the approximate
variants replace them with HyperLogLog++ sketches that also combine map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewise.config import DEFAULT, PricingConfig
from pricewise.functions import exact_mean, exact_sum, round_half_away, utrim
from pricewise.operators.master import SOLE_ROW


def _money(col: str) -> F.Column:
    return round_half_away(exact_sum(col), 2)


def _mean_price(col: str = "price") -> F.Column:
    return round_half_away(exact_mean(col), 2)


def with_orders(master: DataFrame, by: list[str], *others: Column) -> DataFrame:
    """The number of distinct order ids per group as `orders`, then `others`.

    The joined table tells which rows are the only ones of their order. All ids
    are counted in place; only those of other rows are shuffled, to take off repeats.
    """
    if SOLE_ROW not in master.columns:
        return master.groupBy(*by).agg(F.count_distinct("order_id").alias("orders"), *others)
    counted = master.groupBy(*by).agg(F.count("order_id").alias("orders"), *others)
    repeats = master.where(~F.col(SOLE_ROW)).groupBy(*by).agg(
        (F.count_distinct("order_id") - F.count("order_id")).alias("orders"))
    return counted.unionByName(repeats, allowMissingColumns=True).groupBy(*by).agg(
        F.sum("orders").alias("orders"), *[F.max(c).alias(c) for c in counted.columns if c not in (*by, "orders")])


def category_performance(master: DataFrame, approx_rsd: float | None = None) -> DataFrame:
    """Orders, revenue and mean price per category, highest revenue first."""
    others = _money("revenue").alias("revenue"), _mean_price().alias("avg_price")
    found = (with_orders(master, ["category"], *others) if approx_rsd is None
             else master.groupBy("category").agg(F.approx_count_distinct("order_id", approx_rsd).alias("orders"), *others))
    return (found
            .orderBy(F.desc("revenue"), F.asc("category")))


def persona_spend(master: DataFrame, approx_rsd: float | None = None) -> DataFrame:
    """Buyers, revenue and mean price paid per persona (buyers with a profile only)."""
    customers = (F.count_distinct("user_id") if approx_rsd is None
                 else F.approx_count_distinct("user_id", approx_rsd))
    return (master.where(F.col("persona").isNotNull())
            .groupBy("persona")
            .agg(customers.alias("customers"), _money("revenue").alias("revenue"),
                 _mean_price().alias("avg_price_paid"))
            .orderBy(F.desc("revenue"), F.asc("persona")))


def top_states(master: DataFrame, cfg: PricingConfig = DEFAULT) -> DataFrame:
    """The k state and tier pairs with the highest revenue (a top-k report)."""
    return (with_orders(master.where(F.col("state").isNotNull()), ["state", "tier_rank"], _money("revenue").alias("revenue"))
            .orderBy(F.desc("revenue"), F.asc("state"), F.asc("tier_rank"))
            .limit(cfg.top_k))


def channel_mix(master: DataFrame) -> DataFrame:
    """Orders, units and revenue per sales channel, highest revenue first; case and outer spaces don't matter."""
    return (with_orders(master.withColumn("channel", F.lower(utrim("channel"))), ["channel"],
                        F.sum("quantity").alias("units"), _money("revenue").alias("revenue"))
            .orderBy(F.desc("revenue"), F.asc_nulls_last("channel")))


def occasion_volume(master: DataFrame) -> DataFrame:
    """Units and revenue per purchase occasion, highest revenue first."""
    return (master.where(F.col("occasion").isNotNull())
            .groupBy("occasion")
            .agg(F.sum("quantity").alias("units"), _money("revenue").alias("revenue"))
            .orderBy(F.desc("revenue"), F.asc("occasion")))


def market_average(competitor_means: DataFrame) -> DataFrame:
    """One row: the unweighted mean of all SKU means (null for an empty market)."""
    return competitor_means.agg(exact_mean("avg_comp_price", places=16).alias("market_avg"))


def competitor_benchmark(master: DataFrame, competitor_means: DataFrame) -> DataFrame:
    """Each category's mean price beside one market-wide competitor mean.

    The market figure is a single-row aggregate, so the cross join is with
    exactly one broadcast row.
    """
    ours = master.groupBy("category").agg(_mean_price().alias("our_avg_price"))
    market = market_average(competitor_means).select(
        round_half_away("market_avg", 2).alias("market_avg_price"))
    return (ours.crossJoin(F.broadcast(market))
            .select("category", "our_avg_price", "market_avg_price")
            .orderBy(F.desc("our_avg_price"), F.asc("category")))


def master_row_check(master: DataFrame) -> DataFrame:
    """One row: joined rows and distinct products."""
    return master.agg(F.count(F.lit(1)).alias("master_rows"),
                      F.count_distinct("product_id").alias("products"))
