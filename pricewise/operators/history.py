"""Comparing two periods of the joined table: where revenue changed, and whether projections held."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewise.config import DEFAULT, PricingConfig
from pricewise.functions import exact_mean, exact_sum, round_half_away
from pricewise.operators.elasticity import fit_elasticity


def in_year(year: int, column: str = "order_ts") -> Column:
    """Whether a time lies in the year, as bounds that reach the scan."""
    at = F.col(column)
    return (at >= F.lit(f"{year}-01-01").cast("timestamp_ntz")) & (at < F.lit(f"{year + 1}-01-01").cast("timestamp_ntz"))


def revenue_bridge(master: DataFrame, before: int = 2024, after: int = 2025) -> DataFrame:
    """Per category, what made its revenue change from one year to the next.

    Products sold in both years changed in price (at the later volume) and in volume
    (at the earlier price, revenue by unit). The rest is revenue of products
    that are new, and lost revenue of those no longer sold. The four
    parts add up to the change.
    """
    years = (("old", before), ("new", after))
    rows = master.where(in_year(before) | in_year(after))
    products = rows.groupBy("category", "product_id").agg(*[made for name, year in years for made in (
        exact_sum(F.when(in_year(year), F.col("revenue"))).alias(f"{name}_revenue"),
        F.sum(F.when(in_year(year), F.col("quantity"))).alias(f"{name}_units"))])
    old_price, new_price = (F.col(f"{name}_revenue") / F.col(f"{name}_units") for name, _ in years)

    def total(amount: Column, where: Column | None = None) -> Column:
        # Decimals, so that the sum doesn't depend on the order of rows; null parts count as 0.
        amount = (amount if where is None else F.when(where, amount)).cast("decimal(38,10)")
        return round_half_away(F.coalesce(F.sum(amount), F.lit(0)).cast("double"), 2)

    return products.groupBy("category").agg(
        total(F.col("old_revenue")).alias(f"revenue_{before}"),
        total(F.col("new_revenue")).alias(f"revenue_{after}"),
        total((new_price - old_price) * F.col("new_units")).alias("price_effect"),
        total((F.col("new_units") - F.col("old_units")) * old_price).alias("volume_effect"),
        total(F.col("new_revenue"), F.col("old_units").isNull()).alias("new_products"),
        total(-F.col("old_revenue"), F.col("new_units").isNull()).alias("dropped_products"))


def demand_backtest(master: DataFrame, before: int = 2024, after: int = 2025, cfg: PricingConfig = DEFAULT) -> DataFrame:
    """Units projected from one year's orders beside the units sold in the next, per product.

    The elasticity is fitted on the earlier year alone. Only the mean price of
    the later year enters the projection, as the price that was set.
    """
    def period(year: int, name: str) -> DataFrame:
        return master.where(in_year(year)).groupBy("product_id").agg(
            round_half_away(exact_mean("price"), 2).alias(f"price_{name}"), F.sum("quantity").alias(f"units_{name}"))

    fitted = fit_elasticity(master.where(in_year(before)), ["product_id"], ["order_id"], cfg, ["category"])
    change = (F.col("price_after") - F.col("price_before")) / F.col("price_before")
    projected = F.when(F.col("price_before") != 0, F.round(F.greatest(
        F.lit(0.0), F.col("units_before") * (1 + F.col("elasticity") * change)), 0))
    return (fitted.join(period(before, "before"), "product_id").join(period(after, "after"), "product_id")
            .withColumn("projected_units", projected)
            .select("product_id", "category", "elasticity", "price_before", "price_after", "units_before", "units_after", "projected_units",
                    round_half_away((F.col("projected_units") - F.col("units_after")) * 100 / F.col("units_after"), 2).alias("error_pct")))


def backtest_errors(backtest: DataFrame) -> DataFrame:
    """One row: mean absolute error in percent of the projection, and of assuming that units don't change."""
    unchanged = (F.col("units_before") - F.col("units_after")) * 100 / F.col("units_after")
    return backtest.agg(F.count(F.lit(1)).alias("products"),
                        round_half_away(exact_mean(F.abs("error_pct")), 2).alias("projection_error_pct"),
                        round_half_away(exact_mean(F.abs(unchanged)), 2).alias("unchanged_error_pct"))
