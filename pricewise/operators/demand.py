"""Demand cliffs: fixed-width price bands where units fall away."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricewise.config import DEFAULT, PricingConfig


def demand_bands(master: DataFrame, cfg: PricingConfig = DEFAULT) -> DataFrame:
    """Summed units per product and price band floor(price / w) * w, dense bands only."""
    w = cfg.cliff_band_width
    band = (F.floor(F.col("price") / F.lit(w)) * F.lit(w)).cast("double")
    return (master.groupBy("product_id", band.alias("price_band"))
            .agg(F.sum("quantity").alias("band_qty"), F.count(F.lit(1)).alias("_orders"))
            .where(F.col("_orders") >= F.lit(cfg.cliff_min_orders))
            .drop("_orders"))


def band_volume_change(bands: DataFrame) -> DataFrame:
    """Position, previous surviving band's units and percent change per band.

    The window runs over one product's surviving bands, at most
    max_price / band width rows, never over orders.
    """
    w = Window.partitionBy("product_id").orderBy("price_band")
    prev = F.lag("band_qty").over(w)
    return bands.select(
        "product_id", "price_band", "band_qty",
        F.row_number().over(w).cast("long").alias("seq"),
        prev.alias("prev_qty"),
    ).withColumn("change_pct", F.try_divide((F.col("band_qty") - F.col("prev_qty")) * F.lit(100.0),
                                            F.col("prev_qty").cast("double")))


def demand_cliff(changes: DataFrame, cfg: PricingConfig = DEFAULT) -> DataFrame:
    """The cheapest band whose units fall strictly more than the threshold."""
    return (changes.where(F.col("change_pct") < F.lit(cfg.cliff_drop_pct))
            .groupBy("product_id").agg(F.min("price_band").alias("cliff_price")))
