"""Checks on the inputs and the outputs: data quality, distributions, totals.

All are aggregations over whole tables; none collects rows to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewise.config import DEFAULT, PricingConfig
from pricewise.functions import exact_mean, exact_sum, round_half_away
from pricewise.operators import cleaning

REASONS = ("duplicate_order", "invalid_price_or_quantity", "unknown_product")


def label_counts(recs: DataFrame, label: str) -> DataFrame:
    """Rows per distinct label, largest first."""
    return (recs.groupBy(label).agg(F.count(F.lit(1)).alias("products"))
            .orderBy(F.desc("products"), F.asc(label)))


def elasticity_summary(recs: DataFrame, approx_accuracy: int | None = None) -> DataFrame:
    """Count, mean, sample std, min, interpolated quartiles and max of elasticity.

    Elasticities have 4 decimals in [-3, 3], so the exact percentile buffer
    holds at most 60,001 distinct values whatever the number of products.
    """
    e = F.col("elasticity")
    probs = [0.25, 0.5, 0.75]
    if approx_accuracy is None:
        q = F.percentile(e, F.array(*[F.lit(p) for p in probs]))
    else:
        q = F.percentile_approx(e, probs, approx_accuracy)
    return recs.agg(
        F.count(e).alias("count"), exact_mean(e).alias("mean"), F.stddev_samp(e).alias("std"),
        F.min(e).alias("min"), q.alias("_q"), F.max(e).alias("max"),
    ).select("count", "mean", "std", "min",
             F.col("_q")[0].cast("double").alias("q25"), F.col("_q")[1].cast("double").alias("q50"),
             F.col("_q")[2].cast("double").alias("q75"), "max")


def recommendation_totals(recs: DataFrame) -> DataFrame:
    """Products and summed revenue and units over all recommendations."""
    return recs.agg(
        F.count(F.lit(1)).alias("products"),
        round_half_away(exact_sum("current_revenue"), 2).alias("current_revenue"),
        round_half_away(exact_sum("expected_revenue"), 2).alias("expected_revenue"),
        round_half_away(exact_sum("revenue_impact"), 2).alias("revenue_impact"),
        F.sum("current_units").alias("current_units"),
        exact_sum("expected_units").alias("expected_units"))


def category_recommendation_summary(recs: DataFrame) -> DataFrame:
    """Products, revenue impact and mean price change per category and action."""
    return recs.groupBy("category", "action").agg(
        F.count(F.lit(1)).alias("products"),
        round_half_away(exact_sum("revenue_impact"), 2).alias("revenue_impact"),
        round_half_away(exact_mean("price_change_pct"), 2).alias("mean_price_change_pct"))


def deep_cut_review(recs: DataFrame, threshold_pct: float = -20.0) -> DataFrame:
    """Recommendations cutting the price by more than 20%."""
    return recs.where(F.col("price_change_pct") < F.lit(threshold_pct)).select(
        "product_id", "current_price", "recommended_price", "price_change_pct",
        "demand_cliff_price", "risk_level")


def cliff_below_current_price(current: DataFrame, cliffs: DataFrame) -> DataFrame:
    """Products whose demand cliff lies below the current price."""
    cp = F.col("current_price")
    gap = F.try_divide((F.col("cliff_price") - cp) * F.lit(100.0), cp)
    return (current.join(cliffs, "product_id", "inner")
            .where(F.col("cliff_price") < cp)
            .select("product_id", "current_price", "cliff_price", round_half_away(gap, 2).alias("gap_pct")))


def missing_estimate_products(current: DataFrame, model: DataFrame, master: DataFrame,
                              trimmed: DataFrame) -> DataFrame:
    """Joined products without an elasticity estimate, with why-not counts."""
    missing = current.select("product_id", "category").join(model.select("product_id"), "product_id",
                                                             "left_anti")
    rows = (master.join(missing.select("product_id"), "product_id", "left_semi")
            .groupBy("product_id").agg(F.count(F.lit(1)).alias("master_rows"),
                                       F.count_distinct("price").alias("distinct_prices")))
    kept = (trimmed.join(missing.select("product_id"), "product_id", "left_semi")
            .groupBy("product_id").agg(F.count(F.lit(1)).alias("trimmed_rows")))
    return (missing.join(rows, "product_id", "left").join(kept, "product_id", "left")
            .select("product_id", "category",
                    F.coalesce("master_rows", F.lit(0)).cast("long").alias("master_rows"),
                    F.coalesce("trimmed_rows", F.lit(0)).cast("long").alias("trimmed_rows"),
                    F.coalesce("distinct_prices", F.lit(0)).cast("long").alias("distinct_prices")))


def competitor_sku_stats(prices: DataFrame) -> DataFrame:
    """Observations, valid observations, price range and time span per competitor SKU."""
    valid = F.when(F.col("price") > 0, F.col("price"))
    return prices.groupBy("competitor_product_id").agg(
        F.count(F.lit(1)).alias("observations"),
        F.count(valid).alias("valid_observations"),
        exact_mean(valid).alias("avg_comp_price"),
        F.min(valid).alias("min_price"), F.max(valid).alias("max_price"),
        F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen"))


def repeated_dimension_keys(consumers: DataFrame, geo: DataFrame) -> DataFrame:
    """Keys occurring more than once in buyer profiles or order geography.

    Two aggregations (per distinct full row, then per key), both combined
    map-side, so a key repeated millions of times costs a few rows per task.
    """
    def repeats(df: DataFrame, table: str, key: str) -> DataFrame:
        per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
        return (per_row.groupBy(key)
                .agg(F.sum("_copies").alias("copies"), F.count(F.lit(1)).alias("distinct_rows"))
                .where(F.col("copies") > 1)
                .select(F.lit(table).alias("table_name"), F.col(key).alias("key_value"),
                        "copies", "distinct_rows"))

    return repeats(consumers, "consumer_insights", "user_id").unionByName(
        repeats(geo, "geography_occasion", "order_id"))


def unmatched_dimension_keys(clean_tx: DataFrame, clean_products: DataFrame,
                             clean_consumers: DataFrame, clean_geo: DataFrame) -> DataFrame:
    """Catalogued clean orders without a buyer profile or without a geography row."""
    orders = clean_tx.join(clean_products.select("product_id"), "product_id", "left_semi")
    no_profile = orders.join(clean_consumers.select("user_id"), "user_id", "left_anti")
    no_geo = orders.join(clean_geo.select("order_id"), "order_id", "left_anti")
    return no_profile.agg(F.count(F.lit(1)).alias("orders_unmatched")) \
        .select(F.lit("consumer_insights").alias("dimension"), "orders_unmatched") \
        .unionByName(no_geo.agg(F.count(F.lit(1)).alias("orders_unmatched"))
                     .select(F.lit("geography_occasion").alias("dimension"), "orders_unmatched"))


def rejected_orders(tx: DataFrame, products: DataFrame, cfg: PricingConfig = DEFAULT,
                    kept: DataFrame | None = None) -> DataFrame:
    """Every raw order row that does not reach the joined table, with its reason.

    Raw rows are first counted per distinct full row (combined map-side), so
    exact re-sends never pile up in one task; the kept row of each order id
    is found by the same aggregation as dedup_orders (or passed in as
    `kept` when already stored). Output rows are the raw rows, repeated as
    often as they were received, plus the reason.
    """
    cols = list(tx.columns)
    per_row = tx.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    kept = (kept if kept is not None else cleaning.dedup_orders(tx)).select(
        *[F.col(c).alias(f"_k_{c}") for c in cols])
    joined = per_row.join(kept, per_row["order_id"].eqNullSafe(kept["_k_order_id"]), "inner")
    is_kept = None
    for c in cols:
        same = F.col(c).eqNullSafe(F.col(f"_k_{c}"))
        is_kept = same if is_kept is None else (is_kept & same)
    catalog = products.select(F.col("product_id").alias("_cat_id")).distinct()
    joined = joined.withColumn("_is_kept", is_kept)
    valid = cleaning.is_valid_order(cfg)
    with_cat = joined.join(catalog, joined["product_id"] == catalog["_cat_id"], "left")
    kept_reason = (F.when(~valid, F.lit("invalid_price_or_quantity"))
                   .when(F.col("_cat_id").isNull(), F.lit("unknown_product")))
    dup_n = F.when(F.col("_is_kept"), F.col("_n") - 1).otherwise(F.col("_n"))
    parts = with_cat.select(
        *cols,
        F.array(
            F.struct(F.lit("duplicate_order").alias("reason"), dup_n.alias("n")),
            F.struct(kept_reason.alias("reason"),
                     F.when(F.col("_is_kept"), F.lit(1)).otherwise(F.lit(0)).cast("long").alias("n")),
        ).alias("_parts"))
    parts = (parts.select(*cols, F.explode("_parts").alias("_p"))
             .where(F.col("_p.reason").isNotNull() & (F.col("_p.n") > 0))
             .select(*cols, F.col("_p.reason").alias("reason"), F.col("_p.n").alias("_n")))
    # Repeat each row _n times in chunks, so no single array grows with the copy count.
    chunk = 4096
    outer = F.sequence(F.lit(0).cast("long"), F.floor((F.col("_n") - 1) / F.lit(chunk)).cast("long"))
    parts = parts.select(*cols, "reason", "_n", F.explode(outer).alias("_chunk"))
    inner_n = F.least(F.lit(chunk).cast("long"), F.col("_n") - F.col("_chunk") * F.lit(chunk))
    return (parts.select(*cols, "reason", F.explode(F.sequence(F.lit(1).cast("long"), inner_n)).alias("_i"))
            .select(*cols, "reason"))


def order_rejection_report(tx: DataFrame, products: DataFrame, cfg: PricingConfig = DEFAULT,
                           kept: DataFrame | None = None) -> DataFrame:
    """Raw rows lost per rejection reason and the rows kept; the four add up to all rows."""
    total = tx.agg(F.count(F.lit(1)).alias("n"))
    deduped = kept if kept is not None else cleaning.dedup_orders(tx)
    catalog = products.select("product_id").distinct()
    valid = deduped.where(cleaning.valid_order(cfg))
    with_cat = valid.join(catalog.withColumn("_in", F.lit(True)), "product_id", "left")
    per_order = deduped.agg(
        F.count(F.lit(1)).alias("orders"),
        F.count(F.when(cleaning.is_valid_order(cfg), F.lit(1))).alias("valid"))
    matched = with_cat.agg(F.count(F.when(F.col("_in"), F.lit(1))).alias("matched"))
    one = total.crossJoin(per_order).crossJoin(matched)
    return one.select(F.explode(F.array(
        F.struct(F.lit("duplicate_order").alias("reason"), (F.col("n") - F.col("orders")).alias("rows")),
        F.struct(F.lit("invalid_price_or_quantity").alias("reason"),
                 (F.col("orders") - F.col("valid")).alias("rows")),
        F.struct(F.lit("unknown_product").alias("reason"), (F.col("valid") - F.col("matched")).alias("rows")),
        F.struct(F.lit("kept").alias("reason"), F.col("matched").alias("rows")),
    )).alias("r")).select("r.reason", F.col("r.rows").cast("long").alias("rows"))
