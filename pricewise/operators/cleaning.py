"""Cleaning of the five raw inputs.

Orders are deduplicated first and validated second, so an order whose
earliest row is invalid disappears even when a later row of it is valid.
Deduplication is an aggregation (min of an ordered struct), not a window.
Orders are dealt out by id first, so that each task sorts a bounded share of
them. Only ids that hold very many rows, such as null, are combined before.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricewise.config import DEFAULT, PricingConfig
from pricewise.functions import exact_mean, round_exact_cents, utrim

TX_COLUMNS = ["order_id", "user_id", "product_id", "price", "quantity", "timestamp", "channel"]
# Order of preference inside one order id: earliest timestamp, then these, all
# ascending with nulls last and exact (binary) string comparison.
DEDUP_ORDER = ["timestamp", "product_id", "price", "quantity", "user_id", "channel"]


def _first_row_struct(order: list[str]) -> Column:
    fields: list[Column] = []
    for name in order:
        fields.append(F.col(name).isNull().alias(f"_null_{name}"))
        fields.append(F.col(name).alias(name))
    return F.struct(*fields)


def _crowded(tx: DataFrame, key: str, most: int) -> Column | None:
    """Which rows may have a key that more than `most` rows share; None if there is no such key."""
    group = F.pmod(F.xxhash64(key), F.lit(1 << 16))
    found = tx.groupBy(group.alias("group")).agg(F.count(F.lit(1)).alias("n"))
    mean = F.lit(most) + F.sum("n").over(Window.partitionBy()) / F.lit(1 << 15)
    crowded = [r["group"] for r in found.withColumn("most", mean).where("n > most").select("group").collect()]
    return group.isin(crowded) if crowded else None


def dedup_orders(tx: DataFrame, key: str = "order_id", order: list[str] | None = None, most: int = 1_000_000,
                 per_task: int = 250_000) -> DataFrame:
    """Keep the earliest raw row per order id; all null ids form one order.

    Ties on timestamp are broken by product_id, price, quantity, user_id and
    channel. Since those are all the other columns, the minimal struct is the
    kept row itself. Columns come back unchanged, partitioned by the key.

    An id that more than `most` rows share is reduced to one row a task
    before its rows meet. Larger tables are dealt out in shares of about
    `per_task` rows, which a task can sort and join in memory.
    """
    order = order or DEDUP_ORDER
    others = [c for c in tx.columns if c != key]
    missing = [c for c in others if c not in order]

    def first_rows(rows: DataFrame) -> DataFrame:
        kept = rows.groupBy(key).agg(F.min(_first_row_struct(order + missing)).alias("_first"))
        return kept.select(key, *[F.col(f"_first.{c}").alias(c) for c in others]).select(*tx.columns)

    shares = -(-tx.count() // per_task)
    crowded = _crowded(tx, key, most)
    if crowded is not None:
        tx = tx.where(~crowded).unionByName(first_rows(tx.where(crowded)))
    if shares <= tx.sparkSession.sparkContext.defaultParallelism:
        return first_rows(tx.repartition(key))
    return first_rows(tx.repartition(shares, key))


def valid_order(cfg: PricingConfig = DEFAULT) -> Column:
    """0 < price < max_price and quantity > 0 (null when either is null).

    As a filter, null drops the row; kept plain so the Parquet scan gets the
    comparisons pushed down.
    """
    price, qty = F.col("price"), F.col("quantity")
    return (price > 0) & (price < F.lit(cfg.max_price)) & (qty > 0)


def is_valid_order(cfg: PricingConfig = DEFAULT) -> Column:
    """valid_order as a true/false flag: a null price or quantity is invalid."""
    return F.coalesce(valid_order(cfg), F.lit(False))


def filter_valid_orders(tx: DataFrame, cfg: PricingConfig = DEFAULT) -> DataFrame:
    """Raw rows with a valid price and quantity, repeats kept."""
    return tx.where(valid_order(cfg))


def with_revenue(tx: DataFrame) -> DataFrame:
    """revenue = price x quantity to 2 places; order_ts = timestamp."""
    return tx.select(
        "order_id", "user_id", "product_id", "price", "quantity",
        round_exact_cents(F.col("price") * F.col("quantity")).alias("revenue"),
        F.col("timestamp").cast("timestamp_ntz").alias("order_ts"),
        "channel",
    )


def clean_transactions(tx: DataFrame, cfg: PricingConfig = DEFAULT) -> DataFrame:
    """Deduplicate to the earliest row, then drop invalid orders, then add revenue."""
    return with_revenue(filter_valid_orders(dedup_orders(tx), cfg))


def category_expr(cfg: PricingConfig = DEFAULT, column: str = "category") -> Column:
    """Null -> 'Unknown'; trimmed value, with exact alias fixes applied after trimming."""
    trimmed = utrim(column)
    expr = F.when(F.col(column).isNull(), F.lit("Unknown"))
    for wrong, right in cfg.category_aliases:
        expr = expr.when(trimmed == F.lit(wrong), F.lit(right))
    expr = expr.otherwise(trimmed)
    if cfg.merge_category_spellings:
        expr = merged_category(expr)
    return expr


def normalize_category(products: DataFrame, cfg: PricingConfig = DEFAULT) -> DataFrame:
    """Each catalog row's product_id with its normalised category."""
    return products.select("product_id", category_expr(cfg).alias("category"))


def merged_category(category: Column) -> Column:
    """Fold spelling variants of one category into one label.

    Case and runs of inner whitespace are ignored, and the result is written
    in title case ('protein bar', 'Protein bar' and 'PROTEIN  BAR' all become
    'Protein Bar'). Blank text stays ''.
    """
    folded = F.lower(F.regexp_replace(category, r"\s+", " "))
    folded = F.regexp_replace(folded, r"^proten ", "protein ")
    return F.initcap(folded)


def _contains_any(text: Column, phrases: tuple[str, ...]) -> Column:
    lowered = F.lower(text)
    hit = None
    for p in phrases:
        cond = lowered.contains(p)
        hit = cond if hit is None else (hit | cond)
    return F.when(F.coalesce(hit, F.lit(False)), F.lit(1)).otherwise(F.lit(0))


def claim_flags(cfg: PricingConfig = DEFAULT, column: str = "claims") -> list[Column]:
    """0/1 flags from free-text claims; null claims give 0."""
    text = F.col(column)
    return [
        _contains_any(text, cfg.high_protein_phrases).alias("is_high_protein"),
        _contains_any(text, cfg.plant_based_phrases).alias("is_plant_based"),
        _contains_any(text, cfg.low_sugar_phrases).alias("is_low_sugar"),
    ]


def clean_product_metadata(products: DataFrame, cfg: PricingConfig = DEFAULT) -> DataFrame:
    """Normalised category, trimmed text, default tags and claim flags."""
    return products.select(
        "product_id",
        category_expr(cfg).alias("category"),
        utrim("claims").alias("claims"),
        F.coalesce(utrim("ingredient_tags"), F.lit("Unknown")).alias("ingredient_tags"),
        *claim_flags(cfg),
        utrim("pack_size").alias("pack_size"),
    )


def clean_consumer_insights(consumers: DataFrame) -> DataFrame:
    """Trimmed persona (null -> 'unclassified') and income bracket; no dedup."""
    return consumers.select(
        "user_id",
        F.coalesce(utrim("persona"), F.lit("unclassified")).alias("persona"),
        utrim("income_bracket").alias("income_bracket"),
    )


def tier_rank(cfg: PricingConfig = DEFAULT, column: str = "city_tier") -> Column:
    trimmed = utrim(column)
    expr = None
    for label, rank in cfg.tier_ranks:
        expr = (F.when(trimmed == F.lit(label), F.lit(rank)) if expr is None
                else expr.when(trimmed == F.lit(label), F.lit(rank)))
    return expr.otherwise(F.lit(cfg.unknown_tier_rank)).cast("int")


def clean_geography_occasion(geo: DataFrame, cfg: PricingConfig = DEFAULT) -> DataFrame:
    """Trimmed state and occasion, city tier as rank 1, 2, 3 or 99; no dedup."""
    return geo.select(
        "order_id",
        utrim("state").alias("state"),
        utrim("occasion").alias("occasion"),
        tier_rank(cfg).alias("tier_rank"),
    )


def valid_competitor_prices(prices: DataFrame) -> DataFrame:
    return prices.where(F.col("price").isNotNull() & (F.col("price") > 0))


def clean_competitor_pricing(prices: DataFrame) -> DataFrame:
    """Mean of each competitor SKU's valid (positive) prices; repeats count."""
    return (valid_competitor_prices(prices)
            .groupBy("competitor_product_id")
            .agg(exact_mean("price").alias("avg_comp_price")))
