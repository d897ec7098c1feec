"""Products that share buyers, where demand may go when a price rises."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricewise.sources.store import cut_lineage


def finding_buyers(held: DataFrame, products: DataFrame, min_shared: int) -> DataFrame:
    """The rows of `held` (category, product_id, user_id, bit) through which pairs are found.

    Without a bit, a buyer finds all its products of at least `min_shared` buyers. One
    with a bit finds those that `min_shared` - 1 busier ones bought too, and doesn't
    count, as the masks of `products` (category, product_id, buyers, mask) have it.
    """
    busier = F.bit_count(F.col("mask").bitwiseAND(F.col("bit") - 1))
    return (held.join(products.where(F.col("buyers") >= min_shared), ["category", "product_id"])
            .where(F.col("bit").isNull() | (busier >= min_shared - 1))
            .select("category", "user_id", F.col("product_id").alias("a"), F.col("bit").isNull().cast("long").alias("counts")))


def substitute_products(orders: DataFrame, categories: DataFrame, partners: int = 5, min_shared: int = 5) -> DataFrame:
    """For each product, the products of its category with the largest overlap of buyers.

    `overlap` is the number of buyers of both products by that of either. Pairs with fewer
    than `min_shared` common buyers don't count.

    Pairs are found through their buyers, which is costly for a buyer of very
    many products, such as a reseller or a shared guest account. The 63 buyers
    with the most products in a category are therefore counted as one bit each in a
    mask per product. They find a pair only where both products have `min_shared` - 1
    still busier buyers: of the buyers that a pair has in common, the least busy
    one always does.
    """
    bought = cut_lineage(orders.where(F.col("user_id").isNotNull()).select("user_id", "product_id").distinct()
                         .join(categories.select("product_id", "category").distinct(), "product_id"))
    most = Window.partitionBy("category").orderBy(F.desc("products"), "user_id")
    busiest = cut_lineage(bought.groupBy("category", "user_id").agg(F.count(F.lit(1)).alias("products"))
                          .withColumn("place", F.row_number().over(most)).where(F.col("place") <= 63)
                          .select("category", "user_id", F.expr("shiftleft(1L, place - 1)").alias("bit")))
    held = bought.join(busiest, ["category", "user_id"], "left")
    products = cut_lineage(held.groupBy("category", "product_id").agg(
        F.count(F.lit(1)).alias("buyers"), F.coalesce(F.bit_or("bit"), F.lit(0)).alias("mask")))
    others = cut_lineage(finding_buyers(held, products, min_shared))
    pairs = (others.join(others.select("category", "user_id", F.col("a").alias("b")), ["category", "user_id"]).where("a < b")
             .groupBy("category", "a", "b").agg(F.sum("counts").alias("found")))
    for end in ("a", "b"):
        pairs = pairs.join(products.select("category", *[F.col(c).alias(name) for c, name in (
            ("product_id", end), ("buyers", f"buyers_{end}"), ("mask", f"mask_{end}"))]), ["category", end])
    shared = F.col("found") + F.bit_count(F.col("mask_a").bitwiseAND(F.col("mask_b")))
    counted = pairs.withColumn("shared_buyers", shared).where(F.col("shared_buyers") >= min_shared).withColumn(
        "overlap", F.col("shared_buyers") / (F.col("buyers_a") + F.col("buyers_b") - F.col("shared_buyers")))
    both_ways = counted.select(F.explode(F.array(*[F.struct(F.col(one).alias("product_id"), F.col(other).alias("other_product_id"))
                                                   for one, other in (("a", "b"), ("b", "a"))])).alias("pair"), "shared_buyers", "overlap")
    best = Window.partitionBy("product_id").orderBy(F.desc("overlap"), "other_product_id")
    return (both_ways.select("pair.*", "shared_buyers", "overlap").withColumn("rank", F.row_number().over(best))
            .where(F.col("rank") <= partners).select("product_id", "rank", "other_product_id", "shared_buyers", "overlap"))
