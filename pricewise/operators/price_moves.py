"""Prices over time: indices beside the market's, and what buyers do after a change of price."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricewise.config import DEFAULT, PricingConfig
from pricewise.functions import round_half_away
from pricewise.operators.rules import pricing_action


def _monthly_moves(prices: DataFrame, item: str, time: str, side: str) -> DataFrame:
    """(month, <side>_items, <side>_move): items priced in this month and the one before, and their mean log ratio.

    An item has one mean price a month, so the window sees as many rows of it
    as there are months, however often it was sold.
    """
    monthly = (prices.where(F.col(time).isNotNull())
               .groupBy(F.col(item).alias("item"), F.trunc(F.to_date(time), "month").alias("month"))
               .agg(F.avg("price").alias("price")))
    by_item = Window.partitionBy("item").orderBy("month")
    follows = F.lag("month").over(by_item) == F.add_months("month", -1)
    ratio = F.when(follows, F.ln(F.col("price") / F.lag("price").over(by_item)))
    return (monthly.select("month", ratio.alias("move")).groupBy("month")
            .agg(F.count("move").alias(f"{side}_items"), F.avg("move").alias(f"{side}_move")))


def price_index(orders: DataFrame, products: DataFrame, observations: DataFrame) -> DataFrame:
    """Chained monthly price indices of catalog products and of competitor SKUs, both 100 in the first month.

    Each month moves an index by the geometric mean of the price ratios of the
    items that were also priced in the month before, so a cheap new item
    doesn't look like a price cut. Months without any price have no row.
    """
    own = _monthly_moves(orders.join(products.select("product_id"), "product_id", "left_semi"), "product_id", "order_ts", "own")
    priced = (F.col("price") > 0) & (F.col("price") < float("inf"))
    market = _monthly_moves(observations.where(priced), "competitor_product_id", "timestamp", "market")
    # One row a month is left here, so one task can add them up.
    so_far = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def side(name: str) -> list[Column]:
        return [F.coalesce(f"{name}_items", F.lit(0)).cast("long").alias(f"{name}_items"),
                (100 * F.exp(F.sum(F.coalesce(f"{name}_move", F.lit(0.0))).over(so_far))).alias(f"{name}_index")]

    return own.join(market, "month", "full").select("month", *side("own"), *side("market")).orderBy("month")


def repurchases(orders: DataFrame, categories: DataFrame, days: int = 90, cfg: PricingConfig = DEFAULT) -> DataFrame:
    """How many buyers return within `days` after paying more or less than last time for a product.

    Every purchase but a buyer's first of the product counts, if the orders go on for
    `days` after it. Changes are grouped by category and by the names that
    recommendations give to changes of that size.
    """
    rows = (orders.where(F.col("user_id").isNotNull() & F.col("order_ts").isNotNull())
            .join(categories, "product_id").select("user_id", "product_id", "category", "order_id", "order_ts", "price"))
    wait = F.expr(f"INTERVAL {int(days)} DAYS")
    bought = Window.partitionBy("user_id", "product_id").orderBy("order_ts", F.asc_nulls_last("order_id"))
    before = F.col("before")
    # The last time is a single row.
    cases = (rows.withColumns({"before": F.lag("price").over(bought), "next_ts": F.lead("order_ts").over(bought)})
             .crossJoin(F.broadcast(rows.agg(F.max("order_ts").alias("last_ts"))))
             .where(before.isNotNull() & (F.col("order_ts") + wait <= F.col("last_ts"))))
    change = round_half_away((F.col("price") - before) * 100 / before, 2)
    return (cases.groupBy("category", pricing_action(change, cfg).alias("price_move"))
            .agg(F.count(F.lit(1)).alias("cases"), F.count_if(F.coalesce(F.col("next_ts") <= F.col("order_ts") + wait, F.lit(False))).alias("repurchased"))
            .withColumn("repurchase_rate", F.col("repurchased") / F.col("cases")))
