"""Per-unit price elasticity of demand from trimmed, equal-count price bands.

Method, for each unit (a product, or a category):

1. Keep orders whose price lies between the unit's discrete 5th and 95th
   percentile, bounds inclusive.
2. Sort the kept orders by price, then by the tie-break columns, and cut
   them into four bands of equal count (earlier bands take the remainder).
3. Drop bands with fewer than five orders.
4. Between each band and the next one, the arc elasticity
   (ln Q2 - ln Q1) / (ln P2 - ln P1) of summed units on mean price, clamped
   to +/-4 and undefined when both bands hold one single price.
5. The unit's elasticity is the mean of its steps weighted by the smaller
   order count of each step, clamped to +/-3 and rounded to 4 places.

Steps 1 to 3 work on price cells, the number of orders and units per unit and
price. A unit has far fewer prices than orders, so a product or category that
holds a third of all orders is small here. Only where a band ends between
orders of the same price do the orders themselves decide, and only those of
that price are read and ranked.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricewise.config import DEFAULT, PricingConfig
from pricewise.functions import clamp, exact_mean, exact_sum, round_half_away
from pricewise.operators.order_stats import ceil_rank, ranked
from pricewise.sources.store import cut_lineage

# Unique row id of the stored joined table (see plans.run); used as the last tie-break.
ROW_ID = "_row_id"
# Most hashes that are broadcast to find orders; about 250 MB in memory.
MOST_MARKS = 5_000_000


def price_cells(rows: DataFrame, unit: list[str], carry: list[str] | None = None) -> DataFrame:
    """Orders and units per unit, carried columns and price."""
    return (rows.where(F.col("price").isNotNull()).groupBy(*unit, *(carry or []), "price")
            .agg(F.count(F.lit(1)).alias("orders"), F.sum("quantity").alias("units")))


def _running(cells: DataFrame, unit: list[str]) -> DataFrame:
    """One row per unit and price: its orders, those up to this price (`through`) and the unit's (`n`)."""
    whole = Window.partitionBy(*unit)
    return (cells.groupBy(*unit, "price").agg(F.sum("orders").alias("orders"))
            .withColumn("through", F.sum("orders").over(whole.orderBy("price")))
            .withColumn("n", F.sum("orders").over(whole)))


def trim_bounds(cells: DataFrame, unit: list[str], cfg: PricingConfig = DEFAULT) -> DataFrame:
    """Per unit, the discrete p5 and p95 price."""
    return _running(cells, unit).groupBy(*unit).agg(*[
        F.min(F.when(F.col("through") >= ceil_rank(F.col("n"), *p), F.col("price"))).alias(name)
        for name, p in (("p5", cfg.trim_low), ("p95", cfg.trim_high))])


def _inside() -> Column:
    return (F.col("price") >= F.col("p5")) & (F.col("price") <= F.col("p95"))


def trim_price_outliers(master: DataFrame, unit: list[str] | None = None,
                        cfg: PricingConfig = DEFAULT) -> DataFrame:
    """Orders priced within their unit's discrete [p5, p95], with p5 and p95 attached.

    The bounds are stored before the join, so that adaptive execution can
    split a hot unit's orders over many tasks.
    """
    unit = unit or ["product_id"]
    bounds = cut_lineage(trim_bounds(price_cells(master, unit), unit, cfg))
    keep = ["product_id", "category", "order_id", "price", "quantity", *[c for c in [ROW_ID] if c in master.columns]]
    return master.select(*dict.fromkeys(keep + unit)).join(bounds, unit).where(_inside())


def band_cuts(cells: DataFrame, unit: list[str], cfg: PricingConfig = DEFAULT) -> DataFrame:
    """Per unit, where each of the first n_bands - 1 bands ends: columns cut1, cut2, ...

    With n orders, band b holds n // k plus one for the first n % k bands. A
    cut is the price of the band's last order, the number of orders of that
    price up to it (`take`), and whether these are all of them (`whole`).
    """
    k, n = cfg.n_bands, F.col("n")
    before = F.col("through") - F.col("orders")

    def cut(b: int) -> Column:
        last = b * F.floor(n / k) + F.least(F.lit(b), n % k)
        return F.min(F.when(F.col("through") >= last, F.struct(
            "price", (last - before).alias("take"), (F.col("through") == last).alias("whole")))).alias(f"cut{b}")

    return _running(cells, unit).groupBy(*unit).agg(*[cut(b) for b in range(1, k)])


def _cut_columns(cfg: PricingConfig) -> list[str]:
    return [f"cut{b}" for b in range(1, cfg.n_bands)]


def _divided(cfg: PricingConfig) -> Column:
    """Whether a band ends between orders of this row's price."""
    return reduce(or_, [(F.col("price") == F.col(c)["price"]) & ~F.col(c)["whole"] for c in _cut_columns(cfg)])


def _band(cfg: PricingConfig, rank: Column | None = None) -> Column:
    """1 plus the number of cuts that lie before the row; `rank` is its place among orders of its price."""
    def passed(cut: Column) -> Column:
        beyond = F.col("price") > cut["price"]
        return beyond if rank is None else beyond | ((F.col("price") == cut["price"]) & (rank > cut["take"]))

    return sum((passed(F.col(c)).cast("long") for c in _cut_columns(cfg)), F.lit(1).cast("long"))


def _ranked_at_price(rows: DataFrame, unit: list[str], ties: list[str]) -> DataFrame:
    last = [ROW_ID] if ROW_ID in rows.columns else ["quantity"]
    return ranked(rows, [*unit, "price"], [*ties, *last])


def _orders_at(orders: DataFrame, prices: DataFrame, keys: list[str], most: int = MOST_MARKS) -> DataFrame:
    """`orders` joined to `prices` by `keys`.

    A hash of each key is broadcast first, so that only orders that may match are
    shuffled where `prices` itself is too large to be broadcast.
    """
    if prices.count() <= most:
        marks = F.broadcast(prices.select(F.xxhash64(*keys).alias("_mark")))
        orders = orders.join(marks, F.xxhash64(*[orders[c] for c in keys]) == marks["_mark"], "left_semi")
    return orders.join(prices, keys)


def price_bands(trimmed: DataFrame, unit: list[str] | None = None, ties: list[str] | None = None,
                cfg: PricingConfig = DEFAULT) -> DataFrame:
    """Each trimmed order with its equal-count price band (1..n_bands).

    Orders of one price are ordered by `ties` (the order id), then by the
    joined table's row id.
    """
    unit, ties = unit or ["product_id"], ties or ["order_id"]
    cuts = cut_lineage(band_cuts(price_cells(trimmed, unit), unit, cfg))
    held = trimmed.join(cuts, unit)
    plain = held.where(~_divided(cfg)).withColumn("price_band", _band(cfg))
    divided = _ranked_at_price(held.where(_divided(cfg)), unit, ties).withColumn("price_band", _band(cfg, F.col("rank")))
    columns = [*trimmed.columns, "price_band"]
    return plain.select(*columns).unionByName(divided.select(*columns))


def banded_cells(master: DataFrame, unit: list[str] | None = None, ties: list[str] | None = None,
                 cfg: PricingConfig = DEFAULT, carry: list[str] | None = None,
                 bounds: DataFrame | None = None) -> DataFrame:
    """Orders and units per unit, price band and price, for the orders that trimming keeps.

    `bounds` (unit, p5, p95) replaces the exact percentiles. Of the orders
    themselves, only those at prices where a band ends part-way are read.
    """
    unit, ties = unit or ["product_id"], ties or ["order_id"]
    carry = carry if carry is not None else (["category"] if "category" not in unit else [])
    cells = cut_lineage(price_cells(master, unit, carry))
    bounds = bounds if bounds is not None else trim_bounds(cells, unit, cfg)
    kept = cut_lineage(cells.join(bounds, unit).where(_inside()).select(*cells.columns))
    held = cut_lineage(kept.join(band_cuts(kept, unit, cfg), unit))
    plain = held.where(~_divided(cfg)).withColumn("price_band", _band(cfg))
    at_cuts = cut_lineage(held.where(_divided(cfg)).select(*unit, "price", *_cut_columns(cfg)).distinct())
    columns = dict.fromkeys([*unit, *carry, "price", "quantity", *ties, *[c for c in [ROW_ID] if c in master.columns]])
    divided = (_ranked_at_price(_orders_at(master.select(*columns), at_cuts, [*unit, "price"]), unit, ties)
               .withColumn("price_band", _band(cfg, F.col("rank"))))
    keys = [*unit, *carry, "price_band"]
    return plain.select(*keys, "price", "orders", "units").unionByName(price_cells(divided, keys))


def band_stats(cells: DataFrame, unit: list[str] | None = None,
               cfg: PricingConfig = DEFAULT, carry: list[str] | None = None) -> DataFrame:
    """Mean price, summed units and order count per unit and band of `banded_cells`, dropping sparse bands."""
    unit = unit or ["product_id"]
    carry = carry if carry is not None else (["category"] if "category" not in unit else [])
    # Exact sums, as in functions.exact_mean.
    paid = F.sum(F.col("price").cast("decimal(16,6)") * F.col("orders")).cast("double")
    return (cells.groupBy(*unit, *carry, "price_band")
            .agg((paid / F.sum("orders")).alias("band_price"),
                 F.sum("units").alias("band_qty"),
                 F.sum("orders").alias("band_orders"),
                 F.min("price").alias("band_min_price"),
                 F.max("price").alias("band_max_price"))
            .where(F.col("band_orders") >= F.lit(cfg.min_band_orders)))


def step_elasticity(stats: DataFrame, unit: list[str] | None = None,
                    cfg: PricingConfig = DEFAULT, carry: list[str] | None = None) -> DataFrame:
    """Clamped log-log elasticity from each surviving band to the adjacent next band.

    Null when both bands consist of one single price: bands are sorted, so
    that is exactly when the lower band's minimum equals the upper band's
    maximum (comparing float means could differ in the last bit instead).
    The window holds at most n_bands rows per unit.
    """
    unit = unit or ["product_id"]
    carry = carry if carry is not None else (["category"] if "category" not in unit else [])
    w = Window.partitionBy(*unit).orderBy("price_band")
    nxt = {c: F.lead(c).over(w) for c in
           ["price_band", "band_price", "band_qty", "band_orders", "band_max_price"]}
    s = stats.select(*unit, *carry, "price_band", "band_price", "band_qty", "band_orders",
                     "band_min_price", *[v.alias(f"next_{k}") for k, v in nxt.items()])
    s = s.where(F.col("next_price_band") == F.col("price_band") + 1)
    slope = F.try_divide(F.log(F.col("next_band_qty").cast("double")) - F.log(F.col("band_qty").cast("double")),
                         F.log(F.col("next_band_price")) - F.log(F.col("band_price")))
    step = F.when(F.col("band_min_price") == F.col("next_band_max_price"), F.lit(None).cast("double")) \
        .otherwise(clamp(slope, -cfg.step_clamp, cfg.step_clamp))
    return s.select(*unit, *carry, "price_band", step.alias("step_elasticity"),
                    F.least("band_orders", "next_band_orders").alias("step_weight"))


def weighted_elasticity(steps: DataFrame, unit: list[str] | None = None,
                        cfg: PricingConfig = DEFAULT, carry: list[str] | None = None) -> DataFrame:
    """Weighted mean of non-null steps per unit, clamped and rounded.

    A unit has at most n_bands - 1 steps; they are summed in band order from
    a sorted array, so the result does not depend on partitioning.
    """
    unit = unit or ["product_id"]
    carry = carry if carry is not None else (["category"] if "category" not in unit else [])
    valid = steps.where(F.col("step_elasticity").isNotNull())
    agg = valid.groupBy(*unit, *carry).agg(
        F.array_sort(F.collect_list(F.struct("price_band", "step_elasticity", "step_weight"))).alias("_s"))
    num = F.aggregate("_s", F.lit(0.0), lambda acc, x: acc + x["step_elasticity"] * x["step_weight"])
    den = F.aggregate("_s", F.lit(0).cast("long"), lambda acc, x: acc + x["step_weight"])
    e = round_half_away(clamp(F.try_divide(num, den), -cfg.elasticity_clamp, cfg.elasticity_clamp),
                        cfg.elasticity_digits)
    return agg.select(*unit, *carry, e.alias("elasticity"), den.alias("estimation_confidence"))


def product_totals(master: DataFrame) -> DataFrame:
    """Untrimmed mean price, revenue and units per product over all master rows."""
    return master.groupBy("product_id").agg(
        round_half_away(exact_mean("price"), 2).alias("avg_price"),
        round_half_away(exact_sum("revenue"), 2).alias("total_revenue"),
        F.sum("quantity").alias("total_units"))


def fit_elasticity(master: DataFrame, unit: list[str] | None = None,
                   ties: list[str] | None = None, cfg: PricingConfig = DEFAULT,
                   carry: list[str] | None = None, bounds: DataFrame | None = None) -> DataFrame:
    """Trim, band, summarise and step: one estimate per unit with a usable step."""
    stats = band_stats(banded_cells(master, unit, ties, cfg, carry, bounds), unit, cfg, carry)
    return weighted_elasticity(step_elasticity(stats, unit, cfg, carry), unit, cfg, carry)


def product_elasticity(master: DataFrame, cfg: PricingConfig = DEFAULT) -> DataFrame:
    """The elasticity model: one row per product with an estimate, plus its totals."""
    fitted = fit_elasticity(master, ["product_id"], ["order_id"], cfg, ["category"])
    return (fitted.join(product_totals(master), "product_id", "inner")
            .select("product_id", "category", "elasticity", "estimation_confidence",
                    "avg_price", "total_revenue", "total_units"))


def category_elasticity(master: DataFrame, cfg: PricingConfig = DEFAULT) -> DataFrame:
    """The same estimator with the category as the unit; ties by order and product id."""
    return fit_elasticity(master, ["category"], ["order_id", "product_id"], cfg, [])


def persona_elasticity(master: DataFrame, cfg: PricingConfig = DEFAULT) -> DataFrame:
    """The same estimator with the buyer persona as the unit (buyers with a profile only)."""
    return fit_elasticity(master.where(F.col("persona").isNotNull()), ["persona"], ["order_id", "product_id"], cfg, [])


def elasticity_class(e: Column | str, cfg: PricingConfig = DEFAULT) -> Column:
    """Label by |elasticity|: below 0.5, below 1, below 2, else highly elastic."""
    a = F.abs(F.col(e) if isinstance(e, str) else e)
    (c1, c2, c3), (l1, l2, l3, l4) = cfg.class_cuts, cfg.class_labels
    return (F.when(a < c1, F.lit(l1)).when(a < c2, F.lit(l2))
            .when(a < c3, F.lit(l3)).otherwise(F.lit(l4)))


def with_elasticity_class(model: DataFrame, cfg: PricingConfig = DEFAULT) -> DataFrame:
    return model.select("product_id", "elasticity", elasticity_class("elasticity", cfg).alias("elasticity_class"))


def most_sensitive_products(model: DataFrame, cfg: PricingConfig = DEFAULT) -> DataFrame:
    """The k products with the largest |elasticity| (a top-k report)."""
    return (model.orderBy(F.abs("elasticity").desc(), F.asc("product_id"))
            .limit(cfg.top_k)
            .select("product_id", "category", "elasticity",
                    elasticity_class("elasticity", cfg).alias("elasticity_class")))
