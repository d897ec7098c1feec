"""Price elasticity of every product sold, also of those with few orders.

A straight line through a product's orders, quantity on price and both relative
to the product's means, has the elasticity as its slope. Where orders are few
or prices hardly vary, that slope is mostly noise. It is therefore drawn towards
the mean slope of the product's category, and that towards the mean of the
catalog: the more uncertain it is, and the less products (or categories) differ
among themselves, the further.

Orders are read once, into sums per product that are combined before the
shuffle. Everything else works on one row a product.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewise.config import DEFAULT, PricingConfig
from pricewise.functions import clamp, exact_mean, round_half_away
from pricewise.operators.elasticity import fit_elasticity
from pricewise.operators.history import in_year
from pricewise.sources.store import cut_lineage

# Variance of relative quantities where no product has enough orders to tell.
_UNKNOWN_NOISE = 1.0


def demand_lines(rows: DataFrame) -> DataFrame:
    """Per product: category, orders, and the sums of squares (xx, yy) and products (xy) of relative price x and quantity y.

    xx and xy are 0 for a product with a single price. Sums of orders are decimals, so their order doesn't matter.
    """
    price, quantity = F.col("price").cast("decimal(14,6)"), F.col("quantity").cast("decimal(19,0)")
    sums = {"p": price, "q": quantity, "pp": price * price, "pq": price * quantity, "qq": (quantity * quantity).cast("decimal(38,0)")}
    made = rows.groupBy("product_id").agg(
        F.min("category").alias("category"), F.count(F.lit(1)).alias("orders"), (F.min("price") < F.max("price")).alias("varies"),
        *[F.sum(value).cast("double").alias(name) for name, value in sums.items()])

    def relative(a: str, b: str) -> Column:
        return F.col("orders") * (F.col("orders") * F.col(a + b) / (F.col(a) * F.col(b)) - 1)

    return made.select("product_id", "category", "orders", relative("q", "q").alias("yy"),
                       *[F.when(F.col("varies"), relative("p", b)).otherwise(0.0).alias(f"x{axis}") for b, axis in (("p", "x"), ("q", "y"))])


def _spread(slopes: DataFrame, *group: str) -> float:
    """Variance of true slopes within groups: how far estimates scatter beyond their own variance."""
    weight = 1 / F.col("variance")
    groups = slopes.groupBy(*group).agg(
        F.count(F.lit(1)).alias("k"), F.sum(weight).alias("w"), F.sum(weight * weight).alias("ww"),
        F.sum(weight * F.col("slope")).alias("ws"), F.sum(weight * F.col("slope") * F.col("slope")).alias("wss")).where("k > 1")
    beyond = F.try_divide(F.sum(F.col("wss") - F.col("ws") * F.col("ws") / F.col("w") - (F.col("k") - 1)), F.sum(F.col("w") - F.col("ww") / F.col("w")))
    return max(0.0, groups.agg(beyond).first()[0] or 0.0)


def _means(slopes: DataFrame, spread: float, *group: str) -> DataFrame:
    """Mean slope per group and its variance, if true slopes vary by `spread`."""
    weight = 1 / (F.col("variance") + spread)
    return slopes.groupBy(*group).agg((F.sum(weight * F.col("slope")) / F.sum(weight)).alias("slope"), (1 / F.sum(weight)).alias("variance"))


def _drawn(slope: str, variance: str, spread: float, mean: Column) -> Column:
    """The slope drawn towards `mean`, which also stands in for a missing one."""
    return mean + F.coalesce(spread / (spread + F.col(variance)) * (F.col(slope) - mean), F.lit(0.0))


def catalog_elasticity(rows: DataFrame, cfg: PricingConfig = DEFAULT) -> DataFrame:
    """(product_id, category, elasticity) for every product in `rows`; 0 where no product's price varies."""
    lines = cut_lineage(demand_lines(rows))
    usable = lines.where("xx > 0")
    noise = usable.where("orders > 2").agg(
        F.sum(F.col("yy") - F.col("xy") * F.col("xy") / F.col("xx")) / F.sum(F.col("orders") - 2)).first()[0]
    # Above 0, as quantities that never vary would make every variance 0.
    noise = _UNKNOWN_NOISE if noise is None else max(noise, 1e-9)
    slopes = usable.select("product_id", "category", (F.col("xy") / F.col("xx")).alias("slope"), (noise / F.col("xx")).alias("variance"))
    among_products = _spread(slopes, "category")
    categories = cut_lineage(_means(slopes, among_products, "category"))
    among_categories = _spread(categories)
    catalog = F.lit(_means(categories, among_categories).first()["slope"] or 0.0)
    own = slopes.drop("category")
    shared = categories.select("category", F.col("slope").alias("category_slope"), F.col("variance").alias("category_variance"))
    mean = _drawn("category_slope", "category_variance", among_categories, catalog)
    return lines.join(own, "product_id", "left").join(shared, "category", "left").select(
        "product_id", "category", round_half_away(clamp(_drawn("slope", "variance", among_products, mean),
                                                        -cfg.elasticity_clamp, cfg.elasticity_clamp), cfg.elasticity_digits).alias("elasticity"))


def elasticity_now_and_before(master: DataFrame, before: int = 2024, cfg: PricingConfig = DEFAULT) -> DataFrame:
    """Each product's elasticity from all orders, and from those of the year `before` (null without any)."""
    earlier = catalog_elasticity(master.where(in_year(before)), cfg).select("product_id", F.col("elasticity").alias(f"elasticity_{before}"))
    return catalog_elasticity(master, cfg).join(earlier, "product_id", "left")


def quantity_errors(master: DataFrame, estimates: DataFrame, before: int = 2024, after: int = 2025, cfg: PricingConfig = DEFAULT) -> DataFrame:
    """Mean squared error of the quantities of one year's orders, predicted from the year before.

    One row for products that the banded model has no estimate for, one for all.
    `catalog_error` is that of `estimates`, `banded_error` that of the banded model, which
    takes demand as fixed where it has no estimate.
    """
    earlier = master.where(in_year(before))
    banded = fit_elasticity(earlier, ["product_id"], ["order_id"], cfg, ["category"]).select("product_id", F.col("elasticity").alias("banded"))
    products = cut_lineage(earlier.groupBy("product_id").agg(exact_mean("price").alias("usual_price"), exact_mean("quantity").alias("usual_quantity"))
                           .join(estimates.select("product_id", F.col(f"elasticity_{before}").alias("catalog")), "product_id")
                           .join(banded, "product_id", "left"))
    change = (F.col("price") - F.col("usual_price")) / F.col("usual_price")

    def error(elasticity: Column) -> Column:
        missed = F.col("usual_quantity") * F.greatest(F.lit(0.0), 1 + elasticity * change) - F.col("quantity")
        return missed * missed

    sums = (master.where(in_year(after)).select("product_id", "price", "quantity").join(products, "product_id")
            .select(F.col("banded").isNull().alias("unmodelled"), error(F.col("catalog")).alias("catalog"),
                    error(F.coalesce("banded", F.lit(0.0))).alias("banded"))
            .groupBy("unmodelled").agg(F.count(F.lit(1)).alias("orders"), F.sum("catalog").alias("catalog"), F.sum("banded").alias("banded")))
    scopes = F.explode(F.when(F.col("unmodelled"), F.array(F.lit("without banded estimate"), F.lit("all"))).otherwise(F.array(F.lit("all"))))
    return sums.select(scopes.alias("products"), "orders", "catalog", "banded").groupBy("products").agg(
        F.sum("orders").alias("orders"), *[round_half_away(F.sum(c) / F.sum("orders"), 6).alias(f"{c}_error") for c in ("catalog", "banded")])
