"""Pricing rules: adjustment, recommended price, projection, impact and labels.

Each rule is a projection over one row per product; in every ladder the
first matching branch wins. The cliff and floor ratios may be columns, so
one plan can price several scenarios at once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewise.config import DEFAULT, PricingConfig
from pricewise.functions import round_half_away
from pricewise.operators.elasticity import elasticity_class


def _c(x: Column | float | str) -> Column:
    if isinstance(x, Column):
        return x
    if isinstance(x, str):
        return F.col(x)
    return F.lit(float(x))


def base_points(e: Column, cfg: PricingConfig = DEFAULT) -> Column:
    a = F.abs(e)
    (c1, c2, c3), (b1, b2, b3, b4) = cfg.class_cuts, cfg.base_points
    return (F.when(a < c1, F.lit(b1)).when(a < c2, F.lit(b2))
            .when(a < c3, F.lit(b3)).otherwise(F.lit(b4)))


def price_adjustment(signals: DataFrame, cfg: PricingConfig = DEFAULT) -> DataFrame:
    """raw_adj_pp = base points for |e| plus the bonuses (null as 0), clamped to +/-cap."""
    raw = (base_points(F.col("elasticity"), cfg)
           + F.coalesce(F.col("trend_bonus_pp"), F.lit(0))
           + F.coalesce(F.col("geo_bonus_pp"), F.lit(0))
           + F.coalesce(F.col("comp_bonus_pp"), F.lit(0))).cast("double")
    cap = cfg.adjustment_cap
    return (signals.withColumn("raw_adj_pp", raw)
            .withColumn("total_adj_pp", F.greatest(F.lit(-cap), F.least(F.lit(cap), F.col("raw_adj_pp")))))


def recommended_price(adjusted: DataFrame, cfg: PricingConfig = DEFAULT,
                      cliff_ratio: Column | float | None = None,
                      floor_ratio: Column | float | None = None) -> DataFrame:
    """Target price, capped below the cliff when raising and floored when cutting.

    The raise cap can lie below the current price, which turns a raise into
    a cut; with `no_cut_from_raise_cap` such a raise holds the current price.
    With `hold_price_without_estimate` an unmodelled product keeps its price.
    """
    cliff_ratio = _c(cfg.cliff_ratio if cliff_ratio is None else cliff_ratio)
    floor_ratio = _c(cfg.floor_ratio if floor_ratio is None else floor_ratio)
    cp, adj = F.col("current_price"), F.col("total_adj_pp")
    target = cp * (F.lit(1.0) + adj / F.lit(100.0))
    raised = F.least(target, F.col("cliff_price") * cliff_ratio)
    if cfg.no_cut_from_raise_cap:
        raised = F.greatest(raised, cp)
    price = F.when(adj > 0, raised).otherwise(F.greatest(target, cp * floor_ratio))
    if cfg.hold_price_without_estimate and "has_estimate" in adjusted.columns:
        price = F.when(F.col("has_estimate"), price).otherwise(cp)
    return adjusted.withColumn("recommended_price", round_half_away(price, 2))


def demand_projection(priced: DataFrame) -> DataFrame:
    """pct_price_change to 6 places; expected_units = max(0, units * (1 + e * d)) from the unrounded d."""
    cp = F.col("current_price")
    d = F.try_divide(F.col("recommended_price") - cp, F.when(cp != 0, cp))
    units = F.greatest(F.lit(0.0), F.col("current_units") * (F.lit(1.0) + F.col("elasticity") * d))
    return (priced.withColumn("pct_price_change", round_half_away(d, 6))
            .withColumn("expected_units", round_half_away(units, 0)))


def revenue_impact(projected: DataFrame, cfg: PricingConfig = DEFAULT) -> DataFrame:
    """Price change, projected revenue and its change, each to 2 places.

    By default the impact is measured against current revenue, which is
    quantity-weighted while the current price is an unweighted mean, so an
    unchanged price still shows an impact. With `impact_vs_current_price`
    it is measured against current price x current units instead.
    """
    rec, units = F.col("recommended_price"), F.col("expected_units")
    baseline = (F.col("current_price") * F.col("current_units") if cfg.impact_vs_current_price
                else F.col("current_revenue"))
    return (projected
            .withColumn("price_change_abs", round_half_away(rec - F.col("current_price"), 2))
            .withColumn("price_change_pct", round_half_away(F.col("pct_price_change") * F.lit(100.0), 2))
            .withColumn("expected_revenue", round_half_away(rec * units, 2))
            .withColumn("revenue_impact", round_half_away(rec * units - baseline, 2)))


def pricing_action(pct: Column, cfg: PricingConfig = DEFAULT) -> Column:
    """Action from the 2-place percent change: above 8, 2, -2, -8, else a reduction."""
    (c1, c2, c3, c4), (a1, a2, a3, a4, a5) = cfg.action_cuts, cfg.action_labels
    return (F.when(pct > c1, F.lit(a1)).when(pct > c2, F.lit(a2)).when(pct > c3, F.lit(a3))
            .when(pct > c4, F.lit(a4)).otherwise(F.lit(a5)))


def risk_level(cfg: PricingConfig = DEFAULT) -> Column:
    """Risk from |e|, the 6-place move size and closeness to the demand cliff."""
    a = F.abs(F.col("elasticity"))
    big = F.abs(F.col("pct_price_change")) > F.lit(cfg.big_move)
    high, review, cliff, low = cfg.risk_labels
    return (F.when((a > F.lit(cfg.risk_high_elasticity)) & big, F.lit(high))
            .when((a > F.lit(cfg.risk_medium_elasticity)) & big, F.lit(review))
            .when(F.col("recommended_price") > F.col("cliff_price") * F.lit(cfg.cliff_warning_ratio), F.lit(cliff))
            .otherwise(F.lit(low)))


def apply_rules(signals: DataFrame, cfg: PricingConfig = DEFAULT,
                cliff_ratio: Column | float | None = None,
                floor_ratio: Column | float | None = None) -> DataFrame:
    """All rules in order, adding every intermediate column."""
    df = price_adjustment(signals, cfg)
    df = recommended_price(df, cfg, cliff_ratio, floor_ratio)
    df = demand_projection(df)
    df = revenue_impact(df, cfg)
    return (df.withColumn("elasticity_class", elasticity_class("elasticity", cfg))
            .withColumn("demand_cliff_price", round_half_away("cliff_price", 2))
            .withColumn("action", pricing_action(F.col("price_change_pct"), cfg))
            .withColumn("risk_level", risk_level(cfg)))
