"""Every tunable constant of the pricing job, with the defaults it ships with."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class PricingConfig:
    """Constants of cleaning, modelling and the pricing rules.

    Probabilities that pick an order statistic are exact fractions
    (numerator, denominator) so that ranks such as ceil(0.05 * n) are computed
    in integer arithmetic and never drift by one through floating point.
    """

    # Cleaning: a valid order has 0 < price < max_price and quantity > 0.
    max_price: float = 5000.0
    # Category spellings fixed after trimming (exact, case-sensitive match).
    category_aliases: tuple[tuple[str, str], ...] = (("Proten Shake", "Protein Shake"),)
    # Claim phrases, each matched with a hyphen or a single space.
    high_protein_phrases: tuple[str, ...] = ("high-protein", "high protein")
    plant_based_phrases: tuple[str, ...] = ("plant-based", "plant based")
    low_sugar_phrases: tuple[str, ...] = ("low-sugar", "low sugar")
    # Tier labels and their ranks; anything else ranks unknown_tier_rank.
    tier_ranks: tuple[tuple[str, int], ...] = (("Tier 1", 1), ("Tier 2", 2), ("Tier 3", 3))
    unknown_tier_rank: int = 99

    # Elasticity model.
    trim_low: tuple[int, int] = (5, 100)      # 5th percentile, discrete
    trim_high: tuple[int, int] = (95, 100)    # 95th percentile, discrete
    n_bands: int = 4                          # equal-count price bands
    min_band_orders: int = 5                  # bands with fewer orders are dropped
    step_clamp: float = 4.0                   # each band-to-band step is clamped to +/- this
    elasticity_clamp: float = 3.0             # the weighted mean is clamped to +/- this
    elasticity_digits: int = 4

    # Elasticity classes by |e|: below 0.5, 1, 2, and the rest.
    class_cuts: tuple[float, float, float] = (0.5, 1.0, 2.0)
    class_labels: tuple[str, str, str, str] = (
        "INELASTIC", "MODERATELY ELASTIC", "ELASTIC", "HIGHLY ELASTIC")

    # Demand cliff: fixed-width price bands over untrimmed orders.
    cliff_band_width: float = 10.0
    cliff_min_orders: int = 3
    cliff_drop_pct: float = -25.0             # change strictly below this is a cliff

    # Context bonuses, in percentage points.
    trend_points: int = 3
    geo_points: int = 2
    geo_share_pct: float = 40.0               # Tier-1 revenue share strictly above this
    comp_low_points: int = 3                  # priced strictly below the market q25
    comp_high_points: int = -2                # priced strictly above the market q75
    market_low: tuple[int, int] = (25, 100)
    market_high: tuple[int, int] = (75, 100)

    # Pricing rules.
    base_points: tuple[float, float, float, float] = (10.0, 6.0, 0.0, -6.0)
    adjustment_cap: float = 20.0
    cliff_ratio: float = 0.88                 # raises stop at this share of the cliff price
    floor_ratio: float = 0.80                 # cuts stop at this share of the current price
    action_cuts: tuple[float, float, float, float] = (8.0, 2.0, -2.0, -8.0)
    action_labels: tuple[str, str, str, str, str] = (
        "RAISE PRICE", "SLIGHT RAISE", "MAINTAIN", "SLIGHT REDUCE", "REDUCE PRICE")
    big_move: float = 0.05                    # |price change ratio| strictly above this
    risk_high_elasticity: float = 2.0
    risk_medium_elasticity: float = 1.0
    cliff_warning_ratio: float = 0.95
    # Risk labels; the dash is U+2014 with a space on each side.
    risk_labels: tuple[str, str, str, str] = (
        "HIGH — monitor weekly",
        "MEDIUM — review after 2 weeks",
        "MEDIUM — approaching demand cliff",
        "LOW — safe to implement",
    )
    top_k: int = 15

    # Opt-in corrections of known weaknesses of the default rules (all off).
    merge_category_spellings: bool = False
    no_cut_from_raise_cap: bool = False
    impact_vs_current_price: bool = False
    hold_price_without_estimate: bool = False

    def corrected(self) -> "PricingConfig":
        """The same constants with every correction switched on."""
        from dataclasses import replace

        return replace(
            self,
            merge_category_spellings=True,
            no_cut_from_raise_cap=True,
            impact_vs_current_price=True,
            hold_price_without_estimate=True,
        )


DEFAULT = PricingConfig()
