"""Column-level helpers: trimming, rounding, clamping and exact money sums."""

from pricewise.functions.columns import (
    clamp,
    exact_mean,
    exact_sum,
    round_exact_cents,
    round_half_away,
    utrim,
)

__all__ = ["clamp", "exact_mean", "exact_sum", "round_exact_cents", "round_half_away", "utrim"]
