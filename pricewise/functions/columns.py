"""Column expressions shared by every operator.

All of them are built from pyspark.sql.functions, so they stay inside
whole-stage code generation; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing Unicode space separators (U+0020, U+00A0, U+2000..U+200A,
# U+3000, ...). Tabs and line breaks are not space separators and are kept.
_EDGE_SPACES = r"^\p{Zs}+|\p{Zs}+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utrim(c: Column | str) -> Column:
    """Strip leading and trailing Unicode space separators; null stays null."""
    return F.regexp_replace(_col(c), _EDGE_SPACES, "")


def round_half_away(c: Column | str, digits: int) -> Column:
    """Round a double to `digits` places, halves away from zero, on its binary value.

    The value is scaled by 10**digits first, so 1.005 (stored as 1.00499...)
    becomes 100.4999... and rounds to 1.00, the way analytical databases round
    doubles. Spark's own round(x, 2) would look at the shortest decimal text
    "1.005" and give 1.01.
    """
    if digits == 0:
        return F.round(_col(c), 0)
    scale = float(10 ** digits)
    return F.round(_col(c) * F.lit(scale), 0) / F.lit(scale)


def round_exact_cents(c: Column | str) -> Column:
    """Round a double to 2 places, halves away from zero, on its exact binary value.

    Scaling by 100 may round up to a half that the value doesn't reach:
    17.005 is stored as 17.00499..., but 17.005 * 100 gives 1700.5. The error of
    that product is found by splitting the value into two parts that scale
    without error, and decides the halves.
    """
    value = F.abs(_col(c))
    spread = value * F.lit(134217729.0)
    high = spread - (spread - value)
    scaled = value * F.lit(100.0)
    error = (high * F.lit(100.0) - scaled) + (value - high) * F.lit(100.0)
    whole = F.floor(scaled).cast("double")
    part = scaled - whole
    up = (part > 0.5) | ((part == 0.5) & (error >= 0))
    return F.signum(_col(c)) * (whole + up.cast("double")) / F.lit(100.0)


def clamp(c: Column | str, low: float, high: float) -> Column:
    """Clamp into [low, high]; null stays null."""
    c = _col(c)
    return F.when(c.isNull(), F.lit(None)).otherwise(F.greatest(F.lit(low), F.least(F.lit(high), c)))


def exact_sum(c: Column | str) -> Column:
    """Sum of doubles carried exactly as DECIMAL(38, 6), returned as a double.

    Floating-point sums change in their last bits with partitioning and row
    order, and rounding afterwards can magnify that into a different cent or
    label. A decimal sum is exact, so the result is the same on any cluster.
    """
    return F.sum(_col(c).cast("decimal(38,6)")).cast("double")


def exact_mean(c: Column | str, places: int = 6) -> Column:
    """Mean of non-null doubles from an exact sum; null when there are none.

    Values are taken to `places` decimal places: 6 holds any price, means of
    prices need more.
    """
    c = _col(c)
    n = F.count(c)
    return F.when(n > 0, F.sum(c.cast(f"decimal(38,{places})")).cast("double") / n)
