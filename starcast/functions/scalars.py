"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The rating scale: valid stars and clamped scores lie in [MIN_STARS, MAX_STARS].
MIN_STARS = 1.0
MAX_STARS = 5.0

# Weights are compared after rounding to this many decimals when neighbours
# are ranked, so that rounding noise in the last bits cannot reorder them.
WEIGHT_DECIMALS = 9


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_valid_stars(stars: Column | str) -> Column:
    """True when a star value is usable: not null, not NaN, within the scale."""
    s = col(stars)
    return s.isNotNull() & ~F.isnan(s) & (s >= MIN_STARS) & (s <= MAX_STARS)


def clamp_rating(score: Column | str, lo: float = MIN_STARS, hi: float = MAX_STARS) -> Column:
    """Clip a score to ``[lo, hi]``; NULL and NaN pass through unchanged.

    ``greatest``/``least`` would turn NULL and NaN into a bound, which hides
    a missing score behind a plausible number.
    """
    s = col(score)
    return (
        F.when(s.isNull() | F.isnan(s), s)
        .when(s < F.lit(lo), F.lit(lo))
        .when(s > F.lit(hi), F.lit(hi))
        .otherwise(s)
    )


def rounded_weight(weight: Column | str, decimals: int = WEIGHT_DECIMALS) -> Column:
    """The weight as compared when ranking neighbours."""
    return F.round(col(weight), decimals)


def blend(cf: Column | str, model: Column | str, alpha: float = 0.01) -> Column:
    """``alpha * cf + (1 - alpha) * model``; NULL when either input is NULL."""
    return F.lit(alpha) * col(cf) + F.lit(1.0 - alpha) * col(model)
