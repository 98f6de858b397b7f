"""Exact half-up rounding of means.

Averaging doubles and rounding the result misses ties: 0.08025 is stored just below itself, so
rounding the double can give 0.0802. The mean is therefore taken over decimals, and the half-up
rounding is done in integer arithmetic: ``round(S / n, p) = floor((2 * 10^p * |S| + n) / (2n)) /
10^p``, with the sign of S.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tagpulse.functions.text import col_of

# Inputs are read as decimal(20, 10): up to ten integer and ten fractional digits.
DECIMAL_INPUT = "decimal(20,10)"


def mean_half_up(x: Column | str, places: int = 4) -> Column:
    """Aggregate: the mean of the non-null values, rounded half up (away from zero) to ``places``.

    Null when there is no value.
    """
    value = col_of(x).try_cast(DECIMAL_INPUT)
    total = F.sum(value)
    n = F.count(value)
    scale = 10 ** places
    steps = F.abs(total) * F.lit(2 * scale) + n
    quotient = F.call_function("div", steps, n * 2)
    return F.when(n > 0, F.signum(total) * quotient.cast("double") / F.lit(float(scale)))
