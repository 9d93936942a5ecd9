"""Statistics whose edge cases do not depend on how rows are partitioned.

Floating-point sums vary slightly with partitioning. Without the tolerances below, a constant
column would show a tiny variance, and a value exactly at a threshold would be classified
nondeterministically. Each function takes and returns SQL expressions.
"""

from __future__ import annotations

import math
from functools import cache
from statistics import NormalDist

from trialmill.functions.sql import literal, literals

SPREAD_TOLERANCE = 1e-13
LIMIT_TOLERANCE = 1e-10

# Above this many degrees of freedom, a series expansion gives t quantiles to about ten decimals.
_MAX_SOLVED_DEGREES = 120


def has_variance(value: str) -> str:
    """Build an aggregate that checks whether values differ by more than floating-point noise."""
    return f"(max({value}) - min({value}) > {literal(SPREAD_TOLERANCE)} * max(abs({value})))"


def population_sd(value: str) -> str:
    return f"stddev_pop({value}) * int({has_variance(value)})"


def sample_sd(value: str) -> str:
    return f"stddev_samp({value}) * int({has_variance(value)})"


def pearson(x: str, y: str) -> str:
    """Build a Pearson correlation aggregate of two non-null columns; null if either is constant."""
    return f"try_divide(covar_pop({x}, {y}), {population_sd(x)} * {population_sd(y)})"


def strict_limit(threshold: str) -> str:
    """Add a tolerance to a z-score threshold so that a value equal to it does not exceed it."""
    return f"({threshold} + {literal(LIMIT_TOLERANCE)})"


def t_critical(degrees: str, confidence: float = 0.95) -> str:
    """Return the two-sided Student's t critical value; null if there are no degrees of freedom.

    The series expansion around the normal quantile is formula 26.7.5 in Abramowitz and Stegun.
    """
    z = NormalDist().inv_cdf((1 + confidence) / 2)
    terms = (
        z,
        (z**3 + z) / 4,
        (5 * z**5 + 16 * z**3 + 3 * z) / 96,
        (3 * z**7 + 19 * z**5 + 17 * z**3 - 15 * z) / 384,
        (79 * z**9 + 776 * z**7 + 1482 * z**5 - 1920 * z**3 - 945 * z) / 92160,
    )
    series = " + ".join(
        f"{literal(term)} / pow({degrees}, {n})" for n, term in enumerate(terms)
    )
    critical_values = literals(
        _solve_t(n, confidence) for n in range(1, _MAX_SOLVED_DEGREES + 1)
    )
    return f"IF({degrees} > {_MAX_SOLVED_DEGREES}, {series}, get(array({critical_values}), int({degrees}) - 1))"


@cache
def _solve_t(degrees: int, confidence: float) -> float:
    """Find the two-sided t critical value by bisection.

    With ``t = sqrt(degrees) * tan(angle)``, the density of the angle is proportional to a power
    of its cosine.
    """

    def integrate_density(angle: float) -> float:
        total = angle if degrees % 2 else math.sin(angle)
        for power in range(3 - degrees % 2, degrees, 2):
            total = (
                math.cos(angle) ** (power - 1) * math.sin(angle) + (power - 1) * total
            ) / power
        return total

    low = 0.0
    high = math.pi / 2
    target = confidence * integrate_density(math.pi / 2)
    while low < (mid := (low + high) / 2) < high:
        low, high = (mid, high) if integrate_density(mid) < target else (low, mid)
    return math.sqrt(degrees) * math.tan(mid)
