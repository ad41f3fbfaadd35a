"""Small numeric helpers evaluated on the driver for a handful of scalars."""

from __future__ import annotations

import math


def student_t_within(angle: float, df: int) -> float:
    """Chance that a Student t variable lies within ``sqrt(df) * tan(angle)`` of zero.

    For a whole number of degrees of freedom this is a finite sum in powers of the cosine.
    """
    odd = df % 2
    cosine = math.cos(angle)
    power = 2 + odd
    term = cosine if odd else 1.0
    total = term if df > 1 else 0.0
    while power < df and term > 1e-18:
        term *= cosine * cosine * (power - 1) / power
        total += term
        power += 2
    part = math.sin(angle) * total
    return 2 / math.pi * (angle + part) if odd else part


def student_t_quantile(p: float, df: int) -> float:
    """Quantile of Student's t for whole ``df``, by halving the angle's range; NaN outside 0 < p < 1."""
    if not 0 < p < 1 or df <= 0:
        return math.nan
    low, high = 0.0, math.pi / 2
    for _ in range(100):
        middle = (low + high) / 2
        if student_t_within(middle, df) < abs(2 * p - 1):
            low = middle
        else:
            high = middle
    return math.copysign(math.sqrt(df) * math.tan(low), p - 0.5)
