"""The exact one-sided binomial test, as a column expression."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stirling series coefficients, accurate to double precision beyond the input range of `factorial`.
_STIRLING_COEFFICIENTS = {-1: 1 / 12, -3: -1 / 360, -5: 1 / 1260, -7: -1 / 1680}
_MAX_FACTORIAL_INPUT = 20


def _log_factorial(n: Column) -> Column:
    series = (n + 0.5) * F.log(n) - n + math.log(math.tau) / 2
    for power, coefficient in _STIRLING_COEFFICIENTS.items():
        series += coefficient * F.pow(n, power)
    return F.when(n <= _MAX_FACTORIAL_INPUT, F.log(F.factorial(n))).otherwise(series)


def lower_tail_p_value(events: Column, trials: Column, rate: Column) -> Column:
    """Return P(X <= events) for X ~ Binomial(trials, rate), or 1 unless `events` is below the mean.

    The sum is computed relative to the largest term. Terms decay faster than a Gaussian with
    variance `events`, so those beyond ten standard deviations are negligible in double precision.
    """
    largest_term = F.exp(
        _log_factorial(trials)
        - _log_factorial(events)
        - _log_factorial(trials - events)
        + events * F.log(rate)
        + (trials - events) * F.log1p(-rate)
    )
    lower_bound = F.greatest(events - F.ceil(10 * F.sqrt(events)), F.lit(0))
    relative_sum = F.aggregate(
        F.sequence(lower_bound, events),
        F.lit(0.0),
        lambda acc, k: 1 + acc * k * (1 - rate) / ((trials - k + 1) * rate),
    )
    return F.when(events < trials * rate, largest_term * relative_sum).otherwise(1.0)
