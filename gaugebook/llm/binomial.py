"""The exact lower tail of the binomial distribution, as a column expression."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Terms more than this many standard deviations below the last term are negligible at double precision.
TAIL_CUTOFF_STDDEVS = 12


def log_factorial(n: Column) -> Column:
    """Compute ln(n!), using Stirling's series when n! overflows a long. In that range it is accurate to 1e-12."""
    x = F.greatest(n, F.lit(1)).cast("double")
    series = (
        x * F.log(x)
        - x
        + F.log(2 * math.pi * x) / 2
        + 1 / (12 * x)
        - 1 / (360 * x**3)
        + 1 / (1260 * x**5)
    )
    return F.when(n <= 20, F.log(F.factorial(n))).otherwise(series)


def lower_tail(successes: Column, trials: Column, rate: float) -> Column:
    """Return the binomial CDF, P(X <= successes), or null if ``successes`` exceeds the expected value."""
    last_term = F.exp(
        log_factorial(trials)
        - log_factorial(successes)
        - log_factorial(trials - successes)
        + successes * math.log(rate)
        + (trials - successes) * math.log1p(-rate)
    )
    min_k = F.greatest(
        successes - F.ceil(TAIL_CUTOFF_STDDEVS * F.sqrt(trials * rate)), F.lit(0)
    )
    # Horner's method over the ratios of consecutive terms gives their sum as a multiple of the last term.
    k_values = F.sequence(min_k, successes)
    odds = rate / (1 - rate)
    multiplier = F.aggregate(
        k_values, F.lit(0.0), lambda acc, k: 1 + acc * k / ((trials - k + 1) * odds)
    )
    return F.when(successes <= trials * rate, last_term * multiplier)
