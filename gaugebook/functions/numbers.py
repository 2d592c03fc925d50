"""Exact decimal arithmetic. Rounds half away from zero, which floating point cannot do reliably."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from gaugebook.functions.conditions import any_of
from gaugebook.functions.times import HOUR_SECONDS, seconds_between
from gaugebook.schema import TOTAL_TYPE, VOLUMES, VOLUME_TYPE

# An optional sign and digits with at most one decimal point. A plain cast would also accept exponents and tabs.
NUMBER_PATTERN = r"\A *+[+-]?+(?:\d++\.?+\d*+|\.\d++) *+\z"


def has_positive_volume() -> Column:
    """Check whether a reading has any volume above zero."""
    return any_of(F.col(volume) > 0 for volume in VOLUMES)


def try_decimal(text: Column, data_type: str = VOLUME_TYPE) -> Column:
    """Parse a numeric string from a feed, returning null for malformed or out-of-range values."""
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast(data_type))


def checked_cast(value: Column, data_type: str, name: str) -> Column:
    """Cast a number to a narrower type, failing the job on overflow even when ANSI mode is disabled."""
    overflow_error = F.raise_error(
        F.concat(F.lit(f"{name} does not fit {data_type}: "), value.cast("string"))
    )
    return F.coalesce(
        value.try_cast(data_type), F.when(value.isNotNull(), overflow_error)
    )


def exact_sum(value: Column | str) -> Column:
    """Sum decimals and cast the result to the high-precision type shared by all reports."""
    return F.sum(value).cast(TOTAL_TYPE)


def sum_or_zero(value: Column | str) -> Column:
    """Sum like `exact_sum`, but return zero for empty or all-null input."""
    return F.coalesce(F.sum(value), F.lit(0)).cast(TOTAL_TYPE)


def safe_divide(dividend: Column, divisor: Column) -> Column:
    """Return the unrounded quotient, or null if the divisor is zero."""
    return F.try_divide(dividend.cast("double"), divisor.cast("double"))


def integer_divide(dividend: Column, divisor: Column) -> Column:
    """Perform integer division without converting to floating point."""
    return F.call_function("div", dividend, divisor)


def to_hundredths(value: Column) -> Column:
    """Convert a decimal with scale 2 to an integer number of hundredths."""
    return (value * 100).cast("bigint")


def from_hundredths(hundredths: Column, data_type: str) -> Column:
    """Convert integer hundredths back to a decimal. Inverse of `to_hundredths`."""
    return (hundredths * F.lit(Decimal("0.01"))).cast(data_type)


def volume_sum(volume: str) -> Column:
    """Sum a volume column exactly for one asset over at most a month, keeping the column name.

    Integer hundredths sum faster than high-precision decimals and cannot overflow, even at one reading per second.
    """
    return from_hundredths(F.sum(to_hundredths(F.col(volume))), "decimal(22,2)").alias(
        volume
    )


def rounded_mean(total: Column, count: Column, data_type: str) -> Column:
    """Compute the mean of decimals with scale 2, rounding once. Spark's built-in average would be rounded twice."""
    magnitude = integer_divide(F.abs(total) * 200 + count, count * 2)
    return F.when(
        count > 0,
        from_hundredths(F.when(total < 0, -magnitude).otherwise(magnitude), data_type),
    )


def duration_hours(start: Column, end: Column) -> Column:
    """Return an incident's duration in hours, rounded to two decimal places."""
    hours = seconds_between(start, end).cast("decimal(12,0)") / HOUR_SECONDS
    return checked_cast(hours, "decimal(8,2)", "duration_hours")


def uptime_pct(downtime_hours: Column) -> Column:
    """Return uptime as a percentage of a 24-hour day. The result is negative if downtime exceeds 24 hours."""
    return checked_cast((24 - downtime_hours) * 100 / 24, "decimal(6,2)", "uptime_pct")
