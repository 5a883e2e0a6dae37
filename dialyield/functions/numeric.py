"""Column expressions for ratios, exact rounding and parsing manually entered numbers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number with an optional sign, decimal point, exponent and surrounding ASCII whitespace.
_NUMBER = r"\A\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*\z"


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def flag(condition: Column) -> Column:
    """Return 1 if ``condition`` is true, or 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0)


def or_zero(value: Column | str) -> Column:
    """Replace nulls in ``value`` with 0."""
    return F.coalesce(value, F.lit(0))


def sum_if(condition: Column, value: Column | str) -> Column:
    """Sum ``value`` over rows matching ``condition``. Other rows contribute 0."""
    return F.sum(F.when(condition, _to_column(value)).otherwise(0))


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the unrounded percentage, or null if ``denominator`` is 0 or null."""
    return F.try_divide(_to_column(numerator) * 100.0, denominator)


def rounded_quotient(dividend: Column, divisor: Column) -> Column:
    """Divide non-negative integers, rounding half up. Return null if the divisor is 0 or null.

    Uses integer arithmetic because rounded rates are compared against strict thresholds. In
    floating point, 201 / 20,000 would round to 1.00% instead of 1.01%.
    """
    divisor = divisor.cast("long")
    return F.call_function(
        "div", dividend.cast("long") * 2 + divisor, F.when(divisor > 0, divisor * 2)
    )


def basis_points(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the ratio in basis points, using exact half-up rounding."""
    return rounded_quotient(
        _to_column(numerator).cast("long") * 10_000, _to_column(denominator)
    )


def round_half_even(value: Column, decimals: int) -> Column:
    """Round half to even at ``decimals`` places, scaling in binary floating point."""
    return F.rint(value * 10**decimals) / 10**decimals


def is_finite(value: Column | str) -> Column:
    """Return false for null, NaN and infinite values, and true otherwise."""
    return F.coalesce(F.abs(value) < float("inf"), F.lit(False))


def parse_number(value: Column | str) -> Column:
    """Parse manual input as a finite double, or null if invalid (``n/a``, ``12,5``, ``12%``)."""
    number = F.regexp_extract(_to_column(value).cast("string"), _NUMBER, 1).try_cast(
        "double"
    )
    return F.when(is_finite(number), number)


def deterministic_uniform(*columns: Column | str) -> Column:
    """Hash ``columns`` to a uniform value in [0, 1) that is stable across retries."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(2**53)
