"""Exact price arithmetic, percentages and medians of small arrays.

Prices are stored as doubles, whose string form preserves the source decimal to 15 significant
digits. Thresholds are computed on those decimal digits, at any magnitude, and only then cast to
double, so a price exactly at a threshold compares equal to it.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from forecourt.functions.binding import let


def _mantissa(value: Column) -> Column:
    """Return a double's mantissa as a string. It has at most seven digits before the point."""
    return F.substring_index(value.cast("string"), "E", 1)


def _exponent(value: Column) -> Column:
    return F.coalesce(
        F.get(F.split(value.cast("string"), "E"), 1).cast("int"), F.lit(0)
    )


def _scientific_notation(mantissa: Column, exponent: Column) -> Column:
    return F.concat(mantissa.cast("string"), F.lit("E"), exponent.cast("string"))


def _as_double(number: Column, exponent: Column) -> Column:
    """Scale a decimal by a power of ten. Without ANSI mode, a small decimal has an exponent too."""
    return _scientific_notation(_mantissa(number), exponent + _exponent(number)).cast(
        "double"
    )


def exact_product(price: Column, factor: Decimal) -> Column:
    """Multiply `price` by `factor` without floating-point error: 1.1 times 4 equals 4.4."""

    def multiply(text: Column) -> Column:
        mantissa = _mantissa(text).try_cast("decimal(28, 21)") * F.lit(factor)
        return let(mantissa, lambda number: _as_double(number, _exponent(text)))

    return let(price.cast("string"), multiply)


def exact_difference(price: Column, other: Column) -> Column:
    """Subtract `other` from `price` without floating-point error, so equal deltas compare equal."""

    def subtract(operands: Column, exponent: Column) -> Column:
        # Digits 30 decimal places below the larger price cannot affect the resulting double.
        left, right = (
            _scientific_notation(
                _mantissa(text), -F.least(F.abs(exponent - _exponent(text)), F.lit(40))
            )
            for text in (operands[0], operands[1])
        )
        mantissa = left.try_cast("decimal(37, 29)") - right.try_cast("decimal(37, 29)")
        return let(mantissa, lambda number: _as_double(number, exponent))

    def align_and_subtract(operands: Column) -> Column:
        exponents = (
            F.when(~operands[i].isin("0.0", "-0.0"), _exponent(operands[i]))
            for i in range(2)
        )
        return let(
            F.coalesce(F.greatest(*exponents), F.lit(0)),
            lambda max_exp: subtract(operands, max_exp),
        )

    return let(F.array(price, other).cast("array<string>"), align_and_subtract)


def percent(part: Column, total: Column) -> Column:
    """Return `part` as a percentage of `total`, or null when `total` is 0."""
    return F.try_divide(part * 100.0, total)


def array_median(values: Column) -> Column:
    """Return the median of a small array that has no nulls, or null if it is empty."""
    sorted_values = F.sort_array(values)
    size = F.array_size(values)
    return (
        F.get(sorted_values, F.shiftright(size - 1, 1))
        + F.get(sorted_values, F.shiftright(size, 1))
    ) / 2
