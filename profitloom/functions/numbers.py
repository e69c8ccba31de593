"""Column expressions for parsing, summing, dividing and rounding numbers."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    greatest,
    lit,
    nanvl,
    nullif,
    regexp_extract,
    rint,
    when,
)

from profitloom.functions import ColumnOrName, as_column
from profitloom.functions.text import WHITESPACE_PATTERN

# Amounts that cancel out leave floating-point error; values this small are treated as zero.
EPSILON = 1e-9
HALF_CENT = 0.005

_INTEGER_PATTERN = r"[+-]?[0-9]++"
_DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"


def _extract_full_match(text: ColumnOrName, pattern: str) -> Column:
    return regexp_extract(
        text, rf"\A{WHITESPACE_PATTERN}*+({pattern}){WHITESPACE_PATTERN}*+\z", 1
    )


def to_number(text: ColumnOrName) -> Column:
    """Parse a finite decimal number. A plain cast would also accept ``NaN`` and ``1d``."""
    return finite_or_null(
        _extract_full_match(text, _DECIMAL_PATTERN).try_cast("double")
    )


def to_whole_number(text: ColumnOrName) -> Column:
    """Parse a signed 64-bit integer; ``12.5`` returns null rather than 12."""
    return _extract_full_match(text, _INTEGER_PATTERN).try_cast("bigint")


def nan_to_null(value: ColumnOrName) -> Column:
    """Replace NaN with null, since Spark sorts NaN last and propagates it through sums."""
    return nanvl(value, lit(None).cast("double"))


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and positive or negative infinity with null."""
    return nullif(nullif(nan_to_null(value), lit(math.inf)), lit(-math.inf))


def or_zero(value: ColumnOrName) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def total(value: ColumnOrName) -> Column:
    """Sum a column, returning 0 rather than null for empty or all-null input."""
    return or_zero(F.sum(value))


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide, returning null when the denominator is null or within `EPSILON` of zero."""
    denominator = as_column(denominator)
    return as_column(numerator) / when(F.abs(denominator) > EPSILON, denominator)


def percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Compute a percentage on a 0-100 scale using `safe_divide`."""
    return safe_divide(100.0 * as_column(numerator), denominator)


def divide_with_epsilon(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide, clamping the denominator to a minimum of `EPSILON`."""
    return as_column(numerator) / greatest(denominator, lit(EPSILON))


def round_half_even(value: ColumnOrName, decimals: int) -> Column:
    """Round as NumPy does: scale the double, round half to even, then scale back."""
    scale = 10.0**decimals
    return rint(as_column(value) * scale) / scale


def to_cents(amount: ColumnOrName) -> Column:
    """Convert to integer cents so that sums are order-independent; null becomes 0."""
    return or_zero(rint(as_column(amount) * 100).try_cast("bigint"))
