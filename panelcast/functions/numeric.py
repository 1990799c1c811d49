"""Numeric parsing and arithmetic where a missing value is always null, never NaN or an error."""

from __future__ import annotations

import math
import string
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_max,
    array_min,
    array_position,
    array_size,
    expr,
    get,
    greatest,
    least,
    lit,
    ltrim,
    octet_length,
    reverse,
    shiftright,
    transform,
    trim,
    try_divide,
    when,
)

# Spaces, sign, ASCII digits with an optional decimal point, exponent, spaces. A plain cast would
# also accept "3d", "NaN" and hexadecimal. Possessive quantifiers prevent backtracking on long
# invalid input.
NUMBER_PATTERN = (
    r"\A *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z"
)
# A double can exactly represent any integer with up to this many digits.
MAX_EXACT_DIGITS = 15

# Scores are compared at this precision so that floating-point summation order never breaks a tie.
COMPARISON_DECIMALS = 8


def is_finite(value: Column) -> Column:
    """Check whether a value is finite.

    Spark orders NaN above infinity, so two comparisons suffice, and both push down to Parquet.
    """
    return (value > -math.inf) & (value < math.inf)


def parse_number(text: Column) -> Column:
    """Parse a string as a double, returning null if it is invalid or not finite."""
    return _finite_or_null(_decimal_text(text))


def parse_numbers(texts: Column) -> Column:
    """Apply `parse_number` to each element of an array."""
    return transform(transform(texts, _decimal_text), _finite_or_null)


def is_blank(text: Column) -> Column:
    """Check whether a string is null, empty or only spaces."""
    return text.isNull() | (trim(text) == "")


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return when(condition, 1).otherwise(0)


def smoothed_ratio(numerator: Column, denominator: Column) -> Column:
    """Return numerator / (denominator + 1), which stays defined on the many zero-sales days."""
    return try_divide(numerator, denominator + 1)


def relative_change(current: Column, baseline: Column) -> Column:
    return try_divide(current, baseline) - 1


def clip_negative(value: Column) -> Column:
    """Clip negative values to 0. Unlike `greatest`, this preserves nulls."""
    return when(value <= 0, 0.0).otherwise(value)


def clamp(mean: Column, min_value: Column, max_value: Column) -> Column:
    """Clamp a mean to the range of its inputs, as rounding error can push it just outside."""
    return least(greatest(mean, min_value), max_value)


def round_for_comparison(score: Column | str) -> Column:
    """Round a score for ranking or for comparison against a threshold."""
    return F.round(score, COMPARISON_DECIMALS)


def to_double_array(columns: Sequence[str]) -> Column:
    """Combine numeric columns into an array of doubles."""
    cast_exprs = ", ".join(f"double(`{name}`)" for name in columns)
    return expr(f"array({cast_exprs})")


def array_count(values: Column) -> Column:
    """Count the non-null elements."""
    return array_size(array_compact(values)).cast("bigint")


def array_mean(values: Column) -> Column:
    """Return the mean of the non-null elements, or null if there are none."""
    total = aggregate(array_compact(values), lit(0.0), lambda acc, value: acc + value)
    return try_divide(total, array_count(values))


def first_non_null_index(values: Column) -> Column:
    """Return the zero-based index of the first non-null element, or null if there is none."""
    return array_min(_non_null_indexes(values))


def last_non_null_index(values: Column) -> Column:
    """Return the zero-based index of the last non-null element, or null if there is none."""
    return array_max(_non_null_indexes(values))


def sorted_min(values: Column) -> Column:
    return get(values, 0)


def sorted_max(values: Column) -> Column:
    return get(values, F.size(values) - 1)


def sorted_median(values: Column) -> Column:
    """Return the median of a sorted array without nulls, or null if it is empty."""
    size = F.size(values)
    return (get(values, shiftright(size - 1, 1)) + get(values, shiftright(size, 1))) / 2


def percentile_rank(values: Column, value: Column) -> Column:
    """Return an element's percentile rank (0-100) in a sorted array, averaging tied ranks."""
    size = F.size(values)
    min_rank = array_position(values, value)
    max_rank = size + 1 - array_position(reverse(values), value)
    return try_divide((min_rank + max_rank) * 50, size)


def _non_null_indexes(values: Column) -> Column:
    return transform(values, lambda value, index: when(value.isNotNull(), index))


def _decimal_text(text: Column) -> Column:
    """Parse a decimal string as a double.

    Digit-only strings, the common case, skip the regex and the slow string-to-double cast.
    """
    has_only_digits = ltrim(text, lit(string.digits)) == ""
    is_integer = octet_length(text).between(1, MAX_EXACT_DIGITS) & has_only_digits
    fast_path = when(is_integer, text.try_cast("bigint").cast("double"))
    return fast_path.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))


def _finite_or_null(value: Column) -> Column:
    return when(F.abs(value) < math.inf, value)
