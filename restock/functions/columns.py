"""Scalar and aggregate column helpers.

Everything here is a built-in Spark expression, so it stays in whole-stage code
generation; nothing calls back into Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000

# Text values read as true by the boolean parameter parser (after trim + lower case).
TRUE_WORDS = ["true", "1", "yes", "y"]


def floor_days(later: Column, earlier: Column) -> Column:
    """Whole elapsed days between two instants, floored (23:00 -> 01:00 is 0 days)."""
    micros = F.unix_micros(later) - F.unix_micros(earlier)
    return F.floor(micros / F.lit(float(MICROS_PER_DAY))).cast("int")


def weekday_monday0(ts: Column) -> Column:
    """Day of week with Monday = 0 .. Sunday = 6."""
    return F.weekday(ts).cast("int")


def round_half_even(x: Column, scale: int) -> Column:
    """Round to ``scale`` decimals, ties to even, on the binary value.

    ``rint(x * 10**scale) / 10**scale``: 1.275 (stored as 1.27499...) gives 1.27.
    ``bround`` rounds the shortest decimal text instead and would give 1.28.
    """
    factor = float(10**scale)
    return F.rint(x * F.lit(factor)) / F.lit(factor)


def round_half_even_py(x: float, scale: int) -> float:
    """Driver-side twin of :func:`round_half_even` for scalars."""
    factor = float(10**scale)
    y = x * factor
    r = round(y)
    return float(r) / factor


def clip(x: Column, low: float, high: float) -> Column:
    return F.least(F.greatest(x, F.lit(low)), F.lit(high))


def parse_int_text(text: Column) -> Column:
    """Whole decimal integer of a text: blanks trimmed, optional sign, digits only.

    Anything else ('1.5', '1e2', 'abc', '') and values outside the 64-bit range
    give null; callers choose the default.
    """
    trimmed = F.regexp_replace(text, r"^\s+|\s+$", "")
    return F.when(trimmed.rlike(r"^[+-]?[0-9]+$"), trimmed.try_cast("bigint"))


def parse_bool_text(text: Column) -> Column:
    """True exactly when the trimmed, lower-cased text is a true word; null stays null."""
    norm = F.lower(F.regexp_replace(text, r"^\s+|\s+$", ""))
    return F.when(text.isNull(), F.lit(None).cast("boolean")).otherwise(norm.isin(TRUE_WORDS))


def value_at_min(value: Column | str, order: Column) -> Column:
    """Aggregate: ``value`` of the row with the smallest ``order`` (nulls kept)."""
    return F.min_by(value, order)


def value_at_max(value: Column | str, order: Column) -> Column:
    """Aggregate: ``value`` of the row with the largest ``order`` (nulls kept)."""
    return F.max_by(value, order)


def first_non_null_by(value: Column | str, order: Column) -> Column:
    """Aggregate: first non-null ``value`` in ``order``; null when the group has none.

    Rows whose value is null get a null ordering key, which ``min_by`` skips.
    """
    v = F.col(value) if isinstance(value, str) else value
    return F.min_by(v, F.when(v.isNotNull(), order))
