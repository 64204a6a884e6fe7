"""Column expressions shared by the jobs; all run inside Spark's generated code."""

from restock.functions.columns import (
    clip,
    first_non_null_by,
    floor_days,
    parse_bool_text,
    parse_int_text,
    round_half_even,
    value_at_max,
    value_at_min,
    weekday_monday0,
)

__all__ = [
    "clip",
    "first_non_null_by",
    "floor_days",
    "parse_bool_text",
    "parse_int_text",
    "round_half_even",
    "value_at_max",
    "value_at_min",
    "weekday_monday0",
]
