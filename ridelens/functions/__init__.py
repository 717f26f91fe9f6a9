"""Scalar column functions: parsing dirty text, null handling and shares."""

from ridelens.functions.expressions import (
    flag_not_equal,
    is_missing,
    nan_to_null,
    ordered_category,
    percent,
    rounded_percent,
)
from ridelens.functions.parsing import (
    DATE_PATTERN,
    DECIMAL_PATTERN,
    INTEGER_PATTERN,
    TIME_PATTERN,
    day_name,
    day_order,
    hour_of_day,
    parse_date,
    parse_time_parts,
    to_number,
)

__all__ = [
    "DATE_PATTERN",
    "DECIMAL_PATTERN",
    "INTEGER_PATTERN",
    "TIME_PATTERN",
    "day_name",
    "day_order",
    "flag_not_equal",
    "hour_of_day",
    "is_missing",
    "nan_to_null",
    "ordered_category",
    "parse_date",
    "parse_time_parts",
    "percent",
    "rounded_percent",
    "to_number",
]
