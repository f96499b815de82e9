"""Column-level helpers: list literals, time text, epoch milliseconds and number text."""

from seabound.functions.literals import parse_name_list, parse_number_pair
from seabound.functions.times import (
    epoch_millis_to_timestamp,
    iso_millis_text,
    parse_time_text,
    day_number,
    end_exclusive,
)
from seabound.functions.text import bound_text, py_float_text, two_decimals

__all__ = [
    "parse_name_list",
    "parse_number_pair",
    "epoch_millis_to_timestamp",
    "iso_millis_text",
    "parse_time_text",
    "day_number",
    "end_exclusive",
    "bound_text",
    "py_float_text",
    "two_decimals",
]
