"""Number-to-text rules of the exported threshold files."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _pattern(x: Column, pattern: str) -> Column:
    """SQL ``format_number(x, pattern)``: a DecimalFormat pattern, no grouping separators."""
    return F.call_function("format_number", x, F.lit(pattern))


def two_decimals(x: Column) -> Column:
    """A bound rounded half-up to two decimals and printed with exactly two; ``nan`` when missing."""
    return F.coalesce(
        F.when(~F.isnan(x), _pattern(F.round(x, 2), "0.00")),
        F.lit("nan"),
    )


def py_float_text(x: Column) -> Column:
    """A bound rounded to two decimals, printed the way Python prints a float (``7.0``, ``8.78``)."""
    return F.when(F.isnan(x), F.lit("nan")).otherwise(F.round(x, 2).cast("string"))


def bound_text(lo: Column, hi: Column) -> Column:
    """``[lo, hi]`` with two decimals each."""
    return F.concat(F.lit("["), two_decimals(lo), F.lit(", "), two_decimals(hi), F.lit("]"))


def fixed3(x: Column) -> Column:
    """``{x:.3f}``; Spark's ``format_number`` adds thousands separators, so a pattern without them is used."""
    return F.coalesce(_pattern(x, "0.000"), F.lit("nan"))


def fixed2(x: Column) -> Column:
    return F.coalesce(_pattern(x, "0.00"), F.lit("nan"))


def thousands(n: Column) -> Column:
    """``{n:,}`` of an integer count."""
    return F.format_number(n.cast("long"), 0)
