"""Parsing of the list literals stored in catalogue cells, such as ``['a', 'b']``.

The cells are Python list literals, not JSON. Spark's JSON reader accepts
single-quoted strings, so ``from_json`` parses them natively; items keep every
character inside their quotes (a stray ``]`` included) and are trimmed of
surrounding spaces.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_name_list(col: Column | str) -> Column:
    """``"['a', 'b']"`` -> ``array('a', 'b')``; null when the cell does not parse."""
    parsed = F.from_json(_col(col), "array<string>", {"allowSingleQuotes": "true"})
    return F.transform(parsed, lambda x: F.trim(x))


def parse_number_pair(col: Column | str) -> tuple[Column, Column, Column, Column]:
    """Parse a ``[min, max]`` cell.

    Returns ``(lo, hi, text, valid)``: the two bounds as doubles, the bounds as
    written joined by ``', '`` in brackets, and whether the cell holds exactly
    two numbers with ``lo < hi``.
    """
    inner = F.regexp_replace(F.trim(_col(col)), r"^\[|\]$", "")
    parts = F.transform(F.split(inner, ","), lambda x: F.trim(x))
    lo = F.get(parts, 0).try_cast("double")
    hi = F.get(parts, 1).try_cast("double")
    text = F.concat(F.lit("["), F.array_join(parts, ", "), F.lit("]"))
    valid = (F.size(parts) == 2) & lo.isNotNull() & hi.isNotNull() & (lo < hi)
    return lo, hi, text, F.coalesce(valid, F.lit(False))
