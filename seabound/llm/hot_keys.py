"""Joins in which one key may hold a large part of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_counted(rows: DataFrame, keyed: DataFrame, key: str, total: int, most: int) -> DataFrame:
    """Inner join of ``rows`` with a table of one row per key, whose ``copies`` say how many rows hold it.

    A key that more than ``total / most`` rows hold would fill a task of its own. As
    there are ``total`` rows, at most ``most`` keys do; these are sent to the rows.
    """
    common = F.broadcast(keyed.where(F.col("copies") * most > total))
    rest = keyed.where(F.col("copies") * most <= total)
    return rows.join(common, key).union(rows.join(common, key, "left_anti").join(rest, key))
