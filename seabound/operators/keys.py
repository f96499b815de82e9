"""Joins on series keys whose columns may be null (bin edges outside binned mode, depth outside arrays)."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_on(
    left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner", *, broadcast_right: bool = False
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, keeping one copy of each key column.

    Spark plans ``<=>`` keys as ordinary equi-join keys, so this stays a hash
    or sort-merge join. ``broadcast_right`` is for right sides whose size is
    bounded by the number of series, not by the data.
    """
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    if broadcast_right:
        r = F.broadcast(r)
    cond = reduce(lambda a, b: a & b, [left[k].eqNullSafe(r[f"_r_{k}"]) for k in keys])
    joined = left.join(r, cond, how)
    if how in ("left_semi", "left_anti", "semi", "anti", "leftsemi", "leftanti"):
        return joined
    if how in ("right", "right_outer", "full", "outer", "full_outer"):
        fixed = [F.coalesce(left[k], r[f"_r_{k}"]).alias(k) for k in keys]
        rest = [c for c in joined.columns if c not in keys and not c.startswith("_r_")]
        return joined.select(*fixed, *[joined[c] if c in left.columns else r[c] for c in rest])
    return joined.drop(*[f"_r_{k}" for k in keys])
