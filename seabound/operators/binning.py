"""Pressure bins of profiling instruments.

Each profiler node has a fixed grid of pressure edges chosen by its node
code; a sample belongs to the bin with ``bin_lo < pressure < bin_hi`` (a
pressure exactly on an edge is in no bin). The range join is planned as a
broadcast equi-join on ``(node, floor(pressure))`` against the bins expanded
into unit cells -- at most a few thousand rows per node -- plus the strict
predicate, so it never degrades into a nested-loop join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seabound.sources.catalog import instrument_profile

# Node rules, checked in order: (substring of the node code, edge runs as (first, last, step)).
GRID_RULES = (
    ("SF0", ((6, 105, 1), (110, 195, 5))),
    ("DP01A", ((200, 2895, 5),)),
    ("DP01B", ((200, 595, 5),)),
    ("DP03A", ((200, 2595, 5),)),
    ("DP0", ((200, 1995, 5),)),
)
DEFAULT_GRID = ((0, 190, 10),)


def _edges(runs) -> Column:
    return F.concat(*[F.sequence(F.lit(a), F.lit(b), F.lit(s)) for a, b, s in runs])


def grid_edges(node: Column) -> Column:
    expr = None
    for code, runs in GRID_RULES:
        cond = node.contains(code)
        expr = F.when(cond, _edges(runs)) if expr is None else expr.when(cond, _edges(runs))
    return expr.otherwise(_edges(DEFAULT_GRID))


def bins_for_nodes(nodes: DataFrame) -> DataFrame:
    """(node, bin_no, bin_lo, bin_hi) for a table with a ``node`` column."""
    with_edges = nodes.select("node", grid_edges(F.col("node")).alias("edges"))
    return with_edges.select(
        "node",
        F.posexplode(F.arrays_zip(F.slice("edges", 1, F.size("edges") - 1), F.slice("edges", 2, F.size("edges")))).alias(
            "bin_no", "pair"
        ),
    ).select(
        "node",
        F.col("bin_no").cast("int").alias("bin_no"),
        F.col("pair.0").cast("int").alias("bin_lo"),
        F.col("pair.1").cast("int").alias("bin_hi"),
    )


def depth_bin_grid(catalog: DataFrame) -> DataFrame:
    """The bins of every distinct node of the catalogued profilers."""
    nodes = instrument_profile(catalog).where(F.col("platform_type") == "profiler").select("node").distinct()
    return bins_for_nodes(nodes)


def bin_cells(bins: DataFrame) -> DataFrame:
    """Bins expanded into unit pressure cells ``[c, c + 1)``; the equi-key of the range join."""
    return bins.select(
        "node", "bin_lo", "bin_hi", F.explode(F.sequence("bin_lo", F.col("bin_hi") - 1)).alias("cell")
    )


def _lower_ok(closed: str) -> Column:
    return (F.col("bin_lo") <= F.col("pressure")) if closed == "left" else (F.col("bin_lo") < F.col("pressure"))


def with_bins(long: DataFrame, bins: DataFrame, closed: str = "both_open") -> DataFrame:
    """Rows of ``long`` with ``bin_lo``/``bin_hi`` of their bin, null when in no bin (no row is dropped)."""
    cells = bin_cells(bins).withColumnRenamed("node", "_bnode")
    keyed = long.withColumn("_cell", F.floor("pressure").try_cast("int"))
    cond = (
        (keyed["node"] == cells["_bnode"])
        & (keyed["_cell"] == cells["cell"])
        & _lower_ok(closed)
        & (F.col("pressure") < F.col("bin_hi"))
    )
    return keyed.join(F.broadcast(cells), cond, "left").drop("_bnode", "cell", "_cell")


def assign_bins(long: DataFrame, bins: DataFrame, closed: str = "both_open") -> DataFrame:
    """Rows of ``long`` (with ``node`` and ``pressure``) inside a bin, with ``bin_lo``/``bin_hi`` added.

    ``closed='left'`` uses ``bin_lo <= pressure < bin_hi`` instead of the strict rule.
    """
    return with_bins(long, bins, closed).where(F.col("bin_lo").isNotNull())
