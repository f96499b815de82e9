"""Connected components of a link table, by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seabound.llm.storage import stored


def _directed(links: DataFrame) -> DataFrame:
    """Each link once, from the larger node to the smaller one."""
    return links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()


def _large_star(links: DataFrame) -> DataFrame:
    """Tie each node's larger neighbours to the smallest node of its neighbourhood."""
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    return both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))


def _small_star(links: DataFrame) -> DataFrame:
    """Tie each node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    return links.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))


def _flat(links: DataFrame) -> bool:
    """Whether every node points straight at the smallest node of its component."""
    pointing = links.groupBy("a").agg(F.min("b").alias("least"), F.max("b").alias("most"))
    return pointing.where("least <> most").isEmpty() and links.join(links.select(F.col("a").alias("b")), "b", "left_semi").isEmpty()


def components(links: DataFrame) -> DataFrame:
    """The component of every linked node.

    ``links`` has the node columns ``a`` and ``b``. Returns ``node`` and
    ``component``, the smallest node that it reaches; smallest nodes themselves
    and nodes without links have no row. Loops until nothing is left to do; each
    step is stored in the shared folder, and no component meets in one task.
    """
    links = stored(_directed(links), "links")
    while not _flat(links):
        links = stored(_directed(_large_star(links)), "links")
        links = stored(_directed(_small_star(links)), "links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
