"""A training mix of sources at target weights: capped water-filling and seeded repetitions."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seabound.llm.storage import stored

WORD = r"[^\x20\x09-\x0D]+"
SLOTS = 4096


def water_fill(total: float, weights: Sequence[float], limits: Sequence[float]) -> list[float]:
    """Share ``total`` by weight, none above its limit; what limits cut off is shared again."""
    shares = [0.0] * len(weights)
    open_to_more = [i for i, w in enumerate(weights) if w > 0]
    while open_to_more:
        unit = total / sum(weights[i] for i in open_to_more)
        full = [i for i in open_to_more if unit * weights[i] > limits[i]]
        for i in full or open_to_more:
            shares[i] = float(limits[i]) if full else unit * weights[i]
        if not full:
            break
        total -= sum(limits[i] for i in full)
        open_to_more = [i for i in open_to_more if i not in set(full)]
    return shares


def _edges(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source, the draw at which the last, partial repetition ends, and the words left for it.

    Sums per slot find the slot of the edge; only that slot's documents are put in order.
    """
    by_slot = Window.partitionBy("source").orderBy("slot")
    slots = sizes.groupBy("source", "slot").agg(F.sum("size").alias("words")).withColumn("upto", F.sum("words").over(by_slot))
    same = F.col("t.source").eqNullSafe(F.col("s.source"))
    slots = slots.alias("s").join(targets.alias("t"), same).where("upto > rest AND upto - words <= rest AND rest > 0")
    slots = slots.select("s.source", "s.slot", (F.col("rest") - F.col("upto") + F.col("words")).alias("left"))
    inside = F.col("s.source").eqNullSafe(F.col("d.source")) & (F.col("s.slot") == F.col("d.slot"))
    draws = sizes.alias("d").join(slots.alias("s"), inside).groupBy("d.source", "draw", "left").agg(F.sum("size").alias("words"), F.count("*").alias("rows"))
    draws = draws.withColumn("upto", F.sum("words").over(Window.partitionBy("source").orderBy("draw")))
    return draws.where("upto > left AND upto - words <= left").select("source", F.col("draw").alias("edge"), F.expr("(left - upto + words) div rows").alias("part"))


def mix(docs: DataFrame, weigh: Callable[[list[str | None]], Sequence[float]], share: float = 1.5, epochs: int = 2, seed: int = 17) -> DataFrame:
    """How many words of each document a mix of the sources takes.

    ``weigh`` gets the source names in code point order, null last, and returns
    their weights. The sources share ``share`` times all words by weight, but none
    more than ``epochs`` times its own; the excess is shared again. A source is
    repeated whole as often as its target allows; the rest comes from documents in
    a seeded random order, the last one in part, so the words taken meet the target.

    Returns all columns of ``docs`` and ``size`` (words), ``source_size``,
    ``target`` and ``taken``, which replace columns of the same names. Null and
    empty texts have no words and give none. Rows that repeat a doc_id are drawn
    together. Only one row per source goes through the driver.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    draw = F.xxhash64("doc_id", F.lit(seed))
    sizes = stored(docs.select("source", size.alias("size"), draw.alias("draw"), F.pmod(draw, F.lit(SLOTS)).alias("slot")), "sizes")
    totals = sizes.groupBy("source").agg(F.sum("size").alias("words")).orderBy(F.col("source").asc_nulls_last()).collect()
    words = [row["words"] for row in totals]
    shares = water_fill(share * sum(words), weigh([row["source"] for row in totals]), [epochs * w for w in words])
    rows = [(row["source"], w, t, int(t // w) if w else 0, round(t % w) if w else 0) for row, w, t in zip(totals, words, shares)]
    targets = docs.sparkSession.createDataFrame(rows, "source string, source_size long, target double, whole long, rest long")
    plan = targets.alias("t").join(stored(_edges(sizes, targets), "edges").alias("e"), F.col("t.source").eqNullSafe(F.col("e.source")), "left")
    plan = plan.select(F.struct("t.source", "source_size", "target", "whole", "rest", "edge", "part").alias("plan"))
    rows = docs.select(F.struct(*docs.columns).alias("document"), size.alias("size"), F.struct(F.pmod(draw, F.lit(SLOTS)).alias("slot"), draw.alias("draw")).alias("place"))
    edge = F.struct(F.pmod(F.col("plan.edge"), F.lit(SLOTS)).alias("slot"), F.col("plan.edge").alias("draw"))
    once_more = F.when(F.col("plan.edge").isNull(), 0).when(F.col("place") < edge, F.col("size")).when(F.col("place") == edge, F.least("size", "plan.part")).otherwise(0)
    mixed = rows.join(plan, F.col("document.source").eqNullSafe(F.col("plan.source")))
    added = {"size": F.col("size"), "source_size": F.col("plan.source_size"), "target": F.col("plan.target"), "taken": F.col("plan.whole") * F.col("size") + once_more}
    return mixed.select(*(F.col("document")[c].alias(c) for c in docs.columns if c not in added), *(c.alias(name) for name, c in added.items()))


def repeated(mixed: DataFrame) -> DataFrame:
    """The mix as whole documents: one row per repetition, a partial one if it is at least half.

    Takes the result of ``mix`` and returns the columns of its documents.
    """
    times = F.when(F.col("size") > 0, F.round(F.col("taken") / F.col("size"))).otherwise(0).cast("int")
    rows = mixed.withColumn("taken", F.explode(F.array_repeat(F.lit(1), times)))
    return rows.drop("size", "source_size", "target", "taken")
