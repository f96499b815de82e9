"""A trial of thresholds: bounds from the history before a date, applied to the values after it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seabound.operators.keys import join_on
from seabound.plans import thresholds as th
from seabound.session import materialize
from seabound.sources.tables import Tables

SPLIT = "2023-01-01T00:00:00Z"
# Relative distance from a bound up to which a value counts as on it.
TOLERANCE = 1e-9
# Most result rows that are sent to the values instead of shuffling the values.
BROADCAST_RESULTS = 200_000


def backtest_thresholds(tables: Tables, split: str = SPLIT, opts: th.RunOptions | None = None) -> DataFrame:
    """How many good values from ``split`` on the bounds of the time before would flag.

    Samples are cleaned and stored once; the early values give the bounds, and all
    values are then counted against them. One row per variable, test and mode with any
    value: ``n_early``, ``n_later``, ``n_unbounded`` (later values whose series, bin or
    month had no early value), ``n_outside`` and its share of the bounded ones.
    """
    opts = opts or th.RunOptions()
    plan = th.run_plan(tables)
    values = th.stored_values(tables, plan, opts)
    early = F.col("time") < F.lit(split).cast("timestamp")
    results = th.results_table(th.results_of_values(values.withColumn("v", F.when(early, F.col("v"))), plan, opts))
    # Without values a gross range falls back to the sensor limits, which are no trial.
    bounds = materialize(results.where("n > 0").select(*th.KEY, "test", F.col("lower").alias("lowers"), F.col("upper").alias("uppers")))

    tests = F.array_compact(F.array(F.when(F.col("has_gross"), th.GROSS_RANGE), F.when(F.col("has_clim"), th.CLIMATOLOGY)))
    tested = values.where(F.col("v").isNotNull()).select(*th.KEY, "v", early.alias("early"), F.month("time").alias("month"), F.explode(tests).alias("test"))
    rows = join_on(tested, bounds, [*th.KEY, "test"], "left", broadcast_right=bounds.count() <= BROADCAST_RESULTS)
    at = F.when(F.col("test") == th.CLIMATOLOGY, F.col("month") - 1).otherwise(0)
    rows = rows.withColumns({"lower": F.get("lowers", at), "upper": F.get("uppers", at)})
    beyond = lambda distance, bound: distance > TOLERANCE * F.greatest(F.abs("v"), F.abs(bound))
    later, bounded = ~F.col("early"), F.col("lower").isNotNull() & F.col("upper").isNotNull()
    outside = beyond(F.col("lower") - F.col("v"), F.col("lower")) | beyond(F.col("v") - F.col("upper"), F.col("upper"))
    counts = rows.groupBy("ref_des", "parameter", "test", "mode").agg(
        F.count_if("early").alias("n_early"),
        F.count_if(later).alias("n_later"),
        F.count_if(later & ~bounded).alias("n_unbounded"),
        F.count_if(later & bounded & outside).alias("n_outside"),
    )
    return counts.withColumn("share_outside", F.try_divide(F.col("n_outside").cast("double"), F.col("n_later") - F.col("n_unbounded")))
