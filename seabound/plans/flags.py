"""Published thresholds at work: flags for observations, and the drift between two threshold tables.

A threshold table holds results of several runs. Where more than one fits, the
one written last, with the largest ``result_id``, counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seabound.operators.plan import series_limits
from seabound.plans.thresholds import CLIMATOLOGY, GROSS_RANGE, KEY
from seabound.session import materialize
from seabound.sources.catalog import scan_instruments
from seabound.sources.observations import load_observations

PASS, NOT_EVALUATED, SUSPECT, FAIL = 1, 2, 3, 4
SERIES = ["ref_des", "parameter"]
# Most cells of the pressure bins that are sent to the samples instead of shuffling the samples.
BROADCAST_CELLS = 200_000


def _known(x: Column) -> Column:
    """A number, or null if it is missing."""
    return F.when(~F.isnan(x), x)


def _latest(thresholds: DataFrame, keys: list[str], name: str) -> DataFrame:
    return thresholds.groupBy(*keys).agg(F.max(F.struct("result_id", "lower", "upper")).alias(name))


def bin_lookup(binned: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Pressure bins of any width as an equi-join: each series' cell size, and the bins that touch each cell.

    A cell is as wide as the series' narrowest bin, so few bins touch it.
    """
    latest = _latest(binned.where("bin_lo < bin_hi"), [*SERIES, "bin_lo", "bin_hi"], "threshold")
    sizes = latest.groupBy(*SERIES).agg(F.min(F.col("bin_hi") - F.col("bin_lo")).alias("cell_size"))
    cells = latest.join(sizes, SERIES).select(
        *SERIES,
        F.explode(F.expr("sequence(cast(floor(bin_lo / cell_size) as bigint), cast(ceil(bin_hi / cell_size) as bigint) - 1)")).alias("cell"),
        F.struct("threshold.result_id", "threshold.lower", "threshold.upper", "bin_lo", "bin_hi").alias("bin"),
    )
    return sizes, cells.groupBy(*SERIES, "cell").agg(F.collect_list("bin").alias("bins"))


def _outside(value: Column, lower: Column, upper: Column) -> Column:
    return (value < lower) | (value > upper)


def flag_observations(samples: DataFrame, catalog: DataFrame, classes: DataFrame, published: DataFrame) -> DataFrame:
    """Every long observation with the flags that the published thresholds give it.

    ``gross_flag``: 4 outside the sensor limits, 3 outside the gross range, 2 without a
    value or range, else 1. ``climatology_flag``: 3 outside the bounds of its calendar
    month (and pressure bin), 2 without a value, time or bounds, else 1. Values equal to
    a bound are inside. Samples are not shuffled unless the stored bins are many.
    """
    rows = load_observations(samples, catalog).select("sample_id", *SERIES, "depth_idx", "time", "value", "pressure")
    return with_flags(rows, catalog, classes, published).drop("pressure")


def with_flags(rows: DataFrame, catalog: DataFrame, classes: DataFrame, published: DataFrame) -> DataFrame:
    """Add ``gross_flag`` and ``climatology_flag`` to rows of a series, ``time``, ``value`` and ``pressure``."""
    series = scan_instruments(catalog).select("ref_des", F.col("variable").alias("parameter")).distinct()
    stored = published.where("status = 'ok'").join(F.broadcast(series), SERIES, "left_semi")
    gross = stored.where((F.col("test") == GROSS_RANGE) & F.col("mode").isin("fixed", "int"))
    seasonal = stored.where(F.col("test") == CLIMATOLOGY)
    sizes, cells = bin_lookup(seasonal.where("mode = 'binned'"))
    cells = materialize(cells)
    limits = series_limits(catalog, classes).select(*SERIES, "limit_lo", "limit_hi")
    # One row per catalogued variable.
    known = series.join(limits, SERIES, "left").join(_latest(gross, SERIES, "gross"), SERIES, "left")
    known = known.join(_latest(seasonal.where("mode = 'fixed'"), SERIES, "whole"), SERIES, "left").join(sizes, SERIES, "left")
    columns = rows.columns
    rows = rows.join(F.broadcast(materialize(known)), SERIES, "left")
    rows = rows.withColumn("cell", F.floor(F.col("pressure") / F.col("cell_size")).cast("long"))
    rows = rows.join(F.broadcast(cells) if cells.count() <= BROADCAST_CELLS else cells, [*SERIES, "cell"], "left")

    value = F.col("value")
    lower, upper = (_known(F.get(f"gross.{side}", 0)) for side in ("lower", "upper"))
    gross_flag = (
        F.when(value.isNull(), NOT_EVALUATED)
        .when(_outside(value, F.col("limit_lo"), F.col("limit_hi")), FAIL)
        .when(lower.isNull() | upper.isNull(), NOT_EVALUATED)
        .when(_outside(value, lower, upper), SUSPECT)
        .otherwise(PASS)
    )
    holding = F.filter("bins", lambda b: (b["bin_lo"] < F.col("pressure")) & (F.col("pressure") < b["bin_hi"]))
    month = F.month("time") - 1
    bounds = lambda t: F.struct(t["result_id"].alias("result_id"), F.get(t["lower"], month).alias("lower"), F.get(t["upper"], month).alias("upper"))
    fitting = F.greatest(F.array_max(F.transform(holding, bounds)), F.when(F.col("whole").isNotNull(), bounds(F.col("whole"))))
    rows = rows.select(*columns, gross_flag.alias("gross_flag"), fitting.alias("fitting"))
    lower, upper = (_known(F.col(f"fitting.{side}")) for side in ("lower", "upper"))
    missing = value.isNull() | F.col("time").isNull() | lower.isNull() | upper.isNull()
    climatology_flag = F.when(missing, NOT_EVALUATED).when(_outside(value, lower, upper), SUSPECT).otherwise(PASS)
    return rows.withColumn("climatology_flag", climatology_flag).drop("fitting")


def threshold_drift(old: DataFrame, new: DataFrame) -> DataFrame:
    """How each bound differs between two threshold tables, one row per result key and month.

    ``change`` is added, removed, changed or unchanged. Null key columns are equal, as
    both tables meet in one grouping; gross ranges have no month.
    """
    key = [*SERIES, "test", *(k for k in KEY if k not in SERIES)]
    sides = [t.where("status = 'ok'").select(*key, F.lit(side).alias("side"), F.struct("result_id", "lower", "upper").alias("t")) for side, t in (("old", old), ("new", new))]
    latest = [F.max(F.when(F.col("side") == side, F.col("t"))).alias(side) for side in ("old", "new")]
    both = sides[0].unionByName(sides[1]).groupBy(*key).agg(*latest)
    months = F.when(F.col("test") == CLIMATOLOGY, F.sequence(F.lit(1), F.lit(12))).otherwise(F.array(F.lit(None).cast("int")))
    rows = both.select("*", F.explode(months).alias("month"))
    at = F.coalesce(F.col("month") - 1, F.lit(0))
    bounds = {f"{side}_{end}": _known(F.get(f"{side}.{end}", at)) for side in ("old", "new") for end in ("lower", "upper")}
    rows = rows.select(*key, "month", F.col("old").isNotNull().alias("was"), F.col("new").isNotNull().alias("is"), *(c.alias(name) for name, c in bounds.items()))
    same = F.col("old_lower").eqNullSafe(F.col("new_lower")) & F.col("old_upper").eqNullSafe(F.col("new_upper"))
    change = F.when(~F.col("was"), "added").when(~F.col("is"), "removed").when(same, "unchanged").otherwise("changed")
    moved = [(F.col(f"new_{end}") - F.col(f"old_{end}")).alias(f"{end}_change") for end in ("lower", "upper")]
    return rows.select(*key, "month", change.alias("change"), *bounds, *moved)
