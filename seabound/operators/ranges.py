"""Gross range statistics per series: counts, distribution shape, tail percentiles and sigma bounds.

All statistics of a series come from grouped aggregates over the long value
table, so one pass serves every instrument, variable, mode and bin.

Exact tail percentiles
----------------------
Spark's exact ``percentile`` keeps every distinct value of a group in one
row, which does not hold for a series with billions of samples. The exact
order statistics are found by a rank search over counted values instead:

1. ``percentile_approx`` (rank error at most ``n / ACCURACY``) at fractions
   just below and above each target gives a value bracket per series. In a
   short series the bracket is open, as less than a rank or two would fit in.
2. Values inside a bracket are counted, one row per distinct value. All values
   between two brackets count as one, since only their number matters. Spark
   adds these up before it moves them, so repeats cost nothing.
3. Running totals over the counted values, about ``16 n / ACCURACY`` rows at
   most, give the two order statistics around ``f (n - 1)``.

A series whose bracket misses its target ranks (outside the sketch's
guarantee) is searched again with open brackets, so the result is always the
exact linear-interpolation percentile.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seabound.operators.keys import join_on
from seabound.session import materialize, materialize_sketches

LOWER_FRACTION = 0.0015  # 0.15th percentile
UPPER_FRACTION = 0.9985  # 99.85th percentile
ACCURACY = 100_000
MARGIN = 4.0 / ACCURACY
# Most series whose brackets are sent to the values instead of shuffling the values to them.
BROADCAST_SERIES = 1_000_000
DEFAULT_KURTOSIS_OFFSET = 3.0
SIGMAS = 3.0

NEG_INF = float("-inf")
POS_INF = float("inf")


def _probe_fractions(fractions: tuple[float, ...]) -> list[float]:
    """Sketch fractions: a bracket below and above each target, then the targets themselves."""
    probes = []
    for f in fractions:
        probes += [max(0.0, f - MARGIN), min(1.0, f + MARGIN)]
    return probes + list(fractions)


def sketch_column(value: str, fractions: tuple[float, ...]) -> Column:
    """The aggregate that feeds both exact and approximate percentiles."""
    return F.percentile_approx(value, _probe_fractions(fractions), ACCURACY)


def _counted(values: DataFrame, brackets: DataFrame, keys: list[str], k: int) -> DataFrame:
    """Counted values per group: those in one of the ``k`` brackets, and all others at the next bracket's start."""
    rows = join_on(values, brackets, keys, "inner", broadcast_right=brackets.count() <= BROADCAST_SERIES)
    v, value, inside = F.col("_v"), F, F
    for i in range(k):  # brackets ascend like their fractions
        value = value.when(v < F.col(f"_lo{i}"), F.col(f"_lo{i}")).when(v <= F.col(f"_hi{i}"), v)
        inside = inside.when(v < F.col(f"_lo{i}"), False).when(v <= F.col(f"_hi{i}"), True)
    found = rows.select(*keys, "_n", value.alias("_value"), inside.alias("_inside")).where(F.col("_value").isNotNull())
    counted = found.groupBy(*keys, "_n", "_value", "_inside").agg(F.count(F.lit(1)).alias("_count"))
    return counted.withColumn("_at", F.struct(F.col("_value").alias("value"), F.col("_inside").alias("inside")))


def _order_statistics(counted: DataFrame, keys: list[str], fractions: tuple[float, ...]) -> DataFrame:
    """The interpolated percentiles ``p<i>`` of counted values; ``_ok`` tells whether the brackets held them."""
    up_to = Window.partitionBy(*keys).orderBy("_at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = counted.withColumn("_through", F.sum("_count").over(up_to))
    at_rank = lambda rank: F.min(F.when(F.col("_through") > rank, F.col("_at")))
    h = [F.lit(f) * (F.col("_n") - 1) for f in fractions]
    found = running.groupBy(*keys, "_n").agg(
        *[at_rank(F.floor(x)).alias(f"_x{i}") for i, x in enumerate(h)], *[at_rank(F.ceil(x)).alias(f"_y{i}") for i, x in enumerate(h)]
    )
    held = [F.coalesce(F.col(f"_{side}{i}.inside"), F.lit(False)) for side in "xy" for i in range(len(h))]
    points = [F.col(f"_x{i}.value") + (x - F.floor(x)) * (F.col(f"_y{i}.value") - F.col(f"_x{i}.value")) for i, x in enumerate(h)]
    return found.select(*keys, F.forall(F.array(*held), lambda x: x).alias("_ok"), *[x.alias(f"p{i}") for i, x in enumerate(points)])


def percentiles_from_sketch(
    values: DataFrame,
    sketch: DataFrame,
    keys: list[str],
    value: str,
    fractions: tuple[float, ...],
) -> DataFrame:
    """Exact percentiles ``p<i>`` per group from a stored sketch table (keys, ``_n``, ``_probe``).

    See the module docstring for the method.
    """
    vals = values.where(F.col(value).isNotNull()).select(*keys, F.col(value).alias("_v"))
    k = len(fractions)
    short = F.col("_n") * MARGIN < 2
    edges = [
        F.when(short, F.lit(outer)).otherwise(F.col("_probe")[2 * i + side]).alias(f"_{name}{i}")
        for i in range(k)
        for side, (name, outer) in enumerate((("lo", NEG_INF), ("hi", POS_INF)))
    ]
    brackets = sketch.where(F.col("_n") > 0).select(*keys, "_n", *edges)
    found = materialize(_order_statistics(_counted(vals, brackets, keys, k), keys, fractions))
    missed = found.where(~F.col("_ok"))
    if missed.isEmpty():
        return found.drop("_ok")
    wide = [F.lit(x).alias(f"_{name}{i}") for i in range(k) for name, x in (("lo", NEG_INF), ("hi", POS_INF))]
    again = join_on(brackets.select(*keys, "_n"), missed.select(*keys), keys, "left_semi").select(*keys, "_n", *wide)
    redone = _order_statistics(_counted(vals, again, keys, k), keys, fractions)
    return found.where("_ok").unionByName(redone).drop("_ok")


def exact_percentiles(values: DataFrame, keys: list[str], value: str, fractions: tuple[float, ...]) -> DataFrame:
    """Exact linear-interpolation percentiles per group: ``keys`` + ``p<i>`` for each fraction."""
    sketch = materialize_sketches(
        values.groupBy(*keys).agg(F.count(value).alias("_n"), sketch_column(value, fractions).alias("_probe"))
    )
    return percentiles_from_sketch(values, sketch, keys, value, fractions)


def approx_percentiles(values: DataFrame, keys: list[str], value: str, fractions: tuple[float, ...]) -> DataFrame:
    """Tail percentiles from the sketch alone (rank error at most ``n / ACCURACY``)."""
    vals = values.where(F.col(value).isNotNull())
    return vals.groupBy(*keys).agg(F.percentile_approx(value, list(fractions), ACCURACY).alias("_p")).select(
        *keys, *[F.col("_p")[i].alias(f"p{i}") for i in range(len(fractions))]
    )


def moments(values: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Counts and population moments per group, over the non-null ``value``s."""
    v = F.col(value)
    return values.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(v).alias("n"),
        F.avg(v).alias("mean"),
        F.stddev_pop(v).alias("std"),
        F.skewness(v).alias("skew"),
        F.kurtosis(v).alias("excess_kurt"),
    )


def normal_verdict(kurtosis_offset: float = DEFAULT_KURTOSIS_OFFSET) -> Column:
    """Near-normal when ``|skew| < 1`` and ``-2 < excess_kurt - offset < 2``; false when undefined."""
    k = F.col("excess_kurt") - F.lit(kurtosis_offset)
    return F.coalesce((F.abs("skew") < 1) & (k > -2) & (k < 2), F.lit(False))


def gross_range_stats(
    values: DataFrame,
    keys: list[str],
    value: str = "v",
    *,
    kurtosis_offset: float = DEFAULT_KURTOSIS_OFFSET,
    exact: bool = True,
) -> DataFrame:
    """Per group: n, moments, verdict, method and unclamped bounds.

    ``values`` carries ``limit_lo``/``limit_hi`` per row (constant per group)
    and ``value`` already restricted to in-limit values (null otherwise).
    Moments and the percentile sketch come from one aggregation.
    """
    fractions = (LOWER_FRACTION, UPPER_FRACTION)
    v = F.col(value)
    first = values.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(v).alias("n"),
        F.avg(v).alias("mean"),
        F.stddev_pop(v).alias("std"),
        F.skewness(v).alias("skew"),
        F.kurtosis(v).alias("excess_kurt"),
        F.first("limit_lo").alias("limit_lo"),
        F.first("limit_hi").alias("limit_hi"),
        F.first("limits_text").alias("limits_text"),
        sketch_column(value, fractions).alias("_probe"),
    )
    if exact:
        first = materialize_sketches(first)  # one row per group; read by both passes below
        pct = percentiles_from_sketch(
            values, first.select(*keys, F.col("n").alias("_n"), "_probe"), keys, value, fractions
        )
        stats = join_on(first.drop("_probe"), pct, keys, "left")
    else:
        k = len(fractions)
        stats = first.select(
            *[c for c in first.columns if c != "_probe"],
            *[F.col("_probe")[2 * k + i].alias(f"p{i}") for i in range(k)],
        )
    is_normal = normal_verdict(kurtosis_offset)
    method = (
        F.when(F.col("n") == 0, F.lit("no_data")).when(is_normal, F.lit("sigma")).otherwise(F.lit("percentile"))
    )
    stats = stats.withColumn("is_normal", is_normal).withColumn("method", method)
    raw_lo = (
        F.when(F.col("method") == "no_data", F.col("limit_lo"))
        .when(F.col("method") == "sigma", F.col("mean") - SIGMAS * F.col("std"))
        .otherwise(F.col("p0"))
    )
    raw_hi = (
        F.when(F.col("method") == "no_data", F.col("limit_hi"))
        .when(F.col("method") == "sigma", F.col("mean") + SIGMAS * F.col("std"))
        .otherwise(F.col("p1"))
    )
    return stats.withColumn("raw_lower", raw_lo).withColumn("raw_upper", raw_hi)


def clamp_to_limits(stats: DataFrame) -> DataFrame:
    """Clamp bounds into the sensor limits and record whether either bound moved."""
    lower = F.greatest("raw_lower", "limit_lo")
    upper = F.least("raw_upper", "limit_hi")
    clamped = (lower != F.col("raw_lower")) | (upper != F.col("raw_upper"))
    return stats.withColumn("lower", lower).withColumn("upper", upper).withColumn("clamped", F.coalesce(clamped, F.lit(False)))


def gross_range(values: DataFrame, keys: list[str], value: str = "v", **kwargs) -> DataFrame:
    """Acceptable [lower, upper] per group: sigma bounds when near-normal, else tail percentiles; clamped."""
    return clamp_to_limits(gross_range_stats(values, keys, value, **kwargs))
