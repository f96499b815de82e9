"""Seasonal (climatology) statistics: monthly means and deviations, gap filling, harmonic fit, bounds.

Monthly statistics come from one grouped aggregate over the long value
table. Everything after that works on one row per series holding 12-element
monthly arrays, with Spark's higher-order array functions: interpolation
across the year boundary, median repair, the harmonic fit and the bounds.

The harmonic fit is a least-squares problem whose design matrix depends only
on which months have a mean. Its minimum-norm solution is a fixed linear map
of the monthly means, so the pseudo-inverses of all 4,096 month masks are
computed once (a constant table of at most 3,797 rows, broadcast) and each
series' coefficients are a weighted sum of its means.
"""

from __future__ import annotations

import math
from functools import cache

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seabound.operators.keys import join_on

MONTHS = 12
HARMONICS = 4
N_COEFS = 1 + 2 * HARMONICS
MIN_FIT_MONTHS = 4
MIN_R2 = 0.15  # below this, the raw monthly means are used instead of the fit
STD_FRACTION_OF_SPAN = 0.01  # deviation used when a series has no positive deviation
SIGMAS = 3.0



LIMITS = ["limit_lo", "limit_hi"]  # numbers only: Spark sorts all rows to aggregate text


def month_of(time: Column) -> Column:
    return F.month(time).cast("int")


# --------------------------------------------------------------------------- monthly statistics


def monthly_pooled(values: DataFrame, keys: list[str], value: str = "v") -> DataFrame:
    """n, mean and population std per (series, calendar month), all years and depth cells pooled."""
    v = F.col(value)
    return (
        values.where(v.isNotNull() & F.col("time").isNotNull())
        .withColumn("month", month_of(F.col("time")))
        .groupBy(*keys, "month")
        .agg(F.count(v).alias("n"), F.avg(v).alias("mean"), F.stddev_pop(v).alias("std"))
    )


def monthly_depth_averaged(values: DataFrame, keys: list[str], value: str = "v") -> DataFrame:
    """Per (series, month): unweighted averages of the per-depth-cell means and deviations.

    Scalar series have a single (null) depth cell, so this equals the pooled statistics.
    """
    return _depth_averaged(_per_depth(values, keys, value), keys).where(F.col("month").isNotNull())


def _per_depth(values: DataFrame, keys: list[str], value: str, extra: list[str] | None = None) -> DataFrame:
    """Per (series, month, depth cell) statistics. Rows without a usable value fall in a
    null-month group, so the same aggregation also tells which series hold any row."""
    v = F.col(value)
    usable = v.isNotNull() & F.col("time").isNotNull()
    month = F.when(usable, month_of(F.col("time")))
    firsts = [F.first(c).alias(c) for c in (extra or [])]
    return (
        values.withColumn("month", month)
        .groupBy(*keys, "month", "depth_idx")
        .agg(F.count(F.when(usable, v)).alias("n_d"), F.avg(F.when(usable, v)).alias("mean_d"), F.stddev_pop(F.when(usable, v)).alias("std_d"), *firsts)
    )


def _depth_averaged(per_depth: DataFrame, keys: list[str], extra: list[str] | None = None) -> DataFrame:
    firsts = [F.first(c).alias(c) for c in (extra or [])]
    return per_depth.groupBy(*keys, "month").agg(
        F.count("mean_d").cast("int").alias("n_depths"),
        F.sum("n_d").alias("n"),
        F.avg("mean_d").alias("mean"),
        F.avg("std_d").alias("std"),
        *firsts,
    )


def monthly_arrays(monthly: DataFrame, keys: list[str], extra: list[str] | None = None) -> DataFrame:
    """One row per series with ``ns``, ``means`` and ``stds``: 12-element arrays for months 1..12.

    Rows with a null month mark series that hold rows but no usable value.
    """
    entry = F.when(F.col("month").isNotNull(), F.struct("month", F.struct("n", "mean", "std")))
    firsts = [F.first(c).alias(c) for c in (extra or [])]
    per = monthly.groupBy(*keys).agg(
        F.map_from_entries(F.filter(F.collect_list(entry), lambda e: e.isNotNull())).alias("_m"), *firsts
    )
    months = F.sequence(F.lit(1), F.lit(MONTHS))
    return per.select(
        *keys,
        *(extra or []),
        F.transform(months, lambda m: F.coalesce(F.col("_m")[m]["n"], F.lit(0)).cast("long")).alias("ns"),
        F.transform(months, lambda m: F.col("_m")[m]["mean"]).alias("means"),
        F.transform(months, lambda m: F.col("_m")[m]["std"]).alias("stds"),
    )


# --------------------------------------------------------------------------- deviations


def interpolate_cyclic(stds: Column) -> Column:
    """Fill null monthly deviations linearly over 16 slots (Nov, Dec, Jan..Dec, Jan, Feb); no extrapolation."""
    slots = F.concat(F.slice(stds, 11, 2), stds, F.slice(stds, 1, 2))

    def known(j: Column) -> Column:
        return F.get(slots, j).isNotNull()

    def fill(i: Column) -> Column:
        p = F.array_max(F.filter(F.sequence(F.lit(0), i), known))
        q = F.array_min(F.filter(F.sequence(i, F.lit(15)), known))
        sp, sq = F.get(slots, p), F.get(slots, q)
        interp = F.when(p.isNotNull() & q.isNotNull(), sp + (sq - sp) * (i - p) / (q - p))
        return F.coalesce(F.get(slots, i), interp)

    filled = F.transform(F.sequence(F.lit(0), F.lit(15)), fill)
    return F.slice(filled, 3, MONTHS)


def median_positive(xs: Column) -> Column:
    """Median of the positive elements (mean of the two middle ones for an even count); null if none."""
    pos = F.sort_array(F.filter(xs, lambda x: x > 0))
    k = F.size(pos)
    odd = F.get(pos, (k / 2).cast("int"))
    even = (F.get(pos, (k / 2).cast("int") - 1) + F.get(pos, (k / 2).cast("int"))) / 2
    return F.when(k == 0, F.lit(None).cast("double")).when(k % 2 == 1, odd).otherwise(even)


def repair_deviations(filled: Column, limit_lo: Column, limit_hi: Column) -> tuple[Column, Column, Column]:
    """(repaired, changed, replacement): missing or zero deviations become the median positive one,
    else a fraction of the sensor span."""
    replacement = F.coalesce(median_positive(filled), F.lit(STD_FRACTION_OF_SPAN) * (limit_hi - limit_lo))
    repaired = F.transform(filled, lambda x: F.when(x > 0, x).otherwise(replacement))
    changed = F.transform(filled, lambda x: F.coalesce(~(x > 0), F.lit(True)))
    return repaired, changed, replacement


# --------------------------------------------------------------------------- harmonic fit


def _basis(t: float) -> list[float]:
    row = [1.0]
    for k in range(1, HARMONICS + 1):
        row += [math.sin(2 * math.pi * k * t / MONTHS), math.cos(2 * math.pi * k * t / MONTHS)]
    return row


@cache
def _weight_rows() -> list[tuple[int, list[list[float]]]]:
    design = np.array([_basis(t) for t in range(MONTHS)])
    rows = []
    for mask in range(1 << MONTHS):
        idx = [m for m in range(MONTHS) if mask >> m & 1]
        if len(idx) < MIN_FIT_MONTHS:
            continue
        w = np.zeros((N_COEFS, MONTHS))
        w[:, idx] = np.linalg.pinv(design[idx])
        rows.append((mask, w.tolist()))
    return rows


def harmonic_weights(spark: SparkSession) -> DataFrame:
    """(mask, w): for each set of present months (bit m-1 for month m) with at least 4 months,
    the 9 x 12 minimum-norm least-squares map from monthly means to coefficients."""
    return spark.createDataFrame(_weight_rows(), "mask int, w array<array<double>>")


def month_mask(means: Column) -> Column:
    return F.aggregate(
        F.sequence(F.lit(0), F.lit(MONTHS - 1)),
        F.lit(0),
        lambda acc, i: acc + F.when(F.get(means, i).isNotNull(), F.call_function("shiftleft", F.lit(1), i)).otherwise(0),
    )


def evaluate_fit(coefs: Column) -> Column:
    """The fitted model at t = 0..11 (months 1..12)."""

    def at(t: Column) -> Column:
        total = F.get(coefs, 0)
        for k in range(1, HARMONICS + 1):
            angle = F.lit(2 * math.pi * k / MONTHS) * t
            total = total + F.get(coefs, 2 * k - 1) * F.sin(angle) + F.get(coefs, 2 * k) * F.cos(angle)
        return total

    return F.transform(F.sequence(F.lit(0), F.lit(MONTHS - 1)), lambda t: at(t.cast("double")))


def with_harmonic_fit(series: DataFrame, spark: SparkSession) -> DataFrame:
    """Add ``n_months``, ``coefs`` (b0..b8), ``fit`` (12 values) and ``r2`` from the ``means`` array."""
    weights = harmonic_weights(spark)
    s = series.withColumn("_mask", month_mask(F.col("means"))).withColumn(
        "n_months", F.size(F.filter("means", lambda x: x.isNotNull())).cast("int")
    )
    s = s.join(F.broadcast(weights.withColumnRenamed("mask", "_mask")), "_mask", "left")
    coefs = F.transform(
        F.sequence(F.lit(0), F.lit(N_COEFS - 1)),
        lambda k: F.aggregate(
            F.sequence(F.lit(0), F.lit(MONTHS - 1)),
            F.lit(0.0),
            lambda acc, m: acc + F.get(F.get(F.col("w"), k), m) * F.coalesce(F.get(F.col("means"), m), F.lit(0.0)),
        ),
    )
    s = s.withColumn("coefs", F.when(F.col("w").isNotNull(), coefs)).drop("w", "_mask")
    s = s.withColumn("fit", F.when(F.col("coefs").isNotNull(), evaluate_fit(F.col("coefs"))))
    present = F.filter(F.arrays_zip(F.col("means").alias("y"), F.col("fit").alias("f")), lambda p: p["y"].isNotNull())
    ybar = F.aggregate(present, F.lit(0.0), lambda acc, p: acc + p["y"]) / F.size(present)
    rss = F.aggregate(present, F.lit(0.0), lambda acc, p: acc + (p["y"] - p["f"]) * (p["y"] - p["f"]))
    tss = F.aggregate(present, F.lit(0.0), lambda acc, p: acc + (p["y"] - ybar) * (p["y"] - ybar))
    r2 = F.when(F.col("coefs").isNull(), F.lit(None).cast("double")).when(tss == 0, F.lit(0.0)).otherwise(1 - rss / tss)
    return s.withColumn("r2", r2)


def fitted_or_raw(means: Column, fit: Column, r2: Column) -> tuple[Column, Column]:
    """(values, source): the fit at months 1..12 when R² >= 0.15, else the raw means."""
    good = r2.isNotNull() & (r2 >= MIN_R2)
    return F.when(good, fit).otherwise(means), F.when(good, F.lit("fit")).otherwise(F.lit("raw"))


# --------------------------------------------------------------------------- climatology


def climatology_series(
    series: DataFrame,
    values: DataFrame,
    keys: list[str],
    value: str = "v",
    *,
    center: str = "raw",
    data_keys: Column | None = None,
) -> DataFrame:
    """One row per series with 12-month arrays:
    ``ns, means, stds, std_filled, std_repaired, std_changed, fitted, source, lower, upper`` and
    ``n, r2, replacement, repaired_any``.

    The series are those of ``series`` (keys + ``limit_lo``, ``limit_hi``), which get null bounds when they hold no value, plus --
    when ``data_keys`` is given -- every series of ``values`` matching it that
    holds at least one row.
    """
    monthly = _depth_averaged(_per_depth(values, keys, value, LIMITS), keys, LIMITS)
    return climatology_of_months(series, monthly, keys, center=center, data_keys=data_keys)


def pooled_fit(values: DataFrame, keys: list[str], value: str = "v") -> DataFrame:
    """``r2`` of the harmonic fit to each series' monthly means over all depth cells."""
    per = _per_depth(values, keys, value).where(F.col("month").isNotNull())
    mean = F.sum(F.col("n_d") * F.col("mean_d")) / F.sum("n_d")
    monthly = per.groupBy(*keys, "month").agg(F.sum("n_d").alias("n"), mean.alias("mean"), F.lit(None).cast("double").alias("std"))
    return with_harmonic_fit(monthly_arrays(monthly, keys), values.sparkSession).select(*keys, "r2")


def month_moments(values: DataFrame, keys: list[str], value: str = "v") -> DataFrame:
    """Mergeable partial statistics of scalar series: n, mean and sum of squared deviations per month.

    A row with a null month marks a series that holds rows, with or without a usable value.
    """
    per = _per_depth(values, keys, value, LIMITS)
    return per.select(*keys, "month", *LIMITS, F.col("n_d").alias("n"), F.col("mean_d").alias("mean"), (F.col("n_d") * F.col("std_d") ** 2).alias("m2"))


def merged_moments(one: DataFrame, other: DataFrame, keys: list[str]) -> DataFrame:
    """The statistics of both parts together, without their values.

    Each part has one row per key and month at most, so the shift between the two
    means is that of the largest and the smallest.
    """
    n, shift = F.sum("n"), F.max("mean") - F.min("mean")
    pairs = (n * n - F.sum(F.col("n") * F.col("n"))) / 2
    m2 = F.sum("m2") + F.coalesce(F.try_divide(pairs * shift * shift, n), F.lit(0.0))
    mean = F.try_divide(F.sum(F.col("n") * F.col("mean")), n)
    firsts = [F.first(c).alias(c) for c in LIMITS]
    one = one.select(*other.columns)  # stored statistics may have more columns
    return one.unionByName(other).groupBy(*keys, "month").agg(*firsts, n.alias("n"), mean.alias("mean"), m2.alias("m2"))


def climatology_of_months(series: DataFrame, monthly: DataFrame, keys: list[str], *, center: str = "raw", data_keys: Column | None = None) -> DataFrame:
    """:func:`climatology_series` from monthly statistics: ``month``, ``n``, ``mean``, ``std`` and the limits."""
    if center not in ("raw", "fitted"):
        raise ValueError("center must be 'raw' or 'fitted'")
    spark, limits = monthly.sparkSession, LIMITS
    arrays = monthly_arrays(monthly, keys, limits)
    s = join_on(series.select(*keys, *limits), arrays.drop(*limits), keys, "left")
    if data_keys is not None:
        s = s.unionByName(arrays.where(data_keys).select(*s.columns))
    null12 = F.array_repeat(F.lit(None).cast("double"), MONTHS)
    s = (
        s.withColumn("ns", F.coalesce("ns", F.array_repeat(F.lit(0).cast("long"), MONTHS)))
        .withColumn("means", F.coalesce("means", null12))
        .withColumn("stds", F.coalesce("stds", null12))
    )
    s = s.withColumn("std_filled", interpolate_cyclic(F.col("stds")))
    repaired, changed, replacement = repair_deviations(F.col("std_filled"), F.col("limit_lo"), F.col("limit_hi"))
    s = s.withColumn("std_repaired", repaired).withColumn("std_changed", changed).withColumn("replacement", replacement)
    s = with_harmonic_fit(s, spark)
    fitted, source = fitted_or_raw(F.col("means"), F.col("fit"), F.col("r2"))
    s = s.withColumn("fitted", fitted).withColumn("source", source)
    centre = F.col("means") if center == "raw" else F.col("fitted")
    idx = F.sequence(F.lit(0), F.lit(MONTHS - 1))
    lower = F.transform(
        idx,
        lambda i: F.when(
            F.get(F.col("means"), i).isNotNull(),
            F.greatest(F.get(centre, i) - SIGMAS * F.get(F.col("std_repaired"), i), F.col("limit_lo")),
        ),
    )
    upper = F.transform(
        idx,
        lambda i: F.when(
            F.get(F.col("means"), i).isNotNull(),
            F.least(F.get(centre, i) + SIGMAS * F.get(F.col("std_repaired"), i), F.col("limit_hi")),
        ),
    )
    total = F.aggregate(F.col("ns"), F.lit(0).cast("long"), lambda a, x: a + x)
    repaired_any = F.exists(F.col("std_changed"), lambda c: c)
    return (
        s.withColumn("lower", lower)
        .withColumn("upper", upper)
        .withColumn("n", total)
        .withColumn("repaired_any", repaired_any)
    )


def explode_months(series: DataFrame, keys: list[str], arrays: list[str]) -> DataFrame:
    """One row per month from 12-element array columns."""
    zipped = F.arrays_zip(*[F.col(a).alias(a) for a in arrays])
    out = series.select(*keys, *[c for c in series.columns if c not in keys and c not in arrays], F.posexplode(zipped).alias("_i", "_z"))
    return out.select(
        *[c for c in out.columns if c not in ("_i", "_z")],
        (F.col("_i") + 1).cast("int").alias("month"),
        *[F.col("_z")[a].alias(a) for a in arrays],
    )
