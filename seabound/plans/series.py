"""Per-series statistics over uncleaned observations.

These jobs compute the building blocks of the thresholds -- counts,
distribution shape, tail percentiles, sigma bounds, monthly statistics, the
harmonic fit, deviation repair -- for every (instrument, variable) series at
once, over the long observations restricted to the class's sensor limits
(strict on both sides) and without annotation or QC cleaning. Each is one or
two grouped aggregations over the whole sample table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seabound.operators.keys import join_on
from seabound.operators.plan import series_limits
from seabound.operators.ranges import (
    LOWER_FRACTION,
    UPPER_FRACTION,
    SIGMAS,
    clamp_to_limits,
    gross_range_stats,
    percentiles_from_sketch,
    sketch_column,
    normal_verdict,
)
from seabound.operators.seasonal import (
    LIMITS,
    MONTHS,
    climatology_of_months,
    climatology_series,
    explode_months,
    fitted_or_raw,
    interpolate_cyclic,
    monthly_arrays,
    monthly_depth_averaged,
    monthly_pooled,
    pooled_fit,
    repair_deviations,
    with_harmonic_fit,
    month_of,
)
from seabound.sources.observations import load_observations_full
from seabound.session import materialize_sketches
from seabound.sources.tables import Tables

SERIES = ["ref_des", "parameter"]


def in_limit_values(tables: Tables, long: DataFrame | None = None) -> DataFrame:
    """Long rows of mapped series with ``v`` = value strictly inside the class limits, else null."""
    long = load_observations_full(tables.samples, tables.catalog) if long is None else long
    limits = series_limits(tables.catalog, tables.classes)
    rows = long.join(F.broadcast(limits), SERIES, "inner")
    val = F.col("value")
    v = F.when((val > F.col("limit_lo")) & (val < F.col("limit_hi")), val)
    return rows.withColumn("v", v)


def series_counts(tables: Tables) -> DataFrame:
    """Rows, valid values and time span per series; ``empty`` when nothing is valid."""
    long = load_observations_full(tables.samples, tables.catalog)
    valid = F.col("time").isNotNull() & F.col("value").isNotNull()
    return long.groupBy(*SERIES).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(valid, 1)).alias("n_valid"),
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
    ).withColumn("empty", F.col("n_valid") == 0)


def distribution_shape(tables: Tables, kurtosis_offset: float = 3.0) -> DataFrame:
    """Population skewness, excess kurtosis and the near-normal verdict per series."""
    vals = in_limit_values(tables)
    v = F.col("v")
    agg = vals.groupBy(*SERIES).agg(
        F.count(v).alias("n"), F.skewness(v).alias("skew"), F.kurtosis(v).alias("excess_kurt")
    )
    return agg.select(*SERIES, "n", "skew", "excess_kurt", normal_verdict(kurtosis_offset).alias("is_normal"))


def percentile_range(tables: Tables) -> DataFrame:
    """Exact 0.15th and 99.85th percentiles of each series' in-limit values."""
    vals = in_limit_values(tables)
    fractions = (LOWER_FRACTION, UPPER_FRACTION)
    # The sketch pass also counts, so the values are read twice: sketch, then bracket.
    sketch = materialize_sketches(vals.groupBy(*SERIES).agg(F.count("v").alias("_n"), sketch_column("v", fractions).alias("_probe")))
    pct = percentiles_from_sketch(vals, sketch, SERIES, "v", fractions)
    return sketch.join(pct, SERIES, "left").select(
        *SERIES, F.col("_n").alias("n"), F.col("p0").alias("p_lo"), F.col("p1").alias("p_hi")
    )


def sigma_range(tables: Tables) -> DataFrame:
    """Mean ± 3 population standard deviations of each series' in-limit values (not clamped)."""
    vals = in_limit_values(tables)
    agg = vals.groupBy(*SERIES).agg(F.count("v").alias("n"), F.avg("v").alias("mean"), F.stddev_pop("v").alias("std"))
    return agg.select(
        *SERIES,
        "n",
        "mean",
        "std",
        (F.col("mean") - SIGMAS * F.col("std")).alias("lower"),
        (F.col("mean") + SIGMAS * F.col("std")).alias("upper"),
    )


def gross_range_of(vals: DataFrame, *, exact: bool = True, kurtosis_offset: float = 3.0) -> DataFrame:
    """Gross range per series of a value table (SERIES, ``v``, limits)."""
    return clamp_to_limits(gross_range_stats(vals, SERIES, "v", kurtosis_offset=kurtosis_offset, exact=exact))


def gross_range(tables: Tables, *, exact: bool = True, kurtosis_offset: float = 3.0, arrays_only: bool = False) -> DataFrame:
    """Gross range per series over uncleaned in-limit values."""
    vals = in_limit_values(tables, load_observations_full(tables.samples, tables.catalog, arrays_only))
    return gross_range_of(vals, exact=exact, kurtosis_offset=kurtosis_offset)


def gross_range_table_of_series(tables: Tables, **kwargs) -> DataFrame:
    return gross_range(tables, **kwargs).select(
        *SERIES, "n", "skew", "excess_kurt", "mean", "std", "method", "lower", "upper", "clamped"
    )


# --------------------------------------------------------------------------- monthly


def _month_values(tables: Tables) -> DataFrame:
    return in_limit_values(tables)


def monthly_mean(tables: Tables) -> DataFrame:
    """Mean per series and calendar month, all years and depth cells pooled."""
    return monthly_pooled(_month_values(tables), SERIES).select(*SERIES, "month", "n", "mean")


def monthly_std(tables: Tables) -> DataFrame:
    """Population standard deviation per series and calendar month."""
    return monthly_pooled(_month_values(tables), SERIES).select(*SERIES, "month", "n", "std")


def depth_averaged_monthly(tables: Tables) -> DataFrame:
    """Monthly mean and deviation of profile-array variables, averaged over depth cells."""
    vals = _month_values(tables).where(F.col("depth_idx").isNotNull())
    return monthly_depth_averaged(vals, SERIES).select(*SERIES, "month", "n_depths", "n", "mean", "std")


def _series_arrays(tables: Tables) -> DataFrame:
    """One row per series with values: limits and pooled 12-month arrays (means, stds)."""
    monthly = monthly_pooled(_month_values(tables), SERIES)
    arrays = monthly_arrays(monthly, SERIES)
    limits = series_limits(tables.catalog, tables.classes).select(*SERIES, "limit_lo", "limit_hi")
    return arrays.join(F.broadcast(limits), SERIES, "inner")


def interpolate_cyclic_months(tables: Tables) -> DataFrame:
    """Monthly deviations with gaps filled across the year boundary."""
    s = _series_arrays(tables).withColumn("std_filled", interpolate_cyclic(F.col("stds")))
    return explode_months(s.select(*SERIES, "stds", "std_filled"), SERIES, ["stds", "std_filled"]).select(
        *SERIES, "month", F.col("stds").alias("std"), "std_filled"
    )


def repair_monthly_std(tables: Tables) -> DataFrame:
    """Missing or zero deviations replaced by the median positive one, else 1% of the sensor span."""
    s = _series_arrays(tables).withColumn("std_filled", interpolate_cyclic(F.col("stds")))
    repaired, changed, _ = repair_deviations(F.col("std_filled"), F.col("limit_lo"), F.col("limit_hi"))
    s = s.withColumn("std_repaired", repaired).withColumn("repaired", changed)
    return explode_months(s.select(*SERIES, "std_repaired", "repaired"), SERIES, ["std_repaired", "repaired"]).select(
        *SERIES, "month", "std_repaired", "repaired"
    )


def harmonic_fit(tables: Tables) -> DataFrame:
    """Intercept and four annual harmonics fitted to each series' monthly means, with R²."""
    s = with_harmonic_fit(_series_arrays(tables), tables.spark)
    return s.select(*SERIES, "n_months", "coefs", "r2")


def fitted_climatology(tables: Tables) -> DataFrame:
    """The fit at months 1..12 when R² >= 0.15, else the raw monthly means."""
    s = with_harmonic_fit(_series_arrays(tables), tables.spark)
    fitted, source = fitted_or_raw(F.col("means"), F.col("fit"), F.col("r2"))
    s = s.withColumn("fitted", fitted).withColumn("source", source).withColumn("r2", F.coalesce("r2", F.lit(0.0)))
    return explode_months(s.select(*SERIES, "source", "r2", "fitted"), SERIES, ["fitted"]).select(
        *SERIES, "month", "fitted", "source", "r2"
    )


def climatology(tables: Tables, center: str = "raw") -> DataFrame:
    """Seasonal bounds per series and month over uncleaned in-limit values, 12 rows per series."""
    return climatology_of(_month_values(tables), center)


def climatology_of(vals: DataFrame, center: str = "raw") -> DataFrame:
    """Seasonal bounds per series and month of a value table (SERIES, ``time``, ``v``, depth_idx, limits).

    Array variables average their depth cells with equal weight for the bounds, while
    ``r2`` is that of :func:`harmonic_fit`, whose means pool the cells.
    """
    keys = SERIES
    series = vals.groupBy(*keys).agg(*[F.first(c).alias(c) for c in LIMITS])
    clim = climatology_series(series, vals, keys, "v", center=center)
    return _month_rows(clim.drop("r2").join(pooled_fit(vals, keys), keys, "left"))


def climatology_of_moments(moments: DataFrame) -> DataFrame:
    """Seasonal bounds per series and month from merged monthly statistics."""
    series = moments.groupBy(*SERIES).agg(*[F.first(c).alias(c) for c in LIMITS])
    return _month_rows(climatology_of_months(series, moments.withColumn("std", F.sqrt(F.try_divide("m2", "n"))), SERIES))


def _month_rows(clim: DataFrame) -> DataFrame:
    keys = SERIES
    clim = clim.withColumn("r2", F.coalesce("r2", F.lit(0.0)))
    months = explode_months(
        clim.select(*keys, "r2", "ns", "means", "std_repaired", "lower", "upper"),
        keys,
        ["ns", "means", "std_repaired", "lower", "upper"],
    )
    return months.select(
        *keys,
        "month",
        F.col("ns").alias("n"),
        F.col("means").alias("mean"),
        F.col("std_repaired").alias("std"),
        "r2",
        "lower",
        "upper",
    )


def complete_months(tables: Tables) -> DataFrame:
    """Twelve months for every series with a usable row; n 0 and null mean where a month has none."""
    long = load_observations_full(tables.samples, tables.catalog).where(
        F.col("time").isNotNull() & F.col("value").isNotNull()
    )
    stats = long.withColumn("month", month_of(F.col("time"))).groupBy(*SERIES, "month").agg(
        F.count(F.lit(1)).alias("n"), F.avg("value").alias("mean"), F.lit(None).cast("double").alias("std")
    )
    arrays = monthly_arrays(stats, SERIES)
    return explode_months(arrays.select(*SERIES, "ns", "means"), SERIES, ["ns", "means"]).select(
        *SERIES, "month", F.col("ns").alias("n"), F.col("means").alias("mean")
    )
