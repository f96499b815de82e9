"""Threshold runs over the whole catalogue.

One run derives, for every catalogued instrument and variable, each test the
test matrix assigns to its class: gross range and/or climatology, in mode
``fixed`` for fixed instruments and ``int`` (all depths) and/or ``binned``
(per pressure bin) for profilers. All instruments, variables, modes and bins
are keys of the same aggregations, so the number of scans is independent of
the size of the catalogue.

The value table behind all statistics keeps every observation row (values
that cleaning removes become null rather than disappearing), so a bin that
held samples before cleaning still yields its "no valid data" result.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seabound.functions.text import fixed2, fixed3, thousands
from seabound.operators.binning import bins_for_nodes, with_bins
from seabound.operators.cleaning import DEFAULT_START, flagged_variables
from seabound.operators.keys import join_on
from seabound.operators.plan import plan_with_attributes
from seabound.operators.ranges import DEFAULT_KURTOSIS_OFFSET, clamp_to_limits, gross_range_stats
from seabound.operators.seasonal import climatology_series, explode_months
from seabound.sources.catalog import instrument_profile
from seabound.sources.observations import cell_rows, measurement_columns, with_catalog
from seabound.sources.tables import Tables
from seabound.session import materialize, stored

KEY = ["ref_des", "parameter", "mode", "bin_lo", "bin_hi"]
GROSS_RANGE = "gross_range"
CLIMATOLOGY = "climatology"


@dataclass
class RunOptions:
    """Parameters of a threshold run."""

    start: _dt.datetime = DEFAULT_START
    end_text: Column | None = None  # default: each row's time_coverage_end
    use_qc_flags: bool = True
    kurtosis_offset: float = DEFAULT_KURTOSIS_OFFSET
    center: str = "raw"
    exact_percentiles: bool = True
    closed: str = "both_open"
    extra_keys: list[str] = field(default_factory=list)  # e.g. a request id carried by the samples


# --------------------------------------------------------------------------- plan


def run_plan(tables: Tables) -> DataFrame:
    """The test plan with run statuses: ok, unmapped, no_tests, no_column, no_pressure.

    Columns: ref_des, parameter, test, mode, limit_lo, limit_hi, limits_text,
    status, platform_type.
    """
    spark = tables.spark
    plan = plan_with_attributes(tables.catalog, tables.classes, tables.tests)
    scalars, arrays = measurement_columns(tables.samples.schema)
    present = spark.createDataFrame([(c,) for c in scalars + arrays], "parameter string").withColumn("_has_col", F.lit(True))
    prof = instrument_profile(tables.catalog).select("ref_des", "pressure_col")
    plan = plan.join(F.broadcast(present), "parameter", "left").join(F.broadcast(prof), "ref_des", "left")
    status = (
        F.when(F.col("status") != "ok", F.col("status"))
        .when(F.col("_has_col").isNull(), F.lit("no_column"))
        .when((F.col("platform_type") == "profiler") & F.col("pressure_col").isNull(), F.lit("no_pressure"))
        .otherwise(F.lit("ok"))
    )
    return materialize(
        plan.withColumn("status", status).select(
            "ref_des", "parameter", "test", "mode", "limit_lo", "limit_hi", "limits_text", "status", "platform_type"
        )
    )


def _series_modes(plan: DataFrame, extra_keys: list[str]) -> DataFrame:
    """Per runnable (ref_des, parameter, extra keys, mode): limits and which tests run. Bounded by the catalogue."""
    ok = plan.where(F.col("status") == "ok")
    return ok.groupBy("ref_des", "parameter", *extra_keys, "mode").agg(
        F.first("limit_lo").alias("limit_lo"),
        F.first("limit_hi").alias("limit_hi"),
        F.first("limits_text").alias("limits_text"),
        F.max(F.col("test") == GROSS_RANGE).alias("has_gross"),
        F.max(F.col("test") == CLIMATOLOGY).alias("has_clim"),
    )


# --------------------------------------------------------------------------- values


def series_values(tables: Tables, plan: DataFrame, opts: RunOptions, long: DataFrame | None = None) -> DataFrame:
    """Long rows keyed by (KEY + extra keys) with ``v``: the cleaned in-limit value, or null.

    ``long`` may supply already-flagged rows: long ones (for example downsampled
    points), or those of :func:`flagged_variables`, the default. The latter become
    one row per depth cell only after their bins and limits are found.
    """
    return _values_of(tables, _series_modes(plan, opts.extra_keys), opts, long)


def stored_values(tables: Tables, plan: DataFrame, opts: RunOptions, long: DataFrame | None = None) -> DataFrame:
    """The rows of :func:`series_values`, stored for all steps that read them.

    Names, limits and tests are the same for all values of a series in one mode. They are
    kept once and joined back when read: writing them for every value takes longer than
    finding the values.
    """
    modes = materialize(_series_modes(plan, opts.extra_keys).withColumn("series", F.monotonically_increasing_id()))
    values = _values_of(tables, modes, opts, long).select("series", "mode", "bin_lo", "bin_hi", "depth_idx", "time", "v")
    return stored(values, "values").join(F.broadcast(modes.drop("mode")), "series").drop("series")


def _values_of(tables: Tables, modes: DataFrame, opts: RunOptions, long: DataFrame | None) -> DataFrame:
    if long is None:
        # Only the variables that the plan runs are turned into rows.
        runnable = modes.groupBy("ref_des").agg(F.collect_set("parameter").alias("variables"))
        long = flagged_variables(
            tables.samples,
            tables.annotations,
            tables.parameter_ids,
            tables.catalog,
            start=opts.start,
            end_text=opts.end_text,
            use_qc_flags=opts.use_qc_flags,
            keep=opts.extra_keys,
            wide=with_catalog(tables.samples, tables.catalog).drop("variables").join(F.broadcast(runnable), "ref_des"),
        )
    if "bin_lo" in long.columns:
        binned = long
    else:
        nodes = instrument_profile(tables.catalog).where(F.col("platform_type") == "profiler").select("node").distinct()
        binned = with_bins(long, materialize(bins_for_nodes(nodes)), opts.closed)
    # Fixed rows run once (mode fixed); profiler rows once over all depths (int) and once in their bin.
    rows = binned.join(F.broadcast(modes), ["ref_des", "parameter", *opts.extra_keys], "inner").where(
        (F.col("mode") != "binned") | F.col("bin_lo").isNotNull()
    )
    if "scope" in long.columns:
        # Downsampled rows: whole-series points serve fixed and int, per-bin points serve binned.
        rows = rows.where((F.col("mode") == "binned") == (F.col("scope") == "bin"))
    in_bin = F.col("mode") == "binned"
    both = rows.withColumn("bin_lo", F.when(in_bin, F.col("bin_lo"))).withColumn("bin_hi", F.when(in_bin, F.col("bin_hi")))
    if "cells" in long.columns:
        both = cell_rows(both.select(*modes.columns, "bin_lo", "bin_hi", "time", "usable", "profile", "cells")).withColumn("clean_value", F.when(F.col("usable"), F.col("value")))
    cv = F.col("clean_value")
    v = F.when((cv > F.col("limit_lo")) & (cv < F.col("limit_hi")), cv)
    return both.select(*modes.columns, "bin_lo", "bin_hi", "depth_idx", "time", v.alias("v"))


# --------------------------------------------------------------------------- notes


def downsample_note(n_before: Column, n_after: Column) -> Column:
    return F.concat(
        F.lit(" Analysis performed on decimated dataset using LTTB (Largest Triangle Three Buckets) algorithm: "),
        thousands(n_before),
        F.lit(" points reduced to "),
        thousands(n_after),
        F.lit(" points."),
    )


def gross_range_note() -> Column:
    k = F.col("excess_kurt") - F.col("_offset")
    shape = F.concat(F.lit("(skew="), fixed3(F.col("skew")), F.lit(", excess_kurt="), fixed3(k), F.lit(")"))
    base = (
        F.when(F.col("method") == "no_data", F.lit("No valid data - using sensor limits"))
        .when(
            F.col("method") == "sigma",
            F.concat(
                F.lit("Normal distribution "),
                shape,
                F.lit(": using mean ± 3.0 standard deviations (μ="),
                fixed2(F.col("mean")),
                F.lit(", σ="),
                fixed2(F.col("std")),
                F.lit(")."),
            ),
        )
        .otherwise(
            F.concat(
                F.lit("Non-normal distribution "), shape, F.lit(": using 0.15th and 99.85th percentiles (99.7% coverage).")
            )
        )
    )
    clamp = F.when(
        F.col("clamped") & (F.col("method") != "no_data"),
        F.concat(F.lit(" Range constrained to sensor limits "), F.col("limits_text"), F.lit(".")),
    ).otherwise(F.lit(""))
    return F.concat(base, clamp)


def climatology_note() -> Column:
    r2 = F.coalesce(F.col("r2"), F.lit(0.0))
    base = (
        F.when(F.col("n") == 0, F.lit("No valid data after filtering"))
        .when(r2 >= 0.15, F.concat(F.lit("Harmonic regression variance explained: R²="), fixed3(r2)))
        .otherwise(F.concat(F.lit("Using raw monthly means (low variance explained: R²="), fixed3(r2), F.lit(")")))
    )
    repaired = F.when(
        (F.col("n") > 0) & F.col("repaired_any"),
        F.concat(F.lit(" (Some std values replaced with "), fixed2(F.col("replacement")), F.lit(")")),
    ).otherwise(F.lit(""))
    return F.concat(base, repaired)


# --------------------------------------------------------------------------- run


@dataclass
class RunResults:
    """The results of one run: gross range per key, climatology per key (12-month arrays), plan."""

    gross: DataFrame
    climatology: DataFrame
    plan: DataFrame
    keys: list[str]


def _planned_keys(plan: DataFrame, test: str, keys: list[str]) -> DataFrame:
    """Fixed and integrated keys come from the plan (present even without any data)."""
    base = plan.where((F.col("status") == "ok") & (F.col("test") == test) & (F.col("mode") != "binned"))
    base = base.withColumn("bin_lo", F.lit(None).cast("int")).withColumn("bin_hi", F.lit(None).cast("int"))
    return base.select(*keys, "limit_lo", "limit_hi", "limits_text")


def derive(
    tables: Tables,
    opts: RunOptions | None = None,
    *,
    long: DataFrame | None = None,
    plan: DataFrame | None = None,
) -> RunResults:
    """Gross range and climatology results for every runnable series of the catalogue.

    With extra keys (such as a request id), ``plan`` and ``long`` must both
    carry them: the plan then lists the series of each instance.
    """
    opts = opts or RunOptions()
    plan = run_plan(tables) if plan is None else plan
    # Every statistic reads this one table: storing it means the samples are
    # scanned, unpivoted and flagged once per run instead of once per aggregation.
    return results_of_values(stored_values(tables, plan, opts, long), plan, opts)


def results_of_values(values: DataFrame, plan: DataFrame, opts: RunOptions) -> RunResults:
    """The results of the values that :func:`stored_values` returns."""
    keys = KEY + list(opts.extra_keys)

    # Gross range.
    gv = values.where(F.col("has_gross"))
    stats = clamp_to_limits(
        gross_range_stats(gv, keys, "v", kurtosis_offset=opts.kurtosis_offset, exact=opts.exact_percentiles)
    )
    planned = _planned_keys(plan, GROSS_RANGE, keys)
    binned_stats = stats.where(F.col("mode") == "binned")
    flat = join_on(
        planned, stats.where(F.col("mode") != "binned").drop("limit_lo", "limit_hi", "limits_text"), keys, "left"
    )
    flat = flat.withColumn("n", F.coalesce("n", F.lit(0)).cast("long"))
    no_data = F.col("n") == 0
    flat = (
        flat.withColumn("method", F.when(no_data, F.lit("no_data")).otherwise(F.col("method")))
        .withColumn("lower", F.when(no_data, F.col("limit_lo")).otherwise(F.col("lower")))
        .withColumn("upper", F.when(no_data, F.col("limit_hi")).otherwise(F.col("upper")))
        .withColumn("clamped", F.when(no_data, F.lit(False)).otherwise(F.col("clamped")))
        .withColumn("is_normal", F.coalesce("is_normal", F.lit(False)))
    )
    gross_cols = [
        *keys,
        "n",
        "mean",
        "std",
        "skew",
        "excess_kurt",
        "is_normal",
        "method",
        "lower",
        "upper",
        "clamped",
        "limit_lo",
        "limit_hi",
        "limits_text",
    ]
    gross = flat.select(*gross_cols).unionByName(binned_stats.select(*gross_cols))
    gross = gross.withColumn("_offset", F.lit(float(opts.kurtosis_offset)))
    gross = gross.withColumn("notes", gross_range_note()).drop("_offset")

    # Climatology.
    cv = values.where(F.col("has_clim"))
    planned_clim = _planned_keys(plan, CLIMATOLOGY, keys)
    clim = climatology_series(planned_clim, cv, keys, "v", center=opts.center, data_keys=F.col("mode") == "binned")
    clim = clim.withColumn("notes", climatology_note())
    return RunResults(gross=gross, climatology=clim, plan=plan, keys=keys)


RESULT_COLUMNS = [
    "ref_des",
    "parameter",
    "test",
    "mode",
    "bin_lo",
    "bin_hi",
    "status",
    "n",
    "lower",
    "upper",
    "notes",
]


def results_table(res: RunResults) -> DataFrame:
    """One row per (ref_des, parameter, test, mode, bin): status, n, bounds as arrays, notes.

    Gross-range bounds are one-element arrays; climatology bounds have 12
    elements for months 1..12. Series that cannot run get one status row
    with null test, mode and bounds.
    """
    extra = [k for k in res.keys if k not in KEY]
    g = res.gross.select(
        *res.keys,
        F.lit(GROSS_RANGE).alias("test"),
        F.lit("ok").alias("status"),
        "n",
        F.array("lower").alias("lower"),
        F.array("upper").alias("upper"),
        "notes",
    )
    c = res.climatology.select(
        *res.keys,
        F.lit(CLIMATOLOGY).alias("test"),
        F.lit("ok").alias("status"),
        F.col("n").cast("long").alias("n"),
        "lower",
        "upper",
        "notes",
    )
    cols = [*RESULT_COLUMNS[:6], *extra, *RESULT_COLUMNS[6:]]
    return g.select(*cols).unionByName(c.select(*cols))


def status_rows(plan: DataFrame, extra_keys: list[str] | None = None) -> DataFrame:
    """One row per (ref_des, parameter) that cannot run, with its status."""
    extra_keys = extra_keys or []
    bad = (
        plan.where(F.col("status") != "ok")
        .groupBy("ref_des", "parameter", *extra_keys)
        .agg(F.min("status").alias("status"))
    )
    # A variable whose plan mixes ok and failing rows cannot happen: statuses are per variable.
    return bad.select(
        "ref_des",
        "parameter",
        F.lit(None).cast("string").alias("test"),
        F.lit(None).cast("string").alias("mode"),
        F.lit(None).cast("int").alias("bin_lo"),
        F.lit(None).cast("int").alias("bin_hi"),
        *extra_keys,
        "status",
        F.lit(None).cast("long").alias("n"),
        F.lit(None).cast("array<double>").alias("lower"),
        F.lit(None).cast("array<double>").alias("upper"),
        F.lit(None).cast("string").alias("notes"),
    )


def derive_thresholds(tables: Tables, opts: RunOptions | None = None) -> DataFrame:
    """The whole run: every result row plus one status row per variable that cannot run."""
    res = derive(tables, opts)
    return results_table(res).unionByName(status_rows(res.plan))


def _derive_mode(tables: Tables, opts: RunOptions | None, mode: str) -> RunResults:
    """The results of one mode; the values of others are left out before they are stored."""
    return derive(tables, opts, plan=run_plan(tables).where(F.col("mode") == mode))


def fixed_thresholds(tables: Tables, opts: RunOptions | None = None) -> DataFrame:
    """Fixed-platform results: one gross-range row, and twelve climatology rows (month 1..12)."""
    res = _derive_mode(tables, opts, "fixed")
    return _per_month(res, "fixed").select("ref_des", "parameter", "test", "month", "n", "method", "lower", "upper")


def _per_month(res: RunResults, mode: str) -> DataFrame:
    g = res.gross.where(F.col("mode") == mode).select(
        *res.keys,
        F.lit(GROSS_RANGE).alias("test"),
        F.lit(None).cast("int").alias("month"),
        "n",
        "method",
        "lower",
        "upper",
        "clamped",
    )
    c = res.climatology.where(F.col("mode") == mode)
    months = explode_months(c.select(*res.keys, "ns", "lower", "upper"), res.keys, ["ns", "lower", "upper"])
    c_rows = months.select(
        *res.keys,
        F.lit(CLIMATOLOGY).alias("test"),
        "month",
        F.col("ns").alias("n"),
        F.lit(None).cast("string").alias("method"),
        "lower",
        "upper",
        F.lit(None).cast("boolean").alias("clamped"),
    )
    return g.unionByName(c_rows)


def profiler_integrated_thresholds(tables: Tables, opts: RunOptions | None = None) -> DataFrame:
    """Profiler results over all depths (mode ``int``), samples outside every bin included."""
    res = _derive_mode(tables, opts, "int")
    return res.gross.where(F.col("mode") == "int").select(
        "ref_des", "parameter", F.lit(GROSS_RANGE).alias("test"), "n", "method", "lower", "upper", "clamped"
    )


def profiler_binned_thresholds(tables: Tables, opts: RunOptions | None = None) -> DataFrame:
    """Profiler results per pressure bin that held at least one sample before cleaning."""
    res = _derive_mode(tables, opts, "binned")
    return _per_month(res, "binned").select(
        "ref_des", "parameter", "test", "bin_lo", "bin_hi", "month", "n", "lower", "upper"
    )
