"""Cleaning steps as stand-alone jobs, and diagnostics of what cleaning does.

Each job reads the whole sample table once; the annotation flags come from
the same segment join the threshold runs use.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seabound.functions.times import MAX_TIMESTAMP_MILLIS, MIN_TIMESTAMP_MILLIS
from seabound.operators.binning import assign_bins, bins_for_nodes, with_bins
from seabound.operators.cleaning import (
    DEFAULT_START,
    applicable_annotations,
    filter_annotation_stream,
    flagged_observations,
    in_window,
    qc_failed,
    resolve_annotation_parameters,
)
from seabound.operators.plan import series_limits
from seabound.session import materialize
from seabound.sources.annotations import KNOWN_FLAGS, scan_annotations
from seabound.sources.catalog import instrument_profile, scan_parameter_ids
from seabound.sources.observations import load_observations_full
from seabound.sources.tables import Tables

SERIES = ["ref_des", "parameter"]
LONG_KEY_COLUMNS = ["sample_id", "ref_des", "parameter", "depth_idx", "time"]


def _flagged(tables: Tables, **kwargs) -> DataFrame:
    return flagged_observations(tables.samples, tables.annotations, tables.parameter_ids, tables.catalog, **kwargs)


# --------------------------------------------------------------------------- annotation jobs


def annotation_streams(tables: Tables) -> DataFrame:
    """Annotations that apply to their instrument's dataset stream."""
    kept = filter_annotation_stream(tables.annotations, tables.catalog)
    return kept.select("annotation_id", "ref_des", "stream", "dataset_stream")


def annotation_targets(tables: Tables) -> DataFrame:
    """One row per annotation and targeted variable name, or ``rollup``."""
    return resolve_annotation_parameters(tables.annotations, tables.parameter_ids).select(
        "annotation_id", "ref_des", F.col("pid").cast("bigint").alias("pid"), "target"
    )


def flag_by_annotations(tables: Tables) -> DataFrame:
    """The worst applicable instrument-wide and variable flag of every timed observation row."""
    f = _flagged(tables)
    return f.where(F.col("time").isNotNull()).select(
        "sample_id", "ref_des", "parameter", "depth_idx", "time", "rollup_flag", "param_flag"
    )


def mask_failed_qc(tables: Tables, use_qc_flags: bool = True) -> DataFrame:
    """Values whose upstream QC summary flag or QC result is 4 become null; no row is dropped."""
    long = load_observations_full(tables.samples, tables.catalog)
    value = F.when(~qc_failed(), F.col("value")) if use_qc_flags else F.col("value")
    return long.select(*LONG_KEY_COLUMNS, value.alias("value"))


def mask_instrument_annotations(tables: Tables) -> DataFrame:
    """Values where the instrument-wide annotation flag is 4 become null."""
    f = _flagged(tables).withColumn("rollup_flag", F.coalesce("rollup_flag", F.lit(0)))
    return f.select(*LONG_KEY_COLUMNS, F.when(F.col("rollup_flag") != 4, F.col("value")).alias("value"), "rollup_flag")


def mask_parameter_annotations(tables: Tables) -> DataFrame:
    """Values where the variable's own annotation flag is 3 or 4 become null."""
    f = _flagged(tables).withColumn("param_flag", F.coalesce("param_flag", F.lit(0)))
    return f.select(*LONG_KEY_COLUMNS, F.when(F.col("param_flag") < 3, F.col("value")).alias("value"), "param_flag")


def clip_time(tables: Tables, start: _dt.datetime = DEFAULT_START, cut_off: str | None = None) -> DataFrame:
    """Rows with ``start <= time < end + 1 s``; end is the cut-off, else the coverage end."""
    long = load_observations_full(tables.samples, tables.catalog)
    end = F.lit(cut_off) if cut_off is not None else None
    return long.where(in_window(start, end)).select(*LONG_KEY_COLUMNS, "value")


def filter_sensor_range(tables: Tables) -> DataFrame:
    """Per series: values strictly inside the class limits, outside them, and null."""
    long = load_observations_full(tables.samples, tables.catalog)
    limits = series_limits(tables.catalog, tables.classes)
    rows = long.join(F.broadcast(limits), SERIES, "inner")
    val = F.col("value")
    inside = (val > F.col("limit_lo")) & (val < F.col("limit_hi"))
    return rows.groupBy(*SERIES).agg(
        F.first("limit_lo").alias("limit_lo"),
        F.first("limit_hi").alias("limit_hi"),
        F.count(F.when(inside, 1)).alias("n_in"),
        F.count(F.when(val.isNotNull() & ~inside, 1)).alias("n_out"),
        F.count(F.when(val.isNull(), 1)).alias("n_null"),
    )


# --------------------------------------------------------------------------- bins


def _profiler_bins(tables: Tables) -> DataFrame:
    nodes = instrument_profile(tables.catalog).where(F.col("platform_type") == "profiler").select("node").distinct()
    return materialize(bins_for_nodes(nodes))


def assign_depth_bins(tables: Tables, closed: str = "both_open") -> DataFrame:
    """Profiler observation rows inside a bin of their node's grid."""
    long = load_observations_full(tables.samples, tables.catalog).where(F.col("platform_type") == "profiler")
    binned = assign_bins(long, _profiler_bins(tables), closed)
    return binned.select("sample_id", "ref_des", "parameter", "depth_idx", "pressure", "bin_lo", "bin_hi")


def bin_occupancy(tables: Tables) -> DataFrame:
    """Rows per profiler series and bin before cleaning, after cleaning, and inside the limits."""
    f = _flagged(tables).where(F.col("platform_type") == "profiler")
    binned = with_bins(f, _profiler_bins(tables)).where(F.col("bin_lo").isNotNull())
    limits = series_limits(tables.catalog, tables.classes).select(*SERIES, "limit_lo", "limit_hi")
    rows = binned.join(F.broadcast(limits), SERIES, "left")
    cv = F.col("clean_value")
    inside = cv.isNotNull() & (cv > F.col("limit_lo")) & (cv < F.col("limit_hi"))
    return rows.groupBy(*SERIES, "bin_lo", "bin_hi").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(cv).alias("n_clean"),
        F.count(F.when(inside, 1)).alias("n_valid"),
    )


# --------------------------------------------------------------------------- summaries


def masking_summary(tables: Tables) -> DataFrame:
    """Per series: how many non-null values each cleaning rule touches, and how many survive."""
    f = _flagged(tables).where(F.col("value").isNotNull())
    return f.groupBy(*SERIES).agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col("qc_fail"), 1)).alias("n_qc"),
        F.count(F.when(F.col("rollup_flag") == 4, 1)).alias("n_rollup"),
        F.count(F.when(F.col("param_flag") >= 3, 1)).alias("n_param"),
        F.count(F.when(~F.col("in_window"), 1)).alias("n_clipped"),
        F.count("clean_value").alias("n_kept"),
    )


def annotation_coverage(tables: Tables) -> DataFrame:
    """Per series and flag level 0..4: rows whose effective flag is that level, and their share."""
    f = _flagged(tables).where(F.col("time").isNotNull())
    eff = F.greatest("rollup_flag", "param_flag")
    counts = f.groupBy(*SERIES).agg(
        F.count(F.lit(1)).alias("_total"), *[F.count(F.when(eff == lv, 1)).alias(f"_n{lv}") for lv in range(5)]
    )
    levels = F.array(*[F.struct(F.lit(lv).alias("flag"), F.col(f"_n{lv}").alias("n")) for lv in range(5)])
    out = counts.select(*SERIES, "_total", F.inline(levels))
    return out.select(*SERIES, "flag", "n", (F.col("n") / F.col("_total")).alias("share"))


def annotation_problems(tables: Tables) -> DataFrame:
    """Annotations that cannot take effect or name unknown things, one row per (id, problem)."""
    a = tables.annotations
    known_instruments = tables.catalog.select(F.col("ref_des").alias("_known")).distinct()
    ids = scan_parameter_ids(tables.parameter_ids).select(F.col("pid").alias("_pid")).where(F.col("_pid").isNotNull())
    repeats = a.groupBy("annotation_id").agg(F.count(F.lit(1)).alias("_copies"))

    def out_of_range(c: str) -> F.Column:
        return F.col(c).isNotNull() & ~F.col(c).between(MIN_TIMESTAMP_MILLIS, MAX_TIMESTAMP_MILLIS)

    rows = a.join(F.broadcast(known_instruments), a["ref_des"] == F.col("_known"), "left").join(repeats, "annotation_id", "left")
    checks = [
        ("unknown_instrument", F.col("_known").isNull()),
        ("no_begin", F.col("begin_dt").isNull()),
        ("bad_time", out_of_range("begin_dt") | out_of_range("end_dt")),
        (
            "ends_before_begin",
            F.col("begin_dt").isNotNull() & F.col("end_dt").isNotNull() & (F.col("end_dt") <= F.col("begin_dt")),
        ),
        ("unknown_flag", ~F.coalesce(F.col("qc_flag").isin(*KNOWN_FLAGS), F.lit(False))),
        ("repeated", F.col("_copies") > 1),
    ]
    flagged = rows.select(
        "annotation_id",
        F.explode(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks])).alias("problem"),
    ).where(F.col("problem").isNotNull())
    exploded = a.select("annotation_id", F.explode("parameters").alias("_pid"))
    unknown_ids = exploded.join(F.broadcast(ids), "_pid", "left_anti").select(
        "annotation_id", F.lit("unknown_parameter").alias("problem")
    )
    return flagged.unionByName(unknown_ids).distinct()


def align_series(tables: Tables) -> DataFrame:
    """Scalar variables of each instrument joined on time into one map per (instrument, time).

    When a variable has several values at one time, the largest sample id wins.
    """
    long = load_observations_full(tables.samples, tables.catalog).where(
        F.col("time").isNotNull() & F.col("value").isNotNull() & F.col("depth_idx").isNull()
    )
    per_var = long.groupBy("ref_des", "time", "parameter").agg(F.max_by("value", "sample_id").alias("value"))
    return per_var.groupBy("ref_des", "time").agg(
        F.map_from_entries(F.collect_list(F.struct("parameter", "value"))).alias("values")
    )
