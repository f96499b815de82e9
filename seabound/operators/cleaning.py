"""Cleaning: annotation flags, QC masks and the analysis time window.

Annotation flags
----------------
An annotation applies to a sample when ``begin < time < end`` (both strict;
a null end is open, a null begin disables it). A sample's instrument-wide
("rollup") flag is the highest code of the applicable annotations that name
no variable; its variable flag the highest among those naming its variable.

A pure range predicate would plan a nested-loop join, and a per-key list of
intervals does not scale with the number of annotations. Instead the
intervals of each ``(instrument, target)`` are first flattened into disjoint
segments, each carrying the highest flag active on it:

* a *point* segment at every interval end point ``t`` (strictness means the
  flag at ``t`` itself differs from its neighbourhood), and
* an *open* segment ``(t, t_next)`` between consecutive end points.

The flag of a segment follows from prefix counts of interval begins and ends
per flag level, computed in two levels (within a day, then across days) so no
single window holds all annotations of a hot instrument. Bounded segments are
then expanded over the UTC days they touch; since they are disjoint, the
expansion is at most one row per day per target plus one per segment. The
last, unbounded segment of each target is kept apart in a table with at most
one row per (instrument, target).

Samples then take their flags from one equi-join on ``(ref_des, day)`` at
the wide level, before the unpivot, so every sample row moves at most once.
The joined table holds the flags of each day that has samples.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seabound.functions.times import day_number, end_exclusive, parse_time_text
from seabound.sources.annotations import flag_code, scan_annotations
from seabound.sources.catalog import instrument_profile, scan_parameter_ids
from seabound.sources.observations import cell_rows, variable_rows, with_catalog
from seabound.session import materialize

DEFAULT_START = _dt.datetime(2014, 1, 1)  # first day of the analysed history, UTC
LEVELS = (1, 2, 3, 4)  # flag codes that can raise a sample's flag above 0
ROLLUP = "rollup"
# Largest annotation lookup (segment entries over all days) that is broadcast to the
# samples; above it, the samples are shuffled on (ref_des, day) instead.
BROADCAST_SEGMENTS = 2_000_000
# Segments longer than this many days are listed per instrument instead of per day.
LONG_SEGMENT_DAYS = 366
FLAG_LIST = "array<struct<target:string,flag:int>>"


# --------------------------------------------------------------------------- annotations


def filter_annotation_stream(annotations: DataFrame, catalog: DataFrame) -> DataFrame:
    """Annotations of catalogued instruments whose stream is null or equals the dataset stream."""
    prof = instrument_profile(catalog).select("ref_des", "dataset_stream")
    joined = annotations.join(F.broadcast(prof), "ref_des", "inner")
    kept = joined.where(F.col("stream").isNull() | (F.col("stream") == F.col("dataset_stream")))
    return kept


def resolve_annotation_parameters(annotations: DataFrame, parameter_ids: DataFrame) -> DataFrame:
    """One row per annotation and targeted parameter id; no ids means the whole instrument (``rollup``)."""
    ids = scan_parameter_ids(parameter_ids).select("pid", F.lower("netcdf_name").alias("name"))
    exploded = annotations.select("*", F.explode_outer("parameters").alias("pid"))
    named = exploded.join(F.broadcast(ids), "pid", "left")
    target = (
        F.when(F.col("pid").isNull(), F.lit(ROLLUP))
        .when(F.col("name").isNotNull(), F.col("name"))
        .otherwise(F.concat(F.lit("unknown_param_"), F.col("pid").cast("string")))
    )
    return named.withColumn("target", target).drop("name")


def applicable_annotations(annotations: DataFrame, parameter_ids: DataFrame, catalog: DataFrame) -> DataFrame:
    """(ref_des, target, begin_ts, end_ts, code) of annotations that can raise some sample's flag."""
    scanned = scan_annotations(annotations).withColumn("code", flag_code(F.col("qc_flag")))
    kept = filter_annotation_stream(scanned, catalog)
    targets = resolve_annotation_parameters(kept, parameter_ids)
    # Only targets that can match a sample: rollup, or a catalogued variable of the instrument.
    prof = instrument_profile(catalog).select(
        "ref_des", F.transform("variables", lambda v: F.lower(v)).alias("lower_vars")
    )
    usable = (
        targets.join(F.broadcast(prof), "ref_des", "inner")
        .where((F.col("target") == ROLLUP) | F.array_contains("lower_vars", F.col("target")))
        .where(F.col("begin_ts").isNotNull() & (F.col("code") > 0))
        .where(F.col("end_ts").isNull() | (F.col("end_ts") > F.col("begin_ts")))
    )
    return usable.select("ref_des", "target", "begin_ts", "end_ts", "code")


def annotation_segments(applicable: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Disjoint flag segments per (ref_des, target).

    Returns ``(bounded, tails)``. ``bounded`` has one row per segment:
    ``ref_des, target, lo, hi, is_point, flag``; ``tails`` one row per key
    whose last segment is unbounded: ``ref_des, target, lo, flag``.
    """
    key = ["ref_des", "target"]
    begins = applicable.select(*key, F.col("begin_ts").alias("t"), "code", F.lit(1).alias("nb"), F.lit(0).alias("ne"))
    ends = applicable.where(F.col("end_ts").isNotNull()).select(
        *key, F.col("end_ts").alias("t"), "code", F.lit(0).alias("nb"), F.lit(1).alias("ne")
    )
    events = begins.unionByName(ends)
    sums = []
    for lv in LEVELS:
        sums.append(F.sum(F.when(F.col("code") == lv, F.col("nb")).otherwise(0)).alias(f"nb{lv}"))
        sums.append(F.sum(F.when(F.col("code") == lv, F.col("ne")).otherwise(0)).alias(f"ne{lv}"))
    per_t = events.groupBy(*key, "t").agg(*sums).withColumn("day", day_number("t"))
    counters = [f"{p}{lv}" for lv in LEVELS for p in ("nb", "ne")]

    # Level 1: running totals within (key, day); level 2: totals of earlier days.
    in_day = Window.partitionBy(*key, "day").orderBy("t").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    in_day_next = Window.partitionBy(*key, "day").orderBy("t")
    per_t = per_t.select(
        *key,
        "t",
        "day",
        *counters,
        *[F.sum(c).over(in_day).alias(f"run_{c}") for c in counters],
        F.lead("t").over(in_day_next).alias("next_in_day"),
    )
    day_tot = per_t.groupBy(*key, "day").agg(
        *[F.sum(c).alias(f"day_{c}") for c in counters], F.min("t").alias("first_t")
    )
    over_days = Window.partitionBy(*key).orderBy("day")
    earlier = Window.partitionBy(*key).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    day_tot = day_tot.select(
        *key,
        "day",
        *[F.coalesce(F.sum(f"day_{c}").over(earlier), F.lit(0)).alias(f"off_{c}") for c in counters],
        F.lead("first_t").over(over_days).alias("next_day_first"),
    )
    cum = per_t.join(day_tot, [*key, "day"], "inner")

    def through(c: str) -> Column:  # events at times <= t
        return F.col(f"run_{c}") + F.col(f"off_{c}")

    point_flag = F.lit(0)
    after_flag = F.lit(0)
    for lv in LEVELS:
        begun_before = through(f"nb{lv}") - F.col(f"nb{lv}")
        begun_through = through(f"nb{lv}")
        ended_through = through(f"ne{lv}")
        point_flag = F.when(begun_before - ended_through > 0, F.lit(lv)).otherwise(point_flag)
        after_flag = F.when(begun_through - ended_through > 0, F.lit(lv)).otherwise(after_flag)
    seg = cum.select(
        *key,
        "t",
        F.coalesce("next_in_day", "next_day_first").alias("t_next"),
        point_flag.alias("point_flag"),
        after_flag.alias("after_flag"),
    )
    points = seg.where(F.col("point_flag") > 0).select(
        *key, F.col("t").alias("lo"), F.col("t").alias("hi"), F.lit(True).alias("is_point"), F.col("point_flag").alias("flag")
    )
    spans = seg.where((F.col("after_flag") > 0) & F.col("t_next").isNotNull()).select(
        *key, F.col("t").alias("lo"), F.col("t_next").alias("hi"), F.lit(False).alias("is_point"), F.col("after_flag").alias("flag")
    )
    tails = seg.where((F.col("after_flag") > 0) & F.col("t_next").isNull()).select(
        *key, F.col("t").alias("lo"), F.col("after_flag").alias("flag")
    )
    return points.unionByName(spans), tails


def annotation_lookup(annotations: DataFrame, parameter_ids: DataFrame, catalog: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Tables the samples join to: segments per (ref_des, day), and long or unbounded ones per ref_des.

    Segments spanning more than ``LONG_SEGMENT_DAYS`` days are not expanded
    per day: since the segments of a target are disjoint, a target has at
    most one such segment per ``LONG_SEGMENT_DAYS`` of history (plus the
    unbounded tail), so the per-instrument list stays small however far an
    annotation reaches.
    """
    bounded, tails = annotation_segments(applicable_annotations(annotations, parameter_ids, catalog))
    span = day_number("hi") - day_number("lo")
    short = bounded.where(span <= LONG_SEGMENT_DAYS)
    long = bounded.where(span > LONG_SEGMENT_DAYS)
    seg = F.struct("target", "lo", "hi", "is_point", "flag")
    by_day = (
        short.select("ref_des", F.explode(F.sequence(day_number("lo"), day_number("hi"))).alias("day"), seg.alias("s"))
        .groupBy("ref_des", "day")
        .agg(F.collect_list("s").alias("segs"))
    )
    open_ended = tails.select(
        "ref_des", "target", "lo", F.lit(None).cast("timestamp").alias("hi"), F.lit(False).alias("is_point"), "flag"
    )
    per_instrument = long.select("ref_des", "target", "lo", "hi", "is_point", "flag").unionByName(open_ended)
    by_instrument = per_instrument.groupBy("ref_des").agg(F.collect_list(seg).alias("tails"))
    # Both are far smaller than the samples; cutting their lineage keeps every branch that
    # joins them from re-deriving the segments.
    return materialize(by_day), materialize(by_instrument)


def _no_segments() -> Column:
    return F.array().cast("array<struct<target:string,lo:timestamp,hi:timestamp,is_point:boolean,flag:int>>")


def _segments() -> Column:
    """The attached segments of the row's day and of its whole instrument."""
    return F.concat(*[F.coalesce(F.col(c), _no_segments()) for c in ("segs", "tails")])


def _flag_entries(segments: Column) -> Column:
    return F.transform(segments, lambda s: F.struct(s["target"].alias("target"), s["flag"].alias("flag"))).cast(FLAG_LIST)


def _active(segments: Column) -> Column:
    """Those segments that hold the row's time; segments of a target are disjoint."""
    time = F.col("time")
    return F.filter(
        segments, lambda s: (s["is_point"] & (s["lo"] == time)) | (~s["is_point"] & (s["lo"] < time) & (s["hi"].isNull() | (time < s["hi"])))
    )


def day_flags(days: DataFrame, lookup: tuple[DataFrame, DataFrame]) -> DataFrame:
    """What annotations say about each (ref_des, _day) of ``days``.

    ``steady`` maps targets to the flags that hold all day, and ``changes`` lists the
    segments that begin or end within the day, null if there are none.
    """
    by_day, tails = lookup
    start, end = F.timestamp_seconds(F.col("_day") * 86_400), F.timestamp_seconds((F.col("_day") + 1) * 86_400)
    joined = days.join(by_day.withColumnRenamed("day", "_day"), ["ref_des", "_day"], "left").join(F.broadcast(tails), "ref_des", "left")
    all_day = lambda s: ~s["is_point"] & (s["lo"] < start) & (s["hi"].isNull() | (s["hi"] >= end))
    touches = lambda s: (s["lo"] < end) & (s["hi"].isNull() | (s["hi"] >= start))
    changes = F.filter(_segments(), lambda s: touches(s) & ~all_day(s))
    steady = F.map_from_entries(_flag_entries(F.filter(_segments(), all_day)))
    return joined.select("ref_des", "_day", steady.alias("steady"), F.when(F.size(changes) > 0, changes).alias("changes"))


def flag_of(target: Column) -> Column:
    """The flag of ``target`` at the row's time, 0 without any; null for rows without a time."""
    return F.when(F.col("time").isNotNull(), F.coalesce(F.col("flags")[target], F.lit(0)))


def attach_annotations(
    wide: DataFrame,
    annotations: DataFrame,
    parameter_ids: DataFrame,
    catalog: DataFrame,
    lookup: tuple[DataFrame, DataFrame] | None = None,
) -> DataFrame:
    """Samples with ``flags``: the flag of each target that an annotation flags at the row's time.

    ``lookup`` is a precomputed :func:`annotation_lookup`, for callers that flag several
    row sets against the same annotations. Annotations last for days, so flags are found
    once per instrument and day; only samples of days on which some flag changes compare times.
    """
    lookup = lookup if lookup is not None else annotation_lookup(annotations, parameter_ids, catalog)
    with_day = wide.withColumn("_day", day_number("time"))
    days = with_day.where(F.col("_day").isNotNull()).select("ref_des", "_day").distinct()
    found = materialize(day_flags(days, lookup))
    joined = with_day.join(_small(found, F.size("steady") + F.coalesce(F.size("changes"), F.lit(0)) + 1), ["ref_des", "_day"], "left")
    changing = F.map_from_entries(F.concat(_flag_entries(_active(F.col("changes"))), F.map_entries("steady").cast(FLAG_LIST)))
    flags = F.when(F.col("changes").isNull(), F.col("steady")).otherwise(changing)
    return joined.withColumn("flags", flags).drop("_day", "steady", "changes")


def _small(table: DataFrame, entries: Column) -> DataFrame:
    """A stored table, to be broadcast if it has few entries."""
    n = table.agg(F.coalesce(F.sum(entries), F.lit(0)).alias("n")).first()["n"]
    return F.broadcast(table) if n <= BROADCAST_SEGMENTS else table


# --------------------------------------------------------------------------- masks and window


def qc_failed() -> Column:
    """True when the upstream QC summary flag or QC result is 4 (fail)."""
    return F.col("qc_summary_flag").eqNullSafe(4) | F.col("qc_results").eqNullSafe(4)


def in_window(start: _dt.datetime | Column = DEFAULT_START, end_text: Column | None = None) -> Column:
    """``start <= time < end + 1 s`` with the end truncated to the second; false for null times."""
    end_text = F.col("time_coverage_end") if end_text is None else end_text
    start_col = start if isinstance(start, Column) else F.lit(start).cast("timestamp")
    end = parse_time_text(end_text)
    cond = F.col("time").isNotNull() & (F.col("time") >= start_col) & (F.col("time") < end_exclusive(end))
    return F.coalesce(cond, F.lit(False))


def flagged_variables(
    samples: DataFrame,
    annotations: DataFrame,
    parameter_ids: DataFrame,
    catalog: DataFrame,
    *,
    start: _dt.datetime | Column = DEFAULT_START,
    end_text: Column | None = None,
    use_qc_flags: bool = True,
    keep: list[str] | None = None,
    wide: DataFrame | None = None,
    lookup: tuple[DataFrame, DataFrame] | None = None,
) -> DataFrame:
    """Every variable of every sample with its flags, window test and whether cleaning keeps its values.

    Flags hold for all depth cells of a variable, so they are found before the cells
    become rows. Columns added to those of ``variable_rows``: ``rollup_flag``,
    ``param_flag``, ``qc_fail``, ``in_window`` and ``usable``, not true when the values
    are masked, clipped or timeless.
    """
    wide = with_catalog(samples, catalog) if wide is None else wide
    wide = attach_annotations(wide, annotations, parameter_ids, catalog, lookup)
    # What holds for a whole sample is found once, before it becomes a row per variable.
    wide = wide.withColumns({"rollup_flag": flag_of(F.lit(ROLLUP)), "in_window": in_window(start, end_text)})
    param_flag = {"param_flag": flag_of(F.lower("parameter"))}
    rows = variable_rows(wide, samples.schema, keep=["rollup_flag", "in_window", *(keep or [])], by_variable=param_flag)
    rows = rows.withColumn("qc_fail", qc_failed() if use_qc_flags else F.lit(False))
    masked = F.col("qc_fail") | (F.col("rollup_flag") == 4) | (F.col("param_flag") >= 3)
    return rows.withColumn("usable", F.col("in_window") & ~masked)


def flagged_observations(samples: DataFrame, annotations: DataFrame, parameter_ids: DataFrame, catalog: DataFrame, **options) -> DataFrame:
    """Every long observation row with its flags, window test and cleaned value.

    Takes the options of :func:`flagged_variables`. ``clean_value`` is the value, or null
    when masked, clipped or timeless. No row is dropped, so callers can count
    what each rule removes and keep groups whose values were all removed.
    """
    long = cell_rows(flagged_variables(samples, annotations, parameter_ids, catalog, **options))
    return long.withColumn("clean_value", F.when(F.col("usable"), F.col("value"))).drop("usable")


CLEAN_COLUMNS = [
    "sample_id",
    "ref_des",
    "parameter",
    "depth_idx",
    "time",
    "value",
    "pressure",
    "rollup_flag",
    "param_flag",
]


def clean_observations(
    samples: DataFrame,
    annotations: DataFrame,
    parameter_ids: DataFrame,
    catalog: DataFrame,
    *,
    start: _dt.datetime | Column = DEFAULT_START,
    use_qc_flags: bool = True,
) -> DataFrame:
    """Long observations inside the analysis window, with failed-QC and annotated values masked."""
    flagged = flagged_observations(samples, annotations, parameter_ids, catalog, start=start, use_qc_flags=use_qc_flags)
    return flagged.where(F.col("in_window")).select(
        "sample_id",
        "ref_des",
        "parameter",
        "depth_idx",
        "time",
        F.col("clean_value").alias("value"),
        "pressure",
        "rollup_flag",
        "param_flag",
    )


def flag_long(
    long: DataFrame,
    annotations: DataFrame,
    parameter_ids: DataFrame,
    catalog: DataFrame,
    *,
    start: _dt.datetime | Column = DEFAULT_START,
    end_text: Column,
    lookup: tuple[DataFrame, DataFrame] | None = None,
) -> DataFrame:
    """Annotation flags, window test and cleaned value for long rows.

    Used for downsampled series: ``long`` holds ``ref_des``, ``parameter``,
    ``time``, ``value`` and ``qc_fail`` (whether upstream QC failed the value); ``end_text`` is the end of the analysis window
    as text (a cut-off or the coverage end). No row is dropped.
    """
    by_day, tails = lookup if lookup is not None else annotation_lookup(annotations, parameter_ids, catalog)
    # Reduced series are few rows, but costly to read twice: each compares its time with the segments of its day.
    by_day = _small(by_day.withColumnRenamed("day", "_day"), F.size("segs"))
    with_segments = long.withColumn("_day", day_number("time")).join(by_day, ["ref_des", "_day"], "left").join(F.broadcast(tails), "ref_des", "left")
    with_segments = with_segments.withColumn("flags", F.map_from_entries(_flag_entries(_active(_segments())))).drop("_day", "segs", "tails")
    flagged = with_segments.select(
        "*",
        flag_of(F.lit(ROLLUP)).alias("rollup_flag"),
        flag_of(F.lower("parameter")).alias("param_flag"),
        in_window(start, end_text).alias("in_window"),
    ).drop("flags")
    masked = F.col("qc_fail") | (F.col("rollup_flag") == 4) | (F.col("param_flag") >= 3)
    return flagged.withColumn("clean_value", F.when(F.col("in_window") & ~masked, F.col("value")))
