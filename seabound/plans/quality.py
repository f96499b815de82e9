"""Reports on the health of sensors and of their thresholds.

They show when a series degraded, which periods an operator should annotate, and
which variables and pressure bins a whole run leaves without thresholds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seabound.operators.binning import bins_for_nodes
from seabound.operators.cleaning import flagged_observations
from seabound.operators.keys import join_on
from seabound.operators.plan import plan_with_attributes, series_limits
from seabound.plans import thresholds as th
from seabound.plans.flags import FAIL, PASS, SERIES, SUSPECT, with_flags
from seabound.plans.reports import ok_results
from seabound.session import materialize
from seabound.sources.catalog import instrument_profile, scan_instruments
from seabound.sources.observations import load_observations, measurement_columns
from seabound.sources.tables import Tables

GROUPS = ("missing", "masked", "fail", "suspect", "pass", "unchecked")


def _checked_values(tables: Tables) -> DataFrame:
    """Values of the analysis window, cleaned and flagged by the published thresholds.

    ``missing`` tells a value that was never there from one that cleaning masked.
    """
    flagged = flagged_observations(tables.samples, tables.annotations, tables.parameter_ids, tables.catalog)
    rows = flagged.where("in_window").select(*SERIES, "time", "pressure", F.col("value").isNull().alias("missing"), F.col("clean_value").alias("value"))
    return with_flags(rows, tables.catalog, tables.classes, tables.published)


def monthly_quality_report(tables: Tables) -> DataFrame:
    """How many values of each series were missing, masked, good or flagged in each month.

    Each value counts once, in the first group that fits. Months without any row between
    a series' first and last one appear with zeros, so outages show.
    """
    either = lambda flag: (F.col("gross_flag") == flag) | (F.col("climatology_flag") == flag)
    group = (
        F.when(F.col("missing"), "missing")
        .when(F.col("value").isNull(), "masked")
        .when(either(FAIL), "fail")
        .when(either(SUSPECT), "suspect")
        .when(either(PASS), "pass")
        .otherwise("unchecked")
    )
    rows = _checked_values(tables).select(*SERIES, F.trunc("time", "month").alias("month"), group.alias("group"))
    counted = [F.count_if(F.col("group") == name).alias(f"n_{name}") for name in GROUPS]
    counts = materialize(rows.groupBy(*SERIES, "month").agg(F.count("*").alias("n"), *counted))
    span = F.sequence(F.min("month"), F.max("month"), F.expr("INTERVAL 1 MONTH"))
    months = counts.groupBy(*SERIES).agg(span.alias("months")).select(*SERIES, F.explode("months").alias("month"))
    return months.join(counts, [*SERIES, "month"], "left").na.fill(0)


def suggest_annotations(tables: Tables) -> DataFrame:
    """Periods in which a variable stays outside its published thresholds although nothing masks it.

    A period is an unbroken run of times whose values are all suspect or failed. Missing
    values do not end it; good, masked and unchecked ones do. ``begin_dt`` and ``end_dt``
    enclose it in epoch milliseconds, ready to be entered as an annotation.

    Times are numbered by the good times before them: within a day first, then by adding
    those of the days before, so no task holds more than a day of a series.
    """
    worst = F.greatest("gross_flag", "climatology_flag")
    bad = F.col("value").isNotNull() & ((F.col("gross_flag") >= SUSPECT) | (F.col("climatology_flag") >= SUSPECT))
    day = [*SERIES, "day"]
    rows = _checked_values(tables).where("NOT missing").select(*SERIES, F.to_date("time").alias("day"), "time", bad.alias("bad"), worst.alias("worst"))
    times = rows.groupBy(*day, "time").agg(F.every("bad").alias("bad"), F.max("worst").alias("worst"))
    earlier = F.count_if(~F.col("bad")).over(Window.partitionBy(*day).orderBy("time").rowsBetween(Window.unboundedPreceding, 0))
    runs = times.withColumn("good_before", earlier).groupBy(*day, "good_before").agg(
        F.min(F.when(F.col("bad"), F.col("time"))).alias("first_time"),
        F.max(F.when(F.col("bad"), F.col("time"))).alias("last_time"),
        F.count_if("bad").alias("n_times"),
        F.max(F.when(F.col("bad"), F.col("worst"))).alias("worst_flag"),
    )
    runs = materialize(runs)
    # One row per series and day: a few thousand for each series.
    days = runs.groupBy(*day).agg(F.max("good_before").alias("good"))
    before = F.sum("good").over(Window.partitionBy(*SERIES).orderBy("day").rowsBetween(Window.unboundedPreceding, -1))
    days = days.select(*day, F.coalesce(before, F.lit(0)).alias("offset"))
    periods = runs.where("n_times > 0").join(days, day).groupBy(*SERIES, (F.col("offset") + F.col("good_before")).alias("run")).agg(
        F.min("first_time").alias("first_time"), F.max("last_time").alias("last_time"), F.sum("n_times").alias("n_times"), F.max("worst_flag").alias("worst_flag")
    )
    begin = F.ceil(F.unix_micros("first_time") / 1000) - 1
    end = F.floor(F.unix_micros("last_time") / 1000) + 1
    return periods.select(*SERIES, "first_time", "last_time", "n_times", "worst_flag", begin.cast("long").alias("begin_dt"), end.cast("long").alias("end_dt"))


def bin_climatology_coverage(tables: Tables) -> DataFrame:
    """Months with seasonal bounds for each profiler variable and each pressure bin of its node.

    Bins without samples appear with no months, and so do all bins of a variable that cannot run.
    """
    binned = (F.col("mode") == "binned") & (F.col("test") == th.CLIMATOLOGY)
    plan = th.run_plan(tables).where(binned)
    opts = th.RunOptions()
    found = th.results_of_values(th.stored_values(tables, plan, opts), plan, opts).climatology
    both = lambda m: F.get("lower", m - 1).isNotNull() & F.get("upper", m - 1).isNotNull()
    months = found.select(*SERIES, "bin_lo", "bin_hi", F.filter(F.sequence(F.lit(1), F.lit(12)), both).alias("months"))
    nodes = instrument_profile(tables.catalog).select("ref_des", "node")
    bins = plan.select(*SERIES).distinct().join(nodes, "ref_des").join(bins_for_nodes(nodes.select("node").distinct()), "node")
    rows = bins.join(months, [*SERIES, "bin_lo", "bin_hi"], "left").withColumn("months", F.coalesce("months", F.array().cast("array<int>")))
    return rows.select(*SERIES, "bin_lo", "bin_hi", F.size("months").alias("n_months"), "months")


def threshold_gaps(tables: Tables, results: DataFrame) -> DataFrame:
    """Catalogued variables and tests that a run leaves without a usable lookup, and why.

    ``results`` is the stored result table of :func:`thresholds.derive_thresholds`. A
    lookup is usable if it has a row and any value stands behind it. Of several reasons
    the first counts: ``unmapped``, ``not_tested``, ``bad_limits``, ``no_column``,
    ``no_pressure``, ``no_samples``, ``binned_only``, ``no_data``.
    """
    catalog = tables.catalog
    listed = (F.col("test") == th.CLIMATOLOGY) | (F.col("test") == th.GROSS_RANGE) & F.col("mode").isin("fixed", "int")
    usable = results.where("status = 'ok'").join(ok_results(results).where(listed).select(*SERIES, "test").distinct(), [*SERIES, "test"], "left_semi")
    usable = usable.where("n > 0").select(*SERIES, "test").distinct()
    series = scan_instruments(catalog).select("ref_des", F.col("variable").alias("parameter")).distinct()
    tests = tables.tests.select(F.col("qc_test").alias("test")).distinct()
    # Each variable meets the few tests of the test matrix as one list.
    named = tests.agg(F.collect_set("test").alias("tests")).first()["tests"]
    pairs = series.withColumn("test", F.explode(F.array(*map(F.lit, named)).cast("array<string>")))
    gaps = materialize(pairs.join(usable, [*SERIES, "test"], "left_anti"))

    planned = plan_with_attributes(catalog, tables.classes, tables.tests).where("status = 'ok'").groupBy(*SERIES, "test").agg(F.collect_set("mode").alias("modes"))
    limits = series_limits(catalog, tables.classes).select(*SERIES, (F.col("limit_lo") < F.col("limit_hi")).alias("ordered"), F.lit(True).alias("mapped"))
    pressure = instrument_profile(catalog).select("ref_des", ((F.col("platform_type") == "profiler") & F.col("pressure_col").isNull()).alias("no_pressure"))
    sampled = load_observations(tables.samples, catalog).select(*SERIES).join(F.broadcast(gaps.select(*SERIES).distinct()), SERIES, "left_semi").distinct()
    scalars, arrays = measurement_columns(tables.samples.schema)
    rows = join_on(gaps, planned, [*SERIES, "test"], "left").join(limits, SERIES, "left").join(pressure, "ref_des", "left")
    rows = rows.join(sampled.withColumn("sampled", F.lit(True)), SERIES, "left")
    reason = (
        F.when(F.col("mapped").isNull(), "unmapped")
        .when(F.col("modes").isNull(), "not_tested")
        .when(~F.coalesce("ordered", F.lit(False)), "bad_limits")
        .when(~F.col("parameter").isin(*scalars, *arrays), "no_column")
        .when(F.col("no_pressure"), "no_pressure")
        .when(F.col("sampled").isNull(), "no_samples")
        .when((F.col("test") == th.GROSS_RANGE) & (F.col("modes") == F.array(F.lit("binned"))), "binned_only")
        .otherwise("no_data")
    )
    return rows.select(*SERIES, "test", reason.alias("reason"))
