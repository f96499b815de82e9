"""Job entry points: one function per job, each taking a session and the folder of input tables.

Every function reads the tables it needs from ``folder`` (``<folder>/<table>.parquet``)
and returns a DataFrame without collecting it. Jobs that write files put
them in a new folder below the session's checkpoint folder and return a
listing of what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seabound.operators import plan as plan_ops
from seabound.operators.binning import depth_bin_grid as _depth_bin_grid
from seabound.operators.cleaning import clean_observations as _clean_observations
from seabound.plans import backtest, decimation, diagnostics, flags, quality, reports, requests, series, store, thresholds, versions
from seabound.session import materialize, run_folder
from seabound.streaming import jobs as streaming
from seabound.sources import catalog as cat
from seabound.sources import annotations as ann
from seabound.sources import observations as obs
from seabound.sources.tables import Tables


def _tables(spark: SparkSession, folder: str) -> Tables:
    return Tables.from_folder(spark, folder)


# --------------------------------------------------------------------------- sources


def load_observations(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return obs.load_observations(t.samples, t.catalog)


def scan_annotations(spark: SparkSession, folder: str) -> DataFrame:
    return ann.scan_annotations(_tables(spark, folder).annotations)


def scan_parameter_ids(spark: SparkSession, folder: str) -> DataFrame:
    return cat.scan_parameter_ids(_tables(spark, folder).parameter_ids)


def scan_parameter_classes(spark: SparkSession, folder: str) -> DataFrame:
    return cat.scan_parameter_classes(_tables(spark, folder).classes)


def scan_instruments(spark: SparkSession, folder: str) -> DataFrame:
    return cat.scan_instruments(_tables(spark, folder).catalog)


def scan_test_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return cat.scan_test_matrix(_tables(spark, folder).tests)


def instrument_dimension(spark: SparkSession, folder: str) -> DataFrame:
    return cat.instrument_dimension(_tables(spark, folder).catalog)


def select_series(spark: SparkSession, folder: str, variable: str = "all") -> DataFrame:
    t = _tables(spark, folder)
    return obs.select_series(t.samples, t.catalog, variable)


def resolve_pressure(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return obs.resolve_pressure(t.samples, t.catalog)


def drop_missing(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return obs.drop_missing(t.samples, t.catalog)


def normalize_annotations(spark: SparkSession, folder: str) -> DataFrame:
    return ann.normalize_annotations(_tables(spark, folder).annotations)


# --------------------------------------------------------------------------- plan


def resolve_test_plan(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return plan_ops.resolve_test_plan(t.catalog, t.classes, t.tests)


def plan_problems(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return plan_ops.plan_problems(t.catalog, t.classes, t.tests, t.samples)


def depth_bin_grid(spark: SparkSession, folder: str) -> DataFrame:
    return _depth_bin_grid(_tables(spark, folder).catalog)


# --------------------------------------------------------------------------- cleaning


def clean_observations(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return _clean_observations(t.samples, t.annotations, t.parameter_ids, t.catalog)


def filter_annotation_stream(spark: SparkSession, folder: str) -> DataFrame:
    return diagnostics.annotation_streams(_tables(spark, folder))


def resolve_annotation_parameters(spark: SparkSession, folder: str) -> DataFrame:
    return diagnostics.annotation_targets(_tables(spark, folder))


def flag_by_annotations(spark: SparkSession, folder: str) -> DataFrame:
    return diagnostics.flag_by_annotations(_tables(spark, folder))


def mask_failed_qc(spark: SparkSession, folder: str) -> DataFrame:
    return diagnostics.mask_failed_qc(_tables(spark, folder))


def mask_instrument_annotations(spark: SparkSession, folder: str) -> DataFrame:
    return diagnostics.mask_instrument_annotations(_tables(spark, folder))


def mask_parameter_annotations(spark: SparkSession, folder: str) -> DataFrame:
    return diagnostics.mask_parameter_annotations(_tables(spark, folder))


def clip_time(spark: SparkSession, folder: str) -> DataFrame:
    return diagnostics.clip_time(_tables(spark, folder))


def filter_sensor_range(spark: SparkSession, folder: str) -> DataFrame:
    return diagnostics.filter_sensor_range(_tables(spark, folder))


def assign_depth_bins(spark: SparkSession, folder: str) -> DataFrame:
    return diagnostics.assign_depth_bins(_tables(spark, folder))


def align_series(spark: SparkSession, folder: str) -> DataFrame:
    return diagnostics.align_series(_tables(spark, folder))


def bin_occupancy(spark: SparkSession, folder: str) -> DataFrame:
    return diagnostics.bin_occupancy(_tables(spark, folder))


def masking_summary(spark: SparkSession, folder: str) -> DataFrame:
    return diagnostics.masking_summary(_tables(spark, folder))


def annotation_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return diagnostics.annotation_coverage(_tables(spark, folder))


def annotation_problems(spark: SparkSession, folder: str) -> DataFrame:
    return diagnostics.annotation_problems(_tables(spark, folder))


# --------------------------------------------------------------------------- series statistics


def series_counts(spark: SparkSession, folder: str) -> DataFrame:
    return series.series_counts(_tables(spark, folder))


def distribution_shape(spark: SparkSession, folder: str) -> DataFrame:
    return series.distribution_shape(_tables(spark, folder))


def percentile_range(spark: SparkSession, folder: str) -> DataFrame:
    return series.percentile_range(_tables(spark, folder))


def sigma_range(spark: SparkSession, folder: str) -> DataFrame:
    return series.sigma_range(_tables(spark, folder))


def gross_range(spark: SparkSession, folder: str) -> DataFrame:
    return series.gross_range_table_of_series(_tables(spark, folder))


def approx_gross_range(spark: SparkSession, folder: str) -> DataFrame:
    return series.gross_range(_tables(spark, folder), exact=False).select(
        "ref_des", "parameter", "n", "method", "lower", "upper"
    )


def velocity_profile_gross_range(spark: SparkSession, folder: str) -> DataFrame:
    return series.gross_range(_tables(spark, folder), arrays_only=True).select(
        "ref_des", "parameter", "n", "method", "lower", "upper"
    )


def monthly_mean(spark: SparkSession, folder: str) -> DataFrame:
    return series.monthly_mean(_tables(spark, folder))


def monthly_std(spark: SparkSession, folder: str) -> DataFrame:
    return series.monthly_std(_tables(spark, folder))


def depth_averaged_monthly(spark: SparkSession, folder: str) -> DataFrame:
    return series.depth_averaged_monthly(_tables(spark, folder))


def complete_months(spark: SparkSession, folder: str) -> DataFrame:
    return series.complete_months(_tables(spark, folder))


def interpolate_cyclic_months(spark: SparkSession, folder: str) -> DataFrame:
    return series.interpolate_cyclic_months(_tables(spark, folder))


def harmonic_fit(spark: SparkSession, folder: str) -> DataFrame:
    return series.harmonic_fit(_tables(spark, folder))


def fitted_climatology(spark: SparkSession, folder: str) -> DataFrame:
    return series.fitted_climatology(_tables(spark, folder))


def repair_monthly_std(spark: SparkSession, folder: str) -> DataFrame:
    return series.repair_monthly_std(_tables(spark, folder))


def climatology(spark: SparkSession, folder: str) -> DataFrame:
    return series.climatology(_tables(spark, folder))


# --------------------------------------------------------------------------- threshold runs


def derive_thresholds(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Run the whole catalogue, write its output and return the result rows.

    ``out_dir`` (by default a new folder) always shows the whole output of one
    run (:mod:`seabound.plans.versions`): ``files`` with the CSV tables and lookups, and
    the Parquet tables ``gross_range``, ``climatology`` and ``problems``: variables that
    cannot run, and designators of samples that the catalogue lacks (status
    ``unknown_instrument``).
    """
    t, res = _results(spark, folder)
    out_dir = out_dir or run_folder(spark, "threshold-run")
    unknown = t.samples.select("ref_des").distinct().join(t.catalog.select("ref_des"), "ref_des", "left_anti")
    unknown = unknown.select("ref_des", F.lit(None).cast("string").alias("parameter"), F.lit("unknown_instrument").alias("status"))
    problems = res.where("status <> 'ok'").select("ref_des", "parameter", "status").distinct().union(unknown)

    def write(folder: str) -> None:
        reports.write_files(reports.file_lines(res, t.catalog, _limits_text(t)), f"{folder}/files")
        for test in ("gross_range", "climatology"):
            res.where((F.col("status") == "ok") & (F.col("test") == test)).write.parquet(f"{folder}/{test}")
        problems.write.parquet(f"{folder}/problems")

    versions.publish(spark, out_dir, write)
    return res


def fixed_thresholds(spark: SparkSession, folder: str) -> DataFrame:
    return thresholds.fixed_thresholds(_tables(spark, folder))


def profiler_integrated_thresholds(spark: SparkSession, folder: str) -> DataFrame:
    return thresholds.profiler_integrated_thresholds(_tables(spark, folder))


def profiler_binned_thresholds(spark: SparkSession, folder: str) -> DataFrame:
    return thresholds.profiler_binned_thresholds(_tables(spark, folder))


def _results(spark: SparkSession, folder: str) -> tuple[Tables, DataFrame]:
    """The run's result table, checkpointed: every report and file reads the same rows.

    The table has one row per result key, so it is bounded by the catalogue
    and its bins, not by the samples. The cut also keeps the optimizer from
    copying the monthly array expressions into every report filter.
    """
    t = _tables(spark, folder)
    return t, materialize(thresholds.derive_thresholds(t))


def validate_results(spark: SparkSession, folder: str) -> DataFrame:
    return reports.validate_results(_results(spark, folder)[1])


def provenance_notes(spark: SparkSession, folder: str) -> DataFrame:
    return reports.provenance_notes(_results(spark, folder)[1])


def gross_range_table(spark: SparkSession, folder: str) -> DataFrame:
    return reports.gross_range_table(_results(spark, folder)[1])


def climatology_table(spark: SparkSession, folder: str) -> DataFrame:
    return reports.climatology_table(_results(spark, folder)[1])


def _limits_text(t: Tables) -> DataFrame:
    return plan_ops.series_limits(t.catalog, t.classes).select("ref_des", "parameter", "limits_text")


def gross_range_lookup(spark: SparkSession, folder: str) -> DataFrame:
    t, res = _results(spark, folder)
    return reports.gross_range_lookup(res, t.catalog, _limits_text(t))


def climatology_lookup(spark: SparkSession, folder: str) -> DataFrame:
    t, res = _results(spark, folder)
    return reports.climatology_lookup(res, t.catalog)


def write_threshold_files(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Derive all thresholds and write their CSV files; returns (file_name, kind, n_rows)."""
    t, res = _results(spark, folder)
    out_dir = out_dir or run_folder(spark, "threshold-files")
    lines = reports.file_lines(res, t.catalog, _limits_text(t))
    return reports.write_files(lines, out_dir)


# --------------------------------------------------------------------------- downsampling


def equal_count_buckets(spark: SparkSession, folder: str, threshold: int = decimation.DEFAULT_TARGET) -> DataFrame:
    return decimation.equal_count_buckets(_tables(spark, folder), threshold)


def bucket_anchors(spark: SparkSession, folder: str, threshold: int = decimation.DEFAULT_TARGET) -> DataFrame:
    return decimation.bucket_anchors(_tables(spark, folder), threshold)


def downsample_lttb(spark: SparkSession, folder: str, threshold: int = decimation.DEFAULT_TARGET) -> DataFrame:
    return decimation.downsample_lttb(_tables(spark, folder), threshold)


def downsample_if_large(spark: SparkSession, folder: str, threshold: int = 0) -> DataFrame:
    return decimation.downsample_if_large(_tables(spark, folder), threshold)


def downsampled_thresholds(spark: SparkSession, folder: str, threshold: int = decimation.DEFAULT_TARGET) -> DataFrame:
    return requests.downsampled_thresholds(_tables(spark, folder), threshold)


def downsampled_binned_thresholds(spark: SparkSession, folder: str, threshold: int = decimation.DEFAULT_TARGET) -> DataFrame:
    return requests.downsampled_binned_thresholds(_tables(spark, folder), threshold)


# --------------------------------------------------------------------------- run requests


def validate_run_requests(spark: SparkSession, folder: str) -> DataFrame:
    return requests.validate_run_requests(_tables(spark, folder))


def run_requests_thresholds(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    return requests.run_requests_thresholds(_tables(spark, folder), out_dir)


def export_run_requests(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write the CSV tables and lookups of every accepted request and list them with their notes."""
    t = _tables(spark, folder)
    return requests.export_run_requests(t, _limits_text(t), out_dir)


# --------------------------------------------------------------------------- standing result tables


def upsert_threshold_results(
    spark: SparkSession, folder: str, table_path: str | None = None, instruments: list[str] | None = None
) -> DataFrame:
    """Merge a rerun of ``instruments`` (default: the fixed ones) into the table at ``table_path``.

    Without ``table_path`` a standing table is first written by a whole
    catalogue run, in a new folder below the checkpoint folder.
    """
    t = _tables(spark, folder)
    if table_path is None:
        table_path = run_folder(spark, "results")
        store.publish_results(thresholds.derive_thresholds(t), table_path)
    if instruments is None:
        fixed = t.catalog.where(F.col("platform_type") == "fixed").select("ref_des").distinct().collect()
        instruments = sorted(r[0] for r in fixed)
    merged = store.upsert_threshold_results(t, table_path, instruments)
    return merged.select("ref_des", "parameter", "test", "mode", "bin_lo", "bin_hi", "status", "lower", "upper")


def resume_threshold_run(spark: SparkSession, folder: str, table_path: str | None = None) -> DataFrame:
    """Finish the catalogue run at ``table_path`` (default: a new folder), skipping committed instruments."""
    t = _tables(spark, folder)
    table_path = table_path or run_folder(spark, "resumable-run")
    out = store.resume_threshold_run(t, table_path)
    return out.select("ref_des", "parameter", "test", "mode", "bin_lo", "bin_hi", "lower", "upper")


# --------------------------------------------------------------------------- published thresholds


def flag_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Flag every value of the history by the thresholds in use."""
    t = _tables(spark, folder)
    return flags.flag_observations(t.samples, t.catalog, t.classes, t.published)


def backtest_thresholds(spark: SparkSession, folder: str, split: str = backtest.SPLIT) -> DataFrame:
    """How many good values after ``split`` the thresholds of the time before it would flag."""
    return backtest.backtest_thresholds(_tables(spark, folder), split)


def threshold_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the thresholds in use with those of a rerun that awaits review."""
    t = _tables(spark, folder)
    return flags.threshold_drift(t.published, t.candidates)


# --------------------------------------------------------------------------- quality reports


def monthly_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count missing, masked, good and flagged values of each series month by month."""
    return quality.monthly_quality_report(_tables(spark, folder))


def suggest_annotations(spark: SparkSession, folder: str) -> DataFrame:
    """Propose annotations for periods outside the thresholds that nothing masks yet."""
    return quality.suggest_annotations(_tables(spark, folder))


def bin_climatology_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Show which pressure bins have seasonal thresholds, and for which months."""
    return quality.bin_climatology_coverage(_tables(spark, folder))


def threshold_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """List the variables and tests that a whole run leaves without a usable lookup."""
    return quality.threshold_gaps(*_results(spark, folder))


# --------------------------------------------------------------------------- streaming


def _stream_root(spark: SparkSession, root: str | None, label: str) -> tuple[str, str, str]:
    return streaming.folders(root or run_folder(spark, label))


def ingest_observations_stream(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Stream the sample table into a long observation table; rerunning with the same ``root`` resumes."""
    t = _tables(spark, folder)
    out, _, ckpt = _stream_root(spark, root, "ingest")
    stream = streaming.read_sample_stream(spark, f"{folder}/sensor_samples.parquet", t.samples.schema)
    streaming.ingest_observations(stream, t.catalog, t.samples.schema, out, ckpt)
    return spark.read.parquet(out)


def streaming_gross_range(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    t = _tables(spark, folder)
    out, state, ckpt = _stream_root(spark, root, "stream-gross-range")
    stream = streaming.read_sample_stream(spark, f"{folder}/sensor_samples.parquet", t.samples.schema)
    streaming.maintain_gross_range(stream, t.catalog, t.classes, t.samples.schema, state, out, ckpt)
    return spark.read.parquet(versions.current(spark, out))


def streaming_climatology(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    t = _tables(spark, folder)
    out, state, ckpt = _stream_root(spark, root, "stream-climatology")
    stream = streaming.read_sample_stream(spark, f"{folder}/sensor_samples.parquet", t.samples.schema)
    streaming.maintain_climatology(stream, t.catalog, t.classes, t.samples.schema, state, out, ckpt)
    return spark.read.parquet(versions.current(spark, out))
