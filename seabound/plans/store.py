"""Standing threshold result tables: merging reruns and resuming stopped runs.

A standing table has one row per result key, so it is small next to the samples.
A merge writes it anew, with the rerun instruments' rows replaced, and then
switches to the new version in one step (:mod:`seabound.plans.versions`).

A resumable catalogue run keeps a Parquet folder partitioned by instrument
(``ref_des``). It writes instruments in batches and, after each
batch's job has committed, creates one marker file per instrument in
``_committed/``. A restart skips instruments with a marker and recomputes the
rest, overwriting whatever partial partitions a stopped run left behind.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seabound.plans import thresholds as th
from seabound.plans import versions
from seabound.sources.tables import Tables

RESULT_COLUMNS = ["ref_des", "parameter", "test", "mode", "bin_lo", "bin_hi", "status", "n", "lower", "upper", "notes"]
MARKERS = "_committed"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jvm


def _marker_name(ref_des: str) -> str:
    from urllib.parse import quote

    return quote(ref_des, safe="")


def committed_instruments(spark: SparkSession, table_path: str) -> set[str]:
    """Designators whose rows a run has completely committed to ``table_path``."""
    from urllib.parse import unquote

    fs, jvm = _fs(spark, table_path)
    folder = jvm.org.apache.hadoop.fs.Path(f"{table_path.rstrip('/')}/{MARKERS}")
    if not fs.exists(folder):
        return set()
    return {unquote(s.getPath().getName()) for s in fs.listStatus(folder)}


def _mark_committed(spark: SparkSession, table_path: str, instruments: list[str]) -> None:
    fs, jvm = _fs(spark, table_path)
    for name in instruments:
        marker = jvm.org.apache.hadoop.fs.Path(f"{table_path.rstrip('/')}/{MARKERS}/{_marker_name(name)}")
        # Creating a file is atomic: the marker either exists or it does not.
        fs.create(marker, True).close()


def replace_instruments(rows: DataFrame, table_path: str) -> None:
    """Write ``rows`` into the table, replacing the partitions of exactly the instruments they hold."""
    (
        rows.repartition("ref_des")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("ref_des")
        .parquet(table_path)
    )


def publish_results(rows: DataFrame, table_path: str) -> None:
    """Make ``rows`` the whole content of the standing table at ``table_path``."""
    versions.publish(rows.sparkSession, table_path, lambda folder: rows.select(*RESULT_COLUMNS).write.parquet(folder))


def standing_results(spark: SparkSession, table_path: str) -> DataFrame:
    """The rows of the standing table's current version."""
    return spark.read.parquet(versions.current(spark, table_path)).select(*RESULT_COLUMNS)


def read_results(spark: SparkSession, table_path: str) -> DataFrame:
    return spark.read.parquet(table_path).select(*RESULT_COLUMNS)


def _subset(tables: Tables, instruments: list[str]) -> Tables:
    wanted = F.col("ref_des").isin(instruments)
    return tables.replace(
        instrument_catalog=tables.catalog.where(wanted),
        sensor_samples=tables.samples.where(wanted),
    )


def upsert_threshold_results(
    tables: Tables, table_path: str, instruments: list[str], opts: th.RunOptions | None = None
) -> DataFrame:
    """Rerun ``instruments`` and replace all their rows in the standing table at ``table_path``.

    Rows of other instruments stay as they are; repeating the same merge
    changes nothing. An instrument that yields no row any more has none afterwards.
    """
    rows = th.derive_thresholds(_subset(tables, instruments), opts).select(*RESULT_COLUMNS)
    others = standing_results(tables.spark, table_path).where(~F.col("ref_des").isin(instruments))
    publish_results(others.unionByName(rows), table_path)
    return standing_results(tables.spark, table_path)


def resume_threshold_run(
    tables: Tables,
    table_path: str,
    opts: th.RunOptions | None = None,
    *,
    batch_size: int = 16,
    max_batches: int | None = None,
) -> DataFrame:
    """Complete a catalogue run at ``table_path``, skipping instruments an earlier run committed.

    ``max_batches`` stops after that many batches (to stop a run part way);
    the default runs to the end. Running again on a finished table changes
    nothing.
    """
    spark = tables.spark
    done = committed_instruments(spark, table_path)
    catalogued = sorted(r[0] for r in tables.catalog.select("ref_des").distinct().collect())
    todo = [name for name in catalogued if name not in done]
    batches = [todo[i : i + batch_size] for i in range(0, len(todo), batch_size)]
    for i, batch in enumerate(batches):
        if max_batches is not None and i >= max_batches:
            break
        rows = th.derive_thresholds(_subset(tables, batch), opts).select(*RESULT_COLUMNS)
        replace_instruments(rows, table_path)
        _mark_committed(spark, table_path, batch)
    return read_results(spark, table_path)
