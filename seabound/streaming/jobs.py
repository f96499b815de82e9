"""Structured Streaming jobs over the sample table.

Samples arrive as new Parquet files in the sample table's folder. Three jobs
consume them:

* :func:`ingest_observations` appends long-form observations to a table.
  Repeated deliveries are dropped by ``sample_id`` in checkpointed streaming
  state, whenever they arrive; late samples are kept, since nothing here
  depends on event-time order.
* :func:`maintain_climatology` keeps a complete table of monthly bounds current. It
  merges each micro-batch's counts, means and squared deviations into those of all
  earlier ones, and never reads old values again.
* :func:`maintain_gross_range` keeps a complete table of gross ranges current. Each
  micro-batch's in-limit values are written to
  a values table under ``batch=<id>`` (a replayed batch overwrites its own
  folder, so a restart never counts a row twice); the thresholds are then
  recomputed from the values table with the same aggregations as the batch
  jobs and the output switches to the new table in one step. Exact tail percentiles need the
  values themselves, which is why the values, not only running moments, are
  kept.

Every job runs with ``trigger(availableNow=True)`` by default: it processes
what has arrived and stops, and a later run resumes from its checkpoint. All files
that have arrived make one micro-batch, however many they are: the fixed cost of a
trigger, and the new result table after it, come once per run and not once per file.
"""

from __future__ import annotations

import os
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seabound.operators.plan import series_limits
from seabound.operators.seasonal import merged_moments, month_moments
from seabound.plans import series, versions
from seabound.sources.observations import LONG_COLUMNS, unpivot, with_catalog

MONTH_COLUMNS = ["ref_des", "parameter", "month", "n", "mean", "std", "lower", "upper"]
GROSS_COLUMNS = ["ref_des", "parameter", "n", "method", "lower", "upper"]


# Ids already seen are kept in RocksDB on the executors' disks, within a fixed part of their
# memory, as the ids of a long history do not fit in the executors' heaps.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}


def read_sample_stream(spark: SparkSession, path: str, schema: T.StructType, files_per_trigger: int | None = None) -> DataFrame:
    """A stream of sample rows from the Parquet files at ``path`` (a folder, or one file).

    A trigger takes every file that has arrived, or at most ``files_per_trigger``.
    """
    reader = spark.readStream.schema(schema)
    if files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.isFile(p):
        return reader.option("pathGlobFilter", p.getName()).parquet(p.getParent().toString())
    return reader.parquet(path)


@contextmanager
def _settings(spark: SparkSession, values: dict[str, str]):
    """Session settings for a query that starts inside; a query keeps those it started with."""
    before = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def _run(query_writer, trigger_once: bool):
    writer = query_writer.trigger(availableNow=True) if trigger_once else query_writer
    query = writer.start()
    if trigger_once:
        query.awaitTermination()
    return query


def ingest_observations(
    samples: DataFrame, catalog: DataFrame, schema: T.StructType, out_path: str, checkpoint: str, trigger_once: bool = True
):
    """Append long observations of the sample stream to ``out_path``, one row per (sample_id, parameter, depth_idx)."""
    unique = samples.dropDuplicates(["sample_id"])
    long = unpivot(with_catalog(unique, catalog), schema).select(*LONG_COLUMNS)
    writer = long.writeStream.format("parquet").option("checkpointLocation", checkpoint).option("path", out_path).outputMode(
        "append"
    )
    with _settings(samples.sparkSession, STATE_STORE):
        return _run(writer, trigger_once)


def _scalar_values(batch: DataFrame, catalog: DataFrame, classes: DataFrame, schema: T.StructType) -> DataFrame:
    """In-limit values (``v``, null outside the limits) of scalar mapped series in one batch."""
    scalars = T.StructType([f for f in schema.fields if not isinstance(f.dataType, T.ArrayType)])
    long = unpivot(with_catalog(batch, catalog), scalars)
    limits = series_limits(catalog, classes)
    rows = long.join(F.broadcast(limits), ["ref_des", "parameter"], "inner")
    val = F.col("value")
    v = F.when((val > F.col("limit_lo")) & (val < F.col("limit_hi")), val)
    return rows.select(
        "ref_des", "parameter", "depth_idx", "time", v.alias("v"), "limit_lo", "limit_hi", "limits_text"
    )


def _maintain(
    samples: DataFrame,
    catalog: DataFrame,
    classes: DataFrame,
    schema: T.StructType,
    state_path: str,
    out_path: str,
    checkpoint: str,
    compute,
    trigger_once: bool,
):
    values_path = f"{state_path.rstrip('/')}/values"

    results = versions.Publisher(samples.sparkSession, out_path)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        vals = _scalar_values(batch, catalog, classes, schema)
        vals.write.mode("overwrite").parquet(f"{values_path}/batch={batch_id}")
        table = compute(spark.read.parquet(values_path).drop("batch"))
        results.publish(lambda folder: table.write.parquet(folder))

    writer = samples.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    return _run(writer, trigger_once)


def gross_range_of_values(vals: DataFrame) -> DataFrame:
    return series.gross_range_of(vals).select(*GROSS_COLUMNS)


def maintain_gross_range(samples, catalog, classes, schema, state_path, out_path, checkpoint, trigger_once=True):
    """Keep the gross range of every scalar series current at ``out_path``."""
    return _maintain(samples, catalog, classes, schema, state_path, out_path, checkpoint, gross_range_of_values, trigger_once)


def _moments_before(spark: SparkSession, moments_path: str, batch_id: int) -> str | None:
    """The folder of the statistics of all batches before ``batch_id``."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(moments_path)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = [int(s.getPath().getName().split("=")[1]) for s in fs.listStatus(path)] if fs.exists(path) else []
    earlier = [b for b in found if b < batch_id]
    return f"{moments_path}/batch={max(earlier)}" if earlier else None


def maintain_climatology(samples, catalog, classes, schema, state_path, out_path, checkpoint, trigger_once=True):
    """Keep the monthly climatology of every scalar series current at ``out_path``.

    A trigger reads its new rows and the monthly statistics of all earlier ones, a
    dozen rows per series. A replayed batch starts from the same statistics again.
    """
    moments_path = f"{state_path.rstrip('/')}/moments"
    results = versions.Publisher(samples.sparkSession, out_path)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        moments = month_moments(_scalar_values(batch, catalog, classes, schema), series.SERIES)
        before = _moments_before(spark, moments_path, batch_id)
        if before:
            moments = merged_moments(spark.read.parquet(before), moments, series.SERIES)
        own = f"{moments_path}/batch={batch_id}"
        moments.write.mode("overwrite").parquet(own)
        table = series.climatology_of_moments(spark.read.parquet(own)).select(*MONTH_COLUMNS)
        results.publish(lambda folder: table.write.parquet(folder))

    return _run(samples.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint), trigger_once)


def folders(root: str) -> tuple[str, str, str]:
    """Output, state and checkpoint folders of one streaming job below ``root``."""
    root = root.rstrip("/")
    return os.path.join(root, "out"), os.path.join(root, "state"), os.path.join(root, "checkpoint")
