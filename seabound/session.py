"""Session settings the library relies on, and the shared scratch location.

All time arithmetic (calendar months, day buckets, ISO text) is done in UTC,
so every job entry point pins the session time zone.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

UTC = "UTC"
SKETCHES_IN_MEMORY = 20_000  # groups of one task; with more, its rows are sorted


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC; calendar months and day buckets depend on it."""
    if spark.conf.get("spark.sql.session.timeZone", None) != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)
    return spark


def local_session(cores: int = 8, app: str = "seabound") -> SparkSession:
    """A local session for tests and timing runs.

    The checkpoint folder is set only here, where no cluster names one.
    """
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", UTC)
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    if not _configured_checkpoint_dir(spark):
        folder = tempfile.mkdtemp(prefix="seabound-ckpt-")
        spark.conf.set("spark.checkpoint.dir", folder)
        spark.sparkContext.setCheckpointDir(folder)
    return spark


def _configured_checkpoint_dir(spark: SparkSession) -> str | None:
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    return spark.sparkContext.getCheckpointDir()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Lineage cuts and run outputs of the registered queries live below it. When
    the session names none (a local test run), a fresh folder is created.
    """
    value = _configured_checkpoint_dir(spark)
    if not value:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
        value = tempfile.mkdtemp(prefix="seabound-ckpt-")
        spark.conf.set("spark.checkpoint.dir", value)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(value)
    return value


def run_folder(spark: SparkSession, label: str) -> str:
    """A new, unique folder below the checkpoint root for one run's outputs."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{label}-{uuid.uuid4().hex[:12]}"


def materialize(df):
    """Cut the lineage of a small derived table (plan, bins, annotation segments).

    A reliable checkpoint in the shared checkpoint folder: later plans read it
    instead of re-deriving it in every branch, and it survives lost executors.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def materialize_sketches(grouped: DataFrame) -> DataFrame:
    """:func:`materialize` for one sketch of values per group, with the groups of a task kept in memory.

    By default Spark sorts all rows of a task that meets more than 128 such groups,
    which takes several times as long as the sketches. A task's sketches never hold
    more than the values that it reads.
    """
    conf, name = grouped.sparkSession.conf, "spark.sql.objectHashAggregate.sortBased.fallbackThreshold"
    before = conf.get(name)
    conf.set(name, str(SKETCHES_IN_MEMORY))
    try:
        return materialize(grouped)
    finally:
        conf.set(name, before)


def stored(df: DataFrame, label: str, compression: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet below ``spark.checkpoint.dir`` and read it back.

    For large tables that several steps read. Cuts the lineage like
    :func:`materialize`, but takes a fraction of the space, and later steps read
    only the columns they need.
    """
    spark = df.sparkSession
    folder = run_folder(spark, label)
    df.write.parquet(folder, compression=compression)
    return spark.read.schema(df.schema).parquet(folder)
