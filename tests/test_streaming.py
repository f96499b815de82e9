"""Streaming jobs end where the batch jobs are, whatever the arrival order and repeats."""

import os

from pyspark.sql import functions as F
from seabound.sources.observations import load_observations
from seabound.sources.tables import Tables
from seabound.streaming import jobs


def _arrivals(spark, tables, folder):
    """The sample table cut into four files that arrive one per trigger."""
    samples = tables.samples.withColumn("_part", F.abs(F.hash("sample_id", "time")) % 4)
    for i in range(4):
        samples.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(os.path.join(folder, f"part{i}"))
    return [os.path.join(folder, f"part{i}") for i in range(4)]


def _stream(spark, tables, parts, inbox):
    os.makedirs(inbox, exist_ok=True)
    return spark.readStream.schema(tables.samples.schema).option("maxFilesPerTrigger", 1).parquet(inbox)


def _deliver(parts, inbox):
    os.makedirs(inbox, exist_ok=True)
    for i, p in enumerate(parts):
        for f in os.listdir(p):
            if f.endswith(".parquet"):
                os.link(os.path.join(p, f), os.path.join(inbox, f"arrival{i}-{f}"))


def test_ingest_drops_repeats_and_resumes(spark, data_dir, scratch):
    tables = Tables.from_folder(spark, f"{data_dir}/sf0.001")
    parts = _arrivals(spark, tables, f"{scratch}/parts")
    inbox, out, ckpt = f"{scratch}/inbox", f"{scratch}/out", f"{scratch}/ckpt"
    _deliver(parts[:2], inbox)
    jobs.ingest_observations(_stream(spark, tables, parts, inbox), tables.catalog, tables.samples.schema, out, ckpt)
    # Stop and restart from the same checkpoint with the rest of the files.
    for i, p in enumerate(parts[2:], start=2):
        for f in os.listdir(p):
            if f.endswith(".parquet"):
                os.link(os.path.join(p, f), os.path.join(inbox, f"arrival{i}-{f}"))
    jobs.ingest_observations(_stream(spark, tables, parts, inbox), tables.catalog, tables.samples.schema, out, ckpt)
    got = spark.read.parquet(out)
    want = load_observations(tables.samples.dropDuplicates(["sample_id"]), tables.catalog)
    assert got.count() == want.count()
    assert got.groupBy("sample_id", "parameter", "depth_idx").count().where(F.col("count") > 1).count() == 0
    assert got.select("sample_id").distinct().count() == tables.samples.select("sample_id").distinct().count() - (
        tables.samples.join(tables.catalog, "ref_des", "left_anti").select("sample_id").distinct().count()
    )


def test_files_that_have_arrived_make_one_batch(spark, data_dir, scratch):
    tables = Tables.from_folder(spark, f"{data_dir}/sf0.001")
    schema = tables.samples.schema
    _deliver(_arrivals(spark, tables, f"{scratch}/parts"), f"{scratch}/inbox")
    provider = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(provider, None)
    out, state, ckpt = jobs.folders(f"{scratch}/gr")
    jobs.maintain_gross_range(jobs.read_sample_stream(spark, f"{scratch}/inbox", schema), tables.catalog, tables.classes, schema, state, out, ckpt)
    assert os.listdir(f"{state}/values") == ["batch=0"]
    out, _, ckpt = jobs.folders(f"{scratch}/in")
    jobs.ingest_observations(jobs.read_sample_stream(spark, f"{scratch}/inbox", schema), tables.catalog, schema, out, ckpt)
    with open(f"{ckpt}/offsets/0") as offsets:
        assert "RocksDBStateStoreProvider" in offsets.read()
    assert spark.conf.get(provider, None) == before
