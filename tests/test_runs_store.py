"""Standing result tables: resumed and merged runs equal uninterrupted ones."""

from pyspark.sql import functions as F

from seabound.plans import store
from seabound.plans import thresholds as th
from seabound.sources.tables import Tables

COLUMNS = ["ref_des", "parameter", "test", "mode", "bin_lo", "bin_hi", "status", "lower", "upper"]


def _same_rows(a, b):
    a, b = a.select(*COLUMNS), b.select(*COLUMNS)
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_resume_after_stop_equals_full_run(spark, data_dir, scratch):
    tables = Tables.from_folder(spark, f"{data_dir}/sf0.001")
    full = th.derive_thresholds(tables).select(*store.RESULT_COLUMNS)
    path = f"{scratch}/run"
    partial = store.resume_threshold_run(tables, path, batch_size=5, max_batches=2)
    assert 0 < len(store.committed_instruments(spark, path)) == 10
    assert partial.select("ref_des").distinct().count() == 10
    done = store.resume_threshold_run(tables, path, batch_size=5)
    assert _same_rows(done, full)
    again = store.resume_threshold_run(tables, path, batch_size=5)
    assert _same_rows(again, full)
    assert again.groupBy(*COLUMNS[:6]).count().where(F.col("count") > 1).count() == 0


def test_upsert_replaces_only_rerun_instruments(spark, data_dir, scratch):
    tables = Tables.from_folder(spark, f"{data_dir}/sf0.001")
    path = f"{scratch}/standing"
    # A standing table from a run with an early cut-off, then a rerun of two instruments.
    early = th.RunOptions(end_text=F.lit("2018-01-01"))
    store.publish_results(th.derive_thresholds(tables, early), path)
    before = store.standing_results(spark, path)
    before = spark.createDataFrame(before.collect(), before.schema)
    names = sorted(r[0] for r in tables.catalog.select("ref_des").limit(2).collect())
    merged = store.upsert_threshold_results(tables, path, names)
    # The result reads the table lazily; keep a copy before the table is merged again.
    merged = spark.createDataFrame(merged.collect(), merged.schema)
    fresh = th.derive_thresholds(tables).where(F.col("ref_des").isin(names))
    assert _same_rows(merged.where(F.col("ref_des").isin(names)), fresh)
    assert _same_rows(merged.where(~F.col("ref_des").isin(names)), before.where(~F.col("ref_des").isin(names)))
    again = store.upsert_threshold_results(tables, path, names)
    assert _same_rows(again, merged)
    # An instrument that left the catalogue yields no row, so its old rows go.
    smaller = tables.replace(instrument_catalog=tables.catalog.where(F.col("ref_des") != names[0]))
    left = store.upsert_threshold_results(smaller, path, names)
    assert _same_rows(left, merged.where(F.col("ref_des") != names[0])) and merged.where(F.col("ref_des") == names[0]).count() > 0
