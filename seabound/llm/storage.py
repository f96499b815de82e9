"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from seabound.session import run_folder


def stored(df: DataFrame, label: str, compression: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet below ``spark.checkpoint.dir`` and read it back.

    Cuts the lineage: a lost executor costs a reread, not a recomputation, and
    later steps read only the columns they need.
    """
    spark = df.sparkSession
    folder = run_folder(spark, label)
    df.write.parquet(folder, compression=compression)
    return spark.read.schema(df.schema).parquet(folder)
