"""The input tables of a threshold run.

``Tables`` bundles the observation, annotation and catalogue DataFrames. It
reads them lazily from one folder of Parquet tables (``<folder>/<name>.parquet``)
or accepts DataFrames built elsewhere, so every operator also runs on tables
from any other Spark source.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from seabound.session import use_utc

TABLE_NAMES = (
    "sensor_samples",
    "qc_annotations",
    "parameter_ids",
    "instrument_catalog",
    "parameter_classes",
    "test_matrix",
    "run_requests",
    "published_thresholds",
    "candidate_thresholds",
)


@dataclass
class Tables:
    spark: SparkSession
    folder: str | None = None
    frames: dict[str, DataFrame] = field(default_factory=dict)
    file_format: str = "parquet"

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str, file_format: str = "parquet") -> "Tables":
        use_utc(spark)
        return cls(spark=spark, folder=folder.rstrip("/"), file_format=file_format)

    @classmethod
    def from_frames(cls, spark: SparkSession, **frames: DataFrame) -> "Tables":
        use_utc(spark)
        return cls(spark=spark, frames=dict(frames))

    def table(self, name: str) -> DataFrame:
        if name not in self.frames:
            if self.folder is None:
                raise KeyError(f"table {name!r} was not given")
            path = f"{self.folder}/{name}.{self.file_format}"
            self.frames[name] = self.spark.read.format(self.file_format).load(path)
        return self.frames[name]

    def replace(self, **frames: DataFrame) -> "Tables":
        """A copy with some tables swapped, such as a filtered sample table."""
        merged = dict(self.frames)
        merged.update(frames)
        return Tables(self.spark, self.folder, merged, self.file_format)

    @property
    def samples(self) -> DataFrame:
        return self.table("sensor_samples")

    @property
    def annotations(self) -> DataFrame:
        return self.table("qc_annotations")

    @property
    def parameter_ids(self) -> DataFrame:
        return self.table("parameter_ids")

    @property
    def catalog(self) -> DataFrame:
        return self.table("instrument_catalog")

    @property
    def classes(self) -> DataFrame:
        return self.table("parameter_classes")

    @property
    def tests(self) -> DataFrame:
        return self.table("test_matrix")

    @property
    def published(self) -> DataFrame:
        return self.table("published_thresholds")

    @property
    def candidates(self) -> DataFrame:
        return self.table("candidate_thresholds")

    @property
    def requests(self) -> DataFrame:
        return self.table("run_requests")
