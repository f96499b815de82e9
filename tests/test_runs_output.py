"""What a whole run leaves in its output folder, and the checks of run requests."""

import os

import pytest
from pyspark.sql import functions as F

from seabound import runs
from seabound.functions.times import parse_time_text


def test_downsampled_series_have_one_row_per_point(spark, data_dir):
    keys = ["ref_des", "parameter", "depth_idx"]
    points = runs.drop_missing(spark, f"{data_dir}/sf0.001").groupBy(*keys).count().collect()
    every = runs.load_observations(spark, f"{data_dir}/sf0.001").groupBy(*keys).count().collect()
    points, every = ({tuple(r)[:3]: r["count"] for r in rows} for rows in (points, every))
    for target in (0, 20):
        found = runs.downsample_if_large(spark, f"{data_dir}/sf0.001", target)
        assert found.columns == [*keys, "out_pos", "time", "value", "n_before", "n_after", "downsampled"]
        rows = found.groupBy(*keys, "n_before", "n_after", "downsampled").agg(F.count("*").alias("rows"), F.count("time").alias("points"), F.max("out_pos").alias("last")).collect()
        assert {tuple(r)[:3]: r.n_before for r in rows} == every and len(rows) == len(every)
        for r in rows:
            n = points.get(tuple(r)[:3], 0)
            assert r.downsampled == (0 < target < r.n_before)
            assert r.n_after == r.points == (min(n, target) if r.downsampled else n)
            assert r["rows"] == max(1, r.points) and r["last"] == (r.points - 1 if r.points else None)


def test_time_text_needs_a_date(spark):
    rows = spark.createDataFrame([("10:30",), ("2020-02-03",), (" 2020-02-03T04:05:06Z",), ("soon",), (None,)], "t string")
    assert [str(r[0]) for r in rows.select(parse_time_text("t").cast("string")).collect()] == ["None", "2020-02-03 00:00:00", "2020-02-03 04:05:06", "None", "None"]


def test_cut_off_is_parsed_whatever_the_status(spark, data_dir):
    found = runs.validate_run_requests(spark, f"{data_dir}/sf0.001").join(spark.read.parquet(f"{data_dir}/sf0.001/run_requests.parquet"), "request_id")
    assert found.where((F.col("status") != "ok") & F.col("cut_off").rlike(r"^\d{4}-\d\d-\d\d$") & F.col("end_ts").isNull()).count() == 0
