import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from seabound.operators import ranges
from seabound.sources import observations


def _values(spark, groups):
    rows = [(k, float(v), 0.0, 100.0, "[0, 100]") for k, vs in groups.items() for v in vs]
    df = spark.createDataFrame(rows, "k string, value double, limit_lo double, limit_hi double, limits_text string")
    v = F.col("value")
    return df.withColumn("v", F.when((v > F.col("limit_lo")) & (v < F.col("limit_hi")), v))


def test_sigma_example(spark):
    vals = _values(spark, {"a": [9] + [10] * 10 + [11]})
    row = ranges.gross_range(vals, ["k"], "v").collect()[0]
    assert row.method == "sigma"
    assert abs(row.lower - 8.775255) < 1e-6 and abs(row.upper - 11.224745) < 1e-6
    assert not row.clamped


def test_constant_and_empty_series(spark):
    vals = _values(spark, {"c": [7, 7, 7], "e": [150, -3]})
    got = {r.k: r for r in ranges.gross_range(vals, ["k"], "v").collect()}
    assert (got["c"].lower, got["c"].upper) == (7.0, 7.0)
    assert got["e"].method == "no_data" and (got["e"].lower, got["e"].upper) == (0.0, 100.0)


def _skewed_groups():
    """Made-up series: skewed, nearly constant, with ties at the wanted ranks, and short ones."""
    random.seed(3)
    groups = {f"s{i}": [random.expovariate(0.2) for _ in range(3000)] for i in range(3)}
    groups["ties"] = [1.0] * 500 + [2.0] * 500 + [50.0]
    groups["repeats"] = [5.0] * 9000 + [random.uniform(1, 99) for _ in range(1000)]
    return groups | {"one": [4.0], "two": [4.0, 8.0]}


@pytest.mark.parametrize("margin", [ranges.MARGIN, 0.001])
def test_percentiles_are_exact(spark, monkeypatch, margin):
    # With the second margin, groups of this size have closed brackets.
    monkeypatch.setattr(ranges, "MARGIN", margin)
    groups = _skewed_groups()
    vals = _values(spark, groups)
    got = {r.k: r for r in ranges.exact_percentiles(vals, ["k"], "v", (0.0015, 0.9985)).collect()}
    for k, vs in groups.items():
        inside = np.array([v for v in vs if 0 < v < 100])
        lo, hi = np.quantile(inside, [0.0015, 0.9985])
        assert abs(got[k].p0 - lo) < 1e-9 and abs(got[k].p1 - hi) < 1e-9


def test_missed_brackets_are_searched_again(spark, monkeypatch):
    groups = _skewed_groups()
    vals = _values(spark, groups)
    # A made-up sketch whose brackets lie away from the wanted ranks; the margin closes them for groups of any size.
    monkeypatch.setattr(ranges, "MARGIN", 2.0)
    wrong = vals.groupBy("k").agg(F.count("v").alias("_n"), F.array(*map(F.lit, (20.0, 21.0, 30.0, 31.0))).alias("_probe"))
    got = {r.k: r for r in ranges.percentiles_from_sketch(vals, wrong, ["k"], "v", (0.0015, 0.9985)).collect()}
    assert all(abs(got[k].p1 - np.quantile([v for v in vs if v < 100], 0.9985)) < 1e-9 for k, vs in groups.items())


def test_repeats_are_counted_not_listed(spark):
    vals = _values(spark, _skewed_groups()).select("k", F.col("v").alias("_v"))
    brackets = vals.groupBy("k").agg(F.count("_v").alias("_n")).select("k", "_n", F.lit(0.0).alias("_lo0"), F.lit(6.0).alias("_hi0"))
    counted = ranges._counted(vals.where("k = 'repeats'"), brackets, ["k"], 1)
    assert counted.count() < 200 and counted.agg(F.max("_count")).first()[0] >= 9000


def test_clamp_records_change(spark):
    vals = _values(spark, {"a": [1, 1, 1, 1, 2, 2, 2, 3]})
    stats = ranges.gross_range_stats(vals, ["k"], "v", kurtosis_offset=0.0)
    row = ranges.clamp_to_limits(stats).collect()[0]
    assert row.lower >= 0.0 and row.upper <= 100.0


def test_profile_observations_read_no_scalar_columns(spark):
    samples = spark.createDataFrame(
        [(1, "AA-BB01-01-ADCP01", "main", None, "2030-01-01", 1.0, [0.5, float("nan")])],
        "sample_id long, ref_des string, stream string, time timestamp, time_coverage_end string, temp double, east array<double>",
    )
    catalog = spark.createDataFrame(
        [("AA-BB01-01-ADCP01", "fixed", "aa-bb01-01-adcp01-streamed-main", "['temp', 'east']")],
        "ref_des string, platform_type string, dataset_key string, variables string",
    )
    rows = observations.load_observations_full(samples, catalog, arrays_only=True).collect()
    assert [(r.parameter, r.depth_idx, r.value) for r in rows] == [("east", 0, 0.5), ("east", 1, None)]


def test_sketches_of_many_groups_need_no_sort(spark, monkeypatch):
    from seabound import session

    name, seen = "spark.sql.objectHashAggregate.sortBased.fallbackThreshold", []
    before, materialize = spark.conf.get(name), session.materialize
    monkeypatch.setattr(session, "materialize", lambda df: seen.append(int(spark.conf.get(name))) or materialize(df))
    vals = spark.range(3000).selectExpr("id % 300 AS k", "cast(id AS double) AS v")
    found = ranges.exact_percentiles(vals, ["k"], "v", (0.5,))
    assert {r.k: r.p0 for r in found.collect()} == {k: k + 1350.0 for k in range(300)}
    assert seen and min(seen) > 300
    assert spark.conf.get(name) == before
