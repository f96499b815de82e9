"""Quality reports on small made-up tables, against plain loops over the same rows."""

import datetime as dt
import itertools
import random
from collections import Counter, defaultdict

import pytest

from seabound.operators.cleaning import clean_observations
from seabound.plans import quality
from seabound.plans import thresholds as th
from seabound.plans.flags import flag_observations
from seabound.session import materialize
from seabound.sources.tables import Tables

FIXED, PROFILER, BLIND = "A-F-1-X", "A-SF01-1-Y", "A-SF01-2-Z"
EPOCH = dt.datetime(1970, 1, 1)
ANNOTATIONS = "annotation_id long, class_tag string, ref_des string, stream string, parameters array<bigint>, begin_dt long, end_dt long, qc_flag string, annotation string"


@pytest.fixture(scope="module")
def tables(spark):
    rng = random.Random(3)
    start = dt.datetime(2019, 12, 30)
    rows = []
    for i in range(600):
        # Two outages, repeated times and repeated deliveries; made-up values in long runs.
        time = start + dt.timedelta(hours=5 * (i // 2) + (2400 if i > 300 else 0), microseconds=i % 3 * 300)
        value = rng.choice([5.0, 5.0, None, float("nan")]) if i // 20 % 3 == 0 else rng.choice([9.0, 9.0, 9.0, 12.0, None, 5.0 if i % 7 == 0 else 9.5])
        cells = [9.0, rng.choice([9.0, 5.0, None])] if i % 4 else None
        for _ in range(2 if i % 11 == 0 else 1):
            rows.append((len(rows), FIXED, "m", time, "2021-01-01", value, None, cells, 4 if i % 37 == 0 else 1))
        rows.append((len(rows), PROFILER, "m", time, "2021-01-01", value, rng.choice([6.5, 7.0, 150.0, None]), None, None))
    rows.append((len(rows), FIXED, "m", None, "2021-01-01", 5.0, None, None, None))
    samples = "sample_id long, ref_des string, stream string, time timestamp, time_coverage_end string, temp double, sea_water_pressure double, speed array<double>, temp_qc_summary_flag int"
    months = lambda x: [x] * 12
    return Tables.from_frames(
        spark,
        sensor_samples=spark.createDataFrame(rows, samples),
        qc_annotations=spark.createDataFrame([(1, "", FIXED, None, None, ms(start + dt.timedelta(days=9)), ms(start + dt.timedelta(days=12)), "fail", "made up")], ANNOTATIONS),
        parameter_ids=spark.createDataFrame([("PD1", "temp"), ("PD2", "speed"), ("PD3", "sea_water_pressure")], "id string, netcdf_name string"),
        instrument_catalog=spark.createDataFrame(
            [
                (FIXED, "fixed", "A-F-1-X-m-m", "['temp', 'speed', 'speed', 'salt', 'odd', 'none', 'far']"),
                (PROFILER, "profiler", "A-SF01-1-Y-m-m", "['temp', 'sea_water_pressure']"),
                (BLIND, "profiler", "A-SF01-2-Z-m-m", "['temp']"),
                ("B-F-1-W", "fixed", "B-F-1-W-m-m", "['temp']"),
            ],
            "ref_des string, platform_type string, dataset_key string, variables string",
        ),
        parameter_classes=spark.createDataFrame(
            [("temperature", "['temp', 'salt']", "[0, 10]"), ("speed", "['speed']", "[10, 0]"), ("oddity", "['odd']", "[0, 1]"), ("distance", "['far', 'sea_water_pressure']", "[100, 200]")],
            "data_parameter string, variables string, limits string",
        ),
        test_matrix=spark.createDataFrame(
            [("gross_range", "[]", "['temperature', 'speed', 'distance']", "['binned']"), ("climatology", "[]", "['temperature', 'speed']", "['binned']")],
            "qc_test string, output string, parameters string, profile_calc string",
        ),
        published_thresholds=spark.createDataFrame(
            [
                (1, FIXED, "temp", "gross_range", "fixed", None, None, "ok", [4.0], [8.0]),
                (2, FIXED, "speed", "climatology", "fixed", None, None, "ok", months(4.0), months(8.0)),
                (3, PROFILER, "temp", "climatology", "binned", 6, 7, "ok", months(4.0), months(8.0)),
            ],
            "result_id long, ref_des string, parameter string, test string, mode string, bin_lo int, bin_hi int, status string, lower array<double>, upper array<double>",
        ),
    )


def ms(time):
    return (time - EPOCH) // dt.timedelta(milliseconds=1)


def values(t):
    """Rows in the analysis window: series, time, raw value, cleaned value and both flags."""
    key = lambda r: (r.sample_id, r.parameter, r.depth_idx)
    cleaned = {key(r): r.value for r in clean_observations(t.samples, t.annotations, t.parameter_ids, t.catalog).collect()}
    flagged = {key(r): r for r in flag_observations(t.samples, t.catalog, t.classes, t.published).collect()}
    return [((r.ref_des, r.parameter), r.time, r.value, cleaned[k], (r.gross_flag, r.climatology_flag)) for k, r in flagged.items() if k in cleaned]


def test_monthly_counts_equal_a_loop_over_all_values(tables):
    want = defaultdict(Counter)
    for series, time, raw, value, flags in values(tables):
        group = "missing" if raw is None else "masked" if value is None else next((name for flag, name in ((4, "fail"), (3, "suspect"), (1, "pass")) if flag in flags), "unchecked")
        want[series, time.year * 12 + time.month - 1][group] += 1
    found = quality.monthly_quality_report(tables).collect()
    got = {((r.ref_des, r.parameter), r.month.year * 12 + r.month.month - 1): r for r in found}
    spans = defaultdict(list)
    for series, month in want:
        spans[series].append(month)
    assert len(found) == len(got) and got.keys() == {(s, m) for s, own in spans.items() for m in range(min(own), max(own) + 1)}
    for key, r in got.items():
        assert r.n == sum(want[key].values()) and r.month.day == 1
        assert {name: r[f"n_{name}"] for name in quality.GROUPS} == {name: want[key][name] for name in quality.GROUPS}
    assert any(r.n == 0 for r in found) and all(sum(r[f"n_{name}"] for r in found) for name in quality.GROUPS)


def test_suggested_periods_equal_a_loop_and_mask_themselves(spark, tables):
    times = defaultdict(list)
    for series, time, raw, value, flags in values(tables):
        if raw is not None:
            times[series, time].append(max(flags) if value is not None and max(flags) >= 3 else 0)
    want = set()
    for series in {s for s, _ in times}:
        own = sorted((time, min(f) and max(f)) for (s, time), f in times.items() if s == series)
        for bad, run in itertools.groupby(own, key=lambda x: x[1] > 0):
            run = list(run)
            if bad:
                want.add((*series, run[0][0], run[-1][0], len(run), max(f for _, f in run)))
    found = quality.suggest_annotations(tables).collect()
    assert len(found) == len(want) and {tuple(r)[:6] for r in found} == want
    assert any(r.n_times > 1 and r.first_time.date() < r.last_time.date() for r in found)
    exact = lambda time: (time - EPOCH) / dt.timedelta(milliseconds=1)
    for r in found:
        assert exact(r.first_time) - 1 <= r.begin_dt < exact(r.first_time) and exact(r.last_time) < r.end_dt <= exact(r.last_time) + 1

    ids = {"temp": 1, "speed": 2, "sea_water_pressure": 3}
    entered = [(10 + i, "", r.ref_des, None, [ids[r.parameter]], r.begin_dt, r.end_dt, "suspect", "made up") for i, r in enumerate(found)]
    annotations = tables.annotations.union(spark.createDataFrame(entered, ANNOTATIONS))
    assert quality.suggest_annotations(tables.replace(qc_annotations=annotations)).count() == 0


def test_bins_without_seasonal_bounds_appear(tables):
    found = {(r.ref_des, r.parameter, r.bin_lo): r for r in quality.bin_climatology_coverage(tables).collect()}
    per_series = Counter(key[:2] for key in found)
    # Edges 6 to 105 by one and 110 to 195 by five.
    assert per_series == {(PROFILER, "temp"): 117, (BLIND, "temp"): 117}
    held = defaultdict(set)
    pressures = {r.sample_id: r.sea_water_pressure for r in tables.samples.collect()}
    for r in clean_observations(tables.samples, tables.annotations, tables.parameter_ids, tables.catalog).collect():
        pressure = pressures[r.sample_id]
        if (r.ref_des, r.parameter) == (PROFILER, "temp") and pressure == 6.5 and r.value is not None and 0 < r.value < 10:
            held[6].add(r.time.month)
    assert {key[2]: set(r.months) for key, r in found.items() if r.months} == held
    assert all(r.n_months == len(r.months) and r.months == sorted(r.months) for r in found.values())


def test_every_gap_has_its_first_reason(tables):
    results = materialize(th.derive_thresholds(tables))
    found = quality.threshold_gaps(tables, results).collect()
    got = {(r.ref_des, r.parameter, r.test): r.reason for r in found}
    both = lambda ref, parameter, reason: {(ref, parameter, "gross_range"): reason, (ref, parameter, "climatology"): reason}
    assert len(found) == len(got)
    assert got == {
        **both(FIXED, "speed", "bad_limits"),
        **both(FIXED, "salt", "no_column"),
        **both(FIXED, "odd", "not_tested"),
        **both(FIXED, "none", "unmapped"),
        (FIXED, "far", "gross_range"): "no_column",
        (FIXED, "far", "climatology"): "not_tested",
        (PROFILER, "temp", "gross_range"): "binned_only",
        (PROFILER, "sea_water_pressure", "gross_range"): "binned_only",
        (PROFILER, "sea_water_pressure", "climatology"): "not_tested",
        **both(BLIND, "temp", "no_pressure"),
        **both("B-F-1-W", "temp", "no_samples"),
    }
