"""The whole run on a tiny catalogue made up for the test, against a direct computation."""

import datetime as dt
import math

import numpy as np
from pyspark.sql import functions as F

from seabound.plans import thresholds as th
from seabound.plans.backtest import backtest_thresholds
from seabound.sources.tables import Tables

FIXED = "AB01-CD02-03-CTD001"
PROF = "AB01-SF01A-03-CTDPF002"
EPOCH = dt.datetime(1970, 1, 1)


def _ms(t):
    return int((t - EPOCH).total_seconds() * 1000)


def _tables(spark):
    catalog = spark.createDataFrame(
        [
            (FIXED, "fixed", "ab01-cd02-03-ctd001-streamed-main", "['temp']"),
            (PROF, "profiler", "ab01-sf01a-03-ctdpf002-streamed-prof", "['temp', 'sea_water_pressure']"),
        ],
        "ref_des string, platform_type string, dataset_key string, variables string",
    )
    classes = spark.createDataFrame(
        [("temperature", "['temp']", "[-5, 40]"), ("pressure", "['sea_water_pressure']", "[0, 6000]")],
        "data_parameter string, variables string, limits string",
    )
    tests = spark.createDataFrame(
        [
            ("gross_range", "['x']", "['temperature']", "['integrated', 'binned']"),
            ("climatology", "['x']", "['temperature']", "['binned']"),
        ],
        "qc_test string, output string, parameters string, profile_calc string",
    )
    ids = spark.createDataFrame([("PD1", "temp"), ("PD2", "sea_water_pressure")], "id string, netcdf_name string")
    rng = np.random.default_rng(5)
    rows, sid = [], 0
    start = dt.datetime(2013, 12, 1)
    for d in range(900):
        t = start + dt.timedelta(days=d, hours=int(rng.integers(0, 24)))
        temp = float(12 + 6 * math.sin(2 * math.pi * d / 365) + rng.normal(0, 1))
        if d % 97 == 0:
            temp = 99.0  # outside the limits
        rows.append((sid, FIXED, "main", t, "2016-01-31T12:00:00Z", temp, None))
        sid += 1
        pressure = float(rng.choice([10.5, 10.2, 150.2, 11.0]))  # 11.0 lies on an edge: in no bin
        rows.append((sid, PROF, "prof", t, "2016-06-30", temp - 1, pressure))
        sid += 1
    samples = spark.createDataFrame(
        rows,
        "sample_id long, ref_des string, stream string, time timestamp, time_coverage_end string, "
        "temp double, sea_water_pressure double",
    )
    fail_from, fail_to = dt.datetime(2015, 3, 1), dt.datetime(2015, 4, 15)
    annotations = spark.createDataFrame(
        [(1, ".AnnotationRecord", FIXED, None, None, _ms(fail_from), _ms(fail_to), "fail", "made up")],
        "annotation_id long, class_tag string, ref_des string, stream string, parameters array<bigint>, "
        "begin_dt long, end_dt long, qc_flag string, annotation string",
    )
    frames = dict(
        sensor_samples=samples,
        qc_annotations=annotations,
        parameter_ids=ids,
        instrument_catalog=catalog,
        parameter_classes=classes,
        test_matrix=tests,
    )
    return Tables.from_frames(spark, **frames), rows, (fail_from, fail_to)


def _gross(vals):
    v = np.array(vals)
    mean, std = v.mean(), v.std()
    m2, m3, m4 = ((v - mean) ** 2).mean(), ((v - mean) ** 3).mean(), ((v - mean) ** 4).mean()
    skew, kurt = m3 / m2**1.5, m4 / m2**2 - 3
    if abs(skew) < 1 and -2 < kurt - 3 < 2:
        lo, hi = mean - 3 * std, mean + 3 * std
    else:
        lo, hi = np.quantile(v, [0.0015, 0.9985])
    return max(lo, -5.0), min(hi, 40.0)


def test_fixed_and_binned_results(spark):
    tables, rows, (f0, f1) = _tables(spark)
    got = {
        (r.ref_des, r.test, r.mode, r.bin_lo): r
        for r in th.derive_thresholds(tables).where(F.col("status") == "ok").collect()
    }
    window_start, fixed_end = dt.datetime(2014, 1, 1), dt.datetime(2016, 1, 31, 12, 0, 1)
    fixed = [
        (t, v) for (_, ref, _, t, _, v, _) in rows
        if ref == FIXED and window_start <= t < fixed_end and not (f0 < t < f1) and -5 < v < 40
    ]
    lo, hi = _gross([v for _, v in fixed])
    g = got[(FIXED, "gross_range", "fixed", None)]
    assert g.n == len(fixed)
    assert abs(g.lower[0] - lo) < 1e-9 and abs(g.upper[0] - hi) < 1e-9

    c = got[(FIXED, "climatology", "fixed", None)]
    for m in range(1, 13):
        month = np.array([v for t, v in fixed if t.month == m])
        mean, std = month.mean(), month.std()
        assert abs(c.lower[m - 1] - max(mean - 3 * std, -5.0)) < 1e-9
        assert abs(c.upper[m - 1] - min(mean + 3 * std, 40.0)) < 1e-9

    prof_end = dt.datetime(2016, 6, 30, 0, 0, 1)
    in_bin = [
        v for (_, ref, _, t, _, v, p) in rows
        if ref == PROF and window_start <= t < prof_end and 10 < p < 11 and -5 < v < 40
    ]
    b = got[(PROF, "gross_range", "binned", 10)]
    assert b.bin_hi == 11 and b.n == len(in_bin)
    lo, hi = _gross(in_bin)
    assert abs(b.lower[0] - lo) < 1e-9 and abs(b.upper[0] - hi) < 1e-9
    every = [v for (_, ref, _, t, _, v, p) in rows if ref == PROF and window_start <= t < prof_end and -5 < v < 40]
    assert got[(PROF, "gross_range", "int", None)].n == len(every)
    # The pressure variable has no test, and only bins that held samples appear.
    assert {k[3] for k in got if k[0] == PROF and k[2] == "binned"} == {10, 150}


def test_backtest_counts_later_values_outside_early_bounds(spark):
    tables, rows, (f0, f1) = _tables(spark)
    split = dt.datetime(2014, 8, 1)
    found = {(r.ref_des, r.test, r.mode): r for r in backtest_thresholds(tables, "2014-08-01").collect()}
    assert found.keys() == {(FIXED, "gross_range", "fixed"), (FIXED, "climatology", "fixed"), (PROF, "gross_range", "int"), (PROF, "gross_range", "binned"), (PROF, "climatology", "binned")}
    ends = {FIXED: dt.datetime(2016, 1, 31, 12, 0, 1), PROF: dt.datetime(2016, 6, 30, 0, 0, 1)}

    def monthly(vals):
        v = np.array(vals)
        return max(v.mean() - 3 * v.std(), -5.0), min(v.mean() + 3 * v.std(), 40.0)

    for (ref, test, mode), r in found.items():
        good = [(t, v, p) for (_, own, _, t, _, v, p) in rows if own == ref and dt.datetime(2014, 1, 1) <= t < ends[ref] and -5 < v < 40 and not (ref == FIXED and f0 < t < f1)]
        if mode == "binned":
            good = [x for x in good if x[2] != 11.0]
        group = lambda t, p: (int(p) if mode == "binned" else None, t.month if test == "climatology" else None)
        early, later = {}, []
        for t, v, p in good:
            early.setdefault(group(t, p), []).append(v) if t < split else later.append((group(t, p), v))
        bounds = {k: (monthly if test == "climatology" else _gross)(vals) for k, vals in early.items()}
        bounded = [(k, v) for k, v in later if k in bounds]
        outside = sum(not bounds[k][0] <= v <= bounds[k][1] for k, v in bounded)
        assert (r.n_early, r.n_later, r.n_unbounded, r.n_outside) == (len(good) - len(later), len(later), len(later) - len(bounded), outside)
        assert abs(r.share_outside - outside / len(bounded)) < 1e-12
        assert (r.n_unbounded > 0) == (test == "climatology")


def test_one_mode_stores_only_its_values(spark, monkeypatch):
    tables, kept, binned = _tables(spark)[0], [], []
    stored, with_bins = th.stored, th.with_bins
    monkeypatch.setattr(th, "stored", lambda df, label: kept.append(stored(df, label)) or kept[-1])
    monkeypatch.setattr(th, "with_bins", lambda rows, *rest: binned.append(rows) or with_bins(rows, *rest))
    whole = th.derive(tables).gross.where("mode = 'int'").select("ref_des", "parameter", "n", "lower", "upper").collect()
    found = th.profiler_integrated_thresholds(tables).select("ref_des", "parameter", "n", "lower", "upper").collect()
    assert found == whole and len(found) > 0
    assert [r.mode for r in kept[1].select("mode").distinct().collect()] == ["int"]
    # Bins are found once for all depth cells of a variable.
    assert "cells" in binned[0].columns


def test_stored_values_keep_names_and_limits_apart(spark, monkeypatch):
    tables, kept, stored = _tables(spark)[0], [], th.stored
    monkeypatch.setattr(th, "stored", lambda df, label: kept.append(df) or stored(df, label))
    plan, opts = th.run_plan(tables), th.RunOptions()
    found, expected = th.stored_values(tables, plan, opts), th.series_values(tables, plan, opts)
    assert kept[0].columns == ["series", "mode", "bin_lo", "bin_hi", "depth_idx", "time", "v"]
    rows = found.select(*expected.columns)
    assert rows.count() == expected.count() > 0
    assert rows.exceptAll(expected).isEmpty()
