"""Flags and threshold drift on small made-up tables, against a plain search over all thresholds."""

import datetime as dt
import itertools
import math

from seabound.plans import flags

THRESHOLDS = "result_id long, ref_des string, parameter string, test string, mode string, bin_lo int, bin_hi int, status string, lower array<double>, upper array<double>"
NAN = float("nan")


def year(low, **months):
    return [months.get(f"m{m}", low) for m in range(1, 13)]


# Overlapping bins of other widths, a later version of one bin, missing bounds and thresholds that do not count.
PUBLISHED = [
    (1, "A-SF01-1-X", "temp", "gross_range", "int", None, None, "ok", [2.0], [9.0]),
    (5, "A-SF01-1-X", "temp", "gross_range", "int", None, None, "ok", [3.0], [8.0]),
    (9, "A-SF01-1-X", "temp", "gross_range", "binned", 0, 10, "ok", [5.0], [5.0]),
    (10, "A-SF01-1-X", "temp", "climatology", "binned", 0, 10, "ok", year(1.0), year(6.0, m7=7.0)),
    (11, "A-SF01-1-X", "temp", "climatology", "binned", 10, 13, "ok", year(4.0, m2=None), year(5.0)),
    (12, "A-SF01-1-X", "temp", "climatology", "binned", 5, 25, "ok", year(0.0), year(4.0, m7=NAN)),
    (13, "A-SF01-1-X", "temp", "climatology", "binned", 0, 10, "ok", year(2.0), year(7.0)),
    (14, "A-SF01-1-X", "temp", "climatology", "binned", 0, 30, "no_column", None, None),
    (20, "B-F-1-Y", "temp", "climatology", "fixed", None, None, "ok", year(3.0), year(6.0)),
    (21, "B-F-1-Y", "temp", "gross_range", "fixed", None, None, "ok", [None], [6.0]),
    (22, "C-F-1-Z", "temp", "gross_range", "fixed", None, None, "ok", [0.0], [6.0]),
]


def expected(ref, time, value, pressure):
    value = None if value is None or math.isnan(value) else value
    known = lambda x: None if x is None or math.isnan(x) else x
    rows = [t for t in PUBLISHED if t[1] == ref and t[7] == "ok"]
    gross = max((t for t in rows if t[3] == "gross_range" and t[4] in ("fixed", "int")), default=None)
    bounds = [known(gross[i][0]) for i in (8, 9)] if gross else [None]
    flag = 2 if value is None else 4 if not 0 <= value <= 10 else 2 if None in bounds else 3 if not bounds[0] <= value <= bounds[1] else 1
    fits = lambda t: t[4] == "fixed" or t[4] == "binned" and pressure is not None and t[5] < pressure < t[6]
    season = max((t for t in rows if t[3] == "climatology" and fits(t)), default=None, key=lambda t: t[0])
    bounds = [known(season[i][time.month - 1]) for i in (8, 9)] if season and time else [None]
    return flag, 2 if value is None or None in bounds else 3 if not bounds[0] <= value <= bounds[1] else 1


def test_flags_equal_a_search_over_all_thresholds(spark):
    times = [dt.datetime(2020, 2, 29, 23, 59), dt.datetime(2021, 7, 1), None]
    values = [None, NAN, -1.0, 0.0, 2.0, 3.0, 4.0, 6.0, 6.5, 7.0, 8.0, 10.0, 11.0]
    pressures = [None, NAN, 0.0, 0.5, 5.0, 7.5, 10.0, 12.0, 13.0, 24.9, 25.0, 400.0]
    rows = [(i, *row) for i, row in enumerate(itertools.product(["A-SF01-1-X", "B-F-1-Y", "D-F-1-Q"], times, values, pressures))]
    samples = spark.createDataFrame([(i, r, "s", t, "2022-01-01", v, p) for i, r, t, v, p in rows], "sample_id long, ref_des string, stream string, time timestamp, time_coverage_end string, temp double, sea_water_pressure double")
    catalog = spark.createDataFrame([("A-SF01-1-X", "profiler", "A-SF01-1-X-m-s", "['temp','sea_water_pressure']"), ("B-F-1-Y", "fixed", "B-F-1-Y-m-s", "['temp']"), ("D-F-1-Q", "fixed", "D-F-1-Q-m-s", "['temp']")], "ref_des string, platform_type string, dataset_key string, variables string")
    classes = spark.createDataFrame([("temperature", "['temp']", "[0,10]")], "data_parameter string, variables string, limits string")
    found = flags.flag_observations(samples, catalog, classes, spark.createDataFrame(PUBLISHED, THRESHOLDS)).where("parameter = 'temp'").collect()
    got = {r.sample_id: (r.gross_flag, r.climatology_flag) for r in found}
    assert len(found) == len(rows)
    assert got == {i: expected(r, t, v, None if p is not None and math.isnan(p) else p) for i, r, t, v, p in rows}


def test_drift_and_its_reverse(spark):
    old = spark.createDataFrame(PUBLISHED, THRESHOLDS)
    changed = [(t[0] + 100, *t[1:8], *([None if x is None else x + 1 for x in side] for side in t[8:])) if t[0] in (5, 20) else t for t in PUBLISHED if t[0] not in (13, 22, 14)]
    new = spark.createDataFrame([*changed, (300, "N", "temp", "gross_range", "fixed", None, None, "ok", [], None)], THRESHOLDS)
    there, back = ({tuple(r)[:7]: r for r in flags.threshold_drift(*tables).collect()} for tables in ((old, new), (new, old)))
    assert there.keys() == back.keys() and len(there) == 5 + 4 * 12
    turned = {"added": "removed", "removed": "added"}
    for key, r in there.items():
        b = back[key]
        assert b.change == turned.get(r.change, r.change) and str((b.old_lower, b.new_upper)) == str((r.new_lower, r.old_upper))
        assert b.lower_change == (None if r.lower_change is None else -r.lower_change)
    series = lambda ref, test, mode, lo=None, hi=None, month=None: there[(ref, "temp", test, mode, lo, hi, month)]
    assert series("A-SF01-1-X", "gross_range", "int")[7:] == ("changed", 3.0, 8.0, 4.0, 9.0, 1.0, 1.0)
    assert series("B-F-1-Y", "climatology", "fixed", month=3).upper_change == 1.0
    assert series("A-SF01-1-X", "climatology", "binned", 5, 25, 7)[7:] == ("unchanged", 0.0, None, 0.0, None, 0.0, None)
    assert series("C-F-1-Z", "gross_range", "fixed").change == "removed" and series("N", "gross_range", "fixed").change == "added"
    # The earlier version of a bin counts again where the later one is gone.
    assert series("A-SF01-1-X", "climatology", "binned", 0, 10, 1)[7:] == ("changed", 2.0, 7.0, 1.0, 6.0, -1.0, -1.0)
