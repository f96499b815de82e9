import datetime as dt
import random

from pyspark.sql import functions as F

from seabound.operators import cleaning

MS = 1000
T0 = dt.datetime(2020, 1, 1)


def _ms(t):
    return int((t - dt.datetime(1970, 1, 1)).total_seconds() * 1000)


def test_flags_match_brute_force(spark):
    rnd = random.Random(11)
    catalog = spark.createDataFrame(
        [("AA-BB01-01-CTD001", "fixed", "aa-bb01-01-ctd001-streamed-main", "['temp', 'Salt']")],
        "ref_des string, platform_type string, dataset_key string, variables string",
    )
    ids = spark.createDataFrame([("PD1", "temp"), ("PD2", "salt")], "id string, netcdf_name string")
    flags = ["pass", "not_evaluated", "suspect", "fail", "fail ", None, "pending_ingest"]
    anns = []
    for i in range(40):
        begin = T0 + dt.timedelta(hours=rnd.randint(0, 24 * 20))
        end = None if rnd.random() < 0.1 else begin + dt.timedelta(hours=rnd.randint(-5, 24 * 4))
        if end is not None and rnd.random() < 0.2:
            end = begin + dt.timedelta(days=rnd.randint(400, 900))  # longer than a year
        params = rnd.choice([None, [], [1], [2], [1, 2], [9]])
        stream = rnd.choice([None, "main", "other"])
        anns.append((i, "AA-BB01-01-CTD001", stream, params, None if rnd.random() < 0.05 else _ms(begin),
                     None if end is None else _ms(end), rnd.choice(flags)))
    # Exact end points of a few annotations are sampled too, to check strictness.
    times = [T0 + dt.timedelta(hours=h) for h in range(0, 24 * 25, 7)]
    times += [T0 + dt.timedelta(days=d, hours=3) for d in range(30, 1000, 37)]
    times += [dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=a[4]) for a in anns[:10] if a[4] is not None]
    annotations = spark.createDataFrame(
        anns, "annotation_id long, ref_des string, stream string, parameters array<bigint>, begin_dt long, end_dt long, qc_flag string"
    )
    samples = spark.createDataFrame(
        [(i, "AA-BB01-01-CTD001", "main", t, "2030-01-01", 1.0, 2.0) for i, t in enumerate(times)],
        "sample_id long, ref_des string, stream string, time timestamp, time_coverage_end string, temp double, Salt double",
    )
    got = cleaning.flagged_observations(samples, annotations, ids, catalog).select(
        "sample_id", "parameter", "rollup_flag", "param_flag"
    ).collect()
    code = {"pass": 1, "not_evaluated": 2, "suspect": 3, "fail": 4}
    names = {1: "temp", 2: "salt"}
    for r in got:
        t = _ms(times[r.sample_id])
        roll, par = 0, 0
        for (_, _, stream, params, b, e, f) in anns:
            if stream not in (None, "main") or b is None or not (b < t and (e is None or t < e)):
                continue
            c = code.get(f, 0)
            if not params:
                roll = max(roll, c)
            elif any(names.get(p) == r.parameter.lower() for p in params):
                par = max(par, c)
        assert (r.rollup_flag, r.param_flag) == (roll, par), r


def test_window_keeps_whole_end_second(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2020, 5, 1, 0, 0, 0, 999000),), (dt.datetime(2020, 5, 1, 0, 0, 1),), (dt.datetime(2013, 12, 31),)],
        "time timestamp",
    )
    got = [r.ok for r in df.select(cleaning.in_window(end_text=F.lit("2020-05-01T00:00:00Z")).alias("ok")).collect()]
    assert got == [True, False, False]


def test_flagging_runs_as_compiled_code(spark):
    """Samples become rows per variable and cell in compiled code, and meet their annotations once, before."""
    catalog = spark.createDataFrame(
        [("AA-BB01-01-ADCP01", "fixed", "aa-bb01-01-adcp01-streamed-main", "['temp', 'speed']")],
        "ref_des string, platform_type string, dataset_key string, variables string",
    )
    ids = spark.createDataFrame([("PD1", "speed")], "id string, netcdf_name string")
    annotations = spark.createDataFrame(
        [(1, "AA-BB01-01-ADCP01", None, [1], _ms(T0), None, "fail")],
        "annotation_id long, ref_des string, stream string, parameters array<bigint>, begin_dt long, end_dt long, qc_flag string",
    )
    samples = spark.createDataFrame(
        [(1, "AA-BB01-01-ADCP01", "main", T0 + dt.timedelta(hours=1), "2030-01-01", 1.0, [5.0, float("nan"), None]), (2, "AA-BB01-01-ADCP01", "main", None, "2030-01-01", 2.0, None)],
        "sample_id long, ref_des string, stream string, time timestamp, time_coverage_end string, temp double, speed array<double>",
    )
    flagged = cleaning.flagged_observations(samples, annotations, ids, catalog)
    plan = flagged._jdf.queryExecution().executedPlan().toString()
    generate = [line for line in flagged._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Generate" in line]
    assert len(generate) == 2 and not any("lambda" in line for line in generate), plan
    got = {(r.sample_id, r.parameter, r.depth_idx): (r.value, r.rollup_flag, r.param_flag, r.clean_value) for r in flagged.collect()}
    assert got == {
        (1, "temp", None): (1.0, 0, 0, 1.0),
        (1, "speed", 0): (5.0, 0, 4, None),
        (1, "speed", 1): (None, 0, 4, None),
        (1, "speed", 2): (None, 0, 4, None),
        (2, "temp", None): (2.0, None, None, None),
    }


def test_flags_of_a_day_without_changes_are_found_once(spark):
    day = lambda d, h=0: dt.datetime(2020, 1, d, h)
    by_day = spark.createDataFrame(
        [("A", 18263 + d, [("temp", day(2, 6), day(4), False, 3)]) for d in range(4)],
        "ref_des string, day long, segs array<struct<target:string,lo:timestamp,hi:timestamp,is_point:boolean,flag:int>>",
    ).where("day >= 18263")
    tails = spark.createDataFrame(
        [("A", [("rollup", day(3), None, False, 4)])],
        "ref_des string, tails array<struct<target:string,lo:timestamp,hi:timestamp,is_point:boolean,flag:int>>",
    )
    days = spark.createDataFrame([("A", 18262 + d) for d in range(5)] + [("B", 18263)], "ref_des string, _day long")
    got = {(r.ref_des, r._day - 18261): (r.steady, r.changes and [c.target for c in r.changes]) for r in cleaning.day_flags(days, (by_day, tails)).collect()}
    assert got == {
        ("A", 1): ({}, None),
        ("A", 2): ({}, ["temp"]),
        ("A", 3): ({"temp": 3}, ["rollup"]),  # begins at midnight, which it does not hold
        ("A", 4): ({"rollup": 4}, ["temp"]),  # ends at midnight
        ("A", 5): ({"rollup": 4}, None),
        ("B", 2): ({}, None),
    }
