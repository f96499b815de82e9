import math

import numpy as np
from pyspark.sql import functions as F

from seabound import runs
from seabound.operators import seasonal


def _arr(spark, xs):
    return spark.createDataFrame([(xs,)], "xs array<double>")


def test_cyclic_interpolation_wraps_year(spark):
    stds = [None, 2.0, None, None, 5.0, None, None, None, None, None, 8.0, None]
    got = _arr(spark, stds).select(seasonal.interpolate_cyclic(F.col("xs")).alias("f")).first().f
    assert got[1] == 2.0 and got[4] == 5.0 and got[10] == 8.0
    assert abs(got[2] - 3.0) < 1e-12 and abs(got[3] - 4.0) < 1e-12
    # December lies between November (8.0) and the next February (2.0), January one step further.
    assert abs(got[11] - 6.0) < 1e-12 and abs(got[0] - 4.0) < 1e-12


def test_no_extrapolation(spark):
    # June appears once among the 16 slots, so no other month lies between two known ones.
    stds = [None] * 5 + [3.0] + [None] * 6
    got = _arr(spark, stds).select(seasonal.interpolate_cyclic(F.col("xs")).alias("f")).first().f
    assert got[5] == 3.0 and got[0] is None and got[11] is None


def test_median_positive(spark):
    got = _arr(spark, [0.0, 3.0, None, 1.0, 2.0, 4.0]).select(seasonal.median_positive(F.col("xs")).alias("m")).first().m
    assert got == 2.5
    none = _arr(spark, [0.0, None]).select(seasonal.median_positive(F.col("xs")).alias("m")).first().m
    assert none is None


def _basis(t):
    row = [1.0]
    for k in range(1, 5):
        row += [math.sin(2 * math.pi * k * t / 12), math.cos(2 * math.pi * k * t / 12)]
    return row


def test_harmonic_fit_matches_least_squares(spark):
    rng = np.random.default_rng(0)
    full = [float(v) for v in 10 + 3 * np.sin(2 * np.pi * np.arange(12) / 12) + rng.normal(0, 0.1, 12)]
    gapped = [v if i not in (2, 3, 7) else None for i, v in enumerate(full)]
    df = spark.createDataFrame([("full", full), ("gap", gapped)], "k string, means array<double>")
    got = {r.k: r for r in seasonal.with_harmonic_fit(df, spark).collect()}
    for k, ys in (("full", full), ("gap", gapped)):
        idx = [i for i, y in enumerate(ys) if y is not None]
        a = np.array([_basis(t) for t in idx])
        y = np.array([ys[i] for i in idx])
        beta = np.linalg.pinv(a) @ y
        assert np.allclose(got[k].coefs, beta, atol=1e-8)
        fit = a @ beta
        r2 = 1 - ((y - fit) ** 2).sum() / ((y - y.mean()) ** 2).sum()
        assert abs(got[k].r2 - r2) < 1e-8


def test_climatology_reports_the_fit_of_pooled_means(spark, data_dir):
    """Array variables too, although their bounds average the depth cells."""
    folder = f"{data_dir}/sf0.001"
    fit = {(r.ref_des, r.parameter): r.r2 or 0.0 for r in runs.harmonic_fit(spark, folder).collect()}
    found = runs.climatology(spark, folder).collect()
    assert any("velocity" in r.parameter for r in found)
    assert all(abs(r.r2 - fit.get((r.ref_des, r.parameter), 0.0)) < 1e-9 for r in found)


def test_monthly_statistics_do_not_sort_the_values(spark, capsys):
    values = spark.createDataFrame([("a", None, None, 1.0, 0.0, 9.0, "[0, 9]")], "k string, depth_idx int, time timestamp, v double, limit_lo double, limit_hi double, limits_text string")
    seasonal.month_moments(values, ["k"]).explain()
    plan = capsys.readouterr().out
    assert "HashAggregate" in plan and "Sort" not in plan
