"""Plan checks: observation-level work stays in equi-joins and JVM expressions."""

from test_derive_small import _tables

from seabound.plans import thresholds as th

FORBIDDEN = ("NestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython")


def _plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_value_table_plan(spark):
    tables, _, _ = _tables(spark)
    opts = th.RunOptions()
    values = th.series_values(tables, th.run_plan(tables), opts)
    text = _plan_text(values)
    assert not [name for name in FORBIDDEN if name in text], text
    assert "BroadcastHashJoin" in text
