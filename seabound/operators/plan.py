"""The test plan: which class, sensor limits, tests and modes apply to each catalogued variable.

A variable takes the first class (in class-table order) whose alias list
contains it exactly. A class takes every test whose class list names it;
fixed instruments run each test once in mode ``fixed``, profilers run it in
mode ``int`` (all depths) and/or ``binned`` (per pressure bin) as the test's
profile list says. Catalogue defects are reported instead of failing the run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seabound.sources.catalog import scan_instruments, scan_parameter_classes, scan_test_matrix
from seabound.sources.observations import measurement_columns

PROFILE_MODES = {"integrated": "int", "binned": "binned"}
PLAN_COLUMNS = [
    "ref_des",
    "parameter",
    "param_class",
    "test",
    "mode",
    "limit_lo",
    "limit_hi",
    "limits_text",
    "status",
]


def variable_classes(catalog: DataFrame, classes: DataFrame) -> DataFrame:
    """Each (instrument, variable) with its first matching class and limits; class null when unmapped.

    A variable that its instrument lists twice has one row.
    """
    inst = scan_instruments(catalog)
    aliases = scan_parameter_classes(classes)
    matched = inst.join(F.broadcast(aliases), inst["variable"] == aliases["alias"], "left")
    first = matched.groupBy("ref_des", "variable", "platform_type", "dataset_key").agg(
        F.min("var_pos").alias("var_pos"),
        F.min(
            F.struct(
                "class_order",
                "data_parameter",
                "limit_lo",
                "limit_hi",
                "limits_text",
                "valid",
            )
        ).alias("c"),
    )
    return first.select(
        "ref_des",
        F.col("variable").alias("parameter"),
        "var_pos",
        "platform_type",
        "dataset_key",
        F.col("c.data_parameter").alias("param_class"),
        F.col("c.limit_lo").alias("limit_lo"),
        F.col("c.limit_hi").alias("limit_hi"),
        F.col("c.limits_text").alias("limits_text"),
        F.col("c.valid").alias("limits_valid"),
    )


def _mode_map() -> F.Column:
    pairs = []
    for k, v in PROFILE_MODES.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.create_map(*pairs)


def plan_with_attributes(catalog: DataFrame, classes: DataFrame, tests: DataFrame) -> DataFrame:
    """The test plan plus platform type and list position, used by the pipelines."""
    vc = variable_classes(catalog, classes)
    tm = scan_test_matrix(tests)
    mode = F.when(F.col("platform_type") == "fixed", F.lit("fixed")).otherwise(
        F.try_element_at(_mode_map(), F.col("profile_mode"))
    )
    runs = (
        vc.where(F.col("param_class").isNotNull())
        .join(F.broadcast(tm), vc["param_class"] == tm["class_name"], "inner")
        .select(
            "ref_des",
            "parameter",
            F.col("qc_test").alias("test"),
            mode.alias("mode"),
        )
        .where(F.col("mode").isNotNull())
        .distinct()
    )
    with_runs = vc.join(runs, ["ref_des", "parameter"], "left")
    status = (
        F.when(F.col("param_class").isNull(), F.lit("unmapped"))
        .when(F.col("test").isNull(), F.lit("no_tests"))
        .otherwise(F.lit("ok"))
    )
    return with_runs.select(
        "ref_des",
        "parameter",
        "param_class",
        "test",
        "mode",
        "limit_lo",
        "limit_hi",
        "limits_text",
        status.alias("status"),
        "platform_type",
        "var_pos",
        "limits_valid",
    )


def resolve_test_plan(catalog: DataFrame, classes: DataFrame, tests: DataFrame) -> DataFrame:
    """One row per (instrument, variable, test, mode); unmapped and untested variables get one status row."""
    return plan_with_attributes(catalog, classes, tests).select(*PLAN_COLUMNS)


def series_limits(catalog: DataFrame, classes: DataFrame) -> DataFrame:
    """Class limits of every mapped (instrument, variable)."""
    return variable_classes(catalog, classes).where(F.col("param_class").isNotNull()).select(
        "ref_des", "parameter", "param_class", "limit_lo", "limit_hi", "limits_text", "limits_valid"
    )


def plan_problems(catalog: DataFrame, classes: DataFrame, tests: DataFrame, samples: DataFrame) -> DataFrame:
    """Catalogue defects that stop thresholds, one row per (kind, subject)."""
    spark = catalog.sparkSession
    vc = variable_classes(catalog, classes)
    tm = scan_test_matrix(tests).select("qc_test", "class_name").distinct()
    aliases = scan_parameter_classes(classes)
    class_rows = aliases.select("data_parameter", "valid").distinct()

    unmapped = vc.where(F.col("param_class").isNull()).select(
        F.lit("unmapped_variable").alias("kind"),
        F.concat_ws("/", "ref_des", "parameter").alias("subject"),
    )
    untested = class_rows.join(tm, class_rows["data_parameter"] == tm["class_name"], "left_anti").select(
        F.lit("class_without_test").alias("kind"), F.col("data_parameter").alias("subject")
    )
    unknown = tm.join(class_rows, tm["class_name"] == class_rows["data_parameter"], "left_anti").select(
        F.lit("unknown_test_class").alias("kind"), F.concat_ws("/", "qc_test", "class_name").alias("subject")
    )
    bad = class_rows.where(~F.col("valid")).select(
        F.lit("bad_limits").alias("kind"), F.col("data_parameter").alias("subject")
    )
    present = spark.createDataFrame([(c,) for c in samples.columns], "variable string")
    missing = (
        scan_instruments(catalog)
        .join(F.broadcast(present), "variable", "left_anti")
        .select(F.lit("missing_column").alias("kind"), F.concat_ws("/", "ref_des", "variable").alias("subject"))
    )
    return unmapped.unionByName(untested).unionByName(unknown).unionByName(bad).unionByName(missing).distinct()
