"""Catalogue tables: parameter ids, parameter classes, instruments and the test matrix.

The catalogues are small, fixed-size tables (tens to a few hundred rows); the
operators that join them to observations broadcast them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seabound.functions.literals import parse_name_list, parse_number_pair

PRESSURE_COLUMNS = ("sea_water_pressure", "int_ctd_pressure")  # preferred first


def _with_row_order(df: DataFrame, name: str) -> DataFrame:
    """Number rows in table order from 0. Only used on the small catalogue tables."""
    ordered = df.withColumn("_mid", F.monotonically_increasing_id())
    return ordered.withColumn(name, (F.row_number().over(Window.orderBy("_mid")) - 1).cast("int")).drop("_mid")


def scan_parameter_ids(ids: DataFrame) -> DataFrame:
    """``PD<n>`` ids with their integer part and variable name (case kept)."""
    return ids.select(
        "id",
        F.regexp_extract("id", r"^PD(\d+)$", 1).try_cast("bigint").alias("pid"),
        "netcdf_name",
    )


def scan_parameter_classes(classes: DataFrame) -> DataFrame:
    """One row per (class, alias) with the class's position, limits and their literal text."""
    lo, hi, text, valid = parse_number_pair("limits")
    ordered = _with_row_order(classes, "class_order")
    return ordered.select(
        "data_parameter",
        F.posexplode(parse_name_list("variables")).alias("alias_pos", "alias"),
        "class_order",
        lo.alias("limit_lo"),
        hi.alias("limit_hi"),
        text.alias("limits_text"),
        valid.alias("valid"),
    ).select(
        "data_parameter",
        "alias",
        "class_order",
        F.col("alias_pos").cast("int").alias("alias_pos"),
        "limit_lo",
        "limit_hi",
        "limits_text",
        "valid",
    )


def scan_instruments(catalog: DataFrame) -> DataFrame:
    """One row per (instrument, catalogued variable) with its list position."""
    return catalog.select(
        "ref_des",
        F.posexplode(parse_name_list("variables")).alias("var_pos", "variable"),
        "platform_type",
        "dataset_key",
    ).select(
        "ref_des",
        "variable",
        F.col("var_pos").cast("int").alias("var_pos"),
        "platform_type",
        "dataset_key",
    )


def scan_test_matrix(tests: DataFrame) -> DataFrame:
    """One row per (test, class name, profiler mode): the product of the two lists of a test."""
    return (
        tests.select(
            "qc_test",
            F.explode(parse_name_list("parameters")).alias("class_name"),
            parse_name_list("profile_calc").alias("modes"),
        )
        .select("qc_test", "class_name", F.explode("modes").alias("profile_mode"))
    )


def _key_parts(dataset_key: F.Column) -> F.Column:
    return F.split(dataset_key, "-")


def instrument_dimension(catalog: DataFrame) -> DataFrame:
    """Site, node, sensor, method and stream from the six-part dataset key."""
    parts = _key_parts(F.col("dataset_key"))
    ok = F.size(parts) == 6

    def part(i: int) -> F.Column:
        return F.when(ok, F.get(parts, i))

    return catalog.select(
        "ref_des",
        part(0).alias("site"),
        part(1).alias("node"),
        F.when(ok, F.concat_ws("-", F.get(parts, 2), F.get(parts, 3))).alias("sensor"),
        part(4).alias("method"),
        part(5).alias("stream"),
        "platform_type",
        F.when(ok, F.lit("ok")).otherwise(F.lit("bad_key")).alias("status"),
    )


def pressure_column_choice(variables: F.Column) -> F.Column:
    """The instrument's pressure column: ``sea_water_pressure`` if listed, else ``int_ctd_pressure``."""
    choice = None
    for name in PRESSURE_COLUMNS:
        cond = F.array_contains(variables, name)
        choice = F.when(cond, F.lit(name)) if choice is None else choice.when(cond, F.lit(name))
    return choice


def instrument_profile(catalog: DataFrame) -> DataFrame:
    """One row per instrument with everything the observation pipeline needs from the catalogue."""
    variables = parse_name_list("variables")
    node_from_designator = F.get(F.split("ref_des", "-"), 1)
    return catalog.select(
        "ref_des",
        "platform_type",
        "dataset_key",
        F.array_distinct(variables).alias("variables"),
        pressure_column_choice(variables).alias("pressure_col"),
        node_from_designator.alias("node"),
        F.get(_key_parts(F.col("dataset_key")), 5).alias("dataset_stream"),
    )
