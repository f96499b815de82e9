"""Observations: the wide sample table turned into long ``(series, time, value)`` rows.

The sample table holds many instruments in one wide table: an instrument
fills only the variable columns its catalogue entry lists. The long form has
one row per sample and catalogued variable, or per depth cell for profile
arrays. The unpivot explodes each sample into its variables, and these into
their cells, after a broadcast join to the fixed-size catalogue, so it never
shuffles the samples.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seabound.sources.catalog import PRESSURE_COLUMNS, instrument_profile

# Columns of the sample table that describe the sample rather than measure something.
SAMPLE_ATTRIBUTES = ("sample_id", "ref_des", "stream", "time", "time_coverage_end")
QC_SUFFIXES = ("_qc_summary_flag", "_qc_results")

def measurement_columns(schema: T.StructType) -> tuple[list[str], list[str]]:
    """Scalar (double) and profile-array (array<double>) measurement columns of a sample table."""
    scalars, arrays = [], []
    for f in schema.fields:
        if f.name in SAMPLE_ATTRIBUTES or f.name.endswith(QC_SUFFIXES):
            continue
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            scalars.append(f.name)
        elif isinstance(f.dataType, T.ArrayType) and isinstance(f.dataType.elementType, (T.DoubleType, T.FloatType)):
            arrays.append(f.name)
    return scalars, arrays


def _missing_to_null(x: Column) -> Column:
    return F.when(~F.isnan(x), x.cast("double"))


def _of_variable(columns: dict[str, str], kind: str) -> Column:
    """The column that holds a value for the row's ``parameter``, from a map of variables to columns."""
    value = F.lit(None).cast(kind)
    for name, column in columns.items():
        value = F.when(F.col("parameter") == name, F.col(column).cast(kind)).otherwise(value)
    return value


def _pressure(schema: T.StructType) -> Column:
    columns = set(schema.fieldNames())
    expr = F.lit(None).cast("double")
    for name in reversed(PRESSURE_COLUMNS):
        if name in columns:
            expr = F.when(F.col("pressure_col") == name, _missing_to_null(F.col(name))).otherwise(expr)
    return expr


def with_catalog(samples: DataFrame, catalog: DataFrame) -> DataFrame:
    """Samples of catalogued instruments with their catalogue attributes (broadcast join)."""
    profile = instrument_profile(catalog).select(
        "ref_des", "platform_type", "variables", "pressure_col", "node", "dataset_stream"
    )
    return samples.join(F.broadcast(profile), "ref_des", "inner")


def variable_rows(
    wide: DataFrame,
    sample_schema: T.StructType,
    keep: list[str] | None = None,
    by_variable: dict[str, Column] | None = None,
) -> DataFrame:
    """One row per catalogue-joined wide row and variable, with all its values in ``cells``.

    ``profile`` tells a variable with depth cells from a scalar, which has one cell. ``keep``
    names extra wide columns to carry along. ``by_variable`` gives extra columns, which may use
    the wide columns and ``parameter``.

    A sample becomes a row for each variable that its instrument lists, and only then looks up
    the variable's column. This keeps the code that runs for every sample short.
    """
    base = ["sample_id", "ref_des", "stream", "time", "time_coverage_end", "platform_type", "node"]
    by_variable = by_variable or {}
    scalars, arrays = measurement_columns(sample_schema)
    columns = set(sample_schema.fieldNames())
    flags = {suffix: {n: f"{n}{suffix}" for n in scalars + arrays if f"{n}{suffix}" in columns} for suffix in QC_SUFFIXES}
    rows = wide.select("*", F.explode("variables").alias("parameter")).where(F.col("parameter").isin(scalars + arrays))
    profile = F.col("parameter").isin(arrays)
    scalar = F.array(_of_variable({n: n for n in scalars}, "double"))
    return rows.select(
        *base,
        _pressure(sample_schema).alias("pressure"),
        *(keep or []),
        "parameter",
        *[_of_variable(flags[suffix], "int").alias(suffix[1:]) for suffix in QC_SUFFIXES],
        *[value.alias(column) for column, value in by_variable.items()],
        profile.alias("profile"),
        F.when(profile, _of_variable({n: n for n in arrays}, "array<double>")).otherwise(scalar).alias("cells"),
    )


def cell_rows(variables: DataFrame) -> DataFrame:
    """Rows of :func:`variable_rows`, or some of their columns, as one row per value.

    ``depth_idx`` and ``value`` take the place of ``profile`` and ``cells``.
    """
    columns = [c for c in variables.columns if c not in ("profile", "cells")]
    cells = variables.select(*columns, "profile", F.posexplode("cells").alias("_pos", "_value"))
    return cells.select(*columns, F.when(F.col("profile"), F.col("_pos")).alias("depth_idx"), _missing_to_null(F.col("_value")).alias("value"))


def unpivot(wide: DataFrame, sample_schema: T.StructType, keep: list[str] | None = None) -> DataFrame:
    """Long rows from catalogue-joined wide rows; ``keep`` names extra wide columns to carry along."""
    return cell_rows(variable_rows(wide, sample_schema, keep))


LONG_COLUMNS = [
    "sample_id",
    "ref_des",
    "stream",
    "time",
    "parameter",
    "depth_idx",
    "value",
    "pressure",
    "qc_summary_flag",
    "qc_results",
]


def load_observations_full(samples: DataFrame, catalog: DataFrame, arrays_only: bool = False) -> DataFrame:
    """Long observations with the working columns (coverage end, platform, node) still attached.

    With ``arrays_only``, those of profile-array variables; other columns are not read.
    """
    schema = samples.schema
    if arrays_only:
        scalars, _ = measurement_columns(schema)
        schema = T.StructType([f for f in schema.fields if f.name not in scalars])
    return unpivot(with_catalog(samples, catalog), schema)


def load_observations(samples: DataFrame, catalog: DataFrame) -> DataFrame:
    """One long row per sample and catalogued variable present as a column; NaN becomes null.

    Array columns give one row per element with ``depth_idx`` from 0. Rows
    with a null time are kept, and repeated deliveries give repeated rows.
    """
    return load_observations_full(samples, catalog).select(*LONG_COLUMNS)


def select_series(samples: DataFrame, catalog: DataFrame, variable: str = "all") -> DataFrame:
    """All catalogued variables (``'all'``) or exactly one named variable, as long series."""
    long = load_observations(samples, catalog)
    if variable != "all":
        long = long.where(F.col("parameter") == F.lit(variable))
    return long.select("sample_id", "ref_des", "time", "parameter", "depth_idx", "value")


def drop_missing(samples: DataFrame, catalog: DataFrame) -> DataFrame:
    """Long rows with a usable time and value; NaN array cells are dropped, their neighbours kept."""
    long = load_observations(samples, catalog)
    return long.where(F.col("time").isNotNull() & F.col("value").isNotNull()).select(
        "sample_id", "ref_des", "time", "parameter", "depth_idx", "value"
    )


def resolve_pressure(samples: DataFrame, catalog: DataFrame) -> DataFrame:
    """The pressure column of each catalogued profiler and how many samples carry a pressure."""
    profile = instrument_profile(catalog).where(F.col("platform_type") == "profiler")
    columns = set(samples.columns)
    has_pressure = F.lit(None).cast("double")
    for name in reversed(PRESSURE_COLUMNS):
        if name in columns:
            has_pressure = F.when(F.col("pressure_col") == name, F.col(name)).otherwise(has_pressure)
    counts = (
        samples.join(F.broadcast(profile.select("ref_des", "pressure_col")), "ref_des", "inner")
        .where(has_pressure.isNotNull() & ~F.isnan(has_pressure))
        .groupBy("ref_des")
        .agg(F.count(F.lit(1)).alias("n_pressure"))
    )
    return profile.join(counts, "ref_des", "left").select(
        "ref_des",
        "pressure_col",
        F.when(F.col("pressure_col").isNull(), F.lit("no_pressure")).otherwise(F.lit("ok")).alias("status"),
        F.coalesce("n_pressure", F.lit(0)).cast("bigint").alias("n_pressure"),
    )
