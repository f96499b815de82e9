"""Operator annotations: time intervals that mark an instrument, or some of its variables, as doubtful or bad."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seabound.functions.times import epoch_millis_to_timestamp, iso_millis_text

# Annotation severities and their numeric flag codes; any other text, other
# case or trailing space included, is code 0.
FLAG_CODES = {"pass": 1, "not_evaluated": 2, "suspect": 3, "fail": 4}

# Every flag text an annotation export may carry.
KNOWN_FLAGS = ("pass", "not_evaluated", "suspect", "fail", "not_operational", "not_available", "pending_ingest")


def flag_code(col: F.Column) -> F.Column:
    pairs = []
    for text, code in FLAG_CODES.items():
        pairs += [F.lit(text), F.lit(code)]
    return F.coalesce(F.try_element_at(F.create_map(*pairs), col), F.lit(0)).cast("int")


def scan_annotations(annotations: DataFrame) -> DataFrame:
    """Annotations with the class marker dropped and epoch milliseconds read as UTC timestamps."""
    return annotations.select(
        "annotation_id",
        "ref_des",
        "stream",
        "parameters",
        epoch_millis_to_timestamp("begin_dt").alias("begin_ts"),
        epoch_millis_to_timestamp("end_dt").alias("end_ts"),
        "qc_flag",
    )


def normalize_annotations(annotations: DataFrame) -> DataFrame:
    """Numeric flag codes, timestamps and ISO text. Derived from ``qc_flag`` only, so it never recodes twice."""
    scanned = scan_annotations(annotations)
    return scanned.select(
        "annotation_id",
        flag_code(F.col("qc_flag")).alias("flag_code"),
        "begin_ts",
        "end_ts",
        iso_millis_text("begin_ts").alias("begin_text"),
        iso_millis_text("end_ts").alias("end_text"),
    )
