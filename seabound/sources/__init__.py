"""Scans of the input tables and their parsing into working schemas."""

from seabound.sources.tables import Tables
from seabound.sources.catalog import (
    scan_parameter_ids,
    scan_parameter_classes,
    scan_instruments,
    scan_test_matrix,
    instrument_profile,
    instrument_dimension,
)
from seabound.sources.annotations import scan_annotations, normalize_annotations
from seabound.sources.observations import (
    load_observations,
    measurement_columns,
    resolve_pressure,
    select_series,
    drop_missing,
)

__all__ = [
    "Tables",
    "scan_parameter_ids",
    "scan_parameter_classes",
    "scan_instruments",
    "scan_test_matrix",
    "instrument_profile",
    "instrument_dimension",
    "scan_annotations",
    "normalize_annotations",
    "load_observations",
    "measurement_columns",
    "resolve_pressure",
    "select_series",
    "drop_missing",
]
