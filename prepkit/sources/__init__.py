"""Scans and sinks: typed table reads, CSV snapshots and JSON reports."""

from prepkit.sources.tables import (
    EMPLOYEE_SCHEMA,
    EMPLOYEE_COLUMNS,
    NUMERIC_MISSING_COLUMNS,
    read_table,
    read_employee_records,
    nan_to_null,
)

__all__ = [
    "EMPLOYEE_SCHEMA", "EMPLOYEE_COLUMNS", "NUMERIC_MISSING_COLUMNS", "read_table",
    "read_employee_records", "nan_to_null",
]
