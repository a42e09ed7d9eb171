"""Readers and writers: the delivered tables, raw CSV lines and report sinks."""

from lunacohort.sources.tables import (
    CRIME_REPORTS_SCHEMA,
    CRIME_REPORT_COLUMNS,
    read_table,
    table_path,
)

__all__ = ["CRIME_REPORTS_SCHEMA", "CRIME_REPORT_COLUMNS", "read_table", "table_path"]
