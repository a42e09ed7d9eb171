"""The delivered tables, read with explicit schemas.

Tables are stored as Parquet, one dataset per name under a data folder
(``<folder>/<name>.parquet``). Giving the schema up front skips inference
and lets the scan prune to the columns a job uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Incident reports: one row per published version of an incident.
CRIME_REPORTS_SCHEMA = (
    "incident_id bigint, case_number string, date_text string, block string, "
    "iucr string, primary_type string, description string, "
    "location_description string, arrest boolean, domestic boolean, beat string, "
    "district string, ward int, community_area int, fbi_code string, "
    "x_coordinate bigint, y_coordinate bigint, year int, updated_on timestamp_ntz, "
    "latitude double, longitude double, location string"
)
CRIME_REPORT_COLUMNS = [part.strip().split(" ")[0] for part in CRIME_REPORTS_SCHEMA.split(",")]

SCHEMAS = {
    "crime_reports": CRIME_REPORTS_SCHEMA,
    # Raw lines of delivered incident CSV files.
    "crime_report_lines": "file_name string, line_no int, line string",
    # Lunar phase calendar as delivered, every field as text but the epoch.
    "moon_phases": (
        "date_text string, time_text string, phase string, phase_id string, "
        "datetime_text string, epoch_seconds bigint, friendly_date string"
    ),
    "moon_phase_lines": "file_name string, line_no int, line string",
    "location_classes": "location_description string, location_class string",
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one delivered table by name from ``data_dir``."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))
