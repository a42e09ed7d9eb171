"""Column expressions shared by the jobs; all are built-in Spark functions."""

from lunacohort.functions.dates import (
    incident_hour,
    lenient_date,
    month_key,
    strict_date,
    weekday_name,
    WEEKDAYS,
)
from lunacohort.functions.text import (
    has_text,
    parses_as_int,
    read_int,
    round_half_up,
    two_decimals,
    unquote_csv_field,
    split_every_comma,
)
from lunacohort.functions.phases import PHASE_NAMES, phase_name

__all__ = [
    "incident_hour", "lenient_date", "month_key", "strict_date", "weekday_name", "WEEKDAYS",
    "has_text", "parses_as_int", "read_int", "round_half_up", "two_decimals",
    "unquote_csv_field", "split_every_comma", "PHASE_NAMES", "phase_name",
]
