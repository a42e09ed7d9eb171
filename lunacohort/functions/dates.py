"""Date and time expressions for delivered date text.

Incident dates are delivered as text such as ``07/22/2003 06:00:00 PM``. The
analyses read the first ``MM/dd/yyyy`` run found anywhere in the text, the way
a lenient local-date parser does: a day past the end of the month (up to 31)
becomes the last day of that month, while a month outside 1-12, day 00 or a
missing match gives null. Dates are taken as written, never shifted by a
time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English day names, Sunday first: the order every weekday report uses.
WEEKDAYS = ["Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday"]

DATE_RUN = r"(\d{2})/(\d{2})/(\d{4})"
# A 12-hour clock time after the date run: hh:mm:ss, a space, then AM or PM.
TIME_AFTER_DATE = DATE_RUN + r".*?(\d{2}):\d{2}:\d{2} (AM|PM)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lenient_date(text) -> Column:
    """Date of the first ``MM/dd/yyyy`` run in ``text``, clamped to month end."""
    run = F.regexp_extract(_col(text), DATE_RUN, 0)
    month = F.substring(run, 1, 2).try_cast("int")
    day = F.substring(run, 4, 2).try_cast("int")
    valid = month.between(1, 12) & day.between(1, 31)
    first = F.make_date(F.substring(run, 7, 4).try_cast("int"), F.when(valid, month), F.lit(1))
    return F.least(F.date_add(first, day - 1), F.last_day(first))


def strict_date(text, pattern: str = "MM/dd/yyyy") -> Column:
    """Date of text that matches ``pattern`` exactly, else null."""
    return F.try_to_date(_col(text), pattern)


def incident_hour(text) -> Column:
    """Hour of day, 0-23, from the first ``hh:mm:ss AM|PM`` after the date run.

    Null when the text has no date run or no such time after it; 12 AM is
    hour 0 and 12 PM hour 12.
    """
    text = _col(text)
    hh = F.regexp_extract(text, TIME_AFTER_DATE, 4).try_cast("int")
    half = F.regexp_extract(text, TIME_AFTER_DATE, 5)
    hour = F.when(half == "AM", hh % 12).when(half == "PM", hh % 12 + 12)
    return F.when(lenient_date(text).isNotNull(), hour)


def weekday_name(date) -> Column:
    """Full English day name of a date (``Sunday``), null for null."""
    return F.date_format(_col(date), "EEEE")


def month_key(date) -> Column:
    """Year and month of a date as ``yyyy-MM``."""
    return F.date_format(_col(date), "yyyy-MM")
