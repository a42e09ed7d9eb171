"""Delivered incident CSV lines: tokenising, validation and typing.

Lines arrive as ``(file_name, line_no, line)`` rows, one per line of a
delivered file. Two readings are offered:

* a CSV reading (``parse_csv_lines``): double-quoted fields may hold commas
  and doubled quotes; a line is accepted with exactly 22 fields, an integer
  first field and ``true``/``false`` arrest and domestic flags, and every
  other line gets a reject reason;
* the older comma-split reading (``split_lines``): split at every comma,
  quotes ignored, trailing empty tokens dropped, accepted with exactly 23
  tokens and no header word, which silently drops rows whose quoted text
  holds another comma or whose coordinates are empty.

Both are row-local column expressions, so they run inside the scan stage
with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lunacohort.functions import has_text, read_int, split_every_comma, strict_date
from lunacohort.sources.tables import CRIME_REPORT_COLUMNS

N_FIELDS = 22
N_SPLIT_TOKENS = 23

# One field behind its comma. A quote opens a field only at its start; anywhere
# else it is an ordinary character.
_FIELD = r',("(?:[^"]++|"")*+"(?=,|\z)|[^,]*+)'
_QUOTED_FIELD = r'^"(?:[^"]++|"")*+"\z'

REJECT_REASONS = ("blank", "header", "field_count", "bad_value")

# Numbers as text; a cast alone would also take type suffixes such as 41.1d.
_NUMBER = r"^\s*[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?\s*\z"

# Column types of the incident fields, in delivered order.
_FIELD_TYPES = {
    "incident_id": "bigint", "ward": "int", "community_area": "int",
    "x_coordinate": "bigint", "y_coordinate": "bigint", "year": "int",
    "latitude": "double", "longitude": "double",
}


def without_cr(line) -> Column:
    """The line less one trailing carriage return."""
    line = F.col(line) if isinstance(line, str) else line
    return F.when(line.endswith("\r"),
                  F.substring(line, F.lit(1), F.length(line) - 1)).otherwise(line)


def _unquote(field: Column) -> Column:
    quoted = field.rlike(_QUOTED_FIELD)
    inner = F.substring(field, F.lit(2), F.length(field) - 2)
    return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def split_outside_quotes(text: Column) -> Column:
    """Split at commas outside quoted fields, keeping each field as written."""
    return F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(_FIELD), F.lit(1))


def csv_fields(lines: DataFrame) -> DataFrame:
    """Add ``text`` (line less CR), ``well_quoted`` and ``fields`` (unquoted).

    The split runs once per line: the parsed values leave through a
    one-row generator, which the optimizer does not look through, so later
    filters on the fields cannot copy the split into the scan's filter.
    """
    text = without_cr("line")
    raw = split_outside_quotes(text)
    bad_fields = F.exists(raw, lambda f: f.startswith('"') & ~f.rlike(_QUOTED_FIELD))
    parsed = F.struct(
        text.alias("text"), (~bad_fields).alias("well_quoted"),
        F.transform(raw, _unquote).alias("fields"))
    return lines.select(*lines.columns, F.inline(F.array(parsed)))


def _field(i: int) -> Column:
    return F.get(F.col("fields"), i)


def _flag_ok(c: Column) -> Column:
    return F.coalesce(F.lower(c).isin("true", "false"), F.lit(False))


def reject_reason() -> Column:
    """First failing check of a parsed line, or null when it is accepted."""
    blank = ~has_text("text")
    header = F.coalesce(F.lower(_field(0)) == "id", F.lit(False))
    count_ok = (F.size("fields") == N_FIELDS) & F.col("well_quoted")
    first_int = read_int(_field(0), "bigint").isNotNull()
    values_ok = first_int & _flag_ok(_field(8)) & _flag_ok(_field(9))
    return (F.when(blank, "blank").when(header, "header").when(~count_ok, "field_count")
            .when(~values_ok, "bad_value"))


def _timestamp_ntz(c: Column) -> Column:
    """``MM/dd/yyyy hh:mm:ss AM`` as a zone-less timestamp, else null."""
    pattern = r"^(\d{2})/(\d{2})/(\d{4}) (\d{2}):(\d{2}):(\d{2}) (AM|PM)\z"
    def part(i):
        return F.regexp_extract(c, pattern, i).try_cast("int")
    hh = part(4)
    half = F.regexp_extract(c, pattern, 7)
    hour = F.when(hh.between(1, 12), hh % 12 + F.when(half == "PM", 12).otherwise(0))
    return F.try_make_timestamp_ntz(part(3), part(1), part(2), hour, part(5), part(6))


def typed_fields() -> list[Column]:
    """The 22 fields as incident columns: empty is null, unparsable numbers null."""
    cols = []
    for i, name in enumerate(CRIME_REPORT_COLUMNS):
        f = F.when(F.length(_field(i)) > 0, _field(i))
        if name in ("arrest", "domestic"):
            value = F.lower(f) == "true"
        elif name == "updated_on":
            value = _timestamp_ntz(f)
        elif name in _FIELD_TYPES:
            value = F.when(f.rlike(_NUMBER), f).try_cast(_FIELD_TYPES[name])
        else:
            value = f
        cols.append(value.alias(name))
    return cols


def parse_csv_lines(lines: DataFrame) -> DataFrame:
    """Every line with ``reason`` (null when accepted) and the typed incident columns."""
    parsed = csv_fields(lines)
    return parsed.select("file_name", "line_no", "line", reject_reason().alias("reason"),
                         *typed_fields())


def accepted_incidents(lines: DataFrame) -> DataFrame:
    """Typed incident rows of the accepted lines, keyed by file name and line number."""
    return (parse_csv_lines(lines).where(F.col("reason").isNull())
            .drop("line", "reason"))


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Lines that fail validation, each with the first reason it fails."""
    return (parse_csv_lines(lines).where(F.col("reason").isNotNull())
            .select("file_name", "line_no", "line", "reason"))


def split_lines(lines: DataFrame) -> DataFrame:
    """Add ``tokens``: the line less CR split at every comma, trailing empties dropped."""
    return lines.withColumn("tokens", split_every_comma(without_cr("line")))


def split_accepted(lines: DataFrame, n_tokens: int, header_word: str) -> DataFrame:
    """Comma-split lines that are not blank, have ``n_tokens`` tokens and no header word."""
    toks = split_lines(lines)
    first = F.get(F.col("tokens"), 0)
    keep = (has_text(without_cr("line")) & (F.size("tokens") == n_tokens)
            & ~F.coalesce(F.lower(first) == header_word, F.lit(False)))
    return toks.where(keep)


def split_incident_lines(lines: DataFrame) -> DataFrame:
    """Older ingest: date, category and location tokens of 23-token incident lines."""
    t = F.col("tokens")
    return split_accepted(lines, N_SPLIT_TOKENS, "id").select(
        "file_name", "line_no",
        read_int(F.get(t, 0), "bigint").alias("incident_id"),
        F.get(t, 2).alias("date_text"), F.get(t, 5).alias("category"),
        F.get(t, 7).alias("location_description"))


def split_calendar_lines(lines: DataFrame) -> DataFrame:
    """Calendar lines of 8 tokens, typed: date, phase name as written and phase id."""
    t = F.col("tokens")
    return split_accepted(lines, 8, "date").select(
        "file_name", "line_no",
        strict_date(F.get(t, 0)).alias("event_date"),
        F.get(t, 2).alias("phase"),
        read_int(F.get(t, 3)).alias("phase_id"))
