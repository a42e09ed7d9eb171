"""Text expressions: blank checks, integer reading, CSV quoting, rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def has_text(c) -> Column:
    """True when the value holds a character above U+0020.

    Null, empty and whitespace-only values (any characters up to U+0020,
    tabs included) are blank. Kept values are not trimmed.
    """
    return F.coalesce(_col(c).rlike(r"[^\x00-\x20]"), F.lit(False))


def parses_as_int(c) -> Column:
    """True when the text is an optionally signed run of decimal digits."""
    return F.coalesce(_col(c).rlike(r"^[+-]?[0-9]+\z"), F.lit(False))


def read_int(c, type_name: str = "int") -> Column:
    """The text as an integer, or null when it is not one or overflows."""
    c = _col(c)
    return F.when(parses_as_int(c), c.try_cast(type_name))


def unquote_csv_field(c) -> Column:
    """Undo CSV quoting of a whole field.

    A value that starts and ends with a double quote loses those quotes and
    each doubled quote inside becomes one; other text is kept as it is.
    """
    c = _col(c)
    quoted = c.rlike(r'(?s)^".*"\z') & (F.length(c) >= 2)
    inner = F.substring(c, F.lit(2), F.length(c) - 2)
    return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(c)


def split_every_comma(c) -> Column:
    """Split at every comma, quotes ignored, and drop trailing empty tokens.

    An empty text gives one empty token and a text of only commas none,
    as ``String.split(",")`` does on the JVM.
    """
    c = _col(c)
    tokens = F.split(c, ",", -1)
    trimmed = F.split(F.regexp_replace(c, r",+\z", ""), ",", -1)
    only_commas = c.rlike(r"^,+\z")
    return F.when(only_commas, F.array().cast("array<string>")).when(
        F.length(c) == 0, tokens).otherwise(trimmed)


def round_half_up(c, places: int = 2) -> Column:
    """Round half away from zero to ``places`` decimals."""
    return F.round(_col(c), places)


def two_decimals(c) -> Column:
    """Text of a number with two decimals, rounded half-up, no separators."""
    return F.format_string("%.2f", F.round(_col(c).cast("double"), 2))
