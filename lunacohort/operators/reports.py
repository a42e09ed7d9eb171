"""Text reports built from small result tables.

A report has one row per line, numbered by ``line_no``. The rows of a result (one per category, or
per weekday and category) are gathered into one array per report, in order, and its lines are built
from that array, so the result is computed once. With ``by``, every combination of those columns
has a report of its own.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lunacohort.functions import WEEKDAYS, two_decimals

# Headers of the CSV sections, as older reports print them.
SHARE_CSV_HEADER = "Type,Number,% of Total"
WEEKDAY_SHARE_CSV_HEADER = "Day Of Week,Type,Number,% of Total"
INTERVAL_CSV_HEADER = "Day Of Week,Type,Number,Ave,StdDev,ConfIntv"
BLOCK_RULE = "=" * 12


def _lines(*texts: str | Column) -> Column:
    return F.array(*(F.lit(t) if isinstance(t, str) else t for t in texts))


def _title(title: str | Column) -> list[Column]:
    title = F.lit(title) if isinstance(title, str) else title
    return [title, F.repeat(F.lit("="), F.length(title))]


def _subtitle(subtitle: str) -> list[str]:
    return [subtitle, "-" * len(subtitle)]


def _weekday_no(c: str) -> Column:
    return F.array_position(F.array(*[F.lit(d) for d in WEEKDAYS]), F.col(c))


def _render(rows: DataFrame, order: list[Column], lines: Callable[[Column], Column],
            by: tuple[str, ...] = (), reports: DataFrame | None = None) -> DataFrame:
    """Number the lines that ``lines`` makes of the ordered rows of each report.

    ``reports`` lists the reports that must appear even without rows, with further columns for ``lines``.
    """
    row = F.struct(*[c.alias(f"_{i}") for i, c in enumerate(order)], *(c for c in rows.columns if c not in by))
    found = rows.groupBy(*by).agg(F.sort_array(F.collect_list(row)).alias("rows"))
    if reports is not None:
        found = reports.join(found, list(by), "left").withColumn("rows", F.coalesce("rows", F.array().cast(found.schema["rows"].dataType)))
    return found.select(*by, F.posexplode(lines(F.col("rows"))).alias("line_no", "line")).withColumn("line_no", F.col("line_no") + 1)


def _texts(rows: Column, field: str) -> Column:
    return F.transform(rows, lambda r: r[field])


def _blocks(rows: Column, heading: Callable[[str, Column], list[str | Column]], after: tuple[str, ...] = ()) -> Column:
    """A block for each weekday, Sunday first, with its number of days in the heading; 0 without rows."""
    def of(day: str) -> Column:
        return F.filter(rows, lambda r: r["weekday"] == day)

    blocks = []
    for day in WEEKDAYS:
        own = of(day)
        days = F.coalesce(F.array_max(_texts(own, "n_days")), F.lit(0)).cast("string")
        blocks += [_lines(*heading(day, days)), _texts(own, "text")] + [_lines(*after)] * bool(after)
    return F.concat(*blocks)


def share_report(shares: DataFrame, title: str | Column, subtitle: str = "Crime Percentage By Type",
                 by: tuple[str, ...] = (), reports: DataFrame | None = None) -> DataFrame:
    """Title, total, ``CATEGORY (n): p`` lines, two blank lines and a CSV section.

    With ``by``, ``title`` may be a column of ``reports``, which lists all reports to print.
    """
    pct = two_decimals("pct")
    rows = shares.select(*by, "position", "n", F.format_string("%s (%d): %s", "category", "n", pct).alias("text"),
                         F.concat_ws(",", "category", F.col("n").cast("string"), pct).alias("csv"))

    def lines(r: Column) -> Column:
        total = F.aggregate(r, F.lit(0).cast("long"), lambda sum_, row: sum_ + row["n"]).cast("string")
        return F.concat(_lines(*_title(title), F.concat(F.lit("Total # crimes: "), total), *_subtitle(subtitle)),
                        _texts(r, "text"), _lines("", "", SHARE_CSV_HEADER), _texts(r, "csv"))

    return _render(rows, [F.col("position")], lines, by, reports)


def weekday_share_report(shares: DataFrame, title: str, subtitle: str, before: tuple[str, ...] = ()) -> DataFrame:
    """One block per weekday, Sunday first, headed by its day count, then a CSV section.

    Weekdays without incidents keep an empty block with a day count of 0. The lines ``before``
    precede each block.
    """
    pct = two_decimals("pct")
    rows = shares.select("weekday", "position", "n_days", F.format_string("%s (%d): %s", "category", "n", pct).alias("text"),
                         F.concat_ws(",", "weekday", "category", F.col("n").cast("string"), pct).alias("csv"))

    def heading(day: str, days: Column) -> list[str | Column]:
        return [*before, BLOCK_RULE, day, F.concat(F.lit(f"Total Number of {day}s: "), days), BLOCK_RULE]

    return _render(rows, [_weekday_no("weekday"), F.col("position")], lambda r: F.concat(
        _lines(*_title(title), *_subtitle(subtitle)), _blocks(r, heading),
        _lines("", "", WEEKDAY_SHARE_CSV_HEADER), _texts(r, "csv")))


def _interval_rows(stats: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    mean, stddev, half_width = (two_decimals(c) for c in ("mean", "stddev", "half_width"))
    total = F.col("total").cast("string")
    text = F.concat(F.col("category"), F.lit(" Occurrences "), total, F.lit(", Average "), mean, F.lit(" ± "), stddev,
                    F.lit(", .95 Confidence Interval "), mean, F.lit(" ± "), half_width)
    return stats.select(*by, "weekday", "category", "n_days", text.alias("text"),
                        F.concat_ws(",", "weekday", "category", total, mean, stddev, half_width).alias("csv"))


def interval_report(stats: DataFrame, title: str | Column, subtitle: str,
                    by: tuple[str, ...] = (), reports: DataFrame | None = None) -> DataFrame:
    """Blocks per weekday with totals, means ± deviations and 95% intervals, then CSV.

    With ``by``, ``title`` may be a column of ``reports``, which lists all reports to print.
    """
    def heading(day: str, days: Column) -> list[str | Column]:
        return [BLOCK_RULE, F.concat(F.lit(f"{day} (Occurrences "), days, F.lit(")")), BLOCK_RULE]

    return _render(_interval_rows(stats, by), [_weekday_no("weekday"), F.col("category")], lambda r: F.concat(
        _lines(*_title(title), *_subtitle(subtitle)), _blocks(r, heading, after=("", "")),
        _lines("", "", INTERVAL_CSV_HEADER), _texts(r, "csv")), by, reports)


def interval_csv(stats: DataFrame) -> DataFrame:
    """CSV lines of interval results: header, then rows by weekday and category."""
    return _render(_interval_rows(stats), [_weekday_no("weekday"), F.col("category")],
                   lambda r: F.concat(_lines(INTERVAL_CSV_HEADER), _texts(r, "csv")))
