"""Time-series jobs: daily, rolling, monthly and yearly counts, and phase profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lunacohort.functions import incident_hour, month_key
from lunacohort.operators.events import event_dates, phase_rows
from lunacohort.operators.intervals import daily_counts
from lunacohort.plans.inputs import CURRENT_FACTS_SQL, facts
from lunacohort.functions.phases import PHASE_NAMES, phase_name
from lunacohort.sources.tables import read_table


def _categorised(spark: SparkSession, data_dir: str, *extra: str, events: bool = False) -> DataFrame:
    df = facts(spark, data_dir, *extra, events=events)
    return df.where(F.col("has_category"))


def daily_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current incidents per date and category: the daily series behind the intervals."""
    return (daily_counts(facts(spark, data_dir, events=False))
            .select("incident_date", "category", F.col("x").alias("n")))


def daily_category_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per date with a map from category to that day's count.

    Each date's group holds one entry per category seen that day, so it is
    bounded by the number of categories.
    """
    daily = daily_counts(facts(spark, data_dir, events=False))
    return (daily.groupBy("incident_date")
            .agg(F.map_from_entries(F.array_sort(F.collect_list(F.struct("category", "x"))))
                 .alias("counts"),
                 F.sum("x").alias("total")))


def rolling_7day_counts(spark: SparkSession, data_dir: str, days: int = 7) -> DataFrame:
    """Per date and category: that day's count and the trailing ``days``-day count.

    The frame is a range of calendar days, so gaps count as zero. Each
    category's window runs over its daily rows, at most one per date.
    """
    daily = daily_counts(facts(spark, data_dir, events=False))
    w = (Window.partitionBy("category").orderBy(F.unix_date("incident_date"))
         .rangeBetween(-(days - 1), 0))
    return daily.select("incident_date", "category", F.col("x").alias("n"),
                        F.sum("x").over(w).alias("n_7d"))


def monthly_category_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current incidents per ``yyyy-MM`` month and category."""
    df = _categorised(spark, data_dir).where(F.col("incident_date").isNotNull())
    return (df.groupBy(month_key("incident_date").alias("month"), "category")
            .agg(F.count(F.lit(1)).alias("n")))


def yearly_event_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year: dated incidents, those within one day of a full moon, and the share."""
    df = _categorised(spark, data_dir, events=True).where(F.col("incident_date").isNotNull())
    return (df.groupBy(F.year("incident_date").alias("year"))
            .agg(F.count(F.lit(1)).alias("n"),
                 F.count(F.when(F.col("near_event"), 1)).alias("n_event"))
            .withColumn("event_pct", F.col("n_event") * 100.0 / F.col("n")))


def hour_of_day_event_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of incidents by hour of day near full moons and at other times."""
    df = _categorised(spark, data_dir, "date_text", events=True)
    df = df.withColumn("hour", incident_hour("date_text")).where(
        F.col("incident_date").isNotNull() & F.col("hour").isNotNull())
    counts = (df.groupBy(F.when(F.col("near_event"), "event").otherwise("non_event")
                         .alias("cohort"), "hour")
              .agg(F.count(F.lit(1)).alias("n")))
    return counts.withColumn(
        "pct", F.col("n") * 100.0 / F.sum("n").over(Window.partitionBy("cohort")))


def _date_axis(dates: DataFrame, marks: DataFrame) -> DataFrame:
    """Incident dates (with their count ``x``) merged with dated marks, one row per date.

    The axis has one row per distinct date, so its size is bounded by the
    span of days covered, not by the number of incidents; the as-of
    lookups below order it in a single window.
    """
    return (dates.select(F.col("incident_date").alias("d"), F.col("x"),
                         F.lit(None).cast("int").alias("mark"))
            .unionByName(marks.select("d", F.lit(None).cast("bigint").alias("x"), "mark"))
            .groupBy("d").agg(F.sum("x").alias("x"), F.max("mark").alias("mark")))


def nearest_event_offsets(daily: DataFrame, events: DataFrame) -> DataFrame:
    """``(x, offset)`` per incident date: days from the nearest event date.

    Negative before the event, positive after; equal distances take the
    earlier event. ``daily`` holds ``(incident_date, x)``.
    """
    marks = events.select(F.col("event_date").alias("d"), F.unix_date("event_date").alias("mark"))
    axis = _date_axis(daily, marks)
    # Running frames in both directions: each is one linear pass over the axis.
    prev_e = F.last("mark", ignorenulls=True).over(
        Window.orderBy(F.col("d").asc()).rowsBetween(Window.unboundedPreceding, 0))
    next_e = F.last("mark", ignorenulls=True).over(
        Window.orderBy(F.col("d").desc()).rowsBetween(Window.unboundedPreceding, 0))
    day = F.unix_date("d")
    after = day - prev_e
    before = next_e - day
    offset = (F.when(prev_e.isNull(), -before).when(next_e.isNull(), after)
              .when(after <= before, after).otherwise(-before))
    return axis.select("d", "x", offset.alias("offset")).where(
        F.col("x").isNotNull() & F.col("offset").isNotNull())


def days_from_full_moon_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and daily means by days before (negative) or after the nearest full moon.

    The nearest event is found by an as-of lookup over the distinct dates,
    previous and next event on either side; equal distances take the
    earlier event. Incidents are reduced to daily counts first, so the
    lookup runs on one row per date.
    """
    daily = (_categorised(spark, data_dir).where(F.col("incident_date").isNotNull())
             .groupBy("incident_date").agg(F.count(F.lit(1)).alias("x")))
    events = event_dates(read_table(spark, data_dir, "moon_phases"))
    offsets = nearest_event_offsets(daily, events)
    return (offsets.groupBy("offset")
            .agg(F.sum("x").alias("n"), F.count(F.lit(1)).alias("n_days"))
            .withColumn("offset", F.col("offset").cast("int"))
            .withColumn("mean_per_day", F.col("n") / F.col("n_days"))
            .select("offset", "n", "n_days", "mean_per_day"))


def incidents_by_lunar_phase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents per category in each lunar phase period.

    An incident belongs to the phase with the latest date on or before its
    own date (the highest id when a date has several); incidents before the
    first phase date are left out.
    """
    daily = daily_counts(facts(spark, data_dir, events=False))
    phases = (phase_rows(read_table(spark, data_dir, "moon_phases"))
              .where(F.col("phase_id").between(1, 4) & F.col("event_date").isNotNull())
              .select(F.col("event_date").alias("d"), F.col("phase_id").alias("mark")))
    dates = daily.groupBy("incident_date").agg(F.sum("x").alias("x"))
    axis = _date_axis(dates, phases)
    current = F.last("mark", ignorenulls=True).over(
        Window.orderBy("d").rowsBetween(Window.unboundedPreceding, 0))
    period = (axis.select("d", "x", current.alias("phase_id"))
              .where(F.col("x").isNotNull()).drop("x"))
    joined = daily.join(period, daily["incident_date"] == period["d"])
    return (joined.where(F.col("phase_id").isNotNull())
            .groupBy("phase_id", "category").agg(F.sum("x").alias("n"))
            .select(F.col("phase_id").cast("int"), phase_name("phase_id").alias("phase_name"),
                    "category", "n"))


# SQL statements of the results of the series jobs.
DAILY_CATEGORY_COUNTS_SQL = CURRENT_FACTS_SQL + """
SELECT incident_date, category, count(*) AS n FROM facts
WHERE has_category AND incident_date IS NOT NULL GROUP BY ALL"""
DAILY_CATEGORY_PROFILE_SQL = CURRENT_FACTS_SQL + """,
daily AS (
  SELECT incident_date, category, count(*) AS n FROM facts
  WHERE has_category AND incident_date IS NOT NULL GROUP BY ALL
)
SELECT incident_date, map_from_entries(list((category, n) ORDER BY category)) AS counts,
  CAST(sum(n) AS BIGINT) AS total
FROM daily GROUP BY incident_date"""
ROLLING_7DAY_COUNTS_SQL = CURRENT_FACTS_SQL + """,
daily AS (
  SELECT incident_date, category, count(*) AS n FROM facts
  WHERE has_category AND incident_date IS NOT NULL GROUP BY ALL
)
SELECT a.incident_date, a.category, a.n, CAST(sum(b.n) AS BIGINT) AS n_7d
FROM daily a JOIN daily b ON a.category = b.category
  AND b.incident_date BETWEEN a.incident_date - 6 AND a.incident_date
GROUP BY a.incident_date, a.category, a.n"""
MONTHLY_CATEGORY_TREND_SQL = CURRENT_FACTS_SQL + """
SELECT strftime(incident_date, '%Y-%m') AS month, category, count(*) AS n FROM facts
WHERE has_category AND incident_date IS NOT NULL GROUP BY ALL"""
YEARLY_EVENT_SHARE_SQL = CURRENT_FACTS_SQL + """
SELECT CAST(year(incident_date) AS INTEGER) AS year, count(*) AS n,
  count(*) FILTER (WHERE near_event) AS n_event,
  count(*) FILTER (WHERE near_event) * 100.0 / count(*) AS event_pct
FROM facts WHERE has_category AND incident_date IS NOT NULL GROUP BY ALL"""
HOUR_OF_DAY_EVENT_SHARE_SQL = CURRENT_FACTS_SQL + r""",
hours AS (
  SELECT *, TRY_CAST(regexp_extract(date_text,
      '\d{2}/\d{2}/\d{4}.*?(\d{2}):\d{2}:\d{2} (AM|PM)', 1) AS INTEGER) AS hh,
    regexp_extract(date_text, '\d{2}/\d{2}/\d{4}.*?(\d{2}):\d{2}:\d{2} (AM|PM)', 2) AS half
  FROM facts WHERE has_category AND incident_date IS NOT NULL
),
counts AS (
  SELECT CASE WHEN near_event THEN 'event' ELSE 'non_event' END AS cohort,
    CAST(CASE half WHEN 'AM' THEN hh % 12 WHEN 'PM' THEN hh % 12 + 12 END AS INTEGER) AS hour,
    count(*) AS n
  FROM hours GROUP BY ALL
)
SELECT cohort, hour, n, n * 100.0 / sum(n) OVER (PARTITION BY cohort) AS pct
FROM counts WHERE hour IS NOT NULL"""
DAYS_FROM_FULL_MOON_PROFILE_SQL = CURRENT_FACTS_SQL + """,
daily AS (
  SELECT incident_date, count(*) AS x FROM facts
  WHERE has_category AND incident_date IS NOT NULL GROUP BY ALL
),
dist AS (
  SELECT d.incident_date, d.x, CAST(d.incident_date - e.event_date AS INTEGER) AS off
  FROM daily d, events e
),
best AS (
  SELECT incident_date, any_value(x) AS x, arg_min(off, abs(off) * 2 + CASE WHEN off < 0 THEN 1 ELSE 0 END) AS off
  FROM dist GROUP BY incident_date
)
SELECT off AS offset, CAST(sum(x) AS BIGINT) AS n, count(*) AS n_days,
  sum(x) * 1.0 / count(*) AS mean_per_day
FROM best GROUP BY off"""
INCIDENTS_BY_LUNAR_PHASE_SQL = CURRENT_FACTS_SQL + f""",
phases AS (
  SELECT CAST(strptime(date_text, '%m/%d/%Y') AS DATE) AS d, TRY_CAST(phase_id AS INTEGER) AS pid
  FROM moon_phases
  WHERE regexp_full_match(phase_id, '[+-]?[0-9]+') AND TRY_CAST(phase_id AS INTEGER) BETWEEN 1 AND 4
    AND regexp_full_match(date_text, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}')
    AND try_strptime(date_text, '%m/%d/%Y') IS NOT NULL
),
assigned AS (
  SELECT f.category, (SELECT max(p.d) FROM phases p WHERE p.d <= f.incident_date) AS pd
  FROM facts f WHERE f.has_category AND f.incident_date IS NOT NULL
),
resolved AS (
  SELECT a.category, (SELECT max(p.pid) FROM phases p WHERE p.d = a.pd) AS pid FROM assigned a
)
SELECT pid AS phase_id, CASE pid WHEN 1 THEN '{PHASE_NAMES[1]}' WHEN 2 THEN '{PHASE_NAMES[2]}'
    WHEN 3 THEN '{PHASE_NAMES[3]}' WHEN 4 THEN '{PHASE_NAMES[4]}' END AS phase_name,
  category, count(*) AS n
FROM resolved WHERE pid IS NOT NULL GROUP BY ALL"""
