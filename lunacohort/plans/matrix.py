"""All cohorts at once: the cohort matrix, cohort totals and location-class shares.

Incidents are read once and reduced to counts per weekday, category and
flag combination; cohort labels are then attached to those few rows. A
label set is exploded per row, so an incident in both location classes
counts in each class while "any location" stays a class of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lunacohort.operators.intervals import intervals_from_daily
from lunacohort.operators.shares import weekday_share_from_daily
from lunacohort.plans.inputs import CURRENT_FACTS_SQL, facts

FLAG_COLUMNS = ["on_event_day", "near_event", "is_indoor", "is_outdoor"]


def _flag_counts(spark: SparkSession, data_dir: str, *keys: str) -> DataFrame:
    df = facts(spark, data_dir, locations=True).where("has_category")
    return df.groupBy(*keys, *FLAG_COLUMNS).agg(F.count(F.lit(1)).alias("n"))


def _labels(pairs: list[tuple[str, Column]], name: str) -> Column:
    """Array of the labels whose condition holds."""
    return F.filter(F.array(*[F.when(cond, F.lit(label)) for label, cond in pairs]),
                    lambda x: x.isNotNull()).alias(name)


def _cohort_labels() -> Column:
    day, near = F.col("on_event_day"), F.col("near_event")
    dated = F.col("weekday").isNotNull()
    return F.filter(F.array(
        F.struct(F.lit("day").alias("window"), F.lit("all").alias("cohort")),
        F.when(day, F.struct(F.lit("day").alias("window"), F.lit("event").alias("cohort"))),
        F.when(dated & ~day, F.struct(F.lit("day").alias("window"),
                                      F.lit("non_event").alias("cohort"))),
        F.struct(F.lit("pm1").alias("window"), F.lit("all").alias("cohort")),
        F.when(near, F.struct(F.lit("pm1").alias("window"), F.lit("event").alias("cohort"))),
        F.when(~near, F.struct(F.lit("pm1").alias("window"),
                               F.lit("non_event").alias("cohort"))),
    ), lambda x: x.isNotNull())


def _class_labels() -> Column:
    return _labels([("any", F.lit(True)), ("indoor", F.col("is_indoor")),
                    ("outdoor", F.col("is_outdoor"))], "location_class")


def daily_flag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current incidents per date, category and flags, from which all study results can be made.

    Undated incidents and those without a category are counted under null.
    """
    category = F.when(F.col("has_category"), F.col("category")).alias("category")
    return (facts(spark, data_dir, locations=True)
            .groupBy("incident_date", "weekday", category, *FLAG_COLUMNS).agg(F.count(F.lit(1)).alias("n")))


def cohort_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts for every window, cohort, location class, weekday and category.

    Windows: ``day`` (event on a full-moon date, non-event on any other
    known date) and ``pm1`` (event within one day, non-event otherwise,
    undated included). One scan of the incidents feeds all 18 cohorts.
    """
    return matrix_from_counts(_flag_counts(spark, data_dir, "weekday", "category"))


def matrix_from_counts(counts: DataFrame) -> DataFrame:
    """The cohort matrix from counts ``n`` per weekday, category and flags."""
    labelled = counts.select(F.explode(_cohort_labels()).alias("wc"), _class_labels(),
                           "weekday", "category", "n")
    rows = (labelled
            .select("wc.window", "wc.cohort", F.explode("location_class").alias("location_class"),
                    "weekday", "category", "n"))
    return (rows.groupBy("window", "cohort", "location_class", "weekday", "category")
            .agg(F.sum("n").alias("n")))


def share_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category shares for every window, cohort and location class from one pass.

    The cohort matrix is summed over weekdays; ``pct`` and ``position`` are
    taken within each ``(window, cohort, location_class)`` group, exactly as
    the single share jobs define them.
    """
    return shares_from_matrix(cohort_matrix(spark, data_dir))


def shares_from_matrix(matrix: DataFrame) -> DataFrame:
    counts = (matrix
              .groupBy("window", "cohort", "location_class", "category")
              .agg(F.sum("n").alias("n")))
    group = Window.partitionBy("window", "cohort", "location_class")
    return (counts
            .withColumn("pct", F.col("n") * 100.0 / F.sum("n").over(group))
            .withColumn("position", F.row_number().over(
                group.orderBy(F.col("n").asc(), F.col("category").asc())).cast("int")))


def interval_matrix(spark: SparkSession, data_dir: str, compat: bool = False) -> DataFrame:
    """Weekday intervals for every exact-day cohort and location class in one pass.

    Incidents are reduced to daily counts per flag combination once; the
    cohort and class labels are attached to those rows and the six interval
    tables (event or non-event, any, indoor or outdoor location) come out of
    one set of aggregations, keyed by ``cohort`` and ``location_class``.
    """
    return intervals_from_counts(daily_flag_counts(spark, data_dir), compat)


def intervals_from_counts(counts: DataFrame, compat: bool = False) -> DataFrame:
    """The interval matrix from ``daily_flag_counts``."""
    base = counts.where("category is not null and incident_date is not null")
    cohort = F.when(F.col("on_event_day"), "event").otherwise("non_event")
    daily = (base.select(cohort.alias("cohort"), F.explode(_class_labels()).alias("location_class"),
                         "incident_date", "weekday", "category", "n")
             .groupBy("cohort", "location_class", "incident_date", "weekday", "category")
             .agg(F.sum("n").alias("x")))
    return intervals_from_daily(daily, compat, by=("cohort", "location_class"))


def weekday_shares_from_counts(counts: DataFrame) -> DataFrame:
    """Weekday shares of all days, event days and other days, from ``daily_flag_counts``; keyed by ``cohort``."""
    own = F.when(F.col("on_event_day"), "event").otherwise("non_event")
    daily = (counts.where("incident_date is not null")
             .select(F.explode(F.array(F.lit("all"), own)).alias("cohort"), "incident_date", "weekday", "category", "n")
             .groupBy("cohort", "incident_date", "weekday", "category").agg(F.sum("n").alias("x")))
    return weekday_share_from_daily(daily, "cohort")


def _stack(totals: DataFrame, cells: list[tuple[str, str, str]], value: str) -> DataFrame:
    """Turn one row of named totals into one row per ``(cohort, class)`` cell."""
    return totals.select(F.inline(F.array(*[
        F.struct(F.lit(cohort).alias("cohort"), F.lit(cls).alias("location_class"),
                 F.col(col).alias(value))
        for cohort, cls, col in cells])))


def cohort_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents with a category for each of the nine cohort and location-class cells."""
    base = _flag_counts(spark, data_dir)
    cohorts = {"all": F.lit(True), "event": F.col("near_event"), "non_event": ~F.col("near_event")}
    classes = {"any": F.lit(True), "indoor": F.col("is_indoor"), "outdoor": F.col("is_outdoor")}
    aggs, cells = [], []
    for cohort, c_cond in cohorts.items():
        for cls, l_cond in classes.items():
            name = f"{cohort}_{cls}"
            aggs.append(F.coalesce(F.sum(F.when(c_cond & l_cond, F.col("n"))), F.lit(0))
                        .cast("bigint").alias(name))
            cells.append((cohort, cls, name))
    return _stack(base.agg(*aggs), cells, "total")


def location_class_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event cohort: incidents indoor, outdoor and neither, and each share of the cohort."""
    base = _flag_counts(spark, data_dir)
    near, indoor, outdoor = F.col("near_event"), F.col("is_indoor"), F.col("is_outdoor")
    classes = {"INDOOR": indoor, "OUTDOOR": outdoor, "NEITHER": ~indoor & ~outdoor}
    aggs, cells = [], []
    for cohort, c_cond in {"event": near, "non_event": ~near}.items():
        aggs.append(F.coalesce(F.sum(F.when(c_cond, F.col("n"))), F.lit(0)).alias(f"{cohort}_n"))
        for cls, l_cond in classes.items():
            name = f"{cohort}_{cls}"
            aggs.append(F.coalesce(F.sum(F.when(c_cond & l_cond, F.col("n"))), F.lit(0))
                        .cast("bigint").alias(name))
            cells.append((cohort, cls, name))
    totals = base.agg(*aggs)
    stacked = totals.select(F.inline(F.array(*[
        F.struct(F.lit(cohort).alias("cohort"), F.lit(cls).alias("location_class"),
                 F.col(col).alias("n"), F.col(f"{cohort}_n").alias("cohort_n"))
        for cohort, cls, col in cells])))
    return stacked.select("cohort", "location_class", "n",
                          F.try_divide(F.col("n") * 100.0, F.col("cohort_n")).cast("double")
                          .alias("pct"))


def share_difference_event_vs_rest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category: share near full moons minus share elsewhere."""
    df = facts(spark, data_dir).where("has_category")
    counts = (df.groupBy("category")
              .agg(F.count(F.when(F.col("near_event"), 1)).alias("n_event"),
                   F.count(F.when(~F.col("near_event"), 1)).alias("n_non_event")))
    w = Window.partitionBy()
    out = (counts
           .withColumn("pct_event", F.try_divide(F.col("n_event") * 100.0,
                                                 F.sum("n_event").over(w)).cast("double"))
           .withColumn("pct_non_event", F.try_divide(F.col("n_non_event") * 100.0,
                                                     F.sum("n_non_event").over(w)).cast("double")))
    return out.withColumn("diff_pct", F.col("pct_event") - F.col("pct_non_event"))


# SQL statements of the results of the all-cohort jobs.
COHORT_MATRIX_SQL = CURRENT_FACTS_SQL + """,
cohorts AS (
  SELECT * FROM (VALUES ('day', 'all'), ('day', 'event'), ('day', 'non_event'),
    ('pm1', 'all'), ('pm1', 'event'), ('pm1', 'non_event')) AS t(window_name, cohort)
),
class_labels AS (SELECT * FROM (VALUES ('any'), ('indoor'), ('outdoor')) AS t(location_class))
SELECT c.window_name AS "window", c.cohort, l.location_class, f.weekday, f.category,
  count(*) AS n
FROM facts f, cohorts c, class_labels l
WHERE f.has_category
  AND CASE c.cohort WHEN 'all' THEN true
    WHEN 'event' THEN (CASE c.window_name WHEN 'day' THEN f.on_event_day ELSE f.near_event END)
    ELSE (CASE c.window_name WHEN 'day' THEN f.incident_date IS NOT NULL AND NOT f.on_event_day
          ELSE NOT f.near_event END) END
  AND CASE l.location_class WHEN 'any' THEN true WHEN 'indoor' THEN f.is_indoor
    ELSE f.is_outdoor END
GROUP BY ALL"""
COHORT_TOTALS_SQL = CURRENT_FACTS_SQL + """,
cohorts AS (SELECT * FROM (VALUES ('all'), ('event'), ('non_event')) AS t(cohort)),
class_labels AS (SELECT * FROM (VALUES ('any'), ('indoor'), ('outdoor')) AS t(location_class))
SELECT c.cohort, l.location_class,
  count(f.incident_id) FILTER (WHERE f.has_category
    AND CASE c.cohort WHEN 'all' THEN true WHEN 'event' THEN f.near_event ELSE NOT f.near_event END
    AND CASE l.location_class WHEN 'any' THEN true WHEN 'indoor' THEN f.is_indoor
      ELSE f.is_outdoor END) AS total
FROM cohorts c CROSS JOIN class_labels l LEFT JOIN facts f ON true
GROUP BY c.cohort, l.location_class"""
LOCATION_CLASS_SHARE_SQL = CURRENT_FACTS_SQL + """,
cohorts AS (SELECT * FROM (VALUES ('event', true), ('non_event', false)) AS t(cohort, near)),
class_labels AS (SELECT * FROM (VALUES ('INDOOR'), ('OUTDOOR'), ('NEITHER')) AS t(location_class)),
cells AS (
  SELECT c.cohort, l.location_class,
    count(f.incident_id) FILTER (WHERE CASE l.location_class WHEN 'INDOOR' THEN f.is_indoor
      WHEN 'OUTDOOR' THEN f.is_outdoor ELSE NOT f.is_indoor AND NOT f.is_outdoor END) AS n,
    count(f.incident_id) AS cohort_n
  FROM cohorts c CROSS JOIN class_labels l
  LEFT JOIN facts f ON f.has_category AND f.near_event = c.near
  GROUP BY c.cohort, l.location_class
)
SELECT cohort, location_class, n,
  CASE WHEN cohort_n > 0 THEN n * 100.0 / cohort_n END AS pct FROM cells"""
SHARE_DIFFERENCE_EVENT_VS_REST_SQL = CURRENT_FACTS_SQL + """,
counts AS (
  SELECT category, count(*) FILTER (WHERE near_event) AS n_event,
    count(*) FILTER (WHERE NOT near_event) AS n_non_event
  FROM facts WHERE has_category GROUP BY category
),
shares AS (
  SELECT *, CASE WHEN sum(n_event) OVER () > 0
      THEN n_event * 100.0 / sum(n_event) OVER () END AS pct_event,
    CASE WHEN sum(n_non_event) OVER () > 0
      THEN n_non_event * 100.0 / sum(n_non_event) OVER () END AS pct_non_event
  FROM counts
)
SELECT *, pct_event - pct_non_event AS diff_pct FROM shares"""
