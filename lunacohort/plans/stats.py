"""Statistical jobs: chi-square, Poisson rate ratio, permutation and bootstrap."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lunacohort.functions import WEEKDAYS
from lunacohort.operators.intervals import daily_counts
from lunacohort.operators.stats import (
    bootstrap_means,
    chi_square_independence,
    fit_poisson_cells,
    permutation_counts,
)
from lunacohort.plans.inputs import CURRENT_FACTS_SQL, facts
from lunacohort.session import work_dir

N_PERMUTATIONS = 10_000
PERMUTATION_CHUNKS = 16
N_BOOTSTRAP = 2_000
SEED = 20190412


def chi_square_event_independence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Does the category mix within one day of a full moon differ from the rest?"""
    df = facts(spark, data_dir).where("has_category")
    counts = df.groupBy("category").agg(
        F.count(F.when(F.col("near_event"), 1)).alias("n_event"),
        F.count(F.when(~F.col("near_event"), 1)).alias("n_non_event"))
    return chi_square_independence(counts)


def poisson_event_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Poisson model of daily counts on a full-moon flag and weekday (Sunday baseline).

    Daily counts are summed into at most 14 cells (event flag by weekday) in
    Spark; the fit runs on those cells inside one task.
    """
    df = facts(spark, data_dir).where(
        F.col("has_category") & F.col("incident_date").isNotNull())
    daily = df.groupBy("incident_date", "weekday", "on_event_day").agg(
        F.count(F.lit(1)).alias("y"))
    cells = (daily.groupBy(F.col("on_event_day").alias("event"), "weekday")
             .agg(F.sum("y").alias("y"), F.count(F.lit(1)).alias("days")))
    return (cells.withColumn("_model", F.lit(0)).groupBy("_model")
            .applyInPandas(lambda pdf: fit_poisson_cells(pdf),
                           "term string, coefficient double, rate_ratio double"))


def _daily_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    df = facts(spark, data_dir).where(
        F.col("has_category") & F.col("incident_date").isNotNull())
    return (df.groupBy("incident_date", F.col("on_event_day").alias("is_event"), "category")
            .agg(F.count(F.lit(1)).alias("x")))


def permutation_test_event_share(spark: SparkSession, data_dir: str,
                                 n_permutations: int = N_PERMUTATIONS,
                                 chunks: int = PERMUTATION_CHUNKS, seed: int = SEED) -> DataFrame:
    """Permutation p-value per category for its event-day share minus its other-day share.

    The permutations are split into ``chunks`` tasks. Each task receives the
    daily count matrix (one row per date and category, so bounded by the calendar) and
    draws its share of the permutations with its own seed; Spark then sums
    the exceedance counts per category.
    """
    # The matrix is written once to the shared checkpoint folder, so that the
    # permutation tasks read it instead of recomputing it.
    work_dir(spark)
    matrix = _daily_matrix(spark, data_dir).checkpoint(eager=True)
    per_chunk = -(-n_permutations // chunks)
    replicated = matrix.withColumn("chunk", F.explode(F.sequence(F.lit(0), F.lit(chunks - 1))))
    schema = "chunk int, category string, statistic double, hits bigint, n_perm bigint"

    def run(pdf):
        chunk = int(pdf["chunk"].iloc[0])
        n = min(per_chunk, n_permutations - chunk * per_chunk)
        out = permutation_counts(pdf, max(n, 0), seed + chunk)
        out.insert(0, "chunk", chunk)
        return out

    counts = replicated.groupBy("chunk").applyInPandas(run, schema)
    return (counts.groupBy("category")
            .agg(F.first("statistic").alias("statistic"),
                 (F.sum("hits") / F.sum("n_perm")).alias("p_value"))
            .withColumn("statistic", F.when(~F.isnan("statistic"), F.col("statistic")))
            .select("category", "statistic", "p_value"))


def bootstrap_event_mean_interval(spark: SparkSession, data_dir: str,
                                  n_boot: int = N_BOOTSTRAP, level: float = 0.95,
                                  seed: int = SEED) -> DataFrame:
    """Percentile bootstrap interval of each weekday and category's full-moon daily mean.

    Days are resampled with replacement within each weekday; one group per
    weekday holds only that weekday's full-moon dates.
    """
    df = facts(spark, data_dir).where(F.col("on_event_day"))
    daily = daily_counts(df)
    schema = ("weekday string, category string, n_days bigint, mean double, low double, "
              "high double, n_resamples bigint")
    return daily.groupBy("weekday").applyInPandas(
        lambda pdf: bootstrap_means(pdf, n_boot, seed + WEEKDAYS.index(pdf["weekday"].iloc[0]),
                                    level), schema)


# SQL statements of the results of the chi-square statistic.
CHI_SQUARE_EVENT_INDEPENDENCE_SQL = CURRENT_FACTS_SQL + """,
counts AS (
  SELECT category, count(*) FILTER (WHERE near_event) AS o_e,
    count(*) FILTER (WHERE NOT near_event) AS o_n
  FROM facts WHERE has_category GROUP BY category
),
tot AS (SELECT sum(o_e) AS te, sum(o_n) AS tn, count(*) AS k FROM counts)
SELECT CAST(te + tn AS BIGINT) AS n, k AS categories,
  sum(CASE WHEN (o_e + o_n) * te > 0
        THEN power(o_e - (o_e + o_n) * te / (te + tn), 2) / ((o_e + o_n) * te / (te + tn))
        ELSE 0 END
    + CASE WHEN (o_e + o_n) * tn > 0
        THEN power(o_n - (o_e + o_n) * tn / (te + tn), 2) / ((o_e + o_n) * tn / (te + tn))
        ELSE 0 END) AS chi_square,
  k - 1 AS dof
FROM counts, tot GROUP BY te, tn, k"""
