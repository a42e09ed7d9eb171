"""Current version of each incident."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_version(reports: DataFrame, key: str = "incident_id",
                   order: str = "updated_on") -> DataFrame:
    """One row per ``key``: the row with the greatest ``order`` value.

    Exact repeats and older versions leave no trace. Rows that tie on
    ``(key, order)`` are identical copies, so the pick is unique. The plan
    is one shuffle on the key; Spark limits each key group to its top row
    before the shuffle, so repeated versions are dropped map-side.
    """
    w = Window.partitionBy(key).orderBy(F.col(order).desc_nulls_last())
    return (reports.withColumn("_version_rank", F.row_number().over(w))
            .where(F.col("_version_rank") == 1)
            .drop("_version_rank"))
