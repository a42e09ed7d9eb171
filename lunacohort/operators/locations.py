"""Location classes: which place labels count as indoor or outdoor."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lunacohort.functions import unquote_csv_field

INDOOR = "INDOOR"
OUTDOOR = "OUTDOOR"


def location_class_dimension(classes: DataFrame) -> DataFrame:
    """Distinct ``(location, location_class)`` with CSV-quoted labels unquoted.

    Labels keep their case and spaces; a label may be in both classes.
    """
    return (classes.select(unquote_csv_field("location_description").alias("location"),
                           F.col("location_class"))
            .where(F.col("location").isNotNull() & F.col("location_class").isNotNull())
            .distinct())


def location_flags(classes: DataFrame) -> DataFrame:
    """One row per label: ``(location, is_indoor, is_outdoor)``."""
    dim = location_class_dimension(classes)
    return dim.groupBy("location").agg(
        F.max(F.col("location_class") == INDOOR).alias("is_indoor"),
        F.max(F.col("location_class") == OUTDOOR).alias("is_outdoor"))
