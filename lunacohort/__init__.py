"""Cohort analytics of incident reports against a lunar-phase calendar, on Spark.

The library reads an incident table and an event calendar, keeps the current
version of every incident, splits incidents into cohorts (on or near an event
date, indoor or outdoor, by weekday) and computes category shares, daily
means, deviations and confidence intervals, plus ingest, profiling,
statistics and streaming jobs around them. Every job is a lazy Spark
DataFrame built from built-in expressions.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
