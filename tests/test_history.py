"""The history gives back the incident table of any moment."""

from __future__ import annotations

import datetime

from lunacohort.operators.current import latest_version
from lunacohort.plans import history
from lunacohort.sources.tables import read_table


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_table_as_of_several_moments(spark, sf0001, odd):
    for folder in (sf0001, odd):
        reports = read_table(spark, folder, "crime_reports").cache()
        found = history.incident_history(spark, folder).cache()
        assert found.count() == reports.select("incident_id", "updated_on").distinct().count()
        assert rows(found.where("is_current").drop("version_no", "valid_to", "is_current")) == rows(latest_version(reports))
        times = sorted(r[0] for r in reports.select("updated_on").distinct().collect())
        for moment in (times[0], times[len(times) // 2], times[-1], times[0] - datetime.timedelta(1)):
            known = latest_version(reports.where(reports.updated_on <= moment))
            assert rows(history.incidents_as_of(found, moment)) == rows(known)
