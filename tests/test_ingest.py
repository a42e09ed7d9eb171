"""Ingest of delivered CSV lines, checked against Python's csv module."""

from __future__ import annotations

import csv
import datetime
import os

import pytest

from conftest import assert_same_rows, data_root, spark_rows
from lunacohort.sources.incident_lines import accepted_incidents, csv_fields, rejected_lines
from lunacohort.sources.tables import CRIME_REPORT_COLUMNS, read_table

INTS = {"incident_id", "ward", "community_area", "x_coordinate", "y_coordinate", "year"}
FLOATS = {"latitude", "longitude"}


def _int(text):
    try:
        return int(text) if text.strip() == text else None
    except ValueError:
        return None


def _typed(name, value):
    if value == "":
        return None
    if name in INTS:
        return _int(value)
    if name in FLOATS:
        try:
            return float(value)
        except ValueError:
            return None
    if name in ("arrest", "domestic"):
        return value.lower() == "true"
    if name == "updated_on":
        try:
            return datetime.datetime.strptime(value, "%m/%d/%Y %I:%M:%S %p")
        except ValueError:
            return None
    return value


def brute_force(rows):
    """Reason (None when accepted) and typed fields of each line, by Python's csv module."""
    out = []
    for file_name, line_no, line in rows:
        text = line[:-1] if line.endswith("\r") else line
        try:
            fields = next(csv.reader([text], strict=True)) if text else [""]
            good = True
        except csv.Error:
            fields, good = text.split(","), False
        if not any(ord(c) > 32 for c in text):
            reason = "blank"
        elif fields and fields[0].lower() == "id":
            reason = "header"
        elif not good or len(fields) != 22:
            reason = "field_count"
        elif (_int(fields[0]) is None or fields[8].lower() not in ("true", "false")
              or fields[9].lower() not in ("true", "false")):
            reason = "bad_value"
        else:
            reason = None
        typed = ([_typed(n, v) for n, v in zip(CRIME_REPORT_COLUMNS, fields)]
                 if reason is None else None)
        out.append((file_name, line_no, line, reason, typed))
    return out


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_csv_ingest_matches_csv_module(spark, scale):
    import pandas as pd
    data_dir = os.path.join(data_root(), scale)
    lines = read_table(spark, data_dir, "crime_report_lines")
    expected = brute_force([tuple(r) for r in lines.collect()])
    accepted = spark_rows(accepted_incidents(lines))
    exp_acc = pd.DataFrame.from_records(
        [(f, n, *t) for f, n, _, r, t in expected if r is None],
        columns=["file_name", "line_no", *CRIME_REPORT_COLUMNS])
    assert_same_rows(accepted, exp_acc)
    rejected = spark_rows(rejected_lines(lines))
    exp_rej = pd.DataFrame.from_records(
        [(f, n, line, r) for f, n, line, r, _ in expected if r is not None],
        columns=["file_name", "line_no", "line", "reason"])
    assert_same_rows(rejected, exp_rej)


def test_quoting_cases(spark):
    # Made-up lines for the test: a quoted comma, doubled quotes, an unclosed quote.
    good = ('1,AB1,01/02/2003 04:05:06 PM,001XX A ST,0486,BATTERY,"SIMPLE, X",'
            '"TRANSIT ""EL"" PLATFORM",TRUE,false,0111,001,1,2,08B,1,2,2003,'
            '01/03/2003 01:00:00 AM,41.1,-87.1,"(41.1, -87.1)"\r')
    rows = [("f.csv", 1, good), ("f.csv", 2, good.replace('"SIMPLE, X"', '"SIMPLE, X')),
            ("f.csv", 3, "   "), ("f.csv", 4, "id,x"), ("f.csv", 5, good.replace("TRUE", "yes"))]
    df = spark.createDataFrame(rows, "file_name string, line_no int, line string")
    acc = accepted_incidents(df).collect()
    assert len(acc) == 1
    assert acc[0]["description"] == "SIMPLE, X"
    assert acc[0]["location_description"] == 'TRANSIT "EL" PLATFORM'
    assert acc[0]["arrest"] is True and acc[0]["location"] == "(41.1, -87.1)"
    assert acc[0]["updated_on"] == datetime.datetime(2003, 1, 3, 1, 0, 0)
    reasons = {r["line_no"]: r["reason"] for r in rejected_lines(df).collect()}
    assert reasons == {2: "field_count", 3: "blank", 4: "header", 5: "bad_value"}


def test_delivered_files_read_back_as_lines(spark, odd):
    import tempfile
    from lunacohort.sources.delivered_files import read_delivered_lines
    lines = read_table(spark, odd, "crime_report_lines").collect()
    folder = tempfile.mkdtemp(prefix="run-files-")
    by_file = {}
    for r in lines:
        by_file.setdefault(r["file_name"], []).append((r["line_no"], r["line"]))
    for name, rows in by_file.items():
        rows.sort()
        assert [n for n, _ in rows] == list(range(1, len(rows) + 1))
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as fh:
            fh.write("".join(text + "\n" for _, text in rows))
    got = sorted(map(tuple, read_delivered_lines(spark, folder).collect()))
    assert got == sorted((r["file_name"], r["line_no"], r["line"]) for r in lines)


def test_large_and_oddly_named_files(spark):
    """Lines keep their numbers when tasks share a file, and any name counts."""
    import random
    import tempfile
    from lunacohort.sources.delivered_files import read_delivered_lines
    pick, folder, expected = random.Random(1), tempfile.mkdtemp(prefix="run-files-"), []
    for name, n in (("big file+100%.txt", 4000), ("no_ending", 3), ("empty.csv", 0), ("a=b.csv", 1)):
        lines = [pick.choice(["", "\r", "x,y\r", "word " * pick.randrange(30)]) for _ in range(n)]
        lines[-1:] = ["last"] * bool(n)
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as fh:
            fh.write("\n".join(lines))
        expected += [(name, i, line) for i, line in enumerate(lines, 1)]
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    try:
        lines = read_delivered_lines(spark, folder)
        assert sorted(map(tuple, lines.collect())) == sorted(expected)
        assert spark.read.text(folder).rdd.getNumPartitions() > 10
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_tokens_before_extra_carriage_returns(spark):
    from lunacohort.sources.incident_lines import split_lines
    lines = {"a,,\r\r": ["a", "", "\r"], "a,,\r": ["a"], ",,\r": [], ",\n": ["", "\n"], "": [""]}
    frame = spark.createDataFrame([(x,) for x in lines], "line string")
    assert {r["line"]: r["tokens"] for r in split_lines(frame).collect()} == lines


def test_quotes_inside_plain_fields_and_odd_numbers(spark):
    lines = ['5" PIPE,6" WALL,,"a ""b"", c"', ',x,"",y"z"', '"one, two",3"']
    frame = csv_fields(spark.createDataFrame([(x,) for x in lines], "line string"))
    assert [r["fields"] for r in frame.collect()] == list(csv.reader(lines))
    fields = ["7", *[""] * 7, "true", "false", *[""] * 9, "41.1d", "-87.5", ""]
    row = accepted_incidents(spark.createDataFrame([("f", 1, ",".join(fields))], "file_name string, line_no int, line string")).first()
    assert (row["incident_id"], row["latitude"], row["longitude"]) == (7, None, -87.5)
