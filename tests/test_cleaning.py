"""Cleaning rules of the customer sources on hand-built rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from creditmart.functions.text import parse_years_months, strip_one_trailing
from creditmart.operators.cleaning import cast_all_except
from creditmart.operators.features import attributes_rejects, silver_attributes
from creditmart.sources.schemas import ATTRIBUTES_SCHEMA


def test_one_trailing_underscore_goes(spark):
    df = spark.createDataFrame([("52000_",), ("__10000__",), ("35",), (None,)], "v string")
    got = [r[0] for r in df.select(strip_one_trailing(F.col("v"))).collect()]
    assert got == ["52000", "__10000_", "35", None]
    as_double = [r[0] for r in df.select(strip_one_trailing(F.col("v")).try_cast("double")).collect()]
    assert as_double == [52000.0, None, 35.0, None]


def test_credit_history_age(spark):
    df = spark.createDataFrame([("22 Years and 6 Months",), ("1 Year and 2 Months",), (None,), ("unknown",)], "v string")
    assert [r[0] for r in df.select(parse_years_months(F.col("v"))).collect()] == [22.5, None, None, None]


def test_age_bounds_and_occupation(spark):
    # Invented demographic rows: names and SSNs are made up for the test.
    day = dt.date(2023, 1, 1)
    ages = ["0", "122", "35_", "-1", "123", None, "abc", "122.0"]
    rows = [(f"CUS_{i}", "Ann Example", a, "900-00-0000", "Engineer", day) for i, a in enumerate(ages)]
    rows += [("CUS_x", None, "30", "900-00-0001", "_______", day), ("CUS_y", None, "30", "900-00-0002", None, day)]
    df = spark.createDataFrame(rows, ATTRIBUTES_SCHEMA)
    kept = {r["Customer_ID"]: r["Age"] for r in silver_attributes(df).collect()}
    assert kept == {"CUS_0": 0.0, "CUS_1": 122.0, "CUS_2": 35.0, "CUS_7": 122.0}
    reasons = {r["Customer_ID"]: r["reject_reason"] for r in attributes_rejects(df).collect()}
    assert reasons["CUS_x"] == reasons["CUS_y"] == "occupation_placeholder"
    assert reasons["CUS_3"] == reasons["CUS_5"] == reasons["CUS_6"] == "age_out_of_range"
    assert len(kept) + len(reasons) == df.count()


def test_text_with_a_type_suffix_is_no_number(spark):
    values = ["35d", "35f", " 35 ", "1e3", "-.5", "0x10", "NaN", ""]
    df = spark.createDataFrame([(v, "35d", 1.5) for v in values], "income string, name string, debt double")
    rows = cast_all_except(df, "double", ["name"]).collect()
    assert [r["income"] for r in rows] == [None, None, 35.0, 1000.0, -0.5, None, None, None]
    assert {(r["name"], r["debt"]) for r in rows} == {("35d", 1.5)}
