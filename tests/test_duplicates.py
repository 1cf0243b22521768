"""Repeated rows: which rows count as equal, and what is moved to compare them. All rows are made up."""

import re

import pytest

from tabpredict.operators.profile import duplicate_counts
from tabpredict.plans.wage import repeat_interviews
from tabpredict.sources.tables import SURVEY_PEOPLE_SCHEMA

SCHEMA = "id long, a double, b double, first string, last string, tags array<string>"


@pytest.fixture(scope="module")
def odd_rows(spark):
    rows = [
        (1, 0.0, 1.0, "x", "y", ["p"]), (1, -0.0, 1.0, "x", "y", ["p"]),  # equal: zeros have no sign
        (2, float("nan"), 1.0, "x", "y", None), (2, float("nan"), 1.0, "x", "y", None),
        (3, None, 1.0, "x", "y", None), (3, 1.0, None, "x", "y", None),
        (4, 1.0, 1.0, None, "x", None), (4, 1.0, 1.0, "x", None, None), (4, 1.0, 1.0, "", "x", None),
        (5, 1.0, 1.0, "xy", "z", None), (5, 1.0, 1.0, "x", "yz", None), (5, 1.0, 1.0, "X", "yz", None), (5, 1.0, 1.0, "x ", "yz", None),
        (6, 1.0, 1.0, "x", "y", [None, "p"]), (6, 1.0, 1.0, "x", "y", ["p", None]), (6, 1.0, 1.0, "x", "y", ["p"]),
        (None, None, None, None, None, None), (None, None, None, None, None, None), (7, 1.0, 1.0, "x", "y", None),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_rows_are_equal_only_if_every_value_is(odd_rows):
    got = duplicate_counts(odd_rows, ["id"], "t").first()
    assert tuple(got) == ("t", 19, 16, 8, 7)
    assert got["distinct_rows"] == odd_rows.distinct().count()


def test_an_empty_table_counts_zero(odd_rows):
    assert tuple(duplicate_counts(odd_rows.where("id > 99"), ["id"], "t").first()) == ("t", 0, 0, 0, 0)


def shuffled_by(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return {name for cols in re.findall(r"hashpartitioning\((.*), \d+\)", plan) for name in re.findall(r"(\w+)#", cols)}


def test_whole_rows_are_not_shuffled_to_count_distinct_ones(odd_rows):
    assert shuffled_by(duplicate_counts(odd_rows.drop("tags"), ["id"], "t")) == {"id", "_row_hash1", "_row_hash2"}


def test_repeated_interviews(spark, tmp_path):
    def person(x, hhid=1, **values):
        return tuple((values | {"x": x, "hhid": hhid}).get(c) for c in SURVEY_PEOPLE_SCHEMA.names)

    rows = [person(5, weight=0.0), person(3, weight=-0.0), person(9, weight=0.0), person(4, weight=1.0),
            person(10, sex=1), person(11, marital=1), person(12, sex=1, marital=1),
            person(20, state="NY"), person(21, state="ny"), person(22, state="NY "), person(23, state=""), person(24),
            person(30, None, age=40), person(31, None, age=40), person(None, None, age=40),
            person(40, age=41), person(40, age=41), person(None, age=42), person(None, age=42)]
    spark.createDataFrame(rows, SURVEY_PEOPLE_SCHEMA).write.parquet(str(tmp_path / "survey_people.parquet"))
    found = repeat_interviews(spark, str(tmp_path))
    assert sorted(tuple(r) for r in found.collect()) == [(5, 3, 1), (9, 3, 1), (31, 30, None)]
    assert shuffled_by(found) == {"hhid", "_row_hash1", "_row_hash2"}
