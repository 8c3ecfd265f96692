"""Text that only looks like a record or a date, made up for these tests."""

from __future__ import annotations

import pytest

from tidylake.functions.dates import parse_month_or_day
from tidylake.functions.nested import is_json, is_json_object

TEXTS = {
    '{"a": 1}': (True, True), ' {"a": [1, {"b": null}]} ': (True, True), "{}": (True, True),
    '{"a": 1} junk': (False, False), '{"a": 1}{"a": 2}': (False, False), '{"a": 1}, {"a": 2}': (False, False),
    '{"a": 1}]': (False, False), "{'a': 1}": (False, False), '{"a": 1': (False, False), "": (False, False),
    '{"a":1},"end"]': (False, False), '{"a":1},"0"]': (False, False),
    "[]": (True, False), "[1, 2]": (True, False), '"{x"': (True, False), "3": (True, False), None: (False, False),
}


def test_only_whole_json_values_pass(spark):
    df = spark.createDataFrame([(t,) for t in TEXTS], "t string").select("t", is_json("t"), is_json_object("t"))
    assert {r[0]: (r[1], r[2]) for r in df.collect()} == TEXTS


def test_dates_with_a_line_feed_are_not_dates(spark):
    made = ["03/2019\n", "March 2019\n", "2019-03-01\n", "03/2019", "March 2019", "2019-03-01"]
    df = spark.createDataFrame([(t,) for t in made], "t string").where(parse_month_or_day("t").isNotNull())
    assert {r.t for r in df.collect()} == set(made[3:])
