"""Hand-worked rows with nulls, bad dates, odd counts and odd nesting."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from tidylake.operators import crossings as ops
from tidylake.operators.cleaning import clean_crossings, crossings_quarantine, flatten_works
from tidylake.schemas import CROSSINGS_RAW

# Made-up crossing rows: (port, state, border, date, measure, value).
CROSSING_ROWS = [
    ("Alder", "North", "US-Canada", "03/2019", "Vehicles", "2"),
    ("Birch", "North", "US-Canada", "April 2019", "Vehicles", "3"),
    ("Cedar", "South", "US-Mexico", "2019-03-15", "Pedestrians", "12.7"),
    ("Cedar", "South", "US-Mexico", "01/2020", "Vehicles", "2000000000"),
    ("Cedar", "South", "US-Mexico", "02/2020", "Vehicles", "2000000000"),
    ("Dune", "South", "US-Mexico", "01/2020", "Vehicles", "n/a"),
    ("Alder", "East", None, "01/2020", "Vehicles", "5"),
    (None, "North", "US-Canada", "03/2019", "Vehicles", "1"),
    ("Alder", "North", "US-Canada", None, "Vehicles", "1"),
    ("Alder", "North", "US-Canada", "03/2019", "Vehicles", None),
    ("Alder", "North", "US-Canada", "Mar 2019", "Vehicles", "1"),
    ("Alder", "North", "US-Canada", "2019-02-30", "Vehicles", "1"),
    ("Alder", "North", "US-Canada", "", "Vehicles", "1"),
    ("Alder", "North", "US-Canada", " 03/2019 ", "Vehicles", "1"),
    ("Elm", "West", "US-Canada", "May 2019", "Vehicles", " 7 "),
    ("Elm", "West", "US-Canada", "3/2019", "Vehicles", "1"),
    ("Elm", "West", "US-Canada", "01/01/2019 12:00:00 AM", "Vehicles", "1"),
    ("Elm", "West", "US-Canada", "2019-06-01", "Vehicles", "1,234"),
    ("Elm", "West", "US-Canada", "2019-07-01", "Vehicles", "99999999999"),
    ("Elm", "West", "US-Canada", "2019-08-01", "Vehicles", "-4"),
]


def _raw(spark, rows):
    full = [(i + 1, p, s, 1, b, d, m, v, 1.0, 2.0, "POINT (2 1)")
            for i, (p, s, b, d, m, v) in enumerate(rows)]
    return spark.createDataFrame(full, CROSSINGS_RAW)


def test_cleaning_rules(spark):
    clean = clean_crossings(_raw(spark, CROSSING_ROWS))
    got = {r.line_no: (str(r.date), r.value) for r in clean.collect()}
    assert got == {1: ("2019-03-01", 2), 2: ("2019-04-01", 3), 3: ("2019-03-15", 12),
                   4: ("2020-01-01", 2000000000), 5: ("2020-02-01", 2000000000),
                   6: ("2020-01-01", None), 7: ("2020-01-01", 5), 15: ("2019-05-01", 7),
                   18: ("2019-06-01", None), 19: ("2019-07-01", None), 20: ("2019-08-01", -4)}
    assert "point" not in clean.columns


def test_quarantine_reasons(spark):
    q = {r.line_no: r.reason for r in crossings_quarantine(_raw(spark, CROSSING_ROWS)).collect()}
    assert q == {8: "missing_port_name", 9: "missing_date", 10: "missing_value",
                 11: "bad_date", 12: "bad_date", 13: "missing_date", 14: "bad_date",
                 16: "bad_date", 17: "bad_date"}


def test_reports_on_edge_rows(spark):
    clean = clean_crossings(_raw(spark, CROSSING_ROWS[:12]))
    assert [tuple(r) for r in ops.yearly_totals(clean).collect()] == [
        (2019, 17), (2020, 4000000005)]
    assert [tuple(r) for r in ops.busiest_ports(clean).collect()] == [
        ("Cedar", "South", 4000000012), ("Alder", "East", 5), ("Birch", "North", 3),
        ("Alder", "North", 2), ("Dune", "South", None)]
    assert [tuple(r) for r in ops.yearly_by_border(clean).collect()] == [
        (2019, "US-Canada", 5, 2, 3.0), (2019, "US-Mexico", 12, 1, 12.0),
        (2020, "US-Mexico", 4000000000, 2, 2000000000.0), (2020, None, 5, 1, 5.0)]
    assert [tuple(r) for r in ops.crossings_summary(clean).collect()] == [
        ("South", "US-Mexico", "Vehicles", 4000000000),
        ("South", "US-Mexico", "Pedestrians", 12),
        ("East", None, "Vehicles", 5), ("North", "US-Canada", "Vehicles", 5)]


def _work(authorships, **extra):
    rec = {"id": "W1", "title": "T", "publication_date": "2025-01-02",
           "authorships": authorships, "open_access": {"is_oa": True, "oa_status": "gold"},
           "cited_by_count": 3}
    rec.update(extra)
    return json.dumps(rec)


def _au(name, insts):
    return {"author": None if name is None else {"id": "A" + str(name), "display_name": name},
            "institutions": None if insts is None else
            [{"display_name": i, "country_code": "C"} for i in insts]}


def test_flatten_name_rules(spark):
    # Made-up work records covering the joining rules for names.
    lines = [
        _work([_au("Ann", ["X", "Y"]), _au("Bo", ["Y", "Z"])]),
        _work([]),
        _work(None),
        _work([_au("Ann", ["X"]), _au("Bo", None)]),
        _work([_au(None, ["X"]), _au("Bo", [])]),
        _work([_au("Ann", ["X"]), _au("Ann", [None])]),
    ]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    got = [(r.author_names, r.institution_names) for r in flatten_works(df).collect()]
    assert got == [("Ann, Bo", "X; Y; Z"), ("", ""), (None, None), ("Ann, Bo", None),
                   ("Bo", "X"), ("Ann, Ann", "X")]


def test_flatten_record_rules(spark):
    # Made-up lines: a cut-off line, missing fields, bad dates, a huge count.
    lines = [
        _work([], open_access=None),
        _work([], title=""),
        _work([], title=None),
        _work([], publication_date=None),
        _work([], publication_date="2025-02-30"),
        _work([], publication_date="2025-2-3"),
        '{"id": "W9", "title": "cut', "[1, 2]",
        _work([], cited_by_count=99999999999),
    ]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    rows = flatten_works(df).collect()
    assert [(r.title, r.is_open_access, r.cited_by_count) for r in rows] == [
        ("T", None, 3), ("", True, 3), ("T", True, None)]


def test_flatten_empty_institutions_batch(spark):
    # Every institution list empty: the declared schema still resolves the fields.
    df = spark.createDataFrame([(_work([_au("Ann", [])]),)], "line string")
    assert [tuple(r) for r in flatten_works(df).select(
        "author_names", "institution_names").collect()] == [("Ann", "")]
    assert flatten_works(df).where(F.col("work_id") == "W1").count() == 1


def _top_brute_force(rows, k):
    distinct = sorted(set(rows), key=lambda r: (
        r[1] is None, -(r[1] or 0), r[0] is None, r[0] or "", r[2] is None, r[2] or "",
        r[3] is None, r[3] or ""))
    return distinct[:k]


def test_top_cited_bound_keeps_exact_result(spark):
    from tidylake.operators.works import top_cited
    # Made-up cleaned rows: repeats, ties on the count, NULL counts and names.
    rows = [(f"T{i % 7}", i % 5 if i % 11 else None, f"A{i % 3}" if i % 4 else None, "I")
            for i in range(60)]
    df = spark.createDataFrame(rows, "title string, cited_by_count int, author_names string, "
                                     "institution_names string")
    for k in (1, 3, 5, 20):
        for bound in (True, False):
            got = [tuple(r) for r in top_cited(df, k, bound).collect()]
            assert got == _top_brute_force(rows, k)


def test_column_operators(spark):
    from tidylake.operators import columns as ops_c
    df = spark.createDataFrame([(1, "a", None)], "`Port Name` int, Point string, x string")
    assert ops_c.select_quoted(df, ["port name"]).columns == ["Port Name"]
    assert ops_c.drop_if_present(df, "point").columns == ["Port Name", "Point", "x"]
    assert ops_c.drop_if_present(df, "Point").columns == ["Port Name", "x"]
    assert ops_c.require_columns(df, ["x"]).count() == 0
    nested = spark.createDataFrame([((1, None),), (None,)], "s struct<a:int,b:string>")
    assert [tuple(r) for r in ops_c.extract_fields(nested, {"a": "s.a"}).select("a").collect()] \
        == [(1,), (None,)]
    assert ops_c.project_rename(df, {"x": "y", "Point": "p"}).columns == ["y", "p"]
    enc = spark.createDataFrame([(None, 2)], "a int, b int").select(
        ops_c.encode_json(F.struct("a", "b")).alias("j")).first().j
    assert json.loads(enc) == {"a": None, "b": 2}
