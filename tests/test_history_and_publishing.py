"""Histories built batch by batch, deliveries published after a check, and the warehouse
model. Rows that are not from the test tables are made up for these tests."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.compare import rows
from tidylake.operators.crossings import compare_editions
from tidylake.operators.history import extend_history, read_history, works_as_of
from tidylake.operators.works import kept_lines
from tidylake.plans import publishing, star, works
from tidylake.plans.audit import read_audit
from tidylake.plans.lake import new_lake
from tidylake.schemas import CROSSINGS_RAW, WORKS_CLEAN_COLUMNS
from tidylake.sources.tables import work_lines


def test_history_is_the_same_for_any_split(spark, sf001):
    whole = works.works_history(spark, sf001).collect()
    table, kept = new_lake(spark).state("works_history"), kept_lines(work_lines(spark, sf001))
    bounds = ["2000-01-01", "2025-02-10", "2025-02-11", "2025-05-01", "2030-01-01"]
    for since, until in zip(bounds, bounds[1:]):
        batch = kept.where((F.col("ingest_ts") >= F.lit(since).cast("timestamp")) & (F.col("ingest_ts") < F.lit(until).cast("timestamp")))
        extend_history(spark, table, batch)
        extend_history(spark, table, batch)  # again, which changes nothing
    history = read_history(spark, table)
    assert rows(history.collect()) == rows(whole)
    now = works.merge_works_current(spark, sf001).where("work_id is not null").select(*WORKS_CLEAN_COLUMNS)
    assert rows(works_as_of(history, "2030-01-01").collect()) == rows(now.collect())
    early = works.ops.works_current(work_lines(spark, sf001).where("ingest_ts <= timestamp'2025-02-11 00:00:00'"))
    assert rows(works_as_of(history, "2025-02-11").collect()) == rows(early.where("work_id is not null").select(*WORKS_CLEAN_COLUMNS).collect())


def deliveries(spark, good, bad):
    lines = [(i, "Alder", "North", 1, "US-Canada", "01/2020" if i < good else "", "Trucks", str(i), 1.0, 2.0, "P") for i in range(good + bad)]
    return spark.createDataFrame(lines, CROSSINGS_RAW)


def test_only_checked_deliveries_are_published(spark):
    lake, name = new_lake(spark), "data_warehouse.checked_probe"

    def publish(good, bad):
        done = publishing.publish_crossings(spark, deliveries(spark, good, bad), lake, name, "made-up")
        return tuple(done), spark.table(name).count() if spark.catalog.tableExists(name) else 0

    assert publish(0, 5) == ((5, 0, False), 0)
    assert publish(0, 0) == ((0, 0, False), 0)
    assert publish(80, 20) == ((100, 80, True), 80)
    assert publish(75, 25) == ((100, 75, False), 80)
    assert publish(76, 24) == ((100, 76, True), 76)
    assert publish(73, 27) == ((100, 73, True), 73)  # against the last published, not the best
    assert read_audit(spark, lake.audit).count() == 6


def test_editions_compared_both_ways(spark, sf001):
    from tidylake.plans.crossings import cleaned
    clean = cleaned(spark, sf001)
    old, new = clean.where("line_no % 5 != 0"), clean.where("line_no % 3 != 1")
    assert compare_editions(clean, clean).isEmpty()
    other = {"added": "withdrawn", "withdrawn": "added", "revised": "revised"}
    there = {(*r[:4], other[r.change], r.new_value, r.old_value) for r in compare_editions(old, new).collect()}
    assert there and there == {tuple(r) for r in compare_editions(new, old).collect()}


def test_star_keys_last(spark):
    made = [(1, "Alder", None, "B", "T", 5, 1.0, 9.0), (2, "Alder", None, "B", "T", 5, float("nan"), 8.0), (3, "Alder", None, "B", None, 6, float("nan"), None),
            (4, None, "Alder", "B", "T", None, None, None), (5, "Alder", "null", "B", "null", 1, 2.0, 2.0)]
    schema = "line_no long, port_name string, state string, border string, measure string, port_code int, latitude double, longitude double"
    table = spark.createDataFrame(made, schema).withColumns({"date": F.lit("2020-01-01").cast("date"), "value": F.lit(3)})
    some = {r.line_no: r for r in star.build_star(spark, table.where("line_no < 4"), new_lake(spark)).collect()}
    every = {r.line_no: r for r in star.build_star(spark, table, new_lake(spark)).collect()}
    assert len(some) == 3 and len(every) == 5
    assert all((some[i].port_key, some[i].measure_key) == (every[i].port_key, every[i].measure_key) for i in some)
    assert every[1].port_key == every[3].port_key and len({r.port_key for r in every.values()}) == 3
    assert every[1].measure_key == every[4].measure_key and len({r.measure_key for r in every.values()}) == 3
    assert (every[1].port_code, every[1].latitude, every[1].longitude) == (5, 1.0, 8.0) and every[4].latitude is None
