"""Tables whose days are replaced, files delivered by time and size, and ordered exports. All
rows are made up for these tests."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tidylake import fs
from tidylake.plans import day_tables
from tidylake.plans.lake import new_lake
from tidylake.schemas import WORKS_CLEAN

LINES = "file_path string, line_no int, ingest_ts timestamp, line string"
DAYS = [dt.date(2025, 1, d) for d in (1, 2, 3)]


def landed(spark, version, days=DAYS):
    record = {"title": f"T{version}", "publication_date": "2024-12-01"}
    rows = [("f", i, dt.datetime(2025, 1, d.day, hour, tzinfo=dt.timezone.utc), json.dumps(record | {"id": f"W{i}"}))
            for i, (d, hour) in enumerate((d, h) for d in days for h in (0, 23))]
    return spark.createDataFrame(rows, LINES)


@pytest.fixture
def works_table(spark, request):
    name = f"data_warehouse.days_{abs(hash(request.node.name))}"
    day_tables.create_day_table(spark, name, WORKS_CLEAN, f"{new_lake(spark).root}/works_by_day")
    day_tables.replace_days(spark, name, day_tables.works_by_day(landed(spark, 1)))
    return name


def held(spark, name):
    return sorted((r.ingest_date.day, r.title) for r in spark.table(name).collect())


def files(spark, name):
    return {r.ingest_date.day: r.f for r in spark.table(name).select("ingest_date", F.col("_metadata.file_path").alias("f")).collect()}


def test_a_backfill_replaces_its_days_alone(spark, works_table):
    before = files(spark, works_table)
    for _ in range(2):
        day_tables.backfill_works(spark, landed(spark, 2), works_table, DAYS[1], DAYS[1])
        assert held(spark, works_table) == [(1, "T1")] * 2 + [(2, "T2")] * 2 + [(3, "T1")] * 2
    after = files(spark, works_table)
    assert {d for d in after if after[d] != before[d]} == {2}
    day_tables.backfill_works(spark, landed(spark, 3, DAYS[:1]), works_table, DAYS[0], DAYS[1])
    assert held(spark, works_table) == [(1, "T3")] * 2 + [(3, "T1")] * 2  # day 2 has no lines any more


def test_a_failed_backfill_changes_nothing(spark, works_table):
    broken = landed(spark, 2).withColumn("line", F.when(F.col("line_no") > 2, F.raise_error(F.lit("broken"))).otherwise(F.col("line")))
    with pytest.raises(Exception, match="broken"):
        day_tables.backfill_works(spark, broken, works_table, DAYS[0], DAYS[2])
    assert held(spark, works_table) == [(d, "T1") for d in (1, 1, 2, 2, 3, 3)]
