"""Compaction of landed files keeps every line."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidylake.plans import catalog, day_tables
from tidylake.plans.lake import new_lake

NAME = "data_warehouse.compaction_probe"


def lines(spark):
    return sorted((str(r.ingest_date), r.line) for r in spark.table(NAME).collect())


def files(spark, day):
    return [f for f in spark.table(NAME).where(F.col("ingest_date") == F.lit(day).cast("date")).select("_metadata.file_path").distinct().collect()]


def test_lines_that_land_during_a_compaction_stay(spark, monkeypatch):
    # Lines made up for this test.
    day_tables.create_day_table(spark, NAME, StructType().add("line", "string"), new_lake(spark).landing, "text")

    def land(rows):
        spark.createDataFrame([(t, dt.date(2025, 6, d)) for t, d in rows], "line string, ingest_date date").coalesce(1).write.insertInto(NAME)

    for i in range(3):
        land([(f"{i}", 1), ("", 1), ("same", 1), (f"{i}", 2), ("same", 2)])
    land([("alone", 3)])
    before, switch, seen = lines(spark), catalog.point_partition, []

    def late(session, name, partition, location):
        seen.append(lines(spark))  # readers see the old or the new files of each day
        if partition.endswith("01"):
            land([("late", 1)])
        switch(session, name, partition, location)

    monkeypatch.setattr(catalog, "point_partition", late)
    assert day_tables.compact_days(spark, NAME) == ["2025-06-01", "2025-06-02"]
    monkeypatch.undo()
    assert len(seen) == 2 and seen[0] == before and [x for x in seen[1] if x[1] != "late"] == before
    assert lines(spark) == sorted([*before, ("2025-06-01", "late")])
    assert len(files(spark, "2025-06-02")) == 1 and len(files(spark, "2025-06-01")) == 2
    land([("later", 2)])
    assert ("2025-06-02", "later") in lines(spark)
    assert day_tables.compact_days(spark, NAME) == ["2025-06-01", "2025-06-02"] and day_tables.compact_days(spark, NAME) == []
    assert len(lines(spark)) == len(before) + 2


def test_a_large_day_is_several_files(spark):
    name = "data_warehouse.compaction_large"
    day_tables.create_day_table(spark, name, StructType().add("line", "string"), new_lake(spark).landing, "text")
    rows = spark.range(0, 5000, 1, 12).select(F.repeat("id", 20).alias("line"), F.lit("2025-06-01").cast("date").alias("ingest_date"))
    rows.write.insertInto(name)
    before = sorted(r.line for r in spark.table(name).collect())
    assert day_tables.compact_days(spark, name, target_bytes=100_000) == ["2025-06-01"]
    assert sorted(r.line for r in spark.table(name).collect()) == before
    assert 2 <= len(spark.table(name).inputFiles()) <= 5
