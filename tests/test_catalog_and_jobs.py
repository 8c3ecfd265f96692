"""Catalog calls, run auditing and the refresh, on folders the tests write."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidylake import fs
from tidylake.plans import catalog, jobs
from tidylake.plans.audit import read_audit
from tidylake.plans.lake import new_lake


def test_schema_sync_adds_then_settles(spark):
    lake = new_lake(spark)
    path = f"{lake.root}/t"
    spark.range(5).withColumn("a", F.lit("x")).write.parquet(path)
    catalog.register_table(spark, "data_warehouse.sync_probe", path)
    spark.range(5, 8).withColumn("a", F.lit("y")).withColumn("b", F.lit(1.5)) \
        .write.mode("append").parquet(path)
    changes = [tuple(r) for r in catalog.sync_table_schema(
        spark, "data_warehouse.sync_probe").collect()]
    assert changes == [("b", "added", None, "double")]
    assert spark.table("data_warehouse.sync_probe").count() == 8
    assert catalog.sync_table_schema(spark, "data_warehouse.sync_probe").count() == 0


def test_deprecate_and_restore(spark):
    lake = new_lake(spark)
    path = f"{lake.root}/gone"
    spark.range(3).write.parquet(path)
    catalog.register_table(spark, "data_warehouse.gone_probe", path)
    backup = f"{lake.root}/backup"
    assert fs.rename(spark, path, backup)
    rows = catalog.deprecate_missing_tables(spark, tables=["gone_probe"]).collect()
    assert [tuple(r) for r in rows] == [("gone_probe", "deprecated")]
    assert catalog.deprecate_missing_tables(spark, tables=["gone_probe"]).collect() == rows
    assert spark.catalog.tableExists("data_warehouse.gone_probe")
    assert fs.rename(spark, backup, path)
    rows = catalog.deprecate_missing_tables(spark, tables=["gone_probe"]).collect()
    assert [tuple(r) for r in rows] == [("gone_probe", "active")]


def test_partitions_found_after_a_new_year(spark):
    lake = new_lake(spark)
    df = spark.createDataFrame([(1, dt.date(2001, 1, 1)), (2, dt.date(2002, 5, 1))],
                               "line_no long, date date")
    name = "data_warehouse.year_probe"
    jobs.write_by_year(spark, df, lake.crossings_by_year, name)
    before = {r[0] for r in catalog.discover_partitions(spark, name).collect()}
    assert before == {"year=2001", "year=2002"}
    spark.createDataFrame([(3, dt.date(2003, 1, 1))], "line_no long, date date") \
        .write.parquet(f"{lake.crossings_by_year}/year=2003")
    after = {r[0] for r in catalog.discover_partitions(spark, name).collect()}
    assert after == before | {"year=2003"}
    assert {r[0] for r in catalog.discover_partitions(spark, name).collect()} == after


def test_failed_cleaning_is_audited(spark):
    lake = new_lake(spark)
    raw = spark.createDataFrame([(1, "A", "S", 1, "B", "01/2020", "M", "5", 1.0, 2.0, "P")],
                                "line_no long, port_name string, state string, port_code int, "
                                "border string, date string, measure string, value string, "
                                "latitude double, longitude double, point string")
    # Made-up failure: ANSI mode raises on the division while the job writes.
    broken = raw.withColumn("port_code", (F.col("port_code") / F.lit(0)).cast("int"))
    with pytest.raises(Exception):
        jobs.run_clean_crossings(spark, broken, lake, "made-up-source", register=False)
    jobs.run_clean_crossings(spark, raw, lake, "made-up-source", register=False)
    records = sorted(read_audit(spark, lake.audit).collect(), key=lambda r: r.status)
    assert [(r.status, r.records_cleaned) for r in records] == [("FAILED", None), ("SUCCESS", 1)]
    assert all(r.run_timestamp.endswith("Z") and r.records_processed == 1 for r in records)


def test_sync_reports_every_kind_of_change_and_keeps_partitions(spark, tmp_path):
    from tidylake.plans import catalog

    path, name = str(tmp_path / "counts"), "data_warehouse.sync_partitioned"
    spark.sql("SELECT 1 AS a, 2 AS b, 2020 AS year").write.partitionBy("year").parquet(path)
    catalog.register_table(spark, name, path, partitioned=True)
    (spark.sql("SELECT 'x' AS a, 3 AS c, explode(array(2020, 2021)) AS year")
     .write.mode("overwrite").partitionBy("year").parquet(path))
    changes = {tuple(r) for r in catalog.sync_table_schema(spark, name).collect()}
    assert changes == {("a", "type_changed", "int", "string"), ("b", "removed", "int", None),
                       ("c", "added", None, "int")}
    listed = {r.partition for r in catalog.discover_partitions(spark, name).collect()}
    assert listed == {"year=2020", "year=2021"}
    assert spark.table(name).count() == 2
    assert catalog.sync_table_schema(spark, name).count() == 0
