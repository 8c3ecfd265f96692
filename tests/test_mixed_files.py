"""Files that differ: crossing deliveries with other headers, and tables whose files hold a
column under different types. All rows are made up for these tests."""

from __future__ import annotations

import gzip

import pytest

from tidylake import fs
from tidylake.plans import catalog
from tidylake.plans.lake import new_lake


@pytest.mark.parametrize("keys", [[], ["year"], ["year", "kind"]])
def test_number_and_text_in_one_column(spark, keys):
    folder, name = f"{new_lake(spark).root}/mixed", f"data_warehouse.mixed_{len(keys)}"

    def add(sql):
        spark.sql(sql).write.mode("append").partitionBy(*keys).parquet(folder)

    add("SELECT id, cast(id AS int) AS code, 2001 AS year, 'a b' AS kind FROM range(3)")
    catalog.register_table(spark, name, folder, partitioned=bool(keys))
    add("SELECT id, 'x' AS code, 1.5 AS rate, 2001 AS year, 'a b' AS kind FROM range(3, 5)")
    add("SELECT id, 'y' AS code, 2002 AS year, 'c' AS kind FROM range(5, 6)")
    files = fs.relative_files(spark, folder)
    changes = {tuple(r) for r in catalog.sync_table_schema(spark, name).collect()}
    assert changes == {("code", "type_changed", "int", "string"), ("rate", "added", None, "decimal(2,1)")}

    def rows():
        return sorted((r.id, r.code, r.rate and float(r.rate), r.year, r.kind) for r in spark.table(name).collect())

    want = [(0, "0", None, 2001, "a b"), (1, "1", None, 2001, "a b"), (2, "2", None, 2001, "a b"),
            (3, "x", 1.5, 2001, "a b"), (4, "x", 1.5, 2001, "a b"), (5, "y", None, 2002, "c")]
    assert rows() == want
    assert [c.name for c in spark.catalog.listColumns(name) if c.isPartition] == keys
    copies = fs.relative_files(spark, f"{folder}_retyped")
    assert catalog.sync_table_schema(spark, name).count() == 0 and rows() == want
    assert fs.relative_files(spark, f"{folder}_retyped") == copies and fs.relative_files(spark, folder) == files
    add("SELECT id, cast(id AS int) AS code, 2001 AS year, 'a b' AS kind FROM range(6, 7)")
    assert catalog.sync_table_schema(spark, name).count() == 0
    assert rows() == sorted([*want, (6, "6", None, 2001, "a b")])
