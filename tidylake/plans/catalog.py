"""External tables in the session catalog over the lake's Parquet folders.

Tables do not own their files: dropping one keeps the folder. Because a table's
schema is fixed when it is created, a schema change in the folder is handled by
re-creating the definition (the files stay where they are).
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tidylake import fs
from tidylake.plans import evolution
from tidylake.plans.lake import DATABASE

#: Property of a table whose files are partly read from retyped copies: the original folder.
FOLDER = "files_folder"


def _split(name: str) -> tuple[str, str]:
    db, _, table = name.rpartition(".")
    return (db or DATABASE), table


def _quote(name: str) -> str:
    db, table = _split(name)
    return f"`{db}`.`{table}`"


def table_location(spark: SparkSession, name: str) -> str | None:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {_quote(name)}").collect()
    for r in rows:
        if r["col_name"] == "Location":
            return r["data_type"]
    return None


def table_exists(spark: SparkSession, name: str) -> bool:
    db, table = _split(name)
    return spark.catalog.tableExists(f"{db}.{table}")


def _bare_view(spark: SparkSession, name: str) -> None:
    # The bare name resolves through a view that re-reads the catalog on each use.
    db, table = _split(name)
    spark.sql(f"CREATE OR REPLACE TEMP VIEW `{table}` AS SELECT * FROM `{db}`.`{table}`")


def register_table(spark: SparkSession, name: str, path: str,
                   partitioned: bool = False) -> None:
    """Create (or re-point) an external Parquet table over ``path``.

    The schema is read from the files. An existing definition with another
    location or schema is dropped first; its files are kept. A partitioned table
    gets its partitions discovered.
    """
    db, table = _split(name)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}`")
    files_schema = spark.read.parquet(path).schema
    if table_exists(spark, name):
        same_place = _same_path(table_location(spark, name), path)
        if same_place and _schema_types(spark.table(_quote(name)).schema) == _schema_types(files_schema):
            spark.catalog.refreshTable(_quote(name))
            if partitioned:
                spark.catalog.recoverPartitions(_quote(name))
            _bare_view(spark, name)
            return
        spark.sql(f"DROP TABLE {_quote(name)}")
    spark.catalog.createTable(f"{db}.{table}", path=path, source="parquet")
    if partitioned:
        spark.catalog.recoverPartitions(_quote(name))
    _bare_view(spark, name)


def _same_path(a: str | None, b: str) -> bool:
    if a is None:
        return False
    def strip(p: str) -> str:
        return p.replace("file://", "").replace("file:", "").rstrip("/")
    return strip(a) == strip(b)


def _schema_types(schema: T.StructType) -> list[tuple[str, str]]:
    return [(f.name.lower(), f.dataType.simpleString()) for f in schema.fields]


def table_columns(spark: SparkSession, names: list[str]) -> DataFrame:
    """One row per column of each table: name, 1-based ordinal, column, type."""
    rows = []
    for name in names:
        _, table = _split(name)
        for i, f in enumerate(spark.table(_quote(name)).schema.fields, start=1):
            rows.append((table, i, f.name, f.dataType.simpleString()))
    return spark.createDataFrame(
        rows, "table_name string, ordinal int, column_name string, data_type string")


def describe_table(spark: SparkSession, name: str) -> DataFrame:
    """Column names, types and comments as the catalog lists them."""
    return spark.sql(f"DESCRIBE TABLE {name}")


def show_create_table(spark: SparkSession, name: str) -> DataFrame:
    """The table's definition with its location, format and properties."""
    return spark.sql(f"SHOW CREATE TABLE {_quote(name)}")


def sync_table_schema(spark: SparkSession, name: str) -> DataFrame:
    """Bring a table up to date with the files of its folder when columns were added,
    removed or changed type, and list new partitions. Returns one row per changed column.

    Files may disagree on a column's type: it then gets a type that holds all values (a
    column held as number and as text becomes text). Partitions whose files have another
    type than the table are copied with the new type beside the folder, and the table reads
    the copy; the files themselves stay. A table without partitions is copied whole. Syncing
    again copies only partitions whose files have changed since.
    """
    db, table = _split(name)
    columns = spark.catalog.listColumns(f"{db}.{table}")
    keys = [c.name for c in columns if c.isPartition]
    folder = table_property(spark, name, FOLDER) or table_location(spark, name)
    groups = evolution.file_groups(spark, folder)
    old = {c.name: c.dataType for c in columns if not c.isPartition}
    new = evolution.merged_types(groups, list(old))
    known = {c.lower(): t for c, t in old.items()}
    changes = [(c, "added", None, t) if c.lower() not in known else (c, "type_changed", known[c.lower()], t)
               for c, t in new.items() if known.get(c.lower()) != t]
    changes += [(c, "removed", t, None) for c, t in old.items() if c.lower() not in {n.lower() for n in new}]
    copies = evolution.retyped_partitions(spark, folder, groups, new, keys)
    whole = copies.get("", folder)
    if changes or not _same_path(table_location(spark, name), whole):
        spark.sql(f"DROP TABLE {_quote(name)}")
        types = {**new, **{c.name: c.dataType for c in columns if c.isPartition}}
        spark.sql(f"CREATE TABLE {_quote(name)} ({', '.join(f'`{c}` {t}' for c, t in types.items())}) USING parquet "
                  + (f"PARTITIONED BY ({', '.join(f'`{k}`' for k in keys)}) " if keys else "")
                  + f"LOCATION '{whole}' TBLPROPERTIES ('{FOLDER}' = '{folder}')")
        _bare_view(spark, name)
    if keys:
        spark.catalog.recoverPartitions(_quote(name))
        for partition, location in copies.items():
            point_partition(spark, name, partition, location)
    spark.catalog.refreshTable(_quote(name))
    return spark.createDataFrame(
        changes, "column_name string, change string, old_type string, new_type string")


def partition_spec(partition: str) -> str:
    """A partition's folder name (``year=2020/month=1``) as SQL."""
    parts = [part.partition("=") for part in partition.split("/")]
    return ", ".join(f"`{k}` = '{unquote(v)}'" for k, _, v in parts)


def point_partition(spark: SparkSession, name: str, partition: str, location: str) -> None:
    """Let a table read a partition from another folder. Readers see either the old files
    or the new ones, since only the catalog's entry changes."""
    spark.sql(f"ALTER TABLE {_quote(name)} ADD IF NOT EXISTS PARTITION ({partition_spec(partition)}) LOCATION '{location}'")
    spark.sql(f"ALTER TABLE {_quote(name)} PARTITION ({partition_spec(partition)}) SET LOCATION '{location}'")


def point_table(spark: SparkSession, name: str, location: str) -> None:
    """Let a table without partitions read another folder with the same columns, in one step."""
    spark.sql(f"ALTER TABLE {_quote(name)} SET LOCATION '{location}'")
    spark.catalog.refreshTable(_quote(name))


def table_property(spark: SparkSession, name: str, key: str) -> str | None:
    """A property of a table, or None."""
    rows = spark.sql(f"SHOW TBLPROPERTIES {_quote(name)}").collect()
    return next((r.value for r in rows if r.key == key), None)


def set_property(spark: SparkSession, name: str, key: str, value: str) -> None:
    spark.sql(f"ALTER TABLE {_quote(name)} SET TBLPROPERTIES ('{key}' = '{value}')")


def drop_partition(spark: SparkSession, name: str, partition: str) -> None:
    """Let a table no longer read a partition, if it has it. The files stay."""
    spark.sql(f"ALTER TABLE {_quote(name)} DROP IF EXISTS PARTITION ({partition_spec(partition)})")


DEPRECATED = "deprecated"


def deprecate_missing_tables(spark: SparkSession, database: str = DATABASE,
                             tables: list[str] | None = None) -> DataFrame:
    """Mark each table whose folder is gone or holds no data files as deprecated
    (a table property); mark it active again when its data is back. No table is
    dropped. Returns each table's status."""
    names = tables or [t.name for t in spark.catalog.listTables(database)
                       if not t.isTemporary]
    rows = []
    for table in names:
        q = f"`{database}`.`{table}`"
        location = table_location(spark, f"{database}.{table}")
        missing = location is None or not fs.has_data_files(spark, location)
        status = DEPRECATED if missing else "active"
        spark.sql(f"ALTER TABLE {q} SET TBLPROPERTIES ('{DEPRECATED}' = "
                  f"'{str(missing).lower()}')")
        rows.append((table, status))
    return spark.createDataFrame(rows, "table_name string, status string")


def discover_partitions(spark: SparkSession, name: str) -> DataFrame:
    """Pick up partition folders written since the table was created and list them."""
    spark.catalog.recoverPartitions(_quote(name))
    return spark.sql(f"SHOW PARTITIONS {_quote(name)}")
