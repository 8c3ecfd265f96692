"""Tables kept by ingest date, of which single days can be replaced.

Each day is a partition with a folder of its own. New rows of a day are first written to
another folder; once they are complete, the catalog is told to read that one. So readers
see a day's old rows or its new ones, never both or none, and a write that fails changes
nothing. Folders that are no longer read stay for a retention job to remove.
"""

from __future__ import annotations

import datetime as dt
import math
from urllib.parse import unquote, urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidylake import fs
from tidylake.functions.dates import utc_date
from tidylake.operators.cleaning import flatten_works
from tidylake.plans import catalog
from tidylake.session import new_run_name

DAY = "ingest_date"
TARGET_FILE_BYTES = 128 * 1024 * 1024


def create_day_table(spark: SparkSession, name: str, schema: T.StructType, folder: str, source: str = "parquet") -> None:
    """An empty table with the columns of ``schema`` and the day, over ``folder``. With
    ``source`` text it holds one text column, such as landed JSON lines."""
    db, table = name.split(".")
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}`")
    spark.sql(f"CREATE TABLE `{db}`.`{table}` ({columns}, {DAY} DATE) USING {source} PARTITIONED BY ({DAY}) LOCATION '{folder}'")


def days_between(first: dt.date, last: dt.date) -> list[dt.date]:
    """All days of a range, both ends included."""
    return [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]


def replace_days(spark: SparkSession, name: str, rows: DataFrame, days: list[dt.date] | None = None) -> None:
    """Let ``rows``, which have the table's columns, be all rows of ``days``.

    A day without rows ends up empty. Rows of other days are refused by never being
    written. Without ``days``, the days that occur in ``rows`` are replaced.
    """
    written = f"{catalog.table_location(spark, name)}/{new_run_name()}"
    if days is not None:
        rows = rows.where(F.col(DAY).isin(days))
    rows.hint("rebalance", DAY).write.partitionBy(DAY).parquet(written)
    found = {folder.partition("=")[2] for folder in fs.list_dirs(spark, written)}
    for day in sorted({*found, *map(str, days or [])}):
        if day in found:
            catalog.point_partition(spark, name, f"{DAY}={day}", f"{written}/{DAY}={day}")
        else:
            catalog.drop_partition(spark, name, f"{DAY}={day}")
    spark.catalog.refreshTable(name)


def works_by_day(lines: DataFrame) -> DataFrame:
    """Cleaned works with the UTC date on which their line was landed."""
    return flatten_works(lines.withColumn(DAY, utc_date("ingest_ts")), keep=[DAY])


def backfill_works(spark: SparkSession, lines: DataFrame, name: str, from_date: dt.date, to_date: dt.date) -> None:
    """Clean the lines landed from ``from_date`` to ``to_date`` again, and replace these days
    of the works table. Only lines of the days are read; other days are not touched."""
    start, end = (dt.datetime.combine(day, dt.time(), dt.timezone.utc) for day in (from_date, to_date + dt.timedelta(days=1)))
    landed = lines.where((F.col("ingest_ts") >= F.lit(start)) & (F.col("ingest_ts") < F.lit(end)))
    replace_days(spark, name, works_by_day(landed), days_between(from_date, to_date))


def _plain(uri: str) -> str:
    return unquote(urlparse(uri).path)


def compact_days(spark: SparkSession, name: str, target_bytes: int = TARGET_FILE_BYTES) -> list[str]:
    """Rewrite each day of a table of text lines into as few files as ``target_bytes`` allows.

    All days are written in one job, a large day by several tasks, and each is switched to
    its new folder once the job is done. Days that have few enough files are left alone.
    Every line is kept, empty ones included. Files that land in a day while it is
    rewritten are copied over after the switch. Returns the rewritten days.
    """
    column = next(c.name for c in spark.catalog.listColumns(name) if not c.isPartition)
    folders: dict[str, list[str]] = {}
    for file in spark.table(name).inputFiles():
        folders.setdefault(file.rsplit("/", 1)[0], []).append(file)
    plan, old = [], {}
    for folder, files in folders.items():
        taken = {_plain(f) for f in files}
        size = sum(n for f, n in fs.list_files(spark, unquote(folder)) if _plain(f) in taken)
        count = max(1, math.ceil(size / target_bytes))
        if len(files) > count:
            day = folder.rpartition(f"{DAY}=")[2]
            plan.append((day, count))
            old[day] = unquote(folder), taken
    if not plan:
        return []
    text = spark.read.text([unquote(f) for folder, files in folders.items() if folder.rpartition(f"{DAY}=")[2] in old for f in files])
    day = F.regexp_extract("_metadata.file_path", f"{DAY}=([0-9-]+)/[^/]*$", 1)
    # A line's bucket depends on its file and text alone, so a repeated task puts it in the same one.
    hashed = text.select("value", day.alias(DAY), F.xxhash64("_metadata.file_path", "value").alias("hash"))
    lines = (hashed.join(F.broadcast(spark.createDataFrame(plan, f"{DAY} string, files int")), DAY)
             .withColumn("bucket", F.pmod("hash", "files")))
    written = f"{catalog.table_location(spark, name)}/{new_run_name()}"
    (lines.repartition(sum(n for _, n in plan), DAY, "bucket").select(DAY, F.col("value").alias(column))
     .write.partitionBy(DAY).text(written))
    for day, (folder, taken) in old.items():
        catalog.point_partition(spark, name, f"{DAY}={day}", f"{written}/{DAY}={day}")
        for file, _ in fs.list_files(spark, folder, recursive=False):
            if _plain(file) not in taken:
                fs.copy_file(spark, file, f"{written}/{DAY}={day}")
    spark.catalog.refreshTable(name)
    return sorted(old)
