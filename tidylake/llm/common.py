"""Helpers shared by the corpus operators: stored intermediate tables, joins with a
checked broadcast, ASCII lower-casing, and files in the shared store."""

from __future__ import annotations

import posixpath
from urllib.parse import unquote, urlparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidylake.session import new_run_dir

#: Most rows of a narrow table (a few numbers and a short text each) that a join broadcasts.
BROADCAST_ROWS = 1_000_000

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write a table into a new folder of the shared workspace and read it back.

    It cuts the lineage: what a lost executor held is read again, not recomputed.
    """
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def join_narrow(left: DataFrame, right: DataFrame, on, how: str,
                most_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Join with a stored, narrow table: broadcast when its counted rows are at most
    ``most_rows``, else an ordinary shuffled join. Both give the same rows."""
    if right.count() <= most_rows:
        right = F.broadcast(right)
    return left.join(right, on, how)


def with_locator(docs: DataFrame) -> DataFrame:
    """Rows of Parquet files with ``file`` and ``row``, which together name one row.

    They tell apart rows that repeat an id and a text. Columns of ``docs`` with
    these names are replaced.
    """
    return docs.withColumns({"file": F.col("_metadata.file_path"),
                             "row": F.col("_metadata.row_index")})


def free_name(df: DataFrame, name: str) -> str:
    """The name, with underscores behind it if ``df`` has such a column."""
    while name.lower() in {c.lower() for c in df.columns}:
        name += "_"
    return name


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only; null becomes the empty text."""
    text = F.coalesce(text, F.lit(""))
    plain = F.length(text) == F.octet_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, _UPPER, _UPPER.lower()))


def store_of(folder: str):
    """The file system and path of a folder in the shared store, for use inside tasks."""
    from pyarrow import fs

    parts = urlparse(folder)
    if parts.scheme in ("", "file"):
        return fs.LocalFileSystem(), unquote(parts.path) if parts.scheme else folder
    return fs.FileSystem.from_uri(folder)


def join_path(folder: str, name: str) -> str:
    return posixpath.join(folder, name)


def tables(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of the folder, as its files hold it."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
