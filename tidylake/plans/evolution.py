"""Parquet folders whose files have different schemas: finding the schemas, a type for each
column that holds all values, and copies of the partitions that have other types."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidylake import fs

_WHOLE_NUMBERS = ["tinyint", "smallint", "int", "bigint"]


@dataclass
class FileGroup:
    """Files (path below the folder, and size) that have the same columns and types."""
    types: dict[str, str]
    files: list[tuple[str, int]]


def file_groups(spark: SparkSession, folder: str) -> list[FileGroup]:
    """The files of a folder by their schemas. Only footers are read, many at a time."""
    def types(file: tuple[str, int]) -> tuple:
        schema = spark.read.parquet(f"{folder}/{file[0]}").schema
        return tuple((f.name, f.dataType.simpleString()) for f in schema)

    files = sorted(fs.relative_files(spark, folder))
    alike: dict[tuple, list] = {}
    with ThreadPoolExecutor(32) as readers:
        for file, found in zip(files, readers.map(types, files)):
            alike.setdefault(found, []).append(file)
    return [FileGroup(dict(found), held) for found, held in alike.items()]


def common_type(a: str, b: str) -> str:
    """A type that holds the values of both."""
    if a == b:
        return a
    if a in _WHOLE_NUMBERS and b in _WHOLE_NUMBERS:
        return max(a, b, key=_WHOLE_NUMBERS.index)
    if {a, b} <= {"tinyint", "smallint", "int", "float", "double"}:
        return "double"
    return "string"


def merged_types(groups: list[FileGroup], first: list[str]) -> dict[str, str]:
    """Every column of the files with a type that holds all its values; the columns named
    ``first`` keep their order, new ones follow."""
    found: dict[str, str] = {}
    for group in groups:
        for column, kind in group.types.items():
            found[column] = common_type(found.get(column, kind), kind)
    return {c: found[c] for c in [*(c for c in first if c in found), *(c for c in found if c not in first)]}


def retyped_partitions(spark: SparkSession, folder: str, groups: list[FileGroup], types: dict[str, str],
                       keys: list[str]) -> dict[str, str]:
    """Copies of the partitions that hold files with other types, cast to ``types``.

    Returns each such partition (its folder name, or "" for a table without partitions)
    with its copy's location, which names the files it was made from. Copies that exist
    already are not written again.
    """
    def partition(file: str) -> str:
        return "/".join(file.split("/")[:len(keys)])

    held: dict[str, list] = {}
    for group in groups:
        for file in group.files:
            held.setdefault(partition(file[0]), []).append(file)
    other = {partition(f) for g in groups if any(types[c] != t for c, t in g.types.items()) for f, _ in g.files}
    mark = {p: sha256(repr((sorted(held[p]), sorted(types.items()))).encode()).hexdigest()[:16] for p in other}
    copies = {p: f"{folder}_retyped/files={mark[p]}/{p}".rstrip("/") for p in other}
    missing = {p for p in other if not fs.exists(spark, copies[p])}
    if missing:
        parts = [_cast(spark, folder, g, [f for f, _ in g.files if partition(f) in missing], types, keys) for g in groups]
        rows = reduce(DataFrame.unionByName, [p for p in parts if p is not None])
        marks = spark.createDataFrame([(p, mark[p]) for p in missing], "_partition string, files string")
        (rows.join(F.broadcast(marks), "_partition").drop("_partition").hint("rebalance", "files", *keys)
         .write.mode("append").option("partitionOverwriteMode", "static").partitionBy("files", *keys).parquet(f"{folder}_retyped"))
    return copies


def _cast(spark: SparkSession, folder: str, group: FileGroup, files: list[str], types: dict[str, str], keys: list[str]) -> DataFrame | None:
    if not files:
        return None
    rows = spark.read.option("basePath", folder).parquet(*[f"{folder}/{file}" for file in files])
    plain = F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))
    path = F.reverse(F.split(plain, "/"))  # the file, then its partition's folders from the last on
    partition = F.array_join(F.reverse(F.slice(path, 2, len(keys))), "/") if keys else F.lit("")
    return rows.select(*[(F.col(c) if c in group.types else F.lit(None)).cast(t).alias(c) for c, t in types.items()],
                       *keys, partition.alias("_partition"))
