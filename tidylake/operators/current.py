"""Keyed "current state" tables: one row per key, where the latest line wins.

The lines are kept in one Parquet table, each once: a batch is merged by appending those
of its lines that are not stored yet. The current rows are an aggregate over the table. So
the result does not depend on how lines were split into batches or in which order the
batches came, and merging a batch again changes nothing, also after a failure.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidylake import fs


@dataclass(frozen=True)
class CurrentSpec:
    """How lines fold into a current table.

    ``keys``: the table key. ``identity``: columns naming one line, never NULL.
    ``order``: the latest line has the largest tuple. ``carry``: non-key columns
    taken from the latest line. ``count_col``: number of distinct lines per key.
    ``mins``/``maxs``: output column -> line column kept as minimum or maximum.
    """
    keys: tuple
    identity: tuple
    order: tuple
    carry: tuple
    count_col: str
    mins: dict = field(default_factory=dict)
    maxs: dict = field(default_factory=dict)

    def line_columns(self) -> list[str]:
        return list(dict.fromkeys([*self.keys, *self.identity, *self.order, *self.carry,
                                   *self.mins.values(), *self.maxs.values()]))


def summarize(lines: DataFrame, spec: CurrentSpec) -> DataFrame:
    """Current rows of one batch of distinct lines.

    ``max_by`` is an ordinary aggregate, so even a key that holds a large share of
    the lines is reduced on the map side before the shuffle.
    """
    order = F.struct(*[F.col(c) for c in spec.order])
    latest = F.max_by(F.struct(*[F.col(c) for c in spec.carry]), order)
    aggs = [latest.alias("_latest"), F.count(F.lit(1)).alias(spec.count_col)]
    aggs += [F.min(src).alias(out) for out, src in spec.mins.items()]
    aggs += [F.max(src).alias(out) for out, src in spec.maxs.items()]
    return (lines.groupBy(*spec.keys).agg(*aggs)
            .select(*spec.keys, "_latest.*", spec.count_col, *spec.mins, *spec.maxs))


def read_current(spark: SparkSession, table_dir: str, spec: CurrentSpec) -> DataFrame | None:
    """The current rows of the lines stored so far, or None before the first merge."""
    if not fs.has_data_files(spark, table_dir):
        return None
    return summarize(spark.read.parquet(table_dir), spec)


def merge_batch(spark: SparkSession, table_dir: str, batch: DataFrame, spec: CurrentSpec,
                dedupe_batch: bool = True) -> DataFrame:
    """Store the lines of a batch that are new, and return the current rows.

    Only the identities of the stored lines are read to find the new ones. ``dedupe_batch``
    drops copies of one line inside the batch; it can be turned off when the input
    promises unique line identities.
    """
    lines = batch.select(*spec.line_columns())
    if dedupe_batch:
        lines = lines.dropDuplicates(list(spec.identity))
    if fs.has_data_files(spark, table_dir):
        stored = spark.read.parquet(table_dir).select(*spec.identity)
        lines = lines.join(stored, list(spec.identity), "left_anti")
    lines.write.mode("append").parquet(table_dir)
    return summarize(spark.read.parquet(table_dir), spec)
