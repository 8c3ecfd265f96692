"""Reading the raw input tables of the lake from a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidylake.session import table_path


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One input table, ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(tables_dir, name))


def crossings_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data lines of the crossing-count file; dates and counts are text."""
    return read_table(spark, tables_dir, "crossings_raw")


def work_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of delivered NDJSON work files with their path and ingest time."""
    return read_table(spark, tables_dir, "work_lines")


def api_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recorded response pages of the paged works source."""
    return read_table(spark, tables_dir, "api_pages")


def run_audit_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The run log of earlier cleaning and ingestion runs."""
    return read_table(spark, tables_dir, "run_audit")


def scan_table(spark: SparkSession, name: str) -> DataFrame:
    """A registered table by bare or database-qualified name."""
    return spark.table(name)
