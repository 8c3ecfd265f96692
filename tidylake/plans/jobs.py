"""The lake's batch jobs: cleaning both datasets, with run auditing and table
registration, and writing the year-partitioned crossings.

A cleaning job makes one pass over its input: the raw and cleaned row counts of
the run record are collected with ``observe`` while the cleaned Parquet is
written, instead of counting the input again.
"""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tidylake.operators.cleaning import clean_crossings, crossings_quarantine, flatten_works
from tidylake.operators.cleaning import works_quarantine
from tidylake.operators.columns import preview
from tidylake.plans.audit import append_run_audit
from tidylake.plans.catalog import register_table
from tidylake.plans.lake import CROSSINGS_TABLE, WORKS_TABLE, Lake
from tidylake.sources.files import read_crossings_csv

CROSSINGS_JOB = "crossings-clean"
WORKS_JOB = "works-clean"


def _observed(value: Observation, name: str) -> int | None:
    try:
        return int(value.get[name])
    except Exception:
        return None


def audited_write(spark: SparkSession, lake: Lake, job_id: str, source: str,
                  raw: DataFrame, clean_fn, out_dir: str) -> tuple[int, int]:
    """Write the cleaned rows, append one run record, and return the raw and cleaned row counts."""
    start_wall = dt.datetime.now(dt.timezone.utc)
    start = time.monotonic()
    raw_obs, clean_obs = Observation(f"{job_id}-raw"), Observation(f"{job_id}-clean")
    processed = None
    try:
        observed_raw = raw.observe(raw_obs, F.count(F.lit(1)).alias("rows"))
        cleaned = clean_fn(observed_raw).observe(clean_obs, F.count(F.lit(1)).alias("rows"))
        cleaned.write.mode("overwrite").parquet(out_dir)
        processed = _observed(raw_obs, "rows")
        written = _observed(clean_obs, "rows")
        append_run_audit(spark, lake.audit, job_id, start_wall, source, processed,
                         written, time.monotonic() - start, "SUCCESS")
    except Exception:
        if processed is None:
            try:
                processed = raw.count()
            except Exception:
                processed = 0
        append_run_audit(spark, lake.audit, job_id, start_wall, source, processed,
                         None, time.monotonic() - start, "FAILED")
        raise
    return processed, written


def recorded_step(spark: SparkSession, lake: Lake, job_id: str, source: str, step):
    """Run a step that follows a job's own record; a failure appends a FAILED one."""
    start_wall, start = dt.datetime.now(dt.timezone.utc), time.monotonic()
    try:
        return step()
    except Exception:
        append_run_audit(spark, lake.audit, job_id, start_wall, source, 0, None,
                         time.monotonic() - start, "FAILED")
        raise


def run_clean_crossings(spark: SparkSession, raw: DataFrame, lake: Lake,
                        source: str, register: bool = True) -> DataFrame:
    """Clean the crossing file into ``lake.crossings_clean``, replacing the
    previous output; append one run record; register the table."""
    audited_write(spark, lake, CROSSINGS_JOB, source, raw, clean_crossings, lake.crossings_clean)
    out = spark.read.parquet(lake.crossings_clean)
    if register:
        recorded_step(spark, lake, CROSSINGS_JOB, source,
                      lambda: register_table(spark, CROSSINGS_TABLE, lake.crossings_clean))
    return out


def clean_crossing_files(spark: SparkSession, folder: str, lake: Lake) -> DataFrame:
    """Clean all deliveries of the crossing file in ``folder``, whose headers may differ,
    register the result and show its schema and first rows."""
    cleaned = run_clean_crossings(spark, read_crossings_csv(spark, folder), lake, folder)
    preview(cleaned)
    return cleaned


def run_flatten_works(spark: SparkSession, lines: DataFrame, lake: Lake,
                      source: str, register: bool = True,
                      text_col: str = "line") -> DataFrame:
    """Flatten landed work lines into ``lake.works_clean``, replacing the previous
    output; append one run record; register the table."""
    audited_write(spark, lake, WORKS_JOB, source, lines,
                  lambda df: flatten_works(df, text_col), lake.works_clean)
    out = spark.read.parquet(lake.works_clean)
    if register:
        recorded_step(spark, lake, WORKS_JOB, source,
                      lambda: register_table(spark, WORKS_TABLE, lake.works_clean))
    return out


def write_crossings_quarantine(spark: SparkSession, raw: DataFrame, lake: Lake) -> DataFrame:
    """Write the rows the crossing cleaning drops beside the cleaned output."""
    path = lake.quarantine("border_crossing")
    crossings_quarantine(raw).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def write_works_quarantine(spark: SparkSession, lines: DataFrame, lake: Lake) -> DataFrame:
    """Write the lines the works flattening drops beside the cleaned output."""
    path = lake.quarantine("works")
    works_quarantine(lines).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def write_by_year(spark: SparkSession, clean: DataFrame, path: str, table: str,
                  date_col: str = "date") -> DataFrame:
    """Write rows partitioned by the calendar year of ``date_col`` (one folder per
    year, replacing earlier output) and register the partitioned table.

    A rebalance on year before writing gives each year folder few files instead
    of one per input partition, while adaptive execution still splits a year
    that holds a large share of the rows across several tasks.
    """
    with_year = clean.withColumn("year", F.year(date_col).cast("int"))
    (with_year.hint("rebalance", "year").write.mode("overwrite")
     .partitionBy("year").parquet(path))
    register_table(spark, table, path, partitioned=True)
    return spark.table(table)
