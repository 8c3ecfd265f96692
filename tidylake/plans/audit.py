"""The run log: appending one record per job run, and summaries of the log."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidylake.functions.dates import parse_utc_timestamp, utc_date
from tidylake.schemas import RUN_AUDIT
from tidylake.sources.tables import run_audit_log


def utc_stamp(moment: dt.datetime) -> str:
    return moment.astimezone(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")


def append_run_audit(spark: SparkSession, audit_dir: str, job_id: str,
                     run_start: dt.datetime, source_file: str,
                     records_processed: int | None, records_cleaned: int | None,
                     seconds: float, status: str) -> DataFrame:
    """Append one run record (a single small file) to the audit table.

    Earlier records are never rewritten. Returns the appended record.
    """
    row = [(job_id, utc_stamp(run_start), source_file,
            None if records_processed is None else int(records_processed),
            None if records_cleaned is None else int(records_cleaned),
            round(float(seconds), 2), status)]
    record = spark.createDataFrame(row, RUN_AUDIT)
    record.coalesce(1).write.mode("append").parquet(audit_dir)
    return record


def read_audit(spark: SparkSession, audit_dir: str) -> DataFrame:
    return spark.read.schema(RUN_AUDIT).parquet(audit_dir)


def _normalized(audit: DataFrame) -> DataFrame:
    """Distinct records with a parsed UTC time, upper-cased status and the
    duration as a number (one trailing ``s`` unit allowed)."""
    dur = F.trim(F.col("processing_duration_seconds").cast("string"))
    dur = F.regexp_replace(dur, "s$", "")
    dur = F.when(dur.rlike(r"^[+-]?(\d+\.?\d*|\.\d+)$"), dur.try_cast("double"))
    status = F.upper(F.col("status"))
    return (audit.distinct()
            .withColumn("ts", parse_utc_timestamp("run_timestamp"))
            .withColumn("st", status)
            .withColumn("dur", dur)
            .withColumn("ok", F.col("st") == "SUCCESS")
            .withColumn("failed", F.col("st") == "FAILED"))


def run_history_of(audit: DataFrame) -> DataFrame:
    """Per job: runs, failures, last run and status, rows handled, mean duration."""
    n = _normalized(audit)
    last_key = F.struct(F.col("ts"), F.col("failed").cast("int"))
    return (n.groupBy("job_id").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(F.col("failed")).alias("failures"),
        F.max("ts").alias("last_run"),
        F.max_by("st", last_key).alias("last_status"),
        F.sum(F.when(F.col("ok"), F.col("records_processed"))).alias("rows_processed"),
        F.sum(F.when(F.col("ok"), F.col("records_cleaned"))).alias("rows_cleaned"),
        F.avg(F.when(F.col("ok"), F.col("dur"))).alias("avg_duration_seconds")))


def run_audit_daily_of(audit: DataFrame) -> DataFrame:
    """Per job and UTC day: runs, failures, rows and the cleaned fraction."""
    n = _normalized(audit)
    ok_proc = F.sum(F.when(F.col("ok"), F.col("records_processed")))
    ok_clean = F.sum(F.when(F.col("ok"), F.col("records_cleaned")))
    out = (n.groupBy("job_id", utc_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(F.col("failed")).alias("failures"),
        F.sum("records_processed").alias("processed"),
        F.sum("records_cleaned").alias("cleaned"),
        ok_clean.alias("_c"), ok_proc.alias("_p")))
    ratio = F.when(F.col("_p") != 0, F.col("_c").cast("double") / F.col("_p"))
    return out.withColumn("cleaned_ratio", ratio).drop("_c", "_p")


def run_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summary of the run log per job."""
    return run_history_of(run_audit_log(spark, tables_dir))


def run_audit_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summary of the run log per job and day."""
    return run_audit_daily_of(run_audit_log(spark, tables_dir))


# Result SQL (DuckDB) for the run-log summaries, over view ``run_audit``.
NORMALIZED_AUDIT_SQL = r"""
d AS (SELECT DISTINCT * FROM run_audit),
n AS (
  SELECT *,
    CASE WHEN regexp_full_match(trim(run_timestamp),
              '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?Z?')
         THEN CAST(CAST(replace(replace(trim(run_timestamp), 'T', ' '), 'Z', '') AS TIMESTAMP)
                   AS TIMESTAMP) END AS ts,
    upper(status) AS st,
    CASE WHEN regexp_full_match(regexp_replace(trim(processing_duration_seconds), 's$', ''),
                                '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
         THEN CAST(regexp_replace(trim(processing_duration_seconds), 's$', '') AS DOUBLE) END AS dur
  FROM d)
"""

RUN_HISTORY_SQL = "WITH " + NORMALIZED_AUDIT_SQL + """
SELECT job_id, count(*) AS runs, count(*) FILTER (WHERE st = 'FAILED') AS failures,
       max(ts) AS last_run,
       arg_max(st, (ts, CASE WHEN st = 'FAILED' THEN 1 ELSE 0 END)) AS last_status,
       CAST(sum(records_processed) FILTER (WHERE st = 'SUCCESS') AS BIGINT) AS rows_processed,
       CAST(sum(records_cleaned) FILTER (WHERE st = 'SUCCESS') AS BIGINT) AS rows_cleaned,
       avg(dur) FILTER (WHERE st = 'SUCCESS') AS avg_duration_seconds
FROM n GROUP BY 1"""

RUN_AUDIT_DAILY_SQL = "WITH " + NORMALIZED_AUDIT_SQL + """
SELECT job_id, CAST(ts AS DATE) AS day, count(*) AS runs,
       count(*) FILTER (WHERE st = 'FAILED') AS failures,
       CAST(sum(records_processed) AS BIGINT) AS processed,
       CAST(sum(records_cleaned) AS BIGINT) AS cleaned,
       CASE WHEN sum(records_processed) FILTER (WHERE st = 'SUCCESS') <> 0
            THEN CAST(sum(records_cleaned) FILTER (WHERE st = 'SUCCESS') AS DOUBLE)
                 / sum(records_processed) FILTER (WHERE st = 'SUCCESS') END AS cleaned_ratio
FROM n GROUP BY 1, 2"""
