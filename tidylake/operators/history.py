"""Every version of each work, with the time it was valid.

Only the first line of each version is stored, so lines are appended and never rewritten;
version numbers and ends follow from the order of the stored lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidylake import fs
from tidylake.schemas import WORKS_CLEAN_COLUMNS

ORDER = ("ingest_ts", "file_path", "line_no")


def extend_history(spark: SparkSession, table_dir: str, kept: DataFrame) -> None:
    """Append the lines of a batch that start a new version.

    ``kept`` has the cleaned columns and those of ``ORDER``; batches come in that order. A
    line up to the last stored one of its work was part of an earlier batch, and what
    comes after it starts a version only if it differs from the line before.
    """
    content, order = F.struct(*WORKS_CLEAN_COLUMNS), F.struct(*ORDER)
    lines = (kept.where(F.col("work_id").isNotNull())
             .select("work_id", content.alias("content"), order.alias("at")))
    if fs.has_data_files(spark, table_dir):
        last = spark.read.parquet(table_dir).groupBy("work_id").agg(
            F.max(order).alias("last_at"), F.max_by(content, order).alias("last"))
        lines = lines.join(last, "work_id", "left").where(F.col("last_at").isNull() | (F.col("at") > F.col("last_at")))
    else:
        lines = lines.withColumn("last", F.lit(None).cast(lines.schema["content"].dataType))
    before = F.coalesce(F.lag("content").over(Window.partitionBy("work_id").orderBy("at")), "last")
    (lines.withColumn("before", before).where(~F.col("content").eqNullSafe(F.col("before")))
     .select("content.*", "at.*").write.mode("append").parquet(table_dir))


def read_history(spark: SparkSession, table_dir: str) -> DataFrame:
    """One row per version: the cleaned columns, ``version``, ``valid_from`` and
    ``valid_to`` (null for the version that is valid now)."""
    own = Window.partitionBy("work_id").orderBy(*ORDER)
    return spark.read.parquet(table_dir).select(
        *WORKS_CLEAN_COLUMNS, F.row_number().over(own).alias("version"),
        F.col("ingest_ts").alias("valid_from"), F.lead("ingest_ts").over(own).alias("valid_to"))


def works_as_of(history: DataFrame, moment) -> DataFrame:
    """The cleaned works as they were at a moment."""
    at = F.lit(moment).cast("timestamp")
    return (history.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))
            .select(*WORKS_CLEAN_COLUMNS))
