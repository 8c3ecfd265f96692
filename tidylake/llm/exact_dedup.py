"""Exact duplicates, found by a stream with keyed state.

Documents arrive as rows of (digest, id, locator). A stream groups them by digest in
a disk-backed state store that never expires: for each digest it retains the largest
document id, the locator (file and row) of that document's content, and how many
documents had the digest. A digest seen more than once is only a hint: the full
bytes of all its documents are read through their locators and compared, and
documents that share a digest but not the text are grouped by the text itself.
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidylake.llm.common import ascii_lower, free_name, join_narrow, stored, with_locator
from tidylake.session import new_run_dir

_STATE = "spark.sql.streaming.stateStore."
_DISK_BACKED = {
    _STATE + "providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Files of a fixed first size would outweigh the state where partitions are many.
    _STATE + "rocksdb.allowFAllocate": "false",
    # All state partitions of an executor share this much memory, instead of each taking its own.
    _STATE + "rocksdb.boundedMemoryUsage": "true",
    _STATE + "rocksdb.maxMemoryUsageMB": "200",
}


def sha256_hex(text: Column) -> Column:
    return F.sha2(F.encode(text, "UTF-8"), 256)


@contextmanager
def _disk_backed_state(spark: SparkSession):
    before = {key: spark.conf.get(key, None) for key in _DISK_BACKED}
    for key, value in _DISK_BACKED.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def update_state(spark: SparkSession, arrivals_dir: str, state_dir: str) -> DataFrame:
    """Feed the arrivals that the state has not seen yet, and return the state.

    ``arrivals_dir`` holds Parquet rows of ``doc_id, digest, file, row``;
    ``state_dir`` keeps the stream's progress and state between calls. Returns one
    row per digest seen so far: ``digest``, ``keeper`` (doc_id, file, row) and
    ``copies``. A batch that is repeated after a failure replaces its own output.
    """
    arrivals = spark.read.parquet(arrivals_dir)
    seen = (spark.readStream.schema(arrivals.schema).parquet(arrivals_dir)
            .groupBy("digest")
            .agg(F.max(F.struct("doc_id", "file", "row")).alias("keeper"),
                 F.count(F.lit(1)).alias("copies")))

    def save(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{state_dir}/updates/batch={batch_id}")

    with _disk_backed_state(spark):
        (seen.writeStream.outputMode("update").foreachBatch(save)
         .option("checkpointLocation", f"{state_dir}/progress")
         .trigger(availableNow=True).start().awaitTermination())
    schema = "digest string, keeper struct<doc_id:{}, file:string, row:bigint>, copies bigint"
    updates = spark.read.schema(schema.format(arrivals.schema["doc_id"].dataType.simpleString()))
    # Keeper and count only grow, so the latest state of a digest has the largest of both.
    return (updates.parquet(f"{state_dir}/updates").groupBy("digest")
            .agg(F.max("keeper").alias("keeper"), F.max("copies").alias("copies")))


def find_duplicates(docs: DataFrame, digest: Callable[[Column], Column] = sha256_hex) -> DataFrame:
    """Group documents whose text is identical after lower-casing A-Z.

    ``docs`` comes straight from Parquet files and has ``doc_id`` and ``text``; other
    columns are ignored. Returns one row per document: ``file``, ``row``, ``doc_id``,
    ``digest``, ``keeper`` (doc_id, file and row of the document that stays, the one
    with the largest id), ``copies`` and ``kept``. Null text counts as empty. Of rows
    that repeat both id and text exactly one is kept; a null id is the smallest. An
    empty table gives an empty result.
    """
    spark = docs.sparkSession
    content = with_locator(docs).select("doc_id", "file", "row", ascii_lower(F.col("text")).alias("content"))
    run = new_run_dir(spark, "exact-dedup")
    content.select("doc_id", "file", "row", digest(F.col("content")).alias("digest")).write.parquet(f"{run}/arrivals")
    arrivals = spark.read.parquet(f"{run}/arrivals")
    if arrivals.isEmpty():
        return _marked(arrivals.withColumns({"keeper": F.struct("doc_id", "file", "row"), "copies": F.lit(1).cast("long")}))
    state = update_state(spark, f"{run}/arrivals", f"{run}/state")
    grouped = stored(arrivals.join(state, "digest"), "exact-dedup/groups")

    hits = grouped.where(F.col("copies") > 1).select("file", "row", "digest")
    # Comparing the smallest and the largest text of a digest compares the bytes of all
    # of them; it combines on the map side, so a text with very many copies stays cheap.
    texts = join_narrow(content, hits, ["file", "row"], "inner")
    collided = stored(texts.groupBy("digest").agg(F.min("content").alias("low"), F.max("content").alias("high"))
                      .where(F.col("low") != F.col("high")).select("digest"), "exact-dedup/collisions")
    if collided.isEmpty():
        return _marked(grouped)
    again = texts.join(collided, "digest", "left_semi")
    exact = again.groupBy("digest", "content").agg(F.max(F.struct("doc_id", "file", "row")).alias("keeper"),
                                                   F.count(F.lit(1)).alias("copies"))
    regrouped = again.join(exact, ["digest", "content"]).drop("content")
    return _marked(grouped.join(collided, "digest", "left_anti").unionByName(regrouped))


def _marked(grouped: DataFrame) -> DataFrame:
    kept = (F.col("keeper.file") == F.col("file")) & (F.col("keeper.row") == F.col("row"))
    return grouped.withColumn("kept", kept)


def drop_duplicates(docs: DataFrame) -> DataFrame:
    """The documents that stay, with all their columns."""
    file, row = free_name(docs, "_file"), free_name(docs, "_row")
    dropped = stored(find_duplicates(docs).where(~F.col("kept"))
                     .select(F.col("file").alias(file), F.col("row").alias(row)), "exact-dedup/dropped")
    rows = docs.withColumns({file: F.col("_metadata.file_path"), row: F.col("_metadata.row_index")})
    return join_narrow(rows, dropped, [file, row], "left_anti").select(*docs.columns)


def duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document with the id of the equal document that stays and its group's size."""
    docs = spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")
    return find_duplicates(docs).select(
        "doc_id", F.col("keeper.doc_id").alias("keep_id"), F.col("copies").alias("group_size"),
        "kept", F.col("digest").alias("text_sha256"))
