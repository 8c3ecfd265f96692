"""One port holding a third of all rows, one work landed a third of the time:
reports stay exact."""

from __future__ import annotations

import json

import duckdb
from pyspark.sql import functions as F

from tests.compare import assert_same
from tidylake.operators import works as ops
from tidylake.plans import crossings as c
from tidylake.schemas import CROSSINGS_RAW


def test_hot_port_reports_match_sql(spark, tmp_path):
    # Made-up crossing rows: every third row belongs to one port.
    n = 30000
    rows = spark.range(n).select(
        F.col("id").alias("line_no"),
        F.when(F.col("id") % 3 == 0, F.lit("Hot Gate"))
         .otherwise(F.concat(F.lit("Port "), (F.col("id") % 97).cast("string"))).alias("port_name"),
        F.lit("S").alias("state"), F.lit(1).alias("port_code"), F.lit("US-Canada").alias("border"),
        F.format_string("%02d/%d", F.col("id") % 12 + 1, F.col("id") % 20 + 2000).alias("date"),
        F.when(F.col("id") % 2 == 0, F.lit("Trucks")).otherwise(F.lit("Buses")).alias("measure"),
        (F.col("id") % 1000).cast("string").alias("value"),
        F.lit(1.0).alias("latitude"), F.lit(2.0).alias("longitude"), F.lit("P").alias("point"))
    folder = tmp_path / "tables"
    spark.createDataFrame(rows.rdd, CROSSINGS_RAW).write.parquet(str(folder / "crossings_raw.parquet"))
    con = duckdb.connect()
    con.execute(f"CREATE VIEW crossings_raw AS SELECT * FROM '{folder}/crossings_raw.parquet/*.parquet'")
    for name, sql in [("busiest_ports", c.BUSIEST_PORTS_SQL),
                      ("port_peak_month", c.PORT_PEAK_MONTH_SQL),
                      ("crossings_current_counts", c.CROSSINGS_CURRENT_COUNTS_SQL),
                      ("port_rolling_12m", c.PORT_ROLLING_12M_SQL)]:
        assert_same(getattr(c, name)(spark, str(folder)), con, sql)


def test_hot_work_latest_line(spark):
    # Made-up landed lines: one work re-fetched on a third of all lines.
    lines = []
    for i in range(3000):
        wid = "W0" if i % 3 == 0 else f"W{i}"
        rec = {"id": wid, "title": f"T{i}", "publication_date": "2025-01-01",
               "authorships": [], "cited_by_count": i}
        lines.append((f"f{i // 100:03d}.json", i % 100 + 1, f"2025-01-01 00:{i // 100:02d}:00",
                      json.dumps(rec)))
    df = spark.createDataFrame(lines, "file_path string, line_no int, ingest_ts string, line string")
    df = df.withColumn("ingest_ts", F.to_timestamp("ingest_ts"))
    cur = {r.work_id: (r.title, r.fetches) for r in ops.works_current(df).collect()}
    assert cur["W0"] == ("T2997", 1000)
    assert len(cur) == 1 + 2000
