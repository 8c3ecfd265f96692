"""The warehouse model of the crossings: ports, measures and counts.

Keys are hashes of what they stand for. So every build gives a port or measure the same
key, whatever lines were added, and the counts need no join to get theirs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidylake.plans import catalog, crossings
from tidylake.plans.lake import DATABASE, Lake, new_lake

PORT, MEASURE = ("port_name", "state", "border"), ("measure",)


def lasting_key(columns: tuple[str, ...]) -> Column:
    """A number for the values of some columns. Null is a value of its own."""
    text = F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})
    return F.conv(F.substring(F.sha2(text, 256), 1, 15), 16, 10).cast("bigint")


def ports(rows: DataFrame) -> DataFrame:
    """One row per port, with the code and place that most of its rows have."""
    def usual(column: str) -> Column:
        value = F.col(column)
        if column != "port_code":
            value = F.when(~F.isnan(value), value)
        return F.mode(value, True).alias(column)

    return rows.groupBy(lasting_key(PORT).alias("port_key"), *PORT).agg(*[usual(c) for c in ("port_code", "latitude", "longitude")])


def build_star(spark: SparkSession, rows: DataFrame, lake: Lake) -> DataFrame:
    """Write and register ``crossing_ports``, ``crossing_measures`` and ``crossing_counts``,
    and return the counts joined to both."""
    tables = {
        "crossing_ports": ports(rows),
        "crossing_measures": rows.select(lasting_key(MEASURE).alias("measure_key"), "measure").distinct(),
        "crossing_counts": rows.select("line_no", "date", "value", lasting_key(PORT).alias("port_key"),
                                       lasting_key(MEASURE).alias("measure_key")),
    }
    for name, table in tables.items():
        folder = f"{lake.root}/warehouse/{name}"
        table.write.mode("overwrite").parquet(folder)
        catalog.register_table(spark, f"{DATABASE}.{name}", folder)
    port, measure, count = (spark.table(f"{DATABASE}.{name}") for name in tables)
    return count.join(port, "port_key").join(measure, "measure_key").select(
        "line_no", "date", "value", "port_key", *PORT, "port_code", "latitude", "longitude", "measure_key", "measure")


def build_crossings_star(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the model from the crossings with standard spellings."""
    return build_star(spark, crossings.standardise_crossings(spark, tables_dir), new_lake(spark))
