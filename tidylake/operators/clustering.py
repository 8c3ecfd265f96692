"""Clustering ports by the mix and seasonality of their traffic.

Each (port name, state) gets a profile: the share of each traffic measure in its
total, and the share of each calendar month. A measure's place in the profile is a hash
of its name, so new or oddly spelled measures need no list of names. Profiles are built
with aggregations alone and clustered with Spark ML's k-means on the executors.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidylake.session import workspace

PORT = ["port_name", "state"]
#: Places for measures in a profile; with so many, a few dozen measures rarely share one.
MEASURE_SLOTS = 1024


def port_profiles(clean: DataFrame) -> DataFrame:
    """Per port: ``total``, ``dominant_measure``, ``peak_month_of_year`` and ``features``.

    Negative counts are entry errors: they are part of the total, but add nothing to the
    shares. A port with no other counts has a profile of zeros.
    """
    value = F.col("value").cast("bigint")
    cells = (clean.where(F.col("value").isNotNull())
             .groupBy(*PORT, F.coalesce("measure", F.lit("(none)")).alias("measure"),
                      F.month("date").alias("moy"))
             .agg(F.sum(value).alias("total"), F.sum(F.greatest(value, F.lit(0))).alias("t")))
    measure_slot = F.pmod(F.xxhash64("measure"), F.lit(MEASURE_SLOTS)).cast("int")
    by_measure = (cells.groupBy(*PORT, "measure").agg(F.sum("total").alias("total"), F.sum("t").alias("t"))
                  .select(*PORT, measure_slot.alias("slot"), "total", "t", "measure",
                          F.lit(None).cast("int").alias("moy")))
    by_month = (cells.groupBy(*PORT, "moy").agg(F.sum("t").alias("t"))
                .select(*PORT, (F.col("moy") + MEASURE_SLOTS - 1).alias("slot"),
                        F.lit(0).cast("bigint").alias("total"), "t",
                        F.lit(None).cast("string").alias("measure"), "moy"))
    slots = (by_measure.unionByName(by_month).groupBy(*PORT, "slot")
             .agg(F.sum("total").alias("total"), F.sum("t").alias("t"),
                  F.max(F.when(F.col("measure").isNotNull(), F.struct("t", "measure"))).alias("measure"),
                  F.max(F.when(F.col("moy").isNotNull(), F.struct("t", "moy"))).alias("month")))
    ports = slots.groupBy(*PORT).agg(
        F.sum("total").alias("total"),
        F.sum(F.when(F.col("slot") < MEASURE_SLOTS, F.col("t"))).alias("counted"),
        F.max("measure").getField("measure").alias("dominant_measure"),
        F.max("month").getField("moy").alias("peak_month_of_year"),
        F.map_from_entries(F.collect_list(F.struct("slot", "t"))).alias("by_slot"))
    counted = F.greatest("counted", F.lit(1))
    shares = F.transform(F.sequence(F.lit(0), F.lit(MEASURE_SLOTS + 11)),
                         lambda i: F.coalesce(F.try_element_at("by_slot", i), F.lit(0)) / counted)
    return ports.select(*PORT, "total", "dominant_measure", "peak_month_of_year",
                        array_to_vector(shares).alias("features"))


def cluster_ports(clean: DataFrame, k: int = 6, seed: int = 7) -> DataFrame:
    """Cluster label of each port with its total, dominant measure and busiest
    calendar month."""
    workspace(clean.sparkSession)
    profiles = port_profiles(clean).checkpoint()
    ports = profiles.count()
    if ports > 1:
        profiles = KMeans(k=max(2, min(k, ports)), seed=seed, featuresCol="features",
                          predictionCol="cluster").fit(profiles).transform(profiles)
    else:  # k-means needs two
        profiles = profiles.withColumn("cluster", F.lit(0))
    return profiles.select(
        *PORT, F.col("cluster").cast("int").alias("cluster"), "total", "dominant_measure",
        "peak_month_of_year")
