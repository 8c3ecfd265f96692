"""Twelve-month forecasts of monthly crossing totals per port and measure.

A seasonal model with a damped trend, computed with aggregates and joins only. The
level of a series is its mean over the last twelve months. A calendar month's factor
is its mean by the mean of all months, over the whole history; each year counts half
as much as the one after it. The trend is the square root of the ratio of the last
twelve months' total to the twelve months before them, so a short burst fades and a
lasting rise still shows. The forecast is the product of the three. A calendar month
that a series never had takes the level alone.
Each series is forecast for the twelve months after its own last reported
month. Counts cannot be negative, so a forecast is never below zero (negative
counts in the file are entry errors).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidylake.operators.crossings import SERIES_KEYS
from tidylake.session import workspace

HORIZON = 12


def _idx(c: str = "month") -> Column:
    return F.year(c) * 12 + F.month(c) - 1


def _on(a: DataFrame, b: DataFrame, keys: list[str]) -> Column:
    cond = None
    for k in keys:
        term = a[k].eqNullSafe(b[k])
        cond = term if cond is None else cond & term
    return cond


def forecast(series: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Forecast rows: the series keys, ``month``, ``forecast`` (bigint),
    ``seasonal_base`` (level and seasonal factor), ``trend`` and ``history_months``."""
    workspace(series.sparkSession)
    # The series feeds four branches; checkpointing it once keeps the raw input
    # from being read and aggregated again for each of them.
    valued = series.where(F.col("total").isNotNull()).withColumn("i", _idx()).checkpoint()
    last = valued.groupBy(*SERIES_KEYS).agg(F.max("i").alias("last_i"),
                                            F.count(F.lit(1)).alias("history_months"))
    v, lst = valued.alias("v"), last.alias("l")
    h = v.join(lst, _on(v, lst, SERIES_KEYS))
    h = h.select(*[F.col(f"v.{k}").alias(k) for k in SERIES_KEYS], "v.i", "v.total",
                 "l.last_i", "l.history_months")
    age = F.col("last_i") - F.col("i")
    weight = F.pow(F.lit(0.5), F.floor(age / 12))
    weighted_mean = F.sum(F.col("total") * weight) / F.sum(weight)
    stats = (h.groupBy(*SERIES_KEYS, "last_i", "history_months")
             .agg(F.sum(F.when(age < 12, F.col("total"))).alias("recent"),
                  F.sum(F.when((age >= 12) & (age < 24), F.col("total"))).alias("before"),
                  F.avg(F.when(age < 12, F.col("total"))).alias("level"),
                  weighted_mean.alias("mean")))
    ratio = F.when((F.col("before") > 0) & (F.col("recent") >= 0),
                   F.col("recent") / F.col("before")).otherwise(1.0)
    stats = stats.withColumn("trend", F.sqrt(ratio))
    seasonal = (h.groupBy(*SERIES_KEYS, (F.col("i") % 12).alias("moy"))
                .agg(weighted_mean.alias("month_mean")))
    steps = stats.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("h"))
    steps = steps.withColumn("target", F.col("last_i") + F.col("h")).withColumn(
        "moy", F.col("target") % 12)
    s, z = steps.alias("s"), seasonal.alias("z")
    joined = s.join(z, _on(s, z, SERIES_KEYS + ["moy"]), "left").select(
        *[F.col(f"s.{k}").alias(k) for k in SERIES_KEYS], "s.target", "s.trend",
        "s.level", "s.mean", "s.history_months", "z.month_mean")
    factor = F.when(F.col("mean") > 0, F.col("month_mean") / F.col("mean"))
    base = F.col("level") * F.coalesce(factor, F.lit(1.0))
    month = F.make_date((F.col("target") / 12).cast("int"), (F.col("target") % 12 + 1).cast("int"),
                        F.lit(1))
    return joined.select(*SERIES_KEYS, month.alias("month"),
                         F.greatest(F.lit(0), F.round(base * F.col("trend")).cast("bigint"))
                         .alias("forecast"),
                         base.alias("seasonal_base"), "trend", "history_months")
