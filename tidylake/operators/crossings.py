"""Reports over cleaned crossings.

Every report aggregates first (partial aggregation on the map side, then one
shuffle on the group keys) and applies window functions only to the aggregated
series, whose partitions are bounded by the number of months or ports rather than
by the number of input rows. A port that holds a large share of all rows
therefore never lands in one task before it has been reduced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidylake.functions.dates import month_start, parse_month_or_day
from tidylake.functions.numbers import int_part

SERIES_KEYS = ["port_name", "state", "measure"]


def _year(c: str = "date") -> Column:
    return F.year(F.col(c)).cast("int").alias("year")


def _total(c: str = "value") -> Column:
    # 64-bit sum; NULL values are skipped and an all-NULL group gives NULL.
    return F.sum(F.col(c).cast("bigint"))


def _asc(*cols: str) -> list[Column]:
    return [F.asc_nulls_last(c) for c in cols]


def yearly_totals(clean: DataFrame) -> DataFrame:
    """Total crossings per calendar year, by ascending year."""
    return (clean.groupBy(_year()).agg(_total().alias("total_crossings"))
            .orderBy(*_asc("year")))


def busiest_ports(clean: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` (port name, state) groups with the largest totals."""
    return (clean.groupBy("port_name", "state").agg(_total().alias("total"))
            .orderBy(F.desc_nulls_last("total"), *_asc("port_name", "state"))
            .limit(k))


def yearly_by_border(clean: DataFrame) -> DataFrame:
    """Per year and border: total, distinct port names and the rounded mean count.

    The distinct count is computed in two levels, by (year, border, port) and then
    by (year, border), so no row is duplicated the way a distinct aggregate beside
    other aggregates would be.
    """
    per_port = (clean.groupBy(_year(), "border", "port_name")
                .agg(_total().alias("s"), F.count("value").alias("n")))
    return (per_port.groupBy("year", "border")
            .agg(F.sum("s").alias("total_crossings"),
                 F.count("port_name").alias("num_ports"),
                 F.sum("n").alias("n"))
            .withColumn("avg_per_record",
                        F.when(F.col("n") > 0,
                               F.round(F.col("total_crossings") / F.col("n"), 0)))
            .drop("n")
            .orderBy(*_asc("year", "border")))


def crossings_summary(clean: DataFrame) -> DataFrame:
    """Total per state, border and measure, largest first."""
    return (clean.groupBy("state", "border", "measure")
            .agg(_total().alias("total_crossings"))
            .orderBy(F.desc_nulls_last("total_crossings"),
                     *_asc("state", "border", "measure")))


def monthly_series(clean: DataFrame) -> DataFrame:
    """Monthly total and row count per port, state and measure."""
    return (clean.groupBy(*SERIES_KEYS, month_start("date").alias("month"))
            .agg(_total().alias("total"), F.count(F.lit(1)).alias("records")))


def _month_index(c: str = "month") -> Column:
    return F.year(c) * 12 + F.month(c)


def rolling_12m(series: DataFrame) -> DataFrame:
    """Trailing twelve-calendar-month total for every row of a monthly series."""
    w = (Window.partitionBy(*SERIES_KEYS).orderBy(_month_index())
         .rangeBetween(-11, 0))
    return series.select(*SERIES_KEYS, "month", "total",
                         F.sum("total").over(w).alias("rolling_12m"))


def year_over_year(clean: DataFrame) -> DataFrame:
    """Yearly total per border and measure beside the previous calendar year's."""
    yearly = clean.groupBy("border", "measure", _year()).agg(_total().alias("total"))
    prev = Window.partitionBy("border", "measure").orderBy("year").rangeBetween(-1, -1)
    out = yearly.withColumn("prev_total", F.max("total").over(prev))
    change = F.col("total") - F.col("prev_total")
    return out.select(
        "border", "measure", "year", "total", "prev_total", change.alias("change"),
        F.when(F.col("prev_total") != 0,
               change.cast("double") / F.col("prev_total")).alias("pct_change"))


def port_rank_by_year(clean: DataFrame, k: int = 10) -> DataFrame:
    """Ports ranked by yearly total; ties share a rank and all ranks <= k stay."""
    totals = (clean.groupBy(_year(), "port_name", "state").agg(_total().alias("total"))
              .where(F.col("total").isNotNull()))
    w = Window.partitionBy("year").orderBy(F.desc("total"))
    return (totals.withColumn("rank", F.rank().over(w).cast("int"))
            .where(F.col("rank") <= k))


def measure_share(clean: DataFrame) -> DataFrame:
    """Each measure's share of its border's yearly total."""
    totals = clean.groupBy(_year(), "border", "measure").agg(_total().alias("total"))
    denom = F.sum("total").over(Window.partitionBy("year", "border"))
    return totals.withColumn(
        "share", F.when(denom != 0, F.col("total").cast("double") / denom))


def peak_months(series: DataFrame) -> DataFrame:
    """The busiest month of every series; the earliest month wins a tie."""
    order = F.struct(F.col("total"), (-_month_index()).alias("m"))
    return (series.groupBy(*SERIES_KEYS)
            .agg(F.max_by("month", order).alias("peak_month"),
                 F.max("total").alias("peak_total"),
                 F.count(F.lit(1)).alias("months"),
                 F.count("total").alias("valued"))
            .where(F.col("valued") > 0).drop("valued"))


def series_gaps(clean: DataFrame) -> DataFrame:
    """Maximal runs of missing months inside each series."""
    months = clean.select(*SERIES_KEYS, month_start("date").alias("month")).distinct()
    w = Window.partitionBy(*SERIES_KEYS).orderBy("month")
    nxt = months.withColumn("next_month", F.lead("month").over(w))
    missing = F.months_between("next_month", "month").cast("int") - 1
    return (nxt.where(missing > 0)
            .select(*SERIES_KEYS,
                    F.add_months("month", 1).alias("gap_start"),
                    F.add_months("next_month", -1).alias("gap_end"),
                    missing.alias("missing_months")))


def outliers(series: DataFrame, min_months: int = 12, z: float = 3.0) -> DataFrame:
    """Months more than ``z`` population standard deviations from their series mean."""
    valued = series.where(F.col("total").isNotNull())
    w = Window.partitionBy(*SERIES_KEYS)
    stats = (valued
             .withColumn("n", F.count(F.lit(1)).over(w))
             .withColumn("mean", F.avg("total").over(w))
             .withColumn("std", F.stddev_pop("total").over(w)))
    dev = F.col("total") - F.col("mean")
    return (stats.where((F.col("n") >= min_months) & (F.col("std") > 0)
                        & (F.abs(dev) > z * F.col("std")))
            .select(*SERIES_KEYS, "month", "total", "mean", "std",
                    (dev / F.col("std")).alias("z")))


def approx_ports(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct port names per year and border (HyperLogLog++)."""
    return (clean.groupBy(_year(), "border")
            .agg(F.approx_count_distinct("port_name", rsd).alias("approx_ports")))


def approx_value_quantiles(clean: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of the count per measure."""
    valued = clean.where(F.col("value").isNotNull())
    q = F.percentile_approx("value", [0.5, 0.9, 0.99], accuracy)
    return (valued.groupBy("measure")
            .agg(F.count(F.lit(1)).alias("rows"), q.alias("q"))
            .select("measure", "rows", *[F.col("q")[i].cast("int").alias(n)
                                         for i, n in enumerate(["p50", "p90", "p99"])]))


def conflicts(clean: DataFrame) -> DataFrame:
    """Port, month and measure keys reported with two or more different counts."""
    keys = ["port_name", "state", "measure", "date"]
    return (clean.groupBy(*keys)
            .agg(F.count_distinct("value").alias("n_values"),
                 F.min("value").alias("min_value"), F.max("value").alias("max_value"),
                 F.count(F.lit(1)).alias("rows"))
            .where(F.col("n_values") >= 2))


def dedupe_rows(clean: DataFrame) -> DataFrame:
    """Rows that repeat every field but the line number, collapsed with a count."""
    cols = [c for c in clean.columns if c != "line_no"]
    return (clean.groupBy(*cols)
            .agg(F.count(F.lit(1)).alias("copies"), F.min("line_no").alias("first_line_no")))


def raw_profile(raw: DataFrame) -> DataFrame:
    """Per raw column: rows, NULLs, empty strings, distinct values and values the
    cleaning cannot parse.

    One scan: every row is unpivoted into (column, value as text, flags), the
    entries are counted per distinct value (combined on the map side), and the
    per-value counts are summed per column. Values compare exactly: numbers by
    their text form.
    """
    cols = [c for c in raw.columns if c != "line_no"]
    text = {f.name for f in raw.schema.fields if f.dataType.simpleString() == "string"}

    def unparsed(c: str) -> Column:
        nonempty = F.col(c).isNotNull() & (F.col(c) != "")
        if c == "date":
            return nonempty & parse_month_or_day("date").isNull()
        if c == "value":
            return nonempty & int_part("value").isNull()
        return F.lit(False)

    entries = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("v"),
                 ((F.col(c) == "") if c in text else F.lit(False)).alias("empty"),
                 unparsed(c).alias("bad"))
        for c in cols]))
    per_value = (raw.select(entries.alias("e")).select("e.*")
                 .groupBy("column_name", "v")
                 .agg(F.count(F.lit(1)).alias("n"), F.max("empty").alias("empty"),
                      F.max("bad").alias("bad")))
    checked = F.lit(None).cast("bigint")
    out = per_value.groupBy("column_name").agg(
        F.sum("n").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("v").isNull(), F.col("n"))), F.lit(0)).alias("nulls"),
        F.coalesce(F.sum(F.when(F.col("empty"), F.col("n"))), F.lit(0)).alias("empties"),
        F.count("v").alias("distinct_values"),
        F.coalesce(F.sum(F.when(F.col("bad"), F.col("n"))), F.lit(0)).alias("bad"))
    return out.select(
        "column_name", "rows", "nulls", "empties", "distinct_values",
        F.when(F.col("column_name").isin("date", "value"), F.col("bad")).otherwise(checked)
        .alias("unparsed"))


def compare_editions(old: DataFrame, new: DataFrame) -> DataFrame:
    """Counts that differ between two cleaned editions of the crossing file.

    Each edition's count of a port, month and measure is that of its last line. Both are
    found in one aggregate, so no join is needed and a hot port is reduced before the
    shuffle.
    """
    lines = old.withColumn("is_new", F.lit(False)).unionByName(new.withColumn("is_new", F.lit(True)))

    def last(is_new: bool) -> Column:
        return F.max_by(F.struct("value"), F.when(F.col("is_new") == is_new, F.col("line_no")))

    found = lines.groupBy("port_name", "state", "measure", "date").agg(last(False).alias("old"), last(True).alias("new"))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "withdrawn").otherwise("revised")
    return found.where(~F.col("old").eqNullSafe(F.col("new"))).select(
        "port_name", "state", "measure", "date", change.alias("change"),
        F.col("old.value").alias("old_value"), F.col("new.value").alias("new_value"))


def seasonal(clean: DataFrame) -> DataFrame:
    """Monthly totals per border and measure, with their trend (a centred twelve-month mean),
    the factor of their month of the year and the total freed from it."""
    totals = (clean.groupBy("border", "measure", month_start("date").alias("month"))
              .agg(_total().alias("total")).where("total is not null")
              .withColumn("number", F.year("month") * 12 + F.month("month")))
    series = Window.partitionBy("border", "measure")
    near = series.orderBy("number")
    ends = F.sum("total").over(near.rangeBetween(-6, -6)) + F.sum("total").over(near.rangeBetween(6, 6))
    trend = F.when(F.count("total").over(near.rangeBetween(-6, 6)) == 13,
                   (F.sum("total").over(near.rangeBetween(-5, 5)) + ends / 2) / 12)
    rows = totals.withColumn("trend", trend).withColumn("of_year", F.month("month")).withColumn(
        "ratio", F.when(F.col("trend") != 0, F.col("total") / F.col("trend")))
    means = rows.groupBy("border", "measure", "of_year").agg(F.avg("ratio").alias("mean"))
    whole = F.when(F.count("mean").over(series) == 12, F.avg("mean").over(series))
    factors = means.withColumn("whole", whole).select(
        F.col("border").alias("_border"), F.col("measure").alias("_measure"), F.col("of_year").alias("_of_year"),
        F.when(F.col("whole") != 0, F.col("mean") / F.col("whole")).alias("factor"))
    same = (F.col("border").eqNullSafe(F.col("_border")) & F.col("measure").eqNullSafe(F.col("_measure"))
            & (F.col("of_year") == F.col("_of_year")))
    return rows.join(factors, same).select("border", "measure", "month", "total", "trend", "factor",
                                           F.when(F.col("factor") != 0, F.col("total") / F.col("factor")).alias("adjusted"))
