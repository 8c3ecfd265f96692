"""Crossing jobs and reports, each a function of ``(spark, tables_dir)``.

Read-only reports clean the raw file inside their own plan: cleaning is a narrow
projection and filter, so it fuses with the scan and the report's partial
aggregation into one stage, and the Parquet scan reads only the columns the
report needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidylake.operators import crossings as ops
from tidylake.operators.cleaning import clean_crossings as clean_rows
from tidylake.operators.current import CurrentSpec, merge_batch
from tidylake.operators.variants import port_name_variants as name_variants
from tidylake.operators.variants import standard_spellings, standardise_names
from tidylake.plans import jobs
from tidylake.plans.catalog import describe_table as describe
from tidylake.plans.catalog import discover_partitions as discover
from tidylake.plans.catalog import show_create_table as show_create
from tidylake.plans.exports import export_by_date as export_dated, export_csv, read_export
from tidylake.plans.lake import CROSSINGS_TABLE, DATABASE, Lake, new_lake
from tidylake.session import table_path
from tidylake.sources.tables import crossings_raw


def cleaned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned crossings as a plan over the raw table (nothing written)."""
    return clean_rows(crossings_raw(spark, tables_dir))


def clean_crossings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the cleaning job: write cleaned Parquet into a new lake, append a run
    record, register ``data_warehouse.border_crossing``; return the table."""
    lake = new_lake(spark)
    return jobs.run_clean_crossings(spark, crossings_raw(spark, tables_dir), lake,
                                    table_path(tables_dir, "crossings_raw"))


def cleaned_lake(spark: SparkSession, tables_dir: str) -> tuple[Lake, DataFrame]:
    lake = new_lake(spark)
    out = jobs.run_clean_crossings(spark, crossings_raw(spark, tables_dir), lake,
                                   table_path(tables_dir, "crossings_raw"))
    return lake, out


def yearly_crossings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total crossings per calendar year."""
    return ops.yearly_totals(cleaned(spark, tables_dir))


def busiest_ports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten (port name, state) groups with the largest totals."""
    return ops.busiest_ports(cleaned(spark, tables_dir))


def yearly_by_border(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per year and border: total, distinct port names, rounded mean count."""
    return ops.yearly_by_border(cleaned(spark, tables_dir))


SUMMARY_SCHEMA = "state string, border string, measure string, total_crossings bigint"


def crossings_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total crossings per state, border and measure, largest first."""
    return ops.crossings_summary(cleaned(spark, tables_dir))


def crossings_summary_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the state-border-measure summary as CSV into a new folder of a new
    lake and return the export read back."""
    lake = new_lake(spark)
    path = export_csv(ops.crossings_summary(cleaned(spark, tables_dir)),
                      lake.exports("crossings_summary"))
    return read_export(spark, path, SUMMARY_SCHEMA)


def export_by_date(spark: SparkSession, tables_dir: str, run_date: str = "2025-07-01") -> DataFrame:
    """Export the summary under a folder for ``run_date``; return every dated
    export of the folder read back with its ``run_date``."""
    lake = new_lake(spark)
    base = lake.exports("crossings_summary_by_date")
    export_dated(ops.crossings_summary(cleaned(spark, tables_dir)), base, run_date)
    out = (spark.read.option("header", "true").option("escape", '"')
           .schema(SUMMARY_SCHEMA + ", run_date date").csv(base))
    return out


REPORTS = {
    "yearly_crossings": (ops.yearly_totals, "year int, total_crossings bigint"),
    "busiest_ports": (ops.busiest_ports, "port_name string, state string, total bigint"),
    "yearly_by_border": (ops.yearly_by_border, "year int, border string, total_crossings "
                         "bigint, num_ports bigint, avg_per_record double"),
    "crossings_summary_export": (ops.crossings_summary, SUMMARY_SCHEMA),
}


def export_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the four crossing reports, each into its own new folder, and report
    the number of data rows each export holds (counted from the files)."""
    lake = new_lake(spark)
    clean = cleaned(spark, tables_dir)
    counts = None
    for name, (report, schema) in REPORTS.items():
        path = export_csv(report(clean), lake.exports(name))
        rows = read_export(spark, path, schema).groupBy().count().select(
            F.lit(name).alias("report"), F.col("count").alias("rows"))
        counts = rows if counts is None else counts.unionByName(rows)
    return counts


def monthly_port_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly totals per port, state and measure."""
    return ops.monthly_series(cleaned(spark, tables_dir))


def port_rolling_12m(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trailing twelve-month totals per port and measure."""
    return ops.rolling_12m(ops.monthly_series(cleaned(spark, tables_dir)))


def yoy_by_border_measure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year-over-year change per border and measure."""
    return ops.year_over_year(cleaned(spark, tables_dir))


def port_rank_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top ten ports of every year, ties sharing a rank."""
    return ops.port_rank_by_year(cleaned(spark, tables_dir))


def measure_share_by_border(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each measure in its border's yearly total."""
    return ops.measure_share(cleaned(spark, tables_dir))


def port_peak_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Busiest month of every port and measure."""
    return ops.peak_months(ops.monthly_series(cleaned(spark, tables_dir)))


def series_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of missing months inside each port and measure series."""
    return ops.series_gaps(cleaned(spark, tables_dir))


def crossings_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Months more than three standard deviations from their series mean."""
    return ops.outliers(ops.monthly_series(cleaned(spark, tables_dir)))


def approx_ports_by_year_border(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct port names per year and border."""
    return ops.approx_ports(cleaned(spark, tables_dir))


def approx_value_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate count quantiles per measure."""
    return ops.approx_value_quantiles(cleaned(spark, tables_dir))


def crossings_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys reported more than once with different counts."""
    return ops.conflicts(cleaned(spark, tables_dir))


def crossings_dedupe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned rows repeating every field, collapsed with a copy count."""
    return ops.dedupe_rows(cleaned(spark, tables_dir))


def port_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Port names differing only in case, spacing or Unicode composition."""
    return name_variants(cleaned(spark, tables_dir))


def standardise_crossings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the cleaned crossings with one spelling per port, state, border and measure
    beside the cleaned table."""
    lake, clean = cleaned_lake(spark, tables_dir)
    path, names = f"{lake.crossings_clean}_standard", lake.state("standard_spellings")
    standard_spellings(clean).write.parquet(names)
    standardise_names(clean, spark.read.parquet(names)).write.parquet(path)
    return spark.read.parquet(path)


def raw_crossings_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per raw column: NULLs, empties, distinct values and unparseable values."""
    return ops.raw_profile(crossings_raw(spark, tables_dir))


def crossings_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the dropped raw rows, with their first failing rule, beside the
    cleaned output of a new lake; return them."""
    lake = new_lake(spark)
    return jobs.write_crossings_quarantine(spark, crossings_raw(spark, tables_dir), lake)


CURRENT_COUNTS_SPEC = CurrentSpec(
    keys=("port_name", "state", "measure", "date"),
    identity=("line_no",),
    order=("line_no",),
    carry=("line_no", "port_code", "border", "value", "latitude", "longitude"),
    count_col="versions",
)

CURRENT_COUNTS_COLUMNS = ["port_name", "state", "measure", "date", "line_no", "port_code",
                          "border", "value", "latitude", "longitude", "versions"]


def merge_current_counts(spark: SparkSession, state_dir: str, batch: DataFrame) -> DataFrame:
    """Upsert a batch of cleaned rows into the current-counts table."""
    merged = merge_batch(spark, state_dir, batch, CURRENT_COUNTS_SPEC, dedupe_batch=False)
    return merged.select(*CURRENT_COUNTS_COLUMNS)


def crossings_current_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current count per port, state, measure and month; later lines win."""
    lake = new_lake(spark)
    return merge_current_counts(spark, lake.state("crossings_current"),
                                cleaned(spark, tables_dir))


def seasonal_crossings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trend, season and adjusted totals per border, measure and month."""
    return ops.seasonal(cleaned(spark, tables_dir))


def write_crossings_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write cleaned crossings partitioned by year and register that table."""
    lake = new_lake(spark)
    return jobs.write_by_year(spark, cleaned(spark, tables_dir), lake.crossings_by_year,
                              f"{DATABASE}.border_crossing_by_year")


def discover_partitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the year-partitioned table, discover its partition folders and list
    them."""
    lake = new_lake(spark)
    name = f"{DATABASE}.border_crossing_by_year"
    jobs.write_by_year(spark, cleaned(spark, tables_dir), lake.crossings_by_year, name)
    return discover(spark, name)


def register_crossings(spark: SparkSession, tables_dir: str) -> Lake:
    lake, _ = cleaned_lake(spark, tables_dir)
    return lake


def describe_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean and register the crossings, then list the table's columns from the
    catalog."""
    register_crossings(spark, tables_dir)
    return describe(spark, CROSSINGS_TABLE)


def show_create_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean and register the crossings, then return the table's definition."""
    register_crossings(spark, tables_dir)
    return show_create(spark, CROSSINGS_TABLE)




# Result SQL (DuckDB) stating what each crossing report returns, over the raw
# table registered as view ``crossings_raw``. Tests compare the reports with it.
CLEANED_CROSSINGS_SQL = r"""
cleaned AS (
  SELECT line_no, port_name, state, port_code, border,
    COALESCE(
      CASE WHEN regexp_full_match(date, '(0[1-9]|1[0-2])/[0-9]{4}')
           THEN make_date(CAST(substr(date, 4, 4) AS INTEGER), CAST(substr(date, 1, 2) AS INTEGER), 1) END,
      CASE WHEN regexp_full_match(date, '(January|February|March|April|May|June|July|August|September|October|November|December) [0-9]{4}')
           THEN CAST(strptime(date, '%B %Y') AS DATE) END,
      CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
           THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END) AS date,
    measure,
    CASE WHEN regexp_full_match(trim(value), '[+-]?[0-9]+([.][0-9]+)?')
         THEN TRY_CAST(regexp_extract(trim(value), '^[+-]?[0-9]+') AS INTEGER) END AS value,
    latitude, longitude
  FROM crossings_raw
  WHERE port_name IS NOT NULL AND port_name <> '' AND date IS NOT NULL AND date <> ''
    AND value IS NOT NULL AND value <> ''
),
clean AS (SELECT * FROM cleaned WHERE date IS NOT NULL)
"""

CLEAN_CROSSINGS_SQL = "WITH " + CLEANED_CROSSINGS_SQL + " SELECT * FROM clean"

YEARLY_CROSSINGS_SQL = "WITH " + CLEANED_CROSSINGS_SQL + """
SELECT CAST(year(date) AS INTEGER) AS year, CAST(sum(value) AS BIGINT) AS total_crossings
FROM clean GROUP BY 1 ORDER BY 1"""

BUSIEST_PORTS_SQL = "WITH " + CLEANED_CROSSINGS_SQL + """
SELECT port_name, state, CAST(sum(value) AS BIGINT) AS total FROM clean
GROUP BY port_name, state
ORDER BY total DESC NULLS LAST, port_name ASC NULLS LAST, state ASC NULLS LAST LIMIT 10"""

YEARLY_BY_BORDER_SQL = "WITH " + CLEANED_CROSSINGS_SQL + """
SELECT CAST(year(date) AS INTEGER) AS year, border, CAST(sum(value) AS BIGINT) AS total_crossings,
       count(DISTINCT port_name) AS num_ports,
       CAST(round(avg(value)) AS DOUBLE) AS avg_per_record
FROM clean GROUP BY 1, 2 ORDER BY 1, 2 NULLS LAST"""

CROSSINGS_SUMMARY_SQL = "WITH " + CLEANED_CROSSINGS_SQL + """
SELECT state, border, measure, CAST(sum(value) AS BIGINT) AS total_crossings FROM clean
GROUP BY 1, 2, 3
ORDER BY total_crossings DESC NULLS LAST, state NULLS LAST, border NULLS LAST, measure NULLS LAST"""

MONTHLY_PORT_SERIES_SQL = "WITH " + CLEANED_CROSSINGS_SQL + """
SELECT port_name, state, measure, CAST(date_trunc('month', date) AS DATE) AS month,
       CAST(sum(value) AS BIGINT) AS total, count(*) AS records
FROM clean GROUP BY 1, 2, 3, 4"""

_SERIES = "WITH " + CLEANED_CROSSINGS_SQL + """, series AS (
SELECT port_name, state, measure, CAST(date_trunc('month', date) AS DATE) AS month,
       CAST(sum(value) AS BIGINT) AS total, count(*) AS records
FROM clean GROUP BY 1, 2, 3, 4)"""

PORT_ROLLING_12M_SQL = _SERIES + """
SELECT a.port_name, a.state, a.measure, a.month, a.total,
       (SELECT CAST(sum(b.total) AS BIGINT) FROM series b
        WHERE b.port_name IS NOT DISTINCT FROM a.port_name AND b.state IS NOT DISTINCT FROM a.state
          AND b.measure IS NOT DISTINCT FROM a.measure
          AND b.month > a.month - INTERVAL 12 MONTH AND b.month <= a.month) AS rolling_12m
FROM series a"""

YOY_BY_BORDER_MEASURE_SQL = "WITH " + CLEANED_CROSSINGS_SQL + """, y AS (
SELECT border, measure, CAST(year(date) AS INTEGER) AS year, CAST(sum(value) AS BIGINT) AS total
FROM clean GROUP BY 1, 2, 3)
SELECT a.border, a.measure, a.year, a.total, p.total AS prev_total, a.total - p.total AS change,
       CASE WHEN p.total <> 0 THEN CAST(a.total - p.total AS DOUBLE) / p.total END AS pct_change
FROM y a LEFT JOIN y p ON p.border IS NOT DISTINCT FROM a.border
  AND p.measure IS NOT DISTINCT FROM a.measure AND p.year = a.year - 1"""

PORT_RANK_BY_YEAR_SQL = "WITH " + CLEANED_CROSSINGS_SQL + """, t AS (
SELECT CAST(year(date) AS INTEGER) AS year, port_name, state, CAST(sum(value) AS BIGINT) AS total
FROM clean GROUP BY 1, 2, 3 HAVING sum(value) IS NOT NULL)
SELECT * FROM (SELECT *, CAST(rank() OVER (PARTITION BY year ORDER BY total DESC) AS INTEGER) AS rank
FROM t) WHERE rank <= 10"""

MEASURE_SHARE_BY_BORDER_SQL = "WITH " + CLEANED_CROSSINGS_SQL + """, t AS (
SELECT CAST(year(date) AS INTEGER) AS year, border, measure, CAST(sum(value) AS BIGINT) AS total
FROM clean GROUP BY 1, 2, 3)
SELECT *, CASE WHEN sum(total) OVER (PARTITION BY year, border) <> 0
   THEN CAST(total AS DOUBLE) / sum(total) OVER (PARTITION BY year, border) END AS share FROM t"""

PORT_PEAK_MONTH_SQL = _SERIES + """
SELECT port_name, state, measure,
       min(month) FILTER (WHERE total = mx) AS peak_month, max(mx) AS peak_total, count(*) AS months
FROM (SELECT *, max(total) OVER (PARTITION BY port_name, state, measure) AS mx FROM series)
GROUP BY 1, 2, 3 HAVING max(mx) IS NOT NULL"""

SERIES_GAPS_SQL = "WITH " + CLEANED_CROSSINGS_SQL + """, m AS (
SELECT DISTINCT port_name, state, measure, CAST(date_trunc('month', date) AS DATE) AS month FROM clean),
n AS (SELECT *, lead(month) OVER (PARTITION BY port_name, state, measure ORDER BY month) AS nxt FROM m)
SELECT port_name, state, measure, CAST(month + INTERVAL 1 MONTH AS DATE) AS gap_start,
       CAST(nxt - INTERVAL 1 MONTH AS DATE) AS gap_end,
       CAST(datediff('month', month, nxt) - 1 AS INTEGER) AS missing_months
FROM n WHERE datediff('month', month, nxt) > 1"""

CROSSINGS_OUTLIERS_SQL = _SERIES + """, s AS (
SELECT *, count(*) OVER w AS n, avg(total) OVER w AS mean, stddev_pop(total) OVER w AS std
FROM series WHERE total IS NOT NULL
WINDOW w AS (PARTITION BY port_name, state, measure))
SELECT port_name, state, measure, month, total, mean, std, (total - mean) / std AS z
FROM s WHERE n >= 12 AND std > 0 AND abs(total - mean) > 3 * std"""

CROSSINGS_CONFLICTS_SQL = "WITH " + CLEANED_CROSSINGS_SQL + """
SELECT port_name, state, measure, date, count(DISTINCT value) AS n_values,
       min(value) AS min_value, max(value) AS max_value, count(*) AS rows
FROM clean GROUP BY 1, 2, 3, 4 HAVING count(DISTINCT value) >= 2"""

CROSSINGS_DEDUPE_SQL = "WITH " + CLEANED_CROSSINGS_SQL + """
SELECT port_name, state, port_code, border, date, measure, value, latitude, longitude,
       count(*) AS copies, min(line_no) AS first_line_no
FROM clean GROUP BY ALL"""

CROSSINGS_CURRENT_COUNTS_SQL = "WITH " + CLEANED_CROSSINGS_SQL + """
SELECT port_name, state, measure, date, line_no, port_code, border, value, latitude, longitude,
       count(*) OVER (PARTITION BY port_name, state, measure, date) AS versions
FROM clean
QUALIFY row_number() OVER (PARTITION BY port_name, state, measure, date ORDER BY line_no DESC) = 1"""

CROSSINGS_QUARANTINE_SQL = r"""
SELECT line_no, reason, date AS raw_date, value AS raw_value FROM (
  SELECT *, CASE
    WHEN port_name IS NULL OR port_name = '' THEN 'missing_port_name'
    WHEN date IS NULL OR date = '' THEN 'missing_date'
    WHEN value IS NULL OR value = '' THEN 'missing_value'
    WHEN NOT (regexp_full_match(date, '(0[1-9]|1[0-2])/[0-9]{4}')
      OR regexp_full_match(date, '(January|February|March|April|May|June|July|August|September|October|November|December) [0-9]{4}')
      OR (regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(date, '%Y-%m-%d') IS NOT NULL))
      THEN 'bad_date' END AS reason
  FROM crossings_raw) WHERE reason IS NOT NULL"""

WRITE_CROSSINGS_BY_YEAR_SQL = "WITH " + CLEANED_CROSSINGS_SQL + """
SELECT *, CAST(year(date) AS INTEGER) AS year FROM clean"""

DISCOVER_PARTITIONS_SQL = "WITH " + CLEANED_CROSSINGS_SQL + """
SELECT DISTINCT 'year=' || CAST(year(date) AS VARCHAR) AS partition FROM clean"""

EXPORT_BY_DATE_SQL = "WITH " + CLEANED_CROSSINGS_SQL + """
SELECT state, border, measure, CAST(sum(value) AS BIGINT) AS total_crossings,
       DATE '2025-07-01' AS run_date FROM clean GROUP BY 1, 2, 3"""

EXPORT_REPORTS_SQL = "WITH " + CLEANED_CROSSINGS_SQL + """
SELECT 'yearly_crossings' AS report, count(DISTINCT year(date)) AS rows FROM clean
UNION ALL SELECT 'busiest_ports', least(10, (SELECT count(*) FROM (SELECT DISTINCT port_name, state FROM clean)))
UNION ALL SELECT 'yearly_by_border', (SELECT count(*) FROM (SELECT DISTINCT year(date), border FROM clean))
UNION ALL SELECT 'crossings_summary_export', (SELECT count(*) FROM (SELECT DISTINCT state, border, measure FROM clean))"""

READ_CROSSINGS_CSV_SQL = """
SELECT line_no, nullif(port_name, '') AS port_name, nullif(state, '') AS state, port_code,
       nullif(border, '') AS border, nullif(date, '') AS date, nullif(measure, '') AS measure,
       nullif(value, '') AS value, latitude, longitude, nullif(point, '') AS point
FROM crossings_raw"""

DESCRIBE_TABLE_SQL = """
SELECT * FROM (VALUES ('line_no', 'bigint', NULL), ('port_name', 'string', NULL),
  ('state', 'string', NULL), ('port_code', 'int', NULL), ('border', 'string', NULL),
  ('date', 'date', NULL), ('measure', 'string', NULL), ('value', 'int', NULL),
  ('latitude', 'double', NULL), ('longitude', 'double', NULL)) AS t(col_name, data_type, comment)"""


def crossings_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next twelve monthly totals of every port and measure series."""
    from tidylake.operators.forecast import forecast
    return forecast(ops.monthly_series(cleaned(spark, tables_dir)))


def port_profile_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ports clustered by the mix and seasonality of their traffic."""
    from tidylake.operators.clustering import cluster_ports
    return cluster_ports(cleaned(spark, tables_dir))

RAW_CROSSINGS_PROFILE_SQL = r"""
SELECT 'port_name' AS column_name, count(*) AS rows, count(*) FILTER (WHERE port_name IS NULL) AS nulls,
       CAST(count(*) FILTER (WHERE port_name = '') AS BIGINT) AS empties, count(DISTINCT port_name) AS distinct_values,
       CAST(NULL AS BIGINT) AS unparsed
FROM crossings_raw
UNION ALL
SELECT 'state' AS column_name, count(*) AS rows, count(*) FILTER (WHERE state IS NULL) AS nulls,
       CAST(count(*) FILTER (WHERE state = '') AS BIGINT) AS empties, count(DISTINCT state) AS distinct_values,
       CAST(NULL AS BIGINT) AS unparsed
FROM crossings_raw
UNION ALL
SELECT 'port_code' AS column_name, count(*) AS rows, count(*) FILTER (WHERE port_code IS NULL) AS nulls,
       CAST(0 AS BIGINT) AS empties, count(DISTINCT port_code) AS distinct_values,
       CAST(NULL AS BIGINT) AS unparsed
FROM crossings_raw
UNION ALL
SELECT 'border' AS column_name, count(*) AS rows, count(*) FILTER (WHERE border IS NULL) AS nulls,
       CAST(count(*) FILTER (WHERE border = '') AS BIGINT) AS empties, count(DISTINCT border) AS distinct_values,
       CAST(NULL AS BIGINT) AS unparsed
FROM crossings_raw
UNION ALL
SELECT 'date' AS column_name, count(*) AS rows, count(*) FILTER (WHERE date IS NULL) AS nulls,
       CAST(count(*) FILTER (WHERE date = '') AS BIGINT) AS empties, count(DISTINCT date) AS distinct_values,
       count(*) FILTER (WHERE date <> '' AND NOT (regexp_full_match(date, '(0[1-9]|1[0-2])/[0-9]{4}') OR regexp_full_match(date, '(January|February|March|April|May|June|July|August|September|October|November|December) [0-9]{4}') OR (regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(date, '%Y-%m-%d') IS NOT NULL))) AS unparsed
FROM crossings_raw
UNION ALL
SELECT 'measure' AS column_name, count(*) AS rows, count(*) FILTER (WHERE measure IS NULL) AS nulls,
       CAST(count(*) FILTER (WHERE measure = '') AS BIGINT) AS empties, count(DISTINCT measure) AS distinct_values,
       CAST(NULL AS BIGINT) AS unparsed
FROM crossings_raw
UNION ALL
SELECT 'value' AS column_name, count(*) AS rows, count(*) FILTER (WHERE value IS NULL) AS nulls,
       CAST(count(*) FILTER (WHERE value = '') AS BIGINT) AS empties, count(DISTINCT value) AS distinct_values,
       count(*) FILTER (WHERE value <> '' AND NOT coalesce(regexp_full_match(trim(value), '[+-]?[0-9]+([.][0-9]+)?') AND TRY_CAST(regexp_extract(trim(value), '^[+-]?[0-9]+') AS INTEGER) IS NOT NULL, false)) AS unparsed
FROM crossings_raw
UNION ALL
SELECT 'latitude' AS column_name, count(*) AS rows, count(*) FILTER (WHERE latitude IS NULL) AS nulls,
       CAST(0 AS BIGINT) AS empties, count(DISTINCT latitude) AS distinct_values,
       CAST(NULL AS BIGINT) AS unparsed
FROM crossings_raw
UNION ALL
SELECT 'longitude' AS column_name, count(*) AS rows, count(*) FILTER (WHERE longitude IS NULL) AS nulls,
       CAST(0 AS BIGINT) AS empties, count(DISTINCT longitude) AS distinct_values,
       CAST(NULL AS BIGINT) AS unparsed
FROM crossings_raw
UNION ALL
SELECT 'point' AS column_name, count(*) AS rows, count(*) FILTER (WHERE point IS NULL) AS nulls,
       CAST(count(*) FILTER (WHERE point = '') AS BIGINT) AS empties, count(DISTINCT point) AS distinct_values,
       CAST(NULL AS BIGINT) AS unparsed
FROM crossings_raw"""

SEASONAL_CROSSINGS_SQL = "WITH " + CLEANED_CROSSINGS_SQL + """, m AS (
SELECT border, measure, CAST(date_trunc('month', date) AS DATE) AS month, CAST(sum(value) AS BIGINT) AS total
FROM clean GROUP BY 1, 2, 3 HAVING sum(value) IS NOT NULL),
t AS (
SELECT *, (SELECT CASE WHEN count(*) = 13 THEN sum(CASE WHEN abs(datediff('month', b.month, a.month)) = 6
                                                       THEN b.total / 2 ELSE b.total END) / 12 END
           FROM m b WHERE b.border IS NOT DISTINCT FROM a.border AND b.measure IS NOT DISTINCT FROM a.measure
             AND abs(datediff('month', b.month, a.month)) <= 6) AS trend
FROM m a),
f AS (SELECT border, measure, month(month) AS y, avg(total / nullif(trend, 0)) AS mean FROM t GROUP BY ALL),
g AS (SELECT border, measure, CASE WHEN count(mean) = 12 THEN avg(mean) END AS whole FROM f GROUP BY ALL)
SELECT t.border, t.measure, month, total, trend, mean / nullif(whole, 0) AS factor,
       total / nullif(mean / nullif(whole, 0), 0) AS adjusted
FROM t JOIN f ON f.border IS NOT DISTINCT FROM t.border AND f.measure IS NOT DISTINCT FROM t.measure AND y = month(month)
JOIN g ON g.border IS NOT DISTINCT FROM t.border AND g.measure IS NOT DISTINCT FROM t.measure"""
