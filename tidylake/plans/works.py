"""Works jobs and reports, each a function of ``(spark, tables_dir)``.

The landed lines are parsed once per plan with the declared record schema;
reports that need "the latest line of each work" take it from one ``max_by``
aggregate per work.
"""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidylake.operators import works as ops
from tidylake.operators.cleaning import flatten_works as flatten_lines
from tidylake.operators.current import merge_batch, read_current
from tidylake.operators.graph import connected_components
from tidylake.operators.history import extend_history, read_history
from tidylake.plans import jobs
from tidylake.plans.audit import append_run_audit
from tidylake.plans.lake import Lake, new_lake
from tidylake.schemas import WORKS_CLEAN_COLUMNS
from tidylake.session import new_run_dir, new_run_name, table_path
from tidylake.sources.tables import work_lines

TRAILING_AS_OF = "2025-06-16"


def cleaned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned works as a plan over the landed lines (nothing written)."""
    return flatten_lines(work_lines(spark, tables_dir))


def flatten_works(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the flattening job: write cleaned Parquet into a new lake, append a
    run record, register ``data_warehouse.works``; return the table."""
    lake = new_lake(spark)
    return jobs.run_flatten_works(spark, work_lines(spark, tables_dir), lake,
                                  table_path(tables_dir, "work_lines"))


def top_cited_works(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty most cited rows after removing exact repeats."""
    return ops.top_cited(cleaned(spark, tables_dir), bound=False)


def merge_works_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert all kept lines into a current-works table keyed by work id."""
    lake = new_lake(spark)
    return merge_current_works(spark, lake.state("works_current"),
                               ops.kept_lines(work_lines(spark, tables_dir)))


def merge_current_works(spark: SparkSession, state_dir: str, kept: DataFrame) -> DataFrame:
    """Upsert a batch of kept lines (cleaned columns with file_path, line_no and
    ingest_ts) into the current-works table at ``state_dir``."""
    merged = merge_batch(spark, state_dir, kept, ops.WORKS_CURRENT_SPEC)
    return merged.select(*ops.WORKS_CURRENT_COLUMNS)


def refresh_current_works(spark: SparkSession, lake: Lake, lines: DataFrame, source: str) -> DataFrame:
    """Merge newly landed lines into the lake's current works and append a run record.

    Returns one row per work among the lines: ``change`` (inserted, updated or
    unchanged) and its citation count before and after. Lines that were merged before
    change nothing.
    """
    state = lake.state("works_current")
    start_wall, start = dt.datetime.now(dt.timezone.utc), time.monotonic()
    try:
        before = read_current(spark, state, ops.WORKS_CURRENT_SPEC)
        kept = ops.kept_lines(lines)
        touched = kept.where(F.col("work_id").isNotNull()).select("work_id").distinct()
        if before is not None:
            # Written down first: Spark takes two scans of one folder for the same, whatever was appended between.
            earlier = f"{lake.state('works_before')}/{new_run_name()}"
            before.join(touched, "work_id", "left_semi").write.parquet(earlier)
            before = spark.read.parquet(earlier)
        after = merge_current_works(spark, state, kept)
        append_run_audit(spark, lake.audit, "works-refresh", start_wall, source, lines.count(),
                         kept.count(), time.monotonic() - start, "SUCCESS")
    except Exception:
        append_run_audit(spark, lake.audit, "works-refresh", start_wall, source, 0, None,
                         time.monotonic() - start, "FAILED")
        raise
    row = F.struct(*WORKS_CLEAN_COLUMNS)
    new = after.select("work_id", row.alias("new"))
    old = (before if before is not None else after.limit(0)).select("work_id", row.alias("old"))
    change = (F.when(F.col("old").isNull(), "inserted")
              .when(F.col("old").eqNullSafe(F.col("new")), "unchanged").otherwise("updated"))
    return (touched.join(new, "work_id").join(old, "work_id", "left")
            .select("work_id", change.alias("change"), F.col("old.cited_by_count").alias("old_count"),
                    F.col("new.cited_by_count").alias("new_count")))


def refresh_works_increment(spark: SparkSession, tables_dir: str,
                            since: str = "2025-06-10T00:00:00Z") -> DataFrame:
    """Merge the lines landed from ``since`` on into the works known before, and report
    what changed."""
    lake, lines = new_lake(spark), work_lines(spark, tables_dir)
    new = F.col("ingest_ts") >= F.lit(since).cast("timestamp")
    merge_current_works(spark, lake.state("works_current"), ops.kept_lines(lines.where(~new)))
    return refresh_current_works(spark, lake, lines.where(new), table_path(tables_dir, "work_lines"))


def works_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the history of all landed works and read it back."""
    table = new_lake(spark).state("works_history")
    extend_history(spark, table, ops.kept_lines(work_lines(spark, tables_dir)))
    return read_history(spark, table)


def trending_works(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty works of each ingest day that gained most citations in a week."""
    return ops.trending(ops.kept_lines(work_lines(spark, tables_dir)))


def concept_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Works per publication month and research concept, with share and change."""
    return ops.concept_trends(work_lines(spark, tables_dir))


def current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current-works rows as a plan (nothing written)."""
    return ops.works_current(work_lines(spark, tables_dir))


def latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.latest_authorships(work_lines(spark, tables_dir))


def refetch_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per work: lines, files, distinct versions and citation counts landed."""
    return ops.refetch_report(work_lines(spark, tables_dir))


def citation_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per work: change of its citation count between first and last fetch."""
    return ops.citation_growth(work_lines(spark, tables_dir))


def landing_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept lines per ingest day and publication-to-landing lag bucket."""
    return ops.landing_lag(work_lines(spark, tables_dir))


def late_works(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Works first landed more than thirty days after publication."""
    return ops.late_works(work_lines(spark, tables_dir))


def works_daily_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned rows and distinct works per publication day."""
    return ops.daily_counts(cleaned(spark, tables_dir))


def open_access_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current works per month and open-access status, with shares."""
    return ops.open_access_by_month(ops.current_columns(
        work_lines(spark, tables_dir), ["publication_date", "open_access_status"]))


def works_current_by_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Citations and current works per publication year and open-access status."""
    return ops.works_by_status(ops.current_columns(
        work_lines(spark, tables_dir), ["publication_date", "open_access_status", "cited_by_count"]))


def top_institutions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty institutions on the most distinct works."""
    return ops.top_institutions(latest(spark, tables_dir))


def top_authors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty authors on the most distinct works."""
    return ops.top_authors(latest(spark, tables_dir))


def institution_countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct works and institutions per institution country."""
    return ops.institution_countries(latest(spark, tables_dir))


def coauthor_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Co-authorship edges with the number of shared works."""
    folder = new_run_dir(spark, "author-sets")
    ops.author_sets(latest(spark, tables_dir)).write.parquet(folder)
    sets = spark.read.parquet(folder)
    return ops.coauthor_pairs(sets, sets.agg(ops.pair_count()).first()[0])


def author_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected components of the co-authorship graph, isolated authors included.

    The co-authors of one work form a clique; linking each of them to the work's
    smallest author id instead (a star) keeps exactly the same components with
    one edge per author rather than one per pair, so the graph stays linear in
    the data even for works with hundreds of authors.
    """
    sets = ops.author_sets(latest(spark, tables_dir))
    vertices = sets.select(F.explode("authors").alias("id")).distinct()
    edges = (sets.where(F.size("authors") >= 2)
             .select(F.col("authors")[0].alias("src"),
                     F.explode(F.slice("authors", 2, F.size("authors"))).alias("dst")))
    comp = connected_components(spark, vertices, edges)
    return comp.select(F.col("id").alias("author_id"), "component", "size")


def explode_authorships(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per kept line, authorship and institution."""
    return ops.explode_authorships(ops.kept_lines(work_lines(spark, tables_dir)))


def primary_author(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First author, institution and country of every kept line."""
    return ops.primary_author(ops.kept_lines(work_lines(spark, tables_dir)))


def trailing_window_works(spark: SparkSession, tables_dir: str,
                          as_of: str = TRAILING_AS_OF, days: int = 30) -> DataFrame:
    """Cleaned works published in the ``days`` days up to ``as_of``."""
    return ops.trailing_window(cleaned(spark, tables_dir), as_of, days)


def approx_distinct_authors_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept lines and estimated distinct authors per publication month."""
    return ops.approx_authors_by_month(ops.kept_lines(work_lines(spark, tables_dir)))


def approx_citation_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate citation quantiles of current works per publication month."""
    return ops.approx_citation_quantiles(ops.current_columns(
        work_lines(spark, tables_dir), ["publication_date", "cited_by_count"]))


def title_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Different works whose titles are equal after light normalisation."""
    from tidylake.operators.titles import title_duplicates as dupes
    return dupes(ops.current_columns(work_lines(spark, tables_dir), ["title"]))


def works_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the dropped lines, with their first failing rule, beside the cleaned
    output of a new lake; return them."""
    lake = new_lake(spark)
    return jobs.write_works_quarantine(spark, work_lines(spark, tables_dir), lake)


# Result SQL (DuckDB) stating what each works report returns, over the landed
# lines registered as view ``work_lines``. Tests compare the reports with it.
PARSED_WORKS_SQL = r"""
objects AS (
  SELECT file_path, line_no, ingest_ts, line,
         coalesce(CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' END, false) AS is_object
  FROM work_lines
),
fields AS (
  SELECT file_path, line_no, ingest_ts, line, is_object,
    CASE WHEN is_object THEN CAST(line AS JSON) END AS j
  FROM objects
),
parsed AS (
  SELECT file_path, line_no, ingest_ts, line, is_object,
    j->>'$.id' AS id, j->>'$.title' AS title, j->>'$.publication_date' AS pub_text,
    CASE WHEN regexp_full_match(j->>'$.publication_date', '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN CAST(try_strptime(j->>'$.publication_date', '%Y-%m-%d') AS DATE) END AS publication_date,
    CASE WHEN json_type(j, '$.cited_by_count') IN ('BIGINT', 'UBIGINT')
         THEN TRY_CAST(j->>'$.cited_by_count' AS BIGINT) END AS cited64,
    CASE WHEN json_type(j, '$.open_access.is_oa') = 'BOOLEAN'
         THEN CAST(j->>'$.open_access.is_oa' AS BOOLEAN) END AS is_open_access,
    j->>'$.open_access.oa_status' AS open_access_status,
    CASE WHEN json_type(j, '$.authorships') = 'ARRAY'
         THEN CAST(j->'$.authorships' AS JSON[]) END AS auths
  FROM fields
),
named AS (
  SELECT *,
    CASE WHEN auths IS NULL THEN NULL ELSE list_filter(list_transform(auths,
        lambda a: a->>'$.author.display_name'), lambda x: x IS NOT NULL) END AS author_list,
    CASE WHEN auths IS NULL THEN NULL
         WHEN coalesce(list_bool_or(list_transform(auths,
              lambda a: coalesce(json_type(a, '$.institutions'), 'MISSING') <> 'ARRAY')), false)
         THEN NULL
         ELSE flatten(list_transform(auths, lambda a: list_transform(
              CAST(a->'$.institutions' AS JSON[]), lambda i: i->>'$.display_name'))) END AS inst_list
  FROM parsed
),
kept AS (
  SELECT file_path, line_no, ingest_ts, auths,
    id AS work_id, title, publication_date,
    CASE WHEN cited64 BETWEEN -2147483648 AND 2147483647 THEN CAST(cited64 AS INTEGER) END AS cited_by_count,
    is_open_access, open_access_status,
    CASE WHEN author_list IS NOT NULL THEN array_to_string(author_list, ', ') END AS author_names,
    CASE WHEN inst_list IS NOT NULL THEN array_to_string(list_filter(inst_list,
        lambda x, i: x IS NOT NULL AND list_position(inst_list, x) = i), '; ') END AS institution_names
  FROM named
  WHERE is_object AND title IS NOT NULL AND publication_date IS NOT NULL
)
"""

_FLAT = ("work_id, title, publication_date, cited_by_count, is_open_access, open_access_status, "
         "author_names, institution_names")

FLATTEN_WORKS_SQL = "WITH " + PARSED_WORKS_SQL + f" SELECT {_FLAT} FROM kept"

TOP_CITED_WORKS_SQL = "WITH " + PARSED_WORKS_SQL + """
SELECT DISTINCT title, cited_by_count, author_names, institution_names FROM kept
ORDER BY cited_by_count DESC NULLS LAST, title NULLS LAST, author_names NULLS LAST,
         institution_names NULLS LAST LIMIT 20"""

WORKS_DAILY_COUNTS_SQL = "WITH " + PARSED_WORKS_SQL + """
SELECT publication_date, count(*) AS rows, count(DISTINCT work_id) AS works FROM kept GROUP BY 1"""

TRAILING_WINDOW_WORKS_SQL = "WITH " + PARSED_WORKS_SQL + f"""
SELECT {_FLAT} FROM kept
WHERE publication_date BETWEEN DATE '2025-06-16' - INTERVAL 30 DAY AND DATE '2025-06-16'"""

WORKS_QUARANTINE_SQL = "WITH " + PARSED_WORKS_SQL + """
SELECT file_path, line_no, CASE WHEN is_object THEN id END AS work_id,
  CASE WHEN NOT is_object THEN 'bad_json' WHEN title IS NULL THEN 'missing_title'
       WHEN pub_text IS NULL THEN 'missing_date' WHEN publication_date IS NULL THEN 'bad_date' END AS reason
FROM parsed WHERE NOT is_object OR title IS NULL OR publication_date IS NULL"""

_CURRENT = "WITH " + PARSED_WORKS_SQL + """, lines AS (
  SELECT DISTINCT ON (file_path, line_no) * FROM kept),
current AS (
  SELECT *, min(ingest_ts) OVER w AS first_seen, max(ingest_ts) OVER w AS last_seen,
         count(*) OVER w AS fetches
  FROM lines WINDOW w AS (PARTITION BY work_id)
  QUALIFY row_number() OVER (PARTITION BY work_id
                             ORDER BY ingest_ts DESC, file_path DESC, line_no DESC) = 1)"""

MERGE_WORKS_CURRENT_SQL = _CURRENT + f"""
SELECT {_FLAT}, first_seen, last_seen, fetches FROM current"""

OPEN_ACCESS_BY_MONTH_SQL = _CURRENT + """
SELECT CAST(date_trunc('month', publication_date) AS DATE) AS month, open_access_status,
       count(*) AS works,
       count(*) / sum(count(*)) OVER (PARTITION BY CAST(date_trunc('month', publication_date) AS DATE)) AS share
FROM current GROUP BY 1, 2"""

WORKS_CURRENT_BY_STATUS_SQL = _CURRENT + """
SELECT CAST(year(publication_date) AS INT) AS year, open_access_status,
       CAST(sum(cited_by_count) AS BIGINT) AS total_citations, count(*) AS works,
       round(avg(cited_by_count)) AS avg_citations
FROM current WHERE work_id IS NOT NULL GROUP BY 1, 2 ORDER BY 1 NULLS LAST, 2 NULLS LAST"""

CONCEPT_TRENDS_SQL = _CURRENT + """, carried AS (
  SELECT DISTINCT work_id, CAST(date_trunc('month', publication_date) AS DATE) AS month,
         unnest(CAST(j->'$.concepts' AS JSON[]))->>'$.display_name' AS concept
  FROM current JOIN fields USING (file_path, line_no)
  WHERE work_id IS NOT NULL AND json_type(j, '$.concepts') = 'ARRAY'),
months AS (SELECT CAST(date_trunc('month', publication_date) AS DATE) AS month, count(*) AS n
           FROM current WHERE work_id IS NOT NULL GROUP BY 1),
counts AS (SELECT month, concept, count(*) AS works FROM carried WHERE concept IS NOT NULL GROUP BY 1, 2)
SELECT c.month, c.concept, c.works, c.works / n AS share, c.works - coalesce(b.works, 0) AS change
FROM counts c JOIN months USING (month)
LEFT JOIN counts b ON b.concept = c.concept AND b.month = c.month - INTERVAL 1 MONTH"""

_INSTITUTIONS = _CURRENT + """, inst AS (
  SELECT work_id, cited_by_count, i->>'$.display_name' AS name, i->>'$.country_code' AS country_code
  FROM (SELECT work_id, cited_by_count, unnest(CAST(a->'$.institutions' AS JSON[])) AS i
        FROM (SELECT work_id, cited_by_count, unnest(auths) AS a FROM current)
        WHERE json_type(a, '$.institutions') = 'ARRAY')
  WHERE json_type(i) = 'OBJECT')"""

TOP_INSTITUTIONS_SQL = _INSTITUTIONS + """
SELECT name AS institution_name, count(*) AS works,
       CAST(coalesce(sum(cited_by_count), 0) AS BIGINT) AS citations
FROM (SELECT DISTINCT name, work_id, cited_by_count FROM inst WHERE name IS NOT NULL)
GROUP BY 1 ORDER BY works DESC, citations DESC, institution_name LIMIT 20"""

INSTITUTION_COUNTRIES_SQL = _INSTITUTIONS + """
SELECT country_code, count(DISTINCT work_id) AS works, count(DISTINCT name) AS institutions
FROM inst GROUP BY 1"""

_AUTHORS = _CURRENT + """, auth AS (
  SELECT work_id, a->>'$.author.id' AS author_id, a->>'$.author.display_name' AS author_name
  FROM (SELECT work_id, unnest(auths) AS a FROM current)
  WHERE a->>'$.author.id' IS NOT NULL)"""

TOP_AUTHORS_SQL = _AUTHORS + """
SELECT author_id, min(author_name) AS author_name, count(DISTINCT work_id) AS works
FROM auth GROUP BY 1 ORDER BY works DESC, author_id LIMIT 20"""

COAUTHOR_PAIRS_SQL = _AUTHORS + """, d AS (SELECT DISTINCT work_id, author_id FROM auth)
SELECT x.author_id AS author_a, y.author_id AS author_b, count(*) AS works
FROM d x JOIN d y ON x.work_id = y.work_id AND x.author_id < y.author_id
GROUP BY 1, 2"""

PRIMARY_AUTHOR_SQL = "WITH " + PARSED_WORKS_SQL + """
SELECT work_id, auths[1]->>'$.author.display_name' AS primary_author,
       auths[1]->>'$.institutions[0].display_name' AS primary_institution,
       auths[1]->>'$.institutions[0].country_code' AS primary_country
FROM kept"""

REFETCH_REPORT_SQL = "WITH " + PARSED_WORKS_SQL + """
SELECT id AS work_id, count(*) AS lines, count(DISTINCT file_path) AS files,
       count(DISTINCT line) AS versions, count(DISTINCT cited64) AS count_values
FROM parsed WHERE is_object AND id IS NOT NULL GROUP BY 1"""

CITATION_GROWTH_SQL = "WITH " + PARSED_WORKS_SQL + """, r AS (
  SELECT * FROM parsed WHERE is_object AND id IS NOT NULL),
c AS (
  SELECT id, first(cited64 ORDER BY ingest_ts, file_path, line_no) AS first_count,
         first(cited64 ORDER BY ingest_ts DESC, file_path DESC, line_no DESC) AS last_count
  FROM r WHERE cited64 IS NOT NULL GROUP BY 1)
SELECT r.id AS work_id, count(*) AS fetches, min(ingest_ts) AS first_seen, max(ingest_ts) AS last_seen,
       any_value(c.first_count) AS first_count, any_value(c.last_count) AS last_count,
       any_value(c.last_count) - any_value(c.first_count) AS growth
FROM r LEFT JOIN c ON c.id = r.id GROUP BY 1"""

LANDING_LAG_SQL = "WITH " + PARSED_WORKS_SQL + """, l AS (
  SELECT *, CAST(timezone('UTC', ingest_ts) AS DATE) AS ingest_date,
         date_diff('day', publication_date, CAST(timezone('UTC', ingest_ts) AS DATE)) AS lag FROM kept)
SELECT ingest_date, CASE WHEN lag < 0 THEN 'future' WHEN lag <= 7 THEN '0-7'
                         WHEN lag <= 30 THEN '8-30' ELSE 'over_30' END AS bucket,
       count(*) AS lines, count(DISTINCT work_id) AS works
FROM l GROUP BY 1, 2"""

LATE_WORKS_SQL = "WITH " + PARSED_WORKS_SQL + """, f AS (
  SELECT work_id, publication_date, ingest_ts AS first_seen FROM kept
  QUALIFY row_number() OVER (PARTITION BY work_id ORDER BY ingest_ts, file_path, line_no) = 1)
SELECT *, CAST(date_diff('day', publication_date, CAST(timezone('UTC', first_seen) AS DATE)) AS INTEGER) AS lag_days
FROM f WHERE date_diff('day', publication_date, CAST(timezone('UTC', first_seen) AS DATE)) > 30"""

EXPLODE_AUTHORSHIPS_SQL = "WITH " + PARSED_WORKS_SQL + """, a AS (
  SELECT work_id, CASE WHEN len(auths) > 0 THEN auths ELSE [NULL::JSON] END AS l FROM kept),
e AS (
  SELECT work_id, CASE WHEN len(l) = 1 AND l[1] IS NULL THEN NULL ELSE p END AS author_position,
         l[p] AS au
  FROM (SELECT work_id, l, unnest(range(1, len(l) + 1)) AS p FROM a)),
i AS (
  SELECT work_id, author_position, au->>'$.author.display_name' AS author_name,
    CASE WHEN json_type(au, '$.institutions') = 'ARRAY' AND json_array_length(au, '$.institutions') > 0
         THEN CAST(au->'$.institutions' AS JSON[]) ELSE [NULL::JSON] END AS il
  FROM e)
SELECT work_id, CAST(author_position AS INTEGER) AS author_position, author_name,
       CAST(CASE WHEN len(il) = 1 AND il[1] IS NULL THEN NULL ELSE q END AS INTEGER) AS institution_position,
       il[q]->>'$.display_name' AS institution_name, il[q]->>'$.country_code' AS country_code
FROM (SELECT *, unnest(range(1, len(il) + 1)) AS q FROM i)"""

INGEST_RATE_BY_HOUR_SQL = "WITH " + PARSED_WORKS_SQL + """
SELECT date_trunc('hour', timezone('UTC', ingest_ts)) AS window_start,
       date_trunc('hour', timezone('UTC', ingest_ts)) + INTERVAL 1 HOUR AS window_end,
       count(*) AS lines, count(*) FILTER (WHERE is_object) AS records,
       count(DISTINCT id) FILTER (WHERE is_object) AS works
FROM parsed GROUP BY 1, 2"""

STREAM_FLATTEN_WORKS_SQL = FLATTEN_WORKS_SQL

WORKS_HISTORY_SQL = "WITH " + PARSED_WORKS_SQL + f""", ordered AS (
SELECT *, lag(struct_pack(a := title, b := publication_date, c := cited_by_count, d := is_open_access,
                          e := open_access_status, f := author_names, g := institution_names)) OVER w AS before,
       row_number() OVER w AS n
FROM kept WHERE work_id IS NOT NULL WINDOW w AS (PARTITION BY work_id ORDER BY ingest_ts, file_path, line_no)),
starts AS (
SELECT * FROM ordered WHERE n = 1 OR before.a IS DISTINCT FROM title OR before.b IS DISTINCT FROM publication_date
  OR before.c IS DISTINCT FROM cited_by_count OR before.d IS DISTINCT FROM is_open_access
  OR before.e IS DISTINCT FROM open_access_status OR before.f IS DISTINCT FROM author_names
  OR before.g IS DISTINCT FROM institution_names)
SELECT {_FLAT}, CAST(row_number() OVER v AS INTEGER) AS version, ingest_ts AS valid_from, lead(ingest_ts) OVER v AS valid_to
FROM starts WINDOW v AS (PARTITION BY work_id ORDER BY ingest_ts, file_path, line_no)"""

TRENDING_WORKS_SQL = "WITH " + PARSED_WORKS_SQL + """, seen AS (
SELECT *, CAST(ingest_ts AS DATE) AS day, struct_pack(a := ingest_ts, b := file_path, c := line_no) AS place
FROM kept WHERE work_id IS NOT NULL AND cited_by_count IS NOT NULL),
gains AS (
SELECT d.day, work_id, arg_max(title, place) AS title, arg_max(cited_by_count, place) AS citations,
       coalesce(arg_max(cited_by_count, place) FILTER (s.day <= d.day - 7), arg_min(cited_by_count, place)) AS before
FROM (SELECT DISTINCT day FROM seen) d JOIN seen s ON s.day <= d.day GROUP BY ALL)
SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY citations - before DESC, work_id) AS INTEGER) AS rank,
       work_id, title, citations, CAST(citations - before AS BIGINT) AS gain
FROM gains WHERE citations > before QUALIFY rank <= 20"""


def near_duplicate_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of current works with highly similar but not equal titles."""
    from tidylake.operators.titles import near_duplicate_titles as near
    return near(ops.current_columns(work_lines(spark, tables_dir), ["title"]))
