"""Reports over landed and cleaned works.

Per-work questions ("latest line", "first arrival") are answered with ordinary
aggregates such as ``max_by``/``min_by`` instead of window functions, so a work
landed very often is reduced on the map side and never gathered into one task.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidylake.functions.dates import month_start, utc_date
from tidylake.operators.cleaning import flatten_records, parse_work_lines
from tidylake.operators.columns import filter_trailing_days
from tidylake.operators.current import CurrentSpec, summarize
from tidylake.schemas import WORKS_CLEAN_COLUMNS

LINE_ORDER = ("ingest_ts", "file_path", "line_no")

WORKS_CURRENT_SPEC = CurrentSpec(
    keys=("work_id",),
    identity=("file_path", "line_no"),
    order=LINE_ORDER,
    carry=tuple(c for c in WORKS_CLEAN_COLUMNS if c != "work_id"),
    count_col="fetches",
    mins={"first_seen": "ingest_ts"},
    maxs={"last_seen": "ingest_ts"},
)

WORKS_CURRENT_COLUMNS = [*WORKS_CLEAN_COLUMNS, "first_seen", "last_seen", "fetches"]


def _order() -> Column:
    return F.struct(*[F.col(c) for c in LINE_ORDER])


def kept_lines(lines: DataFrame, extra: tuple = ()) -> DataFrame:
    """Cleaned works with the landing columns of their lines and the parsed
    authorships (``extra`` adds more record fields)."""
    return flatten_records(parse_work_lines(lines), keep=["file_path", "line_no", "ingest_ts",
                                                          "rec.authorships", *extra])


def records(lines: DataFrame) -> DataFrame:
    """Lines that are JSON objects with a record id, with the parsed record."""
    parsed = parse_work_lines(lines)
    return (parsed.where(F.col("is_object") & F.col("rec.id").isNotNull())
            .withColumn("work_id", F.col("rec.id")))


def works_current(lines: DataFrame) -> DataFrame:
    """One current row per work: its latest kept line wins."""
    kept = kept_lines(lines).dropDuplicates(["file_path", "line_no"])
    return summarize(kept, WORKS_CURRENT_SPEC).select(*WORKS_CURRENT_COLUMNS)


def current_columns(lines: DataFrame, columns: list[str]) -> DataFrame:
    """The current row of each work restricted to ``columns`` (cleaned columns
    other than ``work_id``).

    Only the requested fields are carried through the per-work aggregate, so
    the parse is pruned to them; copies of a line cannot change the latest
    values, so they need no separate removal here.
    """
    spec = replace(WORKS_CURRENT_SPEC, carry=tuple(columns), mins={}, maxs={})
    return summarize(kept_lines(lines), spec).select("work_id", *columns)


def works_by_status(current: DataFrame) -> DataFrame:
    """Total citations, works and mean citations (rounded) of current works per
    publication year and open-access status, in that order."""
    return (current.where(F.col("work_id").isNotNull())
            .groupBy(F.year("publication_date").alias("year"), "open_access_status")
            .agg(F.sum("cited_by_count").alias("total_citations"),
                 F.count(F.lit(1)).alias("works"),
                 F.round(F.avg("cited_by_count")).alias("avg_citations"))
            .orderBy(F.asc_nulls_last("year"), F.asc_nulls_last("open_access_status")))


def concept_trends(lines: DataFrame) -> DataFrame:
    """Per publication month and concept: current works that carry it, their share of
    the month's works, and the change from the calendar month before."""
    kept = kept_lines(lines, extra=("rec.concepts.display_name",))
    current = (kept.where(F.col("work_id").isNotNull()).groupBy("work_id")
               .agg(F.max_by(F.struct("publication_date", "display_name"), _order()).alias("l"))
               .select(month_start("l.publication_date").alias("month"), F.array_distinct("l.display_name").alias("concepts")))
    # One row more per work, without a concept, counts the works of the month.
    marked = F.concat(F.array(F.lit(None).cast("string")), F.coalesce(F.filter("concepts", lambda c: c.isNotNull()), F.array().cast("array<string>")))
    counts = (current.select("month", F.explode(marked).alias("concept"))
              .groupBy("month", "concept").agg(F.count(F.lit(1)).alias("works")))
    of_month = Window.partitionBy("month")
    before = Window.partitionBy("concept").orderBy("month")
    last = F.when(F.lag("month").over(before) == F.add_months("month", -1), F.lag("works").over(before))
    return (counts.withColumn("all", F.max(F.when(F.col("concept").isNull(), F.col("works"))).over(of_month))
            .where(F.col("concept").isNotNull())
            .select("month", "concept", "works", (F.col("works") / F.col("all")).alias("share"),
                    (F.col("works") - F.coalesce(last, F.lit(0))).alias("change")))


def latest_authorships(lines: DataFrame) -> DataFrame:
    """Per work, the cleaned columns and authorships of its latest kept line."""
    kept = kept_lines(lines)
    latest = F.max_by(F.struct("cited_by_count", "authorships"), _order())
    return kept.groupBy("work_id").agg(latest.alias("l")).select("work_id", "l.*")


def top_cited(clean: DataFrame, k: int = 20, bound: bool = True) -> DataFrame:
    """The ``k`` most cited rows after removing exact repeats of the four columns.

    With ``bound`` (for a stored table, where reading one more column is cheap):
    if there are at least ``k`` distinct citation counts, at least ``k``
    distinct rows have a count of at least the ``k``-th largest of them, so no
    row below it can reach the top ``k``. That bound is a scalar subquery over
    one integer column, and only rows at or above it are shuffled for the
    de-duplication. Without it (for a plan that parses raw text, where a second
    pass costs more than the shuffle saves) all rows are de-duplicated, with
    repeats already collapsed on the map side.
    """
    cols = ["title", "cited_by_count", "author_names", "institution_names"]
    if bound:
        counts = (clean.select("cited_by_count").where(F.col("cited_by_count").isNotNull())
                  .distinct().orderBy(F.desc("cited_by_count")).limit(k))
        least = counts.agg(F.when(F.count(F.lit(1)) >= k, F.min("cited_by_count"))).scalar()
        clean = clean.where(least.isNull() | (F.col("cited_by_count") >= least))
    return (clean.select(*cols).distinct()
            .orderBy(F.desc_nulls_last("cited_by_count"),
                     *[F.asc_nulls_last(c) for c in ("title", "author_names",
                                                      "institution_names")])
            .limit(k))


def refetch_report(lines: DataFrame) -> DataFrame:
    """Per work: lines, files, distinct line texts and distinct citation counts."""
    recs = records(lines)
    return (recs.groupBy("work_id")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count_distinct("file_path").alias("files"),
                 F.count_distinct("line").alias("versions"),
                 F.count_distinct("rec.cited_by_count").alias("count_values")))


def citation_growth(lines: DataFrame) -> DataFrame:
    """Per work: fetches, first and last ingest time and citation count change."""
    recs = records(lines).withColumn("cnt", F.col("rec.cited_by_count"))
    valued = F.when(F.col("cnt").isNotNull(), _order())
    out = (recs.groupBy("work_id")
           .agg(F.count(F.lit(1)).alias("fetches"),
                F.min("ingest_ts").alias("first_seen"),
                F.max("ingest_ts").alias("last_seen"),
                F.min_by("cnt", valued).alias("first_count"),
                F.max_by("cnt", valued).alias("last_count")))
    return out.withColumn("growth", F.col("last_count") - F.col("first_count"))


def _lag_days(c_ts: str = "ingest_ts", c_date: str = "publication_date") -> Column:
    return F.datediff(utc_date(c_ts), F.col(c_date))


def _rows_and_works(df: DataFrame, keys: list[str], rows: str) -> DataFrame:
    """Row count and distinct work ids per key, in two grouping levels (by key
    and work, then by key) rather than a distinct aggregate that duplicates rows."""
    per_work = df.groupBy(*keys, "work_id").agg(F.count(F.lit(1)).alias("_n"))
    return (per_work.groupBy(*keys)
            .agg(F.sum("_n").alias(rows), F.count("work_id").alias("works")))


def landing_lag(lines: DataFrame) -> DataFrame:
    """Kept lines per ingest day and lag bucket (days from publication)."""
    kept = kept_lines(lines).withColumn("lag", _lag_days())
    bucket = (F.when(F.col("lag") < 0, "future").when(F.col("lag") <= 7, "0-7")
              .when(F.col("lag") <= 30, "8-30").otherwise("over_30"))
    tagged = kept.select(utc_date("ingest_ts").alias("ingest_date"), bucket.alias("bucket"),
                         "work_id")
    return _rows_and_works(tagged, ["ingest_date", "bucket"], "lines")


def late_works(lines: DataFrame, days: int = 30) -> DataFrame:
    """Works whose first kept line landed more than ``days`` after publication."""
    kept = kept_lines(lines)
    first = F.min_by(F.struct("publication_date", "ingest_ts"), _order())
    out = (kept.groupBy("work_id").agg(first.alias("f"))
           .select("work_id", F.col("f.publication_date").alias("publication_date"),
                   F.col("f.ingest_ts").alias("first_seen")))
    out = out.withColumn("lag_days", _lag_days("first_seen").cast("int"))
    return out.where(F.col("lag_days") > days)


def daily_counts(clean: DataFrame) -> DataFrame:
    """Cleaned rows and distinct works per publication day."""
    return _rows_and_works(clean, ["publication_date"], "rows")


def open_access_by_month(current: DataFrame) -> DataFrame:
    """Current works per publication month and open-access status, with shares."""
    counts = (current.groupBy(month_start("publication_date").alias("month"),
                              "open_access_status")
              .agg(F.count(F.lit(1)).alias("works")))
    total = F.sum("works").over(Window.partitionBy("month"))
    return counts.withColumn("share", F.col("works").cast("double") / total)


def _institutions(latest: DataFrame) -> DataFrame:
    a = latest.select("work_id", "cited_by_count", F.explode("authorships").alias("a"))
    return (a.select("work_id", "cited_by_count", F.explode("a.institutions").alias("i"))
            .where(F.col("i").isNotNull()))


def top_institutions(latest: DataFrame, k: int = 20) -> DataFrame:
    """Institutions named on the most distinct works, with those works' citations.

    Each (institution, work) pair is reduced once before the per-institution
    aggregate, so citations are summed once per work.
    """
    pairs = (_institutions(latest)
             .select("work_id", "cited_by_count",
                     F.col("i.display_name").alias("institution_name"))
             .where(F.col("institution_name").isNotNull())
             .groupBy("institution_name", "work_id")
             .agg(F.first("cited_by_count").alias("cited_by_count")))
    return (pairs.groupBy("institution_name")
            .agg(F.count(F.lit(1)).alias("works"),
                 F.coalesce(F.sum(F.col("cited_by_count").cast("bigint")),
                            F.lit(0).cast("bigint")).alias("citations"))
            .orderBy(F.desc("works"), F.desc("citations"), F.asc("institution_name"))
            .limit(k))


def _authors(latest: DataFrame) -> DataFrame:
    a = F.explode(F.col("authorships")).alias("a")
    return (latest.select("work_id", a)
            .select("work_id", F.col("a.author.id").alias("author_id"),
                    F.col("a.author.display_name").alias("author_name"))
            .where(F.col("author_id").isNotNull()))


def top_authors(latest: DataFrame, k: int = 20) -> DataFrame:
    """Authors, by id, on the most distinct works."""
    per_work = (_authors(latest).groupBy("author_id", "work_id")
                .agg(F.min("author_name").alias("author_name")))
    return (per_work.groupBy("author_id")
            .agg(F.min("author_name").alias("author_name"),
                 F.count(F.lit(1)).alias("works"))
            .orderBy(F.desc("works"), F.asc("author_id"))
            .limit(k))


def institution_countries(latest: DataFrame) -> DataFrame:
    """Distinct works and institutions per institution country code.

    Both distinct counts come from one pass: each institution row yields a
    (country, "work", work id) and a (country, "name", name) entry, the entries
    are de-duplicated, and each kind is counted per country.
    """
    inst = _institutions(latest)
    entries = F.explode(F.array(
        F.struct(F.lit("work").alias("kind"), F.col("work_id").alias("v")),
        F.struct(F.lit("name").alias("kind"), F.col("i.display_name").alias("v"))))
    tagged = (inst.select(F.col("i.country_code").alias("country_code"), entries.alias("e"))
              .select("country_code", "e.kind", "e.v").where(F.col("v").isNotNull())
              .distinct())
    return (tagged.groupBy("country_code")
            .agg(F.count_if(F.col("kind") == "work").alias("works"),
                 F.count_if(F.col("kind") == "name").alias("institutions")))


def author_sets(latest: DataFrame) -> DataFrame:
    """Per work, its distinct non-NULL author ids in ascending order."""
    ids = F.array_sort(F.array_distinct(F.filter(
        F.transform(F.col("authorships"), lambda a: a.getField("author").getField("id")),
        lambda x: x.isNotNull())))
    return latest.select("work_id", ids.alias("authors"))


#: Pairs of authors, about, that one task makes and counts.
PAIRS_PER_TASK = 1_000_000


def pair_count() -> Column:
    """How many pairs the works of :func:`author_sets` have, as an aggregate."""
    n = F.size("authors").cast("bigint")
    return F.coalesce(F.sum(F.when(n > 1, (n * (n - 1) / 2).cast("bigint"))), F.lit(0))


def coauthor_pairs(sets: DataFrame, pairs: int) -> DataFrame:
    """Every pair of authors sharing a work, with the number of shared works.

    Pairs are generated per work from its sorted author list (each author with
    the authors after it), one output row per pair, then counted. There is no
    self join. A short list gives many pairs, so the works are first dealt to as many
    tasks as ``pairs``, their number in all, asks for; each reduces its own pairs.
    """
    dealt = sets.where(F.size("authors") >= 2).repartition(max(1, -(-pairs // PAIRS_PER_TASK)), "work_id")
    first = dealt.select("work_id", "authors",
                        F.posexplode("authors").alias("pos", "author_a"))
    later = F.explode(F.slice("authors", F.col("pos") + 2, F.size("authors")))
    pairs = first.select("work_id", "author_a", later.alias("author_b"))
    return pairs.groupBy("author_a", "author_b").agg(F.count(F.lit(1)).alias("works"))


def explode_authorships(kept: DataFrame) -> DataFrame:
    """One row per kept line, authorship and institution, with 1-based positions."""
    a = kept.select("work_id", F.posexplode_outer("authorships").alias("ap", "a"))
    i = a.select("work_id", "ap", "a",
                 F.posexplode_outer("a.institutions").alias("ip", "i"))
    return i.select(
        "work_id",
        (F.col("ap") + 1).cast("int").alias("author_position"),
        F.col("a.author.display_name").alias("author_name"),
        (F.col("ip") + 1).cast("int").alias("institution_position"),
        F.col("i.display_name").alias("institution_name"),
        F.col("i.country_code").alias("country_code"))


def primary_author(kept: DataFrame) -> DataFrame:
    """First author, with that author's first institution and its country."""
    first = F.get(F.col("authorships"), 0)
    inst = F.get(first.getField("institutions"), 0)
    return kept.select(
        "work_id",
        first.getField("author").getField("display_name").alias("primary_author"),
        inst.getField("display_name").alias("primary_institution"),
        inst.getField("country_code").alias("primary_country"))


def trailing_window(clean: DataFrame, as_of: str, days: int = 30) -> DataFrame:
    """Works published from ``as_of`` minus ``days`` through ``as_of``."""
    return filter_trailing_days(clean, "publication_date", as_of, days)


def approx_authors_by_month(kept: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Kept lines per publication month and an estimate of distinct author ids.

    One pass: each line explodes into its author ids (a line without authors
    still gives one row), the first row of a line counts the line, and the ids
    feed a HyperLogLog++ sketch.
    """
    ids = F.transform(F.col("authorships"), lambda a: a.getField("author").getField("id"))
    rows = kept.select(month_start("publication_date").alias("month"),
                       F.posexplode_outer(ids).alias("pos", "id"))
    first = F.col("pos").isNull() | (F.col("pos") == 0)
    return (rows.groupBy("month")
            .agg(F.count_if(first).alias("lines"),
                 F.approx_count_distinct("id", rsd).alias("approx_authors")))


def approx_citation_quantiles(current: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate citation quantiles of current works per publication month."""
    valued = current.where(F.col("cited_by_count").isNotNull())
    q = F.percentile_approx("cited_by_count", [0.5, 0.9, 0.99], accuracy)
    return (valued.groupBy(month_start("publication_date").alias("month"))
            .agg(F.count(F.lit(1)).alias("works"), q.alias("q"))
            .select("month", "works", *[F.col("q")[i].cast("int").alias(n)
                                        for i, n in enumerate(["p50", "p90", "p99"])]))


def trending(kept: DataFrame, days: int = 7, top: int = 20) -> DataFrame:
    """For each ingest day, the works whose citations grew most over the last ``days`` days.

    A work's lines are reduced to its last one per day, and a work is only looked at on days
    when its citations can differ from those ``days`` earlier.
    """
    kept = kept.where("work_id is not null and cited_by_count is not null").withColumn("day", utc_date("ingest_ts"))
    seen = F.struct("cited_by_count", "title")
    daily = kept.groupBy("work_id", "day").agg(F.max_by(seen, _order()).alias("last"), F.min_by("cited_by_count", _order()).alias("first"))
    per_work = (daily.groupBy("work_id").agg(F.array_sort(F.collect_list(F.struct("day", "last", "first"))).alias("days"))
                .where(F.array_max("days.last.cited_by_count") > F.array_min(F.array_union("days.last.cited_by_count", "days.first"))))
    until = F.date_add(F.element_at("days.day", -1), days - 1)
    rows = per_work.select("work_id", "days", F.explode(F.sequence(F.element_at("days.day", 1), until)).alias("day"))

    def last_up_to(day: Column) -> Column:
        return F.try_element_at(F.filter("days", lambda d: d.getField("day") <= day), F.lit(-1)).getField("last")

    now, before = last_up_to(F.col("day")), last_up_to(F.date_sub("day", days)).getField("cited_by_count")
    gains = rows.select("day", "work_id", now.alias("now"), F.coalesce(before, F.element_at("days.first", 1)).alias("before")).select(
        "day", "work_id", "now.title", F.col("now.cited_by_count").alias("citations"),
        (F.col("now.cited_by_count").cast("bigint") - F.col("before")).alias("gain")).where("gain > 0")
    best = Window.partitionBy("day").orderBy(F.desc("gain"), "work_id")
    return (gains.join(kept.select("day").distinct(), "day", "left_semi").withColumn("rank", F.row_number().over(best))
            .where(F.col("rank") <= top).select("day", "rank", "work_id", "title", "citations", "gain"))
