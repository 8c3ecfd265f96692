"""Cleaning of the two raw datasets and the rows each cleaning sets aside.

Both cleanings are narrow: a projection and a filter over each input row, with no
shuffle, so they scale with the number of input files and fuse into one
code-generated stage with whatever reads their output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidylake.functions.dates import parse_iso_date, parse_month_or_day
from tidylake.functions.nested import author_names, institution_names, is_json_object
from tidylake.functions.numbers import int_part, to_int32
from tidylake.operators.columns import drop_if_present, drop_unparsed, require_columns
from tidylake.schemas import CROSSINGS_CLEAN_COLUMNS, WORK_RECORD


def _missing(c: Column) -> Column:
    # A CSV reader gives NULL for an empty field, so empty text counts as missing.
    return c.isNull() | (c == "")


# ---------------------------------------------------------------- crossings

def crossings_drop_reason(df: DataFrame) -> Column:
    """The first rule a raw crossing row fails, or NULL when the row is kept."""
    return (F.when(_missing(F.col("port_name")), F.lit("missing_port_name"))
            .when(_missing(F.col("date")), F.lit("missing_date"))
            .when(_missing(F.col("value")), F.lit("missing_value"))
            .when(parse_month_or_day("date").isNull(), F.lit("bad_date")))


def clean_crossings(raw: DataFrame) -> DataFrame:
    """Keep rows with a port name, date and value; parse the month date and the
    count; drop the point column. Other columns pass through unchanged.

    A count that is not a number becomes NULL and its row stays. The order of the
    checks matters: the required-field check looks at the text before parsing.
    """
    present = require_columns(raw, ["port_name", "date", "value"], empty_is_missing=True)
    dated = drop_unparsed(present, "date", parse_month_or_day)
    counted = dated.withColumn("value", int_part("value"))
    return drop_if_present(counted, "point").select(*CROSSINGS_CLEAN_COLUMNS)


def crossings_quarantine(raw: DataFrame) -> DataFrame:
    """Every raw row the cleaning drops, with the first reason it fails."""
    return (raw.select("line_no", crossings_drop_reason(raw).alias("reason"),
                       F.col("date").alias("raw_date"), F.col("value").alias("raw_value"))
            .where(F.col("reason").isNotNull()))


# ---------------------------------------------------------------- works

def parse_work_lines(lines: DataFrame, text_col: str = "line") -> DataFrame:
    """Add ``is_object`` and the parsed ``rec`` struct to landed lines.

    Parsing uses the declared record schema; a field of the wrong type becomes
    NULL on its own, and a line that is not a JSON object gives NULL fields.
    """
    return (lines
            .withColumn("is_object", is_json_object(F.col(text_col)))
            .withColumn("rec", F.from_json(F.col(text_col), WORK_RECORD)))


def _flat_columns(rec: Column) -> list[Column]:
    auths = rec.getField("authorships")
    oa = rec.getField("open_access")
    return [
        rec.getField("id").alias("work_id"),
        rec.getField("title").alias("title"),
        parse_iso_date(rec.getField("publication_date")).alias("publication_date"),
        to_int32(rec.getField("cited_by_count")).alias("cited_by_count"),
        oa.getField("is_oa").alias("is_open_access"),
        oa.getField("oa_status").alias("open_access_status"),
        author_names(auths).alias("author_names"),
        institution_names(auths).alias("institution_names"),
    ]


def kept_line(parsed_rec: Column, is_object: Column) -> Column:
    """True for a line the flattening keeps: a JSON object with a title and an
    exact ``yyyy-MM-dd`` publication date.

    The object test is explicit because the optimizer may prune the parse to the
    fields a plan needs, and a line cut off after those fields must still drop.
    """
    return (is_object & parsed_rec.getField("title").isNotNull()
            & parse_iso_date(parsed_rec.getField("publication_date")).isNotNull())


def flatten_records(parsed: DataFrame, keep: list[str] | tuple = ()) -> DataFrame:
    """Flatten parsed lines (columns ``rec`` and ``is_object`` from
    :func:`parse_work_lines`) into the eight cleaned columns, dropping lines that
    are not JSON objects or lack a title or a valid publication date.

    ``keep`` gives extra columns of ``parsed`` (such as the line's ingest time, or a
    field of ``rec``) to carry along.

    The record goes through a generator of one row, because the optimizer would
    otherwise parse the line anew for each test of the filter.
    """
    objects = parsed.where(F.col("is_object")).withColumn("rec", F.explode(F.array("rec")))
    rows = objects.where(kept_line(F.col("rec"), F.lit(True)))
    return rows.select(*_flat_columns(F.col("rec")), *keep)


def flatten_works(lines: DataFrame, text_col: str = "line",
                  keep: list[str] | tuple = ()) -> DataFrame:
    """Landed NDJSON lines to cleaned works: one row per kept line."""
    return flatten_records(parse_work_lines(lines, text_col), keep)


def works_drop_reason(rec: Column, is_object: Column) -> Column:
    """First reason a landed line is dropped, or NULL when it is kept."""
    date_text = rec.getField("publication_date")
    return (F.when(~is_object, F.lit("bad_json"))
            .when(rec.getField("title").isNull(), F.lit("missing_title"))
            .when(date_text.isNull(), F.lit("missing_date"))
            .when(parse_iso_date(date_text).isNull(), F.lit("bad_date")))


def works_quarantine(lines: DataFrame) -> DataFrame:
    """Every landed line the flattening drops, with the first reason."""
    parsed = parse_work_lines(lines)
    rec = F.col("rec")
    return (parsed.select(
                "file_path", "line_no",
                F.when(F.col("is_object"), rec.getField("id")).alias("work_id"),
                works_drop_reason(rec, F.col("is_object")).alias("reason"))
            .where(F.col("reason").isNotNull()))
