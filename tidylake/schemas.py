"""Declared schemas of the lake's raw and cleaned data.

The jobs read with these schemas instead of inferring: inference over JSON
depends on the batch (a batch whose institution lists are all empty infers
``array<string>``) and CSV inference would turn text dates and counts into other
types before cleaning sees them.
"""

from pyspark.sql import types as T

# The crossing-count file: dates and counts stay text until cleaning parses them.
CROSSINGS_RAW = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("port_name", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("port_code", T.IntegerType()),
    T.StructField("border", T.StringType()),
    T.StructField("date", T.StringType()),
    T.StructField("measure", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("point", T.StringType()),
])

CROSSINGS_CLEAN_COLUMNS = ["line_no", "port_name", "state", "port_code", "border",
                           "date", "measure", "value", "latitude", "longitude"]

INSTITUTION = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("display_name", T.StringType()),
    T.StructField("country_code", T.StringType()),
])

AUTHORSHIP = T.StructType([
    T.StructField("author_position", T.StringType()),
    T.StructField("author", T.StructType([
        T.StructField("id", T.StringType()),
        T.StructField("display_name", T.StringType()),
    ])),
    T.StructField("institutions", T.ArrayType(INSTITUTION)),
])

# One scholarly-work record as the paged source returns it and the feed lands it.
WORK_RECORD = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("publication_date", T.StringType()),
    T.StructField("doi", T.StringType()),
    T.StructField("authorships", T.ArrayType(AUTHORSHIP)),
    T.StructField("concepts", T.ArrayType(T.StructType([
        T.StructField("display_name", T.StringType()),
        T.StructField("score", T.DoubleType()),
    ]))),
    T.StructField("open_access", T.StructType([
        T.StructField("is_oa", T.BooleanType()),
        T.StructField("oa_status", T.StringType()),
    ])),
    T.StructField("cited_by_count", T.LongType()),
])

# A response page of the paged source. Results stay raw JSON text so that a
# landed record keeps every field the source sent, not only the declared ones.
PAGE_BODY = T.StructType([
    T.StructField("meta", T.StructType([
        T.StructField("count", T.LongType()),
        T.StructField("per_page", T.LongType()),
        T.StructField("next_cursor", T.StringType()),
    ])),
    T.StructField("results", T.ArrayType(T.StringType())),
])

WORKS_CLEAN = T.StructType([
    T.StructField("work_id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("publication_date", T.DateType()),
    T.StructField("cited_by_count", T.IntegerType()),
    T.StructField("is_open_access", T.BooleanType()),
    T.StructField("open_access_status", T.StringType()),
    T.StructField("author_names", T.StringType()),
    T.StructField("institution_names", T.StringType()),
])

WORKS_CLEAN_COLUMNS = [f.name for f in WORKS_CLEAN.fields]

RUN_AUDIT = T.StructType([
    T.StructField("job_id", T.StringType()),
    T.StructField("run_timestamp", T.StringType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("records_processed", T.LongType()),
    T.StructField("records_cleaned", T.LongType()),
    T.StructField("processing_duration_seconds", T.DoubleType()),
    T.StructField("status", T.StringType()),
])
