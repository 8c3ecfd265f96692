"""Standard spellings of names, and refreshes of current works by new lines."""

from __future__ import annotations

import unicodedata
from collections import Counter

from pyspark.sql import functions as F

from tests.compare import rows
from tidylake.operators.variants import standard_spellings, standardise_names
from tidylake.operators.works import kept_lines
from tidylake.plans import works
from tidylake.plans.lake import new_lake
from tidylake.sources.tables import work_lines


def test_names_get_their_most_frequent_spelling(spark):
    # Spellings made up for this test; one has a no-break space, one a combining accent.
    names = ["El Paso", "El Paso", "EL PASO", " el  paso", "El\u00a0Paso", "Que\u0301bec", "Qu\u00e9bec", "QU\u00c9BEC",
             "Quebec", "b", "B", "", None]
    df = spark.createDataFrame([(i, n) for i, n in enumerate(names)], "line_no long, port_name string")
    tidy = [None if n is None else " ".join(unicodedata.normalize("NFC", n).split()) for n in names]
    counts = Counter(t for t in tidy if t is not None)
    want = [None if t is None else min((u for u in counts if u.lower() == t.lower()), key=lambda u: (-counts[u], u)) for t in tidy]
    once = standardise_names(df, standard_spellings(df, ("port_name",)), ("port_name",))
    assert [r.port_name for r in once.orderBy("line_no").collect()] == want
    again = standardise_names(once, standard_spellings(once, ("port_name",)), ("port_name",))
    assert [r.port_name for r in again.orderBy("line_no").collect()] == want


def test_refresh_by_new_lines_equals_a_merge_of_all(spark, sf001):
    lake, lines = new_lake(spark), work_lines(spark, sf001)
    new = F.col("ingest_ts") >= F.lit("2025-06-10T00:00:00Z").cast("timestamp")
    before = works.merge_current_works(spark, lake.state("works_current"), kept_lines(lines.where(~new))).collect()
    changes = works.refresh_current_works(spark, lake, lines.where(new), "new lines").collect()
    everything = works.merge_works_current(spark, sf001).collect()
    old, now = ({r.work_id: tuple(r)[:8] for r in t} for t in (before, everything))
    touched = {r.work_id for r in kept_lines(lines.where(new)).select("work_id").collect()} - {None}
    assert {r.work_id: r.change for r in changes} == {
        w: "inserted" if w not in old else "unchanged" if old[w] == now[w] else "updated" for w in touched}
    again = works.refresh_current_works(spark, lake, lines.where(new), "new lines")
    assert {r.change for r in again.collect()} == {"unchanged"}
    after = works.read_current(spark, lake.state("works_current"), works.ops.WORKS_CURRENT_SPEC).select(*works.ops.WORKS_CURRENT_COLUMNS)
    assert rows(after.collect()) == rows(everything)
