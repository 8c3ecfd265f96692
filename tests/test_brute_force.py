"""Queries without a SQL statement of their result, checked against small
brute-force versions in Python over the same tables."""

from __future__ import annotations

import json
import math
import re
import unicodedata
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from tidylake.plans import crossings as c
from tidylake.plans import works as w


def test_author_components_match_union_find(spark, sf001):
    got = {r.author_id: (r.component, r.size)
           for r in w.author_components(spark, sf001).collect()}
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for r in w.latest(spark, sf001).select("authorships").collect():
        ids = sorted({a.author.id for a in (r.authorships or [])
                      if a is not None and a.author is not None and a.author.id is not None})
        for i in ids:
            parent.setdefault(i, i)
        for i in ids[1:]:
            a, b = find(ids[0]), find(i)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = defaultdict(list)
    for v in parent:
        groups[find(v)].append(v)
    want = {v: (min(g), len(g)) for g in groups.values() for v in g}
    assert got == want


def _rank_ok(values, q, got, tol):
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    positions = [i + 1 for i, v in enumerate(values) if v == got]
    return positions and min(abs(p - target) for p in positions) <= tol * n + 1


def test_approx_value_quantiles_within_rank_error(spark, sf001):
    clean = c.cleaned(spark, sf001).where(F.col("value").isNotNull())
    values = defaultdict(list)
    for r in clean.select("measure", "value").collect():
        values[r.measure].append(r.value)
    for r in c.approx_value_quantiles(spark, sf001).collect():
        assert r.rows == len(values[r.measure])
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _rank_ok(values[r.measure], q, got, 0.01), (r.measure, q, got)


def test_approx_ports_within_error(spark, sf001):
    exact = {(r[0], r[1]): r[3] for r in c.yearly_by_border(spark, sf001).collect()}
    got = {(r.year, r.border): r.approx_ports
           for r in c.approx_ports_by_year_border(spark, sf001).collect()}
    assert got.keys() == exact.keys()
    for k, v in got.items():
        assert abs(v - exact[k]) <= 0.15 * exact[k], k


def test_approx_authors_within_error(spark, sf001):
    from tidylake.operators import works as ops
    from tidylake.sources.tables import work_lines
    lines = ops.kept_lines(work_lines(spark, sf001))
    exact = defaultdict(set)
    counts = defaultdict(int)
    for r in lines.select(F.trunc("publication_date", "month").alias("m"),
                          "authorships").collect():
        counts[r.m] += 1
        for a in r.authorships or []:
            if a is not None and a.author is not None and a.author.id is not None:
                exact[r.m].add(a.author.id)
    got = w.approx_distinct_authors_by_month(spark, sf001).collect()
    assert {r.month for r in got} == set(counts)
    for r in got:
        assert r.lines == counts[r.month]
        n = len(exact[r.month])
        assert abs(r.approx_authors - n) <= 0.15 * n, (r.month, r.approx_authors, n)


def test_approx_citation_quantiles_within_rank_error(spark, sf001):
    cur = w.current(spark, sf001).where(F.col("cited_by_count").isNotNull())
    values = defaultdict(list)
    for r in cur.select(F.trunc("publication_date", "month").alias("m"),
                        "cited_by_count").collect():
        values[r.m].append(r.cited_by_count)
    for r in w.approx_citation_quantiles(spark, sf001).collect():
        assert r.works == len(values[r.month])
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _rank_ok(values[r.month], q, got, 0.01)


def _squash(s: str) -> str:
    return re.sub(r"[ \t\n\r\f\v]+", " ", s).strip(" ").lower()


def test_title_duplicates_match_python(spark, sf001):
    titles = defaultdict(set)
    for r in w.current(spark, sf001).select("work_id", "title").collect():
        if r.work_id is None or r.title is None:
            continue
        t = _squash(re.sub(r"<[^>]*>", "", unicodedata.normalize("NFKC", r.title)))
        if t:
            titles[t].add(r.work_id)
    want = {(t, wid, len(ids)) for t, ids in titles.items() if len(ids) > 1 for wid in ids}
    got = {tuple(r) for r in w.title_duplicates(spark, sf001).collect()}
    assert got == want


def test_port_name_variants_match_python(spark, sf001):
    rows = defaultdict(int)
    for r in c.cleaned(spark, sf001).select("port_name").collect():
        if r.port_name is not None:
            rows[r.port_name] += 1
    canon = defaultdict(set)
    for name in rows:
        canon[_squash(unicodedata.normalize("NFC", name))].add(name)
    want = {(k, n, rows[n]) for k, names in canon.items() if len(names) > 1 for n in names}
    got = {tuple(r) for r in c.port_name_variants(spark, sf001).collect()}
    assert got == want


def test_current_counts_split_and_remerge(spark, sf001):
    from tidylake.plans.lake import new_lake
    clean = c.cleaned(spark, sf001)
    whole = {tuple(r) for r in c.crossings_current_counts(spark, sf001).collect()}
    state = new_lake(spark).state("current")
    parts = clean.randomSplit([0.3, 0.3, 0.4], seed=7)
    for part in (parts[2], parts[0], parts[1], parts[0]):
        merged = c.merge_current_counts(spark, state, part)
    assert {tuple(r) for r in merged.collect()} == whole


def test_works_current_split_and_remerge(spark, sf001):
    from tidylake.operators import works as ops
    from tidylake.plans.lake import new_lake
    from tidylake.sources.tables import work_lines
    kept = ops.kept_lines(work_lines(spark, sf001))
    whole = {tuple(r) for r in w.merge_works_current(spark, sf001).collect()}
    state = new_lake(spark).state("current")
    late = F.col("ingest_ts") >= F.lit("2025-04-01").cast("timestamp")
    for part in (kept.where(~late), kept.where(late), kept.where(late)):
        merged = w.merge_current_works(spark, state, part)
    assert {tuple(r) for r in merged.collect()} == whole


def test_failed_merge_leaves_no_trace(spark, sf001):
    from tidylake.plans.lake import new_lake
    whole = {tuple(r) for r in c.crossings_current_counts(spark, sf001).collect()}
    state = new_lake(spark).state("current")
    clean = c.cleaned(spark, sf001)
    first, second = clean.where("line_no % 2 = 0"), clean.where("line_no % 2 = 1")
    before = {tuple(r) for r in c.merge_current_counts(spark, state, first).collect()}
    # Made-up failure: some lines of the second batch can't be read while they are written.
    broken = second.withColumn("border", F.when(F.col("line_no") % 1000 == 999, F.raise_error(F.lit("broken"))).otherwise(F.col("border")))
    with pytest.raises(Exception, match="broken"):
        c.merge_current_counts(spark, state, broken)
    assert {tuple(r) for r in c.merge_current_counts(spark, state, first).collect()} == before
    assert {tuple(r) for r in c.merge_current_counts(spark, state, second).collect()} == whole
