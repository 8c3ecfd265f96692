"""Works reports against their result SQL, over the sf0.01 tables."""

from __future__ import annotations

import os

import pytest

from tests.compare import assert_same, duck
from tests.conftest import data_dir
from tidylake.plans import works as w

CASES = [
    ("flatten_works", w.FLATTEN_WORKS_SQL, False),
    ("top_cited_works", w.TOP_CITED_WORKS_SQL, True),
    ("works_daily_counts", w.WORKS_DAILY_COUNTS_SQL, False),
    ("trailing_window_works", w.TRAILING_WINDOW_WORKS_SQL, False),
    ("works_quarantine", w.WORKS_QUARANTINE_SQL, False),
    ("merge_works_current", w.MERGE_WORKS_CURRENT_SQL, False),
    ("open_access_by_month", w.OPEN_ACCESS_BY_MONTH_SQL, False),
    ("top_institutions", w.TOP_INSTITUTIONS_SQL, True),
    ("institution_countries", w.INSTITUTION_COUNTRIES_SQL, False),
    ("top_authors", w.TOP_AUTHORS_SQL, True),
    ("coauthor_pairs", w.COAUTHOR_PAIRS_SQL, False),
    ("primary_author", w.PRIMARY_AUTHOR_SQL, False),
    ("refetch_report", w.REFETCH_REPORT_SQL, False),
    ("citation_growth", w.CITATION_GROWTH_SQL, False),
    ("concept_trends", w.CONCEPT_TRENDS_SQL, False),
    ("works_history", w.WORKS_HISTORY_SQL, False),
    ("trending_works", w.TRENDING_WORKS_SQL, False),
    ("landing_lag", w.LANDING_LAG_SQL, False),
    ("late_works", w.LATE_WORKS_SQL, False),
    ("explode_authorships", w.EXPLODE_AUTHORSHIPS_SQL, False),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql,ordered", CASES, ids=[x[0] for x in CASES])
def test_report_matches_sql(spark, folder, name, sql, ordered):
    d = data_dir(folder)
    if not os.path.isdir(d):
        pytest.skip(f"no {folder} tables")
    assert_same(getattr(w, name)(spark, d), duck(d), sql, ordered)
