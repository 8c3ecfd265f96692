"""Run-log summaries, page decoding, counts and the replay of recorded polls."""

from __future__ import annotations

import json
import os

import pytest
from tests.conftest import data_dir
from tidylake import fs
from tidylake.operators.cleaning import clean_crossings, flatten_works
from tidylake.plans import audit
from tidylake.sources.tables import crossings_raw, work_lines

FOLDERS = ["sf0.01", "odd"]


def _folder(name: str) -> str:
    path = data_dir(name)
    if not os.path.isdir(path):
        pytest.skip(f"no {name} tables")
    return path


def walk_brute_force(pages: list[dict], limit: int = 200) -> tuple[bool, list[tuple]]:
    """Replay one poll page by page, as the live poller does: returns whether
    the poll failed and its (position, record id) list."""
    held = []
    for page in sorted(pages, key=lambda p: p["page_no"]):
        try:
            body = json.loads(page["body"])
        except ValueError:
            return True, []
        results = body.get("results") if isinstance(body, dict) else None
        if not isinstance(results, list) or not results:
            break
        held.extend(results)
        nxt = (body.get("meta") or {}).get("next_cursor")
        if nxt is None or len(held) >= limit:
            break
    held = held[:limit]
    return False, [(i + 1, r.get("id") if isinstance(r, dict) else None)
                   for i, r in enumerate(held)]


def _page(poll, page_no, ids, next_cursor="c", body=None):
    if body is None:
        body = json.dumps({"meta": {"next_cursor": next_cursor},
                           "results": [{"id": i, "cited_by_count": 1} for i in ids]})
    return (poll, "2025-06-20 00:00:00", "2025-05-21", "2025-06-20", page_no,
            "*" if page_no == 0 else "c", body)


def test_cleaning_parses_each_value_once(spark, sf0001):
    def plan(df):
        return df._jdf.queryExecution().optimizedPlan().toString()

    works = plan(flatten_works(work_lines(spark, sf0001)))
    assert works.count("from_json(StructField") == 1
    crossings = plan(clean_crossings(crossings_raw(spark, sf0001)))
    assert crossings.count("(January|February") == 1
