"""Crossing reports against their result SQL, over the sf0.01 tables."""

from __future__ import annotations

import os

import pytest

from tests.compare import assert_same, duck
from tests.conftest import data_dir
from tidylake.plans import crossings as c

CASES = [
    ("yearly_crossings", c.YEARLY_CROSSINGS_SQL, True),
    ("busiest_ports", c.BUSIEST_PORTS_SQL, True),
    ("yearly_by_border", c.YEARLY_BY_BORDER_SQL, True),
    ("crossings_summary_export", c.CROSSINGS_SUMMARY_SQL, False),
    ("clean_crossings", c.CLEAN_CROSSINGS_SQL, False),
    ("monthly_port_series", c.MONTHLY_PORT_SERIES_SQL, False),
    ("port_rolling_12m", c.PORT_ROLLING_12M_SQL, False),
    ("yoy_by_border_measure", c.YOY_BY_BORDER_MEASURE_SQL, False),
    ("port_rank_by_year", c.PORT_RANK_BY_YEAR_SQL, False),
    ("measure_share_by_border", c.MEASURE_SHARE_BY_BORDER_SQL, False),
    ("port_peak_month", c.PORT_PEAK_MONTH_SQL, False),
    ("seasonal_crossings", c.SEASONAL_CROSSINGS_SQL, False),
    ("series_gaps", c.SERIES_GAPS_SQL, False),
    ("crossings_outliers", c.CROSSINGS_OUTLIERS_SQL, False),
    ("crossings_conflicts", c.CROSSINGS_CONFLICTS_SQL, False),
    ("crossings_dedupe", c.CROSSINGS_DEDUPE_SQL, False),
    ("crossings_current_counts", c.CROSSINGS_CURRENT_COUNTS_SQL, False),
    ("crossings_quarantine", c.CROSSINGS_QUARANTINE_SQL, False),
    ("write_crossings_by_year", c.WRITE_CROSSINGS_BY_YEAR_SQL, False),
    ("discover_partitions", c.DISCOVER_PARTITIONS_SQL, False),
    ("export_by_date", c.EXPORT_BY_DATE_SQL, False),
    ("export_reports", c.EXPORT_REPORTS_SQL, False),
    ("raw_crossings_profile", c.RAW_CROSSINGS_PROFILE_SQL, False),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql,ordered", CASES, ids=[x[0] for x in CASES])
def test_report_matches_sql(spark, folder, name, sql, ordered):
    d = data_dir(folder)
    if not os.path.isdir(d):
        pytest.skip(f"no {folder} tables")
    assert_same(getattr(c, name)(spark, d), duck(d), sql, ordered)


def test_summary_export_keeps_order(spark, sf001):
    con = duck(sf001)
    assert_same(c.crossings_summary_export(spark, sf001), con, c.CROSSINGS_SUMMARY_SQL,
                ordered=True)


def test_reports_share_one_grand_total(spark, sf001):
    def total(df, col):
        return sum(r[col] or 0 for r in df.collect())
    a = total(c.yearly_crossings(spark, sf001), "total_crossings")
    b = total(c.yearly_by_border(spark, sf001), "total_crossings")
    d = total(c.crossings_summary(spark, sf001), "total_crossings")
    assert a == b == d > 0
