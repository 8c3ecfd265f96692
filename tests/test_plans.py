"""Physical plans: pruned scans, no shuffle or Python in cleaning, top-k without
a global sort, partition pruning on the year-partitioned table."""

from __future__ import annotations

from pyspark.sql import functions as F

from tidylake.plans import crossings as c
from tidylake.plans import works as w


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_is_one_narrow_stage(spark, sf001):
    for df in (c.cleaned(spark, sf001), w.cleaned(spark, sf001)):
        p = plan(df)
        assert "Exchange" not in p
        assert "EvalPython" not in p


def test_report_scan_reads_only_needed_columns(spark, sf001):
    p = plan(c.yearly_crossings(spark, sf001))
    assert "ReadSchema: struct<port_name:string,date:string,value:string>" in p
    assert "PushedFilters: [IsNotNull(port_name)" in p


def test_top_k_uses_take_ordered(spark, sf001):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        for df in (c.busiest_ports(spark, sf001), w.top_cited_works(spark, sf001)):
            assert "TakeOrderedAndProject" in plan(df)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_year_filter_prunes_partitions(spark, sf001):
    table = c.write_crossings_by_year(spark, sf001)
    one = table.where(F.col("year") == 2010)
    text = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(year" in text
    assert one.count() == table.where(F.year("date") == 2010).count()


def test_coauthor_pairs_have_no_self_join(spark, sf001):
    p = plan(w.coauthor_pairs(spark, sf001))
    assert "Join" not in p


def test_per_key_reports_combine_before_the_shuffle(spark, sf001):
    # A key holding a large share of the rows must be reduced on the map side.
    cases = {
        "merge": (w.current(spark, sf001), "partial_max_by"),
        "growth": (w.citation_growth(spark, sf001), "partial_min_by"),
        "late": (w.late_works(spark, sf001), "partial_min_by"),
        "ports": (c.busiest_ports(spark, sf001), "partial_sum"),
        "peaks": (c.port_peak_month(spark, sf001), "partial_max_by"),
        "pairs": (w.coauthor_pairs(spark, sf001), "partial_count"),
    }
    for name, (df, marker) in cases.items():
        assert marker in plan(df), name


def test_works_are_dealt_by_their_number_of_pairs(spark, monkeypatch):
    monkeypatch.setattr(w.ops, "PAIRS_PER_TASK", 2)
    sets = spark.createDataFrame([("a", ["x", "y", "z"]), ("b", ["x", "y", "z"]), ("c", ["x"]), ("d", [])], "work_id string, authors array<string>")
    pairs = sets.agg(w.ops.pair_count()).first()[0]
    found = w.ops.coauthor_pairs(sets, pairs)
    assert pairs == 6 and ", 3), REPARTITION_BY_NUM" in plan(found)
    assert sorted(tuple(r) for r in found.collect()) == [("x", "y", 2), ("x", "z", 2), ("y", "z", 2)]
