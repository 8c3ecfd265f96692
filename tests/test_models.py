"""Forecasts, port clusters and near-duplicate titles: checked on made-up series
with a known answer and against brute force over the sf0.01 tables."""

from __future__ import annotations

import datetime as dt
import re
import unicodedata

from pyspark.sql import functions as F

from tidylake.operators.clustering import cluster_ports
from tidylake.operators.forecast import forecast
from tidylake.plans import works as w


def _series(spark, rows):
    return spark.createDataFrame(
        rows, "port_name string, state string, measure string, month date, total bigint, "
              "records bigint")


def test_forecast_recovers_a_steady_seasonal_series(spark):
    # Made-up series: four years of the same seasonal pattern, no trend.
    rows = [("Alder", "North", "Trucks", dt.date(y, m, 1), 100 + 10 * m, 1)
            for y in range(2020, 2024) for m in range(1, 13)]
    got = {r.month: r.forecast for r in forecast(_series(spark, rows)).collect()}
    assert got == {dt.date(2024, m, 1): 100 + 10 * m for m in range(1, 13)}


def test_forecast_follows_and_damps_a_trend(spark):
    # Made-up series that doubles from one year to the next, then a short burst.
    rows = [("Birch", None, "Buses", dt.date(2021, m, 1), 100, 1) for m in range(1, 13)]
    rows += [("Birch", None, "Buses", dt.date(2022, m, 1), 200, 1) for m in range(1, 13)]
    out = forecast(_series(spark, rows)).collect()
    assert len(out) == 12 and {round(r.trend, 6) for r in out} == {round(2 ** 0.5, 6)}
    assert {r.month for r in out} == {dt.date(2023, m, 1) for m in range(1, 13)}
    assert all(r.forecast == round(200 * 2 ** 0.5) for r in out)


def test_forecast_keeps_a_steep_rise_and_old_seasons(spark):
    # Made-up series: one triples within a year; the other last had Julys five years ago.
    rows = [("Cedar", "S", "Buses", dt.date(2021 + y, m, 1), 100 * 3 ** y, 1)
            for y in (0, 1) for m in range(1, 13)]
    rows += [("Dogwood", "S", "Buses", dt.date(y, m, 1), 400 if m == 7 else 100, 1)
             for y in range(2015, 2024) for m in range(1, 13) if m != 7 or y < 2019]
    out = forecast(_series(spark, rows)).collect()
    assert {r.forecast for r in out if r.port_name == "Cedar"} == {round(300 * 3 ** 0.5)}
    july = {r.month.month: r.forecast for r in out if r.port_name == "Dogwood"}
    assert july[7] > 3 * july[6]


def test_forecast_covers_every_series(spark, sf001):
    from tidylake.plans import crossings as c
    series = c.monthly_port_series(spark, sf001).where(F.col("total").isNotNull())
    n = series.select("port_name", "state", "measure").distinct().count()
    out = c.crossings_forecast(spark, sf001)
    assert out.count() == 12 * n
    assert out.where(F.col("forecast") < 0).count() == 0


def test_clusters_cover_each_port_once(spark, sf001):
    from tidylake.plans import crossings as c
    out = c.port_profile_clusters(spark, sf001).collect()
    keys = [(r.port_name, r.state) for r in out]
    assert len(keys) == len(set(keys))
    assert {r.cluster for r in out} <= set(range(6))


def test_identical_profiles_share_a_cluster(spark):
    # Made-up ports: two with the same mix and seasonality, one very different.
    rows = []
    for port, scale, measure, month in [("A", 1, "Trucks", 1), ("B", 3, "Trucks", 1),
                                        ("C", 1, "Buses", 7)]:
        for y in (2020, 2021):
            rows.append((port, "S", measure, dt.date(y, month, 1), 100 * scale))
            rows.append((port, "S", "Pedestrians", dt.date(y, 3, 1), 50 * scale))
    clean = spark.createDataFrame(rows, "port_name string, state string, measure string, "
                                        "date date, value int")
    got = {r.port_name: r.cluster for r in cluster_ports(clean, k=2).collect()}
    assert got["A"] == got["B"] != got["C"]


def test_clusters_take_any_measure_name_and_negative_counts(spark):
    # Made-up ports: measure names with dots and quotes, one port with only a negative count.
    rows = [("A", "S", "Buses vs. Cars", dt.date(2020, 1, 1), 10),
            ("B", None, "`odd`", dt.date(2020, 2, 1), 5), ("C", "S", None, dt.date(2020, 3, 1), -4)]
    clean = spark.createDataFrame(rows, "port_name string, state string, measure string, "
                                        "date date, value int")
    got = {r.port_name: (r.total, r.dominant_measure, r.peak_month_of_year)
           for r in cluster_ports(clean).collect()}
    assert got == {"A": (10, "Buses vs. Cars", 1), "B": (5, "`odd`", 2), "C": (-4, "(none)", 3)}
    assert [r.cluster for r in cluster_ports(clean.limit(1)).collect()] == [0]
    assert cluster_ports(clean.limit(0)).count() == 0


def _norm(t: str) -> str:
    t = re.sub(r"<[^>]*>", "", unicodedata.normalize("NFKC", t))
    return re.sub(r"[ \t\n\r\f\v]+", " ", t).strip(" ").lower()


def _grams(t: str) -> set:
    return {t[i:i + 3] for i in range(max(len(t) - 2, 1))}


def test_near_duplicates_against_all_pairs(spark, sf001):
    titles = sorted({_norm(r.title) for r in w.current(spark, sf001).collect()
                     if r.title is not None and r.work_id is not None} - {""})
    grams = {t: _grams(t) for t in titles}
    want = set()
    for i, a in enumerate(titles):
        for b in titles[i + 1:]:
            ga, gb = grams[a], grams[b]
            if len(ga & gb) >= 0.8 * len(ga | gb):
                want.add((a, b))
    got = w.near_duplicate_titles(spark, sf001).collect()
    found = {(r.title_a, r.title_b) for r in got}
    assert found <= want
    assert len(found) >= 0.99 * len(want)
    for r in got:
        ga, gb = grams[r.title_a], grams[r.title_b]
        assert abs(r.similarity - len(ga & gb) / len(ga | gb)) < 1e-9


def test_long_titles_are_compared_with_and_without_broadcast(spark, monkeypatch):
    from tidylake.operators import titles

    # Made up for the test: long titles of few different words, and two short ones.
    words = ["graphene", "wetland", "polymer", "estuary"]
    made = [" ".join(words[(i * k) % 4] for k in range(1, 200)) + f" {i}" for i in range(12)] + ["ab", "é"]
    current = spark.createDataFrame([(f"W{i}", t) for i, t in enumerate(made)], "work_id string, title string")
    grams = [_grams(t) for t in made]
    want = {tuple(sorted((a, b))) for i, a in enumerate(made) for j, b in enumerate(made[:i])
            if len(grams[i] & grams[j]) >= 0.8 * len(grams[i] | grams[j])}
    assert want
    for most in (titles.BROADCAST_BYTES, 0):
        monkeypatch.setattr(titles, "BROADCAST_BYTES", most)
        got = titles.near_duplicate_titles(current).collect()
        assert {(r.title_a, r.title_b) for r in got} == want and len(got) == len(want)
