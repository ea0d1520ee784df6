"""Daily counts, dense ranks and top-N reports on small hand-made inputs.

All hosts and URLs below are made up for the test.
"""

from __future__ import annotations

import pytest

from loglens.operators import parsing, reports

def hit(visitor, url, status="200", protocol=" HTTP/1.0"):
    return f'{visitor} - - [03/Mar/2025:06:07:08 -0500] "GET {url}{protocol}" {status} 77'


# Two visitors tie on the second day place; /menu falls behind /map once 404 is left out.
MORNING = [
    hit("kiosk.test", "/map"), hit("kiosk.test", "/menu"), hit("kiosk.test", "/menu", "404"),
    hit("tablet.test", "/map", protocol=""), hit("tablet.test", "/menu", "404", protocol=""),
    hit("wall.test", "/map"), hit("wall.test", "/hours", "304"),
]


def records(spark, lines):
    df = spark.createDataFrame([(v,) for v in lines], "value string")
    return parsing.parse_records(df)


def triples(df, key):
    return [(r[key], r["count"], r["dense_rank"]) for r in df.collect()]


def test_both_line_layouts_count_together_and_ties_share_a_rank(spark):
    recs = records(spark, MORNING)
    assert triples(reports.top_visitors(recs, 1), "visitor") == [("kiosk.test", 3, 1)]
    assert triples(reports.top_visitors(recs, 2), "visitor") == [
        ("kiosk.test", 3, 1), ("tablet.test", 2, 2), ("wall.test", 2, 2)]


def test_excluded_statuses_change_the_url_ranking(spark):
    recs = records(spark, MORNING)
    assert triples(reports.top_urls(recs, 3, []), "url") == [
        ("/map", 3, 1), ("/menu", 3, 1), ("/hours", 1, 2)]
    assert triples(reports.top_urls(recs, 3, ["404"]), "url") == [
        ("/map", 3, 1), ("/hours", 1, 2), ("/menu", 1, 2)]


def test_folded_hosts_are_one_visitor(spark):
    recs = records(spark, [hit("Kiosk.TEST", "/"), hit("\ufeffkiosk.test", "/"), hit("ÄB.test", "/")])
    assert triples(reports.top_visitors(recs, 5, fold_case=True), "visitor") == [
        ("kiosk.test", 2, 1), ("Äb.test", 1, 2)]
    assert len(triples(reports.top_visitors(recs, 5), "visitor")) == 3


def _hits(spark, spec):
    rows = [(visitor, date, "GET", "/", "200")
            for date, counts in spec.items() for visitor, c in counts.items() for _ in range(c)]
    return spark.createDataFrame(rows, "visitor string, date string, method string, url string, responseCode string")


SPEC = {"28/Jul/1995": {"a": 5, "b": 5, "c": 3, "d": 3, "e": 1}, "01/Aug/1995": {"a": 1, "e": 2}}
EXPECTED = [
    ("e", "01/Aug/1995", 2, 1), ("a", "01/Aug/1995", 1, 2),
    ("a", "28/Jul/1995", 5, 1), ("b", "28/Jul/1995", 5, 1),
    ("c", "28/Jul/1995", 3, 2), ("d", "28/Jul/1995", 3, 2),
]


def test_ranking_across_days_in_text_order(spark):
    got = [tuple(r) for r in reports.top_visitors(_hits(spark, SPEC), 2).collect()]
    assert got == EXPECTED


def test_chronological_order(spark):
    got = [tuple(r) for r in reports.top_visitors(_hits(spark, SPEC), 2, chronological=True).collect()]
    assert got == EXPECTED[2:] + EXPECTED[:2]


def test_explicit_window_gives_the_same_rows(spark):
    hits = _hits(spark, SPEC)
    got = [tuple(r) for r in reports.top_visitors(hits, 2, window=reports.default_window()).collect()]
    assert got == EXPECTED


def test_quiet_day_returns_every_key(spark):
    hits = _hits(spark, {"d1": {k: 1 for k in "abcdefghijkl"}})
    assert reports.top_visitors(hits, 1).count() == 12


def test_full_dense_rank_keeps_every_row(spark):
    ranked = reports.daily_dense_rank(reports.daily_visitor_hits(_hits(spark, SPEC)))
    got = {(r.visitor, r.date): r.dense_rank for r in ranked.collect()}
    assert got == {("a", "28/Jul/1995"): 1, ("b", "28/Jul/1995"): 1, ("c", "28/Jul/1995"): 2,
                   ("d", "28/Jul/1995"): 2, ("e", "28/Jul/1995"): 3,
                   ("e", "01/Aug/1995"): 1, ("a", "01/Aug/1995"): 2}


def test_nulls_are_values_of_their_own(spark):
    rows = [(None, None, "GET", "/", "200"), (None, None, "GET", "/", None), ("x", None, "GET", "/", "304"),
            ("x", "d", "GET", None, "200")]
    recs = spark.createDataFrame(rows, "visitor string, date string, method string, url string, responseCode string")
    got = [tuple(r) for r in reports.top_visitors(recs, 10).collect()]
    assert got == [(None, None, 2, 1), ("x", None, 1, 2), ("x", "d", 1, 1)]
    kept = reports.exclude_statuses(recs, ["304", "400"])
    assert kept.count() == 2
    assert reports.exclude_statuses(recs, []).count() == 4
    urls = [tuple(r) for r in reports.top_urls(recs, 10, []).collect()]
    assert urls == [("/", None, 3, 1), (None, "d", 1, 1)]


def test_statuses_compare_as_exact_text(spark):
    rows = [("v", "d", "GET", "/", s) for s in ("304", " 304", "400\t", "HTTP/1.0\"", "400")]
    recs = spark.createDataFrame(rows, "visitor string, date string, method string, url string, responseCode string")
    kept = sorted(r.responseCode for r in reports.exclude_statuses(recs, [304, 400]).collect())
    assert kept == [" 304", "400\t", 'HTTP/1.0"']


def test_day_with_every_hit_excluded_has_no_url_rows(spark):
    rows = [("v", "d1", "GET", "/a", "304"), ("v", "d2", "GET", "/a", "200")]
    recs = spark.createDataFrame(rows, "visitor string, date string, method string, url string, responseCode string")
    assert [r.date for r in reports.top_urls(recs, 10).collect()] == ["d2"]


def test_top_n_is_contained_in_top_n_plus_one(spark):
    hits = _hits(spark, SPEC)
    for n in (1, 2, 3):
        small = {tuple(r) for r in reports.top_visitors(hits, n).collect()}
        large = {tuple(r) for r in reports.top_visitors(hits, n + 1).collect()}
        assert small <= large


def test_bad_n_is_rejected(spark):
    hits = _hits(spark, SPEC)
    for bad in (0, -1, "3", True):
        with pytest.raises(ValueError):
            reports.top_visitors(hits, bad)
