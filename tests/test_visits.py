"""Sessions, paths and reports about the site, on hits made up for the tests."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import pytest

from loglens.operators import deliveries, parse_records, site, summaries, visits
from loglens.plans import run_visit_report

START = datetime(2025, 3, 1, 22, 0)
RECORD = "visitor string, url string, method string, responseCode string, requested_at timestamp_ntz, bytes long, day date, date string"


def records(spark, hits):
    """Records of (visitor, url, status, seconds after START)."""
    rows = []
    for visitor, url, status, after in hits:
        at = START + timedelta(seconds=after)
        rows.append((visitor, url, "GET", status, at, after % 1000, at.date(), at.strftime("%d/%b/%Y")))
    return spark.createDataFrame(rows, RECORD)


def line(time, zone="+0000", size="10", host="a.example", url="/x"):
    return f'{host} - - [{time} {zone}] "GET {url} HTTP/1.0" 200 {size}'


@pytest.mark.parametrize("time,zone,expected", [
    ("01/Mar/2025:10:00:00", "-0500", datetime(2025, 3, 1, 15)),
    ("01/Mar/2025:00:30:00", "+0130", datetime(2025, 2, 28, 23)),
    ("29/Feb/2024:23:59:59", "+0000", datetime(2024, 2, 29, 23, 59, 59)),
    ("29/Feb/2025:10:00:00", "+0000", None), ("01/MAR/2025:10:00:00", "+0000", None),
    ("01/Mar/2025:24:00:00", "+0000", None), ("1/Mar/2025:10:00:00", "+0000", None),
    ("01/Mar/2025:10:00:00", "+1500", None), ("01/Mar/2025:10:00:00", "0000", None),
])
def test_request_times(spark, time, zone, expected):
    df = spark.createDataFrame([(line(time, zone),)], "value string")
    assert parse_records(df, timed=True).first().requested_at == expected


@pytest.mark.parametrize("size,expected", [
    ("10", 10), ("\t7\x01", 7), ("-", None), ("1e3", None), ("+5", None), ("9" * 18, 10**18 - 1), ("9" * 30, None),
])
def test_response_sizes(spark, size, expected):
    df = spark.createDataFrame([(line("01/Mar/2025:10:00:00", size=size),)], "value string")
    assert parse_records(df, timed=True).first().bytes == expected


def test_sessions_last_until_thirty_idle_minutes(spark):
    hits = [("a", "/", "200", s) for s in (0, 1800, 1800, 3600, 5401, 9000)] + [("b", "/", "200", 7100), ("b", "/", "200", 7300)]
    got = {
        (r.visitor, (r.started_at - START).seconds, (r.ended_at - START).seconds, r.hits, r.day.day)
        for r in visits.visitor_sessions(records(spark, hits)).collect()
    }
    assert got == {("a", 0, 3600, 4, 1), ("a", 5401, 5401, 1, 1), ("a", 9000, 9000, 1, 2), ("b", 7100, 7300, 2, 1)}


def test_visit_report_is_replaced_on_a_rerun(spark, tmp_dir):
    lines = [line("01/Mar/2025:23:50:00"), line("02/Mar/2025:00:10:00"), line("02/Mar/2025:09:00:00"), "short", line("x:y")]
    df = spark.createDataFrame([(v,) for v in lines], "value string")
    for _ in range(2):
        got = [tuple(r) for r in run_visit_report(spark, df, tmp_dir).collect()]
        assert got == [(date(2025, 3, 1), 1, 1, 2, 0, 1200.0), (date(2025, 3, 2), 1, 1, 1, 1, 0.0)]
    assert spark.read.parquet(f"{tmp_dir}/sessions").count() == 2


def test_peak_counts_sessions_that_share_a_second(spark):
    rows = [("w", START, START + timedelta(hours=3)), ("w", START + timedelta(hours=3), START + timedelta(hours=4))]
    df = spark.createDataFrame(rows, "server string, started_at timestamp_ntz, ended_at timestamp_ntz")
    got = {tuple(r) for r in visits.peak_sessions(df).collect()}
    assert got == {
        ("w", date(2025, 3, 1), 1, START), ("w", date(2025, 3, 2), 2, START + timedelta(hours=3)),
    }


def test_exactly_an_hour_is_no_gap(spark):
    times = [("a", 0), ("a", 3600), ("a", 7201), ("b", 3600), ("a", 9000)]
    rows = [(s, START + timedelta(seconds=t)) for s, t in times] + [("c", None)]
    df = spark.createDataFrame(rows, "server string, requested_at timestamp_ntz")
    servers = spark.createDataFrame([("a",), ("b",), ("c",)], "server string")
    got = {(r.server, (r.silent_from - START).seconds, (r.silent_to - START).seconds)
           for r in visits.coverage_gaps(df, servers).collect()}
    assert got == {("a", 3600, 7201), ("b", 3600, 9000), ("c", 0, 9000)}
    assert visits.coverage_gaps(df.filter("requested_at is null"), servers).count() == 0


def test_steps_match_brute_force(spark):
    pick, steps = random.Random(2), ["/1", "/2", "/3", "/2"]
    hits = [(pick.choice("ab"), pick.choice(["/1", "/2", "/3", "/x"]), "200", pick.randint(0, 400) * 60) for _ in range(300)]
    by = defaultdict(set)
    for visitor, url, _, at in hits:
        by[visitor, url].add(at)
    expected = set()
    for visitor in "ab":
        for start in by[visitor, "/1"]:
            at, reached = start, 1
            for step in steps[1:]:
                later = [t for t in by[visitor, step] if at <= t <= start + 1800]
                if not later:
                    break
                at, reached = min(later), reached + 1
            expected.add((visitor, start, reached, at if reached == 4 else None))
    got = visits.visits_through_steps(records(spark, hits), steps).collect()
    seconds = lambda t: None if t is None else int((t - START).total_seconds())
    assert {(r.visitor, seconds(r.started_at), r.steps_reached, seconds(r.completed_at)) for r in got} == expected
    assert len(got) == len(expected)


def test_busy_folders_match_brute_force(spark):
    pick = random.Random(3)
    urls = ["/", "/a", "/a/", "/a/b/x", "/a/b/c/y?q=/z/", "/a//d", "/e/f", "http://x/", "", "/g/h/i/j/k"]
    hits = [("v", u, "200", 0) for u in urls for _ in range(pick.randint(1, 30))]
    total = len(hits)
    left, rows = Counter(u for _, u, _, _ in hits), set()
    paths = {u: u.split("?")[0] for u in urls}
    inside = lambda folder: [u for u in urls if paths[u].startswith("/") and paths[u].startswith(folder)]
    folders = {paths[u][: i + 1] for u in urls if u.startswith("/") for i, c in enumerate(paths[u]) if c == "/"}
    every = Counter(left)
    for folder in sorted(folders, key=lambda f: -f.count("/")):
        own = sum(left[u] for u in inside(folder))
        if own * 100 >= 5 * total:
            rows.add((folder, own, sum(every[u] for u in inside(folder))))
            for u in inside(folder):
                left[u] = 0
    got = site.busy_folders(records(spark, hits)).collect()
    assert {(r.folder, r.own_hits, r.all_hits) for r in got} == rows and len(got) == len(rows)


def test_returning_visitors_from_days_added_in_parts(spark, tmp_dir):
    day = 86_400
    hits = [("", "/", "200", 0), ("a", "/", "200", 0), ("a", "/", "200", 7 * day), ("", "/", "200", 8 * day), ("a", "/", "200", 40 * day)]
    for part in (hits[2:], hits[:2], hits[:2]):  # late hits, and the same ones again
        summaries.add_visitor_days(spark, records(spark, part), f"{tmp_dir}/days")
    got = summaries.returning_visitors(spark.read.parquet(f"{tmp_dir}/days")).orderBy("day").collect()
    assert [tuple(r)[1:] for r in got] == [(2, 0, 0), (1, 1, 1), (1, 0, 1), (1, 0, 0)]


def test_percentiles_of_weeks_made_from_days(spark):
    pick = random.Random(4)
    rows = [("/u", int(pick.lognormvariate(8, 2)), date(2025, 3, 3 + i % 7)) for i in range(40_000)]
    df = spark.createDataFrame(rows, "url string, bytes long, day date")
    got = summaries.size_percentiles(summaries.size_days(df)).collect()
    assert len(got) == 8
    for r in got:
        sizes = [s for _, s, d in rows if r.period == "week" or d == r.period_start]
        assert r.responses == len(sizes) and r.period_start.weekday() == 0 or r.period == "day"
        for p in (50, 90, 99):
            found = r[f"p{p}"]
            assert found in sizes
            assert sum(s < found for s in sizes) / len(sizes) <= p / 100 + 0.01
            assert sum(s <= found for s in sizes) / len(sizes) >= p / 100 - 0.01


def test_overlaps_match_brute_force(spark):
    pick = random.Random(5)
    log = [pick.choice("abc") for _ in range(400)] + ["same"] * 60
    files = {f"f{i}": log[s : s + pick.randint(0, 80)] for i, s in enumerate(pick.sample(range(440), 40))}
    files |= {"copy": files["f3"], "g1": ["same"] * 20, "g2": ["same"] * 30}
    expected = set()
    for one, a in files.items():
        for two, b in files.items():
            sizes = [k for k in range(10, min(len(a), len(b)) + 1) if a[-k:] == b[:k]]
            if one != two and a != b and sizes:
                expected.add((one, two, max(sizes)))
    rows = [(f, 7 + i, v) for f, lines in files.items() for i, v in enumerate(lines)]
    got = deliveries.overlapping_files(spark.createDataFrame(rows, "source_file string, line_no long, value string"))
    assert sorted(map(tuple, got.collect())) == sorted(expected) and expected


def test_last_full_response_and_broken_urls(spark):
    hits = [("a", "/u", "200", 5), ("a", "/u", "304", 5), ("a", "/u", "304", 4), ("b", "/u", "304", 90_000),
            ("a", "/u", "304", 200_000), ("a", "/u", "404", 5), ("b", "/m", "404", 7), ("b", "/m", "404", 7)]
    df = records(spark, hits).selectExpr("*", "'f' as source_file", "unix_seconds(cast(requested_at as timestamp)) as line_no")
    full = {(r.full_at, r.full_bytes) for r in site.last_full_responses(df).collect()}
    assert full == {(None, None), (START + timedelta(seconds=5), 5)}
    broken = [tuple(r) for r in site.broken_urls(df).collect()]
    assert broken == [("/m", None, START + timedelta(seconds=7), 2, 1)]
