"""Line edge cases: tokens, classes, records and corrupt-line text.

All lines are made up for the test. In `line`, '@' stands for a two-token
time stamp, `[01/Jul/1995:00:00:01 -0400]`.
"""

from __future__ import annotations

import pytest

from loglens.operators import parsing

STAMP = "[01/Jul/1995:00:00:01 -0400]"
DAY = "01/Jul/1995"

CASES = [
    ("with_protocol", 'h - - @ "GET /a HTTP/1.0" 200 10', 10, "parsed", ("h", DAY, "GET", "/a", "200")),
    ("no_protocol", 'h - - @ "GET /a" 404 10', 9, "parsed", ("h", DAY, "GET", "/a", "404")),
    ("trailing_spaces", 'h - - @ "GET /a HTTP/1.0" 200 10  ', 10, "parsed", ("h", DAY, "GET", "/a", "200")),
    ("dash_bytes", 'h - - @ "HEAD /A?x=1,2 HTTP/1.0" 304 -', 10, "parsed", ("h", DAY, "HEAD", "/A?x=1,2", "304")),
    ("tab_trimmed", 'h - - @ "GET /a\t HTTP/1.0" 200\t 10', 10, "parsed", ("h", DAY, "GET", "/a", "200")),
    ("tab_kept_in_9", 'h - - @ "GET /a\t" 200 10', 9, "parsed", ("h", DAY, "GET", "/a\t", "200")),
    ("spaced_url_cut", 'h - - @ "GET /a b" 200 10', 10, "parsed", ("h", DAY, "GET", "/a", "200")),
    ("bytes_missing", 'h - - @ "GET /ab HTTP/1.0" 200', 9, "parsed", ("h", DAY, "GET", "/a", 'HTTP/1.0"')),
    ("empty_url", 'h - - @ "GET  /a" 200 10', 10, "parsed", ("h", DAY, "GET", "", "200")),
    ("nonsense_date", 'h - - [99/Foo/1995:0 -0400] "GET /a" 200 10', 9, "parsed", ("h", "99/Foo/1995", "GET", "/a", "200")),
    ("empty_date", 'h - - [:0 -0400] "GET /a" 200 10', 9, "parsed", ("h", "", "GET", "/a", "200")),
    ("control_chars", 'h - - @ "GET \x01/a\x02 HTTP/1.0" \x00200\x1f 10', 10, "parsed", ("h", DAY, "GET", "/a", "200")),
    ("bom_host", '﻿h - - @ "GET /a" 200 10', 9, "parsed", ("﻿h", DAY, "GET", "/a", "200")),
    ("unicode_url", 'h - - @ "GET /café\U0001f600" 200 1', 9, "parsed", ("h", DAY, "GET", "/café\U0001f600", "200")),
    ("empty_line", "", 1, "short", "1 - "),
    ("only_spaces", "   ", 0, "short", "0 - "),
    ("fragment", " a  b ", 4, "short", "4 -  a  b"),
    ("no_request", 'h - - @ "-" 400 -', 8, "short", '8 - h - - @ "-" 400 -'),
    ("spaced_url", 'h - - @ "GET /a b HTTP/1.0" 200 10', 11, "overlong", None),
    ("combined_format", 'h - - @ "GET /a HTTP/1.0" 200 10 "-" "ua"', 12, "overlong", None),
    ("no_colon", 'h - - [01/Jul/1995 -0400] "GET /a" 200 10', 9, "invalid", None),
    ("colon_first", 'h - - :00 -0400] "GET /a" 200 10', 9, "invalid", None),
    ("leading_space", ' h - - @ "GET /a" 200 10', 10, "invalid", None),
    ("empty_method", 'h - - @  "GET /a" 200 10', 10, "invalid", None),
    ("empty_url_in_9", 'h - - @ "GET  200 10', 9, "invalid", None),
]


@pytest.fixture(scope="module")
def lines(spark):
    rows = [(cid, i + 1, line.replace("@", STAMP)) for i, (cid, line, *_rest) in enumerate(CASES)]
    return spark.createDataFrame(rows, "source_file string, line_no bigint, value string")


def test_token_counts_and_classes(lines):
    got = {r.source_file: (r.token_count, r.line_class) for r in parsing.classify_lines(lines).collect()}
    assert got == {cid: (n, cls) for cid, _l, n, cls, _e in CASES}


def test_records(lines):
    got = {r.source_file: (r.visitor, r.date, r.method, r.url, r.responseCode)
           for r in parsing.parse_records(lines).collect()}
    assert got == {cid: exp for cid, _l, _n, cls, exp in CASES if cls == "parsed"}


def test_layouts_split_the_records(lines):
    both = parsing.parse_records(lines).count()
    ten = parsing.parse_with_protocol(lines).select("source_file").collect()
    nine = parsing.parse_without_protocol(lines).select("source_file").collect()
    assert len(ten) + len(nine) == both
    assert {r.source_file for r in nine} == {c for c, _l, n, cls, _e in CASES if cls == "parsed" and n == 9}


def test_corrupt_lines(lines):
    got = {r.source_file: r.value for r in parsing.corrupt_lines(lines).collect()}
    assert got == {cid: exp.replace("@", STAMP) for cid, _l, _n, cls, exp in CASES if cls == "short"}


def test_overlong_and_invalid_keep_the_line(lines):
    by_id = {cid: line.replace("@", STAMP) for cid, line, *_ in CASES}
    for fn, cls in ((parsing.overlong_lines, "overlong"), (parsing.invalid_lines, "invalid")):
        got = {r.source_file: (r.token_count, r.value) for r in fn(lines).collect()}
        assert got == {c: (n, by_id[c]) for c, _l, n, k, _e in CASES if k == cls}


def test_line_class_counts_has_all_four_classes(spark):
    df = spark.createDataFrame([("",), (" a",)], "value string")
    got = {r.line_class: r.lines for r in parsing.line_class_counts(df).collect()}
    assert got == {"short": 2, "overlong": 0, "invalid": 0, "parsed": 0}


def test_null_line_is_an_empty_line(spark):
    df = spark.createDataFrame([(None,)], "value string")
    row = parsing.classify_lines(df).select("token_count", "line_class").first()
    assert (row.token_count, row.line_class) == (1, "short")


def test_each_line_is_split_once(lines):
    plan = parsing.parse_records(lines)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("split(") == 1


def test_parsing_runs_no_python(lines):
    plan = parsing.parse_records(lines)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan
