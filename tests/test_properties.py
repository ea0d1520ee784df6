"""Properties on generated lines, checked against a plain-Python model of the parser.

Generated lines are made up; some imitate Common Log Format with random damage.
"""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings, strategies as st

from loglens.operators import classify_lines, line_class_counts, parse_records, top_visitors

CONTROLS = "".join(chr(i) for i in range(33))


def model_tokens(line: str) -> list[str]:
    if line == "":
        return [""]
    parts = line.split(" ")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def model_class(t: list[str]) -> str:
    n = len(t)
    if n < 9:
        return "short"
    if n > 10:
        return "overlong"
    if t[3].find(":") < 1 or t[5] == "" or (n == 9 and t[6] == ""):
        return "invalid"
    return "parsed"


def model_record(t: list[str]) -> tuple:
    n = len(t)
    url = t[6].strip(CONTROLS) if n == 10 else t[6][:-1]
    status = (t[8] if n == 10 else t[7]).strip(CONTROLS)
    return (t[0], t[3][1:t[3].index(":")], t[5][1:], url, status)


ALPHABET = st.sampled_from(list(' a:"-[/\t\x01é\U0001f600Z0'))
RANDOM_LINE = st.text(alphabet=ALPHABET, max_size=40)
WORD = st.text(alphabet=st.sampled_from(list("ab/?:-\t\"é")), max_size=6)


@st.composite
def clf_line(draw):
    host = draw(st.sampled_from(["h", "H", "10.0.0.1", "", " h"]))
    day = draw(st.sampled_from(["01/Mar/2025", "1/mar/2025", "", "99/Foo/1"]))
    clock = draw(st.sampled_from([":10:00:00", "", ":"]))
    method = draw(st.sampled_from(["GET", "post", "", "-"]))
    url = draw(WORD)
    proto = draw(st.sampled_from([" HTTP/1.0", "", " x HTTP/1.0"]))
    status = draw(st.sampled_from(["200", "304", "400", " 404", "2OO", ""]))
    tail = draw(st.sampled_from(["", " 10", " -", "  ", ' "-" "ua"']))
    return f'{host} - - [{day}{clock} -0500] "{method} {url}{proto}" {status}{tail}'


LINES = st.lists(st.one_of(RANDOM_LINE, clf_line()), min_size=1, max_size=40)
SETTINGS = settings(max_examples=25, deadline=None, suppress_health_check=list(HealthCheck))


def _frame(spark, lines):
    return spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "line_no bigint, value string")


@SETTINGS
@given(lines=LINES)
def test_classes_and_records_match_the_model(spark, lines):
    df = _frame(spark, lines)
    classes = {r.line_no: (r.token_count, r.line_class) for r in classify_lines(df).collect()}
    tokens = [model_tokens(v) for v in lines]
    assert classes == {i: (len(t), model_class(t)) for i, t in enumerate(tokens)}
    records = {r.line_no: (r.visitor, r.date, r.method, r.url, r.responseCode)
               for r in parse_records(df).collect()}
    assert records == {i: model_record(t) for i, t in enumerate(tokens) if model_class(t) == "parsed"}


@SETTINGS
@given(lines=LINES)
def test_class_counts_add_up_to_the_input(spark, lines):
    counts = {r.line_class: r.lines for r in line_class_counts(_frame(spark, lines)).collect()}
    assert len(counts) == 4 and sum(counts.values()) == len(lines)


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(lines=st.lists(clf_line(), min_size=5, max_size=60), parts=st.integers(1, 9))
def test_repartitioning_changes_no_report_row(spark, lines, parts):
    df = _frame(spark, lines)
    one = sorted(map(tuple, top_visitors(parse_records(df), 2).collect()), key=repr)
    many = sorted(map(tuple, top_visitors(parse_records(df.repartition(parts)), 2).collect()), key=repr)
    assert one == many


TEXT = st.text(alphabet=st.sampled_from(list('ab ,"\\\n\r\t\x01é')), max_size=12)


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(keys=st.lists(TEXT, min_size=1, max_size=20))
def test_csv_round_trip_trims_and_nulls_only(spark, tmp_path_factory, keys):
    # Awkward keys made up for the test: commas, quotes, backslashes, line breaks, controls.
    from loglens.sinks import read_report, write_report

    rows = [(k, "d", i, 1) for i, k in enumerate(keys)]
    df = spark.createDataFrame(rows, "url string, date string, count bigint, dense_rank int")
    path = str(tmp_path_factory.mktemp("csv") / "report")
    write_report(df.orderBy("count"), path)
    back = [tuple(r) for r in read_report(spark, path, "url").collect()]
    expected = [(k.strip(CONTROLS) or None, "d", i, 1) for k, _d, i, _r in rows]
    assert back == expected


N_TEXT = st.one_of(
    st.none(),
    st.text(alphabet=st.sampled_from(list("0123456789+- \tx")), max_size=12),
    st.integers(-5, 2**33).map(str),
)
FLAG = st.one_of(st.none(), st.sampled_from(["true", "yes", "on", "false", "no", "off", "TRUE", "maybe", ""]))


def model_config(n_text, flag, codes, location):
    text = None if n_text is None else n_text.strip(CONTROLS)
    n = int(text) if text is not None and re.fullmatch(r"\+?[0-9]+", text) else None
    ok = (n is not None and 1 <= n <= 2147483647 and flag in ("true", "yes", "on", "false", "no", "off")
          and codes is not None and bool(location))
    return (ok, n if ok else None, (flag in ("true", "yes", "on")) if ok else None, codes)


@settings(max_examples=20, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=st.lists(st.tuples(N_TEXT, FLAG, st.one_of(st.none(), st.lists(st.sampled_from(["304", " 400", ""]), max_size=3)),
                               st.sampled_from([None, "", "/data/"])), min_size=1, max_size=15))
def test_config_validation_matches_the_model(spark, rows):
    from loglens.operators import validate_job_configs

    # Made-up configuration rows.
    data = [(i, "local", n, f, c, "", loc, "/out/") for i, (n, f, c, loc) in enumerate(rows)]
    schema = ("config_id bigint, environment string, number_of_results string, write_corrupt string, "
              "filter_response_codes array<string>, download_url string, gz_location string, output_dir string")
    got = {r.config_id: (r.accepted, r.n, r.write_corrupt, r.codes)
           for r in validate_job_configs(spark.createDataFrame(data, schema)).collect()}
    assert got == {i: model_config(n, f, c, loc) for i, (n, f, c, loc) in enumerate(rows)}


COUNTS = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c", "d", "e", None]),
              st.sampled_from(["d1", "d2", "d3", None]),
              st.integers(1, 6)),
    min_size=1, max_size=40,
)


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=COUNTS, n=st.integers(1, 4))
def test_rank_by_levels_equals_the_window_rank(spark, rows, n):
    from loglens.operators.reports import daily_dense_rank, default_window, top_n_per_day

    # Made-up (key, date) counts; keys repeat within a day only once.
    seen, unique = set(), []
    for key, date, count in rows:
        if (key, date) not in seen:
            seen.add((key, date))
            unique.append((key, date, count))
    counts = spark.createDataFrame(unique, "visitor string, date string, count bigint")
    by_levels = sorted(map(tuple, daily_dense_rank(counts).collect()), key=repr)
    by_window = sorted(map(tuple, daily_dense_rank(counts, default_window()).collect()), key=repr)
    assert by_levels == by_window
    top = sorted(map(tuple, top_n_per_day(counts, "visitor", n).collect()), key=repr)
    assert top == sorted((r for r in by_window if r[3] <= n), key=repr)
