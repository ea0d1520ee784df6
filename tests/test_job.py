"""The whole daily report job over log files in a fresh folder.

Log lines are made up for the test.
"""

from __future__ import annotations

import glob
import gzip
import os

import pytest

from loglens.plans import run_daily_reports
from loglens.sources.logs import without_opening_marks

LINES = [
    'a.example - - [01/Mar/2025:10:00:00 -0500] "GET /x HTTP/1.0" 200 10',
    'a.example - - [01/Mar/2025:10:00:01 -0500] "GET /x HTTP/1.0" 304 -',
    'b.example - - [01/Mar/2025:10:00:02 -0500] "GET /y" 200 5',
    'b.example - - [28/Feb/2025:23:59:59 -0500] "GET /y HTTP/1.0" 400 -',
    "",
    'c.example - - [01/Mar/2025:10:00:03 -0500] "GET /z HTTP/1.0" 200 1 "-" "agent"',
    'd.example - - [01/Mar/2025 -0500] "GET /z" 200 1',
]


@pytest.fixture()
def log_dir(tmp_dir):
    root = os.path.join(tmp_dir, "logs")
    os.makedirs(os.path.join(root, "www1"))
    with open(os.path.join(root, "www1", "a.log"), "w") as fh:
        fh.write("\n".join(LINES[:4]) + "\n")
    with gzip.open(os.path.join(root, "b.log.gz"), "wt") as fh:
        fh.write("\n".join(LINES[4:]) + "\n")
    return root


def _read(path):
    parts = glob.glob(os.path.join(path, "part-*"))
    assert len(parts) == 1
    return open(parts[0]).read().splitlines()


def test_job_writes_three_outputs_and_counts_classes(spark, tmp_dir, log_dir):
    out = os.path.join(tmp_dir, "out")
    counts = run_daily_reports(spark, log_dir, out, n=2, run_id="r1",
                               work_dir=os.path.join(tmp_dir, "work"))
    assert {r.line_class: r.lines for r in counts.collect()} == {
        "short": 1, "overlong": 1, "invalid": 1, "parsed": 4}
    assert _read(os.path.join(out, "corrupt_lines_r1")) == ["value", "1 -"]
    assert _read(os.path.join(out, "top_2_visitors_r1")) == [
        "visitor,date,count,dense_rank",
        "a.example,01/Mar/2025,2,1", "b.example,01/Mar/2025,1,2",
        "b.example,28/Feb/2025,1,1"]
    assert _read(os.path.join(out, "top_2_urls_r1")) == [
        "url,date,count,dense_rank", "/x,01/Mar/2025,1,1", "/y,01/Mar/2025,1,1"]
    assert not os.path.exists(os.path.join(tmp_dir, "work", "loglens_job_r1"))


def test_rerun_with_same_run_id_replaces_outputs(spark, tmp_dir, log_dir):
    out = os.path.join(tmp_dir, "out")
    for _ in range(2):
        run_daily_reports(spark, log_dir, out, n=1, run_id="same", write_corrupt=False)
    assert sorted(os.listdir(out)) == ["top_1_urls_same", "top_1_visitors_same"]
    assert len(_read(os.path.join(out, "top_1_visitors_same"))) == 3


def test_bad_arguments_fail_before_any_work(spark, tmp_dir, log_dir):
    with pytest.raises(ValueError):
        run_daily_reports(spark, log_dir, os.path.join(tmp_dir, "o"), n=0)
    with pytest.raises(ValueError):
        run_daily_reports(spark, log_dir, "")
    assert not os.path.exists(os.path.join(tmp_dir, "o"))


def test_job_over_a_table_of_lines(spark, tmp_dir):
    df = spark.createDataFrame([(v,) for v in LINES], "value string")
    counts = run_daily_reports(spark, df, os.path.join(tmp_dir, "o2"), run_id="t")
    assert sum(r.lines for r in counts.collect()) == len(LINES)


def test_chronological_reports(spark, tmp_dir, log_dir):
    out = os.path.join(tmp_dir, "chrono")
    run_daily_reports(spark, log_dir, out, n=2, run_id="c", write_corrupt=False, chronological=True)
    lines = _read(os.path.join(out, "top_2_visitors_c"))
    assert lines[1].endswith("28/Feb/2025,1,1")


def test_per_config_runs_write_only_accepted_configurations(spark, tmp_dir):
    from loglens.plans import daily_reports_per_config

    # Made-up configurations: two share a folder, one is rejected.
    schema = ("config_id bigint, environment string, number_of_results string, write_corrupt string, "
              "filter_response_codes array<string>, download_url string, gz_location string, output_dir string")
    configs = spark.createDataFrame([
        (1, "local", "2", "true", ["304"], "", "/logs/", "/same/"),
        (2, "local", "2", "no", [], "", "/logs/", "/same/"),
        (3, "local", "0", "true", [], "", "/logs/", "/rejected/"),
    ], schema)
    lines = spark.createDataFrame([(v,) for v in LINES], "value string")
    base = os.path.join(tmp_dir, "configs")
    rows = daily_reports_per_config(spark, configs, lines, output_base=base, run_id="r").collect()
    assert {r.config_id for r in rows} == {1, 2}
    assert sorted(os.listdir(base)) == ["same"]
    assert sorted(os.listdir(os.path.join(base, "same"))) == [
        "corrupt_lines_r_1", "top_2_urls_r_1", "top_2_urls_r_2",
        "top_2_visitors_r_1", "top_2_visitors_r_2"]
    urls_1 = {(r.key, r["count"]) for r in rows if r.config_id == 1 and r.report == "urls"}
    urls_2 = {(r.key, r["count"]) for r in rows if r.config_id == 2 and r.report == "urls"}
    assert ("/x", 1) in urls_1 and ("/x", 2) in urls_2


def test_repeated_corrupt_lines_are_each_written(spark, tmp_dir):
    # Made-up short lines, the same text several times.
    lines = spark.createDataFrame([("x y",)] * 5 + [("",)] * 3 + [(v,) for v in LINES], "value string")
    out = os.path.join(tmp_dir, "rep")
    counts = run_daily_reports(spark, lines.repartition(4), out, n=1, run_id="r")
    body = _read(os.path.join(out, "corrupt_lines_r"))
    assert sorted(body[1:]) == sorted(["2 - x y"] * 5 + ["1 -"] * 4)
    assert {r.line_class: r.lines for r in counts.collect()}["short"] == 9


def test_mark_that_opens_a_file_makes_no_second_visitor(spark, tmp_dir):
    rows = [("f", 1, "﻿" + LINES[0]), ("f", 2, LINES[0]), ("f", 3, "﻿" + LINES[2])]
    lines = without_opening_marks(spark.createDataFrame(rows, "source_file string, line_no long, value string"))
    run_daily_reports(spark, lines, tmp_dir, n=5, run_id="m")
    assert _read(os.path.join(tmp_dir, "top_5_visitors_m"))[1:] == [
        "a.example,01/Mar/2025,2,1", "﻿b.example,01/Mar/2025,1,2"]


def test_failed_job_leaves_no_work_folder(spark, tmp_dir):
    with pytest.raises(Exception):
        run_daily_reports(spark, spark.createDataFrame([(1,)], "line int"), tmp_dir, run_id="f")
    assert not [name for name in os.listdir(tmp_dir) if name.startswith("_work")]
