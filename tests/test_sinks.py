"""CSV outputs: one part file, header, order, quoting, empty output."""

from __future__ import annotations

import glob
import os

from loglens.sinks import read_corrupt_lines, read_report, write_corrupt_lines, write_report


def _parts(path):
    return sorted(glob.glob(os.path.join(path, "part-*")))


def test_report_is_one_ordered_file_with_header(spark, tmp_dir):
    rows = [(f"k{i:03d}", "d", 100 - i, i + 1) for i in range(300)]
    df = spark.createDataFrame(rows, "visitor string, date string, count bigint, dense_rank int")
    report = df.repartition(7).orderBy("date", df["count"].desc())
    path = os.path.join(tmp_dir, "report")
    write_report(report, path)
    parts = _parts(path)
    assert len(parts) == 1
    lines = open(parts[0]).read().splitlines()
    assert lines[0] == "visitor,date,count,dense_rank"
    assert lines[1:4] == ["k000,d,100,1", "k001,d,99,2", "k002,d,98,3"]
    assert [tuple(r) for r in read_report(spark, path, "visitor").collect()] == rows


def test_quotes_commas_blanks_and_empty_values(spark, tmp_dir):
    # Awkward URLs made up for the test.
    rows = [('/a"b', "d", 3, 1), ("/x,y", "d", 2, 2), (" /pad\t", "d", 1, 3), ("", "d", 1, 3),
            ("/line\nbreak", "d", 1, 3)]
    df = spark.createDataFrame(rows, "url string, date string, count bigint, dense_rank int")
    path = os.path.join(tmp_dir, "urls")
    write_report(df, path)
    back = [tuple(r) for r in read_report(spark, path, "url").collect()]
    assert back == [('/a"b', "d", 3, 1), ("/x,y", "d", 2, 2), ("/pad", "d", 1, 3), (None, "d", 1, 3),
                    ("/line\nbreak", "d", 1, 3)]


def test_corrupt_lines_file_and_rerun_overwrites(spark, tmp_dir):
    path = os.path.join(tmp_dir, "corrupt")
    df = spark.createDataFrame([("1 - ",), ("0 - ",), ("4 -  a  b",)], "value string")
    write_corrupt_lines(df.repartition(3), path)
    write_corrupt_lines(df.repartition(3), path)
    parts = _parts(path)
    assert len(parts) == 1
    assert open(parts[0]).read().splitlines()[0] == "value"
    assert sorted(r.value for r in read_corrupt_lines(spark, path).collect()) == ["0 -", "1 -", "4 -  a  b"]


def test_empty_output_writes_a_header_only_file(spark, tmp_dir):
    path = os.path.join(tmp_dir, "none")
    write_corrupt_lines(spark.createDataFrame([], "value string"), path)
    parts = _parts(path)
    assert len(parts) == 1
    assert open(parts[0]).read().splitlines() == ["value"]
