"""Taking in a log folder: every file accounted for, whatever interrupts it. Lines are made up for the tests."""

from __future__ import annotations

import gzip
import os

import pytest
from pyspark.errors import StreamingQueryException

from loglens import parse_records, top_urls, top_visitors
from loglens.sources import read_logs
from loglens.streaming import (
    ingested_corrupt_lines, ingested_files, ingested_records, ingested_report, start_folder_ingest,
)
from loglens.streaming import ingest


def hit(host, day, url="/x", status=200):
    return f'{host}.example - - [{day:02}/Mar/2025:10:00:00 -0500] "GET {url} HTTP/1.0" {status} 10'


FILES = {
    "w1/a.log": ["﻿" + hit("a", 1), hit("a", 1), "cut short", "cut short", hit("b", 2, status=304)],
    "w1/b [1].log": [hit("b", 1, "/y"), hit("b", 2) + ' "-" "agent"'],
    "w2/c.log.gz": [hit("a", 1), hit("c", 3), 'd - - [now] "" /z HTTP/1.0" 200 1'],
    "w2/empty.log": [], "w2/empty.log.gz": [],
    "w2/d+e%20.log": [hit("c", 1), hit("a", 2)],
}
AGAIN = {"w2/c.log.gz.1": ["\ufeff" + hit("a", 1), "", hit("é", 3), "cut short"]}


def arrive(folder, names):
    for name in names:
        path = os.path.join(folder, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        opener = gzip.open if ".gz" in name else open
        with opener(path, "wt", encoding="utf-8") as file:
            file.write("".join(v + "\n" for v in (FILES | AGAIN)[name]))


def results(spark, root):
    out = f"{root}/out"
    tables = [
        ingested_files(spark, out, f"{root}/logs"), ingested_records(spark, out), ingested_corrupt_lines(spark, out),
        ingested_report(spark, out, "visitor"), ingested_report(spark, out, "url"),
    ]
    return [sorted(map(tuple, t.collect()), key=str) for t in tables]


def run(spark, root):
    start_folder_ingest(
        spark, f"{root}/logs", f"{root}/out", f"{root}/checkpoint", n=2, files_per_trigger=2, available_now=True
    ).awaitTermination()


def expected(spark, folder):
    lines = read_logs(spark, folder)
    records = parse_records(lines)
    reports = [top_visitors(records, 2), top_urls(records, 2)]
    return [sorted(map(tuple, t.collect()), key=str) for t in (records, *reports)]


def test_every_file_is_accounted_for(spark, tmp_dir):
    arrive(f"{tmp_dir}/logs", list(FILES)[:3])
    run(spark, tmp_dir)
    arrive(f"{tmp_dir}/logs", list(FILES)[3:])
    run(spark, tmp_dir)
    files, records, corrupt, *reports = results(spark, tmp_dir)
    assert files == sorted([
        ("w1/a.log", 5, 3, 2, 0, 0), ("w1/b [1].log", 2, 1, 0, 1, 0), ("w2/c.log.gz", 3, 2, 0, 0, 1),
        ("w2/empty.log", 0, 0, 0, 0, 0), ("w2/empty.log.gz", 0, 0, 0, 0, 0), ("w2/d+e%20.log", 2, 2, 0, 0, 0),
    ], key=str)
    assert [records, *reports] == expected(spark, f"{tmp_dir}/logs")
    assert corrupt.count(("w1/a.log", "2 - cut short")) == 2


@pytest.mark.parametrize("stop_after", range(4))
def test_a_stop_between_two_writes_changes_nothing(spark, tmp_dir, monkeypatch, stop_after):
    arrive(f"{tmp_dir}/logs", FILES)
    writes = []

    def stopping(write):
        def stop(*args):
            if len(writes) == stop_after + 4:  # in the second batch
                writes.append("stopped")
                raise RuntimeError("stopped for the test")
            write(*args)
            writes.append("done")
        return stop

    monkeypatch.setattr(ingest, "_replace", stopping(ingest._replace))
    monkeypatch.setattr(ingest, "_publish_reports", stopping(ingest._publish_reports))
    with pytest.raises(StreamingQueryException):
        run(spark, tmp_dir)
    run(spark, tmp_dir)
    files, records, corrupt, *reports = results(spark, tmp_dir)
    assert "stopped" in writes and len(files) == len(FILES)
    assert [records, *reports] == expected(spark, f"{tmp_dir}/logs")
    assert len(corrupt) == 2


def test_a_gzip_file_with_a_number_after_its_ending_is_unpacked(spark, tmp_dir):
    arrive(f"{tmp_dir}/logs", AGAIN)
    lines = [("w2/c.log.gz.1", v) for v in (hit("a", 1), "", hit("é", 3), "cut short")]
    assert sorted(map(tuple, read_logs(spark, f"{tmp_dir}/logs").collect())) == sorted(lines)
    run(spark, tmp_dir)
    files, records, *_ = results(spark, tmp_dir)
    assert files == [("w2/c.log.gz.1", 4, 2, 2, 0, 0)]
    assert records == expected(spark, f"{tmp_dir}/logs")[0]


def test_a_batch_reads_merged_counts_and_not_those_of_every_earlier_one(spark, tmp_dir, monkeypatch):
    monkeypatch.setattr(ingest, "MERGE_EVERY", 2)
    arrive(f"{tmp_dir}/logs", FILES | AGAIN)
    start_folder_ingest(
        spark, f"{tmp_dir}/logs", f"{tmp_dir}/out", f"{tmp_dir}/checkpoint", n=2, files_per_trigger=1, available_now=True
    ).awaitTermination()
    assert results(spark, tmp_dir)[3:] == expected(spark, f"{tmp_dir}/logs")[1:]
    last = max(r.batch for r in spark.read.parquet(f"{tmp_dir}/out/files").select("batch").collect())
    read = ingest._hits_until(spark, f"{tmp_dir}/out", last).inputFiles()
    merged = last - last % 2
    assert merged >= 4 and any("/merged/" in file for file in read)
    assert not any(f"/batch={b}/" in file for file in read for b in range(merged))
