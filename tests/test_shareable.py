"""The copy of a log folder for others. Lines and keys are made up for the tests."""

from __future__ import annotations

import gzip
import hashlib
import hmac
import os

import pytest

import oracle
from loglens.operators.parsing import parse_records
from loglens.plans import sql
from loglens.sinks.shareable import share_logs
from loglens.sources.logs import read_table

KEY = b"made up for this test"
REST = '[01/Mar/2025:10:00:00 -0500] "GET /a?b=ä HTTP/1.0" 200 10'
LINES = [
    ("w/a.log", 1, f"host.example - - {REST}"), ("w/a.log", 2, "host.example cut short"),
    ("w/a.log", 3, f"HOST.example id someone {REST}  "), ("w/a.log", 10, f"host.example - - {REST}"),
    ("w/b.log.gz", 1, f" - - {REST}"), ("w/b.log.gz", 2, f"höst - - {REST}"), ("w/b.log.gz", 3, f"höst   {REST}"),
    ("w/c.log", 1, ""), ("unlisted.log", 1, f"host.example - - {REST}"),
]
FILES = [("w/a.log", "none"), ("w/b.log.gz", "gzip"), ("w/c.log", "none"), ("w/d.log.gz", "gzip")]


def name(visitor):
    return hmac.new(KEY, visitor.encode(), hashlib.sha256).hexdigest()


def copy(spark, folder, key=KEY):
    files = spark.createDataFrame(FILES, "source_file string, compression string")
    lines = spark.createDataFrame(LINES, "source_file string, line_no bigint, value string")
    return share_logs(files, lines, key, folder)


def test_copy_has_every_listed_file(spark, tmp_dir):
    rows = sorted(map(tuple, copy(spark, tmp_dir).collect()))
    host, other = name("host.example"), name("HOST.example")
    assert rows == [
        ("w/a.log", 1, f"{host} - - {REST}"), ("w/a.log", 3, f"{other} - - {REST}  "),
        ("w/a.log", 10, f"{host} - - {REST}"), ("w/b.log.gz", 1, f"{name('')} - - {REST}"),
        ("w/b.log.gz", 2, f"{name('höst')} - - {REST}"), ("w/b.log.gz", 3, f"{name('höst')} - - {REST}"),
    ]
    assert sorted(os.listdir(f"{tmp_dir}/w")) == ["a.log", "b.log.gz", "c.log", "d.log.gz"]
    for file, compression in FILES:
        with (gzip.open if compression == "gzip" else open)(f"{tmp_dir}/{file}", "rt", encoding="utf-8") as text:
            assert text.read() == "".join(value + "\n" for f, _, value in rows if f == file)


def test_short_keys_are_refused(spark, tmp_dir):
    with pytest.raises(ValueError):
        copy(spark, tmp_dir, b"short")
