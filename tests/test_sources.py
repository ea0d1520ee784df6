"""Reading log files: codecs, line endings, byte-order marks, bad bytes, empty files.

File contents are made up for the test.
"""

from __future__ import annotations

import gzip
import os

from loglens.sources import read_logs


def _write(root, name, data: bytes, gz=False):
    path = os.path.join(root, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as fh:
        fh.write(gzip.compress(data) if gz else data)


def _lines(spark, root):
    return sorted((r.source_file, r.value) for r in read_logs(spark, root).collect())


def test_plain_and_gzip_files_with_any_line_ending(spark, tmp_dir):
    _write(tmp_dir, "www1/a.log", b"one\ntwo\r\nthree\rfour")
    _write(tmp_dir, "www2/b.log.gz", b"five\nsix\n", gz=True)
    _write(tmp_dir, "c.log", b"\n\nlast  \n")
    assert _lines(spark, tmp_dir) == sorted([
        ("c.log", ""), ("c.log", ""), ("c.log", "last  "),
        ("www1/a.log", "one"), ("www1/a.log", "two"), ("www1/a.log", "three"),
        ("www1/a.log", "four"),
        ("www2/b.log.gz", "five"), ("www2/b.log.gz", "six"),
    ])


def test_first_byte_order_mark_goes_and_empty_files_give_nothing(spark, tmp_dir):
    _write(tmp_dir, "bom.log.gz", "﻿h - -\n﻿x\n".encode(), gz=True)
    _write(tmp_dir, "two.log", "﻿﻿y\n".encode())
    _write(tmp_dir, "only.log", "﻿\nz\n".encode())
    _write(tmp_dir, "empty.log", b"")
    _write(tmp_dir, "empty.log.gz", b"", gz=True)
    assert _lines(spark, tmp_dir) == [
        ("bom.log.gz", "h - -"), ("bom.log.gz", "﻿x"),
        ("only.log", ""), ("only.log", "z"), ("two.log", "﻿y")]


def test_invalid_utf8_becomes_replacement_character(spark, tmp_dir):
    _write(tmp_dir, "bad.log", b"a\xffb\n")
    assert _lines(spark, tmp_dir) == [("bad.log", "a�b")]


def test_several_folders_and_uri_paths(spark, tmp_dir):
    _write(tmp_dir, "x/one.log", b"1\n")
    _write(tmp_dir, "y/two.log", b"2\n")
    df = read_logs(spark, [f"file://{tmp_dir}/x", os.path.join(tmp_dir, "y")])
    assert sorted((r.source_file, r.value) for r in df.collect()) == [("one.log", "1"), ("two.log", "2")]


def test_tabs_and_control_characters_are_kept(spark, tmp_dir):
    _write(tmp_dir, "t.log", b" a\tb \x01\n")
    assert _lines(spark, tmp_dir) == [("t.log", " a\tb \x01")]


def test_glob_keeps_matching_files_only(spark, tmp_dir):
    _write(tmp_dir, "www1/access.log", b"kept\n")
    _write(tmp_dir, "www1/notes.txt", b"skipped\n")
    assert [r.value for r in read_logs(spark, tmp_dir, glob="access*.log*").collect()] == ["kept"]


def test_file_names_with_spaces_plus_and_a_single_file_path(spark, tmp_dir):
    _write(tmp_dir, "d/a b+c.log", b"x\n")
    _write(tmp_dir, "d/100%.log.gz", b"y\n", gz=True)
    assert _lines(spark, os.path.join(tmp_dir, "d")) == [
        ("100%.log.gz", "y"), ("a b+c.log", "x")]
    single = read_logs(spark, os.path.join(tmp_dir, "d", "a b+c.log"))
    assert [(r.source_file, r.value) for r in single.collect()] == [("a b+c.log", "x")]
