"""Copies of log files are found by their lines alone."""

from __future__ import annotations

from loglens.operators import first_deliveries


def test_first_delivery_of_each_content(spark):
    # Made up for the test: short texts stand for log lines.
    texts = {
        "b": ["x", "y"], "a": ["x", "y"], "late": ["x", "y"],
        "swapped": ["y", "x"], "part": ["x"], "marked": ["﻿x", "y"],
        "twin2": ["z", "z"], "twin1": ["z", "z"],
    }
    times = {"b": "2025-01-01", "a": "2025-01-02", "late": None, "swapped": "2024-01-01"}
    lines = [(f, i, v) for f, values in texts.items() for i, v in enumerate(values)]
    lines.append(("a", 0, "x"))  # a row given twice
    files = [(f, times.get(f)) for f in [*texts, "empty1", "empty2"]]
    got = first_deliveries(
        spark.createDataFrame(files, "source_file string, received_at string"),
        spark.createDataFrame(lines, "source_file string, line_no long, value string"),
    )
    expected = {f: f for f, _ in files} | {"a": "b", "late": "b", "twin2": "twin1"}
    assert {r.source_file: r.first_delivery for r in got.collect()} == expected
