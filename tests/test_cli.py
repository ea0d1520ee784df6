"""The command line runs the job and reports lines per class."""

from __future__ import annotations

import glob
import os

from loglens.cli import main

# Made-up log lines.
LINES = [
    'a.example - - [01/Mar/2025:10:00:00 -0500] "GET /x HTTP/1.0" 200 10',
    'b.example - - [01/Mar/2025:10:00:01 -0500] "GET /y" 304 -',
    "",
]


def test_cli_writes_outputs(spark, tmp_dir, capsys):
    logs = os.path.join(tmp_dir, "logs")
    os.makedirs(logs)
    with open(os.path.join(logs, "a.log"), "w") as fh:
        fh.write("\n".join(LINES) + "\n")
    out = os.path.join(tmp_dir, "out")
    assert main([logs, out, "--n", "3", "--run-id", "cli", "--parallel-corrupt"]) == 0
    printed = dict(line.split("\t") for line in capsys.readouterr().out.splitlines())
    assert printed == {"short": "1", "overlong": "0", "invalid": "0", "parsed": "2"}
    assert sorted(os.listdir(out)) == ["corrupt_lines_cli", "top_3_urls_cli", "top_3_visitors_cli"]
    assert len(glob.glob(os.path.join(out, "top_3_urls_cli", "part-*"))) == 1
    assert spark.range(1).count() == 1


def test_cli_rejects_bad_n(spark, tmp_dir):
    assert main([tmp_dir, os.path.join(tmp_dir, "o"), "--n", "0"]) == 2
