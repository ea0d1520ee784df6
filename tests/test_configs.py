"""Run configuration checks on made-up configuration rows."""

from __future__ import annotations

from loglens.operators import validate_job_configs

SCHEMA = ("config_id bigint, environment string, number_of_results string, write_corrupt string, "
          "filter_response_codes array<string>, download_url string, gz_location string, output_dir string")


def _row(cid, n="10", flag="true", codes=("304", "400"), location="/data/logs/"):
    return (cid, "local", n, flag, None if codes is None else list(codes), "", location, "/out/")


def test_configs(spark):
    rows = [
        _row(1), _row(2, n=" 7\t"), _row(3, n="0"), _row(4, n="-2"), _row(5, n="ten"),
        _row(6, n=None), _row(7, n="2147483647"), _row(8, n="2147483648"),
        _row(9, n="99999999999999999999999"), _row(10, flag="yes"), _row(11, flag="off"),
        _row(12, flag="TRUE"), _row(13, flag=None), _row(14, codes=None), _row(15, codes=()),
        _row(16, codes=(" 304", "304")), _row(17, location=""), _row(18, location=None),
    ]
    got = {r.config_id: (r.accepted, r.n, r.write_corrupt, r.codes)
           for r in validate_job_configs(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {
        1: (True, 10, True, ["304", "400"]), 2: (True, 7, True, ["304", "400"]),
        3: (False, None, None, ["304", "400"]), 4: (False, None, None, ["304", "400"]),
        5: (False, None, None, ["304", "400"]), 6: (False, None, None, ["304", "400"]),
        7: (True, 2147483647, True, ["304", "400"]), 8: (False, None, None, ["304", "400"]),
        9: (False, None, None, ["304", "400"]), 10: (True, 10, True, ["304", "400"]),
        11: (True, 10, False, ["304", "400"]), 12: (False, None, None, ["304", "400"]),
        13: (False, None, None, ["304", "400"]), 14: (False, None, None, None),
        15: (True, 10, True, []), 16: (True, 10, True, [" 304", "304"]),
        17: (False, None, None, ["304", "400"]), 18: (False, None, None, ["304", "400"]),
    }
