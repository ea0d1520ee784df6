"""Approximate top-N per day against exact counts of every key (brute force)."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from tables import data_dir
from loglens.operators import approx_top_n_per_day, parse_records


def _exact(records, key, exclude):
    counts: dict[str, Counter] = defaultdict(Counter)
    for r in records:
        if exclude and (r.responseCode is None or r.responseCode in exclude):
            continue
        counts[r.date][r[key]] += 1
    return counts


def _check(result, counts, n=10, eps=0.01):
    returned = defaultdict(dict)
    for r in result:
        returned[r.date][r[0]] = r.est_count
    assert set(returned) <= set(counts)
    for date, per_key in counts.items():
        total = sum(per_key.values())
        levels = sorted(set(per_key.values()), reverse=True)
        k = levels[n - 1] if len(levels) >= n else levels[-1]
        got = returned.get(date, {})
        for key, est in got.items():
            assert abs(est - per_key[key]) <= eps * total
            assert per_key[key] >= k - eps * total
        for key, c in per_key.items():
            if c >= k + eps * total:
                assert key in got, (date, key, c)


@pytest.mark.parametrize("folder,key,exclude", [
    ("sf0.01", "visitor", None), ("sf0.01", "url", ["304", "400"]), ("sf0.1", "visitor", None),
])
def test_bounded_error_on_log_lines(spark, folder, key, exclude):
    lines = spark.read.parquet(f"{data_dir(folder)}/log_lines.parquet")
    records = parse_records(lines)
    exact = _exact(records.collect(), key, exclude)
    result = approx_top_n_per_day(records, key, 10, exclude).collect()
    _check(result, exact)


def test_hot_key_and_long_tail(spark):
    # Made-up hits: one key holds a third of each day, the rest is a long tail.
    rows = []
    for d in ("d1", "d2"):
        rows += [("hot", d)] * 3000
        rows += [(f"warm{i}", d) for i in range(20) for _ in range(100 + 10 * i)]
        rows += [(f"tail{i}", d) for i in range(3000)]
    df = spark.createDataFrame([(k, d, "GET", "/", "200") for k, d in rows],
                               "visitor string, date string, method string, url string, responseCode string")
    exact = _exact(df.collect(), "visitor", None)
    _check(approx_top_n_per_day(df.repartition(8), "visitor", 10, tracked_items=512).collect(), exact)
