"""Approximate top-N keys per day with a bounded count error.

The exact reports shuffle one row per distinct (key, date) pair of every task.
On very large inputs with a long tail of keys that shuffle is the cost of the
job. This operator shuffles sketches instead. Keys and dates are written to the
shared folder once, so lines are parsed once, and two passes read them there:

1. **Candidates.** `approx_top_k`, Spark's frequent-items sketch, runs per
   date as a partial aggregate: every task builds one small sketch per date,
   and only the sketches cross the network. Every key that a day's sketch returns is
   a candidate.
2. **Exact counts for candidates.** Records are semi-joined to the candidates
   and counted exactly, so the shuffle carries at most `tracked_items` keys per
   date. The candidate table is stored too, and broadcast when its row
   count, measured first, is within `max_broadcast_rows`; beyond that hits are
   counted first and the counts joined.

The returned `est_count` is the exact count of a candidate, and keys are
ranked with `dense_rank` among the candidates of their day. If the sketch
error is e·T(d) for a day with T(d) counted records, every key missing from
the candidates has at most 2e·T(d) hits. With the default of 4096 tracked
items (e <= 3.5/4096) that is below 0.01·T(d),
so every key that the exact report ranks clearly inside the top N is a
candidate, and the candidates' N-th distinct count never lies above the true
one. Returned counts are therefore exact, keys with at least K(d) + 0.01·T(d)
hits are returned, and keys below K(d) - 0.01·T(d) are not, where K(d) is the
N-th highest distinct count of the day.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, functions as F

from loglens.operators.reports import (
    check_top_n, daily_counts, exclude_statuses, top_n_per_day,
)
from loglens.schema import DEFAULT_TOP_N
from loglens.workdir import stored

DEFAULT_TRACKED_ITEMS = 4096
DEFAULT_MAX_BROADCAST_ROWS = 500_000  # about 50 MB of (key, date) pairs


def sketch_candidates(
    records: DataFrame,
    key: str,
    tracked_items: int = DEFAULT_TRACKED_ITEMS,
    date: str = "date",
) -> DataFrame:
    """Per date, every key that the sketch returns."""
    sketched = records.groupBy(date).agg(
        F.expr(f"approx_top_k(`{key}`, {int(tracked_items)}, {int(tracked_items)})").alias("top")
    )
    return sketched.select(date, F.explode("top").alias("hit")).select(
        F.col(date), F.col("hit.item").cast("string").alias(key)
    )


def approx_top_n_per_day(
    records: DataFrame,
    key: str,
    n: int = DEFAULT_TOP_N,
    exclude: Iterable[object] | None = None,
    tracked_items: int = DEFAULT_TRACKED_ITEMS,
    max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
) -> DataFrame:
    """`key`, `date`, `est_count` for the approximate top `n` keys of each day.

    Records with a null key are never candidates. Row order is not defined.
    """
    check_top_n(n)
    kept = exclude_statuses(records, exclude) if exclude else records
    kept = stored(kept.select(key, "date"), "approx-hits")
    cands = stored(sketch_candidates(kept, key, tracked_items), "approx-candidates")
    small = cands.count() <= max_broadcast_rows
    cands = cands.select(F.col(key).alias("_cand_key"), F.col("date").alias("_cand_date"))
    side = F.broadcast(cands) if small else cands
    # Without a broadcast, hits are counted before the join: a hot key then is one row.
    hits = kept if small else daily_counts(kept, key)
    matched = hits.join(
        side,
        on=[hits[key] == side["_cand_key"], hits["date"].eqNullSafe(side["_cand_date"])],
        how="left_semi",
    )
    top = top_n_per_day(daily_counts(matched, key) if small else matched, key, n)
    return top.select(key, "date", F.col("count").alias("est_count"))
