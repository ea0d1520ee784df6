"""Daily hit counts, dense ranks and top-N reports over access records.

Ranking is per day: `dense_rank` is 1 plus the number of distinct counts above
a row's count among rows of the same date, so ties share a rank, no rank is
skipped, and a top-N report can hold more than N rows per day.

How the ranking is planned. A top-N report ranks in a window over the day.
Spark first cuts each task's pairs to the N highest counts of every day it
holds, so a handful of rows per task and day are shuffled, not all (key, date)
pairs. That holds for N up to `spark.sql.optimizer.windowGroupLimitThreshold`
(1000 unless set).

Ranking every pair has no such cut, and the window would send a whole day to one
task. So those ranks are computed on the distinct (date, count) *levels*, which
are few (a day with T hits has fewer than sqrt(2T) distinct counts), and joined
back to the pairs on (date, count).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window, WindowSpec, functions as F

from loglens.schema import DEFAULT_EXCLUDED_STATUSES, DEFAULT_TOP_N


#: Tasks that the keys of one day with equally many hits are spread over when every key is ranked.
LEVEL_SHARES = 32


def normalize_codes(codes: Iterable[object] | None) -> list[str]:
    """Status codes as the text they are compared with; None means no codes."""
    return [] if codes is None else [str(c) for c in codes]


def exclude_statuses(
    records: DataFrame,
    codes: Iterable[object] | None = DEFAULT_EXCLUDED_STATUSES,
    column: str = "responseCode",
) -> DataFrame:
    """Drop records whose status is exactly one of `codes`.

    Comparison is exact text, so ' 304' is kept when '304' is excluded. With
    a non-empty list a record with a null status is dropped too, since it
    cannot be shown to be off the list; an empty list keeps every record.
    """
    codes = normalize_codes(codes)
    if not codes:
        return records
    status = F.col(column)
    return records.filter(status.isNotNull() & ~status.isin(codes))


def daily_counts(records: DataFrame, key: str, date: str = "date") -> DataFrame:
    """Hits per (key, date): `key`, `date`, `count` (bigint).

    A null key or date is a group of its own. Spark aggregates partially
    before the shuffle, so a key holding a large share of all hits costs one
    row per task in the exchange.
    """
    return records.groupBy(key, date).agg(F.count(F.lit(1)).alias("count"))


def daily_visitor_hits(records: DataFrame) -> DataFrame:
    """Hits per visitor per day, over all statuses and methods."""
    return daily_counts(records, "visitor")


def daily_url_hits(
    records: DataFrame,
    exclude: Iterable[object] | None = DEFAULT_EXCLUDED_STATUSES,
) -> DataFrame:
    """Hits per URL per day after leaving out the excluded statuses."""
    return daily_counts(exclude_statuses(records, exclude), "url")


def daily_traffic(records: DataFrame) -> DataFrame:
    """Hits, distinct visitors and distinct URLs of each day.

    Spark counts distinct values in two steps, first by (date, value), so a busy
    day is spread over many tasks.
    """
    return records.groupBy("date").agg(
        F.count(F.lit(1)).alias("hits"),
        F.count_distinct("visitor").alias("visitors"),
        F.count_distinct("url").alias("urls"),
    )


def default_window(date: str = "date", count: str = "count") -> WindowSpec:
    """Rank within a day, highest count first."""
    return Window.partitionBy(date).orderBy(F.desc(count))


def _as_list(by: str | Iterable[str]) -> list[str]:
    return [by] if isinstance(by, str) else list(by)


def count_levels(
    counts: DataFrame, by: str | Iterable[str] = "date", count: str = "count"
) -> DataFrame:
    """Distinct (`by`..., count) levels with their dense rank within `by`.

    `by` is the day column, or the day plus any columns that set groups
    apart (such as a configuration id).
    """
    by = _as_list(by)
    levels = counts.select(*by, count).distinct()
    window = Window.partitionBy(*by).orderBy(F.desc(count))
    return levels.withColumn("dense_rank", F.dense_rank().over(window))


def join_levels(
    counts: DataFrame, levels: DataFrame, by: str | Iterable[str] = "date", count: str = "count"
) -> DataFrame:
    """Rows of `counts` at the given levels, with the level's `dense_rank`.

    Keys are compared null-safely, so a null date is a day of its own. Most keys of a
    day may have the same count, such as one hit. So each level is repeated for
    `LEVEL_SHARES` shares, and its rows are dealt to them by a hash.
    """
    by = _as_list(by)
    renamed = {c: f"_lv_{i}" for i, c in enumerate([*by, count])}
    shares = F.explode(F.sequence(F.lit(0), F.lit(LEVEL_SHARES - 1))).alias("_lv_share")
    lv = levels.select(*[F.col(c).alias(a) for c, a in renamed.items()], "dense_rank", shares)
    dealt = counts.withColumn("_share", F.pmod(F.xxhash64(*counts.columns), F.lit(LEVEL_SHARES)).cast("int"))
    cond = [dealt[c].eqNullSafe(lv[renamed[c]]) for c in by]
    cond += [dealt[count] == lv[renamed[count]], dealt["_share"] == lv["_lv_share"]]
    joined = dealt.join(lv, on=cond, how="inner")
    return joined.select(*[dealt[c] for c in counts.columns], lv["dense_rank"])


def daily_dense_rank(
    counts: DataFrame,
    window: WindowSpec | None = None,
    date: str = "date",
    count: str = "count",
) -> DataFrame:
    """Every row of `counts` with `dense_rank` (int) added, none cut.

    With an explicit `window` the rank is taken over that window instead.
    """
    if window is not None:
        return counts.withColumn("dense_rank", F.dense_rank().over(window))
    return join_levels(counts, count_levels(counts, date, count), date, count)


def top_levels(
    counts: DataFrame, n: int, by: str | Iterable[str] = "date", count: str = "count"
) -> DataFrame:
    """Rows of `counts` with the `n` highest distinct counts within `by`, and their `dense_rank`."""
    window = Window.partitionBy(*_as_list(by)).orderBy(F.desc(count))
    return counts.withColumn("dense_rank", F.dense_rank().over(window)).filter(F.col("dense_rank") <= n)


def check_top_n(n: int) -> int:
    """`n` itself when it is a positive integer; otherwise `ValueError`."""
    if isinstance(n, bool) or not isinstance(n, int) or n < 1:
        raise ValueError(f"the number of results must be a positive integer, got {n!r}")
    return n


def report_order(key: str, date: str = "date", chronological: bool = False) -> list[Column]:
    """Date ascending (as text, or as a calendar day), then count descending.

    Rows equal in both are ordered by key so that reruns write the same file.
    """
    if chronological:
        day = F.try_to_date(F.col(date), "dd/MMM/yyyy")
        first = [day.asc_nulls_last(), F.col(date).asc_nulls_first()]
    else:
        first = [F.col(date).asc_nulls_first()]
    return [*first, F.col("count").desc(), F.col(key).asc_nulls_first()]


def top_n_per_day(
    counts: DataFrame,
    key: str,
    n: int = DEFAULT_TOP_N,
    window: WindowSpec | None = None,
    chronological: bool = False,
    date: str = "date",
    ordered: bool = True,
) -> DataFrame:
    """Rows of `counts` whose dense rank within their day is at most `n`, ties kept.

    The result is in report order (see `report_order`) unless `ordered` is
    off; its size is bounded by the ties, not by `n`, so it is never
    collected here.
    """
    check_top_n(n)
    if window is not None:
        ranked = daily_dense_rank(counts, window).filter(F.col("dense_rank") <= n)
    else:
        ranked = top_levels(counts, n, date)
    ranked = ranked.select(key, date, "count", "dense_rank")
    return ranked.orderBy(*report_order(key, date, chronological)) if ordered else ranked


def folded_host(visitor: Column) -> Column:
    """A host name without byte-order marks, and with A to Z in lower case."""
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.translate(visitor, upper + "\ufeff", lower)


def top_visitors(
    records: DataFrame,
    n: int = DEFAULT_TOP_N,
    window: WindowSpec | None = None,
    chronological: bool = False,
    fold_case: bool = False,
) -> DataFrame:
    """Top `n` visitors of each day by hits, over all statuses.

    Visitors are exact text; with `fold_case` a host counts as one visitor
    however it was logged (see `folded_host`).
    """
    if fold_case:
        records = records.withColumn("visitor", folded_host(F.col("visitor")))
    return top_n_per_day(daily_visitor_hits(records), "visitor", n, window, chronological)


def top_urls(
    records: DataFrame,
    n: int = DEFAULT_TOP_N,
    exclude: Iterable[object] | None = DEFAULT_EXCLUDED_STATUSES,
    window: WindowSpec | None = None,
    chronological: bool = False,
) -> DataFrame:
    """Top `n` URLs of each day by hits, leaving out the excluded statuses.

    A day whose hits are all excluded has no rows.
    """
    return top_n_per_day(daily_url_hits(records, exclude), "url", n, window, chronological)
