"""Visits: sessions of each visitor, how many are open at once, and paths through the site.

All functions start from access records with `requested_at`, as `parse_records` gives
them with `timed=True`. A proxy may send a third of all hits, so no step gathers a
visitor's hits in one task. Time is cut into slots as long as the idle limit. Hits of one slot always belong to one
session, so each task first adds them up; a visitor then has at most one row per slot.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

IDLE_SECONDS = 1800
GAP_SECONDS = 3600
_DAY = 86_400


def _seconds(time: Column | str) -> Column:
    """Seconds from the epoch, for a time without a zone."""
    return F.timestamp_diff("SECOND", F.lit("1970-01-01").cast("timestamp_ntz"), time)


def _time(seconds: Column) -> Column:
    return F.timestamp_add("SECOND", seconds, F.lit("1970-01-01").cast("timestamp_ntz"))


def _slot(time: Column | str, length: int) -> Column:
    return F.floor(_seconds(time) / F.lit(length)).cast("bigint")


def _runs(slots: DataFrame, keys: Sequence[str], limit: int) -> DataFrame:
    """`slots` (keys, first, last) with `run`, the number of longer breaks before each slot of its keys."""
    in_order = Window.partitionBy(*keys).orderBy("first")
    pause = _seconds("first") - F.lag(_seconds("last")).over(in_order)
    return slots.withColumn("_new", (pause > limit).cast("int")).withColumn(
        "run", F.coalesce(F.sum("_new").over(in_order), F.lit(0))
    )


def visitor_sessions(
    records: DataFrame, idle_seconds: int = IDLE_SECONDS, by: Sequence[str] = ("visitor",)
) -> DataFrame:
    """Sessions of each visitor: `by`..., started_at, ended_at, hits and `day`.

    Hits at most `idle_seconds` apart are one session, wherever they were logged.
    Records without a readable time are left out. `day` is the date logged at the
    start, the earliest if several differ. `by` may name more columns, such as a
    server, for sessions of their own.
    """
    timed = records.filter("requested_at is not null")
    slots = timed.groupBy(*by, _slot("requested_at", idle_seconds).alias("slot")).agg(
        F.min(F.struct("requested_at", "day")).alias("start"),
        F.max("requested_at").alias("last"), F.count(F.lit(1)).alias("hits"),
    ).withColumn("first", F.col("start.requested_at"))
    return _runs(slots, by, idle_seconds).groupBy(*by, "run").agg(
        F.min("start").alias("start"), F.max("last").alias("ended_at"), F.sum("hits").alias("hits")
    ).select(*by, F.col("start.requested_at").alias("started_at"), "ended_at", "hits", F.col("start.day").alias("day"))


def daily_visits(sessions: DataFrame) -> DataFrame:
    """Visits of each day, by the day on which they began.

    day, visits, visitors (different ones), hits, single_hit_visits and avg_seconds.
    """
    length = F.timestamp_diff("SECOND", F.col("started_at"), F.col("ended_at"))
    return sessions.groupBy("day").agg(
        F.count(F.lit(1)).alias("visits"), F.count_distinct("visitor").alias("visitors"),
        F.sum("hits").alias("hits"), F.count_if(F.col("hits") == 1).alias("single_hit_visits"),
        F.avg(length).alias("avg_seconds"),
    )


def peak_sessions(sessions: DataFrame, by: str = "server") -> DataFrame:
    """Most sessions open at once for each `by` and UTC day, and when that was first so.

    `sessions` has `by`, started_at and ended_at, both seconds included. Each session
    is cut at midnight; openings and closings are then added up by second, so a day has
    a bounded number of rows whatever the traffic.
    """
    start, end = _seconds("started_at"), _seconds("ended_at")
    days = F.sequence(F.floor(start / _DAY), F.floor(end / _DAY))
    open_on = sessions.select(by, start.alias("start"), end.alias("end"), F.explode(days).alias("nth"))
    midnight = F.col("nth") * _DAY
    opens = F.struct(F.greatest("start", midnight).alias("at"), F.lit(1).alias("change"))
    closes = F.struct((F.col("end") + 1).alias("at"), F.lit(-1).alias("change"))
    changes = open_on.select(by, "nth", F.explode(F.array(opens, closes)).alias("c")).filter(
        F.col("c.at") < midnight + _DAY
    )
    by_second = changes.groupBy(by, "nth", "c.at").agg(F.sum("c.change").alias("change"))
    running = F.sum("change").over(Window.partitionBy(by, "nth").orderBy("at"))
    peak = F.max(F.struct("open", (-F.col("at")).alias("before")))  # the earliest of equally many
    found = by_second.withColumn("open", running).groupBy(by, "nth").agg(peak.alias("peak"))
    return found.select(
        by, _time(F.col("nth") * _DAY).cast("date").alias("day"),
        F.col("peak.open").alias("peak"), _time(-F.col("peak.before")).alias("peak_at"),
    )


def visits_through_steps(
    records: DataFrame, steps: Sequence[str], limit_seconds: int = IDLE_SECONDS
) -> DataFrame:
    """How far each visitor got along the URLs `steps` from every time at which they opened the first.

    visitor, started_at, steps_reached, and completed_at: the earliest time at which the
    last step was reached, each step no earlier than the one before and all within
    `limit_seconds` of the start. Other requests in between don't matter.

    What follows a start lies in its own slot of time or the next. So every hit is
    looked at in its slot and in the one before, and no visitor's hits meet in one task.
    """
    hits = records.filter(F.col("requested_at").isNotNull() & F.col("url").isin(list(steps))).select(
        "visitor", "url", _seconds("requested_at").alias("at")
    ).distinct()
    own = F.floor(F.col("at") / limit_seconds)
    hits = hits.select("*", own.alias("own"), F.explode(F.array(own, own - 1)).alias("slot"))
    onward = Window.partitionBy("visitor", "slot").orderBy("at").rangeBetween(0, Window.unboundedFollowing)
    # The times at which this and all later steps are reached first, from the last step backwards.
    times = F.array().cast("array<bigint>")
    for nth, url in reversed(list(enumerate(steps[1:], 2))):
        here = F.when(F.col("url") == url, F.struct("at", times.alias("later")))
        hits = hits.withColumn(f"_{nth}", F.min(here).over(onward))
        following = F.col(f"_{nth}")
        times = F.when(following.isNull(), F.array().cast("array<bigint>")).otherwise(
            F.concat(F.array(following["at"]), following["later"])
        )
    starts = hits.filter((F.col("url") == steps[0]) & (F.col("own") == F.col("slot")))
    in_time = starts.select(
        "visitor", "at", F.filter(times, lambda t: t <= F.col("at") + limit_seconds).alias("times")
    )
    reached = F.size("times") + 1
    last = F.when(reached == len(steps), F.array_max(F.concat(F.array("at"), "times")))
    return in_time.select(
        "visitor", _time(F.col("at")).alias("started_at"), reached.cast("int").alias("steps_reached"),
        _time(last).alias("completed_at"),
    )


def coverage_gaps(records: DataFrame, servers: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """Stretches of over `gap_seconds` without a request: server, silent_from, silent_to.

    `records` has server and requested_at, `servers` names every server. The span that
    each should cover reaches from the first to the last request of all.
    """
    slots = records.filter("requested_at is not null").groupBy(
        "server", _slot("requested_at", gap_seconds).alias("slot")
    ).agg(F.min("requested_at").alias("first"), F.max("requested_at").alias("last"))
    span = slots.agg(F.min("first").alias("begin"), F.max("last").alias("end")).filter("begin is not null")
    # The span's ends count as requests of every server. One row, so the join is small.
    ends = servers.select("server").distinct().crossJoin(F.broadcast(span)).select(
        "server", F.explode(F.array("begin", "end")).alias("first")
    )
    points = slots.select("server", "first", "last").union(ends.select("server", "first", "first"))
    in_order = Window.partitionBy("server").orderBy("first", "last")
    before = F.max("last").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    found = points.select("server", before.alias("silent_from"), F.col("first").alias("silent_to"))
    return found.filter(_seconds("silent_to") - _seconds("silent_from") > gap_seconds)
