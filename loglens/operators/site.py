"""Reports about the site itself: busy folders, broken URLs, and what cached copies save.

All functions take access records; those that need times want `requested_at` too.
"""

from __future__ import annotations

from collections.abc import Iterable

import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F

from loglens.operators.reports import daily_url_hits
from loglens.schema import DEFAULT_EXCLUDED_STATUSES

BUSY_PERCENT = 5
WORKING = ("200", "304")


def busy_folders(
    records: DataFrame, percent: int = BUSY_PERCENT, exclude: Iterable[object] | None = DEFAULT_EXCLUDED_STATUSES
) -> DataFrame:
    """The deepest folders that draw at least `percent` of a day's hits: date, folder, own_hits, all_hits.

    Hits in a busy folder don't count again for the folders above it, so those are
    named only if what else lies in them is as busy. A URL's folders are the beginnings
    of its path that end in `/`; one that starts otherwise counts in the day's total only.

    Only folders with enough hits in all can be busy. At most 100 / `percent` of them
    are equally deep, so a day's candidates fit in one task whatever its traffic.
    """
    path = F.substring_index("url", "?", 1)
    folder = F.when(path.startswith("/"), F.regexp_extract(path, r"(?s)^.*/", 0))
    direct = daily_url_hits(records, exclude).groupBy("date", folder.alias("folder")).agg(F.sum("count").alias("hits"))
    parts = F.split("folder", "/")
    above = F.transform(
        F.sequence(F.lit(1), F.size(parts) - 1), lambda n: F.concat(F.array_join(F.slice(parts, 1, n), "/"), F.lit("/"))
    )
    totals = direct.groupBy("date").agg(F.sum("hits").alias("total"))
    folders = direct.filter("folder is not null").select("date", F.explode(above).alias("folder"), "hits")
    counted = folders.groupBy("date", "folder").agg(F.sum("hits").alias("all_hits"))
    candidates = counted.join(totals, "date").filter(F.col("all_hits") * 100 >= F.col("total") * percent)

    def own_hits(day: pd.DataFrame) -> pd.DataFrame:
        hits, total = dict(zip(day["folder"], day["all_hits"])), int(day["total"].iloc[0])
        explained, busy = dict.fromkeys(hits, 0), []
        for name in sorted(hits, key=lambda f: f.count("/"), reverse=True):
            own = hits[name] - explained[name]
            if own * 100 >= total * percent:
                busy.append((day["date"].iloc[0], name, own, hits[name]))
                explained[name] = hits[name]
            parent = name[: name.rfind("/", 0, -1) + 1]
            if parent:
                explained[parent] += explained[name]
        return pd.DataFrame(busy, columns=["date", "folder", "own_hits", "all_hits"])

    return candidates.groupBy("date").applyInPandas(
        own_hits, "date string, folder string, own_hits bigint, all_hits bigint"
    )


def broken_urls(records: DataFrame) -> DataFrame:
    """URLs that answered 404 and haven't worked since.

    url, last_worked_at (null if it never did), first_missing_at, misses, and visitors
    who ran into them. A 404 in the second of the last working answer isn't later.
    """
    timed = records.filter("requested_at is not null")
    worked = timed.filter(F.col("responseCode").isin(list(WORKING))).groupBy("url").agg(
        F.max("requested_at").alias("last_worked_at")
    )
    missing = timed.filter(F.col("responseCode") == "404").groupBy("url", "visitor", "requested_at").agg(
        F.count(F.lit(1)).alias("n")
    )
    since = missing.join(worked, "url", "left").filter(
        F.col("last_worked_at").isNull() | (F.col("requested_at") > F.col("last_worked_at"))
    )
    return since.groupBy("url", "last_worked_at").agg(
        F.min("requested_at").alias("first_missing_at"), F.sum("n").alias("misses"),
        F.count_distinct("visitor").alias("visitors"),
    )


def last_full_responses(records: DataFrame) -> DataFrame:
    """For each record with status 304, when its visitor last fetched that URL in full, and how large it was.

    source_file, line_no, full_at and full_bytes, both null where there was no full
    response (a GET answered 200) up to that second.

    Records of one second are added up first. Each day of a visitor and URL is searched
    on its own, with what was known at its start, so a much requested URL is spread out.
    """
    keys = ["visitor", "url"]
    asked = records.filter(F.col("responseCode") == "304")
    timed = records.filter("requested_at is not null")
    day = F.col("requested_at").cast("date").alias("on_day")
    full = timed.filter("method = 'GET' and responseCode = '200'").select(
        *keys, "requested_at", F.struct("requested_at", "bytes").alias("full")
    )
    nothing = F.lit(None).cast(full.schema["full"].dataType)
    seconds = (
        full.union(timed.filter("responseCode = '304'").select(*keys, "requested_at", nothing))
        .groupBy(*keys, "requested_at").agg(F.max("full").alias("full"))
        .select(*keys, "requested_at", day, "full")
    )
    so_far = Window.partitionBy(*keys, "on_day").orderBy("requested_at")
    earlier = Window.partitionBy(*keys).orderBy("on_day").rowsBetween(Window.unboundedPreceding, -1)
    days = seconds.groupBy(*keys, "on_day").agg(F.max("full").alias("latest")).select(
        *keys, "on_day", F.last("latest", ignorenulls=True).over(earlier).alias("before")
    )
    found = seconds.withColumn("full", F.last("full", ignorenulls=True).over(so_far)).join(
        days, [*keys, "on_day"]
    ).select(*keys, "requested_at", F.coalesce("full", "before").alias("full"))
    return asked.select("source_file", "line_no", *keys, "requested_at").join(
        found, [*keys, "requested_at"], "left"
    ).select(
        "source_file", "line_no", F.col("full.requested_at").alias("full_at"), F.col("full.bytes").alias("full_bytes")
    )
