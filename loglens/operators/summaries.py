"""Sketches stored for each day, from which longer periods are put together without the logs.

Sketches of two parts of a day merge to that of the whole. Spark merges them before
the shuffle, so a busy day or URL costs one sketch per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F

from loglens.sinks.tables import read_or_none
from loglens.workdir import stored

#: Two to this power is the number of visitors up to which a day's set is exact. Beyond
#: it, counts are off by 0.8% of the sets they're made from (one standard deviation).
SET_BITS = 14
#: Items per level of a quantile sketch: ranks are off by less than 0.5% with near certainty.
QUANTILE_SIZE = 1000
PERCENTILES = (50, 90, 99)


def visitor_days(records: DataFrame) -> DataFrame:
    """`day` and `seen`, a sketch of its different visitors, for records with a real date."""
    # Sketches leave out empty strings, so visitors are hashed.
    dated = records.filter("day is not null and visitor is not null")
    return dated.groupBy("day").agg(F.theta_sketch_agg(F.xxhash64("visitor"), SET_BITS).alias("seen"))


def add_visitor_days(spark: SparkSession, records: DataFrame, path: str) -> None:
    """Add the visitors of `records` to the sketches stored at `path`.

    Only days that `records` has are touched. Adding the same records again changes
    nothing, so a run that was stopped can simply be repeated.
    """
    new, old = visitor_days(records), read_or_none(spark, path)
    if old is not None:
        new = stored(new, "visitor-days")
        touched = old.join(new.select("day"), "day", "left_semi").select("day", "seen")
        new = new.union(touched).groupBy("day").agg(F.theta_union_agg("seen", SET_BITS).alias("seen"))
        new = stored(new, "visitor-days")
    new.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path)


def returning_visitors(days: DataFrame, spans: Sequence[int] = (7, 28)) -> DataFrame:
    """How many of each day's visitors had come in the days before.

    `days` is what `visitor_days` returns or `add_visitor_days` stored. Returns day,
    visitors, and returning_<n> for each number of calendar days in `spans`.
    """
    ago = F.explode(F.sequence(F.lit(1), F.lit(max(spans)))).alias("ago")
    earlier = days.select("day", "seen", ago).select(F.date_add("day", F.col("ago")).alias("day"), "ago", "seen")
    before = earlier.groupBy("day").agg(*[
        F.theta_union_agg(F.when(F.col("ago") <= n, F.col("seen")), SET_BITS).alias(f"before_{n}") for n in spans
    ])

    def returning(n: int):
        both = F.theta_sketch_estimate(F.theta_intersection("seen", f"before_{n}"))
        return F.coalesce(both, F.lit(0)).cast("bigint").alias(f"returning_{n}")

    return days.join(before, "day", "left").select(
        "day", F.theta_sketch_estimate("seen").cast("bigint").alias("visitors"), *map(returning, spans)
    )


def size_days(records: DataFrame) -> DataFrame:
    """url, day, responses and `sizes`, a sketch of the response sizes, for records with a size and a real date."""
    sized = records.filter("bytes is not null and day is not null")
    return sized.groupBy("url", "day").agg(
        F.count(F.lit(1)).alias("responses"),
        F.kll_sketch_agg_bigint("bytes", F.lit(QUANTILE_SIZE)).alias("sizes"),
    )


def size_percentiles(days: DataFrame, percentiles: Sequence[int] = PERCENTILES) -> DataFrame:
    """Percentiles of response sizes for each URL by day and by week, from what `size_days` returned.

    url, period (`day` or `week`), period_start (a week's Monday), responses, and p<n>
    for each percentile: sizes that occurred.
    """
    weeks = days.groupBy("url", F.trunc("day", "week").alias("day")).agg(
        F.sum("responses").alias("responses"), F.kll_merge_agg_bigint("sizes", F.lit(QUANTILE_SIZE)).alias("sizes")
    )
    periods = days.select("url", F.lit("day").alias("period"), "day", "responses", "sizes").union(
        weeks.select("url", F.lit("week"), "day", "responses", "sizes")
    )
    return periods.select(
        "url", "period", F.col("day").alias("period_start"), "responses",
        *[F.kll_sketch_get_quantile_bigint("sizes", F.lit(n / 100)).alias(f"p{n}") for n in percentiles],
    )
