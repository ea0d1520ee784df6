"""Connected components of a link table, by alternating star contraction.

Every round points each node's larger neighbours at its smallest one, then each
node's smaller neighbours likewise. Components end as stars around their
smallest node after a number of rounds that grows with the logarithm of their
size. Links stay in tables; only a count and a checksum reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from loglens.llm.store import Scratch

#: The links of a node are dealt to so many tasks.
SHARES = 32


def _least(links: DataFrame) -> DataFrame:
    """`links` with `m`, the smallest `b` of all links with the same `a`.

    Every link of a large component may have the same `a`. Minima are taken for
    each share of a node's links, then for the node, and go back to the shares
    that the node has links in, so no task gets them all.
    """
    dealt = links.withColumn("share", F.pmod(F.xxhash64("b"), F.lit(SHARES)))
    by_share = dealt.groupBy("a", "share").agg(F.min("b").alias("m"))
    by_node = by_share.groupBy("a").agg(F.min("m").alias("m"), F.collect_list("share").alias("shares"))
    return dealt.join(by_node.select("a", "m", F.explode("shares").alias("share")), ["a", "share"]).drop("share")


def _large_star(links: DataFrame) -> DataFrame:
    """Point each node's larger neighbours at the smallest of the node and its neighbours."""
    both = links.select("a", "b").union(links.select("b", "a"))
    return _least(both).filter("b > a").select(F.col("b").alias("a"), F.least("a", "m").alias("b"))


def _small_star(links: DataFrame) -> DataFrame:
    """Point each node and its smaller neighbours at the smallest of those."""
    down = _least(links.filter("a > b"))
    ends = F.when(F.col("b") > F.col("m"), F.col("b")).otherwise(F.col("a"))
    return down.select(ends.alias("a"), F.col("m").alias("b")).distinct()


def connected_components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """`a`, `b`: each linked node but the smallest of its component, and that smallest node.

    `links` has two orderable columns `a` and `b`; direction, repeats and links
    of a node to itself don't matter. Nodes without links aren't returned.
    """
    pairs = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    current = scratch.keep(pairs.filter("a > b").distinct(), "links-0")
    before, turn = None, 0
    while True:
        state = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            return current
        before, turn = state, turn + 1
        current = scratch.keep(_small_star(_large_star(current)), f"links-{turn}")
        scratch.drop(f"links-{turn - 1}")
