"""Log files that were delivered again under another name, or that overlap."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from loglens.workdir import stored

#: Fewer equal lines than this are no overlap.
LEAST_OVERLAP = 10
_FACTORS = (0x9E3779B97F4A7C15, 0xD1B54A32D192ED03)


def first_deliveries(files: DataFrame, lines: DataFrame) -> DataFrame:
    """`source_file` and `first_delivery`, the earliest file with the same lines, for every file.

    `files` has a row per file (source_file, received_at), `lines` has source_file,
    line_no and value. Files are copies when every line number holds the same text
    in both. Of copies, the lowest `received_at` is first, unknown times last, then
    the lowest name. A file without copies or without lines names itself.

    Contents are compared by their number of lines and 128 bits of hashes that don't
    depend on row order, so no file has to fit in one task and texts aren't shuffled.
    Repeated rows of one line count once.
    """
    hashes = [F.xxhash64(F.lit(seed), "line_no", "value").alias(f"h{seed}") for seed in (1, 2)]
    contents = (
        lines.select("source_file", "line_no", *hashes).distinct()
        .groupBy("source_file")
        .agg(F.count(F.lit(1)).alias("n"), F.bit_xor("h1").alias("h1"), F.bit_xor("h2").alias("h2"))
    )
    content = ["n", "h1", "h2"]
    known = files.select("source_file", "received_at").join(contents, "source_file", "left")
    arrival = F.struct(F.col("received_at").isNull(), "received_at", "source_file")
    first = known.filter("n is not null").groupBy(*content).agg(
        F.min_by("source_file", arrival).alias("first")
    )
    return known.join(first, content, "left").select(
        "source_file", F.coalesce("first", "source_file").alias("first_delivery")
    )


def _powers(base: int, count: int) -> np.ndarray:
    """base**0, base**1, ... modulo 2**64."""
    result = np.full(count, base, dtype=np.uint64)
    result[:1] = 1
    return np.multiply.accumulate(result)


def _file_ends(lines: pa.Table) -> pa.Table:
    """Hashes of the first and the last k lines of one file, for every k from `LEAST_OVERLAP` on."""
    lines = lines.sort_by("line_no")
    n = lines.num_rows
    sizes = np.arange(LEAST_OVERLAP, n + 1)
    heads, tails = [], []
    for column, factor in zip(("h1", "h2"), _FACTORS):
        sums = np.zeros(n + 1, dtype=np.uint64)
        sums[1:] = np.cumsum(lines[column].to_numpy().view(np.uint64) * _powers(factor, n))
        heads.append(sums[sizes])
        # Equal lines hash alike wherever they stand, once the power of their first line is taken off.
        tails.append((sums[n] - sums[n - sizes]) * _powers(pow(factor, -1, 1 << 64), n + 1)[n - sizes])
    whole = f"{n}:" + ":".join(str(h[-1]) for h in heads) if len(sizes) else ""
    both = [np.concatenate(pair).view(np.int64) for pair in zip(heads, tails)]
    return pa.table({
        "source_file": pa.array([lines["source_file"][0].as_py()] * 2 * len(sizes), pa.string()),
        "content": pa.array([whole] * 2 * len(sizes), pa.string()),
        "first": np.repeat([True, False], len(sizes)), "lines": np.tile(sizes, 2), "h1": both[0], "h2": both[1],
    })


def overlapping_files(lines: DataFrame) -> DataFrame:
    """Pairs of files of which one begins with the lines that the other ended with.

    `lines` has source_file, line_no and value. Returns earlier_file, later_file and
    lines, the largest number of last lines of the one that are, in the same order, the
    first of the other; at least `LEAST_OVERLAP`. Files with the same lines throughout
    are no pair: `first_deliveries` finds those.

    Each file's beginnings and ends meet by their hashes, so files aren't compared one
    by one. Texts aren't shuffled, and copies of a file are compared once.
    """
    hashed = lines.select("source_file", "line_no", *[
        F.xxhash64(F.lit(seed), "value").alias(f"h{seed}") for seed in (1, 2)
    ])
    ends = stored(hashed.groupBy("source_file").applyInArrow(
        _file_ends, "source_file string, content string, first boolean, lines bigint, h1 bigint, h2 bigint"
    ), "file-ends")
    once = ends.drop("source_file").distinct()
    same = ["lines", "h1", "h2"]
    earlier = once.filter("not first").select(F.col("content").alias("earlier"), *same)
    later = once.filter("first").select(F.col("content").alias("later"), *same)
    pairs = earlier.join(later, same).filter("earlier != later").groupBy("earlier", "later").agg(
        F.max("lines").alias("lines")
    )
    files = ends.select("source_file", "content").distinct()
    return pairs.join(
        files.select(F.col("source_file").alias("earlier_file"), F.col("content").alias("earlier")), "earlier"
    ).join(
        files.select(F.col("source_file").alias("later_file"), F.col("content").alias("later")), "later"
    ).select("earlier_file", "later_file", "lines")
