"""SHA-256 digests of many values in a row, for groups of any size."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F


def joined_sha256(values: DataFrame, separator: bytes) -> DataFrame:
    """`key` and `sha256` (lowercase hex) of each key's values joined with `separator`.

    `values` has `key` (bigint), `place` and `value`; values are joined in order of
    `place`. Spark sorts the rows of a key, spilling to disk if need be, and the
    digest reads them one after the other: a key may have any number of rows. Null
    values count as empty, and a null key is a key like any other.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def done(rows: list[tuple]) -> pa.RecordBatch:
            keys, digests = zip(*rows) if rows else ((), ())
            return pa.RecordBatch.from_arrays(
                [pa.array(keys, pa.int64()), pa.array(digests, pa.string())], names=["key", "sha256"]
            )

        current, running = None, None
        for batch in batches:
            rows = []
            for key, value in zip(batch["key"].to_pylist(), batch["value"].to_pylist()):
                if running is None or key != current:
                    if running is not None:
                        rows.append((current, running.hexdigest()))
                    current, running = key, hashlib.sha256()
                else:
                    running.update(separator)
                running.update(value or b"")
            yield done(rows)
        if running is not None:
            yield done([(current, running.hexdigest())])

    rows = values.select(F.col("key").cast("bigint"), "place", F.col("value").cast("binary").alias("value"))
    ordered = rows.repartition("key").sortWithinPartitions("key", "place")
    return ordered.select("key", "value").mapInArrow(digest, "key bigint, sha256 string")
