"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import atexit
import uuid

from pyspark.sql import DataFrame, SparkSession

from loglens.workdir import join_path, remove_dir, shared_dir

#: Text that goes to a Python worker at once. Spark's own limit is 64 MB, of which
#: each of an executor's workers would hold several copies.
TEXT_BATCH = ("spark.sql.execution.arrow.maxBytesPerBatch", "4m")


def limit_text_batches(spark: SparkSession) -> None:
    """Keep batches of text small for the rest of the session, unless it has its own limit."""
    if TEXT_BATCH[0] not in spark.conf.getAll:
        spark.conf.set(*TEXT_BATCH)


class Scratch:
    """A new folder of intermediate Parquet tables, removed when the program ends.

    A table written here cuts the lineage: a lost executor costs a re-read of
    the table, not a repeat of what made it. Results that read from the folder
    stay valid as long as the program runs.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        limit_text_batches(spark)
        self._spark = spark
        self.path = join_path(shared_dir(spark), f"{purpose}-{uuid.uuid4().hex}")
        atexit.register(self._clean)

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        """Write `df` as the table `name` and return the written table."""
        path = join_path(self.path, name)
        df.write.parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)

    def drop(self, name: str) -> None:
        """Remove a table that nothing reads any more."""
        remove_dir(self._spark, join_path(self.path, name))

    def _clean(self) -> None:
        if self._spark.sparkContext._jsc is not None:
            remove_dir(self._spark, self.path)
