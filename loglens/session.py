"""Session settings for running the reports on a large cluster.

The jobs need nothing special from Spark, but three things decide how they
behave at scale: how many shuffle partitions the counting stages start with,
how large the input splits are, and where intermediate tables go. These
helpers set them from the size of the input and the cluster.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

MB = 1024 * 1024

# Target size of one shuffle partition after AQE has coalesced small ones.
ADVISORY_PARTITION_BYTES = 256 * MB

# Input bytes per shuffle partition. The counting shuffles carry rows already
# aggregated within each task, a few percent of the input, so one partition
# per 16 GB of input keeps them near the advisory size without creating
# more map-by-reduce shuffle blocks than the data needs.
INPUT_BYTES_PER_SHUFFLE_PARTITION = 16 * 1024 * MB


def cluster_settings(
    total_cores: int,
    input_bytes: int | None = None,
    checkpoint_dir: str | None = None,
) -> dict[str, str]:
    """Settings for a cluster with `total_cores` executor cores.

    Shuffle partitions start at three per core, or one per 16 GB of input
    when that is more, and AQE coalesces them at run time and splits skewed
    ones. Input splits are 256 MB, and streaming state is kept in RocksDB.
    `checkpoint_dir` must be shared
    storage every executor reaches; intermediate tables are written there.
    """
    partitions = 3 * total_cores
    if input_bytes:
        partitions = max(partitions, input_bytes // INPUT_BYTES_PER_SHUFFLE_PARTITION)
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(ADVISORY_PARTITION_BYTES),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": str(int(partitions)),
        "spark.sql.files.maxPartitionBytes": str(ADVISORY_PARTITION_BYTES),
        # Streaming reports keep a running count per (key, date): RocksDB keeps
        # that state off the JVM heap, and changelog checkpoints upload only
        # what changed in a micro-batch.
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }
    if checkpoint_dir:
        settings["spark.checkpoint.dir"] = checkpoint_dir
    return settings


def build_session(
    app_name: str = "loglens",
    total_cores: int | None = None,
    input_bytes: int | None = None,
    checkpoint_dir: str | None = None,
) -> SparkSession:
    """A session with `cluster_settings`; without `total_cores`, Spark's defaults."""
    builder = SparkSession.builder.appName(app_name)
    if total_cores:
        for key, value in cluster_settings(total_cores, input_bytes, checkpoint_dir).items():
            builder = builder.config(key, value)
    elif checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    return builder.getOrCreate()
