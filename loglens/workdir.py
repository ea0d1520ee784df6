"""Where jobs keep intermediate tables: the cluster's shared checkpoint folder."""

from __future__ import annotations

import atexit
import re
import tempfile
from datetime import datetime, timezone
from uuid import uuid4

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`.

    On a cluster this is shared storage every executor can reach, and a session
    that names none is refused. Only for a local run or a test is a fresh local
    folder made and set as the checkpoint folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    local = tempfile.mkdtemp(prefix="loglens-")
    spark.sparkContext.setCheckpointDir(local)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def join_path(base: str, *parts: str) -> str:
    """`base/part/...`, with exactly one slash between parts."""
    out = base.rstrip("/")
    for part in parts:
        out = f"{out}/{part.strip('/')}"
    return out


def file_system(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder, for tasks that write files themselves, and the folder's path in it.

    Takes local paths and URIs such as `file:/`, `hdfs://`, `gs://` and `s3://`; `s3a://` is read as `s3://`.
    """
    uri = re.sub(r"^s3[an]://", "s3://", folder)
    if uri.startswith("file:/") and not uri.startswith("file://"):
        uri = uri.removeprefix("file:")
    system, path = fs.FileSystem.from_uri(uri)
    return system, path.rstrip("/")


def new_run_id() -> str:
    """A run id from the UTC clock, to the microsecond."""
    return datetime.now(timezone.utc).strftime("%Y%m%d%H%M%S%f")


def remove_dir(spark: SparkSession, path: str) -> None:
    """Delete a folder this run wrote, through the Hadoop file system API."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(hadoop_path, True)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """`df` written once to a new table in the shared folder, and read from there.

    The table is removed when the program ends.
    """
    spark = df.sparkSession
    path = join_path(shared_dir(spark), f"{purpose}-{uuid4().hex}")
    df.write.parquet(path)

    def clean() -> None:
        if spark.sparkContext._jsc is not None:
            remove_dir(spark, path)

    atexit.register(clean)
    return spark.read.schema(df.schema).parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, through the Hadoop file system API."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))
