"""Cluster settings scale with cores and input size."""

from __future__ import annotations

from loglens.session import cluster_settings


def test_partitions_follow_cores_and_input():
    small = cluster_settings(total_cores=8)
    assert small["spark.sql.shuffle.partitions"] == "24"
    big = cluster_settings(total_cores=4000, input_bytes=100 * 1024**4, checkpoint_dir="hdfs:///x")
    assert big["spark.sql.shuffle.partitions"] == "12000"
    huge = cluster_settings(total_cores=1000, input_bytes=1024**5)
    assert huge["spark.sql.shuffle.partitions"] == str(1024**5 // (16 * 1024**3))
    assert big["spark.checkpoint.dir"] == "hdfs:///x"
    assert big["spark.sql.adaptive.skewJoin.enabled"] == "true"
