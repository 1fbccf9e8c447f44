"""Spark settings the jobs are planned for, and a session builder that applies them.

Sizing follows the input: file splits and shuffle partitions target about
256 MB each, adaptive execution coalesces small shuffle partitions and
splits skewed ones (a tenant holding a large share of all calls), and the
streams keep their deduplication state in RocksDB so it can exceed memory.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
TARGET_PARTITION = 256 * 1024 * 1024


def recommended_conf(input_bytes: int | None = None) -> dict[str, str]:
    """Settings for a run reading about ``input_bytes`` of Parquet."""
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(TARGET_PARTITION),
        "spark.sql.files.maxPartitionBytes": str(TARGET_PARTITION),
        "spark.sql.streaming.stateStore.providerClass": ROCKSDB_PROVIDER,
    }
    if input_bytes:
        # Start wide and let adaptive execution coalesce; at 100 TB this is
        # on the order of 400k partitions before coalescing.
        partitions = max(200, input_bytes // TARGET_PARTITION)
        conf["spark.sql.adaptive.coalescePartitions.initialPartitionNum"] = str(partitions)
        conf["spark.sql.shuffle.partitions"] = str(min(partitions, 100_000))
    return conf


def build_session(app_name: str = "callscope", master: str | None = None,
                  input_bytes: int | None = None, **overrides: str) -> SparkSession:
    """A session with the recommended settings (explicit overrides win)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**recommended_conf(input_bytes), **overrides}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
