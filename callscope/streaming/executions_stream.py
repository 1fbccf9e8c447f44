"""New executions emitted once each as they arrive.

Deduplication keeps state only within a 72-hour event-time watermark, so
state stays bounded however long the stream runs. Output goes to a Parquet
file sink, whose commit log makes the output exactly-once across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from callscope.runtime import join_path
from callscope.sources.tables import stream_table

LATENESS = "72 hours"


def start_new_executions_stream(spark: SparkSession, source_dir: str, root: str,
                                lateness: str = LATENESS, available_now: bool = True):
    ex = stream_table(spark, source_dir, "executions").select("tenant", "execution_id",
                                                               "created_at")
    once = ex.withWatermark("created_at", lateness).dropDuplicatesWithinWatermark(
        ["tenant", "execution_id"]
    )
    writer = (once.writeStream.format("parquet").outputMode("append")
              .option("path", join_path(root, "out"))
              .option("checkpointLocation", join_path(root, "checkpoint")))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_new_executions(spark: SparkSession, root: str) -> DataFrame:
    """Executions emitted so far (committed files only)."""
    return spark.read.parquet(join_path(root, "out"))


def run_new_executions_stream(spark: SparkSession, source_dir: str, root: str) -> DataFrame:
    q = start_new_executions_stream(spark, source_dir, root)
    q.awaitTermination()
    return read_new_executions(spark, root)
