"""Streaming queries run to completion over the current files (``availableNow``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from callscope.runtime import new_work_dir
from callscope.streaming.executions_stream import run_new_executions_stream
from callscope.streaming.ledger_stream import run_daily_ledger_stream
from callscope.streaming.rollup_stream import run_hourly_rollup_stream


def stream_hourly_rollup(spark: SparkSession, base_dir: str,
                         root: str | None = None) -> DataFrame:
    """Hourly rollup maintained by a session stream."""
    return run_hourly_rollup_stream(spark, base_dir, root or new_work_dir(spark, "rollup-stream"))


def stream_new_executions(spark: SparkSession, base_dir: str,
                          root: str | None = None) -> DataFrame:
    """Each execution emitted once by an execution stream."""
    return run_new_executions_stream(spark, base_dir,
                                     root or new_work_dir(spark, "executions-stream"))


def stream_daily_ledger(spark: SparkSession, base_dir: str,
                        root: str | None = None) -> DataFrame:
    """Daily ledger maintained by billing document streams."""
    return run_daily_ledger_stream(spark, base_dir, root or new_work_dir(spark, "ledger-stream"))
