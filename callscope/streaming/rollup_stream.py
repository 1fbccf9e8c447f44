"""The hourly rollup kept current as session documents arrive.

Sessions are read as a file stream with the explicit nested schema. Copies of
a document may arrive any time later, so the ids of all counted calls are kept:
not as state of the stream, which would grow for ever, but as a table with one
folder for each call day. Copies are equal, so they fall on the same day, and a
micro-batch is compared with the ids of its own days only.

Each micro-batch is rolled up on raw keys, cleaned, and written as its own delta
folder named by batch id, so a replayed batch overwrites itself instead of
adding twice. No hour ever closes: the rollup is the sum over all deltas, so
late calls still count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from callscope.operators import rollup as RU
from callscope.operators.sessions import flatten_sessions, with_call_fields
from callscope.runtime import join_path
from callscope.sources.tables import stream_table
from callscope.streaming.deltas import BatchDeltas


def rollup_deltas(spark: SparkSession, root: str) -> BatchDeltas:
    """The stream's campaign-level deltas and compacted bases under ``root``."""
    return BatchDeltas(spark, root, RU.CAMPAIGN_KEYS, RU.COUNTERS)


def counted_ids(spark: SparkSession, root: str) -> BatchDeltas:
    """The ids of the calls that the stream has counted, by call day."""
    schema = StructType([StructField("event_date", DateType()), StructField("session_id", StringType()),
                         StructField("calls", LongType())])
    return BatchDeltas(spark, root, ["event_date", "session_id"], ["calls"], "counted_", "event_date", schema)


def start_hourly_rollup_stream(spark: SparkSession, source_dir: str, root: str,
                               max_files_per_trigger: int | None = None,
                               available_now: bool = True):
    """Start the stream; returns the StreamingQuery (checkpoint under ``root``)."""
    docs = stream_table(spark, source_dir, "call_sessions", max_files_per_trigger)
    calls = RU.raw_call_columns(with_call_fields(flatten_sessions(docs)))
    deltas, counted = rollup_deltas(spark, root), counted_ids(spark, root)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.distinct().persist()
        try:
            new = batch
            if batch_id:
                # At most one value for each calendar day.
                days = [row.event_date for row in batch.select("event_date").distinct().collect()]
                known = counted.rows(upto=batch_id - 1).where(F.col("event_date").isin(days))
                new = batch.join(known.select("event_date", "session_id"), ["event_date", "session_id"], "left_anti")
            ids = new.select("event_date", "session_id", F.lit(1).cast("long").alias("calls"))
            counted.write(ids.hint("rebalance", "event_date"), batch_id)
            deltas.write(RU.campaign_hourly_rollup(RU.raw_rollup_of_calls(new)), batch_id)
        finally:
            batch.unpersist()

    writer = (calls.writeStream.foreachBatch(write_batch)
              .option("checkpointLocation", join_path(root, "checkpoint")))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_hourly_rollup(spark: SparkSession, root: str) -> DataFrame:
    """The current hourly rollup: the compacted base plus later deltas, summed."""
    return RU.hourly_rollup(rollup_deltas(spark, root).rows())


def compact_hourly_rollup(spark: SparkSession, root: str) -> str | None:
    """Fold the committed deltas and counted ids into new bases so reads stay bounded."""
    counted_ids(spark, root).compact()
    return rollup_deltas(spark, root).compact()


def run_hourly_rollup_stream(spark: SparkSession, source_dir: str, root: str,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Process everything available, stop, and return the rollup."""
    q = start_hourly_rollup_stream(spark, source_dir, root, max_files_per_trigger)
    q.awaitTermination()
    return read_hourly_rollup(spark, root)
