"""The daily call and SMS ledger kept current as billing documents arrive.

Both document streams are projected to one layout and unioned. Repeated
documents are dropped by ``(channel, doc_id)`` with streaming deduplication.
Each micro-batch writes its per-day sums as a delta folder named by batch
id (idempotent on replay) and sets documents with invalid dates aside in a
quarantine folder. The ledger is the sum of all deltas, so documents for a
day already written add into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callscope.operators import billing as B
from callscope.operators import incremental as I
from callscope.runtime import join_path
from callscope.sources.tables import stream_table
from callscope.streaming.deltas import BatchDeltas


MEASURES = ["cost", "calls", "duration_sec", "sms_count", "sms_units"]


def _batch(root: str, what: str, batch_id: int) -> str:
    return join_path(root, what, f"batch={batch_id:012d}")


def ledger_deltas(spark: SparkSession, root: str) -> BatchDeltas:
    """The stream's per-day deltas and compacted bases under ``root``."""
    return BatchDeltas(spark, root, ["tenant", "channel", "date"], MEASURES)


def start_daily_ledger_stream(spark: SparkSession, source_dir: str, root: str,
                              available_now: bool = True):
    call = B.flat_call_billing(stream_table(spark, source_dir, "call_billing"))
    sms = B.flat_sms_billing(stream_table(spark, source_dir, "sms_billing"))
    docs = I.raw_billing_docs(call, sms).dropDuplicates(["channel", "doc_id"])
    deltas = ledger_deltas(spark, root)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.withColumn("_date", B.doc_date(F.col("year"), F.col("month"), F.col("day")))
        batch.persist()
        try:
            batch.where(F.col("_date").isNull()).drop("_date").write.mode("overwrite").parquet(
                _batch(root, "quarantine", batch_id))
            deltas.write(I.fresh_ledger(batch.drop("_date")), batch_id)
        finally:
            batch.unpersist()

    writer = (docs.writeStream.foreachBatch(write_batch)
              .option("checkpointLocation", join_path(root, "checkpoint")))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_daily_ledger(spark: SparkSession, root: str) -> DataFrame:
    """The current ledger: per (tenant, channel, date) sums of the base and later deltas."""
    g = ledger_deltas(spark, root).summed()
    return g.select("tenant", "channel", "date", "calls", F.col("cost").cast("double").alias(
        "cost"), "duration_sec", "sms_count", "sms_units")


def compact_daily_ledger(spark: SparkSession, root: str) -> str | None:
    """Fold the committed deltas into a new base so reads stay bounded."""
    return ledger_deltas(spark, root).compact()


def run_daily_ledger_stream(spark: SparkSession, source_dir: str, root: str) -> DataFrame:
    q = start_daily_ledger_stream(spark, source_dir, root)
    q.awaitTermination()
    return read_daily_ledger(spark, root)
