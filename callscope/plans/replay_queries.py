"""A series of hourly runs over the same tables, and the repair of calls that all of them missed.

The series is worked out at once (``operators.replay``) and kept in the store of
the hourly job, as if its runs had taken place one after another, so the next
hourly run goes on from it. The tables of a version are written in the order
rollup, run state, done set. The done set completes the version: until then a
repeated call writes the same version again, afterwards it only reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from callscope.operators import incremental as I
from callscope.operators import replay as R
from callscope.operators import rollup as RU
from callscope.operators import sessions as S
from callscope.plans.common import Tables
from callscope.plans.stores import SessionStore
from callscope.runtime import new_work_dir, write_and_read
from callscope.sources.store import run_id

REPAIRED = "-repaired"


CALL_TIMES = ["session_id", "tenant", "execution_id", "created_ts"]
ROLLUP_FIELDS = ["session_id", "tenant", "event_date", "event_hour", "state", "region", "language_detected",
                 "campaign_flag", "duration_sec", "connected", "outcome"]


def _call_times(t: Tables) -> DataFrame:
    """All that decides which run counts a call."""
    return S.with_call_fields(t.flat_sessions()).select(*CALL_TIMES)


def _rollups(calls: DataFrame) -> DataFrame:
    """Hourly rollup with text keys of what each run added."""
    by = ["added_at"]
    # The rollup has no campaign, so the names need not move with the calls.
    calls = calls.withColumn("campaign_name", F.lit(None).cast("string"))
    raw = RU.raw_rollup_of_calls(RU.raw_call_rows(calls, by), by)
    return I.delta_as_text(RU.hourly_rollup_from_raw(raw, by=by), by).withColumn(
        "duration_sec", F.col("duration_sec").cast("double"))


def run_series(tables: Tables, store: SessionStore) -> DataFrame:
    """Replay all runs of ``run_history``; one row per tenant and run with what it added and what is stored after it."""
    last = tables.run_history.agg(F.max("run_at")).first()[0]
    version = run_id(last.astimezone()) if last else "none"
    if store.done.has(version):
        return store.run_log.read(version)
    # Calls find their run by ids and times alone; everything else about them moves once, to be summed up.
    runs, taken, calls = R.assign_runs(write_and_read(_call_times(tables), "call-times"), tables.executions, tables.run_history)
    counted = store.counted.write(
        calls.where("added_at is not null").select("session_id", "tenant", "added_at").distinct(), version)
    calls = S.with_call_fields(tables.flat_sessions()).join(counted.select("session_id", "added_at"), "session_id")
    added = store.run_rollups.write(_rollups(calls), version)

    sums = added.groupBy(F.col("company_name").alias("tenant"), F.col("added_at").alias("run_at")).agg(
        *[F.sum(c).cast("long").alias(c) for c in RU.COUNTERS])
    so_far = Window.partitionBy("tenant").orderBy("run_at").rowsBetween(Window.unboundedPreceding, 0)
    log = runs.join(sums, ["tenant", "run_at"], "left").fillna(0, RU.COUNTERS)
    log = store.run_log.write(log.withColumn("stored_total", F.sum("total").over(so_far)), version)

    store.rollup.write(I.summed_rollup(added), version)
    store.run_state.write(log.groupBy("tenant").agg(F.max("run_at").alias("last_time"), F.max("stored_total").alias("n"))
                          .where("n > 0").drop("n"), version)
    store.done.write(taken, version)
    return log


def repair_gaps(tables: Tables, store: SessionStore) -> DataFrame:
    """Count the calls that the last run of their tenant sees but no run has counted; returns these calls.

    The store holds which calls the rollup has counted, so a repeated repair
    finds none and changes nothing.
    """
    version = store.done.latest()
    counted = store.counted.read(version)
    calls = S.with_call_fields(tables.flat_sessions())
    calls = calls.select("execution_id", "created_ts", *ROLLUP_FIELDS).join(counted, "session_id", "left_anti")
    missed = R.seen_by_last_run(calls, tables.executions, tables.run_history)
    missed = write_and_read(missed.withColumn("added_at", F.lit(None).cast("timestamp")), "missed-calls")
    if not missed.isEmpty():
        repaired = version + REPAIRED
        store.rollup.write(I.merge_rollups(store.rollup.read(version), _rollups(missed)), repaired)
        store.run_state.write(store.run_state.read(version), repaired)
        store.counted.write(counted.unionByName(missed.select("session_id", "tenant", "added_at").distinct()), repaired)
        store.done.write(store.done.read(version), repaired)
    return missed.select("session_id", "tenant", "execution_id", "event_date", "event_hour").distinct()


def hourly_session_job_sequence(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each run of the run history added to an empty rollup."""
    return run_series(Tables(spark, base_dir), SessionStore(spark, new_work_dir(spark, "run-series")))


def rollup_gap_repair(spark: SparkSession, base_dir: str) -> DataFrame:
    """The calls that the runs of the run history missed for good, now added to their rollup."""
    tables, store = Tables(spark, base_dir), SessionStore(spark, new_work_dir(spark, "run-series"))
    run_series(tables, store)
    return repair_gaps(tables, store)
