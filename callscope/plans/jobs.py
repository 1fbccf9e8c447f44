"""The scheduled jobs, end to end, with restart-safe writes.

Every job writes complete new versions of its tables under a store folder,
named by the run instant, and reads only versions older than its own. A run
that stops half way is simply run again: it recomputes the same versions
from the same inputs, so the result is as if it had run once. State is
written after the rollup or ledger it describes, and the done set last.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callscope.operators import billing as B
from callscope.operators import incremental as I
from callscope.operators import rollup as RU
from callscope.operators import dashboard as D
from callscope.plans import billing_queries as BQ
from callscope.plans import dashboard_queries as DQ
from callscope.plans import incremental_queries as IQ
from callscope.plans.common import BILLING_RUN_AT, SESSION_AS_OF, Tables, reference_date_of
from callscope.functions.timeparse import parse_hour_label, parse_label_date
from callscope.plans.stores import BillingStore, SessionStore
from callscope.runtime import join_path, new_work_dir, write_and_read
from callscope.sources.ledger_store import to_stored_ledger
from callscope.sources.rollup_text import write_rollup_csv
from callscope.sources.store import run_id


def run_hourly_job(spark: SparkSession, tables: Tables, store: SessionStore,
                   as_of: _dt.datetime = SESSION_AS_OF, include: list[str] | None = None,
                   exclude: list[str] | None = None, lookback_hours: int = I.LOOKBACK_HOURS,
                   lenient: bool = False) -> DataFrame:
    """One hourly run: select, roll up, upsert, export, then advance state.

    The done set is written last, so its versions tell which runs are complete.
    Prior rollup, state and done set all come from the latest complete run
    before this one, or from ``tables`` when there is none: what a stopped run
    left behind is never built upon.
    """
    version = run_id(as_of)
    if store.done.has(version):
        return store.rollup.read(version)

    prior = store.done.latest(before=version)
    stored = store.rollup.read(prior) if prior else I.stored_as_counters(tables.typed_rollup())
    state = store.run_state.read(prior) if prior else tables.run_state
    done = store.done.read(prior) if prior else tables.done_executions

    at = I.instant_lit(as_of)
    found = write_and_read(tables.call_sessions.select("tenant").distinct(), "tenants")
    tenants = write_and_read(I.select_tenants(found, include, exclude), "tenants")
    chosen = I.new_executions(tables.executions, state, done, at, lookback_hours)
    branches, chosen, selected = IQ.select_calls(tables, tenants, state, chosen, at)
    delta = IQ.delta_rollup(selected, lenient)

    covered = tenants.select(F.col("tenant").alias("company_name"))
    kept = I.kept_stored_rows(stored.join(covered, "company_name", "left_semi"), branches)
    others = stored.join(covered, "company_name", "left_anti")
    cols = [*I.ROLLUP_TEXT_KEYS, *RU.COUNTERS]
    merged = I.merge_rollups(kept.select(*cols).unionByName(others.select(*cols)), delta)
    new_rollup = store.rollup.write(merged, version)

    # Exports are derived from the written version, not recomputed.
    write_rollup_csv(_with_rates(new_rollup), store.export_path(version, "rollup_csv"))
    DQ.build_dashboard_document(spark, D.reclean_rollup(_as_typed(new_rollup)), as_of,
                                store.export_path(version, "dashboard"))

    active = write_and_read(
        I.active_tenants(found.unionByName(state.select("tenant")), include, exclude), "tenants")
    processed = I.new_executions(tables.executions, state, done, at, lookback_hours).join(
        active, "tenant", "left_semi")
    untouched_state = state.join(active, "tenant", "left_anti")
    new_state = I.advance_run_state(state.join(active, "tenant", "left_semi"), active, at)
    store.run_state.write(new_state.unionByName(untouched_state.select("tenant", "last_time")),
                          version)
    untouched_done = done.join(active, "tenant", "left_anti")
    still_open = tables.executions.where(
        F.col("created_at") > at - F.make_dt_interval(F.lit(0), F.lit(lookback_hours)))
    new_done = I.advance_done(done.join(active, "tenant", "left_semi"), processed, at, still_open=still_open)
    store.done.write(new_done.unionByName(untouched_done.select(*new_done.columns)), version)
    return new_rollup


def _with_rates(rollup_text: DataFrame) -> DataFrame:
    return RU.rollup_rates(rollup_text)


def _as_typed(rollup_text: DataFrame) -> DataFrame:
    """Stored rollup version -> typed rows as read from an export."""
    return rollup_text.select(
        *I.ROLLUP_TEXT_KEYS, parse_label_date(F.col("date_text")).alias("date"),
        "total", "connected", "duration_sec", "success", "failure", "other", "disposed",
    )


def hourly_session_job(spark: SparkSession, base_dir: str, as_of: _dt.datetime = SESSION_AS_OF,
                       include: list[str] | None = None, exclude: list[str] | None = None,
                       lookback_hours: int = I.LOOKBACK_HOURS, lenient: bool = False) -> DataFrame:
    """The hourly job over the given tables, into a fresh store."""
    store = SessionStore(spark, new_work_dir(spark, "hourly-job"))
    return run_hourly_job(spark, Tables(spark, base_dir), store, as_of, include, exclude, lookback_hours, lenient)


def run_full_rebuild(spark: SparkSession, tables: Tables, store: SessionStore,
                     as_of: _dt.datetime = SESSION_AS_OF) -> DataFrame:
    """Recompute the whole rollup and state from all calls, replacing what is stored."""
    version = run_id(as_of)
    at = I.instant_lit(as_of)
    rollup = RU.hourly_rollup_from_sessions(tables.call_sessions)
    written = store.rollup.write(I.delta_as_text(rollup).withColumn(
        "duration_sec", F.col("duration_sec").cast("double")), version)
    tenants = tables.call_sessions.select("tenant").distinct()
    store.run_state.write(tenants.withColumn("last_time", at), version)
    done = tables.executions.select("tenant", "execution_id").distinct().withColumn("done_at", at)
    store.done.write(done, version)
    return written


def rollup_full_rebuild(spark: SparkSession, base_dir: str,
                        as_of: _dt.datetime = SESSION_AS_OF) -> DataFrame:
    """Full rebuild of the hourly rollup into a fresh store."""
    store = SessionStore(spark, new_work_dir(spark, "full-rebuild"))
    text = run_full_rebuild(spark, Tables(spark, base_dir), store, as_of)
    return text.select(
        F.col("company_name").alias("tenant"), "state", "use_case", "language", "region",
        parse_label_date(F.col("date_text")).alias("event_date"),
        parse_hour_label(F.col("hour_text")).alias("event_hour"),
        *[F.col(c).cast("long").alias(c) for c in RU.COUNTERS],
    )


# -------------------------------------------------------------- billing jobs



def refreshed_ledger(t: Tables, ref_date: _dt.date, snapshot: DataFrame | None = None) -> DataFrame:
    """The stored ledger with its recent tail replaced from the documents."""
    snap, cutoffs, fetched = IQ.ledger_refresh_inputs(t, ref_date, snapshot)
    return I.refresh_ledger_tail(snap, fetched, cutoffs)


def _report_rows(t: Tables, ledger: DataFrame, ref_date: _dt.date) -> DataFrame:
    return BQ.summary_rows(t, ledger, ref_date).orderBy("ordinal", "period")


def run_nightly_billing(spark: SparkSession, tables: Tables, store: BillingStore,
                        run_at: _dt.datetime = BILLING_RUN_AT) -> DataFrame:
    """Refresh the ledger, write status, document and daily export; return report rows."""
    version = run_id(run_at)
    ref_date = reference_date_of(run_at)
    prior = store.ledger.read(before=version)
    snapshot = prior if prior is not None else tables.ledger_snapshot
    snap, cutoffs, fetched = IQ.ledger_refresh_inputs(tables, ref_date, snapshot)
    refreshed = I.refresh_ledger_tail(snap, fetched, cutoffs)
    ledger = store.ledger.write(to_stored_ledger(refreshed), version)

    status = I.billing_run_status(tables.tenants, cutoffs, fetched, ledger,
                                  I.instant_lit(run_at))
    store.status.write(status, version)
    BQ.billing_document_of(tables, ledger, run_at, store.export_path(version, "billing_doc"))
    B.billing_daily_export(ledger, tables.tenants, ref_date).write.mode("overwrite").parquet(
        store.export_path(version, "daily_export"))
    return _report_rows(tables, ledger, ref_date)


def nightly_billing_job(spark: SparkSession, base_dir: str,
                        run_at: _dt.datetime = BILLING_RUN_AT) -> DataFrame:
    """The nightly billing job over the given tables, into a fresh store."""
    store = BillingStore(spark, new_work_dir(spark, "billing-job"))
    return run_nightly_billing(spark, Tables(spark, base_dir), store, run_at)


def billing_offline_rebuild_job(spark: SparkSession, base_dir: str,
                                run_at: _dt.datetime = BILLING_RUN_AT) -> DataFrame:
    """Rebuild the billing report from the stored ledger alone (no documents read)."""
    t = Tables(spark, base_dir)
    ref_date = reference_date_of(run_at)
    ledger = t.ledger_snapshot
    out = join_path(new_work_dir(spark, "billing-offline"), "billing.json")
    BQ.billing_document_of(t, ledger, run_at, out)
    return _report_rows(t, ledger, ref_date)
