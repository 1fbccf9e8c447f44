"""Queries over billing documents and the daily ledger."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callscope.operators import billing as B
from callscope.operators import calendar as CAL
from callscope.operators import documents as DOC
from callscope.operators import incremental as I
from callscope.plans.common import BILLING_RUN_AT, REFERENCE_DATE, Tables, reference_date_of
from callscope.runtime import join_path, new_work_dir, write_and_read
from callscope.sources.documents import read_json_document, write_json_document
from callscope.sources.ledger_store import load_ledger, save_ledger


def scan_call_billing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Call billing documents flattened, once per document."""
    return Tables(spark, base_dir).call_docs()


def scan_sms_billing(spark: SparkSession, base_dir: str) -> DataFrame:
    """SMS billing documents flattened, once per document."""
    return Tables(spark, base_dir).sms_docs()


def billing_doc_date(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both channels' documents with a valid calendar date."""
    t = Tables(spark, base_dir)
    return B.billing_doc_dates(t.call_docs(), t.sms_docs())


def billing_after_date(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents dated after their tenant's stored high-water mark minus three days."""
    t = Tables(spark, base_dir)
    cutoffs = I.ledger_cutoffs(t.ledger_snapshot, None)
    docs = I.raw_billing_docs(t.call_docs(), t.sms_docs())
    return I.docs_after_cutoff(docs, cutoffs).select("doc_id", "channel", "tenant")


def _ledger_out(df: DataFrame, cols: list[str]) -> DataFrame:
    return df.select(*[F.col(c).cast("double").alias(c) if c == "cost" else F.col(c)
                       for c in cols])


def daily_call_ledger(spark: SparkSession, base_dir: str) -> DataFrame:
    """Call ledger: one row per tenant and day."""
    return _ledger_out(Tables(spark, base_dir).call_ledger(),
                       ["tenant", "date", "calls", "cost", "duration_sec"])


def daily_sms_ledger(spark: SparkSession, base_dir: str) -> DataFrame:
    """SMS ledger: one row per tenant and day."""
    return _ledger_out(Tables(spark, base_dir).sms_ledger(),
                       ["tenant", "date", "cost", "sms_count", "sms_units"])


def ledger_high_water_mark(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest active stored day per tenant and channel."""
    return B.ledger_high_water_mark(Tables(spark, base_dir).ledger_snapshot)


def ledger_freshness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per configured tenant: latest active days and stored day counts."""
    t = Tables(spark, base_dir)
    return B.ledger_freshness(t.ledger_snapshot, t.tenants)


def billing_reference_date(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reference dates of run instants (execution write times stand in for run times)."""
    runs = Tables(spark, base_dir).executions.select(F.col("created_at").alias("run_at")).distinct()
    return runs.select("run_at", CAL.reference_date(F.col("run_at")).alias("ref_date"))


def _valid_call_dates(t: Tables) -> DataFrame:
    return B.with_doc_date(t.call_docs()).select("date").distinct()


def fiscal_calendar(spark: SparkSession, base_dir: str) -> DataFrame:
    """Week and fiscal-year bounds and labels of every billed call date."""
    return CAL.fiscal_calendar(_valid_call_dates(Tables(spark, base_dir)))


def reporting_periods(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten reporting periods of every billed call date."""
    dates = _valid_call_dates(Tables(spark, base_dir)).select(F.col("date").alias("ref_date"))
    return CAL.reporting_periods(dates)


def ledger_period_join(spark: SparkSession, base_dir: str,
                       ref_date: _dt.date = REFERENCE_DATE) -> DataFrame:
    """Ledger days of both channels tagged with each containing period."""
    t = Tables(spark, base_dir)
    days = B.long_ledger(t.call_ledger(), t.sms_ledger())
    return B.ledger_period_join(days, ref_date)


def period_totals(t: Tables, ledger_call: DataFrame, ledger_sms: DataFrame,
                  grid: DataFrame, keys: list[str]) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(call totals with start, floored call totals, sms totals) over a period grid."""
    calls = B.call_period_totals(ledger_call, grid, keys)
    floored = B.apply_period_floors(calls, t.floors, keys)
    sms = B.sms_period_totals(ledger_sms, grid, keys)
    return calls, floored, sms


def call_period_totals(spark: SparkSession, base_dir: str,
                       ref_date: _dt.date = REFERENCE_DATE) -> DataFrame:
    """Call totals per configured tenant and period, without floors."""
    t = Tables(spark, base_dir)
    grid = B.period_grid(t.tenants, ref_date=ref_date)
    out = B.call_period_totals(t.call_ledger(), grid)
    return out.select("tenant", "period", "calls", F.col("cost").cast("double").alias("cost"), "duration_sec")


def sms_period_totals(spark: SparkSession, base_dir: str,
                      ref_date: _dt.date = REFERENCE_DATE) -> DataFrame:
    """SMS totals per configured tenant and period."""
    t = Tables(spark, base_dir)
    grid = B.period_grid(t.tenants, ref_date=ref_date)
    out = B.sms_period_totals(t.sms_ledger(), grid)
    return out.select("tenant", "period", F.col("cost").cast("double").alias("cost"), "sms_count", "sms_units")


def apply_period_floors(spark: SparkSession, base_dir: str,
                        ref_date: _dt.date = REFERENCE_DATE) -> DataFrame:
    """Call totals raised to contractual floors."""
    t = Tables(spark, base_dir)
    grid = B.period_grid(t.tenants, ref_date=ref_date)
    floored = B.apply_period_floors(B.call_period_totals(t.call_ledger(), grid), t.floors)
    return floored.select("tenant", "period", "calls", F.col("cost").cast("double").alias("cost"),
                          "duration_sec")


def summary_rows(t: Tables, ledger: DataFrame, ref_date: _dt.date,
                 floors: bool = True) -> DataFrame:
    """Per configured tenant and period: call (floored) and SMS totals, name, freshness."""
    call_l = ledger.where(F.col("channel") == B.CALL)
    sms_l = ledger.where(F.col("channel") == B.SMS)
    grid = B.period_grid(t.tenants, ref_date=ref_date)
    calls = B.call_period_totals(call_l, grid)
    if floors:
        calls = B.apply_period_floors(calls, t.floors)
    sms = B.sms_period_totals(sms_l, grid)
    fresh = B.ledger_freshness(ledger, t.tenants)
    return B.tenant_billing_summary(t.tenants, calls, sms, fresh)


def documents_ledger(t: Tables) -> DataFrame:
    """The ledger summed from all billing documents (both channels)."""
    return B.long_ledger(t.call_ledger(), t.sms_ledger())


def tenant_billing_summary(spark: SparkSession, base_dir: str,
                           ref_date: _dt.date = REFERENCE_DATE) -> DataFrame:
    """Call and SMS totals side by side per configured tenant and period, no floors."""
    t = Tables(spark, base_dir)
    return summary_rows(t, documents_ledger(t), ref_date, floors=False)


def grand_totals_of(t: Tables, ledger: DataFrame, ref_date: _dt.date) -> DataFrame:
    call_l = ledger.where(F.col("channel") == B.CALL)
    sms_l = ledger.where(F.col("channel") == B.SMS)
    grid = B.period_grid(t.tenants, ref_date=ref_date)
    floored = B.apply_period_floors(B.call_period_totals(call_l, grid), t.floors)
    sms = B.sms_period_totals(sms_l, grid)
    periods = CAL.periods_for(t.spark, ref_date)
    return B.grand_totals(floored, sms, periods)


def billing_grand_totals(spark: SparkSession, base_dir: str,
                         ref_date: _dt.date = REFERENCE_DATE) -> DataFrame:
    """Platform totals per reporting period from rounded, floored tenant figures."""
    t = Tables(spark, base_dir)
    return grand_totals_of(t, documents_ledger(t), ref_date)


def billing_daily_export(spark: SparkSession, base_dir: str,
                         ref_date: _dt.date = REFERENCE_DATE) -> DataFrame:
    """Daily ledger rows with display names from the previous fiscal year's start."""
    t = Tables(spark, base_dir)
    return B.billing_daily_export(documents_ledger(t), t.tenants, ref_date)


def daily_ledger_store(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Save the stored ledger partitioned by tenant and read it back."""
    path = out_dir or join_path(new_work_dir(spark, "ledger-store"), "ledger")
    save_ledger(Tables(spark, base_dir).ledger_snapshot, path)
    return load_ledger(spark, path)


def billing_document_of(t: Tables, ledger: DataFrame, run_at: _dt.datetime,
                        out_dir: str | None = None) -> DataFrame:
    """Assemble, write (nulls kept) and read back the billing document over ``ledger``."""
    ref = reference_date_of(run_at)
    periods = CAL.periods_for(t.spark, ref)
    doc = DOC.billing_document(
        run_at=I.instant_lit(run_at), ref_date=CAL.date_lit(ref), periods=periods,
        totals=grand_totals_of(t, ledger, ref), summary=summary_rows(t, ledger, ref),
        daily=B.billing_daily_export(ledger, t.tenants, ref),
    )
    out = out_dir or join_path(new_work_dir(t.spark, "billing-doc"), "billing.json")
    write_json_document(doc, out, keep_nulls=True)
    return read_json_document(doc, out)


def billing_document(spark: SparkSession, base_dir: str,
                     run_at: _dt.datetime = BILLING_RUN_AT) -> DataFrame:
    """The billing report document over the refreshed ledger."""
    from callscope.plans.jobs import refreshed_ledger
    t = Tables(spark, base_dir)
    # The refreshed ledger feeds every part of the document: compute it once.
    ledger = write_and_read(refreshed_ledger(t, reference_date_of(run_at)), "ledger")
    return billing_document_of(t, ledger, run_at)


def billing_period_backfill(spark: SparkSession, base_dir: str,
                            first: _dt.date = _dt.date(2026, 3, 1),
                            last: _dt.date = _dt.date(2026, 3, 31)) -> DataFrame:
    """Tenant period totals for every reference date in [first, last] in one job."""
    t = Tables(spark, base_dir)
    dates = F.sequence(CAL.date_lit(first), CAL.date_lit(last), F.expr("INTERVAL 1 DAY"))
    grid = B.period_grid(t.tenants, ref_dates=dates)
    keys = ["ref_date", "tenant", "period"]
    _, floored, sms = period_totals(t, t.call_ledger(), t.sms_ledger(), grid, keys)
    sms = sms.withColumnRenamed("cost", "sms_cost")
    return floored.join(sms, keys, "inner").select(
        *keys, "calls", F.col("cost").cast("double").alias("cost"), "duration_sec",
        F.col("sms_cost").cast("double").alias("sms_cost"), "sms_count", "sms_units",
    )
