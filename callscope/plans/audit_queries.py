"""Queries that compare tables which should agree, and the import of older ledgers."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from callscope.operators import audits as A
from callscope.operators import billing as B
from callscope.operators import incremental as I
from callscope.operators.calendar import date_lit
from callscope.plans.common import REFERENCE_DATE, Tables
from callscope.plans.stores import BillingStore
from callscope.runtime import new_work_dir, write_and_read
from callscope.sources import ledger_json
from callscope.sources.ledger_store import to_stored_ledger


def raw_value_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw texts of the cleaned fields by frequency, for extending the alias lists."""
    return A.raw_value_report(Tables(spark, base_dir).call_sessions)


def usage_billing_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Calls made against calls billed, per tenant and day."""
    t = Tables(spark, base_dir)
    return A.usage_against_billing(t.call_sessions, t.call_ledger())


def ledger_correction_audit(spark: SparkSession, base_dir: str, ref_date: _dt.date = REFERENCE_DATE) -> DataFrame:
    """Stored ledger days that no longer agree with the billing documents."""
    t = Tables(spark, base_dir)
    cutoffs = I.ledger_cutoffs(t.ledger_snapshot, date_lit(ref_date))
    return A.ledger_corrections(t.ledger_snapshot, B.long_ledger(t.call_ledger(), t.sms_ledger()), cutoffs)


def import_ledger_json(spark: SparkSession, base_dir: str, store: BillingStore | None = None,
                       version: str = "import") -> DataFrame:
    """Import nested JSON ledgers into the ledger table that billing runs continue from.

    Unreadable texts and skipped day keys are written beside it, with their tenant.
    """
    store = store or BillingStore(spark, new_work_dir(spark, "ledger-import"))
    entries = write_and_read(ledger_json.ledger_entries(Tables(spark, base_dir).ledger_json), "ledger-entries")
    ledger = ledger_json.imported_ledger(entries)
    ledger_json.set_aside(entries).write.mode("overwrite").parquet(store.export_path(version, "set_aside"))
    store.ledger.write(to_stored_ledger(ledger), version)
    return ledger
