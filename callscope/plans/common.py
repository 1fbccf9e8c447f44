"""Shared defaults and table access for the query plans."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from callscope.operators import billing as B
from callscope.operators import sessions as S
from callscope.sources.rollup_text import typed_rollup
from callscope.sources.tables import read_table

UTC = _dt.timezone.utc

# Default instant of the hourly session run.
SESSION_AS_OF = _dt.datetime(2026, 3, 31, 18, 30, tzinfo=UTC)
# Default instant of the nightly billing run; its reference date is 2026-03-31.
BILLING_RUN_AT = _dt.datetime(2026, 3, 31, 16, 30, tzinfo=UTC)
REFERENCE_DATE = _dt.date(2026, 3, 31)


def reference_date_of(run_at: _dt.datetime, cutoff_hour: int = 19) -> _dt.date:
    """Billing reference date of a run instant (India date, minus a day before the cutoff)."""
    local = run_at.astimezone(UTC) + _dt.timedelta(hours=5, minutes=30)
    return (local - _dt.timedelta(hours=cutoff_hour)).date()


class Tables:
    """Lazy access to the platform's tables under one folder."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.base_dir, name)

    # Frequently used derived inputs.
    def flat_sessions(self) -> DataFrame:
        return S.flatten_sessions(self.call_sessions)

    def call_docs(self) -> DataFrame:
        return B.scan_call_billing(self.call_billing)

    def sms_docs(self) -> DataFrame:
        return B.scan_sms_billing(self.sms_billing)

    def call_ledger(self) -> DataFrame:
        return B.daily_call_ledger(B.flat_call_billing(self.call_billing))

    def sms_ledger(self) -> DataFrame:
        return B.daily_sms_ledger(B.flat_sms_billing(self.sms_billing))

    def typed_rollup(self) -> DataFrame:
        return typed_rollup(self.rollup_store)
