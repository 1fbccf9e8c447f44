"""Explicit schemas of the exported documents and stored tables.

Reading with a declared schema (never inference) keeps column types stable
across exports, lets Parquet prune nested leaves, and makes a streaming
source possible.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _s(*fields: tuple) -> StructType:
    return StructType([StructField(name, typ, True) for name, typ in fields])


CALL_INFO = _s(
    ("StartTime", StringType()), ("Duration", StringType()),
    ("AnswerTime", StringType()), ("CallStatus", StringType()),
)
MODEL_DATA = _s(("disposition_code", StringType()), ("language_detected", StringType()))
USER_ROW = _s(
    ("STATE", StringType()), ("REGION", StringType()),
    ("CAMPAIGN_NAME", StringType()), ("CAMPAIGN_FLAG", StringType()),
)

CALL_SESSIONS = _s(
    ("session_id", StringType()),
    ("tenant", StringType()),
    ("execution_id", StringType()),
    ("created_at", StringType()),
    ("call_info", CALL_INFO),
    ("model_data", MODEL_DATA),
    ("user_info", _s(("row", USER_ROW))),
)

EXECUTIONS = _s(
    ("execution_id", StringType()), ("tenant", StringType()),
    ("created_at", TimestampType()), ("name", StringType()),
)

DONE_EXECUTIONS = _s(
    ("tenant", StringType()), ("execution_id", StringType()), ("done_at", TimestampType()),
)

RUN_STATE = _s(("tenant", StringType()), ("last_time", TimestampType()))

RUN_HISTORY = _s(("tenant", StringType()), ("run_at", TimestampType()))

CALL_BILLING = _s(
    ("doc_id", StringType()), ("tenant", StringType()),
    ("year", IntegerType()), ("month", IntegerType()), ("day", IntegerType()),
    ("stats", _s(
        ("total_calls", LongType()), ("total_cost", DoubleType()),
        ("total_duration_seconds", LongType()),
    )),
)

SMS_BILLING = _s(
    ("doc_id", StringType()), ("tenant", StringType()),
    ("year", IntegerType()), ("month", IntegerType()), ("day", IntegerType()),
    ("total_cost", DoubleType()), ("total_production_cost", DoubleType()),
    ("summary", _s(("total_sms_count", LongType()), ("total_sms_units", LongType()))),
)

LEDGER = _s(
    ("tenant", StringType()), ("channel", StringType()), ("date", DateType()),
    ("cost", DecimalType(18, 4)),
    ("calls", LongType()), ("duration_sec", LongType()),
    ("sms_count", LongType()), ("sms_units", LongType()),
)

ROLLUP_TEXT = _s(*[
    (name, StringType()) for name in (
        "company_name", "state", "use_case", "language", "region", "date_text", "hour_text",
        "total_calls", "connected_calls", "total_duration_seconds", "positive_disposition",
        "negative_disposition", "other_disposition", "disposed_calls",
    )
])

TENANTS = _s(("tenant", StringType()), ("name", StringType()), ("ordinal", IntegerType()))

FLOORS = _s(
    ("tenant", StringType()), ("period", StringType()), ("period_start", DateType()),
    ("calls", LongType()), ("cost", DecimalType(18, 4)), ("duration_sec", LongType()),
)

LEDGER_JSON = _s(("tenant", StringType()), ("body", StringType()))

TABLE_SCHEMAS = {
    "call_sessions": CALL_SESSIONS,
    "executions": EXECUTIONS,
    "done_executions": DONE_EXECUTIONS,
    "run_state": RUN_STATE,
    "run_history": RUN_HISTORY,
    "call_billing": CALL_BILLING,
    "sms_billing": SMS_BILLING,
    "ledger_snapshot": LEDGER,
    "ledger_json": LEDGER_JSON,
    "rollup_store": ROLLUP_TEXT,
    "tenants": TENANTS,
    "floors": FLOORS,
}
