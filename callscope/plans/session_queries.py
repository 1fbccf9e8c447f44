"""Queries over call sessions: per-call fields, cleaning, rollups and checks.

Each function takes a Spark session and the folder holding the tables, and
returns a DataFrame with one row per distinct call (or per rollup key).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callscope.functions import cleaning as C
from callscope.functions import timeparse as T
from callscope.operators import incremental as I
from callscope.operators import rollup as RU
from callscope.operators import sessions as S
from callscope.plans.common import Tables
from callscope.runtime import join_path, new_work_dir
from callscope.sources.schemas import CALL_SESSIONS


def scan_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exported session documents, flattened to the twelve used leaves, once per call."""
    docs = spark.read.schema(CALL_SESSIONS).parquet(join_path(base_dir, "call_sessions.parquet"))
    return S.scan_sessions(docs)


def _per_call(spark: SparkSession, base_dir: str, **cols) -> DataFrame:
    flat = Tables(spark, base_dir).flat_sessions()
    return flat.select("session_id", *[c.alias(n) for n, c in cols.items()]).distinct()


def session_created_at(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each call's exported write time parsed to a UTC instant."""
    return _per_call(spark, base_dir, created_ts=T.parse_created_at(F.col("created_at")))


def session_event_time(spark: SparkSession, base_dir: str, lenient: bool = False) -> DataFrame:
    """Each call's start wall clock with the write-time and fixed fallbacks."""
    flat = Tables(spark, base_dir).flat_sessions()
    if lenient:
        flat = flat.where(T.parse_created_at(F.col("created_at")).isNotNull())
    return flat.select("session_id", S.event_ts(lenient).alias("event_ts")).distinct()


def session_time_buckets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each call's date, hour and dashboard labels."""
    ts = S.event_ts()
    return _per_call(
        spark, base_dir,
        event_date=F.to_date(ts), event_hour=F.hour(ts),
        date_label=T.date_label(F.to_date(ts)), hour_label=T.hour_label(F.hour(ts)),
    )


def session_duration(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each call's duration in whole seconds (0 when unusable)."""
    return _per_call(spark, base_dir, duration_sec=C.duration_seconds(F.col("duration")))


def session_connected(spark: SparkSession, base_dir: str, lenient: bool = False) -> DataFrame:
    """Whether each call was answered and completed."""
    return _per_call(spark, base_dir, connected=C.connected(
        F.col("answer_time"), F.col("call_status"), lenient))


def session_outcome(spark: SparkSession, base_dir: str, lenient: bool = False) -> DataFrame:
    """Each call's outcome class from its disposition code."""
    return _per_call(spark, base_dir, outcome=C.outcome(F.col("disposition_code"), lenient))


def clean_language(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each call's canonical language."""
    return _per_call(spark, base_dir, language=C.clean_language(F.col("language_detected")))


def clean_region(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each call's canonical region."""
    return _per_call(spark, base_dir, region=C.clean_region(F.col("region")))


def clean_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each call's canonical state."""
    return _per_call(spark, base_dir, state=C.clean_state(F.col("state")))


def clean_use_case(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each call's canonical use case and campaign name."""
    return _per_call(spark, base_dir, use_case=C.clean_use_case(F.col("campaign_flag")),
                     campaign=C.clean_campaign(F.col("campaign_name")))


def infer_geo_from_language(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each call's state and region, unknown ones filled from the language."""
    lang = C.clean_language(F.col("language_detected"))
    return _per_call(
        spark, base_dir,
        state=C.state_from_language(C.clean_state(F.col("state")), lang),
        region=C.region_from_language(C.clean_region(F.col("region")), lang),
    )


def clean_sessions(spark: SparkSession, base_dir: str, lenient: bool = False,
                   out_dir: str | None = None) -> DataFrame:
    """The cleaned call table, written partitioned by tenant and date, read back."""
    clean = S.clean_sessions(Tables(spark, base_dir).call_sessions, lenient)
    out = out_dir or join_path(new_work_dir(spark, "clean-sessions"), "calls")
    S.write_clean_sessions(clean, out)
    schema = clean.schema
    return spark.read.schema(schema).parquet(out).select(*S.CLEAN_COLUMNS)


def clean_sessions_lenient(spark: SparkSession, base_dir: str) -> DataFrame:
    """The cleaned call table under the looser parsing rules."""
    return clean_sessions(spark, base_dir, lenient=True)


def raw_hourly_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Calls per tenant, hour and raw dimension text, with the basic counters."""
    return RU.raw_hourly_rollup(Tables(spark, base_dir).call_sessions)


def campaign_hourly_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly campaign rollup on cleaned dimensions."""
    return RU.campaign_hourly_rollup(RU.raw_hourly_rollup(Tables(spark, base_dir).call_sessions))


def hourly_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """The hourly rollup on the seven-part key."""
    return RU.hourly_rollup_from_sessions(Tables(spark, base_dir).call_sessions)


def hourly_rollup_lenient(spark: SparkSession, base_dir: str) -> DataFrame:
    """The hourly rollup under the looser parsing rules.

    Start times may use ``T`` and unpadded fields, status, answer time and
    disposition code are trimmed, and calls without a usable write time are
    left out.
    """
    return RU.hourly_rollup_from_sessions(Tables(spark, base_dir).call_sessions, lenient=True)


def rollup_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly rollup rows with the six derived export columns."""
    rates = RU.rollup_rates(RU.hourly_rollup_from_sessions(Tables(spark, base_dir).call_sessions))
    return rates.select(*RU.ROLLUP_KEYS, "connected_rate", "duration_minutes", "duration_hours",
                        "success_rate", "efficiency_rate", "listen_rate")


def rollup_conservation_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per tenant: every distinct call counted once and outcome counters consistent."""
    docs = Tables(spark, base_dir).call_sessions
    return RU.conservation_check(docs, RU.hourly_rollup_from_sessions(docs))


def select_tenants(spark: SparkSession, base_dir: str, include: list[str] | None = None,
                   exclude: list[str] | None = None) -> DataFrame:
    """Tenants a run covers."""
    return I.select_tenants(Tables(spark, base_dir).call_sessions, include, exclude)


def execution_results(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each batch of calls: how many it placed, how they ended, when they ran and how many came late."""
    t = Tables(spark, base_dir)
    return S.execution_results(t.call_sessions, t.executions)
