"""Hourly rollups of calls.

The rollup is built in two aggregation steps, as the cleaning rules are
expensive regular expressions while raw dimension values repeat heavily:

1. ``raw_hourly_rollup`` groups distinct calls by tenant, hour and the raw
   dimension text (partial aggregation happens map-side).
2. ``campaign_hourly_rollup`` cleans the keys once per raw group and sums
   groups whose cleaned keys now coincide (a small second shuffle).

``hourly_rollup`` drops the campaign to give the stored seven-part key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callscope.functions import rounding as R
from callscope.functions.cleaning import DEFAULT_VOCABULARY, Vocabulary
from callscope.operators.sessions import (
    flatten_sessions,
    with_call_fields,
    with_clean_dimensions,
)

RAW_KEYS = [
    "tenant", "event_date", "event_hour", "raw_state", "raw_region", "raw_language",
    "raw_use_case", "raw_campaign",
]
CAMPAIGN_KEYS = [
    "tenant", "event_date", "event_hour", "state", "region", "language", "use_case", "campaign",
]
ROLLUP_KEYS = ["tenant", "state", "use_case", "language", "region", "event_date", "event_hour"]
COUNTERS = ["total", "connected", "disposed", "duration_sec", "success", "failure", "other",
            "listen"]


def _count_if(cond) -> F.Column:
    return F.count_if(cond).cast("long")


def raw_hourly_rollup(docs: DataFrame, lenient: bool = False,
                      vocabulary: Vocabulary = DEFAULT_VOCABULARY) -> DataFrame:
    """Distinct calls grouped by tenant, hour and uncleaned dimension values."""
    calls = with_call_fields(flatten_sessions(docs), lenient, vocabulary)
    return raw_rollup_of_calls(raw_call_rows(calls))


def raw_call_columns(calls: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per-call raw group keys (those of ``by`` too) and counters (copies still present)."""
    return calls.select(
        *by, "session_id", "tenant", "event_date", "event_hour",
        F.coalesce("state", F.lit("")).alias("raw_state"),
        F.coalesce("region", F.lit("")).alias("raw_region"),
        F.coalesce(F.lower("language_detected"), F.lit("unknown")).alias("raw_language"),
        F.coalesce("campaign_flag", F.lit("UNKNOWN")).alias("raw_use_case"),
        F.coalesce("campaign_name", F.lit("UNKNOWN")).alias("raw_campaign"),
        "duration_sec", "connected", "outcome",
    )


def raw_call_rows(calls: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One row per distinct call with its raw group keys and per-call counters.

    Copies of a document are identical, so ``distinct`` over the call id and
    its derived values removes them. The distinct hashes on every column,
    ``session_id`` included, so it spreads evenly even when one tenant, hour
    or campaign holds a large share of all calls; the raw aggregation that
    follows combines map-side before its own (much smaller) shuffle.
    """
    return raw_call_columns(calls, by).distinct()


def raw_rollup_of_calls(calls: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Group one-row-per-call input on the raw keys (and ``by``) with the basic counters."""
    return calls.groupBy(*by, *RAW_KEYS).agg(
        F.count(F.lit(1)).alias("total"),
        F.sum(F.col("duration_sec").cast("long")).alias("duration_sec"),
        _count_if(F.col("connected")).alias("connected"),
        _count_if(F.col("outcome") != "none").alias("disposed"),
        _count_if(F.col("outcome") == "success").alias("success"),
        _count_if(F.col("outcome") == "failure").alias("failure"),
    )


def campaign_hourly_rollup(raw: DataFrame,
                           vocabulary: Vocabulary = DEFAULT_VOCABULARY) -> DataFrame:
    """Clean the raw group keys and sum groups that collide after cleaning."""
    cleaned = with_clean_dimensions(
        raw, vocabulary, state="raw_state", region="raw_region", language="raw_language",
        flag="raw_use_case", name="raw_campaign",
    )
    sums = cleaned.groupBy(*CAMPAIGN_KEYS).agg(
        *[F.sum(c).alias(c) for c in
          ("total", "connected", "disposed", "duration_sec", "success", "failure")]
    )
    return sums.withColumns({
        "other": F.greatest(F.col("disposed") - F.col("success") - F.col("failure"), F.lit(0)),
        "listen": F.col("success") + F.col("failure"),
    })


def hourly_rollup(campaign: DataFrame) -> DataFrame:
    """Drop the campaign and sum rows sharing the seven-part key."""
    return campaign.groupBy(*ROLLUP_KEYS).agg(*[F.sum(c).alias(c) for c in COUNTERS])


def hourly_rollup_from_raw(raw: DataFrame, vocabulary: Vocabulary = DEFAULT_VOCABULARY,
                           by: Sequence[str] = ()) -> DataFrame:
    """Raw groups -> stored hourly rollup in one aggregation on the cleaned key (and ``by``).

    Every call with a success or failure outcome is also disposed, so
    ``disposed >= success + failure`` holds in every group and ``other`` of
    the summed row equals the sum of the campaigns' ``other``; the campaign
    level can be skipped.
    """
    cleaned = with_clean_dimensions(
        raw, vocabulary, state="raw_state", region="raw_region", language="raw_language",
        flag="raw_use_case", name="raw_campaign",
    )
    sums = cleaned.groupBy(*by, *ROLLUP_KEYS).agg(
        *[F.sum(c).alias(c) for c in
          ("total", "connected", "disposed", "duration_sec", "success", "failure")]
    )
    return sums.withColumns({
        "other": F.greatest(F.col("disposed") - F.col("success") - F.col("failure"), F.lit(0)),
        "listen": F.col("success") + F.col("failure"),
    }).select(*by, *ROLLUP_KEYS, *COUNTERS)


def hourly_rollup_from_sessions(docs: DataFrame, lenient: bool = False,
                                vocabulary: Vocabulary = DEFAULT_VOCABULARY) -> DataFrame:
    """Session documents -> stored hourly rollup."""
    return hourly_rollup_from_raw(raw_hourly_rollup(docs, lenient, vocabulary), vocabulary)


def rollup_rates(rollup: DataFrame) -> DataFrame:
    """The six derived export columns; rates are percentages, uncapped."""
    listen = F.col("success") + F.col("failure")
    return rollup.withColumns({
        "connected_rate": R.pct(F.col("connected"), F.col("total"), 2),
        "duration_minutes": R.ratio(F.col("duration_sec"), F.lit(60), 4, fractional=True),
        "duration_hours": R.ratio(F.col("duration_sec"), F.lit(3600), 4, fractional=True),
        "success_rate": R.pct(listen, F.col("connected"), 2),
        "efficiency_rate": R.pct(F.col("disposed"), F.col("connected"), 2),
        "listen_rate": R.pct(listen, F.col("connected"), 6),
    })


def conservation_check(docs: DataFrame, rollup: DataFrame) -> DataFrame:
    """Per tenant: distinct calls vs. summed rollup totals, and inconsistent rows."""
    sessions = docs.select("tenant", "session_id").distinct().groupBy("tenant").agg(
        F.count(F.lit(1)).alias("sessions")
    )
    bad = (F.col("disposed") != F.col("success") + F.col("failure") + F.col("other")) | (
        F.col("listen") != F.col("success") + F.col("failure")
    )
    sums = rollup.groupBy("tenant").agg(
        F.sum("total").alias("rollup_total"), _count_if(bad).alias("bad_rows")
    )
    return (
        sessions.join(sums, "tenant", "left")
        .select(
            "tenant", "sessions",
            F.coalesce("rollup_total", F.lit(0)).cast("long").alias("rollup_total"),
            F.coalesce("bad_rows", F.lit(0)).cast("long").alias("bad_rows"),
        )
        .withColumn("ok", (F.col("sessions") == F.col("rollup_total")) & (F.col("bad_rows") == 0))
    )
