"""Per-call operators: flatten exported session documents and derive typed fields.

Exported documents can arrive more than once; copies share their
``session_id`` and are identical, so every operator here reads each call
once. Deduplication is a hash aggregation on the narrow projected columns
(``distinct``), placed after column pruning so only the needed leaves are
shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callscope.functions import cleaning as C
from callscope.functions import timeparse as T
from callscope.functions.cleaning import DEFAULT_VOCABULARY, Vocabulary
from callscope.functions.text import utrim

# Flat names of the twelve nested leaves the jobs use.
LEAVES = {
    "start_time": "call_info.StartTime",
    "duration": "call_info.Duration",
    "answer_time": "call_info.AnswerTime",
    "call_status": "call_info.CallStatus",
    "disposition_code": "model_data.disposition_code",
    "language_detected": "model_data.language_detected",
    "state": "user_info.row.STATE",
    "region": "user_info.row.REGION",
    "campaign_name": "user_info.row.CAMPAIGN_NAME",
    "campaign_flag": "user_info.row.CAMPAIGN_FLAG",
}

FLAT_COLUMNS = ["session_id", "tenant", "execution_id", "created_at", *LEAVES]


def flatten_sessions(docs: DataFrame) -> DataFrame:
    """Nested session documents -> one flat row per document (copies kept).

    A missing sub-document yields null leaves. Selecting nested leaves lets
    the Parquet reader prune every other field.
    """
    return docs.select(
        "session_id", "tenant", "execution_id", "created_at",
        *[F.col(path).alias(name) for name, path in LEAVES.items()],
    )


def scan_sessions(docs: DataFrame) -> DataFrame:
    """One flat row per distinct ``session_id``, values unchanged.

    Rows are dealt out by call before copies are removed. Few calls have copies,
    so removing them in each file first would only hold whole files in memory.
    """
    return flatten_sessions(docs).repartition("session_id").distinct()


def event_ts(lenient: bool = False) -> Column:
    return T.event_time(F.col("start_time"), F.col("created_at"), lenient)


def with_call_fields(flat: DataFrame, lenient: bool = False,
                     vocabulary: Vocabulary = DEFAULT_VOCABULARY) -> DataFrame:
    """Add typed per-call fields: times, buckets, duration, connected, outcome.

    In lenient mode the start time, status, answer time and code are trimmed,
    ``T``-separated start times parse, and calls without a usable write time
    are left out.
    """
    out = flat.withColumns({
        "created_ts": T.parse_created_at(F.col("created_at")),
        "event_ts": event_ts(lenient),
    })
    if lenient:
        out = out.where(F.col("created_ts").isNotNull())
    return out.withColumns({
        "event_date": F.to_date("event_ts"),
        "event_hour": F.hour("event_ts"),
        "duration_sec": C.duration_seconds(F.col("duration")),
        "connected": C.connected(F.col("answer_time"), F.col("call_status"), lenient),
        "outcome": C.outcome(F.col("disposition_code"), lenient, vocabulary),
    })


def with_clean_dimensions(df: DataFrame, vocabulary: Vocabulary = DEFAULT_VOCABULARY,
                          state: str = "state", region: str = "region",
                          language: str = "language_detected",
                          flag: str = "campaign_flag", name: str = "campaign_name",
                          infer_geo: bool = True) -> DataFrame:
    """Replace raw dimension columns by cleaned ones.

    Produces ``language``, ``state``, ``region``, ``use_case`` and
    ``campaign``; with ``infer_geo`` an UNKNOWN state or region is filled
    from the language.
    """
    lang = C.clean_language(F.col(language), vocabulary)
    st = C.clean_state(F.col(state), vocabulary)
    rg = C.clean_region(F.col(region), vocabulary)
    out = df.withColumns({
        "_language": lang,
        "_state": st,
        "_region": rg,
        "_use_case": C.clean_use_case(F.col(flag), vocabulary),
        "_campaign": C.clean_campaign(F.col(name)),
    })
    if infer_geo:
        out = out.withColumns({
            "_state": C.state_from_language(F.col("_state"), F.col("_language"), vocabulary),
            "_region": C.region_from_language(F.col("_region"), F.col("_language"), vocabulary),
        })
    drop = {state, region, language, flag, name}
    return out.drop(*drop).withColumnsRenamed({
        "_language": "language", "_state": "state", "_region": "region",
        "_use_case": "use_case", "_campaign": "campaign",
    })


CLEAN_COLUMNS = [
    "session_id", "tenant", "execution_id", "created_ts", "event_ts", "event_date",
    "event_hour", "duration_sec", "connected", "outcome", "language", "state", "region",
    "use_case", "campaign",
]


def clean_sessions(docs: DataFrame, lenient: bool = False,
                   vocabulary: Vocabulary = DEFAULT_VOCABULARY) -> DataFrame:
    """One cleaned, typed row per distinct call with every derived field.

    Lenient mode also trims the campaign name.
    """
    calls = with_call_fields(flatten_sessions(docs), lenient, vocabulary)
    calls = with_clean_dimensions(calls, vocabulary)
    if lenient:
        calls = calls.withColumn("campaign", utrim(F.col("campaign")))
    return calls.select(*CLEAN_COLUMNS).distinct()


def write_clean_sessions(clean: DataFrame, path: str) -> None:
    """Write the cleaned call table partitioned by tenant and event date.

    The ``rebalance`` hint lets adaptive execution size the write tasks from
    runtime statistics: small (tenant, date) groups are coalesced into one
    file, and a large group (a tenant holding a big share of all calls) is
    split across several tasks instead of landing in one.
    """
    (clean.hint("rebalance", "tenant", "event_date")
     .write.mode("overwrite").partitionBy("tenant", "event_date").parquet(path))


def execution_results(docs: DataFrame, executions: DataFrame, late_hours: int = 72) -> DataFrame:
    """What became of each batch of calls, one row per (tenant, execution_id).

    Calls without an execution form one row per tenant. Calls written more than
    ``late_hours`` after their execution was created are late. Executions without
    calls have zeros. Each call counts once, however often it was delivered.
    """
    pair = ["tenant", "execution_id"]
    own_time = F.coalesce(T.parse_start_time(F.col("start_time")), T.parse_created_at_wall(F.col("created_at")))
    calls = with_call_fields(flatten_sessions(docs)).select(
        "session_id", *pair, "created_ts", own_time.alias("called_at"), "duration_sec", "connected", "outcome").distinct()
    known = executions.select(*pair, "name", "created_at")
    late = F.col("created_ts") > F.col("created_at") + F.make_dt_interval(F.lit(0), F.lit(late_hours))
    counts = {"calls": F.count("*"), "connected": F.count_if("connected"), "success": F.count_if(F.col("outcome") == "success"),
              "failure": F.count_if(F.col("outcome") == "failure"), "duration_sec": F.sum(F.col("duration_sec").cast("long")),
              "late_calls": F.count_if(late)}
    found = calls.join(known.select(*pair, "created_at"), pair, "left").groupBy(*pair).agg(
        *[count.alias(name) for name, count in counts.items()],
        F.min("called_at").alias("first_call"), F.max("called_at").alias("last_call"))
    return found.join(known, pair, "full").select(
        *pair, "name", "created_at", *[F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in counts],
        "first_call", "last_call")
