"""Incremental processing: which calls a run takes, how results merge, what state moves.

The hourly job processes, per tenant, exactly one of: every call (first run),
the calls of new executions, or calls written late since the last run. The
nightly billing job replaces the recent tail of the daily ledger with
freshly summed documents. All choices are made per tenant with joins against
small per-tenant tables, never with a driver-side loop over tenants.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callscope.functions import timeparse as T
from callscope.functions.vocab import SYSTEM_TENANTS
from callscope.operators import billing as B
from callscope.operators.rollup import COUNTERS

LOOKBACK_HOURS = 72
DONE_KEEP = 5000
REFRESH_DAYS = 3

ROLLUP_TEXT_KEYS = ["company_name", "state", "use_case", "language", "region", "date_text",
                    "hour_text"]


def instant_lit(value: _dt.datetime | str) -> Column:
    """A UTC instant literal from an aware datetime or ISO text (``Z`` assumed)."""
    if isinstance(value, str):
        value = _dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=_dt.timezone.utc)
    value = value.astimezone(_dt.timezone.utc)
    return F.make_timestamp(
        F.lit(value.year), F.lit(value.month), F.lit(value.day), F.lit(value.hour),
        F.lit(value.minute), F.lit(value.second + value.microsecond / 1e6).cast("decimal(8,6)"),
        F.lit("UTC"),
    )


# ------------------------------------------------------------------ tenants

def select_tenants(discovered: DataFrame, include: list[str] | None = None,
                   exclude: list[str] | None = None) -> DataFrame:
    """Tenants a run covers: the include list if given, else discovered minus excluded."""
    spark = discovered.sparkSession
    if include:
        return spark.createDataFrame([(t,) for t in dict.fromkeys(include)], "tenant string")
    dropped = list(dict.fromkeys([*(exclude or []), *SYSTEM_TENANTS]))
    return discovered.select("tenant").distinct().where(~F.col("tenant").isin(*dropped))


def active_tenants(candidates: DataFrame, include: list[str] | None = None,
                   exclude: list[str] | None = None) -> DataFrame:
    """Candidate tenants (with sessions or state) that a run covers, by the same lists.

    Unlike ``select_tenants``, an included tenant with neither sessions nor
    state is not added.
    """
    t = candidates.select("tenant").distinct()
    if include:
        return t.where(F.col("tenant").isin(*dict.fromkeys(include)))
    dropped = list(dict.fromkeys([*(exclude or []), *SYSTEM_TENANTS]))
    return t.where(~F.col("tenant").isin(*dropped))


# --------------------------------------------------------------- executions

def new_executions(executions: DataFrame, run_state: DataFrame, done: DataFrame,
                   as_of: Column, lookback_hours: int = LOOKBACK_HOURS) -> DataFrame:
    """Per tenant: all executions on a first run, else recent ones not yet done."""
    state = run_state.select("tenant", F.lit(True).alias("_has_state")).distinct()
    ex = executions.select("tenant", "execution_id", "created_at").join(state, "tenant", "left")
    first = ex.where(F.col("_has_state").isNull()).select("tenant", "execution_id")
    cutoff = as_of - F.make_dt_interval(F.lit(0), F.lit(lookback_hours))
    recent = ex.where(F.col("_has_state") & (F.col("created_at") > cutoff)).select(
        "tenant", "execution_id"
    ).join(done.select("tenant", "execution_id"), ["tenant", "execution_id"], "left_anti")
    return first.unionByName(recent).distinct()


def sessions_of_executions(calls: DataFrame, chosen: DataFrame) -> DataFrame:
    """Calls whose (tenant, execution_id) is a chosen pair, whatever their write time."""
    return calls.join(chosen.select("tenant", "execution_id").distinct(),
                      ["tenant", "execution_id"], "left_semi")


def tenant_branches(tenants: DataFrame, run_state: DataFrame, chosen: DataFrame) -> DataFrame:
    """Per covered tenant: ``full``, ``executions`` or ``late``, with its last run time."""
    state = run_state.groupBy("tenant").agg(F.max("last_time").alias("last_time"))
    with_new = chosen.select("tenant").distinct().withColumn("_new", F.lit(True))
    t = tenants.select("tenant").distinct().join(state, "tenant", "left").join(
        with_new, "tenant", "left"
    )
    branch = (
        F.when(F.col("last_time").isNull(), F.lit("full"))
        .when(F.col("_new"), F.lit("executions"))
        .otherwise(F.lit("late"))
    )
    return t.select("tenant", branch.alias("branch"), "last_time")


def select_incremental_sessions(calls: DataFrame, branches: DataFrame, chosen: DataFrame,
                                as_of: Column) -> DataFrame:
    """Calls (one row per document, columns kept) that the run processes, with ``branch``.

    ``calls`` must carry ``tenant``, ``execution_id`` and ``created_at``.
    """
    pairs = chosen.select("tenant", "execution_id", F.lit(True).alias("_chosen")).distinct()
    c = calls.join(branches, "tenant", "inner").join(pairs, ["tenant", "execution_id"], "left")
    # Parsed only for tenants on the late branch (the others never need it).
    created = F.when(F.col("branch") == "late", T.parse_created_at(F.col("created_at")))
    keep = (
        (F.col("branch") == "full")
        | ((F.col("branch") == "executions") & F.coalesce(F.col("_chosen"), F.lit(False)))
        | ((F.col("branch") == "late") & (created > F.col("last_time")) & (created <= as_of))
    )
    return c.where(F.coalesce(keep, F.lit(False))).drop("_chosen", "last_time")


# ------------------------------------------------------------------- rollup

def delta_as_text(rollup: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Hourly rollup rows keyed by the stored text key (tenant, labels) and by ``by``."""
    return rollup.select(
        *by, F.col("tenant").alias("company_name"), "state", "use_case", "language", "region",
        T.date_label(F.col("event_date")).alias("date_text"),
        T.hour_label(F.col("event_hour")).alias("hour_text"),
        *[F.col(c) for c in COUNTERS],
    )


def stored_as_counters(typed: DataFrame) -> DataFrame:
    """Typed stored rows with ``listen`` = success + failure, text keys as stored."""
    return typed.select(
        *ROLLUP_TEXT_KEYS, "total", "connected", "disposed", "duration_sec", "success", "failure",
        "other", (F.col("success") + F.col("failure")).alias("listen"),
    )


def summed_rollup(rows: DataFrame) -> DataFrame:
    """One row per seven-part text key, each counter the sum over its rows."""
    # A duration beyond any decimal is no duration and counts as 0.
    exact = F.coalesce(F.col("duration_sec").try_cast("decimal(38,6)"), F.lit(0))
    g = rows.withColumn("duration_sec", exact).groupBy(*ROLLUP_TEXT_KEYS).agg(*[F.sum(c).alias(c) for c in COUNTERS])
    return g.select(
        *ROLLUP_TEXT_KEYS,
        *[(F.col(c).cast("double") if c == "duration_sec" else F.col(c).cast("long")).alias(c)
          for c in COUNTERS],
    )


def merge_rollups(stored: DataFrame, delta: DataFrame) -> DataFrame:
    """Sum stored and delta rows per seven-part text key (duplicates summed)."""
    cols = [*ROLLUP_TEXT_KEYS, *COUNTERS]
    exact = F.col("duration_sec").cast("double")
    return summed_rollup(stored.select(*cols).withColumn("duration_sec", exact).unionByName(
        delta.select(*cols).withColumn("duration_sec", exact)))


def kept_stored_rows(stored: DataFrame, branches: DataFrame) -> DataFrame:
    """Stored rows that survive a run.

    Rows of tenants on their first run (``full``) are replaced; when no
    covered tenant has state, every stored row is dropped.
    """
    full = branches.where(F.col("branch") == "full").select(
        F.col("tenant").alias("company_name"), F.lit(True).alias("_replaced")
    )
    any_state = branches.agg(
        F.coalesce(F.max(F.col("branch") != "full"), F.lit(False)).alias("_any_state")
    )
    # ``any_state`` is a single-row global aggregate.
    return (
        stored.join(full, "company_name", "left")
        .join(F.broadcast(any_state), how="inner", on=F.lit(True))
        .where(F.col("_any_state") & F.col("_replaced").isNull())
        .drop("_replaced", "_any_state")
    )


def upsert_rollup(stored: DataFrame, delta_text: DataFrame, branches: DataFrame) -> DataFrame:
    """Add a run's delta into the surviving stored rows, summing per text key."""
    return merge_rollups(kept_stored_rows(stored, branches), delta_text)


# -------------------------------------------------------------------- state

def top_n_per_tenant(df: DataFrame, n: int, order: list[Column], salt_buckets: int = 16,
                     salt_col: str = "execution_id") -> DataFrame:
    """Newest ``n`` rows per tenant in two window passes.

    The first pass keeps ``n`` per (tenant, hash bucket), so no single task
    ever sorts more than ``salt_buckets * n`` rows of one tenant.
    """
    bucket = F.pmod(F.xxhash64(salt_col), F.lit(salt_buckets))
    w1 = Window.partitionBy("tenant", "_b").orderBy(*order)
    w2 = Window.partitionBy("tenant").orderBy(*order)
    first = df.withColumn("_b", bucket).withColumn("_rn", F.row_number().over(w1)).where(
        F.col("_rn") <= n
    ).drop("_rn", "_b")
    return first.withColumn("_rn", F.row_number().over(w2)).where(F.col("_rn") <= n).drop("_rn")


def advance_done(done: DataFrame, processed: DataFrame, as_of: Column, keep: int = DONE_KEEP,
                 still_open: DataFrame | None = None) -> DataFrame:
    """New done set: old pairs (earliest done_at) plus newly processed ones, newest kept.

    Beyond the ``keep`` newest pairs of a tenant, those in ``still_open`` stay
    as well: executions young enough for a later run to choose them again.
    """
    old = done.groupBy("tenant", "execution_id").agg(F.min("done_at").alias("done_at"))
    new = processed.select("tenant", "execution_id").distinct().join(
        old.select("tenant", "execution_id"), ["tenant", "execution_id"], "left_anti"
    ).withColumn("done_at", as_of)
    merged = old.unionByName(new)
    newest = top_n_per_tenant(merged, keep, [F.col("done_at").desc(), F.col("execution_id").desc()])
    if still_open is None:
        return newest
    pair = ["tenant", "execution_id"]
    older = merged.join(still_open.select(*pair), pair, "left_semi").join(newest.select(*pair), pair, "left_anti")
    return newest.unionByName(older)


def advance_run_state(run_state: DataFrame, active_tenants: DataFrame, as_of: Column) -> DataFrame:
    """``last_time`` = as_of for every tenant that had state or had calls this run."""
    t = run_state.select("tenant").unionByName(active_tenants.select("tenant")).distinct()
    return t.withColumn("last_time", as_of)


# ------------------------------------------------------------------- ledger

def ledger_cutoffs(snapshot: DataFrame, ref_date: Column | None, days: int = REFRESH_DAYS,
                   pairs: DataFrame | None = None) -> DataFrame:
    """Per (tenant, channel): the high-water mark (clamped to ``ref_date``) minus ``days``."""
    hwm = B.ledger_high_water_mark(snapshot)
    if pairs is not None:
        hwm = pairs.select("tenant", "channel").distinct().join(hwm, ["tenant", "channel"], "left")
    mark = F.col("last_active_date")
    if ref_date is not None:
        # least() skips nulls; a pair without a mark must keep a null cutoff.
        mark = F.when(mark.isNotNull(), F.least(mark, ref_date))
    return hwm.select("tenant", "channel", F.col("last_active_date").alias("mark_before"),
                      F.date_sub(mark, days).alias("since"))


def raw_billing_docs(call_flat: DataFrame, sms_flat: DataFrame) -> DataFrame:
    """Both channels' documents with the raw date parts and their measures."""
    call = call_flat.select(
        "doc_id", "tenant", F.lit(B.CALL).alias("channel"), "year", "month", "day",
        "total_calls", "total_cost", "total_duration_seconds",
        F.lit(None).cast("double").alias("total_production_cost"),
        F.lit(None).cast("long").alias("total_sms_count"),
        F.lit(None).cast("long").alias("total_sms_units"),
    )
    sms = sms_flat.select(
        "doc_id", "tenant", F.lit(B.SMS).alias("channel"), "year", "month", "day",
        F.lit(None).cast("long").alias("total_calls"), "total_cost",
        F.lit(None).cast("long").alias("total_duration_seconds"),
        "total_production_cost", "total_sms_count", "total_sms_units",
    )
    return call.unionByName(sms)


def docs_after_cutoff(docs: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Documents strictly after their pair's cutoff (all of them when it has none)."""
    j = docs.join(cutoffs.select("tenant", "channel", "since"), ["tenant", "channel"], "left")
    return j.where(B.after_parts(F.col("year"), F.col("month"), F.col("day"), F.col("since")))


def fresh_ledger(fetched: DataFrame) -> DataFrame:
    """Ledger rows of both channels summed from fetched documents."""
    call = B.daily_call_ledger(fetched.where(F.col("channel") == B.CALL))
    sms = B.daily_sms_ledger(fetched.where(F.col("channel") == B.SMS))
    return B.long_ledger(call, sms)


def guard_empty_refresh(snapshot: DataFrame, fetched: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Per stored pair: documents fetched, and whether the old tail is restored."""
    pairs = snapshot.select("tenant", "channel").distinct()
    counts = fetched.groupBy("tenant", "channel").agg(
        F.count_distinct("doc_id").alias("fetched")
    )
    tail = snapshot.join(cutoffs.select("tenant", "channel", "since"), ["tenant", "channel"],
                         "left").where(F.col("date") > F.col("since"))
    tail_pairs = tail.select("tenant", "channel").distinct().withColumn("_tail", F.lit(True))
    out = pairs.join(counts, ["tenant", "channel"], "left").join(
        tail_pairs, ["tenant", "channel"], "left"
    )
    fetched_n = F.coalesce(F.col("fetched"), F.lit(0)).cast("long")
    return out.select(
        "tenant", "channel", fetched_n.alias("fetched"),
        ((fetched_n == 0) & F.coalesce(F.col("_tail"), F.lit(False))).alias("restored"),
    )


def refresh_ledger_tail(snapshot: DataFrame, fetched: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Replace each pair's days after its cutoff with freshly summed documents.

    A pair that fetched no documents keeps all its stored rows.
    """
    cols = B.LEDGER_COLUMNS
    fetched_pairs = fetched.select("tenant", "channel").distinct().withColumn(
        "_fetched", F.lit(True)
    )
    stored = snapshot.select(*cols).withColumn("cost", F.col("cost").cast(B.MONEY)).join(
        cutoffs.select("tenant", "channel", "since"), ["tenant", "channel"], "left"
    ).join(fetched_pairs, ["tenant", "channel"], "left")
    kept = stored.where(
        F.col("_fetched").isNull()
        | (F.col("since").isNotNull() & (F.col("date") <= F.col("since")))
    ).select(*cols)
    return kept.unionByName(fresh_ledger(fetched).select(*cols))


def billing_run_status(tenants: DataFrame, cutoffs: DataFrame, fetched: DataFrame,
                       refreshed: DataFrame, run_at: Column) -> DataFrame:
    """Per configured tenant: run time, latest dates and stored day counts."""
    newest = B.with_doc_date(fetched).groupBy("tenant", "channel").agg(
        F.max("date").alias("_newest")
    )
    last = cutoffs.select("tenant", "channel", "mark_before").join(
        newest, ["tenant", "channel"], "full"
    ).select("tenant", "channel", F.greatest("_newest", "mark_before").alias("last_date"))
    per = last.groupBy("tenant").agg(
        F.max(F.when(F.col("channel") == B.CALL, F.col("last_date"))).alias("call_last_date"),
        F.max(F.when(F.col("channel") == B.SMS, F.col("last_date"))).alias("sms_last_date"),
    )
    days = refreshed.groupBy("tenant").agg(
        F.count_if(F.col("channel") == B.CALL).cast("long").alias("call_days_cached"),
        F.count_if(F.col("channel") == B.SMS).cast("long").alias("sms_days_cached"),
    )
    return tenants.select("tenant").distinct().join(days, "tenant", "left").join(
        per, "tenant", "left"
    ).select(
        "tenant", run_at.alias("last_run"),
        F.coalesce("call_days_cached", F.lit(0)).cast("long").alias("call_days_cached"),
        F.coalesce("sms_days_cached", F.lit(0)).cast("long").alias("sms_days_cached"),
        "call_last_date", "sms_last_date",
    )


__all__ = [
    "instant_lit", "select_tenants", "new_executions", "sessions_of_executions",
    "tenant_branches", "select_incremental_sessions", "delta_as_text", "stored_as_counters",
    "merge_rollups", "upsert_rollup", "top_n_per_tenant", "advance_done", "advance_run_state",
    "ledger_cutoffs", "raw_billing_docs", "docs_after_cutoff", "fresh_ledger",
    "guard_empty_refresh", "refresh_ledger_tail", "billing_run_status",
]
