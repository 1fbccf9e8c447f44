"""Laws of the incremental jobs and streams: replays, restarts, stream equals batch."""

import datetime as dt
import os
import shutil
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from callscope.operators import billing as B
from callscope.operators import dashboard as D
from callscope.operators import incremental as I
from callscope.operators import rollup as RU
from callscope.plans import jobs
from callscope.plans.common import Tables
from compare import differences
from callscope.streaming import executions_stream, ledger_stream, rollup_stream

UTC = dt.timezone.utc


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def rows(df):
    return [tuple(r) for r in df.collect()]


def split_copy(src_dir, name, parts, dst_dir):
    """Write table ``name`` as several files in a folder, repeating a few rows across files."""
    table = pq.read_table(os.path.join(src_dir, f"{name}.parquet"))
    os.makedirs(os.path.join(dst_dir, f"{name}.parquet"))
    n = table.num_rows
    step = (n + parts - 1) // parts
    for i in range(parts):
        chunk = table.slice(i * step, step)
        if i > 0:
            # The first rows delivered again in a later file: copies of documents.
            chunk = pa.concat_tables([chunk, table.slice(0, 5)])
        pq.write_table(chunk, os.path.join(dst_dir, f"{name}.parquet", f"part-{i}.parquet"))


def test_stream_rollup_equals_batch_and_survives_restart(spark, small):
    src = tempfile.mkdtemp(prefix="stream-src-")
    split_copy(small, "call_sessions", 3, src)
    root = tempfile.mkdtemp(prefix="stream-root-")
    q = rollup_stream.start_hourly_rollup_stream(spark, src, root, max_files_per_trigger=1)
    q.awaitTermination()
    first = rows(rollup_stream.read_hourly_rollup(spark, root))
    batch = rows(RU.hourly_rollup_from_sessions(Tables(spark, small).call_sessions))
    assert differences(first, batch) == []
    # A restart on the same checkpoint finds nothing new and counts nothing twice.
    q = rollup_stream.start_hourly_rollup_stream(spark, src, root, max_files_per_trigger=1)
    q.awaitTermination()
    assert differences(rows(rollup_stream.read_hourly_rollup(spark, root)), batch) == []


def test_stream_ledger_equals_batch(spark, small):
    src = tempfile.mkdtemp(prefix="ledger-src-")
    split_copy(small, "call_billing", 2, src)
    split_copy(small, "sms_billing", 2, src)
    root = tempfile.mkdtemp(prefix="ledger-root-")
    got = rows(ledger_stream.run_daily_ledger_stream(spark, src, root))
    t = Tables(spark, small)
    want = rows(B.ledger_as_output(B.long_ledger(t.call_ledger(), t.sms_ledger())).select(
        "tenant", "channel", "date", "calls", "cost", "duration_sec", "sms_count", "sms_units"))
    assert differences(got, want) == []
    # Undated documents are set aside, not dropped silently.
    docs = I.raw_billing_docs(t.call_docs(), t.sms_docs()).dropDuplicates(["channel", "doc_id"])
    undated = docs.where(B.doc_date(F.col("year"), F.col("month"), F.col("day")).isNull()).count()
    assert spark.read.parquet(os.path.join(root, "quarantine")).count() == undated > 0


def test_stream_executions_once_across_restart(spark, small):
    root = tempfile.mkdtemp(prefix="exec-root-")
    first = executions_stream.run_new_executions_stream(spark, small, root)
    n = first.count()
    again = executions_stream.run_new_executions_stream(spark, small, root)
    assert again.count() == n
    assert n == Tables(spark, small).executions.select("tenant", "execution_id").distinct().count()


def test_full_rebuild_counts_every_call_once(spark, small):
    store = jobs.SessionStore(spark, tempfile.mkdtemp(prefix="rebuild-"))
    written = jobs.run_full_rebuild(spark, Tables(spark, small), store)
    calls = Tables(spark, small).call_sessions.select("session_id").distinct().count()
    assert written.agg(F.sum("total")).first()[0] == calls


def test_nightly_billing_replay(spark, small):
    t = Tables(spark, small)
    store = jobs.BillingStore(spark, tempfile.mkdtemp(prefix="billing-"))
    run_at = dt.datetime(2026, 3, 31, 16, 30, tzinfo=UTC)
    first = rows(jobs.run_nightly_billing(spark, t, store, run_at))
    ledger = rows(store.ledger.read())
    assert differences(rows(jobs.run_nightly_billing(spark, t, store, run_at)), first) == []
    assert differences(rows(store.ledger.read()), ledger) == []


LEDGER_SCHEMA = ("tenant string, channel string, date date, cost decimal(18,4), calls bigint, "
                 "duration_sec bigint, sms_count bigint, sms_units bigint")
DOC_SCHEMA = ("doc_id string, tenant string, channel string, year int, month int, day int, "
              "total_calls bigint, total_cost double, total_duration_seconds bigint, "
              "total_production_cost double, total_sms_count bigint, total_sms_units bigint")


def test_refresh_replaces_tail_after_cutoff(spark):
    from decimal import Decimal
    days = [dt.date(2026, 3, d) for d in range(5, 11)]
    snapshot = spark.createDataFrame(
        [("t1", "call", d, Decimal("1.0000"), 1, 10, None, None) for d in days], LEDGER_SCHEMA)
    # Made-up documents: a corrected 9th and a late 8th.
    docs = spark.createDataFrame([
        ("d1", "t1", "call", 2026, 3, 9, 5, 2.5, 50, None, None, None),
        ("d2", "t1", "call", 2026, 3, 8, 1, 1.0, 10, None, None, None),
    ], DOC_SCHEMA)
    cut = I.ledger_cutoffs(snapshot, F.make_date(F.lit(2026), F.lit(3), F.lit(31)))
    fetched = I.docs_after_cutoff(docs, cut)
    out = {r.date: (r.calls, float(r.cost)) for r in
           I.refresh_ledger_tail(snapshot, fetched, cut).collect()}
    # Mark on the 10th -> cutoff the 7th: the 7th is kept, the 8th onward replaced.
    assert out == {dt.date(2026, 3, 5): (1, 1.0), dt.date(2026, 3, 6): (1, 1.0),
                   dt.date(2026, 3, 7): (1, 1.0), dt.date(2026, 3, 8): (1, 1.0),
                   dt.date(2026, 3, 9): (5, 2.5)}
    # No documents at all: the stored rows stay as they are.
    empty = docs.limit(0)
    kept = I.refresh_ledger_tail(snapshot, I.docs_after_cutoff(empty, cut), cut)
    assert kept.count() == len(days)
    guard = I.guard_empty_refresh(snapshot, I.docs_after_cutoff(empty, cut), cut).first()
    assert (guard.fetched, guard.restored) == (0, True)


def test_sms_cost_fallback(spark):
    df = spark.createDataFrame([
        ("a", "t", 2026, 3, 1, None, 5.0, 1, 1),
        ("b", "t", 2026, 3, 2, 0.0, 5.0, 1, 1),
        ("c", "t", 2026, 3, 3, None, None, None, None),
    ], "doc_id string, tenant string, year int, month int, day int, total_cost double, "
       "total_production_cost double, total_sms_count bigint, total_sms_units bigint")
    out = {r.date.day: float(r.cost) for r in B.daily_sms_ledger(df).collect()}
    assert out == {1: 5.0, 2: 0.0, 3: 0.0}


def test_rates_and_breakdown_caps(spark):
    row = spark.createDataFrame(
        [("t", "S", "U", "hindi", "NORTH", dt.date(2026, 1, 5), 9, 10, 4, 6, 100, 3, 2, 1, 5)],
        "tenant string, state string, use_case string, language string, region string, "
        "event_date date, event_hour int, total bigint, connected bigint, disposed bigint, "
        "duration_sec bigint, success bigint, failure bigint, other bigint, listen bigint")
    r = RU.rollup_rates(row).first()
    assert (r.success_rate, r.efficiency_rate, r.connected_rate) == (125.0, 150.0, 40.0)
    typed = row.select(
        F.col("tenant").alias("company_name"), "state", "use_case", "language", "region",
        F.lit("05-01-2026").alias("date_text"), F.lit("09:00:00 AM").alias("hour_text"),
        F.col("event_date").alias("date"), "total", "connected",
        F.col("duration_sec").cast("double").alias("duration_sec"), "success", "failure",
        "other", "disposed")
    c = D.company_breakdown(typed).first()
    assert (c.success, c.efficiencyRate, c.mht) == (75.0, 100.0, 25.0)
    k = D.dashboard_kpis(typed).first()
    assert (k.efficiency_rate, k.listen_rate, k.companies_count) == (150.0, 125.0, 1)


def test_hour_labels_in_profiles(spark):
    base = ("t", "S", "U", "hindi", "NORTH", "05-01-2026")
    data = [(*base, h, dt.date(2026, 1, 5), 1, 1, 1.0, 1, 0, 0, 1)
            for h in ("03:00:00 PM", "junk", "13:00:00 PM", "12:00:00 AM")]
    typed = spark.createDataFrame(data, (
        "company_name string, state string, use_case string, language string, region string, "
        "date_text string, hour_text string, date date, total bigint, connected bigint, "
        "duration_sec double, success bigint, failure bigint, other bigint, disposed bigint"))
    prof = [(r.h, r.sort_hour) for r in D.hour_profile(typed).orderBy("sort_hour", "h").collect()]
    assert prof == [("12:00 AM", 0), ("3:00 PM", 15), ("13:00:00 PM", 99)]
    series = [(r.h, r.sort_hour) for r in
              D.company_hour_series(typed).orderBy("sort_hour", "h").collect()]
    assert series == [("12:00 AM", 0), ("3:00 PM", 15), ("13:00:00 PM", 99), ("junk", 99)]


def test_empty_rollup_kpis_are_zero(spark):
    empty = spark.createDataFrame([], (
        "company_name string, state string, use_case string, language string, region string, "
        "date_text string, hour_text string, date date, total bigint, connected bigint, "
        "duration_sec double, success bigint, failure bigint, other bigint, disposed bigint"))
    k = D.dashboard_kpis(empty).collect()
    assert len(k) == 1 and k[0].total_calls == 0 and k[0].companies_count == 0


def test_pair_without_mark_reloads_all_documents(spark):
    from decimal import Decimal
    # Made-up rows: t1 has an all-zero stored day (no mark); t2 appears only in documents.
    snapshot = spark.createDataFrame(
        [("t1", "call", dt.date(2026, 1, 1), Decimal("0.0000"), 0, 0, None, None)], LEDGER_SCHEMA)
    docs = spark.createDataFrame([
        ("a", "t1", "call", 2025, 12, 1, 2, 1.0, 20, None, None, None),
        ("b", "t2", "call", 2024, 5, 5, 3, 2.0, 30, None, None, None),
    ], DOC_SCHEMA)
    pairs = snapshot.select("tenant", "channel").unionByName(docs.select("tenant", "channel"))
    cut = I.ledger_cutoffs(snapshot, F.make_date(F.lit(2026), F.lit(3), F.lit(31)), pairs=pairs)
    assert {r.tenant: r.since for r in cut.collect()} == {"t1": None, "t2": None}
    out = sorted((r.tenant, r.date, r.calls) for r in
                 I.refresh_ledger_tail(snapshot, I.docs_after_cutoff(docs, cut), cut).collect())
    assert out == [("t1", dt.date(2025, 12, 1), 2), ("t2", dt.date(2024, 5, 5), 3)]


SESSION_SCHEMA = (
    "session_id string, tenant string, execution_id string, created_at string, "
    "call_info struct<StartTime: string, Duration: string, AnswerTime: string, CallStatus: string>, "
    "model_data struct<disposition_code: string, language_detected: string>, "
    "user_info struct<row: struct<STATE: string, REGION: string, CAMPAIGN_NAME: string, CAMPAIGN_FLAG: string>>"
)


def test_lenient_rollup(spark):
    # Made-up call documents exercising the looser parsing.
    docs = spark.createDataFrame([
        ("s1", "t", "e", "2026-03-01T10:00:00Z", ("2026-03-01T10:05:00", "30", "x", " completed"),
         (" PTP ", "hindi"), (("up", "north", "c", "pd"),)),
        ("s2", "t", "e", None, ("2026-03-01 10:06:00", "30", "x", "completed"),
         ("PTP", "hindi"), (("up", "north", "c", "pd"),)),
    ], SESSION_SCHEMA)
    strict = RU.hourly_rollup_from_sessions(docs).agg(
        F.sum("total"), F.sum("connected"), F.sum("success")).first()
    lenient = RU.hourly_rollup_from_sessions(docs, lenient=True).collect()
    assert tuple(strict) == (2, 1, 1)
    # Lenient: s2 has no write time and is left out; s1 is connected and a success,
    # and its T-separated start time puts it in hour 10.
    assert [(r.total, r.connected, r.success, r.event_hour) for r in lenient] == [(1, 1, 1, 10)]


def test_stream_rollup_keeps_no_state_and_replays_a_stopped_batch(spark, small, monkeypatch):
    src, root = tempfile.mkdtemp(prefix="stopped-src-"), tempfile.mkdtemp(prefix="stopped-root-")
    split_copy(small, "call_sessions", 3, src)
    write = rollup_stream.BatchDeltas.write

    def stop(deltas, delta, batch_id):
        if batch_id == 1 and not deltas.name:
            raise RuntimeError("stopped after the ids were written")
        write(deltas, delta, batch_id)

    monkeypatch.setattr(rollup_stream.BatchDeltas, "write", stop)
    with pytest.raises(Exception, match="stopped after"):
        rollup_stream.start_hourly_rollup_stream(spark, src, root, max_files_per_trigger=1).awaitTermination()
    monkeypatch.setattr(rollup_stream.BatchDeltas, "write", write)
    rollup_stream.compact_hourly_rollup(spark, root)
    query = rollup_stream.start_hourly_rollup_stream(spark, src, root, max_files_per_trigger=1)
    query.awaitTermination()
    assert query.lastProgress["stateOperators"] == []
    batch = rows(RU.hourly_rollup_from_sessions(Tables(spark, small).call_sessions))
    assert differences(rows(rollup_stream.read_hourly_rollup(spark, root)), batch) == []


def test_stream_ledger_restart_counts_once(spark, small):
    root = tempfile.mkdtemp(prefix="ledger-restart-")
    first = rows(ledger_stream.run_daily_ledger_stream(spark, small, root))
    again = rows(ledger_stream.run_daily_ledger_stream(spark, small, root))
    assert differences(first, again) == []


def test_newest_done_per_tenant_matches_brute_force(spark):
    import random
    rng = random.Random(7)
    base = dt.datetime(2026, 1, 1, tzinfo=UTC)
    # Made-up execution ids; one tenant far above the limit, one below, with ties on done_at.
    data = [("big", f"e{i:05d}", base + dt.timedelta(minutes=rng.randint(0, 3000)))
            for i in range(6000)]
    data += [("small", f"s{i}", base) for i in range(10)]
    df = spark.createDataFrame(data, "tenant string, execution_id string, done_at timestamp")
    kept = I.top_n_per_tenant(df, 5000, [F.col("done_at").desc(), F.col("execution_id").desc()])
    got = sorted((r.tenant, r.execution_id) for r in kept.collect())
    want = []
    for tenant in ("big", "small"):
        rows_t = sorted((r for r in data if r[0] == tenant), key=lambda r: (r[2], r[1]), reverse=True)
        want += [(t, e) for t, e, _ in rows_t[:5000]]
    assert got == sorted(want)


def test_backfill_row_equals_single_run(spark, small):
    from callscope.plans import billing_queries as BQ
    d = dt.date(2026, 3, 15)
    back = BQ.billing_period_backfill(spark, small, d, d).drop("ref_date")
    calls = BQ.apply_period_floors(spark, small, d)
    sms = BQ.sms_period_totals(spark, small, d).withColumnRenamed("cost", "sms_cost")
    single = calls.join(sms, ["tenant", "period"]).select(back.columns)
    assert differences(rows(back), rows(single)) == []


def test_stream_rollup_compaction(spark, small):
    src = tempfile.mkdtemp(prefix="compact-src-")
    split_copy(small, "call_sessions", 3, src)
    root = tempfile.mkdtemp(prefix="compact-root-")
    rollup_stream.start_hourly_rollup_stream(spark, src, root, max_files_per_trigger=1) \
        .awaitTermination()
    before = rows(rollup_stream.read_hourly_rollup(spark, root))
    version = rollup_stream.compact_hourly_rollup(spark, root)
    assert version is not None
    assert differences(rows(rollup_stream.read_hourly_rollup(spark, root)), before) == []
    # Compacting again with nothing new keeps the same base and result.
    assert rollup_stream.compact_hourly_rollup(spark, root) == version
    assert differences(rows(rollup_stream.read_hourly_rollup(spark, root)), before) == []


def test_stream_after_compaction_counts_new_calls_once(spark, small):
    import pyarrow.compute as pc
    src = tempfile.mkdtemp(prefix="compact2-src-")
    split_copy(small, "call_sessions", 2, src)
    root = tempfile.mkdtemp(prefix="compact2-root-")
    rollup_stream.start_hourly_rollup_stream(spark, src, root, max_files_per_trigger=1) \
        .awaitTermination()
    rollup_stream.compact_hourly_rollup(spark, root)
    # A late file: made-up new call ids for some documents, plus copies already counted.
    table = pq.read_table(os.path.join(small, "call_sessions.parquet"))
    fresh = table.slice(0, 20)
    fresh = fresh.set_column(0, "session_id", pc.binary_join_element_wise(
        fresh.column("session_id"), pa.array(["-late"] * 20), ""))
    late = pa.concat_tables([fresh, table.slice(20, 5)])
    pq.write_table(late, os.path.join(src, "call_sessions.parquet", "part-late.parquet"))
    rollup_stream.start_hourly_rollup_stream(spark, src, root, max_files_per_trigger=1) \
        .awaitTermination()
    everything = spark.read.parquet(os.path.join(src, "call_sessions.parquet"))
    want = rows(RU.hourly_rollup_from_sessions(everything))
    assert differences(rows(rollup_stream.read_hourly_rollup(spark, root)), want) == []


def test_stream_ledger_compaction(spark, small):
    root = tempfile.mkdtemp(prefix="ledger-compact-")
    before = rows(ledger_stream.run_daily_ledger_stream(spark, small, root))
    assert ledger_stream.compact_daily_ledger(spark, root) is not None
    assert differences(rows(ledger_stream.read_daily_ledger(spark, root)), before) == []
