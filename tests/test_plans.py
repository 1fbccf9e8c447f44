"""Physical plan properties: no Python evaluation, pruned reads, few shuffles."""

import pytest
from pyspark.sql import functions as F

from callscope.functions import timeparse as T
from callscope.operators import incremental, rollup, sessions
from callscope.plans import billing_queries, session_queries
from callscope.plans.common import Tables
from callscope.sources.rollup_text import export_frame


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_nested_leaves_pruned(spark, sf001):
    text = plan(session_queries.session_duration(spark, sf001))
    assert "ReadSchema: struct<session_id:string,call_info:struct<Duration:string>>" in text


def test_hourly_rollup_shuffles(spark, sf001):
    """One full shuffle (dedup on all columns, session_id included), then two on
    map-side combined groups; no aggregation is left without a partial step."""
    text = plan(session_queries.hourly_rollup(spark, sf001))
    assert text.count("Exchange hashpartitioning") == 3
    assert "session_id" in text.split("Exchange hashpartitioning")[-1].split("\n")[0]
    assert text.count("partial_sum") >= 2


def test_daily_ledger_shuffles(spark, sf001):
    text = plan(billing_queries.daily_call_ledger(spark, sf001))
    assert text.count("Exchange hashpartitioning") == 2
    assert "partial_sum" in text


def test_period_totals_join_on_tenant(spark, sf001):
    text = plan(billing_queries.call_period_totals(spark, sf001))
    assert "NestedLoopJoin" not in text and "CartesianProduct" not in text


def test_call_times_are_read_in_one_pass(spark):
    """Each text is trimmed, unwrapped and matched once, not once for every part of the time."""
    texts = spark.createDataFrame([("2026-03-31T00:44:42.498Z", "2026-3-31T6:12:54")], "created string, start string")
    text = plan(texts.select(T.parse_created_at(F.col("created")).alias("written"),
                             T.parse_start_time(F.col("start"), lenient=True).alias("started")))
    assert text.count("get_json_object") == 1 and text.count("regexp_extract") == 3


def test_scan_keeps_no_whole_file_in_memory(spark, sf001):
    """Copies are removed only after the shuffle by call."""
    text = plan(session_queries.scan_sessions(spark, sf001))
    assert "HashAggregate" not in text.split("Exchange hashpartitioning(session_id")[1]


def longest_method(df) -> int:
    stages = df._jdf.queryExecution().debug().codegenToSeq()
    return max(stages.apply(i)._3().maxMethodCodeSize() for i in range(stages.size()))


@pytest.fixture
def fixed_plans(spark):
    """A session whose plans are complete before they run."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    return session


@pytest.mark.parametrize("lenient", [False, True])
def test_call_cleaning_is_compiled(fixed_plans, sf001, lenient):
    """The JVM only interprets generated methods of more than 8,000 bytes."""
    assert 0 < longest_method(sessions.clean_sessions(Tables(fixed_plans, sf001).call_sessions, lenient)) <= 8000


def test_rollup_export_is_compiled(fixed_plans, sf001, tmp_path):
    incremental.stored_as_counters(Tables(fixed_plans, sf001).typed_rollup()).write.parquet(f"{tmp_path}/stored")
    stored = fixed_plans.read.parquet(f"{tmp_path}/stored")
    assert 0 < longest_method(export_frame(rollup.rollup_rates(stored))) <= 8000
