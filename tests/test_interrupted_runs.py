"""Runs that stop half way, long histories, and texts at the edge of the parsing rules."""

import csv
import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from callscope import runtime
from callscope.functions import cleaning as C
from callscope.functions import timeparse as T
from callscope.operators import dashboard as D
from callscope.operators import incremental as I
from callscope.operators import rollup as RU
from callscope.operators.documents import dashboard_document
from callscope.plans.common import Tables
from callscope.sources.rollup_text import typed_rollup, write_rollup_csv
from callscope.streaming.deltas import BatchDeltas

UTC = dt.timezone.utc
FIRST = dt.datetime(2026, 3, 31, 17, 30, tzinfo=UTC)
SECOND = dt.datetime(2026, 3, 31, 18, 30, tzinfo=UTC)


def rows(df):
    return [tuple(row) for row in df.collect()]


@pytest.fixture(scope="module")
def tables(spark, data_root):
    return Tables(spark, os.path.join(data_root, "sf0.01"))


def stored_calls(tables):
    return tables.typed_rollup().agg(F.sum("total")).first()[0]


def test_executions_that_can_be_chosen_again_stay_done(spark):
    at = F.lit(SECOND)
    done = spark.range(30).select(F.lit("a").alias("tenant"), F.col("id").cast("string").alias("execution_id"),
                                  F.lit(FIRST).alias("done_at"))
    recent = done.where("execution_id < '2'")
    kept = I.advance_done(done, done.limit(0), at, keep=5, still_open=recent)
    assert {r.execution_id for r in kept.collect()} == {"9", "8", "7", "6", "5"} | {
        r.execution_id for r in recent.collect()}


def test_unfinished_batch_is_not_folded(spark, tmp_path):
    deltas = BatchDeltas(spark, str(tmp_path), ["k"], ["n"])
    (tmp_path / "checkpoint" / "commits").mkdir(parents=True)
    row = lambda n: spark.createDataFrame([("a", n)], "k string, n long")
    deltas.write(row(1), 0)
    (tmp_path / "checkpoint" / "commits" / "0").write_text("v1")
    deltas.write(row(1), 1)  # only part of batch 1 is there
    assert deltas.compact() == f"{0:012d}"
    deltas.write(row(10), 1)
    (tmp_path / "checkpoint" / "commits" / "1").write_text("v1")
    assert deltas.compact() == f"{1:012d}"
    assert rows(deltas.summed()) == [("a", 11)]


def test_dashboard_document_of_an_empty_rollup_and_its_single_scan(spark, tables):
    typed = D.reclean_rollup(tables.typed_rollup())
    empty = dashboard_document(typed.limit(0), F.lit(SECOND)).first()
    assert empty.kpis.total_calls == 0 and empty.kpis.connect_rate == 0
    plan = dashboard_document(typed, F.lit(SECOND))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") == 1


def test_texts_at_the_edge(spark):
    one = lambda column: spark.range(1).select(column).first()[0]
    assert one(C.duration_seconds(F.lit("37\n"))) == 0
    assert one(T.parse_created_at(F.lit('{"$date":"2026-03-08 15:20:07"}'))) is None
    assert one(T.parse_created_at(F.lit('{"$date":"2026-03-08T15:20:07Z"}'))) == dt.datetime(2026, 3, 8, 15, 20, 7)


def test_export_is_readable_by_other_csv_readers(spark, tables, tmp_path):
    stored = tables.rollup_store.limit(1).select(
        *[F.lit('"x", y' if c == "use_case" else "12345678" if c == "total_duration_seconds" else "1e40" if c == "total_calls"
                else "a" if c == "company_name" else None).cast("string").alias(c) for c in tables.rollup_store.columns])
    counters = I.stored_as_counters(typed_rollup(stored))
    write_rollup_csv(RU.rollup_rates(counters), str(tmp_path / "csv"))
    found = []
    for path in glob.glob(str(tmp_path / "csv" / "*.csv")):
        with open(path, newline="", encoding="utf-8") as file:
            found += list(csv.DictReader(file))
    assert [row["Use case wise"] for row in found] == ['"x", y']
    assert found[0]["Total_duration_seconds"] == "12345678.0"


def test_huge_duration_counts_as_zero(spark, tables):
    typed = tables.typed_rollup().limit(1).withColumn("duration_sec", F.lit(1e40))
    assert D.dashboard_kpis(typed).first().total_hours == 0


def test_pair_without_a_mark_is_not_restored(spark):
    stored = spark.createDataFrame([("a", "call", dt.date(2026, 3, 1))], "tenant string, channel string, date date")
    fetched = spark.createDataFrame([], "tenant string, channel string, doc_id string")
    cutoffs = spark.createDataFrame([("a", "call", None)], "tenant string, channel string, since date")
    assert rows(I.guard_empty_refresh(stored, fetched, cutoffs)) == [("a", "call", 0, False)]


def test_cluster_without_a_shared_folder_is_refused():
    class Context:
        master = "spark://host:7077"
        getCheckpointDir = staticmethod(lambda: None)

    class Session:
        sparkContext = Context
        conf = type("Conf", (), {"get": staticmethod(lambda key, default=None: default)})

    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        runtime.checkpoint_root(Session)
