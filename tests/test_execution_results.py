"""Results of call batches on hand-worked rows and against the per-call queries."""

import datetime as dt
import os

from callscope.operators.sessions import execution_results
from callscope.plans import session_queries as Q
from callscope.sources.schemas import CALL_SESSIONS

EXECUTIONS = "tenant string, execution_id string, created_at timestamp, name string"


def call(session, execution, written, start, seconds="30", status="completed", code="PTP", tenant="t"):
    return (session, tenant, execution, written, (start, seconds, start, status), (code, "hindi"), None)


def test_hand_worked_rows(spark):
    # Made-up calls: one delivered twice, one written after 72 hours, one without any usable time.
    docs = [call("a", "e1", "2026-03-01T10:00:00Z", "2026-03-01 15:30:00")] * 2 + [
        call("b", "e1", "2026-03-04T09:00:01Z", "2026-03-01 15:00:00", "12", "busy", None),
        call("c", "e1", "junk", None), call("d", None, "2026-03-02T10:00:00Z", None), call("e", "e1", None, None, tenant="other")]
    executions = [("t", "e1", dt.datetime(2026, 3, 1, 9), "first"), ("t", "e2", dt.datetime(2026, 3, 2), None)]
    found = execution_results(spark.createDataFrame(docs, CALL_SESSIONS), spark.createDataFrame(executions, EXECUTIONS)).collect()
    rows = {(row.tenant, row.execution_id): row for row in found}
    assert len(found) == len(rows) == 4
    first = rows["t", "e1"]
    assert (first.name, first.calls, first.connected, first.duration_sec, first.late_calls) == ("first", 3, 1, 72, 1)
    assert (first.first_call, first.last_call) == (dt.datetime(2026, 3, 1, 15), dt.datetime(2026, 3, 1, 15, 30))
    assert (rows["t", "e2"].calls, rows["t", "e2"].duration_sec, rows["t", "e2"].first_call) == (0, 0, None)
    assert (rows["t", None].calls, rows["t", None].name, rows["other", "e1"].name) == (1, None, None)


def test_every_call_is_in_one_batch(spark, data_root):
    folder = os.path.join(data_root, "odd")
    found = Q.execution_results(spark, folder).collect()
    outcomes = [row.outcome for row in Q.session_outcome(spark, folder).collect()]
    assert sum(row.calls for row in found) == len(outcomes)
    assert sum(row.success for row in found) == outcomes.count("success")
    assert sum(row.failure for row in found) == outcomes.count("failure")
    assert len(found) == len({(row.tenant, row.execution_id) for row in found})
