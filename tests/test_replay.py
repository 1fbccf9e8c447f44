"""A series of hourly runs against a plain replay, run by run."""

import datetime as dt
import os

import pytest

from callscope.operators.replay import assign_runs, seen_by_last_run

CALLS = "session_id string, tenant string, execution_id string, created_ts timestamp"
LOOKBACK = dt.timedelta(hours=72)


def replay(calls, executions, runs):
    """{(tenant, run): branch}, {session: run or None} of the calls seen by the last run, one run after another."""
    created = {(tenant, execution): at for tenant, execution, at in executions}
    branches, added, done, last = {}, {}, set(), {}

    def visible(call, run):
        _, tenant, execution, written = call
        written = written or created.get((tenant, execution))
        return written is None or written <= run

    for tenant, run in sorted(set(runs), key=lambda one: (one[1], one[0])):
        own = [call for call in set(calls) if call[1] == tenant and visible(call, run)]
        known = {pair for pair, at in created.items() if pair[0] == tenant and at <= run}
        if tenant not in last:
            branch, chosen, new = "full", known if own else set(), own
        else:
            chosen = {pair for pair in known - done if created[pair] > run - LOOKBACK}
            branch = "executions" if chosen else "late"
            new = [call for call in own if (call[1:3] in chosen if chosen else call[3] and last[tenant] < call[3])]
        branches[tenant, run] = branch
        for call in own:
            added.setdefault(call[0], None)
        for call in new:
            added[call[0]] = added[call[0]] or run
        done |= chosen
        if own or tenant in last:
            last[tenant] = run
    return branches, added


def made_up_series():
    """Invented calls, executions and runs, a few hours or many days apart."""
    import random
    draw, start = random.Random(8), dt.datetime(2026, 3, 1)

    def moment(days):
        return start + dt.timedelta(hours=draw.randrange(24 * days))

    runs = [(tenant, moment(20)) for tenant in "abcd" for _ in range(12)] + [("none", moment(20)), ("late", start)]
    executions = [(draw.choice("abcd"), f"e{k}", moment(25)) for k in range(120)]
    calls = []
    for k in range(1500):
        tenant, execution, at = draw.choice(executions)
        written = draw.choice([None, at, at + dt.timedelta(hours=draw.randrange(300)), moment(25)])
        execution = draw.choice([execution] * 9 + [None, "unknown"])
        calls.append((f"s{k}", tenant, execution, written if tenant != "d" or not written else written + dt.timedelta(days=6)))
    return calls + [("x1", "late", None, start + dt.timedelta(1)), ("x2", "no runs", None, start)], executions, runs


def test_series_equals_plain_replay(spark):
    calls, executions, runs = made_up_series()
    found_runs, _, found = assign_runs(
        spark.createDataFrame(calls + calls[:50], CALLS), spark.createDataFrame(executions, "tenant string, execution_id string, created_at timestamp"),
        spark.createDataFrame(runs, "tenant string, run_at timestamp"))
    branches, added = replay(calls, executions, runs)
    assert {(row.tenant, row.run_at): row.branch for row in found_runs.collect()} == branches
    assert {row.session_id: row.added_at for row in found.collect()} == added
    assert {"full", "executions", "late"} == set(branches.values()) and None in added.values()


def test_calls_seen_by_the_last_run(spark):
    calls, executions, runs = made_up_series()
    found = seen_by_last_run(
        spark.createDataFrame(calls, CALLS), spark.createDataFrame(executions, "tenant string, execution_id string, created_at timestamp"),
        spark.createDataFrame(runs, "tenant string, run_at timestamp"))
    assert found.columns == ["session_id", "tenant", "execution_id", "created_ts"]
    assert sorted(row.session_id for row in found.collect()) == sorted(replay(calls, executions, runs)[1])
