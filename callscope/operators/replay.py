"""Which run of a series counted each call.

A series of hourly runs is not replayed run by run. Each execution belongs to
the first run that sees it, and each late call to the run at the end of the
interval in which it was written, so every call finds its run by as-of joins
with the list of runs.

What a run sees: executions created, and calls written, at or before its
instant. A call without a usable write time is seen once its execution is, or
always if there is none.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callscope.operators.incremental import LOOKBACK_HOURS
from callscope.runtime import write_and_read

_PAIR = ["tenant", "execution_id"]


def _day(moment: str | Column) -> Column:
    return F.unix_date(F.to_date(moment))


def with_first_run(rows: DataFrame, runs: DataFrame, moment: str) -> DataFrame:
    """Add ``run``: the tenant's first run at or after ``moment``, null if there is none.

    ``runs`` holds tenant and run_at; ``run`` is a struct of all its columns but
    the tenant. Rows of tenants without runs are left out. A row is matched by
    tenant and day, so it is compared with the runs of one day only, however
    long the series is.
    """
    days = runs.groupBy("tenant", _day("run_at").alias("day")).agg(F.array_sort(F.collect_list(
        F.struct("run_at", *[name for name in runs.columns if name not in ("tenant", "run_at")]))).alias("runs"))
    by_day = Window.partitionBy("tenant").orderBy("day")
    days = days.withColumns({"before": F.lag("day").over(by_day), "next": F.lead("runs").over(by_day)})
    # Days without runs go with the next day that has some.
    covered = F.sequence(F.coalesce(F.col("before") + 1, "day"), F.col("day"))
    days = write_and_read(days.select("tenant", "runs", F.get("next", F.lit(0)).alias("next"), F.explode(covered).alias("day")), "run-days")
    first = write_and_read(runs.groupBy("tenant").agg(_day(F.min("run_at")).alias("first_day")), "first-runs")
    found = rows.join(first, "tenant").withColumn("day", F.greatest(_day(moment), "first_day")).join(days, ["tenant", "day"], "left")
    today = F.get(F.filter("runs", lambda run: run.run_at >= F.col(moment)), F.lit(0))
    # On a day without runs, every run of the list comes later.
    return found.withColumn("run", F.coalesce(today, "next")).drop("day", "first_day", "runs", "next")


def _without_time() -> Column:
    """When runs begin to see a call without a usable write time: with its execution, or always."""
    return F.coalesce("execution_created", F.to_timestamp(F.lit("1970-01-01 00:00:00")))


def _with_visible_from(calls: DataFrame, executions: DataFrame) -> DataFrame:
    """Add the columns of a call's execution and ``visible_from``, the moment from which runs see the call."""
    return calls.join(executions, _PAIR, "left").withColumn("visible_from", F.coalesce("created_ts", _without_time()))


def _with_creation(executions: DataFrame) -> DataFrame:
    return executions.select(*_PAIR, F.col("created_at").alias("execution_created"))


def seen_by_last_run(calls: DataFrame, executions: DataFrame, runs: DataFrame) -> DataFrame:
    """The calls that the last run of their tenant sees, columns unchanged."""
    last = runs.groupBy("tenant").agg(F.max("run_at").alias("last_run"))
    seen = _with_visible_from(calls, _with_creation(executions)).join(last, "tenant").where("visible_from <= last_run")
    return seen.select(*calls.columns)


def assign_runs(calls: DataFrame, executions: DataFrame, runs: DataFrame, lookback_hours: int = LOOKBACK_HOURS
                ) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Replay a series of runs that starts without state.

    ``calls`` needs session_id, tenant, execution_id and created_ts, ``runs``
    one row for each tenant and run_at. Copies of calls stay copies. Returns

    - the runs with their ``branch``: ``full``, ``executions`` or ``late``;
    - (tenant, execution_id, done_at) of the processed executions;
    - the calls that the last run of their tenant sees, with ``added_at``, the
      run that counted them: null for those that every run missed.
    """
    runs = write_and_read(runs.select("tenant", "run_at").distinct(), "runs")
    created = _with_creation(executions)

    # A tenant's first run with calls takes all that it sees; runs before it leave no state.
    # Calls are summed up by execution before they meet the executions, so that few rows move.
    batches = calls.groupBy(*_PAIR).agg(F.min("created_ts").alias("first_ts"), F.max(F.isnull("created_ts")).alias("untimed"))
    earliest = F.least("first_ts", F.when(F.col("untimed"), _without_time()))
    first_seen = batches.join(created, _PAIR, "left").groupBy("tenant").agg(F.min(earliest).alias("visible_from"))
    opened = with_first_run(first_seen, runs, "visible_from")
    opened = write_and_read(opened.select("tenant", F.col("run.run_at").alias("opened_at")), "opened")

    # Later runs take new executions within the lookback. One that is too old when it is first seen stays too old.
    seen = with_first_run(created, runs, "execution_created").join(opened, "tenant", "left")
    recent = F.col("execution_created") > F.col("run.run_at") - F.make_dt_interval(F.lit(0), F.lit(lookback_hours))
    done_at = F.when(F.col("run.run_at") <= F.col("opened_at"), F.col("opened_at")).when(
        F.col("opened_at").isNotNull() & recent, F.col("run.run_at"))
    taken = write_and_read(seen.select(*_PAIR, done_at.alias("done_at")).where("done_at is not null"), "taken-executions")

    busy = taken.select("tenant", F.col("done_at").alias("run_at"), F.lit(True).alias("busy")).distinct()
    branch = (F.when(F.col("opened_at").isNull() | (F.col("run_at") <= F.col("opened_at")), "full")
              .when(F.col("busy"), "executions").otherwise("late"))
    runs = write_and_read(runs.join(opened, "tenant", "left").join(busy, ["tenant", "run_at"], "left")
                          .select("tenant", "run_at", "opened_at", branch.alias("branch")), "run-branches")

    known = write_and_read(created.join(taken, _PAIR, "left"), "known-executions")
    found = with_first_run(_with_visible_from(calls, known), runs, "visible_from").where("run is not null")
    seen_at = F.col("run.run_at")
    added_at = F.when(seen_at <= F.col("run.opened_at"), F.col("run.opened_at")).otherwise(F.least(
        F.when(F.col("done_at") >= seen_at, F.col("done_at")),
        F.when(F.col("created_ts").isNotNull() & (F.col("run.branch") == "late"), seen_at)))
    return (runs.select("tenant", "run_at", "branch"), taken,
            found.withColumn("added_at", added_at).drop("run", "done_at", "execution_created", "visible_from"))
