"""Daily billing ledger and period totals.

Billing documents are summed into a long ledger keyed (tenant, channel,
date). Money is summed as exact decimals and only converted to double on
output. Period totals join the ledger to a per-tenant grid of reporting
periods on ``tenant`` with a date-range condition; the grid itself is
generated (tenants x ``inline`` of the period array), so no cartesian join
is planned.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callscope.functions import rounding as R
from callscope.operators import calendar as CAL

MONEY = "decimal(38,10)"
CALL = "call"
SMS = "sms"

LEDGER_COLUMNS = ["tenant", "channel", "date", "cost", "calls", "duration_sec", "sms_count",
                  "sms_units"]


# ----------------------------------------------------------------- documents

def flat_call_billing(docs: DataFrame) -> DataFrame:
    """Call billing documents with the stats leaves flattened (copies kept)."""
    return docs.select(
        "doc_id", "tenant", "year", "month", "day",
        F.col("stats.total_calls").alias("total_calls"),
        F.col("stats.total_cost").alias("total_cost"),
        F.col("stats.total_duration_seconds").alias("total_duration_seconds"),
    )


def flat_sms_billing(docs: DataFrame) -> DataFrame:
    """SMS billing documents with the summary leaves flattened (copies kept)."""
    return docs.select(
        "doc_id", "tenant", "year", "month", "day", "total_cost", "total_production_cost",
        F.col("summary.total_sms_count").alias("total_sms_count"),
        F.col("summary.total_sms_units").alias("total_sms_units"),
    )


def scan_call_billing(docs: DataFrame) -> DataFrame:
    """One flat row per distinct call billing document; nothing dropped."""
    return flat_call_billing(docs).distinct()


def scan_sms_billing(docs: DataFrame) -> DataFrame:
    """One flat row per distinct SMS billing document; nothing dropped."""
    return flat_sms_billing(docs).distinct()


def doc_date(year: Column, month: Column, day: Column) -> Column:
    """Calendar date of the parts, or null when they form no real date."""
    ok = year.between(1, 9999) & month.between(1, 12) & day.between(1, 31)
    text = F.format_string("%04d-%02d-%02d", year, month, day)
    return F.when(ok, F.try_to_date(text, "yyyy-MM-dd"))


def with_doc_date(docs: DataFrame) -> DataFrame:
    """Add ``date`` and drop documents whose parts form no real date."""
    return docs.withColumn("date", doc_date(F.col("year"), F.col("month"), F.col("day"))).where(
        F.col("date").isNotNull()
    )


def billing_doc_dates(call_flat: DataFrame, sms_flat: DataFrame) -> DataFrame:
    """Both channels' documents with their dates; undated ones left out."""
    cols = ["doc_id", "tenant", "year", "month", "day"]
    both = call_flat.select(*cols, F.lit(CALL).alias("channel")).unionByName(
        sms_flat.select(*cols, F.lit(SMS).alias("channel"))
    )
    return with_doc_date(both).select("doc_id", "channel", "tenant", "date")


def after_parts(year: Column, month: Column, day: Column, since: Column) -> Column:
    """Raw (year, month, day) strictly after ``since``; a null ``since`` keeps all."""
    sy, sm, sd = F.year(since), F.month(since), F.dayofmonth(since)
    after = (year > sy) | ((year == sy) & (month > sm)) | (
        (year == sy) & (month == sm) & (day > sd)
    )
    return since.isNull() | F.coalesce(after, F.lit(False))


# ------------------------------------------------------------------- ledgers

def _dated_once(docs: DataFrame) -> DataFrame:
    """Dated documents, each document once.

    The ``distinct`` hashes on every column (``doc_id`` included), so a
    tenant-day with very many documents still spreads evenly; the per-day sums
    that follow combine map-side before their shuffle.
    """
    return with_doc_date(docs).distinct()


def daily_call_ledger(call_flat: DataFrame) -> DataFrame:
    """Dated call documents summed per (tenant, date); null measures count as 0.

    ``call_flat`` may hold repeated documents; each counts once.
    """
    g = _dated_once(call_flat).groupBy("tenant", "date").agg(
        F.sum(F.coalesce("total_calls", F.lit(0))).cast("long").alias("calls"),
        F.sum(F.coalesce(F.col("total_cost").cast(MONEY), F.lit(0))).alias("cost"),
        F.sum(F.coalesce("total_duration_seconds", F.lit(0))).cast("long").alias("duration_sec"),
    )
    return g


def sms_doc_cost(total_cost: Column, production_cost: Column) -> Column:
    """Document cost: total_cost, else production cost, else 0 (explicit 0 stays 0)."""
    return F.coalesce(total_cost.cast(MONEY), production_cost.cast(MONEY), F.lit(0).cast(MONEY))


def daily_sms_ledger(sms_flat: DataFrame) -> DataFrame:
    """Dated SMS documents summed per (tenant, date); each document counts once."""
    return _dated_once(sms_flat).groupBy("tenant", "date").agg(
        F.sum(sms_doc_cost(F.col("total_cost"), F.col("total_production_cost"))).alias("cost"),
        F.sum(F.coalesce("total_sms_count", F.lit(0))).cast("long").alias("sms_count"),
        F.sum(F.coalesce("total_sms_units", F.lit(0))).cast("long").alias("sms_units"),
    )


def long_ledger(call_ledger: DataFrame | None, sms_ledger: DataFrame | None) -> DataFrame:
    """Both channels in the stored ledger layout; other channel's measures null."""
    parts = []
    if call_ledger is not None:
        parts.append(call_ledger.select(
            "tenant", F.lit(CALL).alias("channel"), "date", F.col("cost").cast(MONEY).alias("cost"),
            "calls", "duration_sec", F.lit(None).cast("long").alias("sms_count"),
            F.lit(None).cast("long").alias("sms_units"),
        ))
    if sms_ledger is not None:
        parts.append(sms_ledger.select(
            "tenant", F.lit(SMS).alias("channel"), "date", F.col("cost").cast(MONEY).alias("cost"),
            F.lit(None).cast("long").alias("calls"), F.lit(None).cast("long").alias("duration_sec"),
            "sms_count", "sms_units",
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def ledger_as_output(ledger: DataFrame) -> DataFrame:
    """Ledger with cost as double, for reports."""
    return ledger.withColumn("cost", F.col("cost").cast("double"))


def _active() -> Column:
    """A stored ledger day counts as active when calls or SMS count or cost is positive."""
    cost = F.coalesce(F.col("cost"), F.lit(0))
    return F.when(
        F.col("channel") == CALL, (F.coalesce(F.col("calls"), F.lit(0)) > 0) | (cost > 0)
    ).otherwise((F.coalesce(F.col("sms_count"), F.lit(0)) > 0) | (cost > 0))


def ledger_high_water_mark(ledger: DataFrame) -> DataFrame:
    """Latest active day per (tenant, channel); null when no day is active."""
    return ledger.groupBy("tenant", "channel").agg(
        F.max(F.when(_active(), F.col("date"))).alias("last_active_date")
    )


def ledger_freshness(ledger: DataFrame, tenants: DataFrame) -> DataFrame:
    """Per configured tenant: latest active days and stored day counts per channel."""
    per = ledger.groupBy("tenant").agg(
        F.max(F.when((F.col("channel") == CALL) & _active(), F.col("date"))).alias(
            "latest_call_date"),
        F.max(F.when((F.col("channel") == SMS) & _active(), F.col("date"))).alias(
            "latest_sms_date"),
        F.count_if(F.col("channel") == CALL).cast("long").alias("call_days_cached"),
        F.count_if(F.col("channel") == SMS).cast("long").alias("sms_days_cached"),
    )
    return tenants.select("tenant").distinct().join(per, "tenant", "left").select(
        "tenant", "latest_call_date", "latest_sms_date",
        F.coalesce("call_days_cached", F.lit(0)).cast("long").alias("call_days_cached"),
        F.coalesce("sms_days_cached", F.lit(0)).cast("long").alias("sms_days_cached"),
    )


# ------------------------------------------------------------------ periods

def period_grid(tenants: DataFrame, ref_dates: Column | None = None,
                ref_date: _dt.date | str | None = None) -> DataFrame:
    """Configured tenants x reporting periods (generated, not joined).

    ``ref_dates`` may be an array<date> column for a backfill; otherwise one
    ``ref_date`` is used.
    """
    t = tenants.select("tenant").distinct()
    if ref_dates is not None:
        t = t.select("tenant", F.explode(ref_dates).alias("ref_date"))
    else:
        t = t.select("tenant", CAL.date_lit(ref_date).alias("ref_date"))
    return t.select("tenant", "ref_date", F.inline(CAL.periods_array(F.col("ref_date"))))


def ledger_period_join(ledger_days: DataFrame, ref_date: _dt.date | str) -> DataFrame:
    """Tag each ledger day with every period (for one reference date) containing it."""
    periods = ledger_days.sparkSession.range(1).select(
        F.inline(CAL.periods_array(CAL.date_lit(ref_date)))
    )
    # Ten rows: a fixed-size side, safe to broadcast.
    cond = F.col("date").between(F.col("start"), F.col("end"))
    return ledger_days.join(F.broadcast(periods), cond, "inner").select(
        "tenant", "channel", "date", "period"
    )


def _period_sums(grid: DataFrame, ledger: DataFrame, measures: dict[str, Column],
                 keys: list[str]) -> DataFrame:
    """Sum ledger measures over each grid row's closed date range (zero-filled).

    Each tenant's days are summed up once, into running totals. A range is the
    total at its end less that before its start, so the work grows with the days
    plus the ranges, not with their product.
    """
    before = F.date_sub("start", 1)
    marks = grid.select("tenant", F.explode(F.array(before, "end")).alias("date")).distinct()
    days = ledger.select("tenant", "date", *[m.alias(name) for name, m in measures.items()])
    daily = days.unionByName(marks, allowMissingColumns=True).groupBy("tenant", "date").agg(
        *[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in measures])
    # One row for each day, so that even the largest tenant's window stays small.
    so_far = Window.partitionBy("tenant").orderBy("date")
    totals = daily.select("tenant", "date", F.struct(*[F.sum(name).over(so_far).alias(name) for name in measures]).alias("total"))
    at_end = totals.select("tenant", F.col("date").alias("end"), F.col("total").alias("_until"))
    at_start = totals.select("tenant", F.col("date").alias("_before"), F.col("total").alias("_earlier"))
    found = grid.withColumn("_before", before).join(at_end, ["tenant", "end"]).join(at_start, ["tenant", "_before"])
    return found.select(*keys, *[(F.col(f"_until.{name}") - F.col(f"_earlier.{name}")).alias(name) for name in measures])


def call_period_totals(call_ledger: DataFrame, grid: DataFrame,
                       keys: list[str] | None = None) -> DataFrame:
    """Calls, cost (2 dp) and seconds per grid row; zeros for an empty period."""
    keys = keys or ["tenant", "period"]
    s = _period_sums(grid, call_ledger, {
        "calls": F.col("calls"), "cost": F.col("cost").cast(MONEY),
        "duration_sec": F.col("duration_sec"),
    }, keys + ["start"])
    return s.select(*keys, "start", F.col("calls").cast("long").alias("calls"),
                    F.bround(F.col("cost"), 2).alias("cost"),
                    F.col("duration_sec").cast("long").alias("duration_sec"))


def sms_period_totals(sms_ledger: DataFrame, grid: DataFrame,
                      keys: list[str] | None = None) -> DataFrame:
    """SMS cost (2 dp), count and units per grid row; zeros for an empty period."""
    keys = keys or ["tenant", "period"]
    s = _period_sums(grid, sms_ledger, {
        "cost": F.col("cost").cast(MONEY), "sms_count": F.col("sms_count"),
        "sms_units": F.col("sms_units"),
    }, keys)
    return s.select(*keys, F.bround(F.col("cost"), 2).alias("cost"),
                    F.col("sms_count").cast("long").alias("sms_count"),
                    F.col("sms_units").cast("long").alias("sms_units"))


def apply_period_floors(totals: DataFrame, floors: DataFrame,
                        keys: list[str] | None = None) -> DataFrame:
    """Raise calls, cost and duration to each matching floor; cost re-rounded to 2 dp.

    A floor matches (tenant, period) when its ``period_start`` is null or
    equals the period's start. ``totals`` must carry the period ``start``.
    """
    keys = keys or ["tenant", "period"]
    f = floors.select(
        F.col("tenant").alias("_ft"), F.col("period").alias("_fp"),
        F.col("period_start").alias("_fs"), F.col("calls").alias("_fc"),
        F.col("cost").cast(MONEY).alias("_fcost"), F.col("duration_sec").alias("_fd"),
    )
    cond = (totals["tenant"] == f["_ft"]) & (totals["period"] == f["_fp"]) & (
        f["_fs"].isNull() | (f["_fs"] == totals["start"])
    )
    j = totals.join(f, cond, "left")
    # At most one floor row per (tenant, period); max() also guards repeated rows.
    g = j.groupBy(*keys, "calls", "cost", "duration_sec").agg(
        F.max("_fc").alias("_fc"), F.max("_fcost").alias("_fcost"), F.max("_fd").alias("_fd")
    )
    return g.select(
        *keys,
        F.greatest("calls", "_fc").cast("long").alias("calls"),
        F.bround(F.greatest(F.col("cost").cast(MONEY), F.col("_fcost")), 2).alias("cost"),
        F.greatest("duration_sec", "_fd").cast("long").alias("duration_sec"),
    )


def grand_totals(call_floored: DataFrame, sms_totals: DataFrame,
                 periods: DataFrame) -> DataFrame:
    """Platform totals per period from rounded, floored tenant figures; re-rounded."""
    c = call_floored.groupBy("period").agg(
        F.sum("cost").alias("call_cost"), F.sum("calls").alias("call_calls")
    )
    s = sms_totals.groupBy("period").agg(
        F.sum("cost").alias("sms_cost"), F.sum("sms_count").alias("sms_count")
    )
    return periods.select("period").join(c, "period", "left").join(s, "period", "left").select(
        "period",
        R.round_money(F.coalesce(F.col("call_cost"), F.lit(0).cast(MONEY))).alias("call_cost"),
        F.coalesce("call_calls", F.lit(0)).cast("long").alias("call_calls"),
        R.round_money(F.coalesce(F.col("sms_cost"), F.lit(0).cast(MONEY))).alias("sms_cost"),
        F.coalesce("sms_count", F.lit(0)).cast("long").alias("sms_count"),
    )


def tenant_billing_summary(tenants: DataFrame, call_totals: DataFrame, sms_totals: DataFrame,
                           freshness: DataFrame) -> DataFrame:
    """Per configured tenant and period: call and SMS totals, name and freshness."""
    c = call_totals.select(
        "tenant", "period", F.col("calls").alias("call_calls"),
        F.col("cost").alias("call_cost"), F.col("duration_sec").alias("call_duration_sec"),
    )
    s = sms_totals.select(
        "tenant", "period", F.col("cost").alias("sms_cost"), "sms_count", "sms_units"
    )
    names = tenants.select("tenant", "name", "ordinal")
    out = c.join(s, ["tenant", "period"], "full").join(names, "tenant", "inner").join(
        freshness, "tenant", "left"
    )
    return out.select(
        "tenant", "name", "ordinal", "period",
        F.coalesce("call_calls", F.lit(0)).cast("long").alias("call_calls"),
        R.round_money(F.coalesce(F.col("call_cost"), F.lit(0).cast(MONEY))).alias("call_cost"),
        F.coalesce("call_duration_sec", F.lit(0)).cast("long").alias("call_duration_sec"),
        R.round_money(F.coalesce(F.col("sms_cost"), F.lit(0).cast(MONEY))).alias("sms_cost"),
        F.coalesce("sms_count", F.lit(0)).cast("long").alias("sms_count"),
        F.coalesce("sms_units", F.lit(0)).cast("long").alias("sms_units"),
        "latest_call_date", "latest_sms_date",
        F.coalesce("call_days_cached", F.lit(0)).cast("long").alias("call_days_cached"),
        F.coalesce("sms_days_cached", F.lit(0)).cast("long").alias("sms_days_cached"),
    )


def previous_fiscal_start(ref_date: _dt.date | str) -> Column:
    """1 April of the fiscal year before the one containing ``ref_date``."""
    return F.add_months(CAL.fiscal_year_start(CAL.date_lit(ref_date)), -12)


def billing_daily_export(ledger: DataFrame, tenants: DataFrame,
                         ref_date: _dt.date | str) -> DataFrame:
    """Ledger rows from the previous fiscal year's start onward, with display names."""
    names = tenants.select("tenant", "name")
    kept = ledger.where(F.col("date") >= previous_fiscal_start(ref_date))
    return kept.join(names, "tenant", "left").select(
        "tenant", "name", "channel", "date", "calls", F.col("cost").cast("double").alias("cost"),
        "duration_sec", "sms_count", "sms_units",
    )
