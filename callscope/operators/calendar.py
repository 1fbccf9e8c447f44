"""Billing calendar: reference dates, weeks, fiscal years and reporting periods.

Every operator works on a column of dates or instants, so a backfill over
many reference dates is one job. Periods are generated per row with
``inline`` over an array of structs instead of being joined in.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callscope.functions.timeparse import INDIA_TZ

# Local India time after which today's usage is considered complete.
CUTOFF_HOUR = 19
# First month of the fiscal year (April).
FISCAL_START_MONTH = 4

PERIODS = [
    "today", "this_week", "last_week", "current_month", "last_month_same_date",
    "last_month_total", "last_month_same_day", "rolling_12m", "this_year", "last_year",
]


def reference_date(run_at: Column, cutoff_hour: int = CUTOFF_HOUR, tz: str = INDIA_TZ) -> Column:
    """Instant -> India date, or the day before when local time is before the cutoff."""
    local = F.convert_timezone(None, F.lit(tz), run_at)
    return F.to_date(local - F.make_dt_interval(F.lit(0), F.lit(cutoff_hour)))


def week_start(d: Column) -> Column:
    """Monday on or before ``d``."""
    return F.date_sub(d, (F.dayofweek(d) + 5) % 7)


def fiscal_year_start(d: Column, start_month: int = FISCAL_START_MONTH) -> Column:
    """First day of the fiscal year containing ``d``."""
    shift = start_month - 1
    return F.add_months(F.trunc(F.add_months(d, -shift), "year"), shift)


def fiscal_label(fy_start: Column) -> Column:
    """``Apr 2025 – Mar 2026`` (en dash) for the fiscal year starting ``fy_start``."""
    return F.concat(
        F.date_format(fy_start, "MMM yyyy"), F.lit(" – "),
        F.date_format(F.date_add(F.add_months(fy_start, 12), -1), "MMM yyyy"),
    )


def fiscal_calendar(dates: DataFrame, col: str = "date") -> DataFrame:
    """Per date: its Monday-Sunday week, fiscal year bounds and fiscal-year labels."""
    d = F.col(col)
    fy = fiscal_year_start(d)
    return dates.select(
        d.alias("date"),
        week_start(d).alias("week_start"),
        F.date_add(week_start(d), 6).alias("week_end"),
        fy.alias("fy_start"),
        F.date_add(F.add_months(fy, 12), -1).alias("fy_end"),
        fiscal_label(fy).alias("this_year_label"),
        fiscal_label(F.add_months(fy, -12)).alias("last_year_label"),
    )


def periods_array(d: Column) -> Column:
    """The ten named closed intervals for reference date ``d``, as array<struct>."""
    w = week_start(d)
    m = F.trunc(d, "month")
    f = fiscal_year_start(d)

    def p(name: str, start: Column, end: Column) -> Column:
        return F.struct(F.lit(name).alias("period"), start.alias("start"), end.alias("end"))

    return F.array(
        p("today", d, d),
        p("this_week", w, d),
        p("last_week", F.date_add(w, -7), F.date_add(w, -1)),
        p("current_month", m, d),
        p("last_month_same_date", F.add_months(m, -1), F.add_months(d, -1)),
        p("last_month_total", F.add_months(m, -1), F.date_add(m, -1)),
        p("last_month_same_day", F.add_months(d, -1), F.add_months(d, -1)),
        p("rolling_12m", F.add_months(d, -12), d),
        p("this_year", f, d),
        p("last_year", F.add_months(f, -12), F.date_add(f, -1)),
    )


def reporting_periods(dates: DataFrame, col: str = "ref_date") -> DataFrame:
    """Ten rows (period, start, end) per reference date."""
    return dates.select(F.col(col).alias("ref_date"), F.inline(periods_array(F.col(col))))


def date_lit(d: _dt.date | str) -> Column:
    """A date literal from a date or ISO text."""
    if isinstance(d, str):
        d = _dt.date.fromisoformat(d)
    return F.make_date(F.lit(d.year), F.lit(d.month), F.lit(d.day))


def periods_for(spark, ref_date: _dt.date | str) -> DataFrame:
    """The ten periods of one reference date as a small DataFrame."""
    return spark.range(1).select(date_lit(ref_date).alias("ref_date")).transform(
        reporting_periods
    )
