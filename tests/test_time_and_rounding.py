"""Time parsing, labels, exact rounding and the billing calendar."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from callscope.functions import rounding as R
from callscope.functions import timeparse as T
from callscope.operators import calendar as CAL
from callscope.operators.incremental import instant_lit


def one_col(spark, expr, values, schema="v string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, {schema}")
    return [r.out for r in df.select("i", expr(F.col("v")).alias("out")).orderBy("i").collect()]


def wall(spark, expr, values):
    """Evaluate a timestamp expression and return wall-clock text (zone independent)."""
    return one_col(spark, lambda c: F.date_format(T.utc_wall_clock(expr(c)), "yyyy-MM-dd HH:mm:ss.SSSSSS"),
                   values)


CREATED = {
    "2026-03-01T09:42:33+05:30": "2026-03-01 09:42:33.000000",
    '{"$date": "2026-02-19T06:05:41.724Z"}': "2026-02-19 06:05:41.724000",
    "2026-03-08 15:20:07": "2026-03-08 15:20:07.000000",
    " 2026-03-01T09:42:33Z ": "2026-03-01 09:42:33.000000",
    "2026-03-01T09:42:33.1234567Z": "2026-03-01 09:42:33.123456",
    "2026-03-01T09:42:33-04:00": "2026-03-01 09:42:33.000000",
    "": None, "null": None, "0": None, "Invalid Date": None, None: None,
    "2026-02-30T10:00:00Z": None, "2026-03-01T24:00:00Z": None, "01/03/2026 10:00": None,
}


def test_created_at(spark):
    values = list(CREATED)
    assert wall(spark, T.parse_created_at, values) == [CREATED[v] for v in values]


def test_start_time_strict_and_lenient(spark):
    values = ["2026-03-01 10:11:12", "2026-03-01T10:11:12", " 2026-3-1 1:2:3 ",
              "01/03/2026 10:11", "", None, "2026-02-30 10:00:00", "2026-03-01 10:11:60"]
    strict = one_col(spark, lambda c: F.date_format(T.parse_start_time(c), "yyyy-MM-dd HH:mm:ss"),
                     values)
    lenient = one_col(spark, lambda c: F.date_format(T.parse_start_time(c, True),
                                                     "yyyy-MM-dd HH:mm:ss"), values)
    assert strict == ["2026-03-01 10:11:12", None, None, None, None, None, None, None]
    assert lenient == ["2026-03-01 10:11:12", "2026-03-01 10:11:12", "2026-03-01 01:02:03",
                       None, None, None, None, None]


def test_event_time_fallbacks(spark):
    df = spark.createDataFrame([
        (1, "2026-03-01 10:11:12", "2026-03-05T00:00:00Z"),
        (2, "bad", "2026-03-05T01:02:03.5Z"),
        (3, None, None),
        (4, "", "Invalid Date"),
    ], "i int, s string, c string")
    out = [r.t for r in df.select("i", F.date_format(T.event_time(F.col("s"), F.col("c")),
                                                     "yyyy-MM-dd HH:mm:ss").alias("t"))
           .orderBy("i").collect()]
    assert out == ["2026-03-01 10:11:12", "2026-03-05 01:02:03", "2020-01-01 00:00:00",
                   "2020-01-01 00:00:00"]


def test_hour_labels(spark):
    assert one_col(spark, T.hour_label, [0, 12, 15, 23, 1], "v int") == [
        "12:00:00 AM", "12:00:00 PM", "03:00:00 PM", "11:00:00 PM", "01:00:00 AM"]


def test_hour_label_parsing(spark):
    values = ["03:00:00 PM", "12:00:00 AM", "12:00:00 PM", "13:00:00 PM", "junk", "3:00:00 AM",
              "11:30:00 PM"]
    assert one_col(spark, T.short_hour_label, values) == [
        "3:00 PM", "12:00 AM", "12:00 PM", "13:00:00 PM", "junk", "3:00 AM", "11:30 PM"]
    assert one_col(spark, T.parse_hour_label, values) == [15, 0, 12, None, None, 3, 23]


def test_label_dates(spark):
    values = ["05-01-2026", "2026-01-05", " 05-01-2026 ", "31-02-2026", "", None, "5-1-2026"]
    out = one_col(spark, T.parse_label_date, values)
    assert out == [dt.date(2026, 1, 5), dt.date(2026, 1, 5), dt.date(2026, 1, 5), None, None,
                   None, None]
    assert one_col(spark, T.day_label, [dt.date(2026, 1, 5)], "v date") == ["05 Jan 2026"]


@pytest.mark.parametrize("num,den,digits,scale,expected", [
    (1, 8, 2, 100, 12.5), (1, 3, 2, 100, 33.33), (2, 3, 2, 100, 66.67),
    (1, 800, 2, 100, 0.12), (3, 800, 2, 100, 0.38), (-1, 800, 2, 100, -0.12),
    (5, 4, 2, 100, 125.0), (7, 0, 2, 100, 0.0), (0, 5, 2, 100, 0.0),
    (1, 3, 6, 100, 33.333333), (45, 3600, 2, 1, 0.01), (18, 3600, 2, 1, 0.0),
    (54, 3600, 2, 1, 0.02), (10**15, 7, 4, 100, 14285714285714285.7143),
])
def test_exact_half_even(spark, num, den, digits, scale, expected):
    row = spark.range(1).select(
        R.ratio(F.lit(num).cast("long"), F.lit(den).cast("long"), digits, scale_by=scale)
        .alias("r")).first()
    assert row.r == expected


def test_fractional_ratio(spark):
    row = spark.range(1).select(
        R.ratio(F.lit(5400.5), F.lit(3600), 2, fractional=True).alias("h"),
        R.ratio(F.lit(123.25), F.lit(2), 1, fractional=True).alias("m"),
    ).first()
    assert (row.h, row.m) == (1.5, 61.6)


def test_reference_date_flip(spark):
    df = spark.range(1).select(
        CAL.reference_date(instant_lit("2026-06-01T13:29:59Z")).alias("a"),
        CAL.reference_date(instant_lit("2026-06-01T13:30:00Z")).alias("b"),
    ).first()
    assert (df.a, df.b) == (dt.date(2026, 5, 31), dt.date(2026, 6, 1))


def periods(spark, d):
    rows = CAL.periods_for(spark, d).collect()
    return {r.period: (r.start, r.end) for r in rows}


def test_periods_examples(spark):
    p = periods(spark, "2001-03-31")
    assert p["last_month_same_day"] == (dt.date(2001, 2, 28), dt.date(2001, 2, 28))
    assert p["last_month_total"] == (dt.date(2001, 2, 1), dt.date(2001, 2, 28))
    assert p["last_year"] == (dt.date(1999, 4, 1), dt.date(2000, 3, 31))
    assert p["this_year"] == (dt.date(2000, 4, 1), dt.date(2001, 3, 31))
    p = periods(spark, "2000-02-29")
    assert p["rolling_12m"] == (dt.date(1999, 2, 28), dt.date(2000, 2, 29))
    p = periods(spark, "2001-04-01")
    assert p["this_year"] == (dt.date(2001, 4, 1), dt.date(2001, 4, 1))
    assert p["this_week"] == (dt.date(2001, 3, 26), dt.date(2001, 4, 1))
    assert p["last_week"] == (dt.date(2001, 3, 19), dt.date(2001, 3, 25))
    assert len(p) == 10


def test_periods_match_python_calendar(spark):
    """Every day over several years against plain Python date arithmetic."""
    import calendar

    def minus_months(d, n):
        y, m = divmod(d.year * 12 + d.month - 1 - n, 12)
        return dt.date(y, m + 1, min(d.day, calendar.monthrange(y, m + 1)[1]))

    days = [dt.date(1999, 12, 25) + dt.timedelta(days=i) for i in range(900)]
    df = spark.createDataFrame([(d,) for d in days], "ref_date date")
    got = {(r.ref_date, r.period): (r.start, r.end)
           for r in CAL.reporting_periods(df).collect()}
    for d in days:
        w = d - dt.timedelta(days=d.weekday())
        m = d.replace(day=1)
        f = dt.date(d.year if d.month >= 4 else d.year - 1, 4, 1)
        want = {
            "today": (d, d), "this_week": (w, d),
            "last_week": (w - dt.timedelta(days=7), w - dt.timedelta(days=1)),
            "current_month": (m, d),
            "last_month_same_date": (minus_months(m, 1), minus_months(d, 1)),
            "last_month_total": (minus_months(m, 1), m - dt.timedelta(days=1)),
            "last_month_same_day": (minus_months(d, 1), minus_months(d, 1)),
            "rolling_12m": (minus_months(d, 12), d), "this_year": (f, d),
            "last_year": (minus_months(f, 12), f - dt.timedelta(days=1)),
        }
        for k, v in want.items():
            assert got[(d, k)] == v, (d, k)


def test_fiscal_labels(spark):
    df = spark.createDataFrame([(dt.date(2026, 3, 31),), (dt.date(2026, 4, 1),)], "date date")
    rows = CAL.fiscal_calendar(df).orderBy("date").collect()
    assert rows[0].this_year_label == "Apr 2025 – Mar 2026"
    assert rows[0].last_year_label == "Apr 2024 – Mar 2025"
    assert rows[1].fy_start == dt.date(2026, 4, 1) and rows[1].fy_end == dt.date(2027, 3, 31)
    assert rows[0].week_start == dt.date(2026, 3, 30) and rows[0].week_end == dt.date(2026, 4, 5)
