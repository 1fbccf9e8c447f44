"""Assembly of the dashboard and billing report documents.

A document is one row of struct, array and map columns built from already
aggregated rows (``collect_list`` then ``array_sort``). The dashboard reads
the rollup once: every grouping is a keyed projection of the same rows,
aggregated together. Only finished report rows are collected this way; the
flat tables remain the scalable interface.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callscope.functions import rounding as R
from callscope.functions import timeparse as T
from callscope.operators import calendar as CAL
from callscope.operators import dashboard as D


def _sorted_by(arr, field: str):
    """Sort an array of structs by one orderable field (other fields may be maps)."""
    return F.array_sort(arr, lambda a, b: F.when(a[field] < b[field], -1)
                        .when(a[field] > b[field], 1).otherwise(0))


def _by_period(entries: Column) -> Column:
    """Map entries (struct whose first field is ``period``) in reporting-period order."""
    order = F.array(*[F.lit(p) for p in CAL.PERIODS])
    return F.map_from_entries(F.array_sort(entries, lambda a, b: (
        F.array_position(order, a["period"]) - F.array_position(order, b["period"])).cast("int")))


def _side_by_side(frames: list[DataFrame]) -> DataFrame:
    # Every frame is a single-row aggregate, so each join pairs one row with one row.
    return reduce(lambda a, b: a.join(F.broadcast(b), how="inner", on=F.lit(True)), frames)


_SUMS = ["total", "connected", "success", "failure", "other", "disposed"]


def _key(part: str, where: Column | None = None, name: Column | None = None, date: Column | None = None,
         hour: Column | None = None) -> Column:
    """The key under which a rollup row counts in one part of the document; null where it doesn't."""
    key = F.struct(
        F.lit(part).alias("part"), (F.lit(None) if name is None else name).cast("string").alias("k_name"),
        (F.lit(None) if date is None else date).cast("date").alias("k_date"),
        (F.lit(None) if hour is None else hour).cast("string").alias("k_hour"))
    return key if where is None else F.when(where, key)


def _dashboard_sums(r: DataFrame) -> DataFrame:
    """Every dashboard grouping in one scan: each row is exploded to its keys, then summed once."""
    dated = F.col("date").isNotNull()
    keys = F.array(
        _key("kpis"),
        _key("company", name=F.col("company_name")),
        _key("region", F.col("region").isNotNull() & ~F.col("region").isin("", "UNKNOWN"), name=F.col("region")),
        _key("usecase", F.col("use_case") != "UNKNOWN", name=F.col("use_case")),
        _key("language", name=F.col("language")),
        _key("date", dated, date=F.col("date")),
        _key("hour", F.col("hour_text").rlike(T.hour_label_pattern()), hour=F.col("hour_text")),
        _key("compDate", dated, name=F.col("company_name"), date=F.col("date")),
        _key("compHour", dated & F.col("hour_text").isNotNull(), name=F.col("company_name"), hour=F.col("hour_text")),
    )
    duration = F.coalesce(F.col("duration_sec").try_cast("decimal(38,6)"), F.lit(0))
    rows = r.select(F.explode(F.filter(keys, lambda key: key.isNotNull())).alias("key"), *_SUMS, duration.alias("dur"))
    return rows.groupBy("key").agg(*[F.sum(c).alias(c) for c in [*_SUMS, "dur"]]).select("key.*", *_SUMS, "dur")


_STD = ["total", "connected", "positive", "negative", "other", "disposed", "success",
        "efficiencyRate", "connPct"]


def _fields(x, names: list[str]) -> list[Column]:
    return [x[n].alias(n) for n in names]


def _sorted_by_fields(arr: Column, fields: list[str]) -> Column:
    """Sort an array of structs by several orderable fields, in order."""
    def cmp(a, b):
        out = F.lit(0)
        for f in reversed(fields):
            out = F.when(a[f] < b[f], -1).when(a[f] > b[f], 1).otherwise(out)
        return out
    return F.array_sort(arr, cmp)


def dashboard_document(r: DataFrame, as_of: Column) -> DataFrame:
    """The dashboard document over recleaned rollup rows ``r``, in one pass over ``r``.

    Three aggregations: sums per dashboard key (every metric is computed on
    these rows as plain columns), rows collected per part (and per tenant for
    the two series), and the final single-row document, which only arranges
    fields.
    """
    dur = F.col("dur")
    positive, negative = F.col("success"), F.col("failure")
    g = _dashboard_sums(r).select(
        "part", "k_name", "k_date", "k_hour", "total", "connected",
        positive.alias("positive"), negative.alias("negative"), "other", "disposed",
        R.capped(R.pct(positive, F.col("connected"))).alias("success"),
        R.capped(R.pct(F.col("disposed"), F.col("connected"))).alias("efficiencyRate"),
        R.pct(F.col("connected"), F.col("total")).alias("connPct"),
        R.ratio(dur, F.col("connected"), 1, fractional=True).alias("mht"),
        (positive + negative).alias("listen"),
        R.ratio(dur, F.lit(3600), 2, fractional=True).alias("durationH"),
        F.bround(R.ratio(dur, F.lit(3600), 2, fractional=True).cast("decimal(38,2)"), 1)
        .cast("double").alias("total_hours"),
        R.pct(F.col("disposed"), F.col("connected")).alias("efficiency_rate"),
        R.pct(positive + negative, F.col("connected")).alias("listen_rate"),
        D.title_case(F.col("k_name")).alias("title"),
        T.short_hour_label(F.col("k_hour")).alias("h"),
        F.coalesce(T.parse_hour_label(F.col("k_hour")), F.lit(99)).cast("int").alias("sort_hour"),
        T.day_label(F.col("k_date")).alias("d"),
    )
    series = F.col("part").isin("compDate", "compHour")
    per = g.groupBy("part", F.when(series, F.col("k_name")).alias("tenant")).agg(
        F.collect_list(F.struct(*[c for c in g.columns if c != "part"])).alias("rows"))

    def rows_of(part: str) -> Column:
        return F.max(F.when(F.col("part") == part, F.col("rows")))

    def series_of(part: str) -> Column:
        return F.map_from_entries(_sorted_by(F.collect_list(
            F.when(F.col("part") == part, F.struct("tenant", "rows"))), "tenant"))

    doc = per.agg(
        *[rows_of(p).alias(f"p_{p}") for p in ("kpis", "company", "region", "usecase",
                                                "language", "date", "hour")],
        series_of("compDate").alias("p_compDate"), series_of("compHour").alias("p_compHour"),
    )
    empty = F.array()

    def arr(name: str) -> Column:
        return F.coalesce(F.col(f"p_{name}"), empty)

    kpi = F.get(arr("kpis"), F.lit(0))

    def k(field: str, typ: str = "long") -> Column:
        return F.coalesce(kpi[field], F.lit(0)).cast(typ)

    kpis = F.struct(
        k("total").alias("total_calls"), k("connected").alias("connected_calls"),
        k("connPct", "double").alias("connect_rate"),
        k("total_hours", "double").alias("total_hours"),
        k("positive").alias("positive"), k("negative").alias("negative"),
        k("other").alias("other"), k("disposed").alias("disposed"),
        k("efficiency_rate", "double").alias("efficiency_rate"),
        k("listen").alias("listen_count"), k("listen_rate", "double").alias("listen_rate"),
        F.size(F.filter(arr("company"), lambda x: x["total"] > 0)).cast("long")
        .alias("companies_count"),
    )

    def named(part: str, names: list[str], where=None) -> Column:
        rows = arr(part) if where is None else F.filter(arr(part), where)
        return F.transform(_sorted_by_fields(rows, ["k_name"]), lambda x: F.struct(
            x["k_name"].alias("name"), *_fields(x, names)))

    language = F.transform(
        _sorted_by_fields(F.filter(arr("language"), lambda x: x["k_name"] != "unknown"),
                          ["title"]),
        lambda x: F.struct(x["title"].alias("name"), *_fields(x, _STD[:-1]),
                           R.pct(x["connected"], k("connected")).alias("connPct")))
    date = F.transform(_sorted_by_fields(arr("date"), ["k_date"]),
                       lambda x: F.struct(x["d"].alias("d"), *_fields(x, _STD)))
    hour = F.transform(_sorted_by_fields(arr("hour"), ["sort_hour", "h", "k_hour"]),
                       lambda x: F.struct(x["h"].alias("h"), *_fields(x, _STD)))

    def series_rows(col: str, label: str, order: list[str]) -> Column:
        return F.transform_values(F.col(col), lambda _, v: F.transform(
            _sorted_by_fields(v, order), lambda x: F.struct(
                x[label].alias(label),
                *_fields(x, ["total", "connected", "positive", "durationH"]))))

    stamp = F.concat(F.date_format(T.india_wall_clock(as_of), "yyyy-MM-dd HH:mm:ss"),
                     F.lit(" IST"))
    return doc.select(
        kpis.alias("kpis"),
        named("company", [*_STD, "mht", "listen", "durationH"],
              where=lambda x: x["total"] > 0).alias("company"),
        named("region", _STD).alias("region"), named("usecase", _STD).alias("usecase"),
        language.alias("language"), date.alias("date"), hour.alias("hour"),
        series_rows("p_compDate", "d", ["k_date"]).alias("compDateData"),
        series_rows("p_compHour", "h", ["sort_hour", "h", "k_hour"]).alias("compHourData"),
        stamp.alias("last_updated"),
    )


def billing_document(*, run_at: Column, ref_date: Column, periods: DataFrame,
                     totals: DataFrame, summary: DataFrame, daily: DataFrame) -> DataFrame:
    """The billing report document.

    ``periods``: (period, start, end) for the reference date; ``totals``: grand
    totals per period; ``summary``: per tenant and period with floored call
    totals, SMS totals, name, ordinal and freshness; ``daily``: the daily export.
    """
    spark = periods.sparkSession
    fy = spark.range(1).select(ref_date.alias("d")).select(
        F.struct(
            CAL.fiscal_label(CAL.fiscal_year_start(F.col("d"))).alias("this_year_label"),
            CAL.fiscal_label(F.add_months(CAL.fiscal_year_start(F.col("d")), -12)).alias("last_year_label"),
        ).alias("fiscal_year")
    )
    meta = periods.agg(_by_period(F.collect_list(F.struct(
        "period", F.struct(F.col("start").cast("string").alias("start"),
                           F.col("end").cast("string").alias("end"))
    ))).alias("period_meta"))
    tot = totals.agg(_by_period(F.collect_list(F.struct(
        "period", F.struct("call_cost", "call_calls", "sms_cost", "sms_count")
    ))).alias("totals"))
    per_tenant = summary.groupBy("tenant", "name", "ordinal").agg(
        _by_period(F.collect_list(F.struct(
            "period", F.struct(F.col("call_calls").alias("calls"), F.col("call_cost").alias("cost"),
                               F.col("call_duration_sec").alias("duration_sec"))
        ))).alias("call"),
        _by_period(F.collect_list(F.struct(
            "period", F.struct(F.col("sms_cost").alias("cost"), "sms_count", "sms_units")
        ))).alias("sms"),
        F.first("latest_call_date").cast("string").alias("latest_call_date"),
        F.first("latest_sms_date").cast("string").alias("latest_sms_date"),
        F.first("call_days_cached").alias("call_days_cached"),
        F.first("sms_days_cached").alias("sms_days_cached"),
    )
    companies = per_tenant.agg(F.coalesce(F.transform(
        _sorted_by(F.collect_list(F.struct(
            "ordinal", "name", "tenant", "call", "sms", "latest_call_date", "latest_sms_date",
            "call_days_cached", "sms_days_cached",
        )), "ordinal"),
        lambda x: F.struct(
            x["name"].alias("name"), x["tenant"].alias("db"), x["call"].alias("call"),
            x["sms"].alias("sms"), x["latest_call_date"].alias("latest_call_date"),
            x["latest_sms_date"].alias("latest_sms_date"),
            x["call_days_cached"].alias("call_days_cached"),
            x["sms_days_cached"].alias("sms_days_cached"),
        ),
    ), F.array()).alias("companies"))
    day = F.col("date").cast("string")
    per_day = daily.groupBy("tenant").agg(
        F.first("name").alias("name"),
        F.map_from_entries(F.array_sort(F.collect_list(F.when(
            F.col("channel") == "call",
            F.struct(day.alias("k"), F.struct("calls", "cost", "duration_sec").alias("v")),
        )))).alias("call"),
        F.map_from_entries(F.array_sort(F.collect_list(F.when(
            F.col("channel") == "sms",
            F.struct(day.alias("k"), F.struct("cost", "sms_count", "sms_units").alias("v")),
        )))).alias("sms"),
    )
    daily_doc = per_day.agg(F.map_from_entries(_sorted_by(F.collect_list(F.struct(
        "tenant", F.struct("name", "call", "sms")
    )), "tenant")).alias("daily_data"))
    head = spark.range(1).select(
        F.concat(F.date_format(T.utc_wall_clock(run_at), "yyyy-MM-dd HH:mm"),
                 F.lit(" UTC")).alias("last_updated"),
        ref_date.cast("string").alias("reference_date"),
    )
    return _side_by_side([head, fy, meta, tot, companies, daily_doc])
