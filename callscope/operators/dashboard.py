"""Dashboard tables over the stored hourly rollup.

Input ``R`` is typed rollup rows (see ``sources.rollup_text.typed_rollup``)
after ``reclean_rollup``. Every breakdown is a hash aggregation whose rates
are ratios of sums, rounded half-even on the exact value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callscope.functions import cleaning as C
from callscope.functions import rounding as R
from callscope.functions import timeparse as T
from callscope.functions.cleaning import DEFAULT_VOCABULARY, Vocabulary

_DEC = "decimal(38,6)"


def reclean_rollup(typed: DataFrame, vocabulary: Vocabulary = DEFAULT_VOCABULARY) -> DataFrame:
    """Reapply language and use-case cleaning to stored rows; other columns unchanged."""
    return typed.withColumns({
        "language": C.clean_language(F.coalesce(F.col("language"), F.lit("unknown")), vocabulary),
        "use_case": C.clean_use_case(F.coalesce(F.col("use_case"), F.lit("UNKNOWN")), vocabulary),
    })


def _sums(*extra: Column) -> list[Column]:
    return [
        F.sum("total").alias("total"),
        F.sum("connected").alias("connected"),
        F.sum("success").alias("positive"),
        F.sum("failure").alias("negative"),
        F.sum("other").alias("other"),
        F.sum("disposed").alias("disposed"),
        F.sum(F.coalesce(F.col("duration_sec").try_cast(_DEC), F.lit(0))).alias("_duration"),
        *extra,
    ]


def _standard(df: DataFrame, conn_den: Column | None = None) -> DataFrame:
    """Standard metrics on summed rows: capped success and efficiency, connPct."""
    return df.withColumns({
        "success": R.capped(R.pct(F.col("positive"), F.col("connected"))),
        "efficiencyRate": R.capped(R.pct(F.col("disposed"), F.col("connected"))),
        "connPct": R.pct(F.col("connected"), conn_den if conn_den is not None else F.col("total")),
    })


STANDARD = ["total", "connected", "positive", "negative", "other", "disposed", "success",
            "efficiencyRate", "connPct"]


def _zero_long(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)


def dashboard_kpis(r: DataFrame) -> DataFrame:
    """One row of headline figures over the whole rollup; zeros on empty input."""
    per_company = r.groupBy("company_name").agg(F.sum("total").alias("_t"))
    active = per_company.agg(F.count_if(F.col("_t") > 0).cast("long").alias("companies_count"))
    sums = r.agg(*_sums())
    hours2 = R.ratio(F.coalesce(F.col("_duration"), F.lit(0)), F.lit(3600), 2, fractional=True)
    kpis = sums.select(
        _zero_long("total").alias("total_calls"),
        _zero_long("connected").alias("connected_calls"),
        _zero_long("positive"), _zero_long("negative"), _zero_long("other"),
        _zero_long("disposed"),
        F.bround(hours2.cast("decimal(38,2)"), 1).cast("double").alias("total_hours"),
    ).withColumn("listen_count", F.col("positive") + F.col("negative"))
    kpis = kpis.withColumns({
        "connect_rate": R.pct(F.col("connected_calls"), F.col("total_calls")),
        "efficiency_rate": R.pct(F.col("disposed"), F.col("connected_calls")),
        "listen_rate": R.pct(F.col("listen_count"), F.col("connected_calls")),
    })
    # Both sides are single-row global aggregates.
    out = kpis.join(F.broadcast(active), how="inner", on=F.lit(True))
    return out.select(
        "total_calls", "connected_calls", "connect_rate", "total_hours", "positive",
        "negative", "other", "disposed", "efficiency_rate", "listen_count", "listen_rate",
        F.coalesce("companies_count", F.lit(0)).cast("long").alias("companies_count"),
    )


def company_breakdown(r: DataFrame) -> DataFrame:
    """Per company with total > 0: standard metrics, listen, handle time and hours."""
    g = r.groupBy(F.col("company_name").alias("name")).agg(*_sums()).where(F.col("total") > 0)
    g = _standard(g).withColumns({
        "mht": R.ratio(F.col("_duration"), F.col("connected"), 1, fractional=True),
        "listen": F.col("positive") + F.col("negative"),
        "durationH": R.ratio(F.col("_duration"), F.lit(3600), 2, fractional=True),
    })
    return g.select("name", *STANDARD[:6], "success", "efficiencyRate", "connPct", "mht",
                    "listen", "durationH")


def region_breakdown(r: DataFrame) -> DataFrame:
    """Per stored region, leaving out null, empty and UNKNOWN."""
    kept = r.where(F.col("region").isNotNull() & ~F.col("region").isin("", "UNKNOWN"))
    g = kept.groupBy(F.col("region").alias("name")).agg(*_sums())
    return _standard(g).select("name", *STANDARD)


def use_case_breakdown(r: DataFrame) -> DataFrame:
    """Per recleaned use case, leaving out UNKNOWN."""
    g = r.where(F.col("use_case") != "UNKNOWN").groupBy(F.col("use_case").alias("name")).agg(
        *_sums()
    )
    return _standard(g).select("name", *STANDARD)


def title_case(c: Column) -> Column:
    """Upper-case the first letter of each alphabetic run and lower-case the rest."""
    parts = F.regexp_extract_all(c, F.lit(r"(\p{L}+|[^\p{L}]+)"), 1)
    return F.array_join(
        F.transform(parts, lambda p: F.concat(F.upper(F.substring(p, 1, 1)),
                                              F.lower(F.substring(p, 2, 1 << 30)))),
        "",
    )


def language_breakdown(r: DataFrame) -> DataFrame:
    """Per recleaned language except unknown; connPct is the share of all connected calls."""
    g = r.groupBy("language").agg(*_sums())
    overall = r.agg(F.sum("connected").alias("_all_connected"))
    # The right side is a single-row global aggregate.
    g = g.join(F.broadcast(overall), how="inner", on=F.lit(True))
    g = g.where(F.col("language") != "unknown").withColumn("name", title_case(F.col("language")))
    return _standard(g, F.col("_all_connected")).select("name", *STANDARD)


def dated(r: DataFrame) -> DataFrame:
    return r.where(F.col("date").isNotNull())


def date_trend(r: DataFrame) -> DataFrame:
    """Per parsed date, standard metrics, in date order."""
    g = dated(r).groupBy("date").agg(*_sums())
    return _standard(g).select("date", T.day_label(F.col("date")).alias("d"), *STANDARD)


def _hour_columns(text: Column) -> dict[str, Column]:
    return {
        "h": T.short_hour_label(text),
        "sort_hour": F.coalesce(T.parse_hour_label(text), F.lit(99)).cast("int"),
    }


def hour_profile(r: DataFrame) -> DataFrame:
    """Per clock-hour label (well-formed labels only), standard metrics, clock order."""
    kept = r.where(F.col("hour_text").rlike(T.hour_label_pattern()))
    g = kept.groupBy("hour_text").agg(*_sums()).withColumns(_hour_columns(F.col("hour_text")))
    return _standard(g).select("hour_text", "h", "sort_hour", *STANDARD)


def company_date_series(r: DataFrame) -> DataFrame:
    """Per company and parsed date: total, connected, positive and hours."""
    g = dated(r).groupBy(F.col("company_name").alias("tenant"), "date").agg(*_sums())
    return g.select(
        "tenant", "date", T.day_label(F.col("date")).alias("d"), "total", "connected",
        "positive", R.ratio(F.col("_duration"), F.lit(3600), 2, fractional=True).alias("durationH"),
    )


def company_hour_series(r: DataFrame) -> DataFrame:
    """Per company and hour label over dated rows; junk labels kept and sorted last."""
    kept = dated(r).where(F.col("hour_text").isNotNull())
    g = kept.groupBy(F.col("company_name").alias("tenant"), "hour_text").agg(*_sums())
    g = g.withColumns(_hour_columns(F.col("hour_text")))
    return g.select(
        "tenant", "hour_text", "h", "sort_hour", "total", "connected", "positive",
        R.ratio(F.col("_duration"), F.lit(3600), 2, fractional=True).alias("durationH"),
    )
