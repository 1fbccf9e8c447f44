"""Results do not depend on the session time zone."""

from pyspark.sql import functions as F

from callscope.functions import timeparse as T
from callscope.plans import billing_queries, session_queries
from compare import differences


def snapshot(spark, folder):
    created = session_queries.session_created_at(spark, folder).select(
        "session_id", F.date_format(T.utc_wall_clock(F.col("created_ts")), "yyyy-MM-dd HH:mm:ss.SSSSSS"))
    event = session_queries.session_time_buckets(spark, folder)
    refs = billing_queries.billing_reference_date(spark, folder).select(
        F.date_format(T.utc_wall_clock(F.col("run_at")), "yyyy-MM-dd HH:mm:ss"), "ref_date")
    periods = billing_queries.reporting_periods(spark, folder)
    rollup = session_queries.hourly_rollup(spark, folder)
    return [[tuple(r) for r in df.collect()] for df in (created, event, refs, periods, rollup)]


def test_session_time_zone_does_not_change_results(spark, data_root):
    import os
    folder = os.path.join(data_root, "sf0.001")
    utc = snapshot(spark, folder)
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        other = snapshot(spark, folder)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    for a, b in zip(utc, other):
        assert differences(a, b) == []
