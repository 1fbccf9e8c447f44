"""Reader for daily ledgers kept as one nested JSON text per tenant.

A text maps channel to day to measures:
``{"call": {"2026-01-14": {"calls": 12, "cost": 30.5, "duration_sec": 800}}}``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callscope.operators.billing import CALL, SMS

MEASURES = {CALL: ("calls", "duration_sec"), SMS: ("sms_count", "sms_units")}
_UNREADABLE = "_unreadable"
# Every level is read as text first, so that one odd value cannot spoil its neighbours.
_CHANNELS = f"{CALL} string, {SMS} string, {_UNREADABLE} string"
_DAY = "cost string, " + ", ".join(f"{name} string" for names in MEASURES.values() for name in names)


def ledger_entries(texts: DataFrame) -> DataFrame:
    """(tenant, channel, day, date, measures) of every entry of ``texts`` (tenant, body).

    ``date`` is null where the day key is not a real date written
    ``yyyy-MM-dd``. A text that is null or not valid JSON as a whole gives
    one row with a null channel.
    """
    parsed = F.from_json("body", _CHANNELS, {"columnNameOfCorruptRecord": _UNREADABLE})
    read = texts.select("tenant", parsed.alias("found"))
    readable = F.col("found").isNotNull() & F.col(f"found.{_UNREADABLE}").isNull()
    channels = F.array(*[F.struct(F.lit(name).alias("channel"), F.from_json(f"found.{name}", "map<string,string>").alias("days"))
                         for name in MEASURES])
    nothing = F.array(F.struct(F.lit(None).cast("string").alias("channel"),
                               F.create_map(F.lit(""), F.lit(None).cast("string")).alias("days")))
    day = F.col("day")
    return (read.select("tenant", F.inline(F.when(readable, channels).otherwise(nothing)))
            .select("tenant", "channel", F.explode("days").alias("day", "measures"))
            .withColumn("date", F.when(day.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), day.try_cast("date"))))


def imported_ledger(entries: DataFrame) -> DataFrame:
    """Ledger rows of the dated entries, in the columns of the stored ledger, cost unrounded.

    Missing and null measures are 0; those of the other channel are null.
    """
    def count(channel: str, name: str) -> Column:
        value = F.col(f"found.{name}").try_cast("decimal(38,6)").try_cast("long")
        return F.when(F.col("channel") == channel, F.coalesce(value, F.lit(0))).alias(name)

    return entries.where("date is not null").withColumn("found", F.from_json("measures", _DAY)).select(
        "tenant", "channel", "date", F.coalesce(F.col("found.cost").try_cast("double"), F.lit(0.0)).alias("cost"),
        *[count(channel, name) for channel, names in MEASURES.items() for name in names])


def set_aside(entries: DataFrame) -> DataFrame:
    """(tenant, channel, day) of skipped day keys; channel is null where the whole text is unreadable."""
    return entries.where("date is null").select("tenant", "channel", "day")
