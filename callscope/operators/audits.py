"""Comparisons between tables that should agree, and a report of raw texts.

The two sides of a comparison are stacked and summed by key rather than
joined, so a day that only one side knows needs no special treatment and a
tenant with very many days combines before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callscope.functions import cleaning as C
from callscope.operators import billing as B
from callscope.operators import sessions as S

# Reported field -> flat column holding its raw text, and its cleaner.
RAW_FIELDS = {
    "language": ("language_detected", C.clean_language),
    "state": ("state", C.clean_state),
    "region": ("region", C.clean_region),
    "use_case": ("campaign_flag", C.clean_use_case),
    "outcome": ("disposition_code", C.outcome),
}


def raw_value_report(docs: DataFrame) -> DataFrame:
    """Each raw text of the cleaned fields with its cleaned value, its calls and its tenants.

    Copies of a call count once; null texts are left out. Texts are cleaned
    after counting, once per distinct text.
    """
    calls = S.flatten_sessions(docs).select(
        "session_id", "tenant", *[column for column, _ in RAW_FIELDS.values()]).distinct()
    texts = F.array(*[F.struct(F.lit(field).alias("field"), F.col(column).alias("raw"))
                      for field, (column, _) in RAW_FIELDS.items()])
    counted = (calls.select("tenant", F.inline(texts)).where("raw is not null")
               .groupBy("field", "raw", "tenant").agg(F.count("*").alias("sessions"))
               .groupBy("field", "raw").agg(F.sum("sessions").alias("sessions"), F.count("*").alias("tenants")))
    cleaned = F.coalesce(*[F.when(F.col("field") == field, clean(F.col("raw")))
                           for field, (_, clean) in RAW_FIELDS.items()])
    return counted.select("field", "raw", cleaned.alias("cleaned"), "sessions", "tenants")


def usage_against_billing(docs: DataFrame, call_ledger: DataFrame) -> DataFrame:
    """Per tenant and day: calls made and calls billed, 0 on a side without that day."""
    calls = S.with_call_fields(S.flatten_sessions(docs)).select(
        "session_id", "tenant", F.col("event_date").alias("date"), "connected", "duration_sec").distinct()
    made = calls.groupBy("tenant", "date").agg(
        F.count("*").alias("made_calls"), F.count_if("connected").alias("connected_calls"),
        F.sum("duration_sec").alias("made_seconds"))
    billed = call_ledger.select("tenant", "date", F.col("calls").alias("billed_calls"),
                                F.col("duration_sec").alias("billed_seconds"), F.col("cost").alias("billed_cost"))
    counts = ["made_calls", "connected_calls", "made_seconds", "billed_calls", "billed_seconds"]
    sums = [F.coalesce(F.sum(name), F.lit(0)).cast("long").alias(name) for name in counts]
    return (made.unionByName(billed, allowMissingColumns=True).groupBy("tenant", "date")
            .agg(*sums, F.coalesce(F.sum("billed_cost").cast("double"), F.lit(0.0)).alias("billed_cost"))
            .withColumn("call_gap", F.col("billed_calls") - F.col("made_calls")))


def ledger_corrections(stored: DataFrame, billed: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Compare every stored ledger day with the billing documents' sums.

    ``cutoffs`` holds (tenant, channel, since): the next refresh rereads days
    after ``since``, and all days of a pair without one. Costs are compared in
    cents. Status is ``missing`` (only billed), ``gone`` (only stored),
    ``changed`` or ``same``.
    """
    call = F.col("channel") == B.CALL

    def measures(ledger: DataFrame, side: str) -> DataFrame:
        def number(calls: str, sms: str) -> Column:
            return F.coalesce(F.when(call, F.col(calls)).otherwise(F.col(sms)), F.lit(0))

        found = F.struct(number("calls", "sms_count").alias("count"), number("duration_sec", "sms_units").alias("units"),
                         F.coalesce(F.col("cost").cast(B.MONEY), F.lit(0).cast(B.MONEY)).alias("cost"))
        return ledger.select("tenant", "channel", "date", found.alias(side))

    def cents(side: str) -> Column:
        return F.bround(F.col(f"{side}.cost"), 2)

    # Each side has one row per day, so the largest is that row.
    days = (measures(stored, "stored").unionByName(measures(billed, "billed"), allowMissingColumns=True)
            .groupBy("tenant", "channel", "date").agg(F.max("stored").alias("stored"), F.max("billed").alias("billed")))
    equal = ((F.col("stored.count") == F.col("billed.count")) & (F.col("stored.units") == F.col("billed.units"))
             & (cents("stored") == cents("billed")))
    status = (F.when(F.col("stored").isNull(), "missing").when(F.col("billed").isNull(), "gone")
              .when(equal, "same").otherwise("changed"))
    return days.join(cutoffs.select("tenant", "channel", "since"), ["tenant", "channel"], "left").select(
        "tenant", "channel", "date", status.alias("status"),
        F.coalesce(F.col("date") > F.col("since"), F.lit(True)).alias("rereads"),
        *[F.coalesce(F.col(f"{side}.count"), F.lit(0)).cast("long").alias(f"{side}_count") for side in ("stored", "billed")],
        *[F.coalesce(F.col(f"{side}.cost").cast("double"), F.lit(0.0)).alias(f"{side}_cost") for side in ("stored", "billed")])
