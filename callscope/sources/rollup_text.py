"""The stored hourly rollup as text: read it back typed, and export it as CSV.

The rollup is exported as a 21-column CSV for spreadsheets and the dashboard.
Older exports lack some columns and hold counters such as ``3.0``, empty
text or ``NA``; reading applies the project's defaults so every row counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callscope.functions.text import utrim
from callscope.functions.timeparse import parse_label_date

# Columns of the export in order: header, column of the rollup, column of the stored text (None: derived, not read back).
EXPORT_COLUMNS = [
    ("Company name", "company_name", "company_name"), ("State", "state", "state"),
    ("Use case wise", "use_case", "use_case"), ("Language", "language", "language"), ("Region", "region", "region"),
    ("Date", "date_text", "date_text"), ("Hour", "hour_text", "hour_text"),
    ("Total_calls", "total", "total_calls"), ("Connected_calls", "connected", "connected_calls"),
    ("Connected rate", "connected_rate", None),
    ("Total_duration_seconds", "duration_sec", "total_duration_seconds"),
    ("Total_duration_minutes", "duration_minutes", None), ("Total_duration_hours", "duration_hours", None),
    ("Positive disposition", "success", "positive_disposition"),
    ("Negative disposition", "failure", "negative_disposition"),
    ("Other disposition", "other", "other_disposition"), ("Disposed calls", "disposed", "disposed_calls"),
    ("Success rate", "success_rate", None), ("Efficiency rate", "efficiency_rate", None),
    ("Listen Count", "listen", None), ("Listen rate", "listen_rate", None),
]

KEY_TEXT = ["company_name", "state", "use_case", "language", "region", "date_text", "hour_text"]

TYPED_COLUMNS = [
    "company_name", "state", "use_case", "language", "region", "date_text", "hour_text",
    "date", "total", "connected", "duration_sec", "success", "failure", "other", "disposed",
]

_DECIMAL_TEXT = r"^[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?$"


def _number(text: Column) -> Column:
    """Counter text -> double; null, empty, NA and other non-numeric text give 0."""
    s = utrim(text)
    return F.coalesce(F.when(s.rlike(_DECIMAL_TEXT), s.try_cast("double")), F.lit(0.0))


def _count(text: Column) -> Column:
    """Counter text truncated toward zero (``3.0`` -> 3)."""
    return F.coalesce(_number(text).try_cast("long"), F.lit(0).cast("long"))


def read_rollup_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read an exported rollup CSV by header name into stored text columns.

    Headers are trimmed; columns absent from an older export read as null.
    """
    raw = (spark.read.option("header", True).option("inferSchema", False)
           .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
           .option("multiLine", True).option("escape", '"').csv(path))
    renamed = raw.select([F.col(f"`{c}`").alias(c.strip()) for c in raw.columns])
    present = set(renamed.columns)
    return renamed.select([
        (F.col(f"`{h}`") if h in present else F.lit(None).cast("string")).alias(col)
        for h, _, col in EXPORT_COLUMNS if col
    ])


def typed_rollup(text: DataFrame) -> DataFrame:
    """Stored rollup text -> typed rows, one per stored row (repeats kept).

    Keys keep their text (null becomes empty). ``date`` is parsed from
    ``dd-MM-yyyy`` or ``yyyy-MM-dd``. Counts are truncated; duration keeps its
    fraction. A null ``disposed_calls`` (absent column) is backfilled as
    positive + negative and a null ``other_disposition`` is 0.
    """
    success = _count(F.col("positive_disposition"))
    failure = _count(F.col("negative_disposition"))
    return text.select(
        *[F.coalesce(F.col(k), F.lit("")).alias(k) for k in KEY_TEXT],
        parse_label_date(F.col("date_text")).alias("date"),
        _count(F.col("total_calls")).alias("total"),
        _count(F.col("connected_calls")).alias("connected"),
        _number(F.col("total_duration_seconds")).alias("duration_sec"),
        success.alias("success"),
        failure.alias("failure"),
        _count(F.col("other_disposition")).alias("other"),
        F.when(F.col("disposed_calls").isNull(), success + failure)
        .otherwise(_count(F.col("disposed_calls"))).alias("disposed"),
    )


def _plain(name: str, kind: str) -> Column:
    """A number without exponent: doubles over ten million would read ``1.2345678E7`` otherwise."""
    if kind != "double":
        return F.col(name)
    decimal = F.regexp_replace(F.col(name).try_cast("decimal(38,6)").cast("string"), r"(\.\d+?)0+$", "$1")
    return F.coalesce(decimal, F.col(name).cast("string"))


def export_frame(rollup: DataFrame) -> DataFrame:
    """Rollup rows (text keys, counters, rates) -> the 21 export columns in order."""
    kinds = dict(rollup.dtypes)
    return rollup.select([_plain(column, kinds[column]).alias(header) for header, column, _ in EXPORT_COLUMNS])


def write_rollup_csv(rollup_with_rates: DataFrame, path: str) -> None:
    """Write the rollup export as UTF-8 CSV with the fixed 21-column header."""
    (export_frame(rollup_with_rates).write.mode("overwrite")
     .option("header", True).option("encoding", "UTF-8")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("escape", '"').csv(path))
