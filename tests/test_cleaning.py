"""Cleaning rules on hand-written values, including odd ones (all made up for the tests)."""

import pytest
from pyspark.sql import functions as F

from callscope.functions import cleaning as C


def clean(spark, fn, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    rows = df.select("i", fn(F.col("v")).alias("out")).orderBy("i").collect()
    return [r.out for r in rows]


LANGUAGE_CASES = {
    " Telegu ": "telugu", "hi-IN": "hindi", "tamil/english": "tamil", "Tamil/English": "tamil",
    "english": "english", "1d": "1d", "english/hindi": "unknown",
    "hindi english/tamil": "unknown", "en-us": "unknown", "19.01": "unknown", "nan": "unknown",
    "-Inf": "unknown", "1e5": "unknown", "? ?": "unknown", "??": "unknown", "mixed": "unknown",
    None: "unknown", "": "unknown", "   ": "unknown", "हिंदी": "hindi", " kn ": "kannada",
    "marathi": "marathi", "Unknown": "unknown", "tamil nadu": "tamil", "odia,english": "odia",
    "kannada_english": "kannada", "Te": "telugu", "१२": "unknown", " hindi\t": "hindi",
    "తెలుగు": "telugu", "Bengali": "bengali",
}


def test_clean_language(spark):
    values = list(LANGUAGE_CASES)
    assert clean(spark, C.clean_language, values) == [LANGUAGE_CASES[v] for v in values]


def test_clean_language_is_idempotent(spark):
    once = clean(spark, C.clean_language, list(LANGUAGE_CASES))
    assert clean(spark, C.clean_language, once) == once


REGION_CASES = {
    "North-2": "NORTH", "central": "CENTRAL", "india": "UNKNOWN", "north-east": "UNKNOWN",
    "50.0": "UNKNOWN", "North Zone": "NORTH", "south -1(tn+kr)": "SOUTH", "west": "WEST",
    "": "UNKNOWN", None: "UNKNOWN", "**": "UNKNOWN", " East Zone ": "EAST", "UAE": "UNKNOWN",
    "unknown": "UNKNOWN", "Mumbai": "UNKNOWN",
}


def test_clean_region(spark):
    values = list(REGION_CASES)
    assert clean(spark, C.clean_region, values) == [REGION_CASES[v] for v in values]


STATE_CASES = {
    "Pune": "MAHARASHTRA", "goa": "GOA", "kt": "UNKNOWN", "***": "UNKNOWN", "MH": "MH",
    " up ": "UTTAR PRADESH", "Tamilnadu": "TAMIL NADU", "Unknown": "UNKNOWN", None: "UNKNOWN",
    "": "UNKNOWN", "new  delhi": "NEW  DELHI", "New Delhi": "DELHI", "mumbai": "MAHARASHTRA",
}


def test_clean_state(spark):
    values = list(STATE_CASES)
    assert clean(spark, C.clean_state, values) == [STATE_CASES[v] for v in values]


USE_CASE_CASES = {
    "pnpa": "PRE DUE", "abc": "UNKNOWN", "ABC": "ABC", "pd": "PDM", "Pre-Due": "PRE DUE",
    "renewal": "RENEWAL", None: "UNKNOWN", " 2 ": "UNKNOWN", "UNKNOWN": "UNKNOWN",
    "Gen-AI-Bot": "GEN AI BOT", "bkt x bot": "BKT X",
}


def test_clean_use_case(spark):
    values = list(USE_CASE_CASES)
    assert clean(spark, C.clean_use_case, values) == [USE_CASE_CASES[v] for v in values]


def test_campaign_defaults(spark):
    assert clean(spark, C.clean_campaign, ["Loan Recovery ", "", None]) == [
        "Loan Recovery ", "UNKNOWN", "UNKNOWN"]


@pytest.mark.parametrize("state,region,language,expected", [
    ("kt", "", "tamil", ("TAMIL NADU", "SOUTH")),
    ("", "", "hindi", ("UNKNOWN", "NORTH")),
    ("pune", "", "tamil", ("MAHARASHTRA", "SOUTH")),
    ("goa", "west", "tamil", ("GOA", "WEST")),
    ("", "", "english", ("UNKNOWN", "UNKNOWN")),
])
def test_geo_from_language(spark, state, region, language, expected):
    df = spark.createDataFrame([(state, region, language)], "s string, r string, l string")
    lang = C.clean_language(F.col("l"))
    row = df.select(
        C.state_from_language(C.clean_state(F.col("s")), lang).alias("s"),
        C.region_from_language(C.clean_region(F.col("r")), lang).alias("r"),
    ).first()
    assert (row.s, row.r) == expected


def test_outcome_modes(spark):
    values = [" PTP ", "paid", "greeting only", "", None, "VOICEMAIL", " ", "rtpf"]
    assert clean(spark, lambda c: C.outcome(c), values) == [
        "other", "success", "failure", "none", "none", "other", "other", "failure"]
    assert clean(spark, lambda c: C.outcome(c, lenient=True), values) == [
        "success", "success", "failure", "none", "none", "other", "none", "failure"]


def test_connected_modes(spark):
    df = spark.createDataFrame(
        [(1, "x", " completed"), (2, "x", "COMPLETED"), (3, "   ", "completed"),
         (4, None, "completed"), (5, "", "completed"), (6, "x", None), (7, "x", "busy")],
        "i int, a string, s string",
    )
    strict = [r.c for r in df.select("i", C.connected(F.col("a"), F.col("s")).alias("c"))
              .orderBy("i").collect()]
    lenient = [r.c for r in df.select("i", C.connected(F.col("a"), F.col("s"), True).alias("c"))
               .orderBy("i").collect()]
    assert strict == [False, True, True, False, False, False, False]
    assert lenient == [True, True, False, False, False, False, False]


def test_duration_seconds(spark):
    values = ["37", "37.4", "n/a", "", None, "-1", "99999999999", " 12", "2147483647",
              "2147483648", "007"]
    assert clean(spark, C.duration_seconds, values) == [
        37, 0, 0, 0, 0, -1, 0, 0, 2147483647, 0, 7]
