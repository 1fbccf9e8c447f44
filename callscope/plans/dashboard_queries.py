"""Queries over the stored hourly rollup: typed reads and dashboard tables."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from callscope.operators import dashboard as D
from callscope.operators import documents as DOC
from callscope.operators import incremental as I
from callscope.operators.rollup import rollup_rates
from callscope.sources import rollup_text as RT
from callscope.operators.incremental import instant_lit
from callscope.plans.common import SESSION_AS_OF, Tables
from callscope.runtime import join_path, new_work_dir
from callscope.sources.documents import read_json_document, write_json_document
from callscope.sources.rollup_text import TYPED_COLUMNS


def read_rollup_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored rollup text as typed rows with the project's defaults."""
    return Tables(spark, base_dir).typed_rollup().select(*TYPED_COLUMNS)


def recleaned(spark: SparkSession, base_dir: str) -> DataFrame:
    return D.reclean_rollup(Tables(spark, base_dir).typed_rollup())


def reclean_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored rows with language and use case cleaned again."""
    return recleaned(spark, base_dir).select(*TYPED_COLUMNS)


def dashboard_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Headline figures over the whole stored rollup."""
    return D.dashboard_kpis(recleaned(spark, base_dir))


def company_breakdown(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-company dashboard metrics."""
    return D.company_breakdown(recleaned(spark, base_dir))


def region_breakdown(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-region dashboard metrics."""
    return D.region_breakdown(recleaned(spark, base_dir))


def use_case_breakdown(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-use-case dashboard metrics."""
    return D.use_case_breakdown(recleaned(spark, base_dir))


def language_breakdown(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-language dashboard metrics with share of connected calls."""
    return D.language_breakdown(recleaned(spark, base_dir))


def date_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily dashboard metrics in date order."""
    return D.date_trend(recleaned(spark, base_dir)).orderBy("date")


def hour_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per clock-hour dashboard metrics in clock order."""
    return D.hour_profile(recleaned(spark, base_dir)).orderBy("sort_hour", "h")


def company_date_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-company daily series."""
    return D.company_date_series(recleaned(spark, base_dir)).orderBy("tenant", "date")


def company_hour_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-company hourly series, junk labels last."""
    return D.company_hour_series(recleaned(spark, base_dir)).orderBy("tenant", "sort_hour", "h")


def build_dashboard_document(spark: SparkSession, r: DataFrame,
                             as_of: _dt.datetime = SESSION_AS_OF,
                             out_dir: str | None = None) -> DataFrame:
    """Assemble the dashboard document, write it as one JSON file and read it back.

    The document is built in one pass over the rollup rows (see
    ``operators.documents.dashboard_document``).
    """
    doc = DOC.dashboard_document(r, instant_lit(as_of))
    out = out_dir or join_path(new_work_dir(spark, "dashboard"), "dashboard.json")
    write_json_document(doc, out)
    return read_json_document(doc, out)


def dashboard_document(spark: SparkSession, base_dir: str,
                       as_of: _dt.datetime = SESSION_AS_OF) -> DataFrame:
    """The dashboard document from the stored rollup."""
    return build_dashboard_document(spark, recleaned(spark, base_dir), as_of)


def dashboard_rebuild_job(spark: SparkSession, base_dir: str,
                          as_of: _dt.datetime = SESSION_AS_OF,
                          out_dir: str | None = None) -> DataFrame:
    """Rebuild the dashboard document from the stored rollup export alone."""
    return build_dashboard_document(spark, recleaned(spark, base_dir), as_of, out_dir)


def write_rollup_csv(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export the stored rollup (duplicate keys summed) as the 21-column CSV, read back typed.

    The export carries the six derived rate and duration columns; reading it
    back by header gives the stored text columns again, so the round trip is
    checked by comparing with the merged rollup.
    """
    stored = I.stored_as_counters(Tables(spark, base_dir).typed_rollup())
    merged = I.merge_rollups(stored, stored.limit(0))
    out = out_dir or join_path(new_work_dir(spark, "rollup-csv"), "rollup.csv")
    RT.write_rollup_csv(rollup_rates(merged), out)
    return RT.typed_rollup(RT.read_rollup_csv(spark, out)).select(*TYPED_COLUMNS)
