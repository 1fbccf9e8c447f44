"""Prepare training data from the documents table, stage by stage.

1. Documents of poor quality leave.
2. Of each group of near duplicates one document stays.
3. Documents that hold benchmark questions leave.
4. Sources are mixed to their target weights; documents may repeat.
5. What is left is encoded into token-id block files.

Each stage takes (spark, docs, sf_dir) and returns a DataFrame. It is written
as Parquet and read again as the next stage's ``docs``. All stages but the
last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from callscope.llm import decontaminate, ngram_join, quality, queries, source_mix
from callscope.runtime import write_and_read

LEAST_QUALITY = 0.3


def drop_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that the quality classifier does not reject."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return quality.keep_good_documents(docs, quality.fit_quality(docs, labels), LEAST_QUALITY)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return ngram_join.one_document_per_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents without benchmark questions."""
    return decontaminate.without_benchmark(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target weights."""
    return source_mix.mixed_documents(docs, queries.mix_of(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))


def write_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the mix into block files; one row per document with its place in them."""
    return queries.encoded(docs)


STAGES = [
    ("quality classifier", drop_poor_documents),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("mixing sources to target weights", mix_sources),
    ("token-ID / binary output", write_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = write_and_read(stage(spark, docs, sf_dir), "pipeline")
    return docs
