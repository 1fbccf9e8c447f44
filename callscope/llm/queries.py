"""The corpus operators applied to whole tables: one function (spark, sf_dir) each.

Tables are read from ``<sf_dir>/<name>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from callscope.llm import (collocations, decontaminate, language_id, ngram_join, quality, source_mix, token_blocks,
                           token_counts, toxicity, url_trust, vector_links)
from callscope.runtime import new_work_dir

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 2
SURE = 0.7
SOURCE_WEIGHTS = (5, 2, 1)
URL_RULES = [("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("com/fr/", "allow"),
             ("com/de/", "block")]


def _read(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def _tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def _fold(folds: int):
    return F.crc32(F.col("doc_id").cast("string")) % folds


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return ngram_join.near_duplicate_components(_read(spark, sf_dir, "documents"))


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that hold a benchmark question, possibly with new values."""
    return decontaminate.benchmark_matches(_read(spark, sf_dir, "documents"), _read(spark, sf_dir, "benchmark"))


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 512 tokens."""
    return token_counts.token_counts(_read(spark, sf_dir, "documents"), _tokenizer(), limit=512)


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document; one fold of the labels is kept out of training."""
    docs, held_out = _read(spark, sf_dir, "documents"), _fold(3) == 1
    model = toxicity.fit_toxicity(docs, _read(spark, sf_dir, "labels").where(~held_out))
    return toxicity.toxicity_scores(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= SURE).cast("int").alias("predicted"))


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block every page by rules and host links."""
    rules = spark.createDataFrame(URL_RULES, "rule string, verdict string")
    return url_trust.judge_urls(_read(spark, sf_dir, "pages"), rules)


def mix_of(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The plan that mixes the sources of ``docs`` by the weights 5, 2 and 1 in turn.

    Labelled good documents are twice as likely to be drawn as unlabelled
    ones, bad ones half as likely.
    """
    worth = labels.groupBy("doc_id").agg(F.max("quality").alias("good"))
    worth = worth.select("doc_id", F.when(F.col("good") == 1, 2.0).when(F.col("good") == 0, 0.5).alias("quality"))
    sized = docs.select("doc_id", "source", source_mix.word_count("text").alias("size")).join(worth, "doc_id", "left")
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, SOURCE_WEIGHTS)), (place % len(SOURCE_WEIGHTS) + 1).cast("int"))
    return source_mix.mix_plan(sized, docs.select("source").distinct().select("source", weight.alias("weight")))


def source_mix_plan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document the training mix takes."""
    plan = mix_of(_read(spark, sf_dir, "documents"), _read(spark, sf_dir, "labels"))
    return plan.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of every document; one fold of the labels is kept out of training."""
    docs, held_out = _read(spark, sf_dir, "documents"), _fold(4) == 2
    model = quality.fit_quality(docs, _read(spark, sf_dir, "labels").where(~held_out))
    return quality.quality_scores(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= SURE).cast("int").alias("predicted"))


def encoded(docs: DataFrame) -> DataFrame:
    """Write the token ids of ``docs`` as block files and read them back: place, length and checksum of each document."""
    path = new_work_dir(docs.sparkSession, "token-blocks")
    token_blocks.write_token_blocks(docs, path, _tokenizer(), END_ID)
    return token_blocks.read_token_blocks(docs.sparkSession, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def token_id_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token ids of all documents, through the block files and back."""
    return encoded(_read(spark, sf_dir, "documents"))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document; one fold is kept out of training."""
    docs, held_out = _read(spark, sf_dir, "documents"), _fold(3) == 1
    network = language_id.fit_language_network(docs, docs.select("doc_id", "lang").where(~held_out))
    return language_id.languages_of(docs, network).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def near_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Links and group of every vector; the smallest vec_id of each group is kept."""
    found = vector_links.vector_links(_read(spark, sf_dir, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def common_phrases(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return collocations.collocations(_read(spark, sf_dir, "documents"))
