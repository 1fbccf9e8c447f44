"""Near-duplicate documents by Jaccard likeness of their word n-gram sets.

The join is a sparse product of the document-by-n-gram matrix with itself,
done only where a pair can still reach the wanted likeness:

1. Documents with the same n-gram set are one row of the matrix.
2. Over one half of the columns, n-grams found in a single row are counted.
   Such an n-gram is missing from every partner, and a row with likeness t
   to another one misses at most ``(1 - t) * size`` n-grams there. Rows above
   that bound leave. This needs one aggregation, which combines before its
   shuffle, so that a very frequent n-gram never gathers in one task.
3. Of the remaining rows, each keeps its rarest n-grams: as many as a partner
   could miss, and one more. Any two rows that link share one of them.
   Rows that share one form a block of the product.
4. Within a block all rows are first multiplied with one of them. Linked rows
   join the same component, and only products between different components
   are left to do. A few such rounds settle large groups of near copies in
   linear time; what is then left is multiplied pair by pair, so that no link
   between components is lost. Rows too far down in a block to link with even
   its smallest row leave it first, and so do blocks left with one component.

Overlaps are counted on whole sets and compared in whole numbers.

Counts per n-gram and per set are written before rows are joined with them.
Such a join reads both sides through plain shuffles, which Spark splits where
one n-gram or one group of copies holds a large part of all rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callscope.llm.arrow_text import column_shingles, mix
from callscope.llm.components import connected_components
from callscope.runtime import write_and_read

STAR_ROUNDS = 2


def _set_keys(column: pa.Array, words: int) -> Iterator[tuple[int, np.ndarray]]:
    for grams in column_shingles(column, words):
        yield int(mix(grams ^ np.uint64(len(grams))).sum(dtype=np.uint64).view(np.int64)), grams


def ngram_sets(docs: DataFrame, words: int = 5) -> DataFrame:
    """(doc_id, n_shingles, set_key) of every document; equal sets have equal keys."""
    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(len(grams), key) for key, grams in _set_keys(batch.column(1), words)]
            sizes, keys = zip(*found, strict=True) if found else ((), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.int64())],
                ["doc_id", "n_shingles", "set_key"])

    return docs.select("doc_id", "text").mapInArrow(measure, "doc_id long, n_shingles long, set_key long")


def _half_of_columns(docs: DataFrame, words: int) -> DataFrame:
    """(set_key, gram) for the n-grams whose hash lies in the lower half of all hashes."""
    def expand(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, parts, rows = [], [], 0
            for key, grams in _set_keys(batch.column(0), words):
                part = grams[:np.searchsorted(grams, np.uint64(1 << 63))]
                keys.append(np.full(len(part), key, np.int64))
                parts.append(part.view(np.int64))
                rows += len(part)
                if rows > 1 << 18:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(keys)), pa.array(np.concatenate(parts))],
                                                     ["set_key", "gram"])
                    keys, parts, rows = [], [], 0
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(keys)), pa.array(np.concatenate(parts))],
                                                 ["set_key", "gram"])

    return docs.select("text").mapInArrow(expand, "set_key long, gram long")


def _whole_sets(docs: DataFrame, words: int) -> DataFrame:
    """(doc_id, n, grams) with all n-gram hashes of each document."""
    def expand(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [grams.view(np.int64) for grams in column_shingles(batch.column(1), words)]
            sizes = pa.array([len(grams) for grams in sets], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), sizes, pa.array(sets, pa.list_(pa.int64()))],
                                             ["doc_id", "n", "grams"])

    return docs.select("doc_id", "text").mapInArrow(expand, "doc_id long, n long, grams array<long>")


def _rare_grams(sets: DataFrame, percent: int) -> DataFrame:
    """(gram, doc_id, n, left): each document's rarest n-grams, one more than a partner may miss.

    ``left`` counts the n-gram and those of the document that are not as rare.
    """
    grams = sets.select("doc_id", "n", F.explode("grams").alias("gram"))
    shared = write_and_read(grams.groupBy("gram").agg(F.count("*").alias("rows")).where("rows > 1"), "shared-grams")
    allowed = F.floor(F.col("n") * (100 - percent) / 100) + 1 - (F.col("n") - F.size("found"))
    return (grams.join(shared, "gram").groupBy("doc_id", "n")
            .agg(F.sort_array(F.collect_list(F.struct("rows", "gram"))).alias("found"))
            .withColumn("allowed", allowed.cast("int")).where("allowed > 0")
            .select("doc_id", "n", F.size("found").alias("known"),
                    F.posexplode(F.slice("found", F.lit(1), F.col("allowed"))).alias("place", "one"))
            .select("one.gram", "doc_id", "n", (F.col("known") - F.col("place")).alias("left")))


def _open_rows(rows: DataFrame, percent: int) -> DataFrame:
    """Rows of blocks with several components, without those that cannot link with the block's smallest row."""
    blocks = rows.groupBy("gram").agg(F.min("component").alias("low"), F.max("component").alias("high"),
                                      F.min("n").alias("least"))
    blocks = write_and_read(blocks.where("low < high").select("gram", "least"), "mixed-grams")
    return (rows.join(blocks, "gram").where(F.col("left") * (100 + percent) >= (F.col("n") + F.col("least")) * percent)
            .drop("least"))


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of the distinct pairs (a, b) whose whole sets are alike enough."""
    left = sets.select(F.col("doc_id").alias("a"), F.col("n").alias("n_a"), F.col("grams").alias("grams_a"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("n").alias("n_b"), F.col("grams").alias("grams_b"))
    overlap = F.size(F.array_intersect("grams_a", "grams_b"))
    return (pairs.join(left, "a").join(right, "b").withColumn("overlap", overlap)
            .where(100 * F.col("overlap") >= percent * (F.col("n_a") + F.col("n_b") - F.col("overlap")))
            .select("a", "b"))


def _components_of(sets: DataFrame, percent: int) -> DataFrame:
    """(node, component) of the documents that link with another one."""
    rare = write_and_read(_rare_grams(sets, percent), "rare-grams")
    # The rarest n-gram that a pair shares is followed by all others that it shares.
    reachable = (F.least("left", "other.left") * (100 + percent) >= (F.col("n") + F.col("other.n")) * percent)
    edges, found = None, None
    for step in range(STAR_ROUNDS + 1):
        if found is None:
            rows = rare.withColumn("component", F.col("doc_id"))
        else:
            rows = (rare.join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left")
                    .withColumn("component", F.coalesce("component", "doc_id")))
            for _ in range(2):
                rows = write_and_read(_open_rows(rows, percent), "open-grams")
        if step < STAR_ROUNDS:
            # One row of each block: that with the fewest n-grams of its own, first of all, then of some component.
            order = F.struct(F.xxhash64("component", F.lit(step)) if step else F.lit(0),
                             -F.col("left") / F.col("n"), "doc_id")
            hubs = rows.groupBy("gram").agg(F.min_by(F.struct("doc_id", "n", "left", "component"), order).alias("other"))
            hubs = write_and_read(hubs, "hubs")
        else:
            hubs = rows.select("gram", F.struct("doc_id", "n", "left", "component").alias("other"))
        apart = F.col("component") != F.col("other.component")
        if step == STAR_ROUNDS:
            apart = F.col("component") < F.col("other.component")
        pairs = (rows.join(hubs, "gram").where(apart & reachable)
                 .select(F.least("doc_id", "other.doc_id").alias("a"), F.greatest("doc_id", "other.doc_id").alias("b"))
                 .distinct())
        new = write_and_read(_linked(pairs, sets, percent), "links")
        if new.isEmpty():
            if step == STAR_ROUNDS:
                break
            continue
        edges = new if edges is None else edges.unionByName(new)
        found = connected_components(edges)
    return found if found is not None else sets.select(F.col("doc_id").alias("node"),
                                                       F.col("doc_id").alias("component"))


def near_duplicate_components(docs: DataFrame, percent: int = 75, words: int = 5) -> DataFrame:
    """Group documents that link through word n-gram sets of Jaccard likeness ``percent`` / 100 or more.

    ``docs`` needs (doc_id long, unique; text string); other columns are
    ignored. Returns one row per document: doc_id, n_shingles (size of its
    set) and component_id, the smallest doc_id reachable by links. Documents
    with fewer than ``words`` words have their whole word sequence as one
    n-gram. Null, empty and blank texts have no n-grams and link with nothing.
    An empty table gives an empty result.
    """
    measured = write_and_read(ngram_sets(docs, words), "ngram-sets")
    owners = measured.where("n_shingles > 0").groupBy("set_key", "n_shingles").agg(F.min("doc_id").alias("doc_id"))
    lonely = (_half_of_columns(docs, words).groupBy("gram")
              .agg(F.min("set_key").alias("set_key"), F.max("set_key").alias("last"))
              .where("set_key = last").groupBy("set_key").agg(F.count("*").alias("lonely")))
    missed = F.floor(F.col("n_shingles") * (100 - percent) / 100)
    open_rows = write_and_read(
        owners.join(lonely, "set_key", "left").where(F.coalesce("lonely", F.lit(0)) <= missed).select("doc_id"),
        "open-rows")
    sets = write_and_read(_whole_sets(docs.join(open_rows, "doc_id", "left_semi"), words), "open-sets")
    groups = _components_of(sets, percent).withColumnRenamed("node", "owner")
    owners = (owners.withColumnRenamed("doc_id", "owner").join(groups, "owner", "left")
              .select("set_key", "n_shingles", F.coalesce("component", "owner").alias("component_id")))
    return (measured.join(write_and_read(owners, "set-groups"), ["set_key", "n_shingles"], "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def one_document_per_group(docs: DataFrame, percent: int = 75, words: int = 5) -> DataFrame:
    """Keep of each group of near duplicates the document with the smallest doc_id, with all columns."""
    kept = near_duplicate_components(docs, percent, words).where("doc_id = component_id").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi")
