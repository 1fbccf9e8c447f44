"""Mine hard negatives: vectors of another label that score close to an anchor's positives.

Anchors are dealt into blocks of similar ones, and each block meets all vectors,
slice by slice. Within a block the anchors form a spanning tree of short edges.
A vector's score with an anchor differs from its score with the parent anchor by
at most the length of the edge times the length of the vector. These bounds go
down the tree, and only vectors whose bounds reach into a window of scores that
the anchor still looks for are scored with it.

A task holds one block of anchors and the best vectors found for them so far,
whatever the number of vectors.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callscope.runtime import write_and_read

BLOCK_ANCHORS = 1024
SLICES = 24
ROWS_AT_ONCE = 2048


def scaled_rows(vectors: DataFrame, scale: int) -> DataFrame:
    """(vec_id, label, vector) of the rows that take part, with components floor(scale * x)."""
    own = F.col("embedding").cast("array<double>")
    usable = F.col("label").isNotNull() & F.forall(own, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return vectors.where(usable).select("vec_id", F.col("label").cast("long").alias("label"),
                                        F.transform(own, lambda x: F.floor(x * scale).cast("double")).alias("vector"))


def spanning_tree(points: np.ndarray) -> tuple[list[int], np.ndarray, np.ndarray]:
    """Order from the root, parent (the root: itself) and edge length of each point in a tree of shortest edges."""
    parent, edge = np.zeros(len(points), np.int64), np.full(len(points), np.inf)
    order, waiting, at = [0], np.ones(len(points), bool), 0
    edge[0] = 0
    for _ in range(len(points) - 1):
        waiting[at] = False
        distance = np.sqrt(((points - points[at]) ** 2).sum(1))
        closer = waiting & (distance < edge)
        edge[closer], parent[closer] = distance[closer], at
        at = int(np.where(waiting, edge, np.inf).argmin())
        order.append(at)
    return order, parent, edge


class _Best:
    """The best scores within one window; equal scores go by the smaller id."""

    def __init__(self, low: float, high: float, keep: int):
        self.low, self.high, self.keep = low, high, keep
        self.scores, self.ids = np.zeros(0), np.zeros(0, np.int64)

    def offer(self, scores: np.ndarray, ids: np.ndarray) -> None:
        fits = (scores >= self.low) & (scores <= self.high)
        if fits.any():
            scores, ids = np.concatenate([self.scores, scores[fits]]), np.concatenate([self.ids, ids[fits]])
            order = np.lexsort((ids, -scores))[:self.keep]
            self.scores, self.ids = scores[order], ids[order]
            if len(order) == self.keep:
                self.low = max(self.low, self.scores[-1])


class _Block:
    """Anchors of one block and what they have found."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, points: np.ndarray, windows: list, keep: int, same: bool):
        self.ids, self.labels, self.points, self.same = ids, labels, points, same
        self.order, self.parent, self.edge = spanning_tree(points)
        self.best = [[_Best(low, high, keep) for low, high in own] for own in windows]

    def meet(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        lengths = np.sqrt((vectors * vectors).sum(1))
        low, high = np.empty((2, len(self.ids), len(ids)))
        for at in self.order:
            if at == self.order[0]:
                wanted = np.ones(len(ids), bool)
            else:
                reach, above = self.edge[at] * lengths * (1 + 1e-9) + 1e-6, self.parent[at]
                low[at], high[at] = low[above] - reach, high[above] + reach
                wanted = np.zeros(len(ids), bool)
                for best in self.best[at]:
                    wanted |= (high[at] >= best.low) & (low[at] <= best.high)
            wanted = np.flatnonzero(wanted)
            scores = (vectors if len(wanted) == len(ids) else vectors[wanted]) @ self.points[at]
            low[at, wanted] = high[at, wanted] = scores
            fits = ((labels[wanted] == self.labels[at]) == self.same) & (ids[wanted] != self.ids[at])
            for best in self.best[at]:
                best.offer(scores[fits], ids[wanted][fits])

    def found(self) -> pa.RecordBatch:
        rows = [(self.ids[k], place, best) for k, own in enumerate(self.best) for place, best in enumerate(own)]
        sizes = [len(best.ids) for *_, best in rows]
        return pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.array([anchor for anchor, *_ in rows], np.int64), sizes)),
             pa.array(np.repeat(np.array([place for _, place, _ in rows], np.int32), sizes)),
             pa.array(np.concatenate([np.zeros(0, np.int64), *(best.ids for *_, best in rows)])),
             pa.array(np.concatenate([np.zeros(0), *(best.scores for *_, best in rows)]).astype(np.int64))],
            ["anchor_id", "place", "vec_id", "score"])


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    """Vectors as rows; missing components are 0."""
    lengths = column.value_lengths().to_numpy()
    found = np.zeros((len(lengths), size))
    found[np.arange(size) < lengths[:, None]] = column.flatten().to_numpy()
    return found


def _best_in_windows(rows: DataFrame, anchors: DataFrame, size: int, keep: int, same: bool) -> DataFrame:
    """(anchor_id, place, vec_id, score): the ``keep`` best rows in each of an anchor's windows.

    They have the anchor's label if ``same``, else another one. ``anchors``
    holds block and windows besides the columns of ``rows``.
    """
    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, block = [], None
        for batch in (whole.slice(first, ROWS_AT_ONCE) for whole in batches for first in range(0, len(whole), ROWS_AT_ONCE)):
            # The anchors of the block come first.
            windows = batch.column(3)
            anchors = len(batch) - windows.null_count
            if anchors:
                waiting.append(batch.slice(0, anchors))
            if anchors < len(batch) and waiting:
                if block is None:
                    parts = [(one.column(0).to_numpy(), one.column(1).to_numpy(), _matrix(one.column(2), size)) for one in waiting]
                    ranges = [[(window["low"], window["high"]) for window in own] for one in waiting for own in one.column(3).to_pylist()]
                    block = _Block(*(np.concatenate(own) for own in zip(*parts, strict=True)), ranges, keep, same)
                rest = batch.slice(anchors)
                block.meet(rest.column(0).to_numpy(), rest.column(1).to_numpy(), _matrix(rest.column(2), size))
        if block:
            yield block.found()

    blocks = 1 + (anchors.agg(F.max("block")).first()[0] or 0)
    columns = ["vec_id", "label", "vector"]
    met = rows.select(*columns, F.lit(None).cast(anchors.schema["windows"].dataType).alias("windows"),
                      F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), F.pmod(F.xxhash64("vec_id"), F.lit(SLICES)).alias("slice"))
    dealt = anchors.select(*columns, "windows", "block", F.explode(F.sequence(F.lit(0), F.lit(SLICES - 1))).alias("slice")).unionByName(met)
    found = (dealt.repartitionById(blocks * SLICES, (F.col("block") * SLICES + F.col("slice")).cast("int"))
             .sortWithinPartitions(F.col("windows").isNull()).select(*columns, "windows")
             .mapInArrow(search, "anchor_id long, place int, vec_id long, score long"))
    order = Window.partitionBy("anchor_id", "place").orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= keep)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                   least_percent: int = 30, most_percent: int = 90, scale: int = 256) -> DataFrame:
    """For each anchor and each of its best positives, the best negatives that stay below that positive.

    ``vectors`` needs vec_id (unique), label and embedding; other columns are
    ignored. ``is_anchor`` marks the anchors. A score is the inner product of
    two vectors with components floor(``scale`` * x); higher scores come first,
    equal ones by the smaller vec_id. An anchor's positives are its ``positives``
    best rows of the same label. Negatives are rows of other labels that score
    between ``least_percent`` and ``most_percent`` of the positive.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score
    and negative_score; positives without such negatives have no rows. Rows with
    a null label, vector or component, or one that is no finite number, take no
    part. Components missing at the end of shorter vectors count as 0. Scores are
    exact while the lengths of two scaled vectors multiply to less than 2**53.
    """
    rows = write_and_read(scaled_rows(vectors, scale).withColumn("anchor", F.coalesce(is_anchor, F.lit(False))), "scaled")
    counts = rows.agg(F.max(F.size("vector")).alias("size"), F.count_if("anchor").alias("anchors")).first()
    # Similar anchors share a block, so that the edges of its tree are short.
    blocks, near = 1 + counts.anchors // BLOCK_ANCHORS, [F.get("vector", F.lit(k)) for k in (0, 1)]
    anchors = write_and_read(rows.where("anchor").drop("anchor").repartitionByRange(blocks, *near, "vec_id")
                             .withColumn("part", F.spark_partition_id()), "anchors")
    parts = 1 + (anchors.agg(F.max("part")).first()[0] or 0)
    anchors = anchors.withColumn("block", F.floor(F.col("part") * min(blocks, parts) / parts).cast("int"))

    def window(low: Column, high: Column) -> Column:
        return F.struct(low.cast("double").alias("low"), high.cast("double").alias("high"))

    anywhere = F.array(window(F.lit("-Infinity"), F.lit("Infinity")))
    best = write_and_read(_best_in_windows(rows, anchors.withColumn("windows", anywhere), counts.size or 0, positives, True)
                          .select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"),
                                  (F.col("rank") - 1).alias("place")), "positives")
    share = F.col("positive_score").cast("decimal(20,0)")
    windows = best.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.transform(F.array_sort(F.collect_list(
        F.struct("place", window(F.ceil(share * least_percent / 100), F.floor(share * most_percent / 100)).alias("own")))),
        lambda one: one.own).alias("windows"))
    found = _best_in_windows(rows, write_and_read(anchors.join(windows, "vec_id"), "windows"), counts.size or 0, negatives, False)
    return found.withColumnRenamed("vec_id", "negative_id").join(best, ["anchor_id", "place"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", F.col("score").alias("negative_score"))
