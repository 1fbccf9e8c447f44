"""Linked vectors and hard negatives against brute force."""

import math

import numpy as np
from pyspark.sql import functions as F

from callscope.llm import hard_negatives as H
from callscope.llm.vector_links import table_sizes, vector_links

SCHEMA = "vec_id long, embedding array<float>, label int, key string, n int"


def near_copies(rows: int, seed: int = 1) -> np.ndarray:
    """Random vectors, groups of near copies of several widths, and a chain that drifts away."""
    draw = np.random.default_rng(seed)
    vectors = [draw.standard_normal(16) for _ in range(rows)]
    for width, size in ((0.02, 60), (0.12, 50), (0.2, 60), (0.3, 40)):
        centre = draw.standard_normal(16)
        vectors += [centre + width * draw.standard_normal(16) for _ in range(size)]
    drift = draw.standard_normal(16)
    for _ in range(15):
        drift = drift + 0.2 * draw.standard_normal(16)
        vectors += [drift, 3 * drift]
    vectors = np.array(vectors, np.float32)
    return vectors[draw.permutation(len(vectors))]


def brute_force(vectors: np.ndarray, limit: float):
    own = vectors.astype(np.float64)
    cosines = own @ own.T / np.sqrt(np.outer((own * own).sum(1), (own * own).sum(1)))
    linked = (cosines >= limit) & ~np.eye(len(own), dtype=bool)
    group = np.arange(len(own))
    while True:
        low = np.where(linked, group, len(own)).min(1, initial=len(own))
        if (low >= group).all():
            return linked.sum(1), group
        group = np.minimum(group, low)


def as_rows(vectors, first=0):
    return [(first + k, None if one is None else [None if x is None else float(x) for x in one], 1, "x", 1) for k, one in enumerate(vectors)]


def test_links_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr("callscope.llm.vector_links.FOUND_AT_LIMIT", 0.999999)
    vectors = near_copies(150)
    counts, groups = brute_force(vectors, 0.95)
    odd = [None, [], [0.0] * 16, [None] + [1.0] * 15, [float("nan")] * 16, [float("inf")] * 16, [1.0], [2.0], [1e-30] * 3, [1e30] * 3]
    rows = as_rows(vectors) + as_rows(odd, 1000)
    found = {row.vec_id: (row.n_links, row.component_id) for row in vector_links(spark.createDataFrame(rows + rows[:40], SCHEMA)).collect()}
    want = {k: (int(n), int(group)) for k, (n, group) in enumerate(zip(counts, groups, strict=True))}
    want |= {1000 + k: (0, 1000 + k) for k in range(6)} | {1006 + k: (1, 1006 + k // 2 * 2) for k in range(4)}
    assert max(counts) > 50 and found == want


def test_most_links_are_found_and_none_is_wrong(spark):
    vectors = near_copies(600, 2)
    counts, _ = brute_force(vectors, 0.95)
    found = np.array([row.n_links for row in vector_links(spark.createDataFrame(as_rows(vectors), SCHEMA)).orderBy("vec_id").collect()])
    assert (found <= counts).all() and found.sum() >= 0.95 * counts.sum()


def test_tables_without_links(spark):
    assert vector_links(spark.createDataFrame([], SCHEMA)).count() == 0
    assert vector_links(spark.createDataFrame(as_rows([None, [1.0, 0.0], [0.0, 1.0]]), SCHEMA)).agg(F.sum("n_links")).first()[0] == 0


def test_keys_grow_with_the_table():
    assert table_sizes(10**8, 0.95) > table_sizes(10**4, 0.95) > table_sizes(0, 0.95) > (0, 0)


def plain_negatives(rows, anchors, positives=5, negatives=10):
    rows = [(k, label, [math.floor(256 * x) for x in vector]) for k, vector, label, *_ in rows
            if label is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector)]
    found = set()
    for anchor, label, own in (row for row in rows if row[0] in anchors):
        scored = sorted((-sum(a * b for a, b in zip(own, vector, strict=False)), k, other) for k, other, vector in rows if k != anchor)
        for good, positive, _ in [row for row in scored if row[2] == label][:positives]:
            fits = [(k, -bad) for bad, k, other in scored if other != label and 30 * -good <= 100 * -bad <= 90 * -good][:negatives]
            found |= {(anchor, positive, rank, k, -good, bad) for rank, (k, bad) in enumerate(fits, 1)}
    return found


def test_hard_negatives_equal_a_plain_search(spark, monkeypatch):
    monkeypatch.setattr(H, "BLOCK_ANCHORS", 20)
    monkeypatch.setattr(H, "ROWS_AT_ONCE", 16)
    vectors = near_copies(150, 4)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    odd = [None, [None] + [1.0] * 15, [float("nan")] * 16, [float("inf")] * 16, [0.0] * 16, [], [0.5] * 3, [1.0] * 16, [1.0] * 16]
    rows = [(k, vector, [0, 1, 2, None][k % 4] if k % 12 else 3, "x", 1) for k, vector, *_ in as_rows(vectors) + as_rows(odd, 1000)]
    found = H.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 7 == 0).collect()
    want = plain_negatives(rows, {row[0] for row in rows if row[0] % 7 == 0})
    assert len(want) > 1000 and len(found) == len(want) and set(map(tuple, found)) == want
    assert H.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.lit(None)).count() == 0
    assert H.hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0


def test_bounds_spare_scores_and_lose_none(monkeypatch):
    scored, offer = [], H._Best.offer
    monkeypatch.setattr(H._Best, "offer", lambda best, scores, ids: scored.append(len(ids)) or offer(best, scores, ids))
    draw = np.random.default_rng(5)
    centres = draw.standard_normal((4, 16))
    centres *= 40 / np.linalg.norm(centres, axis=1, keepdims=True)
    anchors, vectors = (centres.repeat(count, 0) + 0.1 * draw.standard_normal((4 * count, 16)) for count in (10, 200))
    block = H._Block(np.arange(40), np.zeros(40, int), anchors, [[(1000.0, np.inf)]] * 40, 5, True)
    block.meet(np.arange(100, 900), np.zeros(800, int), vectors)
    for anchor, (best,) in zip(anchors, block.best, strict=True):
        want = sorted((-score, 100 + k) for k, score in enumerate(vectors @ anchor) if score >= 1000)[:5]
        assert len(want) == 5 and best.ids.tolist() == [k for _, k in want]
    assert sum(scored) < 0.5 * 40 * 800
