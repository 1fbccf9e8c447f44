"""Link vectors of nearly the same direction.

Candidates come from p-stable hashing. Every vector is scaled to length 1 and
projected on random directions, and each projection is cut into steps of equal
width. Two vectors share a key of a table when they lie in the same step of all
its projections, which close vectors do far more often than others. More tables
leave fewer close pairs out; more projections in a key bring fewer distant ones in.

Pairs are checked by exact cosines, but large groups of near copies are never
paired off. Vectors gather in balls around one of them, so narrow that all
members of a ball link with each other. A ball is then compared with another
one as a whole, next its members with the other ball's centre, and only where
neither decides, members with members.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callscope.llm.arrow_text import mix
from callscope.llm.components import connected_components
from callscope.runtime import write_and_read

STEP = 2.5
FOUND_AT_LIMIT = 0.95
CHANCE_MATES = 0.5
BALL_ROUNDS = 2
ROWS_AT_ONCE = 512

# Far above the rounding errors of angles in double precision; what lies this close to a limit is left to the next check.
_MARGIN = 1e-7


def _same_step(distance: float) -> float:
    """Chance that two points at this distance fall in the same step of a random projection."""
    ratio = STEP / distance
    return math.erf(ratio / math.sqrt(2)) - math.sqrt(2 / math.pi) / ratio * (1 - math.exp(-ratio * ratio / 2))


def table_sizes(rows: int, cosine: float) -> tuple[int, int]:
    """Number of tables, and of projections in each key, for so many vectors.

    In one table, a vector meets ``CHANCE_MATES`` unrelated ones on average. All
    tables together find ``FOUND_AT_LIMIT`` of the pairs just at the limit, and
    more of the closer ones.
    """
    projections = max(1, math.ceil(math.log(max(rows, 2) / CHANCE_MATES) / -math.log(_same_step(math.sqrt(2)))))
    once = _same_step(math.sqrt(2 - 2 * cosine)) ** projections
    return math.ceil(math.log(1 - FOUND_AT_LIMIT) / math.log1p(-once)), projections


def _flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All components of a list column as doubles, and where each vector starts."""
    return (column.flatten().to_numpy(zero_copy_only=False).astype(np.float64),
            (column.offsets.to_numpy()[:-1] - column.offsets[0].as_py()).astype(np.int64))


def _keys(vectors: DataFrame, tables: int, projections: int) -> DataFrame:
    """(vec_id, key) for each vector and table; vectors of different sizes share no key."""
    def hash_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        drawn: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in (whole.slice(first, ROWS_AT_ONCE) for whole in batches for first in range(0, len(whole), ROWS_AT_ONCE)):
            values, starts = _flat(batch.column(1))
            sizes, names = np.diff(starts, append=len(values)), batch.column(0).to_numpy()
            for size in np.unique(sizes).tolist():
                if size not in drawn:
                    draw = np.random.default_rng(size)
                    drawn[size] = draw.standard_normal((size, tables * projections)), draw.random(tables * projections)
                own = values[starts[sizes == size, None] + np.arange(size)]
                own /= np.linalg.norm(own, axis=1, keepdims=True)
                steps = np.floor(own @ drawn[size][0] / STEP + drawn[size][1]).astype(np.int64).view(np.uint64)
                key = mix(np.arange(tables, dtype=np.uint64) + np.uint64(size << 32))[None, :]
                for step in np.moveaxis(steps.reshape(len(own), tables, projections), 2, 0):
                    key = mix(key ^ step)
                yield pa.RecordBatch.from_arrays([pa.array(np.repeat(names[sizes == size], tables)),
                                                  pa.array(key.reshape(-1).view(np.int64))], ["vec_id", "key"])

    return vectors.mapInArrow(hash_rows, "vec_id long, key long")


def _with_cosine(pairs: DataFrame) -> DataFrame:
    """Replace the vectors ``left`` and ``right`` of each row by their cosine."""
    kept = [name for name in pairs.columns if name not in ("left", "right")]

    def multiply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                (a, starts), (b, _) = _flat(batch.column("left")), _flat(batch.column("right"))
                dot, aa, bb = (np.add.reduceat(product, starts) for product in (a * b, a * a, b * b))
                yield pa.RecordBatch.from_arrays([*(batch.column(name) for name in kept), pa.array(dot / np.sqrt(aa * bb))],
                                                 [*kept, "cosine"])

    schema = ", ".join(f"{name} {pairs.schema[name].dataType.simpleString()}" for name in kept)
    return pairs.mapInArrow(multiply, f"{schema}, cosine double")


def _angle(cosine: str = "cosine"):
    return F.acos(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), cosine)))


def _balls(vectors: DataFrame, keys: DataFrame, angle: float) -> DataFrame:
    """(vec_id, ball, reach): each vector's ball, named by its centre, and its angle to that centre.

    Vectors that share a key with no centre close enough are balls of their own.
    """
    open_keys, found = keys, None
    for step in range(BALL_ROUNDS):
        # The same vector becomes the centre in all tables where it takes part, so copies gather around few centres.
        centres = write_and_read(open_keys.groupBy("key").agg(
            F.min_by("vec_id", F.struct(F.xxhash64("vec_id", F.lit(step)), "vec_id")).alias("ball"), F.count("*").alias("n"))
            .where("n > 1").select("key", "ball"), "centres")
        pairs = open_keys.join(centres, "key").where("vec_id <> ball").select("vec_id", "ball").distinct()
        near = (_with_cosine(pairs.join(vectors.select("vec_id", F.col("embedding").alias("left")), "vec_id")
                             .join(vectors.select(F.col("vec_id").alias("ball"), F.col("embedding").alias("right")), "ball"))
                .withColumn("reach", _angle()).where(F.col("reach") < angle / 2 - _MARGIN))
        # A centre keeps its own ball; others choose the centre that most of their mates choose.
        order = F.struct(F.xxhash64("ball", F.lit(step)), "ball")
        chosen = near.groupBy("vec_id").agg(F.min_by(F.struct("ball", "reach"), order).alias("best")).select("vec_id", "best.*")
        chosen = write_and_read(chosen, "balls")
        found = chosen if found is None else found.unionByName(chosen)
        open_keys = open_keys.join(found.select("vec_id"), "vec_id", "left_anti")
    return (vectors.select("vec_id").join(found, "vec_id", "left")
            .select("vec_id", F.coalesce("ball", "vec_id").alias("ball"), F.coalesce("reach", F.lit(0.0)).alias("reach")))


def vector_links(vectors: DataFrame, cosine: float = 0.95) -> DataFrame:
    """Count each vector's links and group linked vectors.

    ``vectors`` needs vec_id long and embedding, an array of numbers; other
    columns are ignored. Two vectors link if the cosine of their angle is
    ``cosine`` or more, in double precision. Returns one row per vec_id:
    n_links (other vectors linked directly) and component_id (the smallest
    vec_id reachable by links, its own included).

    Vectors that are null, empty or zero or hold a null or non-finite component
    link with nothing, nor do vectors of different sizes. Of repeated rows of a
    vec_id the largest vector counts. An empty table gives an empty result.
    Pairs that share no key are missed: at most one in twenty of those exactly at
    the limit, and fewer of closer ones. No pair below the limit is linked.
    """
    rows = write_and_read(vectors.groupBy("vec_id").agg(F.max("embedding").alias("embedding")), "vectors")
    usable = rows.where(F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
                        & F.exists("embedding", lambda x: x != 0))
    limit = math.acos(cosine)
    keys = write_and_read(_keys(usable, *table_sizes(usable.count(), cosine)), "vector-keys")
    shared = write_and_read(keys.groupBy("key").count().where("count > 1").select("key"), "shared-keys")
    keys = write_and_read(keys.join(shared, "key"), "open-keys")
    members = write_and_read(_balls(usable, keys, limit).join(usable, "vec_id"), "members")
    balls = members.groupBy("ball").agg(F.count("*").alias("n"), F.max("reach").alias("reach"), F.min("vec_id").alias("low"))
    balls = write_and_read(balls.join(usable.withColumnRenamed("vec_id", "ball"), "ball"), "balls")

    def side(name: str) -> DataFrame:
        return balls.select(F.col("ball").alias(name), F.struct("n", "reach", "low").alias(f"{name}_of"), F.col("embedding").alias(name + "_vector"))

    # Balls that share a key, compared as a whole.
    met = keys.join(members.select("vec_id", "ball"), "vec_id").select("key", "ball").distinct()
    met = write_and_read(met, "ball-keys")
    pairs = (met.withColumnRenamed("ball", "a").join(met.withColumnRenamed("ball", "b"), "key").where("a < b").select("a", "b").distinct())
    pairs = _with_cosine(pairs.join(side("a"), "a").join(side("b"), "b").withColumnsRenamed({"a_vector": "left", "b_vector": "right"}))
    spread = F.col("a_of.reach") + F.col("b_of.reach")
    single = (F.col("a_of.n") == 1) & (F.col("b_of.n") == 1)
    pairs = pairs.withColumn("all", F.when(single, F.col("cosine") >= cosine).when(_angle() + spread < limit - _MARGIN, True)
                             .when(_angle() - spread > limit + _MARGIN, False))
    pairs = write_and_read(pairs.where(F.coalesce("all", F.lit(True))), "ball-pairs")
    both = pairs.select("a", "b", "a_of", "b_of", "all").unionByName(
        pairs.select(F.col("b").alias("a"), F.col("a").alias("b"), F.col("b_of").alias("a_of"), F.col("a_of").alias("b_of"), "all"))

    # Members against the other ball's centre, then against its members.
    unsure = (both.where("all is null").select(F.col("a").alias("ball"), "b", "a_of", "b_of")
              .join(members.select("ball", "vec_id", F.col("embedding").alias("left")), "ball")
              .join(usable.select(F.col("vec_id").alias("b"), F.col("embedding").alias("right")), "b"))
    unsure = _with_cosine(unsure).withColumn("all", F.when(_angle() + F.col("b_of.reach") < limit - _MARGIN, True)
                                             .when(_angle() - F.col("b_of.reach") > limit + _MARGIN, False))
    unsure = write_and_read(unsure.where(F.coalesce("all", F.lit(True))).select("vec_id", "b", "a_of", "b_of", "all"), "member-balls")
    single_pairs = _with_cosine(
        unsure.where("all is null").join(usable.select("vec_id", F.col("embedding").alias("left")), "vec_id")
        .join(members.select(F.col("ball").alias("b"), F.col("embedding").alias("right")), "b")).where(F.col("cosine") >= cosine)
    links = unsure.where("all").select("vec_id", "a_of", "b_of", F.col("b_of.n").alias("n")).unionByName(
        single_pairs.groupBy("vec_id", "a_of", "b_of").agg(F.count("*").alias("n")))
    links = write_and_read(links, "member-links")

    by_ball = both.where("all").groupBy(F.col("a").alias("ball")).agg(F.sum("b_of.n").alias("around"))
    by_ball = balls.select("ball", "low", (F.col("n") - 1).alias("mates")).join(by_ball, "ball", "left")
    edges = pairs.where("all").select(F.col("a_of.low").alias("a"), F.col("b_of.low").alias("b")).unionByName(
        links.select(F.col("a_of.low").alias("a"), F.col("b_of.low").alias("b")))
    by_ball = by_ball.join(connected_components(edges).withColumnRenamed("node", "low"), "low", "left")
    counted = (members.select("vec_id", "ball").join(write_and_read(by_ball, "ball-links"), "ball")
               .join(links.groupBy("vec_id").agg(F.sum("n").alias("own")), "vec_id", "left"))
    n_links = sum((F.coalesce(name, F.lit(0)) for name in ("mates", "around", "own")), F.lit(0))
    return rows.select("vec_id").join(counted, "vec_id", "left").select(
        "vec_id", n_links.cast("long").alias("n_links"), F.coalesce("component", "low", "vec_id").alias("component_id"))
