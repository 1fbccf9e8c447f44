"""Mix sources to target weights by weighted sampling without replacement.

Every source gets a target number of words. As many complete passes over the
source as fit are taken first. The rest of the target is filled with part of
the source's documents: each draws an exponential key scaled by its quality
weight, and in the order of their keys all documents are taken that still fit
into the budget. Those too large for what is left are passed over. Keys depend
only on doc_id and the seed, so reruns agree.

Keys are dealt into narrow ranges, whose sizes are summed first. Only within
one range of one source are documents sorted, so a source may hold any share
of all documents.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callscope.runtime import write_and_read

KEY_RANGES = 4096
MOST_EPOCHS = 3


def word_count(text: Column | str) -> Column:
    """Number of words: runs of characters other than space and 0x09-0x0D; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, most: int = MOST_EPOCHS) -> DataFrame:
    """Share out all words among sources by weight, none above ``most`` times its own size.

    ``sizes`` holds (source, source_size, weight), one row per source, weights
    above 0. What a full source cannot take goes to the others by weight. So
    each source gets ``min(most * source_size, level * weight)``, with the one
    level that adds up to all words.
    """
    limit = most * F.col("source_size")
    by_room = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_room.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0))
    level = left / F.sum("weight").over(onward)
    fits = F.when(F.col("level") * F.col("weight") <= limit, F.struct("place", "level"))
    return (sizes.withColumn("level", level).withColumn("place", F.row_number().over(by_room))
            .withColumn("level", F.min(fits).over(everything)["level"])
            .select("source", "source_size",
                    F.least(limit.cast("double"), F.coalesce(F.col("level") * F.col("weight"), limit)).alias("target")))


def _next_stretch(placed: DataFrame, rooms: DataFrame) -> DataFrame:
    """Follow each source's documents from ``after`` until less than half of its ``room`` is left.

    Small documents take at most half the room. They are taken until one does
    not fit. Of the larger ones, the first that fits ends the stretch, as it
    leaves less than half; those before it are passed over. So sums of small
    documents decide every document of the stretch. Returns ``rooms`` with
    ``until`` (the place of the document that ends it, null at the end of the
    source), ``ends_with`` (that place if the document is taken) and ``left``.
    """
    small = F.col("size") <= F.col("room") / 2
    open_docs = (placed.join(rooms, F.col("source").eqNullSafe(F.col("of_source")))
                 .where((F.col("place") > F.col("after")) & F.col("size").between(1, F.col("room"))))
    by_range = Window.partitionBy("of_source").orderBy("range")
    ranges = write_and_read(
        open_docs.groupBy("of_source", "room", "range")
        .agg(F.coalesce(F.sum(F.when(small, F.col("size"))), F.lit(0)).alias("range_size"),
             F.min(F.when(~small, F.col("size"))).alias("least_large"))
        .withColumn("ahead", F.sum("range_size").over(by_range) - F.col("range_size")), "mix-ranges")
    may_end = (F.col("ahead") + F.col("range_size") > F.col("room")) | (F.col("ahead") + F.col("least_large") <= F.col("room"))
    ending = (ranges.where((F.col("ahead") <= F.col("room")) & may_end)
              .select(F.col("of_source").alias("ending_source"), F.col("range").alias("ending_range"), "ahead"))
    in_range = (Window.partitionBy("of_source", "range").orderBy("place")
                .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    small_size = F.when(small, F.col("size")).otherwise(0)
    ends = (open_docs.join(ending, F.col("of_source").eqNullSafe(F.col("ending_source"))
                           & (F.col("range") == F.col("ending_range")))
            .withColumn("before", F.col("ahead") + F.sum(small_size).over(in_range) - small_size)
            .where((F.col("before") + F.col("size") > F.col("room")) == small)
            .groupBy("of_source").agg(F.min(F.struct(
                "place", F.when(~small, F.col("place")).alias("taken"),
                (F.col("before") + F.when(small, 0).otherwise(F.col("size"))).alias("used"))).alias("end"))
            .withColumnRenamed("of_source", "end_source"))
    sums = ranges.groupBy(F.col("of_source").alias("sum_source")).agg(F.sum("range_size").alias("all_small"))
    return (rooms.join(ends, F.col("of_source").eqNullSafe(F.col("end_source")), "left")
            .join(sums, F.col("of_source").eqNullSafe(F.col("sum_source")), "left")
            .select("of_source", "room", "after", F.col("end.place").alias("until"), F.col("end.taken").alias("ends_with"),
                    (F.col("room") - F.coalesce("end.used", "all_small", F.lit(0))).alias("left")))


def _is_drawn() -> Column:
    """Whether a document is taken in one of its source's ``stretches``; null without any."""
    return F.exists("stretches", lambda part: F.coalesce(F.col("place") == part["ends_with"], F.lit(False)) | (
        (F.col("place") > part["after"]) & F.coalesce(F.col("place") < part["until"], F.lit(True))
        & F.col("size").between(1, part["room"] / 2)))


def _drawn_stretches(placed: DataFrame, budgets: DataFrame) -> DataFrame:
    """(drawn_source, stretches, last_place): which documents fill each source's budget.

    ``placed`` has (source, range, place, size), ``budgets`` (of_source,
    budget). In the order of ``place``, each document is taken that fits into
    what is left. Then the one at ``last_place`` is added if that brings the
    sum nearer to the budget. Every stretch at least halves what is left, so
    there are few.
    """
    rooms = budgets.where("budget > 0").select("of_source", F.col("budget").alias("room"),
                                               F.lit(-1).cast("long").alias("after"))
    stretches = [write_and_read(_next_stretch(placed, rooms), "mix-stretches")]
    while not (rooms := stretches[-1].where("until is not null and left > 0")
               .select("of_source", F.col("left").alias("room"), F.col("until").alias("after"))).isEmpty():
        stretches.append(write_and_read(_next_stretch(placed, rooms), "mix-stretches"))
    found = write_and_read(
        reduce(DataFrame.unionByName, stretches).groupBy(F.col("of_source").alias("drawn_source"))
        .agg(F.collect_list(F.struct("room", "after", "until", "ends_with")).alias("stretches"), F.min("left").alias("left")),
        "mix-stretches")
    nearer = (placed.join(found, F.col("source").eqNullSafe(F.col("drawn_source")))
              .where(F.col("size").between(1, 2 * F.col("left")) & ~_is_drawn())
              .groupBy(F.col("source").alias("last_source")).agg(F.min("place").alias("last_place")))
    return (found.join(nearer, F.col("drawn_source").eqNullSafe(F.col("last_source")), "left")
            .select("drawn_source", "stretches", "last_place"))


def mix_plan(docs: DataFrame, weights: DataFrame, seed: int = 0, most: int = MOST_EPOCHS) -> DataFrame:
    """How often to take each document.

    ``docs`` needs (doc_id, source, size, quality), quality above 0 being the
    sampling weight; null counts as 1. ``weights`` holds (source, weight); a
    source without one gets 1. Null is a source like any other. Returns
    doc_id, size, source_size, target and copies, at most ``most``. A source's
    taken words miss its target by at most half of its smallest document that
    could still be added, or by half of the last one added. Documents without
    words are taken once for each complete pass. An empty table gives an empty
    one. doc_id decides the key: repeated rows share one.
    """
    draw = (F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 11).cast("double") + 0.5) / float(1 << 53)
    rest = 1 - F.pow(draw, 1 / F.coalesce("quality", F.lit(1.0)))
    in_range = F.row_number().over(Window.partitionBy("source", "range").orderBy("key", "doc_id", "size"))
    placed = (docs.select("doc_id", "source", "size", rest.alias("key"))
              .withColumn("range", F.least(F.floor(F.col("key") * KEY_RANGES), F.lit(KEY_RANGES - 1)).cast("int"))
              .select("doc_id", "source", "size", "range", (F.shiftleft(F.col("range").cast("long"), 32) + in_range).alias("place")))
    placed = write_and_read(placed, "mix-places")

    weights = weights.select(F.col("source").alias("named"), "weight")
    sizes = placed.groupBy("source").agg(F.sum("size").alias("source_size"))
    sizes = (sizes.join(weights, F.col("source").eqNullSafe(F.col("named")), "left").drop("named")
             .withColumn("weight", F.coalesce("weight", F.lit(1)).cast("double")))
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(1)
    targets = write_and_read(source_targets(sizes, most).withColumnRenamed("source", "of_source").withColumn("passes", passes)
                             .withColumn("budget", F.col("target") - F.col("passes") * F.col("source_size")), "mix-targets")
    drawn = _drawn_stretches(placed, targets)
    plans = write_and_read(targets.join(drawn, F.col("of_source").eqNullSafe(F.col("drawn_source")), "left"), "mix-targets")
    extra = F.coalesce(_is_drawn() | F.coalesce(F.col("place") == F.col("last_place"), F.lit(False)), F.lit(False))
    return (placed.join(plans, F.col("source").eqNullSafe(F.col("of_source")))
            .select("doc_id", "size", "source_size", "target",
                    F.least(F.col("passes") + extra.cast("int"), F.lit(most)).cast("int").alias("copies")))


def mixed_documents(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """The documents as often as the plan takes them, with all their columns."""
    copies = plan.where("copies > 0").select("doc_id", F.col("copies").alias("_copies")).dropDuplicates(["doc_id"])
    return docs.join(copies, "doc_id").withColumn("_copies", F.explode(F.sequence(F.lit(1), "_copies"))).select(*docs.columns)
