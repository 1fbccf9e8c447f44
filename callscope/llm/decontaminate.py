"""Find benchmark questions in documents, also with other numbers, names and units in them.

Texts become templates: numbers, names and units are replaced by typed
placeholders, the rest is lower-cased and stripped of punctuation. Windows of
template words are looked up in the windows of the benchmark by a hash join.
Names show only by their capitals, so windows are also looked up with the names
as plain words, which finds copies in other case.
Where windows meet, the placeholders are compared: a question that was given new
values uses one new value wherever the original repeats one. Where values
contradict each other, the windows that hold a changed one are left out.
Questions too short or too bare for a template are looked up word for word.

All steps are DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callscope.runtime import write_and_read

WINDOW_WORDS = 8
LITERAL_WORDS = 4
LEAST_COVERAGE = 0.3
RUN_WINDOWS = 25
LEAST_WORDS_INSIDE = 4

UNITS = ("mm", "cm", "m", "km", "inch", "inches", "foot", "feet", "yards", "mile", "miles", "mg", "g", "kg", "tons",
         "ounces", "pounds", "ml", "l", "liters", "litres", "gallons", "seconds", "minutes", "hours", "days", "weeks",
         "months", "years", "percent", "dollars", "cents", "euros", "mph", "degrees")

# A private-use character marks words that look like names: a capital after a word that ends no sentence.
_NAME = "\ue000"


def normal_words(text: Column) -> Column:
    """Lower-cased words joined by single spaces; numbers are one word each, names carry a mark."""
    text = F.regexp_replace(text, r"(?<=\p{N})[.,](?=\p{N})", "")
    text = F.regexp_replace(text, r"(?<=\p{N})(?=\p{L})", " ")
    text = F.regexp_replace(text, r"(?<=[\p{Ll}\p{N},;] )(?=\p{Lu}\p{Ll})", _NAME)
    return F.trim(F.lower(F.regexp_replace(text, rf"[^\p{{L}}\p{{M}}\p{{N}}{_NAME}]+", " ")))


def _without_values(words: Column) -> Column:
    """``normal_words`` with placeholders for numbers and units; names keep their marks."""
    words = F.regexp_replace(words, r"(?<![^ ])\p{N}+(?![^ ])", "<number>")
    return F.regexp_replace(words, rf"(?<=<number> ){_NAME}?(?:{'|'.join(UNITS)})(?![^ ])", "<unit>")


def _without_names(words: Column) -> Column:
    return F.regexp_replace(words, rf"{_NAME}[^ ]+", "<name>")


def template_of(words: Column) -> Column:
    """The template of ``normal_words``; it has the same number of words."""
    return _without_names(_without_values(words))


def _runs(words: Column, size: int) -> Column:
    """Every run of ``size`` words, one for each word where one begins."""
    return F.regexp_extract_all(words, F.lit(rf"(?<![^ ])(?=([^ ]+(?: [^ ]+){{{size - 1}}}))"), F.lit(1))


def _windows(table: DataFrame, key: str, place: str) -> DataFrame:
    """(key, place, window, plain) of every run of ``WINDOW_WORDS`` template words.

    A window with names comes twice: with placeholders and with the names as ``plain`` words.
    """
    found = _runs(_without_values(normal_words(F.col("text"))), WINDOW_WORDS)
    general = F.struct(_without_names(F.col("window")).alias("window"), F.lit(False).alias("plain"))
    plain = F.struct(F.translate("window", _NAME, "").alias("window"), F.lit(True).alias("plain"))
    both = F.when(F.contains("window", F.lit(_NAME)), F.array(general, plain)).otherwise(
        F.array(F.struct("window", F.lit(False).alias("plain"))))
    return (table.select(key, F.posexplode(found).alias(place, "window"))
            .select(key, place, F.explode(both).alias("found")).select(key, place, "found.*"))


def _slots(table: DataFrame, key: str, place: str, value: str) -> DataFrame:
    """(key, place, value) of every word that its template replaces by a placeholder."""
    words = table.select(key, normal_words(F.col("text")).alias("words"))
    both = F.arrays_zip(F.split("words", " ").alias("own"), F.split(template_of(F.col("words")), " ").alias("kind"))
    return (words.select(key, F.posexplode(both).alias(place, "word")).where(F.col("word.kind").startswith("<"))
            .select(key, place, F.translate("word.own", _NAME, "").alias(value)))


def _plain_matches(docs: DataFrame, items: DataFrame) -> Iterator[DataFrame]:
    """(doc_id, item_id) where a document holds all words of an item (item_id, text), values included.

    Items with fewer than ``LEAST_WORDS_INSIDE`` words must be the whole
    document. There is one table, and one pass over the documents, for each
    number of words up to ``WINDOW_WORDS`` that items begin with.
    """
    def plain(table: DataFrame, key: str) -> DataFrame:
        return table.select(key, F.translate(normal_words(F.col("text")), _NAME, "").alias("words"))

    items = plain(items, "item_id").where("words <> ''").withColumn("size", F.size(F.split("words", " ")))
    items = write_and_read(items.withColumn("head", F.least("size", F.lit(WINDOW_WORDS))), "plain-items")
    docs = plain(docs, "doc_id")
    for (size,) in items.select("head").distinct().collect():
        own = items.where(F.col("head") == size)
        if size < LEAST_WORDS_INSIDE:
            yield docs.join(own, "words").select("doc_id", "item_id")
            continue
        heads = own.select("item_id", "size", F.col("words").alias("item"),
                           F.xxhash64(F.substring_index("words", " ", size)).alias("run"))
        met = docs.select("doc_id", F.posexplode(_runs(F.col("words"), size)).alias("place", "run")).select(
            "doc_id", "place", F.xxhash64("run").alias("run")).join(heads, "run")
        whole = F.array_join(F.slice(F.split("words", " "), F.col("place") + 1, F.col("size")), " ")
        yield met.join(docs, "doc_id").where(whole == F.col("item")).select("doc_id", "item_id").distinct()


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, least: float = LEAST_COVERAGE) -> DataFrame:
    """Benchmark items found in documents: one row per document and item.

    ``docs`` needs (doc_id, text), ``benchmark`` (item_id, text); other columns
    are ignored. Returns doc_id, item_id, coverage (share of the item's windows
    found: ``least`` or more, or any share with ``RUN_WINDOWS`` windows in a row)
    and new_values (true if a number, name or unit
    differs from the item's). Windows with fewer than ``LITERAL_WORDS`` words
    outside placeholders could meet by chance and do not count. Items without
    other windows are found by all their words in a row, values included; those
    of fewer than ``LEAST_WORDS_INSIDE`` words only as whole documents. Null and
    empty texts match nothing; repeated rows count once.
    """
    literal = F.size(F.filter(F.split("window", " "), lambda word: ~word.startswith("<"))) >= LITERAL_WORDS
    wanted = write_and_read(_windows(benchmark, "item_id", "item_place").where(literal)
                            .select("item_id", "item_place", F.xxhash64("window").alias("window"), "plain").distinct(), "benchmark")
    met = (_windows(docs, "doc_id", "place").select("doc_id", "place", F.xxhash64("window").alias("window"))
           .join(wanted, "window")
           .groupBy("doc_id", "item_id", (F.col("place") - F.col("item_place")).alias("shift"))
           .agg(F.collect_set("item_place").alias("places")))
    met = write_and_read(met, "benchmark-windows")

    # Each value of an item must always meet the same value in one copy of it.
    found = docs.join(met.select("doc_id").distinct(), "doc_id", "left_semi")
    pairs = (_slots(found, "doc_id", "place", "value").join(met.select("doc_id", "item_id", "shift", "places"), "doc_id")
             .withColumn("item_place", F.col("place") - F.col("shift"))
             .where(F.exists("places", lambda start: F.col("item_place").between(start, start + WINDOW_WORDS - 1)))
             .join(_slots(benchmark, "item_id", "item_place", "item_value"), ["item_id", "item_place"])
             .groupBy("doc_id", "item_id", "shift", "item_value")
             .agg((F.min("value") != F.max("value")).alias("torn"), F.collect_set("item_place").alias("at"),
                  F.collect_set(F.when(F.col("value") != F.col("item_value"), F.col("item_place"))).alias("changed")))
    slots = pairs.groupBy("doc_id", "item_id", "shift").agg(
        F.flatten(F.collect_list(F.when(F.col("torn"), F.col("at")))).alias("torn"),
        F.flatten(F.collect_list("changed")).alias("changed"))

    def holds(start: Column, slots: str) -> Column:
        return F.coalesce(F.exists(slots, lambda at: at.between(start, start + WINDOW_WORDS - 1)), F.lit(False))

    met = (met.join(slots, ["doc_id", "item_id", "shift"], "left")
           .withColumn("places", F.array_sort(F.filter("places", lambda start: ~(holds(start, "torn") & holds(start, "changed")))))
           .withColumn("new_values", F.coalesce(F.size("changed") > 0, F.lit(False)))
           .withColumn("long_run", F.exists(
               F.transform("places", lambda start, k: F.get("places", k + RUN_WINDOWS - 1) == start + RUN_WINDOWS - 1),
               lambda in_a_row: F.coalesce(in_a_row, F.lit(False)))))

    # Windows of many names are found by the same names only; they do not lower the share found with new ones.
    starts = wanted.groupBy("item_id", "item_place").agg(F.bool_or(~F.col("plain")).alias("general"))
    sizes = starts.groupBy("item_id").agg(F.count("*").alias("windows"), F.count_if("general").alias("general_windows"))
    found = (met.select("doc_id", "item_id", "new_values", "long_run", F.explode("places").alias("item_place"))
            .join(starts, ["item_id", "item_place"]).groupBy("doc_id", "item_id")
            .agg(F.count_distinct("item_place").alias("hits"),
                 F.count_distinct(F.when(F.col("general"), F.col("item_place"))).alias("general_hits"),
                 F.bool_or("new_values").alias("new_values"), F.bool_or("long_run").alias("long_run"))
            .join(sizes, "item_id")
            .withColumn("coverage", F.greatest(F.col("hits") / F.col("windows"),
                                               F.try_divide("general_hits", "general_windows")))
            .where((F.col("coverage") >= least) | F.col("long_run")).select("doc_id", "item_id", "coverage", "new_values"))
    bare = benchmark.where(F.col("text").isNotNull()).join(wanted, "item_id", "left_anti")
    for plain in _plain_matches(docs, bare):
        found = found.unionByName(plain.withColumns({"coverage": F.lit(1.0), "new_values": F.lit(False)}))
    return found


def without_benchmark(docs: DataFrame, benchmark: DataFrame, least: float = LEAST_COVERAGE) -> DataFrame:
    """The documents in which no benchmark item is found, with all their columns."""
    return docs.join(benchmark_matches(docs, benchmark, least).select("doc_id").distinct(), "doc_id", "left_anti")
