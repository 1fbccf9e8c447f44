"""Near duplicates, fingerprints and benchmark questions against brute force."""

import random
from itertools import combinations

import pytest
from made_up import ODD_TEXTS, shingles, table, words
from pyspark.sql import functions as F

from callscope.llm import fingerprints as P
from callscope.llm.components import connected_components
from callscope.llm.decontaminate import benchmark_matches, without_benchmark
from callscope.llm.ngram_join import _open_rows, near_duplicate_components, one_document_per_group


def near_copies():
    """Families of texts with more and more words changed, some drifting far from the first."""
    draw, texts = random.Random(5), list(ODD_TEXTS)
    for family in range(12):
        text = words(family, draw.choice([6, 9, 40, 200]))
        for _ in range(draw.choice([1, 2, 12])):
            texts.append(" ".join(text))
            text = list(text)
            for _ in range(draw.randint(0, max(1, len(text) // 40))):
                text[draw.randrange(len(text))] = draw.choice(["new", "other", "word"])
    shared = " ".join(words(99, 30))
    texts += [f"{shared} {' '.join(words(1000 + k, 12 + k))}" for k in range(25)]
    return texts


def test_components_equal_brute_force(spark):
    texts = near_copies()
    sets = [shingles(text) for text in texts]
    group = list(range(len(texts)))

    def root(k):
        while group[k] != k:
            k = group[k]
        return k

    for a, b in combinations(range(len(texts)), 2):
        if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) > 0:
            low, high = sorted((root(a), root(b)))
            group[high] = low
    found = near_duplicate_components(table(spark, texts)).collect()
    assert sorted(map(tuple, found)) == [(k, len(sets[k]), root(k)) for k in range(len(texts))]
    kept = one_document_per_group(table(spark, texts))
    assert {row.doc_id for row in kept.collect()} == {root(k) for k in range(len(texts))}
    assert near_duplicate_components(table(spark, texts[:0])).count() == 0


def test_settled_group_is_not_multiplied_again(spark):
    """A large group leaves a block when the only other row there cannot link with any of it."""
    group = [(1, doc, 100, 95, 0) for doc in range(40)] + [(1, 50, 100, 80, 50)]
    apart = [(2, 60, 100, 90, 60), (2, 61, 104, 100, 61)]
    rows = spark.createDataFrame(group + apart, "gram long, doc_id long, n long, left int, component long")
    left = _open_rows(_open_rows(rows, 75), 75).select(rows.columns)
    assert sorted(map(tuple, left.collect())) == apart


def test_long_chain_is_one_component(spark):
    edges = spark.range(60).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    found = connected_components(edges.union(spark.createDataFrame([(100, 101), (101, 101)], "a long, b long"))).collect()
    assert {row.node: row.component for row in found} == {k: 0 for k in range(61)} | {100: 100, 101: 100}


def test_fingerprints_estimate_and_merge(spark):
    texts = [*ODD_TEXTS, " ".join(words(1, 900)), " ".join(words(1, 900)[:600] + words(2, 300)), " ".join(words(1, 40))]
    made = P.add_fingerprints(table(spark, texts), {"text": "fingerprint"})
    found = {row.doc_id: row.fingerprint for row in made.collect()}
    sets = [shingles(text) for text in texts]
    for a, b in combinations(range(len(texts)), 2):
        both = len(sets[a] | sets[b])
        assert P.resemblance(found[a], found[b]) == pytest.approx(len(sets[a] & sets[b]) / both if both else 1, abs=0.15)
        assert P.distinct_shingles(P.merge([found[a], found[b]])) == pytest.approx(both, rel=0.3)
    assert found[0] == found[1] == found[2] and found[3] == found[4]
    assert P.containment(found[len(ODD_TEXTS) + 1], found[len(ODD_TEXTS)]) == pytest.approx(596 / 896, abs=0.15)
    merged = P.merged_fingerprints(made, ["source"]).collect()
    assert [row.fingerprint for row in merged] == [P.merge(found.values())]


def test_benchmark_questions_with_new_values(spark):
    item = "If Anna buys 12 apples and each crate weighs 5 kg, how many crates does Anna need to carry 12 apples home today?"
    docs = table(spark, [
        f"Some words before. {item} And after.",
        item.replace("Anna", "Maria").replace("12", "30").replace("5 kg", "7 pounds"),
        item.replace("buys 12", "buys 30"),  # the two counts now differ; the rest is a copy
        "If one buys apples, nothing here is like the question about crates and weights at all.",
        *ODD_TEXTS])
    bench = spark.createDataFrame([(1, item), (2, None), (3, "too short"), (4, "")], "item_id long, text string")
    found = {row.doc_id: (row.item_id, row.coverage, row.new_values) for row in benchmark_matches(docs, bench).collect()}
    assert found[0] == (1, pytest.approx(1, abs=0.1), False)
    assert found[1][0] == 1 and found[1][2]
    assert found[2][0] == 1 and found[2][2] and found[2][1] < found[1][1]
    assert set(found) == {0, 1, 2}
    assert without_benchmark(docs, bench).count() == docs.count() - 3
    assert benchmark_matches(docs.limit(0), bench).count() == benchmark_matches(docs, bench.limit(0)).count() == 0


def test_benchmark_questions_in_other_case(spark):
    item = ("On Monday Anna met Boris near Lima and asked whether Carla or Dmitri could bring the old red boat "
            "back across the wide river before Erik closes the gate again")
    found = benchmark_matches(table(spark, [item, item.lower(), item.upper(), item.title()]),
                              spark.createDataFrame([(1, item)], "item_id long, text string")).collect()
    assert {(row.doc_id, row.coverage, row.new_values) for row in found} == {(k, 1.0, False) for k in range(4)}


def test_one_changed_name_leaves_the_other_windows(spark):
    item = ("The shop sold half as many clips in April as it did in the cold weeks before, so how many clips "
            "did the owner and both helpers sell altogether until late April this year")
    copy = item.replace("late April", "late June")
    found = benchmark_matches(table(spark, [copy]), spark.createDataFrame([(1, item)], "item_id long, text string")).collect()
    assert [(row.doc_id, row.new_values) for row in found] == [(0, True)] and 0.7 < found[0].coverage < 1


def test_long_passage_of_a_long_benchmark_item(spark):
    item = words(7, 250)
    docs = table(spark, [" ".join(words(8, 40) + item[100:150] + words(9, 40)), " ".join(words(8, 40) + item[100:115])])
    found = benchmark_matches(docs, spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")).collect()
    assert [(row.doc_id, row.coverage) for row in found] == [(0, pytest.approx(43 / 243))]


def test_short_and_bare_benchmark_items(spark):
    items = ["What is the capital of France?", "12 + 35 = 47 and 18 + 22 = 40", "7 + 1 = 8, " * 9, "Too short", "one", None, "?"]
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    docs = table(spark, [
        "Before it. what is THE capital of France, and after it", "So 12 + 35 = 47 and 18 + 22 = 40.", "So 12 + 35 = 47 and 18 + 23 = 40.",
        "See " + items[2] + "and more", "7 + 1 = 8, " * 5, "this is too short a text with one word", "TOO short!", *ODD_TEXTS])
    found = benchmark_matches(docs, bench).collect()
    assert sorted((row.doc_id, row.item_id) for row in found) == [(0, 0), (1, 1), (3, 2), (6, 3)]


def test_planted_questions_equal_brute_force(spark):
    """Made-up questions, planted whole or in halves: found where eight words in a row cover enough of one."""
    draw = random.Random(11)
    items = [words(500 + k, draw.randint(12, 60)) for k in range(20)]
    texts = []
    for k in range(200):
        text, item = words(2000 + k, 60), draw.choice(items)
        part = item[:draw.choice([0, 5, 9, len(item) // 2, len(item)])]
        texts.append(text[:20] + part + text[20:])
    want = set()
    for doc, text in enumerate(texts):
        runs = {tuple(text[k:k + 8]) for k in range(len(text) - 7)}
        for item, own in enumerate(items):
            hits = [tuple(own[k:k + 8]) in runs for k in range(len(own) - 7)]
            if sum(hits) >= 0.3 * len(hits):
                want.add((doc, item))
    bench = spark.createDataFrame([(k, " ".join(own)) for k, own in enumerate(items)], "item_id long, text string")
    found = benchmark_matches(table(spark, [" ".join(text) for text in texts]), bench).collect()
    assert len(want) > 60 and {(row.doc_id, row.item_id) for row in found} == want
