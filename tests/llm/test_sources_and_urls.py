"""Source mixing against a plain calculation, and url verdicts on a small web."""

import pytest
from made_up import ODD_TEXTS, table, words
from pyspark.sql import functions as F

from callscope.llm import source_mix, url_trust


def test_targets_and_whole_documents(spark):
    names = ["big", "small", None, "mid", "big", "big"]
    docs = table(spark, [*ODD_TEXTS, *(" ".join(words(k, 10 + k % 50)) for k in range(600))], sources=names)
    docs = docs.select("doc_id", "source", source_mix.word_count("text").alias("size"), F.lit(None).cast("double").alias("quality"))
    weights = {"big": 1, "mid": 2, "small": 30, None: 2}
    plan = source_mix.mix_plan(docs, spark.createDataFrame(list(weights.items()), "source string, weight int"))
    found = plan.join(docs.select("doc_id", "source"), "doc_id").toPandas()
    sizes = {name: int(docs.where(F.col("source").eqNullSafe(name)).agg(F.sum("size")).first()[0]) for name in weights}
    left, free, target = sum(sizes.values()), dict(weights), {}
    while full := [name for name in free if left * free[name] > 3 * sizes[name] * sum(free.values())]:
        target |= {name: 3 * sizes[name] for name in full}
        left -= sum(3 * sizes[name] for name in full)
        free = {name: weight for name, weight in free.items() if name not in full}
    target |= {name: left * weight / sum(free.values()) for name, weight in free.items()}
    for name in weights:
        own = found[found.source.isna() if name is None else found.source == name]
        assert own.target.iloc[0] == pytest.approx(target[name]) and own.source_size.iloc[0] == sizes[name]
        assert abs((own.copies * own["size"]).sum() - target[name]) <= own["size"].max() / 2 + 1e-6
        assert own.copies.max() - own[own["size"] > 0].copies.min() <= 1 and own.copies.max() <= 3
    assert sorted(map(tuple, plan.collect())) == sorted(map(tuple, plan.collect()))
    assert source_mix.mix_plan(docs.limit(0), spark.createDataFrame([], "source string, weight int")).count() == 0


def test_documents_too_large_for_the_rest_are_passed_over(spark):
    sizes = {name: [20_000, *100 * [100]] for name in "abcdefgh"} | {"rest": 120 * [1000]}
    rows = [(f"{name}-{k}", name, size, None) for name, own in sizes.items() for k, size in enumerate(own)]
    docs = spark.createDataFrame(rows, "doc_id string, source string, size long, quality double")
    plan = source_mix.mix_plan(docs, spark.createDataFrame([("rest", 32)], "source string, weight int"))
    taken = plan.groupBy(F.substring_index("doc_id", "-", 1)).agg(F.sum(F.col("copies") * F.col("size"))).collect()
    assert dict(map(tuple, taken)) == {name: 9000 for name in "abcdefgh"} | {"rest": 288_000}


def test_better_documents_are_drawn_more_often(spark):
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.when(F.col("id") < 2000, "a").otherwise("b").alias("source"),
                                    F.lit(10).cast("long").alias("size"), (F.col("id") % 2 * 3 + 1.0).alias("quality"))
    plan = source_mix.mix_plan(docs, spark.createDataFrame([("a", 1), ("b", 3)], "source string, weight int"))
    taken = plan.where("doc_id < 2000 and copies = 1").agg(F.avg(F.col("doc_id") % 2)).first()[0]
    assert 0.65 < taken < 0.85


def test_rules_and_links(spark):
    link = '<a href="https://{}/x">'.format
    pages = spark.createDataFrame([
        (0, "https://A.good.org/p?q", link("near.net")), (1, "http://bad.org/spam/1", ""), (2, "http://bad.org/spam", None),
        (3, "https://near.net/x", link("far.net")), (4, "https://far.net/", ""), (5, "https://friend.net/y", link("BAD.org")),
        (6, "https://lone.net/z", "no links"), (7, None, None), (8, "no host", ""), (8, "no host", ""), (9, "x://good.org", ""),
    ], "page_id long, url string, html string")
    rules = spark.createDataFrame([("good.org/", "allow"), ("org/", "allow"), ("bad.org/spam", "block")],
                                  "rule string, verdict string")
    found = sorted(map(tuple, url_trust.judge_urls(pages, rules).collect()), key=lambda row: row[0])
    assert found == [
        (0, "a.good.org", "/p", "good.org/", "allow"), (1, "bad.org", "/spam/1", "bad.org/spam", "block"),
        (2, "bad.org", "/spam", "bad.org/spam", "block"), (3, "near.net", "/x", None, "allow"),
        (4, "far.net", "/", None, "allow"), (5, "friend.net", "/y", None, "block"), (6, "lone.net", "/z", None, "allow"),
        (7, "", "", None, "allow"), (8, "", "", None, "allow"), (8, "", "", None, "allow"), (9, "good.org", "", None, "allow")]
    assert url_trust.judge_urls(pages.limit(0), rules).count() == 0
