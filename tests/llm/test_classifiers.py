"""Classifiers on held-out invented texts, and on odd ones."""

import random

from made_up import ODD_TEXTS, table, words

from callscope.llm import language_id, quality, toxicity


def labelled(spark, name, values):
    return spark.createDataFrame([(k, value) for k, value in enumerate(values)], f"doc_id long, {name} int")


def accuracy(found, want, from_row):
    return sum(row[1] == want[row.doc_id] for row in found if row.doc_id >= from_row) / (len(want) - from_row)


def test_toxicity_learns_rare_words(spark):
    draw = random.Random(1)
    wanted = [k % 3 == 0 for k in range(400)]
    # "blorgface" stands in for an insult.
    texts = [" ".join(words(k, 60) + ["blorgface"] * toxic + words(-k, draw.randint(1, 60))) for k, toxic in enumerate(wanted)]
    docs = table(spark, texts)
    model = toxicity.fit_toxicity(docs, labelled(spark, "toxic", map(int, wanted)).where("doc_id < 250"))
    found = toxicity.toxicity_scores(docs, model).selectExpr("doc_id", "score >= 0.5").collect()
    assert accuracy(found, wanted, 250) > 0.95
    odd = toxicity.toxicity_scores(table(spark, ODD_TEXTS), model).collect()
    assert len(odd) == len(ODD_TEXTS) and all(0 <= row.score <= 1 for row in odd)
    assert toxicity.toxicity_scores(docs.limit(0), model).count() == 0
    toxicity.toxicity_scores(docs, toxicity.fit_toxicity(docs, labelled(spark, "toxic", []))).collect()


def test_quality_tells_prose_from_symbols(spark):
    wanted = [k % 2 == 0 for k in range(300)]
    texts = [" ".join(word if good else word + "$$#" for word in words(k, 20 + k % 90)) for k, good in enumerate(wanted)]
    docs = table(spark, texts)
    model = quality.fit_quality(docs, labelled(spark, "quality", map(int, wanted)).where("doc_id < 200"))
    assert accuracy(quality.quality_scores(docs, model).selectExpr("doc_id", "score >= 0.5").collect(), wanted, 200) > 0.97
    kept = quality.keep_good_documents(docs, model)
    assert kept.columns == docs.columns and abs(kept.count() - 150) < 5
    assert all(0 <= row.score <= 1 for row in quality.quality_scores(table(spark, ODD_TEXTS), model).collect())
    assert quality.keep_good_documents(docs.limit(0), model).count() == 0
    quality.quality_scores(docs, quality.fit_quality(docs, labelled(spark, "quality", []))).collect()


def test_languages_of_invented_alphabets(spark):
    names, alphabets = ("aa", "bb", "cc"), ("abcdefg", "cdehijk", "éüßabno")
    texts = [" ".join(words(k, 5 + k % 200, alphabets[k % 3])) for k in range(300)]
    docs = table(spark, texts, langs=names)
    network = language_id.fit_language_network(docs, docs.select("doc_id", "lang").where("doc_id < 200"))
    found = language_id.languages_of(docs, network).collect()
    assert accuracy(found, [names[k % 3] for k in range(300)], 200) > 0.95
    odd = {row.doc_id: row for row in language_id.languages_of(table(spark, [*ODD_TEXTS, "12 34 !"]), network).collect()}
    assert {odd[k].lang_pred for k in (0, 1, 2, len(ODD_TEXTS))} == {"und"} and odd[3].lang_pred in names
    none = language_id.fit_language_network(docs, docs.select("doc_id", "lang").limit(0))
    assert {row.lang_pred for row in language_id.languages_of(docs, none).collect()} == {"und"}
    assert language_id.languages_of(docs.limit(0), network).count() == 0
