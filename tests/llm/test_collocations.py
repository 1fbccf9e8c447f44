"""Phrase counts and scores against a plain count of every phrase."""

import random
import re
from collections import Counter, defaultdict

import pytest
from made_up import ODD_TEXTS, words

from callscope.llm import collocations as C

SCHEMA = "text string, lang string, phrase int, n string"


def brute_force(rows, least, top=2000, longest=3, inside=50):
    counts, totals = Counter(), Counter()
    for text, lang, *_ in rows:
        lower = re.sub("[A-Z]", lambda letter: letter[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lower):
            found = re.findall("[^ \t]+", piece)
            totals[lang or "und"] += len(found)
            counts.update((lang or "und", *found[k:k + size]) for size in range(1, longest + 1)
                          for k in range(len(found) - size + 1))
    candidates = {key: n for key, n in counts.items() if len(key) > 2 and n >= least}
    around = defaultdict(int)
    for (lang, *own), n in candidates.items():
        for size in range(2, len(own)):
            for k in range(len(own) - size + 1):
                around[(lang, *own[k:k + size])] = max(around[(lang, *own[k:k + size])], n)
    best = defaultdict(list)
    for (lang, *own), a in candidates.items():
        if 100 * around[(lang, *own)] >= inside * a:
            continue
        cuts = [(counts[(lang, *own[:k])], counts[(lang, *own[k:])]) for k in range(1, len(own))]
        score, _, left, right = min((1000000 * a * a // (left * right), k, left, right) for k, (left, right) in enumerate(cuts))
        best[lang].append((-score, -a, " ".join(own).encode(), left, right))
    return {(lang, rank, phrase.decode(), -a, left, right, totals[lang], -score)
            for lang, own in best.items() for rank, (score, a, phrase, left, right) in enumerate(sorted(own)[:top], 1)}


def made_up_rows():
    """Invented sentences with a few fixed phrases, marks and odd white space."""
    draw, few = random.Random(3), words(3, 30)
    fixed = ["New york City", "new York", "ab  cd\tef gh", "é ß 中文 \U0001f600"]
    rows = [(text, None, 1, "x") for text in ODD_TEXTS]
    for k in range(60):
        parts = [draw.choice(fixed if draw.random() < 0.3 else few) + draw.choice(["", "", "", ",", ".", "\n", " ;", "\x0b"])
                 for _ in range(draw.randint(1, 300))]
        rows.append((" ".join(parts), ["en", "en", "de", None][k % 4], 1, "x"))
    return rows + rows[-3:]


@pytest.mark.parametrize("top", [2000, 7])
def test_phrases_equal_a_plain_count(spark, monkeypatch, top):
    monkeypatch.setattr(C, "CHUNK_BYTES", 5000)
    monkeypatch.setattr(C, "PART_BYTES", 20_000)
    rows = made_up_rows()
    found = C.collocations(spark.createDataFrame(rows, SCHEMA), top=top).collect()
    assert len(found) == len(set(found)) and set(map(tuple, found)) == brute_force(rows, 10, top)


def test_longer_phrases_and_rare_ones(spark):
    rows = made_up_rows()[:30]
    found = C.collocations(spark.createDataFrame(rows, SCHEMA), longest=4, least=2, inside_percent=80).collect()
    assert set(map(tuple, found)) == brute_force(rows, 2, longest=4, inside=80)


def test_tables_without_phrases(spark):
    assert C.collocations(spark.createDataFrame([], SCHEMA)).count() == 0
    assert C.collocations(spark.createDataFrame([(None, None, 1, ""), ("", "en", 2, ""), ("one", "en", 2, "")], SCHEMA)).count() == 0
