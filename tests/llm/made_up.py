"""Small invented tables for the corpus operators, odd rows included."""

import random
import re

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def words(seed: int, count: int, letters: str = "abcdefgh") -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choices(letters, k=draw.randint(2, 7))) for _ in range(count)]


def table(spark, texts, sources=("a",), langs=("en",)):
    rows = [(k, text, langs[k % len(langs)], sources[k % len(sources)], len(text or "")) for k, text in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def shingles(text, size=5):
    lower = re.sub("[A-Z]", lambda letter: letter[0].lower(), text or "")
    found = re.findall(r"[^\x20\x09-\x0D]+", lower)
    return {tuple(found[k:k + size]) for k in range(max(1, len(found) - size + 1))} if found else set()


ODD_TEXTS = [None, "", " \n\t ", "word", "Word", "a b c", "a b c", "x" * 30_000, "é\u00a0ß 中文 \U0001f600 a b c d"]
