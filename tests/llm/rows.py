"""Rows that the tests make up: prose of random words, with the odd cases of a crawled corpus."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    some = ["the", "of", "and", "water", "stone", "river", "Paper", "über", "garden,", "night.", "élan", "seven", "7", "a"]
    return " ".join(rng.choice(some) + rng.choice(["", "", "s", "er", "ly"]) for _ in range(words))


def documents(spark, extra: list[tuple] = ()):
    long = prose(1, 20_000)
    texts = [None, "", "   \n\t ", "one", "one two three four", "one two three four", "a" * 5000, long, prose(2, 120),
             prose(2, 120), prose(2, 119) + " changed", "🎉 日本語 \x1c x", "A  b \n\n c's", prose(3, 60) + "\n" + prose(2, 90)]
    rows = [(i, t, "en" if i % 3 else None, "s", None if t is None else len(t)) for i, t in enumerate(texts)]
    rows += [(None, prose(4, 80), None, None, None), (3, "one", "en", "s", 3), *extra]
    return spark.createDataFrame(rows, SCHEMA)
