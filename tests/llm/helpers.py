"""Small document tables for the tests."""

from __future__ import annotations

import random


def docs(spark, texts, **more):
    """One document per text, with ids from 0, an extra column and whatever else is given."""
    rows = [(i, t, "en", f"s{i % 3}", None if t is None else len(t)) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")


def invented(rng: random.Random, words: int, vocabulary: int = 500) -> str:
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(words))


ODD_TEXTS = [None, "", " \t\n", "one", "two words", "É ñ 漢字 😀", "a" * 3000, "Is " * 900]
