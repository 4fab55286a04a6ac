"""Small made-up corpora for the tests."""

from __future__ import annotations

import random

SYLLABLES = ["ba", "do", "re", "mi", "ka", "lo", "tu", "né", "ß", "xi"]


def prose(seed: int, words: int = 120) -> str:
    """Invented words in sentences; another seed gives other words."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(2, 5))) for _ in range(words)) + "."


def documents(spark, texts):
    """A table with doc_id, text, lang and source, and columns whose names operators use themselves."""
    rows = [(i, t, "en" if i % 3 else None, f"src{i % 4}", i, "mine", i) for i, t in enumerate(texts)]
    return spark.createDataFrame(
        rows, "doc_id long, text string, lang string, source string, quality int, component string, n_words int"
    )
