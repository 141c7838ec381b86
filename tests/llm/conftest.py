"""Small tables for the corpus operators; all texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, score double, kept boolean"


def prose(seed: int, words: int) -> list[str]:
    """Made-up words, the same for the same seed."""
    draw = random.Random(seed)
    return ["".join(draw.choice("abcdefghij") for _ in range(draw.randrange(2, 8))) for _ in range(words)]


@pytest.fixture(scope="session")
def documents(spark):
    """Copies, near copies, a shared passage, odd texts and columns that clash with results."""
    base, passage = prose(1, 120), " ".join(prose(2, 60))
    near = [*base[:60], "changed", *base[61:]]
    texts = [
        " ".join(base), " ".join(near), " ".join(base), "Before it. " + passage + " after", "Other start " + passage,
        None, "", " \t\n", "word", "Word", "two words", "été Été <|endoftext|> don't", "he " * 400,
        " ".join(prose(3, 5000)), *(" ".join(prose(seed, 80)) for seed in range(10, 40)),
    ]
    rows = [(i, t, None if i % 7 == 3 else "en", None if i % 5 == 4 else f"s{i % 3}", None, 9.0, False) for i, t in enumerate(texts)]
    rows.append(rows[20])
    return spark.createDataFrame(rows, DOCUMENTS)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], DOCUMENTS)
