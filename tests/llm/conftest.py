"""Made-up texts shared by the corpus tests."""

from __future__ import annotations

import random

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, dropped_lines string, toxicity string, digest string, id long"


def sentence(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randint(2, 7))) for _ in range(words))


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Null, empty, blank, very long and repeated texts, repeated rows, and columns whose names clash."""
    rng = random.Random(5)
    plain = sentence(rng, 60)
    texts = [None, "", " \n\t ", "é", "\u00a0", plain, plain, plain + "\n" + sentence(rng, 30), "x" * 100_000, sentence(rng, 30_000), "\n" * 50, "1 2 3\x1c4 'S don't \u0130\u0301", "the the " * 400]
    rows = [(i, t, None if i % 3 else "en", None if i % 2 else "a", None, "x", "y", "z", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[5], (None, plain, "en", "a", 1, "x", "y", "z", 1)], DOCUMENTS)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], DOCUMENTS)
