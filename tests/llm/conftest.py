import random

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, words: int, vocabulary: int = 3000) -> str:
    """Made-up words for tests."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("aeiou") + rng.choice("bdklmnrst") for _ in range(1 + rng.randrange(vocabulary) % 4)) for _ in range(words))


@pytest.fixture(scope="session")
def make_docs(spark):
    """Builds a documents table from texts, with ids from 0."""
    def make(texts, ids=None):
        ids = range(len(texts)) if ids is None else ids
        rows = [(i, t, "en", "s", None if t is None else len(t)) for i, t in zip(ids, texts)]
        return spark.createDataFrame(rows, DOCUMENTS)
    return make


@pytest.fixture(scope="session")
def odd_texts():
    """Null, empty, blank, very long and repeated texts."""
    return [None, "", " \n\t", "one", prose(1, 60), prose(1, 60), "\x00\x01 é\U0001f642", prose(2, 40_000), "word " * 30_000]
