import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, words string, component_id long"


@pytest.fixture(scope="session")
def table(spark):
    """Documents from texts; further columns carry names that the operators use themselves."""
    def make(texts, sources=None, ids=None):
        rows = [
            (ids[k] if ids else k, t, None, sources[k] if sources else None, len(t) if t else None, 0.5, "x", 7)
            for k, t in enumerate(texts)
        ]
        return spark.createDataFrame(rows, SCHEMA)

    return make


@pytest.fixture(scope="session")
def prose():
    """Made-up sentences for the tests, repeatable by seed."""
    def write(seed, words=60):
        r = random.Random(seed)
        made = ["".join(r.choice(["ka", "lo", "mi", "ru", "te", "so", "ne"]) for _ in range(r.randint(1, 4))) for _ in range(words)]
        return " ".join(made).capitalize() + "."

    return write


ODD = [None, "", "  \n\t ", "one", "a b", "x" * 3000, "word " * 5000, "é▁  ü\n\n漢字 😀", "same text here", "same text here"]


@pytest.fixture(scope="session")
def odd(table):
    """Null, blank, single-word, very long and repeated texts."""
    return table(ODD)


@pytest.fixture(scope="session")
def labels(spark):
    return lambda rows: spark.createDataFrame(rows, "doc_id long, quality int, toxic int")
