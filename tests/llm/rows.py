"""Small rows made up for the tests of the corpus operators."""

import random

import pytest

# Extra columns whose names the operators also use themselves.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score int, row int, key int, bits int"


def documents(spark, rows):
    """Rows (doc_id, text, lang) with clashing extra columns."""
    full = [(i, t, lang, None, None if t is None else len(t), 1, 2, 3, 4) for i, t, lang in rows]
    return spark.createDataFrame(full, SCHEMA)


def sentence(seed, n=30):
    """Made-up words; each seed gives other ones."""
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("abdeghilmnorstu") for _ in range(draw.randint(2, 8))) for _ in range(n))


ODD = [(1, None, "en"), (2, "", "en"), (3, "  \n\t ", None), (4, "...", "de"), (5, "a", None),
       (6, sentence(6) + "\n" + sentence(7), "en"), (6, sentence(6) + "\n" + sentence(7), "en"),
       (None, sentence(8), None), (9, "é" * 70_000, "fr"), (10, "x " * 40_000, "en"), (11, "😀 ß\u0000 ok", "de")]


@pytest.fixture(scope="module")
def odd(spark):
    return documents(spark, ODD)


@pytest.fixture(scope="module")
def none(spark):
    return documents(spark, [])
