import random

import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, spans int, n_words string, lists int"


def prose(seed, words=120):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 9))) for _ in range(words)) + "."


@pytest.fixture(scope="session")
def odd_rows():
    """Nulls, empty and long texts, repeated rows and ids; the last columns clash with names of results."""
    texts = [None, "", " \n\t ", "a", "é́ ß 漢字 \U0001f600", prose(1), prose(1), prose(2, 40_000), "x" * 50_000,
             "\n".join([prose(3, 60)] * 2), "<|endoftext|> it's 12 <|ENDOFTEXT|>"]
    rows = [(i, t, "en" if i % 3 else None, ["b", "a", None][i % 3], len(t or ""), i, "x", None) for i, t in enumerate(texts)]
    return rows + [rows[5], (None, prose(4), None, None, None, None, None, None), (3, prose(5), "de", "b", 1, 1, "", 2)]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    return spark.createDataFrame(odd_rows, SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
