import pytest


@pytest.fixture
def odd(spark):
    """Made-up documents: nulls in every column, empty and very long texts, repeated ids and rows, clashing column names."""
    long = " ".join(f"w{i % 97}x{i % 89}" for i in range(60_000))
    near = [f"word{i}" for i in range(200)]
    rows = [
        (1, " ".join(near), "en", "a"),
        (2, " ".join(near[:-3]), "en", "a"),
        (3, " ".join(near), None, None),
        (4, "", "en", "a"),
        (5, None, "en", "b"),
        (6, long, "de", "b"),
        (7, "One two THREE", "en", "b"),
        (7, "one two three", "en", "b"),
        (8, "ÉCOLE école \u00a0 5 < 6", "fr", "c"),
        (8, "ÉCOLE école \u00a0 5 < 6", "fr", "c"),
        (None, "no id at all", "en", "c"),
    ]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    return frame.selectExpr("*", "1 as term", "2 as row", "3 as n_words", "4 as evidence", "5 as n_bytes", "6 as key")


@pytest.fixture(scope="session")
def vocabulary():
    from orderstate.llm.tokens import read_vocabulary

    return read_vocabulary()
