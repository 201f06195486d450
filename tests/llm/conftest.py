import pytest

# Invented texts: words, repeats, copies, control characters and empty rows.
LONG = " ".join(f"w{i % 977}x{i}" for i in range(30_000))
STORY = " ".join(f"story{i}" for i in range(60))
ROWS = [
    (1, STORY, "en", "a"), (2, STORY, "en", "a"), (2, STORY, "en", "a"),
    (3, STORY + " and one more end", "en", "b"), (4, None, None, None), (5, "", "en", "a"),
    (6, " \t\n ", "fr", "b"), (None, "no id here", "en", "a"), (7, "a b", "en", "b"),
    (8, "A b", "en", "b"), (9, LONG, "en", None), (10, "x " * 200, "en", "a"),
    (11, "head " + " ".join(STORY.split()[5:50]) + " tail", "xx", "c"),
    (12, "naïve ÉTÉ 日本語 🙂\r\nline\x0btwo", "de", "c"), (1, "same id, other text", "en", "a"),
]


@pytest.fixture(scope="session")
def docs(spark):
    """Rows with NULLs, repeats, a very long text, and columns named like results."""
    schema = "doc_id long, text string, lang string, source string"
    extra = ["lit(7) as n_words", "'mine' as kept", "1 as text_key", "'s' as site", "2 as starts",
             "3 as row", "4 as n_items", "5 as token_ids", "6 as mark"]
    return spark.createDataFrame(ROWS, schema).selectExpr("*", *[e.replace("lit(7)", "7") for e in extra])


@pytest.fixture(scope="session")
def no_docs(docs):
    return docs.where("false")
