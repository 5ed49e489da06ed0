import os

import pytest


@pytest.fixture(scope="session")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Texts made up for the tests: nulls, empty and blank texts, repeats, ties, a very long text, a clashing extra column."""
    texts = [None, "", "  \n\n ", "One two, three.\nFour!", "One two, three.\nFour!", "é b   c\n d's don't 12,5%%%", "word " * 9000, "ΟΔΟΣ İx ſs K", "naïve café <|endoftext|> 語彙 тест"]
    return spark.createDataFrame([(3 * k + 1, t, "x", k) for k, t in enumerate(texts)], "doc_id long, text string, length string, ids int")
