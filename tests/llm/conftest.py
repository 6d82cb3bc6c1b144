import os

import pytest

#: Texts made up for the tests, from none to very long, with repeats, ties and signs of many scripts.
ODD_TEXTS = [
    None, "", "  ", "\n\t", "a", "a  b", "a b", "a\nb", "  leading", "the same text twice", "the same text twice",
    "12345 67890", "?!… —", "日本語のテスト", "é ́e", "\x00 nul", "😀 " * 50, "x" * 30_000, "word " * 40_000,
]


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Odd texts with repeated rows, null ids and other columns named like those that operators use."""
    rows = [(i, t) for i, t in enumerate(ODD_TEXTS)] + [(4, "a"), (None, "a"), (None, None)]
    rows = [(i, t, "en" if i and i % 2 else None, "x", 1, 2.0, "h") for i, t in rows]
    return spark.createDataFrame(
        rows, "doc_id long, text string, lang string, digest string, hash int, score double, ids string"
    ).repartition(3)


@pytest.fixture(scope="session")
def no_documents(odd_documents):
    return odd_documents.where("false")


@pytest.fixture(scope="session")
def tokenizers() -> str:
    return os.environ["TOKENIZER_DIR"]
