import pytest
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tastemap.llm.tokens import default_tokenizer_path

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, kept string"


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a small documents table; ``kept`` is a column whose name operators use themselves."""

    def build(rows) -> DataFrame:
        rows = [(*row, "en", "web")[:4] if len(row) < 4 else row for row in rows]
        return spark.createDataFrame([(*row, None, "x") for row in rows], DOCUMENTS)

    return build


@pytest.fixture(scope="session")
def odd_documents(documents):
    """Nulls in every column, an empty and a blank text, a very long one, ties and a repeated row."""
    return documents([
        (1, "the cat sat on the mat, again and again", "en", "web"), (2, None, None, None),
        (3, "", "en", "web"), (4, " \t\n", "en", None), (5, "word " * 60_000, None, "web"),
        (6, "the cat sat on the mat, again and again", "en", "web"),
        (7, "Ünïcode “quotes”, İ and 12.5", "en", "b"), (7, "Ünïcode “quotes”, İ and 12.5", "en", "b"),
        (None, "a row without an id", "en", "b")])


@pytest.fixture(scope="session")
def whole_text_ids():
    tokenizer = Tokenizer.from_file(default_tokenizer_path())
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
