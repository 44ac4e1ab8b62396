import os

import pytest

from appgrove.llm.workers import share_package


@pytest.fixture(scope="session", autouse=True)
def shared_package(spark):
    share_package(spark)


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Invented rows: null and empty texts, repeats, ties, odd spacing, a long text, clashing columns."""
    texts = [None, "", " ", "  a  b ", "a\tb\nc", "▁x y▁ z", "\x00 a b", "one two three four", "one two three four"]
    texts += ["Ünï cödé 日本 語 😀", "<s> </s> <|endoftext|> x", "no-break  space  x", "word " * 3000 + "end"]
    rows = [(i, text, None if i % 3 else "en", "extra") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows + rows[7:8], "doc_id bigint, text string, lang string, n_tokens string")
