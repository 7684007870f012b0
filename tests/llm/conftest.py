import os

import pytest

COLUMNS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture(scope="session")
def make_docs(spark):
    """Builds a documents table from texts, numbered from 0, or (id, text) pairs."""
    def make(texts):
        rows = [t if isinstance(t, tuple) else (k, t) for k, t in enumerate(texts)]
        return spark.createDataFrame([(i, t, "en", "test", len(t or "")) for i, t in rows], COLUMNS).repartition(3)
    return make


@pytest.fixture(scope="session")
def vocabulary():
    from duesight.llm.bpe import read_vocabulary
    return read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


@pytest.fixture(scope="session")
def odd_texts():
    """Made-up texts with nulls, blanks, repeats, long runs and unusual characters."""
    return [None, "", " \n\t ", "word", "the same text twice over", "the same text twice over", "x" * 5000,
            "a b " * 3000, "Ünïcödé 日本語 😀 ok", "end<|endoftext|>start  <|endoftext|>", "don't  stop\r\n\r\n now", "\x00\x1c\x85 y"]
