import os

import pytest

from concierge.llm.bpe import BpeModel


@pytest.fixture(scope="session")
def bpe_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="session")
def bpe_model(bpe_path):
    return BpeModel.read(bpe_path)


@pytest.fixture
def make_docs(spark):
    """Documents from texts, with doc_id 0, 1, 2, ..., and extra columns whose
    names also occur inside the operators."""

    def make(texts, first=0):
        rows = [(first + i, t, i, "x", None) for i, t in enumerate(texts)]
        schema = "doc_id long, text string, length int, part string, count long"
        return spark.createDataFrame(rows, schema)

    return make
