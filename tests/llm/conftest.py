import os

import pytest


@pytest.fixture(scope="session")
def tokenizers_dir():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def documents(spark):
    """Rows of (doc_id, text) as a table with a column that clashes with names the operators use inside."""

    def build(rows):
        return spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, length string")

    return build
