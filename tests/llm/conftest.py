import os

import pytest


@pytest.fixture(scope="session")
def vocabulary_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@pytest.fixture()
def frame(spark):
    """Rows as a DataFrame."""
    return lambda rows, schema: spark.createDataFrame(rows, schema)
