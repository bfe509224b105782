from __future__ import annotations

import os

import pytest


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a documents table from (doc_id, text) rows, with columns that operators must ignore."""
    def build(rows):
        return spark.createDataFrame([(i, t, "x", 1, None) for i, t in rows],
                                     "doc_id bigint, text string, version string, first int, n_words int")
    return build


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    path = os.environ.get("TOKENIZER_DIR")
    if not path:
        pytest.skip("set TOKENIZER_DIR to the folder of public tokenizers")
    return path
