"""The session of the other tests, and the folder of tokenizer files."""

from __future__ import annotations

import os

import pytest


@pytest.fixture(scope="session")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="session")
def documents(spark):
    """Documents made up for a test, with columns whose names clash."""
    def make(rows):
        rows = [(i, text, "en", f"s{(i or 0) % 3}" if i != 4 else None, 1.5, "x", 0, 7, None) for i, text in rows]
        return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, size double, gone string, copies int, quality int, row int")

    return make
