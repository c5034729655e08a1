"""Fixtures for the text operator tests."""

import os

import pyarrow.parquet as pq
import pytest

from tests.comparing import rows


@pytest.fixture(scope="session")
def folder(data_dir):
    """Return the path of a corpus with 1,000 documents."""
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def documents(folder):
    """Return the corpus documents as ``(doc_id, text)`` tuples."""
    return rows(pq.read_table(f"{folder}/documents.parquet"), "doc_id", "text")


@pytest.fixture(scope="session")
def tokenizer_files():
    """Skip the test if ``TOKENIZER_DIR`` is not set."""
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
