"""Shared fixtures for the training-data tests."""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer


@pytest.fixture(scope="session")
def documents(data_dir):
    """Map each sample document id to its text, replacing null text with an empty string."""
    return {
        row["doc_id"]: row["text"] or ""
        for row in pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    }


@pytest.fixture(scope="session")
def library_ids():
    """Return a function that encodes text to reference token ids with the tokenizers library."""
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    )
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
