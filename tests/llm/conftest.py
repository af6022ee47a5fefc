"""Fixtures for the public tokenizer files and a dataset of edge-case documents."""

import pytest
from tokenizers import Tokenizer

from termsieve.llm.queries import SENTENCEPIECE_MODEL_FILE, WORD_TOKENIZER_FILE
from termsieve.llm.tokenizer_files import resolve_tokenizer_path
from tests.llm.made_up_texts import make_edge_case_rows
from tests.made_up_tables import write_tables


@pytest.fixture(scope="session")
def word_file() -> str:
    return resolve_tokenizer_path(WORD_TOKENIZER_FILE)


@pytest.fixture(scope="session")
def piece_file() -> str:
    return resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE)


@pytest.fixture(scope="session")
def library_ids(word_file):
    """Return a function that encodes a whole text to token ids with the tokenizers library."""
    tokenizer = Tokenizer.from_file(word_file)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="session")
def odd_documents_dir(tmp_path_factory) -> str:
    langs = ["en", None, "de"]
    docs = [
        (*row, langs[i % 3], None, None) for i, row in enumerate(make_edge_case_rows())
    ]
    labels = [
        (3, 1, 0),
        (3, 0, None),
        (4, 0, 0),
        (5, None, 0),
        (None, 1, 1),
        (0, 0, 0),
        (12, 1, 0),
    ]
    return write_tables(
        tmp_path_factory.mktemp("odd_documents"), documents=docs, labels=labels
    )
