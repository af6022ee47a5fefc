"""Load tokenizer files and encode text with the ``tokenizers`` library."""

from __future__ import annotations

import json
import os
import re
import string
from collections.abc import Callable
from itertools import pairwise
from pathlib import Path

import numpy as np
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from termsieve.llm.batches import cache_per_worker
from termsieve.llm.segments import SegmentEncoder

# Expected normalizer and pre-tokenizer config of a lowercasing, word-based BPE tokenizer.
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

_PLAIN_WORD_PATTERN = re.compile(r"[\t-\r ]?([A-Za-zÀ-ÖØ-öø-ÿ]+)([!#$%&*,.:;?]*)")


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of ``name`` in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise RuntimeError(f"Set TOKENIZER_DIR to the folder that holds {name}.")
    return str(Path(directory) / name)


def is_word_tokenizer(config: dict) -> bool:
    """Check whether a tokenizer drops whitespace and separates letters, digits and other symbols."""
    unsupported_options = ("single_word", "lstrip", "rstrip", "normalized")
    return (
        (config["normalizer"] or {}).get("normalizers") == _WORD_NORMALIZERS
        and (config["pre_tokenizer"] or {}).get("pretokenizers") == _WORD_PRE_TOKENIZERS
        and not any(
            token[option]
            for token in config["added_tokens"]
            for option in unsupported_options
        )
    )


def broadcast_encoder(
    spark: SparkSession, tokenizer_file: str
) -> Callable[[], SegmentEncoder]:
    """Return a getter for the per-worker ``library_encoder``. Only the driver needs the JSON file."""
    return cache_per_worker(spark, Path(tokenizer_file).read_bytes(), library_encoder)


def library_encoder(source: bytes) -> SegmentEncoder:
    """Build an encoder backed by ``tokenizers``, without added special tokens, truncation or padding.

    Texts are split into words if the tokenizer is known to do the same, and encoded whole otherwise.
    """
    # Spark already runs a task on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    is_word_based = is_word_tokenizer(json.loads(source))
    tokenizer = Tokenizer.from_buffer(source)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_text(text: str) -> list[int]:
        return tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

    if not is_word_based:
        return SegmentEncoder(
            np.zeros((256, 256), bool),
            lambda segments: list(map(encode_text, segments)),
        )

    # Fast path: a run of Latin-1 letters is one word and is normalized per character, as is its
    # trailing punctuation. Both can be passed directly to the model, at a quarter of the cost.
    tokenize = tokenizer.model.tokenize
    pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
    translation_table = [
        "".join(
            word
            for word, _ in pre_tokenize(
                tokenizer.normalizer.normalize_str(chr(code_point))
            )
        )
        for code_point in range(256)
    ]

    def encode_word(word: str) -> list[int]:
        if not (match := _PLAIN_WORD_PATTERN.fullmatch(word)):
            return encode_text(word)
        letters, punctuation = match.groups()
        tokens = tokenize(
            letters.lower()
            if letters.isascii()
            else letters.translate(translation_table)
        )
        return [
            token.id
            for token in (tokens + tokenize(punctuation) if punctuation else tokens)
        ]

    return SegmentEncoder(
        _build_word_boundary_table(tokenizer),
        lambda segments: list(map(encode_word, segments)),
    )


def _build_word_boundary_table(tokenizer: Tokenizer) -> np.ndarray:
    """Build a lookup table of the adjacent byte pairs at which text can be split.

    Splits occur before whitespace and between a letter and punctuation, never inside a special token.
    """
    is_boundary = np.zeros((256, 256), bool)
    is_boundary[:, list(string.whitespace.encode())] = True
    is_boundary[
        np.ix_(list(string.ascii_letters.encode()), list(string.punctuation.encode()))
    ] = True
    for token in tokenizer.get_added_tokens_decoder().values():
        for pair in pairwise(token.content.encode()):
            is_boundary[pair] = False
    return is_boundary
