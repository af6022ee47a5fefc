"""64-bit hashes of the words and word n-grams in a batch of texts."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from termsieve.llm.batches import (
    to_binary_array,
    get_bytes_and_offsets,
    lengths_to_offsets,
)

# An odd multiplier with well-distributed bits: 2^64 divided by the golden ratio.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


class HashedWords(NamedTuple):
    """The hashed words of a batch, in order. Text ``i`` has words ``offsets[i]:offsets[i + 1]``."""

    hashes: np.ndarray
    first_bytes: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray


def hash_words(texts: pa.StringArray) -> HashedWords:
    """Lowercase A-Z, split on ASCII whitespace (bytes 9-13 and 32), and hash each word."""
    data, text_offsets = get_bytes_and_offsets(pc.ascii_lower(texts))
    in_word = (data != 32) & ((data < 9) | (data > 13))
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[text_offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    lengths = np.flatnonzero(in_word & ~continues_word[1:]) + 1 - starts

    words = to_binary_array(
        data[in_word], lengths_to_offsets(lengths)
    ).dictionary_encode()
    unique_words = words.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, unique_words), np.uint64, len(unique_words)
    )
    return HashedWords(
        hashes[words.indices.to_numpy()],
        starts,
        lengths,
        np.searchsorted(starts, text_offsets),
    )


def hash_word_ngrams(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash every complete sliding window of ``ngram_size`` consecutive words."""
    n_ngrams = max(len(hashes) - ngram_size + 1, 0)
    ngram_hashes = np.full(n_ngrams, ngram_size, np.uint64)
    for offset in range(ngram_size):
        ngram_hashes ^= hashes[offset : offset + n_ngrams]
        ngram_hashes *= GOLDEN_RATIO_64
        ngram_hashes ^= ngram_hashes >> np.uint64(32)
    return ngram_hashes
