"""Split texts into passages and extract a fixed-length feature vector for each passage."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from termsieve.llm.batches import get_bytes_and_offsets, lengths_to_offsets
from termsieve.llm.words import GOLDEN_RATIO_64, hash_words, hash_word_ngrams

PASSAGE_BYTES = 512

# Bytes not listed here, including those of accented and non-Latin characters, share an extra class.
_CHAR_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\n\r",
    ".",
    ",;:",
    "!?",
    "\"'()[]-",
    "#$%&*+/<=>@\\^_`{|}~",
)
_N_CHAR_CLASSES = len(_CHAR_CLASSES) + 1
_BYTE_TO_CHAR_CLASS = np.array(
    [
        sum(
            class_id
            for class_id, chars in enumerate(_CHAR_CLASSES, 1)
            if chr(byte) in chars
        )
        for byte in range(256)
    ],
    np.uint8,
)

_N_WORD_LENGTHS = 16
_N_WORD_BUCKETS = 128
_REPEAT_NGRAM_SIZES = (1, 2, 5)

N_FEATURES = (
    _N_CHAR_CLASSES**2
    + _N_WORD_LENGTHS
    + _N_WORD_BUCKETS
    + 2 * (len(_REPEAT_NGRAM_SIZES) + 1)
)


def extract_passage_features(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a feature matrix with one row per passage, and the row offsets of each text.

    Each text is split evenly into the fewest passages of at most ``PASSAGE_BYTES``. An empty text
    yields one all-zero row. Features are the square roots of normalized histograms of character
    class bigrams, word lengths, word hash buckets, and words and n-grams repeated from earlier in
    the same text.
    """
    data, text_offsets = get_bytes_and_offsets(texts)
    text_lengths = np.diff(text_offsets).astype(np.int64)
    n_passages = np.maximum(-(-text_lengths // PASSAGE_BYTES), 1)
    row_offsets = lengths_to_offsets(n_passages)
    passage_to_text = np.repeat(np.arange(len(texts)), n_passages)
    passage_positions = np.arange(row_offsets[-1]) - row_offsets[passage_to_text]
    starts = (
        text_offsets[passage_to_text]
        + passage_positions
        * text_lengths[passage_to_text]
        // n_passages[passage_to_text]
    )
    byte_to_passage = np.repeat(
        np.arange(len(starts)), np.diff(starts, append=len(data))
    )

    def compute_histograms(
        passage_ids: np.ndarray, values: np.ndarray, n_bins: int
    ) -> np.ndarray:
        flat_counts = np.bincount(
            passage_ids * n_bins + values, minlength=len(starts) * n_bins
        )
        counts = flat_counts.reshape(-1, n_bins).astype(np.float32)
        return counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)

    char_classes = _BYTE_TO_CHAR_CLASS[data]
    prev_classes = np.append(np.uint8(0), char_classes)
    prev_classes[text_offsets] = _BYTE_TO_CHAR_CLASS[ord("\n")]

    words = hash_words(texts)
    word_to_passage = byte_to_passage[words.first_bytes]
    word_to_text = passage_to_text[word_to_passage]
    word_positions = np.arange(len(word_to_text)) - words.offsets[word_to_text]
    salted_hashes = words.hashes + word_to_text.astype(np.uint64) * GOLDEN_RATIO_64
    repeat_masks = [(salted_hashes == np.roll(salted_hashes, 1)) & (word_positions > 0)]
    repeat_masks += [
        _flag_repeated_ngrams(salted_hashes, n) & (word_positions >= n)
        for n in _REPEAT_NGRAM_SIZES
    ]

    histograms = [
        compute_histograms(
            byte_to_passage,
            prev_classes[:-1] * _N_CHAR_CLASSES + char_classes,
            _N_CHAR_CLASSES**2,
        ),
        compute_histograms(
            word_to_passage,
            np.minimum(words.lengths, _N_WORD_LENGTHS) - 1,
            _N_WORD_LENGTHS,
        ),
        compute_histograms(
            word_to_passage,
            (words.hashes % _N_WORD_BUCKETS).astype(int),
            _N_WORD_BUCKETS,
        ),
        *(
            compute_histograms(word_to_passage, is_repeat, 2)
            for is_repeat in repeat_masks
        ),
    ]
    return np.sqrt(np.hstack(histograms)), row_offsets


def _flag_repeated_ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Return a boolean mask of the words that end a previously seen n-gram."""
    ngram_ids = pc.dictionary_encode(
        pa.array(hash_word_ngrams(hashes, n))
    ).indices.to_numpy()
    is_repeat = np.zeros(len(hashes), bool)
    is_repeat[n:] = ngram_ids[1:] <= np.maximum.accumulate(ngram_ids)[:-1]
    return is_repeat
