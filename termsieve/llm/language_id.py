"""Language identification using ranked character n-gram profiles.

A profile ranks the most frequent character n-grams of a text. Each document is assigned the
language whose profile has the smallest out-of-place distance to its own. See Cavnar and Trenkle,
"N-Gram-Based Text Categorization" (1994).

N-grams are one to three characters long and are extracted from lowercased runs of letters, padded
with a space on each side. Frequency ties are broken by code point order.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termsieve.llm.batches import (
    to_code_points,
    map_batches,
    map_texts,
    find_run_starts,
    iter_text_slices,
)
from termsieve.operators.ranking import top_k_per_group
from termsieve.session import checkpoint

UNDETERMINED_LANGUAGE = "und"
LANGUAGE_PROFILE_SIZE = 1000
DOCUMENT_PROFILE_SIZE = 400

# Profiles are broadcast, so cap their size. The cap is large enough for any real set of languages.
MAX_PROFILE_ROWS = 8_000_000

# An n-gram is packed into one integer, first code point in the high bits, zero-padded if short.
_CHARACTER_BITS = 21
_SPACE_CODE_POINT = ord(" ")
_TRAINING_SLICE_BYTES = 2 * 2**20


def fit_language_profiles(
    docs: DataFrame, size: int = LANGUAGE_PROFILE_SIZE
) -> DataFrame:
    """Return the top ``size`` n-grams per language as ``lang``, ``gram``, ``n`` and ``rank``.

    Uses the full text of every document with a non-null ``lang``. Languages whose texts contain no
    letters get no profile.
    """
    counts = (
        docs.where(F.col("lang").isNotNull())
        .select("lang", "text")
        .transform(
            map_batches, _count_ngrams_by_language, "lang string, gram bigint, n bigint"
        )
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
    )
    return checkpoint(top_k_per_group(counts, ["lang"], [F.desc("n"), "gram"], size))


def identify_languages(
    docs: DataFrame, profiles: DataFrame, size: int = DOCUMENT_PROFILE_SIZE
) -> DataFrame:
    """Predict each document's language, returning ``doc_id``, ``lang_pred``, ``score``, ``margin``.

    The distance to a language is the sum of rank differences over the document's top ``size``
    n-grams. An n-gram missing from the language is penalized by the length of the longest profile.
    The score is ``1 - distance / max_distance``, and the margin is the gap to the second-best
    score. Ties are broken by language name. If the text has no letters or there are no profiles,
    the prediction is ``und`` with a score of 0.
    """
    if profiles.count() > MAX_PROFILE_ROWS:
        raise ValueError(
            f"Over {MAX_PROFILE_ROWS} profile rows; does lang hold languages?"
        )
    broadcast_profiles = docs.sparkSession.sparkContext.broadcast(
        profiles.select("lang", "gram", "rank").toArrow()
    )
    return map_texts(
        docs,
        lambda texts: _RankIndex(broadcast_profiles.value, size).identify(texts),
        "lang_pred string, score double, margin double",
        slice_bytes=_TRAINING_SLICE_BYTES,
    )


def decode_ngram(ngram: int) -> str:
    """Decode a bit-packed n-gram into a string."""
    code_points = (
        ngram >> position * _CHARACTER_BITS & 2**_CHARACTER_BITS - 1
        for position in (2, 1, 0)
    )
    return "".join(chr(code_point) for code_point in code_points if code_point)


class _RankIndex:
    """Inverted index from each n-gram to its rank in every language profile that contains it."""

    def __init__(self, profiles: pa.Table, size: int) -> None:
        profiles = profiles.sort_by("gram")
        language_names = profiles["lang"].unique().sort()
        self._names = language_names.to_pylist()
        self._size = size
        self._languages = pc.index_in(profiles["lang"], language_names).to_numpy()
        self._ranks = profiles["rank"].to_numpy() - 1
        self._penalty = max(size, int(self._ranks.max(initial=0)) + 1)
        ngrams = profiles["gram"].to_numpy()
        self._starts = find_run_starts(ngrams)
        self._n_languages = np.diff(self._starts, append=len(ngrams))
        self._grams = pd.Index(ngrams[self._starts])

    def identify(self, texts: pa.StringArray) -> list[list]:
        predictions = [
            self._nearest(letters) for letters in _normalize_letters(texts.to_pylist())
        ]
        return [list(column) for column in zip(*predictions)]

    def _nearest(self, letters: np.ndarray) -> tuple[str, float, float]:
        ngrams, counts = _count_ngrams(letters)
        if not len(ngrams) or not self._names:
            return UNDETERMINED_LANGUAGE, 0.0, 0.0
        doc_profile = ngrams[np.argsort(-counts, kind="stable")[: self._size]]
        indexer = self._grams.get_indexer(doc_profile)
        doc_ranks = np.flatnonzero(indexer >= 0)
        starts = self._starts[indexer[doc_ranks]]
        n_entries = self._n_languages[indexer[doc_ranks]]
        entry_indices = np.repeat(starts + n_entries - n_entries.cumsum(), n_entries)
        entry_indices += np.arange(len(entry_indices))

        rank_diffs = np.abs(
            self._ranks[entry_indices] - np.repeat(doc_ranks, n_entries)
        )
        similarities = self._penalty - rank_diffs
        raw_scores = np.bincount(
            self._languages[entry_indices], similarities, len(self._names)
        )
        scores = raw_scores / (self._penalty * len(doc_profile))
        second_best, best = np.sort(np.append(scores, 0.0))[-2:].tolist()
        return self._names[scores.argmax()], best, best - second_best


def _count_ngrams_by_language(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch, texts in iter_text_slices(batches, _TRAINING_SLICE_BYTES):
        for language in batch["lang"].unique():
            language_texts = texts.filter(pc.equal(batch["lang"], language)).to_pylist()
            ngrams, counts = _count_ngrams(
                _normalize_letters([" ".join(language_texts)])[0]
            )
            yield pa.record_batch(
                {"lang": pa.repeat(language, len(ngrams)), "gram": ngrams, "n": counts}
            )


def _normalize_letters(texts: list[str]) -> list[np.ndarray]:
    """Return each text as lowercase, space-padded code points, replacing non-letters with spaces."""
    code_points = to_code_points("".join(f" {text} " for text in texts))
    lookup = np.zeros(code_points.max() + 1, np.int32)
    lookup[code_points] = _SPACE_CODE_POINT
    for code_point in np.flatnonzero(lookup).tolist():
        if chr(code_point).isalpha():
            lookup[code_point] = ord(chr(code_point).lower()[0])
    return np.split(
        lookup[code_points],
        np.cumsum([len(text) + 2 for text in texts[:-1]], dtype=int),
    )


def _count_ngrams(letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct n-grams in ascending order, and their counts.

    Only the trigram centered on each letter is counted directly. The rest are derived from it: the
    letter's unigram, the bigram it starts and, at the start of a word, the preceding bigram.
    """
    codes = letters.astype(np.int64)
    windows = (
        codes[:-2] << 2 * _CHARACTER_BITS | codes[1:-1] << _CHARACTER_BITS | codes[2:]
    )
    windows = np.sort(windows[codes[1:-1] != _SPACE_CODE_POINT])
    starts = find_run_starts(windows)
    trigrams = windows[starts]
    counts = np.diff(starts, append=len(windows))

    bigrams = (trigrams & 2 ** (2 * _CHARACTER_BITS) - 1) << _CHARACTER_BITS
    unigrams = bigrams >> 2 * _CHARACTER_BITS << 2 * _CHARACTER_BITS
    is_word_start = trigrams >> 2 * _CHARACTER_BITS == _SPACE_CODE_POINT
    leading_bigrams = trigrams[is_word_start] >> _CHARACTER_BITS << _CHARACTER_BITS
    ngrams = np.concatenate([trigrams, bigrams, unigrams, leading_bigrams])
    counts = np.concatenate([counts, counts, counts, counts[is_word_start]])
    order = np.argsort(ngrams)
    starts = find_run_starts(ngrams[order])
    return ngrams[order[starts]], np.add.reduceat(counts[order], starts)
