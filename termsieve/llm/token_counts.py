"""Exact token counts from a tokenizer compiled into a finite-state transducer.

Two state machines are composed. One pre-tokenizes characters into words. The other applies
byte-pair encoding (BPE) from left to right, which is possible because a token sequence is a valid
encoding if and only if every adjacent pair is (Berglund et al., "Constructing a BPE Tokenization
DFA", 2024). Each transition emits a token count delta; the tokens are never materialized.
"""

from __future__ import annotations

import json
import math
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from termsieve.llm.batches import (
    to_code_points,
    map_texts,
    lengths_to_offsets,
    cache_per_worker,
)
from termsieve.llm.tokenizer_files import is_word_tokenizer
from termsieve.llm.transducer import Transducer

CHUNK_LENGTH = 256
_SLICE_BYTES = 2 * 2**20

# Contraction suffixes that are pre-tokenized as separate words, and their prefixes.
_CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
_CONTRACTION_PREFIXES = ("'", "'r", "'v", "'l")

_SPACE, _LETTER, _DIGIT, _SIGN = range(4)

# Below the combining accents, NFC is a no-op and all Unicode versions agree on lowercasing.
_NON_LATIN_PATTERN = re.compile(r"[^\x00-\u02ff]")
_NON_LATIN_RUN_PATTERN = re.compile(r"[\x00-\u02ff]?[^\x00-\u02ff]+")


def count_tokens(
    docs: DataFrame, tokenizer_file: str, *, chunk_length: int = CHUNK_LENGTH
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens``, matching the ``tokenizers`` library.

    The file must define a lowercasing, word-based BPE tokenizer. No special tokens are added, and
    one that appears in a text counts as a single token. Null, empty and blank texts have no tokens.
    ``chunk_length`` does not affect the result.
    """
    source = Path(tokenizer_file).read_bytes()
    _check_supported(json.loads(source))
    get_counter = cache_per_worker(docs.sparkSession, source, TokenCounter)
    return map_texts(
        docs,
        lambda texts: [
            pc.binary_length(texts),
            get_counter().count(texts, chunk_length),
        ],
        "n_bytes bigint, n_tokens bigint",
        slice_bytes=_SLICE_BYTES,
    )


class BpeStateMachine:
    """Incremental byte-pair encoding of a single word, one symbol at a time.

    A state is a flat tuple with three values per candidate start of the word's last token: the
    symbols read since that position, the last token of the encoding up to it, and the length of that
    encoding minus the current length. Token length is bounded, so the state space is finite.
    """

    START = ("", "", 0)

    def __init__(self, model: dict) -> None:
        self._suffix = model["end_of_word_suffix"] or ""
        pairs = [
            tuple(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]
        ]
        self._pair_ranks = {pair: rank for rank, pair in enumerate(pairs)}
        base_tokens = [token for token in model["vocab"] if len(self._bare(token)) == 1]
        # The rank and merge pair of every token that is the encoding of its own text.
        self._tokens = dict.fromkeys(base_tokens, (-1, "", ""))
        for rank, (left, right) in enumerate(pairs):
            if (
                left in self._tokens
                and right in self._tokens
                and self._meet(left, right, rank)
            ):
                self._tokens[left + right] = (rank, left, right)
        self._beginnings = {
            prefix: prefix
            for token in map(self._bare, self._tokens)
            for prefix in (token[:length] for length in range(1, len(token)))
        }

    def step(self, state: tuple, symbol: str) -> tuple[tuple, int, int]:
        """Return the next state, the token count delta, and the extra delta if the word ends here."""
        candidates = list(
            zip([prefix + symbol for prefix in state[::3]], state[1::3], state[2::3])
        )
        last_token, delta = self._last_token(candidates, "")
        _, delta_at_end = self._last_token(candidates, self._suffix)
        next_state = []
        for prefix, prev_token, length in candidates:
            if prefix in self._beginnings:
                next_state += self._beginnings[prefix], prev_token, length - delta
        return (
            (*next_state, "", self._beginnings.get(last_token, last_token), 0),
            delta,
            delta_at_end - delta,
        )

    def _last_token(
        self, candidates: list[tuple[str, str, int]], suffix: str
    ) -> tuple[str, int]:
        """Return the only token ending here that can follow its preceding encoding, and the delta."""
        for prefix, prev_token, length in candidates[:-1]:
            token = prefix + suffix
            if token in self._tokens and (
                not prev_token or self._meet(prev_token, token, math.inf)
            ):
                return token, length + 1
        return candidates[-1][0] + suffix, 1

    def _meet(self, left: str, right: str, rank_limit: float) -> bool:
        """Check that no merge ranked below ``rank_limit`` crosses the boundary between two tokens.

        Their merges are undone in reverse order to check every pair that occurred at the boundary.
        """
        while self._pair_ranks.get((left, right), math.inf) >= rank_limit:
            left_rank, _, left_end = self._tokens[left]
            right_rank, right_start, _ = self._tokens[right]
            if left_rank > right_rank:
                left, rank_limit = left_end, left_rank
            elif right_rank >= 0:
                right, rank_limit = right_start, right_rank + 1
            else:
                return True
        return False

    def _bare(self, token: str) -> str:
        return token.removesuffix(self._suffix)


class TokenCounter:
    """The pre-tokenizer composed with ``BpeStateMachine`` into one transducer over code points.

    A state holds the pending contraction prefix, the character class of the current word, the token
    count delta to apply if that word ends, and then the BPE state.
    """

    _BETWEEN_WORDS = ("", _SPACE, 0, *BpeStateMachine.START)

    def __init__(self, source: bytes) -> None:
        config = json.loads(source)
        self._merges = BpeStateMachine(config["model"])
        config["model"] |= {"vocab": {}, "merges": []}
        # Use the library's own Unicode tables for character classification and lowercasing.
        tokenizer = Tokenizer.from_str(json.dumps(config))
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        special_tokens = sorted(
            (token["content"] for token in config["added_tokens"]), key=len
        )
        self._specials = re.compile(
            "|".join(map(re.escape, reversed(special_tokens))) or "(?!)"
        )
        self._characters: dict[str, tuple[int, str]] = {}
        self._transducer = Transducer(self._BETWEEN_WORDS, self._step)

    def count(
        self, texts: pa.StringArray, chunk_length: int = CHUNK_LENGTH
    ) -> np.ndarray:
        """Count the tokens in each text. Space padding terminates a text and fills its last chunk."""
        normalized = [self._normalize(text) for text in texts.to_pylist()]
        n_chunks = [len(text) // chunk_length + 1 for text in normalized]
        joined = "".join(
            text.ljust(n * chunk_length) for text, n in zip(normalized, n_chunks)
        )
        totals = self._transducer.running_counts(
            to_code_points(joined).reshape(-1, chunk_length)
        )
        return np.diff(totals[lengths_to_offsets(n_chunks)[1:] - 1], prepend=0)

    def _normalize(self, text: str) -> str:
        # Replace special tokens with a digit, which is also one token and ends the preceding word.
        text = self._specials.sub("0", text)
        if not text.isascii() and _NON_LATIN_PATTERN.search(text):
            text = _NON_LATIN_RUN_PATTERN.sub(
                lambda match: self._normalizer.normalize_str(match[0]), text
            )
        return text.lower()

    def _step(self, state: tuple, code_point: int) -> tuple[tuple, int]:
        pending, word_class, end_delta = state[:3]
        character = chr(code_point)
        if pending + character in _CONTRACTIONS:
            word_state, delta = self._extend(
                self._BETWEEN_WORDS, _LETTER, pending + character
            )
            return self._BETWEEN_WORDS, delta + word_state[2]
        if pending + character in _CONTRACTION_PREFIXES and word_class != _SIGN:
            return (pending + character, *self._BETWEEN_WORDS[1:]), end_delta
        if not pending:
            return self._read(state, character)

        state, total = self._BETWEEN_WORDS, 0
        for pending_char in pending:
            state, delta = self._read(state, pending_char)
            total += delta
        state, delta = self._step(state, code_point)
        return state, total + delta

    def _read(self, state: tuple, character: str) -> tuple[tuple, int]:
        """Consume a character that is not part of a contraction."""
        _, word_class, end_delta = state[:3]
        char_class, symbols = self._characters.get(character) or self._classify(
            character
        )
        if char_class == word_class and char_class != _DIGIT:
            return self._extend(state, char_class, symbols)
        state, delta = self._extend(self._BETWEEN_WORDS, char_class, symbols)
        return state, end_delta + delta

    def _extend(self, state: tuple, char_class: int, symbols: str) -> tuple[tuple, int]:
        bpe_state, total, end_delta = state[3:], 0, 0
        for symbol in symbols:
            bpe_state, delta, end_delta = self._merges.step(bpe_state, symbol)
            total += delta
        return ("", char_class, end_delta, *bpe_state), total

    def _classify(self, character: str) -> tuple[int, str]:
        """Return and cache a character's class and its byte-level vocabulary symbols."""
        pre_tokenize = self._splitter.pre_tokenize_str
        symbols = "".join(word for word, _ in pre_tokenize(character))
        if not symbols:
            char_class = _SPACE
        elif len(pre_tokenize("a" + character)) == 1:
            char_class = _LETTER
        else:
            char_class = _SIGN if len(pre_tokenize("!" + character)) == 1 else _DIGIT
        self._characters[character] = char_class, symbols
        return char_class, symbols


def _check_supported(config: dict) -> None:
    model = config["model"]
    unsupported_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
    if (
        model["type"] != "BPE"
        or any(map(model.get, unsupported_options))
        or not is_word_tokenizer(config)
    ):
        raise ValueError(
            "Only a plain, lower-casing word BPE tokenizer can be compiled."
        )
