"""License detection using ordered signature rules.

Rules are prefiltered by keyword, so only a few regexes run on each text. Detections contained in
another of equal or higher priority are then suppressed, so "GNU Lesser General Public License" is
not also reported as the General Public License.
"""

from __future__ import annotations

import re
import string
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termsieve.llm.batches import map_texts, lengths_to_offsets
from termsieve.llm.license_rules import RULES, Rule

_DETECTIONS_SCHEMA = (
    "array<struct<first_word: bigint, n_words: bigint, label: string, priority: int, "
    "rule_no: int, is_base: boolean, suppressed: boolean>>"
)

# Lowercases A-Z and replaces non-alphanumeric ASCII characters with spaces.
_BYTE_NORMALIZATION_TABLE = bytes(
    (
        byte
        if byte > 127 or chr(byte) in string.ascii_letters + string.digits
        else ord(" ")
    )
    for byte in range(256)
).lower()


class Detection(NamedTuple):
    """A rule match spanning ``n_words`` words. Word positions are zero-based."""

    first_word: int
    n_words: int
    label: str
    priority: int
    rule_no: int
    is_base: bool
    suppressed: bool = False


def detect_licenses(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Scan each document for licenses, returning ``doc_id``, ``n_words`` and ``detections``.

    Detections are ordered by position, and suppressed ones are included and flagged. Words are runs
    of ASCII alphanumerics and non-ASCII characters. A null or empty text has no words and no
    detections.
    """
    scanner = LicenseScanner(rules)

    def scan_batch(texts: pa.StringArray) -> list[list]:
        results = map(scanner.scan, texts.cast(pa.binary()).to_pylist())
        return [list(column) for column in zip(*results)]

    return map_texts(
        docs, scan_batch, f"n_words bigint, detections {_DETECTIONS_SCHEMA}"
    )


def summarize_licenses(scan_results: DataFrame) -> DataFrame:
    """Summarize detections as one flat row per document.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` cover all base rule matches; the
    positions are null if there are none. ``labels`` also includes the other unsuppressed
    detections, and ``score`` is the highest confidence, or 0 if nothing matched. Labels are
    deduplicated, sorted and comma-separated.
    """

    def join_labels(detections: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(detections["label"])), ",")

    base_detections = F.filter("detections", lambda d: d["is_base"])
    retained_detections = F.filter(
        "detections", lambda d: d["is_base"] | ~d["suppressed"]
    )
    return scan_results.select(
        "doc_id",
        "n_words",
        F.size(base_detections).cast("bigint").alias("n_base"),
        F.array_min(base_detections["first_word"]).alias("first_word"),
        F.array_max(base_detections["first_word"]).alias("last_word"),
        join_labels(base_detections).alias("base_labels"),
        join_labels(retained_detections).alias("labels"),
        (
            F.coalesce(F.array_max(retained_detections["priority"]), F.lit(0)) / 100
        ).alias("score"),
    )


class LicenseScanner:
    """Applies rules to one text at a time. Regexes are compiled lazily and cached."""

    def __init__(self, rules: Sequence[Rule]) -> None:
        self._rules = rules
        self._expressions: dict[int, re.Pattern] = {}
        self._by_keyword: dict[bytes, list[int]] = {}
        for rule_no, rule in enumerate(rules):
            self._by_keyword.setdefault(rule.keyword.encode(), []).append(rule_no)
        self._keywords = frozenset(self._by_keyword)

    def scan(self, text: bytes) -> tuple[int, list[Detection]]:
        """Return the word count and detections for a UTF-8 text."""
        words = text.translate(_BYTE_NORMALIZATION_TABLE).split()
        keywords = self._keywords.intersection(words)
        if not keywords:
            return len(words), []

        normalized_text = b" %b " % b" ".join(words)
        space_offsets = lengths_to_offsets(
            np.fromiter(map(len, words), np.int64, len(words)) + 1
        )
        detections = []
        for rule_no in (
            index for keyword in keywords for index in self._by_keyword[keyword]
        ):
            label, priority, _, _, is_base = self._rules[rule_no]
            for match in self._expression(rule_no).finditer(normalized_text):
                start, stop = space_offsets.searchsorted(match.span()).tolist()
                detections.append(
                    Detection(start, stop - start, label, priority, rule_no, is_base)
                )
        return len(words), suppress_contained(detections)

    def _expression(self, rule_no: int) -> re.Pattern:
        if rule_no not in self._expressions:
            pattern = f" (?:{self._rules[rule_no].pattern})(?= )"
            self._expressions[rule_no] = re.compile(pattern.encode())
        return self._expressions[rule_no]


def suppress_contained(detections: list[Detection]) -> list[Detection]:
    """Flag detections contained in another of equal or higher priority, in a single pass.

    Ties on span and priority go to the earlier rule. Partial overlaps are not suppressed.
    """
    max_stop_by_priority: dict[int, int] = {}
    results = []
    for detection in sorted(
        detections, key=lambda d: (d.first_word, -d.n_words, -d.priority, d.rule_no)
    ):
        stop = detection.first_word + detection.n_words
        is_contained = any(
            priority >= detection.priority and max_stop >= stop
            for priority, max_stop in max_stop_by_priority.items()
        )
        if not is_contained:
            max_stop_by_priority[detection.priority] = stop
        results.append(detection._replace(suppressed=is_contained))
    return results
