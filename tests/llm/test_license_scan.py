"""Tests for license rules, the keyword prefilter, and suppression of overlapping detections."""

import random
import re

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from termsieve.llm.license_rules import RULES
from termsieve.llm.license_scan import (
    Detection,
    LicenseScanner,
    detect_licenses,
    summarize_licenses,
    suppress_contained,
)
from tests.comparison import assert_rows_equal
from tests.llm.made_up_texts import (
    LONG_TEXT,
    read_column_by_doc_id,
    make_documents_df,
    make_edge_case_rows,
)

BASE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# Synthetic license notices and their expected labels.
LICENSE_NOTICES = {
    "GNU Lesser General Public License, version 2.1": {"lgpl-2.1"},
    "Licensed under the GNU Affero General Public License v3": {"agpl-3"},
    "the GNU General Public License": {"gpl"},
    "SPDX-License-Identifier: MIT-0": {"mit-0"},
    "Dual: GPLv2, or the BSD 3-Clause license": {"gpl-2", "bsd-3"},
    "Creative Commons Attribution-NonCommercial-ShareAlike 4.0": {"cc-by-nc-sa"},
    "https://creativecommons.org/licenses/by-sa/4.0/": {"cc-by-sa"},
    "Copyright (c) 2020. Tous droits réservés.": {
        "copyright-notice",
        "all-rights-reserved",
    },
    "Licensed under terms of our own.": {"unknown-license"},
    "Er kommt mit dem Zug, the Apache trail is common.": set(),
}


def expected_base_summary(text: str | None) -> tuple:
    words = re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )
    matches = [
        (start, label)
        for phrase, label in BASE_PHRASES.items()
        for phrase_words in [phrase.encode().split()]
        for start in range(len(words))
        if words[start : start + len(phrase_words)] == phrase_words
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


@pytest.mark.parametrize(("text", "labels"), LICENSE_NOTICES.items())
def test_unsuppressed_detections_have_expected_labels(text, labels):
    _, detections = LicenseScanner(RULES).scan(text.encode())
    assert {
        detection.label for detection in detections if not detection.suppressed
    } == labels


@settings(
    max_examples=3,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(st.data())
def test_keyword_prefilter_has_no_false_negatives(data):
    scanner = LicenseScanner(RULES)
    for rule_no, rule in enumerate(RULES):
        pattern = re.sub(r"\(\?![^)]*\)", "", rule.pattern).replace("[^ ]+", "word")
        text = data.draw(st.from_regex(pattern, fullmatch=True))
        assert rule_no in {
            detection.rule_no for detection in scanner.scan(text.encode())[1]
        }, text


def test_suppress_contained_matches_brute_force():
    rng = random.Random(0)

    def suppresses(outer, inner):
        ends = outer.first_word + outer.n_words, inner.first_word + inner.n_words
        contains = outer.first_word <= inner.first_word and ends[0] >= ends[1]
        rank_keys = [(d.priority, d.n_words, -d.rule_no) for d in (outer, inner)]
        has_precedence = rank_keys[0] > rank_keys[1]
        return contains and has_precedence

    for _ in range(200):
        spans = [
            (rng.randrange(8), rng.randint(1, 5), rng.randrange(3)) for _ in range(9)
        ]
        detections = [
            Detection(start, n, "", priority, i, False)
            for i, (start, n, priority) in enumerate(spans)
        ]
        for detection in suppress_contained(detections):
            assert detection.suppressed == any(
                suppresses(other, detection) for other in detections
            )


def test_base_phrases_are_always_counted_and_retained(spark, sample_dir):
    texts = [
        "CC-BY-NC-SA, cc\nby_nc and CC BY NC",
        "under the MIT licenses; éunder the MIT license; Apache License Version 20",
        f"Under the MIT License. {LONG_TEXT} Apache License, Version 2.0",
        *read_column_by_doc_id(sample_dir, "text").values(),
    ]
    rows = make_edge_case_rows() + list(enumerate(texts, 100))
    summary_df = summarize_licenses(detect_licenses(make_documents_df(spark, rows)))
    assert_rows_equal(
        summary_df.drop("labels", "score"),
        [(doc_id, *expected_base_summary(text)) for doc_id, text in rows],
    )
    labels_df = summary_df.where("doc_id IN (0, 100)").select("labels", "score")
    assert_rows_equal(labels_df, [("", 0.0), ("cc-by-nc,cc-by-nc-sa", 0.7)])
