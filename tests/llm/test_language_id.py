"""Tests for language profiles: parity with a plain Python reference, and held-out accuracy."""

from collections import Counter

from termsieve.llm.language_id import (
    identify_languages,
    fit_language_profiles,
    decode_ngram,
)
from termsieve.llm.queries import predict_languages
from tests.builders import make_df
from tests.comparison import assert_rows_equal, collect_sorted_rows
from tests.llm.made_up_texts import (
    read_column_by_doc_id,
    make_documents_df,
    make_edge_case_rows,
)
from tests.made_up_tables import write_tables

TRAINING_ROWS = [
    ("en", "The same text, and then another one."),
    ("en", None),
    ("de", "Straße und Häuser, ÜBER 12 Wörter"),
    ("twin", "The same text, and then another one."),
    ("digits", "123"),
    (None, "unlabelled"),
]


def rank_ngrams(text: str | None) -> list[str]:
    normalized = "".join(
        char.lower()[0] if char.isalpha() else " " for char in text or ""
    )
    words = [f" {word} " for word in normalized.split()]
    windows = (
        (word, i, n) for word in words for n in (1, 2, 3) for i in range(len(word))
    )
    counts = Counter(word[i : i + n] for word, i, n in windows if i + n <= len(word))
    del counts[" "]
    return sorted(counts, key=lambda ngram: (-counts[ngram], ngram))


def test_profiles_and_distances_match_reference(spark):
    profiles_df = fit_language_profiles(
        make_df(spark, TRAINING_ROWS, "lang string, text string"), size=30
    )
    expected = {
        lang: rank_ngrams(text)[:30] for lang, text in TRAINING_ROWS[:4] if text
    }
    actual = [
        (lang, decode_ngram(ngram), rank)
        for lang, ngram, _, rank in collect_sorted_rows(profiles_df)
    ]
    assert sorted(actual) == sorted(
        (lang, ngram, rank)
        for lang in expected
        for rank, ngram in enumerate(expected[lang], 1)
    )

    def find_nearest_language(text):
        ngrams = rank_ngrams(text)[:20]
        if not ngrams:
            return "und", 0.0, 0.0
        (best_dist, lang), (second_dist, _), _ = sorted(
            (
                sum(
                    abs(p.index(g) - rank) if g in p else 30
                    for rank, g in enumerate(ngrams)
                ),
                lang,
            )
            for lang, p in expected.items()
        )
        return (
            lang,
            1 - best_dist / (30 * len(ngrams)),
            (second_dist - best_dist) / (30 * len(ngrams)),
        )

    predictions_df = identify_languages(
        make_documents_df(spark, make_edge_case_rows()), profiles_df, size=20
    )
    assert_rows_equal(
        predictions_df,
        [
            (doc_id, *find_nearest_language(text))
            for doc_id, text in make_edge_case_rows()
        ],
    )


def test_accuracy_on_held_out_documents(spark, sample_dir):
    true_langs = read_column_by_doc_id(sample_dir, "lang")
    rows = predict_languages(spark, sample_dir).collect()
    is_correct = [
        row.lang_pred == true_langs[row.doc_id] for row in rows if row.held_out
    ]
    assert len(rows) == len(true_langs) and all(0 <= row.score <= 1 for row in rows)
    assert sum(is_correct) >= 0.98 * len(is_correct) > 0


def test_held_out_documents_are_excluded_from_training(spark, tmp_path):
    docs = [(doc_id, "some words", f"lang{doc_id}", None, None) for doc_id in (2, 3, 4)]
    predictions_df = predict_languages(spark, write_tables(tmp_path, documents=docs))
    assert_rows_equal(
        predictions_df, [(doc_id, True, "und", 0.0, 0.0) for doc_id in (2, 3, 4)]
    )
