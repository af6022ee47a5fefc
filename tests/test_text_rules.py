"""Tests for case folding, tokenization, whitespace stripping and stopword filtering."""

import sys
import unicodedata

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from termsieve import Corpus, Stopwords
from termsieve.functions.text import split_tokens, strip
from termsieve.sources.stopword_files import read_stopwords
from tests.brute_force import PUNCTUATION, extract_terms, tokenize_text
from tests.builders import make_corpus, make_df
from tests.comparison import assert_rows_equal

TOKENIZATION_EXAMPLES = {
    "Don't STOP-me now!!": ["don", "stop", "me", "now"],
    "mp3player 4k x86_64": ["mp", "player"],
    "<br> a|b x^y": ["<br>", "a|b", "x^y"],
    "aa€bb§cc\\dd": ["aa", "bb", "cc", "dd"],
    "it’s well—made": ["it’s", "well—made"],
    "zz aa ZZ The": ["zz", "aa"],
    "Straße STRASSE": ["strasse"],
    "ΟΔΟΣ": ["οδοσ"],
    "ﬁne": ["fine"],
    "ß É": ["ss"],
    "ab cd\u001cef gh​ij": ["ab", "cd", "ef", "gh​ij"],
    "ab٣cd": ["ab", "cd"],
    "café café": ["café", "café"],
    "😀 😀😀": ["😀😀"],
    "": [],
    None: [],
}


def test_tokenization_examples(spark, either_path):
    corpus = make_corpus(
        spark, [("A", text) for text in TOKENIZATION_EXAMPLES], ["the"]
    )
    assert_rows_equal(
        corpus.terms().select("review_text", "terms"), TOKENIZATION_EXAMPLES.items()
    )


def test_casefold_split_and_strip_match_python_for_all_assigned_characters(spark):
    all_chars = map(chr, range(sys.maxunicode + 1))
    assigned_chars = [
        c for c in all_chars if unicodedata.category(c) not in ("Cn", "Cs", "Co")
    ]
    texts = [f"{c}a{c}b{c}" for c in assigned_chars]
    reviews = make_corpus(spark, zip(texts, texts, strict=True)).tokens()
    expected = [(text, text.strip(), tokenize_text(text)) for text in texts]
    assert_rows_equal(reviews.select("text", "category", "tokens"), expected)


@settings(max_examples=8, deadline=None, database=None)
@given(st.lists(st.text(f"aAbßΣςİı😀 \t\n　٣7{PUNCTUATION}"), min_size=30, max_size=60))
def test_terms_match_brute_force_on_random_texts(spark, texts):
    corpus = make_corpus(spark, [(text, text) for text in texts], ["AA", "ß"])
    expected = [
        (text, text.strip(), extract_terms(text, {"aa", "ss"})) for text in texts
    ]
    assert_rows_equal(corpus.terms().select("text", "category", "terms"), expected)


def test_handles_very_long_tokens_and_whitespace_runs(spark):
    token, spaces = "a😀" * 200_000, " " * 400_000
    df = make_df(spark, [(f" {token}{spaces}end ",)], "text string")
    result = df.select(split_tokens(F.col("text"), 2), F.length(strip(F.col("text"))))
    assert_rows_equal(result, [([token, "end"], len(token) + len(spaces) + 3)])


def test_corpus_accepts_custom_text_and_category_columns(spark):
    df = make_df(spark, [(7, "a bb ccc"), (None, None)], "stars int, body string")
    corpus = Corpus.of(
        df, text="body", category="stars", default_category="none", min_length=3
    )
    assert_rows_equal(
        corpus.terms().select("category", "terms"), [("7", ["ccc"]), ("none", [])]
    )


def test_term_rows_are_numbered_without_gaps(spark):
    corpus = make_corpus(spark, [("A", "zz the x yy zz"), ("A", "the")], ["the"])
    assert_rows_equal(corpus.term_rows("review_id"), [(0, 1, "zz"), (0, 2, "yy")])


def test_reads_stopword_file_with_mixed_line_endings(spark, tmp_path):
    path = tmp_path / "stopwords.txt"
    path.write_bytes(" The \r\nthe\n\r\nSTRAßE\n\tdon't\r\na".encode())
    reviews = make_df(
        spark, [("A", "Don't cross the Straße")], "category string, review_text string"
    )
    filtered_corpus = Corpus.of(reviews, read_stopwords(spark, str(path)))
    unfiltered_corpus = Corpus.of(reviews, read_stopwords(spark, None))
    assert_rows_equal(filtered_corpus.terms().select("terms"), [(["don", "cross"],)])
    assert_rows_equal(
        unfiltered_corpus.terms().select("terms"),
        [(["don", "cross", "the", "strasse"],)],
    )


@pytest.mark.parametrize("words", [["it's", "a\\", "${x}"], []])
def test_stopwords_need_no_escaping(spark, either_path, words):
    tokens = ["it's", "a\\", "kept", "${x}"]
    df = make_df(spark, [(tokens,), ([],)], "tokens array<string>")
    masked_df = Stopwords.of(spark, words).mask_elements(df, "tokens")
    assert_rows_equal(
        masked_df, [([None if token in words else token for token in tokens],), ([],)]
    )


def test_minimum_length_must_be_positive(spark):
    with pytest.raises(ValueError, match="min_length"):
        split_tokens(F.lit("text"), 0)
