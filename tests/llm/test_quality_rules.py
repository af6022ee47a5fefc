"""Tests for quality metrics against a Python reference, and for bitmask policies and ablations."""

import random
import re
from collections import Counter

from termsieve.llm.quality_rules import (
    RULES,
    QualityPolicy,
    compute_rule_ablations,
    apply_policy,
    compute_quality_metrics,
    mask_of,
)
from termsieve.llm.queries import quality_rule_verdicts
from tests.builders import make_df
from tests.comparison import assert_rows_equal, get_physical_plan
from tests.llm.made_up_texts import (
    read_column_by_doc_id,
    make_documents_df,
    make_edge_case_rows,
    generate_prose,
)

METRIC_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def expected_metrics(text: str | None) -> tuple:
    words = WORD_PATTERN.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD_PATTERN.search(line)]
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + n
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for n in range(3)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_reference_on_edge_cases(spark):
    rng = random.Random(0)
    fragments = ["a ", "b ", "A ", "ab", "\n", "\r\n", "\t", "#", "😀 ", "\xa0"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(500)]
    rows = make_edge_case_rows() + list(enumerate(["a a a", "a a a a", *texts], 100))
    metrics_df = compute_quality_metrics(make_documents_df(spark, rows))
    assert_rows_equal(
        metrics_df.select(METRIC_COLUMNS),
        [(doc_id, *expected_metrics(text)) for doc_id, text in rows],
    )
    assert_rows_equal(
        metrics_df.where("doc_id < 3").select("failed"),
        [(mask_of(["too_few_words"]),)] * 3,
    )


def test_each_rule_sets_its_own_bit(spark):
    rng = random.Random(1)
    clean_text = generate_prose(rng, 100)
    lines = [generate_prose(rng, 10) for _ in range(10)]
    # Each text deliberately violates the rules listed in its key.
    texts = {
        (): clean_text,
        ("too_few_words",): generate_prose(rng, 49),
        ("repeated_phrases",): f"{clean_text} {clean_text}",
        ("too_many_words",): generate_prose(rng, 100_001),
        ("short_words",): " ".join(word[:2].lower() for word in clean_text.split())
        + ".",
        ("long_words",): " ".join(word * 3 for word in clean_text.split()),
        ("many_symbols",): clean_text.replace(" ", "# "),
        ("some_duplicate_lines",): "\n".join(lines + ["Menu."] * 6),
        ("some_duplicate_lines", "mostly_duplicate_lines"): "\n".join(
            lines + ["Menu."] * 13
        ),
        ("few_letters",): clean_text.replace(" ", "123456 "),
        ("shouting",): clean_text.upper(),
        ("mostly_bullets",): "\n".join(f" • {line}" for line in lines),
        ("trailing_ellipses",): "..\n".join(lines),
        ("unfinished_lines",): clean_text[:-1],
    }
    metrics_df = compute_quality_metrics(
        make_documents_df(spark, enumerate(texts.values()))
    )
    assert_rows_equal(
        metrics_df.select("doc_id", "failed"), enumerate(map(mask_of, texts))
    )
    assert {rule for rules in texts for rule in rules} == set(RULES)


def test_policies_and_ablations_require_only_bitmask_columns(spark):
    a, b, c = list(RULES)[:3]
    policy = QualityPolicy("test", fatal=(a,), warnings=(b, c), most_warnings=1)
    rows = [(0b000, 7), (0b001, 7), (0b010, 7), (0b110, 7), (0b110, 7), (0b111, 7)]
    schema = "failed bigint, evaluated bigint"
    result_df = apply_policy(make_df(spark, [*rows, (0, 1)], schema), policy).drop(
        "policy"
    )
    assert_rows_equal(
        result_df, [(*row, row[0] in (0b000, 0b010)) for row in rows] + [(0, 1, None)]
    )
    assert_rows_equal(
        compute_rule_ablations(make_df(spark, rows, schema), [policy]),
        [
            ("test", a, 6, 2, 2, 1, 1),
            ("test", b, 6, 2, 4, 2, 2),
            ("test", c, 6, 2, 3, 2, 6),
        ],
    )
    assert_rows_equal(compute_rule_ablations(make_df(spark, [], schema)), [])


def test_filter_computes_metrics_once_without_python_udfs(spark):
    plan = get_physical_plan(
        apply_policy(
            compute_quality_metrics(make_documents_df(spark, [(1, "a")]))
        ).where("kept")
    )
    assert plan.count("array_remove") == 1 and not re.search("Python|Arrow", plan)


def test_filters_only_low_quality_sample_documents(spark, sample_dir):
    result_df = quality_rule_verdicts(spark, sample_dir)
    expected = [
        (doc_id, *expected_metrics(text))
        for doc_id, text in read_column_by_doc_id(sample_dir, "text").items()
    ]
    assert_rows_equal(result_df.select(METRIC_COLUMNS), expected)
    quality_labels = read_column_by_doc_id(sample_dir, "quality", "labels")
    for row in result_df.collect():
        assert row.base_failed == (
            row.n_words < 50 or 2 * row.n_repeat_words > row.n_words
        )
        if row.doc_id in quality_labels:
            assert row.kept == (quality_labels[row.doc_id] == 1 and not row.base_failed)
