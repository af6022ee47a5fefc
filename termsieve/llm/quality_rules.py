"""Heuristic quality rules, stored as a failure bitmask per document. Built-in SQL functions only.

Texts are scanned once. The metrics table holds each document's metrics and one bit per failed rule,
so a policy is a bitmask, and switching policies or ablating a rule never rescans the texts.
Most rules follow Rae et al., "Scaling Language Models" (2021). They are language-agnostic, but
assume a script that separates words with spaces.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Failure condition for each rule. Order determines the bit index, so append new rules at the end.
RULES = {
    "too_few_words": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "too_many_words": "n_words > 100000",
    "short_words": "word_chars < 2.5 * n_words",
    "long_words": "word_chars > 12 * n_words",
    "many_symbols": "100 * n_symbols > 10 * n_words",
    "some_duplicate_lines": "100 * n_dup_lines > 30 * n_lines",
    "mostly_duplicate_lines": "100 * n_dup_lines > 50 * n_lines",
    "few_letters": "100 * n_letters < 50 * word_chars",
    "shouting": "100 * n_capitals > 50 * n_letters",
    "mostly_bullets": "100 * n_bullet_lines > 90 * n_lines",
    "trailing_ellipses": "100 * n_ellipsis_lines > 30 * n_lines",
    "unfinished_lines": "100 * n_finished_lines < 12 * n_lines",
}

_WHITESPACE = r"\x20\x09-\x0D"
_SYMBOLS = "[#*$%&|<>]"
_BULLETS = ("-", "*", "•", "‣", "◦", "▪")
_TERMINAL_PUNCTUATION = (".", "!", "?", '"', "”", "»", "。", "।", "؟")

# A trigram's sort key packs its hash into the high bits and its position into this many low bits.
_POSITION_BITS = 31


def mask_of(rules: Sequence[str]) -> int:
    """Return the bitmask for the given rule names."""
    return sum(1 << list(RULES).index(rule) for rule in set(rules))


@dataclass(frozen=True)
class QualityPolicy:
    """Rejects documents failing any ``fatal`` rule or over ``most_warnings`` of the ``warnings``."""

    version: str
    fatal: tuple[str, ...]
    warnings: tuple[str, ...] = ()
    most_warnings: int = 0

    def keeps(self, failed_mask: Column) -> Column:
        """Return whether a document with this failure bitmask passes the policy."""
        n_warnings = F.bit_count(failed_mask.bitwiseAND(mask_of(self.warnings)))
        return (failed_mask.bitwiseAND(mask_of(self.fatal)) == 0) & (
            n_warnings <= self.most_warnings
        )


# Published policies are immutable; changing the rule set requires a new version.
BASE_POLICY = QualityPolicy("v1", fatal=("too_few_words", "repeated_phrases"))
STANDARD_POLICY = QualityPolicy(
    "v2",
    fatal=(
        *BASE_POLICY.fatal,
        "short_words",
        "long_words",
        "many_symbols",
        "mostly_duplicate_lines",
        "few_letters",
        "shouting",
    ),
    warnings=(
        "too_many_words",
        "some_duplicate_lines",
        "mostly_bullets",
        "trailing_ellipses",
        "unfinished_lines",
    ),
    most_warnings=1,
)
STRICT_POLICY = QualityPolicy(
    "v2-strict", fatal=STANDARD_POLICY.fatal + STANDARD_POLICY.warnings
)
POLICIES = (BASE_POLICY, STANDARD_POLICY, STRICT_POLICY)


def compute_quality_metrics(
    docs: DataFrame, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the ``keep`` columns, text metrics, and the ``failed`` and ``evaluated`` bitmasks.

    Words are split on spaces and ASCII characters 9 to 13, and blank lines are ignored.
    ``n_dup_lines`` counts lines that duplicate an earlier line, and ``n_repeat_words`` counts words
    covered by a repeated trigram. A null or empty text gets 0 for every metric and fails only
    ``too_few_words``.
    """
    metrics_df = docs.select(
        *keep, F.inline(F.array(_compute_text_metrics(F.coalesce("text", F.lit("")))))
    )
    failure_bits = (
        F.expr(condition).cast("bigint") * mask_of([rule])
        for rule, condition in RULES.items()
    )
    return metrics_df.withColumns(
        {
            "failed": reduce(lambda acc, bit: acc.bitwiseOR(bit), failure_bits),
            "evaluated": F.lit(mask_of(list(RULES))).cast("bigint"),
        }
    )


def materialize_quality_metrics(docs: DataFrame, path: str) -> DataFrame:
    """Write the quality metrics to a new Parquet directory at ``path`` and read them back."""
    metrics_df = compute_quality_metrics(docs)
    metrics_df.write.parquet(path)
    return docs.sparkSession.read.schema(metrics_df.schema).parquet(path)


def apply_policy(
    metrics_df: DataFrame, policy: QualityPolicy = STANDARD_POLICY
) -> DataFrame:
    """Add ``policy`` and ``kept`` columns; ``kept`` is null if the row predates a required rule."""
    required_mask = mask_of(policy.fatal + policy.warnings)
    is_fully_evaluated = F.col("evaluated").bitwiseAND(required_mask) == required_mask
    is_kept = F.when(is_fully_evaluated, policy.keeps(F.col("failed")))
    return metrics_df.withColumns({"policy": F.lit(policy.version), "kept": is_kept})


def compute_rule_ablations(
    metrics_df: DataFrame, policies: Sequence[QualityPolicy] = POLICIES
) -> DataFrame:
    """Compute ablation statistics per policy and rule; empty input produces no rows.

    ``n_failed`` documents fail the ``rule``, the ``policy`` keeps ``n_kept`` of ``n_docs``, and it
    would keep ``n_regained`` more without the rule. ``always_with`` is the bitmask of rules that
    fail whenever this one does; any other rule in that mask makes this one redundant.
    """
    failed_mask = F.col("failed")
    doc_count = F.col("count")
    ablations = [
        F.struct(
            F.lit(policy.version).alias("policy"),
            F.lit(rule).alias("rule"),
            (failed_mask.bitwiseAND(mask_of([rule])) != 0).alias("fails"),
            policy.keeps(failed_mask).alias("kept"),
            policy.keeps(failed_mask.bitwiseAND(~mask_of([rule]))).alias(
                "kept_without"
            ),
        )
        for policy in policies
        for rule in policy.fatal + policy.warnings
    ]

    def count_docs_where(condition: Column) -> Column:
        return F.sum(doc_count * condition.cast("bigint"))

    return (
        metrics_df.groupBy(failed_mask)
        .count()
        .select(failed_mask, doc_count, F.inline(F.array(*ablations)))
        .groupBy("policy", "rule")
        .agg(
            F.sum(doc_count).alias("n_docs"),
            count_docs_where(F.col("kept")).alias("n_kept"),
            count_docs_where(F.col("fails")).alias("n_failed"),
            count_docs_where(F.col("kept_without") & ~F.col("kept")).alias(
                "n_regained"
            ),
            F.bit_and(F.when(F.col("fails"), failed_mask)).alias("always_with"),
        )
    )


def _compute_text_metrics(text: Column) -> Column:
    def build_metrics_struct(words: Column, lines: Column, letters: Column) -> Column:
        def count_lines(predicate: Callable[[Column], Column]) -> Column:
            return F.size(
                F.filter(
                    lines, lambda line: predicate(F.btrim(line, F.lit(" \t\v\f\r")))
                )
            )

        metrics = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit(_SYMBOLS)),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": F.size(lines),
            "n_letters": F.length(letters),
            "n_capitals": F.regexp_count(letters, F.lit(r"\p{Lu}")),
            "n_bullet_lines": count_lines(
                lambda line: F.substring(line, 1, 1).isin(*_BULLETS)
            ),
            "n_ellipsis_lines": count_lines(
                lambda line: line.endswith("...") | line.endswith("…")
            ),
            "n_finished_lines": count_lines(
                lambda line: F.substring(line, -1, 1).isin(*_TERMINAL_PUNCTUATION)
            ),
        }
        return F.struct(
            *(value.cast("bigint").alias(name) for name, value in metrics.items())
        )

    normalized_text = F.regexp_replace(text, r"[\x09-\x0D]", " ")
    parsed_text = F.struct(
        F.array_remove(F.split(normalized_text, " "), "").alias("words"),
        F.filter(
            F.split(text, "\n"), lambda line: line.rlike(f"[^{_WHITESPACE}]")
        ).alias("lines"),
        F.regexp_replace(text, r"[^\p{L}\p{M}]+", "").alias("letters"),
    )
    return _let(
        parsed_text,
        lambda parsed: build_metrics_struct(
            parsed["words"], parsed["lines"], parsed["letters"]
        ),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count words in repeated trigrams, finding candidates by hash and verifying them by text."""

    def get_trigram(start: Column) -> list[Column]:
        return [words[start], words[start + 1], words[start + 2]]

    sort_keys = F.transform(
        F.sequence(F.lit(0), F.size(words) - 3),
        lambda start: F.shiftleft(F.xxhash64(*get_trigram(start)), _POSITION_BITS)
        + start,
    )
    candidate_starts = F.transform(
        _repeated(sort_keys, lambda key: F.shiftright(key, _POSITION_BITS)),
        lambda key: key.bitwiseAND(2**_POSITION_BITS - 1).cast("int"),
    )
    candidate_trigrams = F.transform(
        candidate_starts,
        lambda start: F.struct(
            F.concat_ws(" ", *get_trigram(start)).alias("text"), start.alias("start")
        ),
    )
    covered_positions = F.transform(
        _repeated(candidate_trigrams, lambda trigram: trigram["text"]),
        lambda trigram: F.sequence(trigram["start"], trigram["start"] + 2),
    )
    return F.when(
        F.size(words) > 3, F.size(F.array_distinct(F.flatten(covered_positions)))
    ).otherwise(0)


def _repeated(items: Column, key_fn: Callable[[Column], Column]) -> Column:
    """Return the items with a duplicate key. ``key_fn`` must extract the leading sort key."""

    def filter_adjacent_duplicates(sorted_items: Column) -> Column:
        return F.filter(
            sorted_items,
            lambda item, index: (key_fn(item) == key_fn(F.get(sorted_items, index - 1)))
            | (key_fn(item) == key_fn(F.get(sorted_items, index + 1))),
        )

    return _let(F.sort_array(items), filter_adjacent_duplicates)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it in a lambda."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]
