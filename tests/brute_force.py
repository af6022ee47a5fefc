"""Reference term selection in plain Python with exact arithmetic, independent of the library."""

from __future__ import annotations

import json
from collections import Counter, defaultdict
from collections.abc import Collection
from fractions import Fraction
from functools import cache, cached_property

import pyarrow.parquet as pq

# Punctuation characters that delimit tokens.
PUNCTUATION = "()[]{}.!?,;:+=-_\"'`~#@&*%€$§\\/"


def tokenize_text(text: str | None) -> list[str]:
    casefolded = (text or "").casefold()
    return "".join(
        " " if c.isdecimal() or c in PUNCTUATION else c for c in casefolded
    ).split()


def extract_terms(text: str | None, stopwords: Collection[str] = ()) -> list[str]:
    return [
        t
        for t in dict.fromkeys(tokenize_text(text))
        if len(t) > 1 and t not in stopwords
    ]


def classify_line(line: str) -> str:
    trimmed = line.lstrip(" \t")
    if not trimmed.startswith("{"):
        return "not_object" if trimmed else "blank"
    try:
        return "valid" if json.loads(line) else "empty_object"
    except ValueError:
        return "malformed"


@cache
def exact_chi2(n_tc: int, n_t: int, n_c: int, n: int) -> Fraction:
    """Compute Pearson's chi-squared statistic as a sum over the 2x2 contingency table."""
    observed = [n_tc, n_t - n_tc, n_c - n_tc, n - n_t - n_c + n_tc]
    expected = [
        Fraction(row * column, n) for row in (n_t, n - n_t) for column in (n_c, n - n_c)
    ]
    return sum((o - e) ** 2 / e for o, e in zip(observed, expected, strict=True))


class ReferenceModel:
    """Expected counts, scores and selection for dicts with a cleaned ``category`` and ``terms``."""

    def __init__(self, reviews: list[dict]) -> None:
        self.reviews = reviews
        self.n = len(reviews)
        self.n_c = Counter(review["category"] for review in reviews)
        self.n_t = Counter(term for review in reviews for term in review["terms"])
        self.n_tc = Counter(
            (r["category"], term) for r in reviews for term in r["terms"]
        )

    @classmethod
    def of_folder(cls, data_dir: str) -> ReferenceModel:
        lines = pq.read_table(f"{data_dir}/stopword_lines.parquet").to_pylist()
        entries = [
            line["raw_line"] for line in lines if line["list_name"] == "standard"
        ]
        stopwords = {entry.strip().casefold() for entry in entries}
        reviews = pq.read_table(f"{data_dir}/reviews.parquet").to_pylist()
        for review in reviews:
            category = review["category"]
            review["category"] = "Unknown" if category is None else category.strip()
            review["terms"] = extract_terms(review["review_text"], stopwords)
        return cls(reviews)

    @cached_property
    def scores(self) -> dict[tuple[str, str], float]:
        return {
            (category, term): float(
                exact_chi2(n_tc, self.n_t[term], self.n_c[category], self.n)
            )
            for (category, term), n_tc in self.n_tc.items()
            if max(self.n_t[term], self.n_c[category]) < self.n
        }

    @cached_property
    def ranking(self) -> dict[str, list[str]]:
        ranked = defaultdict(list)
        for category, term in sorted(
            self.scores, key=lambda pair: (-self.scores[pair], pair)
        ):
            ranked[category].append(term)
        return dict(ranked)

    @cached_property
    def selection(self) -> dict[str, list[str]]:
        return {category: terms[:75] for category, terms in self.ranking.items()}

    @cached_property
    def dictionary(self) -> list[str]:
        return sorted({term for terms in self.selection.values() for term in terms})
