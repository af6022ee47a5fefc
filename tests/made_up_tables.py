"""Small edge-case datasets for tests. All texts, names and malformed records are synthetic."""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta
from itertools import product
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from termsieve.sources.tables import SCHEMAS, get_table_path

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}

_WORDS = ["".join(letters) for letters in product("bdklmnrst", "aeiou", "bdklmnrst")]
_CATEGORIES = ["Books", "Film:Sets", '12"_Records', "Épicerie", "books", "😀", "Ａ"]
_EDGE_CASE_CATEGORIES = [None, "", " \t", "Unknown", "\xa0Books\r\n", "Books　"]
_EDGE_CASE_TEXTS = [
    None,
    "",
    "12 345",
    "the THE a",
    "Straße STRASSE ß ﬁne ΟΔΟΣ İstanbul",
    "<br> a|b it’s 😀😀 ab٣cd\x1cef",
    " ".join(_WORDS),
]

# Deliberately malformed or unusual JSON lines.
EDGE_CASE_LINES = [
    "",
    " \t",
    "{}",
    " { } ",
    "null",
    "17",
    '"text"',
    '[{"category":"Books"}]',
    '{"category":"Books","reviewText":"cut',
    "{'category':'Books'}",
    '{"category":"Books",}',
    '{"category":"Books"} junk',
    '{"category":"Books"}{"category":"Books"}',
    '{"category":"Books"},{"category":"Books"}',
    '{"category":"Books"}]} junk',
    '{"a":1}],"items":[{"b":2},{"category":"Books"}',
    '{"reviewText":"raw\ttab"}',
    '{"reviewText":"raw\t,"category":"Books"}',
    '{"other":"raw\ttab"}',
    '{"overall":01}',
    '{"overall":-INF}',
    '{"overall":+Infinity}',
    '{"overall":NaN,"reviewText":"INF +Infinity"}',
    '{"overall":-Infinity,"productID":5.0,"reviewerID":"5","unixReviewTime":9223372036854775808}',
    '{"overall":4,"productID":1,"productID":"x","reviewerID":-7,"unixReviewTime":1e3}',
    '{"overall":"5","productID":{"a":1,"a":2},"summary":false}',
    '\t{"category":"Books","category":404,"reviewText":["bab", "é", null]} ',
    '{"category":"Books","category":null,"reviewText":true}',
    '{"Category":"Books","seller":{"category":"Books","reviewText":"bab"}}',
]


def write_tables(data_dir: Path, **tables: list[tuple]) -> str:
    """Write each table as Parquet and return the directory path. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        types = {
            column: _ARROW_TYPES[sql_type]
            for column, sql_type in map(str.split, schema.split(","))
        }
        rows = [dict(zip(types, row, strict=True)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(types)),
            get_table_path(str(data_dir), name),
        )
    return str(data_dir)


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Build tables containing nulls, duplicates, ties and hot keys."""
    rng = random.Random(7)
    reviews = [_generate_review(rng, review_id) for review_id in range(-60, 600, 2)]
    reviews += [(1000 + i, *reviews[5][1:]) for i in range(12)]
    reviews.append(
        (2**62, None, None, "Silent", None, None, None, None, datetime(2020, 1, 1))
    )
    reviews.append(
        (2**62 + 1, 1, 1, "Latecomer", "bab", None, 5, None, datetime(2024, 1, 1))
    )
    return {
        "reviews": reviews,
        "review_lines": _generate_lines(rng, reviews[:150], EDGE_CASE_LINES * 2),
        "review_edits": _generate_edits(rng),
        "stopword_lines": _make_stopword_lines(),
        "saved_counts": _make_saved_counts(),
        "saved_scores": _generate_saved_scores(rng),
        "documents": [(row[0], row[4], row[3], None, None) for row in reviews[:80]],
    }


def make_single_category_tables() -> dict[str, list[tuple]]:
    """Build reviews with a single category, product, rating and timestamp, so no score is defined."""
    rng, now = random.Random(7), datetime(2024, 3, 1)
    reviews = [
        (n, 1, 1, "Books", _generate_text(rng, "Books"), None, 5, now, now)
        for n in range(20)
    ]
    return {
        "reviews": reviews,
        "review_lines": _generate_lines(rng, reviews, []),
        "saved_counts": [(1, "TC", "Books", "bab", 3), (1, "T", None, "bab", 3)],
    }


def _generate_text(rng: random.Random, category: str | None) -> str | None:
    if rng.random() < 0.08:
        return rng.choice(_EDGE_CASE_TEXTS)
    start = 40 * _CATEGORIES.index(category) if category in _CATEGORIES else 0
    words = rng.choices(_WORDS[start : start + 25], k=4) + rng.choices(_WORDS, k=6)
    words += rng.choice(
        [[], ["the", "x"], ["north", "pole"], ["pole", "vault"], ["GOOD!"]]
    )
    return " ".join(["common", *words])


def _generate_review(rng: random.Random, review_id: int) -> tuple:
    category = rng.choice(["Books"] * 8 + _CATEGORIES * 3 + _EDGE_CASE_CATEGORIES)
    written_at = datetime(rng.choice([2019, 2022, 2023, 2024]), rng.randint(1, 12), 1)
    written_at -= timedelta(microseconds=rng.randint(0, 1))
    return (
        review_id,
        rng.choice([7, 7, None, -3, rng.randint(10, 40)]),
        rng.choice([1, None, rng.randint(2, 90)]),
        category,
        _generate_text(rng, category),
        "headline",
        rng.choice([5, 5, 4, 3, 2, 1, 0, 10, None]),
        rng.choice([written_at] * 9 + [None]),
        written_at + timedelta(days=rng.choice([0, 0, 0, -2, 400])),
    )


def _generate_lines(
    rng: random.Random, reviews: list[tuple], extra_lines: list[str]
) -> list[tuple]:
    records = [
        {"category": row[3], "reviewText": row[4], "overall": row[6]} for row in reviews
    ]
    lines = [json.dumps(record, ensure_ascii=rng.random() < 0.5) for record in records]
    file_names = ["a.jsonl", "a.jsonl", "b c.jsonl", "é.jsonl"]
    return [
        (3 * n - 5, rng.choice(file_names), line)
        for n, line in enumerate(extra_lines + lines)
    ]


def _generate_edits(rng: random.Random) -> list[tuple]:
    edits = [(0, 2**62, True, None, None, datetime(2025, 1, 1))]
    for edit_id in range(1, 120):
        category = rng.choice([*_CATEGORIES, None, "Brand new"])
        review_id = rng.choice([4, rng.randint(-10, 60), rng.randint(-10, 60)])
        edited_at = datetime(2025, 1, rng.randint(1, 3))
        is_delete = rng.random() < 0.3
        edits.append(
            (
                edit_id,
                review_id,
                is_delete,
                category,
                _generate_text(rng, category),
                edited_at,
            )
        )
    return edits + rng.sample(edits, 15)


def _make_stopword_lines() -> list[tuple]:
    stopword_lists = {
        "standard": [
            " The \r",
            "the",
            "\r",
            "STRAßE",
            "\tdon't\r",
            "a",
            "BAB\xa0",
            "two words",
        ],
        "other: é/1": ["common", "bad", "the", "b4d", "${x}\\"],
        "007": ["　"],
        "": ["good"],
    }
    lines = [
        (name, line) for name, entries in stopword_lists.items() for line in entries
    ]
    return [(line_id, *line) for line_id, line in enumerate(lines)]


def _make_saved_counts() -> list[tuple]:
    large_count = 10**11
    return [
        (1, "N", None, None, 6 * large_count),
        (1, "N", "stray", "keys", 5),
        (2, "N", None, None, 10),
        (1, "C", "Books", None, 2 * large_count),
        (2, "C", "Books", "stray", 4),
        (2, "C", "", None, 6),
        (2, "C", None, None, 99),
        (3, "C", "All", None, 7 * large_count),
        (1, "T", None, "plot", 3 * large_count),
        (2, "T", "stray", "plot", 5),
        (2, "T", None, "lonely", 1),
        (2, "T", None, "zero", 0),
        (1, "T", None, "<br>", 6 * large_count + 15),
        (1, "TC", "Books", "plot", large_count + 1),
        (2, "TC", "Books", "plot", 5),
        (2, "TC", "", "plot", 0),
        (1, "TC", "Books", "<br>", 2 * large_count),
        (1, "TC", "Books", "lost", 3),
        (1, "TC", "Lost", "plot", 3),
        (3, "TC", "All", "plot", 3),
        (1, "TC", None, "plot", 3),
        (1, "TC", "Books", None, 3),
        (4, "X", "Books", "plot", 3),
    ]


def _generate_saved_scores(rng: random.Random) -> list[tuple]:
    finite_scores = [
        0.0,
        1e-05,
        2.5e-07,
        0.0001,
        2.4,
        1e7,
        12345678.9,
        1e16,
        2e23,
        -1.5,
    ]
    invalid_scores = [None, float("nan"), float("inf"), float("-inf")]
    categories = ["Books"] * 5 + ["", "😀", "Ａ", None]
    return [
        (rng.choice(categories), rng.choice([*_WORDS[:60], "é", None]), score)
        for score in rng.choices(finite_scores * 3 + invalid_scores, k=250)
    ]
