"""Builders for small document datasets. All texts here are synthetic test data."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.builders import make_df

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "score ids size digest node root file row_no kept failed n_words draw start offset quality"
    " _slice _metadata"
).split()

LONG_TEXT = " ".join(f"Word{i % 7919} é" for i in range(60_000))

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "12 345 !?",
    "  two  spaces\n\nand\x0bbreaks\x1c \xa0here ",
    "It's 'really' they'll we've 'r 'l !'s",
    "Straße ÉCOLE é J̌ ΟΔΟΣ İstanbul 中文 😀 ²\x00 ▁mark",
    "a<|endoftext|>b <|ENDOFTEXT|> <s> </s> <unk> <0x41> </w>",
    "same text",
    "same text",
    "a" * 20_001,
    LONG_TEXT,
]


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a ``doc_id``, ``text`` DataFrame with extra columns to expose name collisions."""
    df = make_df(spark, rows, "doc_id bigint, text string")
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("unrelated")))


def make_edge_case_rows() -> list[tuple]:
    """Return the edge-case texts as rows, plus a null id, a duplicate row and a duplicate id."""
    return [*enumerate(EDGE_CASE_TEXTS), (None, "no id"), (3, "one"), (3, "another")]


def generate_fuzz_texts(count: int, seed: int = 0) -> list[str]:
    """Generate short random texts from fragments that are hard to tokenize."""
    fragments = [
        *"'strevlmd  \n!1é.Σİ中😀\xa0\x1c\x85▁\x00²",
        "é",
        "a" * 9,
        "the",
        "<|endoftext|>",
    ]
    rng = random.Random(seed)
    return ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(count)]


def generate_prose(rng: random.Random, n_words: int) -> str:
    """Generate sentences of random words that pass every quality rule."""
    words = [
        "".join(rng.choices("aeioulmnrst", k=rng.randint(3, 8))) for _ in range(n_words)
    ]
    sentences = (words[start : start + 10] for start in range(0, n_words, 10))
    return " ".join(" ".join(sentence).capitalize() + "." for sentence in sentences)


def read_column_by_doc_id(
    data_dir: str, column_name: str, table: str = "documents"
) -> dict:
    """Read one column of a Parquet table into a dict keyed by ``doc_id``."""
    columns = pq.read_table(f"{data_dir}/{table}.parquet").to_pydict()
    return dict(zip(columns["doc_id"], columns[column_name], strict=True))
