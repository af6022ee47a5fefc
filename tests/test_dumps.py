"""Tests for reading, validating and parsing JSON Lines dumps. Malformed lines are synthetic."""

import json
import math
import random

import pytest
from pyspark.sql import functions as F
from termsieve.sources import dumps
from termsieve.sources.lines import numbered_lines, read_lines
from tests.brute_force import classify_line
from tests.builders import make_lines_df, write_text_file
from tests.comparison import assert_rows_equal, get_physical_plan
from tests.made_up_tables import EDGE_CASE_LINES


def generate_mutated_lines(count: int) -> list[str]:
    rng = random.Random(3)
    original = (
        r'{"category":"A\"b","n":[1,-2.5e3,{"x":null}],"reviewText":"a é","t":true}'
    )
    fragments = [
        *'{}[]",:\\ \t\x01-+.0eE/',
        "",
        "",
        "NaN",
        "Infinity",
        "INF",
        "null",
        "//",
        "'",
    ]
    lines = []
    for _ in range(count):
        line = original
        for _ in range(rng.randint(1, 3)):
            start = rng.randrange(len(line) + 1)
            line = (
                line[:start] + rng.choice(fragments) + line[start + rng.randint(0, 4) :]
            )
        lines.append(line)
    return lines


def test_line_validation_matches_strict_json_parser(spark):
    lines = EDGE_CASE_LINES + generate_mutated_lines(20_000)
    validated_df = dumps.validate_lines(make_lines_df(spark, lines))
    assert_rows_equal(
        validated_df.select("raw_line", "verdict"),
        [(line, classify_line(line)) for line in lines],
    )
    n_valid = sum(classify_line(line) == "valid" for line in lines)
    assert dumps.parse_typed_reviews(make_lines_df(spark, lines)).count() == n_valid


def test_parses_fields_of_any_json_type(spark):
    expected = {
        '{"category":404,"reviewText":[ "é", null ],"summary":true}': {
            "category": "404",
            "review_text": '["é",null]',
            "summary": "true",
        },
        '{"category":"A","category":" B ","Summary":"x","a":{"summary":"x"}}': {
            "category": " B "
        },
        '{"productID":-7,"reviewerID":"7","unixReviewTime":7.0}': {"product_id": -7},
        '{"productID":1,"productID":"x","reviewerID":9223372036854775808}': {},
        '{"category": NaN,"summary":"\\"NaN\\""}': {
            "category": "NaN",
            "summary": '"NaN"',
        },
        '{"summary":10000000.5,"overall":1e2}': {
            "summary": "10000000.5",
            "rating": 100.0,
        },
        '{"summary":[NaN, Infinity, "NaN"]}': {"summary": '[NaN,Infinity,"NaN"]'},
        '{"summary":1e999}': {"summary": "Infinity"},
        '{"summary":"\\"NaN\\"","a":{"summary":NaN}}': {"summary": '"NaN"'},
        '{"overall":4}': {"rating": 4.0},
        '{"overall":4.1}': {"rating": 4.1},
        '{"overall":"4"}': {},
        '{"overall":NaN}': {},
        '{"overall":1e999}': {},
    }
    typed_df = dumps.parse_typed_reviews(make_lines_df(spark, expected))
    assert_rows_equal(
        typed_df,
        [[row.get(name) for name in typed_df.columns] for row in expected.values()],
    )


def test_non_string_fields_are_serialized_as_compact_json(spark):
    values = ["1.50", "-0", "1E3", "1e-7", "-Infinity", "9" * 20, '{"a 1": [1e22, 2]}']
    keys = ["category", "c\\u0061tegory"]
    lines = [f'{{"{key}" : {value}}}' for value in values for key in keys]
    expected = [
        json.dumps(json.loads(line)["category"], separators=",:") for line in lines
    ]
    reviews_df = dumps.parse_valid_reviews(make_lines_df(spark, lines))
    assert_rows_equal(
        reviews_df.select("raw_line", "category"), zip(lines, expected, strict=True)
    )


def test_accepts_deep_nesting_long_numbers_and_long_keys(spark):
    long_key = "n" * 60_000
    extra_fields = [
        f'"x":{"[" * 5000}{"]" * 5000}',
        f'"overall":{"7" * 1100}',
        f'"{long_key}":1',
    ]
    lines = [f'{{"category":"A",{field}}}' for field in extra_fields]
    nested_json = f'{{"{long_key}":2}}'
    raw_tab_line = f'{{"{long_key}\t":1}}'
    lines_df = make_lines_df(
        spark, [*lines, f'{{"category":{nested_json}}}', raw_tab_line]
    )
    for reviews_df in (
        dumps.parse_valid_reviews(lines_df),
        dumps.parse_typed_reviews(lines_df),
    ):
        assert_rows_equal(
            reviews_df.select("category"), [("A",)] * 3 + [(nested_json,)]
        )
    verdicts_df = dumps.validate_lines(lines_df, members={}).select("verdict")
    assert_rows_equal(verdicts_df, [("valid",)] * 4 + [("malformed",)])


def test_byte_order_mark_is_ignored_on_any_line(spark, tmp_path):
    lines = ['\ufeff{"category":"A"}'] * 2
    for lines_df in (
        make_lines_df(spark, lines),
        read_lines(spark, write_text_file(tmp_path / "a", lines)),
    ):
        assert_rows_equal(
            dumps.parse_valid_reviews(lines_df).select("category"), [("A",)] * 2
        )


def test_long_review_text_is_not_truncated(spark):
    text = F.repeat(F.lit("word "), (F.col("id") + 5_000_000).cast("int"))
    line = F.concat(F.lit('{"reviewText":"'), text, F.lit('"}')).alias("raw_line")
    reviews_df = dumps.parse_valid_reviews(spark.range(1).select(line))
    assert_rows_equal(reviews_df.select(F.length("review_text")), [(25_000_000,)])


def test_lines_are_numbered_across_splits_and_files(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", 500)
    configure("spark.sql.files.openCostInBytes", 1)
    write_text_file(tmp_path / "b.jsonl", map(str, range(701, 1001)))
    write_text_file(tmp_path / "a.jsonl", map(str, range(1, 701)))
    path_by_line = {
        n: f"file:{tmp_path}/{'a' if n <= 700 else 'b'}.jsonl" for n in range(1, 1001)
    }
    with numbered_lines(spark, str(tmp_path)) as lines_df:
        assert_rows_equal(
            lines_df, [(n, path, str(n)) for n, path in path_by_line.items()]
        )
        assert "FileScan text" in get_physical_plan(lines_df)
