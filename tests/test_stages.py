"""End-to-end tests for running and resuming the staged pipeline, from input files to report."""

import json
from pathlib import Path

import pytest

from termsieve.plans import stages
from termsieve.sources.versioned import FINISHED_MARKER
from tests.builders import write_text_file
from tests.comparison import assert_rows_equal
from tests.failures import Stopped, stop_before_finishing

REVIEWS = [
    ("Books", "Great plot, great characters!"),
    ("Books", "The plot was boring."),
    ("Electronics", "Great battery; 10/10 screen"),
    ("Electronics", "Battery died in 2 days"),
    ("Toys", "great FUN for kids"),
    ("Toys", ""),
]

EXPECTED_REPORT = """\
Books plot:6.0 boring:2.4 characters:2.4 great:0.0
Electronics battery:6.0 days:2.4 died:2.4 screen:2.4 great:0.0
Toys kids:2.4 great:0.0
battery boring characters days died great kids plot screen
"""


def write_reviews_jsonl(directory: Path, reviews: list[tuple]) -> str:
    lines = (
        json.dumps({"category": category, "reviewText": text})
        for category, text in reviews
    )
    return write_text_file(directory / "reviews.jsonl", lines)


@pytest.fixture
def run(spark, tmp_path):
    """Provide a function that runs the full job on the current input file and returns the report text."""
    reviews_path = write_reviews_jsonl(tmp_path, REVIEWS)
    stopwords_path = write_text_file(
        tmp_path / "stopwords.txt", ["the", "was", "in", "for", "fun"]
    )

    def run_job(**options) -> str:
        report_df = stages.run_term_selection(
            spark, reviews_path, f"{tmp_path}/out", stopwords_path, **options
        )
        report_text = (tmp_path / "out" / "report.txt").read_bytes().decode()
        assert report_text == "".join(
            f"{row.report_line}\n" for row in sorted(report_df.collect())
        )
        return report_text

    return run_job


def list_committed_writes(directory: Path) -> set[Path]:
    return {marker.parent for marker in directory.rglob(FINISHED_MARKER)}


def test_report_matches_worked_example(run, either_path):
    assert run() == EXPECTED_REPORT


@pytest.mark.parametrize(
    ("reviews", "report"),
    [
        pytest.param([], "\n", id="no reviews"),
        pytest.param([("X", "aa"), ("X", "bb")], "\n", id="one category"),
        pytest.param(
            [("X", "aa"), ("Y", "")], "X aa:2.0\naa\n", id="category without terms"
        ),
        pytest.param(
            [("X", "all rare"), ("X", "all"), ("X", "all")] + [("Y", "all rare")] * 3,
            "X rare:3.0\nY rare:3.0\nrare\n",
            id="universal term and rarity",
        ),
        pytest.param(
            [("X", "aa"), ("Y", "bb")] * 5500,
            "X aa:11000.0\nY bb:11000.0\naa bb\n",
            id="numerator beyond 64 bits",
        ),
        pytest.param(
            [("😀", "😀😀"), ("Ａ", "ａａ"), ("", "éé"), ('q"\\:', "zz")],
            ' éé:4.0\nq"\\: zz:4.0\nＡ ａａ:4.0\n😀 😀😀:4.0\nzz éé ａａ 😀😀\n',
            id="odd names in code-point order",
        ),
    ],
)
def test_edge_cases(run, tmp_path, reviews, report):
    write_reviews_jsonl(tmp_path, reviews)
    assert run() == report


def test_tied_terms_are_truncated_to_top_75(run, tmp_path):
    terms = [f"q{first}{second}" for first in "abcdefgh" for second in "abcdefghij"]
    write_reviews_jsonl(tmp_path, [("X", " ".join(reversed(terms))), ("Y", "zz")])
    assert run().splitlines()[-1].split() == [*terms[:75], "zz"]


def test_count_stage_skips_malformed_lines_and_counts_duplicates(spark, tmp_path):
    # The malformed records are synthetic.
    lines = [
        '{"category":"A","reviewText":"alpha beta"}',
        "",
        '{"category":"A","reviewText":"cut',
        '{"category":"A"} junk',
        "{}",
        '{"other":NaN}',
        '{"category":" A\\t","reviewText":null}',
        '{"category":"A","category":"B:x","reviewText":true}',
        '{"category":"A","reviewText":"alpha beta"}',
    ]
    reviews_path = write_text_file(tmp_path / "reviews.jsonl", lines)
    stopwords_path = write_text_file(tmp_path / "stopwords.txt", ["beta"])
    assert_rows_equal(
        stages.count_stage(spark, reviews_path, f"{tmp_path}/counts", stopwords_path),
        [
            ("N", None, None, 5),
            ("C", "A", None, 3),
            ("C", "B:x", None, 1),
            ("C", "Unknown", None, 1),
            ("T", None, "alpha", 2),
            ("T", None, "true", 1),
            ("TC", "A", "alpha", 2),
            ("TC", "B:x", "true", 1),
        ],
    )


def test_rerun_overwrites_report(run, tmp_path):
    run()
    write_reviews_jsonl(tmp_path, [("X", "aa"), ("Y", "")])
    assert run() == "X aa:2.0\naa\n"


@pytest.mark.parametrize("table", ["counts", "scores", "selection"])
def test_interrupted_run_resumes_from_failed_stage(run, tmp_path, table):
    with stop_before_finishing(table), pytest.raises(Stopped):
        run()
    commits_before_resume = list_committed_writes(tmp_path)
    if table != "counts":
        write_reviews_jsonl(tmp_path, [("Must", "not be read")])

    assert run(resume=True) == EXPECTED_REPORT
    commits_after_resume = list_committed_writes(tmp_path)
    assert (
        commits_before_resume < commits_after_resume and len(commits_after_resume) == 3
    )
    assert run(resume=True) == EXPECTED_REPORT
    assert list_committed_writes(tmp_path) == commits_after_resume


@pytest.mark.parametrize("table", ["counts", "scores"])
def test_resume_ignores_stale_output_from_older_run(run, tmp_path, table):
    run()
    write_reviews_jsonl(tmp_path, [("X", "aa"), ("Y", "")])
    with stop_before_finishing(table), pytest.raises(Stopped):
        run()
    assert run(resume=True) == "X aa:2.0\naa\n"


def test_resume_with_different_k_reruns_selection_without_recounting(run, tmp_path):
    run()
    write_reviews_jsonl(tmp_path, [("Must", "not be read")])
    assert run(resume=True, k=1).splitlines()[-1] == "battery kids plot"
