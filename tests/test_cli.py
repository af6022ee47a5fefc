"""In-process tests for the command-line interface."""

import json

import pytest

from termsieve.cli import main
from termsieve.plans.stages import get_selection_table
from tests.builders import write_text_file
from tests.comparison import assert_rows_equal

EXPECTED_REPORT = "A plot:3.0\nB cable:3.0\ncable plot\n"


@pytest.fixture
def command(spark, tmp_path, capsys):
    """Provide a CLI runner that expands ``@`` to ``tmp_path`` and returns captured stdout."""
    reviews = [("A", "The plot"), ("A", "plot twist"), ("B", "the cable")]
    lines = [
        json.dumps({"category": category, "reviewText": text})
        for category, text in reviews
    ]
    write_text_file(tmp_path / "in" / "reviews.jsonl", [*lines, "junk"])
    write_text_file(tmp_path / "stop.txt", ["the"])

    def run_cli(command_line: str) -> str:
        main([arg.replace("@", str(tmp_path)) for arg in command_line.split()])
        return capsys.readouterr().out

    return run_cli


def test_run_end_to_end(command, tmp_path):
    assert command("run @/in @/out --stopwords @/stop.txt --top 1").endswith(
        "/out/report.txt\n"
    )
    assert (tmp_path / "out" / "report.txt").read_text() == EXPECTED_REPORT


def test_run_stages_individually(command, tmp_path):
    command("count @/in @/counts --stopwords @/stop.txt")
    command("score @/counts @/scores")
    command("select @/scores @/selection --top 1")
    command("report @/selection @/report.txt")
    assert (tmp_path / "report.txt").read_text() == EXPECTED_REPORT


def test_preview(command):
    stdout = command("preview @/in --stopwords @/stop.txt --limit 2")
    assert stdout == "1\tA\tplot\n2\tA\tplot twist\n"
    with pytest.raises(SystemExit):
        command("preview @/in --limit -1")


def test_audit(command, tmp_path):
    assert command("audit @/in @/quarantine").splitlines()[1:] == [
        f"file:{tmp_path}/in/reviews.jsonl\tnot_object\t1\t4",
        f"file:{tmp_path}/in/reviews.jsonl\tvalid\t3\t1",
    ]


@pytest.mark.parametrize("name", ["load", "preprocess"])
def test_converts_dump_to_parquet(spark, command, tmp_path, name):
    command(f"{name} @/in @/out")
    assert spark.read.parquet(f"{tmp_path}/out/v*").count() == 3


def test_sample(spark, command, tmp_path):
    command("sample @/in @/out --share 1/2")
    assert spark.read.text(f"{tmp_path}/out").count() == 2


def test_merge(command):
    assert command("merge @/in @/out") == "1 new files merged\n"
    assert command("merge @/in @/out") == "0 new files merged\n"


def test_merge_distinguishes_same_basename_in_different_directories(command, tmp_path):
    write_text_file(tmp_path / "next" / "reviews.jsonl", ['{"category":"C"}'])
    assert (
        command("merge @/in @/out")
        == command("merge @/next @/out")
        == "1 new files merged\n"
    )


def test_watch(spark, command, tmp_path):
    command("watch @/in @/out --top 1")
    published_df = get_selection_table(spark, f"{tmp_path}/out/selection").read()
    assert_rows_equal(published_df, [("A", 1, "plot", 3.0), ("B", 1, "cable", 3.0)])


def test_query(command, one_category_dir):
    assert "20" in command(f"query document_count {one_category_dir}")
