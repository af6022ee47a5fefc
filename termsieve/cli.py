"""Command-line interface: ``python -m termsieve COMMAND ...``."""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from termsieve.operators.selection import TERMS_PER_CATEGORY
from termsieve.plans import ingest, stages
from termsieve.plans.deliveries import IncrementalCounts
from termsieve.queries.catalog import get_all_queries
from termsieve.session import build_session
from termsieve.sources.lines import numbered_lines, read_lines, stream_lines
from termsieve.sources.stopword_files import read_stopwords
from termsieve.streaming.counts import RunningSelection

Options = argparse.Namespace
Command = Callable[[SparkSession, Options], None]


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand, reusing the active Spark session if there is one."""
    options = build_parser().parse_args(argv)
    options.command(
        SparkSession.getActiveSession() or build_session(options.master), options
    )


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per ``_COMMANDS`` entry, using its docstring as help."""
    parser = argparse.ArgumentParser(
        "termsieve", description="Chi-square term selection on Spark."
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit names one")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command, argument_names in _COMMANDS.items():
        help_text = command.__doc__
        name = command.__name__.lstrip("_")
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(command=command)
        for argument in argument_names:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser


def _run(spark: SparkSession, options: Options) -> None:
    """Count, score, select and write OUTPUT/report.txt."""
    stages.run_term_selection(
        spark,
        options.reviews,
        options.output,
        options.stopwords,
        k=options.top,
        resume=options.resume,
    )
    print(stages.RunFolder(options.output).report)


def _count(spark: SparkSession, options: Options) -> None:
    """Store the review counts of a dump."""
    stages.count_stage(spark, options.reviews, options.output, options.stopwords)


def _score(spark: SparkSession, options: Options) -> None:
    """Store the chi-square scores of stored counts."""
    stages.score_stage(spark, options.table, options.output)


def _select(spark: SparkSession, options: Options) -> None:
    """Store each category's best terms from stored scores."""
    stages.select_stage(spark, options.table, options.output, options.top)


def _report(spark: SparkSession, options: Options) -> None:
    """Write a stored selection as the text file OUTPUT."""
    stages.run_report_stage(spark, options.table, options.output)


def _preview(spark: SparkSession, options: Options) -> None:
    """Print the category and terms of the first reviews of a dump."""
    stopwords = read_stopwords(spark, options.stopwords)
    reviews = ingest.preview_files(spark, options.reviews, stopwords, options.limit)
    for row_no, (category, terms) in enumerate(reviews, start=1):
        print(row_no, category, " ".join(terms), sep="\t")


def _preprocess(spark: SparkSession, options: Options) -> None:
    """Store each record of a dump with its category and terms."""
    with numbered_lines(spark, options.reviews) as lines:
        ingest.preprocess_lines(
            lines, read_stopwords(spark, options.stopwords), options.output
        )


def _load(spark: SparkSession, options: Options) -> None:
    """Store the valid lines of a dump as a typed table."""
    ingest.load_reviews(spark, options.reviews, options.output)


def _audit(spark: SparkSession, options: Options) -> None:
    """Print the lines per file and verdict, and store the rejected ones."""
    with numbered_lines(spark, options.reviews) as lines:
        summary = ingest.audit_lines(lines, options.output)
    _print_rows(summary.orderBy("file_name", "verdict"))


def _sample(spark: SparkSession, options: Options) -> None:
    """Write a development set that keeps the category mix of a dump."""
    with numbered_lines(spark, options.reviews) as lines:
        ingest.draw_development_set(lines, options.output, options.share, options.seed)


def _merge(spark: SparkSession, options: Options) -> None:
    """Add the files that were not merged before to OUTPUT/counts."""
    lines = read_lines(spark, options.reviews)
    stopwords = read_stopwords(spark, options.stopwords)
    print(
        IncrementalCounts(spark, options.output).merge(lines, stopwords),
        "new files merged",
    )


def _watch(spark: SparkSession, options: Options) -> None:
    """Keep OUTPUT/selection current as files arrive in the folder REVIEWS."""
    stopwords = read_stopwords(spark, options.stopwords)
    job = RunningSelection(spark, options.output, stopwords, options.top)
    trigger = (
        {"processingTime": options.every} if options.every else {"availableNow": True}
    )
    job.start(stream_lines(spark, options.reviews), **trigger).awaitTermination()


def _query(spark: SparkSession, options: Options) -> None:
    """Run a ready-made query on a folder of tables."""
    result = get_all_queries()[options.name](spark, options.data_dir)
    if options.save:
        result.write.parquet(options.save)
    else:
        result.show()


def _print_rows(df: DataFrame) -> None:
    print(*df.columns, sep="\t")
    for row in df.toLocalIterator():
        print(*row, sep="\t")


def _whole_number(text: str) -> int:
    if not text.isdecimal():
        raise argparse.ArgumentTypeError(f"expected 0 or more, not {text}")
    return int(text)


_ARGUMENTS = {
    "reviews": {"help": "file, folder or glob of JSON-lines reviews"},
    "table": {
        "help": "output of the stage before, or Parquet files with the same columns"
    },
    "output": {"help": "where the result goes"},
    "name": {
        "choices": sorted(get_all_queries()),
        "metavar": "name",
        "help": "one of %(choices)s",
    },
    "data_dir": {"help": "folder with reviews.parquet and the other tables"},
    "--stopwords": {"help": "text file with one stopword per line (default: none)"},
    "--top": {
        "type": _whole_number,
        "default": TERMS_PER_CATEGORY,
        "help": "terms per category (default: %(default)s)",
    },
    "--resume": {
        "action": "store_true",
        "help": "keep the stages that the last run finished",
    },
    "--limit": {
        "type": _whole_number,
        "default": ingest.PREVIEW_SIZE,
        "help": "reviews to show (default: %(default)s)",
    },
    "--share": {
        "type": Fraction,
        "default": ingest.DEVELOPMENT_SHARE,
        "help": "part of each category to draw (default: %(default)s)",
    },
    "--seed": {"type": int, "default": 0, "help": "another seed gives another draw"},
    "--every": {
        "help": "interval, such as '5 minutes' (default: catch up once, then stop)"
    },
    "--save": {
        "help": "new folder for the whole result as Parquet (default: show the first rows)"
    },
}

_COMMANDS: dict[Command, list[str]] = {
    _run: ["reviews", "output", "--stopwords", "--top", "--resume"],
    _count: ["reviews", "output", "--stopwords"],
    _score: ["table", "output"],
    _select: ["table", "output", "--top"],
    _report: ["table", "output"],
    _preview: ["reviews", "--stopwords", "--limit"],
    _preprocess: ["reviews", "output", "--stopwords"],
    _load: ["reviews", "output"],
    _audit: ["reviews", "output"],
    _sample: ["reviews", "output", "--share", "--seed"],
    _merge: ["reviews", "output", "--stopwords"],
    _watch: ["reviews", "output", "--stopwords", "--top", "--every"],
    _query: ["name", "data_dir", "--save"],
}
