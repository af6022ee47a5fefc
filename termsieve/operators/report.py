"""Build the lines of the text report from a selection, which has at most k terms per category."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termsieve.functions.formatting import format_score
from termsieve.functions.text import join_words
from termsieve.operators.ranking import with_global_row_number


def build_category_lines(selection: DataFrame) -> DataFrame:
    """Build one ``report_line`` per ``category``: ``<category> term:score term:score ...``.

    ``terms`` holds the line's terms without scores, and ``best_chi2`` its highest score.
    """
    entry = F.concat("term", F.lit(":"), format_score(F.col("chi2")))
    ranked_entries = F.sort_array(F.collect_list(F.struct("rank", "term", "entry")))
    return (
        selection.withColumn("entry", entry)
        .groupBy("category")
        .agg(ranked_entries.alias("entries"), F.max("chi2").alias("best_chi2"))
        .select(
            "category",
            join_words("entries.term").alias("terms"),
            "best_chi2",
            F.concat("category", F.lit(" "), join_words("entries.entry")).alias(
                "report_line"
            ),
        )
    )


def dictionary_line(selection: DataFrame) -> DataFrame:
    """One row whose ``report_line`` lists the selected terms in code-point order, even if none."""
    return selection.agg(
        join_words(F.sort_array(F.collect_set("term"))).alias("report_line")
    )


def build_report_lines(selection: DataFrame) -> DataFrame:
    """The category lines in code-point order, then the dictionary line, with ``line_no`` from 1."""
    footer = dictionary_line(selection).withColumn("terms", F.col("report_line"))
    lines = build_category_lines(selection).unionByName(
        footer, allowMissingColumns=True
    )
    numbered = with_global_row_number(
        lines, [F.asc_nulls_last("category")], "line_no", start=1
    )
    return numbered.select(F.col("line_no").cast("int"), *lines.columns)
