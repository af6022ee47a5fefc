"""Tests for streaming deduplication: decisions, state across restarts, and hash collisions."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from termsieve.llm.exact_dedup import DedupIndex
from termsieve.llm.queries import EXACT_DUPLICATES_SQL, exact_duplicates
from tests.builders import make_df
from tests.comparison import assert_matches_sql, assert_rows_equal, get_physical_plan
from tests.llm.made_up_texts import make_documents_df

SCHEMA = "doc_id bigint, text string"
DECISION_COLUMNS = ["doc_id", "keep_id", "group_size", "kept"]


def weak_digest(text):
    return F.length(text).cast("string").cast("binary")


def write_parquet(path, rows) -> None:
    path.parent.mkdir(exist_ok=True)
    pq.write_table(pa.table(list(zip(*rows)), ["doc_id", "text"]), path)


@pytest.mark.parametrize("folder", ["sample_dir", "odd_documents_dir"])
def test_decisions_match_sql_without_python_udfs(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    decisions_df = exact_duplicates(spark, data_dir)
    assert_matches_sql(decisions_df, EXACT_DUPLICATES_SQL, data_dir)
    assert "Python" not in get_physical_plan(
        decisions_df
    ) and "Arrow" not in get_physical_plan(decisions_df)


def test_state_survives_restart_and_files_are_ingested_once(spark, tmp_path):
    source_dir = str(tmp_path / "in")
    index_dir = str(tmp_path / "index")
    make_df(spark, [(5, "Same"), (1, "É"), (2, None)], SCHEMA).write.parquet(source_dir)
    DedupIndex(spark, source_dir, index_dir).catch_up()
    make_df(spark, [(3, "sAME"), (7, "é"), (9, "")], SCHEMA).write.mode(
        "append"
    ).parquet(source_dir)
    index = DedupIndex(spark, source_dir, index_dir).catch_up().catch_up()

    duplicates = [(5, 5, 2, True), (3, 5, 2, False), (2, 9, 2, False), (9, 9, 2, True)]
    assert_rows_equal(
        index.decisions().select(DECISION_COLUMNS),
        [*duplicates, (1, 1, 1, True), (7, 7, 1, True)],
    )
    for canonical in index.state().select("keeper.*").collect():
        assert (
            spark.read.parquet(canonical.file).collect()[canonical.row_no].doc_id
            == canonical.doc_id
        )


def test_hash_collisions_are_resolved_by_byte_comparison(spark, tmp_path):
    texts = ["aa", "AA", "bb", "cc", "Cc", "long"]
    make_df(spark, enumerate(texts), SCHEMA).write.parquet(f"{tmp_path}/in")
    index = DedupIndex(
        spark, f"{tmp_path}/in", f"{tmp_path}/index", weak_digest
    ).catch_up()
    keep_ids = [1, 1, 2, 4, 4, 5]
    group_sizes = [2, 2, 1, 2, 2, 1]
    expected = [(n, keep_ids[n], group_sizes[n], keep_ids[n] == n) for n in range(6)]
    assert_rows_equal(index.decisions().select(DECISION_COLUMNS), expected)


def test_interrupted_ingest_recovers_and_reads_only_files_with_hash_matches(
    spark, tmp_path, monkeypatch
):
    source_dir = tmp_path / "new files"

    def open_index() -> DedupIndex:
        return DedupIndex(spark, str(source_dir), f"{tmp_path}/index", weak_digest)

    def interrupt(*_):
        raise InterruptedError

    write_parquet(source_dir / "y.parquet", [(1, "settled"), (2, "Settled")])
    write_parquet(source_dir / "z.parquet", [(3, "aa")])
    open_index().catch_up()
    # Corrupt this file on purpose so that any attempt to reread it fails.
    (source_dir / "y.parquet").write_bytes(b"no longer Parquet")
    write_parquet(source_dir / "a.parquet", [(4, "bb"), (5, "AA"), (6, "Bb")])
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(DedupIndex, "_arrivals", interrupt)
        open_index().catch_up()

    decisions_df = (
        open_index().catch_up().decisions().select("doc_id", "keep_id", "group_size")
    )
    assert_rows_equal(
        decisions_df, [(1, 2, 2), (2, 2, 2), (3, 5, 2), (4, 6, 2), (5, 5, 2), (6, 6, 2)]
    )


def test_hot_key_is_deduplicated_to_one_row_with_all_columns(
    spark, tmp_path, nothing_is_small
):
    rows = [
        *((n % 20, "hot") for n in range(40)),
        (None, "hot"),
        (None, "other"),
        (None, "other"),
    ]
    docs_df = make_documents_df(spark, rows)
    deduped_df = (
        DedupIndex.of_table(docs_df, str(tmp_path)).catch_up().kept_rows(docs_df.schema)
    )
    assert deduped_df.columns == docs_df.columns
    assert_rows_equal(
        deduped_df.select("doc_id", "text"), [(19, "hot"), (None, "other")]
    )
