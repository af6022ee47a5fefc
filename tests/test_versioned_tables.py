"""Tests for versioned tables: time travel, upserts, uncommitted writes, compaction and cleanup."""

from unittest.mock import patch

import pytest
from pyspark.errors import AnalysisException

from termsieve.operators.count_table import COUNT_SCHEMA
from termsieve.session import checkpoint
from termsieve.sources import versioned
from termsieve.sources.filesystem import FileSystem, temporary_folder
from termsieve.sources.versioned import CountTable, KeyedTable, VersionedTable
from tests.builders import make_df, write_text_file
from tests.comparison import assert_rows_equal, get_physical_plan
from tests.failures import Stopped, stop_before_finishing

SCHEMA = "key string, value int"


@pytest.fixture
def path(tmp_path) -> str:
    return str(tmp_path / "table")


def test_reads_latest_and_historical_versions(spark, path):
    table = VersionedTable(spark, path, SCHEMA)
    assert table.version() is None
    assert_rows_equal(table.read(), [])
    table.append(make_df(spark, [("a", 0)], SCHEMA))
    table.replace(make_df(spark, [("b", 1)], SCHEMA))
    table.append(make_df(spark, [("b", 1)], SCHEMA))
    assert table.version() == 2
    assert_rows_equal(table.read(), [("b", 1), ("b", 1)])
    assert_rows_equal(table.read(0), [("a", 0)])


def test_rewriting_version_supersedes_previous_attempt(spark, path):
    table = VersionedTable(spark, path, SCHEMA)
    for version, key in [(1, "kept"), (2, "first try"), (2, "second try")]:
        table.append(make_df(spark, [(key, version)], SCHEMA), version)
    assert_rows_equal(table.read(), [("kept", 1), ("second try", 2)])


def test_uncommitted_write_is_not_visible(spark, path):
    table = VersionedTable(spark, path, SCHEMA)
    with stop_before_finishing("table"), pytest.raises(Stopped):
        table.replace(make_df(spark, [("lost", 0)], SCHEMA))
    assert_rows_equal(table.read(), [])
    with pytest.raises(FileNotFoundError, match="unfinished"):
        table.read_as_input()


def test_read_as_input_accepts_plain_parquet_and_rejects_missing_path(spark, path):
    table = VersionedTable(spark, path, SCHEMA)
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        table.read_as_input()
    make_df(spark, [(True, "a", 1)], f"extra boolean, {SCHEMA}").write.parquet(path)
    assert_rows_equal(table.read_as_input(), [("a", 1)])


def test_read_as_input_rejects_schema_mismatch(spark, path):
    VersionedTable(spark, path, SCHEMA).replace(make_df(spark, [("a", 1)], SCHEMA))
    with pytest.raises(ValueError, match="lacks the columns kind, category, term, n"):
        CountTable(spark, path).read_as_input()


def test_count_table_sums_appended_counts(spark, path):
    table = CountTable(spark, path)
    for n in (2, 3):
        table.append(
            make_df(spark, [("N", None, None, n), ("C", str(n), None, n)], COUNT_SCHEMA)
        )
    expected = [("N", None, None, 5), ("C", "2", None, 2), ("C", "3", None, 3)]
    assert_rows_equal(table.read(), expected)
    table.tidy(history=1)
    assert_rows_equal(table.read_as_input(), expected)


def test_compaction_preserves_data_and_removes_only_owned_directories(
    spark, path, tmp_path
):
    previous_run_table = KeyedTable(spark, path, SCHEMA, ["key"])
    previous_run_table.replace(make_df(spark, [("base", 0), ("hot", 0)], SCHEMA))
    previous_run_table.append(make_df(spark, [("hot", 1), ("1", 1)], SCHEMA))
    previous_run_dirs = set((tmp_path / "table").iterdir())

    table = KeyedTable(spark, path, SCHEMA, ["key"])
    for version in range(2, 10):
        table.append(
            make_df(spark, [("hot", version), (str(version), version)], SCHEMA)
        )
        table.tidy(history=2)

    for version in (7, 8, 9):
        inserted_rows = [(str(n), n) for n in range(1, version + 1)]
        assert_rows_equal(
            table.read(version), [("base", 0), ("hot", version), *inserted_rows]
        )
    current_dirs = set((tmp_path / "table").iterdir())
    assert (
        previous_run_dirs < current_dirs and len(current_dirs - previous_run_dirs) <= 5
    )


def test_lookup_filters_every_layer_before_shuffle(spark, path):
    table = KeyedTable(spark, path, SCHEMA, ["key"])
    table.replace(make_df(spark, [("a", 0), ("b", 0), ("c", 0)], SCHEMA))
    for version in (1, 2):
        table.append(make_df(spark, [("a", version), ("c", version)], SCHEMA))
    matched_df = table.look_up(
        checkpoint(make_df(spark, "abx", "key string")), version=1
    )
    pre_shuffle_plan = get_physical_plan(matched_df).rpartition(
        "Exchange hashpartitioning"
    )[2]
    assert "LeftSemi" in pre_shuffle_plan and pre_shuffle_plan.count("FileScan") == 2
    assert_rows_equal(matched_df, [("a", 1), ("b", 0)])


def test_deltas_without_base_snapshot_are_not_scanned_eagerly(spark, path):
    table = KeyedTable(spark, path, SCHEMA, ["key"])
    table.append(make_df(spark, [("a", 0), ("b", 0)], SCHEMA))
    table.append(make_df(spark, [("a", 1)], SCHEMA))
    with patch.object(
        versioned, "SideTable", wraps=versioned.SideTable
    ) as side_table_spy:
        assert_rows_equal(table.read(), [("a", 1), ("b", 0)])
    side_table_spy.assert_not_called()


def test_many_upserts_compact_into_new_base_snapshot(spark, path, tmp_path):
    table = KeyedTable(spark, path, SCHEMA, ["key"])
    expected = {"base": 0}
    table.replace(make_df(spark, expected.items(), SCHEMA))
    for version in range(1, 41):
        expected[str(version % 7)] = version
        table.append(spark.sql(f"SELECT '{version % 7}' AS key, {version} AS value"))
        table.tidy()
    assert_rows_equal(table.read(), expected.items())
    assert (tmp_path / "table" / "v00000040.001-full").exists()


def test_appends_are_compacted_without_rewriting_large_base_snapshot(
    spark, path, monkeypatch
):
    table = VersionedTable(spark, path, SCHEMA)
    table.replace(spark.range(5000).selectExpr("md5(string(id)) AS key", "0 AS value"))
    exists_calls = []
    original_exists = FileSystem.exists
    monkeypatch.setattr(
        FileSystem,
        "exists",
        lambda *args: exists_calls.append(version) or original_exists(*args),
    )
    for version in range(1, 31):
        table.append(spark.sql(f"SELECT 'new' AS key, {version} AS value"))
        table.tidy(history=3)
    assert max(map(exists_calls.count, range(22, 31))) <= 2 * max(
        map(exists_calls.count, range(1, 10))
    )

    scanned_dirs = {file.split("/")[-2] for file in table.read().inputFiles()}
    assert scanned_dirs == {
        "v00000000.000-full",
        "v00000027.001-folded27",
        "v00000030.001-folded3",
    }
    table.append(make_df(spark, [("new", 30)], SCHEMA), version=30)
    assert_rows_equal(
        table.read().where("value > 0"), [("new", n) for n in range(1, 31)]
    )


def test_failed_concatenation_leaves_existing_file_intact(spark, tmp_path):
    part_file = write_text_file(tmp_path / "parts" / "first", ["new"])
    report_path = tmp_path / "out" / "report.txt"
    with pytest.raises(Exception, match="missing"):
        FileSystem(spark).concatenate(
            [part_file, f"{tmp_path}/missing"], write_text_file(report_path, ["old"])
        )
    assert report_path.read_text() == "old\n" and list(
        report_path.parent.iterdir()
    ) == [report_path]
    FileSystem(spark).concatenate([part_file, part_file], str(report_path))
    assert report_path.read_text() == "new\nnew\n"


def test_preexisting_directory_cannot_be_removed(spark, tmp_path):
    fs = FileSystem(spark)
    with pytest.raises(FileExistsError):
        fs.reserve(str(tmp_path))
    with pytest.raises(PermissionError):
        fs.remove_own_folder(str(tmp_path))
    assert tmp_path.exists()


def test_temporary_folder_is_removed_on_context_exit(spark):
    fs = FileSystem(spark)
    with temporary_folder(spark, "test") as temp_dir:
        fs.touch(f"{temp_dir}/note")
        assert fs.names_in(temp_dir) == ["note"]
    assert not fs.exists(temp_dir)
