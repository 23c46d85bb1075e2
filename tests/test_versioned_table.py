from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from gearhum.operators import table_changes
from gearhum.operators.versions import diff_versions, read_versions, find_version_before
from gearhum.session import run_concurrently
from gearhum.storage.compaction import compact, compact_if_needed, file_report
from gearhum.storage.versioned import (
    Change,
    ConcurrentChangeError,
    SchemaMismatchError,
    StreamBatch,
    VersionedTable,
)
from tests.building import NAN, make_df
from tests.comparing import assert_same_rows, to_sorted_rows

SCHEMA = "key int, value string"
ROWS = [(1, "a"), (1, "a"), (2, "b"), (None, "c"), (3, None)]


@pytest.fixture
def table(spark, folder):
    """Return a table with ROWS in two files and two versions; the first file holds only key 1."""
    table = VersionedTable(folder / "table")
    table.append(make_df(spark, SCHEMA, ROWS[:2]).coalesce(1))
    table.append(make_df(spark, SCHEMA, ROWS[2:]).coalesce(1))
    return table


def counts(version):
    return (
        version.rows_inserted,
        version.rows_deleted,
        version.rows_updated,
        version.row_count,
    )


def test_delete_keeps_rows_where_condition_is_null(table):
    assert counts(table_changes.delete(table, "key < 3")) == (0, 3, 0, 2)
    assert_same_rows(table.read(), [(None, "c"), (3, None)])
    assert_same_rows(table.read(find_version_before(table, "DELETE")), ROWS)
    assert counts(table_changes.delete(table, "key < 3")) == (0, 0, 0, 2)


def test_update_and_delete_without_condition_affect_all_rows(table):
    table_changes.update(table, {"value": "x"})
    assert to_sorted_rows(table.read().select("value")) == [("x",)] * 5
    table_changes.delete(table)
    assert table.read().isEmpty() and table.read().columns == ["key", "value"]
    assert counts(table_changes.delete(table)) == (0, 0, 0, 0)


def test_update_uses_original_values_and_rewrites_only_affected_files(table):
    table_changes.update(table, {"key": 9, "value": F.col("key")}, "key = 2")
    assert_same_rows(table.read(), [*ROWS[:2], (9, "2"), *ROWS[3:]])
    assert set(to_sorted_rows(table.files())) & set(to_sorted_rows(table.files(1))) == {
        *to_sorted_rows(table.files(0))
    }
    with pytest.raises(SchemaMismatchError):
        table_changes.update(table, {"other": 1})


@pytest.mark.usefixtures("as_if_large")
def test_insert_missing_treats_null_keys_as_new_and_keeps_duplicates(spark, table):
    new_rows = [(None, "c"), (4, "d"), (4, "d")]
    source_df = make_df(spark, SCHEMA, [(1, "other"), *new_rows])
    assert counts(table_changes.insert_missing(table, source_df, ["key"])) == (
        3,
        0,
        0,
        8,
    )
    assert_same_rows(table.read(), ROWS + new_rows)


def test_merge_rejects_duplicate_source_keys(spark, table):
    changes_df = make_df(spark, SCHEMA, [(1, "x"), (1, "y")])
    with pytest.raises(ValueError, match="more than one change"):
        table_changes.merge(table, changes_df, ["key"], update_columns=["value"])
    assert table.version().version_no == 1


def test_restore_creates_new_version_and_keeps_reverted_versions_readable(table):
    table_changes.delete(table, "key = 1")
    table.restore(1)
    assert_same_rows(table.read(), ROWS)
    assert_same_rows(table.read(2), ROWS[2:])
    history = to_sorted_rows(
        table.history().select("version_no", "committed_at", "operation")
    )
    assert [operation for *_, operation in history] == [
        "APPEND",
        "APPEND",
        "DELETE",
        "RESTORE",
    ]
    assert history == sorted(history, key=lambda entry: entry[1])


def test_failed_write_does_not_create_version(spark, table):
    failing_df = spark.range(8).selectExpr(
        "int(id) AS key", "IF(id = 7, raise_error('no'), '') value"
    )
    with pytest.raises(PySparkException):
        table.append(failing_df)
    assert table.history().count() == 2
    assert_same_rows(table.read(), ROWS)


def test_missing_table_or_version_raises_lookup_error(folder, table):
    for read in (VersionedTable(folder / "none").read, lambda: table.read(7)):
        with pytest.raises(LookupError):
            read()
    with pytest.raises(LookupError):
        find_version_before(table, "DELETE")


def test_stream_batch_append_is_idempotent(spark, table):
    for _ in range(2):
        VersionedTable(table.folder).append(
            make_df(spark, SCHEMA, [(5, "e")]), StreamBatch("s", 0)
        )
    assert table.read().count() == 6


def test_concurrent_appends_all_commit(spark, table):
    def append(key):
        VersionedTable(table.folder).append(make_df(spark, SCHEMA, [(key, "new")]))

    run_concurrently(spark, append, range(6))
    assert table.version().version_no == 7
    assert table.read().count() == table.version().row_count == 11


def test_commit_allows_concurrent_append_but_rejects_conflicting_change(spark, table):
    base_version = table.version()
    delete_change = Change(
        "DELETE", replaced_parts=table.version(0).parts, rows_deleted=2
    )
    table.append(make_df(spark, SCHEMA, [(5, "e")]))
    table.commit(base_version, delete_change)
    assert_same_rows(table.read(), [*ROWS[2:], (5, "e")])
    with pytest.raises(ConcurrentChangeError):
        table.commit(base_version, delete_change)


@pytest.mark.parametrize("max_small_files", [1, 100])
def test_delete_succeeds_despite_concurrent_appends_and_compactions(
    spark, table, monkeypatch, max_small_files
):
    def commit_after_concurrent_writes(base, change):
        concurrent_writer = VersionedTable(table.folder)
        for key in (5, 6):
            concurrent_writer.append(make_df(spark, SCHEMA, [(key, "new")]))
            compact_if_needed(concurrent_writer, max_small_files)
        return VersionedTable.commit(table, base, change)

    monkeypatch.setattr(table, "commit", commit_after_concurrent_writes)
    assert counts(table_changes.delete(table, "key = 1")) == (0, 2, 0, 5)
    assert_same_rows(table.read(), [*ROWS[2:], (5, "new"), (6, "new")])


def test_append_succeeds_despite_concurrent_schema_evolution(spark, table):
    base_version = table.version()
    table.append(make_df(spark, "key int, extra int", [(5, 1)]), add_columns=True)
    table.commit(
        base_version, Change("APPEND", inserted=make_df(spark, SCHEMA, [(6, "f")]))
    )
    assert to_sorted_rows(table.read().filter("key > 4")) == [
        (5, None, 1),
        (6, "f", None),
    ]


def test_compaction_aborts_when_its_parts_change_concurrently(table, monkeypatch):
    def commit_after_concurrent_delete(base, change):
        table_changes.delete(VersionedTable(table.folder), "key = 1")
        return VersionedTable.commit(table, base, change)

    monkeypatch.setattr(table, "commit", commit_after_concurrent_delete)
    compact_if_needed(table, max_small_files=1)
    assert table.version().operation == "DELETE"
    assert_same_rows(table.read(), ROWS[2:])


def test_metadata_and_view_omit_file_names_and_append_skips_file_listing(spark, table):
    named_table = VersionedTable(table.folder, "default.unlisted")
    named_table.append(
        spark.range(0, 300, 1, 150).selectExpr("int(id) AS key", "'x' AS value")
    )
    version = table_changes.delete(named_table, "key = 7")
    assert len(version.parts) < version.file_count and "part-" not in repr(version)
    assert "part-" not in spark.sql("SHOW CREATE TABLE default.unlisted").first()[0]

    metrics = spark._jvm.org.apache.spark.metrics.source.HiveCatalogMetrics
    files_discovered_before = metrics.METRIC_FILES_DISCOVERED().getCount()
    named_table.append(make_df(spark, SCHEMA, [(5, "e")]))
    assert metrics.METRIC_FILES_DISCOVERED().getCount() == files_discovered_before
    assert spark.table("default.unlisted").count() == 305


def test_read_versions_scans_shared_parts_once(table):
    table_changes.delete(table, "key = 2")
    versions_df = read_versions(table)
    assert to_sorted_rows(versions_df.groupBy("version_no").count()) == [
        (0, 2),
        (1, 5),
        (2, 4),
    ]
    assert versions_df._jdf.queryExecution().optimizedPlan().collectLeaves().size() == 3
    assert (
        to_sorted_rows(read_versions(table, [0]).select("key", "version_no"))
        == [(1, 0)] * 2
    )


def test_schema_evolution_is_opt_in_and_updates_view(spark, table):
    named_table = VersionedTable(table.folder, "default.widened")
    extra_column_df = make_df(spark, "extra double, key int", [(0.5, 7)])
    with pytest.raises(SchemaMismatchError):
        named_table.append(extra_column_df)
    with pytest.raises(SchemaMismatchError):
        named_table.append(make_df(spark, "key string", [("7",)]), add_columns=True)

    named_table.append(extra_column_df, add_columns=True)
    assert set(to_sorted_rows(named_table.files())) > set(
        to_sorted_rows(named_table.files(1))
    )
    table_changes.delete(named_table, "key = 1")
    expected = [*((*row, None) for row in ROWS[2:]), (7, None, 0.5)]
    assert_same_rows(spark.sql("SELECT * FROM default.widened"), expected)
    assert named_table.read(1).columns == ["key", "value"]


def test_diff_counts_duplicates_and_compares_nan_as_equal(spark, folder):
    table = VersionedTable(folder)
    schema = "key int, value double"
    table.overwrite(make_df(spark, schema, [(1, NAN), (2, 2.0), (3, 3.0), (None, 4.0)]))
    table.overwrite(
        make_df(spark, schema, [(1, NAN), (2, None), (5, 5.0), *[(None, 4.0)] * 2])
    )
    assert_same_rows(
        diff_versions(table, 0, 1, ["key"]),
        [
            (2, 2.0, 1, 0, "update"),
            (2, None, 0, 1, "update"),
            (3, 3.0, 1, 0, "delete"),
            (5, 5.0, 0, 1, "insert"),
            (None, 4.0, 1, 2, "update"),
        ],
    )
    assert diff_versions(table, 1, 1, ["key"]).isEmpty()


def test_compaction_merges_files_and_preserves_rows(table):
    assert compact(table) == (2, 1)
    assert compact(table) == (1, 1)
    assert_same_rows(table.read(), ROWS)
    assert to_sorted_rows(file_report(table).select("row_count", "is_small")) == [
        (5, True)
    ]


def test_compaction_runs_only_above_small_file_threshold(table):
    compact_if_needed(table, max_small_files=2)
    assert table.version().file_count == 2
    compact_if_needed(table, max_small_files=1)
    assert table.version().file_count == 1


@pytest.mark.parametrize("sort_by", [(), ("key",)])
def test_compaction_uses_target_file_size_and_splits_skewed_key(spark, folder, sort_by):
    table = VersionedTable(folder, sort_by=sort_by)
    skewed_df = spark.range(0, 48_000, numPartitions=24).selectExpr(
        "IF(id % 4 = 0, id, 1) AS key", "sha(string(id)) AS value"
    )
    table.append(skewed_df)
    total_bytes = sum(size for _, size in table.files().collect())
    assert compact(table, target_bytes=total_bytes // 4 + 1) == (24, 4)
    assert file_report(table).agg(F.max("row_count")).first()[0] < 24_000
    assert (
        table.read().count() == 48_000 and table.read().exceptAll(skewed_df).isEmpty()
    )


def test_commits_never_delete_files(table, tmp_path: Path):
    paths_before = set(tmp_path.rglob("*"))
    compact(table)
    table_changes.delete(table)
    table.create(SCHEMA)
    assert paths_before < set(tmp_path.rglob("*"))
