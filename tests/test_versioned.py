"""Tests for versioned tables with atomic commits."""

import shutil
from operator import methodcaller
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from cupel.sources.readers import ParquetSource
from cupel.sources.versioned import PartitionSpec, Step, VersionedTable
from tests.support import assert_rows_equal, inject_first_attempt_failure, create_df

BY_PARITY = PartitionSpec("if(id % 2 = 0, 'even', 'odd')")


def test_reading_uninitialized_table_raises(table):
    assert not table.snapshot().exists
    with pytest.raises(FileNotFoundError, match="no table has been loaded"):
        table.read()


def test_earlier_versions_stay_readable(spark, table):
    table.replace(spark.range(2))
    table.snapshot().publish(spark.range(2, 3))
    table.replace(spark.range(7, 8))
    assert_rows_equal(table.read(1), [(0,), (1,)])
    assert_rows_equal(table.read(2), [(0,), (1,), (2,)])
    assert_rows_equal(table.read(), [(7,)])


def test_failed_write_leaves_table_unchanged(spark, table):
    table.replace(spark.range(2))
    failing_df = spark.range(100, numPartitions=4).selectExpr(
        "if(id < 99, id, raise_error('no')) id"
    )
    with pytest.raises(PySparkException):
        table.replace(failing_df)
    assert table.snapshot().version == 1
    assert_rows_equal(table.read(), [(0,), (1,)])


def test_task_retries_do_not_duplicate_or_double_count_rows(spark, table):
    df = inject_first_attempt_failure(spark.range(100, numPartitions=4))
    snapshot = table.replace(df, counters={"total": F.sum("id")})
    assert snapshot.figures == {"rows_written": 100, "total": 4950}
    assert_rows_equal(table.read(), spark.range(100))


def test_second_commit_from_same_base_version_is_rejected(spark, table):
    base_snapshot = table.replace(spark.range(1))
    base_snapshot.publish(spark.range(1, 2))
    with pytest.raises(FileExistsError):
        base_snapshot.publish(spark.range(2, 3))
    assert_rows_equal(table.read(), [(0,), (1,)])


def test_single_partition_can_be_read_and_overwritten(spark, table):
    first_snapshot = table.replace(spark.range(4), layout=BY_PARITY)
    odd_dirs = first_snapshot.holding(BY_PARITY, ["odd"])
    assert_rows_equal(first_snapshot.read(odd_dirs), [(1,), (3,)])
    second_snapshot = first_snapshot.publish(
        spark.range(9, 10), replacing=odd_dirs, layout=BY_PARITY
    )
    assert_rows_equal(second_snapshot.read(), [(0,), (2,), (9,)])
    assert second_snapshot.holding(BY_PARITY, ["even"]) == first_snapshot.holding(
        BY_PARITY, ["even"]
    )


def test_offsets_are_tracked_per_writer(spark, table):
    table.replace(spark.range(1), step=Step("a", (3, 5)))
    table.replace(spark.range(1), step=Step("b", (0,)))
    offsets = [
        Step("a", (2, 9)),
        Step("a", (3, 5)),
        Step("a", (3, 6)),
        Step("b", (1,)),
        Step("c"),
    ]
    assert [table.snapshot().has_applied(offset) for offset in offsets] == [
        True,
        True,
        False,
        False,
        False,
    ]


def test_schema_evolution_allows_new_columns_but_rejects_type_changes(spark, table):
    table.replace(create_df(spark, "id int", (1,)))
    table.snapshot().publish(create_df(spark, "city string, id int", ("Ava", 2)))
    assert_rows_equal(table.read(), [(1, None), (2, "Ava")])
    with pytest.raises(TypeError, match="id is stored as int, not as string"):
        table.snapshot().publish(create_df(spark, "id string", ("3",)))


def test_annotation_columns_are_scoped_to_their_commit(spark, table):
    for row_id in (1, 2):
        df = create_df(spark, "id int, effect string", (row_id, "inserted"))
        table.snapshot().publish(df, notes=["effect"])
    assert table.read().columns == ["id"]
    assert_rows_equal(table.snapshot().read_with_notes(), [(1, None), (2, "inserted")])


def test_initializing_from_existing_files_does_not_modify_them(spark, table, tmp_path):
    source = ParquetSource(spark, str(tmp_path / "given"), "id bigint")
    spark.range(3).write.parquet(source.path)
    assert_rows_equal(table.start_from(source).read(), source.read())
    table.replace(spark.range(1))
    assert_rows_equal(table.start_from(source).read(), [(0,)])
    assert source.read().count() == 3
    assert table.unused_folders(keep=1) == []


def test_deleting_unused_directories_preserves_retained_versions(spark, table):
    table.replace(spark.range(4), layout=BY_PARITY)
    for row_id in (5, 7):
        snapshot = table.snapshot()
        odd_dirs = snapshot.holding(BY_PARITY, ["odd"])
        snapshot.publish(
            spark.range(row_id, row_id + 1), replacing=odd_dirs, layout=BY_PARITY
        )
    in_progress_dir = Path(urlparse(table.new_data_folder(4)).path, "part_label=odd")
    in_progress_dir.mkdir(parents=True)

    (unused_dir,) = table.unused_folders(keep=2)
    shutil.rmtree(urlparse(unused_dir).path)
    assert_rows_equal(table.read(2), [(0,), (2,), (5,)])
    assert_rows_equal(table.read(3), [(0,), (2,), (7,)])
    assert in_progress_dir.exists()


def test_paths_and_partition_values_support_special_characters(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "my tables" / "t"))
    by_city = PartitionSpec("city")
    table.replace(
        create_df(spark, "city string", ("New Ava: 100%",), ("a/b",)), layout=by_city
    )
    snapshot = table.snapshot()
    assert_rows_equal(
        snapshot.read(snapshot.holding(by_city, ["New Ava: 100%"])),
        [("New Ava: 100%",)],
    )
    assert table.unused_folders(keep=1) == []


def test_file_level_rewrites_drop_fully_replaced_directory_from_snapshot(
    spark, tmp_path
):
    table = VersionedTable(spark, str(tmp_path / "my tables 100%"))
    snapshot = table.replace(
        spark.range(4, numPartitions=2), layout=PartitionSpec("'a: 1%'")
    )
    for deleted_id, remaining_ids, expected_dir_count in [
        (0, [1, 2, 3], 2),
        (3, [1, 2], 2),
    ]:
        files = snapshot.files_holding(
            snapshot.folders, methodcaller("where", f"id = {deleted_id}")
        )
        snapshot = snapshot.publish(
            snapshot.read(files).where(col("id") != deleted_id), replacing=files
        )
        assert_rows_equal(table.read(), zip(remaining_ids))
        assert (len(snapshot.folders), table.snapshot().known_rows) == (
            expected_dir_count,
            len(remaining_ids),
        )


def test_copied_table_reads_its_own_files(spark, table, tmp_path):
    table.replace(spark.range(3))
    shutil.copytree(tmp_path / "table", tmp_path / "copy")
    copied_df = VersionedTable(spark, str(tmp_path / "copy")).read()
    assert_rows_equal(copied_df, table.read())
    assert all("/copy/" in path for path in copied_df.inputFiles())
