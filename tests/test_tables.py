"""Test atomic updates to snapshot and keyed tables."""

import shutil

import pytest

from rowloom.errors import InputError
from rowloom.limits import BUCKET_ROWS
from rowloom.sources import tables
from rowloom.sources.tables import KeyedTable, MergeRule, SnapshotTable, read_table


def make_amounts_df(spark, start, stop, value):
    return spark.range(start, stop).selectExpr("id", f"{value}D AS value")


def test_merge_scales_bucket_count_and_rewrites_only_affected_buckets(
    spark, tmp_path, configure
):
    configure(BUCKET_ROWS, 10)
    table = KeyedTable(spark, str(tmp_path), "id bigint, value double", ["id"])
    table.merge(make_amounts_df(spark, 0, 5, 1), MergeRule.ADD)
    assert len(table.parts) == 1
    table.merge(make_amounts_df(spark, 3, 60, 2), MergeRule.ADD)
    parts_before = set(table.parts.values())
    assert len(parts_before) >= 6
    configure(BUCKET_ROWS, 100)
    table.merge(make_amounts_df(spark, 0, 1, -1), MergeRule.ADD)
    assert len(parts_before - set(table.parts.values())) == 1
    expected = {1: 1, 2: 1, 3: 3, 4: 3, **dict.fromkeys(range(5, 60), 2)}
    assert dict(read_table(spark, str(tmp_path)).collect()) == expected


def test_small_merges_defer_bucket_rewrites_but_are_immediately_visible(
    spark, tmp_path, configure, monkeypatch
):
    monkeypatch.setattr(tables, "_MAX_PENDING_PARTS", 2)
    configure(BUCKET_ROWS, 50)
    num_rows = 100 * spark.sparkContext.defaultParallelism
    table = KeyedTable(spark, str(tmp_path), "id bigint, value double", ["id"])
    table.merge(make_amounts_df(spark, 0, num_rows, 1), MergeRule.ADD)
    buckets = set(table.parts.values())
    for start, stop, value in ((0, 2, -1), (1, 3, 5), (-1, 0, 7)):
        table.merge(make_amounts_df(spark, start, stop, value), MergeRule.ADD)
    assert buckets < set(table.parts.values()) and len(table.parts) == len(buckets) + 1
    assert dict(read_table(spark, str(tmp_path)).where("id < 4").collect()) == {
        -1: 7,
        1: 5,
        2: 6,
        3: 1,
    }
    table.merge(make_amounts_df(spark, 4, num_rows, -1), MergeRule.ADD)
    assert dict(table.read(table.parts).collect()) == {-1: 7, 1: 5, 2: 6, 3: 1}


def test_deleting_last_row_leaves_empty_table(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "id bigint, value double", ["id"])
    table.merge(make_amounts_df(spark, 0, 1, 1), MergeRule.ADD)
    table.merge(make_amounts_df(spark, 0, 1, -1), MergeRule.ADD)
    assert read_table(spark, str(tmp_path)).collect() == []


def test_writer_cleans_up_only_its_own_old_versions(spark, tmp_path):
    SnapshotTable(spark, str(tmp_path), "id bigint").replace(spark.range(1))
    second_writer = SnapshotTable(spark, str(tmp_path))
    for num_rows in range(2, 8):
        second_writer.replace(spark.range(num_rows))
    assert sorted(
        folder.name.split("-")[0] for folder in (tmp_path / "data").iterdir()
    ) == ["1", "5", "6", "7"]
    for folder in second_writer.unused_folders():
        shutil.rmtree(folder.removeprefix("file:"))
    assert len(list(tmp_path.glob("data/*/part=*"))) == 1
    assert read_table(spark, str(tmp_path)).count() == 7


def test_concurrent_writer_fails_on_commit_conflict(spark, tmp_path):
    first_writer, second_writer = (
        SnapshotTable(spark, str(tmp_path), "id bigint") for _ in range(2)
    )
    first_writer.replace(spark.range(1))
    with pytest.raises(FileExistsError):
        second_writer.replace(spark.range(2))
    assert read_table(spark, str(tmp_path)).count() == 1


def test_missing_table_raises_input_error(spark, tmp_path):
    with pytest.raises(InputError):
        read_table(spark, str(tmp_path))
