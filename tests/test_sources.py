"""Test reading and writing matrices, side inputs, shape metadata and scores."""

import pytest
from pyspark.ml.linalg import Vectors

import rowloom
from rowloom.errors import InputError, OutputExistsError, ShapeError
from rowloom.sources.scores import ScoreFormat, read_score_files
from rowloom.sources.shapes import DimensionSpec, read_declared_sizes
from tests.builders import (
    A,
    S,
    to_arrow_table,
    dense,
    dense_table,
    sparse_table,
    vectors,
    write,
)


def write_files(folder, **contents):
    folder.mkdir()
    for name, content in contents.items():
        (folder / name).write_text(content)
    return str(folder)


def test_matrix_round_trips_with_requested_number_of_sorted_files(spark, tmp_path):
    rows = {row_id: [row_id, 1] for row_id in range(50, 0, -1)}
    rowloom.write_matrix(dense(spark, rows), str(tmp_path / "m"), num_files=3)
    ids_per_file = [
        [row.row_id for row in spark.read.parquet(str(file)).collect()]
        for file in (tmp_path / "m").glob("part-*")
    ]
    assert len(ids_per_file) == 3 and all(ids == sorted(ids) for ids in ids_per_file)
    assert vectors(rowloom.read_records(spark, str(tmp_path / "m"))) == sorted(
        rows.values()
    )


def test_overwrite_requires_replace_flag_and_keeps_backup(spark, tmp_path):
    path = str(tmp_path / "m")
    rowloom.write_matrix(dense(spark, A), path)
    with pytest.raises(OutputExistsError):
        rowloom.write_matrix(dense(spark, [[9]]), path)
    rowloom.write_matrix(dense(spark, [[9]]), path, replace=True)
    [backup_path] = tmp_path.glob(".m.*")
    assert vectors(rowloom.read_records(spark, path)) == [[9]]
    assert vectors(rowloom.read_records(spark, str(backup_path))) == A


def test_layout_is_inferred_from_data_files(spark, tmp_path):
    write(tmp_path / "m" / "_ignored" / "x.parquet", dense_table(A))
    write(tmp_path / "m" / "part-0.parquet", sparse_table(S))
    assert (
        rowloom.Layout.of(rowloom.read_records(spark, str(tmp_path / "m")))
        is rowloom.Layout.SPARSE
    )


def test_read_matrix_converts_external_schemas_to_dense_doubles(spark, tmp_path):
    spark.createDataFrame(
        [(3, Vectors.sparse(3, {1: 2.0}))], ["id", "features"]
    ).write.parquet(str(tmp_path / "ml"))
    (tmp_path / "rows.json").write_text('{"id": 3, "features": [0, 2, 0]}')
    for name, file_format in (("ml", "parquet"), ("rows.json", "json")):
        df = rowloom.read_matrix(
            spark, str(tmp_path / name), "id", "features", file_format
        )
        assert df.dtypes == [("row_id", "bigint"), ("vec", "array<double>")]
        assert df.collect() == [(3, [0, 2, 0])]


def test_read_weights_keeps_last_valid_record_across_part_files(spark, tmp_path):
    write(
        tmp_path / "part-1",
        dense_table([("a", [2]), ("a", [3]), ("a", [4, 4]), (None, [5])], "name"),
    )
    write(
        tmp_path / "part-0", dense_table([("b", [0]), ("b", [1]), ("a", [1])], "name")
    )
    non_part_file = write(tmp_path / "other", dense_table({"z": [9]}, "name"))
    assert sorted(rowloom.read_weights(spark, str(tmp_path), 1).rows.collect()) == [
        ("a", [3]),
        ("b", [1]),
    ]
    assert rowloom.read_weights(spark, non_part_file, 1).rows.collect() == [("z", [9])]


def test_read_weights_allows_empty_folder_but_rejects_missing_or_corrupt_input(
    spark, tmp_path
):
    assert rowloom.read_weights(spark, str(tmp_path), 1).rows.count() == 0
    with pytest.raises(InputError):
        rowloom.read_weights(spark, str(tmp_path / "missing"), 1)
    # Simulate a corrupt file.
    (tmp_path / "part-0").write_text("not a vector file")
    with pytest.raises(Exception, match="part-0"):
        rowloom.read_weights(spark, str(tmp_path), 1).rows.count()


def test_read_offset_returns_last_valid_vector_from_file_or_folder(spark, tmp_path):
    file_path = write(
        tmp_path / "part-0",
        to_arrow_table(vec_key=[1, 1, 1], vec=[[9, 9, 9], [1, 0, 2], None]),
    )
    for path in (file_path, str(tmp_path)):
        assert rowloom.read_offset(spark, path, 3).tolist() == [1, 0, 2]
    with pytest.raises(InputError):
        rowloom.read_offset(spark, file_path, 2)


def test_read_declared_sizes_merges_first_lines_and_skips_invalid_files(
    spark, tmp_path
):
    contents = {
        "a": '{"users": 1}',
        "b": ' {"users": 4}\r\n{"users": 99}',
        "c": '{"items": 3}',
        "_SUCCESS": "",
    }
    invalid_contents = {
        "d": "oops",
        "e": '{"items": 7.0}',
        "f": '{"items": true}',
        "g": '{"items": 7} x',
        "h": "[7]",
        "i": "",
    }
    sizes = read_declared_sizes(
        spark, [write_files(tmp_path / "dims", **contents, **invalid_contents)]
    )
    assert (sizes.find("users"), sizes.find("items"), sizes.find("Users")) == (
        4,
        3,
        None,
    )


def test_size_resolution_prefers_explicit_value_then_last_folder(spark, tmp_path):
    first_dir = write_files(tmp_path / "first", a='{"cols": 9, "rows": 5}')
    second_dir = write_files(tmp_path / "second", a='{"cols": 2, "height": 6}')
    sizes = read_declared_sizes(spark, [first_dir, second_dir])
    assert sizes.resolve(DimensionSpec("cols")) == 2
    assert sizes.resolve(DimensionSpec("cols", 7)) == 7
    assert sizes.resolve(DimensionSpec("rows")) == 5
    assert sizes.resolve(DimensionSpec(["rows", "height"])) == 6
    assert sizes.resolve(DimensionSpec()) is None
    with pytest.raises(ShapeError):
        sizes.resolve(DimensionSpec("depth"))


def test_score_sequence_files_are_sorted_lexicographically_and_hadoop_compatible(
    spark, tmp_path, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    scores = [
        ("2_a", 2.0),
        ("1_a", 1.5),
        ("10_a", 10.0),
        ("1_a", -1.0),
        ("3_" + "é" * 200, 0.1),
    ]
    rowloom.write_scores(
        spark.createDataFrame(scores, ["key", "score"]),
        str(tmp_path / "s"),
        ScoreFormat.SEQUENCE,
        sort=True,
    )
    files = sorted((tmp_path / "s").glob("part-*"))
    assert len(files) > 1
    assert [
        pair
        for file in files
        for pair in spark.sparkContext.sequenceFile(str(file)).collect()
    ] == sorted(scores)
    assert read_score_files(spark, str(tmp_path / "s")).collect() == sorted(scores)


def test_write_scores_defaults_to_parquet(spark, tmp_path):
    rowloom.write_scores(
        spark.createDataFrame([("1_a", 1.5)], ["key", "score"]), str(tmp_path / "s")
    )
    assert spark.read.parquet(str(tmp_path / "s")).collect() == [("1_a", 1.5)]


@pytest.mark.parametrize("codec", ["Snappy", "Lz4"])
def test_scores_are_numbered_sequentially_across_compressed_files(
    spark, tmp_path, codec
):
    scores = [(f"{i}_a", i / 2) for i in range(100)]
    scores_rdd = spark.sparkContext.parallelize(scores, 12)
    scores_rdd.saveAsSequenceFile(
        str(tmp_path / "s"), f"org.apache.hadoop.io.compress.{codec}Codec"
    )
    actual = read_score_files(spark, str(tmp_path / "s"), numbered=True).collect()
    assert actual == [(*pair, position) for position, pair in enumerate(scores)]


def test_missing_packed_folder_raises_unless_optional(spark, tmp_path):
    packed_path = write(
        tmp_path / "packed",
        dense_table({"a": [1]}, "name", folder=["x"], file_name=["part-0"], pos=[0]),
    )
    assert rowloom.read_weights(spark, f"{packed_path}#x", 1).rows.collect() == [
        ("a", [1])
    ]
    assert rowloom.read_weights(spark, f"{packed_path}#y?", 1).rows.collect() == []
    with pytest.raises(InputError, match="no folder 'y'"):
        rowloom.read_weights(spark, f"{packed_path}#y", 1)
