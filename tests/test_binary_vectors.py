"""Tests for binary vector SequenceFiles, checked against Hadoop's writer and hand-encoded bytes."""

import math
import struct

import numpy as np
import pytest
from numpy.testing import assert_array_equal

import rowloom
from rowloom import Layout
from rowloom.cli import main
from rowloom.functions.writables import (
    DOUBLE_CLASS,
    INT_CLASS,
    TEXT_CLASS,
    VECTOR_CLASS,
    decode_texts,
)
from rowloom.limits import SPLIT_BYTES
from rowloom.plans.scoring import dot_products_job
from rowloom.sources.binary_vectors import KeyType, write_binary_vectors
from rowloom.sources.scores import read_score_files
from rowloom.sources.sequence_files import read_sequence_files
from tests.builders import WEIGHTS, A, dense, sparse, vectors

# The synthetic test vector [0, 1.5, 0, -2] in each encoding.
ENCODINGS = {
    "dense": b"\x03\x04" + struct.pack(">4d", 0, 1.5, 0, -2),
    "dense, named, single precision": b"\x0f\x04"
    + struct.pack(">4f", 0, 1.5, 0, -2)
    + b"\x00\x01x",
    "sequential": b"\x02\x04\x02" + struct.pack(">BdBd", 1, 1.5, 2, -2),
    "random access": b"\x00\x04\x02" + struct.pack(">BdBd", 3, -2, 1, 1.5),
    "random access, single precision": b"\x08\x04\x02"
    + struct.pack(">BfBf", 3, -2, 1, 1.5),
}


def build_sequence_file(values, key_class=INT_CLASS):
    class_names = b"".join(
        bytes([len(name)]) + name.encode() for name in (key_class, VECTOR_CLASS)
    )
    records = b"".join(
        struct.pack(">iii", 4 + len(value), 4, -key) + value
        for key, value in enumerate(values)
    )
    return b"SEQ\x06" + class_names + bytes(6) + bytes(range(100, 116)) + records


@pytest.mark.parametrize("layout", [Layout.DENSE, Layout.SPARSE, None])
def test_reads_every_encoding_into_either_layout(spark, tmp_path, layout):
    (tmp_path / "part 0").write_bytes(build_sequence_file(ENCODINGS.values()))
    matrix = rowloom.as_matrix(
        rowloom.read_records(spark, str(tmp_path), layout), 4
    ).keep("row_id")
    assert rowloom.to_dense(matrix).rows.collect() == [
        (-key, [0, 1.5, 0, -2]) for key in range(len(ENCODINGS))
    ]


@pytest.mark.parametrize(
    ("build", "encoding"), [(dense, "dense"), (sparse, "sequential")]
)
def test_writes_expected_bytes(spark, tmp_path, build, encoding):
    write_binary_vectors(
        build(spark, {7: [0, 1.5, 0, -2]}), str(tmp_path / "m"), KeyType.INT
    )
    content = b"".join(file.read_bytes() for file in (tmp_path / "m").glob("part-*"))
    assert (
        struct.pack(">iii", 4 + len(ENCODINGS[encoding]), 4, 7) + ENCODINGS[encoding]
        in content
    )


@pytest.mark.parametrize("build", [dense, sparse])
def test_rows_round_trip_exactly_across_many_splits(spark, tmp_path, configure, build):
    configure(SPLIT_BYTES, 30_000)
    rng = np.random.default_rng(0)
    rows = rng.normal(size=(700, 200)) * (rng.random((700, 200)) < 0.05)
    rows[0], rows[1, :2] = 0, (math.nan, -math.inf)
    matrix = build(spark, {2**40 + i: row for i, row in enumerate(rows)})
    write_binary_vectors(matrix.with_rows(matrix.rows.coalesce(1)), str(tmp_path / "m"))
    assert_array_equal(
        vectors(rowloom.read_records(spark, str(tmp_path / "m"), Layout.DENSE)), rows
    )


@pytest.mark.parametrize(
    ("kind", "codec"),
    [("NONE", "Default"), ("RECORD", "Default"), ("BLOCK", "Gzip"), ("BLOCK", "BZip2")],
)
def test_reads_hadoop_written_files_in_order(spark, tmp_path, configure, kind, codec):
    configure(SPLIT_BYTES, 1111)
    scores = [(f"{i}_{'x' * (i % 300)}", i / 4) for i in range(1500)]
    hadoop_conf = {
        "mapreduce.output.fileoutputformat.compress": str(kind != "NONE"),
        "mapreduce.output.fileoutputformat.compress.type": kind,
        "mapreduce.output.fileoutputformat.compress.codec": f"org.apache.hadoop.io.compress.{codec}Codec",
        "io.seqfile.compress.blocksize": "5000",
    }
    file_format = "org.apache.hadoop.mapred.SequenceFileOutputFormat"
    scores_rdd = spark.sparkContext.parallelize(scores, 1)
    scores_rdd.saveAsHadoopFile(
        str(tmp_path / "s"), file_format, TEXT_CLASS, DOUBLE_CLASS, conf=hadoop_conf
    )
    assert read_score_files(spark, str(tmp_path / "s")).collect() == scores
    keys_df = read_sequence_files(
        spark,
        str(tmp_path / "s"),
        lambda _, keys, __: {"key": decode_texts(keys)},
        "key string",
    )
    assert [row.key for row in keys_df.collect()] == [key for key, _ in scores]


def test_column_means_ignore_key_class(spark, tmp_path):
    (tmp_path / "rows").write_bytes(
        build_sequence_file(ENCODINGS.values(), "org.apache.hadoop.io.FloatWritable")
    )
    assert main(["column-means", str(tmp_path / "rows"), str(tmp_path / "means")]) == 0
    assert rowloom.read_offset(spark, str(tmp_path / "means"), 4).tolist() == [
        0,
        1.5,
        0,
        -2,
    ]


def test_reads_file_with_only_empty_rows(spark, tmp_path):
    write_binary_vectors(sparse(spark, [[0, 0]]), str(tmp_path / "m"))
    assert vectors(rowloom.read_records(spark, str(tmp_path / "m"), Layout.DENSE)) == [
        [0, 0]
    ]


def test_write_fails_on_int_key_overflow(spark, tmp_path):
    with pytest.raises(Exception, match="2147483647"):
        write_binary_vectors(
            dense(spark, {2**32 + 1: [1]}), str(tmp_path / "m"), KeyType.INT
        )
    assert not (tmp_path / "m").exists()


def test_supports_hadoop_only_file_systems(spark, tmp_path):
    spark.sparkContext._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.tests.link./data", tmp_path.as_uri()
    )
    write_binary_vectors(dense(spark, A), "viewfs://tests/data/m")
    assert vectors(rowloom.read_records(spark, "viewfs://tests/data/m")) == A


def test_read_fails_on_truncated_file(spark, tmp_path):
    (tmp_path / "part-0").write_bytes(build_sequence_file([ENCODINGS["dense"]])[:-3])
    with pytest.raises(Exception, match="truncated"):
        rowloom.read_records(spark, str(tmp_path), Layout.DENSE).count()


def test_dot_products_job_accepts_binary_rows_and_weights(spark, tmp_path):
    rows_path, weights_path, output_path = (
        str(tmp_path / name) for name in ("rows", "weights", "scores")
    )
    write_binary_vectors(sparse(spark, A), rows_path, KeyType.INT)
    write_binary_vectors(
        dense(spark, [("a", [9, 9, 9]), ("a", WEIGHTS["a"])], "name"),
        weights_path,
        KeyType.TEXT,
    )
    (tmp_path / "weights" / "notes").write_text("A stray file that is not job output.")
    dot_products_job(spark, rows_path, weights_path, output_path)
    assert sorted(spark.read.parquet(output_path).collect()) == [
        ("0_a", -2),
        ("1_a", -2),
        ("2_a", -5),
        ("3_a", 1),
    ]


def test_pipeline_runs_end_to_end_on_binary_files(spark, tmp_path):
    rows_path, means_path, centred_path, transposed_path, scatter_path = (
        str(tmp_path / name) for name in "rmcts"
    )
    write_binary_vectors(dense(spark, A), rows_path)
    for command in (
        ["column-means", rows_path, means_path],
        ["subtract-vector", rows_path, means_path, centred_path],
        [
            "transpose",
            centred_path,
            transposed_path,
            "--rows-number",
            "4",
            "--num-files",
            "2",
        ],
        [
            "transpose-times",
            centred_path,
            centred_path,
            scatter_path,
            "--cols-b-number",
            "3",
        ],
    ):
        assert main([*command, "--binary-keys", "int"]) == 0
    assert rowloom.read_records(spark, means_path).select(
        "row_id", "vec"
    ).collect() == [(1, [3, 4, 5])]
    assert vectors(rowloom.read_records(spark, transposed_path, Layout.DENSE))[0] == [
        -2,
        1,
        4,
        -3,
    ]
    assert vectors(rowloom.read_records(spark, scatter_path, Layout.DENSE)) == [
        [30, 10, 51],
        [10, 40, 16],
        [51, 16, 90],
    ]
