"""Test that the basic jobs use the minimum number of input scans and still quarantine every invalid record."""

import math
from datetime import datetime

import numpy as np
import pytest

import rowloom
from rowloom.cli import main
from tests.builders import dense_table, sparse_table, write
from tests.comparison import assert_same_rows
from tests.metrics import collect_stage_metrics

RECORDS = 100_000


def count_input_records(spark, command):
    """Run a CLI command and return the total input record count from Spark's stage metrics."""

    def run_command():
        assert main(command) == 0

    return sum(
        stage.inputRecords() for stage in collect_stage_metrics(spark, run_command)
    )


@pytest.mark.parametrize("build", [dense_table, sparse_table])
def test_basic_commands_use_minimum_scans(spark, tmp_path, build):
    input_path = write(
        tmp_path / "rows", build([[1, i] if i % 500 else [1] for i in range(RECORDS)])
    )
    weights_path = write(
        tmp_path / "weights", dense_table({"a": [1, 0], "b": [0, 1]}, "name")
    )
    output_path = str(tmp_path / "out")
    for expected_scans, command in (
        (1, ["column-means", input_path, f"{output_path}-means"]),
        (
            1,
            [
                "subtract-vector",
                input_path,
                f"{output_path}-means",
                f"{output_path}-shifted",
            ],
        ),
        (1, ["dot-products", input_path, weights_path, f"{output_path}-scores"]),
        (
            2,
            [
                "center-columns",
                input_path,
                f"{output_path}-centre",
                f"{output_path}-centred",
            ],
        ),
    ):
        assert (
            expected_scans
            <= count_input_records(spark, command) / RECORDS
            < expected_scans + 0.1
        )
        assert spark.read.parquet(f"{command[-1]}/_quarantine").count() == RECORDS / 500


@pytest.mark.parametrize(
    ("table", "width"), [("dense_rows", 24), ("item_tag_rows", 48)]
)
def test_invalid_records_are_quarantined_unchanged_exactly_once(
    spark, skewed_shop, tmp_path, any_scale, table, width
):
    input_path = f"{skewed_shop}/{table}.parquet"
    output_path = str(tmp_path / "out")
    weights_path = write(
        tmp_path / "weights", dense_table(dict(zip("abc", np.eye(width))), "name")
    )
    expected = rowloom.screen(
        rowloom.read_records(spark, input_path), width
    ).rejected.toArrow()
    for command in (
        ["column-means", input_path, output_path],
        ["subtract-vector", input_path, output_path, f"{output_path}-shifted"],
        ["dot-products", input_path, weights_path, f"{output_path}-scores"],
    ):
        assert main(command) == 0
        assert_same_rows(
            spark.read.parquet(f"{command[-1]}/_quarantine").toArrow(), expected
        )


@pytest.mark.parametrize("names", [[], ["a"]])
def test_all_invalid_input_is_quarantined_without_precision_loss(
    spark, tmp_path, names
):
    vec = [None, 0.1, 5e-324, -math.inf, 1.7976931348623157e308]
    timestamp = datetime(2024, 3, 1, 1, 2, 3, 456789)
    input_path = write(
        tmp_path / "rows", dense_table({2**63 - 1: vec}, written_at=[timestamp])
    )
    output_path = str(tmp_path / "out")
    weights_path = write(
        tmp_path / "weights", dense_table(dict.fromkeys(names, [1] * 5), "name")
    )
    assert main(["dot-products", input_path, weights_path, output_path]) == 0
    assert (
        spark.read.parquet(output_path).columns == ["key", "score"]
        and spark.read.parquet(output_path).isEmpty()
    )
    assert spark.read.parquet(f"{output_path}/_quarantine").collect() == [
        (2**63 - 1, vec, None, timestamp, "null_element")
    ]


def test_width_inference_is_not_biased_by_leading_rows(spark, tmp_path):
    input_path = write(tmp_path / "rows", dense_table([[9]] * 150 + [[1, 2]] * 151))
    output_path = str(tmp_path / "out")
    assert (
        main(["column-means", input_path, output_path])
        == main(["subtract-vector", input_path, output_path, f"{output_path}-shifted"])
        == 0
    )
    assert spark.read.parquet(output_path).collect() == [(1, [1, 2])]
    assert spark.read.parquet(f"{output_path}-shifted").count() == 151
