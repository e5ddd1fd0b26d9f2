"""Test that streaming results match batch results regardless of micro-batch boundaries and restarts."""

import shutil
import time
from datetime import datetime
from fractions import Fraction
from pathlib import Path

import numpy as np
import pytest

from rowloom import Layout, read_offset, screen
from rowloom.limits import BUCKET_ROWS
from rowloom.operators.exact_sums import UNITS_PER_ONE, compute_exact_column_sums
from rowloom.plans.products import transpose_job
from rowloom.queries import streams
from rowloom.queries.shop import FEATURES, ShopDataset
from rowloom.streaming.keyed import (
    stream_cell_upsert,
    stream_current_means,
    stream_transpose_times,
)
from rowloom.streaming.runs import TriggerConfig
from rowloom.streaming.scoring import stream_project_rows
from rowloom.streaming.summaries import stream_column_means
from tests.builders import (
    WEIGHTS,
    A,
    to_arrow_table,
    dense,
    dense_table,
    scores_by_name,
    sparse_table,
    write,
)
from tests.comparison import assert_same_rows, run_sql

STREAMED_TABLES = ["dense_rows", "response_rows", "sparse_rows", "user_item_cells"]


def delete_last_commit(output_dir):
    """Delete each checkpoint's latest commit to simulate a crash after a batch write and force a replay."""
    for commits_dir in (output_dir / "checkpoints").rglob("commits"):
        last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
        for name in (str(last_batch_id), f".{last_batch_id}.crc"):
            (commits_dir / name).unlink()


@pytest.mark.parametrize(
    "name", [name for name in vars(streams) if name.startswith("streamed_")]
)
def test_restarts_and_batch_replay_are_idempotent(
    spark, skewed_shop, tmp_path, monkeypatch, configure, name
):
    configure(BUCKET_ROWS, 30)
    input_dir = tmp_path / "shop"
    output_dir = tmp_path / "output"
    monkeypatch.setattr(ShopDataset, "new_output", lambda *_: str(output_dir))
    shutil.copytree(
        skewed_shop,
        input_dir,
        ignore=lambda folder, files: (
            files if Path(folder).stem in STREAMED_TABLES else []
        ),
    )
    for step in range(3):
        for part_offset, table in enumerate(STREAMED_TABLES):
            part_file = f"{table}.parquet/part-{(step + part_offset) % 3}.parquet"
            shutil.copyfile(f"{skewed_shop}/{part_file}", input_dir / part_file)
        result = getattr(streams, name)(spark, str(input_dir))
        if step == 1:
            delete_last_commit(output_dir)
    assert_same_rows(
        result.toArrow(), run_sql(getattr(streams, f"{name.upper()}_SQL"), skewed_shop)
    )


def test_upsert_retracts_large_value_without_precision_loss(spark, tmp_path):
    batches = [
        dense_table({1: [1e300], 2: [0.5], 2**40: [0.25]}),
        dense_table({1: [0.75]}, written_at=[datetime(2024, 3, 1)]),
    ]
    for i, batch in enumerate(batches):
        write(tmp_path / "in" / f"part-{i}.parquet", batch)
        run = stream_current_means(
            spark, str(tmp_path / "in"), str(tmp_path / "out"), 1
        ).wait()
    assert run.result().collect() == [(3, [0.5])]


def test_streaming_product_is_empty_until_join_keys_match(spark, tmp_path):
    paths = [str(tmp_path / name) for name in ("a", "b", "out")]
    write(tmp_path / "a" / "early.parquet", dense_table({1: [2]}))
    write(tmp_path / "b" / "early.parquet", dense_table({2: [5]}))
    assert stream_transpose_times(spark, *paths, 1, 1).wait().result().collect() == []
    write(tmp_path / "b" / "late.parquet", dense_table([(1, [3]), (1, [4])]))
    assert stream_transpose_times(spark, *paths, 1, 1).wait().result().collect() == [
        (0, 0, 2, 14)
    ]


def test_batch_jobs_can_read_streaming_output(spark, tmp_path):
    log_path = write(
        tmp_path / "log.parquet",
        to_arrow_table(row_id=[1, 1], col_id=[2, 2], value=[3, 4]),
    )
    transpose_job(
        spark,
        stream_cell_upsert(spark, log_path, str(tmp_path / "cells")).wait().path(),
        str(tmp_path / "t"),
    )
    assert spark.read.parquet(str(tmp_path / "t")).collect() == [(2, 1, 7)]
    run = stream_column_means(
        spark,
        write(tmp_path / "rows.parquet", dense_table(A)),
        str(tmp_path / "means"),
        3,
    )
    assert read_offset(spark, run.wait().path(), 3).tolist() == [3, 4, 5]


def test_every_record_is_either_counted_or_quarantined(spark, skewed_shop, tmp_path):
    shop = ShopDataset(spark, skewed_shop)
    run = stream_column_means(
        spark,
        shop.path(FEATURES),
        str(tmp_path),
        24,
        pace=TriggerConfig(files_per_batch=2),
    ).wait()
    quarantine_df = spark.read.parquet(str(tmp_path / "quarantine"))
    assert_same_rows(
        quarantine_df.toArrow(), screen(shop.records(FEATURES), 24).rejected.toArrow()
    )
    assert (
        run.result().first().n + quarantine_df.count() == shop.records(FEATURES).count()
    )


def test_processing_time_trigger_ingests_new_files(spark, tmp_path):
    (tmp_path / "in").mkdir()
    run = stream_column_means(
        spark,
        str(tmp_path / "in"),
        str(tmp_path / "out"),
        3,
        pace=TriggerConfig("100 milliseconds"),
    )
    try:
        assert run.result().collect() == []
        Path(write(tmp_path / "a.parquet", dense_table(A))).rename(
            tmp_path / "in" / "a.parquet"
        )
        deadline = time.monotonic() + 60
        while run.result().isEmpty() and time.monotonic() < deadline:
            time.sleep(0.1)
        assert run.result().collect() == [(4, [3, 4, 5])]
    finally:
        run.stop()


def test_streaming_projection_supports_sparse_rows(spark, tmp_path, any_scale):
    input_path = write(tmp_path / "rows.parquet", sparse_table(A))
    offset_path = write(tmp_path / "offset", dense_table({1: [3, 4, 5]}, "vec_key"))
    basis_path = write(tmp_path / "basis", sparse_table(WEIGHTS, "name"))
    run = stream_project_rows(
        spark,
        input_path,
        offset_path,
        basis_path,
        str(tmp_path / "out"),
        3,
        layout=Layout.SPARSE,
    )
    assert scores_by_name(run.wait().result()) == {
        "a": [0, 0, -3, 3],
        "b_x": [-2, -1.5, 4, -0.5],
    }


def test_query_failure_stops_all_queries_in_run(spark, tmp_path):
    # Simulate a corrupt file.
    (tmp_path / "rows.parquet").write_text("not Parquet")
    run = stream_column_means(
        spark, str(tmp_path / "rows.parquet"), str(tmp_path / "out"), 3
    )
    with pytest.raises(Exception, match="rows.parquet"):
        run.wait()
    assert not any(query.isActive for query in run.queries)


def test_exact_sums_preserve_precision_at_all_magnitudes(spark):
    powers = 2.0 ** np.arange(-1074, 1024)
    rows = np.column_stack(
        [
            powers,
            -np.nextafter(powers, 0),
            powers * np.random.default_rng(0).random(len(powers)),
        ]
    )
    assert compute_exact_column_sums(dense(spark, rows)) == [
        sum(map(Fraction, column)) * UNITS_PER_ONE for column in rows.T
    ]


def test_hashed_and_sequential_ids_have_comparable_runtime(spark, tmp_path):
    def measure_runtime(name, row_id_expr, num_rows):
        input_path = str(tmp_path / name)
        output_path = str(tmp_path / f"{name}-out")
        spark.range(num_rows).selectExpr(
            f"{row_id_expr} AS row_id", "array_repeat(1D, 6) AS vec"
        ).write.parquet(input_path)
        start = time.perf_counter()
        assert (
            stream_current_means(spark, input_path, f"{output_path}/means", 6)
            .wait()
            .result()
            .first()
            .n
            == num_rows
        )
        assert (
            stream_transpose_times(
                spark, input_path, input_path, f"{output_path}/product", 6, 6
            )
            .wait()
            .result()
            .first()
            .n
            == num_rows
        )
        return time.perf_counter() - start

    sequential_seconds = measure_runtime("neighbouring", "id", 50_000)
    assert measure_runtime("scattered", "xxhash64(id)", 50_000) < 2 * sequential_seconds
