"""Tests for the shuffle size, driver result size and memory usage of products and solvers, on synthetic matrices."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from numpy.testing import assert_allclose

from rowloom.functions.blocks import rebatch_by_size
from rowloom.functions.outer_products import (
    Segments,
    TilePartitioner,
    sum_outer_products,
    build_tile_payloads,
)
from rowloom.functions.packing import pack, unpack
from rowloom.limits import BAND_BYTES, BROADCAST_BYTES, SUM_BYTES, TILE_TERMS
from rowloom.models.factorization import factorize
from rowloom.models.svd import power_iteration, stochastic_svd
from rowloom.operators.products import multiply_by_dense
from rowloom.operators.similarity import recommend, find_similar_columns
from tests.builders import to_arrow_table, dense, vectors
from tests.metrics import collect_stage_metrics


def random_ratings(spark, height, width, avg_nnz_per_row):
    """Return a random sparse matrix as both a NumPy array and a DataFrame of cells."""
    rng = np.random.default_rng(0)
    ratings = (
        rng.integers(1, 11, (height, width))
        / 2
        * (rng.random((height, width)) < avg_nnz_per_row / width)
    )
    rows, cols = np.nonzero(ratings)
    return ratings, spark.createDataFrame(
        to_arrow_table(row_id=rows, col_id=cols, value=ratings[rows, cols])
    )


def measure_shuffle_bytes(spark, action):
    return sum(
        stage.shuffleWriteBytes() for stage in collect_stage_metrics(spark, action)
    )


def test_pack_round_trip_is_bit_exact():
    ids = np.array([2**63 - 1, -(2**63), 0, -1, 7])
    values = np.array([np.nan, -np.inf, -0.0, 5e-324, 0.1])
    arrays = [ids, values, ids[:0], values[:0], np.zeros(3)]
    assert [array.tobytes() for array in unpack(pack(*arrays))] == [
        array.tobytes() for array in arrays
    ]


def test_similar_columns_shuffle_few_bytes_per_term(spark, configure):
    configure(TILE_TERMS, 100_000)
    (ratings, cells_df), results = random_ratings(spark, 3000, 2000, 30), []
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: results.extend(find_similar_columns(cells_df, 1).collect())
    )
    normalized = ratings / np.linalg.norm(ratings, axis=0)
    assert_allclose(
        [row.cosine for row in sorted(results)],
        (normalized.T @ normalized - np.eye(2000)).max(axis=1),
    )
    assert shuffle_bytes < 3 * np.square(np.count_nonzero(ratings, axis=1)).sum()


def test_svd_does_not_shuffle_a_vector_per_cell(spark, configure):
    configure(BROADCAST_BYTES, 100)
    configure(BAND_BYTES, 8 << 20)
    (ratings, cells_df), results = random_ratings(spark, 110_000, 20, 2), []
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: results.extend(stochastic_svd(cells_df, 10))
    )
    left, singular_values, right = results
    assert_allclose(singular_values, np.linalg.svd(ratings, compute_uv=False)[:10])
    assert_allclose(
        ratings[ratings.any(axis=1)] @ vectors(right),
        vectors(left) * singular_values,
        atol=1e-9,
    )
    assert shuffle_bytes < 40 * np.count_nonzero(ratings)


def test_power_iteration_does_not_collect_vectors_above_broadcast_threshold(
    spark, configure
):
    configure(BROADCAST_BYTES, limit := 2 << 20)
    wide_df = spark.range(200_000).selectExpr(
        "id % 50 AS row_id", "id AS col_id", "1D AS value"
    )
    results = []
    stages = collect_stage_metrics(
        spark, lambda: results.append(power_iteration(wide_df, 2))
    )
    assert sum(stage.resultSize() for stage in stages) < limit
    loadings = results[0].toArrow()
    assert_allclose(loadings["loading"], np.full(200_000, 200_000**-0.5))
    assert_allclose(loadings["singular_value"], 4000**0.5)


def test_recommendations_shuffle_few_bytes_per_term(spark, configure):
    configure(TILE_TERMS, 100_000)
    (ratings, cells_df), results = random_ratings(spark, 2000, 2000, 50), []
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: results.extend(recommend(cells_df, 3, 1).collect())
    )
    cooccurrence = np.sign(ratings).T @ np.sign(ratings) * (1 - np.eye(2000))
    np.put_along_axis(
        cooccurrence, np.argsort(-cooccurrence, kind="stable")[:, 3:], 0, axis=1
    )
    scores = ratings @ cooccurrence * (ratings == 0)
    assert sorted(results) == [
        (row_id, 1, row.argmax(), row.max()) for row_id, row in enumerate(scores)
    ]
    assert shuffle_bytes < 2 * np.square(np.count_nonzero(ratings, axis=1)).sum()


@pytest.mark.parametrize("broadcast_bytes", [100, 1 << 20])
def test_multiply_by_dense_scales_task_count_with_aggregation_size(
    spark, configure, broadcast_bytes
):
    configure(BROADCAST_BYTES, broadcast_bytes)
    configure(SUM_BYTES, limit := 30_000)
    (ratings, cells_df), factor, results = (
        random_ratings(spark, 500, 40, 10),
        np.arange(40.0 * 48).reshape(40, 48),
        [],
    )
    stages = collect_stage_metrics(
        spark,
        lambda: results.extend(
            vectors(multiply_by_dense(cells_df, dense(spark, factor)))
        ),
    )
    assert results == (ratings @ factor).tolist()
    assert (
        max(stage.numTasks() for stage in stages)
        >= np.count_nonzero(ratings) * factor[0].nbytes / limit
    )


def test_factorization_does_not_shuffle_normal_equations_per_cell(spark, configure):
    configure(BROADCAST_BYTES, 100)
    configure(BAND_BYTES, 200_000)
    (ratings, cells_df), results = random_ratings(spark, 6000, 30, 12), []
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: results.extend(factorize(cells_df, 2, 1))
    )
    mean, (row_factor, *_), col_factors = (
        results[0],
        sorted(results[1].rows.collect()),
        sorted(results[2].rows.collect()),
    )
    rated_cols = [col for col in col_factors if ratings[0, col.row_id]]
    design = np.array([[1, *col.vec] for col in rated_cols])
    target = [ratings[0, col.row_id] - col.offset for col in rated_cols]
    penalties = np.diag([2, *[4 * ratings[ratings > 0].std()] * 2])
    expected = np.linalg.solve(
        design.T @ design + penalties, design.T @ np.subtract(target, mean)
    )
    assert_allclose([row_factor.offset, *row_factor.vec], expected)
    assert shuffle_bytes < 20 * np.count_nonzero(ratings)


def segments_of_ones(count, length):
    entries = np.ones(count * length, [("col_id", np.int64), ("value", np.float64)])
    entries["col_id"] = (
        np.random.default_rng(0)
        .integers(1, 5000, (count, length))
        .cumsum(axis=1)
        .ravel()
    )
    return Segments(np.arange(count + 1) * length, entries)


def measure_peak_bytes(action):
    tracemalloc.start()
    try:
        return action(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_upper_triangle_sum_does_not_copy_entries():
    left = segments_of_ones(50_000, 1)
    right = segments_of_ones(50_000, 60)
    total, peak_bytes = measure_peak_bytes(
        lambda: sum(
            cells.value.sum() for cells in sum_outer_products(left, right, True)
        )
    )
    assert total == np.count_nonzero(right.col_ids >= np.repeat(left.col_ids, 60))
    assert peak_bytes < right.entries.nbytes / 2


def test_tile_partitioning_peak_memory_is_small_multiple_of_input():
    rows = segments_of_ones(100_000, 10)
    empty = np.empty(0, np.int64)

    def count_payload_terms():
        batches = build_tile_payloads(
            rows, rows, TilePartitioner(200, 0, empty, empty), upper_only=False
        )
        return sum(
            np.dot(*unpack(lengths.as_buffer()))
            for batch in batches
            for lengths in batch["lengths"]
        )

    num_terms, peak_bytes = measure_peak_bytes(count_payload_terms)
    assert num_terms == 10_000_000
    assert peak_bytes < 5 * rows.entries.nbytes


def test_rebatch_by_size_splits_batches_with_long_rows():
    batch = pa.record_batch({"left": [[1.0] * 1000] * 100 + [[2.0]] * 900})
    tables = list(rebatch_by_size(iter([batch, batch]), 100_000))
    assert pa.concat_tables(tables).equals(pa.Table.from_batches([batch, batch]))
    assert max(table.nbytes for table in tables) < 110_000
