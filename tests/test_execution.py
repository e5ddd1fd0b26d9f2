"""Tests for operator scalability: shuffles, broadcasts and skew handling."""

import operator
import re
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import array_repeat, col, desc, lit, spark_partition_id

import rowloom
from rowloom.cluster.joins import LookupJoiner, lookup_join
from rowloom.cluster.passes import cached_blocks, tree_aggregate
from rowloom.cluster.scratch import materialize, get_checkpoint_dir
from rowloom.errors import MatrixError
from rowloom.functions.outer_products import hash_to_band
from rowloom.functions.vectors import UNROLLED_DOT_WIDTH, UNROLLED_WIDTH
from rowloom.limits import BROADCAST_BYTES, KEY_ROWS
from rowloom.operators.indexing import build_id_dictionary
from rowloom.operators.ordering import get_top_n_per_group
from rowloom.operators.scoring import classify, rank_top_rows
from rowloom.queries.shop import FEATURES, INTERESTS, RESPONSES, TERMS, ShopDataset
from tests.builders import dense

JIT_LIMIT_BYTES = 8000


@pytest.fixture
def shop(spark, given_shop):
    return ShopDataset(spark, given_shop)


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple"):
        capsys.readouterr()
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("table", [FEATURES, TERMS], ids=["dense", "sparse"])
def test_row_wise_operators_do_not_shuffle_or_join(shop, plan_of, table):
    matrix = shop.matrix(table).keep("row_id")
    weights = shop.weights(table, "classes")
    shifted_df = rowloom.subtract_vector(matrix, np.ones(table.width)).rows
    for result_df in (
        shifted_df,
        rowloom.dot_products(matrix, weights),
        classify(matrix, weights),
    ):
        assert not re.search("Exchange|Join|Cartesian", plan_of(result_df))


def test_core_dense_operators_do_not_use_python_workers(shop, plan_of):
    matrix = shop.matrix(FEATURES)
    scores_df = rowloom.project_rows(matrix, shop.weights(FEATURES, "classes"))
    for result_df in (
        rowloom.column_means(matrix).rows,
        scores_df,
        rowloom.transpose(matrix),
    ):
        assert not re.search("Arrow|Python", plan_of(result_df))


@pytest.mark.parametrize("table", [FEATURES, TERMS], ids=["dense", "sparse"])
def test_column_means_use_single_pruned_scan_and_partial_aggregation(
    shop, plan_of, table
):
    plan = plan_of(rowloom.column_means(shop.matrix(table)).rows)
    assert plan.count("FileScan") == 1 and "row_id" not in plan
    assert "partial_sum" in plan.rpartition("Exchange")[2]


def test_unrolled_arithmetic_stays_under_jit_limit(spark, configure, plan_of):
    configure("spark.sql.adaptive.enabled", "false")
    sum_matrix, dot_matrix = (
        dense(spark, np.ones((2, width)))
        for width in (UNROLLED_WIDTH, UNROLLED_DOT_WIDTH)
    )
    sum_matrix, dot_matrix = (
        matrix.with_rows(materialize(matrix.rows))
        for matrix in (sum_matrix, dot_matrix)
    )
    weights = dense(spark, {"w": np.ones(dot_matrix.width)}, "name")
    for result_df in (
        rowloom.column_sums(sum_matrix, ["row_id"]),
        rowloom.dot_products(dot_matrix, weights),
    ):
        assert (
            max(
                map(
                    int,
                    re.findall(
                        r"maxMethodCodeSize:(\d+)", plan_of(result_df, "codegen")
                    ),
                )
            )
            < JIT_LIMIT_BYTES
        )


def test_validation_filters_are_pushed_down_to_scan(shop, plan_of):
    assert "EqualTo(size,20000)" in plan_of(shop.matrix(TERMS).rows)
    assert "IsNotNull(col_id)" in plan_of(shop.matrix(INTERESTS))


def test_gram_has_no_join_and_dense_product_shuffles_each_factor_once(shop, plan_of):
    assert "Join" not in plan_of(rowloom.gram(shop.matrix(FEATURES))) + plan_of(
        rowloom.gram(shop.matrix(TERMS))
    )
    plan = plan_of(
        rowloom.transpose_times(shop.matrix(FEATURES), shop.matrix(RESPONSES))
    )
    assert plan.partition("Join")[2].count("Exchange") == 2


def test_top_n_applies_window_group_limit_before_shuffle(shop, plan_of):
    ranked_df = rank_top_rows(
        shop.matrix(FEATURES), shop.weights(FEATURES, "classes"), 5
    )
    assert re.search("WindowGroupLimit.*Partial", plan_of(ranked_df))


def test_large_top_n_falls_back_to_per_partition_limit(spark, plan_of):
    ranked_df = get_top_n_per_group(
        spark.range(20_000).withColumn("group", lit(1)), ["group"], [desc("id")], 1500
    )
    assert "SPARK_PARTITION_ID" in plan_of(ranked_df)
    assert sorted(ranked_df.select("rank", "id").collect()) == [
        (rank, 20_000 - rank) for rank in range(1, 1501)
    ]


def test_lookup_table_is_broadcast_only_within_threshold(spark, configure, plan_of):
    facts_df = spark.range(10)
    lookup_df = spark.range(1000).withColumn("vec", array_repeat(lit(1.0), 100))
    assert "BroadcastHashJoin" in plan_of(lookup_join(facts_df, lookup_df, "id"))
    configure(BROADCAST_BYTES, 500_000)
    assert "Broadcast" not in plan_of(lookup_join(facts_df, lookup_df, "id"))


def test_skewed_join_key_is_spread_across_partitions(spark, configure):
    configure("spark.sql.adaptive.enabled", "false")
    configure(KEY_ROWS, 500)
    facts_df = spark.range(0, 30_000, numPartitions=30).selectExpr(
        "if(id % 3 = 0, 0, id) AS key"
    )
    lookup_df = spark.range(29_000).selectExpr("id AS key", "-id AS value")
    joined_df = LookupJoiner(facts_df, "key", table_bytes=2**40).join(lookup_df, "left")
    rows_per_partition = [
        row[1] for row in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(rows_per_partition) == 30_000 and max(rows_per_partition) < 6000
    assert (
        joined_df.where("value = -key OR key >= 29000 AND value IS NULL").count()
        == 30_000
    )


def test_tree_aggregate_merges_large_partial_results(spark):
    df_with_empty_partitions = spark.range(0, 900, numPartitions=9).where("id >= 200")
    assert (
        tree_aggregate(
            df_with_empty_partitions,
            lambda batch: batch.num_rows,
            operator.add,
            numbers=2**24,
        )
        == 700
    )


def test_evicted_blocks_are_recomputed_between_passes(spark):
    def add_scaled(block, factor, acc):
        acc += factor * block

    with cached_blocks(
        spark.range(100), lambda batch: batch["id"].to_numpy().sum()
    ) as blocks:
        assert blocks.accumulate(add_scaled, np.array([1.0]), (1,)) == 4950
        spark.catalog.clearCache()
        assert blocks.accumulate(add_scaled, np.array([2.0]), (1,)) == 9900


def test_indices_are_contiguous_across_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    dictionary = build_id_dictionary(
        spark.range(-3000, 3000).selectExpr("(id % 1000) * 7 AS id"), "id", "index"
    )
    assert len(dictionary.table.inputFiles()) > 1
    assert sorted(dictionary.table.collect()) == [
        (7 * (index - 999), index) for index in range(1999)
    ]


def test_hash_to_band_matches_in_spark_and_numpy(spark):
    ids = np.array([-(2**63), -1, 2**63 - 1, *range(0, 2**40, 2**30)])
    spark_rows = (
        spark.createDataFrame(pa.table({"id": ids}))
        .select(hash_to_band(col("id"), 7))
        .collect()
    )
    assert [row[0] for row in spark_rows] == hash_to_band(ids, 7).tolist()
    assert np.bincount(hash_to_band(ids, 7)).min() > 100


def test_materialize_writes_to_checkpoint_dir(spark):
    [file] = materialize(spark.range(1).coalesce(1)).inputFiles()
    assert get_checkpoint_dir(spark).removeprefix("file:") in file


def test_cluster_without_checkpoint_dir_raises():
    fake_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(MatrixError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(fake_spark)
