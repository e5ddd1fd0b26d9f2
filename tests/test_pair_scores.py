"""Tests for scoring a given list of (row, item) pairs."""

import numpy as np
import pytest

from rowloom.operators.pair_scores import compute_pair_scores
from tests.builders import A, dense, sparse


@pytest.mark.parametrize(("build", "carried_entries"), [(dense, 1024), (sparse, 1)])
def test_each_distinct_pair_is_scored_once(spark, any_scale, build, carried_entries):
    weights = [(-1, [1, 0, 0]), (5, [1, 2, 0]), (5, [0, 1, 1]), (6, [0, 0, 0])]
    item_vecs = {-1: [1, 0, 0], 5: [1, 3, 1], 6: [0, 0, 0], 7: [0, 0, 0]}
    expected = [
        (i, item, np.dot(row, vec))
        for i, row in enumerate([*A, [0, 0, 0]])
        for item, vec in item_vecs.items()
    ]
    pairs_df = spark.createDataFrame(
        [record[:2] for record in expected] * 2, "row_id bigint, item_id bigint"
    )
    assert (
        sorted(
            compute_pair_scores(
                pairs_df, build(spark, A), build(spark, weights), carried_entries
            ).collect()
        )
        == expected
    )
