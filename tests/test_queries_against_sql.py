"""Test that every query with a DuckDB reference statement returns the same rows as that statement."""

import pytest

from rowloom.queries import (
    covariance,
    inspection,
    means,
    models,
    products,
    scoring,
    similarity,
    storage,
    streams,
)
from tests.comparison import assert_same_rows, run_sql

STATEMENTS = {
    getattr(module, name.removesuffix("_SQL").lower()): statement
    for module in (
        covariance,
        inspection,
        means,
        models,
        products,
        scoring,
        similarity,
        storage,
        streams,
    )
    for name, statement in vars(module).items()
    if name.endswith("_SQL")
}


@pytest.mark.parametrize("query", STATEMENTS, ids=lambda query: query.__name__)
@pytest.mark.parametrize(
    "shop_dir",
    ["given_shop", "skewed_shop", "skewed_shop_as_if_huge", "empty_shop"],
    indirect=True,
)
def test_query_matches_reference_sql(spark, query, shop_dir):
    assert_same_rows(
        query(spark, shop_dir).toArrow(), run_sql(STATEMENTS[query], shop_dir)
    )
