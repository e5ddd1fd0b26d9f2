"""Read and write fitted models as directories of tables that subtraction and scoring jobs can load directly."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from rowloom.cluster.sizes import collect_or_raise
from rowloom.matrix import RowMatrix
from rowloom.models.pca import PrincipalComponents
from rowloom.models.regression import LinearModel
from rowloom.operators.local import create_named_vectors
from rowloom.sources.output import StagedOutput
from rowloom.sources.side_files import create_offset_file, read_offset, read_weights

MEANS = "means"
COMPONENTS = "components"
WEIGHTS = "weights"
INTERCEPTS = "intercepts"


def create_components_df(
    spark: SparkSession, vectors: np.ndarray, **stats: np.ndarray
) -> DataFrame:
    """Create a DataFrame of vectors named "component_<index>", with the index and `stats` as extra columns."""
    indices = np.arange(len(vectors), dtype=np.int32)
    names = [f"component_{index}" for index in indices]
    return create_named_vectors(spark, names, vectors, component=indices, **stats).rows


def stage_pca(output: StagedOutput, model: PrincipalComponents) -> None:
    stats = {
        "variance": model.variances,
        "total_variance": np.full(len(model.variances), model.total_variance),
    }
    output.attach(MEANS, create_offset_file(output.spark, model.mean))
    output.attach(
        COMPONENTS, create_components_df(output.spark, model.components, **stats)
    )


def read_pca(spark: SparkSession, path: str, width: int) -> PrincipalComponents:
    reader = spark.read.schema(
        "component int, vec array<double>, variance double, total_variance double"
    )
    rows = collect_or_raise(reader.parquet(f"{path}/{COMPONENTS}"), width, "components")
    rows.sort(key=lambda row: row["component"])
    return PrincipalComponents(
        read_offset(spark, f"{path}/{MEANS}", width),
        np.array([row["vec"] for row in rows]).reshape(len(rows), width),
        np.array([row["variance"] for row in rows]),
        rows[0]["total_variance"] if rows else 0.0,
    )


def stage_linear_model(output: StagedOutput, model: LinearModel | RowMatrix) -> None:
    """Stage named weights and intercepts as separate tables. A RowMatrix must have an `intercept` label column."""
    if isinstance(model, LinearModel):
        model = create_named_vectors(
            output.spark, model.names, model.weights, intercept=model.intercepts
        )
    output.attach(WEIGHTS, model.keep("name").rows)
    output.attach(INTERCEPTS, model.rows.select("name", "intercept"))


def read_linear_model(spark: SparkSession, path: str, width: int) -> RowMatrix:
    """Read a linear model's weights, joined with the intercepts so that scoring includes them."""
    weights = read_weights(spark, f"{path}/{WEIGHTS}", width)
    return weights.with_rows(weights.rows.join(_read_intercepts(spark, path), "name"))


def read_coefficients(spark: SparkSession, path: str) -> DataFrame:
    """Read a linear model in long format (`name`, `col_id`, `weight`). The intercept has `col_id` -1."""
    weights = spark.read.schema("name string, vec array<double>").parquet(
        f"{path}/{WEIGHTS}"
    )
    intercepts = _read_intercepts(spark, path).selectExpr(
        "name", "-1L AS col_id", "intercept AS weight"
    )
    return intercepts.union(weights.selectExpr("name", "posexplode(vec)"))


def _read_intercepts(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema("name string, intercept double").parquet(
        f"{path}/{INTERCEPTS}"
    )
