"""Multinomial logistic regression on rows with a `label` column.

Small models are fitted by Newton's method, which needs a few passes over the rows where a gradient
method needs a hundred. The Hessian grows quadratically with the parameter count, so large models use MLlib.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col

from rowloom.cluster.passes import BlockCache, cached_blocks
from rowloom.errors import ConvergenceError
from rowloom.functions.blocks import to_dense_block
from rowloom.functions.vectors import typed_literal
from rowloom.limits import fits_in_task_memory
from rowloom.matrix import RowMatrix
from rowloom.models.regression import LinearModel
from rowloom.operators.layout import to_dense
from rowloom.operators.local import collect_named_vectors
from rowloom.operators.means import compute_group_means

_MAX_NEWTON_UNKNOWNS = 600
_MAX_PASSES = 500
_ROWS_PER_STEP = 1024


def fit_logistic_regression(
    training_data: RowMatrix, penalty: float, tolerance: float = 1e-6
) -> LinearModel:
    """Minimise the mean log loss plus `penalty` times the sum of squared weights, to within about `tolerance`.

    The penalty applies to the weights of the unscaled features, and not to the intercepts.
    """
    training_data, width = (
        to_dense(training_data.keep(col("label").alias("name"))),
        training_data.width,
    )
    names, class_means = collect_named_vectors(
        compute_group_means(training_data, ["name"]), width
    )
    if len(names) < 2:
        return LinearModel(names, np.zeros((len(names), width)), np.zeros(len(names)))
    class_index = array_position(typed_literal(names, "array<string>"), col("name")) - 1
    examples = training_data.rows.select(class_index.alias("label"), "vec")
    num_params = len(names) * (width + 1)
    if num_params > _MAX_NEWTON_UNKNOWNS or not fits_in_task_memory(
        training_data.spark, (num_params + 2) * num_params
    ):
        return LinearModel(names, *_fit_with_mllib(examples, penalty, tolerance))
    # Centre the features to keep the Hessian well conditioned. The intercepts absorb any shift.
    centre = class_means.mean(axis=0)

    def to_block(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        features = np.column_stack(
            [to_dense_block(batch["vec"], width) - centre, np.ones(batch.num_rows)]
        )
        return features, batch["label"].to_numpy()

    with cached_blocks(examples, to_block) as blocks:
        coefficients = _fit_with_newton(
            blocks, np.tile([*[penalty] * width, 0.0], (len(names), 1)), tolerance
        )
    return LinearModel(
        names, coefficients[:, :-1], coefficients[:, -1] - coefficients[:, :-1] @ centre
    )


def _fit_with_newton(
    blocks: BlockCache, penalties: np.ndarray, tolerance: float
) -> np.ndarray:
    """Run Newton's method with backtracking, halving any step that fails to lower the objective."""
    best_params = np.zeros(penalties.shape)
    best_objective = np.inf
    step = 0.0
    for _ in range(_MAX_PASSES):
        trial_params = best_params - step
        sums = blocks.accumulate(
            _accumulate_derivatives,
            trial_params,
            (trial_params.size + 2, trial_params.size),
        )
        means = sums / sums[-1, 1]
        objective = means[-1, 0] + np.sum(penalties * trial_params * trial_params)
        if not objective < best_objective:
            step = step / 2
            continue
        best_params = trial_params
        best_objective = objective
        gradient = means[-2] + 2 * (penalties * best_params).ravel()
        hessian = means[:-2] + 2 * np.diag(penalties.ravel())
        # The loss is invariant to adding a constant to all intercepts, so hold the last one fixed.
        step = np.append(
            np.linalg.solve(hessian[:-1, :-1], gradient[:-1]), 0.0
        ).reshape(best_params.shape)
        if gradient @ step.ravel() <= 2 * tolerance:
            return best_params
    raise ConvergenceError(
        f"logistic regression did not reach a tolerance of {tolerance} in {_MAX_PASSES} passes"
    )


def _accumulate_derivatives(
    block: tuple[np.ndarray, np.ndarray], coefficients: np.ndarray, sums: np.ndarray
) -> None:
    """Accumulate into `sums` the log loss Hessian, then a gradient row, then a row with the loss and record count."""
    num_classes, width = coefficients.shape
    block_diagonal_mask = np.kron(np.eye(num_classes), np.ones((width, width)))
    for start in range(0, len(block[1]), _ROWS_PER_STEP):
        features, labels = (array[start : start + _ROWS_PER_STEP] for array in block)
        logits = features @ coefficients.T
        log_probs = logits - np.logaddexp.reduce(logits, axis=1, keepdims=True)
        probs = np.exp(log_probs)
        one_hot_labels = np.eye(num_classes)[labels]
        weighted = (probs[:, :, None] * features[:, None, :]).reshape(len(features), -1)
        sums[:-2] += (
            block_diagonal_mask * np.tile(weighted.T @ features, num_classes)
            - weighted.T @ weighted
        )
        sums[-2] += ((probs - one_hot_labels).T @ features).ravel()
        sums[-1, :2] += -np.vdot(one_hot_labels, log_probs), len(features)


def _fit_with_mllib(
    examples: DataFrame, penalty: float, tolerance: float
) -> tuple[np.ndarray, np.ndarray]:
    # Imported here because MLlib is slow to load, and Python workers import this module too.
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.functions import array_to_vector

    # MLlib halves the penalty, and its tolerance bounds the improvement per iteration, not the optimality gap.
    estimator = LogisticRegression(
        family="multinomial",
        regParam=2 * penalty,
        standardization=False,
        tol=tolerance / 100,
        maxIter=_MAX_PASSES,
    )
    model = estimator.fit(examples.withColumn("features", array_to_vector("vec")))
    return model.coefficientMatrix.toArray(), model.interceptVector.toArray()
