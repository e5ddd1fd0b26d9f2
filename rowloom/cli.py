"""Command-line interface: `python -m rowloom COMMAND ...`, with one subcommand per job.

Arguments are generated from each job's signature to keep the CLI and the Python API in sync: required
parameters become positional arguments and keyword parameters become options. The exit status is 0 on
success, 1 on failure and 2 on a usage error.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable, Iterator, Sequence
from dataclasses import is_dataclass
from datetime import date
from enum import Enum
from types import UnionType
from typing import Any, get_args, get_origin, get_type_hints

from rowloom.errors import MatrixError
from rowloom.plans import (
    chains,
    maintenance,
    means,
    models,
    products,
    purchases,
    scoring,
    storage,
)
from rowloom.session import get_session
from rowloom.streaming import keyed, summaries
from rowloom.streaming.runs import StreamRun
from rowloom.streaming.scoring import stream_dot_products, stream_project_rows

COMMANDS: dict[str, Callable[..., StreamRun | None]] = {
    "column-means": means.column_means_job,
    "subtract-vector": means.subtract_vector_job,
    "dot-products": scoring.dot_products_job,
    "transpose": products.transpose_job,
    "transpose-times": products.transpose_times_job,
    "matmul": products.matmul_job,
    "transpose-then-means": chains.transpose_then_means_job,
    "product-then-scores": chains.product_then_scores_job,
    "pair-scores": scoring.pair_scores_job,
    "gram": products.gram_job,
    "project-rows": scoring.project_rows_job,
    "center-columns": means.center_columns_job,
    "standardize": means.standardize_job,
    "quantiles": means.quantiles_job,
    "class-centroids": means.class_centroids_job,
    "validate": storage.validate_job,
    "check-shape": storage.check_shape_job,
    "compact": storage.compaction_job,
    "convert": storage.convert_job,
    "export-vectors": storage.export_vectors_job,
    "compact-indices": storage.compact_indices_job,
    "purchase-matrix": purchases.purchase_matrix_job,
    "summarise-loads": maintenance.summarise_loads_job,
    "upsert-rows": maintenance.upsert_rows_job,
    "rescore": maintenance.rescore_job,
    "pca": models.pca_job,
    "pca-reduce": models.pca_reduce_job,
    "qr": models.qr_job,
    "truncated-svd": models.truncated_svd_job,
    "stochastic-svd": models.stochastic_svd_job,
    "kmeans": models.kmeans_job,
    "ridge": models.ridge_job,
    "least-squares": models.least_squares_job,
    "logistic-regression": models.logistic_regression_job,
    "naive-bayes": models.naive_bayes_job,
    "factorize": models.factorize_job,
    "stream-column-means": summaries.stream_column_means,
    "stream-daily-means": summaries.stream_daily_means,
    "stream-covariance": summaries.stream_covariance,
    "stream-dot-products": stream_dot_products,
    "stream-project-rows": stream_project_rows,
    "stream-cell-upsert": keyed.stream_cell_upsert,
    "stream-current-means": keyed.stream_current_means,
    "stream-transpose-times": keyed.stream_transpose_times,
}


def main(argv: Sequence[str] | None = None) -> int:
    args = vars(build_parser().parse_args(argv))
    command = args.pop("command")
    job = COMMANDS[command]
    try:
        stream_run = job(
            get_session(f"rowloom {command}"), **_build_job_arguments(job, args)
        )
        if stream_run is not None:
            stream_run.wait()
    except MatrixError as error:
        print(f"rowloom {command}: {error}", file=sys.stderr)
        return 1
    return 0


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="rowloom", description="Jobs on large dense and sparse matrices."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, job in COMMANDS.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0]
        subparser = subparsers.add_parser(
            name, help=summary, description=description, allow_abbrev=False
        )
        for parameter, param_type in _get_parameters(job):
            if is_dataclass(param_type):
                for field, field_type in _get_parameters(param_type):
                    _add_argument(
                        subparser,
                        f"{parameter.name}_{field.name}",
                        field_type,
                        field.default,
                    )
            else:
                _add_argument(subparser, parameter.name, param_type, parameter.default)
    return parser


def _get_parameters(func: Callable) -> Iterator[tuple[inspect.Parameter, Any]]:
    hints = get_type_hints(func)
    return (
        (parameter, hints[name])
        for name, parameter in inspect.signature(func).parameters.items()
        if name != "spark"
    )


def _add_argument(
    parser: argparse.ArgumentParser, name: str, arg_type: Any, default: Any
) -> None:
    kwargs: dict[str, Any] = {}
    if isinstance(arg_type, UnionType):
        arg_type = get_args(arg_type)[0]
    if get_origin(arg_type) is Sequence:
        kwargs["nargs"], arg_type = "+", get_args(arg_type)[0]
    if issubclass(arg_type, Enum):
        kwargs["metavar"] = "|".join(member.value for member in arg_type)
    kwargs |= (
        {"action": "store_true"}
        if arg_type is bool
        else {"type": date.fromisoformat if arg_type is date else arg_type}
    )
    if default is inspect.Parameter.empty:
        parser.add_argument(name, **kwargs)
    else:
        help_text = (
            f"default: {getattr(default, 'value', default)}" if default else None
        )
        parser.add_argument(
            f"--{name.replace('_', '-')}", default=default, help=help_text, **kwargs
        )


def _build_job_arguments(job: Callable, args: dict[str, Any]) -> dict[str, Any]:
    """Rebuild the job's dataclass arguments from their flattened CLI options."""
    for parameter, param_type in _get_parameters(job):
        if is_dataclass(param_type):
            field_values = [
                args.pop(f"{parameter.name}_{field.name}")
                for field, _ in _get_parameters(param_type)
            ]
            args[parameter.name] = param_type(*field_values)
    return args
