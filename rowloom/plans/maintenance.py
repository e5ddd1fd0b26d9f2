"""Jobs that incrementally update a stored table. Each is idempotent and safe to rerun after an interruption.

Read the tables with `read_table`. The summary and scoring jobs drop invalid records without quarantining
them; use `validate_job` to list those. A row or summary table keeps the width of its initial load and
enforces it on all later loads.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    concat,
    count,
    lit,
    sha2,
    struct,
    to_json,
    unix_date,
    xxhash64,
)

from rowloom.cluster.sizes import collect_or_raise
from rowloom.errors import InputError, ShapeError
from rowloom.functions.rules import ROW_KEY_RULES, not_null_rule
from rowloom.matrix import Layout
from rowloom.operators.layout import to_sparse
from rowloom.operators.means import column_sums
from rowloom.operators.scoring import dot_products
from rowloom.operators.validation import common_width, screen
from rowloom.plans.inputs import require_rows, validate_input, make_width_resolver
from rowloom.plans.stages import compute_input_fingerprint
from rowloom.sources.matrices import read_records
from rowloom.sources.output import QUARANTINE
from rowloom.sources.side_files import read_weights, weights_width
from rowloom.sources.tables import PART, KeyedTable, MergeRule, SnapshotTable

_EPOCH = date(1970, 1, 1)
_MAX_LOADS = 100_000
_MAX_NAMES = 100_000


class _NameMetadata(NamedTuple):
    """Score table metadata for one named vector: its partition, input fingerprint and last upsert action."""

    part: int
    fingerprint: str
    action: str


def summarise_loads_job(
    spark: SparkSession,
    input_path: str,
    table_path: str,
    *,
    loads: Sequence[date] = (),
    layout: Layout | None = None,
    width: int | None = None,
) -> None:
    """Write the row count and column sums of the given loads (all by default), overwriting their existing summaries.

    If a load no longer has any valid records, its summary is deleted.
    """
    records = read_records(spark, input_path, layout)
    table = SnapshotTable(
        spark, table_path, "load_date date, n bigint, sums array<double>"
    )
    width = _resolve_table_width(table, records, width)
    if loads:
        records = records.where(col("load_date").isin(list(loads)))
    else:
        load_date_rows = collect_or_raise(
            records.select("load_date").dropna().distinct(), _MAX_LOADS, "loads"
        )
        loads = [row["load_date"] for row in load_date_rows]
    matrix = require_rows(
        screen(records, width, also=[not_null_rule("load_date")]).matrix, input_path
    )
    summaries = column_sums(matrix, ["load_date"]).withColumn(
        PART, unix_date("load_date")
    )
    table.replace_parts(
        summaries, (str((load_date - _EPOCH).days) for load_date in loads), width=width
    )


def upsert_rows_job(
    spark: SparkSession,
    input_path: str,
    table_path: str,
    *,
    max_loads: int | None = None,
    layout: Layout | None = None,
    width: int | None = None,
) -> None:
    """Upsert new daily loads, oldest first, into a table that holds the latest vector for each row.

    The table tracks merged loads, and later runs skip them. If a merged load has changed, e.g. due to a
    late-arriving file, the job fails without modifying the table; assign such records a new load date. Invalid
    records are written to a nested `_quarantine` table.
    """
    records = read_records(spark, input_path, layout)
    schema = f"row_id bigint, written_at timestamp_ntz, {Layout.of(records).ddl}, n_records bigint"
    table = KeyedTable(spark, table_path, schema, ["row_id"])
    merged_loads = table.notes.get("loads", {})
    source_loads = _compute_load_checksums(records)
    if None in source_loads:
        raise InputError(
            f"{input_path} has records without a load_date, which could not be merged exactly once"
        )
    if changed_loads := sorted(
        load
        for load in source_loads.keys() & merged_loads.keys()
        if source_loads[load] != merged_loads[load]
    ):
        raise InputError(
            f"the loads {', '.join(changed_loads)} were already merged, but with other records than now"
        )
    new_loads = {
        load: source_loads[load]
        for load in sorted(source_loads.keys() - merged_loads.keys())[:max_loads]
    }
    if not new_loads:
        return
    width = _resolve_table_width(table, records, width)
    new_records = records.where(
        col("load_date").isin(list(map(date.fromisoformat, new_loads)))
    )
    validation = screen(new_records, width, finite=True, also=ROW_KEY_RULES)
    # Use the next table version as the partition id, so retrying an interrupted merge overwrites the same partition.
    partition_id = table.version + 1
    quarantine = SnapshotTable(
        spark, f"{table_path}/{QUARANTINE}", validation.rejected.schema
    )
    quarantine.replace_parts(
        validation.rejected.hint("rebalance").withColumn(PART, lit(partition_id)),
        [str(partition_id)],
    )
    valid_rows = (
        require_rows(validation.matrix, input_path).keep("row_id", "written_at").rows
    )
    table.merge(
        valid_rows, MergeRule.NEWEST, loads=merged_loads | new_loads, width=width
    )


def rescore_job(
    spark: SparkSession,
    input_path: str,
    weights_path: str,
    table_path: str,
    *,
    layout: Layout | None = None,
    width: int | None = None,
) -> None:
    """Create a matrix's score table, or incrementally update it for a new release of the weights.

    The table is partitioned by vector name. Only new and changed vectors are scored; unchanged partitions are left
    untouched and those of removed vectors are deleted. If the matrix itself has changed, every vector is rescored.
    """
    find_width = make_width_resolver(partial(weights_width, spark, weights_path))
    validation = validate_input(
        spark, input_path, layout, width, finite=True, find_width=find_width
    )
    matrix = require_rows(validation.matrix, input_path)
    weights = read_weights(spark, weights_path, matrix.width, finite=True)
    table = SnapshotTable(spark, table_path, "row_id bigint, name string, score double")
    partition_key = xxhash64("name")
    # Sorted non-zero entries are a canonical form, so numerically equal vectors get the same fingerprint.
    vector_json = to_json(struct("size", "entries"))
    fingerprint = sha2(
        concat(lit(compute_input_fingerprint(spark, input_path)), vector_json), 256
    )
    weight_fingerprints = to_sparse(weights).rows.select(
        "name", partition_key.alias(PART), fingerprint.alias("fingerprint")
    )
    stored_metadata = _read_name_metadata(table)
    new_metadata = {
        row["name"]: _NameMetadata(
            row[PART],
            row["fingerprint"],
            _get_upsert_action(stored_metadata.get(row["name"]), row["fingerprint"]),
        )
        for row in collect_or_raise(weight_fingerprints, _MAX_NAMES, "named vectors")
    }
    stale_partitions = {
        metadata.part for metadata in new_metadata.values() if metadata.action != "kept"
    }
    stale_partitions |= {
        stored_metadata[name].part
        for name in stored_metadata.keys() - new_metadata.keys()
    }
    if not stale_partitions and table.notes.get("release") == weights_path:
        return
    scores = dot_products(
        matrix.keep("row_id"),
        weights.with_rows(weights.rows.where(partition_key.isin(stale_partitions))),
    )
    table.replace_parts(
        scores.withColumn(PART, partition_key),
        map(str, stale_partitions),
        release=weights_path,
        names=new_metadata,
    )


def read_score_table(spark: SparkSession, table_path: str) -> DataFrame:
    """Read the stored scores, with the latest release's `action` for each name: inserted, updated or kept."""
    table = SnapshotTable(spark, table_path)
    actions = [
        {"name": name, "action": metadata.action}
        for name, metadata in _read_name_metadata(table).items()
    ]
    schema = pa.schema({"name": pa.string(), "action": pa.string()})
    actions_df = spark.createDataFrame(pa.Table.from_pylist(actions, schema))
    return (
        table.read()
        .join(broadcast(actions_df), "name")
        .select("row_id", "name", "score", "action")
    )


def _resolve_table_width(
    table: SnapshotTable, records: DataFrame, declared_width: int | None
) -> int:
    """Return the table's stored width. For an empty table, use `declared_width` or infer it from all records."""
    stored_width = table.notes.get("width") if table.parts else None
    if stored_width is None:
        return common_width(records) if declared_width is None else declared_width
    if declared_width not in (None, stored_width):
        raise ShapeError(f"the table is {stored_width} wide, not {declared_width}")
    return stored_width


def _compute_load_checksums(records: DataFrame) -> dict[str | None, list[int]]:
    """Return each load's record count and a checksum of its ids and timestamps, without reading the vectors."""
    checksum = array(count("*"), F.sum(F.hash("row_id", "written_at"))).alias(
        "checksum"
    )
    load_checksums = records.groupBy(col("load_date").cast("string").alias("load")).agg(
        checksum
    )
    return {
        row["load"]: row["checksum"]
        for row in collect_or_raise(load_checksums, _MAX_LOADS, "loads")
    }


def _read_name_metadata(table: SnapshotTable) -> dict[str, _NameMetadata]:
    return {
        name: _NameMetadata(*fields)
        for name, fields in table.notes.get("names", {}).items()
    }


def _get_upsert_action(stored_metadata: _NameMetadata | None, fingerprint: str) -> str:
    if stored_metadata is None:
        return "inserted"
    return "kept" if stored_metadata.fingerprint == fingerprint else "updated"
