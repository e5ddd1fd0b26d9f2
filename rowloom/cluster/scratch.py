"""Intermediate tables in the shared folder that the cluster names in `spark.checkpoint.dir`.

Each application makes one uniquely named folder there and removes that folder when it ends.
"""

from __future__ import annotations

import tempfile
import threading
import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count_if, lit

from rowloom.cluster.files import HadoopPath
from rowloom.errors import MatrixError

CHECKPOINT_DIR = "spark.checkpoint.dir"

_application_dirs: dict[tuple[str, str], str] = {}
_table_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_lock = threading.Lock()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. Falls back to the temp directory in local mode only."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master == "local" or sc.master.startswith("local["):
        return tempfile.gettempdir()
    raise MatrixError(f"set {CHECKPOINT_DIR} to a folder that every executor can reach")


def new_scratch_path(spark: SparkSession, hint: str) -> str:
    """Return a unique scratch path without creating it. It is cleaned up when the application exits."""
    checkpoint_dir = get_checkpoint_dir(spark)
    cache_key = spark.sparkContext.applicationId, checkpoint_dir
    with _lock:
        if cache_key not in _application_dirs:
            app_dir = HadoopPath(spark, f"{checkpoint_dir}/rowloom-{uuid.uuid4().hex}")
            app_dir.make_folder()
            app_dir.remove_at_exit()
            _application_dirs[cache_key] = app_dir.uri
    return f"{_application_dirs[cache_key]}/{hint}-{uuid.uuid4().hex[:12]}"


def materialize(frame: DataFrame, hint: str = "table") -> DataFrame:
    """Write `frame` to a scratch table and read it back. This truncates lineage and survives executor loss."""
    spark = frame.sparkSession
    path = new_scratch_path(spark, hint)
    # Sums and 64-bit ids have high cardinality, so dictionary encoding would only slow down the write.
    frame.write.option("parquet.enable.dictionary", "false").parquet(path)
    materialized_df = spark.read.schema(frame.schema).parquet(path)
    _table_paths[materialized_df] = path
    return materialized_df


def materialize_with_count(
    frame: DataFrame, hint: str, condition: Column | None = None
) -> tuple[DataFrame, int]:
    """Like `materialize`, but also count rows during the write (only those matching `condition`, if given)."""
    observation = Observation()
    observed_df = frame.observe(
        observation,
        count_if(lit(True) if condition is None else condition).alias("rows"),
    )
    return materialize(observed_df, hint), observation.get["rows"]


def delete_scratch_tables(*tables: DataFrame) -> None:
    """Delete scratch tables that will not be read again. DataFrames not returned by `materialize` are ignored."""
    for table in tables:
        if path := _table_paths.pop(table, None):
            HadoopPath(table.sparkSession, path).remove()
