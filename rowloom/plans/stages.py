"""Stage checkpointing for restartable jobs: a rerun skips completed stages and runs only the remaining ones."""

from __future__ import annotations

import json
from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import SparkSession
from pyspark.sql.functions import bit_xor, count, xxhash64

from rowloom.cluster.files import HadoopPath
from rowloom.errors import InputError, OutputExistsError
from rowloom.sources.output import StagedOutput, staged_output

Result = TypeVar("Result")

_LINEAGE_FILE = "_origin.json"


def compute_input_fingerprint(spark: SparkSession, path: str) -> str:
    """Hash the path, size and modification time of every input file, without opening the files."""
    input_path = HadoopPath(spark, path)
    if not input_path.exists() and input_path.first_data_file() is None:
        raise InputError(f"{path} does not exist")
    files = spark.read.format("binaryFile").load(path, recursiveFileLookup=True)
    file_count, digest = files.agg(
        count("*"), bit_xor(xxhash64("path", "length", "modificationTime"))
    ).first()
    return f"{file_count} files, {digest}"


class StageCheckpoints:
    """Records the input fingerprints and options of each completed stage, so that stale output is not reused."""

    def __init__(self, spark: SparkSession, *input_paths: str, **options: object):
        self._spark = spark
        fingerprints = [compute_input_fingerprint(spark, path) for path in input_paths]
        self._origin = json.dumps({"inputs": fingerprints, **options}, sort_keys=True)

    def run(
        self, path: str, build_stage: Callable[[StagedOutput], Result]
    ) -> Result | None:
        """Run `build_stage` and return its result, or return None if the stage has already completed."""
        stage_dir = HadoopPath(self._spark, path)
        if not stage_dir.exists():
            with staged_output(self._spark, path) as output:
                output.attach_text(_LINEAGE_FILE, self._origin)
                return build_stage(output)
        lineage_file = stage_dir / _LINEAGE_FILE
        if (
            not lineage_file.exists()
            or lineage_file.read_bytes().decode() != self._origin
        ):
            raise OutputExistsError(
                f"{path} already exists, but was not made from this input with these options"
            )
        return None
