"""Atomic writes to output directories.

A job writes to a hidden staging directory next to its target and commits with a rename once all writes succeed.
An interrupted job therefore leaves no partial output at the target path and is safe to rerun.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from concurrent.futures import Future, wait
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from rowloom.cluster.files import HadoopPath
from rowloom.cluster.threads import run_in_background
from rowloom.errors import OutputExistsError

# Readers of the output directory skip names that start with an underscore.
QUARANTINE = "_quarantine"
_GRACE_PERIOD_SECONDS = 5


class StagedOutput:
    """Uncommitted contents of an output directory: the main data files and side outputs in subdirectories."""

    def __init__(self, spark: SparkSession, staging: HadoopPath):
        self.spark = spark
        self._staging = staging
        self._main = staging / "main"
        self._attachments = staging / "attachments"
        self._pending: list[Future] = []
        self._tag = uuid.uuid4().hex

    @property
    def data_path(self) -> str:
        """The staging path for the main data files."""
        return self._main.uri

    def work_folder(self, name: str) -> HadoopPath:
        """Return a scratch directory for files to be moved into the output. It is removed when the job ends."""
        return self._staging / f"work-{name}"

    def write(self, df: DataFrame) -> None:
        df.write.parquet(self.data_path)

    def attach(self, name: str, df: DataFrame) -> None:
        """Write a Parquet side output asynchronously."""

        def write() -> None:
            self.spark.sparkContext.addJobTag(self._tag)
            df.write.parquet(f"{self._attachments.uri}/{name}")

        self._pending.append(run_in_background(self.spark, write))

    def quarantine(self, rejected_df: DataFrame, side: str | None = None) -> None:
        """Quarantine invalid records. Tasks usually produce only a few each, so rebalance to avoid small files."""
        self.attach(
            f"{QUARANTINE}/{side}" if side else QUARANTINE,
            rejected_df.hint("rebalance"),
        )

    def attach_text(self, name: str, text: str) -> None:
        (self._attachments / name).write_bytes(text.encode())

    def abandon(self) -> None:
        """Cancel pending side output writes so that a failed job does not block on them."""
        while wait(self._pending, _GRACE_PERIOD_SECONDS).not_done:
            self.spark.sparkContext.cancelJobsWithTag(self._tag)

    def assemble(self) -> HadoopPath:
        """Wait for side outputs, move them into the main directory and return it. Re-raises any write failure."""
        for future in self._pending:
            future.result()
        self._main.make_folder()
        for name in self._attachments.child_names():
            (self._attachments / name).move_to(self._main / name)
        return self._main


def require_path_absent(spark: SparkSession, path: str) -> None:
    if HadoopPath(spark, path).exists():
        raise OutputExistsError(f"{path} already exists")


@contextmanager
def staged_output(
    spark: SparkSession, path: str, replace: bool = False
) -> Iterator[StagedOutput]:
    """Stage writes and commit them to `path` on success. The path must not exist unless `replace` is set.

    Replaced output is not deleted: it is moved to a hidden sibling directory, `.<name>.replaced-<id>`.
    """
    target = HadoopPath(spark, path)
    if not replace:
        require_path_absent(spark, path)
    run_id = uuid.uuid4().hex[:12]
    staging_dir = target.sibling(f".{target.name}.staging-{run_id}")
    output = StagedOutput(spark, staging_dir)
    try:
        yield output
        assembled_dir = output.assemble()
        if replace and target.exists():
            target.move_to(target.sibling(f".{target.name}.replaced-{run_id}"))
        assembled_dir.move_to(target)
    finally:
        output.abandon()
        staging_dir.remove()
