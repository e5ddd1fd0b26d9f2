"""Shared streaming infrastructure: a validated file source, a quarantine sink and exactly-once updates."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from rowloom.cluster.files import HadoopPath
from rowloom.functions.rules import ValidationRule
from rowloom.matrix import Layout, Matrix
from rowloom.operators.validation import screen
from rowloom.sources.matrices import get_record_schema
from rowloom.sources.tables import SnapshotTable

RESULT = "result"
QUARANTINE = "quarantine"
_POLL_SECONDS = 1


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger settings. Without an `interval` such as "1 minute", a run processes the available files and stops."""

    interval: str | None = None
    files_per_batch: int | None = None


AVAILABLE_NOW = TriggerConfig()


class StreamRun:
    """Manages the streaming queries of one job, which are registered individually and started together."""

    def __init__(self, spark: SparkSession, output_path: str, pace: TriggerConfig):
        self._spark = spark
        self._output_path = output_path
        self._pace = pace
        self._writers: dict[str, DataStreamWriter] = {}
        self._read_result: Callable[[], DataFrame] | None = None
        self.queries: list[StreamingQuery] = []

    def path(self, name: str = RESULT) -> str:
        return f"{self._output_path}/{name}"

    def read(
        self,
        path: str,
        layout: Layout,
        width: int | None,
        *,
        finite: bool,
        also: Sequence[ValidationRule] = (),
        side: str = "",
    ) -> Matrix:
        """Stream the valid records from the files at `path`. Invalid records are appended to the quarantine sink."""
        reader = self._spark.readStream.schema(get_record_schema(layout))
        if self._pace.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self._pace.files_per_batch)
        location = HadoopPath(self._spark, path)
        # The file source requires a directory or a glob, so a single file is passed as a glob pattern.
        source_path = (
            location.sibling(f"{{{location.name}}}").uri if location.is_file() else path
        )
        validation = screen(
            reader.parquet(source_path), width, finite=finite, also=also
        )
        self._append(
            f"{QUARANTINE}/{side}" if side else QUARANTINE, validation.rejected
        )
        return validation.matrix

    def start_appending(self, df: DataFrame) -> StreamRun:
        """Append `df` to the result directory using Spark's exactly-once file sink."""
        self._append(RESULT, df)
        return self._start(
            lambda: self._spark.read.schema(df.schema).parquet(self.path())
        )

    def start_updating(
        self,
        table: SnapshotTable,
        df: DataFrame,
        process_batch: Callable[[DataFrame, int], None],
        mode: str = "append",
    ) -> StreamRun:
        """Call `process_batch(batch_df, batch_id)` for each micro-batch. A restart may replay the last batch."""
        self._writers[RESULT] = df.writeStream.outputMode(mode).foreachBatch(
            process_batch
        )
        return self._start(table.read)

    def wait(self) -> StreamRun:
        """Block until all queries terminate. If one fails, stop the others and raise its error."""
        try:
            while not all(
                [query.awaitTermination(_POLL_SECONDS) for query in self.queries]
            ):
                continue
        finally:
            self.stop()
        return self

    def stop(self) -> None:
        for query in self.queries:
            query.stop()

    def result(self) -> DataFrame:
        """Read the current result."""
        return self._read_result()

    def _append(self, name: str, df: DataFrame) -> None:
        self._writers[name] = df.writeStream.format("parquet").option(
            "path", self.path(name)
        )

    def _start(self, read_result: Callable[[], DataFrame]) -> StreamRun:
        self._read_result = read_result
        trigger = (
            {"processingTime": self._pace.interval}
            if self._pace.interval
            else {"availableNow": True}
        )
        for name, writer in self._writers.items():
            self.queries.append(
                writer.trigger(**trigger).start(
                    checkpointLocation=self.path(f"checkpoints/{name}")
                )
            )
        return self


def is_new_batch(table: SnapshotTable, batch_id: int) -> bool:
    """Return whether the batch is not yet applied to `table`. Updates must commit their `batch` id with their rows."""
    return batch_id > table.notes.get("batch", -1)
