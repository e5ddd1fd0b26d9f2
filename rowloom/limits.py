"""Size thresholds used to select execution strategies. Each is a Spark config option with a default."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession

from rowloom.errors import TooLargeError

DOUBLE_BYTES = 8


@dataclass(frozen=True)
class ConfigLimit:
    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum size of a lookup table or weight set to broadcast. Larger ones use a shuffle join.
BROADCAST_BYTES = ConfigLimit("spark.rowloom.broadcastBytes", 64 << 20)
# Maximum size of a dense array (a mean, a covariance matrix, a block of vectors) processed by one task.
MODEL_BYTES = ConfigLimit("spark.rowloom.modelBytes", 128 << 20)
# Maximum size of the basis that an eigensolver keeps on the driver.
BASIS_BYTES = ConfigLimit("spark.rowloom.basisBytes", 1 << 30)
# Size of the sparse matrix band held by one iterative solver task: the cells of its rows, plus one vector per row.
BAND_BYTES = ConfigLimit("spark.rowloom.bandBytes", 512 << 20)
# Average bytes of scaled vectors summed per task in a product with dense rows.
SUM_BYTES = ConfigLimit("spark.rowloom.sumBytes", 128 << 20)
# A join key with more rows than this is treated as skewed and split across several tasks.
KEY_ROWS = ConfigLimit("spark.rowloom.keyRows", 1_000_000)
# Sparse products split rows into segments of about this many entries.
SEGMENT_ENTRIES = ConfigLimit("spark.rowloom.segmentEntries", 16_384)
# Average number of multiplications per task in a sparse product.
TILE_TERMS = ConfigLimit("spark.rowloom.tileTerms", 8_000_000)
# Rows per bucket of a keyed table, and therefore per merge task.
BUCKET_ROWS = ConfigLimit("spark.rowloom.bucketRows", 2_000_000)
# Input split size per task when decoding a SequenceFile of binary vectors.
SPLIT_BYTES = ConfigLimit("spark.rowloom.splitBytes", 32 << 20)


def fits_in_task_memory(spark: SparkSession, num_elements: int) -> bool:
    """Return whether a dense array of `num_elements` doubles fits within `MODEL_BYTES`."""
    return num_elements * DOUBLE_BYTES <= MODEL_BYTES.of(spark)


def require_fits_in_task_memory(
    spark: SparkSession, num_elements: int, description: str
) -> None:
    if not fits_in_task_memory(spark, num_elements):
        raise TooLargeError(
            f"{description} takes {num_elements * DOUBLE_BYTES} bytes, more than {MODEL_BYTES.key} allows"
        )
