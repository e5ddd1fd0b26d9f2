"""Column sums without rounding error, for totals from which rows are later subtracted."""

from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, greatest, lit, log2, pmod

from rowloom.limits import require_fits_in_task_memory
from rowloom.matrix import RowMatrix
from rowloom.operators.layout import explode_elements

# Every finite double is an integer multiple of 2 to this power.
_SMALLEST_EXPONENT = -1074
UNITS_PER_ONE = 2**-_SMALLEST_EXPONENT

_MANTISSA_BITS = 53
# Each bucket of this many exponents shares a scale, at which its values are integers below 2 ** 63.
_EXPONENTS_PER_SCALE = 8


def compute_exact_column_sums(matrix: RowMatrix) -> list[int]:
    """Return each column's sum as an integer scaled by `UNITS_PER_ONE`. All values must be finite.

    Spark sums the values as integers, grouped by column and exponent bucket, and returns one row per group.
    """
    require_fits_in_task_memory(matrix.spark, matrix.width, "the column sums")
    lsb_exponent = floor(log2(F.abs("value"))) - _MANTISSA_BITS
    scale = greatest(
        lsb_exponent - pmod(lsb_exponent, lit(_EXPONENTS_PER_SCALE)),
        lit(_SMALLEST_EXPONENT),
    )
    elements = (
        explode_elements(matrix.keep())
        .where(col("value") != 0)
        .withColumn("scale", scale)
    )
    integer_value = (
        (col("value") / F.pow(2.0, "scale")).cast("bigint").cast("decimal(28, 0)")
    )
    sums = [0] * matrix.width
    for col_id, exponent, total in (
        elements.groupBy("col_id", "scale").agg(F.sum(integer_value)).collect()
    ):
        sums[col_id] += int(total) << exponent - _SMALLEST_EXPONENT
    return sums
