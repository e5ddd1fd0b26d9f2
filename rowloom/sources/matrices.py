"""Read and write stored matrices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType, UserDefinedType

from rowloom.cluster.files import HadoopPath
from rowloom.errors import InputError
from rowloom.matrix import Layout, Matrix, get_records_df
from rowloom.sources.binary_vectors import read_binary_vectors
from rowloom.sources.output import staged_output
from rowloom.sources.sequence_files import is_sequence_file
from rowloom.sources.tables import is_table, read_table

# Ingestion date and event time, in UTC. These columns are null for files that lack them.
LOAD_FIELDS = "load_date date, written_at timestamp_ntz"


def get_record_schema(layout: Layout) -> str:
    return f"row_id bigint, {layout.ddl}, {LOAD_FIELDS}"


def read_records(
    spark: SparkSession, path: str, layout: Layout | None = None
) -> DataFrame:
    """Read unvalidated matrix records from Parquet files, binary vector files or a versioned table.

    Records are read with the schema of `layout`. If omitted, the layout is inferred from a single file.
    """
    sample_file = _find_sample_file(spark, path)
    if is_table(spark, path):
        records = read_table(spark, path)
    elif sample_file is not None and is_sequence_file(sample_file):
        records = read_binary_vectors(spark, path, layout)
    else:
        return spark.read.schema(
            get_record_schema(layout or infer_stored_layout(spark, sample_file))
        ).parquet(path)
    return records.to(StructType.fromDDL(get_record_schema(Layout.of(records))))


def read_matrix(
    spark: SparkSession,
    path: str,
    id_col: str,
    vec_col: str,
    file_format: str = "parquet",
) -> DataFrame:
    """Read a table with an integer key and a numeric array or MLlib vector as unvalidated dense rows of doubles."""
    df = spark.read.format(file_format).load(path)
    vec = col(vec_col)
    if isinstance(df.schema[vec_col].dataType, UserDefinedType):
        # Import lazily because MLlib is slow to load and every Python worker imports this module.
        from pyspark.ml.functions import vector_to_array

        vec = vector_to_array(vec)
    return df.select(
        col(id_col).cast("bigint").alias("row_id"),
        vec.cast("array<double>").alias("vec"),
    )


def read_labels(spark: SparkSession, path: str) -> DataFrame:
    """Read class labels. Each `row_id` is expected to have at most one `label`."""
    return spark.read.schema("row_id bigint, label string").parquet(path)


def write_matrix(
    matrix: Matrix, path: str, replace: bool = False, num_files: int | None = None
) -> None:
    """Atomically write rows or cells as Parquet. Shuffles only if `num_files` is set."""
    records = get_records_df(matrix)
    with staged_output(records.sparkSession, path, replace) as output:
        output.write(repartition_and_sort(records, num_files))


def repartition_and_sort(records: DataFrame, num_files: int | None) -> DataFrame:
    """Repartition records into `num_files` sorted partitions, or return them unchanged if it is None.

    Row layouts are partitioned by `row_id`. Cells are also partitioned by `col_id`, so a row can span files.
    """
    if num_files is None:
        return records
    partition_keys = (
        ["row_id", "col_id"] if Layout.of(records) is Layout.CELLS else ["row_id"]
    )
    return records.repartition(num_files, *partition_keys).sortWithinPartitions(
        *partition_keys
    )


def _find_sample_file(spark: SparkSession, path: str) -> HadoopPath | None:
    """Return one data file from `path`, or None for an empty directory. Raise if the path does not exist."""
    input_path = HadoopPath(spark, path)
    sample_file = input_path.first_data_file()
    if sample_file is None and not input_path.exists():
        raise InputError(f"{path} does not exist")
    return sample_file


def infer_stored_layout(spark: SparkSession, parquet_file: HadoopPath | None) -> Layout:
    return (
        Layout.DENSE
        if parquet_file is None
        else Layout.of(spark.read.parquet(parquet_file.uri))
    )
