"""Write keyed scores as Parquet, or as Hadoop SequenceFiles with text keys and double values."""

from __future__ import annotations

from enum import Enum

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from rowloom.cluster.files import HadoopPath
from rowloom.errors import InputError
from rowloom.functions.writables import DOUBLE_CLASS, TEXT_CLASS
from rowloom.operators.local import create_empty_df
from rowloom.sources.output import StagedOutput, staged_output

SCORES_SCHEMA = "key string, score double"

_INPUT_FORMAT = "org.apache.hadoop.mapred.SequenceFileInputFormat"
_OUTPUT_FORMAT = "org.apache.hadoop.mapred.SequenceFileOutputFormat"
# With a single listing thread, Hadoop returns splits in input path order.
_ORDERED_LISTING_CONF = {"mapreduce.input.fileinputformat.list-status.num-threads": "1"}


class ScoreFormat(str, Enum):
    PARQUET = "parquet"
    SEQUENCE = "sequence"


def write_scores(
    scores: DataFrame,
    path: str,
    file_format: ScoreFormat = ScoreFormat.PARQUET,
    sort: bool = False,
) -> None:
    """Write `key` and `score` to a new directory. With `sort`, keys are globally sorted across files in name order.

    Sorting evaluates the scores twice, so persist them first if they are expensive to compute.
    """
    with staged_output(scores.sparkSession, path) as output:
        stage_scores(output, scores, file_format, sort)


def stage_scores(
    output: StagedOutput, scores: DataFrame, file_format: ScoreFormat, sort: bool
) -> None:
    if sort:
        # Break ties by source partition to reduce skew: many identical records can then span several files.
        scores = scores.withColumn("_source", spark_partition_id()).orderBy(
            "key", "score", "_source"
        )
    scores = scores.select("key", "score")
    if ScoreFormat(file_format) is ScoreFormat.PARQUET:
        output.write(scores)
    else:
        scores.rdd.map(tuple).saveAsHadoopFile(
            output.data_path, _OUTPUT_FORMAT, TEXT_CLASS, DOUBLE_CLASS
        )


def read_score_files(
    spark: SparkSession, path: str, numbered: bool = False
) -> DataFrame:
    """Read scores from a SequenceFile or a directory of them, with partitions and rows in file name order.

    `numbered` adds each record's global index as `position`, which requires one count per split.
    """
    input_path = HadoopPath(spark, path)
    if not input_path.exists():
        raise InputError(f"{path} does not exist")
    child_uris = (
        f"{input_path.uri}/{name}"
        for name in input_path.child_names()
        if not name.startswith(("_", "."))
    )
    files = input_path.uri if input_path.is_file() else ",".join(child_uris)
    schema = f"{SCORES_SCHEMA}, position bigint" if numbered else SCORES_SCHEMA
    if not files:
        return create_empty_df(spark, schema)
    records = spark.sparkContext.hadoopFile(
        files, _INPUT_FORMAT, TEXT_CLASS, DOUBLE_CLASS, conf=_ORDERED_LISTING_CONF
    )
    if numbered:
        records = records.zipWithIndex().map(lambda pair: (*pair[0], pair[1]))
    return spark.createDataFrame(records, schema)
