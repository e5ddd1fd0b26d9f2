"""Corpus preprocessing pipeline: toxicity filtering, deduplication, source mixing and tokenization.

Each stage takes the session, the previous stage's output and the directory of input tables. All stages except
the last preserve their input columns, including extra ones. Null text is treated as empty, and empty input
produces empty output. Null ids pass through, and deduplication keeps only one copy of repeated rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import sha2

from rowloom.cluster.scratch import materialize, delete_scratch_tables
from rowloom.llm.bpe import encode_and_decode
from rowloom.llm.documents import lower_ascii
from rowloom.llm.exact_dedup import drop_exact_duplicates
from rowloom.llm.near_dedup import drop_near_duplicates
from rowloom.llm.queries import (
    BYTE_TOKENIZER,
    read_text_table,
    train_toxicity_model,
    build_training_mix,
)
from rowloom.llm.token_ids import get_tokenizer_uri
from rowloom.llm.toxicity import drop_toxic


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the labelled documents in `sf_dir` and drop the documents it flags."""
    return drop_toxic(
        docs,
        train_toxicity_model(
            read_text_table(spark, sf_dir), read_text_table(spark, sf_dir, "labels")
        ),
    )


def without_exact_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the document with the largest id."""
    return drop_exact_duplicates(docs, lower_ascii, keep="largest")


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near-duplicates."""
    return drop_near_duplicates(docs)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the sources to their target weights. A document sampled twice produces two identical rows."""
    return build_training_mix(docs).documents()


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, returning `doc_id`, `n_tokens`, `token_ids` and the SHA-256 of the decoded text."""
    tokenized_df = encode_and_decode(docs, get_tokenizer_uri(BYTE_TOKENIZER))
    return tokenized_df.withColumn("decoded_sha256", sha2("decoded", 256)).drop(
        "decoded"
    )


PIPELINE_STAGES = [
    ("toxicity", without_toxic),
    ("exact_dedup", without_exact_copies),
    ("near_dedup", without_near_copies),
    ("mix_sources", mixed),
    ("bpe", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on the documents in `sf_dir`, materializing each stage's output as Parquet."""
    docs = read_text_table(spark, sf_dir)
    for name, stage in PIPELINE_STAGES:
        previous_docs = docs
        docs = materialize(stage(spark, docs, sf_dir), name)
        delete_scratch_tables(previous_docs)
    return docs
