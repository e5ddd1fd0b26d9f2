"""Queries that run each operator with its production settings on the text tables in a directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
    when,
)

from rowloom.cluster.scratch import new_scratch_path
from rowloom.llm.bpe import encode_and_decode
from rowloom.llm.documents import lower_ascii
from rowloom.llm.exact_dedup import find_exact_duplicates
from rowloom.llm.license_scan import find_licenses, licenses_by_document
from rowloom.llm.mixing import MixResult, mix_sources
from rowloom.llm.near_dedup import find_near_duplicates
from rowloom.llm.secret_scan import PATTERNS, RANDOM_KIND, scan_secrets
from rowloom.llm.subwords import SubwordClassifier
from rowloom.llm.token_ids import get_tokenizer_uri
from rowloom.llm.token_records import read_token_records, write_token_records
from rowloom.llm.toxicity import score_toxicity, train_toxicity
from rowloom.llm.url_filter import DEFAULT_BLOCK_RULES, classify_urls, build_site_rules

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 2
SITE_RULES = (
    ("block", "net/"),
    ("allow", "example.net/en/"),
    ("block", "example.com/de/"),
    ("allow", "org/fr/"),
)


def read_text_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Return a predicate for the holdout set: a third of the documents, whose labels must not be used in training."""
    return crc32(col("doc_id").cast("string")) % 3 == 1


def train_toxicity_model(docs: DataFrame, labels: DataFrame) -> SubwordClassifier:
    return train_toxicity(docs, labels.where(~is_held_out()))


def build_training_mix(docs: DataFrame) -> MixResult:
    """Build a mix of 1.5 times the corpus size, with round-robin source weights 3, 1, 2 and at most two epochs."""
    return mix_sources(docs, (3, 1, 2), budget_share=1.5, max_epochs=2)


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, ignoring ASCII case and keeping the largest id."""
    return find_exact_duplicates(
        read_text_table(spark, data_dir), lower_ascii, keep="largest"
    )


DUPLICATE_GROUPS_SQL = """
WITH lowered AS (
    SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
)
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = max(doc_id) OVER copies AS kept, sha256(text) AS text_sha256
FROM lowered WINDOW copies AS (PARTITION BY text)
"""


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret counts by kind, a digest of the pattern-matched spans, and all spans."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter("spans", lambda span: span["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    return scan_secrets(read_text_table(spark, data_dir), whole_matches=True).select(
        "doc_id",
        *(count_spans(pattern.kind) for pattern in PATTERNS),
        sha2(
            format_spans(F.filter("spans", lambda span: span["kind"] != RANDOM_KIND)),
            256,
        ).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        count_spans(RANDOM_KIND),
    )


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix, with its source's size and target."""
    allocation = build_training_mix(read_text_table(spark, data_dir)).allocation
    return allocation.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def stored_token_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as binary token records, then read back each record's offset, length and checksum."""
    path = new_scratch_path(spark, "token-records")
    write_token_records(
        read_text_table(spark, data_dir),
        path,
        get_tokenizer_uri(WORD_TOKENIZER),
        END_OF_DOCUMENT,
    )
    records = read_token_records(spark, path, packed=True)
    return records.select(
        "doc_id", "start", "n_tokens", crc32("token_ids").alias("ids_crc32")
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's comma-separated licenses and the containment score of the best-matching notice."""
    docs = read_text_table(spark, data_dir)
    return licenses_by_document(docs, find_licenses(docs)).select(
        "doc_id",
        size("licenses").cast("bigint").alias("n_licenses"),
        array_join("licenses", ",").alias("licenses"),
        "containment",
    )


def byte_pair_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte-level BPE token count, with digests of the token ids and the decoded text."""
    encoded = encode_and_decode(
        read_text_table(spark, data_dir), get_tokenizer_uri(BYTE_TOKENIZER), packed=True
    )
    digests = [
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    ]
    return encoded.select("doc_id", "n_tokens", *digests)


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page by the longest matching site `rule`, falling back to a blocked `category`."""
    classified = classify_urls(
        read_text_table(spark, data_dir, "pages"),
        [*build_site_rules(SITE_RULES), *DEFAULT_BLOCK_RULES],
    )
    is_site_rule = col("rule").isin([name for _, name in SITE_RULES])
    return classified.withColumns(
        {
            "rule": when(is_site_rule, col("rule")),
            "category": when(~is_site_rule, col("rule")),
        }
    )


SITE_VERDICTS_SQL = """
WITH rules(verdict, host, path) AS (
    VALUES ('block', 'net', '/'), ('allow', 'example.net', '/en/'), ('block', 'example.com', '/de/'),
           ('allow', 'org', '/fr/')
),
parts AS (
    SELECT page_id, regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host
    FROM pages
)
SELECT page_id, p.host, p.path, r.host || r.path AS rule, r.verdict
FROM parts p LEFT JOIN rules r ON ends_with('.' || p.host, '.' || r.host) AND starts_with(p.path, r.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the holdout labels."""
    docs = read_text_table(spark, data_dir)
    scored = score_toxicity(
        docs, train_toxicity_model(docs, read_text_table(spark, data_dir, "labels"))
    )
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, using five-word shingles and a similarity threshold of 0.8."""
    return find_near_duplicates(read_text_table(spark, data_dir))
