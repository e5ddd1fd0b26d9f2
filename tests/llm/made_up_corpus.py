"""Synthetic documents for the tests."""

import random
import string
from collections import Counter

import pyarrow as pa
from pyspark.sql.functions import expr, lit

SCHEMA = pa.schema({"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()})
# Column names that the operators use internally.
CLASHING_NAMES = (
    "key doc kept content node row rows count copies size score predicted words spans token_ids n_tokens start "
    "fingerprint queue _range a.b"
).split()


def random_text(num_words, seed):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 8)))
        for _ in range(num_words)
    )


def with_words_replaced(text, count, seed):
    words = text.split(" ")
    for index in random.Random(seed).sample(range(len(words)), count):
        words[index] = f"new{seed}at{index}"
    return " ".join(words)


EDGE_CASE_ROWS = [
    (1, None, "web"),
    (2, "", "web"),
    (3, " \t\n", None),
    (4, "Same words here", "web"),
    (4, "Same words here", "web"),
    (5, "same WORDS here", "books"),
    (None, "same words here", "books"),
    (None, "a row without an id", None),
    (6, "one id", "web"),
    (6, "for two texts", "books"),
    (-(2**63), "Ünïcödé 😀 漢字\x00 İ ΟΔΟΣ e\u0301", "ünï"),
    (2**63 - 1, "x", "web"),
    (7, random_text(220_000, 7), "books"),
    (8, "z" * 60_000, "web"),
]


def documents(spark, rows, num_partitions=None):
    """Create a documents DataFrame from `(doc_id, text)` or `(doc_id, text, source)` tuples."""
    df = spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)
    )
    return df.repartition(num_partitions) if num_partitions else df


def with_clashing_columns(df):
    return df.select(
        "*",
        *(lit(name).alias(name) for name in CLASHING_NAMES),
        expr("map(1, 2) AS tags"),
    )


def count_by_columns(df, *columns):
    """Count the rows for each distinct combination of values in `columns`."""
    return Counter(map(tuple, df.select(*columns).collect()))
