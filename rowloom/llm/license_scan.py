"""Detect license notices anywhere in a text, using only DataFrame functions.

Texts are split into three-word shingles, ignoring case and punctuation. MinHash bands are computed for each sliding
window and joined against the template bands. Each candidate template is then verified: enough of its shingles must
match exactly within the span of text where the notice is expected.

Templates are indexed in chunks short enough that each fits entirely within some window. This gives a lower bound
on the Jaccard similarity between a chunk and its window, which determines the number of bands.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat_ws,
    explode,
    explode_outer,
    get,
    greatest,
    inline,
    least,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
)

from rowloom.errors import TooLargeError
from rowloom.functions.vectors import typed_literal
from rowloom.llm.documents import id_column, text_column
from rowloom.llm.license_templates import TEMPLATES, Template

SHINGLE_WORDS = 3
WINDOW_SHINGLES = 12
WINDOW_STEP = 8
# Limits the size of the broadcast band index, which takes about 500 bytes per word.
MAX_TEMPLATE_WORDS = 200_000

_PIECE_SHINGLES = WINDOW_SHINGLES - WINDOW_STEP + 1
_WORD = r"[\p{L}\p{N}]+"


def band_count(miss_probability: float, band_rows: int) -> int:
    """Return the number of bands that keeps a template chunk's false negative rate within `miss_probability`.

    The worst case is a single-shingle template. Longer chunks share at least half of their shingles with the window,
    so they are no more likely to be missed.
    """
    similarity = 1 / (WINDOW_SHINGLES + 1)
    return math.ceil(math.log(miss_probability) / math.log1p(-(similarity**band_rows)))


def find_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_containment: float = 0.8,
    miss_probability: float = 1e-4,
    band_rows: int = 1,
) -> DataFrame:
    """Return one row per `doc_id` and `license` with its highest `containment` (fraction of template shingles found).

    Texts without a notice are omitted. Rows with the same id are treated as one document, as are all rows with a
    null id. The texts are scanned once, and only the spans around band collisions are shuffled.
    """
    if not 0.5 <= min_containment <= 1 or not 0 < miss_probability < 1:
        raise ValueError(
            "min_containment must be from 0.5 to 1, and miss_probability between 0 and 1"
        )
    bands = band_count(miss_probability, band_rows)
    catalog = _build_template_catalog(docs.sparkSession, templates)
    chunks = _band_keys(catalog, _PIECE_SHINGLES, _PIECE_SHINGLES, bands, band_rows)
    index = chunks.select(
        "band_key",
        "template",
        col("first").alias("piece_start"),
        size("words").alias("length"),
    )

    texts = docs.select(id_column(), _extract_words(text_column()))
    collisions = _band_keys(texts, WINDOW_SHINGLES, WINDOW_STEP, bands, band_rows).join(
        broadcast(index), "band_key"
    )
    # Pad the span to allow for the chunk's offset within its window and for words inserted into the notice.
    margin = WINDOW_SHINGLES + (col("length") / 4).cast("int")
    start = greatest(col("first") - col("piece_start") - margin, lit(0))
    span = array_join(F.slice("words", start + 1, col("length") + 2 * margin), " ")
    candidates = collisions.select(
        "doc_id", "template", span.alias("stretch")
    ).distinct()

    template_shingles = catalog.select(
        "template", "license", "family", array_distinct(_shingles()).alias("wanted")
    )
    containment = size(array_intersect("wanted", _shingles())) / size("wanted")
    verified = (
        candidates.withColumn("words", split("stretch", " "))
        .join(broadcast(template_shingles), "template")
        .groupBy("doc_id", "family", "license")
        .agg(F.max(containment).alias("containment"))
        .where(col("containment") >= min_containment)
    )
    family_max = F.max("containment").over(Window.partitionBy("doc_id", "family"))
    return (
        verified.withColumn("best", family_max)
        .where("containment = best")
        .select("doc_id", "license", "containment")
    )


def licenses_by_document(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """Aggregate `find_licenses` matches into sorted `licenses` and the highest `containment` (or 0) for every id."""
    combined = matches.unionByName(docs.select(id_column()), allowMissingColumns=True)
    return combined.groupBy("doc_id").agg(
        sort_array(collect_set("license")).alias("licenses"),
        coalesce(F.max("containment"), lit(0.0)).alias("containment"),
    )


def _build_template_catalog(
    spark: SparkSession, templates: Sequence[Template]
) -> DataFrame:
    entries = [
        {"template": template_id, **template._asdict()}
        for template_id, template in enumerate(templates)
    ]
    table = typed_literal(
        entries, "array<struct<template:int,license:string,family:string,text:string>>"
    )
    catalog = (
        spark.range(0, 1, 1, 1)
        .select(inline(table))
        .select("*", _extract_words(col("text")))
        .drop("text")
    )
    min_words, total_words = catalog.agg(
        F.min(size("words")), F.sum(size("words"))
    ).first()
    if not templates or min_words < SHINGLE_WORDS:
        raise ValueError(
            f"there must be templates, each of at least {SHINGLE_WORDS} words"
        )
    if total_words > MAX_TEMPLATE_WORDS:
        raise TooLargeError(f"the templates have more than {MAX_TEMPLATE_WORDS} words")
    return catalog


def _extract_words(text: Column) -> Column:
    return regexp_extract_all(lower(text), lit(_WORD), 0).alias("words")


def _shingles(hashed: bool = False) -> Column:
    def build_shingle(start: Column) -> Column:
        words = [col("words")[start + offset] for offset in range(SHINGLE_WORDS)]
        return F.hash(*words) if hashed else concat_ws(" ", *words)

    last_start = size("words") - SHINGLE_WORDS
    return transform(when(last_start >= 0, sequence(lit(0), last_start)), build_shingle)


def _band_keys(
    df: DataFrame, window_size: int, step: int, bands: int, band_rows: int
) -> DataFrame:
    """Return one row per band of each window over `words`, with its `first` shingle index and its `band_key`.

    Each window's shingles are expanded into scalar columns so that the MinHash values are computed with codegen.
    The last window is padded by repeating the last shingle, which does not affect those values.
    """
    num_shingles = size("hashes")
    window_starts = sequence(
        lit(0), greatest(num_shingles - (window_size - step) - 1, lit(0)), lit(step)
    )
    # Use `explode_outer` so that Spark does not infer a filter that recomputes the shingles.
    windows = df.withColumn("hashes", _shingles(hashed=True)).withColumn(
        "first", explode_outer(when(num_shingles > 0, window_starts))
    )
    shingle_cols = {
        f"shingle{offset}": coalesce(
            get("hashes", least(col("first") + offset, num_shingles - 1)), lit(0)
        )
        for offset in range(window_size)
    }
    banded = (
        windows.where(col("first").isNotNull()).withColumns(shingle_cols).drop("hashes")
    )
    banded = banded.withColumn("band", explode(sequence(lit(0), lit(bands - 1))))
    minhashes = (
        least(*(F.hash("band", lit(row), column) for column in shingle_cols))
        for row in range(band_rows)
    )
    return banded.select(
        *df.columns, "first", xxhash64("band", *minhashes).alias("band_key")
    )
