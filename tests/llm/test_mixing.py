import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from rowloom.llm import queries
from rowloom.llm.mixing import mix_sources
from rowloom.llm.ordering import with_running_totals
from tests.llm.made_up_corpus import EDGE_CASE_ROWS, documents, count_by_columns


@pytest.fixture
def many_ranges(configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)


def count_words(text):
    return len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def reference_targets(source_sizes):
    sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = {source: (3, 1, 2)[index % 3] for index, source in enumerate(sources)}
    targets, budget = {}, 1.5 * sum(source_sizes.values())
    while True:
        allocations = {
            source: budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        capped_sources = [
            source
            for source in weights
            if allocations[source] > 2 * source_sizes[source]
        ]
        if not capped_sources:
            return targets | allocations
        for source in capped_sources:
            targets[source] = 2 * source_sizes[source]
            budget -= targets[source]
            del weights[source]


def skewed_rows():
    rng = random.Random(0)
    weights = {
        "hot": 40,
        "B": 9,
        "a": 9,
        "é": 9,
        "😀": 9,
        "\uffff": 9,
        "tiny": 1,
        None: 14,
    }
    sources = rng.choices(list(weights), weights.values(), k=3000)
    return [
        (n, "word\u00a0more " * rng.randrange(12), source)
        for n, source in enumerate(sources)
    ]


def assert_follows_targets(allocation_df, rows):
    source_sizes, sampled_sizes = Counter(), Counter()
    for _, text, source in rows:
        source_sizes[source] += count_words(text)
    targets = reference_targets(source_sizes)
    max_doc_size = max(count_words(text) for _, text, _ in rows)
    allocation_rows = allocation_df.collect()
    assert Counter((row.doc_id, row.size) for row in allocation_rows) == Counter(
        (doc_id, count_words(text)) for doc_id, text, _ in rows
    )
    for row in allocation_rows:
        assert (row.source_size, row.target) == (
            source_sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert row.taken in (0, row.size, 2 * row.size)
        sampled_sizes[row.source] += row.taken
    assert 0 <= 1.5 * source_sizes.total() - sampled_sizes.total() < max_doc_size
    assert all(
        abs(sampled_sizes[source] - targets[source]) <= 1.5 * max_doc_size
        for source in source_sizes
    )


def test_query_allocation_matches_targets(spark, given_shop, given_documents):
    rows = [(row["doc_id"], row["text"], row["source"]) for row in given_documents]
    assert_follows_targets(queries.mixed_sources(spark, given_shop), rows)


def test_skewed_corpus_mix_is_independent_of_partitioning(spark, configure):
    baseline_df = queries.build_training_mix(
        documents(spark, skewed_rows(), 2)
    ).allocation
    assert_follows_targets(baseline_df, skewed_rows())
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    repartitioned_df = queries.build_training_mix(
        documents(spark, skewed_rows()[::-1], 7)
    ).allocation
    assert count_by_columns(baseline_df, "doc_id", "taken") == count_by_columns(
        repartitioned_df, "doc_id", "taken"
    )


def test_every_schedule_prefix_respects_source_weights(spark, many_ranges):
    mix = mix_sources(
        documents(spark, skewed_rows(), 3), {"hot": 3, None: 1}, budget_share=0.4
    )
    running_totals = Counter()
    for row in mix.schedule.orderBy("mixed_size").collect():
        running_totals[row.source] += row.size
        assert row.mixed_size == running_totals.total()
        assert abs(running_totals["hot"] / 3 - running_totals[None]) <= 11
    assert running_totals == dict(
        mix.allocation.where("copies > 0").groupBy("source").sum("taken").collect()
    )


def test_edge_case_rows_are_replicated_according_to_allocation(odd_docs, any_scale):
    mix = queries.build_training_mix(odd_docs)
    assert_follows_targets(mix.allocation, EDGE_CASE_ROWS)
    mixed_df = mix.documents()
    assert mixed_df.dtypes == odd_docs.dtypes
    copies = Counter(
        (row.doc_id, row.source)
        for row in mix.allocation.collect()
        for _ in range(row.copies)
    )
    assert count_by_columns(mixed_df, "doc_id", "source") == copies
    assert copies[4, "web"] == 4


@pytest.mark.parametrize("rows", [[], [(1, None, None), (2, " ", "a")]])
def test_empty_or_blank_input_produces_empty_mix(spark, rows):
    mix = queries.build_training_mix(documents(spark, rows))
    assert [(row.target, row.taken) for row in mix.allocation.collect()] == [
        (0, 0)
    ] * len(rows)
    assert mix.documents().collect() == []


def test_running_totals_span_range_partitions_and_include_ties(spark, many_ranges):
    totals_df = with_running_totals(
        spark.range(500).withColumn("pair", col("id") - col("id") % 2),
        ["pair"],
        n=lit(1),
    )
    assert all(row.n == row.pair + 2 for row in totals_df.collect())
