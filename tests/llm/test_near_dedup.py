import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from rowloom.llm import queries
from rowloom.llm.components import connected_components
from rowloom.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from rowloom.llm.near_links import NearDedupConfig
from rowloom.llm.probminhash import (
    probability_jaccard,
    compute_signatures,
    compute_weighted_shingles,
)
from tests.llm.made_up_corpus import (
    documents,
    random_text,
    count_by_columns,
    with_words_replaced,
)


def reference_weights(text):
    words = (text or "").lower().encode().split()
    counts = Counter(
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    )
    return {shingle: 1 + math.log(count) for shingle, count in counts.items()}


def reference_similarity(x, y):
    weight_pairs = Counter((x.get(shingle, 0), y.get(shingle, 0)) for shingle in x | y)
    return sum(
        count / sum(n * max(xj / xi, yj / yi) for (xj, yj), n in weight_pairs.items())
        for (xi, yi), count in weight_pairs.items()
        if xi and yi
    )


def reference_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return components


def reference_clusters(rows):
    """Cluster near-duplicates by brute-force comparison of all document pairs."""
    weights = {doc_id: reference_weights(text) for doc_id, text in rows}
    pairs = (
        (a, b)
        for a, b in combinations(weights, 2)
        if not weights[a].keys().isdisjoint(weights[b])
    )
    clusters = reference_components(
        weights,
        (p for p in pairs if reference_similarity(*map(weights.get, p)) > 0.8 - 1e-9),
    )
    return Counter(
        (doc_id, min(members), len(members), doc_id == min(members))
        for doc_id, members in clusters.items()
    )


def near_duplicate_rows():
    """Build rows with skewed clusters, a transitive chain, near-threshold pairs and boilerplate that causes LSH collisions."""
    base_text = random_text(150, 0)
    boilerplate = random_text(80, 1)
    texts = [with_words_replaced(base_text, 1 + n % 4, n) for n in range(80)] + [
        random_text(60, 2)
    ] * 30
    words = random_text(400, 3).split()
    texts += [" ".join(words[start : start + 100]) for start in range(0, 300, 10)]
    for n in range(40):
        text = f"{boilerplate} {random_text(8 + n, 100 + n)}"
        texts += [text, f"{text} {random_text(n % 30, 200 + n)}"]
    texts += [
        random_text(50, 300 + n) + " buy now while stocks last" * (n * 3)
        for n in range(10)
    ]
    random.Random(0).shuffle(texts)
    return list(enumerate(texts, -50))


def test_probability_jaccard_matches_reference():
    rng = random.Random(0)
    texts = [" ".join(rng.choices("aB", k=rng.randrange(60))) for _ in range(40)]
    shingles = compute_weighted_shingles(pa.array(texts), 5)
    for a, b in combinations(range(len(texts)), 2):
        expected = reference_similarity(
            reference_weights(texts[a]), reference_weights(texts[b])
        )
        assert probability_jaccard(
            shingles.of_text(a), shingles.of_text(b)
        ) == pytest.approx(expected)


def test_signature_match_rate_approximates_similarity():
    texts = [
        "a " * 400 + "b c d",
        "a b " + "c " * 50 + "e",
        "a",
        random_text(3000, 1),
        random_text(2000, 1),
    ]
    shingles = compute_weighted_shingles(pa.array(texts), 1)
    signatures = compute_signatures(shingles, 8000)
    for a, b in combinations(range(len(texts)), 2):
        exact_similarity = probability_jaccard(shingles.of_text(a), shingles.of_text(b))
        assert (signatures[a] == signatures[b]).mean() == pytest.approx(
            exact_similarity, abs=0.02
        )
    assert np.array_equal(
        compute_signatures(compute_weighted_shingles(pa.array(texts[1:2]), 1), 8000)[0],
        signatures[1],
    )


def test_query_matches_brute_force_reference(spark, given_shop, given_documents):
    expected = reference_clusters(
        [(row["doc_id"], row["text"]) for row in given_documents]
    )
    assert (
        count_by_columns(queries.near_duplicate_classes(spark, given_shop), "*")
        == expected
    )


def test_finds_all_near_duplicates_in_skewed_buckets(spark, any_scale):
    result_df = find_near_duplicates(
        documents(spark, near_duplicate_rows(), 4), NearDedupConfig(tile_texts=16)
    )
    assert count_by_columns(result_df, "*") == reference_clusters(near_duplicate_rows())


def test_similarity_threshold_is_inclusive(spark):
    rows = [
        (1, random_text(44, 1)),
        (2, random_text(54, 1)),
        (3, random_text(44, 2)),
        (4, random_text(55, 2)),
    ]
    result_df = find_near_duplicates(documents(spark, rows)).select(
        "doc_id", "class_id"
    )
    assert dict(result_df.collect()) == {1: 1, 2: 1, 3: 3, 4: 4}


def test_edge_case_rows_deduplicate_to_one_full_row_per_cluster(odd_docs):
    deduped_df = drop_near_duplicates(odd_docs)
    assert deduped_df.dtypes == odd_docs.dtypes
    assert count_by_columns(deduped_df, "doc_id") == Counter(
        (doc_id,) for doc_id in (1, 4, None, 6, 6, -(2**63), 2**63 - 1, 7, 8)
    )


def test_empty_input_returns_no_clusters(no_docs):
    assert find_near_duplicates(no_docs).collect() == []


def test_connected_components_on_shuffled_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(300), 300)
    edges = [
        *zip(path, path[1:]),
        *((500, leaf) for leaf in range(400, 600)),
        (700, 701),
        (701, 700),
    ]
    components = reference_components({node for edge in edges for node in edge}, edges)
    result_df = connected_components(
        spark.createDataFrame(edges, "left bigint, right bigint")
    )
    assert count_by_columns(result_df, "*") == Counter(
        (node, min(members))
        for node, members in components.items()
        if node > min(members)
    )
