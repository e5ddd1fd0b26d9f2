import math
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql.functions import col, lit

from rowloom.llm.fingerprints import (
    MAX_DISTANCE,
    fingerprint_distance,
    fingerprint,
    fingerprint_documents,
    fingerprint_similarity,
)
from tests.llm.made_up_corpus import (
    EDGE_CASE_ROWS,
    random_text,
    count_by_columns,
    with_words_replaced,
)


def reference_digest(text):
    data = bytes(4) + (text or "").encode()
    bucket_counts = [0] * 256
    for salt, (short_lag, long_lag) in enumerate(combinations((1, 2, 3, 4), 2), 1):
        for triplet, count in Counter(
            zip(data[4:], data[4 - short_lag :], data[4 - long_lag :])
        ).items():
            hash_value = int.from_bytes([*triplet, salt], "little") * 0x9E3779B1 % 2**32
            bucket_counts[
                (hash_value ^ hash_value >> 15) * 0x85EBCA77 % 2**32 >> 24
            ] += count
    quartiles = [sorted(bucket_counts)[index] for index in (63, 127, 191)]
    levels = "".join(
        str(sum(count > quartile for quartile in quartiles)) for count in bucket_counts
    )
    ratios = "".join(
        f"{15 * quartile // max(quartiles[2], 1):x}" for quartile in quartiles[:2]
    )
    return f"{int(math.log(len(data) - 3, 1.2)):02x}{ratios}{int(levels, 4):0128x}"


def reference_difference(left, right):
    header_diffs = [
        abs(int(left[start:end], 16) - int(right[start:end], 16))
        for start, end in ((0, 2), (2, 3), (3, 4))
    ]
    levels = [
        [int(digest[4:], 16) >> shift & 3 for shift in range(0, 512, 2)]
        for digest in (left, right)
    ]
    bucket_distance = sum((0, 1, 2, 6)[abs(a - b)] for a, b in zip(*levels))
    return min(
        MAX_DISTANCE,
        bucket_distance + sum(max(diff, 12 * (diff - 1)) for diff in header_diffs),
    )


def test_fingerprints_match_reference_on_edge_case_rows(odd_docs):
    expected = Counter(
        (doc_id, reference_digest(text)) for doc_id, text, _ in EDGE_CASE_ROWS
    )
    assert count_by_columns(fingerprint_documents(odd_docs), "*") == expected
    assert reference_digest(None) == "0" * 132


def test_similarity_decreases_as_more_words_change(spark):
    text = random_text(600, 1)
    candidates = [
        *(with_words_replaced(text, count, 2) for count in (0, 6, 60, 200)),
        random_text(600, 3),
        "",
        random_text(9, 4),
    ]
    fingerprints_df = spark.createDataFrame(
        [(text, candidate) for candidate in candidates], "a string, b string"
    ).select(fingerprint(col("a")).alias("a"), fingerprint(col("b")).alias("b"))
    a, b = col("a"), col("b")
    rows = fingerprints_df.select(
        a,
        b,
        fingerprint_distance(a, b),
        fingerprint_similarity(b, a),
        fingerprint_similarity(a, lit(None)),
    ).collect()
    assert [row[2] for row in rows] == [
        reference_difference(row.a, row.b) for row in rows
    ]
    assert [row[3] for row in rows] == pytest.approx(
        [1 - row[2] / MAX_DISTANCE for row in rows]
    )
    assert (
        1 == rows[0][3] > rows[1][3] > 0.9 > rows[2][3] > rows[4][3] > rows[5][3] == 0
    )
    assert all(row[4] is None for row in rows)


def test_empty_input_returns_no_fingerprints(no_docs):
    assert fingerprint_documents(no_docs).collect() == []
