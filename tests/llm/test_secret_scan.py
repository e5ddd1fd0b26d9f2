"""All keys, tokens and passwords in this file are synthetic test data."""

import hashlib
import random
import re
from collections import Counter

import pytest

from rowloom.llm import queries
from rowloom.llm.randomness import (
    ENCODINGS,
    filter_random_tokens,
    with_randomness_p_value,
)
from rowloom.llm.secret_scan import MAX_TOKEN_LENGTH, scan_secrets
from tests.llm.made_up_corpus import EDGE_CASE_ROWS, documents

REFERENCE_PATTERNS = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]
FRAGMENTS = [
    *(
        "password",
        "PassWD",
        "secret",
        "ſecret",
        "Token",
        "apikey",
        "API_KEY",
        "AKIA",
        "MADEUP0123456789",
    ),
    *(
        "=",
        " = ",
        ":",
        ': "',
        "'",
        " ",
        "\n",
        "😀",
        "é",
        "abc",
        "hunter2",
        "0123456789ab",
        "0123456789a",
        ".",
    ),
]
NOT_RANDOM = [
    "internationalizationeffort",
    "abcdefghijklmnopqrstuvwxyz",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789",
    "usr/local/share/applications/editor",
    "a_rather_long_variable_name_here",
    "MAXIMUM_NUMBER_OF_OPEN_CONNECTIONS",
    "x1x1x1x1x1x1x1x1x1x1x1x1",
    "-" * 40,
    "31415926535897932384626",
]


def reference_spans(text, whole_matches=False):
    matches = [
        (match.start(0 if whole_matches else group), rank, match.end(group), kind)
        for rank, (kind, pattern, group, min_length) in enumerate(REFERENCE_PATTERNS)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, end, kind in sorted(matches)]


def filter_spans(row, random_ones=False):
    return [tuple(span) for span in row.spans if (span.kind == "random") == random_ones]


@pytest.mark.parametrize("whole_matches", [False, True])
def test_patterns_match_python_regex_on_fuzzed_texts(spark, whole_matches):
    rng = random.Random(0)
    texts = ["".join(rng.choices(FRAGMENTS, k=80)) for _ in range(400)]
    texts += ["token=token : abcdefgh", "😀 token=0123456789abcdef01234567 " * 3000]
    scanned_df = scan_secrets(
        documents(spark, enumerate(texts)), whole_matches=whole_matches
    )
    actual = {row.doc_id: filter_spans(row) for row in scanned_df.collect()}
    assert actual == {
        doc_id: reference_spans(text, whole_matches)
        for doc_id, text in enumerate(texts)
    }
    assert {span[0] for spans in actual.values() for span in spans} == {
        "assign",
        "access",
        "hex",
    }


def test_query_returns_span_counts_and_digest(spark, given_shop, given_documents):
    rows_by_id = {
        row.doc_id: row for row in queries.secret_spans(spark, given_shop).collect()
    }
    assert len(rows_by_id) == len(given_documents)
    for document in given_documents:
        spans, row = (
            reference_spans(document["text"], whole_matches=True),
            rows_by_id[document["doc_id"]],
        )
        serialized_spans = [":".join(map(str, span)) for span in spans]
        kind_counts = Counter(span[0] for span in spans)
        assert (row.n_assign, row.n_access, row.n_hex) == (
            kind_counts["assign"],
            kind_counts["access"],
            kind_counts["hex"],
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(","))


def test_detects_random_keys_and_ignores_non_random_tokens(spark):
    rng = random.Random(1)
    alphabets = [alphabet for name, (_, alphabet) in ENCODINGS.items() if name != "hex"]
    keys = [
        "".join(rng.choices(alphabet, k=n))
        for alphabet in alphabets
        for n in (24, 40, 90)
        for _ in range(40)
    ]
    tokens = [*keys, *NOT_RANDOM]
    docs = documents(spark, enumerate(f"é see {token}." for token in tokens))
    spans_by_id = {
        row.doc_id: filter_spans(row, random_ones=True)
        for row in scan_secrets(docs).collect()
    }
    assert sum(
        spans_by_id[n] == [("random", 6, 6 + len(key))] for n, key in enumerate(keys)
    ) >= 0.97 * len(keys)
    assert [
        token for n, token in enumerate(NOT_RANDOM, len(keys)) if spans_by_id[n]
    ] == []


def test_oversized_token_is_fully_scanned_in_chunks(spark):
    long_token = "".join(
        random.Random(3).choices(ENCODINGS["base64"][1], k=3 * MAX_TOKEN_LENGTH + 5)
    )
    [row] = scan_secrets(documents(spark, [(1, long_token)]), patterns=()).collect()
    boundaries = [0, MAX_TOKEN_LENGTH, 2 * MAX_TOKEN_LENGTH, len(long_token)]
    assert filter_spans(row, random_ones=True) == [
        ("random", start, end) for start, end in zip(boundaries, boundaries[1:])
    ]


def test_pattern_match_is_not_also_reported_as_random(spark):
    key = "".join(random.Random(4).choices(ENCODINGS["base62"][1], k=40))
    [row] = scan_secrets(documents(spark, [(1, f"token: {key} {key}")])).collect()
    assert list(map(tuple, row.spans)) == [("assign", 7, 47), ("random", 48, 88)]


def test_random_token_p_values_are_approximately_uniform(spark):
    rng = random.Random(2)
    rows = [
        (name, "".join(rng.choices(ENCODINGS[name][1], k=300)))
        for name in ENCODINGS
        for _ in range(150)
    ]
    scored_rows = with_randomness_p_value(
        spark.createDataFrame(rows, "drawn_from string, token string")
    ).collect()
    assert all(row.encoding == row.drawn_from for row in scored_rows)
    for alpha in (0.05, 0.5):
        assert (
            0.6 * alpha
            < sum(row.p_value < alpha for row in scored_rows) / len(scored_rows)
            < 1.3 * alpha
        )


def test_length_bucket_with_many_low_p_values_gets_stricter_cutoff(spark):
    uniform_rows = [
        (length, (n + 0.5) / 500, True) for length in (20, 70) for n in range(500)
    ]
    low_p_value_rows = [(20, 0.002 + n / 20_000, False) for n in range(500)]
    rows = [("hex", *row) for row in uniform_rows + low_p_value_rows]
    scored_df = spark.createDataFrame(rows, ["encoding", "length", "p_value", "real"])
    retained_counts = Counter(
        (row.length, row.real)
        for row in filter_random_tokens(scored_df, 0.05).collect()
    )
    assert retained_counts == {(70, True): 500, (20, True): 485}


@pytest.mark.parametrize(("others", "copies"), [(1000, 500), (0, 20)])
def test_duplicate_keys_do_not_suppress_spans(spark, others, copies):
    rng = random.Random(5)
    keys = ["".join(rng.choices(ENCODINGS["base62"][1], k=40)) for _ in range(1000)]
    scored_df = with_randomness_p_value(
        spark.createDataFrame([(key,) for key in keys], "token string")
    )
    duplicate_key = next(
        row.token for row in scored_df.collect() if 0.44 < row.p_value < 0.46
    )

    def collect_spans_by_id(tokens):
        return {
            row.doc_id: row.spans
            for row in scan_secrets(documents(spark, enumerate(tokens))).collect()
        }

    tokens = [duplicate_key, *keys[:others]]
    baseline = collect_spans_by_id(tokens)
    assert baseline[0] == [("random", 0, 40)]
    expected = baseline | dict.fromkeys(
        range(len(tokens), len(tokens) + copies), baseline[0]
    )
    actual = collect_spans_by_id(tokens + [duplicate_key] * copies)
    assert sum(map(len, actual.values())) == sum(map(len, expected.values()))
    assert actual == expected


def test_each_distinct_token_counts_once_even_with_tied_p_values(spark):
    low_p_value_rows = [(n, 0.002) for n in range(100)]
    rows = [("hex", 20, *row) for row in low_p_value_rows + [(-1, 0.9)] * 500]
    scored_df = spark.createDataFrame(rows, ["encoding", "length", "token", "p_value"])
    assert Counter(
        row.token for row in filter_random_tokens(scored_df, 0.05).collect()
    ) == {-1: 500}


def test_edge_case_and_empty_inputs_have_no_secrets(odd_docs, no_docs):
    rows = scan_secrets(odd_docs).collect()
    assert Counter(row.doc_id for row in rows) == Counter(
        row[0] for row in EDGE_CASE_ROWS
    )
    assert all(row.spans == [] for row in rows)
    assert scan_secrets(no_docs).collect() == []
