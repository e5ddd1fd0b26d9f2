import hashlib
import struct
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from rowloom.errors import InputError
from rowloom.llm import bpe, queries, token_ids
from rowloom.llm.backtracking import BacktrackingEncoder
from rowloom.llm.token_ids import get_tokenizer_uri
from tests.llm.made_up_corpus import EDGE_CASE_ROWS, count_by_columns
from tests.llm.tricky_texts import tricky_texts


@pytest.fixture(scope="module")
def path():
    return get_tokenizer_uri(queries.BYTE_TOKENIZER)


@pytest.fixture(scope="module")
def library(path):
    return Tokenizer.from_file(path.removeprefix("file://"))


def apply_merges(word, merges):
    tokens = list(word)
    while candidates := [
        (merges.index(pair), i)
        for i, pair in enumerate(zip(tokens, tokens[1:]))
        if pair in merges
    ]:
        index = min(candidates)[1]
        tokens[index : index + 2] = [tokens[index] + tokens[index + 1]]
    return tokens


@settings(max_examples=500, deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 30), st.integers(0, 30)), max_size=25),
    st.text("ab", max_size=40),
)
def test_backtracking_encoder_matches_naive_bpe(index_pairs, word):
    vocabulary, merges = ["a", "b"], []
    for index_pair in index_pairs:
        pair = tuple(vocabulary[index % len(vocabulary)] for index in index_pair)
        if "".join(pair) not in vocabulary and len("".join(pair)) < 12:
            vocabulary.append("".join(pair))
            merges.append(pair)
    encoder = BacktrackingEncoder("ab", merges)
    assert [encoder.tokens[rank] for rank in encoder.encode(word)] == apply_merges(
        word, merges
    )


def test_codec_matches_reference_tokenizer_on_cache_overflow(
    path, library, monkeypatch
):
    monkeypatch.setattr(token_ids, "_CACHED_WORDS", 500)
    codec = bpe.BytePairCodec(Path(path.removeprefix("file://")).read_text())
    vocabulary = [
        library.decode([token_id]) for token_id in range(library.get_vocab_size())
    ]
    for texts in (tricky_texts(3000), vocabulary, tricky_texts(3000, seed=1), [""]):
        tokens = codec.encoder.encode(pa.array(texts))
        assert tokens.column(packed=False).to_pylist() == [
            library.encode(text).ids for text in texts
        ]
        assert codec.decode(tokens).to_pylist() == texts


def test_query_hashes_token_ids_and_decoded_text(
    spark, given_shop, given_documents, library
):
    expected = Counter()
    for row in given_documents:
        ids = library.encode(row["text"], add_special_tokens=False).ids
        payloads = (
            struct.pack(f"<{len(ids)}I", *ids),
            library.decode(ids, skip_special_tokens=False).encode(),
        )
        expected[
            row["doc_id"],
            len(ids),
            *(hashlib.sha256(payload).hexdigest() for payload in payloads),
        ] += 1
    assert (
        count_by_columns(queries.byte_pair_digests(spark, given_shop), "*") == expected
    )


def test_encode_matches_reference_tokenizer_on_edge_cases(odd_docs, path, library):
    actual = Counter(
        (row.doc_id, tuple(row.token_ids))
        for row in bpe.encode(odd_docs, path).collect()
    )
    assert actual == Counter(
        (doc_id, tuple(library.encode(text or "").ids))
        for doc_id, text, _ in EDGE_CASE_ROWS
    )


@pytest.mark.parametrize("packed", [False, True])
def test_round_trips_edge_cases_and_empty_input(odd_docs, no_docs, path, packed):
    decoded_df = bpe.decode(bpe.encode(odd_docs, path, packed), path)
    assert count_by_columns(decoded_df, "*") == Counter(
        (doc_id, text or "") for doc_id, text, _ in EDGE_CASE_ROWS
    )
    assert bpe.decode(bpe.encode(no_docs, path, packed), path).collect() == []


def test_replaces_invalid_utf8_bytes(spark, path):
    # Synthetic text truncated in the middle of a multi-byte character.
    docs_df = spark.createDataFrame([(1, b"caf\xc3 ok")], "doc_id int, text binary")
    assert bpe.encode_and_decode(docs_df, path).first().decoded == "caf\ufffd ok"


def test_decode_matches_reference_tokenizer_on_malformed_sequences(
    spark, path, library
):
    sequences = [library.encode("😀 ok").ids[1:], [50256, 64, 99_999], []]
    rows = [*enumerate(sequences), (3, None), (4, [None, -1, 64])]
    decoded = dict(
        bpe.decode(
            spark.createDataFrame(rows, "doc_id int, token_ids array<bigint>"), path
        ).collect()
    )
    assert decoded == dict(
        enumerate(
            [
                *(library.decode(ids, skip_special_tokens=False) for ids in sequences),
                "",
                "a",
            ]
        )
    )


@pytest.mark.parametrize("name", [queries.WORD_TOKENIZER, "missing.json"])
def test_rejects_unsupported_or_missing_tokenizer(no_docs, name):
    with pytest.raises(InputError):
        bpe.encode(no_docs, get_tokenizer_uri(name))
