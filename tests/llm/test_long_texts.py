"""Long texts are processed in chunks to bound temporary memory usage. Chunking must not change any result."""

import tracemalloc
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from numpy.testing import assert_allclose, assert_array_equal
from tokenizers import Tokenizer

from rowloom.llm import batches
from rowloom.llm.bpe import BytePairCodec
from rowloom.llm.probminhash import compute_weighted_shingles
from rowloom.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from rowloom.llm.subwords import BUCKET_BITS, SubwordClassifier
from rowloom.llm.token_ids import get_tokenizer_uri
from rowloom.llm.tokenizing import BatchEncoder
from tests.llm.made_up_corpus import random_text
from tests.llm.tricky_texts import tricky_texts

TEXTS = ["", *tricky_texts(400), "", "", random_text(200, 1), " " * 40, "z" * 100, ""]


def read_tokenizer_definition(name):
    return Path(get_tokenizer_uri(name).removeprefix("file://")).read_text()


@pytest.fixture
def tiny_slices(monkeypatch):
    monkeypatch.setattr(batches, "SLICE_BYTES", 7)


@pytest.fixture(scope="module")
def codec():
    return BytePairCodec(read_tokenizer_definition(BYTE_TOKENIZER))


@pytest.fixture(scope="module")
def classifier():
    rng = np.random.default_rng(0)
    buckets = np.arange(0, 1 << BUCKET_BITS, 3)
    return SubwordClassifier(
        buckets,
        rng.normal(size=(len(buckets), 1)),
        np.array([[-1.0, 2.0]]),
        np.zeros(2),
    )


@pytest.mark.parametrize("texts", [TEXTS, [""], []], ids=["many", "empty", "none"])
def test_chunks_concatenate_to_original_texts(tiny_slices, texts):
    slices, offsets = batches.chunk_texts(
        pa.array(["skipped", *texts], pa.string())[1:]
    )
    chunks = pa.concat_arrays(slices).to_pylist()
    assert [
        "".join(chunks[start:stop]) for start, stop in zip(offsets, offsets[1:])
    ] == texts


def test_chunking_preserves_token_ids(tiny_slices, codec):
    encoders = {
        BYTE_TOKENIZER: codec.encoder,
        WORD_TOKENIZER: BatchEncoder(read_tokenizer_definition(WORD_TOKENIZER)),
    }
    for name, encoder in encoders.items():
        tokenizer = Tokenizer.from_str(read_tokenizer_definition(name))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in TEXTS
        ]
        assert (
            encoder.encode(pa.array(TEXTS)).column(packed=False).to_pylist() == expected
        )


def test_chunking_preserves_shingles_and_scores(request, classifier):
    texts = pa.array(TEXTS)
    shingles = compute_weighted_shingles(texts, 5)
    scores = classifier.probabilities(texts)
    request.getfixturevalue("tiny_slices")
    for actual, expected in zip(compute_weighted_shingles(texts, 5), shingles):
        assert_array_equal(actual, expected)
    assert_allclose(classifier.probabilities(texts), scores, rtol=1e-12)


@pytest.mark.parametrize(("work", "times_the_text"), [("score", 1), ("encode", 6)])
def test_peak_memory_is_bounded_relative_to_text_size(
    codec, classifier, work, times_the_text
):
    kernel = classifier.probabilities if work == "score" else codec.encoder.encode
    kernel(pa.array(["warm"]))
    text = pa.array([f"{random_text(500, 2)}\n" * 5000])
    tracemalloc.start()
    try:
        kernel(text)
        assert tracemalloc.get_traced_memory()[1] < times_the_text * text.nbytes
    finally:
        tracemalloc.stop()
