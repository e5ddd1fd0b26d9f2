import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from rowloom.llm import queries, toxicity
from rowloom.llm.subwords import SubwordBags
from rowloom.llm.toxicity import drop_toxic, score_toxicity, train_toxicity
from tests.llm.made_up_corpus import (
    EDGE_CASE_ROWS,
    documents,
    random_text,
    count_by_columns,
)

# Synthetic insults for testing, plus misspellings that never appear in the training data.
INSULTS = ["grumblewort", "snarkfish", "blockheadling"]
MISSPELT = ["grumbleworrt", "snarkf1sh", "blokheadling"]


def make_toxic_text(insults, seed):
    rng = random.Random(seed)
    return " ".join(
        f"{random_text(40, seed * 10 + n)} {rng.choice(insults).title()}!"
        for n in range(2)
    )


def held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 3 == 1


def make_labels_df(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id bigint, toxic int")


@pytest.fixture(scope="module")
def corpus(spark):
    return documents(
        spark,
        [
            (n, make_toxic_text(INSULTS, n) if n % 8 == 0 else random_text(80, -n))
            for n in range(900)
        ],
        3,
    )


@pytest.fixture(scope="module")
def model(spark, corpus):
    return queries.train_toxicity_model(
        corpus, make_labels_df(spark, ((n, int(n % 8 == 0)) for n in range(900)))
    )


def test_classifies_held_out_texts_accurately(corpus, model):
    rows = [
        row for row in score_toxicity(corpus, model).collect() if held_out(row.doc_id)
    ]
    assert sum(row.predicted == (row.doc_id % 8 == 0) for row in rows) >= 0.99 * len(
        rows
    )


def test_drops_toxic_texts_with_unseen_misspellings(spark, model):
    rows = [
        (
            n,
            (
                make_toxic_text(MISSPELT, n) + " " + MISSPELT[n % 3]
                if n < 30
                else random_text(80, n)
            ),
        )
        for n in range(60)
    ]
    assert {
        row.doc_id for row in drop_toxic(documents(spark, rows), model).collect()
    } == set(range(30, 60))


def test_scores_match_softmax_of_mean_embedding_logits(model):
    texts = pa.array(
        [make_toxic_text(INSULTS, 1), random_text(30, 2), "Snarkfish é😀", ""]
    )
    hidden = np.zeros((len(texts), model.embeddings.shape[1]))
    embeddings_by_bucket = dict(zip(model.buckets, model.embeddings))
    for text_index, bucket, weight in zip(*SubwordBags(texts).shares()):
        hidden[text_index] += weight * embeddings_by_bucket.get(bucket, 0)
    logits = hidden @ model.output + model.bias
    assert model.probabilities(texts) == pytest.approx(
        np.exp(logits[:, 1] - np.logaddexp(*logits.T)), rel=1e-4
    )


def test_model_is_independent_of_held_out_labels_and_partitioning(spark, corpus, model):
    flipped_labels_df = make_labels_df(
        spark, ((n, int((n % 8 == 0) != held_out(n))) for n in range(900))
    )
    retrained_model = queries.train_toxicity_model(
        corpus.repartition(5), flipped_labels_df
    )
    assert np.array_equal(
        retrained_model.embeddings, model.embeddings
    ) and np.array_equal(retrained_model.bias, model.bias)


def test_training_sample_respects_row_and_byte_limits(spark, corpus, monkeypatch):
    monkeypatch.setattr(
        toxicity,
        "train_classifier",
        lambda texts, labels, settings: (texts.to_pylist(), labels),
    )
    labels_df = make_labels_df(spark, ((n, int(n % 8 == 0)) for n in range(900)))
    assert Counter(train_toxicity(corpus, labels_df, rows_per_class=20)[1]) == {
        0: 20,
        1: 20,
    }
    assert (
        8000
        < sum(map(len, train_toxicity(corpus, labels_df, bytes_per_class=5000)[0]))
        <= 10_000
    )


def test_query_scores_every_document(spark, given_shop, given_documents):
    rows = queries.toxicity_scores(spark, given_shop).collect()
    assert Counter(row.doc_id for row in rows) == Counter(
        row["doc_id"] for row in given_documents
    )
    assert all(
        row.held_out == held_out(row.doc_id) and row.predicted == (row.score >= 0.7)
        for row in rows
    )
    labels = {
        row["doc_id"]: row["toxic"]
        for row in pq.read_table(f"{given_shop}/labels.parquet").to_pylist()
    }
    is_correct = [
        row.predicted == labels[row.doc_id]
        for row in rows
        if row.held_out and row.doc_id in labels
    ]
    assert np.mean(is_correct) >= 0.85


def test_edge_case_rows_are_scored_and_schema_is_preserved(odd_docs, no_docs, model):
    scores = score_toxicity(odd_docs, model).collect()
    assert len(scores) == len(EDGE_CASE_ROWS) and all(
        0 <= row.score < 0.7 for row in scores
    )
    filtered_df = drop_toxic(odd_docs, model)
    assert filtered_df.dtypes == odd_docs.dtypes and count_by_columns(
        filtered_df, "doc_id"
    ) == count_by_columns(odd_docs, "doc_id")
    assert score_toxicity(no_docs, model).collect() == []


@pytest.mark.parametrize(
    "labels", [[], [(None, 1), (4, None), (5, 3), (99, 1)], [(1, 1), (2, 0), (2, 0)]]
)
def test_uninformative_labels_yield_neutral_scores(spark, odd_docs, labels):
    neutral_model = train_toxicity(odd_docs, make_labels_df(spark, labels))
    assert [
        row.score for row in score_toxicity(odd_docs, neutral_model).collect()
    ] == pytest.approx([0.5] * len(EDGE_CASE_ROWS))
