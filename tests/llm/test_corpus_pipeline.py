from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from rowloom.llm.queries import BYTE_TOKENIZER
from rowloom.llm.token_ids import get_tokenizer_uri
from tests.llm.made_up_corpus import random_text, with_words_replaced

CLEAN = {n: random_text(120, n) for n in range(150)}
EXACT_DUPLICATES = {200 + n: CLEAN[n].upper() for n in range(10)}
NEAR_DUPLICATES = {300 + n: with_words_replaced(CLEAN[n], 1, n) for n in range(10, 20)}
# "grumblewort" is a synthetic stand-in for a toxic term.
TOXIC = {
    400 + n: f"{random_text(40, 400 + n)} you grumblewort {random_text(20, 900 + n)}"
    for n in range(40)
}
TEXTS = CLEAN | EXACT_DUPLICATES | NEAR_DUPLICATES | TOXIC


@pytest.fixture(scope="module")
def corpus_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    sources = ["aaabcc"[doc_id % 6] for doc_id in TEXTS]
    documents = pa.table(
        {"doc_id": list(TEXTS), "text": list(TEXTS.values()), "source": sources}
    )
    pq.write_table(documents, data_dir / "documents.parquet")
    labels = pa.table(
        {"doc_id": list(TEXTS), "toxic": [int(doc_id in TOXIC) for doc_id in TEXTS]}
    )
    pq.write_table(labels, data_dir / "labels.parquet")
    return str(data_dir)


def test_pipeline_applies_all_stages(spark, corpus_dir):
    rows = corpus_pipeline.run(spark, corpus_dir).collect()
    doc_counts = Counter(row.doc_id for row in rows)
    assert (
        doc_counts.keys() == (CLEAN.keys() - set(range(10))) | EXACT_DUPLICATES.keys()
    )
    assert set(doc_counts.values()) == {1, 2} and doc_counts.total() == 1.5 * len(CLEAN)
    reference_tokenizer = Tokenizer.from_file(
        get_tokenizer_uri(BYTE_TOKENIZER).removeprefix("file://")
    )
    assert all(
        row.token_ids == reference_tokenizer.encode(TEXTS[row.doc_id]).ids
        for row in rows
    )


def test_all_stages_handle_empty_input(spark, no_docs, corpus_dir):
    *filtered_dfs, tokenized_df = (
        stage(spark, no_docs, corpus_dir)
        for _, stage in corpus_pipeline.PIPELINE_STAGES
    )
    assert all(df.dtypes == no_docs.dtypes for df in filtered_dfs)
    assert all(df.collect() == [] for df in [*filtered_dfs, tokenized_df])
