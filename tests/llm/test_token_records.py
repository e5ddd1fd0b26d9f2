import io
import struct
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from rowloom.errors import OutputExistsError
from rowloom.llm import queries
from rowloom.llm.framing import CorruptRecordError, frame_record, read_record
from rowloom.llm.token_ids import get_tokenizer_uri
from rowloom.llm.token_records import (
    read_token_records,
    read_shuffled_index,
    write_token_records,
)
from rowloom.llm.tokenizing import BatchEncoder
from tests.llm.made_up_corpus import EDGE_CASE_ROWS, count_by_columns
from tests.llm.tricky_texts import tricky_texts


@pytest.fixture(scope="module")
def path():
    return get_tokenizer_uri(queries.WORD_TOKENIZER)


@pytest.fixture(scope="module")
def library(path):
    return Tokenizer.from_file(path.removeprefix("file://"))


def records_in_file_order(output_dir):
    for shard in sorted((output_dir / "records").iterdir()):
        with shard.open("rb") as stream:
            while stream.peek(1):
                doc_id, token_ids = read_record(stream)
                yield doc_id, tuple(token_ids)


@pytest.mark.parametrize("name", [queries.WORD_TOKENIZER, queries.BYTE_TOKENIZER])
def test_batch_encoding_matches_per_text_encoding(name):
    definition = Path(get_tokenizer_uri(name).removeprefix("file://")).read_text()
    tokenizer = Tokenizer.from_str(definition)
    texts = tricky_texts(5000)
    actual = (
        BatchEncoder(definition)
        .encode(pa.array(texts))
        .column(packed=False)
        .to_pylist()
    )
    assert actual == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_query_round_trip_matches_reference_tokenizer(
    spark, given_shop, given_documents, library, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    expected, offset = Counter(), 0
    for row in sorted(given_documents, key=lambda row: row["doc_id"]):
        token_ids = [*library.encode(row["text"], add_special_tokens=False).ids, 2]
        expected[
            row["doc_id"],
            offset,
            len(token_ids),
            zlib.crc32(struct.pack(f"<{len(token_ids)}I", *token_ids)),
        ] += 1
        offset += len(token_ids)
    assert (
        count_by_columns(queries.stored_token_records(spark, given_shop), "*")
        == expected
    )


def test_edge_case_rows_are_stored_in_id_order_and_support_shuffled_reads(
    spark, odd_docs, path, library, tmp_path
):
    output_dir = tmp_path / "odd tokens%"
    write_token_records(odd_docs, str(output_dir), path, end_id=70_000, shard_bytes=100)
    stored_records = list(records_in_file_order(output_dir))
    assert Counter(stored_records) == Counter(
        (doc_id, (*library.encode(text or "").ids, 70_000))
        for doc_id, text, _ in EDGE_CASE_ROWS
    )
    assert [doc_id for doc_id, _ in stored_records] == sorted(
        (row[0] for row in EDGE_CASE_ROWS),
        key=lambda doc_id: (doc_id is not None, doc_id or 0),
    )
    assert len(list((output_dir / "records").iterdir())) > 1

    index_df = read_shuffled_index(spark, str(output_dir), seed=1)
    shuffled_rows = read_token_records(spark, str(output_dir), index_df).collect()
    assert [row.start for row in shuffled_rows] == [
        row.start for row in index_df.collect()
    ]
    sorted_rows = sorted(shuffled_rows, key=lambda row: row.start)
    assert shuffled_rows != sorted_rows
    assert [(row.doc_id, tuple(row.token_ids)) for row in sorted_rows] == stored_records


def test_empty_input_writes_empty_dataset_that_is_not_overwritten(
    spark, no_docs, path, tmp_path
):
    write_token_records(no_docs, str(tmp_path / "out"), path)
    assert read_token_records(spark, str(tmp_path / "out")).collect() == []
    with pytest.raises(OutputExistsError):
        write_token_records(no_docs, str(tmp_path / "out"), path)


def test_detects_corruption_or_truncation_at_every_byte():
    frame = frame_record(7, np.array([1, 2, 3], "<u2"))
    assert len(frame) == 8 + 4 + 10 + 6 + 4
    for offset in range(len(frame)):
        # Simulate corruption by truncating the frame or flipping one bit.
        for corrupt_frame in (
            frame[:offset],
            frame[:offset] + bytes([frame[offset] ^ 1]) + frame[offset + 1 :],
        ):
            with pytest.raises(CorruptRecordError):
                read_record(io.BytesIO(corrupt_frame))
