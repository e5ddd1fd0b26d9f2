"""Byte-level BPE encoding and decoding, with token ids that match the `tokenizers` library.

That library is used only for pre-tokenization. Merges are computed by `backtracking`, and decoding gathers
bytes through an offset table. There is no shuffle: each input row produces one output row, so null ids and
duplicate rows are preserved.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_compact, coalesce, col, lit
from pyspark.sql.types import BinaryType
from tokenizers.pre_tokenizers import ByteLevel

from rowloom.cluster.tasks import map_batches
from rowloom.errors import InputError
from rowloom.llm.backtracking import BacktrackingEncoder
from rowloom.llm.batches import (
    to_binary_array,
    byte_view,
    map_slices,
    lengths_to_offsets,
    slice_bounds,
)
from rowloom.llm.documents import id_column, select_id_and_text
from rowloom.llm.token_ids import (
    BYTE_OF_CHARACTER,
    TokenIds,
    CachedWordEncoder,
    pack_ids,
    read_tokenizer,
    token_ids_field,
)


def encode(docs: DataFrame, tokenizer_path: str, packed: bool = False) -> DataFrame:
    """Tokenize each row, returning `doc_id`, `n_tokens` and `token_ids`. Empty or null text produces no tokens.

    Special tokens are encoded if they appear in the text, but never added. No truncation or padding is applied.
    """
    codec = _broadcast_codec(docs.sparkSession, tokenizer_path)

    def encode_slice(batch: pa.RecordBatch) -> pa.RecordBatch:
        return _build_token_batch(
            batch, codec.value.encoder.encode(batch["text"]), packed
        )

    return map_slices(select_id_and_text(docs), encode_slice, _token_schema(packed))


def decode(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode packed or unpacked `token_ids`, returning `doc_id` and `text`. Special tokens are kept in the text.

    Null and unknown ids are skipped, and a null list decodes to empty text. Invalid UTF-8 is replaced with U+FFFD.
    """
    codec = _broadcast_codec(encoded.sparkSession, tokenizer_path)
    if isinstance(encoded.schema["token_ids"].dataType, BinaryType):
        ids = coalesce("token_ids", lit(b""))
    else:
        ids = coalesce(array_compact(col("token_ids").try_cast("array<int>")), array())

    def decode_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for row_slice in slice_bounds(np.diff(TokenIds.of(batch["token_ids"]).offsets)):
            texts = codec.value.decode(TokenIds.of(batch["token_ids"][row_slice]))
            yield pa.record_batch({"doc_id": batch["doc_id"][row_slice], "text": texts})

    return map_batches(
        encoded.select(id_column(), ids.alias("token_ids")),
        decode_batch,
        "doc_id bigint, text string",
    )


def encode_and_decode(
    docs: DataFrame, tokenizer_path: str, packed: bool = False
) -> DataFrame:
    """Encode and decode in a single pass, returning the `encode` columns plus the round-tripped text as `decoded`."""
    codec = _broadcast_codec(docs.sparkSession, tokenizer_path)

    def round_trip_slice(batch: pa.RecordBatch) -> pa.RecordBatch:
        tokens = codec.value.encoder.encode(batch["text"])
        return _build_token_batch(batch, tokens, packed).append_column(
            "decoded", codec.value.decode(tokens)
        )

    return map_slices(
        select_id_and_text(docs),
        round_trip_slice,
        f"{_token_schema(packed)}, decoded string",
    )


class BytePairCodec:
    """BPE lookup tables built from a tokenizer's JSON definition. Encoding tables are built lazily on each worker."""

    def __init__(self, definition: str):
        self._definition = definition
        config = json.loads(definition)
        self._special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        id_to_bytes = {
            token_id: token.translate(BYTE_OF_CHARACTER).encode("latin-1")
            for token, token_id in config["model"]["vocab"].items()
            if token not in self._special_ids
        } | {token_id: token.encode() for token, token_id in self._special_ids.items()}
        # All unknown ids map to an extra, empty entry at the end.
        table = [
            id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 2)
        ]
        self._bytes = np.frombuffer(b"".join(table), np.uint8)
        self._offsets = lengths_to_offsets([len(token_bytes) for token_bytes in table])

    @cached_property
    def encoder(self) -> CachedWordEncoder:
        model = json.loads(self._definition)["model"]
        special_ids = self._special_ids
        merges = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        bpe_encoder = BacktrackingEncoder(ByteLevel.alphabet(), merges)
        rank_to_id = [model["vocab"][token] for token in bpe_encoder.tokens]
        pre_tokenizer = ByteLevel(add_prefix_space=False)
        special_re = re.compile(
            f"({'|'.join(map(re.escape, sorted(special_ids, key=len, reverse=True))) or '(?!)'})"
        )

        def encode_word(word: str) -> bytes:
            ids = []
            for part in special_re.split(word):
                if part in special_ids:
                    ids.append(special_ids[part])
                    continue
                for piece, _ in pre_tokenizer.pre_tokenize_str(part):
                    ids += [rank_to_id[rank] for rank in bpe_encoder.encode(piece)]
            return pack_ids(ids)

        return CachedWordEncoder(encode_word, special_ids)

    def decode(self, tokens: TokenIds) -> pa.Array:
        ids = np.minimum(tokens.ids, len(self._offsets) - 2)
        data, byte_offsets = byte_view(
            to_binary_array(self._bytes, self._offsets).take(ids)
        )
        texts = to_binary_array(data, byte_offsets[tokens.offsets])
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array(
                [text.decode(errors="replace") for text in texts.to_pylist()],
                pa.string(),
            )


def _broadcast_codec(spark: SparkSession, path: str) -> Broadcast[BytePairCodec]:
    """Validate the tokenizer and broadcast its codec, so Python workers reuse it and its word cache across tasks."""
    definition = read_tokenizer(spark, path)
    config = json.loads(definition)
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *(
            model.get(name)
            for name in (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            )
        ),
        *(
            token[name]
            for token in config["added_tokens"]
            for name in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (
        "merges" not in model
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise InputError(f"{path} is not a plain byte-level BPE tokenizer")
    return spark.sparkContext.broadcast(BytePairCodec(definition))


def _token_schema(packed: bool) -> str:
    return f"doc_id bigint, n_tokens bigint, {token_ids_field(packed)}"


def _build_token_batch(
    batch: pa.RecordBatch, tokens: TokenIds, packed: bool
) -> pa.RecordBatch:
    columns = {
        "doc_id": batch["doc_id"],
        "n_tokens": np.diff(tokens.offsets),
        "token_ids": tokens.column(packed),
    }
    return pa.record_batch(columns)
