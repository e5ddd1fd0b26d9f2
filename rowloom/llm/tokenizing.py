"""Encode batches of texts with any tokenizer from the `tokenizers` library."""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Callable
from functools import cached_property

import pyarrow as pa
from tokenizers import Tokenizer

from rowloom.llm.token_ids import (
    BYTE_OF_CHARACTER,
    TokenIds,
    CachedWordEncoder,
    pack_ids,
)

_LOWERCASE = {"type": "Lowercase"}
# Normalizers that operate within a single word and never merge a letter with the following punctuation.
_WORDWISE_NORMALIZERS = (
    {"type": "NFC"},
    _LOWERCASE,
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_WORD_SPLITTER = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
# NFC-normalized Latin, Greek and Cyrillic letters whose lowercase form is a single, context-independent letter.
_PLAIN_LETTERS = frozenset(
    letter
    for letter in map(chr, range(0x500))
    if letter.lower().isalpha()
    and unicodedata.is_normalized("NFC", letter)
    and letter != "Σ"
)
_CHARACTER_OF_BYTE = {byte: byte for byte in range(256)} | {
    byte: point for point, byte in BYTE_OF_CHARACTER.items()
}


class BatchEncoder:
    """Encodes full texts without adding special tokens, truncating or padding. Designed to be broadcast.

    Most words in a corpus recur. If the tokenizer is known to encode each word independently, it is only called
    for uncached words, which produces the same ids several times faster.
    """

    def __init__(self, definition: str):
        self._definition = definition

    @cached_property
    def encode(self) -> Callable[[pa.Array], TokenIds]:
        return _build_encoder(self._definition)


def _build_encoder(definition: str) -> Callable[[pa.Array], TokenIds]:
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    config = json.loads(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    model = tokenizer.model
    do_lowercase = _LOWERCASE in _steps(config["normalizer"], "normalizers")
    is_byte_level = len(_steps(config["pre_tokenizer"], "pretokenizers")) > 1

    def encode_text(text: str) -> bytes:
        return pack_ids(
            tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
        )

    def encode_word(word: str) -> bytes:
        letters = word.lstrip(" \n")
        if not (letters and _PLAIN_LETTERS.issuperset(letters)):
            return encode_text(word)
        # Bypass the normalizer and pre-tokenizer: they cost four times as much as the model, and would at most
        # lowercase and byte-encode this word.
        letters = letters.lower() if do_lowercase else letters
        if is_byte_level and not letters.isascii():
            letters = letters.encode().decode("latin-1").translate(_CHARACTER_OF_BYTE)
        return pack_ids([token.id for token in model.tokenize(letters)])

    if _supports_word_caching(config):
        return CachedWordEncoder(
            encode_word, (token["content"] for token in config["added_tokens"])
        ).encode
    return lambda texts: TokenIds.of(
        pa.array(map(encode_text, texts.to_pylist()), pa.large_binary())
    )


def _supports_word_caching(config: dict) -> bool:
    normalizers = _steps(config["normalizer"], "normalizers")
    pre_tokenizers = _steps(config["pre_tokenizer"], "pretokenizers")
    flags = ("single_word", "lstrip", "rstrip", "normalized")
    return (
        all(step in _WORDWISE_NORMALIZERS for step in normalizers)
        and pre_tokenizers[:1] == [_WORD_SPLITTER]
        and len(pre_tokenizers) <= 2
        and all(
            step["type"] == "ByteLevel" and not step["add_prefix_space"]
            for step in pre_tokenizers[1:]
        )
        and not any(token[flag] for token in config["added_tokens"] for flag in flags)
        and not any(token["content"].isalpha() for token in config["added_tokens"])
        and not config["model"].get("dropout")
    )


def _steps(component: dict | None, sequence_key: str) -> list[dict]:
    return component.get(sequence_key, [component]) if component else []
