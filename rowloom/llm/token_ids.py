"""Token id storage for batches of texts, and a caching encoder that tokenizes each distinct word only once."""

from __future__ import annotations

import os
import re
import string
import struct
from collections.abc import Callable, Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from rowloom.cluster.files import HadoopPath
from rowloom.errors import InputError, TooLargeError
from rowloom.limits import BROADCAST_BYTES
from rowloom.llm.batches import (
    WHITE_SPACE,
    to_binary_array,
    byte_lookup_table,
    byte_view,
    chunk_texts,
    lengths_to_offsets,
    hash_words,
)

TOKEN = np.dtype("<u4")

# Byte-level vocabularies map these bytes to their Latin-1 characters, and all others to code points from U+0100 up.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
BYTE_OF_CHARACTER = dict(
    enumerate((byte for byte in range(256) if byte not in _PRINTABLE_BYTES), 0x100)
)

# The word cache is a single 27 MB array. Nearly all words fit in an entry; the rest are re-encoded each time.
_CACHED_WORDS = 1 << 19
_ENTRY_BYTES, _ENTRY_IDS = 20, 8
_ENTRY = np.dtype(
    [
        ("word", f"S{_ENTRY_BYTES}"),
        ("length", "u1"),
        ("count", "u1"),
        ("ids", TOKEN, _ENTRY_IDS),
    ]
)
_SPACES = byte_lookup_table(WHITE_SPACE)
_LETTERS = byte_lookup_table(string.ascii_letters.encode())
# The last two UTF-8 bytes of each non-ASCII whitespace character. Unicode has none above U+3000.
_WIDE_SPACE_TAILS = [
    c.encode()[-2:] for c in map(chr, range(0x80, 0x3001)) if c.isspace()
]
_WIDE_SPACE_ENDINGS = np.isin(
    np.arange(1 << 16), [int.from_bytes(suffix) for suffix in _WIDE_SPACE_TAILS]
)
_NOT_AFTER_SPACE = b"(?<![%b])(?<!%b)" % (WHITE_SPACE, b"|".join(_WIDE_SPACE_TAILS))


class TokenIds(NamedTuple):
    """A ragged array of token ids. The ids of text `i` are `ids[offsets[i]:offsets[i + 1]]`."""

    ids: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> TokenIds:
        """Read token ids from an Arrow list or packed binary array. Inverse of the `column` method."""
        if pa.types.is_list(column.type):
            return cls(
                column.flatten().to_numpy().astype(TOKEN),
                lengths_to_offsets(column.value_lengths().to_numpy()),
            )
        data, offsets = byte_view(column)
        return cls(data.view(TOKEN), offsets // TOKEN.itemsize)

    @classmethod
    def joined(cls, parts: list[TokenIds]) -> TokenIds:
        """Concatenate `parts` in order, preserving text boundaries."""
        lengths = np.concatenate([np.diff(part.offsets) for part in parts])
        return cls(
            np.concatenate([part.ids for part in parts]), lengths_to_offsets(lengths)
        )

    def column(self, packed: bool) -> pa.Array:
        if packed:
            return to_binary_array(self.ids, self.offsets)
        return pa.ListArray.from_arrays(
            pa.array(self.offsets, pa.int32()), pa.array(self.ids.view("<i4"))
        )


def pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def token_ids_field(packed: bool) -> str:
    """Return the DDL for `token_ids`: an int array or, if `packed`, a binary value of little-endian uint32 ids."""
    return f"token_ids {'binary' if packed else 'array<int>'}"


def get_tokenizer_uri(name: str) -> str:
    """Return the URI of a file in the local directory set by the TOKENIZER_DIR environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise InputError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}/{name}"


def read_tokenizer(spark: SparkSession, path: str) -> str:
    """Read a tokenizer's JSON file as a string, after checking that it is small enough to broadcast."""
    file = HadoopPath(spark, path)
    if not file.is_file():
        raise InputError(f"there is no tokenizer at {path}")
    if file.total_bytes() > BROADCAST_BYTES.default:
        raise TooLargeError(f"{path} is too large for a tokenizer")
    return file.read_bytes().decode()


class CachedWordEncoder:
    """Splits texts at boundaries the tokenizer would also use, and caches the token ids of each word.

    Texts are split before a run of whitespace and between an ASCII letter and ASCII punctuation, but never before
    a character that appears in a special token. `encode_word` must return the packed token ids of a word.
    """

    def __init__(
        self, encode_word: Callable[[str], bytes], special_tokens: Iterable[str]
    ):
        self._encode_word = encode_word
        reserved = byte_lookup_table("".join(special_tokens).encode())
        self._may_start = (
            byte_lookup_table(WHITE_SPACE + string.punctuation.encode()) & ~reserved
        )
        spaces = bytes(space for space in WHITE_SPACE if self._may_start[space])
        self._gap = re.compile(
            b"%b[%b]" % (_NOT_AFTER_SPACE, spaces) if spaces else b"(?!)"
        )
        self._cache = np.zeros(_CACHED_WORDS, _ENTRY)

    def encode(self, texts: pa.Array) -> TokenIds:
        chunks = chunk_texts(texts, self._gap)
        chunk_tokens = TokenIds.joined(
            [self._encode_slice(batch) for batch in chunks.slices]
        )
        return TokenIds(chunk_tokens.ids, chunk_tokens.offsets[chunks.offsets])

    def _encode_slice(self, texts: pa.Array) -> TokenIds:
        data, text_offsets = byte_view(texts)
        word_offsets = self._cuts(data, text_offsets)
        words = to_binary_array(data, word_offsets).dictionary_encode()
        word_tokens = TokenIds.of(self._look_up(words.dictionary).take(words.indices))
        return TokenIds(
            word_tokens.ids,
            word_tokens.offsets[np.searchsorted(word_offsets, text_offsets)],
        )

    def _cuts(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        candidates = np.flatnonzero(self._may_start.take(data))
        prev_byte = data.take(candidates - 1, mode="clip")
        prev2_byte = data.take(candidates - 2, mode="clip")
        after_space = _SPACES.take(prev_byte) | _WIDE_SPACE_ENDINGS.take(
            prev2_byte.astype(np.intp) << 8 | prev_byte
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[candidates] = np.where(
            _SPACES.take(data[candidates]), ~after_space, _LETTERS.take(prev_byte)
        )
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return the packed ids of distinct words. The cache is direct-mapped, so a collision evicts the old entry."""
        slots = hash_words(words).view(np.int64) % len(self._cache)
        lengths = pc.binary_length(words).to_numpy()
        word_bytes = words.to_numpy(zero_copy_only=False)
        entries = self._cache.take(slots)
        hit = (entries["length"] == lengths) & (
            entries["word"] == word_bytes.astype(_ENTRY["word"])
        )
        counts = entries["count"][hit]
        cached = to_binary_array(
            entries["ids"][hit][np.arange(_ENTRY_IDS) < counts[:, None]],
            lengths_to_offsets(counts),
        )
        encoded = pa.array(
            [self._encode_word(word.decode()) for word in word_bytes[~hit]], pa.binary()
        )
        self._remember(
            slots[~hit], word_bytes[~hit], lengths[~hit], TokenIds.of(encoded)
        )
        return pa.concat_arrays([cached, encoded]).take(
            np.where(hit, hit.cumsum(), len(cached) + (~hit).cumsum()) - 1
        )

    def _remember(
        self,
        slots: np.ndarray,
        words: np.ndarray,
        lengths: np.ndarray,
        tokens: TokenIds,
    ) -> None:
        counts = np.diff(tokens.offsets)
        cacheable = (lengths <= _ENTRY_BYTES) & (counts <= _ENTRY_IDS)
        entries = np.zeros(cacheable.sum(), _ENTRY)
        entries["word"], entries["length"], entries["count"] = (
            words[cacheable],
            lengths[cacheable],
            counts[cacheable],
        )
        entries["ids"][np.arange(_ENTRY_IDS) < counts[cacheable, None]] = tokens.ids[
            np.repeat(cacheable, counts)
        ]
        self._cache.put(slots[cacheable], entries)
