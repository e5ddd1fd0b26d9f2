from pathlib import Path

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from rowloom.llm.queries import WORD_TOKENIZER
from rowloom.llm.token_ids import get_tokenizer_uri
from rowloom.llm.tokenizing import BatchEncoder
from tests.llm.tricky_texts import tricky_texts


@pytest.fixture
def library():
    return Tokenizer.from_str(
        Path(get_tokenizer_uri(WORD_TOKENIZER).removeprefix("file://")).read_text()
    )


def assert_same_ids(tokenizer, texts):
    actual = (
        BatchEncoder(tokenizer.to_str())
        .encode(pa.array(texts))
        .column(packed=False)
        .to_pylist()
    )
    assert actual == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_encoding_matches_reference_tokenizer_for_european_characters(library):
    texts = [f"{c} a{c} {c}b É{c}{c}ß ΟΔ{c}" for c in map(chr, range(0x600))]
    assert_same_ids(library, [*texts, *tricky_texts(1000)])


def test_alphabetic_special_token_is_matched_inside_words(library):
    library.add_special_tokens(["STOP"])
    assert_same_ids(library, ["go STOP nonSTOPping stop"])
