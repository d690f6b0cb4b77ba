"""Tests that per-word tokenization produces the same token IDs as tokenizing the full text."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from casemart.llm import tokens
from casemart.llm.tokens import TOKEN_ID_DTYPE, Encoder, read_tokenizer

# Strings likely to expose normalization or splitting bugs.
EDGE_CASE_STRINGS = [
    *" \t\n\r\v\x1c\x85\u00a0\u2003'sStİıßΣσé\u0301\u0338.,!?<=#1²",
    "'re",
    "<|endoftext|>",
]
TEXT_STRATEGY = st.lists(
    st.sampled_from(EDGE_CASE_STRINGS) | st.text(max_size=3), max_size=25
).map("".join)


def encode_to_ids(encoder: Encoder, texts: list[str]) -> list[list[int]]:
    encoded = encoder.encode(pa.array(texts, pa.string())).to_pylist()
    return [np.frombuffer(ids, TOKEN_ID_DTYPE).tolist() for ids in encoded]


def get_reference_ids(tokenizer: Tokenizer, texts: list[str]) -> list[list[int]]:
    return [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]


@pytest.mark.parametrize(
    "name, by_word", [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_encoder_matches_tokenizer_on_arbitrary_text(name, by_word, monkeypatch):
    monkeypatch.setattr(tokens, "_CACHED_WORDS", 50)
    encoder = Encoder(read_tokenizer(name))
    tokenizer = Tokenizer.from_str(read_tokenizer(name))
    assert encoder.goes_by_word == by_word

    @settings(max_examples=300, deadline=None, database=None)
    @given(st.lists(TEXT_STRATEGY, max_size=5))
    def assert_matches_reference(texts):
        assert encode_to_ids(encoder, texts) == get_reference_ids(tokenizer, texts)

    assert_matches_reference()


def test_low_code_points_within_and_after_words(tokenizer_json):
    texts = [
        f"a{chr(code_point)}b ab{chr(code_point)} {chr(code_point)}."
        for code_point in range(0x400)
    ]
    expected = get_reference_ids(Tokenizer.from_str(tokenizer_json), texts)
    assert encode_to_ids(Encoder(tokenizer_json), texts) == expected


def test_special_tokens_can_be_encoded_as_literal_text(tokenizer_json):
    [[special_id]] = encode_to_ids(Encoder(tokenizer_json), ["<|endoftext|>"])
    [literal_ids] = encode_to_ids(
        Encoder(tokenizer_json, literal_specials=True), ["<|endoftext|>"]
    )
    assert special_id not in literal_ids
