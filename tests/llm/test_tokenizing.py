"""Compare word splitting and token IDs with reference implementations."""

import json
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import get_tokenizer_path, words_of
from wardlake.llm import tokenizing
from wardlake.llm.tokenizing import Encoder
from wardlake.llm.words import HashedWords

TEXT_FRAGMENTS = ["a", "The", "'ll", "e\u0301", *"s'  \n\t\r,7éÖ×÷Σİ日𝒸\0"]
UNICODE_SPACES = [
    "\x85",
    "\xa0",
    "\u1680",
    "\u180e",
    "\u2003",
    "\u2028",
    "\u205f",
    "\u3000",
    "\x1c",
]
TEXT_LIST_STRATEGY = st.lists(
    st.lists(
        st.sampled_from([*TEXT_FRAGMENTS, *UNICODE_SPACES, "<|endoftext|>"]),
        max_size=25,
    ).map("".join),
    min_size=1,
)


def build_encoder_and_reference(tokenizer_json):
    reference_tokenizer = Tokenizer.from_str(tokenizer_json)
    reference_tokenizer.encode_special_tokens = True
    return Encoder(tokenizer_json), reference_tokenizer


def assert_same_ids(encoder, reference_tokenizer, texts):
    token_ids, offsets = encoder.encode(pa.array(texts), 2)
    expected = [
        [*reference_tokenizer.encode(text, add_special_tokens=False).ids, 2]
        for text in texts
    ]
    assert [ids.tolist() for ids in np.split(token_ids, offsets[1:-1])] == expected


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def tokenizers(request):
    return build_encoder_and_reference(
        Path(get_tokenizer_path(request.param)).read_text()
    )


@settings(max_examples=400, deadline=None, derandomize=True, database=None)
@given(TEXT_LIST_STRATEGY)
@example(["", "", "x" * 5000])
def test_fragment_encoding_matches_full_text_encoding(tokenizers, texts):
    assert_same_ids(*tokenizers, texts)


def test_full_cache_and_hash_collisions_do_not_change_token_ids(
    tokenizers, monkeypatch
):
    monkeypatch.setattr(tokenizing, "_MAX_KNOWN_BYTES", 0)
    assert_same_ids(*tokenizers, ["one two", "two three"])
    monkeypatch.setattr(
        tokenizing,
        "hash_spans",
        lambda data, starts, ends: (ends - starts).astype(np.uint64),
    )
    assert_same_ids(*tokenizers, ["one two six", "ten"])


def test_falls_back_to_full_text_when_tokenizer_may_merge_across_words():
    tokenizer_config = json.loads(
        Path(get_tokenizer_path("byte_bpe_50k.json")).read_text()
    )
    tokenizer_config["pre_tokenizer"]["add_prefix_space"] = True
    assert_same_ids(
        *build_encoder_and_reference(json.dumps(tokenizer_config)),
        ["one,two\nthree", ""]
    )


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.text("abAB1 _.\né—“。\xa0", max_size=40) | st.just("long" * 9 + "er"),
        min_size=1,
    )
)
def test_hashes_match_if_and_only_if_words_are_equal(texts):
    words = HashedWords(pa.array(texts))
    expected_words = [word for text in texts for word in words_of(text)]
    assert words.counts.tolist() == [len(words_of(text)) for text in texts]
    assert (
        len(set(zip(expected_words, words.hashes)))
        == len(set(expected_words))
        == len(set(words.hashes))
    )
    starts, ends = words.character_spans(*[np.arange(len(expected_words))] * 2)
    assert [
        texts[text_index][start:end].lower()
        for text_index, start, end in zip(words.text_of, starts, ends)
    ] == expected_words
