from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from tests.llm.support import plain_tokenizer, generate_text
from tiffin.llm import tokens
from tiffin.llm.settings import STORE_VOCABULARY, TRAINING_VOCABULARY
from tiffin.llm.tokens import Vocabulary, WordEncoder

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0   　'.,!-|<>19aZsΣİé̸́漢😀",
    "  ",
    "'re",
    "<|endoftext|>",
]
TEXT_STRATEGY = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=2), max_size=30
).map("".join)


@cache
def forgetful_encoder(file: str) -> WordEncoder:
    return WordEncoder(
        plain_tokenizer(file).to_str(), np.dtype("<u2"), remembered_words=50
    )


def assert_same_ids(
    encoder: WordEncoder, tokenizer: Tokenizer, texts: list[str]
) -> None:
    ids, offsets = encoder.encode(pa.array(["left out", *texts], pa.string())[1:])
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected


@pytest.mark.parametrize("file", [TRAINING_VOCABULARY, STORE_VOCABULARY])
@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(texts=st.lists(TEXT_STRATEGY, max_size=4))
def test_per_word_encoding_matches_full_text_encoding(file, texts):
    assert_same_ids(forgetful_encoder(file), plain_tokenizer(file), texts)


def test_chunked_encoding_matches_full_text_encoding(monkeypatch):
    monkeypatch.setattr(tokens, "_WORDS_AT_ONCE", 10)
    for word_count in (9, 10, 11, 500):
        assert_same_ids(
            forgetful_encoder(TRAINING_VOCABULARY),
            plain_tokenizer(),
            [generate_text(1, word_count), ""],
        )


def test_prefix_space_tokenizer_falls_back_to_full_text_encoding():
    tokenizer = Tokenizer.from_str(plain_tokenizer().to_str())
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    assert_same_ids(
        WordEncoder(tokenizer.to_str(), np.dtype("<u4")),
        tokenizer,
        ["One, two.\nThree", "", generate_text(1, 50)],
    )


def test_specials_as_text_prevents_end_token_injection(spark):
    end_id = plain_tokenizer().token_to_id("<|endoftext|>")
    text = "Before <|endoftext|> and after"

    def encode_text(specials_as_text: bool) -> list[int]:
        vocabulary = Vocabulary(spark, TRAINING_VOCABULARY, end_id, specials_as_text)
        ((_, ids, _),) = vocabulary.encode_documents(pa.array([text]))
        return ids.tolist()

    assert encode_text(False).count(end_id) == 2
    *content_ids, last_id = encode_text(True)
    assert (
        end_id not in content_ids
        and last_id == end_id
        and plain_tokenizer().decode(content_ids) == text
    )
