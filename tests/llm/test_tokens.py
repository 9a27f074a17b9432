"""Texts encoded together have the ids that each has alone."""

from random import Random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from rewardseg.llm import tokens
from rewardseg.llm.tokens import TextEncoder, tokenizer_path


@pytest.fixture(scope="module")
def definition():
    with open(tokenizer_path(), encoding="utf-8") as file:
        return file.read()


@pytest.mark.parametrize("portion", [1, 100, 1 << 22])
def test_batches_of_texts(definition, monkeypatch, portion):
    monkeypatch.setattr(tokens, "PORTION_BYTES", portion)
    encoder, whole, random = TextEncoder(definition), Tokenizer.from_str(definition), Random(3)
    parts = ["word", "Word,", "it's", "they'LL", "'s's", "x'd''", "12a", "Größe", "×÷", "é", "İ", "ﬁ", "текст", "日本", "<|endoftext|>", "a<|endoftext|>b", "<|", "", "\n", "\t", "\0"]
    texts = ["skipped", None, "", None, "текст", *(" ".join(random.choices(parts, k=random.randint(0, 30))) for _ in range(300)), ""]
    expected = [b"".join(i.to_bytes(4, "little") for i in whole.encode(text or "", add_special_tokens=False).ids) for text in texts]
    assert list(encoder.encode_all(pa.array(texts)[1:])) == expected[1:]
    for empty in ([], [None], ["", ""]):
        assert list(encoder.encode_all(pa.array(empty, pa.string()))) == [b""] * len(empty)


def test_a_word_is_encoded_once_in_a_batch(definition, monkeypatch):
    monkeypatch.setattr(tokens, "CACHE_SIZE", 10)
    encoded, encode = [], TextEncoder._encode_piece

    def encoding(self, piece):
        encoded.append(piece)
        return encode(self, piece)

    monkeypatch.setattr(TextEncoder, "_encode_piece", encoding)
    words = [a + b for a in "abcdefgh" for b in "ijklmnop"]
    texts = [" ".join(words[k % 64 :] + words[: k % 64]) for k in range(200)]
    assert len(list(TextEncoder(definition).encode_all(pa.array(texts)))) == 200
    assert sorted(filter(None, encoded)) == sorted(words)
