"""Ids of whole texts, put together from remembered parts, against the tokenizer itself."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from demandcast.llm.packed_ids import WordEncoder, pack, unpack

LETTERS = "aZéÀøßİıǅſKſ日本가ñ़िहन्दी١९½²²'’.,!?-_#$%&()0123  \t\n ​́👍"


def test_random_strings_get_the_tokenizers_ids():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        encoder = WordEncoder(file.read())
    tokenizer, numbers = Tokenizer.from_file(path), random.Random(8)
    texts = ["".join(numbers.choices(LETTERS, k=numbers.randint(0, 12))) for _ in range(20_000)] + ["İ!", "Aİ.", "i̇!"]
    for text, ids in zip(texts, encoder.encode([text.encode() for text in texts]), strict=True):
        assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids, repr(text)


def test_a_word_is_encoded_once_for_all_texts_of_a_call():
    class Counting:
        seen = []

        def encode_batch_fast(self, parts, add_special_tokens):
            self.seen += parts
            return tokenizer.encode_batch_fast(parts, add_special_tokens=add_special_tokens)

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        encoder = WordEncoder(file.read())
    tokenizer, encoder._tokenizer = encoder._tokenizer, Counting()
    ids = encoder.encode([b"Sun, moon", b"", b"MOON sun"])
    assert sorted(Counting.seen) == ["", ",", "moon", "sun"]
    assert [len(found) for found in ids] == [3, 0, 2]


@pytest.mark.parametrize("width", [8, 11, 16, 17, 32])
def test_packed_ids_come_back(width):
    ids = np.array([0, 1, 200, 255, 7], dtype="<u4")
    packed = pack(ids, width)
    bits = "".join(f"{byte:08b}"[::-1] for byte in packed)
    assert [int(bits[k * width : (k + 1) * width][::-1], 2) for k in range(5)] == ids.tolist()
    assert unpack(packed, width, 1, 4).tolist() == [1, 200, 255]
