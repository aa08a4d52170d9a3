import os
import random
from array import array
from itertools import islice, product

from eventforge.llm import words
from eventforge.llm.token_files import text_encoder

FILE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
#: Parts of texts made up for the tests: contractions, digits, and white space and other characters of several scripts.
PARTS = ["a", "b", "re", "'", "'s", " ", " ", "  ", "\n", "\t", "\r\n", "1", "23", ",", ".", "é", "é", " ", "\x85", " ", "　", " ",
         " ", "“", "日本", "。", "Ж", "🙂", "\x1c", "\x00", "​", "²", "<|endoftext|>", "_", "٣", "﻿", "x" * 150]


def test_texts_encoded_together_equal_the_library(monkeypatch):
    from tokenizers import Tokenizer

    monkeypatch.setattr(words, "CHARS", 20_000)
    monkeypatch.setattr(words, "REMEMBERED", 2_000)
    library, rng = Tokenizer.from_file(FILE), random.Random(5)
    library.encode_special_tokens = True
    texts = ["".join(rng.choices(PARTS, k=rng.choice([0, 0, 1, 2, 3, 8, 40]))) for _ in range(20_000)]
    encoder, kind = text_encoder.__wrapped__(FILE)
    want = library.encode_batch(texts, add_special_tokens=False)
    assert [array(kind, code).tolist() for code in encoder(texts)] == [code.ids for code in want]


def test_many_distinct_words_are_encoded_once():
    spelled = map("".join, product("abcdefghijklmnopqrstuvwxyz", repeat=4))
    text, encoded = " ".join(islice(spelled, words.REMEMBERED + 20_000)), []
    encoder = words.batch_encoder(lambda piece: encoded.append(piece) or b"1")
    assert [len(code) for _ in range(2) for code in encoder([text])] == [words.REMEMBERED + 20_000] * 2
    assert len(encoded) == words.REMEMBERED + 20_000
