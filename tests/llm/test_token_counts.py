import os
import random

import pytest
from pyspark.sql import functions as F

from eventforge.llm.token_counts import TokenCounter, token_count

#: Made-up pieces that are hard to divide: contractions, runs of spaces, special tokens and parts of them, long words.
PIECES = ["it's", "we'll", " ", "  ", "\n", "\n\n ", "word", " word", "<|endoftext|>", "<|endof", "text|>", "'", "''", "été", "日本語", "🙂", "12345", "...",
          "!?", " ", "\t", "a" * 150, " " * 90, "xyz" * 40]


@pytest.fixture(scope="module")
def file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def whole(file):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(file)
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


@pytest.mark.parametrize("chunk, overlap", [(60, 15), (200, 20), (1000, 50)])
def test_spliced_chunks_count_like_the_whole_text(file, chunk, overlap):
    spliced, expected, draw = TokenCounter(file, chunk, overlap), whole(file), random.Random(chunk)
    for _ in range(400):
        text = "".join(draw.choices(PIECES, k=draw.randrange(1, 150)))
        assert spliced.count(text) == expected(text), text


def test_huge_text_without_a_space(file):
    text = "".join(random.Random(3).choices("acgt", k=300_000))
    assert TokenCounter(file).count(text + " end") == whole(file)(text + " end")


def test_tokenizer_that_changes_texts_first():
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    text = "Some  Words\n in UPPER case " * 50
    assert TokenCounter(file, 60, 15).count(text) == whole(file)(text)


def test_odd_rows(odd_docs, no_docs, file):
    expected = whole(file)
    found = odd_docs.select("text", token_count(F.col("text"), file).alias("n")).collect()
    assert all(r["n"] == expected(r["text"] or "") for r in found) and len(found) == odd_docs.count()
    assert no_docs.select(token_count(F.col("text"), file)).collect() == []
