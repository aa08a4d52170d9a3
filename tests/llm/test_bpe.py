import os
import random

from pyspark.sql import functions as F

from eventforge.llm import bpe

FILE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.tiktoken")


def test_equals_a_library_and_round_trips(spark, odd_docs, data):
    import numpy as np
    import tiktoken

    library = tiktoken.Encoding("test", pat_str=bpe.SPLIT, mergeable_ranks=bpe.read_ranks(FILE), special_tokens={})
    docs = odd_docs.select("text").union(spark.read.parquet(data("odd/documents.parquet")).select("text"))
    docs = docs.union(spark.createDataFrame([("<|endoftext|> a\u00a0b \u2003c\x1c d  \r\n e\n",), ("\n x",), (" 1 ' s's",)], "text string"))
    ids = docs.select("text", bpe.encode(F.col("text"), FILE).alias("ids"))
    for text, code, back in ids.select("text", "ids", bpe.decode(F.col("ids"), FILE)).collect():
        assert np.frombuffer(code, "<u4").tolist() == library.encode_ordinary(text or "")
        assert bytes(back) == (text or "").encode()


def test_null_ids_stay_null(spark):
    got = spark.createDataFrame([(None,), (bytearray(),)], "ids binary").select(bpe.decode(F.col("ids"), FILE)).collect()
    assert {r[0] if r[0] is None else bytes(r[0]) for r in got} == {None, b""}


def test_long_text_without_a_space():
    import tiktoken

    ranks, rng = bpe.read_ranks(FILE), random.Random(2)
    library = tiktoken.Encoding("test", pat_str=bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    for text in ("".join(rng.choices("acgt", k=20_000)), "a" * 5000, "".join(rng.choices("etaoin", k=bpe.LONG)), "ab" * 3000 + "é" * 300):
        assert bpe.merged(text.encode(), ranks) == library.encode_ordinary(text)
    letters = "".join(rng.choices("acgt", k=1_000_000)).encode()
    assert b"".join(map({r: p for p, r in ranks.items()}.__getitem__, bpe.merged(letters, ranks))) == letters
