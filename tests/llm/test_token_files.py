import os
import zlib
from array import array

from eventforge.llm import token_files

FILE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


def test_round_trip_equals_whole_text_encoding(spark, odd_docs, data, tmp_path):
    from tokenizers import Tokenizer

    docs = odd_docs.select("doc_id", "text").union(spark.read.parquet(data("odd/documents.parquet")).selectExpr("doc_id + 100", "text"))
    docs = docs.union(spark.createDataFrame([(50, "a\u00a0b \u2003c\x1c d  \r\n e\n"), (51, "\n x"), (52, " 1 ' s's \x00\x85 y")], "doc_id long, text string"))
    token_files.write_token_files(docs, str(tmp_path / "t"), FILE)
    got = token_files.read_token_files(spark, str(tmp_path / "t")).collect()
    encoder, want, start = Tokenizer.from_file(FILE), {}, 0
    for doc_id, text in sorted(docs.collect(), key=lambda r: (r[0] is not None, r[0])):
        ids = [*encoder.encode(text or "", add_special_tokens=False).ids, 0]
        want[doc_id] = (start, len(ids), zlib.crc32(array("I", ids).tobytes()))
        start += len(ids)
    assert {r["doc_id"]: (r["start"], r["n_tokens"], zlib.crc32(r["ids"])) for r in got} == want


def test_no_documents(spark, no_docs, tmp_path):
    token_files.write_token_files(no_docs, str(tmp_path / "t"), FILE)
    assert token_files.read_token_files(spark, str(tmp_path / "t")).count() == 0
