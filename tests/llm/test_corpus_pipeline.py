from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline
from eventforge.llm import bpe
from eventforge.llm import decontaminate as D
from eventforge.llm.queries import tokenizer_file


def test_stages_keep_what_they_should(spark, data):
    folder = data("odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    now, kept = docs, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        now = stage(spark, now, folder).cache()
        assert now.columns == docs.columns
        kept.append({r["doc_id"]: r["text"] for r in now.select("doc_id", "text").collect()})
    known, single, distinct, clean = kept
    given = dict(docs.select("doc_id", "text").collect())
    assert set(known) == {i for i, t in given.items() if t and any(map(str.isalpha, t))}
    assert single == {i: t for i, t in known.items() if i == max(j for j, u in known.items() if u == t)}
    assert max(Counter(single.values()).values()) == 1 and set(distinct) <= set(single) and len(distinct) > 0.9 * len(single)
    items = [r["text"] for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect() if r["text"]]
    leaking = {i for i, t in distinct.items() if any(D.plain(b) in D.plain(t) for b in items)}
    assert set(clean).isdisjoint(leaking) and len(clean) >= len(distinct) - len(leaking) - 3


def test_whole_run(spark, data):
    tokens = corpus_pipeline.run(spark, data("sf0.001"))
    assert tokens.columns == ["doc_id", "ids", "n_tokens", "ids_sha256", "decoded_sha256"]
    texts = dict(spark.read.parquet(data("sf0.001/documents.parquet")).select("doc_id", "text").collect())
    got = tokens.select("doc_id", "n_tokens", "ids", bpe.decode(F.col("ids"), tokenizer_file("byte_bpe_50k.tiktoken")).alias("back")).collect()
    assert got and all(r["back"].decode() == texts[r["doc_id"]] and len(r["ids"]) == 4 * r["n_tokens"] for r in got)


def test_odd_rows_and_no_documents(spark, odd_docs, no_docs, data):
    for docs in (odd_docs, no_docs):
        for _, stage in corpus_pipeline.STAGES:
            docs = stage(spark, docs, data("sf0.001"))
        docs.collect()


def test_documents_without_labels_stay(spark, odd_docs):
    unlabelled = odd_docs.withColumn("lang", F.lit(None).cast("string"))
    kept = corpus_pipeline.in_known_language(spark, unlabelled, "")
    assert {r["doc_id"] for r in kept.collect()} == {4, 5, 6, 7, 9, 10, 11, None} and kept.columns == odd_docs.columns
