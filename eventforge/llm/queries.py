"""The corpus operators with production settings.

Each function takes the session and a data folder and returns one row per
document (or page, or finding).  The operators themselves return texts, spans
and files; these queries derive compact columns from them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import run_folder
from ..sources.tables import read_table
from . import (bpe, decontaminate, exact_dedup, importance, language, lexical_search, licenses, quality, secrets, simhash, token_counts,
               token_files, urls)


def tokenizer_file(name: str) -> str:
    """A file of the tokenizer folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def predicted_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = language.train(docs.where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), language.identify(F.col("text"), model).alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"))


def secret_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets in every document: counts by kind, all spans, and a digest of the plain ones."""
    found = read_table(spark, sf_dir, "documents").select("doc_id", secrets.secret_spans(F.col("text")).alias("found"))
    plain = F.filter("found", lambda s: s["kind"].isin("assign", "access", "hex"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")
    return found.select("doc_id", *(count(k).alias(f"n_{k}") for k in ("assign", "access", "hex")),
                        F.sha2(listed(plain), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))


def token_file_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the corpus as token-id files and read each document's place and checksum back."""
    folder = run_folder(spark, "token_files")
    token_files.write_token_files(read_table(spark, sf_dir, "documents"), folder, tokenizer_file("byte_bpe_50k.json"))
    return token_files.read_token_files(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every benchmark item that leaks into a document, with its place there."""
    benchmark = read_table(spark, sf_dir, "benchmark")
    found = decontaminate.contaminated(read_table(spark, sf_dir, "documents"), benchmark)
    return found.withColumn("item", F.col("item").cast(benchmark.schema["item_id"].dataType)).withColumnRenamed("item", "item_id")


def exact_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every document the copy of its text that stays."""
    found = exact_dedup.exact_duplicates(read_table(spark, sf_dir, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and group of near copies."""
    found = simhash.near_duplicates(read_table(spark, sf_dir, "documents"), words=3, max_distance=2)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


#: Rules for crawled hosts and sections.
URL_RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whether each page's URL is allowed, by rule or by the URL models."""
    return urls.judge(read_table(spark, sf_dir, "pages"), URL_RULES).drop("url")


def license_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every license notice in the documents."""
    found = read_table(spark, sf_dir, "documents").select("doc_id", F.explode(licenses.license_notices(F.col("text"))).alias("found"))
    return found.select("doc_id", "found.*")


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's token count, and digests of its ids and of the text decoded from them."""
    return encoded(read_table(spark, sf_dir, "documents")).drop("ids")


def encoded(docs: DataFrame) -> DataFrame:
    """``doc_id, ids, n_tokens, ids_sha256, decoded_sha256`` of documents, with the ids as ``bpe.encode`` returns them."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    both = docs.select("doc_id", bpe.round_trip(F.col("text"), ranks).alias("code"))
    return both.select("doc_id", "code.ids", (F.octet_length("code.ids") / 4).cast("long").alias("n_tokens"),
                       F.sha2("code.ids", 256).alias("ids_sha256"), F.sha2("code.decoded", 256).alias("decoded_sha256"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's quality, with its source as host and its language as path."""
    return quality.classify(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"), "source", "lang")


def best_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten documents that answer each benchmark item best."""
    return lexical_search.top_documents(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))


#: Tokens that fit into one training sequence.
SEQUENCE = 1024


def token_lengths(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's bytes and tokens, and whether it is longer than one training sequence."""
    docs, text = read_table(spark, sf_dir, "documents"), F.col("text")
    counted = docs.select("doc_id", F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"),
                          token_counts.token_count(text, tokenizer_file("byte_bpe_50k.json")).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > SEQUENCE)


def resampled_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's weight for a corpus like the benchmark, and the rank of the tenth that is drawn for it."""
    return importance.resampled(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"), percent=10, runs=(1, 1), seed=2024)
