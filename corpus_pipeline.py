"""From raw documents to token ids: the corpus pipeline.

Each stage takes the documents its predecessor kept, applies one operator of
``eventforge.llm`` and returns what it keeps, with all columns.  The last
stage returns the encoded documents.  Rows without a ``doc_id`` cannot be
named as copies and pass the two deduplication stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventforge.llm import decontaminate, exact_dedup, language, simhash
from eventforge.llm.queries import encoded
from eventforge.llm.storage import stored
from eventforge.sources.tables import read_table


def in_known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in which a language can be identified; empty ones and those without letters go.

    If no document has a label to learn languages from, all texts with letters stay.
    """
    if not (model := language.train(docs)):
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return docs.where(language.identify(F.col("text"), model)["lang"] != language.UNKNOWN)


def without_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text, the one with the largest ``doc_id``."""
    return docs.join(exact_dedup.exact_duplicates(docs).where("not kept").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies, the one with the least ``doc_id``."""
    groups = simhash.near_duplicates(docs, words=3, max_distance=2)
    return docs.join(groups.where("doc_id <> component_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def without_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no passage of the benchmark."""
    return decontaminate.without_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def as_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of each document as little-endian unsigned 32-bit integers, with their count and digests."""
    return encoded(docs)


STAGES = [
    ("language_id", in_known_language),
    ("exact_dedup", without_exact_copies),
    ("near_dedup", without_near_copies),
    ("decontamination", without_benchmark_leaks),
    ("byte_level_bpe", as_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
