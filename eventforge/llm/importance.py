"""Importance resampling: draw the documents that look most like a target corpus.

Every run of neighbouring words is a feature and falls into one of a fixed
number of buckets by its CRC-32.  A bucket that is commoner in the target than
in the corpus has a positive gain, and a document weighs the sum of its
features' gains.  Gumbel noise turns the highest scores into a random draw
without replacement, in proportion to the weights.

CRC-32 is linear apart from a constant that depends on the length.  So a
string's checksum is the XOR of one table entry per byte, chosen by the byte and
its distance from the end, and all features of many texts are hashed with a few
array operations.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from .storage import small_batches, stored, text_udf
from .terms import folded
from .words import slices

#: Bytes that the position table covers; longer features are hashed in blocks of this length.
BLOCK = 64
#: Bytes of features hashed at once.
AT_ONCE = 4_000_000

POSITIONS = np.array([[zlib.crc32(bytes([b]) + bytes(d)) ^ zlib.crc32(bytes(d + 1)) for b in range(256)] for d in range(BLOCK)], np.uint32)
LENGTHS = np.array([zlib.crc32(bytes(n)) for n in range(BLOCK + 1)], np.uint32)
#: What a checksum becomes when ``BLOCK`` zero bytes follow, for each of its four bytes.
FOLLOWED = np.array([[zlib.crc32(bytes(BLOCK), b << 8 * k) ^ zlib.crc32(bytes(BLOCK)) for b in range(256)] for k in range(4)], np.uint32)


def length_constants(sizes: np.ndarray) -> np.ndarray:
    """The CRC-32 of as many zero bytes as each size says."""
    found = LENGTHS[np.minimum(sizes, BLOCK)]
    for size in np.unique(sizes[sizes > BLOCK]):
        found[sizes == size] = zlib.crc32(bytes(int(size)))
    return found


def span_checksums(text: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The CRC-32 of ``text[start:end]`` for all spans, which may overlap but are not empty."""
    sizes = ends - starts
    if not len(sizes):
        return np.empty(0, np.uint32)
    first = np.cumsum(sizes) - sizes
    at = np.arange(int(sizes.sum())) + np.repeat(starts - first, sizes)
    after = (np.repeat(ends - 1, sizes) - at) % BLOCK
    begins = after == BLOCK - 1
    begins[first] = True
    blocks = np.bitwise_xor.reduceat(POSITIONS[after, text[at]], np.flatnonzero(begins))
    count = -(-sizes // BLOCK)
    block = np.cumsum(count) - count
    sums = blocks[block]
    for k in range(1, int(count.max())):
        more = np.flatnonzero(count > k)
        parts = sums[more].view(np.uint8).reshape(-1, 4)
        sums[more] = np.bitwise_xor.reduce(FOLLOWED[np.arange(4), parts], axis=1) ^ blocks[block[more] + k]
    return sums ^ length_constants(sizes)


def word_spans(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The words of all ``texts`` in one array, each followed by a space; their starts and ends there, and the text each belongs to."""
    parts = [folded(t) for t in texts]
    text = np.frombuffer(b" ".join(parts) + b" ", np.uint8)
    word = text != 32
    follows = np.append(False, word[:-1])
    owner = np.searchsorted(np.cumsum([len(p) + 1 for p in parts]), np.flatnonzero(word & ~follows), "right")
    text = text[word | follows]
    ends = np.flatnonzero(text == 32)
    return text, np.append(0, ends + 1)[:-1], ends, owner


def features(spans: tuple[np.ndarray, ...], runs: tuple[int, int], buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The text and the bucket of every feature, in parts of bounded size.

    Features are all runs of ``runs[0]`` to ``runs[1]`` words, joined by one space.
    """
    text, starts, ends, owner = spans
    for n in range(runs[0], runs[1] + 1):
        first = np.flatnonzero(owner[:max(0, len(owner) - n + 1)] == owner[n - 1:])
        part = np.cumsum(ends[first + n - 1] - starts[first]) // AT_ONCE
        for some in np.split(first, np.flatnonzero(np.diff(part)) + 1):
            yield owner[some], span_checksums(text, starts[some], ends[some + n - 1]) % buckets


def bucket_counts(rows: DataFrame, text: str, runs: tuple[int, int], buckets: int) -> list[int]:
    """How many features of all ``rows`` fall into each bucket.

    Each task sends one count per bucket, so what is shuffled and collected
    does not depend on the texts.
    """
    small_batches()

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            texts = [t or "" for t in batch["text"]]
            for part in slices(texts):
                for _, found in features(word_spans(texts[part]), runs, buckets):
                    total += np.bincount(found, minlength=buckets)
        yield pd.DataFrame({"bucket": np.flatnonzero(total), "n": total[total > 0]})

    counts = np.zeros(buckets, np.int64)
    for bucket, n in rows.select(F.col(text).alias("text")).mapInPandas(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    return counts.tolist()


def bucket_gains(source: list[int], target: list[int]) -> np.ndarray:
    """Each bucket's gain: 1000 times the logarithm of how much commoner it is in the target, with one added to each count."""
    s, t, buckets = sum(source), sum(target), len(source)
    return np.array([math.floor(1000 * math.log((b + 1) * (s + buckets) / ((a + 1) * (t + buckets)))) for a, b in zip(source, target, strict=True)], np.int64)


def text_weight(text: Column, gains: np.ndarray, runs: tuple[int, int]) -> Column:
    """Column ``struct<n_words, n_features, weight>`` of ``text``; null counts as empty and weighs 0."""
    @text_udf("n_words long, n_features long, weight long")
    def weigh(column: pd.Series) -> pd.DataFrame:
        texts = [t or "" for t in column]
        found = np.zeros((len(texts), 3), np.int64)
        for part in slices(texts):
            spans, n = word_spans(texts[part]), part.stop - part.start
            found[part, 0] = np.bincount(spans[3], minlength=n)
            for owner, bucket in features(spans, runs, len(gains)):
                found[part, 1] += np.bincount(owner, minlength=n)
                found[part, 2] += np.bincount(owner, gains[bucket], n).astype(np.int64)
        return pd.DataFrame(found, columns=["n_words", "n_features", "weight"])

    return weigh(text)


def numbered(rows: DataFrame, *order: Column) -> DataFrame:
    """``rows`` with their place in ``order``, from 1, as ``rank``.

    Rows are sorted in ranges, one per task, and a prefix sum over the sizes
    of the ranges numbers them all.
    """
    spread = stored(rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id()), "ranges")
    part, within = F.shiftright("place", 33), F.col("place").bitwiseAND(F.lit(2**33 - 1))
    before = F.sum("size").over(W.orderBy("part").rowsBetween(W.unboundedPreceding, W.currentRow)) - F.col("size")
    ranges = spread.groupBy(part.alias("part")).agg(F.count("*").alias("size")).select("part", before.alias("before"))
    return spread.withColumn("part", part).join(F.broadcast(ranges), "part").select(*rows.columns, (F.col("before") + within + 1).alias("rank"))


def noise(doc_id: Column, seed: int) -> Column:
    """1000 times a Gumbel draw that depends on ``seed`` and ``doc_id`` alone, rounded down."""
    h = F.conv(F.substring(F.sha2(F.concat_ws(":", F.lit(str(seed)), doc_id.cast("string")), 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((h + 0.5) / 2**32)))


def resampled(docs: DataFrame, target: DataFrame, percent: int = 10, text: str = "text", runs: tuple[int, int] = (1, 2),
              buckets: int = 10_000, least_words: int = 20, seed: int = 0) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, n_features, weight, score, rank``.

    Of the documents with at least ``least_words`` words, ``percent`` in 100
    are drawn, the highest scores first and the smaller ``doc_id`` first among
    equal ones; the others have no rank.  Null and empty texts have no
    features and weigh 0.
    """
    gains = bucket_gains(bucket_counts(docs, text, runs, buckets), bucket_counts(target, text, runs, buckets))
    weighed = docs.select(F.col("doc_id").cast("long"), text_weight(F.col(text), gains, runs).alias("found"))
    scored = stored(weighed.select("doc_id", "found.*", (F.col("found.weight") + noise(F.col("doc_id"), seed)).alias("score")), "scores")
    enough = F.col("n_words") >= least_words
    drawn = scored.where(enough).count() * percent // 100
    ranked = numbered(scored.where(enough), F.desc("score"), F.asc("doc_id")).withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    return ranked.unionByName(scored.where(~enough), allowMissingColumns=True).drop("n_words")
