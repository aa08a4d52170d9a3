"""Exact deduplication with a cuckoo-filter index of live digests.

Every text is reduced to its SHA-256 digest.  The digests are dealt to tasks
by value, and each task keeps an index of those that are live: a cuckoo
filter of 16-bit tags in buckets of four, with the full digests stored in
the same buckets.  A new digest is looked up by tag; a hit counts only if the
stored digest is equal.  Digests can be deleted again, and a filter that has
no room left doubles and is filled anew from its stored digests.

One text may make up a third of all rows.  Its rows are therefore counted
where they are read, so the index gets one row per digest and input task.
"""

from __future__ import annotations

import random
from array import array
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLOTS = 4
MAX_MOVES = 200
DIGESTS_PER_TASK = 500_000
LIVE_SCHEMA = "digest binary, keep_id long, copies long"


class LiveDigests:
    """A cuckoo filter whose buckets also store each digest with its value."""

    def __init__(self, buckets: int = 1024):
        self.clear(buckets)

    def clear(self, buckets: int) -> None:
        self.mask = buckets - 1
        self.tags = array("H", bytes(2 * SLOTS * buckets))
        self.stored: list = [None] * (SLOTS * buckets)

    def places(self, digest: bytes) -> tuple[int, int, int]:
        """The digest's tag and the two buckets that may hold it."""
        tag = int.from_bytes(digest[:2], "big") or 1
        one = int.from_bytes(digest[2:10], "big") & self.mask
        return tag, one, self.other(one, tag)

    def other(self, bucket: int, tag: int) -> int:
        return bucket ^ (tag * 0x5BD1E995 & self.mask)

    def find(self, digest: bytes) -> int:
        """The slot of a live digest, or -1.  Equal tags are verified against the stored digest."""
        tag, one, two = self.places(digest)
        for bucket in (one, two):
            for slot in range(SLOTS * bucket, SLOTS * bucket + SLOTS):
                if self.tags[slot] == tag and self.stored[slot][0] == digest:
                    return slot
        return -1

    def insert(self, digest: bytes, value: list) -> None:
        """Add a digest that is not live yet."""
        entry = (digest, value)
        tag, one, two = self.places(digest)
        for bucket in (one, two):
            if self.place(bucket, tag, entry):
                return
        bucket = two
        for _ in range(MAX_MOVES):  # move others to their second bucket
            slot = SLOTS * bucket + random.randrange(SLOTS)
            self.tags[slot], tag = tag, self.tags[slot]
            self.stored[slot], entry = entry, self.stored[slot]
            bucket = self.other(bucket, tag)
            if self.place(bucket, tag, entry):
                return
        live = [*self.live(), entry]
        self.clear(2 * (self.mask + 1))
        for d, v in live:
            self.insert(d, v)

    def place(self, bucket: int, tag: int, entry: tuple) -> bool:
        for slot in range(SLOTS * bucket, SLOTS * bucket + SLOTS):
            if not self.tags[slot]:
                self.tags[slot], self.stored[slot] = tag, entry
                return True
        return False

    def delete(self, digest: bytes) -> bool:
        if (slot := self.find(digest)) < 0:
            return False
        self.tags[slot], self.stored[slot] = 0, None
        return True

    def live(self) -> Iterator[tuple[bytes, list]]:
        return (e for e in self.stored if e is not None)


def digest_of(text: str = "text"):
    """SHA-256 of a text column in UTF-8; null counts as empty."""
    return F.unhex(F.sha2(F.coalesce(F.col(text), F.lit("")), 256))


def arrivals(docs: DataFrame, text: str = "text") -> DataFrame:
    """Each distinct text of an input task: its digest, largest ``doc_id`` and number of rows."""
    return (docs.select(digest_of(text).alias("digest"), F.col("doc_id").cast("long").alias("doc_id"), F.spark_partition_id().alias("task"))
            .groupBy("digest", "task").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("copies")).drop("task"))


def update_index(added: DataFrame, live: DataFrame | None = None, removed: DataFrame | None = None) -> DataFrame:
    """The live digests after a change: ``digest, keep_id, copies``.

    ``live`` is an earlier result, to which ``added`` (from ``arrivals``) is
    added; digests in ``removed`` (column ``digest``) are then deleted, as
    when a text is withdrawn.  The largest ``doc_id`` of a text is kept.
    """
    changes = added.select("digest", "keep_id", "copies", F.lit(0).alias("step"))
    if live is not None:
        changes = changes.unionByName(live.select("digest", "keep_id", "copies", F.lit(0).alias("step")))
    if removed is not None:
        changes = changes.unionByName(removed.select("digest", F.lit(None).cast("long").alias("keep_id"), F.lit(0).cast("long").alias("copies"), F.lit(1).alias("step")))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = LiveDigests()
        for batch in batches:
            for digest, keep_id, copies, step in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if step:
                    index.delete(digest)
                elif (slot := index.find(digest)) < 0:
                    index.insert(digest, [keep_id, copies])
                else:
                    value = index.stored[slot][1]
                    value[0] = max((i for i in (value[0], keep_id) if i is not None), default=None)
                    value[1] += copies
        live = list(index.live())
        for i in range(0, len(live), 50_000):
            part = live[i:i + 50_000]
            yield pa.RecordBatch.from_arrays([pa.array([d for d, _ in part], pa.binary()), *(pa.array([v[k] for _, v in part], pa.int64()) for k in (0, 1))], ["digest", "keep_id", "copies"])

    spark = added.sparkSession
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-changes.count() // DIGESTS_PER_TASK))
    dealt = changes.repartition(tasks, "digest")
    return (dealt.sortWithinPartitions("step") if removed is not None else dealt).mapInArrow(apply, LIVE_SCHEMA)


def exact_duplicates(docs: DataFrame, text: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``doc_id, keep_id, group_size, kept, digest``.

    Rows belong together when their texts are identical; null counts as
    empty.  The row with the largest ``doc_id`` stays.  Rows that repeat a
    ``doc_id`` count in ``group_size`` and share their decision.  A row
    without ``doc_id`` stays only if no row of its text has one.
    """
    index = update_index(arrivals(docs, text))
    rows = docs.select(F.col("doc_id"), digest_of(text).alias("digest"))
    return rows.join(index, "digest").select("doc_id", "keep_id", F.col("copies").alias("group_size"),
                                             F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest")
