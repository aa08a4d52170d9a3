"""Watching live queries: how far they are, and when each micro-batch was done."""

from __future__ import annotations

import time
from datetime import datetime

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

from ..session import ROCKSDB, STATE_STORE


class Backlog(StreamingQueryListener):
    """Keeps, per query, what was read by when.

    ``done`` maps a query's id, which a restart from its checkpoint keeps, to
    pairs of progress and time (in epoch seconds), one per micro-batch.  For a
    query over the rate source progress counts the seconds of ticks it has
    worked off, for others the rows it has read.
    """

    def __init__(self) -> None:
        self.done: dict[str, list[tuple[int, float]]] = {}

    def onQueryStarted(self, event) -> None:
        self.done.setdefault(str(event.id), [])

    def onQueryProgress(self, event) -> None:
        p = event.progress
        at = datetime.fromisoformat(p.timestamp.replace("Z", "+00:00")).timestamp() + p.batchDuration / 1000
        batches = self.done.setdefault(str(p.id), [])
        source = p.sources[0]
        if source.description.startswith("RateStream"):
            batches.append((int(source.endOffset), at))
        elif p.numInputRows:
            batches.append(((batches[-1][0] if batches else 0) + p.numInputRows, at))

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        pass

    def progress(self, query: StreamingQuery) -> int:
        batches = self.done.get(str(query.id))
        return batches[-1][0] if batches else 0

    def reached(self, query: StreamingQuery, progress: int) -> float:
        """When ``query`` had come as far as ``progress``."""
        return next(at for done, at in self.done[str(query.id)] if done >= progress)

    def wait(self, query: StreamingQuery, progress: int, timeout: float) -> None:
        """Block until ``query`` has come as far as ``progress``; raises its error, or TimeoutError after ``timeout`` seconds."""
        until = time.monotonic() + timeout
        while self.progress(query) < progress:
            if query.exception():
                raise query.exception()
            if time.monotonic() > until:
                raise TimeoutError(f"query {query.id} has come to {self.progress(query)}, not {progress}, in {timeout} seconds")
            time.sleep(0.1)


def live_session(spark: SparkSession) -> SparkSession:
    """A session of the same application whose shuffles have one partition per core.

    Short micro-batches spend their time on starting tasks, so more partitions
    would only add to the backlog.  The caller's settings stay as they are.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "UTC")
    session.conf.set(STATE_STORE, ROCKSDB)
    session.conf.set("spark.sql.shuffle.partitions", min(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism))
    return session
