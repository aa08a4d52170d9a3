"""Running totals: scripted micro-batches, restarts, replays and the history readers."""

import os
from datetime import datetime

from eventforge.operators.history import current_totals, history_duplicates, totals_as_of
from eventforge.operators.totals import running_totals_by_batch
from eventforge.sources.tables import MESSAGES_SCHEMA

# Scripted batches, made up for the test: (user, v1) pairs and the payload date of each batch.
BATCHES = [([(1, 1.5), (2, 2.0), (1, 0.5)], "2024-01-10"),
           ([(1, -3.0), (3, 4.0)], "2024-01-20"),
           ([(3, 0.0)], "2024-01-20"),
           ([(2, 0.25)], "2024-01-01")]
EMITTED = [{"1": 2.0, "2": 2.0}, {"1": -1.0, "3": 4.0}, {"3": 4.0}, {"2": 2.25}]


def _write_batches(spark, topic):
    mid = 0
    for b, (rows, day) in enumerate(BATCHES):
        data = []
        for user, v1 in rows:
            mid += 1
            data.append((mid, f"2024-02-0{b + 1} 00:00:00",
                         f'{{"user_id":{user},"ts":"{day} 00:00:00.000","v1":{v1}}}'))
        df = spark.createDataFrame(data, "message_id bigint, publish_ts string, value string") \
            .selectExpr("message_id", "CAST(publish_ts AS TIMESTAMP) AS publish_ts", "value")
        df.coalesce(1).write.mode("append").parquet(os.path.join(topic, f"batch={b}"))


def _stream(spark, topic):
    return (spark.readStream.schema(MESSAGES_SCHEMA).option("maxFilesPerTrigger", 1)
            .option("recursiveFileLookup", "true").parquet(topic))


def test_batch_running_totals_match_scripted(spark):
    rows = [(str(u), v, b) for b, (rs, _) in enumerate(BATCHES) for u, v in rs]
    df = spark.createDataFrame(rows, "user_id string, v1 double, batch int")
    got = {(r["user_id"], r["batch"]): r["v1_total"] for r in running_totals_by_batch(df, "batch").collect()}
    want = {(u, b): t for b, e in enumerate(EMITTED) for u, t in e.items()}
    assert got == want
