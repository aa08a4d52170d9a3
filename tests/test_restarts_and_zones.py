"""Tables kept as folders, replayed micro-batches, and a driver outside UTC."""

import os
import time
import uuid
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from eventforge.operators.synth import ticks
from eventforge.plans import streams, synthesis


@pytest.fixture
def tokyo():
    """The driver's own time zone is Tokyo while the test runs."""
    old = os.environ.get("TZ")
    os.environ["TZ"] = "Asia/Tokyo"
    time.tzset()
    yield
    os.environ.pop("TZ") if old is None else os.environ.update(TZ=old)
    time.tzset()


def test_stream_jobs_read_folder_tables(spark, scratch):
    source = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    for name in ("messages", "actor_events"):
        spark.read.parquet(f"{source}/{name}.parquet").repartition(5).write.parquet(f"{scratch}/{name}.parquet")
    for job in (streams.topic_to_totals, streams.read_topic, streams.write_topic):
        one, many = (sorted((tuple(round(x, 6) if isinstance(x, float) else x for x in r) for r in job(spark, d).collect()), key=str) for d in (source, scratch))
        assert one and one == many


def test_synthesizer_jobs_make_every_record_once_and_can_start_again(spark):
    data, run = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), uuid.uuid4().hex
    n = synthesis.topic_volume(spark, data)
    first = sorted(r["value"] for r in streams.synthesize_to_topic(spark, data, run).collect())
    assert len(first) == n
    assert sorted(r["value"] for r in streams.synthesize_to_topic(spark, data, run).collect()) == first
    assert streams.synthesize_to_files(spark, data, run).count() == n


def test_walk_job_is_the_same_for_any_batch_size(spark):
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    one, many = (streams.random_walk_stream(spark, data, rows_per_batch=k).orderBy("seq").collect() for k in (1_000_000, 100))
    assert [r["seq"] for r in many] == list(range(synthesis.topic_volume(spark, data)))
    assert all(a["walk_id"] == b["walk_id"] and a["value"] == pytest.approx(b["value"], abs=1e-9) for a, b in zip(one, many, strict=True))


def test_tick_times_are_exact_at_any_count(spark):
    from eventforge.operators.synth import elapsed_micros

    seqs = [0, 1, 2, 10**11 + 1, 10**11 + 7, 10**13 + 5]
    for qps in (3, 7, 1000):
        got = spark.createDataFrame([(s,) for s in seqs], "seq long").select(elapsed_micros(F.col("seq"), qps)).collect()
        assert [r[0] for r in got] == [s * 1_000_000 // qps for s in seqs]
