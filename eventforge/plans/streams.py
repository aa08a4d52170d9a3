"""Streaming and publishing jobs: topic consumers, publishers and the
synthesizer pipelines.

Each consumer runs as a Structured Streaming query over the topic folder
with a checkpoint under the session's shared folder, triggered until the
available data is consumed; the job returns the table the query wrote.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.timeparse import add_seconds, parse_window_length, window_start
from ..operators import event_table as et
from ..operators import synth as sy
from ..operators.launches import validate_launches
from ..sources.tables import (ACTOR_EVENTS_SCHEMA, MESSAGES_SCHEMA, TOTALS_HISTORY_SCHEMA, read_stream_table)
from ..streaming import consumer as cs
from ..streaming.backlog import Backlog, live_session
from ..streaming.dedupe import first_deliveries
from ..streaming.files import read_published, write_windowed_text as write_files
from ..streaming.sinks import PARTITIONS, TOTALS_SCHEMA, append_batch, ensure_table, read_append_table
from ..streaming import synth_stream as ss
from ..streaming.loader import start_load
from ..session import read_text, run_folder, run_id_for, streaming_session, write_text
from .common import job_folder, tables, write_table
from .synthesis import DEFAULT_START, SEED, topic_volume

# Options of the windowed writer job over the event table.
WINDOWED_TEXT = {"length": "10m", "num_shards": 5, "directory": "out/YYYY/MM/DD/", "prefix": "user-sim-",
                 "template": "W-P-SS-of-NN", "suffix": ".json"}
#: Length of an archived topic's windows.
ARCHIVE_SECONDS = 600
#: Ticks per micro-batch of the synthesizers.
ROWS_PER_BATCH = 1_000_000
WALK_SCHEMA = "seq BIGINT, walk_id BIGINT, value DOUBLE"


def _messages_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_stream_table(streaming_session(spark), data_dir, "messages", MESSAGES_SCHEMA)


def topic_to_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the topic into running per-user totals; returns each user's final total.

    Bad messages go to a quarantine table by a second query on the same topic.
    """
    folder = job_folder(spark, "topic_to_totals")
    side = cs.start_quarantine(_messages_stream(spark, data_dir), folder + "/quarantine", folder + "/chk_quarantine",
                               wait=False)
    _, run_id = cs.start_running_totals(_messages_stream(spark, data_dir), folder + "/totals", folder + "/chk_totals")
    cs.finish(side)
    return cs.current_totals(spark, folder + "/totals", run_id).select("user_id", "v1_total")


def running_totals_late(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running totals with one day of declared lateness: every late message still counts."""
    folder = job_folder(spark, "running_totals_late")
    schema = TOTALS_SCHEMA + ", late_messages BIGINT"
    _, run_id = cs.start_running_totals(_messages_stream(spark, data_dir), folder + "/totals", folder + "/chk",
                                        late_after="1 day")
    return cs.current_totals(spark, folder + "/totals", run_id, schema).select("user_id", "v1_total", "late_messages")


def upsert_user_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """A keyed table of each user's current total, merged after every micro-batch."""
    folder = job_folder(spark, "upsert_user_totals")
    cs.start_upsert(_messages_stream(spark, data_dir), folder + "/user_totals")
    return cs.keyed_totals(spark, folder + "/user_totals")


def read_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """The topic read as a stream, once per message, into a table."""
    folder = job_folder(spark, "read_topic")
    cs.start_topic_copy(_messages_stream(spark, data_dir), folder + "/messages", folder + "/chk")
    return spark.read.parquet(folder + "/messages").select("message_id", "publish_ts", "value")


def append_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the totals history, read as a stream, to a table with the declared schema."""
    folder = job_folder(spark, "append_table")
    table, chk = folder + "/user_totals", folder + "/chk"
    ensure_table(spark, table, TOTALS_SCHEMA)
    run_id = run_id_for(spark, chk)
    stream = read_stream_table(spark, data_dir, "totals_history", TOTALS_HISTORY_SCHEMA)
    w = (stream.writeStream.option("checkpointLocation", chk)
         .foreachBatch(lambda b, bid: append_batch(b, table, TOTALS_SCHEMA, run_id, bid)))
    cs.run_query(w)
    return read_append_table(spark, table).select("user_id", "v1_total", "ts")


def write_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every event row as one JSON message to a topic folder (exactly once)."""
    folder = job_folder(spark, "write_topic")
    stream = read_stream_table(spark, data_dir, "actor_events", ACTOR_EVENTS_SCHEMA)
    w = (et.encode_events(stream).writeStream.format("text")
         .option("checkpointLocation", folder + "/chk").option("path", folder + "/topic"))
    cs.run_query(w)
    return spark.read.text(folder + "/topic").select("value")


def write_windowed_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the event table as ten-minute windows of five JSON-lines shards under dated folders.

    Rows whose ts cannot be read have no window; they go to a side table.
    """
    (events,) = tables(spark, data_dir, "actor_events")
    o = WINDOWED_TEXT
    folder = job_folder(spark, "windowed_text")
    write_table(et.unreadable_times(events), folder + "/no_window")
    windowed = et.tumble(events, parse_window_length(o["length"]))
    rows = windowed.select(F.to_json(F.struct(*et.EVENT_COLUMNS)).alias("value"), "window_start", "window_end")
    root = folder + "/files"
    write_files(rows, root, o["directory"], num_shards=o["num_shards"], prefix=o["prefix"],
                template=o["template"], suffix=o["suffix"])
    return read_published(spark, root)


def archive_topic_to_files(spark: SparkSession, data_dir: str, run_id: str | None = None) -> DataFrame:
    """Keep every message as one line of ten-minute files by publish time, from which the topic can be replayed.

    Messages are staged exactly once.  Then the windows that got new ones are
    written whole from the staged table, so a window that grows later is
    replaced, never split.  Messages that cannot be one line are set aside.
    """
    folder = run_folder(spark, "archive_topic", run_id)
    staged, root, mark = folder + "/staged", folder + "/files", folder + "/published_batch"
    messages = first_deliveries(_messages_stream(spark, data_dir))
    broken = F.when(F.col("value").isNull(), "null").when(F.col("value").rlike("[\r\n]"), "line break")
    start_load(messages.withColumn("reason", broken), staged, MESSAGES_SCHEMA, folder + "/set_aside",
               MESSAGES_SCHEMA + ", reason STRING", folder + "/chk")
    start = window_start(F.col("publish_ts"), ARCHIVE_SECONDS)
    lines = read_append_table(spark, staged, MESSAGES_SCHEMA).withColumn("window_start", start)
    last = lines.agg(F.max("batch_id")).first()[0]
    new = lines.where(F.col("batch_id") > int(read_text(spark, mark) or -1)).select("window_start").distinct()
    write_files(lines.join(new, "window_start", "left_semi").withColumn("window_end", add_seconds(F.col("window_start"), ARCHIVE_SECONDS)),
                root, "archive/YYYY/MM/DD/", num_shards=5, prefix="user-sim-", suffix=".json")
    if last is not None:
        write_text(spark, mark, str(last))
    return read_published(spark, root)


def _with_utc_text(launches: DataFrame) -> DataFrame:
    """Launches with their submission time as UTC text; a collected timestamp would be in the driver's zone."""
    return launches.withColumn("submitted_ts", F.col("submitted_ts").cast("string"))


def _launch(spark: SparkSession, data_dir: str, job: str, launch_id: int | None = None, first_by: str | Column = "launch_id"):
    """The launch to run: ``launch_id`` if given, else the valid launch of ``job`` with the least ``first_by``.

    Raises ValueError with the error codes when the chosen launch (or every
    launch of the job) fails validation, before any record is made.
    """
    launches, specs, places = tables(spark, data_dir, "launch_options", "field_specs", "places")
    l = launches.where(F.col("job") == job)
    if launch_id is not None:
        l = l.where(F.col("launch_id") == launch_id)
    catalog = sy.spec_catalog(specs, places)
    checks = validate_launches(l, specs, places, catalog.current_validity(spark)).orderBy("launch_id").collect()
    if not checks:
        raise ValueError(f"no {job} launch")
    valid = [c["launch_id"] for c in checks if c["valid"]]
    if not valid:
        first = checks[0]
        raise ValueError(f"launch {first['launch_id']} is invalid: {', '.join(first['errors'])}")
    row = _with_utc_text(l.where(F.col("launch_id").isin(valid))).orderBy(first_by, "launch_id").first()
    return row, catalog, places


def _synthesize(spark: SparkSession, launch, catalog: sy.SpecCatalog, places: DataFrame, n: int, folder: str,
                writer: Callable[[list], ss.BatchWriter], rows_per_batch: int = ROWS_PER_BATCH) -> None:
    """Run a launch's endless synthesizer until it has made ``n`` records.

    The checkpoint lies in ``folder``; a run that is started again there goes
    on where it stopped.
    """
    fields = catalog.fields(catalog.current_id(launch["spec_name"]))
    checkpoint = folder + "/chk"
    start = ss.stream_start(spark, checkpoint, launch["submitted_ts"])
    ticks = ss.tick_stream(spark, int(launch["qps"]), start, rows_per_batch).where(F.col("seq") < n)
    ss.run_until(lambda trigger: ss.start_synthesis(ticks, fields, places, writer(fields), checkpoint, trigger, SEED), n)


def synthesize_files_for(spark: SparkSession, launch, catalog: sy.SpecCatalog, places: DataFrame, n: int, folder: str,
                         flush: bool = True, **how) -> DataFrame:
    """Run one file launch for ``n`` records; returns ``file_path, value`` of the files under ``<folder>/files``.

    Without ``flush`` the last window stays staged, as its later records are still to come.
    """
    root, secs, directory = folder + "/files", parse_window_length(launch["window_duration"]), launch["output_directory"]
    naming = {"num_shards": launch["num_shards"] or 1, "prefix": launch["filename_prefix"],
              "template": launch["shard_template"], "suffix": launch["filename_suffix"]}
    _synthesize(spark, launch, catalog, places, n, folder,
                lambda fields: ss.to_files(fields, root, window_seconds=secs, directory=directory, **naming), **how)
    if flush:
        ss.flush_windows(spark, root, secs, directory, **naming)
    return read_published(spark, root)


def synthesize_topic_for(spark: SparkSession, launch, catalog: sy.SpecCatalog, places: DataFrame, n: int, folder: str,
                         topic: str | None = None, producer: int = 0, producers: int = 1, **how) -> str:
    """Run one topic launch for ``n`` records; returns the topic, by default ``<folder>/topic``."""
    topic = topic or folder + "/topic"
    run_id = run_id_for(spark, folder + "/chk")
    _synthesize(spark, launch, catalog, places, n, folder,
                lambda fields: ss.to_topic(fields, topic, run_id, producer, producers), **how)
    return topic


def synthesize_to_files(spark: SparkSession, data_dir: str, run_id: str | None = None) -> DataFrame:
    """The first file launch, run for the topic's volume of records, as windowed sharded files.

    A run that was stopped goes on when started again with its ``run_id``.
    """
    launch, catalog, places = _launch(spark, data_dir, "synthesize_to_files")
    folder = run_folder(spark, "synthesize_to_files", run_id)
    return synthesize_files_for(spark, launch, catalog, places, topic_volume(spark, data_dir), folder)


def synthesize_stream_to_files(spark: SparkSession, data_dir: str, run_id: str | None = None, ticks: int = 100_000,
                               rows_per_batch: int = 50_000) -> DataFrame:
    """The slowest file launch as an endless stream, stopped after ``ticks`` ticks; returns the published lines.

    The query is started anew for every micro-batch and goes on from its
    checkpoint.  The window still open at the end is not published.
    """
    launch, catalog, places = _launch(spark, data_dir, "synthesize_to_files", first_by="qps")
    folder = run_folder(spark, "synthesize_stream_to_files", run_id)
    return synthesize_files_for(spark, launch, catalog, places, ticks, folder, flush=False, rows_per_batch=rows_per_batch)


def synthesize_to_topic(spark: SparkSession, data_dir: str, run_id: str | None = None) -> DataFrame:
    """The first topic launch, run for the topic's volume of records, published as messages.

    A run that was stopped goes on when started again with its ``run_id``.
    """
    launch, catalog, places = _launch(spark, data_dir, "synthesize_to_topic")
    folder = run_folder(spark, "synthesize_to_topic", run_id)
    topic = synthesize_topic_for(spark, launch, catalog, places, topic_volume(spark, data_dir), folder)
    return spark.read.parquet(topic).select("value")


def synthesize_then_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """A synthesizer's messages, published by one streaming query and summed per user by another."""
    launch, catalog, places = _launch(spark, data_dir, "synthesize_to_topic")
    folder = job_folder(spark, "synthesize_then_total")
    topic = synthesize_topic_for(spark, launch, catalog, places, topic_volume(spark, data_dir), folder + "/producer")
    stream = streaming_session(spark).readStream.schema(MESSAGES_SCHEMA).parquet(topic)
    _, run_id = cs.start_running_totals(stream, folder + "/totals", folder + "/chk")
    return cs.current_totals(spark, folder + "/totals", run_id).select("user_id", "v1_total")


def load_test_totals(spark: SparkSession, data_dir: str, run_id: str | None = None, seconds: int = 30, stop_after: float = 10.0) -> DataFrame:
    """Publish the fastest topic launch in real time while the totals consumer reads along, and measure both delays.

    One row per second of due time: ``second, records, publish_delay,
    total_delay``, the delays of its first record until the micro-batch that
    publishes it is committed, and until the one that adds it to the totals
    is.  The producer never ends by itself; here it is stopped once after
    ``stop_after`` seconds, wherever it is, and started again.  Messages and
    totals stay in the run's folder.
    """
    live = live_session(spark)
    launch, catalog, places = _launch(live, data_dir, "synthesize_to_topic", first_by=F.desc("qps"))
    folder, qps = run_folder(live, "load_test_totals", run_id), int(launch["qps"])
    fields, topic, checkpoint = catalog.fields(catalog.current_id(launch["spec_name"])), folder + "/topic", folder + "/producer"
    write, now = ss.to_topic(fields, topic, run_id_for(live, checkpoint)), {"processingTime": "0 seconds"}
    near = sy.place_lists(fields, places)
    ensure_table(live, topic, MESSAGES_SCHEMA)
    watch = Backlog()
    live.streams.addListener(watch)
    consumer, _ = cs.start_running_totals(live.readStream.schema(f"{MESSAGES_SCHEMA}, {PARTITIONS}").parquet(topic), folder + "/totals", folder + "/consumer", now)
    sy.synthesize_records(sy.ticks(live, qps, DEFAULT_START, qps), fields, near, SEED).write.format("noop").mode("append").save()  # compiles the plan
    start = ss.stream_start(live, checkpoint)
    ticks = ss.tick_stream(live, qps, start).where(F.col("seq") < qps * seconds)
    began = datetime.fromisoformat(start).replace(tzinfo=timezone.utc).timestamp()
    producer = ss.start_synthesis(ticks, fields, near, write, checkpoint, now, SEED)
    try:
        time.sleep(max(0.0, began + stop_after - time.time()))
        producer.stop()
        producer = ss.start_synthesis(ticks, fields, near, write, checkpoint, now, SEED)
        watch.wait(producer, seconds, timeout=20 * seconds)
        watch.wait(consumer, qps * seconds, timeout=20 * seconds)
    finally:
        producer.stop()
        consumer.stop()
        live.streams.removeListener(watch)
    delays = [(s, watch.reached(producer, s + 1) - began - s, watch.reached(consumer, qps * (s + 1)) - began - s) for s in range(seconds)]
    second = F.call_function("div", "message_id", F.lit(qps)).cast("int").alias("second")
    published = spark.read.schema(MESSAGES_SCHEMA).parquet(topic).groupBy(second).agg(F.count("*").alias("records"))
    measured = spark.createDataFrame([(s, p, max(p, t)) for s, p, t in delays], "second int, publish_delay double, total_delay double")
    return published.join(F.broadcast(measured), "second").select("second", "records", "publish_delay", "total_delay")


def random_walk_stream(spark: SparkSession, data_dir: str, num_walks: int = 4, run_id: str | None = None,
                       rows_per_batch: int = ROWS_PER_BATCH) -> DataFrame:
    """Walks of the web_actors drifting walk field over an endless tick stream, one step per message of the topic.

    The walks go on across micro-batches, and across restarts with the same ``run_id``.
    """
    specs, places = tables(spark, data_dir, "field_specs", "places")
    catalog = sy.spec_catalog(specs, places)
    fields = catalog.fields(catalog.current_id("web_actors"))
    f = next(x for x in fields if x.cls == "random-walk" and "mean" in x.params)
    n = topic_volume(spark, data_dir)
    folder = run_folder(spark, "random_walk_stream", run_id)
    table, checkpoint = folder + "/walks", folder + "/chk"
    run = run_id_for(spark, checkpoint)

    def write(records: DataFrame, batch_id: int) -> None:
        walks = records.select("seq", F.pmod("seq", F.lit(num_walks)).alias("walk_id"), F.col(f.name).alias("value"))
        append_batch(walks, table, WALK_SCHEMA, run, batch_id)

    ticks = ss.tick_stream(spark, 1000, DEFAULT_START, rows_per_batch).where(F.col("seq") < n)
    ss.run_until(lambda trigger: ss.start_synthesis(ticks, [f], places, write, checkpoint, trigger, SEED, num_walks), n)
    return read_append_table(spark, table, WALK_SCHEMA).select("seq", "walk_id", "value")
