"""Jobs over the event topic (``messages``): decoding, quarantine and statistics."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import decode as dec
from ..operators import topic_stats as st
from ..operators.totals import running_totals_by_batch, stamp_totals as stamp, sum_by_key
from ..session import run_folder, run_id_for
from ..sources.tables import ACTOR_EVENTS_SCHEMA, MESSAGES_SCHEMA, read_stream_table
from ..streaming.loader import start_load
from ..streaming.sinks import read_append_table
from .common import job_folder, tables, write_table

EVENT_TABLE_SCHEMA = "message_id BIGINT, " + ACTOR_EVENTS_SCHEMA
DEAD_LETTER_SCHEMA = "message_id BIGINT, value STRING, reason STRING"


def _decoded(spark: SparkSession, data_dir: str, measure_kinds: bool = False) -> DataFrame:
    (messages,) = tables(spark, data_dir, "messages")
    return dec.decode_events(messages, measure_kinds=measure_kinds)


def decode_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct message decoded into typed event columns, with its error code."""
    return _decoded(spark, data_dir).select(*dec.DECODED_COLUMNS)


def key_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """user_id as key and v1 as value of every decodable message."""
    return dec.key_value(_decoded(spark, data_dir))


def quarantine_bad_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages that cannot be decoded or keyed, written to their own table with the reason."""
    (messages,) = tables(spark, data_dir, "messages")
    return write_table(dec.quarantine(messages), job_folder(spark, "quarantine") + "/messages")


def measure_null_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per measure: how many good messages lack it, carry null or a quoted number."""
    return st.measure_null_report(_decoded(spark, data_dir, measure_kinds=True))


def ambiguous_user_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct user key texts that denote the same integer user."""
    return st.ambiguous_user_keys(_decoded(spark, data_dir))


def actor_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each actor label among good messages."""
    return st.actor_share(_decoded(spark, data_dir))


def top_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten users with most good messages and their share."""
    return st.top_users(_decoded(spark, data_dir))


def approx_key_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users holding at least one percent of good messages, with counts."""
    return st.heavy_hitters(_decoded(spark, data_dir), 0.01)


def estimate_key_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maximum-likelihood skew exponent of the topic's integer user keys."""
    return st.estimate_key_skew(spark, _decoded(spark, data_dir))


def stamp_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-user v1 sums of good messages stamped with the wall clock to the second."""
    good = dec.good_events(_decoded(spark, data_dir))
    return stamp(sum_by_key(good, rows=None))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per publish day: messages, those more than a day behind their event time, and the largest lag."""
    return st.late_arrivals(_decoded(spark, data_dir))


def publish_rate_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages published per minute and the per-second rate."""
    (messages,) = tables(spark, data_dir, "messages")
    return st.publish_rate_per_minute(messages)


def publish_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per publish day: approximate p50, p90 and p99 of publish delay."""
    return st.publish_delay_quantiles(_decoded(spark, data_dir))


def approx_distinct_users_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour of publish time: good messages and approximate distinct users."""
    return st.distinct_users_per_window(_decoded(spark, data_dir), 3600)


def running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative v1 per user as emitted after each publish-date micro-batch."""
    good = dec.good_events(_decoded(spark, data_dir)).withColumn("batch_date", F.to_date("publish_ts"))
    return running_totals_by_batch(good, "batch_date")


def dead_letter_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages the typed loader rejects, per reason and publish day, to watch decoding drift."""
    (messages,) = tables(spark, data_dir, "messages")
    return dec.dead_letter_report(messages)


def topic_to_event_table(spark: SparkSession, data_dir: str, run_id: str | None = None) -> DataFrame:
    """Load the topic as a stream into the typed raw event table; rejects go to a dead-letter table.

    Started again with the same ``run_id``, the load goes on with the messages it has not seen.
    """
    folder = run_folder(spark, "event_table", run_id)
    messages = read_stream_table(spark, data_dir, "messages", MESSAGES_SCHEMA)
    start_load(dec.typed_values(messages).dropDuplicates(["message_id"]), folder + "/events", EVENT_TABLE_SCHEMA,
               folder + "/dead_letter", DEAD_LETTER_SCHEMA, folder + "/chk")
    return read_append_table(spark, folder + "/events", EVENT_TABLE_SCHEMA).drop("run_id", "batch_id")


def replay_dead_letters(spark: SparkSession, data_dir: str, run_id: str | None = None) -> DataFrame:
    """Repair dead letters of the typed load and append them to its event table; returns the repaired rows.

    The dead-letter table is read as a stream, so a letter is replayed once.
    Those beyond repair go to the table ``unrepaired``.
    """
    run_id = run_id or uuid.uuid4().hex
    topic_to_event_table(spark, data_dir, run_id)
    folder = run_folder(spark, "event_table", run_id)
    letters = spark.readStream.schema(DEAD_LETTER_SCHEMA).parquet(folder + "/dead_letter")
    start_load(dec.repaired_values(letters), folder + "/events", EVENT_TABLE_SCHEMA, folder + "/unrepaired",
               DEAD_LETTER_SCHEMA, folder + "/chk_replay")
    events = read_append_table(spark, folder + "/events", EVENT_TABLE_SCHEMA)
    return events.where(F.col("run_id") == run_id_for(spark, folder + "/chk_replay")).drop("run_id", "batch_id")
