"""Jobs over the lines of landed windowed files (``landed_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import landed as ld
from ..session import run_folder
from ..sources.tables import LANDED_LINES_SCHEMA, read_stream_table
from ..streaming.consumer import run_query
from ..streaming.loader import start_load
from ..streaming.sinks import read_append_table
from .common import tables, write_table

DEFAULT_PATTERN = "landing/sim/*/*/*/*/user-sim-*"
LINE_EVENTS_SCHEMA = ("file_path STRING, line_no INT, user_id STRING, actor STRING, ts STRING, v1 DOUBLE, v2 DOUBLE, "
                      "v3 DOUBLE, v4 DOUBLE, v5 DOUBLE, v6 DOUBLE, zip STRING, latitude STRING, longitude STRING")


def audit_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed file: published, window and shard from its name, bad and out-of-window lines, folder check."""
    (lines,) = tables(spark, data_dir, "landed_lines")
    return ld.audit_files(lines)


def orphan_staging_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging files never published."""
    (lines,) = tables(spark, data_dir, "landed_lines")
    return ld.orphan_staging_files(lines)


def missing_shard_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per window's set of shard files: shards present and missing."""
    (lines,) = tables(spark, data_dir, "landed_lines")
    return ld.missing_shards(lines)


def rewritten_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published files modified more than an hour after their window closed."""
    (lines,) = tables(spark, data_dir, "landed_lines")
    return ld.rewritten_files(lines)


def file_lines_to_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of v1 per user over the events in published files."""
    (lines,) = tables(spark, data_dir, "landed_lines")
    return ld.file_lines_to_totals(lines)


def _lines_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_stream_table(spark, data_dir, "landed_lines", LANDED_LINES_SCHEMA)


def files_to_topic(spark: SparkSession, data_dir: str, pattern: str = DEFAULT_PATTERN,
                   run_id: str | None = None) -> DataFrame:
    """Publish each non-blank line of matching published files as one message.

    New lines are picked up as they land.  Started again with the same
    ``run_id``, the job publishes only lines it has not seen.
    """
    folder = run_folder(spark, "files_to_topic", run_id)
    messages = ld.lines_to_messages(_lines_stream(spark, data_dir), pattern)
    run_query(messages.writeStream.format("parquet").option("checkpointLocation", folder + "/chk")
            .option("path", folder + "/topic"))
    return spark.read.schema(messages.schema).parquet(folder + "/topic")


def ingest_landed_files(spark: SparkSession, data_dir: str, run_id: str | None = None) -> DataFrame:
    """Decode new lines of published files into an event table; bad lines go to a quarantine table.

    Started again with the same ``run_id``, the job reads only what it has not seen.
    """
    folder = run_folder(spark, "ingest_files", run_id)
    lines = ld.decoded_values(_lines_stream(spark, data_dir)).withColumnRenamed("error", "reason")
    start_load(lines.dropDuplicates(["file_path", "line_no"]), folder + "/events", LINE_EVENTS_SCHEMA,
               folder + "/quarantine", "file_path STRING, line_no INT, reason STRING", folder + "/chk")
    return read_append_table(spark, folder + "/events", LINE_EVENTS_SCHEMA).drop("run_id", "batch_id")


def compact_landed_files(spark: SparkSession, data_dir: str, run_id: str | None = None) -> DataFrame:
    """Rewrite the small files of each run and day as few large ones; returns their lines.

    A second run with the same ``run_id`` replaces the days it rewrites.
    """
    (lines,) = tables(spark, data_dir, "landed_lines")
    root = run_folder(spark, "compact_files", run_id) + "/files"
    kept = write_table(ld.lines_to_compact(lines), root + "-lines")
    parts = ld.compacted_parts(kept)
    (parts.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "folder", "part").select("folder", "value")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("folder").text(root))
    return spark.read.schema("value STRING, folder STRING").option("lineSep", "\n").text(root).select("folder", "value")
