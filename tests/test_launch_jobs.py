"""Launches run side by side, on the topics and tables they name."""

from pyspark.sql import functions as F

from compare import data_dir
from eventforge.plans import streams


def test_endless_file_stream_publishes_only_closed_windows(spark):
    lines = streams.synthesize_stream_to_files(spark, data_dir("sf0.001"), ticks=20_000, rows_per_batch=10_000)
    per_window = lines.groupBy(F.regexp_extract("file_path", r"(\d{8}T\d{6}Z)-", 1).alias("w")).count().orderBy("w").collect()
    assert len(per_window) > 1 and len({r["count"] for r in per_window[1:]}) == 1  # all but the first begin at their start
