"""eventforge: synthesize, publish and aggregate JSON event streams on Apache Spark.

The library turns declarative field specs into reproducible event records,
writes them to a message topic or to time-windowed sharded files, and
consumes those events again into running per-user totals.  Every job is a
DataFrame / Structured Streaming plan; see the README for the job list.
"""

__version__ = "0.1.0"
