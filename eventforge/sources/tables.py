"""Reading the input tables of a data folder.

Each table is one parquet file ``<folder>/<name>.parquet``.  Times stored
with a zone are read as Spark TIMESTAMP (UTC session zone assumed).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import is_folder, use_utc

MESSAGES_SCHEMA = "message_id BIGINT, publish_ts TIMESTAMP, value STRING"
ACTOR_EVENTS_SCHEMA = (
    "ts STRING, user_id BIGINT, actor STRING, "
    "location STRUCT<longitude: STRING, latitude: STRING, zip: STRING>, "
    "v1 DOUBLE, v2 DOUBLE, v3 DOUBLE, v4 DOUBLE, v5 DOUBLE, v6 DOUBLE")
LANDED_LINES_SCHEMA = "file_path STRING, line_no INT, value STRING, modified_ts TIMESTAMP"
TOTALS_HISTORY_SCHEMA = "user_id STRING, v1_total DOUBLE, ts TIMESTAMP"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir``."""
    use_utc(spark)
    return spark.read.parquet(table_path(data_dir, name))


def read_stream_table(spark: SparkSession, data_dir: str, name: str, schema: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` of ``data_dir`` as a file stream with an explicit schema.

    The table is a single parquet file or a folder of part files.  Every new
    file is picked up once, and the checkpoint of the consuming query records
    which files were read.
    """
    use_utc(spark)
    r = spark.readStream.schema(schema)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(data_dir, name)
    if is_folder(spark, path):
        return r.parquet(path)
    return r.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)
