"""Intermediate tables of the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import run_folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once under the session's shared folder and read it back.

    Later steps read the table instead of repeating the work, also after an
    executor is lost.
    """
    spark = df.sparkSession
    path = run_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


#: Rows of text sent to a Python worker at once.
TEXT_BATCH = 1000


def small_batches() -> None:
    """Limit the rows per Arrow batch in the active session, as texts can be long and a batch is held in memory."""
    spark, name = SparkSession.active(), "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(name)) <= TEXT_BATCH:
        spark.conf.set(name, TEXT_BATCH)


def text_udf(returns: str) -> Callable:
    """``pandas_udf`` for functions of whole texts, with small batches."""
    small_batches()
    return F.pandas_udf(returns)
