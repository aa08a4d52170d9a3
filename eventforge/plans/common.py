"""Shared pieces of the jobs: table access and written side tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import run_folder, use_utc
from ..sources.tables import read_table


def tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    use_utc(spark)
    return [read_table(spark, data_dir, n) for n in names]


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as parquet at ``path`` and return the table read back.

    Reading the written files back cuts the lineage, so the result no
    longer depends on recomputing the inputs.
    """
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    out = df.sparkSession.read.parquet(path)
    return out.select(*df.columns)


def job_folder(spark: SparkSession, job: str) -> str:
    return run_folder(spark, job)
