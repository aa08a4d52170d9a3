"""Per-user sums and running totals.

The consumer keeps one running sum of ``v1`` per user over all time and
emits, after each micro-batch, the total so far for every user the batch
touched.  In batch form, a micro-batch is a value of a batch column: sums
per (user, batch) are pre-aggregated first, so a hot user adds one row per
batch to the cumulative window, never its raw events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sum_by_key(df: DataFrame, key: str = "user_id", value: str = "v1",
               total: str = "v1_total", rows: str | None = "rows") -> DataFrame:
    """Sum of ``value`` per non-null ``key``; a NULL value counts as 0.0."""
    aggs = [F.sum(F.coalesce(F.col(value), F.lit(0.0))).alias(total)]
    if rows:
        aggs.append(F.count(F.lit(1)).alias(rows))
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(*aggs)


def stamp_totals(sums: DataFrame, key: str = "user_id", total: str = "v1_total") -> DataFrame:
    """Totals-table rows: key, ``v1_total`` and the wall clock truncated to the second.

    ``current_timestamp`` is fixed once per query, so all rows of one batch
    share one ``ts``.
    """
    return sums.select(key, F.col(total).alias("v1_total"),
                       F.date_trunc("second", F.current_timestamp()).alias("ts"))


def running_totals_by_batch(df: DataFrame, batch: str, key: str = "user_id", value: str = "v1",
                            total: str = "v1_total") -> DataFrame:
    """Cumulative total per key as emitted after each batch that touched it.

    One row per (key, batch) with input in that batch; the total covers all
    batches up to and including it.
    """
    per_batch = (df.groupBy(key, batch)
                   .agg(F.sum(F.coalesce(F.col(value), F.lit(0.0))).alias("_delta")))
    w = Window.partitionBy(key).orderBy(batch).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_batch.select(key, batch, F.sum("_delta").over(w).alias(total))
