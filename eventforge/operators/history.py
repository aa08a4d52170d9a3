"""Reading the appended totals history back.

The history holds one row per user per emission, each the total so far.
Summing it over-counts and its maximum is not the latest value, so the
current total is the value at the user's latest ``ts``.  Emissions within one
second share a ``ts``; when they disagree the user is ambiguous.

Both the latest value and the ambiguity come out of one grouped aggregate:
the max of ``(ts, v1_total)`` and of ``(ts, -v1_total)`` give the largest and
smallest total at the latest ``ts``.  The aggregate combines map-side, so a
hot user costs one partial row per task.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def current_totals(history: DataFrame, rows: bool = True) -> DataFrame:
    """Per user_id: latest ts, the total there (NULL when ambiguous), rows and ambiguity."""
    aggs = [F.max(F.struct("ts", "v1_total")).alias("_hi"),
            F.max(F.struct(F.col("ts"), (-F.col("v1_total")).alias("neg"))).alias("_lo")]
    if rows:
        aggs.append(F.count(F.lit(1)).alias("rows"))
    g = history.groupBy("user_id").agg(*aggs)
    ambiguous = F.col("_hi.v1_total") != -F.col("_lo.neg")
    cols = ["user_id", F.col("_hi.ts").alias("ts"),
            F.when(~ambiguous, F.col("_hi.v1_total")).alias("v1_total")]
    if rows:
        cols.append("rows")
    cols.append(ambiguous.alias("ambiguous"))
    return g.select(*cols)


def totals_as_of(history: DataFrame, instant: datetime | str) -> DataFrame:
    """Each user's total as it stood at ``instant`` (users first seen later have no row)."""
    t = F.lit(instant).cast("timestamp")
    return current_totals(history.where(F.col("ts") <= t), rows=False)


def history_duplicates(history: DataFrame) -> DataFrame:
    """Rows appended more than once, with their number of copies."""
    return (history.groupBy("user_id", "v1_total", "ts").agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


#: Totals of the topic and of the history that differ by no more are the same.
TOLERANCE = 0.000001


def compare_totals(topic_totals: DataFrame, history: DataFrame) -> DataFrame:
    """``user_id, topic_total, history_total, status, ts`` of every user on either side.

    ``status`` is the first that applies of 'not_on_topic', 'missing' (no
    history), 'ambiguous', 'equal' and 'different'; ``ts`` is the latest in the history.
    """
    topic = topic_totals.select("user_id", F.col("v1_total").alias("topic_total"), F.lit(True).alias("published"))
    both = topic.join(current_totals(history).withColumnRenamed("v1_total", "history_total"), "user_id", "full")
    status = (F.when(F.col("published").isNull(), "not_on_topic").when(F.col("rows").isNull(), "missing")
              .when(F.col("ambiguous"), "ambiguous")
              .when(F.abs(F.col("topic_total") - F.col("history_total")) <= TOLERANCE, "equal").otherwise("different"))
    return both.select("user_id", "topic_total", "history_total", status.alias("status"), "ts")


def corrections(compared: DataFrame) -> DataFrame:
    """The totals rows that set wrong users right, each later than all rows of its user."""
    wrong = compared.where(F.col("status").isin("missing", "ambiguous", "different"))
    after = F.date_trunc("second", "ts") + F.expr("INTERVAL 1 SECOND")
    return wrong.select("user_id", F.col("topic_total").alias("v1_total"),
                        F.greatest(F.date_trunc("second", F.current_timestamp()), after).alias("ts"))
