"""Statistics over decoded topic messages.

All inputs are decoded messages, one row per distinct ``message_id``.
Every statistic is a grouped aggregate with map-side partial aggregation,
so a hot user or a hot hour never lands in one task as raw rows.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.events import MEASURES
from ..functions.timeparse import event_time, seconds_between, window_start
from .decode import good_events


def _stack(pairs: list[tuple[str, list]], names: list[str]) -> F.Column:
    """``stack`` expression giving one row per (label, values...)."""
    args = [F.lit(len(pairs))]
    for label, vals in pairs:
        args.append(F.lit(label))
        args.extend(vals)
    return F.stack(*args).alias(*names)


def measure_null_report(decoded: DataFrame) -> DataFrame:
    """Per measure field: good messages, and how many lack it, carry null or a quoted number."""
    good = good_events(decoded)
    aggs = [F.count(F.lit(1)).alias("messages")]
    for m in MEASURES:
        k = F.col(f"{m}_kind")
        aggs += [F.count_if(k == "missing").alias(f"{m}_missing"),
                 F.count_if(k == "null").alias(f"{m}_nulls"),
                 F.count_if(k == "quoted").alias(f"{m}_quoted")]
    counts = good.agg(*aggs)
    pairs = [(m, [F.col("messages"), F.col(f"{m}_missing"), F.col(f"{m}_nulls"), F.col(f"{m}_quoted")])
             for m in MEASURES]
    return counts.select(_stack(pairs, ["field", "messages", "missing", "nulls", "quoted"]))


def ambiguous_user_keys(decoded: DataFrame) -> DataFrame:
    """User key texts that share one canonical integer with another text.

    The canonical integer of a text is its white-space-trimmed ASCII digits
    with leading zeros dropped; texts without one are left out.
    """
    per_text = good_events(decoded).groupBy("user_id").agg(F.count(F.lit(1)).alias("messages"))
    trimmed = F.regexp_replace("user_id", r"^\s+|\s+$", "")
    canon = F.when(trimmed.rlike(r"^[0-9]+\z"), trimmed.try_cast("bigint"))
    keyed = per_text.select(canon.alias("canonical"), "user_id", "messages").where(F.col("canonical").isNotNull())
    shared = keyed.groupBy("canonical").agg(F.count(F.lit(1)).alias("_texts")).where(F.col("_texts") > 1)
    return keyed.join(shared.select("canonical"), "canonical", "left_semi")


def actor_share(decoded: DataFrame) -> DataFrame:
    """Good messages per exact actor text (NULL its own group) and their share."""
    per = good_events(decoded).groupBy("actor").agg(F.count(F.lit(1)).alias("messages"))
    total = per.agg(F.sum("messages"))
    return per.select("actor", "messages", (F.col("messages") / total.scalar()).alias("share"))


def top_users(decoded: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` users with most good messages, ties by user_id code points."""
    per = good_events(decoded).groupBy("user_id").agg(F.count(F.lit(1)).alias("messages"))
    total = per.agg(F.sum("messages"))
    top = per.orderBy(F.desc("messages"), F.asc("user_id")).limit(k)
    w = Window.orderBy(F.desc("messages"), F.asc("user_id"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "user_id", "messages",
                      (F.col("messages") / total.scalar()).alias("share"))


def heavy_hitters(decoded: DataFrame, fraction: float = 0.01) -> DataFrame:
    """Users holding at least ``fraction`` of good messages, with their counts.

    Counts are exact, which meets any allowed error of an estimate; the
    grouped count combines map-side, so the hot key costs one row per task.
    The total comes from the per-user counts, so the subquery reuses their
    shuffle instead of decoding the topic again.
    """
    per = good_events(decoded).groupBy("user_id").agg(F.count(F.lit(1)).alias("messages_estimate"))
    total = per.agg(F.sum("messages_estimate"))
    return per.where(F.col("messages_estimate") >= F.lit(fraction) * total.scalar())


def skew_statistics(decoded: DataFrame, domain: int = 10_000) -> DataFrame:
    """Sufficient statistics for the key-skew fit: n and sum of log(k + 1)."""
    k = F.when(F.col("user_id").rlike(r"^[0-9]+\z"), F.col("user_id").try_cast("bigint"))
    keys = good_events(decoded).select(k.alias("k")).where((F.col("k") >= 0) & (F.col("k") < domain))
    return keys.agg(F.count(F.lit(1)).alias("keys_used"), F.sum(F.log1p(F.col("k").cast("double"))).alias("log_sum"))


def fit_skew(n: int, log_sum: float, domain: int = 10_000) -> float:
    """Maximum-likelihood exponent ``a >= 0`` of P(k) ~ (k + 1)^-a on [0, domain).

    The log-likelihood ``-a S - n log Z(a)`` is concave, so its derivative
    ``E_a[log(k + 1)] - S / n`` is decreasing in ``a`` and is solved by
    bisection over the key domain (a model constant, not data).
    """
    if n == 0:
        return 0.0
    logs = np.log1p(np.arange(domain, dtype=np.float64))
    target = log_sum / n

    def mean_log(a: float) -> float:
        w = np.exp(-a * logs - np.max(-a * logs))
        return float(np.dot(w, logs) / w.sum())

    if mean_log(0.0) <= target:
        return 0.0
    lo, hi = 0.0, 1.0
    while mean_log(hi) > target and hi < 1e3:
        lo, hi = hi, hi * 2
    for _ in range(200):
        mid = (lo + hi) / 2
        if mean_log(mid) > target:
            lo = mid
        else:
            hi = mid
    return (lo + hi) / 2


def estimate_key_skew(spark: SparkSession, decoded: DataFrame, domain: int = 10_000) -> DataFrame:
    """One row: the fitted skew exponent and the number of keys used."""
    row = skew_statistics(decoded, domain).first()
    n = int(row["keys_used"] or 0)
    a = fit_skew(n, float(row["log_sum"] or 0.0), domain)
    return spark.createDataFrame([(float(a), n)], "skew double, keys_used bigint")


def late_arrivals(decoded: DataFrame, allowed_seconds: int = 86_400) -> DataFrame:
    """Per publish date: messages, good ones published more than the allowed lag after their ts, max lag."""
    t = event_time(F.col("ts"))
    lag = F.when(F.col("error").isNull() & t.isNotNull(), seconds_between(F.col("publish_ts"), t))
    return (decoded.select(F.to_date("publish_ts").alias("publish_date"), lag.alias("_lag"))
                   .groupBy("publish_date")
                   .agg(F.count(F.lit(1)).alias("messages"),
                        F.count_if(F.col("_lag") > allowed_seconds).alias("late_messages"),
                        F.max("_lag").alias("max_lag_seconds")))


def publish_rate_per_minute(messages: DataFrame) -> DataFrame:
    """Distinct messages per UTC minute of publish time, and the per-second rate."""
    per = (messages.select("message_id", F.date_trunc("minute", "publish_ts").alias("minute"))
                   .dropDuplicates(["message_id"])
                   .groupBy("minute").agg(F.count(F.lit(1)).alias("messages")))
    return per.select("minute", "messages", (F.col("messages") / 60.0).alias("per_second"))


def publish_delay_quantiles(decoded: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per publish date: good messages with readable ts and the p50, p90, p99 of the delay.

    ``percentile_approx`` keeps a bounded sketch per group; ``accuracy``
    10,000 bounds the rank error at 1/10,000 of the group's count.
    """
    t = event_time(F.col("ts"))
    d = (good_events(decoded).where(t.isNotNull())
         .select(F.to_date("publish_ts").alias("publish_date"),
                 seconds_between(F.col("publish_ts"), t).alias("delay")))
    q = F.percentile_approx("delay", [0.5, 0.9, 0.99], accuracy)
    return (d.groupBy("publish_date").agg(F.count(F.lit(1)).alias("messages"), q.alias("_q"))
             .select("publish_date", "messages", F.col("_q")[0].alias("p50"),
                     F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")))


def distinct_users_per_window(decoded: DataFrame, seconds: int = 3600) -> DataFrame:
    """Per epoch-aligned window of publish time: good messages and distinct users.

    The count is exact: a HyperLogLog sketch cannot keep every small window
    within a few percent, since two of a handful of users sharing a
    register already costs more than that.  Spark plans the distinct count
    as a two-level aggregate over (window, user) pairs, so a hot user adds
    one row per window and task, never its raw events.
    """
    g = good_events(decoded).select(window_start(F.col("publish_ts"), seconds).alias("window_start"), "user_id")
    return (g.groupBy("window_start")
             .agg(F.count(F.lit(1)).alias("messages"), F.count_distinct("user_id").alias("users")))
