"""Operators over the typed raw event table.

The table holds ``ts STRING, user_id BIGINT, actor STRING, location
STRUCT<longitude, latitude, zip STRING>, v1..v6 DOUBLE``, as the loader
writes it.  It may hold loader repeats and late rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.events import DECIMAL_TEXT, MEASURES, encode_json
from ..functions.timeparse import add_seconds, event_time, window_start

EVENT_COLUMNS = ("ts", "user_id", "actor", "location", *MEASURES)
_ISO_SHAPE = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}Z\z"
_PLAIN_SHAPE = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}\z"


def encode_events(events: DataFrame) -> DataFrame:
    """One JSON text per row, as the synthesizer publishes records."""
    return events.select(encode_json(*EVENT_COLUMNS).alias("value"))


def tumble(events: DataFrame, seconds: int, ts: str = "ts") -> DataFrame:
    """Rows with their epoch-aligned window; rows with unreadable ts are dropped.

    Use :func:`unreadable_times` to set those rows aside.
    """
    t = event_time(F.col(ts))
    start = window_start(t, seconds)
    return (events.withColumn("window_start", start).where(F.col("window_start").isNotNull())
                  .withColumn("window_end", add_seconds(F.col("window_start"), seconds)))


def unreadable_times(events: DataFrame, ts: str = "ts") -> DataFrame:
    return events.where(event_time(F.col(ts)).isNull())


def windowed_sums(events: DataFrame, seconds: int = 3600) -> DataFrame:
    """Sum of v1 (NULL as 0.0) and row count per user and window."""
    w = tumble(events.where(F.col("user_id").isNotNull()), seconds)
    return (w.groupBy("user_id", "window_start", "window_end")
             .agg(F.sum(F.coalesce("v1", F.lit(0.0))).alias("v1_sum"), F.count(F.lit(1)).alias("rows")))


def records_per_window(events: DataFrame, seconds: int = 600) -> DataFrame:
    """Rows per window and actor (NULL actor its own group)."""
    return (tumble(events, seconds).groupBy("window_start", "window_end", "actor")
            .agg(F.count(F.lit(1)).alias("records")))


def dedupe_rows(events: DataFrame) -> DataFrame:
    """One row per distinct row with its number of copies.

    Grouping treats NULLs as equal and compares the location struct field by
    field; partial aggregation collapses copies before the shuffle.
    """
    cols = list(events.columns)
    return events.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))


def validate_events(events: DataFrame) -> DataFrame:
    """Rows failing each check, one row per check (seven rows always)."""
    loc = F.col("location")
    ts_ok = (F.col("ts").rlike(_PLAIN_SHAPE) | F.col("ts").rlike(_ISO_SHAPE)) & event_time(F.col("ts")).isNotNull()
    any_null = F.lit(False)
    for m in MEASURES:
        any_null = any_null | F.col(m).isNull()
    coord_bad = loc.isNotNull() & ~(F.coalesce(loc["latitude"].rlike(DECIMAL_TEXT), F.lit(False))
                                    & F.coalesce(loc["longitude"].rlike(DECIMAL_TEXT), F.lit(False)))
    row_checks = events.agg(
        F.count_if(~F.coalesce(ts_ok, F.lit(False))).alias("ts_unparsed"),
        F.count_if(F.col("user_id").isNull()).alias("user_null"),
        F.count_if(loc.isNull()).alias("location_null"),
        F.count_if(loc.isNotNull() & loc["zip"].isNull()).alias("zip_null"),
        F.count_if(any_null).alias("measure_null"),
        F.count_if(coord_bad).alias("coordinate_unparsed"))
    repeats = dedupe_rows(events).agg(F.coalesce(F.sum(F.col("copies") - 1), F.lit(0)).alias("repeated_row"))
    checks = ["ts_unparsed", "user_null", "location_null", "zip_null", "measure_null", "coordinate_unparsed"]
    args = [F.lit(7)]
    for c in checks:
        args += [F.lit(c), F.col(c)]
    args += [F.lit("repeated_row"), repeats.scalar()]
    return row_checks.select(F.stack(*args).alias("check", "failing")) \
        .select("check", F.col("failing").cast("bigint").alias("failing"))


def fit_gamma_moments(events: DataFrame, value: str = "v5", group: str = "actor") -> DataFrame:
    """Method-of-moments gamma fit per group: alpha = mean^2 / var, beta = mean / var."""
    g = (events.where(F.col(group).isNotNull() & F.col(value).isNotNull())
               .groupBy(group).agg(F.count(F.lit(1)).alias("n"), F.avg(value).alias("mean"),
                                   F.var_samp(value).alias("variance")))
    var = F.when((F.col("n") >= 2) & (F.col("variance") != 0), F.col("variance"))
    return g.select(group, "n", "mean", F.when(F.col("n") >= 2, F.col("variance")).alias("variance"),
                    (F.col("mean") * F.col("mean") / var).alias("alpha"),
                    (F.col("mean") / var).alias("beta"))


def decimal_coordinate(text: F.Column) -> F.Column:
    """Double of a decimal coordinate text, NULL when the text is not one."""
    return F.when(text.rlike(DECIMAL_TEXT), text.try_cast("double"))
