"""Deriving field specs from loaded events, so the synthesizer can make look-alike ones.

Everything is estimated from sums, counts and extremes per actor, which
combine before the shuffle, so an actor with a third of all events is no burden.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from ..functions.geo import haversine_miles
from ..functions.timeparse import event_time
from .event_table import decimal_coordinate
from .topic_stats import fit_skew

KEYS = 10_000
WALKS = ("v2", "v3", "v4", "v6")


def _finite(name: str) -> Column:
    x = F.col(name)
    return F.when(~F.isnan(x) & (F.abs(x) != float("inf")), x)


def _field(name: str, cls: str, **params: Column) -> Column:
    """A field object as JSON text, or NULL if one of its parameters is."""
    text = F.to_json(F.struct(F.lit(name).alias("name"), F.lit(cls).alias("class"), *[c.alias(k) for k, c in params.items()]))
    complete = F.lit(True)
    for c in params.values():
        complete = complete & c.isNotNull()
    return F.when(complete, text)


@F.pandas_udf(DoubleType())
def key_skew(n: pd.Series, log_sum: pd.Series) -> pd.Series:
    """The most likely skew exponent of each group's keys."""
    return pd.Series([fit_skew(int(k), float(s), KEYS) for k, s in zip(n, log_sum, strict=True)], dtype="float64")


def walk_parameters(name: str) -> tuple[Column, Column]:
    """Aggregates for the mean and deviation of a walk's steps.

    The mean is the way between the first and last position over the steps
    between them.  Positions of a walk of n steps without drift have an
    expected variance of n / 6 times that of a step; drift adds (mean * n)^2 / 12.
    """
    x, t = _finite(name), F.when(_finite(name).isNotNull(), event_time(F.col("ts")))
    n = F.nullif(F.count(x), F.lit(0))
    mean = (F.max_by(x, t) - F.min_by(x, t)) / F.nullif(n - 1, F.lit(0))
    rest = F.greatest(F.var_samp(x) - F.pow(mean * n, F.lit(2)) / 12, F.lit(0.0))
    return mean, F.sqrt(6 * rest / n)


def reach(events: DataFrame) -> DataFrame:
    """``actor, near, miles``: the mean location of each actor's events and the greatest distance from it."""
    at = events.select("actor", decimal_coordinate(F.col("location.latitude")).alias("lat"), decimal_coordinate(F.col("location.longitude")).alias("lon"))
    spots = at.dropna().groupBy("actor", "lat", "lon").agg(F.count("*").alias("n"))
    mean = lambda c: (F.sum(F.col(c) * F.col("n")) / F.sum("n")).cast("decimal(20,12)")
    centers = spots.groupBy("actor").agg(mean("lat").alias("mid_lat"), mean("lon").alias("mid_lon"))
    far = haversine_miles(F.col("mid_lat").cast("double"), F.col("mid_lon").cast("double"), F.col("lat"), F.col("lon"))
    found = spots.join(centers, "actor").groupBy("actor", "mid_lat", "mid_lon").agg(F.max(far).alias("miles"))
    valid = (F.abs("mid_lat") <= 90) & (F.abs("mid_lon") <= 180) & (F.col("miles") > 0)
    return found.where(valid).select("actor", F.concat_ws(",", "mid_lat", "mid_lon").alias("near"), "miles")


def derive_specs(events: DataFrame) -> DataFrame:
    """``actor, spec_json, skew, alpha, beta, miles_from`` of every actor; repeated rows count once.

    A field whose parameters cannot be estimated, or would be invalid, is left out of the spec.
    """
    once = events.where("actor IS NOT NULL").distinct()
    key = F.when(F.col("user_id").between(0, KEYS - 1), F.col("user_id"))
    v5 = _finite("v5")
    walks = {f"{w}_{part}": c for w in WALKS for part, c in zip(("mean", "sd"), walk_parameters(w), strict=True)}
    found = once.groupBy("actor").agg(
        F.count(key).alias("keys"), F.sum(F.log1p(key.cast("double"))).alias("log_sum"),
        F.avg(v5).alias("m"), F.nullif(F.var_samp(v5), F.lit(0.0)).alias("var"), *[c.alias(n) for n, c in walks.items()])
    positive = F.when(F.col("m") > 0, F.col("m"))
    skew = F.when(F.col("log_sum") > 0, key_skew(F.col("keys"), F.coalesce("log_sum", F.lit(0.0))))
    known = (found.withColumns({"skew": skew, "alpha": positive * F.col("m") / F.col("var"), "beta": positive / F.col("var")})
             .join(reach(once), "actor", "left"))
    fields = [
        _field("user_id", "foreign-key", size=F.lit(KEYS), skew=F.col("skew")),
        _field("actor", "string", dist=F.create_map("actor", F.lit(1))), _field("ts", "current-time"), _field("v1", "sin"),
        *[_field(w, "random-walk", mean=F.col(f"{w}_mean"), sd=F.col(f"{w}_sd")) for w in WALKS],
        _field("v5", "gamma", alpha=F.col("alpha"), beta=F.col("beta")),
        _field("location", "zip", near=F.col("near"), milesFrom=F.col("miles"), fields=F.lit("latitude, longitude, zip"))]
    spec = F.concat(F.lit("["), F.array_join(F.array_compact(F.array(*fields)), ", "), F.lit("]"))
    return known.select("actor", spec.alias("spec_json"), "skew", "alpha", "beta", F.col("miles").alias("miles_from"))
