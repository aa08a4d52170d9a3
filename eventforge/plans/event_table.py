"""Jobs over the typed raw event table (``actor_events``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.geo import haversine_miles
from ..operators import event_table as et
from ..operators.derive import derive_specs
from ..operators.specs import current_versions, spec_fields_raw, zip_circles
from ..operators.totals import sum_by_key as sum_per_key
from ..operators.walks import walk_step_statistics as step_stats
from .common import job_folder, tables, write_table

# Which spec produced each actor label of the loaded events.
ACTOR_SPECS = {"web": "web_actors", "kiosk": "web_actors", "mobile": "uniform_actors", "batch": "hot_actors"}


def encode_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each event row as the JSON text the synthesizer publishes."""
    (events,) = tables(spark, data_dir, "actor_events")
    return et.encode_events(events)


def sum_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of v1 and row count per user over the event table."""
    (events,) = tables(spark, data_dir, "actor_events")
    return sum_per_key(events)


def validate_actor_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows failing each row check of the event table."""
    (events,) = tables(spark, data_dir, "actor_events")
    return et.validate_events(events)


def dedupe_actor_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The event table with loader repeats collapsed, written out, with copy counts."""
    (events,) = tables(spark, data_dir, "actor_events")
    return write_table(et.dedupe_rows(events), job_folder(spark, "dedupe") + "/actor_events")


def tumble(spark: SparkSession, data_dir: str, length: str = "5m") -> DataFrame:
    """Every event with its epoch-aligned window (default five minutes)."""
    from ..functions.timeparse import parse_window_length
    (events,) = tables(spark, data_dir, "actor_events")
    return et.tumble(events, parse_window_length(length)).select("ts", "user_id", "window_start", "window_end")


def windowed_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of v1 per user per hour of event time."""
    (events,) = tables(spark, data_dir, "actor_events")
    return et.windowed_sums(events, 3600)


def records_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per ten-minute window and actor."""
    (events,) = tables(spark, data_dir, "actor_events")
    return et.records_per_window(events, 600)


def fit_gamma_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Method-of-moments gamma shape and rate of v5 per actor."""
    (events,) = tables(spark, data_dir, "actor_events")
    return et.fit_gamma_moments(events)


def _actor_circles(spark: SparkSession, specs: DataFrame, places: DataFrame, actor_specs: dict) -> DataFrame:
    mapping = spark.createDataFrame(list(actor_specs.items()), "actor string, spec_name string")
    cur = current_versions(specs, places).select("spec_name", "spec_id")
    circles = zip_circles(spec_fields_raw(specs))
    first = circles.groupBy("spec_id").agg(F.min_by(F.struct("near_lat", "near_lon", "miles"), "position").alias("c"))
    return (mapping.join(cur, "spec_name").join(first, "spec_id")
            .select("actor", "spec_id", "c.near_lat", "c.near_lon", "c.miles"))


def locations_outside_radius(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per actor: located events checked against their spec's radius, and those outside it."""
    events, specs, places = tables(spark, data_dir, "actor_events", "field_specs", "places")
    circles = F.broadcast(_actor_circles(spark, specs, places, ACTOR_SPECS))
    lat = et.decimal_coordinate(F.col("location.latitude"))
    lon = et.decimal_coordinate(F.col("location.longitude"))
    located = (events.select("actor", lat.alias("lat"), lon.alias("lon"))
               .where(F.col("lat").isNotNull() & F.col("lon").isNotNull()))
    d = haversine_miles(F.col("near_lat"), F.col("near_lon"), F.col("lat"), F.col("lon"))
    return (located.join(circles, "actor").select("actor", "spec_id", "miles", d.alias("d"))
            .groupBy("actor", "spec_id")
            .agg(F.count(F.lit(1)).alias("checked"), F.count_if(F.col("d") > F.col("miles")).alias("outside"),
                 F.max("d").alias("max_distance_miles")))


def location_place_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per actor: events with a full location, and those matching no known postal place.

    Events are first counted per distinct (actor, location), so the join
    with places sees each hot location once.
    """
    events, places = tables(spark, data_dir, "actor_events", "places")
    loc = F.col("location")
    full = events.where(loc["zip"].isNotNull() & loc["latitude"].isNotNull() & loc["longitude"].isNotNull())
    per_loc = (full.groupBy("actor", loc["zip"].alias("zip"), loc["latitude"].alias("lat_text"),
                            loc["longitude"].alias("lon_text")).agg(F.count(F.lit(1)).alias("n"))
               .withColumn("rlat", F.round(et.decimal_coordinate(F.col("lat_text")), 5))
               .withColumn("rlon", F.round(et.decimal_coordinate(F.col("lon_text")), 5)))
    keys = places.select("zip", F.round("latitude", 5).alias("rlat"), F.round("longitude", 5).alias("rlon"),
                         F.lit(True).alias("_hit")).dropDuplicates(["zip", "rlat", "rlon"])
    m = per_loc.join(keys, ["zip", "rlat", "rlon"], "left")
    return (m.groupBy("actor").agg(F.sum("n").alias("checked"),
                                   F.sum(F.when(F.col("_hit").isNull(), F.col("n")).otherwise(0)).alias("unmatched")))


def walk_step_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per producing spec and walk field: recovered step mean and spread against the spec's walk parameters."""
    events, specs, places = tables(spark, data_dir, "actor_events", "field_specs", "places")
    return step_stats(spark, events, specs, places, ACTOR_SPECS)


def derive_field_spec(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per actor, a field spec with which the synthesizer makes events like the loaded ones."""
    (events,) = tables(spark, data_dir, "actor_events")
    return derive_specs(events)
