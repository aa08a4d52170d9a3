"""Synthesis jobs: records drawn from field specs.

Bounded runs make as many records as the event topic holds, so a backfill
matches the volume it stands in for and grows with it.  Specs and launch
options are configuration; they are read on the driver, validated by the
Spark checks first, and become column expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import synth as sy
from ..operators.draw_tables import add_nearby_location
from ..operators.specs import current_versions, validate_specs
from ..operators.walks import walk_positions
from ..functions import samplers as smp
from .common import job_folder, tables, write_table

SEED = 42
BACKFILL_SPEC = "web_actors"
DEFAULT_START = "2024-03-01 00:00:00"
DEFAULT_WALKS = 4


def topic_volume(spark: SparkSession, data_dir: str) -> int:
    """Number of messages on the topic: the size of a run that stands in for it."""
    (messages,) = tables(spark, data_dir, "messages")
    return messages.count()


def _spec(spark: SparkSession, data_dir: str, name: str = BACKFILL_SPEC):
    specs, places = tables(spark, data_dir, "field_specs", "places")
    catalog = sy.spec_catalog(specs, places)
    return catalog.fields(catalog.current_id(name)), places


def _field(fields: list[sy.Field], cls: str, name: str | None = None) -> sy.Field:
    for f in fields:
        if f.cls == cls and (name is None or f.name == name):
            return f
    raise ValueError(f"spec has no {cls} field")


def _launch(spark: SparkSession, data_dir: str, job: str = "synthesize_to_files"):
    (launches,) = tables(spark, data_dir, "launch_options")
    row = (launches.where((F.col("job") == job) & (F.col("qps") > 0))
           .withColumn("submitted_ts", F.col("submitted_ts").cast("string"))  # UTC, whatever the driver's zone
           .orderBy("launch_id").first())
    if row is None:
        raise ValueError(f"no {job} launch with a positive qps")
    return row


def ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The counter of the first file launch at its qps, from its submission time, for the topic's volume."""
    launch = _launch(spark, data_dir)
    n = topic_volume(spark, data_dir)
    return sy.ticks(spark, n, launch["submitted_ts"], int(launch["qps"]))


def emit_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generation time text of every tick of the first file launch."""
    return ticks(spark, data_dir).select("seq", smp.emit_time(F.col("tick_ts")).alias("ts"))


def _seqs(spark: SparkSession, data_dir: str) -> DataFrame:
    return sy.ticks(spark, topic_volume(spark, data_dir), DEFAULT_START, 1000)


def skewed_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys drawn by the current web_actors spec's foreign-key field."""
    fields, _ = _spec(spark, data_dir)
    f = _field(fields, "foreign-key")
    key = smp.skewed_key(int(f.params["size"]), float(f.params.get("skew", 0.0)), SEED, f.name, F.col("seq"))
    return _seqs(spark, data_dir).select("seq", key.alias("key"))


def weighted_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labels drawn by the current web_actors spec's string field."""
    fields, _ = _spec(spark, data_dir)
    f = _field(fields, "string")
    return _seqs(spark, data_dir).select(
        "seq", smp.weighted_choice(list(f.params["dist"].items()), SEED, f.name, F.col("seq")).alias("label"))


def sine_wave(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sin field of the current web_actors spec per record."""
    fields, _ = _spec(spark, data_dir)
    f = _field(fields, "sin")
    return _seqs(spark, data_dir).select(
        "seq", smp.sine_wave(F.col("seq"), float(f.params.get("amplitude", 1.0)),
                             float(f.params.get("period", 360.0))).alias("v"))


def gamma(spark: SparkSession, data_dir: str) -> DataFrame:
    """The gamma field of the current web_actors spec per record."""
    fields, _ = _spec(spark, data_dir)
    f = _field(fields, "gamma")
    a, b = sy._gamma_params(f.params)
    return _seqs(spark, data_dir).select("seq", smp.gamma(a, b, SEED, f.name, F.col("seq")).alias("value"))


def _walk(spark: SparkSession, data_dir: str, heavy: bool) -> DataFrame:
    fields, _ = _spec(spark, data_dir)
    f = next(x for x in fields if x.cls == "random-walk"
             and (isinstance(x.params.get("precision"), dict) == heavy)
             and (heavy or "mean" in x.params))
    seq = F.col("seq")
    steps = _seqs(spark, data_dir).select("seq", F.pmod(seq, F.lit(DEFAULT_WALKS)).alias("walk_id"),
                                          sy._walk_step(f, SEED, f.name, seq).alias("value"))
    return walk_positions(steps, ["value"], num_walks=DEFAULT_WALKS).select("seq", "walk_id", "value")


def random_walk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four interleaved walks of the current web_actors spec's drifting walk field."""
    return _walk(spark, data_dir, heavy=False)


def random_walk_heavy_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four interleaved walks with Student-t steps (the spec's gamma-precision walk)."""
    return _walk(spark, data_dir, heavy=True)


def nearby_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places drawn by the current web_actors spec's zip field."""
    fields, places = _spec(spark, data_dir)
    f = _field(fields, "zip")
    names = [s.strip() for s in f.params["fields"].split(",")]
    return add_nearby_location(_seqs(spark, data_dir), "location", sy.place_lists([f], places)[f.name], names, SEED, f.name) \
        .select("seq", "location")


def synthesize(spark: SparkSession, data_dir: str, spec_name: str = BACKFILL_SPEC) -> DataFrame:
    """One JSON record per tick from the current version of ``spec_name``."""
    fields, places = _spec(spark, data_dir, spec_name)
    rec = sy.synthesize_records(_seqs(spark, data_dir), fields, places, SEED)
    return sy.to_values(rec, fields)


def synthesize_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """A typed table of records from the current web_actors spec, written out."""
    fields, places = _spec(spark, data_dir)
    rec = sy.synthesize_records(_seqs(spark, data_dir), fields, places, SEED)
    return write_table(rec, job_folder(spark, "backfill") + "/records")


def synthesize_all_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records for every current valid spec; invalid ones are reported in a side table."""
    specs, places = tables(spark, data_dir, "field_specs", "places")
    cur = current_versions(specs, places)
    folder = job_folder(spark, "all_specs")
    skipped = (cur.where(~F.col("valid")).select("spec_name", "spec_id")
               .join(validate_specs(specs, places).select("spec_id", "errors"), "spec_id"))
    write_table(skipped, folder + "/skipped")
    n = topic_volume(spark, data_dir)
    catalog = sy.spec_catalog(specs, places)
    out = None
    for row in cur.where("valid").orderBy("spec_id").collect():
        fields = catalog.fields(int(row["spec_id"]))
        rec = sy.synthesize_records(sy.ticks(spark, n, DEFAULT_START, 1000), fields, places, SEED)
        part = sy.to_values(rec, fields).select(F.lit(int(row["spec_id"])).alias("spec_id"), "seq", "value")
        out = part if out is None else out.unionByName(part)
    return out
