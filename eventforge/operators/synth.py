"""Synthesizing records from a field spec.

A spec is read once on the driver (it is configuration: a few fields) and
turned into column expressions over a tick table ``seq, tick_ts``.  Every
value is a pure function of (seed, field, seq), so a run is reproducible
for any partitioning, and a stream continues a batch exactly.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field as dc_field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import samplers as smp
from ..functions.events import encode_json
from .draw_tables import PlaceList, add_nearby_location, place_list
from .specs import validate_specs
from .walks import walk_positions

DEFAULT_SEED = 42


@dataclass
class Field:
    name: str
    cls: str
    params: dict = dc_field(default_factory=dict)


def parse_fields(spec_json: str) -> list[Field]:
    """Fields of a spec text, in spec order (assumes a validated spec)."""
    out = []
    for obj in json.loads(spec_json):
        params = {k: v for k, v in obj.items() if k not in ("name", "class")}
        out.append(Field(obj["name"], obj["class"], params))
    return out


@dataclass
class SpecCatalog:
    """Validated field specs, read once per job.

    The spec table is configuration (tens of rows); validating it once and
    keeping the results on the driver lets a job start many launches
    without re-running the checks.
    """
    results: dict = dc_field(default_factory=dict)
    texts: dict = dc_field(default_factory=dict)
    current: dict = dc_field(default_factory=dict)

    def fields(self, spec_id: int) -> list[Field]:
        """Fields of a valid spec; ValueError with the codes for an invalid one."""
        if spec_id not in self.results:
            raise ValueError(f"no field spec with spec_id {spec_id}")
        valid, errors = self.results[spec_id]
        if not valid:
            raise ValueError(f"field spec {spec_id} is invalid: {', '.join(errors)}")
        return parse_fields(self.texts[spec_id])

    def current_validity(self, spark: SparkSession) -> DataFrame:
        """``spec_name, valid`` of each name's current version, as a small DataFrame."""
        rows = [(name, self.results[sid][0]) for name, sid in sorted(self.current.items())]
        return spark.createDataFrame(rows, "spec_name string, valid boolean")

    def current_id(self, name: str) -> int:
        if name not in self.current:
            raise ValueError(f"no field spec named {name!r}")
        return self.current[name]


def spec_catalog(specs: DataFrame, places: DataFrame) -> SpecCatalog:
    rows = (validate_specs(specs, places).join(specs.select("spec_id", "spec_json", "updated_ts"), "spec_id")
            .collect())
    cat = SpecCatalog()
    latest: dict = {}
    for r in rows:
        sid = int(r["spec_id"])
        cat.results[sid] = (bool(r["valid"]), list(r["errors"]))
        cat.texts[sid] = r["spec_json"]
        key = (r["updated_ts"], sid)
        if r["spec_name"] not in latest or key > latest[r["spec_name"]]:
            latest[r["spec_name"]] = key
    cat.current = {name: key[1] for name, key in latest.items()}
    return cat


def elapsed_micros(seq: Column, qps: int) -> Column:
    """``seq / qps`` seconds in whole microseconds, in integers so that it is exact at any count."""
    whole, rest = F.call_function("div", seq, F.lit(qps)), F.pmod(seq, F.lit(qps))
    return whole * 1_000_000 + F.call_function("div", rest * 1_000_000, F.lit(qps))


def ticks(spark: SparkSession, n: int, start: str, qps: int, num_partitions: int | None = None) -> DataFrame:
    """``seq`` 0..n-1 with ``tick_ts = start + seq / qps`` seconds, truncated to the microsecond."""
    if qps is None or qps <= 0:
        raise ValueError("qps must be positive")
    if n < 0:
        raise ValueError("row count must not be negative")
    start_us = F.unix_micros(F.lit(start).cast("timestamp"))
    r = spark.range(0, n, 1, num_partitions) if num_partitions else spark.range(n)
    seq = F.col("id")
    return r.select(seq.alias("seq"),
                    F.timestamp_micros(start_us + elapsed_micros(seq, int(qps)))
                    .alias("tick_ts"))


def _walk_step(f: Field, seed: int, tag: str, seq: Column) -> Column:
    p = f.params
    mean = float(p.get("mean", 0.0))
    sd = float(p.get("sd", p.get("s", 1.0)))
    prec = p.get("precision")
    if isinstance(prec, dict):
        dof = prec.get("dof")
        if dof is None:
            return smp.scaled_step(mean, sd, float(prec["alpha"]), float(prec["beta"]), seed, tag, seq)
        return smp.student_t_step(float(dof), seed, tag, seq, mean=mean, scale=sd)
    return smp.normal_step(mean, sd, seed, tag, seq)


def walk_steps(ticks_df: DataFrame, fields: list[Field], seed: int = DEFAULT_SEED, num_walks: int = 1,
               stream: str = "") -> DataFrame:
    """The ticks with ``walk_id`` and the step of every random-walk field."""
    seq = F.col("seq")
    return ticks_df.select("*", F.pmod(seq, F.lit(num_walks)).alias("walk_id"),
                           *[_walk_step(f, seed, f"{stream}{f.name}", seq).alias(f.name) for f in walk_fields(fields)])


def walk_fields(fields: list[Field]) -> list[Field]:
    return [f for f in fields if f.cls == "random-walk"]


def _gamma_params(p: dict) -> tuple[float, float]:
    if "dof" in p:
        return float(p["dof"]) / 2.0, float(p["dof"]) / 2.0
    return float(p["alpha"]), float(p["beta"])


def place_lists(fields: list[Field], places: DataFrame) -> dict[str, PlaceList]:
    """The places each location field draws from; made once, they serve all micro-batches of a run."""
    found = {}
    for f in fields:
        if f.cls == "zip":
            lat, lon = (float(x) for x in f.params["near"].split(","))
            found[f.name] = place_list(places, lat, lon, float(f.params["milesFrom"]))
    return found


def synthesize_records(ticks_df: DataFrame, fields: list[Field], places: DataFrame | dict[str, PlaceList], seed: int = DEFAULT_SEED,
                       num_walks: int = 1, stream: str = "", walk_start: DataFrame | None = None) -> DataFrame:
    """``seq, tick_ts`` plus one typed column per spec field, in spec order.

    ``places`` is the table of places, or what ``place_lists`` made of it.
    ``stream`` prefixes every draw tag so independent record streams can
    share a seed.  ``num_walks`` walks interleave by ``seq % num_walks`` and
    begin at ``walk_start`` (see ``walk_positions``).  They come first, as
    they read their input twice, and only then the lookups.
    """
    df = ticks_df
    near = place_lists(fields, places) if isinstance(places, DataFrame) else places
    seq = F.col("seq")
    if walks := [f.name for f in walk_fields(fields)]:
        steps = walk_steps(df, fields, seed, num_walks, stream)
        df = walk_positions(steps, walks, num_walks=num_walks, start=walk_start).drop("walk_id")
    for f in fields:
        tag = f"{stream}{f.name}"
        p = f.params
        if f.cls == "foreign-key":
            df = df.withColumn(f.name, smp.skewed_key(int(p["size"]), float(p.get("skew", 0.0)), seed, tag, seq))
        elif f.cls == "string":
            df = df.withColumn(f.name, smp.weighted_choice(list(p["dist"].items()), seed, tag, seq))
        elif f.cls == "current-time":
            df = df.withColumn(f.name, smp.emit_time(F.col("tick_ts")))
        elif f.cls == "sin":
            df = df.withColumn(f.name, smp.sine_wave(seq, float(p.get("amplitude", 1.0)), float(p.get("period", 360.0))))
        elif f.cls == "gamma":
            a, b = _gamma_params(p)
            df = df.withColumn(f.name, smp.gamma(a, b, seed, tag, seq))
        elif f.cls == "zip":
            df = add_nearby_location(df, f.name, near[f.name], [s.strip() for s in p["fields"].split(",")], seed, tag)
        elif f.cls != "random-walk":
            raise ValueError(f"unknown field class {f.cls!r}")
    return df.select("seq", "tick_ts", *[f.name for f in fields])


def to_values(records: DataFrame, fields: list[Field]) -> DataFrame:
    """``seq, value``: each record as one JSON object with the spec's fields in order."""
    return records.select("seq", encode_json(*[f.name for f in fields]).alias("value"))
