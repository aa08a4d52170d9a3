"""Specs derived from events are valid and repeat the parameters the events were made with."""

import json

import pytest
from pyspark.sql import functions as F

from compare import data_dir
from eventforge.operators.derive import derive_specs
from eventforge.operators.specs import validate_specs
from eventforge.plans import event_table


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_derived_specs_are_valid(spark, folder):
    data = data_dir(folder)
    derived = event_table.derive_field_spec(spark, data)
    rows = derived.collect()
    actors = spark.read.parquet(f"{data}/actor_events.parquet").where("actor IS NOT NULL").select("actor").distinct().count()
    assert len(rows) == actors > 0
    specs = spark.createDataFrame([(k, r["actor"], r["spec_json"]) for k, r in enumerate(rows)], "spec_id long, spec_name string, spec_json string")
    specs = specs.withColumn("updated_ts", F.current_timestamp())
    errors = {e for r in validate_specs(specs, spark.read.parquet(f"{data}/places.parquet")).collect() for e in r["errors"]}
    assert errors <= {"no_place_in_range"}
    for r in rows:
        fields = {f["name"]: f for f in json.loads(r["spec_json"])}
        assert fields["actor"]["dist"] == {r["actor"]: 1}
        assert (fields.get("v5", {}).get("alpha"), fields.get("user_id", {}).get("skew")) == (r["alpha"], r["skew"])
        assert fields.get("location", {}).get("milesFrom") == r["miles_from"]


def test_unknown_parameters_are_left_out(spark):
    schema = spark.read.parquet(f"{data_dir('sf0.001')}/actor_events.parquet").schema
    spot = ("-98.4", "39.5", "67473")
    rows = [("2024-01-01 00:00:00", 0, "a", spot, *[1.0] * 6)] * 2 + [("x", None, "b", None, *[None] * 5, float("nan"))]
    got = {r["actor"]: [f["name"] for f in json.loads(r["spec_json"])] for r in derive_specs(spark.createDataFrame(rows, schema)).collect()}
    assert got == {"a": ["actor", "ts", "v1"], "b": ["actor", "ts", "v1"]}
