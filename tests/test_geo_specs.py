"""Radius joins against brute force, and field-spec validation on crafted specs."""

import json

import numpy as np
import pytest

from eventforge.functions.geo import haversine_miles_py, points_within
from eventforge.operators.specs import spec_fields, spec_output_schema, validate_specs


def test_points_within_equals_brute_force(spark):
    rng = np.random.default_rng(1)
    pts = [(i, float(rng.uniform(-89, 89)), float(rng.uniform(-180, 180))) for i in range(3000)]
    pts += [(5000 + i, 89.9 + 0.01 * i, float(rng.uniform(-180, 180))) for i in range(5)]
    pts += [(6000 + i, 10.0, 179.99 - 0.01 * i) for i in range(3)] + [(7000, None, 1.0)]
    circles = [(0, 10.0, -179.995, 5.0), (1, 89.95, 0.0, 30.0), (2, 0.0, 0.0, 3000.0), (3, 45.0, 45.0, 0.5),
               (4, -30.0, 120.0, 400.0), (5, 10.0, 179.98, 2.0)]
    p = spark.createDataFrame(pts, "pid long, latitude double, longitude double")
    c = spark.createDataFrame(circles, "cid long, near_lat double, near_lon double, miles double")
    got = {(r["cid"], r["pid"]) for r in points_within(p, c).collect()}
    want = {(cid, pid) for cid, la, lo, mi in circles for pid, pla, plo in pts
            if pla is not None and haversine_miles_py(la, lo, pla, plo) <= mi}
    assert got == want


@pytest.fixture(scope="module")
def places(spark):
    rows = [(1, "01000", 39.51, -98.43), (2, "01001", 39.52, -98.44), (3, "01002", None, -98.4)]
    return spark.createDataFrame(rows, "place_id bigint, zip string, latitude double, longitude double")


GOOD = [{"name": "user_id", "class": "foreign-key", "size": 100, "skew": 1},
        {"name": "actor", "class": "string", "dist": {"a": 1, "b": 2}},
        {"name": "ts", "class": "current-time"}, {"name": "v1", "class": "sin"},
        {"name": "v2", "class": "random-walk", "precision": {"class": "gamma", "dof": 2}},
        {"name": "v5", "class": "gamma", "alpha": 0.2, "beta": 0.2},
        {"name": "location", "class": "zip", "near": "39.512,-98.431", "milesFrom": 2, "fields": "zip, latitude"}]


def _with(i, **change):
    spec = json.loads(json.dumps(GOOD))
    spec[i].update(change)
    return json.dumps(spec)


# Made-up spec texts for the test, each breaking one rule.
SPECS = [
    (1, json.dumps(GOOD), []),
    (2, None, ["null_spec"]),
    (3, json.dumps(GOOD)[:40], ["not_json"]),
    (4, '{"name": "x", "class": "sin"}', ["not_array"]),
    (5, '[{"name": "x", "class": "sin"}, 3]', ["not_array"]),
    (6, _with(3, name="ts"), ["duplicate_name"]),
    (7, _with(3, **{"class": "lognormal"}), ["unknown_class"]),
    (8, _with(4, step=2), ["unknown_parameter"]),
    (9, _with(0, size="ten"), ["bad_parameter"]),
    (10, _with(0, skew=-1), ["bad_parameter"]),
    (11, _with(1, dist={}), ["bad_parameter"]),
    (12, _with(6, near="0.0,-160.0"), ["no_place_in_range"]),
    (13, json.dumps([{"Name": "x", "class": "sin"}]), ["missing_name", "unknown_parameter"]),
    (14, _with(5, alpha=None), ["bad_parameter"]),
    (15, _with(6, fields="zip, city"), ["bad_parameter"]),
    (16, json.dumps(GOOD) + "\n", []),
]


def test_validate_specs(spark, places):
    specs = spark.createDataFrame([(i, f"s{i}", t) for i, t, _ in SPECS], "spec_id bigint, spec_name string, spec_json string") \
        .selectExpr("*", "current_timestamp() AS updated_ts")
    got = {r["spec_id"]: (r["valid"], list(r["errors"])) for r in validate_specs(specs, places).collect()}
    for i, _, codes in SPECS:
        assert got[i] == (not codes, codes), i


def test_spec_fields_and_schema(spark, places):
    specs = spark.createDataFrame([(1, "s", json.dumps(GOOD))], "spec_id bigint, spec_name string, spec_json string") \
        .selectExpr("*", "current_timestamp() AS updated_ts")
    f = {r["position"]: r for r in spec_fields(specs).collect()}
    assert f[1]["field_name"] == "user_id" and f[1]["parameters"] == ["size", "skew"]
    assert f[5]["parameters"] == ["precision"]
    types = [r["spark_type"] for r in spec_output_schema(specs, places).orderBy("position").collect()]
    assert types == ["bigint", "string", "string", "double", "double", "double", "struct<zip:string,latitude:string>"]
