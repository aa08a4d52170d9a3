"""Samplers against closed-form distributions, and reproducibility for any partitioning."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventforge.functions import samplers as smp
from eventforge.operators.synth import parse_fields, synthesize_records, ticks

N = 100_000


def _harmonic(size, a):
    k = np.arange(1, size + 1, dtype=float)
    return k ** -a / np.sum(k ** -a)


@pytest.mark.parametrize("skew", [0.0, 1.0, 3.0])
def test_skewed_key_shares(spark, skew):
    df = spark.range(N).select(smp.skewed_key(10_000, skew, 7, "user_id", "id").alias("k"))
    counts = dict(df.groupBy("k").count().where("k < 10").collect())
    total = df.count()
    assert total == N
    p = _harmonic(10_000, skew)
    for k in range(10):
        se = math.sqrt(p[k] * (1 - p[k]) / N)
        assert abs(counts.get(k, 0) / N - p[k]) <= 4 * se + 1e-12, k
    rest = 1 - p[:10].sum()
    got_rest = (N - sum(counts.values())) / N
    assert abs(got_rest - rest) <= 4 * math.sqrt(rest * (1 - rest) / N) + 1e-12
    assert df.agg(F.min("k"), F.max("k")).first() >= (0, 0)


@pytest.mark.parametrize("size,skew", [(10_000, 0.5), (10_000, 1.2), (10**9, 1.0), (10**9, 0.7), (1, 2.0), (2, 1.0)])
def test_skewed_key_ranges_of_any_domain(spark, size, skew):
    keys = np.array([r[0] for r in spark.range(N).select(smp.skewed_key(size, skew, 3, "k", "id")).collect()])
    assert keys.min() >= 0 and keys.max() < size
    few = np.arange(1, min(size, 10**6) + 1, dtype=float) ** -skew
    area = lambda x: math.log(x) if skew == 1 else x ** (1 - skew) / (1 - skew)
    total = few.sum() + (area(size + 0.5) - area(10**6 + 0.5) if size > 10**6 else 0)
    for upto in (1, 2, 10, 1000, 10**6):
        p = min(1.0, few[:upto].sum() / total)
        assert abs((keys < upto).mean() - p) <= 4 * math.sqrt(p * (1 - p) / N) + 1e-9, upto


def test_skewed_key_same_rows_for_any_partitioning(spark):
    a = spark.range(0, 5000, 1, 3).select("id", smp.skewed_key(10_000, 1.0, 1, "u", "id"))
    b = spark.range(0, 5000, 1, 11).select("id", smp.skewed_key(10_000, 1.0, 1, "u", "id"))
    assert sorted(a.collect()) == sorted(b.collect())


def test_weighted_choice_shares(spark):
    labels = [("web", 1), ("kiosk", 1), ("tablet", 2), (" web", 4)]
    df = spark.range(N).select(smp.weighted_choice(labels, 3, "actor", F.col("id")).alias("l"))
    counts = dict(df.groupBy("l").count().collect())
    assert set(counts) == {l for l, _ in labels}
    for l, w in labels:
        p = w / 8
        assert abs(counts[l] / N - p) <= 4 * math.sqrt(p * (1 - p) / N)


@pytest.mark.parametrize("alpha,beta", [(0.1, 0.1), (0.2, 0.2), (2.0, 1.0), (1.0, 3.0)])
def test_gamma_mean_and_median(spark, alpha, beta):
    df = spark.range(N).select(smp.gamma(alpha, beta, 5, "v5", F.col("id")).alias("g"))
    x = np.array([r[0] for r in df.collect()])
    assert np.all(np.isfinite(x)) and np.all(x > 0)
    mean, var = alpha / beta, alpha / beta ** 2
    assert abs(x.mean() - mean) <= 4 * math.sqrt(var / N)
    median = np.median(np.random.default_rng(0).gamma(alpha, 1 / beta, 2_000_000))
    share = np.mean(x < median)
    assert abs(share - 0.5) <= 4 * math.sqrt(0.25 / N)


def test_sine_wave_points(spark):
    got = [r[0] for r in spark.createDataFrame([(0,), (90,), (270,)], "seq long")
           .select(smp.sine_wave(F.col("seq"))).collect()]
    assert got == pytest.approx([0.0, 1.0, -1.0], abs=1e-12)


def test_ticks_rate_and_times(spark):
    t = ticks(spark, 2500, "2024-03-01 00:00:00", 1000).collect()
    assert [r["seq"] for r in t] == list(range(2500))
    per_second = {}
    for r in t:
        per_second[r["tick_ts"].replace(microsecond=0)] = per_second.get(r["tick_ts"].replace(microsecond=0), 0) + 1
    assert max(per_second.values()) <= 1000
    assert t[1]["tick_ts"].microsecond == 1000
    with pytest.raises(ValueError):
        ticks(spark, 10, "2024-03-01 00:00:00", 0)
    t3 = ticks(spark, 4, "2024-03-01 00:00:00", 3).collect()
    assert t3[1]["tick_ts"].microsecond == 333333


def test_emit_time_text(spark):
    r = ticks(spark, 2, "2024-03-01 23:59:59.9995", 1).select(smp.emit_time(F.col("tick_ts"))).collect()
    assert r[0][0] == "2024-03-01 23:59:59.999"


@pytest.mark.parametrize("dof,median", [(1, 1.0), (2, 0.816), (3, 0.765)])
def test_student_t_steps(spark, dof, median):
    df = spark.range(N).select(smp.student_t_step(float(dof), 9, "v4", F.col("id")).alias("s"))
    x = np.array([r[0] for r in df.collect()])
    assert np.all(np.isfinite(x))
    assert abs(np.median(np.abs(x)) - median) <= 0.03 * median
    assert abs(np.mean(x > 0) - 0.5) <= 4 * math.sqrt(0.25 / N)


SPEC = """[{"name": "user_id", "class": "foreign-key", "size": 10000, "skew": 1.0},
 {"name": "actor", "class": "string", "dist": {"web": 1, "kiosk": 1, "tablet": 2}},
 {"name": "ts", "class": "current-time"}, {"name": "v1", "class": "sin"},
 {"name": "v4", "class": "random-walk", "precision": {"class": "gamma", "dof": 2}},
 {"name": "v5", "class": "gamma", "alpha": 0.2, "beta": 0.2},
 {"name": "v6", "class": "random-walk", "mean": 50.0, "sd": 4.0},
 {"name": "location", "class": "zip", "near": "39.5,-98.4", "milesFrom": 1.5, "fields": "latitude, longitude, zip"}]"""


@pytest.fixture(scope="module")
def places(spark):
    rng = np.random.default_rng(4)
    rows = [(i, f"{67400 + i % 7:05d}", round(39.5 + rng.uniform(-0.05, 0.05), 5),
             round(-98.4 + rng.uniform(-0.05, 0.05), 5)) for i in range(300)]
    rows.append((999, "00000", None, -98.4))
    return spark.createDataFrame(rows, "place_id bigint, zip string, latitude double, longitude double")


def test_synthesized_records_follow_the_spec(spark, places):
    from eventforge.functions.geo import haversine_miles_py
    fields = parse_fields(SPEC)
    rec = synthesize_records(ticks(spark, 20_000, "2024-03-01 00:00:00", 1000), fields, places, seed=42)
    assert rec.columns == ["seq", "tick_ts", "user_id", "actor", "ts", "v1", "v4", "v5", "v6", "location"]
    pdf = rec.toPandas()
    assert len(pdf) == 20_000 and pdf["seq"].is_unique
    assert pdf["user_id"].between(0, 9999).all()
    assert set(pdf["actor"]) <= {"web", "kiosk", "tablet"}
    assert (pdf["v5"] > 0).all() and pdf["v1"].between(-1, 1).all()
    cand = {(f"{r['latitude']:.5f}", f"{r['longitude']:.5f}", r["zip"]) for r in places.collect()
            if r["latitude"] is not None and haversine_miles_py(39.5, -98.4, r["latitude"], r["longitude"]) <= 1.5}
    got = {(loc["latitude"], loc["longitude"], loc["zip"]) for loc in pdf["location"]}
    assert got <= cand and len(got) > 0.9 * len(cand)
    assert (pdf["ts"] == pdf["tick_ts"].dt.strftime("%Y-%m-%d %H:%M:%S.%f").str[:23]).all()


def test_synthesis_is_the_same_for_any_partitioning(spark, places):
    fields = parse_fields(SPEC)
    a = synthesize_records(ticks(spark, 3000, "2024-03-01 00:00:00", 100, num_partitions=2), fields, places, 7)
    b = synthesize_records(ticks(spark, 3000, "2024-03-01 00:00:00", 100, num_partitions=9), fields, places, 7)
    pa = a.toPandas().sort_values("seq").reset_index(drop=True)
    pb = b.toPandas().sort_values("seq").reset_index(drop=True)
    assert pa.drop(columns=["location"]).equals(pb.drop(columns=["location"]))
    assert list(pa["location"]) == list(pb["location"])
