"""Window lengths, epoch-aligned windows, dated directories and shard file names."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from eventforge.functions.paths import glob_regex, parse_name, route_by_date, shard_name
from eventforge.functions.timeparse import parse_window_length, window_seconds_col, window_start
from eventforge.session import local_path


@pytest.mark.parametrize("text,secs", [("2s", 2), ("5m", 300), ("3h", 10800), (None, 300)])
def test_window_length_valid(spark, text, secs):
    assert parse_window_length(text) == secs
    assert spark.createDataFrame([(text,)], "w string").select(window_seconds_col(F.col("w"))).first()[0] == secs


@pytest.mark.parametrize("text", ["", "0s", "-5s", "10", "1d", "1h30m", " 5m ", "5M", "5 m"])
def test_window_length_invalid(spark, text):
    with pytest.raises(ValueError):
        parse_window_length(text)
    assert spark.createDataFrame([(text,)], "w string").select(window_seconds_col(F.col("w"))).first()[0] is None


@pytest.mark.parametrize("secs,t,start", [
    (300, "2024-01-01 00:05:00", "2024-01-01 00:05:00"),
    (420, "2024-01-01 00:05:00", "2024-01-01 00:01:00"),
    (3600, "2023-12-31 23:59:59.999", "2023-12-31 23:00:00"),
    (300, "1969-12-31 23:58:00", "1969-12-31 23:55:00"),
])
def test_window_start_epoch_aligned(spark, secs, t, start):
    got = spark.createDataFrame([(t,)], "t string").select(
        window_start(F.col("t").cast("timestamp"), secs)).first()[0]
    assert got == datetime.fromisoformat(start)


@pytest.mark.parametrize("template,end,expected", [
    ("YYYY/MM/DD", "2017-01-08 12:00:00", "2017/01/08"),
    ("YYYY/MM/DD/HH", "2024-01-01 00:00:00", "2024/01/01/00"),
    ("YYYY/MM/DD", "2024-02-05 03:00:00", "2024/02/05"),
    ("COMMON/DD", "2024-01-05 03:00:00", "CO01ON/05"),
])
def test_route_by_date(spark, template, end, expected):
    got = spark.createDataFrame([(template, end)], "d string, e string").select(
        route_by_date(F.col("d"), F.col("e").cast("timestamp"))).first()[0]
    assert got == expected


@pytest.mark.parametrize("prefix,template,suffix,shard,n,expected", [
    ("output", "W-P-SS-of-NN", "", 0, 1, "output20240101T000000Z-20240101T000500Z-pane-0-00-of-01"),
    ("ev-", "W-SSS-NNN", ".json", 3, 5, "ev-20240101T000000Z-20240101T000500Z-003-005.json"),
    ("ev-", "W-SS", "", 123, 200, "ev-20240101T000000Z-20240101T000500Z-123"),
])
def test_shard_names(spark, prefix, template, suffix, shard, n, expected):
    df = spark.createDataFrame([(prefix, template, suffix, shard, n)], "p string, t string, s string, k int, n int")
    got = df.select(shard_name(F.col("p"), F.col("t"), F.col("s"), F.lit("2024-01-01 00:00:00").cast("timestamp"),
                               F.lit("2024-01-01 00:05:00").cast("timestamp"), F.col("k"), F.col("n"))).first()[0]
    assert got == expected


def test_parse_name_round_trip(spark):
    path = "landing/sim/run-1/2024/03/29/user-sim-20240328T235000Z-20240329T000000Z-pane-0-01-of-05.json"
    r = spark.createDataFrame([(path,)], "p string").select(
        *[c.alias(k) for k, c in parse_name(F.col("p")).items()]).first()
    assert r["window_start"] == datetime(2024, 3, 28, 23, 50) and r["window_end"] == datetime(2024, 3, 29)
    assert (r["shard"], r["num_shards"]) == (1, 5)


def test_glob_stays_within_one_folder():
    import re
    rx = re.compile(glob_regex("landing/sim/*/*/*/*/user-sim-*"))
    assert rx.match("landing/sim/run-1/2024/03/01/user-sim-x.json")
    assert not rx.match("landing/sim/run-1/2024/03/01/extra/user-sim-x.json")
    assert not rx.match("landing/sim/run-1/2024/03/01/User-sim-x.json")


def test_local_path_refuses_folders_that_are_not_mounted():
    assert local_path("file:///shared/x") == local_path("/shared/x") == "/shared/x"
    for path in ("hdfs://nn/x", "s3a://bucket/x", "viewfs:/x"):
        with pytest.raises(ValueError):
            local_path(path)
