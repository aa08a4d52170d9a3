"""Jobs that recover from faults: totals repair, dead-letter replay and the topic archive."""

import uuid

from pyspark.sql import functions as F

from compare import data_dir
from eventforge.operators.decode import repaired_values
from eventforge.plans import history, landed, streams, topic


def test_second_repair_finds_nothing_to_do(spark):
    run = uuid.uuid4().hex
    first = {r[0] for r in history.repair_totals_history(spark, data_dir("odd"), run).select("status").distinct().collect()}
    assert first - {"equal", "not_on_topic"}
    again = history.repair_totals_history(spark, data_dir("odd"), run).select("status").distinct().collect()
    assert {r[0] for r in again} <= {"equal", "not_on_topic"}


def test_known_faults_are_repaired_and_others_stay(spark):
    good = {  # payloads made up for this test
        '{"USER_ID": 7, "v1": 1.5}': (7, 1.5), '{"user_id": null, "User_Id": " 0042 "}': (42, None),
        '{"user_id": "8 ", "v1": "n/a", "ts": "a\\"b"}': (8, None), '{"user_id": 3, "v2": "n/a", "v1": "2e1"}': (3, 20.0)}
    bad = {'{"USER_ID": 7, "User_id": 8}': "no_user", '{"USER_ID": 7.0}': "bad_user", '{"user_id": "x y"}': "bad_user",
           '{"user_id": 1, "v1": "N/A"}': "bad_measure", "[1]": "malformed", "": "malformed", None: "malformed",
           '{"user_id": 1e3}': "bad_user", '{"v1": 1}': "no_user", '{"user_id": 1, "v1": "n/a"} x': "malformed"}
    rows = spark.createDataFrame(list(enumerate([*good, *bad])), "message_id long, value string")
    got = {r["value"]: r for r in repaired_values(rows).collect()}
    assert {v: (r["user_id"], r["v1"]) for v, r in got.items() if r["reason"] is None} == good
    assert {v: r["reason"] for v, r in got.items() if r["reason"]} == bad
    assert next(r["ts"] for v, r in got.items() if v and '"8 "' in v) == 'a"b'


def test_replay_loads_each_letter_once(spark):
    run, data = uuid.uuid4().hex, data_dir("odd")
    loaded = topic.topic_to_event_table(spark, data, run).count()
    repaired = topic.replay_dead_letters(spark, data, run).count()
    assert repaired == topic.replay_dead_letters(spark, data, run).count()
    assert topic.topic_to_event_table(spark, data, run).count() == loaded + repaired


def test_archive_holds_every_message_once(spark, scratch):
    messages = spark.read.parquet(f"{data_dir('odd')}/messages.parquet").limit(400)
    odd = spark.createDataFrame([(-1, ""), (-2, "two\nlines"), (-3, None), (-4, "same"), (-5, "same"), (-5, "same")], "message_id long, value string")
    odd = odd.select("message_id", F.lit("2024-03-01 10:00:00").cast("timestamp").alias("publish_ts"), "value")
    run, path = uuid.uuid4().hex, f"{scratch}/messages.parquet"
    for part in (odd, messages.select(odd.columns)):
        part.write.mode("append").parquet(path)
        lines = streams.archive_topic_to_files(spark, scratch, run)
        kept = spark.read.parquet(path).dropDuplicates(["message_id"]).where("value IS NOT NULL AND NOT value RLIKE '[\\\\r\\\\n]'")
        assert sorted(r["value"] for r in lines.collect()) == sorted(r["value"] for r in kept.collect())
    assert lines.where("file_path LIKE 'archive/2024/03/01/user-sim-20240301T100000Z-20240301T101000Z%'").count() >= 3


def test_compacted_lines_keep_carriage_returns(spark, scratch):
    # A made-up line with a carriage return inside, and one that ends with it.
    path = "landing/sim/run-1/2024/03/29/user-sim-20240328T235000Z-20240329T000000Z-pane-0-01-of-05.json"
    rows = [(path, 1, '{"a":"x\ry"}'), (path, 2, '{"b":1}\r')]
    spark.createDataFrame(rows, "file_path string, line_no int, value string").selectExpr("*", "timestamp'2024-03-29' modified_ts").write.parquet(f"{scratch}/landed_lines.parquet")
    assert sorted(r["value"] for r in landed.compact_landed_files(spark, scratch).collect()) == ['{"a":"x\ry"}', '{"b":1}']
