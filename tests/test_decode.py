"""Payload decoding rules on hand-built messages, including malformed ones."""

from collections import Counter

import pytest

from eventforge.operators.decode import dead_letter_report, decode_events, quarantine, typed_events
from eventforge.operators.topic_stats import skew_statistics

# Made-up payloads for the test, one per decoding rule.
CASES = [
    (1, '{"user_id":7,"v1":1.5}', "7", 1.5, None),
    (2, '{"user_id":"7","v1":2}', "7", 2.0, None),
    (3, '{"user_id":"007","v1":1,"x":1}', "007", 1.0, None),
    (4, '{"user_id":7}', "7", 0.0, None),
    (5, '{"user_id":7,"v1":null}', "7", 0.0, None),
    (6, '{"user_id":7,"v1":"2.5"}', "7", 2.5, None),
    (7, '{"v1":1}', None, None, "no_user"),
    (8, '{"USER_ID":7,"v1":1}', None, None, "no_user"),
    (9, '{"user_id":7,"v1":"abc"}', None, None, "bad_measure"),
    (10, '{"user_id":7,"v1":', None, None, "malformed"),
    (11, '[{"user_id":1}]', None, None, "malformed"),
    (12, "null", None, None, "malformed"),
    (13, "", None, None, "malformed"),
    (14, None, None, None, "malformed"),
    (15, "user_id=0 actor=kiosk v1=0.9", None, None, "malformed"),
    (16, '{"user_id":" 7","v1":"1e-3"}', " 7", 0.001, None),
    (17, '{"user_id":7,"v1":true}', None, None, "bad_measure"),
    (18, '{"user_id":7,"v1":" 2.5"}', None, None, "bad_measure"),
    (19, '{"user_id":null,"v1":"n/a"}', None, None, "no_user"),
    (20, '{"user_id":7,"v1":1} trailing', None, None, "malformed"),
    (21, '{"user_id":7,"v2":"x","v1":"abc"}', None, None, "bad_measure"),
    (22, '{"user_id":1,"v1":1}{"user_id":2}', None, None, "malformed"),
    (23, '{"user_id":1} junk}', None, None, "malformed"),
    (24, '{"user_id":1},{"user_id":2}', None, None, "malformed"),
    (25, ' {"user_id":42.0,"v1":1} ', "42.0", 1.0, None),
    (26, '{"user_id":1e3,"v1":1}', "1e3", 1.0, None),
    (27, '{"user_id":1.50,"v1":1}', "1.50", 1.0, None),
    (28, '{"user_id":-7,"v1":1}\n', "-7", 1.0, None),
    (29, '{"user_id":7,"v1":"1.5\\n"}', None, None, "bad_measure"),
]


@pytest.fixture(scope="module")
def messages(spark):
    rows = [(mid, "2024-03-01 00:00:00", v) for mid, v, *_ in CASES]
    rows.append((1, "2024-03-01 00:00:00", CASES[0][1]))  # a redelivered copy
    return spark.createDataFrame(rows, "message_id bigint, publish_ts string, value string") \
        .selectExpr("message_id", "CAST(publish_ts AS TIMESTAMP) AS publish_ts", "value")


def test_decode_rules(messages):
    got = {r["message_id"]: r for r in decode_events(messages).collect()}
    assert len(got) == len(CASES)
    for mid, _, user, v1, error in CASES:
        r = got[mid]
        assert r["error"] == error, mid
        assert r["user_id"] == user, mid
        if v1 is None:
            assert r["v1"] is None, mid
        else:
            assert r["v1"] == pytest.approx(v1), mid


def test_location_and_text_fields(spark):
    m = spark.createDataFrame(
        [(1, '{"user_id":1,"actor":"web","ts":"2024-03-01 00:00:00.000","location":{"zip":"01234","latitude":"1.5"}}')],
        "message_id bigint, value string").selectExpr("message_id", "current_timestamp() AS publish_ts", "value")
    r = decode_events(m).first()
    assert (r["actor"], r["ts"], r["zip"], r["latitude"], r["longitude"]) == \
        ("web", "2024-03-01 00:00:00.000", "01234", "1.5", None)


def test_quarantine_and_good_rows_partition_all_ids(messages):
    bad = {r["message_id"]: r["reason"] for r in quarantine(messages).collect()}
    good = {r["message_id"] for r in decode_events(messages).where("error IS NULL").collect()}
    assert not (set(bad) & good)
    assert set(bad) | good == {c[0] for c in CASES}
    assert bad[14] == "malformed"


def test_typed_events_for_the_raw_table(spark):
    rows = [(1, '{"user_id":"00042","v1":null,"location":null}'),
            (2, '{"user_id":"4x2","v1":1}'),
            (3, '{"user_id":42,"v1":"n/a"}'),
            (4, '{"user_id":9,"v1":"0.5","location":{"zip":"1"}}')]
    m = spark.createDataFrame(rows, "message_id bigint, value string").selectExpr(
        "message_id", "current_timestamp() AS publish_ts", "value")
    accepted, rejected = typed_events(m)
    acc = {r["message_id"]: r for r in accepted.collect()}
    rej = {r["message_id"]: r["reason"] for r in rejected.collect()}
    assert acc[1]["user_id"] == 42 and acc[1]["v1"] is None and acc[1]["location"] is None
    assert acc[4]["v1"] == 0.5 and acc[4]["location"]["zip"] == "1" and acc[4]["location"]["latitude"] is None
    assert rej == {2: "bad_user", 3: "bad_measure"}


def test_dead_letters_add_up(spark, messages):
    report = dead_letter_report(messages).collect()
    accepted, rejected = typed_events(messages)
    want = Counter(r["reason"] for r in rejected.collect())
    assert {r["reason"]: r["dead_letters"] for r in report} == want
    assert {r["published"] for r in report} == {accepted.count() + want.total()} == {len(CASES)}


def test_digits_before_a_line_feed_are_no_user_of_the_raw_table(spark):
    rows = spark.createDataFrame([(1, '{"user_id":"42\\n"}'), (2, '{"user_id":"42"}')], "message_id bigint, value string").selectExpr("*", "current_timestamp() publish_ts")
    accepted, rejected = typed_events(rows)
    assert [r["message_id"] for r in accepted.collect()] == [2]
    assert [r["reason"] for r in rejected.collect()] == ["bad_user"]
    assert skew_statistics(decode_events(rows)).first()["keys_used"] == 1
