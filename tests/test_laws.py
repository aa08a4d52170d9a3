"""Jobs whose result is bounded rather than exact, checked against their laws on the shared tables."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from compare import data_dir, duck
from eventforge.plans import event_table, topic
from eventforge.plans import reference_sql as R
from eventforge.sources.tables import ACTOR_EVENTS_SCHEMA


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_encode_json_round_trips(spark, folder):
    d = data_dir(folder)
    enc = event_table.encode_json(spark, d)
    back = enc.select(F.from_json("value", ACTOR_EVENTS_SCHEMA).alias("r")).select("r.*")
    orig = spark.read.parquet(f"{d}/actor_events.parquet")
    assert back.exceptAll(orig).count() == 0 and orig.exceptAll(back).count() == 0


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_distinct_users_within_five_percent(spark, folder):
    d = data_dir(folder)
    got = {r["window_start"]: r for r in topic.approx_distinct_users_per_window(spark, d).collect()}
    exact = duck(d).execute(f"""
        SELECT time_bucket(INTERVAL 1 HOUR, publish_ts, TIMESTAMP '1970-01-01') AS w, count(*) AS m,
               count(DISTINCT user_id) AS u FROM (SELECT * FROM ({R.DECODED_MESSAGES_SQL}) WHERE error IS NULL)
        GROUP BY 1""").fetchall()
    assert len(got) == len(exact)
    for w, m, u in exact:
        r = got[w]
        assert r["messages"] == m and r["users"] <= m and abs(r["users"] - u) <= 0.05 * u


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_delay_quantiles_rank_error(spark, folder):
    d = data_dir(folder)
    rows = duck(d).execute(f"""
        SELECT CAST(publish_ts AS DATE) AS day,
               (epoch_us(publish_ts) - epoch_us({R.EVENT_TIME_SQL.format(c='ts')})) / 1e6 AS delay
        FROM ({R.DECODED_MESSAGES_SQL}) WHERE error IS NULL AND {R.EVENT_TIME_SQL.format(c='ts')} IS NOT NULL
    """).fetchall()
    delays = {}
    for day, delay in rows:
        delays.setdefault(day, []).append(delay)
    for r in topic.publish_delay_quantiles(spark, d).collect():
        x = np.sort(np.array(delays[r["publish_date"]]))
        assert r["messages"] == len(x)
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            lo = np.searchsorted(x, r[col], side="left")
            hi = np.searchsorted(x, r[col], side="right")
            target = q * len(x)
            assert lo - 0.01 * len(x) - 1 <= target <= hi + 0.01 * len(x) + 1, (r["publish_date"], col)


def test_skew_fit_matches_likelihood_grid(spark):
    d = data_dir("sf0.01")
    row = topic.estimate_key_skew(spark, d).first()
    keys = [k for (k,) in duck(d).execute(f"""
        SELECT CAST(user_id AS BIGINT) FROM ({R.DECODED_MESSAGES_SQL})
        WHERE error IS NULL AND regexp_full_match(user_id, '[0-9]+') AND CAST(user_id AS DOUBLE) < 10000""").fetchall()]
    assert row["keys_used"] == len(keys)
    logs = np.log1p(np.arange(10_000))
    s = np.sum(np.log1p(np.array(keys, dtype=float)))
    grid = np.linspace(0, 3, 3001)
    ll = [-a * s - len(keys) * np.log(np.sum(np.exp(-a * logs))) for a in grid]
    assert abs(row["skew"] - grid[int(np.argmax(ll))]) <= 0.002
