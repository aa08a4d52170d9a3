"""DuckDB SQL that states what the jobs return, used by the test suite.

Each constant is named for what it computes and is run against the same
input tables registered as views under their table names.  The decoded
message view below restates the payload decoding rules in SQL: one row
per message_id; a payload is one JSON object; user_id is its text; a
measure is a JSON number or a string holding one, missing or null reading
0.0; otherwise the first error of malformed, no_user, bad_measure.
"""

_MEASURES = ("v1", "v2", "v3", "v4", "v5", "v6")
_JSON_NUMBER = r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?"


def _measure_parts(m: str) -> str:
    t = f"json_type(j, '$.{m}')"
    s = f"(j->>'$.{m}')"
    return (f"{t} AS {m}_t, {s} AS {m}_s, "
            f"CASE WHEN {t} IS NULL THEN 'missing' WHEN {t} = 'NULL' THEN 'null' "
            f"WHEN {t} IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number' "
            f"WHEN {t} = 'VARCHAR' AND regexp_full_match({s}, '{_JSON_NUMBER}') THEN 'quoted' "
            f"ELSE 'other' END AS {m}_kind")


_DISTINCT_MESSAGES = """
  SELECT message_id, timezone('UTC', publish_ts) AS publish_ts, value FROM messages
  QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY publish_ts) = 1"""

# Published lines of landed files, cleaned of a trailing carriage return and a leading byte-order mark.
_CLEAN_LINES = r"""
  SELECT file_path, line_no, regexp_replace(regexp_replace(value, '\r$', ''), '^\x{FEFF}', '') AS value
  FROM landed_lines WHERE NOT regexp_matches(file_path, '(^|/)\.[^/]*/')"""


def _decoded_sql(source: str, keys: str) -> str:
    """Decoded rows of ``source`` (a query with ``keys`` columns and ``value``)."""
    return f"""
WITH m AS ({source}),
p AS (
  SELECT *, coalesce(json_type(CASE WHEN json_valid(value) THEN value END) = 'OBJECT'
                     AND regexp_matches(value, '\\}}\\s*$'), false) AS is_obj FROM m),
q AS (
  SELECT *, CASE WHEN is_obj THEN value ELSE '{{}}' END AS j FROM p),
k AS (
  SELECT {keys}, value, is_obj, j->>'$.user_id' AS uid, j->>'$.actor' AS actor_t,
         j->>'$.ts' AS ts_t, j->>'$.location.zip' AS zip_t, j->>'$.location.latitude' AS lat_t,
         j->>'$.location.longitude' AS lon_t,
         {", ".join(_measure_parts(m) for m in _MEASURES)}
  FROM q),
e AS (
  SELECT *, CASE WHEN NOT is_obj THEN 'malformed' WHEN uid IS NULL THEN 'no_user'
                 WHEN {" OR ".join(f"{m}_kind = 'other'" for m in _MEASURES)} THEN 'bad_measure' END AS error
  FROM k)
SELECT {keys}, value,
       CASE WHEN error IS NULL THEN uid END AS user_id,
       CASE WHEN error IS NULL THEN actor_t END AS actor,
       CASE WHEN error IS NULL THEN ts_t END AS ts,
       {", ".join(f"CASE WHEN error IS NULL THEN coalesce(TRY_CAST({m}_s AS DOUBLE), 0.0) END AS {m}" for m in _MEASURES)},
       CASE WHEN error IS NULL THEN zip_t END AS zip,
       CASE WHEN error IS NULL THEN lat_t END AS latitude,
       CASE WHEN error IS NULL THEN lon_t END AS longitude,
       error,
       {", ".join(f"CASE WHEN error IS NULL THEN {m}_kind END AS {m}_kind" for m in _MEASURES)}
FROM e
"""


DECODED_MESSAGES_SQL = _decoded_sql(_DISTINCT_MESSAGES, "message_id, publish_ts")
DECODED_LINES_SQL = _decoded_sql(f"SELECT * FROM ({_CLEAN_LINES}) WHERE value <> ''", "file_path, line_no")

_GOOD = f"(SELECT * FROM ({DECODED_MESSAGES_SQL}) WHERE error IS NULL)"

# Event time of payload text in either accepted form, NULL when unreadable.
EVENT_TIME_SQL = ("coalesce(try_strptime({c}, '%Y-%m-%d %H:%M:%S.%g'), "
                  "try_strptime({c}, '%Y-%m-%dT%H:%M:%S.%gZ'))")


def _t(c: str) -> str:
    return EVENT_TIME_SQL.format(c=c)


DECODE_EVENTS_SQL = f"""
SELECT message_id, publish_ts, user_id, actor, ts, v1, v2, v3, v4, v5, v6, zip, latitude, longitude, error
FROM ({DECODED_MESSAGES_SQL})"""

KEY_VALUE_SQL = f"SELECT message_id, user_id, v1 FROM {_GOOD}"

QUARANTINED_MESSAGES_SQL = f"""
SELECT message_id, publish_ts, value, error AS reason FROM ({DECODED_MESSAGES_SQL}) WHERE error IS NOT NULL"""

MEASURE_NULL_REPORT_SQL = " UNION ALL ".join(
    f"SELECT '{m}' AS field, count(*) AS messages, count(*) FILTER (WHERE {m}_kind = 'missing') AS missing, "
    f"count(*) FILTER (WHERE {m}_kind = 'null') AS nulls, count(*) FILTER (WHERE {m}_kind = 'quoted') AS quoted "
    f"FROM {_GOOD}" for m in _MEASURES)

AMBIGUOUS_USER_KEYS_SQL = f"""
WITH t AS (SELECT user_id, count(*) AS messages FROM {_GOOD} GROUP BY user_id),
c AS (SELECT TRY_CAST(regexp_replace(user_id, '^\\s+|\\s+$', '', 'g') AS BIGINT) AS canonical, user_id, messages
      FROM t WHERE regexp_full_match(regexp_replace(user_id, '^\\s+|\\s+$', '', 'g'), '[0-9]+'))
SELECT canonical, user_id, messages FROM c
WHERE canonical IS NOT NULL AND canonical IN (
  SELECT canonical FROM c WHERE canonical IS NOT NULL GROUP BY canonical HAVING count(*) > 1)"""

ACTOR_SHARE_SQL = f"""
SELECT actor, count(*) AS messages, count(*) / sum(count(*)) OVER () AS share FROM {_GOOD} GROUP BY actor"""

TOP_USERS_SQL = f"""
WITH u AS (SELECT user_id, count(*) AS messages FROM {_GOOD} GROUP BY user_id),
r AS (SELECT CAST(row_number() OVER (ORDER BY messages DESC, user_id ASC) AS INTEGER) AS rank, user_id, messages,
             messages / sum(messages) OVER () AS share FROM u)
SELECT * FROM r WHERE rank <= 10"""

HEAVY_HITTERS_SQL = f"""
WITH u AS (SELECT user_id, count(*) AS messages_estimate FROM {_GOOD} GROUP BY user_id)
SELECT user_id, messages_estimate FROM u WHERE messages_estimate >= 0.01 * (SELECT sum(messages_estimate) FROM u)"""

USER_TOTALS_SQL = f"SELECT user_id, sum(v1) AS v1_total FROM {_GOOD} GROUP BY user_id"

LATE_USER_TOTALS_SQL = f"""
SELECT user_id, sum(v1) AS v1_total,
       count(*) FILTER (WHERE {_t('ts')} < publish_ts - INTERVAL 1 DAY) AS late_messages
FROM {_GOOD} GROUP BY user_id"""

LATE_ARRIVALS_SQL = f"""
WITH d AS (SELECT *, CASE WHEN error IS NULL THEN {_t('ts')} END AS t FROM ({DECODED_MESSAGES_SQL}))
SELECT CAST(publish_ts AS DATE) AS publish_date, count(*) AS messages,
       count(*) FILTER (WHERE t IS NOT NULL AND epoch_us(publish_ts) - epoch_us(t) > 86400000000) AS late_messages,
       max((epoch_us(publish_ts) - epoch_us(t)) / 1e6) AS max_lag_seconds
FROM d GROUP BY 1"""

PUBLISH_RATE_SQL = """
WITH m AS (SELECT DISTINCT message_id, date_trunc('minute', timezone('UTC', publish_ts)) AS minute FROM messages)
SELECT minute, count(*) AS messages, count(*) / 60.0 AS per_second FROM m GROUP BY minute"""

RUNNING_TOTALS_BY_PUBLISH_DATE_SQL = f"""
WITH b AS (SELECT user_id, CAST(publish_ts AS DATE) AS batch_date, sum(v1) AS d FROM {_GOOD} GROUP BY 1, 2)
SELECT user_id, batch_date,
       sum(d) OVER (PARTITION BY user_id ORDER BY batch_date ROWS UNBOUNDED PRECEDING) AS v1_total FROM b"""

DISTINCT_MESSAGES_SQL = """
SELECT message_id, timezone('UTC', publish_ts) AS publish_ts, value FROM messages
QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY publish_ts) = 1"""

# Event-table jobs.
SUM_BY_KEY_SQL = """
SELECT user_id, sum(coalesce(v1, 0.0)) AS v1_total, count(*) AS rows FROM actor_events
WHERE user_id IS NOT NULL GROUP BY user_id"""


def _tumble(seconds: int) -> str:
    return (f"SELECT *, time_bucket(INTERVAL {seconds} SECOND, t, TIMESTAMP '1970-01-01') AS window_start, "
            f"time_bucket(INTERVAL {seconds} SECOND, t, TIMESTAMP '1970-01-01') + INTERVAL {seconds} SECOND "
            f"AS window_end FROM (SELECT *, {_t('ts')} AS t FROM actor_events) WHERE t IS NOT NULL")


TUMBLE_5M_SQL = f"SELECT ts, user_id, window_start, window_end FROM ({_tumble(300)})"

WINDOWED_SUMS_1H_SQL = f"""
SELECT user_id, window_start, window_end, sum(coalesce(v1, 0.0)) AS v1_sum, count(*) AS rows
FROM ({_tumble(3600)}) WHERE user_id IS NOT NULL GROUP BY ALL"""

RECORDS_PER_WINDOW_10M_SQL = f"""
SELECT window_start, window_end, actor, count(*) AS records FROM ({_tumble(600)}) GROUP BY ALL"""

GAMMA_MOMENTS_SQL = """
SELECT actor, count(*) AS n, avg(v5) AS mean, CASE WHEN count(*) >= 2 THEN var_samp(v5) END AS variance,
       CASE WHEN count(*) >= 2 AND var_samp(v5) <> 0 THEN avg(v5) * avg(v5) / var_samp(v5) END AS alpha,
       CASE WHEN count(*) >= 2 AND var_samp(v5) <> 0 THEN avg(v5) / var_samp(v5) END AS beta
FROM actor_events WHERE actor IS NOT NULL AND v5 IS NOT NULL GROUP BY actor"""

DEDUPED_EVENTS_SQL = """
SELECT ts, user_id, actor, location, v1, v2, v3, v4, v5, v6, count(*) AS copies FROM actor_events GROUP BY ALL"""

_DECIMAL = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)"

EVENT_CHECKS_SQL = f"""
WITH c AS (SELECT
  count(*) FILTER (WHERE NOT coalesce((regexp_full_match(ts, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}\\.\\d{{3}}')
     OR regexp_full_match(ts, '\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}\\.\\d{{3}}Z')) AND {_t('ts')} IS NOT NULL, false))
     AS ts_unparsed,
  count(*) FILTER (WHERE user_id IS NULL) AS user_null,
  count(*) FILTER (WHERE location IS NULL) AS location_null,
  count(*) FILTER (WHERE location IS NOT NULL AND location.zip IS NULL) AS zip_null,
  count(*) FILTER (WHERE {" OR ".join(f"{m} IS NULL" for m in _MEASURES)}) AS measure_null,
  count(*) FILTER (WHERE location IS NOT NULL AND NOT (coalesce(regexp_full_match(location.latitude, '{_DECIMAL}'), false)
     AND coalesce(regexp_full_match(location.longitude, '{_DECIMAL}'), false))) AS coordinate_unparsed
  FROM actor_events),
r AS (SELECT coalesce(sum(copies - 1), 0) AS repeated_row FROM ({DEDUPED_EVENTS_SQL}))
SELECT 'ts_unparsed' AS "check", ts_unparsed AS failing FROM c UNION ALL
SELECT 'user_null', user_null FROM c UNION ALL SELECT 'location_null', location_null FROM c UNION ALL
SELECT 'zip_null', zip_null FROM c UNION ALL SELECT 'measure_null', measure_null FROM c UNION ALL
SELECT 'coordinate_unparsed', coordinate_unparsed FROM c UNION ALL SELECT 'repeated_row', repeated_row FROM r"""

PLACE_MISMATCH_SQL = f"""
WITH e AS (SELECT actor, location.zip AS zip,
    round(CASE WHEN regexp_full_match(location.latitude, '{_DECIMAL}') THEN TRY_CAST(location.latitude AS DOUBLE) END, 5) AS rlat,
    round(CASE WHEN regexp_full_match(location.longitude, '{_DECIMAL}') THEN TRY_CAST(location.longitude AS DOUBLE) END, 5) AS rlon
  FROM actor_events WHERE location.zip IS NOT NULL AND location.latitude IS NOT NULL AND location.longitude IS NOT NULL),
p AS (SELECT DISTINCT zip, round(latitude, 5) AS rlat, round(longitude, 5) AS rlon FROM places)
SELECT actor, count(*) AS checked,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.zip = e.zip AND p.rlat = e.rlat AND p.rlon = e.rlon))
       AS unmatched
FROM e GROUP BY actor"""

# Totals-history jobs.
_HIST = "SELECT user_id, v1_total, timezone('UTC', ts) AS ts FROM totals_history"


def _current(where: str, rows: bool) -> str:
    return f"""
WITH h AS ({_HIST} {where}),
l AS (SELECT user_id, max(ts) AS ts, count(*) AS rows FROM h GROUP BY user_id),
a AS (SELECT h.user_id, count(DISTINCT h.v1_total) AS nd, min(h.v1_total) AS v FROM h JOIN l ON h.user_id = l.user_id
      AND h.ts = l.ts GROUP BY h.user_id)
SELECT l.user_id, l.ts, CASE WHEN a.nd = 1 THEN a.v END AS v1_total,{" l.rows," if rows else ""} a.nd > 1 AS ambiguous
FROM l JOIN a ON l.user_id = a.user_id"""


CURRENT_TOTALS_SQL = _current("", True)
TOTALS_AS_OF_SQL = _current("WHERE ts <= TIMESTAMP '2024-03-15 00:00:00'", False)
HISTORY_DUPLICATES_SQL = f"""
SELECT user_id, v1_total, ts, count(*) AS copies FROM ({_HIST}) GROUP BY ALL HAVING count(*) > 1"""
APPENDED_HISTORY_SQL = _HIST

# Landed-file jobs.
_NAME = r"(\d{8}T\d{6}Z)-(\d{8}T\d{6}Z)(-pane-0)?-(\d+)(-of-|-)(\d+)"
_HIDDEN = r"(^|/)\.[^/]*/"

ORPHAN_STAGING_SQL = f"""
SELECT file_path, regexp_extract(file_path, '^((?:[^/]*/)*?\\.[^/]*/)', 1) AS staging_folder, count(*) AS lines,
       max(timezone('UTC', modified_ts)) AS modified_ts
FROM landed_lines WHERE regexp_matches(file_path, '{_HIDDEN}') GROUP BY file_path"""

REWRITTEN_FILES_SQL = f"""
WITH f AS (SELECT file_path, max(timezone('UTC', modified_ts)) AS modified_ts,
                  try_strptime(regexp_extract(regexp_extract(file_path, '([^/]*)$', 1), '{_NAME}', 2), '%Y%m%dT%H%M%SZ')
                  AS window_end
           FROM landed_lines WHERE NOT regexp_matches(file_path, '{_HIDDEN}') GROUP BY file_path)
SELECT file_path, window_end, modified_ts, (epoch_us(modified_ts) - epoch_us(window_end)) / 1e6 AS delay_seconds
FROM f WHERE window_end IS NOT NULL AND epoch_us(modified_ts) - epoch_us(window_end) > 3600000000"""

# Launch jobs.
WINDOW_LENGTHS_SQL = """
SELECT launch_id, window_duration,
  CASE WHEN window_duration IS NULL THEN 300
       WHEN regexp_full_match(window_duration, '[0-9]+[smh]')
            AND TRY_CAST(regexp_extract(window_duration, '^([0-9]+)', 1) AS BIGINT) > 0
       THEN TRY_CAST(regexp_extract(window_duration, '^([0-9]+)', 1) AS BIGINT)
            * CASE right(window_duration, 1) WHEN 's' THEN 1 WHEN 'm' THEN 60 ELSE 3600 END END AS window_seconds,
  CASE WHEN window_duration IS NULL THEN NULL
       WHEN regexp_full_match(window_duration, '[0-9]+[smh]')
            AND TRY_CAST(regexp_extract(window_duration, '^([0-9]+)', 1) AS BIGINT) > 0 THEN NULL
       ELSE 'bad_window' END AS error
FROM launch_options WHERE job IN ('synthesize_to_files', 'synthesize_to_topic')"""

LINE_USER_TOTALS_SQL = f"""
SELECT user_id, sum(v1) AS v1_total, count(*) AS lines FROM ({DECODED_LINES_SQL}) WHERE error IS NULL GROUP BY user_id"""

INGESTED_LINES_SQL = f"""
SELECT file_path, line_no, user_id, actor, ts, v1, v2, v3, v4, v5, v6, zip, latitude, longitude
FROM ({DECODED_LINES_SQL}) WHERE error IS NULL"""

_FILE_SET = r"(\d{8}T\d{6}Z-\d{8}T\d{6}Z(?:-pane-0)?-)\d+((?:-of-|-)\d+[^/]*)$"

MISSING_SHARDS_SQL = f"""
WITH f AS (SELECT DISTINCT file_path, regexp_extract(file_path, '([^/]*)$', 1) AS name FROM landed_lines
           WHERE NOT regexp_matches(file_path, '{_HIDDEN}')),
n AS (SELECT file_path, strptime(regexp_extract(name, '{_NAME}', 1), '%Y%m%dT%H%M%SZ') AS window_start,
             CAST(regexp_extract(name, '{_NAME}', 4) AS INTEGER) AS shard,
             CAST(regexp_extract(name, '{_NAME}', 6) AS INTEGER) AS num_shards
      FROM f WHERE regexp_matches(name, '{_NAME}')),
g AS (SELECT regexp_replace(file_path, '{_FILE_SET}', '\\1*\\2') AS file_set, window_start, num_shards,
             list(DISTINCT shard) AS shards FROM n GROUP BY ALL)
SELECT file_set, window_start, num_shards, CAST(len(shards) AS INTEGER) AS present,
       list_sort(list_filter(range(num_shards), lambda x: NOT list_contains(shards, x))) AS missing
FROM g"""

ROUTED_DIRECTORIES_SQL = f"""
WITH l AS (SELECT launch_id, output_directory, window_seconds AS secs
           FROM ({WINDOW_LENGTHS_SQL}) w JOIN launch_options o USING (launch_id)
           WHERE job = 'synthesize_to_files' AND output_directory IS NOT NULL AND window_seconds IS NOT NULL),
t AS (SELECT DISTINCT {_t('ts')} AS t FROM actor_events),
w AS (SELECT DISTINCT launch_id, output_directory,
             time_bucket(to_seconds(secs), t, TIMESTAMP '1970-01-01') + to_seconds(secs) AS window_end
      FROM l, t WHERE t IS NOT NULL)
SELECT launch_id, window_end,
       replace(replace(replace(replace(output_directory, 'YYYY', strftime(window_end, '%Y')),
               'MM', strftime(window_end, '%m')), 'DD', strftime(window_end, '%d')), 'HH', strftime(window_end, '%H'))
       AS directory
FROM w"""

SPEC_FIELDS_SQL = r"""
WITH s AS (SELECT spec_id, spec_json FROM field_specs
           WHERE coalesce(json_type(CASE WHEN json_valid(spec_json) THEN spec_json END) = 'ARRAY', false)
             AND regexp_matches(spec_json, '\]\s*$')),
e AS (SELECT spec_id, unnest(json_extract(spec_json, '$[*]')) AS f,
             generate_subscripts(json_extract(spec_json, '$[*]'), 1) AS position FROM s),
ok AS (SELECT spec_id FROM e GROUP BY spec_id HAVING bool_and(json_type(f) = 'OBJECT'))
SELECT spec_id, CAST(position AS INTEGER) AS position, f->>'$.name' AS field_name, f->>'$.class' AS class,
       list_sort(list_filter(json_keys(f), lambda k: k NOT IN ('name', 'class'))) AS parameters
FROM e WHERE spec_id IN (SELECT spec_id FROM ok)"""

DISTINCT_USERS_PER_HOUR_SQL = f"""
SELECT time_bucket(INTERVAL 1 HOUR, publish_ts, TIMESTAMP '1970-01-01') AS window_start, count(*) AS messages,
       count(DISTINCT user_id) AS users
FROM {_GOOD} GROUP BY 1"""

_NEAR = r"^\s*([+-]?[0-9]+(?:\.[0-9]*)?)\s*,\s*([+-]?[0-9]+(?:\.[0-9]*)?)\s*$"

ZIP_FIELD_COVERAGE_SQL = rf"""
WITH s AS (SELECT spec_id, spec_json FROM field_specs
           WHERE coalesce(json_type(CASE WHEN json_valid(spec_json) THEN spec_json END) = 'ARRAY', false)
             AND regexp_matches(spec_json, '\]\s*$')),
e AS (SELECT spec_id, unnest(json_extract(spec_json, '$[*]')) AS f,
             generate_subscripts(json_extract(spec_json, '$[*]'), 1) AS position FROM s),
ok AS (SELECT spec_id FROM e GROUP BY spec_id HAVING bool_and(json_type(f) = 'OBJECT')),
z AS (SELECT spec_id, CAST(position AS INTEGER) AS position, f->>'$.near' AS near,
             CAST(f->>'$.milesFrom' AS DOUBLE) AS miles
      FROM e WHERE spec_id IN (SELECT spec_id FROM ok) AND f->>'$.class' = 'zip'
        AND json_type(f, '$.near') = 'VARCHAR' AND json_type(f, '$.milesFrom') IN ('BIGINT', 'UBIGINT', 'DOUBLE')),
c AS (SELECT *, TRY_CAST(regexp_extract(near, '{_NEAR}', 1) AS DOUBLE) AS lat,
             TRY_CAST(regexp_extract(near, '{_NEAR}', 2) AS DOUBLE) AS lon
      FROM z WHERE regexp_matches(near, '{_NEAR}'))
SELECT c.spec_id, c.position, c.near, c.miles AS miles_from, count(p.place_id) AS candidates,
       count(DISTINCT p.zip) AS distinct_zips
FROM c LEFT JOIN places p ON p.latitude IS NOT NULL AND p.longitude IS NOT NULL
  AND 2 * 3958.8 * asin(least(1.0, sqrt(pow(sin((radians(p.latitude) - radians(c.lat)) / 2), 2)
      + cos(radians(c.lat)) * cos(radians(p.latitude)) * pow(sin((radians(p.longitude) - radians(c.lon)) / 2), 2))))
      <= c.miles
GROUP BY c.spec_id, c.position, c.near, c.miles"""

LOCATIONS_OUTSIDE_RADIUS_SQL = rf"""
WITH cur AS (SELECT spec_name, spec_id FROM field_specs
             QUALIFY row_number() OVER (PARTITION BY spec_name ORDER BY updated_ts DESC, spec_id DESC) = 1),
m AS (SELECT * FROM (VALUES ('web', 'web_actors'), ('kiosk', 'web_actors'), ('mobile', 'uniform_actors'),
                            ('batch', 'hot_actors')) t(actor, spec_name)),
s AS (SELECT spec_id, spec_json FROM field_specs
      WHERE coalesce(json_type(CASE WHEN json_valid(spec_json) THEN spec_json END) = 'ARRAY', false)
        AND regexp_matches(spec_json, '\]\s*$')),
e AS (SELECT spec_id, unnest(json_extract(spec_json, '$[*]')) AS f,
             generate_subscripts(json_extract(spec_json, '$[*]'), 1) AS position FROM s),
ok AS (SELECT spec_id FROM e GROUP BY spec_id HAVING bool_and(json_type(f) = 'OBJECT')),
z AS (SELECT spec_id, TRY_CAST(regexp_extract(f->>'$.near', '{_NEAR}', 1) AS DOUBLE) AS near_lat,
             TRY_CAST(regexp_extract(f->>'$.near', '{_NEAR}', 2) AS DOUBLE) AS near_lon,
             CAST(f->>'$.milesFrom' AS DOUBLE) AS miles
      FROM e WHERE spec_id IN (SELECT spec_id FROM ok) AND f->>'$.class' = 'zip'
        AND json_type(f, '$.near') = 'VARCHAR' AND regexp_matches(f->>'$.near', '{_NEAR}')
        AND json_type(f, '$.milesFrom') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
      QUALIFY row_number() OVER (PARTITION BY spec_id ORDER BY position) = 1),
c AS (SELECT m.actor, z.* FROM m JOIN cur USING (spec_name) JOIN z USING (spec_id)),
ev AS (SELECT actor, CAST(location.latitude AS DOUBLE) AS lat, CAST(location.longitude AS DOUBLE) AS lon
       FROM actor_events WHERE regexp_full_match(location.latitude, '{_DECIMAL}')
         AND regexp_full_match(location.longitude, '{_DECIMAL}')),
d AS (SELECT c.actor, c.spec_id, c.miles,
             2 * 3958.8 * asin(least(1.0, sqrt(pow(sin((radians(ev.lat) - radians(c.near_lat)) / 2), 2)
               + cos(radians(c.near_lat)) * cos(radians(ev.lat))
               * pow(sin((radians(ev.lon) - radians(c.near_lon)) / 2), 2)))) AS dist
      FROM ev JOIN c ON ev.actor = c.actor)
SELECT actor, spec_id, count(*) AS checked, count(*) FILTER (WHERE dist > miles) AS outside,
       max(dist) AS max_distance_miles
FROM d GROUP BY actor, spec_id"""

_ALL_CLEAN_LINES = r"""
  SELECT file_path, line_no, regexp_replace(regexp_replace(value, '\r$', ''), '^\x{FEFF}', '') AS value
  FROM landed_lines"""

AUDITED_FILES_SQL = rf"""
WITH l AS (SELECT file_path, line_no, NOT regexp_matches(file_path, '{_HIDDEN}') AS published, value AS line
           FROM ({_ALL_CLEAN_LINES})),
d AS ({_decoded_sql(f"SELECT * FROM ({_ALL_CLEAN_LINES}) WHERE value <> ''", "file_path, line_no")}),
per AS (SELECT l.file_path, l.published, l.line = '' AS blank, d.error,
               CASE WHEN l.line <> '' AND d.error IS NULL THEN {_t('d.ts')} END AS t
        FROM l LEFT JOIN d ON l.file_path = d.file_path AND l.line_no = d.line_no),
n AS (SELECT *, regexp_extract(file_path, '([^/]*)$', 1) AS name FROM per),
p AS (SELECT *, CASE WHEN regexp_matches(name, '{_NAME}') THEN
                  try_strptime(regexp_extract(name, '{_NAME}', 1), '%Y%m%dT%H%M%SZ') END AS ws,
                CASE WHEN regexp_matches(name, '{_NAME}') THEN
                  try_strptime(regexp_extract(name, '{_NAME}', 2), '%Y%m%dT%H%M%SZ') END AS we,
                CASE WHEN regexp_matches(name, '{_NAME}') THEN
                  TRY_CAST(regexp_extract(name, '{_NAME}', 4) AS INTEGER) END AS shard,
                CASE WHEN regexp_matches(name, '{_NAME}') THEN
                  TRY_CAST(regexp_extract(name, '{_NAME}', 6) AS INTEGER) END AS num_shards,
                regexp_extract(file_path, '^(.*)/[^/]*$', 1) AS folder
      FROM n)
SELECT file_path, published,
       CASE WHEN published THEN any_value(ws) END AS window_start,
       CASE WHEN published THEN any_value(we) END AS window_end,
       CASE WHEN published THEN any_value(shard) END AS shard,
       CASE WHEN published THEN any_value(num_shards) END AS num_shards,
       count(*) AS lines, count(*) FILTER (WHERE blank) AS blank,
       count(*) FILTER (WHERE NOT blank AND error IS NOT NULL) AS bad,
       CASE WHEN published THEN count(*) FILTER (WHERE t IS NOT NULL AND NOT coalesce(t >= ws AND t < we, false)) END
         AS outside,
       CASE WHEN published AND any_value(we) IS NOT NULL THEN
         ends_with(any_value(folder), '/' || strftime(any_value(we), '%Y/%m/%d'))
         OR ends_with(any_value(folder), '/' || strftime(any_value(we), '%Y/%m/%d/%H')) END AS folder_ok
FROM p GROUP BY file_path, published"""

FILE_LINE_MESSAGES_SQL = rf"""
SELECT file_path, line_no, value AS message FROM ({_CLEAN_LINES})
WHERE value <> '' AND regexp_full_match(file_path, 'landing/sim/[^/]*/[^/]*/[^/]*/[^/]*/user-sim-[^/]*')"""

TYPED_EVENTS_SQL = f"""
WITH k AS (SELECT *, json_type(j, '$.user_id') AS ut, json_type(j, '$.location') AS lt FROM (
  SELECT m.*, CASE WHEN is_obj THEN value ELSE '{{}}' END AS j FROM (
    SELECT *, coalesce(json_type(CASE WHEN json_valid(value) THEN value END) = 'OBJECT'
                       AND regexp_matches(value, '\\}}\\s*$'), false) AS is_obj
    FROM ({_DISTINCT_MESSAGES})) m)),
t AS (SELECT *, CASE WHEN ut IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(j->>'$.user_id' AS BIGINT)
                     WHEN ut = 'VARCHAR' AND regexp_full_match(j->>'$.user_id', '[0-9]+')
                       THEN TRY_CAST(j->>'$.user_id' AS BIGINT) END AS uid,
             {", ".join(_measure_parts(m) for m in _MEASURES)}
      FROM k)
SELECT message_id, j->>'$.ts' AS ts, uid AS user_id, j->>'$.actor' AS actor,
       CASE WHEN lt IS NULL OR lt = 'NULL' THEN NULL ELSE struct_pack(longitude := j->>'$.location.longitude',
            latitude := j->>'$.location.latitude', zip := j->>'$.location.zip') END AS location,
       {", ".join(f"CASE WHEN {m}_kind IN ('number', 'quoted') THEN TRY_CAST({m}_s AS DOUBLE) END AS {m}" for m in _MEASURES)}
FROM t
WHERE is_obj AND ut IS NOT NULL AND ut <> 'NULL' AND uid IS NOT NULL
  AND NOT ({" OR ".join(f"{m}_kind = 'other'" for m in _MEASURES)})"""


REPAIRED_TOTALS_SQL = f"""
WITH t AS ({USER_TOTALS_SQL}), h AS ({CURRENT_TOTALS_SQL})
SELECT coalesce(t.user_id, h.user_id) AS user_id, t.v1_total AS topic_total, h.v1_total AS history_total,
       CASE WHEN t.user_id IS NULL THEN 'not_on_topic' WHEN h.user_id IS NULL THEN 'missing' WHEN h.ambiguous THEN 'ambiguous'
            WHEN abs(t.v1_total - h.v1_total) <= 0.000001 THEN 'equal' ELSE 'different' END AS status
FROM t FULL JOIN h ON t.user_id = h.user_id"""
