"""Decoding topic messages into typed events.

A topic message is ``message_id, publish_ts, value``.  Redelivered messages
repeat a ``message_id`` and are collapsed first.  A payload decodes when it
is one JSON object with a ``user_id``; measures ``v1``..``v6`` are JSON
numbers or strings holding one, and a missing or null measure reads 0.0.
Payloads that do not decode keep the first applicable reason of
``malformed``, ``no_user`` and ``bad_measure``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from ..functions.events import (BAD_MEASURE, LOCATION_PARTS, MALFORMED, MEASURES, NO_USER,
                                parse_payload, measure_columns, measure_value, text_field, key_text, field)

DECODED_COLUMNS = ("message_id", "publish_ts", "user_id", "actor", "ts", *MEASURES,
                   *LOCATION_PARTS, "error")


def distinct_messages(messages: DataFrame) -> DataFrame:
    """One row per ``message_id``; copies of a redelivered message are identical."""
    return messages.dropDuplicates(["message_id"])


def _parsed(df: DataFrame, value_col: str, keep: tuple[str, ...]) -> DataFrame:
    return df.select(*keep, F.col(value_col).alias("_value"), parse_payload(F.col(value_col)).alias("_v"))


def _staged(parsed: DataFrame, keep: tuple[str, ...]) -> DataFrame:
    """Project each field's parts once from the parsed VARIANT ``_v``."""
    parts = {}
    for m in MEASURES:
        parts.update(measure_columns("_v", m))
    return parsed.select(*keep, "_value", "_v", key_text(F.col("_v"), F.col("_value"), "user_id").alias("_user"),
                         *[c.alias(n) for n, c in parts.items()])


def _any_bad() -> Column:
    any_bad = F.lit(False)
    for m in MEASURES:
        any_bad = any_bad | F.coalesce(measure_value(m)[2], F.lit(False))
    return any_bad


def decode_payload(df: DataFrame, value_col: str = "value", keep: tuple[str, ...] = (),
                   measure_kinds: bool = False, parsed: bool = False) -> DataFrame:
    """Decode ``value_col`` of each row into event columns plus ``error``.

    ``keep`` lists input columns to carry along.  With ``measure_kinds`` the
    per-measure kind ('missing', 'null', 'number', 'quoted', 'other') is
    added as ``<measure>_kind``.  With ``parsed`` the input already carries
    ``_value`` and the parsed ``_v``.
    """
    staged = _staged(df if parsed else _parsed(df, value_col, keep), keep)
    v = F.col("_v")
    user = F.col("_user")
    error = (F.when(v.isNull(), F.lit(MALFORMED))
             .when(user.isNull(), F.lit(NO_USER))
             .when(_any_bad(), F.lit(BAD_MEASURE)))
    staged = staged.withColumn("error", error)
    ok = F.col("error").isNull()
    cols: list[Column] = [F.col(c) for c in keep]
    cols.append(F.when(ok, user).alias("user_id"))
    cols.append(F.when(ok, text_field(v, "actor")).alias("actor"))
    cols.append(F.when(ok, text_field(v, "ts")).alias("ts"))
    for m in MEASURES:
        cols.append(F.when(ok, F.coalesce(measure_value(m)[0], F.lit(0.0))).alias(m))
    for p in LOCATION_PARTS:
        cols.append(F.when(ok, text_field(v, f"location.{p}")).alias(p))
    cols.append(F.col("error"))
    if measure_kinds:
        cols.extend(F.when(ok, measure_value(m)[1]).alias(f"{m}_kind") for m in MEASURES)
    return staged.select(*cols)


def decode_events(messages: DataFrame, measure_kinds: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    """One decoded row per distinct message_id (see module docstring).

    Payloads are decoded in the scan's tasks, before the shuffle; the
    dedupe aggregate then keeps one decoded row per message_id.  Filters on
    decoded columns stay above the aggregate, so no payload is parsed twice.
    """
    keep = ("message_id", "publish_ts", *keep)
    d = decode_payload(messages, keep=keep, measure_kinds=measure_kinds)
    others = [c for c in d.columns if c != "message_id"]
    return d.groupBy("message_id").agg(*[F.first(c).alias(c) for c in others])


def good_events(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col("error").isNull())


def key_value(decoded: DataFrame) -> DataFrame:
    """``message_id, user_id, v1`` of every decoded message without an error."""
    return good_events(decoded).select("message_id", "user_id", "v1")


def only_rejected(messages: DataFrame) -> DataFrame:
    """``message_id, publish_ts, value, reason`` of the messages that do not decode; redeliveries are still in.

    A plain filter on ``reason`` would move below the decoding and parse each
    payload many times over; filtering an array of one row parses it once.
    """
    d = decode_payload(messages, keep=("message_id", "publish_ts", "value"))
    row = F.struct("message_id", "publish_ts", "value", F.col("error").alias("reason"))
    return d.select(F.inline(F.filter(F.array(row), lambda r: r["reason"].isNotNull())))


def quarantine(messages: DataFrame) -> DataFrame:
    """Messages that do not decode, with the stored value and the reason."""
    return only_rejected(messages).dropDuplicates(["message_id"])


def _typed(messages: DataFrame, keep: tuple[str, ...]) -> DataFrame:
    """Every message typed for the raw event table, with the reason if it is rejected.

    The raw table keeps ``user_id`` as BIGINT: a JSON integer or a string of
    ASCII digits (leading zeros allowed).  Missing or null measures stay
    NULL; a measure that is not a number rejects the message.  A missing or
    null location is a NULL struct.
    """
    base = _staged(_parsed(messages, "value", keep), keep)
    v = F.col("_v")
    u = field(v, "user_id")
    utype = F.schema_of_variant(u)
    utext = F.col("_user")
    user = (F.when(utype.isin("BIGINT", "INT", "SMALLINT", "TINYINT"),
                   F.try_variant_get(v, "$.user_id", "bigint"))
            .when((utype == "STRING") & utext.rlike(r"^[0-9]+\z"), utext.try_cast("bigint")))
    no_user = u.isNull() | (utype == "VOID")
    reason = (F.when(v.isNull(), F.lit(MALFORMED))
              .when(no_user, F.lit(NO_USER))
              .when(user.isNull(), F.lit("bad_user"))
              .when(_any_bad(), F.lit(BAD_MEASURE)))
    loc = field(v, "location")
    loc_kind = F.schema_of_variant(loc)
    location = F.when(loc.isNotNull() & (loc_kind != "VOID"), F.struct(
        text_field(v, "location.longitude").alias("longitude"),
        text_field(v, "location.latitude").alias("latitude"),
        text_field(v, "location.zip").alias("zip")))
    return base.select(
        *keep, reason.alias("reason"),
        text_field(v, "ts").alias("ts"), user.alias("user_id"),
        text_field(v, "actor").alias("actor"), location.alias("location"),
        *[measure_value(m)[0].alias(m) for m in MEASURES])


def dead_letter_report(messages: DataFrame) -> DataFrame:
    """Per publish day and reason: messages the event table rejects, next to all published that day.

    Only ids, times and reasons are shuffled; each message counts once.
    """
    day = F.to_date("publish_ts").alias("publish_day")
    once = (_typed(messages, ("message_id", "publish_ts")).groupBy("message_id")
            .agg(F.min("publish_ts").alias("publish_ts"), F.min("reason").alias("reason")))
    counts = once.groupBy(day, "reason").agg(F.count("*").alias("dead_letters"))
    published = F.sum("dead_letters").over(W.partitionBy("publish_day"))
    return counts.withColumn("published", published).where("reason IS NOT NULL")


def typed_values(messages: DataFrame) -> DataFrame:
    """Messages typed for the raw event table, with ``value`` and ``reason`` of those it rejects.

    The text of good messages is left out, so it crosses no later shuffle.  Redeliveries are still in.
    """
    typed = _typed(messages, ("message_id", "value"))
    return typed.withColumn("value", F.when(F.col("reason").isNotNull(), F.col("value")))


def typed_events(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Messages typed for the raw event table, and the dead letters with their reasons, each message once."""
    typed = typed_values(messages)
    typed = typed.groupBy("message_id").agg(*[F.first(c).alias(c) for c in typed.columns if c != "message_id"])
    accepted = typed.where(F.col("reason").isNull()).drop("value", "reason")
    rejected = typed.where(F.col("reason").isNotNull()).select("message_id", "value", "reason")
    return accepted, rejected


def repaired_payload(value: Column) -> Column:
    """The event fields of a JSON object as a payload free of three known producer faults.

    A missing or null ``user_id`` is taken from the one field whose name
    differs in case only; a text ``user_id`` loses its outer spaces; a
    measure 'n/a' becomes null.  NULL when ``value`` is not one JSON object.
    """
    v = parse_payload(value)
    others = F.filter(F.json_object_keys(value), lambda k: k.rlike(r"(?i)^user_id\z") & (k != "user_id"))
    own = field(v, "user_id")
    lost = own.isNull() | (F.schema_of_variant(own) == "VOID")
    other = F.try_variant_get(v, F.concat(F.lit("$."), F.get(others, F.lit(0))), "variant")
    user = F.when(lost & (F.size(others) == 1), other).otherwise(own)
    kind, quoted = F.schema_of_variant(user), lambda text: F.to_json(F.to_variant_object(F.array(text)))
    # A number with a fraction or exponent is no user; its spelling would be lost here, so it is marked as wrong.
    user_json = (F.when(kind == "STRING", F.regexp_extract(quoted(F.trim(user.cast("string"))), r"(?s)^\[(.*)\]$", 1))
                 .when(kind.isin("BIGINT", "VOID"), F.to_json(user)).when(user.isNotNull(), "false"))
    parts = [("user_id", user_json), *((n, F.to_json(field(v, n))) for n in ("ts", "actor", "location"))]
    for m in MEASURES:
        absent = (F.schema_of_variant(field(v, m)) == "STRING") & (text_field(v, m) == "n/a")
        parts.append((m, F.when(absent, "null").otherwise(F.to_json(field(v, m)))))
    written = F.array_compact(F.array(*[F.concat(F.lit(f'"{n}":'), json) for n, json in parts]))
    return F.when(v.isNotNull(), F.concat(F.lit("{"), F.array_join(written, ","), F.lit("}")))


def repaired_values(dead_letters: DataFrame) -> DataFrame:
    """Dead letters typed anew after repair; those still rejected keep their ``value`` as published and a ``reason``."""
    repaired = dead_letters.select("message_id", F.col("value").alias("published"), repaired_payload(F.col("value")).alias("value"))
    return _typed(repaired, ("message_id", "published")).withColumnRenamed("published", "value")
