"""Jobs over the appended totals history (``totals_history``)."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ..operators import decode as dec
from ..operators import history as h
from ..operators.totals import sum_by_key
from ..session import run_folder
from ..streaming.sinks import TOTALS_SCHEMA, append_batch, ensure_table, read_append_table
from .common import tables, write_table

DEFAULT_AS_OF = "2024-03-15 00:00:00"


def current_totals_from_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's current total, flagging users whose latest emissions disagree."""
    (history,) = tables(spark, data_dir, "totals_history")
    return h.current_totals(history)


def totals_as_of(spark: SparkSession, data_dir: str, instant: str = DEFAULT_AS_OF) -> DataFrame:
    """Each user's total as it stood at ``instant`` (UTC)."""
    (history,) = tables(spark, data_dir, "totals_history")
    return h.totals_as_of(history, instant)


def history_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals rows appended more than once."""
    (history,) = tables(spark, data_dir, "totals_history")
    return h.history_duplicates(history)


def repair_totals_history(spark: SparkSession, data_dir: str, run_id: str | None = None) -> DataFrame:
    """Compare each user's latest total with the topic and append the right one where it is wrong.

    Corrections go to an append table that continues the history; no row is
    ever changed.  Returns the state before the repair.  A second run with the
    same ``run_id`` sees the corrections of the first.
    """
    messages, history = tables(spark, data_dir, "messages", "totals_history")
    folder, repair = run_folder(spark, "repair_totals", run_id), uuid.uuid4().hex[:12]
    table = folder + "/corrections"
    ensure_table(spark, table, TOTALS_SCHEMA)
    columns = ("user_id", "v1_total", "ts")
    known = history.select(*columns).unionByName(read_append_table(spark, table).select(*columns))
    totals = sum_by_key(dec.good_events(dec.decode_events(messages)))
    compared = write_table(h.compare_totals(totals, known), f"{folder}/compared-{repair}")
    append_batch(h.corrections(compared), table, TOTALS_SCHEMA, repair, 0)
    return compared.drop("ts")
