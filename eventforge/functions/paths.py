"""Output paths of windowed, sharded files.

A window's files go to a directory whose date tokens come from the window
**end**, and each shard file is named prefix + template + suffix.  In the
template ``W`` is the window (start and end stamps joined by ``-``), ``P``
the pane (always ``pane-0``: one firing per window), a run of ``S`` the
shard number and a run of ``N`` the shard count, zero-padded to the run's
length and never cut.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_PREFIX = "output"
DEFAULT_TEMPLATE = "W-P-SS-of-NN"
DEFAULT_SUFFIX = ""
WINDOW_STAMP = "yyyyMMdd'T'HHmmss'Z'"
PANE = "pane-0"

# Date tokens of a directory template and the date_format pattern each becomes, in replacement order.
DATE_TOKENS = (("YYYY", "yyyy"), ("MM", "MM"), ("DD", "dd"), ("HH", "HH"))

# Parts of a published file name: window stamps, optional pane, shard and count.
NAME_PATTERN = r"(\d{8}T\d{6}Z)-(\d{8}T\d{6}Z)(-pane-0)?-(\d+)(-of-|-)(\d+)"


def route_by_date(directory: Column, window_end: Column) -> Column:
    """Directory with YYYY, then MM, DD and HH replaced by the window end's
    year, month, day of month and hour (UTC), as plain substrings."""
    out = directory
    for token, pattern in DATE_TOKENS:
        out = F.replace(out, F.lit(token), F.date_format(window_end, pattern))
    return out


def window_text(start: Column, end: Column) -> Column:
    return F.concat(F.date_format(start, WINDOW_STAMP), F.lit("-"), F.date_format(end, WINDOW_STAMP))


def _padded(n: Column, width: Column) -> Column:
    s = n.cast("string")
    return F.lpad(s, F.greatest(width, F.length(s)), "0")


def shard_name(prefix: Column, template: Column, suffix: Column, start: Column, end: Column,
               shard: Column, num_shards: Column) -> Column:
    """File name of one shard of one window (see module docstring)."""
    tokens = F.regexp_extract_all(template, F.lit("(S+|N+|W|P|[^SNWP]+)"), 1)
    w = window_text(start, end)
    rendered = F.transform(tokens, lambda t: (
        F.when(t == "W", w)
        .when(t == "P", F.lit(PANE))
        .when(F.startswith(t, F.lit("S")), _padded(shard, F.length(t)))
        .when(F.startswith(t, F.lit("N")), _padded(num_shards, F.length(t)))
        .otherwise(t)))
    return F.concat(prefix, F.array_join(rendered, ""), suffix)


def template_names_shards(template: str | None) -> bool:
    """True when the template gives distinct shards distinct names."""
    return "S" in (template if template is not None else DEFAULT_TEMPLATE)


def has_hidden_folder(path: Column) -> Column:
    """True when some folder of the path starts with '.' (a staging folder)."""
    return path.rlike(r"(^|/)\.[^/]*/")


def hidden_folder(path: Column) -> Column:
    """The path up to and including its first folder starting with '.'."""
    return F.regexp_extract(path, r"^((?:[^/]*/)*?\.[^/]*/)", 1)


def file_name(path: Column) -> Column:
    return F.regexp_extract(path, r"([^/]*)$", 1)


def parse_name(path: Column) -> dict[str, Column]:
    """Window, shard and count parsed from a published file name."""
    name = file_name(path)
    found = name.rlike(NAME_PATTERN)

    def part(i: int) -> Column:
        return F.when(found, F.regexp_extract(name, NAME_PATTERN, i))

    start = F.try_to_timestamp(part(1), F.lit(WINDOW_STAMP))
    end = F.try_to_timestamp(part(2), F.lit(WINDOW_STAMP))
    return {
        "window_start": start,
        "window_end": end,
        "shard": part(4).try_cast("int"),
        "num_shards": part(6).try_cast("int"),
    }


def glob_regex(pattern: str) -> str:
    """Anchored regex of a path glob where ``*`` matches within one folder level."""
    return "^" + "[^/]*".join(re.escape(p) for p in pattern.split("*")) + "$"
