"""Counter-based random draws.

A draw is a pure function of (seed, tag, seq): the 64-bit xxHash of the
three, so the same seed gives the same rows for any partitioning, for batch
and for stream, and after a restart.  ``tag`` names the field and draw.

Draws are written as SQL text (``*_sql``) so a sampler built from dozens of
draws reaches the JVM as one expression.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_53 = float(2 ** 53)


def _quote(tag: str) -> str:
    return "'" + tag.replace("\\", "\\\\").replace("'", "\\'") + "'"


def uniform_sql(seed: int, tag: str, seq: str, index: str | None = None) -> str:
    """SQL for a uniform draw on the open interval (0, 1) with 53 random bits.

    ``index`` is SQL for a number that is added to the tag, so that one
    expression can make a series of draws.
    """
    name = f"concat({_quote(tag)}, {index})" if index else _quote(tag)
    return (f"((CAST(shiftrightunsigned(xxhash64(CAST({int(seed)} AS BIGINT), {name}, CAST({seq} AS BIGINT)), 11)"
            f" AS DOUBLE) + 0.5D) / {_TWO_53!r}D)")


def normal_sql(seed: int, tag: str, seq: str, index: str | None = None) -> str:
    """SQL for a standard normal draw (Box-Muller transform of two uniforms)."""
    r, t = (uniform_sql(seed, tag, seq, f"{index} || '.{p}'") if index else uniform_sql(seed, f"{tag}.{p}", seq) for p in "rt")
    return f"(sqrt(-2.0D * ln({r})) * cos({2 * math.pi!r}D * {t}))"


def uniform(seed: int, tag: str, seq: Column | str) -> Column:
    return F.expr(uniform_sql(seed, tag, _name(seq)))


def normal(seed: int, tag: str, seq: Column | str) -> Column:
    return F.expr(normal_sql(seed, tag, _name(seq)))


def _name(seq: Column | str) -> str:
    """SQL reference of a sequence column given by name or as ``F.col(name)``."""
    if isinstance(seq, str):
        return f"`{seq}`"
    text = seq._jc.toString()
    return text if text.startswith("`") else f"`{text}`"
