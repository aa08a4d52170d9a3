"""Column samplers for the field classes of a field spec.

Each sampler maps the record counter ``seq`` (and a seed) to a value:

* ``weighted_choice``: a label drawn with probability weight / total;
* ``emit_time``: the tick time as text;
* ``sine_wave``: ``A * sin(2 pi seq / P)``;
* ``gamma``: Marsaglia and Tsang's method (2000), shape ``alpha`` and rate ``beta``;
* ``student_t_step`` / ``normal_step``: the steps of random walks.

Skewed keys and nearby places need a lookup table and live in
``operators.draw_tables``.  ``seq`` is a column given by name or ``F.col``.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from .draws import _name, normal_sql, uniform_sql

EMIT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSS"
GAMMA_CANDIDATES = 12
KEY_CANDIDATES = 40
_TINY = 4.9e-324


def _lit(x: float) -> str:
    return f"{float(x)!r}D"


def weighted_choice(labels: list[tuple[str, float]], seed: int, tag: str, seq: Column | str) -> Column:
    """Label drawn from ``[(label, weight), ...]``; weights must be positive."""
    if not labels:
        raise ValueError("weighted_choice needs at least one label")
    if any(w is None or w <= 0 for _, w in labels):
        raise ValueError("weights must be positive")
    total = float(sum(w for _, w in labels))
    if len(labels) == 1:
        return F.lit(labels[0][0])
    u = F.expr(uniform_sql(seed, tag, _name(seq)))
    expr = None
    acc = 0.0
    for label, w in labels[:-1]:
        acc += w / total
        expr = F.when(u < acc, F.lit(label)) if expr is None else expr.when(u < acc, F.lit(label))
    return expr.otherwise(F.lit(labels[-1][0]))


def emit_time(tick_ts: Column) -> Column:
    """Tick time as 'yyyy-MM-dd HH:mm:ss.SSS' in the (UTC) session zone."""
    return F.date_format(tick_ts, EMIT_TIME_FORMAT)


def sine_wave(seq: Column | str, amplitude: float = 1.0, period: float = 360.0) -> Column:
    return F.expr(f"{_lit(amplitude)} * sin({2 * math.pi!r}D * CAST({_name(seq)} AS DOUBLE) / {_lit(period)})")


def gamma_sql(alpha: float, beta: float, seed: int, tag: str, seq: str) -> str:
    """SQL for a Gamma(shape ``alpha``, rate ``beta``) draw, always finite and positive.

    Marsaglia-Tsang; the first accepted one of ``GAMMA_CANDIDATES`` candidates
    wins.  Each is accepted with a probability above 0.95, so all twelve fail
    once in more than 10**15 draws, which then take the value ``d`` near the
    mode.  A fold over the candidates keeps the expression small and binds
    each normal draw once.  A shape below one draws with ``alpha + 1`` and
    scales by ``u ** (1 / alpha)``.
    """
    if not (alpha > 0 and beta > 0):
        raise ValueError("gamma needs alpha > 0 and beta > 0")
    shape = alpha if alpha >= 1 else alpha + 1.0
    d = shape - 1.0 / 3.0
    c = 1.0 / math.sqrt(9.0 * d)
    z = normal_sql(seed, f"{tag}.z", seq, "i")
    u = uniform_sql(seed, f"{tag}.u", seq, "i")
    v = f"pow(1.0D + {_lit(c)} * z, 3)"
    accepted = f"z > {_lit(-1.0 / c)} AND ln({u}) < 0.5D * z * z + {_lit(d)} - {_lit(d)} * {v} + {_lit(d)} * ln({v})"
    candidate = f"transform(array({z}), z -> CASE WHEN {accepted} THEN {_lit(d)} * {v} END)[0]"
    g = (f"coalesce(aggregate(sequence(0, {GAMMA_CANDIDATES - 1}), CAST(NULL AS DOUBLE), (g, i) -> coalesce(g, {candidate})),"
         f" {_lit(d)})")
    if alpha < 1:
        g = f"exp(ln({g}) + ln({uniform_sql(seed, tag + '.boost', seq)}) / {_lit(alpha)})"
    return f"greatest({g} / {_lit(beta)}, {_TINY!r}D)"


def gamma(alpha: float, beta: float, seed: int, tag: str, seq: Column | str) -> Column:
    return F.expr(gamma_sql(alpha, beta, seed, tag, _name(seq)))


def normal_step(mean: float, sd: float, seed: int, tag: str, seq: Column | str) -> Column:
    return F.expr(f"{_lit(mean)} + {_lit(sd)} * {normal_sql(seed, tag, _name(seq))}")


def student_t_step(dof: float, seed: int, tag: str, seq: Column | str, mean: float = 0.0,
                   scale: float = 1.0) -> Column:
    """``z / sqrt(p)`` with ``p`` ~ Gamma(dof/2, rate dof/2): Student's t with ``dof``."""
    s = _name(seq)
    p = gamma_sql(dof / 2.0, dof / 2.0, seed, f"{tag}.precision", s)
    return F.expr(f"{_lit(mean)} + {_lit(scale)} * {normal_sql(seed, tag, s)} / sqrt({p})")


def scaled_step(mean: float, scale: float, alpha: float, beta: float, seed: int, tag: str,
                seq: Column | str) -> Column:
    """``mean + scale * z / sqrt(p)`` with precision ``p`` ~ Gamma(alpha, rate beta)."""
    s = _name(seq)
    p = gamma_sql(alpha, beta, seed, f"{tag}.precision", s)
    return F.expr(f"{_lit(mean)} + {_lit(scale)} * {normal_sql(seed, tag, s)} / sqrt({p})")


def skewed_key_sql(size: int, skew: float, seed: int, tag: str, seq: str) -> str:
    """SQL for an integer key in [0, size) with P(k) proportional to (k + 1) ** -skew.

    Rejection-inversion after Hoermann and Derflinger: a uniform draw is
    mapped through the inverse of the integral of x ** -skew and rounded to a
    key, which is accepted if the draw lies under the key's bar.  This needs no
    table, so a domain of any size costs the same.  More than two thirds of
    the candidates are accepted, so all ``KEY_CANDIDATES`` fail once in more
    than 10**19 draws, which then take key 0.
    """
    if size <= 0 or skew < 0:
        raise ValueError("skewed key needs size > 0 and skew >= 0")
    if skew == 0:
        return f"CAST(least(floor({uniform_sql(seed, tag, seq)} * {size}), {size - 1}) AS BIGINT)"
    rest = 1.0 - skew
    flat = abs(rest) < 1e-9
    area = (lambda x: math.log(x)) if flat else (lambda x: math.expm1(rest * math.log(x)) / rest)
    back = (lambda a: math.exp(a)) if flat else (lambda a: math.exp(math.log1p(rest * a) / rest))
    area_sql = "ln({})" if flat else f"(expm1({_lit(rest)} * ln({{}})) / {_lit(rest)})"
    back_sql = "exp({})" if flat else f"exp(log1p({_lit(rest)} * {{}}) / {_lit(rest)})"
    top, span = area(size + 0.5), area(1.5) - 1.0 - area(size + 0.5)
    sure = 2.0 - back(area(2.5) - 2.0 ** -skew)  # keys this close above their draw are always accepted
    drawn = f"{_lit(top)} + {_lit(span)} * {uniform_sql(seed, tag, seq, 'i')}"
    accepted = f"k - {back_sql.format('a')} <= {_lit(sure)} OR a >= {area_sql.format('(k + 0.5D)')} - pow(k, {_lit(-skew)})"
    key = f"transform(array(least(greatest(floor({back_sql.format('a')} + 0.5D), 1), {size})), k -> CASE WHEN {accepted} THEN k END)[0]"
    candidate = f"transform(array({drawn}), a -> {key})[0]"
    return f"(coalesce(aggregate(sequence(0, {KEY_CANDIDATES - 1}), CAST(NULL AS BIGINT), (found, i) -> coalesce(found, {candidate})), 1) - 1)"


def skewed_key(size: int, skew: float, seed: int, tag: str, seq: Column | str) -> Column:
    return F.expr(skewed_key_sql(size, skew, seed, tag, _name(seq)))
