"""Event payloads: decoding JSON text into typed columns and encoding rows back.

Payloads are parsed once per row into a VARIANT (``try_parse_json``), which
keeps what a plain ``from_json`` loses: whether a field is missing or JSON
null, and whether a number arrived quoted.  All work stays in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MEASURES = ("v1", "v2", "v3", "v4", "v5", "v6")
LOCATION_PARTS = ("zip", "latitude", "longitude")

# A JSON number as RFC 8259 writes it: optional minus, no leading zeros, optional fraction and exponent.
JSON_NUMBER = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
# Text that reads as a plain decimal coordinate such as "39.51166" or "-98.4".
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"

_NUMERIC_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")

# Error codes of a payload, in order of precedence.
MALFORMED, NO_USER, BAD_MEASURE = "malformed", "no_user", "bad_measure"


def parse_payload(value: Column) -> Column:
    """VARIANT of ``value`` when it is exactly one JSON object, else NULL.

    Empty text, invalid or truncated JSON, arrays, scalars, ``null`` and text
    trailing the closing brace all give NULL.
    """
    # The parser stops after the first document, so the payload is read as the first of two array elements.
    both = F.try_parse_json(F.concat(F.lit("["), value, F.lit(",0]")))
    v = F.try_variant_get(both, "$[0]", "variant")
    is_object = F.startswith(F.schema_of_variant(v), F.lit("OBJECT"))
    alone = F.schema_of_variant(F.try_variant_get(both, "$[1]", "variant")) == "BIGINT"
    return F.when(is_object & alone & F.try_variant_get(both, "$[2]", "variant").isNull(), v)


def field(v: Column, name: str) -> Column:
    """The raw VARIANT of a top-level field; SQL NULL when the key is absent."""
    return F.try_variant_get(v, f"$.{name}", "variant")


def text_field(v: Column, path: str) -> Column:
    """A field as text: strings unquoted, numbers as written, JSON null as NULL."""
    return F.try_variant_get(v, f"$.{path}", "string")


def key_text(v: Column, value: Column, name: str) -> Column:
    """Like :func:`text_field`, with numbers exactly as the payload ``value`` writes them.

    A VARIANT keeps the value of ``42.0`` or ``1e3`` but not its spelling, so
    that is looked up in the payload: a number after the field's name that has this value.
    """
    respelled = F.schema_of_variant(field(v, name)).rlike("^(DECIMAL|DOUBLE|FLOAT)")
    written = F.regexp_extract_all(value, F.lit(rf'"{name}"\s*:\s*(-?[0-9][0-9.eE+-]*)'), F.lit(1))
    same = F.filter(written, lambda t: t.try_cast("double") == F.try_variant_get(v, f"$.{name}", "double"))
    return F.coalesce(F.when(respelled, F.get(same, F.lit(0))), text_field(v, name))


def variant_kind_sql(x: str) -> str:
    """SQL for the coarse JSON type of VARIANT expression ``x``.

    One of 'number', 'string', 'null', 'boolean', 'object', 'array', or NULL
    when ``x`` is SQL NULL (a missing field).  Built as SQL text so the
    whole classification is one expression handed to the JVM.
    """
    t = f"schema_of_variant({x})"
    return (f"CASE WHEN {x} IS NULL THEN NULL "
            f"WHEN {t} IN ({', '.join(repr(n) for n in _NUMERIC_TYPES)}) OR startswith({t}, 'DECIMAL') THEN 'number' "
            f"WHEN {t} = 'STRING' THEN 'string' WHEN {t} = 'VOID' THEN 'null' "
            f"WHEN {t} = 'BOOLEAN' THEN 'boolean' WHEN startswith({t}, 'OBJECT') THEN 'object' "
            f"WHEN startswith({t}, 'ARRAY') THEN 'array' ELSE lower({t}) END")


def field_kind(variant_col: str, path: str) -> Column:
    """Coarse JSON type of field ``path`` of VARIANT column ``variant_col``."""
    return F.expr(variant_kind_sql(f"try_variant_get(`{variant_col}`, '$.{path}', 'variant')"))


def measure_columns(variant_col: str, name: str) -> dict[str, Column]:
    """Raw parts of measure ``name``: its JSON kind, text and double, as columns to
    project once before :func:`measure_value` reads them."""
    v = F.col(variant_col)
    return {f"_{name}_k": field_kind(variant_col, name),
            f"_{name}_s": F.try_variant_get(v, f"$.{name}", "string"),
            f"_{name}_d": F.try_variant_get(v, f"$.{name}", "double")}


def measure_value(name: str) -> tuple[Column, Column, Column]:
    """(value, kind, is_bad) of a measure from the columns of :func:`measure_columns`.

    ``value`` is the double of a JSON number or of a string holding a JSON
    number, NULL when the field is missing or null.  ``kind`` is one of
    'missing', 'null', 'number', 'quoted' or 'other'; 'other' marks a value
    that cannot be a measure.
    """
    k, s, d = F.col(f"_{name}_k"), F.col(f"_{name}_s"), F.col(f"_{name}_d")
    quoted_number = (k == "string") & s.rlike(JSON_NUMBER)
    kind = (F.when(k.isNull(), F.lit("missing"))
            .when(k == "null", F.lit("null"))
            .when(k == "number", F.lit("number"))
            .when(quoted_number, F.lit("quoted"))
            .otherwise(F.lit("other")))
    value = F.when(k == "number", d).when(quoted_number, s.try_cast("double"))
    return value, kind, kind == "other"


def encode_json(*cols: str | Column) -> Column:
    """One JSON object per row from the given columns, in the given order.

    Null fields are left out; doubles are written so that they parse back
    to the same value.
    """
    return F.to_json(F.struct(*cols))
