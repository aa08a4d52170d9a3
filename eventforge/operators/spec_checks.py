"""Field-level spec checks as one SQL expression per spec row.

The checks of every field object are evaluated with array functions over
the spec's parsed array, so validation needs no explode-and-regroup shuffle;
only the radius check of zip fields joins the places table.  The types and
values of all parameters are read once per field object into a struct ``p``,
on which the checks work; so each check stays a short expression.
"""

from __future__ import annotations

# Sampler classes and the parameters each accepts besides name and class.
CLASS_PARAMETERS = {
    "foreign-key": ("size", "skew"),
    "string": ("dist",),
    "current-time": (),
    "sin": (),
    "random-walk": ("s", "sd", "mean", "precision"),
    "gamma": ("alpha", "beta", "dof"),
    "zip": ("near", "milesFrom", "fields"),
}
LOCATION_FIELDS = ("zip", "latitude", "longitude")
NEAR_PATTERN = r"^\s*([+-]?[0-9]+(?:\.[0-9]*)?)\s*,\s*([+-]?[0-9]+(?:\.[0-9]*)?)\s*$"


def _q(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _in(values) -> str:
    return ", ".join(_q(v) for v in values)


#: Parameters whose type and number the checks need.
READ = ("name", "size", "skew", "s", "sd", "mean", "precision", "precision.alpha", "precision.beta", "precision.dof", "alpha", "beta", "dof", "near", "milesFrom", "fields")
NUMBER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")


def _column(path: str) -> str:
    return path.replace(".", "_")


def facts_sql(elements: str) -> str:
    """SQL for an array of structs ``p``, one per field object of the variants ``elements``.

    ``type_x`` is the JSON type of parameter x, NULL when it is missing, and ``value_x`` its text.
    """
    parts = [("class", "try_variant_get(f, '$.class', 'string')"), ("keys", "map_keys(try_variant_get(f, '$', 'map<string,variant>'))"),
             ("dist", "map_values(try_variant_get(f, '$.dist', 'map<string,variant>'))"),
             ("precision_class", "try_variant_get(f, '$.precision.class', 'string')"),
             ("precision_keys", "map_keys(try_variant_get(f, '$.precision', 'map<string,variant>'))")]
    for path in READ:
        parts += [(f"type_{_column(path)}", f"schema_of_variant(try_variant_get(f, '$.{path}', 'variant'))"),
                  (f"value_{_column(path)}", f"try_variant_get(f, '$.{path}', 'string')")]
    return f"transform({elements}, f -> named_struct({', '.join(f'{_q(name)}, {value}' for name, value in parts)}))"


def _is_number(kind: str) -> str:
    return f"coalesce({kind} IN ({_in(NUMBER_TYPES)}) OR startswith({kind}, 'DECIMAL'), false)"


def num(path: str) -> str:
    """Double of a parameter that is a number, else NULL."""
    return f"(CASE WHEN {_is_number(f'p.type_{_column(path)}')} THEN try_cast(p.value_{_column(path)} AS DOUBLE) END)"


def text(path: str) -> str:
    """A parameter that is a string, else NULL."""
    return f"(CASE WHEN p.type_{_column(path)} = 'STRING' THEN p.value_{_column(path)} END)"


def _absent(path: str) -> str:
    return f"(p.type_{_column(path)} IS NULL)"


def _opt_number(path: str, minimum: float | None = None) -> str:
    ok = f"{num(path)} IS NOT NULL" if minimum is None else f"{num(path)} >= {minimum!r}D"
    return f"({_absent(path)} OR coalesce({ok}, false))"


def _gamma_ok(prefix: str = "") -> str:
    a, b, d = num(prefix + "alpha"), num(prefix + "beta"), num(prefix + "dof")
    pair = f"coalesce({a} > 0 AND {b} > 0 AND {_absent(prefix + 'dof')}, false)"
    dof = f"coalesce({d} > 0 AND {_absent(prefix + 'alpha')} AND {_absent(prefix + 'beta')}, false)"
    return f"({pair} OR {dof})"


def near_part_sql(part: int) -> str:
    """Latitude (1) or longitude (2) of the ``near`` parameter, NULL when it is no pair of numbers."""
    return f"try_cast(nullif(regexp_extract({text('near')}, {_q(NEAR_PATTERN)}, {part}), '') AS DOUBLE)"


def params_ok_sql() -> str:
    """True when a known class's parameters are present, typed and in range."""
    size = num("size")
    fk = f"(coalesce({size} > 0 AND {size} = floor({size}), false) AND {_opt_number('skew', 0.0)})"
    weight = _is_number("schema_of_variant(x)")
    string = f"coalesce(size(p.dist) > 0 AND forall(p.dist, x -> {weight} AND try_variant_get(x, '$', 'double') > 0), false)"
    prec = (f"({_absent('precision')} OR coalesce(startswith(p.type_precision, 'OBJECT') AND p.precision_class = 'gamma' "
            f"AND forall(p.precision_keys, k -> k IN ('class', 'alpha', 'beta', 'dof')) AND {_gamma_ok('precision.')}, false))")
    walk = f"({_opt_number('s', 0.0)} AND {_opt_number('sd', 0.0)} AND {_opt_number('mean')} AND {prec})"
    near_ok = f"coalesce({near_part_sql(1)} BETWEEN -90 AND 90 AND {near_part_sql(2)} BETWEEN -180 AND 180, false)"
    names = f"transform(split({text('fields')}, ','), s -> trim(s))"
    fields_ok = (f"coalesce(forall({names}, s -> s IN ({_in(LOCATION_FIELDS)})) "
                 f"AND size(array_distinct({names})) = size({names}), false)")
    zip_ok = f"({near_ok} AND coalesce({num('milesFrom')} > 0, false) AND {fields_ok})"
    return (f"(CASE p.class WHEN 'foreign-key' THEN {fk} WHEN 'string' THEN {string} "
            f"WHEN 'current-time' THEN true WHEN 'sin' THEN true WHEN 'random-walk' THEN {walk} "
            f"WHEN 'gamma' THEN {_gamma_ok()} WHEN 'zip' THEN {zip_ok} ELSE true END)")


def field_codes_sql() -> str:
    """Codes of one field object ``p``: missing_name, unknown_class, unknown_parameter, bad_parameter."""
    known = f"coalesce(p.class IN ({_in(CLASS_PARAMETERS)}), false)"
    allowed = "CASE p.class " + " ".join(
        f"WHEN {_q(c)} THEN array({_in(('name', 'class', *ps))})" for c, ps in CLASS_PARAMETERS.items()) + " END"
    return ("array_compact(array("
            "CASE WHEN p.type_name IS NULL OR p.type_name <> 'STRING' THEN 'missing_name' END, "
            f"CASE WHEN NOT {known} THEN 'unknown_class' END, "
            f"CASE WHEN {known} AND size(array_except(p.keys, {allowed})) > 0 THEN 'unknown_parameter' END, "
            f"CASE WHEN {known} AND NOT {params_ok_sql()} THEN 'bad_parameter' END))")


def spec_codes_sql(facts: str) -> str:
    """Field codes and duplicate names of a spec, from its column of ``facts_sql``."""
    names = f"filter(transform({facts}, p -> {text('name')}), x -> x IS NOT NULL)"
    dup = f"CASE WHEN size({names}) <> size(array_distinct({names})) THEN array('duplicate_name') ELSE array() END"
    return f"array_distinct(concat(flatten(transform({facts}, p -> {field_codes_sql()})), {dup}))"
