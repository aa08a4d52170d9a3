"""Field specs: flattening, validation, output schemas and current versions.

A field spec is a JSON array with one object per output field: ``name``,
``class`` and the class's parameters.  A parameter may be a nested sampler
object (the ``precision`` of a random walk).  Validation runs as one Spark
plan over every spec version, so launches can be checked before any record
is made.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.geo import points_within
from .spec_checks import facts_sql, near_part_sql, num, params_ok_sql, spec_codes_sql, text

SPARK_TYPES = {"foreign-key": "bigint", "string": "string", "current-time": "string",
               "sin": "double", "random-walk": "double", "gamma": "double"}


def location_fields(fields: Column) -> Column:
    """Trimmed names of a comma-separated ``fields`` text, in the given order."""
    return F.transform(F.split(fields, ","), lambda s: F.trim(s))


def parse_specs(specs: DataFrame) -> DataFrame:
    """Specs with ``v`` (the parsed VARIANT) and ``top_error`` (null_spec, not_json, not_array)."""
    v = F.try_parse_json("spec_json")
    closed = F.col("spec_json").rlike(r"\]\s*$")
    s = specs.select("spec_id", "spec_name", "spec_json", "updated_ts", v.alias("v"))
    elements = F.try_variant_get("v", "$", "array<variant>")
    all_objects = F.forall(elements, lambda e: F.startswith(F.schema_of_variant(e), F.lit("OBJECT")))
    top = (F.when(F.col("spec_json").isNull(), F.lit("null_spec"))
           .when(F.col("v").isNull(), F.lit("not_json"))
           .when(~closed | elements.isNull() | ~all_objects, F.lit("not_array")))
    return s.withColumn("top_error", top)


def spec_fields_raw(specs: DataFrame) -> DataFrame:
    """One row per field object of every spec that is an array of objects.

    Columns: spec_id, position (1-based), p (see ``facts_sql``), name, class, keys, and the parameters of a location field.
    """
    found = parse_specs(specs).where(F.col("top_error").isNull())
    ex = found.select("spec_id", F.posexplode(F.expr(facts_sql("try_variant_get(v, '$', 'array<variant>')"))).alias("pos", "p"))
    return ex.select(
        "spec_id", (F.col("pos") + 1).cast("int").alias("position"), "p", F.col("p.value_name").alias("name"), "p.class", "p.keys",
        F.expr(text("near")).alias("near"), F.expr(near_part_sql(1)).alias("near_lat"), F.expr(near_part_sql(2)).alias("near_lon"),
        F.expr(num("milesFrom")).alias("miles"), F.col("p.value_fields").alias("fields"))


def spec_fields(specs: DataFrame) -> DataFrame:
    """Field name, class and sorted parameter names per (spec_id, position)."""
    raw = spec_fields_raw(specs)
    params = F.array_sort(F.filter("keys", lambda k: ~k.isin("name", "class")))
    return raw.select("spec_id", "position", F.col("name").alias("field_name"), "class",
                      params.alias("parameters"))


def zip_circles(fields: DataFrame) -> DataFrame:
    """Zip-class fields with a readable near point and numeric radius."""
    return (fields.where(F.col("class") == "zip").select("spec_id", "position", "near", "near_lat", "near_lon", "miles")
            .where(F.col("near_lat").isNotNull() & F.col("near_lon").isNotNull() & F.col("miles").isNotNull()))


def zip_candidates(circles: DataFrame, places: DataFrame) -> DataFrame:
    """Places within each circle: the circle columns plus place_id, zip, distance_miles."""
    pts = places.select("place_id", "zip", "latitude", "longitude")
    return points_within(pts, circles, broadcast_circles=True)


def validate_specs(specs: DataFrame, places: DataFrame) -> DataFrame:
    """``spec_id, spec_name, valid, errors`` for every spec version.

    Codes: null_spec, not_json, not_array, missing_name, duplicate_name,
    unknown_class, unknown_parameter, bad_parameter, no_place_in_range.
    Field codes are computed on each spec row with array functions; zip
    fields with valid parameters are then checked for places in range.
    """
    parsed = parse_specs(specs).withColumn("_facts", F.when(F.col("top_error").isNull(), F.expr(facts_sql("try_variant_get(v, '$', 'array<variant>')"))))
    coded = parsed.withColumn("_codes", F.expr(spec_codes_sql("_facts")))
    zips = (parsed.select("spec_id", F.posexplode("_facts").alias("position", "p")).where(F.expr("p.class = 'zip'"))
            .where(F.expr(params_ok_sql())))
    circles = zips.select("spec_id", "position", F.expr(near_part_sql(1)).alias("near_lat"),
                          F.expr(near_part_sql(2)).alias("near_lon"), F.expr(num("milesFrom")).alias("miles"))
    hits = zip_candidates(circles, places).select("spec_id", "position").distinct()
    empty = (circles.join(hits, ["spec_id", "position"], "left_anti").select("spec_id").distinct()
             .withColumn("_empty", F.lit(True)))
    out = coded.join(F.broadcast(empty), "spec_id", "left")
    no_place = F.when(F.col("_empty"), F.array(F.lit("no_place_in_range"))).otherwise(F.array().cast("array<string>"))
    codes = F.array_sort(F.array_distinct(F.concat(F.coalesce("_codes", F.array().cast("array<string>")), no_place)))
    errors = F.when(F.col("top_error").isNotNull(), F.array(F.col("top_error"))).otherwise(codes)
    return out.select("spec_id", "spec_name", (F.size(errors) == 0).alias("valid"), errors.alias("errors"))


def spec_output_schema(specs: DataFrame, places: DataFrame) -> DataFrame:
    """Spark type per field of every valid spec, in spec order."""
    valid = validate_specs(specs, places).where("valid").select("spec_id")
    fields = spec_fields_raw(specs).join(valid, "spec_id", "left_semi")
    loc = location_fields(F.col("fields"))
    struct_type = F.concat(F.lit("struct<"), F.array_join(F.transform(loc, lambda s: F.concat(s, F.lit(":string"))), ","),
                           F.lit(">"))
    types = F.create_map(*[x for c, t in SPARK_TYPES.items() for x in (F.lit(c), F.lit(t))])
    t = F.when(F.col("class") == "zip", struct_type).otherwise(types[F.col("class")])
    return fields.select("spec_id", "position", F.col("name").alias("field_name"), t.alias("spark_type"))


def current_versions(specs: DataFrame, places: DataFrame) -> DataFrame:
    """Per spec name: the version a launch uses (latest updated_ts, ties to the
    larger spec_id), its time, the number of versions and its validity."""
    latest = (specs.groupBy("spec_name")
              .agg(F.max(F.struct("updated_ts", "spec_id")).alias("_m"), F.count(F.lit(1)).alias("versions"))
              .select("spec_name", F.col("_m.spec_id").alias("spec_id"), F.col("_m.updated_ts").alias("updated_ts"),
                      "versions"))
    valid = validate_specs(specs, places).select("spec_id", "valid")
    return latest.join(valid, "spec_id", "left").select("spec_name", "spec_id", "updated_ts", "versions", "valid")


def places_within_radius(specs: DataFrame, places: DataFrame) -> DataFrame:
    """Places each current valid spec's zip fields can draw from, with distances."""
    current = current_versions(specs, places).where("valid").select("spec_id")
    fields = spec_fields_raw(specs).join(current, "spec_id", "left_semi")
    return (zip_candidates(zip_circles(fields), places)
            .select("spec_id", "place_id", "zip", "distance_miles"))


def zip_field_coverage(specs: DataFrame, places: DataFrame) -> DataFrame:
    """Candidates and distinct zips per zip field of every array spec, zeros included."""
    circles = zip_circles(spec_fields_raw(specs))
    counts = (zip_candidates(circles, places).groupBy("spec_id", "position")
              .agg(F.count(F.lit(1)).alias("candidates"), F.count_distinct("zip").alias("distinct_zips")))
    return (circles.join(counts, ["spec_id", "position"], "left")
            .select("spec_id", "position", "near", F.col("miles").alias("miles_from"),
                    F.coalesce("candidates", F.lit(0)).cast("bigint").alias("candidates"),
                    F.coalesce("distinct_zips", F.lit(0)).cast("bigint").alias("distinct_zips")))
