"""Uploaded profile JSON-lines files, held as one row per raw line.

Files named ``user_*`` hold user objects, files named ``business_*`` hold
business objects.  A line, trimmed of surrounding white space, is good when
it is exactly one JSON object whose required keys hold values of the right
JSON type; other keys, nested ones included, are ignored.  Bad lines go to
quarantine with the first failing check:

1. ``empty``: nothing but white space,
2. ``malformed``: not exactly one complete JSON object,
3. ``missing_key``: a required key is absent or null,
4. ``wrong_type``: a required value has another JSON type (for example a
   number written as a string, or a fraction where an integer belongs).

Lines of files with neither prefix are quarantined as ``unknown_file``.

Parsing uses Spark's variant type (``try_parse_json``), so the JSON is read
once per line on the JVM and each field's JSON type is available through
``schema_of_variant``.  That parser stops after the first value, so a
second check wraps the line in brackets and requires an array of exactly
one element.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LINE_KEY = ["line_id", "file_name", "line_no"]

# Position columns of lines read straight from files, carried through when present.
EXTRA_COLUMNS = ["block_start"]

# Variant type names of JSON values.
INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")

# Required keys of each file kind and the JSON type each must hold.
USER_FIELDS = [
    ("user_id", "id"),
    ("review_count", "integer"),
    ("average_stars", "number"),
    ("useful", "integer"),
    ("fans", "integer"),
]
BUSINESS_FIELDS = [
    ("business_id", "id"),
    ("stars", "number"),
    ("review_count", "integer"),
]

SPARK_TYPES = {"id": "string", "integer": "bigint", "number": "double"}


def _type_ok(type_name: Column, kind: str) -> Column:
    if kind == "id":
        return type_name == "STRING"
    if kind == "integer":
        return type_name.isin(*INTEGER_TYPES)
    return type_name.isin(*INTEGER_TYPES) | type_name.startswith("DECIMAL") | type_name.isin(
        "DOUBLE", "FLOAT"
    )


def _classify(lines: DataFrame, fields: list[tuple[str, str]]) -> DataFrame:
    trimmed = F.regexp_replace(F.col("line"), r"^\s+|\s+$", "")
    v = F.try_parse_json(trimmed)
    one_value = F.json_array_length(F.concat(F.lit("["), trimmed, F.lit("]"))) == 1
    is_object = F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))
    extra = [c for c in EXTRA_COLUMNS if c in lines.columns]
    parsed = lines.select(
        *extra, *LINE_KEY, "line", "received_at", trimmed.alias("trimmed"), v.alias("v"),
        (one_value & is_object).alias("is_object"),
    )
    missing = F.lit(False)
    wrong = F.lit(False)
    values = []
    for key, kind in fields:
        sub = F.variant_get(F.col("v"), f"$.{key}", "variant")
        absent = sub.isNull() | F.is_variant_null(sub)
        bad_type = ~_type_ok(F.schema_of_variant(sub), kind)
        if kind == "id":
            bad_type = bad_type | (F.variant_get(F.col("v"), f"$.{key}", "string") == "")
        missing = missing | absent
        wrong = wrong | (~absent & bad_type)
        values.append(F.try_variant_get(F.col("v"), f"$.{key}", SPARK_TYPES[kind]).alias(key))
    reason = (
        F.when(F.col("trimmed") == "", F.lit("empty"))
        .when(~F.coalesce(F.col("is_object"), F.lit(False)), F.lit("malformed"))
        .when(missing, F.lit("missing_key"))
        .when(wrong, F.lit("wrong_type"))
    )
    return parsed.select(
        *extra, *LINE_KEY, "line", "received_at", reason.alias("reason"), *values
    )


def classify_user_lines(lines: DataFrame) -> DataFrame:
    return _classify(lines.where(F.col("file_name").startswith("user_")), USER_FIELDS)


def classify_business_lines(lines: DataFrame) -> DataFrame:
    return _classify(lines.where(F.col("file_name").startswith("business_")), BUSINESS_FIELDS)


def parse_user_profile_lines(lines: DataFrame) -> DataFrame:
    """Typed user profiles of the good lines of ``user_*`` files."""
    extra = [c for c in EXTRA_COLUMNS if c in lines.columns]
    return classify_user_lines(lines).where(F.col("reason").isNull()).select(
        *LINE_KEY, "received_at", "user_id", "review_count", "average_stars", "useful", "fans",
        *extra,
    )


def parse_business_profile_lines(lines: DataFrame) -> DataFrame:
    """Typed business profiles of the good lines of ``business_*`` files."""
    extra = [c for c in EXTRA_COLUMNS if c in lines.columns]
    return classify_business_lines(lines).where(F.col("reason").isNull()).select(
        *LINE_KEY, "received_at", "business_id", "stars", "review_count", *extra
    )


def quarantine_profile_lines(lines: DataFrame) -> DataFrame:
    """Every profile line that cannot become a profile, with its reason."""
    user_bad = classify_user_lines(lines).where(F.col("reason").isNotNull())
    business_bad = classify_business_lines(lines).where(F.col("reason").isNotNull())
    unknown = lines.where(
        ~F.col("file_name").startswith("user_") & ~F.col("file_name").startswith("business_")
    ).withColumn("reason", F.lit("unknown_file"))
    cols = [*LINE_KEY, "line", "reason"]
    return user_bad.select(*cols).unionByName(business_bad.select(*cols)).unionByName(
        unknown.select(*cols)
    )
