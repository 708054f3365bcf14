"""JSON shape tests over Spark variants.

Bronze envelopes and HTTP bodies are parsed once into a ``VARIANT``; every
later test navigates that binary value instead of re-parsing text. A typed
``from_json`` cannot be used: it merges an absent key with a JSON null and
turns ``"15.5"`` into NULL in a double field.

``try_parse_json`` stops after the first complete value and ignores trailing
text, so :func:`parse_strict` also requires the text to be exactly one JSON
value: wrapped as ``[text,0]`` it must be an array of exactly two elements, and
it is parsed as the only field of an object, which nothing may follow.

If an object repeats a key, its last value counts. Spark calls such an object
invalid unless the session says otherwise, so whoever parses a table's column
calls :func:`accept_repeated_keys` first.
"""

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from meteolake.functions._col import as_col

# Top-level JSON value kinds reported by :func:`json_kind`.
KINDS = ("object", "array", "string", "number", "boolean", "null", "invalid")


def accept_repeated_keys(spark: SparkSession) -> None:
    """Let the last value of a repeated key count, for all plans made in this session from now on."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_strict(c) -> Column:
    """Text to VARIANT, or NULL when the text is not exactly one JSON value."""
    c = as_col(c)
    single = F.json_array_length(F.concat(F.lit("["), c, F.lit(",0]"))) == F.lit(2)
    wrapped = F.try_parse_json(F.concat(F.lit('{"v":'), c, F.lit("}")))
    return F.when(single, F.try_variant_get(wrapped, "$.v", "variant"))


def path_present(v, path: str) -> Column:
    """True when ``path`` exists in the variant; a JSON null counts as present."""
    return F.try_variant_get(as_col(v), path, "variant").isNotNull()


# Casting a variant to a struct succeeds exactly for objects; a single field
# with an improbable name makes the cast a key lookup that copies nothing.
_OBJECT_PROBE = "struct<`\u0001`:variant>"


def is_object(v, path: str = "$") -> Column:
    """True when the value at ``path`` is a JSON object."""
    return F.try_variant_get(as_col(v), path, _OBJECT_PROBE).isNotNull()


def path_text(v, path: str) -> Column:
    """The value at ``path`` as text: strings unchanged, numbers and booleans
    spelled out; NULL for an absent path or a JSON null."""
    return F.try_variant_get(as_col(v), path, "string")


def path_string(v, path: str) -> Column:
    """The value at ``path`` only when it is a JSON string, else NULL."""
    sub = F.try_variant_get(as_col(v), path, "variant")
    return F.when(F.schema_of_variant(sub) == F.lit("STRING"), F.variant_get(sub, "$", "string"))


def json_kind(v) -> Column:
    """Kind of a top-level value: object, array, string, number, boolean,
    null, or invalid when the variant is NULL (the text did not parse)."""
    v = as_col(v)
    schema = F.schema_of_variant(v)
    return (
        F.when(v.isNull(), F.lit("invalid"))
        .when(is_object(v), F.lit("object"))
        .when(F.try_variant_get(v, "$", "array<variant>").isNotNull(), F.lit("array"))
        .when(schema == F.lit("VOID"), F.lit("null"))
        .when(schema == F.lit("STRING"), F.lit("string"))
        .when(schema == F.lit("BOOLEAN"), F.lit("boolean"))
        .otherwise(F.lit("number"))
    )


def usable_body(body) -> Column:
    """A usable HTTP body: one JSON object with at least one key."""
    empty = as_col(body).rlike(r"^\s*\{\s*\}\s*$")
    return F.coalesce(is_object(parse_strict(body)) & ~empty, F.lit(False))
