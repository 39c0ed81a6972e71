"""Strict JSON checks built on Spark's variant parser.

Spark's JSON readers are lenient: ``from_json`` takes single quotes, and both
it and ``parse_json`` stop at the end of the first value, ignoring trailing
text. A text counts here as one strict JSON object when:

* ``try_parse_json`` accepts it (double quotes only, no raw control characters
  inside strings, valid escapes),
* its top-level value is an object, and
* nothing follows that object: wrapped as ``[text]`` it is an array of one
  element and wrapped as ``[text,0]`` an array of two. Trailing text either
  breaks the parse or changes one of the two lengths.

Repeated keys keep the last value, which needs
``spark.sql.variant.allowDuplicateKeys``; :func:`enable_duplicate_keys` sets it.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def enable_duplicate_keys(spark: SparkSession) -> None:
    """Let the variant parser accept repeated keys, keeping the last value."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def nothing_after_value(text: Column) -> Column:
    """True when the text holds one JSON value and nothing after it."""
    one = F.json_array_length(F.concat(F.lit("["), text, F.lit("]")))
    two = F.json_array_length(F.concat(F.lit("["), text, F.lit(",0]")))
    return F.coalesce((one == 1) & (two == 2), F.lit(False))


def strict_object(text: Column) -> Column:
    """The text parsed as a variant when it is exactly one strict JSON object, else NULL."""
    v = F.try_parse_json(text)
    return F.when(
        nothing_after_value(text) & F.schema_of_variant(v).startswith("OBJECT<"), v
    )


def value_type(v: Column, path: str) -> Column:
    """Variant type name of the value at a path (e.g. 'STRING', 'BIGINT', 'VOID'), NULL if absent."""
    return F.schema_of_variant(F.try_variant_get(v, path, "variant"))


def as_text(v: Column, path: str) -> Column:
    """Value at a path as text: strings decoded, JSON null as NULL, other values as JSON text."""
    return F.try_variant_get(v, path, "string")


def path_of(*keys: str) -> str:
    """JSON path for nested object keys."""
    return "$" + "".join(f"['{k}']" for k in keys)
