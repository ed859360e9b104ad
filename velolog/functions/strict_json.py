"""JSON text read by the letter: one value and nothing after it."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strict_json(text: Column) -> Column:
    """The value of a JSON text as a variant; NULL for damaged text or text after the value.

    Spark's parser stops at the end of the first value. Inside an array and
    inside an object, whatever follows that value breaks at least one of the two.
    """
    in_array = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    in_object = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}")))
    return F.when(in_array.isNotNull(), F.try_variant_get(in_object, "$.v", "variant"))


def is_object(value: Column) -> Column:
    return F.coalesce(F.schema_of_variant(value).startswith("OBJECT"), F.lit(False))


def is_text(value: Column, key: str) -> Column:
    """Whether an object holds a string under ``key``."""
    return F.coalesce(F.schema_of_variant(F.try_variant_get(value, f"$.{key}", "variant")) == "STRING", F.lit(False))
