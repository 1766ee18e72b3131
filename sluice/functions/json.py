"""Strict reading of JSON text, as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def json_value(text: Column) -> Column:
    """The variant that ``text`` holds if it is one JSON value and nothing else but white space, or null.

    Spark's JSON functions ignore whatever follows the first value. Here the
    text is read as the only item of an array and as the first of two. Text that
    closes the array itself gives the same items both times and is refused, as
    are objects that hold a key twice.
    """
    alone = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    followed = F.try_parse_json(F.concat(F.lit("["), text, F.lit(",0]")))
    second = lambda items: F.try_variant_get(items, "$[1]", "variant")
    return F.when(second(alone).isNull() & second(followed).isNotNull(), F.try_variant_get(alone, "$[0]", "variant"))


def text_field(value: Column, name: str) -> Column:
    """A field of a JSON object, or null if it is missing or no string."""
    found = F.try_variant_get(value, f"$.{name}", "variant")
    return F.when(F.schema_of_variant(found) == "STRING", F.try_variant_get(value, f"$.{name}", "string"))
