"""Typed fields from JSON text, with strict JSON typing.

A record's fields are parsed by ``from_json`` with a declared schema. Numbers
are typed by the parser itself, which rejects a quoted number or a decimal
for an integer field. Text fields are declared as ``variant`` so that their
JSON type can be checked: a number is not a ``string``. Absent fields, JSON
nulls and wrongly typed values give null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventloom.functions.time import integer_text_to_long

_INTEGRAL = ("TINYINT", "SMALLINT", "INT", "BIGINT")

# How each declared kind is read by the parser.
_PARSED = {
    "string": T.VariantType(),
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "double": T.DoubleType(),
    "integer_text": T.StringType(),
}


def parse_record(value: Column) -> Column:
    """The record as a variant; null for text that is not valid JSON."""
    return F.try_parse_json(value)


def is_object(value: Column) -> Column:
    """True when the text is one complete JSON object.

    Arrays, scalars, truncated text, single quotes, a repeated field, and
    anything before or after the object make it false.
    """
    alone = F.from_json(F.concat(F.lit("["), value, F.lit("]")), "array<map<string,string>>", {"allowSingleQuotes": "false"})
    return F.coalesce((F.size(alone) == 1) & F.get(alone, F.lit(0)).isNotNull() & F.try_parse_json(value).isNotNull(), F.lit(False))


def declared_schema(fields) -> T.StructType:
    """The parser schema for ``(name, kind)`` pairs; dotted names become nested structs."""
    top: dict[str, object] = {}
    for name, kind in fields:
        parts = name.split(".")
        node = top
        for p in parts[:-1]:
            node = node.setdefault(p, {})
        node[parts[-1]] = _PARSED[kind]

    def build(node: dict) -> T.StructType:
        return T.StructType([
            T.StructField(k, build(v) if isinstance(v, dict) else v) for k, v in node.items()
        ])

    return build(top)


def parse_declared(value: Column, fields) -> Column:
    """``from_json`` with the declared schema (a struct; fields of invalid records are null)."""
    return F.from_json(value, declared_schema(fields))


def declared_field(parsed: Column, name: str, kind: str) -> Column:
    """Field ``name`` of a ``parse_declared`` struct, read strictly as ``kind``.

    ``string``: only a JSON string. ``int``/``bigint``: only a JSON integer
    that fits. ``double``: any JSON number (a quoted ``"NaN"`` is text, not a
    number, so NaN and infinities read as null). ``integer_text``: an integer
    that fits a bigint, bare or quoted, spaces around allowed (the event-time
    rule).
    """
    c = parsed
    for p in name.split("."):
        c = c.getField(p)
    if kind == "string":
        return F.when(F.schema_of_variant(c) == "STRING", F.try_variant_get(c, "$", "string"))
    if kind == "double":
        return F.when(~F.isnan(c) & (F.abs(c) != float("inf")), c)
    if kind == "integer_text":
        return integer_text_to_long(c)
    return c


def typed_field(parsed_variant: Column, name: str, kind: str) -> Column:
    """Field ``name`` of a record already parsed into a variant, read strictly as ``kind``."""
    value = F.variant_get(parsed_variant, "$." + name, "variant")
    jtype = F.schema_of_variant(value)
    if kind == "string":
        return F.when(jtype == "STRING", F.try_variant_get(value, "$", "string"))
    if kind in ("int", "bigint"):
        return F.when(jtype.isin(*_INTEGRAL), F.try_variant_get(value, "$", kind))
    if kind == "double":
        numeric = jtype.isin(*_INTEGRAL, "DOUBLE", "FLOAT") | jtype.startswith("DECIMAL")
        return F.when(numeric, F.try_variant_get(value, "$", "double"))
    if kind == "integer_text":
        return (
            F.when(jtype.isin(*_INTEGRAL), F.try_variant_get(value, "$", "bigint"))
            .when(jtype == "STRING", integer_text_to_long(F.try_variant_get(value, "$", "string")))
        )
    raise ValueError(f"unknown field kind {kind!r}")
