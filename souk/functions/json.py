"""JSON text tests evaluated with Spark's variant type.

Columns such as ``specifications`` and ``lifecycle`` hold JSON as text. The
top-level kind of a value is read from its first significant character once
``try_parse_json`` has confirmed the text is valid JSON, which avoids
building a full schema for large documents.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def json_kind(c: str | Column) -> Column:
    """Top-level JSON kind of text: object, array, string, number, boolean, null or invalid.

    NULL text gives NULL.
    """
    c = _col(c)
    head = F.substring(F.regexp_replace(c, r"^\s+", ""), 1, 1)
    parsed = F.try_parse_json(c)
    return (
        F.when(c.isNull(), F.lit(None).cast("string"))
        .when(parsed.isNull(), F.lit("invalid"))
        .when(head == "{", F.lit("object"))
        .when(head == "[", F.lit("array"))
        .when(head == '"', F.lit("string"))
        .when(head.isin("t", "f"), F.lit("boolean"))
        .when(head == "n", F.lit("null"))
        .otherwise(F.lit("number"))
    )


def _path(key: str) -> str:
    escaped = key.replace("\\", "\\\\").replace("'", "\\'")
    return f"$['{escaped}']"


def _holds_string(v: Column, key: str, value: str | None) -> Column:
    """The variant object ``v`` holds ``key``; with a value, exactly that JSON string."""
    field = F.try_variant_get(v, _path(key), "variant")
    present = field.isNotNull()
    if value is None:
        return present
    is_text = F.schema_of_variant(field) == F.lit("STRING")
    return present & is_text & (F.try_variant_get(v, _path(key), "string") == F.lit(value))


def json_object_has_string(c: str | Column, key: str, value: str | None = None) -> Column:
    """Text is a JSON object holding ``key`` (and, when given, the JSON string ``value``)."""
    c = _col(c)
    v = F.try_parse_json(c)
    return F.coalesce((json_kind(c) == "object") & _holds_string(v, key, value), F.lit(False))


def json_events_have_string(c: str | Column, key: str, value: str | None = None) -> Column:
    """Text is a JSON array with an object element holding ``key``/``value``, or such an object."""
    c = _col(c)
    kind = json_kind(c)
    v = F.try_parse_json(c)
    elements = F.try_variant_get(v, "$", "array<variant>")
    in_array = F.exists(elements, lambda e: F.coalesce(_holds_string(e, key, value), F.lit(False)))
    return F.coalesce(
        F.when(kind == "array", in_array).when(kind == "object", _holds_string(v, key, value)),
        F.lit(False),
    )
