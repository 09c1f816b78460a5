"""Document validation with a JSON-schema subset, compiled to Column expressions.

Supported keywords: ``required``, ``bsonType`` (one name or a list, ``null``
allowing NULL), nested ``properties`` of objects, ``items`` of arrays,
``minimum`` and ``maximum``. Types are checked against the DataFrame schema
when the plan is built, values row by row, so validation is one projection
with no extra pass over the data.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_TYPE_MATCH = {
    "string": (T.StringType,),
    "int": (T.IntegerType, T.ShortType, T.ByteType),
    "long": (T.LongType, T.IntegerType, T.ShortType, T.ByteType),
    "double": (T.DoubleType, T.FloatType),
    "decimal": (T.DecimalType,),
    "number": (T.DoubleType, T.FloatType, T.DecimalType, T.LongType, T.IntegerType, T.ShortType, T.ByteType),
    "bool": (T.BooleanType,),
    "date": (T.TimestampType, T.TimestampNTZType, T.DateType),
    "object": (T.StructType,),
    "array": (T.ArrayType,),
}


def _types(spec: dict) -> list[str]:
    t = spec.get("bsonType")
    if t is None:
        return []
    return [t] if isinstance(t, str) else list(t)


def _value_checks(value: Column, dtype: T.DataType, spec: dict, path: str) -> list[tuple[str, Column]]:
    """(error name, failing condition) pairs for one value."""
    out: list[tuple[str, Column]] = []
    names = _types(spec)
    if names:
        concrete = [n for n in names if n != "null"]
        if concrete and not any(isinstance(dtype, _TYPE_MATCH[n]) for n in concrete):
            out.append((f"type:{path}", value.isNotNull()))
        if "null" not in names:
            out.append((f"null:{path}", value.isNull()))
    if "minimum" in spec:
        out.append((f"minimum:{path}", value < F.lit(spec["minimum"])))
    if "maximum" in spec:
        out.append((f"maximum:{path}", value > F.lit(spec["maximum"])))
    if isinstance(dtype, T.StructType):
        out += _object_checks(value, dtype, spec, path)
    if isinstance(dtype, T.ArrayType) and "items" in spec:
        inner = spec["items"]
        element_type = dtype.elementType

        def element_fails(e: Column) -> Column:
            conds = [c for _, c in _value_checks(e, element_type, inner, f"{path}[]")]
            return F.coalesce(F.greatest(*conds), F.lit(False)) if len(conds) > 1 else (
                F.coalesce(conds[0], F.lit(False)) if conds else F.lit(False)
            )

        out.append((f"items:{path}", F.exists(value, element_fails)))
    return out


def _object_checks(obj: Column | None, dtype: T.StructType, spec: dict, path: str) -> list[tuple[str, Column]]:
    out: list[tuple[str, Column]] = []
    fields = {f.name: f.dataType for f in dtype.fields}
    prefix = f"{path}." if path else ""
    for name in spec.get("required", []):
        if name not in fields:
            out.append((f"required:{prefix}{name}", F.lit(True)))
        else:
            child = F.col(name) if obj is None else obj.getField(name)
            out.append((f"required:{prefix}{name}", child.isNull()))
    for name, sub in spec.get("properties", {}).items():
        if name in fields:
            child = F.col(name) if obj is None else obj.getField(name)
            inner = _value_checks(child, fields[name], sub, f"{prefix}{name}")
            if obj is not None:
                inner = [(n, obj.isNotNull() & c) for n, c in inner]
            out += inner
    return out


def validation_errors(schema: T.StructType, validator: dict) -> Column:
    """Sorted names of the validator rules a document breaks; empty when valid."""
    checks = _object_checks(None, schema, validator, "")
    if not checks:
        return F.array().cast("array<string>")
    tagged = [F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in checks]
    return F.array_sort(F.array_distinct(F.array_compact(F.array(*tagged))))
