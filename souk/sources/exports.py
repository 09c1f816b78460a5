"""Delivered CSV exports: whole files as text, split into records and fields on the executors.

A file's text is cut at its quotes. Every second piece lies outside quotes, and only there do commas and
line feeds separate anything. They are replaced by control characters, after which plain splits give the
records and their fields. All of it is built-in expressions, one file being one row, so files are read in
parallel and a line break inside a comment never splits its record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, IntegralType, StringType

from souk.functions.times import parse_ts
from souk.sources.tables import MODEL_TABLES, schema_of

#: Unquoted texts that stand for NULL.
NULL_TEXTS = ["", "NULL", "NA"]
#: Columns that exports never hold; they take their defaults in the model.
UNDELIVERED = ["specifications", "photo_urls", "lifecycle"]
#: Endings of text columns that hold business times.
TIME_ENDINGS = ("_at", "_date", "_timestamp")

_FIELD, _RECORD, _ESCAPE = "\x1f", "\x1e", "\x1d"


def _replaced(text: Column, pairs: list[tuple[str, str]]) -> Column:
    for old, new in pairs:
        text = F.replace(text, F.lit(old), F.lit(new))
    return text


def split_records(content: Column) -> Column:
    """The records of a CSV text, header first, as written but for the control characters that separate fields."""
    escaped = _replaced(content, [(_ESCAPE, f"{_ESCAPE}0"), (_RECORD, f"{_ESCAPE}1"), (_FIELD, f"{_ESCAPE}2")])
    outside = lambda part: _replaced(part, [(",", _FIELD), ("\n", _RECORD)])
    marked = F.array_join(F.transform(F.split(escaped, '"'), lambda part, i: F.when(i % 2 == 0, outside(part)).otherwise(part)), '"')
    ended = F.regexp_replace(F.ltrim(marked, F.lit("﻿")), f"{_RECORD}\\z", "")
    return F.split(ended, _RECORD)


def field_value(field: Column) -> Column:
    """The text that a field as written stands for. Only unquoted fields can be NULL."""
    inner = F.replace(F.substring(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
    value = F.when(field.startswith('"'), inner).when(~field.isin(NULL_TEXTS), field)
    plain = _replaced(value, [(f"{_ESCAPE}2", _FIELD), (f"{_ESCAPE}1", _RECORD), (f"{_ESCAPE}0", _ESCAPE)])
    return F.when(value.contains(_ESCAPE), plain).otherwise(value)


def csv_records(files: DataFrame) -> DataFrame:
    """(file_id, table_name, header, fields): one row for each record of the exported ``files``.

    ``files`` has file_id, table_name and content, a whole file. Repeated records stay. A file without
    content has no records.
    """
    split = files.where(F.length("content") > 0).select("file_id", "table_name", split_records(F.col("content")).alias("records"))
    rows = split.select("file_id", "table_name", F.col("records")[0].alias("header"), F.posexplode("records").alias("number", "record"))
    values = lambda record: F.transform(F.split(record, _FIELD), field_value)
    return rows.where("number > 0").select("file_id", "table_name", values("header").alias("header"), values("record").alias("fields"))


def _number(text: Column, kind: DataType) -> Column:
    """``text`` as a number of type ``kind``; NULL if it isn't one. Whole numbers may end in a zero fraction."""
    pattern = r"^[+-]?\d+(\.0*)?$" if isinstance(kind, IntegralType) else r"^[+-]?(\d+\.?\d*|\.\d+)$"
    return F.when(text.rlike(pattern), text.try_cast("decimal(38,10)").try_cast(kind))


def column_values(table: str) -> dict[str, tuple[Column, Column]]:
    """For each delivered column of ``table``, its typed value in a row of :func:`csv_records` and whether that failed."""
    found = {}
    for column in schema_of(table):
        if column.name in UNDELIVERED:
            continue
        text = F.get("fields", F.array_position("header", column.name).cast("int") - 1)
        if isinstance(column.dataType, IntegralType | DecimalType):
            value = _number(text, column.dataType)
            found[column.name] = value, text.isNotNull() & value.isNull()
        elif isinstance(column.dataType, StringType) and column.name.endswith(TIME_ENDINGS):
            found[column.name] = text, text.isNotNull() & parse_ts(text).isNull()
        else:
            found[column.name] = text, F.lit(False)
    return found


def bad_columns(table_name: str = "table_name") -> Column:
    """Sorted names of the columns whose text doesn't convert to the declared type of the record's table."""
    found = F.array().cast("array<string>")
    for table in MODEL_TABLES:
        failed = [F.when(bad, F.lit(name)) for name, (_, bad) in column_values(table).items()]
        found = F.when(F.col(table_name) == table, F.array_sort(F.array_compact(F.array(*failed)))).otherwise(found)
    return found


def delivered_rows(records: DataFrame, table: str) -> DataFrame:
    """The records of one table as rows of its declared schema; columns that exports lack are NULL.

    Business times stay text, as in the other raw tables. Numbers that don't convert are NULL.
    """
    values = {name: value for name, (value, _) in column_values(table).items()}
    return records.where(F.col("table_name") == table).select(
        *[values.get(c.name, F.lit(None)).cast(c.dataType).alias(c.name) for c in schema_of(table)]
    )
