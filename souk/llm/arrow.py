"""Small helpers shared by the operators that run Python on Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

#: Bytes of text that an operator works on at a time; a single longer text is taken whole.
SLICE_BYTES = 6_000_000


def replaced_schema(schema: T.StructType, fields: list[T.StructField]) -> T.StructType:
    """``schema`` with ``fields`` appended; an input column of the same name gives way."""
    new = {f.name.lower() for f in fields}
    return T.StructType([f for f in schema if f.name.lower() not in new] + fields)


def slices(batch: pa.RecordBatch, column: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of a batch in order, in parts of about ``most`` bytes of text, or as many list elements, of ``column``."""
    length = pc.list_value_length if pa.types.is_list(batch.column(column).type) else pc.binary_length
    sizes = pc.fill_null(length(batch.column(column)), 0).to_pylist()
    start, held = 0, 0
    for end, size in enumerate(sizes, 1):
        held += size
        if held >= most or end == len(sizes):
            yield batch.slice(start, end - start)
            start, held = end, 0


def strings(batch: pa.RecordBatch, column: str) -> list[str]:
    """A text column, with NULL as empty text."""
    return [x or "" for x in batch.column(column).to_pylist()]


def with_arrow_columns(
    df: DataFrame,
    source: str,
    fields: list[T.StructField],
    compute: Callable[[pa.RecordBatch], list],
) -> DataFrame:
    """Append the columns that ``compute`` derives from ``source``; all other columns stay.

    ``compute`` gets some rows at a time, so that memory follows the text it works on.
    """
    schema = replaced_schema(df.schema, fields)
    kept = [f.name for f in schema][: len(schema) - len(fields)]
    types = [f.type for f in to_arrow_schema(schema)][len(kept) :]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, source):
                new = [pa.array(x, t) for x, t in zip(compute(part), types, strict=True)]
                yield pa.RecordBatch.from_arrays([part.column(k) for k in kept] + new, names=schema.names)

    return df.mapInArrow(run, schema)
