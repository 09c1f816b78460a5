"""Tagging rows with the names of the rules they break."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def reasons(checks: list[tuple[str, Column]]) -> Column:
    """Sorted, distinct names of the rules whose condition is true; empty when none.

    A NULL condition counts as passing.
    """
    if not checks:
        return F.array().cast("array<string>")
    tagged = [F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in checks]
    return F.array_sort(F.array_distinct(F.array_compact(F.array(*tagged))))
