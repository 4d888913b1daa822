"""Workarounds for Catalyst optimizations that would slow down a query plan."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def with_pushdown_barrier(expr: Column) -> Column:
    """Block predicate pushdown so that downstream filters do not recompute an expensive expression.

    Catalyst pushes a filter below a projection by inlining the projected expressions, but leaves
    it above a generator. A ``select`` can contain only one such column.
    """
    return F.explode(F.array(expr))
