"""Columns of vectors: which rows can be compared."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def comparable(vector: str, dimensions: int) -> Column:
    """True where the vector has ``dimensions`` finite components that are not all zero; never null."""
    x = F.col(vector).cast("array<double>")
    bad = F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    good = (F.size(x) == dimensions) & ~bad & F.exists(x, lambda v: v != 0)
    return F.coalesce(good, F.lit(False))
