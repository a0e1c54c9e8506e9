"""Text and JSON renderings of nested columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def sorted_map_json(m: Column) -> Column:
    """A map as JSON text with its keys sorted; arrays keep their order; null stays null."""
    return F.when(m.isNull(), F.lit(None).cast("string")).otherwise(
        F.to_json(F.map_from_entries(F.array_sort(F.map_entries(m))))
    )


def plan_type(tipo: Column) -> Column:
    """The plan type as read: null or '' count as ``fixo``; other values stay as stored."""
    return F.when(tipo.isNull() | (tipo == ""), F.lit("fixo")).otherwise(tipo)
