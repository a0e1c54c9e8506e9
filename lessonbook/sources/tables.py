"""Typed scans of the studio tables.

Each table is read with its declared schema, so column pruning and filter
pushdown reach the Parquet scan and a stray type in the files fails loudly
instead of being inferred.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lessonbook.sources import schemas


def table_path(location: str, name: str, fmt: str = "parquet") -> str:
    """Path of one table under a location: ``<location>/<name>.<fmt>``."""
    return f"{location.rstrip('/')}/{name}.{fmt}"


def scan_table(spark: SparkSession, location: str, name: str, fmt: str = "parquet",
               **options: str) -> DataFrame:
    """Read one studio table with its declared schema.

    ``fmt`` and ``options`` pass straight to the reader, so the same call
    reads Parquet files, JSON lines or any other source Spark knows.
    """
    schema = schemas.ALL[name]
    reader = spark.read.schema(schema).format(fmt).options(**options)
    return reader.load(table_path(location, name, fmt))


class StudioTables:
    """Lazy accessor for the tables under one location.

    ``tables.patients`` scans ``<location>/patients.parquet`` on first use and
    caches only the DataFrame (the plan), never the rows.
    """

    def __init__(self, spark: SparkSession, location: str, fmt: str = "parquet"):
        self.spark = spark
        self.location = location
        self.fmt = fmt
        self._frames: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in schemas.ALL:
            raise AttributeError(name)
        if name not in self._frames:
            self._frames[name] = scan_table(self.spark, self.location, name, self.fmt)
        return self._frames[name]

    def replace(self, **frames: DataFrame) -> "StudioTables":
        """A copy whose named tables are the given DataFrames."""
        copy = StudioTables(self.spark, self.location, self.fmt)
        copy._frames = {**self._frames, **frames}
        return copy
