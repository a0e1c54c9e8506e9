"""Writing results and tables.

A published table is written once to a new folder and read back, so the
DataFrame a job returns is the table as stored: its lineage is cut and a lost
executor re-reads files instead of recomputing the whole plan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lessonbook.session import run_folder


MONTH = "month"
# The most files one month folder gets.
FILES_PER_MONTH = 16


def write_table(df: DataFrame, path: str, fmt: str = "parquet",
                partition_by: Sequence[str] = (), mode: str = "errorifexists") -> str:
    """Write ``df`` to ``path``; ``partition_by`` lays it out in folders."""
    writer = df.write.format(fmt).mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def read_back(spark: SparkSession, df: DataFrame, path: str, fmt: str = "parquet") -> DataFrame:
    """Read a written table with the schema and column order it was written with."""
    back = spark.read.schema(df.schema).format(fmt).load(path)
    return back.select(*df.columns)


def publish(spark: SparkSession, df: DataFrame, job: str, name: str = "result",
            partition_by: Sequence[str] = (), folder: str | None = None) -> DataFrame:
    """Write ``df`` as table ``name`` of a job run and return the stored table."""
    base = folder or run_folder(spark, job)
    path = write_table(df, f"{base}/{name}", partition_by=partition_by)
    return read_back(spark, df, path)


def publish_many(spark: SparkSession, job: str, frames: dict[str, DataFrame],
                 partition_by: dict[str, Sequence[str]] | None = None) -> dict[str, DataFrame]:
    """Publish several tables of one job run into one run folder."""
    base = run_folder(spark, job)
    parts = partition_by or {}
    return {
        name: publish(spark, df, job, name, parts.get(name, ()), folder=base)
        for name, df in frames.items()
    }


def _hashable(col: str, dtype: T.DataType) -> Column:
    """A column in a hashable form: maps become key-sorted entry arrays, recursively."""
    c = F.col(col)
    if isinstance(dtype, T.MapType):
        return F.array_sort(F.map_entries(c))
    if isinstance(dtype, T.ArrayType) and isinstance(dtype.elementType, T.StructType) and any(
            isinstance(f.dataType, T.MapType) for f in dtype.elementType.fields):
        return F.to_json(c)
    return c


def _fingerprint(schema: T.StructType) -> list[Column]:
    """Row count and order-independent sum of row hashes: two equal multisets of rows agree."""
    row = F.xxhash64(*[_hashable(f.name, f.dataType) for f in schema.fields]).cast("decimal(38,0)")
    return [F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum(row), F.lit(0)).alias("hashes")]


def write_verified(spark: SparkSession, df: DataFrame, path: str, fmt: str = "parquet",
                   by_month_of: str | None = None, spread_by: str = "id") -> tuple[DataFrame, int, int]:
    """Write ``df``, read it back and check that the same rows return.

    The rows are counted and hashed by the tasks that write them, so the input
    is computed once. ``by_month_of`` names a date column whose months become
    folders; rows then meet by month and a bucket of ``spread_by``, which bounds
    the files of a month and keeps a busy month from being one task. Returns the
    stored table and the rows written and read back.
    """
    seen = Observation()
    if by_month_of:
        bucket = F.pmod(F.xxhash64(spread_by), F.lit(FILES_PER_MONTH))
        placed = df.withColumn(MONTH, F.trunc(by_month_of, "month")).repartition(MONTH, bucket)
        write_table(placed.observe(seen, *_fingerprint(df.schema)), path, fmt, partition_by=[MONTH])
        back = spark.read.schema(T.StructType([*df.schema.fields, T.StructField(MONTH, T.DateType())])).format(
            fmt).load(path).select(*df.columns)
    else:
        write_table(df.observe(seen, *_fingerprint(df.schema)), path, fmt)
        back = read_back(spark, df, path, fmt)
    wrote, found = seen.get, back.agg(*_fingerprint(df.schema)).first().asDict()
    if wrote != found:
        raise RuntimeError(f"{path}: the table read back differs from the rows written")
    return back, wrote["rows"], found["rows"]
