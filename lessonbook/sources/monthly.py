"""Tables with a folder per month, of which a change rewrites only the months it touches.

Months are replaced by Spark's dynamic partition overwrite: the new files are
complete before the old ones of the same months go, and other months are not
opened. Spark replaces only months that receive rows, so each rewritten month also
gets one blank row, which readers leave out; a month may thus lose all of its rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lessonbook.sources.sinks import FILES_PER_MONTH, MONTH

BLANK = "_blank"


def read_months(spark: SparkSession, path: str, months: Collection[dt.date | None] | None = None) -> DataFrame:
    """The table at ``path``, or some months of it, with its ``month`` first."""
    rows = spark.read.parquet(path)
    if months is not None:
        known = F.col(MONTH).isin(*[m for m in months if m])
        rows = rows.where(known | F.col(MONTH).isNull() if None in months else known)
    return rows.where(~F.col(BLANK)).select(MONTH, *[c for c in rows.columns if c not in (MONTH, BLANK)])


def write_months(rows: DataFrame, path: str, months: Iterable[dt.date | None], spread_by: str | None = None) -> None:
    """Make ``rows``, which have a ``month``, the content of ``months`` at ``path``; other months stay as they are.

    ``spread_by`` names a column whose hash deals a month's rows to a fixed
    number of files; without it a month is one file.
    """
    spark = rows.sparkSession
    blank = spark.createDataFrame([(month,) for month in months], f"{MONTH} date").withColumn(BLANK, F.lit(True))
    every = rows.withColumn(BLANK, F.lit(False)).unionByName(blank, allowMissingColumns=True)
    file = F.pmod(F.xxhash64(spread_by), F.lit(FILES_PER_MONTH)) if spread_by else F.lit(0)
    # With a given number of partitions, the files of a month depend on its rows alone.
    dealt = every.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), MONTH, file)
    dealt.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(MONTH).parquet(path)
