"""The next value of the same key, without one task per key.

A key's rows are split into consecutive buckets (months, or ranges of a log's
sequence numbers). Windows run inside (key, bucket); the last row of a bucket
takes its next value from a small table that holds the first row of every
bucket. A key with a large share of all rows is spread over its buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_next(rows: DataFrame, key: str, bucket: Column, order: Sequence[str], value: str, name: str) -> DataFrame:
    """Add ``name``: ``value`` of the next row of the same ``key`` by ``order``; null for the last row.

    ``bucket`` must never decrease along ``order``. Neither it nor the key may be null.
    """
    placed = rows.withColumn("_bucket", bucket).repartition(key, "_bucket")
    within = Window.partitionBy(key, "_bucket").orderBy(*order)
    led = placed.withColumn("_next", F.lead(F.struct(value)).over(within))
    firsts = placed.groupBy(key, "_bucket").agg(F.min_by(F.struct(value), F.struct(*order)).alias("_first"))
    following = firsts.select(
        key, "_bucket", F.lead("_first").over(Window.partitionBy(key).orderBy("_bucket")).alias("_following"))
    joined = led.join(following, [key, "_bucket"], "left")
    return joined.select(*rows.columns, F.coalesce("_next", "_following")[value].alias(name))
