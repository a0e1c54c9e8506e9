"""What a Python task holds at once: rows sent in small batches, large groups dealt to tasks and read group by group."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Bytes of rows that Python tasks are sent at once.
BATCH = 2 << 20


def send_small_batches(spark: SparkSession) -> None:
    """From now on Python tasks of this session get ``BATCH`` bytes of rows at once, or one longer row.

    By default Spark sends up to 10,000 rows and 64 MB. Of whole texts that is
    tens of megabytes, which an executor holds several times over for every
    task, and its Python workers keep much of that memory afterwards.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", f"{BATCH}b")


def whole_groups(frames: Iterator[pd.DataFrame], keys: list[str], rows: int = 50_000) -> Iterator[pd.DataFrame]:
    """Frames of about ``rows`` rows from a sorted partition that never cut a group in two.

    Given frames may be larger; only a group of more rows makes a returned frame much larger.
    """
    held: list[pd.DataFrame] = []
    for frame in (whole.iloc[k:k + rows] for whole in frames for k in range(0, len(whole), rows)):
        held.append(frame)
        if sum(map(len, held)) < rows:
            continue
        before = frame[keys] if len(held) == 1 else pd.concat([held[-2][keys].iloc[-1:], frame[keys]])
        columns = [before[k].to_numpy() for k in keys]
        starts = sum(c[1:] != c[:-1] for c in columns).nonzero()[0] + (len(held) == 1)
        if starts.size:
            yield pd.concat([*held[:-1], frame.iloc[:starts[-1]]], ignore_index=True)
            held = [frame.iloc[starts[-1]:]]
    if held:
        yield pd.concat(held, ignore_index=True)


def deal_groups(rows: DataFrame, keys: list[str], item: str, size: int, everywhere: Column | None = None) -> DataFrame:
    """``rows`` sorted for ``whole_groups``, with groups of over ``size`` rows dealt into parts.

    ``part`` numbers the parts of a group. A row belongs to one part
    (``inside``), by a hash of ``item``; rows for which ``everywhere`` holds, all
    by default, are sent to the other parts as well, to be compared there.
    """
    large = rows.groupBy(*keys).count().where(F.col("count") > size).select(
        *keys, F.ceil(F.col("count") / size).cast("int").alias("_parts"))
    parts = F.coalesce("_parts", F.lit(1))
    own, every = F.pmod(F.xxhash64(item), parts).cast("int"), F.sequence(F.lit(0), parts - 1)
    dealt = rows.join(large, keys, "left").withColumn("_own", own).withColumn(
        "part", F.explode(every if everywhere is None else F.when(everywhere, every).otherwise(F.array("_own"))))
    return (dealt.withColumn("inside", F.col("_own") == F.col("part")).drop("_own", "_parts")
            .repartition(*keys, "part").sortWithinPartitions(*keys, "part"))
