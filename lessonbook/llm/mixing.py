"""Mixing sources to target weights by proportionate fair (Pfair) scheduling.

One round has ``slots`` slots and every source owns a whole number of them,
its weight. The i-th block of a source with weight w (slots per slot) may start
at floor((i - 1) / w) and is due at ceil(i / w); each slot takes the released
block that is due first. At every slot, each source has then had its share to
within one block. All rounds are alike, so one round is planned, whatever the
size of the table.
"""

from __future__ import annotations

import heapq
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lessonbook.sources.sinks import publish


def share_slots(weights: Mapping[str | None, float], slots: int) -> dict[str | None, int]:
    """Whole slots per source, at least one each, closest to its share of the weights."""
    total = sum(weights.values())
    exact = {s: w / total * slots for s, w in weights.items()}
    given = {s: max(1, int(x)) for s, x in exact.items()}
    by_rest = sorted(exact, key=lambda s: (given[s] - exact[s], str(s)))
    spare = slots - sum(given.values())
    for source in by_rest[:max(0, spare)]:
        given[source] += 1
    while (spare := slots - sum(given.values())) < 0:
        given[max((s for s in given if given[s] > 1), key=lambda s: (given[s] - exact[s], str(s)))] -= 1
    return given


def plan_round(given: Mapping[str | None, int]) -> list[tuple[str | None, int, int, int, int]]:
    """(source, turn, release, deadline, slot) for each slot of a round, earliest deadline first."""
    slots = sum(given.values())

    def block(source: str | None, turn: int) -> tuple[int, int]:
        return (turn * slots) // given[source], -(-(turn + 1) * slots // given[source])

    waiting = [(0, k, source, 0) for k, source in enumerate(sorted(given, key=str))]
    ready: list[tuple] = []
    plan = []
    for slot in range(slots):
        while waiting and waiting[0][0] <= slot:
            release, k, source, turn = heapq.heappop(waiting)
            following = block(source, turn + 1)[1] if turn + 1 < given[source] else slots + 1
            heapq.heappush(ready, (block(source, turn)[1], following, k, source, turn, release))
        deadline, _, k, source, turn, release = heapq.heappop(ready)
        plan.append((source, turn, release, deadline, slot))
        if turn + 1 < given[source]:
            heapq.heappush(waiting, (max(slot + 1, block(source, turn + 1)[0]), k, source, turn + 1))
    return plan


PLACE = ["block", "pass", "release", "deadline", "slot"]


def mix_sources(docs: DataFrame, weights: Mapping[str | None, float] | None = None, smoothing: float = 0.9,
                slots: int = 1000, rows_per_block: int = 1000) -> DataFrame:
    """``docs`` in the mix: each row with ``block``, ``pass``, ``release``, ``deadline`` and ``slot``.

    Read in the order of ``slot``, sources appear in their target shares to
    within one block at any point. ``weights`` names the share of every source;
    without it a source counts with its number of rows to the power
    ``smoothing``. No row is left out: the mix ends when every source has been
    read once, and sources that end earlier start again, which ``pass`` counts
    from 0. Blocks hold about ``rows_per_block`` rows (fewer in small tables, so
    that every planned source fills its slots), dealt by a hash of the row. Those of
    a source with fewer rows are smaller and come more often.

    A null source is a source like any other; repeated rows stay and share a
    block; an empty table gives an empty result. Columns of ``docs`` named like
    the new ones are replaced. The driver sees only sources with a share of a
    slot or more, of which there are at most ``slots``.
    """
    spark = docs.sparkSession
    docs = docs.drop(*PLACE)
    sources = docs.groupBy("source").agg(F.count("*").alias("_rows"))
    if weights:
        named = spark.createDataFrame([(s, float(w)) for s, w in weights.items()], "_name string, _weight double")
        sources = sources.join(named, F.col("source").eqNullSafe(F.col("_name")), "left").drop("_name")
    else:
        sources = sources.withColumn("_weight", F.col("_rows") ** F.lit(smoothing))
    sources = publish(spark, sources, "mixing", "sources")
    if missing := [r["source"] for r in sources.where("not coalesce(_weight > 0, false)").limit(5).collect()]:
        raise ValueError(f"no weight above 0 for sources {missing}")
    total = sources.agg(F.sum("_weight")).first()[0] or 1.0
    planned = F.col("_weight") * slots >= total
    rows = {r["source"]: r for r in sources.where(planned).collect()}
    given = share_slots({s: r["_weight"] for s, r in rows.items()}, slots) if rows else {}
    # A round takes given[s] blocks of each planned source; all these blocks hold the same number of rows.
    size = min([rows_per_block, *(max(1, r["_rows"] // given[s]) for s, r in rows.items())])
    blocks = {s: max(1, round(r["_rows"] / size)) for s, r in rows.items()}
    turns = plan_round(given)
    slot_of = {(source, turn): slot for source, turn, _, _, slot in turns}

    own = F.greatest(F.lit(1), F.round(F.col("_rows") / size)).cast("long")
    # Blocks per slot, so that the rows read per slot have the source's share.
    rate = F.col("_weight") / total * size / F.least("_rows", F.lit(size))
    rare = sources.where(~planned).select(F.col("source").alias("_source"), own.alias("_blocks"), rate.alias("_rate"))
    # The mix ends with the slot in which the last source has been read once.
    ends = [(blocks[s] - 1) // given[s] * slots + slot_of[s, (blocks[s] - 1) % given[s]] for s in rows]
    end = max([*ends, rare.agg(F.max(F.floor((F.col("_blocks") - 1) / F.col("_rate")))).first()[0] or 0])
    read = {s: end // slots * given[s] + sum(slot_of[s, k] <= end % slots for k in range(given[s])) for s in rows}

    places: dict[str | None, list] = {s: [] for s in rows}
    for source, _, *place in sorted(turns, key=lambda t: t[1]):
        places[source].append(tuple(place))
    known = F.broadcast(spark.createDataFrame(
        [(s, places[s], blocks[s], given[s], read[s]) for s in rows],
        "_source string, _turns array<struct<release:long,deadline:long,slot:long>>, _blocks long, _given long, _read long"))
    same = F.col("source").eqNullSafe(F.col("_source"))

    def place(found: DataFrame, turns_read: Column, *times: Column) -> DataFrame:
        """Each row at every reading of its block: the k-th reading of block b is turn b + k * blocks."""
        block = F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in docs.columns]), F.col("_blocks"))
        readings = F.sequence("block", F.greatest("block", turns_read - 1), F.col("_blocks"))
        return found.withColumn("block", block).withColumn("_turn", F.explode(readings)).select(
            *[F.col(f"`{c}`") for c in docs.columns], "block", F.floor(F.col("_turn") / F.col("_blocks")).alias("pass"),
            *[time.cast("long").alias(name) for name, time in zip(PLACE[2:], times)])

    turn, first = F.col("_turns")[F.pmod("_turn", "_given").cast("int")], F.floor(F.col("_turn") / F.col("_given")) * slots
    common = place(docs.join(known, same), F.col("_read"), *[first + turn[name] for name in PLACE[2:]])
    release = F.floor(F.col("_turn") / F.col("_rate"))
    return common.unionByName(place(
        docs.join(known, same, "left_anti").join(rare, same), F.ceil((end + 1) * F.col("_rate")), release,
        F.ceil((F.col("_turn") + 1) / F.col("_rate")), release))
