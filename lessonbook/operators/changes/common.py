"""Helpers shared by the change operators."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from functools import wraps
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lessonbook.functions import body as B
from lessonbook.session import shared_root


def field(name: str) -> Column:
    return B.field(F.col("doc"), name)


def moment(as_of: dt.datetime) -> Column:
    """``as_of`` as a wall-time column, read from its text so that no process time zone shifts it."""
    return F.lit(as_of.replace(tzinfo=None).isoformat(" ")).cast("timestamp_ntz")


def instant(as_of: dt.datetime) -> Column:
    """``as_of`` as a point in time; without a zone it is UTC, whatever the process time zone."""
    aware = as_of if as_of.tzinfo else as_of.replace(tzinfo=dt.timezone.utc)
    return F.lit(aware.isoformat()).cast("timestamp")


def settle_frame(df: DataFrame) -> DataFrame:
    """Write a small decision frame to the shared checkpoint folder and continue from the copy.

    Decision frames have one row per request; joining them into several
    outputs would otherwise repeat their whole plan in each branch.
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def largest_id(table: DataFrame) -> int:
    """The largest id in a table, 0 when empty: the base for fresh ids (one aggregate row)."""
    return table.agg(F.max("id")).first()[0] or 0


def keep_extreme(df: DataFrame, keys: Sequence[str], highest: bool = True, order: str = "seq") -> DataFrame:
    """The row with the highest (or lowest) ``order`` per key.

    One aggregate picks the whole winning row (``max_by``/``min_by`` of a
    struct), so there is no join back to the input: the plan does not grow
    with each use, and the partial aggregate keeps a hot key cheap.
    """
    others = [c for c in df.columns if c not in keys]
    pick = F.max_by if highest else F.min_by
    best = df.groupBy(*keys).agg(pick(F.struct(*others), order).alias("_best"))
    return best.select(*keys, *[F.col("_best")[c].alias(c) for c in others]).select(*df.columns)


def outcomes(df: DataFrame, label: Column | str) -> DataFrame:
    lab = F.lit(label) if isinstance(label, str) else label
    return df.select("seq", lab.alias("outcome"))


def first_label(*pairs: tuple[Column, str], default: str) -> Column:
    """The label of the first true condition, else ``default``."""
    out = F.lit(default)
    for cond, label in reversed(pairs):
        out = F.when(F.coalesce(cond, F.lit(False)), F.lit(label)).otherwise(out)
    return out


class Change(NamedTuple):
    """What a batch does to a stored table: ``rows`` to store, and the ids of stored rows that go or are replaced."""

    stored: DataFrame
    rows: DataFrame
    replaced: DataFrame | None = None

    def table(self) -> DataFrame:
        """The whole table after the batch."""
        kept = self.stored
        if self.replaced is not None:
            kept = kept.join(self.replaced.select("id"), "id", "left_anti")
        return kept.select(*self.rows.columns).unionByName(self.rows)


def gives_table(operator: Callable[..., tuple]) -> Callable[..., tuple]:
    """An operator that returns the whole new table first; ``operator.change`` returns the change alone."""

    @wraps(operator)
    def whole(*args: Any, **named: Any) -> tuple:
        change, *others = operator(*args, **named)
        return change.table(), *others

    whole.change = operator
    return whole


def replace_rows(stored: DataFrame, changed: DataFrame, key: str = "id") -> DataFrame:
    """``stored`` with rows whose key appears in ``changed`` replaced by the changed rows."""
    kept = stored.join(changed.select(key), key, "left_anti")
    return kept.unionByName(changed.select(*stored.columns))


def exists_flag(df: DataFrame, key: str, flag: str) -> DataFrame:
    """One row per key value with a true ``flag`` column (for left-join existence tests)."""
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(F.lit(True).alias(flag))
