"""Batches on tables kept by month: the same table as a full rewrite, and only touched months are written."""

from __future__ import annotations

import datetime as dt
import glob
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lessonbook.operators.changes.common import Change
from lessonbook.operators.changes.stored import apply_change, create_table, read_table, stored_rows
from lessonbook.plans import changes
from tests.builders import table

D = dt.date


def files(path):
    """Files and their times, by month folder."""
    found = {}
    for name in glob.glob(f"{path}/month=*/*.parquet"):
        found.setdefault(os.path.basename(os.path.dirname(name)).removeprefix("month="), set()).add(
            (os.path.basename(name), os.stat(name).st_mtime_ns))
    return found


def rows_of(df):
    columns = [F.to_json(c).alias(c) if kind.startswith("map") else F.col(c) for c, kind in df.dtypes]
    return Counter(tuple(r) for r in df.select(sorted(columns, key=str)).collect())


def test_only_months_with_changed_rows_are_written(spark, tmp_path):
    path = str(tmp_path / "attendance")
    stored = table(spark, "attendance", [
        {"id": m * 10 + k, "patient_id": k, "date": D(2025, m, 3 + k), "status": "present"} for m in range(1, 7) for k in range(4)])
    create_table(stored, path)
    before = files(path)
    # Lesson 21 moves from February to May; March loses all of its lessons; 900 is new in April of the next year.
    moved = stored.where("id = 21").withColumn("date", F.lit(D(2025, 5, 20)))
    new = stored.where("id = 11").withColumns({"id": F.lit(900).cast("long"), "date": F.lit(D(2026, 4, 1))})
    march = stored.where("date between '2025-03-01' and '2025-03-31'").select("id")
    change = Change(read_table(spark, path), moved.unionByName(new), march.union(moved.select("id")))
    wanted = rows_of(change.table())
    months = apply_change(spark, path, change)
    assert months == {D(2025, 2, 1), D(2025, 3, 1), D(2025, 5, 1), D(2026, 4, 1)}
    assert rows_of(read_table(spark, path)) == wanted and sum(wanted.values()) == 21
    after = files(path)
    assert {m for m in after if after[m] != before.get(m)} == {str(m) for m in months}
    nothing = Change(read_table(spark, path), stored.limit(0), march)
    assert apply_change(spark, path, nothing) == set() and files(path) == after


def rows_scanned(df):
    """Rows that the file scans of a collected plan gave."""
    plans, rows = [df._jdf.queryExecution().executedPlan()], 0
    while plans:
        plan = plans.pop()
        if plan.nodeName() == "AdaptiveSparkPlan":
            plans.append(plan.executedPlan())
        elif plan.nodeName().endswith("QueryStage"):
            plans.append(plan.plan())
        elif plan.nodeName().startswith("Scan parquet"):
            rows += plan.metrics().apply("numOutputRows").value()
        plans += [plan.children().apply(k) for k in range(plan.children().size())]
    return rows


def test_new_ids_are_not_looked_up_in_stored_files(spark, tmp_path):
    path = str(tmp_path / "attendance")
    stored = table(spark, "attendance", [
        {"id": m * 10 + k, "patient_id": k, "date": D(2025, m, 3 + k), "status": "present"} for m in range(1, 7) for k in range(4)])
    create_table(stored, path)
    new = stored.where("id = 11").withColumns({"id": F.lit(900).cast("long"), "date": F.lit(D(2025, 4, 1))})
    for ids, found in ((new.select("id"), []), (stored.where("id = 21").select("id"), [21]), (new.select("id").limit(0), [])):
        looked_up = stored_rows(spark, path, ids)
        assert [r.id for r in looked_up.collect()] == found
        assert rows_scanned(looked_up) < stored.count() if found else rows_scanned(looked_up) == 0
    # A row of a stored id takes its place, in whichever month that was.
    moved = stored.where("id = 21").withColumn("date", F.lit(D(2025, 5, 20)))
    for _ in range(2):
        apply_change(spark, path, Change(stored, new.unionByName(moved)))
        assert rows_of(read_table(spark, path)) == rows_of(stored.where("id <> 21").unionByName(new).unionByName(moved))


@pytest.mark.parametrize("job", ["insert_attendance", "upsert_drop_ins", "resolve_makeups", "update_evolutions", "delete_patients"])
def test_a_batch_on_a_store_gives_the_same_table(spark, sf_small, tmp_path, job):
    store = str(tmp_path / "store")
    changes.start_store(spark, sf_small, store)
    name = "evolutions" if "evolutions" in job else "attendance"
    before, stored = files(f"{store}/{name}"), rows_of(read_table(spark, f"{store}/{name}"))
    run = getattr(changes, job)
    found = rows_of(run(spark, sf_small, store=store))
    assert found == rows_of(run(spark, sf_small))
    assert found == stored or files(f"{store}/{name}") != before
