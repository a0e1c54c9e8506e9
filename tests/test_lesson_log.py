"""Attendance requests of all kinds end as a serial replay of them does."""

from __future__ import annotations

import datetime as dt
import random

from lessonbook.operators.changes.arrival import connected
from lessonbook.operators.changes.lesson_log import replay_lessons
from tests.builders import requests, table

AS_OF = dt.datetime(2025, 6, 1)
DAYS = [dt.date(2025, 3, d) for d in range(3, 7)]
LAST_STORED = 900


def _serial(log, clients, gone, lessons):
    """Outcomes and lessons when requests are applied one by one to a plain list; ids of new lessons do not matter."""
    outcomes = {}

    def there(seq, client):
        return client in clients and seq < gone.get(client, 10**9)

    def at(seq, key):
        return next((x for x in lessons if x["id"] == key and there(seq, x["patient_id"])), None)

    def on(client, day, tipo=None):
        return [x for x in lessons if (x["patient_id"], x["date"]) == (client, day) and tipo in (None, x["tipo"])]

    def add(seq, client, day, tipo, **more):
        lessons.append({"id": 10**6 + seq * 10 + client, "patient_id": client, "date": day, "status": "present", "tipo": tipo,
                        "reposto": False, "makeup_origin_id": None, **more})

    for seq, verb, client, lesson, day, status, other in log:
        done = set()
        row = at(seq, lesson)
        if verb == "create":
            done.add("not_found" if not there(seq, client) else "conflict" if on(client, day) else "inserted")
            if done == {"inserted"}:
                add(seq, client, day, "regular", status=status)
        elif verb == "edit":
            taken = row and [x for x in on(row["patient_id"], day) if x is not row]
            done.add("conflict" if taken else "updated" if row else "not_found")
            if done == {"updated"}:
                row.update(date=day, status=status)
        elif verb == "delete":
            done.add("deleted" if row else "not_found")
            if row:
                lessons.remove(row)
                for x in lessons:
                    if x["id"] == row["makeup_origin_id"]:
                        x["reposto"] = False
                    if x["makeup_origin_id"] == row["id"]:
                        x["makeup_origin_id"] = None
        elif verb == "drop in":
            for c in {client, client % 6 + 1}:
                done.add("not_found" if not there(seq, c) else "updated" if on(c, day, "avulso") else "inserted")
                if there(seq, c) and not on(c, day, "avulso"):
                    add(seq, c, day, "avulso")
        else:
            target = at(seq, other) if other else min(on(client, day, "regular"), key=lambda x: x["id"], default=None)
            fine = row and row["status"] == "makeup" and not row["reposto"] and (target or (not other and there(seq, client)))
            done.add("settled" if fine else "rejected")
            if fine:
                row["reposto"] = True
                if target:
                    target.update(status="present", makeup_origin_id=row["id"])
                else:
                    add(seq, client, day, "regular", makeup_origin_id=row["id"])
        outcomes[seq] = ",".join(sorted(done))
    return outcomes, lessons


def _request(seq, verb, client, lesson, day, status, other):
    body = {"date": day.isoformat(), "status": status}
    if verb == "create":
        return seq, 1, "POST", f"/api/attendance/{client}/attendance", body
    if verb == "edit":
        return seq, 1, "PUT", f"/api/attendance/{client}/attendance/{lesson}", body
    if verb == "delete":
        return seq, 1, "DELETE", f"/api/attendance/{client}/attendance/{lesson}", None
    if verb == "drop in":
        return seq, 1, "POST", "/api/attendance/avulso", {"patient_ids": [client, client % 6 + 1], "date": day.isoformat(), "valor": 70}
    body = {"makeupId": lesson, "presentPatientId": client, "presentDate": day.isoformat()}
    return seq, 1, "POST", "/api/attendance/resolve-reposto", body | ({"existingAttendanceId": other} if other else {})


def _shape(rows):
    """Rows without the ids that new lessons got; a link to a stored lesson keeps its id."""
    return sorted(str((r["id"] if r["id"] <= LAST_STORED else "new", r["patient_id"], r["date"], r["status"], r["tipo"], r["reposto"],
                       r["makeup_origin_id"] and (r["makeup_origin_id"] if r["makeup_origin_id"] <= LAST_STORED else "new"))) for r in rows)


def test_mixed_requests_equal_a_serial_replay(spark):
    """All rows and requests are made up at random; many meet on few clients and days."""
    draw = random.Random(11)
    lessons = [{"id": 10 * c + k, "patient_id": c, "date": day, "status": draw.choice(["present", "makeup"]), "tipo": "regular",
                "reposto": False, "makeup_origin_id": None} for c in range(1, 7) for k, day in enumerate(DAYS[:3])]
    lessons += [{"id": LAST_STORED, "patient_id": None, "date": DAYS[0], "status": "makeup", "tipo": None, "reposto": True, "makeup_origin_id": None}]
    log = [(seq, draw.choice(["create", "edit", "edit", "delete", "drop in", "settle", "settle"]), draw.randint(1, 7),
            10 * draw.randint(1, 6) + draw.randint(0, 3), draw.choice(DAYS), draw.choice(["present", "makeup", "absent"]),
            draw.choice([None, None, 10 * draw.randint(1, 6) + draw.randint(0, 2)])) for seq in range(1, 161)]
    gone = {2: 90, 5: 40}
    change, found = replay_lessons(
        requests(spark, [_request(*r) for r in log]), table(spark, "patients", [{"id": c} for c in range(1, 7)]),
        table(spark, "attendance", lessons), spark.createDataFrame(list(gone.items()), "id long, gone_at long"), AS_OF)
    outcomes, left = _serial(log, set(range(1, 7)), gone, [dict(x) for x in lessons])
    labels = {}
    for r in found.collect():
        labels.setdefault(r.seq, set()).add(r.outcome)
    assert {seq: ",".join(sorted(parts)) for seq, parts in labels.items()} == outcomes
    assert {"updated", "conflict", "settled", "rejected", "deleted", "inserted"} <= set(outcomes.values())
    assert _shape([r.asDict() for r in change.table().collect()]) == _shape(left)


def test_an_empty_log_changes_nothing(spark):
    rows = [{"id": 1, "patient_id": 1, "date": DAYS[0], "status": "present"}]
    change, found = replay_lessons(requests(spark, []), table(spark, "patients", [{"id": 1}]), table(spark, "attendance", rows),
                                   spark.createDataFrame([], "id long, gone_at long"), AS_OF)
    assert found.isEmpty() and change.table().count() == 1


def test_chains_are_connected(spark):
    chain = [(k, k + 1) for k in range(1, 40)] + [(100, 102), (102, 101)]
    found = dict(connected(spark.createDataFrame(chain, "a long, b long")).collect())
    assert found == {**{k: 1 for k in range(1, 41)}, 100: 100, 101: 100, 102: 100}
