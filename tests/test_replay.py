"""The request-log replay gives one known outcome per request and publishes consistent tables."""

from __future__ import annotations

import datetime as dt
import glob
import json
import os
import random

from pyspark.sql import functions as F

from lessonbook.plans.replay import apply_request_log
from lessonbook.sources import schemas
from lessonbook.sources.tables import StudioTables
from tests.builders import TS, table

LABELS = {"inserted", "updated", "superseded", "invalid", "not_found", "conflict", "forbidden", "deleted",
          "has_patients", "settled", "rejected", "registered", "read", "ignored"}


def test_replay_outcomes(spark, sf_small):
    t = StudioTables(spark, sf_small)
    result = apply_request_log(spark, sf_small)
    rows = result.collect()
    assert len(rows) == t.request_log.count() == len({r.seq for r in rows})
    for r in rows:
        parts = set(r.outcome.split(","))
        assert parts <= LABELS, r
        if r.method == "GET":
            assert r.outcome == "read"
    inserted = sum(1 for r in rows if r.outcome == "inserted" and r.path in ("/api/auth/register", "/api/users",
                                                                               "/api/users/professionals"))
    root = spark.sparkContext.getCheckpointDir().rstrip("/").removeprefix("file:")
    folder = max(glob.glob(f"{root}/apply_request_log/*/01_users"), key=os.path.getmtime)
    staff = spark.read.parquet(folder)
    removed = len({r.path for r in rows if r.outcome == "deleted" and r.path.startswith("/api/users/professionals/")})
    assert staff.count() == t.users.count() + inserted - removed
    assert staff.select(F.countDistinct("id")).first()[0] == staff.count()


def _serial(log, patients, lessons):
    """Outcomes and lessons left when requests are applied one after another.

    ``lessons`` maps ids to (patient, day).
    """
    patients, lessons, outcomes = set(patients), dict(lessons), {}
    for seq, verb, patient, lesson, day in log:
        if verb == "drop patient":
            outcomes[seq] = "deleted" if patient in patients else "not_found"
            patients.discard(patient)
            lessons = {k: v for k, v in lessons.items() if v[0] != patient}
        elif verb == "drop lesson":
            outcomes[seq] = "deleted" if lessons.pop(lesson, None) else "not_found"
        elif patient not in patients:
            outcomes[seq] = "not_found"
        elif (patient, day) in lessons.values():
            outcomes[seq] = "conflict"
        else:
            outcomes[seq] = "inserted"
            lessons[-seq] = (patient, day)
    return outcomes, sorted(lessons.values())


def test_requests_meet_the_state_of_their_arrival(spark, tmp_path):
    """Creations and deletions mixed at random end as a serial replay of them does (all rows made up)."""
    draw = random.Random(2)
    days = [dt.date(2025, 3, d) for d in range(3, 6)]
    lessons = {10 * p + k: (p, day) for p in range(1, 13) for k, day in enumerate(days[:2])}
    log = []
    for seq in range(1, 121):
        patient = draw.randint(1, 12)
        verb = draw.choices(["drop patient", "drop lesson", "create"], [1, 4, 6])[0]
        log.append((seq, verb, patient, 10 * patient + draw.randint(0, 1), draw.choice(days)))
    paths = {"drop patient": ("DELETE", "/api/patients/{p}"), "drop lesson": ("DELETE", "/api/attendance/{p}/attendance/{a}"),
             "create": ("POST", "/api/attendance/{p}/attendance")}
    rows = {
        "users": [{"id": 1, "nome": "Gestora", "email": "g@studio.example", "role": "gestor"}],
        "patients": [{"id": p, "nome": f"Aluno {p}"} for p in range(1, 13)],
        "attendance": [{"id": k, "patient_id": p, "date": day, "status": "present", "tipo": "regular", "reposto": False}
                       for k, (p, day) in lessons.items()],
        "request_log": [{"seq": seq, "ts": TS, "user_id": 1, "method": paths[verb][0],
                         "path": paths[verb][1].format(p=p, a=a),
                         "body": json.dumps({"date": day.isoformat(), "status": "present"}) if verb == "create" else None}
                        for seq, verb, p, a, day in log],
    }
    for name in schemas.ALL:
        table(spark, name, rows.get(name, [])).write.parquet(f"{tmp_path}/{name}.parquet")
    outcomes, left = _serial(log, range(1, 13), lessons)
    found = {r.seq: r.outcome for r in apply_request_log(spark, str(tmp_path)).collect()}
    assert found == outcomes
    root = spark.sparkContext.getCheckpointDir().rstrip("/").removeprefix("file:")
    folder = max(glob.glob(f"{root}/apply_request_log/*"), key=os.path.getmtime)
    stored = spark.read.parquet(max(glob.glob(f"{folder}/[0-9]*_attendance")))
    assert sorted((r.patient_id, r.date) for r in stored.collect()) == left
