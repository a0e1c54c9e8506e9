"""Staff requests end as a serial replay of them does."""

from __future__ import annotations

import datetime as dt
import random

from lessonbook.operators.changes.staff_log import replay_staff
from tests.builders import requests, table

AS_OF = dt.datetime(2025, 6, 1)
MANAGERS = (1, 2, 3)


def _email(k):
    return f"pessoa{k}@studio.example"


def _serial(log, staff, clients, gone):
    """Outcomes and staff left; ``clients`` maps each client to its instructor."""
    staff, clients, outcomes = dict(staff), dict(clients), {}
    for seq, caller, verb, key, email in log:
        clients = {c: p for c, p in clients.items() if gone.get(c, 10**9) > seq}
        taken = any(e == email and k != key for k, (_, e) in staff.items())
        if verb == "move":
            found = key % 4 + 1 in clients
            if found:
                clients[key % 4 + 1] = key
            continue
        if verb == "register":
            taken = any(e == email for _, e in staff.values())
            outcomes[seq] = "forbidden" if staff.get(caller, " ")[0] != "gestor" else "conflict" if taken else "inserted"
            if outcomes[seq] == "inserted":
                staff[1000 + seq] = "profissional", email
        elif verb == "edit":
            outcomes[seq] = "not_found" if key not in staff else "conflict" if taken else "updated"
            if outcomes[seq] == "updated":
                staff[key] = staff[key][0], email
        else:
            outcomes[seq] = ("forbidden" if staff.get(caller, " ")[0] != "gestor" else "not_found" if key not in staff
                             else "has_patients" if key in clients.values() else "deleted")
            if outcomes[seq] == "deleted":
                del staff[key]
    return outcomes, staff


def _request(seq, caller, verb, key, email):
    if verb == "move":
        body = {"nome": "Aluna Ficta", "dias": ["seg"], "horarios": {"seg": "08:00"}, "valor": 100.0, "porcentagem": 40.0,
                "data_inicio": "2025-01-01", "tipo": "fixo", "profissional": key}
        return seq, caller, "PUT", f"/api/patients/{key % 4 + 1}", body
    body = {"nome": "Pessoa Ficta", "email": email, "role": "profissional"}
    if verb == "register":
        return seq, caller, "POST", "/api/auth/register", body
    if verb == "edit":
        return seq, caller, "PUT", f"/api/users/professionals/{key}", {c: body[c] for c in ("nome", "email")}
    return seq, caller, "DELETE", f"/api/users/professionals/{key}", None


def test_staff_requests_equal_a_serial_replay(spark):
    """All staff, clients and requests are made up at random."""
    draw = random.Random(5)
    staff = {k: ("gestor" if k in MANAGERS else "profissional", _email(k)) for k in range(1, 13)}
    clients, gone = {1: 4, 2: 5, 3: 6, 4: 7}, {3: 60}
    log = [(seq, draw.choice([*MANAGERS, 1, 8]), draw.choice(["register", "register", "edit", "edit", "delete", "move"]), draw.randint(1, 13),
            _email(draw.randint(1, 20))) for seq in range(1, 121)]
    found, outcomes = replay_staff(
        requests(spark, [_request(*r) for r in log]),
        table(spark, "users", [{"id": k, "nome": "P", "email": e, "role": r} for k, (r, e) in staff.items()]),
        table(spark, "patients", [{"id": c, "profissional_id": p} for c, p in clients.items()]),
        spark.createDataFrame(list(gone.items()), "id long, gone_at long"), AS_OF)
    wanted, left = _serial(log, staff, clients, gone)
    assert {r.seq: r.outcome for r in outcomes.collect()} == wanted
    assert {"inserted", "updated", "conflict", "deleted", "not_found", "forbidden"} <= set(wanted.values())
    assert sorted((r.role, r.email) for r in found.collect()) == sorted(left.values())
