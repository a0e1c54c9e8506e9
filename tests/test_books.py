"""Monthly close and plan history on small made-up tables."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter
from decimal import Decimal

from lessonbook.operators.plan_changes import plan_changes_monthly
from lessonbook.operators.plan_history import plan_history
from lessonbook.plans import books
from lessonbook.sources.monthly import read_months
from lessonbook.sources.requests import parse_requests
from tests.builders import table


def test_closing_again_replaces_only_that_month(spark, sf_small, tmp_path):
    folder = str(tmp_path / "books")
    names = ["statement", "unpriced_drop_ins", "owed_makeups", "unrecorded_lessons"]

    def stored():
        return {name: Counter(tuple(r) for r in read_months(spark, f"{folder}/{name}").collect()) for name in names}

    books.close_month(spark, sf_small, dt.date(2025, 1, 1), folder)
    books.close_month(spark, sf_small, dt.date(2025, 2, 1), folder)
    once = stored()
    statement = books.close_month(spark, sf_small, dt.date(2025, 2, 1), folder)
    assert stored() == once
    assert {row[0] for row in once["statement"]} == {dt.date(2025, 1, 1), dt.date(2025, 2, 1)}
    listed = sum(n for row, n in once["unrecorded_lessons"].items() if row[0] == dt.date(2025, 2, 1))
    assert sum(r.unrecorded for r in statement.collect()) == listed


def test_plan_history_follows_valid_updates_until_the_deletion(spark):
    def at(hour):
        return dt.datetime(2025, 3, 1, hour, tzinfo=dt.timezone.utc)

    def put(seq, patient, fee):
        body = {"nome": "Ana Maria", "profissional": 4, "dias": ["seg"], "tipo": "fixo", "valor": fee,
                "porcentagem": 50, "data_inicio": "2025-01-01"}
        return {"seq": seq, "ts": at(seq % 100), "user_id": 1, "method": "PUT", "path": f"/api/patients/{patient}",
                "body": json.dumps(body)}

    def delete(seq, patient):
        return {"seq": seq, "ts": at(seq % 100), "user_id": 1, "method": "DELETE", "path": f"/api/patients/{patient}"}

    far = 2_000_000
    log = table(spark, "request_log", [
        put(1, 1, 100), put(2, 1, -5), put(3, 9, 100), put(far + 4, 1, 200), delete(far + 5, 1), put(far + 6, 1, 300),
        delete(far + 7, 1), delete(8, 2),
    ])
    stored = table(spark, "patients", [{"id": i, "tipo": "fixo", "valor": Decimal("10.00")} for i in (1, 2, 3)])
    got = {(r.patient_id, r.version): (r.valid_from and r.valid_from.hour, r.valid_to and r.valid_to.hour,
                                       float(r.valor), r.base and float(r.base))
           for r in plan_history(parse_requests(log), stored).collect()}
    assert got == {
        (1, 1): (None, 1, 10.0, None), (1, 2): (1, 4, 100.0, 50.0), (1, 3): (4, 5, 200.0, 100.0),
        (2, 1): (None, 8, 10.0, None), (3, 1): (None, None, 10.0, None),
    }


def test_plan_changes_count_by_kind_month_and_instructor(spark):
    def at(month):
        return dt.datetime(2026, month, 2, tzinfo=dt.timezone.utc)

    # Made-up plans: client, version, start, type, instructor, price, earning.
    rows = [(1, 1, None, None, 4, 100, 40), (1, 2, at(1), "fixo", 4, 120, 50), (1, 3, at(1), "fixo", 4, 110, 45),
            (1, 4, at(2), "convenio", 5, 30, 20), (1, 5, at(2), "convenio", 5, 30, 25), (1, 6, at(2), "convenio", 5, 30, 25),
            (2, 1, None, "", 4, 100, 40), (2, 2, at(1), "mensal", 4, 200, 70), (3, 1, None, "fixo", 4, 1, 1)]
    history = spark.createDataFrame([(*r[:5], Decimal(r[5]), Decimal(r[6])) for r in rows],
                                    "patient_id long, version int, valid_from timestamp, tipo string, profissional_id long, "
                                    "valor decimal(10,2), ganho decimal(10,2)")
    found = {(r.month.month, r.profissional_id): tuple(r)[2:] for r in plan_changes_monthly(history).collect()}
    assert found == {(1, 4): (3, 1, 1, 1, Decimal(35), Decimal(0)), (2, 5): (3, 1, 0, 0, Decimal(0), Decimal(5))}
