"""Hand-derived answers on a small seed-shaped studio, plus edge cases it lacks.

The studio is made up for the tests: user 1 is a manager, users 2 and 3 are
instructors; both clients are on fixed plans with instructor 2, in 2025.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from lessonbook.operators import history, kpis, pricing, reports, schedule
from lessonbook.operators.scope import Viewer
from tests.builders import table

D = dt.date
MANAGER = Viewer.manager(1)


@pytest.fixture(scope="module")
def studio(spark):
    users = table(spark, "users", [
        {"id": 1, "nome": "Gestora", "email": "g@studio.example", "role": "gestor"},
        {"id": 2, "nome": "Instrutora", "email": "i@studio.example", "role": "profissional"},
        {"id": 3, "nome": "Instrutor Livre", "email": "l@studio.example", "role": "profissional"},
    ])
    patients = table(spark, "patients", [
        {"id": 1, "nome": "Cliente Um", "tipo": "fixo", "profissional_id": 2, "dias": ["seg", "qua", "sex"],
         "horarios": {"seg": "08:00", "qua": "10:00", "sex": "13:00"}, "valor": Decimal("400.00"),
         "porcentagem": Decimal("30.00"), "base": Decimal("120.00"), "ganho": Decimal("280.00"),
         "data_inicio": D(2025, 1, 1), "data_fim": D(2025, 12, 31)},
        {"id": 2, "nome": "Cliente Dois", "tipo": "fixo", "profissional_id": 2, "dias": ["ter", "qui"],
         "horarios": {"ter": "14:00", "qui": "16:00"}, "valor": Decimal("350.00"),
         "porcentagem": Decimal("25.00"), "base": Decimal("87.50"), "ganho": Decimal("262.50"),
         "data_inicio": D(2025, 2, 1)},
    ])
    attendance = table(spark, "attendance", [
        {"id": 1, "patient_id": 1, "date": D(2025, 2, 10), "status": "present", "tipo": "regular"},
        {"id": 2, "patient_id": 1, "date": D(2025, 2, 12), "status": "present", "tipo": "regular"},
        {"id": 3, "patient_id": 1, "date": D(2025, 2, 14), "status": "absent", "tipo": "regular"},
        {"id": 4, "patient_id": 2, "date": D(2025, 2, 11), "status": "present", "tipo": "regular"},
        {"id": 5, "patient_id": 2, "date": D(2025, 2, 13), "status": "present", "tipo": "regular"},
    ])
    evolutions = table(spark, "evolutions", [
        {"id": 1, "patient_id": 1, "date": dt.datetime(2025, 2, 10, 9), "eva": 3, "notes": "a", "author": "x"},
        {"id": 2, "patient_id": 1, "date": dt.datetime(2025, 2, 12, 9), "eva": 2, "notes": "b", "author": "x"},
        {"id": 3, "patient_id": 2, "date": dt.datetime(2025, 2, 11, 9), "eva": 0, "notes": "c", "author": "x"},
    ])
    return users, patients, attendance, evolutions


def _row(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0].asDict()


def test_period_and_overall_kpis(spark, studio):
    users, patients, attendance, _ = studio
    feb = _row(kpis.period_kpis(patients, attendance, "2025-02-01", "2025-02-28", MANAGER))
    assert feb == {"total_alunos": 2, "ganho_total": Decimal("542.50"), "presencas": 4, "faltas": 1,
                   "taxa_presenca": 80.0}
    jan = _row(kpis.period_kpis(patients, attendance, "2025-01-01", "2025-01-31", MANAGER))
    assert jan == {"total_alunos": 1, "ganho_total": Decimal("280.00"), "presencas": 0, "faltas": 0,
                   "taxa_presenca": 0.0}
    assert _row(kpis.overall_kpis(patients, attendance, MANAGER)) == feb
    idle = _row(kpis.overall_kpis(patients, attendance, Viewer.instructor(3)))
    assert idle == {"total_alunos": 0, "ganho_total": Decimal("0.00"), "presencas": 0, "faltas": 0,
                    "taxa_presenca": 0.0}


def test_stats_pain_and_earnings(spark, studio):
    users, patients, attendance, evolutions = studio
    stats = {r.patient_id: tuple(r)[1:] for r in kpis.attendance_stats(patients, attendance, MANAGER).collect()}
    assert stats == {1: (2, 1, 0, 3, 66.67), 2: (2, 0, 0, 2, 100.0)}
    pain = {r.patient_id: r.average_eva for r in kpis.average_pain(patients, evolutions, MANAGER).collect()}
    assert pain == {1: 2.5, 2: 0.0}
    earn = {r.id: (r.total_alunos, r.ganho_total) for r in kpis.professional_earnings(users, patients).collect()}
    assert earn == {2: (2, Decimal("542.50")), 3: (0, Decimal("0.00"))}


def test_pricing_and_schedule(spark, studio):
    _, patients, _, _ = studio
    current = {r.id: (r.base, r.ganho) for r in pricing.price_plans(patients).collect()}
    assert current == {1: (Decimal("120.00"), Decimal("102.00")), 2: (Decimal("87.50"), Decimal("74.38"))}
    legacy = {r.id: (r.base, r.ganho) for r in pricing.price_plans_legacy(patients).collect()}
    assert legacy == {1: (Decimal("120.00"), Decimal("280.00")), 2: (Decimal("87.50"), Decimal("262.50"))}
    monday = {r.patient_id: r.has_class for r in schedule.has_class_on_date(patients, "2025-02-10").collect()}
    assert monday == {1: True, 2: False}


def test_pricing_edges(spark):
    rows = table(spark, "patients", [
        {"id": 1, "tipo": "fixo", "valor": Decimal("103.00"), "porcentagem": Decimal("30.00")},
        {"id": 2, "tipo": "fixo", "valor": Decimal("100.00"), "porcentagem": Decimal("30.00"),
         "ganho_fixo": Decimal("0.00")},
        {"id": 3, "tipo": "convenio", "valor": Decimal("40.00"), "porcentagem": Decimal("10.00")},
        {"id": 4, "tipo": "experimental", "valor": Decimal("90.00"), "porcentagem": Decimal("10.00"),
         "ganho_fixo": Decimal("5.00")},
    ])
    got = {r.id: (r.valor, r.base, r.ganho, r.ganho_fixo) for r in pricing.price_plans(rows).collect()}
    assert got[1][1:3] == (Decimal("30.90"), Decimal("26.26"))
    assert got[2][2] == Decimal("0.00") and got[3][1:3] == (Decimal("0.00"), Decimal("0.00"))
    assert got[4] == (Decimal("0.00"), Decimal("0.00"), Decimal("0.00"), None)


def test_per_lesson_plan_counts_makeups_and_drop_ins(spark, studio):
    users = studio[0]
    patients = table(spark, "patients", [
        {"id": 9, "nome": "Convenio", "tipo": "convenio", "profissional_id": 2, "dias": ["seg"],
         "valor": Decimal("40.00"), "porcentagem": Decimal("0.00"), "base": Decimal("0.00"),
         "ganho": Decimal("40.00"), "data_inicio": D(2025, 1, 1)}])
    attendance = table(spark, "attendance", [
        {"id": 1, "patient_id": 9, "date": D(2025, 3, 3), "status": "absent", "tipo": "regular"},
        {"id": 2, "patient_id": 9, "date": D(2025, 3, 10), "status": "makeup", "tipo": "regular", "reposto": True},
        {"id": 3, "patient_id": 9, "date": D(2025, 3, 12), "status": "present", "tipo": "regular",
         "makeup_origin_id": 2},
        {"id": 4, "patient_id": 9, "date": D(2025, 3, 12), "status": "present", "tipo": "avulso",
         "valor": Decimal("60.00")},
    ])
    notes = table(spark, "evolutions", [])
    report = _row(reports.period_financials(patients, users, attendance, notes, "2025-03-01", "2025-03-31", MANAGER))
    assert (report["aulas_realizadas"], report["ganho_liquido_periodo"]) == (3, Decimal("120.00"))
    assert _row(reports.patient_with_professional(patients, users, MANAGER))["ganho_liquido_periodo"] == 0
    earn = {r.id: r.ganho_total for r in kpis.professional_earnings(users, patients).collect()}
    assert earn[2] == Decimal("40.00")
    assert _row(kpis.overall_kpis(patients, attendance, MANAGER))["taxa_presenca"] == 66.67
    assert _row(kpis.attendance_stats(patients, attendance, MANAGER))["attendance_rate"] == 50.0


def test_boundaries_and_pending_makeups(spark, studio):
    users, patients, _, _ = studio
    edge = table(spark, "patients", [
        {"id": 5, "nome": "Fim", "tipo": "fixo", "dias": ["seg"], "ganho": Decimal("10.00"),
         "data_inicio": D(2024, 12, 1), "data_fim": D(2025, 3, 1)},
        {"id": 6, "nome": "Inicio", "tipo": "fixo", "dias": ["seg"], "ganho": Decimal("20.00"),
         "data_inicio": D(2025, 3, 31)},
    ])
    att = table(spark, "attendance", [])
    assert _row(kpis.period_kpis(edge, att, "2025-03-01", "2025-03-31", MANAGER))["ganho_total"] == Decimal("30.00")
    makeups = table(spark, "attendance", [
        {"id": i, "patient_id": 1, "date": d, "status": "makeup", "tipo": "regular", "reposto": False}
        for i, d in ((1, D(2024, 1, 31)), (2, D(2024, 2, 29)), (3, D(2024, 3, 1)))])
    owed = [r.date for r in history.pending_makeups(patients, makeups, "2024-02-01", Viewer.instructor(2)).collect()]
    assert owed == [D(2024, 2, 29)]
    assert history.pending_makeups(patients, makeups, "2024-02-01", MANAGER).count() == 0


def test_forty_scores_summing_to_three(spark, studio):
    patients = studio[1]
    notes = table(spark, "evolutions", [
        {"id": i, "patient_id": 1, "date": dt.datetime(2025, 1, 1), "eva": 1 if i < 3 else 0, "notes": "n",
         "author": "x"} for i in range(40)] + [
        {"id": 100, "patient_id": 2, "date": dt.datetime(2025, 1, 1), "eva": None, "notes": "n", "author": "x"}])
    pain = {r.patient_id: r.average_eva for r in kpis.average_pain(patients, notes, MANAGER).collect()}
    assert pain == {1: 0.07, 2: None}


def test_instructor_scopes_partition_the_manager_view(spark, sf_small):
    from lessonbook.sources.tables import StudioTables
    t = StudioTables(spark, sf_small)
    full = {r.id for r in reports.patient_roster(t.patients, t.users, t.attendance, t.evolutions, MANAGER).collect()}
    owners = [r.profissional_id for r in t.patients.select("profissional_id").distinct().collect()]
    seen = set()
    for owner in owners:
        if owner is None:
            continue
        part = reports.patient_roster(t.patients, t.users, t.attendance, t.evolutions, Viewer.instructor(owner))
        ids = {r.id for r in part.collect()}
        assert not ids & seen
        seen |= ids
    unassigned = {r.id for r in t.patients.where("profissional_id IS NULL").collect()}
    assert seen | unassigned == full
