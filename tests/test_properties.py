"""Properties checked against brute-force versions or exact round trips."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from pyspark.sql import Window
from pyspark.sql import functions as F

from lessonbook.operators import documents, history
from lessonbook.operators.changes.common import largest_id
from lessonbook.operators.scope import Viewer
from lessonbook.sources.tables import StudioTables


def test_dense_ids_number_rows_in_order(spark):
    keys = [f"k{(i * 7919) % 1000:04d}" for i in range(1000)]
    df = spark.createDataFrame([(k,) for k in keys], "key string").repartition(7)
    got = sorted((r.key, r.new_id) for r in documents.dense_ids(df, "key", 100).collect())
    assert got == [(k, 101 + i) for i, k in enumerate(sorted(keys))]


def test_positions_equal_one_window_per_patient(spark, sf_mid):
    t = StudioTables(spark, sf_mid)
    ours = history.attendance_history(t.patients, t.attendance, Viewer.manager())
    plain = Window.partitionBy("patient_id").orderBy(F.col("date").desc(), F.col("id").desc())
    rows = t.attendance.join(t.patients.select(F.col("id").alias("patient_id")), "patient_id", "left_semi")
    brute = rows.select("id", F.row_number().over(plain).alias("position"))
    assert Counter((r.id, r.position) for r in ours.select("id", "position").collect()) == Counter(
        (r.id, r.position) for r in brute.collect())


def test_export_flattens_back_to_the_rows(spark, sf_small):
    t = StudioTables(spark, sf_small)
    docs = documents.patient_documents(t.patients, t.users, t.attendance, t.evolutions, Viewer.manager())
    att, evo = documents.flatten_documents(docs)
    stored = t.attendance.join(t.patients.select(F.col("id").alias("patient_id")), "patient_id", "left_semi")
    cols = ["patient_id", "id", "date", "status", "notes", "tipo", "valor", "reposto", "makeup_origin_id"]
    assert Counter(tuple(r) for r in att.select(*cols).collect()) == Counter(
        tuple(r) for r in stored.select(*cols).collect())
    notes = t.evolutions.join(t.patients.select(F.col("id").alias("patient_id")), "patient_id", "left_semi")
    assert evo.count() == notes.count()
    first = docs.where(F.size("attendance") > 1).select("attendance").first()["attendance"]
    assert [(a.date, a.id) for a in first] == sorted(((a.date, a.id) for a in first), reverse=True)


def _readable(text):
    try:
        return dt.date.fromisoformat((text or "")[:10])
    except ValueError:
        return None


def test_migration_publishes_what_its_map_counts(spark, odd_dir):
    t = StudioTables(spark, odd_dir)
    bases = {name: largest_id(getattr(t, name)) for name in ("patients", "attendance", "evolutions")}
    stores = {"old": t.legacy_documents, "recent": t.legacy_documents_recent}
    out = documents.migrate_legacy_documents(stores, t.users, t.patients, t.attendance, t.evolutions, bases)
    expected = {}
    for source, docs in stores.items():
        for doc in docs.collect():
            required = (doc.nome, doc.dias, doc.valor, doc.porcentagem, doc.base, doc.ganho, _readable(doc.data_inicio))
            if None not in required:
                days = {_readable(a.date) for a in doc.attendance or [] if a.status in ("present", "absent", "makeup")}
                notes = [e for e in doc.evolutions or [] if _readable(e.date) and e.notes is not None]
                expected[source, doc.id] = (len(days - {None}), len(notes))
    got = out["id_map"].collect()
    assert {(r.source, r.document_id): (r.attendance_count, r.evolution_count) for r in got} == expected
    new_ids = sorted(r.patient_id for r in got)
    assert new_ids == list(range(bases["patients"] + 1, bases["patients"] + len(got) + 1))
    for name, counts in (("attendance", "attendance_count"), ("evolutions", "evolution_count")):
        assert out[name].count() == getattr(t, name).count() + sum(r[counts] for r in got)
        assert out[name].select("id").distinct().count() == out[name].count()
    children = sum(len(d.attendance or []) + len(d.evolutions or []) for s in stores.values() for d in s.collect())
    moved = sum(r.attendance_count + r.evolution_count for r in got)
    documents_left = sum(s.count() for s in stores.values()) - len(got)
    assert out["quarantine"].count() == children - moved + documents_left


def test_top_k_is_read_from_leading_digits():
    assert [history.read_top_k(k) for k in (3, "3", " 7 ", "3abc", "2.9", "0", "-2", "x", None, "")] == [
        3, 3, 7, 3, 2, 5, 5, 5, 5, 5]


def test_migration_matches_instructors_by_name(spark):
    from tests.builders import table
    # Made-up staff and documents: a manager and an instructor share a name, and so do two instructors.
    users = table(spark, "users", [
        {"id": 1, "nome": "Ana Souza", "email": "a@studio.example", "role": "gestor"},
        {"id": 7, "nome": "Ana Souza", "email": "b@studio.example", "role": "profissional"},
        {"id": 8, "nome": "Rui Lima", "email": "c@studio.example", "role": "profissional"},
        {"id": 9, "nome": "Rui Lima", "email": "d@studio.example", "role": "profissional"},
    ])
    docs = table(spark, "legacy_documents", [
        {"id": "doc-1", "nome": "Cliente", "profissional": "Ana Souza", "dias": ["seg"], "valor": 10.0,
         "porcentagem": 10.0, "base": 1.0, "ganho": 9.0, "data_inicio": "2024-01-02"},
        {"id": "doc-2", "nome": "Outro", "profissional": "Rui Lima", "dias": ["ter"], "valor": 10.0,
         "porcentagem": 10.0, "base": 1.0, "ganho": 9.0, "data_inicio": "2024-01-03"},
    ])
    empty = {name: table(spark, name, []) for name in ("patients", "attendance", "evolutions")}
    out = documents.migrate_legacy_documents({"old": docs}, users, empty["patients"], empty["attendance"],
                                             empty["evolutions"], {"patients": 0, "attendance": 0, "evolutions": 0})
    got = {r.document_id: (r.patient_id, r.profissional_id) for r in out["id_map"].collect()}
    assert got == {"doc-1": (1, 7), "doc-2": (2, None)}
