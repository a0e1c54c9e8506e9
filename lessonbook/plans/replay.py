"""Replay the whole request log against every stored table.

Attendance requests of all kinds are applied together, strictly in the order of
their arrival, and so are staff requests. Other changes are applied one kind at a
time, each kind in arrival (seq) order within the pass, in an order that respects
references: patients, their notes and credentials, and patient deletions (with
their cascade) last. Each pass publishes the tables it changed and the
next pass reads them back, so lineage never grows beyond one pass and a lost
executor recomputes at most one pass. Deletions come last, and every request is
compared with the seq at which its patient or record is deleted: it finds only
what is there when it arrives. Of several edits of one patient or note the last counts.

The result has one outcome per request; reads are labelled ``read`` and
routes that change nothing ``ignored``. A drop-in request lists the distinct
outcomes of its patients.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lessonbook.operators.changes import credentials, evolutions, lesson_log, lifetimes, patients, staff_log
from lessonbook.plans import defaults as d
from lessonbook.session import run_folder
from lessonbook.sources.requests import parse_requests
from lessonbook.sources.sinks import publish
from lessonbook.sources.tables import StudioTables


def apply_request_log(spark: SparkSession, location: str, as_of: dt.datetime = d.AS_OF) -> DataFrame:
    """Apply every change in the log; publish every new table and the outcomes; return the outcomes."""
    t = StudioTables(spark, location)
    folder = run_folder(spark, "apply_request_log")
    # Route matching and JSON parsing run once; every pass reads the parsed log back.
    log = publish(spark, parse_requests(t.request_log), "apply_request_log", "parsed_requests", folder=folder)
    tables = {name: getattr(t, name) for name in
              ("users", "patients", "attendance", "evolutions", "biometric_credentials", "webauthn_challenges")}

    def ends(name: str, frame: DataFrame) -> DataFrame:
        return publish(spark, frame, "apply_request_log", f"{name}_ends", folder=folder)

    gone = ends("patients", lifetimes.patient_ends(log, t.patients))
    gone_notes = ends("evolutions", lifetimes.record_ends(log, "evolution", t.evolutions, gone))
    log = publish(spark, lifetimes.on_arrival(log, gone, {"evolution": gone_notes}),
                  "apply_request_log", "requests_on_arrival", folder=folder)
    results: list[DataFrame] = []
    step = 0

    def keep(name: str, table: DataFrame, outcome: DataFrame | None) -> None:
        nonlocal step
        step += 1
        tables[name] = publish(spark, table, "apply_request_log", f"{step:02d}_{name}", folder=folder)
        if outcome is not None:
            results.append(publish(spark, outcome.select("seq", "outcome"), "apply_request_log",
                                   f"{step:02d}_{name}_outcomes", folder=folder))

    keep("users", *staff_log.replay_staff(log, t.users, t.patients, gone, as_of))
    keep("patients", *patients.insert_patients(log, tables["patients"], as_of))
    keep("patients", *patients.update_patients(log, tables["patients"], as_of))
    lessons, per_client = lesson_log.replay_lessons(log, tables["patients"], tables["attendance"], gone, as_of)
    keep("attendance", lessons.table(), per_client.groupBy("seq").agg(
        F.array_join(F.array_sort(F.collect_set("outcome")), ",").alias("outcome")))
    keep("evolutions", *evolutions.insert_evolutions(log, tables["patients"], tables["users"],
                                                     tables["evolutions"], as_of))
    keep("evolutions", *evolutions.update_evolutions(log, tables["evolutions"], as_of))
    keep("evolutions", *evolutions.delete_evolutions(log, tables["evolutions"]))
    keep("biometric_credentials", *credentials.apply_credential_changes(
        log, tables["patients"], tables["biometric_credentials"], as_of))
    cascade, deletions = patients.delete_patients(log, tables["patients"], tables["attendance"], tables["evolutions"],
                                                  tables["biometric_credentials"])
    for name in ("patients", "attendance", "evolutions", "biometric_credentials"):
        keep(name, cascade[name].table(), None)
    results.append(publish(spark, deletions, "apply_request_log", "patient_delete_outcomes",
                           folder=folder))

    changed = reduce(DataFrame.unionByName, results)
    every = log.select("seq", "method", "path", "route")
    labelled = every.join(changed, "seq", "left").select(
        "seq", "method", "path",
        F.coalesce(
            F.col("outcome"),
            F.when(F.col("method") == "GET", F.lit("read")).otherwise(F.lit("ignored")),
        ).alias("outcome"))
    return publish(spark, labelled, "apply_request_log", "outcomes", folder=folder)
