"""Check-in jobs over the attempt log: challenges, credentials, outcomes and presences."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lessonbook.operators import checkin
from lessonbook.plans import defaults as d
from lessonbook.session import run_folder
from lessonbook.sources.sinks import publish
from lessonbook.sources.tables import StudioTables


def prepared_attempts(spark: SparkSession, location: str, job: str) -> tuple[StudioTables, DataFrame, DataFrame]:
    """The tables, the distinct attempts and the challenge each consumed.

    Both are stored once, so the raw log is scanned a single time however many
    branches of a job read them.
    """
    t = StudioTables(spark, location)
    folder = run_folder(spark, job)
    attempts = publish(spark, checkin.distinct_attempts(t.checkin_attempts), job, "attempts", folder=folder)
    matched = publish(spark, checkin.match_challenges(attempts, t.webauthn_challenges), job, "matched", folder=folder)
    return t, attempts, matched


def match_challenges(spark: SparkSession, location: str) -> DataFrame:
    """Which challenge each attempt consumed, and whether it was ok."""
    return prepared_attempts(spark, location, "match_challenges")[2]


def credential_usage(spark: SparkSession, location: str) -> DataFrame:
    """The credential table with counters and last use refreshed, written as a table."""
    t, attempts, matched = prepared_attempts(spark, location, "credential_usage")
    uses = checkin.credential_uses(attempts, matched, t.biometric_credentials)
    refreshed = checkin.credential_usage(uses, t.biometric_credentials)
    return publish(spark, refreshed, "credential_usage")


def counter_regressions(spark: SparkSession, location: str) -> DataFrame:
    """Verified uses whose signature counter did not increase."""
    t, attempts, matched = prepared_attempts(spark, location, "counter_regressions")
    uses = checkin.credential_uses(attempts, matched, t.biometric_credentials)
    return checkin.counter_regressions(uses, t.biometric_credentials)


def _record(spark: SparkSession, job: str, t: StudioTables, outcomes: DataFrame) -> DataFrame:
    """Publish the outcomes once, then derive the presences to append and the refreshed
    credentials from the published outcomes, so the classification runs a single time."""
    folder = run_folder(spark, job)
    stored = publish(spark, outcomes, job, "outcome_details", folder=folder)
    top = t.attendance.agg(F.max("id")).first()[0] or 0
    appended = checkin.presences(stored.where(F.col("outcome") == "recorded"), F.lit(top), {
        checkin.KIOSK: checkin.KIOSK_NOTE, checkin.IDENTIFIED: checkin.IDENTIFIED_NOTE})
    publish(spark, appended, job, "attendance_appended", folder=folder)
    uses = stored.where(~F.col("outcome").isin(*checkin.NOT_A_USE))
    publish(spark, checkin.credential_usage(uses, t.biometric_credentials), job, "credentials", folder=folder)
    return stored.select("seq", "patient_id", "day", "outcome")


def checkin_kiosk(spark: SparkSession, location: str) -> DataFrame:
    """Kiosk check-in outcomes; recorded ones are appended as presences."""
    t, attempts, matched = prepared_attempts(spark, location, "checkin_kiosk")
    outcomes = checkin.classify_kiosk(attempts, matched, t.biometric_credentials, t.patients, t.attendance)
    return _record(spark, "checkin_kiosk", t, outcomes)


def checkin_identified(spark: SparkSession, location: str) -> DataFrame:
    """Identified check-in outcomes; recorded ones are appended as presences."""
    t, attempts, matched = prepared_attempts(spark, location, "checkin_identified")
    outcomes = checkin.classify_identified(attempts, matched, t.biometric_credentials, t.attendance)
    return _record(spark, "checkin_identified", t, outcomes)


def purge_expired_challenges(spark: SparkSession, location: str,
                             as_of: dt.datetime = d.CHALLENGE_PURGE_AS_OF) -> DataFrame:
    """Retention: the challenge table without expired tokens, written as a table."""
    kept = checkin.live_challenges(StudioTables(spark, location).webauthn_challenges, as_of)
    return publish(spark, kept, "purge_expired_challenges")
