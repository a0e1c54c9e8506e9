"""Every runnable job by name; each takes ``(spark, location)`` and returns a DataFrame."""

from __future__ import annotations

from lessonbook.plans import books, changes, checkins, histories, replay, reports, requests, storage, streams, trends

JOBS = {
    "period_financials": reports.period_financials,
    "patient_roster": reports.patient_roster,
    "patient_with_professional": reports.patient_with_professional,
    "overall_kpis": reports.overall_kpis,
    "period_kpis": reports.period_kpis,
    "monthly_kpis": reports.monthly_kpis,
    "instructor_monthly_earnings": reports.instructor_monthly_earnings,
    "attendance_stats": reports.attendance_stats,
    "average_pain": reports.average_pain,
    "pain_trend_monthly": reports.pain_trend_monthly,
    "professional_caseload": reports.professional_caseload,
    "professional_earnings": reports.professional_earnings,
    "users_with_patients": reports.users_with_patients,
    "price_plans": reports.price_plans,
    "price_plans_legacy": reports.price_plans_legacy,
    "attendance_history": histories.attendance_history,
    "evolution_history": histories.evolution_history,
    "latest_evolutions": histories.latest_evolutions,
    "attendance_on_date": histories.attendance_on_date,
    "drop_ins_in_period": histories.drop_ins_in_period,
    "pending_makeups": histories.pending_makeups,
    "makeup_backlog": histories.makeup_backlog,
    "makeup_ledger": histories.makeup_ledger,
    "has_class_on_date": histories.has_class_on_date,
    "scheduled_without_record": histories.scheduled_without_record,
    "weekly_timetable": histories.weekly_timetable,
    "user_directory": histories.user_directory,
    "patient_credentials": histories.patient_credentials,
    "validate_patient_requests": requests.validate_patient_requests,
    "validate_attendance_requests": requests.validate_attendance_requests,
    "validate_evolution_requests": requests.validate_evolution_requests,
    "validate_user_requests": requests.validate_user_requests,
    "ingest_patient_requests": requests.ingest_patient_requests,
    "lookup_requested_patients": requests.lookup_requested_patients,
    "access_decisions": requests.access_decisions,
    "attendance_conflicts": requests.attendance_conflicts,
    "email_conflicts": requests.email_conflicts,
    "constraint_violations": requests.constraint_violations,
    "match_challenges": checkins.match_challenges,
    "credential_usage": checkins.credential_usage,
    "counter_regressions": checkins.counter_regressions,
    "checkin_kiosk": checkins.checkin_kiosk,
    "checkin_identified": checkins.checkin_identified,
    "purge_expired_challenges": checkins.purge_expired_challenges,
    "insert_patients": changes.insert_patients,
    "update_patients": changes.update_patients,
    "delete_patients": changes.delete_patients,
    "insert_attendance": changes.insert_attendance,
    "update_attendance": changes.update_attendance,
    "delete_attendance": changes.delete_attendance,
    "upsert_drop_ins": changes.upsert_drop_ins,
    "resolve_makeups": changes.resolve_makeups,
    "insert_evolutions": changes.insert_evolutions,
    "update_evolutions": changes.update_evolutions,
    "patch_evolutions_legacy": changes.patch_evolutions_legacy,
    "delete_evolutions": changes.delete_evolutions,
    "insert_users": changes.insert_users,
    "update_users": changes.update_users,
    "delete_users": changes.delete_users,
    "apply_credential_changes": changes.apply_credential_changes,
    "load_studio_tables": storage.load_studio_tables,
    "upgrade_attendance": storage.upgrade_attendance,
    "export_patient_documents": storage.export_patient_documents,
    "flatten_legacy_documents": storage.flatten_legacy_documents,
    "migrate_legacy_documents": storage.migrate_legacy_documents,
    "checkin_stream": streams.checkin_stream,
    "daily_checkin_counts": streams.daily_checkin_counts,
    "apply_request_log": replay.apply_request_log,
    "enrolment_churn_monthly": trends.enrolment_churn_monthly,
    "makeup_settlement_rate": trends.makeup_settlement_rate,
    "credential_activity_daily": trends.credential_activity_daily,
    "instructor_utilisation_weekly": trends.instructor_utilisation_weekly,
    "lapsing_clients": trends.lapsing_clients,
    "pain_response_by_plan": trends.pain_response_by_plan,
    "exercise_outcomes": trends.exercise_outcomes,
    "pricing_rule_audit": reports.pricing_rule_audit,
    "api_requests_daily": requests.api_requests_daily,
    "build_lesson_mart": books.build_lesson_mart,
    "close_month": books.close_month,
    "plan_history": books.plan_history,
    "compact_recorded_presences": streams.compact_recorded_presences,
    "maintain_client_months": streams.maintain_client_months,
    "land_write_requests": streams.land_write_requests,
    "plan_changes_monthly": books.plan_changes_monthly,
}
