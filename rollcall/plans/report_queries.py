"""Report, audit and delete queries over a data root: each takes ``(spark, root)``."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.functions import rules as R
from rollcall.operators import export, follow_up, integrity, reports, uploads
from rollcall.operators import roster as roster_ops
from rollcall.plans import intake
from rollcall.plans.intake_queries import LOAD_TIME
from rollcall.plans.loads import loaded_tables, open_store, run_replay_load
from rollcall.session import configure, new_scratch_folder
from rollcall.sources import tables


def _stored(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    configure(spark)
    return tables.students(spark, root), tables.sessions(spark, root), tables.events(spark, root)


def _prepared(spark: SparkSession, root: str) -> DataFrame:
    configure(spark)
    return intake.prepare_sessions(tables.session_requests(spark, root))


# ---------------------------------------------------------------- stored tables


def sessions_without_events(spark: SparkSession, root: str) -> DataFrame:
    """Stored sessions no event refers to (kept by the intake when nothing matched)."""
    _, se, ev = _stored(spark, root)
    return reports.sessions_without_events(se, ev)


def students_never_scanned(spark: SparkSession, root: str) -> DataFrame:
    """Roster students no stored event refers to."""
    st, _, ev = _stored(spark, root)
    return reports.students_never_scanned(st, ev)


def roster_by_group_course(spark: SparkSession, root: str) -> DataFrame:
    """Roster size and registration span per study group and course."""
    st, _, _ = _stored(spark, root)
    return reports.roster_by_group_course(st)


def course_attendance_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per course: students, students ever seen, their events, mean sessions per student."""
    st, se, ev = _stored(spark, root)
    return reports.course_attendance_summary(st, ev, se)


def weekly_student_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Distinct sessions and events per student and ISO week."""
    _, se, ev = _stored(spark, root)
    return reports.weekly_student_sessions(ev, se)


def daily_active_students(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC day: distinct students, sessions, rooms and events."""
    st, se, ev = _stored(spark, root)
    return reports.daily_active_students(ev, se, st)


def scans_outside_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Stored scans before their session started or after it ended."""
    _, se, ev = _stored(spark, root)
    return reports.scans_outside_bounds(ev, se)


def scan_time_quality(spark: SparkSession, root: str) -> DataFrame:
    """Per reader: zero-time, early and late scans and their share."""
    _, se, ev = _stored(spark, root)
    return reports.scan_time_quality(ev, se)


def session_attendance(spark: SparkSession, root: str) -> DataFrame:
    """Per stored session: events, distinct students and repeated scans."""
    _, se, ev = _stored(spark, root)
    return reports.session_attendance(se, ev)


def student_attendance(spark: SparkSession, root: str) -> DataFrame:
    """Per roster student: sessions, events, first and last real scan."""
    st, se, ev = _stored(spark, root)
    return reports.student_attendance(st, ev, se)


def presence_per_session(spark: SparkSession, root: str) -> DataFrame:
    """One presence row per student and session."""
    _, se, ev = _stored(spark, root)
    return reports.presence_per_session(ev, se)


def group_daily_attendance(spark: SparkSession, root: str) -> DataFrame:
    """Per study group and UTC day: students seen, sessions and events."""
    st, se, ev = _stored(spark, root)
    return reports.group_daily_attendance(st, ev, se)


def room_daily_usage(spark: SparkSession, root: str) -> DataFrame:
    """Per room and UTC day: sessions, booked minutes, first start and last end."""
    _, se, _ = _stored(spark, root)
    return reports.room_daily_usage(se)


def room_peak_concurrency(spark: SparkSession, root: str) -> DataFrame:
    """Per room and UTC day: the most sessions in progress at one instant."""
    _, se, _ = _stored(spark, root)
    return reports.room_peak_concurrency(se)


def card_history(spark: SparkSession, root: str) -> DataFrame:
    """Holders of cards registered to more than one roster row, with their scans."""
    st, se, ev = _stored(spark, root)
    return reports.card_history(st, ev, se)


def reader_overlaps(spark: SparkSession, root: str) -> DataFrame:
    """Stored sessions whose reader was in another session at the same time."""
    _, se, _ = _stored(spark, root)
    return reports.reader_overlaps(se)


def source_daily_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per reader and UTC day: real scans, students and sessions."""
    _, se, ev = _stored(spark, root)
    return reports.source_daily_activity(ev, se)


def approx_distinct_students_per_room(spark: SparkSession, root: str) -> DataFrame:
    """Per room and month: exact events and an estimate of distinct students."""
    _, se, ev = _stored(spark, root)
    return reports.approx_distinct_students_per_room(ev, se)


def cards_in_two_rooms(spark: SparkSession, root: str) -> DataFrame:
    """Scans of a student less than a minute after one in another room."""
    _, se, ev = _stored(spark, root)
    return follow_up.cards_in_two_rooms(ev, se)


def student_absences(spark: SparkSession, root: str) -> DataFrame:
    """Per student and ISO week: sessions of the study group and those missed."""
    st, se, ev = _stored(spark, root)
    return follow_up.student_absences(st, se, ev, tables.timetable(spark, root))


def export_requests(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the stored roster and sessions as request bodies that would create them again."""
    st, se, ev = _stored(spark, root)
    bodies = export.student_bodies(st).unionByName(export.session_bodies(se, ev))
    path = f"{out or new_scratch_folder(spark, 'export')}/requests"
    bodies.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------- upload log


def duplicate_session_uploads(spark: SparkSession, root: str) -> DataFrame:
    """Accepted uploads with identical content under different request ids."""
    return uploads.duplicate_session_uploads(_prepared(spark, root))


def late_uploads(spark: SparkSession, root: str) -> DataFrame:
    """Accepted uploads received more than 24 hours after their session ended."""
    return uploads.late_uploads(_prepared(spark, root))


def upload_delay_by_source(spark: SparkSession, root: str) -> DataFrame:
    """Per reader: mean, worst and best upload delay in seconds."""
    return uploads.upload_delay_by_source(_prepared(spark, root))


def upload_delay_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Per reader: approximate median and 95th percentile of upload delay."""
    return uploads.upload_delay_quantiles(_prepared(spark, root))


def reject_rate_by_source(spark: SparkSession, root: str) -> DataFrame:
    """Per reader and outcome: uploads and share of the reader's uploads."""
    return uploads.reject_rate_by_source(_prepared(spark, root))


def _looked_up(spark: SparkSession, root: str, *keep: str) -> DataFrame:
    scans = intake.accepted_scans(_prepared(spark, root), *keep)
    roster = tables.students(spark, root)
    return intake.lookup_scans(scans, intake.stored_holders(roster), roster)


def match_rate_by_source(spark: SparkSession, root: str) -> DataFrame:
    """Per reader: the share of scans whose card is on the roster."""
    return uploads.match_rate_by_source(_looked_up(spark, root, "source"))


def top_cards_by_scans(spark: SparkSession, root: str) -> DataFrame:
    """The twenty most scanned cards, known or not."""
    return uploads.top_cards_by_scans(intake.accepted_scans(_prepared(spark, root)),
                                      tables.students(spark, root), 20)


def _unknown(spark: SparkSession, root: str) -> DataFrame:
    scans = intake.accepted_scans(_prepared(spark, root), "source")
    return roster_ops.unknown_scans(scans, tables.students(spark, root))


def unrecorded_lessons(spark: SparkSession, root: str) -> DataFrame:
    """Timetabled lessons without a stored session: lost uploads or silent readers."""
    return follow_up.unrecorded_lessons(tables.sessions(spark, root), tables.timetable(spark, root))


def scanned_together(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of students scanned within ten seconds of each other in three sessions or more."""
    return follow_up.scanned_together(tables.events(spark, root), tables.sessions(spark, root))


def unknown_card_report(spark: SparkSession, root: str) -> DataFrame:
    """Per unknown card: how often, in how many uploads and readers, and when."""
    return uploads.unknown_card_report(_unknown(spark, root), tables.students(spark, root))


def suggest_card_owners(spark: SparkSession, root: str) -> DataFrame:
    """Roster students whose card differs from an unknown scanned card in one character."""
    return follow_up.suggest_card_owners(_unknown(spark, root), tables.students(spark, root), tables.events(spark, root))


def recoverable_unknown_scans(spark: SparkSession, root: str) -> DataFrame:
    """Unknown scans whose card a created registration in the log holds."""
    students = tables.students(spark, root)
    decided = intake.decide_students(intake.prepare_students(tables.student_requests(spark, root)), students)
    created = decided.where(F.col("code") == R.CREATED).select("request_id", "card_uid")
    return uploads.recoverable_unknown_scans(_unknown(spark, root), created)


def approx_distinct_cards_per_source_day(spark: SparkSession, root: str) -> DataFrame:
    """Per reader and UTC day: exact scans and an estimate of distinct cards."""
    return uploads.approx_distinct_cards_per_source_day(
        intake.accepted_scans(_prepared(spark, root), "source"))


# ---------------------------------------------------------------- integrity


def audit_constraints(spark: SparkSession, root: str) -> DataFrame:
    """Violations of every declared rule of the three stored tables (25 rows)."""
    st, se, ev = _stored(spark, root)
    return integrity.audit_constraints(st, se, ev)


def constraint_violations(spark: SparkSession, root: str) -> DataFrame:
    """Each stored row that breaks a declared rule."""
    st, se, ev = _stored(spark, root)
    return integrity.constraint_violations(st, se, ev)


def clean_stored_tables(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the rows that keep every declared rule and, apart from them, the others with the rule they break.

    The kept tables are written to ``out``, the others whole to
    ``out/quarantine``. Returns the quarantined row ids and rules.
    """
    out = out or new_scratch_folder(spark, "clean-tables")
    listed = []
    for name, df in integrity.label_broken_rows(*_stored(spark, root)).items():
        df.where("rule is null").drop("rule").write.mode("errorifexists").parquet(f"{out}/{name}")
        df.where("rule is not null").write.mode("errorifexists").parquet(f"{out}/quarantine/{name}")
        listed.append(spark.read.schema(df.schema).parquet(f"{out}/quarantine/{name}").select(
            F.lit(name).alias("table_name"), F.col("id").alias("row_id"), "rule"))
    return reduce(DataFrame.unionByName, listed)


def apply_deletions(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Apply deletion requests in order; write the remaining tables; one result per request."""
    st, se, ev = _stored(spark, root)
    results, remaining = integrity.apply_deletions(tables.deletion_requests(spark, root), st, se, ev)
    out = out or new_scratch_folder(spark, "deletions")
    for name, df in remaining.items():
        df.write.mode("errorifexists").parquet(f"{out}/{name}")
    results.write.mode("errorifexists").parquet(f"{out}/deletion_results")
    return spark.read.parquet(f"{out}/deletion_results")


def post_load_audit(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Audit after replaying both logs next to the audit of the stored tables alone."""
    st, se, ev = _stored(spark, root)
    before = integrity.audit_constraints(st, se, ev).withColumnRenamed("violations", "violations_before")
    store_obj = open_store(spark, root, store or new_scratch_folder(spark, "post-load"))
    run_replay_load(tables.session_requests(spark, root), tables.student_requests(spark, root),
                    store_obj, LOAD_TIME)
    t = loaded_tables(store_obj)
    after = integrity.audit_constraints(t["student"], t["attendance_session"], t["attendance_event"])
    return after.join(before, ["table_name", "rule"], "inner").select(
        "table_name", "rule", "violations", "violations_before")
