"""Rows worked out by hand for the reports on stored tables.

The tables are made up for the tests: Ann and Cem hold the same card, Ben's first scan has no time, Dee never
came, one scan was stored twice and one belongs to a session that is gone.
"""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from rollcall.operators import joins
from rollcall.plans import intake_queries, report_queries
from rollcall.sources import tables

MONDAY, TUESDAY, SUNDAY = "2026-03-02", "2026-03-03", "2026-03-08"
NEVER = "0001-01-01 00:00:00"
NEW = f"{MONDAY} 12:00:00"


def at(day: str, time: str) -> str:
    return f"{day} {time}:00"


STUDENTS = [
    (1, "Ann", 1, "A", "AAAA", "2025-09-01 00:00:00"),
    (2, "Ben", 1, "A", "BBBB", "2025-09-03 00:00:00"),
    (3, "Cem", 2, "a", "AAAA", "2025-09-02 00:00:00"),
    (4, "Dee", 2, "a", "DDDD", "2025-09-02 00:00:00"),
]
NINE, TEN = at(MONDAY, "09:00"), at(MONDAY, "10:00")
SESSIONS = [
    (10, "x", "r1", NINE, TEN, NEW),
    (11, "x", "r2", at(MONDAY, "09:30"), at(MONDAY, "10:30"), NEW),
    (12, "y", "r1", at(MONDAY, "23:30"), at(TUESDAY, "00:30"), NEW),
    (13, "x", "r1", at(SUNDAY, "09:00"), None, NEW),
    (14, "y", "r2", at(TUESDAY, "08:00"), at(TUESDAY, "08:00"), NEW),
]
EVENTS = [
    (1, 10, 1, "AAAA", at(MONDAY, "09:05"), NEW),
    (1, 10, 1, "AAAA", at(MONDAY, "09:05"), NEW),
    (2, 10, 1, "AAAA", at(MONDAY, "10:05"), NEW),
    (3, 10, 2, "BBBB", NEVER, NEW),
    (4, 11, 1, "AAAA", at(MONDAY, "09:20"), NEW),
    (5, 12, 1, "AAAA", at(TUESDAY, "00:10"), NEW),
    (6, 13, 2, "BBBB", at(SUNDAY, "09:01"), NEW),
    (7, 99, 3, "AAAA", NINE, NEW),
]
SESSION_REQUESTS = [(1, NEW, "{}"), (1, NEW, "{}"), (2, NEW, "{}")]
STUDENT_REQUESTS = [(7, NEW, "{}"), (7, NEW, "{}"), (7, NEW, "{}"), (8, NEW, "{}")]

EXPECTED = {
    "session_attendance": [
        (*SESSIONS[0][:5], 3, 2, 1), (*SESSIONS[1][:5], 1, 1, 0), (*SESSIONS[2][:5], 1, 1, 0), (*SESSIONS[3][:5], 1, 1, 0),
        (*SESSIONS[4][:5], 0, 0, 0)],
    "sessions_without_events": [SESSIONS[4][:5]],
    # Cem counts as scanned, although the session is gone.
    "students_never_scanned": [(4, "DDDD", "a", 2, "2025-09-02 00:00:00")],
    "roster_by_group_course": [
        ("A", 1, 2, "2025-09-01 00:00:00", "2025-09-03 00:00:00"), ("a", 2, 2, "2025-09-02 00:00:00", "2025-09-02 00:00:00")],
    "course_attendance_summary": [(1, 2, 2, 6, 2.5), (2, 2, 0, 0, 0.0)],
    "weekly_student_sessions": [(1, MONDAY, 3, 4), (2, MONDAY, 2, 2)],
    "daily_active_students": [(MONDAY, 2, 3, 2, 5), (SUNDAY, 1, 1, 1, 1)],
    "group_daily_attendance": [("A", MONDAY, 2, 3, 5), ("A", SUNDAY, 1, 1, 1)],
    "scans_outside_bounds": [
        (2, 10, 1, at(MONDAY, "10:05"), NINE, TEN, "after", 5.0),
        (4, 11, 1, at(MONDAY, "09:20"), at(MONDAY, "09:30"), at(MONDAY, "10:30"), "before", 10.0)],
    "scan_time_quality": [("r1", 5, 1, 0, 1, 0.4), ("r2", 1, 0, 1, 0, 1.0)],
    "student_attendance": [
        (1, 3, 4, at(MONDAY, "09:05"), at(TUESDAY, "00:10")), (2, 2, 2, at(SUNDAY, "09:01"), at(SUNDAY, "09:01")),
        (3, 0, 0, None, None), (4, 0, 0, None, None)],
    "presence_per_session": [
        (10, 1, 2, at(MONDAY, "09:05"), at(MONDAY, "10:05"), 1), (10, 2, 1, None, None, 3),
        (11, 1, 1, at(MONDAY, "09:20"), at(MONDAY, "09:20"), 4), (12, 1, 1, at(TUESDAY, "00:10"), at(TUESDAY, "00:10"), 5),
        (13, 2, 1, at(SUNDAY, "09:01"), at(SUNDAY, "09:01"), 6)],
    "room_daily_usage": [
        ("x", MONDAY, 2, 120.0, NINE, at(MONDAY, "10:30")), ("y", MONDAY, 1, 60.0, at(MONDAY, "23:30"), at(TUESDAY, "00:30")),
        ("y", TUESDAY, 1, 0.0, at(TUESDAY, "08:00"), at(TUESDAY, "08:00")), ("x", SUNDAY, 1, 0.0, at(SUNDAY, "09:00"), None)],
    # The session over midnight counts on both days, the one without an end on none.
    "room_peak_concurrency": [("x", MONDAY, 2), ("y", MONDAY, 1), ("y", TUESDAY, 1)],
    "source_daily_activity": [("r1", MONDAY, 2, 1, 1), ("r1", TUESDAY, 1, 1, 1), ("r1", SUNDAY, 1, 1, 1), ("r2", MONDAY, 1, 1, 1)],
    # New scans of the shared card go to Ann, who has the lower id.
    "card_history": [
        ("AAAA", 1, "2025-09-01 00:00:00", 4, at(MONDAY, "09:05"), at(TUESDAY, "00:10"), True),
        ("AAAA", 3, "2025-09-02 00:00:00", 0, None, None, False)],
    "redelivered_requests": [("session", 1, 2, NEW), ("student", 7, 3, NEW)],
}


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("reports"))
    for name, rows in {"student": STUDENTS, "attendance_session": SESSIONS, "attendance_event": EVENTS,
                       "session_requests": SESSION_REQUESTS, "student_requests": STUDENT_REQUESTS}.items():
        schema = tables.SCHEMAS[name]
        text = spark.createDataFrame([[None if v is None else str(v) for v in row] for row in rows],
                                     ", ".join(f"{field.name} string" for field in schema))
        text.select(*(F.col(field.name).cast(field.dataType) for field in schema)).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("name", sorted(EXPECTED))
def test_report_rows(spark, root, name):
    query = getattr(report_queries, name, None) or getattr(intake_queries, name)
    df = query(spark, root)
    shown = df.select(*(F.col(c).cast("string") if kind in ("timestamp", "date") else F.col(c) for c, kind in df.dtypes))
    assert sorted(map(tuple, shown.collect()), key=repr) == sorted(map(tuple, EXPECTED[name]), key=repr)


@pytest.mark.parametrize("name", ["daily_active_students", "source_daily_activity"])
def test_tasks_follow_the_number_of_events(spark, root, name, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 1)
    plan = getattr(report_queries, name)(spark, root)._jdf.queryExecution().toString()
    assert re.search(rf"hashpartitioning\(session_id#\d+L, {len(EVENTS)}\)", plan)


@pytest.mark.parametrize("name", ["daily_active_students", "group_daily_attendance", "source_daily_activity", "student_attendance"])
def test_report_rows_without_broadcasts(spark, root, name, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_ROW_LIMIT", 0)
    test_report_rows(spark, root, name)
