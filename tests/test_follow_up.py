"""Missed lessons, mistyped cards, cards in two rooms, repaired tables and exported requests."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from compare import spark_rows
from rollcall.operators import export, follow_up
from rollcall.plans import intake_queries, report_queries
from rollcall.sources import requests, tables

UTC = timezone.utc
# A made-up Monday, just before an hour begins.
LATE = datetime(2026, 3, 2, 9, 59, 50, tzinfo=UTC)


def _frames(spark, sessions, events, students=()):
    """Small stored tables from (id, room, start) sessions and (id, session, student, time) events."""
    return (
        spark.createDataFrame([(i, room, "r-1", at, at + timedelta(hours=1), at) for i, room, at in sessions],
                              tables.ATTENDANCE_SESSION),
        spark.createDataFrame([(i, s, st, "AAAA", at, at) for i, s, st, at in events], tables.ATTENDANCE_EVENT),
        spark.createDataFrame([(i, "Name", 1, group, card, LATE) for i, group, card in students], tables.STUDENT))


def test_two_rooms_across_the_hour(spark):
    def after(seconds):
        return LATE + timedelta(seconds=seconds)

    sessions, events, _ = _frames(spark, [(1, "a", LATE), (2, "b", LATE)], [
        (1, 1, 7, after(0)), (2, 2, 7, after(59.5)),     # over the hour, in time
        (3, 1, 7, after(119.5)),                         # exactly a minute later
        (4, 1, 8, after(0)), (5, 1, 8, after(5)), (6, 2, 8, after(20)), (6, 2, 8, after(20)),  # only 5 directly precedes 6
        (7, 2, 9, after(0)), (8, 1, 9, after(0)),        # the same instant
        (9, 1, 5, after(0)), (10, 3, 5, after(1))])      # no such session
    found = follow_up.cards_in_two_rooms(events, sessions).collect()
    assert {(r.event_id, r.previous_event_id, r.seconds_apart) for r in found} == {(2, 1, 59.5), (6, 5, 15.0), (8, 7, 0.0)}


def test_absences_count_a_lesson_once(spark):
    start = LATE.replace(minute=10)
    sessions, events, students = _frames(
        spark, [(1, "a", start), (2, "a", start + timedelta(hours=1)), (3, "a", start + timedelta(days=7)),
                (4, "a", start + timedelta(days=1))],
        [(1, 1, 1, start), (2, 1, 1, start), (3, 4, 2, start)],
        [(1, "G", "AAAA"), (2, "G", "BBBB"), (3, "H", "CCCC")])
    booked = [(i, "G", "a", 1, 540, end, "t", date(2026, 3, 1), date(2026, 3, 9)) for i, end in [(1, 600), (2, 610)]]
    timetable = spark.createDataFrame(booked + [(3, "G", None, 2, 0, 1440, "t", date(2026, 1, 1), date(2026, 12, 31))],
                                      tables.TIMETABLE)
    found = follow_up.student_absences(students, sessions, events, timetable).collect()
    assert {tuple(r) for r in found} == {
        (1, date(2026, 3, 2), 1, 0), (2, date(2026, 3, 2), 1, 1), (1, date(2026, 3, 9), 1, 1), (2, date(2026, 3, 9), 1, 1)}


def _one_edit(a: str, b: str) -> bool:
    """Whether changing, adding or removing one character of ``a`` gives ``b``."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def test_card_owners_equal_brute_force(spark, small_root):
    found = spark_rows(report_queries.suggest_card_owners(spark, small_root))
    scans = {}
    for r in intake_queries.unknown_scans(spark, small_root).select("card_uid").collect():
        scans[r.card_uid] = scans.get(r.card_uid, 0) + 1
    used = {}
    for r in tables.events(spark, small_root).select("id", "student_id").distinct().collect():
        used[r.student_id] = used.get(r.student_id, 0) + 1
    roster = tables.students(spark, small_root).select("id", "card_uid").collect()
    assert found == sorted((card, s.id, s.card_uid, n, used.get(s.id, 0))
                           for card, n in scans.items() for s in roster if _one_edit(card, s.card_uid))


def test_card_owners_reach_each_edit_once(spark):
    _, events, students = _frames(spark, [], [(1, 1, 1, LATE), (1, 1, 1, LATE)], [
        (1, "G", "AAAA"), (2, "G", "AAAAAA"), (3, "G", "AAAAB"), (4, "G", "AAABB"), (5, "G", "AAAA")])
    unknown = spark.createDataFrame([("AAAAA",), ("AAAAA",), ("FFFF",)], "card_uid string")
    found = follow_up.suggest_card_owners(unknown, students, events).collect()
    assert sorted((r.student_id, r.scans, r.student_events) for r in found) == [(1, 2, 1), (2, 2, 0), (3, 2, 0), (5, 2, 0)]


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_exported_requests_decode_to_the_stored_rows(spark, data_dir, size):
    root = f"{data_dir}/{size}"
    raw = report_queries.export_requests(spark, root).withColumnsRenamed({"row_id": "request_id"}).withColumn(
        "received_at", F.current_timestamp())
    columns = ["full_name", "course", "group_name", "card_uid", "created_at"]
    students = requests.decode_students(raw.where("kind = 'student'"))
    stored = tables.students(spark, root)
    assert students.where("not decoded").count() == 0
    assert students.select("request_id", *columns).exceptAll(stored.select("id", *columns)).count() == 0
    assert students.count() == stored.where(
        "course between 1 and 4 and full_name != '' and trim(group_name) != '' and card_uid rlike '^[0-9A-F]{4,7}$'").count()

    sessions = requests.decode_sessions(raw.where("kind = 'session'"))
    events = tables.events(spark, root).dropDuplicates(["id"])
    scans = events.groupBy("session_id").agg(F.sort_array(F.collect_list(F.struct("id", "card_uid", "scanned_at"))).alias("s"))
    expected = tables.sessions(spark, root).where("finished_at >= started_at and room != '' and source != ''").join(
        scans, F.col("id") == F.col("session_id")).select(
        "id", "room", "source", "started_at", "finished_at",
        F.transform("s", lambda s: F.struct(s["card_uid"], s["scanned_at"])).alias("scans"))
    columns = expected.columns[1:]
    assert spark_rows(sessions.select("request_id", *columns)) == spark_rows(expected)


def test_exported_text(spark):
    micros = datetime(2026, 3, 2, 9, 59, 50, 120000, tzinfo=UTC)
    sessions, events, _ = _frames(spark, [(1, 'a"<b>', LATE), (2, "no scans", LATE)],
                                  [(2, 1, 1, micros), (1, 1, 1, LATE), (1, 1, 1, LATE)])
    bodies = export.session_bodies(sessions, events).collect()
    assert [tuple(r) for r in bodies] == [("session", 1, (
        '{"room":"a\\"\\u003cb\\u003e","source":"r-1","started_at":"2026-03-02T09:59:50Z","finished_at":"2026-03-02T10:59:50Z",'
        '"scans":[{"card_uid":"AAAA","scanned_at":"2026-03-02T09:59:50Z"},'
        '{"card_uid":"AAAA","scanned_at":"2026-03-02T09:59:50.12Z"}]}'))]


def test_lessons_without_a_session(spark):
    def at(days, minute):
        return LATE.replace(hour=0, minute=0, second=0) + timedelta(days=days, minutes=minute)

    sessions, _, _ = _frames(spark, [(1, "a", at(0, 540)), (2, "a", at(0, 659)), (3, "b", at(7, 600)), (4, "a", at(14, 700))], [])
    first, last = date(2026, 1, 1), date(2026, 12, 31)
    booked = [(1, "G", "a", 1, 540, 600, first, last), (2, "H", "a", 1, 540, 600, first, date(2026, 3, 9)),
              (3, "H", "a", 1, 540, 605, first, last),  # entered twice, with another end
              (4, "G", "a", 1, 600, 650, first, last), (5, "K", "a", 1, 600, 660, first, date(2026, 3, 2)),
              (6, "G", None, 1, 0, 1440, first, last), (7, "K", "b", 2, 0, 1440, date(2026, 3, 10), last)]
    timetable = spark.createDataFrame([(i, g, r, w, s, e, "t", f, to) for i, g, r, w, s, e, f, to in booked], tables.TIMETABLE)
    found = follow_up.unrecorded_lessons(sessions, timetable).collect()
    # On 2 March both lessons in room a have a session, the second one only up to the later end.
    assert sorted((r.day, r.room, r.start_time, r.groups) for r in found) == [
        (date(2026, 3, 9), "a", 540, ["G", "H"]), (date(2026, 3, 9), "a", 600, ["G"]), (date(2026, 3, 10), "b", 0, ["K"]),
        (date(2026, 3, 16), "a", 540, ["G", "H"]), (date(2026, 3, 16), "a", 600, ["G"])]
    assert follow_up.unrecorded_lessons(sessions.where("false"), timetable).count() == 0


def test_students_scanned_together(spark):
    scans = []
    for session in (1, 2, 3):
        start = LATE + timedelta(days=session)
        scans += [(session, 5, start), (session, 4, start + timedelta(seconds=10)), (session, 6, start + timedelta(seconds=20.5)),
                  (session, 7, start - timedelta(seconds=8 if session < 3 else 11))]
    scans += [(4, 4, LATE), (4, 5, LATE + timedelta(minutes=5)), (9, 4, LATE), (9, 6, LATE), (1, 5, LATE + timedelta(days=1))]
    events = [(i, *scan) for i, scan in enumerate(scans)]
    sessions, events, _ = _frames(spark, [(i, "a", LATE) for i in (1, 2, 3, 4)], events + events[:3])
    # 6 comes half a second too late after 4, 7 is close to 5 in two sessions only, and session 9 does not exist.
    assert [tuple(r) for r in follow_up.scanned_together(events, sessions).collect()] == [(4, 5, 3, 4)]


def _join_rows(node) -> int:
    """The most rows that any join of an executed plan returned."""
    children = [node.children().apply(i) for i in range(node.children().size())]
    if node.nodeName() == "AdaptiveSparkPlan":
        children = [node.executedPlan()]
    elif node.nodeName().endswith("QueryStage"):
        children = [node.plan()]
    own = node.metrics().apply("numOutputRows").value() if "Join" in node.nodeName() else 0
    return max([own, *map(_join_rows, children)])


def test_a_card_in_every_session_is_not_looked_up_in_each(spark):
    # Student 1 is scanned in all 200 sessions, right before each of 40 others in three sessions of their own.
    sessions, events, _ = _frames(spark, [(i, "a", LATE) for i in range(200)], [
        (i, *scan) for i, scan in enumerate(
            [(s, 1, LATE) for s in range(200)] + [(s, 2 + s // 3, LATE + timedelta(seconds=5)) for s in range(120)])])
    found = follow_up.scanned_together(events, sessions)
    assert sorted(tuple(r) for r in found.collect()) == [(1, other, 3, 3) for other in range(2, 42)]
    assert 0 < _join_rows(found._jdf.queryExecution().executedPlan()) <= 200
