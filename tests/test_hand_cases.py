"""Hand-written requests for every rule and message of the intake.

All requests, names and cards here are made up for the tests. Each case starts
from a three-student roster and no sessions, with the load time fixed.
"""

from __future__ import annotations

import json
from datetime import datetime, timezone

import pytest

from rollcall.plans import intake_queries as Q
from rollcall.plans import report_queries as RQ
from rollcall.sources import tables

NOW = "2026-04-01T00:00:00Z"
UTC = timezone.utc

# An evening lab: Ines scans in and out, and a guest without a registered card comes along.
INES, OTTO = "7F3C", "19E0B2"
GUEST = "D00D9"
ROSTER = [
    (1, "Ines", 1, "BIO-1", INES, datetime(2025, 9, 1, tzinfo=UTC)),
    (2, "Otto", 4, "CHEM-7", OTTO, datetime(2025, 9, 1, tzinfo=UTC)),
    (3, "Pia", 2, "BIO-1", "BEEF", datetime(2030, 1, 1, tzinfo=UTC)),
]
BASE_SESSION = {
    "source": "Door East", "room": "Wet Lab",
    "scans": [{"scanned_at": "2026-02-17T18:02:11+01:00", "card_uid": INES},
              {"scanned_at": "2026-02-17T18:02:40+01:00", "card_uid": GUEST},
              {"scanned_at": "2026-02-17T20:31:05+01:00", "card_uid": INES}],
    "started_at": "2026-02-17T18:00:00+01:00", "finished_at": "2026-02-17T20:30:00+01:00",
}
BASE_RECEIPT = (2, [GUEST])
BASE_STUDENT = {"full_name": "Student Four", "course": 2, "group_name": "G-3", "card_uid": "C0DE"}

# (case, change to the base upload, expected saved scans and unknown cards, or error message)
SESSION_CASES = [
    ("as sent", {}, BASE_RECEIPT),
    ("white space and lower case in a card", {"scans": [{"card_uid": " 19e0b2\n"}]}, (1, [])),
    ("unknown cards in scan order, repeats kept",
     {"scans": [{"card_uid": GUEST}, {"card_uid": OTTO}, {"card_uid": "abcd"}, {"card_uid": GUEST.lower()}]},
     (1, [GUEST, "ABCD", GUEST])),
    ("a zero in front makes another card", {"scans": [{"card_uid": "0" + INES}]}, (0, ["0" + INES])),
    ("scan long before the lesson", {"scans": [{"card_uid": "BEEF", "scanned_at": "2020-01-01T00:00:00Z"}]}, (1, [])),
    ("end in another zone", {"finished_at": "2026-02-18T06:30:00+13:00"}, BASE_RECEIPT),
    ("end in a zone beyond 18 hours", {"finished_at": "2026-02-18T16:00:00+22:30"}, BASE_RECEIPT),
    ("field nobody asked for", {"weather": "rain"}, BASE_RECEIPT),
    ("blank room before empty source", {"room": "\t", "source": ""}, "room is empty"),
    ("null source", {"source": None}, "source is empty"),
    ("no times at all", {"started_at": None, "finished_at": None}, "finished_at is zero"),
    ("zero start", {"started_at": "0001-01-01T00:00:00Z"}, "started_at is zero"),
    ("ends a second early", {"finished_at": "2026-02-17T16:59:59Z"},
     "finished_at must be greater than or equal to started_at"),
    ("empty scans", {"scans": []}, "scans is empty"),
    ("null scans", {"scans": None}, "scans is empty"),
    ("three characters", {"scans": [{"card_uid": OTTO}, {"card_uid": "7F3"}]}, "invalid card_uid format"),
    ("eight characters", {"scans": [{"card_uid": "19E0B219"}]}, "invalid card_uid format"),
    ("null scan", {"scans": [None]}, "invalid card_uid format"),
    ("ligature that upper-cases to FF", {"scans": [{"card_uid": "ﬀaa"}]}, "invalid card_uid format"),
    ("number for a card", {"scans": [{"card_uid": 1234}]}, "invalid request body"),
    ("time without a zone", {"started_at": "2026-02-17T18:00:00"}, "invalid request body"),
]

WHOLE_BODIES = [
    ("", "invalid request body"),
    (json.dumps(BASE_SESSION)[:40], "invalid request body"),
    ("{'room': 'Wet Lab'}", "invalid request body"),
    ("[]", "invalid request body"),
    ('{"room": "' + "x" * 1_048_600 + '"}', "invalid request body"),
    ("null", "room is empty"),
    ("{}", "room is empty"),
    (json.dumps(BASE_SESSION) + " and then some text", BASE_RECEIPT),
    (json.dumps(BASE_SESSION).replace('"room"', '"ROOM"'), BASE_RECEIPT),
]

STUDENT_CASES = [
    ("B1", {}, 201),
    ("B2", {"card_uid": " c0de ", "group_name": " g-3 "}, 201),
    ("B3", {"full_name": "  "}, 201),
    ("B4", {"created_at": "2024-09-01T00:00:00Z"}, 201),
    ("B5", {"created_at": "0001-01-01T00:00:00Z"}, 201),
    ("B6", {"card_uid": "WXYZ", "course": 9}, "invalid uid card"),
    ("B7", {"group_name": " ", "full_name": ""}, "group name empty"),
    ("B8", {"course": None}, "invalid course"),
    ("B9", {"course": 5}, "invalid course"),
    ("B10", {"course": 70000}, "invalid course"),
    ("B11", {"full_name": "", "card_uid": INES}, "full name empty"),
    ("B12", {"card_uid": INES.lower()}, "student with this card_uid already exists"),
    ("B13", {"course": "2"}, "invalid request body"),
    ("B14", {"course": 2.0}, "invalid request body"),
]


def _body(base: dict, change: dict) -> str:
    return json.dumps({**base, **change})


def _root(spark, folder, sessions=(), students=(), stored_sessions=(), stored_events=(), deletions=()):
    """Write a small data root: the three-student roster plus the given rows."""
    received = datetime(2026, 3, 27, tzinfo=UTC)
    spark.createDataFrame(ROSTER, tables.STUDENT).write.parquet(f"{folder}/student.parquet")
    spark.createDataFrame(list(stored_sessions), tables.ATTENDANCE_SESSION).write.parquet(
        f"{folder}/attendance_session.parquet")
    spark.createDataFrame(list(stored_events), tables.ATTENDANCE_EVENT).write.parquet(
        f"{folder}/attendance_event.parquet")
    spark.createDataFrame([(rid, received, b) for rid, b in sessions], tables.RAW_REQUEST).write.parquet(
        f"{folder}/session_requests.parquet")
    spark.createDataFrame([(rid, received, b) for rid, b in students], tables.RAW_REQUEST).write.parquet(
        f"{folder}/student_requests.parquet")
    spark.createDataFrame(list(deletions), tables.DELETION_REQUEST).write.parquet(
        f"{folder}/deletion_requests.parquet")
    return folder


def _check_session_outcomes(outcomes, cases):
    got = {r.request_id: r for r in outcomes.collect()}
    for rid, (name, expected) in enumerate(cases, start=1):
        row = got[rid]
        if isinstance(expected, tuple):
            assert (row.code, row.saved_events, list(row.not_found_cards)) == (201, *expected), name
        else:
            assert (row.code, row.error) == (400, expected), name


def test_whole_body_cases(spark, tmp_path):
    root = _root(spark, str(tmp_path / "data"), sessions=[(i, b) for i, (b, _) in enumerate(WHOLE_BODIES, 1)])
    outcomes = Q.ingest_sessions(spark, root, store=str(tmp_path / "store"), now=NOW)
    _check_session_outcomes(outcomes, [(b[:20], e) for b, e in WHOLE_BODIES])


def test_student_cases(spark, tmp_path):
    root = _root(spark, str(tmp_path / "data"),
                 students=[(i, _body(BASE_STUDENT, change)) for i, (_, change, _) in enumerate(STUDENT_CASES, 1)])
    outcomes = {r.request_id: r for r in Q.register_students(spark, root, store=str(tmp_path / "s"), now=NOW).collect()}
    for rid, (name, _, expected) in enumerate(STUDENT_CASES, 1):
        row = outcomes[rid]
        if expected == 201:
            # B1 takes the card; B2..B5 send the same card and conflict with it.
            assert (row.code, row.status) == ((201, "created") if name == "B1" else
                                             (409, "error")), name
        elif expected.startswith("student with"):
            assert (row.code, row.error) == (409, expected), name
        else:
            assert (row.code, row.error) == (400, expected), name


def test_invalid_request_never_blocks_a_later_one(spark, tmp_path):
    bodies = [_body(BASE_STUDENT, {"course": 5}), _body(BASE_STUDENT, {}), _body(BASE_STUDENT, {"card_uid": " c0de "})]
    root = _root(spark, str(tmp_path / "data"), students=list(enumerate(bodies, 1)))
    got = {r.request_id: r.code for r in Q.register_students(spark, root, store=str(tmp_path / "s"), now=NOW).collect()}
    assert got == {1: 400, 2: 201, 3: 409}


def _stored_lab():
    when = datetime(2026, 2, 17, 17, tzinfo=UTC)
    sessions = [(1, "wet lab", "door east", when, when.replace(hour=19), when)]
    events = [(1, 1, 1, INES, when, when), (2, 1, 2, OTTO, when, when)]
    return sessions, events


def test_delete_session_takes_its_events(spark, tmp_path):
    sessions, events = _stored_lab()
    root = _root(spark, str(tmp_path / "data"), stored_sessions=sessions, stored_events=events,
                 deletions=[(1, datetime(2026, 4, 2, tzinfo=UTC), 1, None, "office")])
    out = str(tmp_path / "out")
    result = RQ.apply_deletions(spark, root, out=out).collect()
    assert [(r.target, r.target_id, r.result, r.removed_events) for r in result] == [("session", 1, "deleted", 2)]
    assert spark.read.parquet(f"{out}/attendance_session").count() == 0
    assert spark.read.parquet(f"{out}/attendance_event").count() == 0


def test_delete_student_refused_while_referenced(spark, tmp_path):
    sessions, events = _stored_lab()
    at = datetime(2026, 4, 2, tzinfo=UTC)
    root = _root(spark, str(tmp_path / "data"), stored_sessions=sessions, stored_events=events,
                 deletions=[(1, at, None, 1, "office"), (2, at, None, 3, "office"), (3, at, None, 3, "office"),
                            (4, at, 1, None, "office"), (5, at, None, 1, "office"), (6, at, 7, None, "office")])
    out = str(tmp_path / "out")
    got = {r.request_id: (r.result, r.removed_events) for r in RQ.apply_deletions(spark, root, out=out).collect()}
    assert got == {1: ("refused", 0), 2: ("deleted", 0), 3: ("not found", 0), 4: ("deleted", 2),
                   5: ("deleted", 0), 6: ("not found", 0)}
    assert sorted(r.id for r in spark.read.parquet(f"{out}/student").collect()) == [2]


def test_audit_finds_exactly_the_planted_violations(spark, tmp_path):
    sessions, events = _stored_lab()
    when = sessions[0][3]
    roster = ROSTER + [(4, "Planted", 5, "G-9", INES, when)]
    sessions = sessions + [(2, "b-1", "r-1", when, None, when)]
    events = events + [(3, 99, 1, INES, when, when)]
    folder = str(tmp_path / "data")
    _root(spark, folder, stored_sessions=sessions, stored_events=events)
    spark.createDataFrame(roster, tables.STUDENT).write.mode("overwrite").parquet(f"{folder}/student.parquet")
    audit = {(r.table_name, r.rule): r.violations for r in RQ.audit_constraints(spark, folder).collect()}
    assert len(audit) == 25
    assert {k: v for k, v in audit.items() if v} == {
        ("student", "course_check"): 1, ("student", "card_uid_unique"): 1, ("attendance_event", "session_fk"): 1}
    rows = {(r.table_name, r.rule, r.row_id) for r in RQ.constraint_violations(spark, folder).collect()}
    assert rows == {("student", "course_check", 4), ("student", "card_uid_unique", 1),
                    ("student", "card_uid_unique", 4), ("attendance_event", "session_fk", 3)}


def test_lookup_and_match_scans(spark):
    from rollcall.operators import roster

    # Made-up scans: a known card, an unknown one, a zero-padded one and a repeat.
    scans = spark.createDataFrame(
        [(1, 0, INES), (1, 1, "FFFF"), (1, 2, "0" + INES), (2, 0, INES)],
        "request_id long, scan_pos int, card_uid string")
    students = spark.createDataFrame(ROSTER + [(9, "Later Holder", 3, "G-9", INES, datetime(2026, 1, 1, tzinfo=UTC))],
                                     tables.STUDENT)
    looked = {(r.request_id, r.scan_pos): (r.student_id, r.full_name)
              for r in roster.lookup_students(scans, students).collect()}
    assert looked == {(1, 0): (1, "Ines"), (1, 1): (None, None), (1, 2): (None, None),
                      (2, 0): (1, "Ines")}
    matched = sorted((r.request_id, r.scan_pos, r.student_id) for r in roster.match_scans(scans, students).collect())
    assert matched == [(1, 0, 1), (2, 0, 1)]
    unknown = sorted((r.request_id, r.scan_pos) for r in roster.unknown_scans(scans, students).collect())
    assert unknown == [(1, 1), (1, 2)]
