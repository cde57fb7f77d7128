"""The distributed intake queries agree with the one-at-a-time model.

Both the small scale tables and the odd copy (nulls, repeated rows, repeated
keys) are checked, over their whole logs.
"""

from __future__ import annotations

import json

import duckdb
import pytest
from pyspark.sql import functions as F

import model
from rollcall.plans import intake_queries as Q
from rollcall.plans.corrections import correct_attendance

NOW = model.parse_time(Q.LOAD_TIME)


def _log(root: str, name: str):
    con = duckdb.connect()
    return con.sql(
        f"SELECT request_id, epoch_us(received_at), body FROM read_parquet('{root}/{name}.parquet')"
    ).fetchall()


def _stored(root: str):
    con = duckdb.connect()
    students = con.sql(f"SELECT id, card_uid FROM read_parquet('{root}/student.parquet')").fetchall()
    max_student = con.execute(f"SELECT coalesce(max(id), 0) FROM read_parquet('{root}/student.parquet')").fetchone()[0]
    max_session = con.execute(
        f"SELECT coalesce(max(id), 0) FROM read_parquet('{root}/attendance_session.parquet')").fetchone()[0]
    max_event = con.execute(
        f"SELECT coalesce(max(id), 0) FROM read_parquet('{root}/attendance_event.parquet')").fetchone()[0]
    return students, max_student, max_session, max_event


def _model(root: str, **kw):
    students, ms, mse, mev = _stored(root)
    return model.replay(_log(root, "session_requests"), _log(root, "student_requests"), students,
                        ms, mse, mev, NOW, **kw)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def root(request, data_dir):
    return f"{data_dir}/{request.param}"


def test_validate_sessions(spark, root):
    expected = sorted((rid, model.decide_session(body)[0]) for rid, _, body in
                      model.distinct_log(_log(root, "session_requests")))
    got = sorted(tuple(r) for r in Q.validate_sessions(spark, root).collect())
    assert got == expected


def test_validate_students(spark, root):
    expected = sorted((rid, model.decide_student(body)[0]) for rid, _, body in
                      model.distinct_log(_log(root, "student_requests")))
    got = sorted(tuple(r) for r in Q.validate_students(spark, root).collect())
    assert got == expected


def test_decode_sessions(spark, root, scratch):
    expected = {}
    for rid, _, body in model.distinct_log(_log(root, "session_requests")):
        d = model.decode_session(body)
        expected[rid] = None if d is None else (d["room"], d["source"], d["started_at"], d["finished_at"],
                                                d["scans"] and [list(s) for s in d["scans"]])
    df = Q.decode_sessions(spark, root, out=scratch)
    rows = df.select(
        "request_id", "decoded", "room", "source", F.unix_micros("started_at"), F.unix_micros("finished_at"),
        F.to_json(F.transform("scans", lambda s: F.array(s["card_uid"], F.unix_micros(s["scanned_at"])
                                                         .cast("string"))))).collect()
    got = {}
    for rid, ok, room, source, st, fi, scans in rows:
        scans = None if scans is None else [[c, int(t)] for c, t in json.loads(scans)]
        got[rid] = (room, source, st, fi, scans) if ok else None
    assert got == expected
    quarantined = spark.read.parquet(f"{scratch}/quarantine")
    assert sorted(r[0] for r in quarantined.select("request_id").collect()) == sorted(
        k for k, v in expected.items() if v is None)


def test_decode_students(spark, root, scratch):
    expected = {}
    for rid, _, body in model.distinct_log(_log(root, "student_requests")):
        d = model.decode_student(body)
        expected[rid] = None if d is None else (d["full_name"], d["course"], d["group_name"], d["card_uid"],
                                                d["created_at"])
    rows = Q.decode_students(spark, root, out=scratch).select(
        "request_id", "decoded", "full_name", "course", "group_name", "card_uid",
        F.unix_micros("created_at")).collect()
    got = {r[0]: (tuple(r[2:]) if r[1] else None) for r in rows}
    assert got == expected


def _instants_as_micros(df):
    """Rows in order, with instants as microseconds, since Python's own dates cannot hold all of them."""
    columns = (F.unix_micros(name) if kind == "timestamp" else F.col(name) for name, kind in df.dtypes)
    return sorted(tuple(row) for row in df.select(*columns).collect())


def test_tables_after_each_load(spark, root, scratch):
    _, _, sessions, events = _model(root, sessions_only=True)
    assert _instants_as_micros(Q.sessions_after_ingest(spark, root, store=scratch + "/a")) == sorted(sessions)
    assert _instants_as_micros(Q.events_after_ingest(spark, root, store=scratch + "/b")) == sorted(events)
    _, new_students, _, _ = _model(root, students_only=True)
    stored = duckdb.sql(f"""SELECT id, full_name, course, group_name, card_uid, epoch_us(created_at)
                            FROM read_parquet('{root}/student.parquet')""").fetchall()
    got = Q.roster_after_registration(spark, root, store=scratch + "/c")
    assert _instants_as_micros(got) == sorted([*stored, *new_students])


def test_receipts_and_unknown_scans(spark, root):
    outcomes, _, _, _ = _model(root, sessions_only=True)
    created = {k: o for k, o in outcomes.items() if o["code"] == 201}
    got = {r.request_id: (r.saved_events, list(r.not_found_cards))
           for r in Q.session_receipts(spark, root).collect()}
    assert got == {k: (o["saved_events"], o["not_found_cards"]) for k, o in created.items()}
    unknown = Q.unknown_scans(spark, root)
    assert unknown.count() == sum(len(o["not_found_cards"]) for o in created.values())


def test_card_conflicts(spark, root):
    outcomes, _, _, _ = _model(root, students_only=True)
    expected = {k for k, o in outcomes.items() if o["code"] == 409}
    got = Q.card_conflicts(spark, root).collect()
    assert {r.request_id for r in got} == expected
    for r in got:
        assert (r.taken_by_student_id is None) != (r.taken_by_request_id is None)
        if r.taken_by_request_id is not None:
            assert r.taken_by_request_id < r.request_id


def test_response_bodies(spark, root):
    sessions, _, _, _ = _model(root, sessions_only=True)
    students, _, _, _ = _model(root, students_only=True)
    got = {r.request_id: (r.code, r.body) for r in Q.response_bodies(spark, root).collect()}
    for rid, o in {**sessions, **students}.items():
        code, body = got[rid]
        assert code == o["code"]
        assert body.endswith("}\n") and body.count("\n") == 1
        doc = json.loads(body)
        if o["code"] != 201:
            assert doc == {"error": o["error"], "status": "error"}
        elif o["kind"] == "session":
            assert doc == {"data": {"session_id": o["session_id"], "saved_events": o["saved_events"],
                                    "not_found_cards": o["not_found_cards"]}, "status": "created"}
            assert body.startswith('{"data":{"session_id":')
        else:
            assert body == '{"status":"created"}\n'


def test_correct_attendance(spark, root, scratch):
    outcomes, new_students, sessions, events = _model(root)
    holders = model.roster_holders([*_stored(root)[0], *((row[0], row[4]) for row in new_students)])
    first, expected, credited = {}, set(), []
    for rid, _, body in sorted(model.distinct_log(_log(root, "session_requests"))):
        error, req = model.decide_session(body)
        if error is None:
            session, before = outcomes[rid]["session_id"], outcomes[rid]["saved_events"]
            stays = first.setdefault((req["room"], req["source"], req["started_at"], req["finished_at"],
                                      tuple(map(tuple, req["scans"]))), session)
            found = [(session, holders[card], card, at) for card, at in req["scans"] if card in holders and stays == session]
            credited += found
            expected.add((session, rid, None if stays == session else stays, before, len(found)))
    got = {tuple(r) for r in correct_attendance(spark, root, out=scratch + "/out").collect()}
    assert got == expected

    kept = set(first.values())
    last_session, last_event = _stored(root)[2:]
    con = duckdb.connect()
    written = con.sql(f"SELECT id FROM read_parquet('{scratch}/out/attendance_session/*.parquet') WHERE id > {last_session}").fetchall()
    assert sorted(i for i, in written) == sorted(kept)
    rows = spark.read.parquet(f"{scratch}/out/attendance_event").where(F.col("id") > last_event).select(
        "id", "session_id", "student_id", "card_uid", F.unix_micros("scanned_at")).collect()
    assert sorted(tuple(r[1:]) for r in rows) == sorted(credited)
    assert len({r.id for r in rows}) == len(rows)
    assert {tuple(e[:5]) for e in events if e[1] in kept} <= {tuple(r) for r in rows}
    assert spark.read.parquet(f"{scratch}/out/student").count() == len(_stored(root)[0]) + len(new_students)
