"""Properties of the intake: decoding agrees with the model on generated bodies,
normalizing is idempotent, and the physical layout of the input changes nothing.

The generated bodies are made up for the tests: random mixes of key case,
repeated keys, nulls, wrong JSON types, good and bad times and scan elements.
"""

from __future__ import annotations

import json
from datetime import datetime, timezone

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import model
from compare import spark_rows
from rollcall.operators.clean import normalize_sessions
from rollcall.plans import intake
from rollcall.sources import tables
from rollcall.sources.requests import decode_sessions, decode_students

TIMES = ["2026-03-26T09:00:00Z", "2026-03-26T09:00:00.123456789+03:00", "2026-03-26T09:00:00",
         "2026-03-26", "0001-01-01T00:00:00Z", "2026-02-30T09:00:00Z", "2026-03-26t09:00:00z",
         "2026-03-26T23:59:59.5-05:00", "2026-03-26T09:00:00+19:00", "2026-03-26T09:00:00.25-23:59", "2026-03-26T09:00:00+24:00"]
TEXTS = ["A-101", " a-101 ", "", "  ", "Ауд. 405", "İSTANBUL ΣΑΣ", "　x　"]
CARDS = ["04AA", "\t04aa ", "ffff", "04A", "04CCDD33", "ﬀaa", "0000", "12345678", ""]


def _key(name: str, variant: int) -> str:
    return [name, name.upper(), name.capitalize(), name.replace("s", "ſ")][variant % 4]


scalar = st.one_of(st.sampled_from(TEXTS), st.none(), st.integers(-5, 5), st.just(2.5), st.booleans())
time_value = st.one_of(st.sampled_from(TIMES), st.none(), st.integers(0, 3))
card_value = st.one_of(st.sampled_from(CARDS), st.none(), st.just(1234))


class Pairs(list):
    """A JSON object as ordered (key, value) pairs."""


@st.composite
def scan(draw):
    if draw(st.integers(0, 9)) == 0:
        return draw(st.sampled_from([None, 5, "x", []]))
    names = draw(st.lists(st.sampled_from(["card_uid", "scanned_at", "extra"]), max_size=4))
    pairs = Pairs()
    for name in names:
        value = draw(card_value if name == "card_uid" else (time_value if name == "scanned_at" else scalar))
        pairs.append((_key(name, draw(st.integers(0, 5))) if name != "extra" else name, value))
    return pairs


@st.composite
def body(draw):
    pairs = []
    for _ in range(draw(st.integers(0, 7))):
        name = draw(st.sampled_from(["room", "source", "started_at", "finished_at", "scans", "other"]))
        if name in ("room", "source", "other"):
            value = draw(scalar)
        elif name == "scans":
            value = draw(st.one_of(st.none(), st.just("x"), st.lists(scan(), max_size=4)))
        else:
            value = draw(time_value)
        pairs.append((_key(name, draw(st.integers(0, 7))), value))
    text = "{" + ",".join(json.dumps(k) + ":" + _encode(v) for k, v in pairs) + "}"
    return text + draw(st.sampled_from(["", " ", "}", " trailing", "\n{}"]))


def _encode(value) -> str:
    if isinstance(value, Pairs):
        return "{" + ",".join(json.dumps(k) + ":" + _encode(v) for k, v in value) + "}"
    if isinstance(value, list):
        return "[" + ",".join(_encode(v) for v in value) + "]"
    return json.dumps(value)


def _raw(spark, bodies):
    at = datetime(2026, 3, 27, tzinfo=timezone.utc)
    return spark.createDataFrame([(i, at, b) for i, b in enumerate(bodies)], tables.RAW_REQUEST)


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(body(), min_size=60, max_size=60))
def test_session_decoding_matches_model(spark, bodies):
    rows = decode_sessions(_raw(spark, bodies)).select(
        "request_id", "decoded", "room", "source", F.unix_micros("started_at"), F.unix_micros("finished_at"),
        F.to_json(F.transform("scans", lambda s: F.array(s["card_uid"], F.unix_micros(s["scanned_at"])
                                                         .cast("string"))))).collect()
    for rid, ok, room, source, started, finished, scans in rows:
        want = model.decode_session(bodies[rid])
        if want is None:
            assert not ok, bodies[rid]
            continue
        assert ok, bodies[rid]
        got_scans = None if scans is None else [(c, int(t)) for c, t in json.loads(scans)]
        assert (room, source, started, finished, got_scans) == (
            want["room"], want["source"], want["started_at"], want["finished_at"], want["scans"]), bodies[rid]


def test_repeated_keys_in_a_scan(spark):
    scans = ['{"card_uid":"1111","CARD_UID":"2222"}', '{"card_uid":"1111","card_uid":null}', '{"CARD_UID":"2222","card_uid":"1111"}',
             '{"card_uid":"1111"},{}', '{"card_uid":"1111","card\\u005fuid":null}', '{"card_uid":5,"card_uid":"1111"}']
    rows = decode_sessions(_raw(spark, [f'{{"scans":[{scan}]}}' for scan in scans])).orderBy("request_id").select(
        F.transform("scans", lambda s: s["card_uid"]).alias("cards")).collect()
    assert [r.cards for r in rows] == [["2222"], ["1111"], ["1111"], ["1111", ""], ["1111"], None]


@settings(max_examples=3, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.fixed_dictionaries({}, optional={
    "full_name": scalar, "Course": st.one_of(st.integers(-2, 70000), st.just("2"), st.just(2.0), st.none()),
    "group_name": scalar, "CARD_UID": card_value, "created_at": time_value}), min_size=40, max_size=40))
def test_student_decoding_matches_model(spark, docs):
    bodies = [json.dumps(d) for d in docs]
    rows = decode_students(_raw(spark, bodies)).select(
        "request_id", "decoded", "full_name", "course", "group_name", "card_uid",
        F.unix_micros("created_at")).collect()
    for rid, ok, *values in rows:
        want = model.decode_student(bodies[rid])
        assert ok == (want is not None), bodies[rid]
        if want is not None:
            assert tuple(values) == (want["full_name"], want["course"], want["group_name"], want["card_uid"],
                                     want["created_at"]), bodies[rid]


def test_normalizing_twice_changes_nothing(spark, odd_root):
    once = normalize_sessions(decode_sessions(tables.session_requests(spark, odd_root)).drop("body"))
    twice = normalize_sessions(once)
    assert spark_rows(once) == spark_rows(twice)
