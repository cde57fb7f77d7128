"""Intake plans: raw request logs to outcomes and new stored rows.

These compose the operators into the two loads of the service (session uploads
and registrations) and their combination in request order. They only build
DataFrames; :mod:`rollcall.plans.store` writes them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.functions import rules as R
from rollcall.operators.clean import (
    default_created_at, distinct_requests, normalize_sessions, normalize_students, validate_sessions,
    validate_students,
)
from rollcall.operators.joins import bounded_broadcast
from rollcall.operators.keys import assign_ids, in_order, number_rows
from rollcall.operators.receipts import HEADER, session_results
from rollcall.operators.roster import card_conflicts, roster_cards
from rollcall.operators.scans import explode_scans
from rollcall.sources.requests import decode_sessions, decode_students


def timestamp(text: str) -> Column:
    """An instant literal from RFC 3339 text with a zone."""
    return F.lit(text).cast("timestamp")


# ---------------------------------------------------------------- preparing


def prepare_sessions(raw: DataFrame) -> DataFrame:
    """Decode, normalize and validate uploads; one row per request_id."""
    return distinct_requests(validate_sessions(normalize_sessions(decode_sessions(raw))))


def prepare_students(raw: DataFrame) -> DataFrame:
    """Decode, normalize and validate registrations; one row per request_id."""
    return distinct_requests(validate_students(normalize_students(decode_students(raw))))


def accepted_scans(prepared: DataFrame, *keep: str) -> DataFrame:
    """One row per scan of every upload that passed validation."""
    return explode_scans(prepared.where(F.col("error").isNull()), *keep)


# ---------------------------------------------------------------- matching


def stored_holders(students: DataFrame) -> DataFrame:
    """Roster cards that match from the start: card_uid, student_id, valid_after=null."""
    return roster_cards(students).select(
        "card_uid", "student_id", F.lit(None).cast("bigint").alias("valid_after"))


def lookup_scans(scans: DataFrame, holders: DataFrame, upper_bound: DataFrame | None = None) -> DataFrame:
    """Attach ``student_id`` to each scan whose card has a holder by then.

    A holder with ``valid_after`` set (a card registered during a replay)
    matches only scans of later requests. The holder table has one row per card
    and is broadcast when its size is proven small (``upper_bound`` can name
    a cheaper table with at least as many rows, such as the raw roster);
    otherwise the join shuffles and AQE splits hot cards.
    """
    h = bounded_broadcast(holders, upper_bound=upper_bound).alias("h")
    s = scans.alias("s")
    cond = (F.col("s.card_uid") == F.col("h.card_uid")) & (
        F.col("h.valid_after").isNull() | (F.col("h.valid_after") < F.col("s.request_id")))
    return s.join(h, cond, "left").select("s.*", F.col("h.student_id").alias("student_id"))


# ---------------------------------------------------------------- sessions


@dataclass
class SessionLoad:
    """What one load of session uploads produces."""

    outcomes: DataFrame  # request_id, code, status, error, session_id, saved_events, not_found_cards
    sessions: DataFrame  # new attendance_session rows
    results: DataFrame  # accepted uploads with ids, receipts and matched scans
    last_session_id: int


def session_outcome_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "request_id", F.col("code").cast("int").alias("code"), "status", "error",
        F.col("session_id").cast("bigint").alias("session_id"),
        F.col("saved_events").cast("bigint").alias("saved_events"),
        F.col("not_found_cards").cast("array<string>").alias("not_found_cards"))


def load_sessions(prepared: DataFrame, holders: DataFrame, session_start: int, now: Column,
                  holders_bound: DataFrame | None = None) -> SessionLoad:
    """Turn prepared uploads into outcomes and new sessions.

    Session ids follow request_id order of accepted uploads and start after
    ``session_start``. The matched scans stay on each accepted upload's row
    for :func:`session_events`.
    """
    looked_up = lookup_scans(accepted_scans(prepared, *HEADER), holders, holders_bound)
    ordered = in_order(session_results(looked_up), "request_id")
    results, last_session = number_rows(ordered, session_start, "session_id")

    sessions = results.select(
        F.col("session_id").alias("id"), "room", "source", "started_at", "finished_at",
        now.alias("created_at"))

    rejected = prepared.where(F.col("error").isNotNull()).select(
        "request_id", F.lit(R.INVALID).alias("code"), F.lit(R.STATUS_ERROR).alias("status"),
        "error", F.lit(None).alias("session_id"), F.lit(None).alias("saved_events"),
        F.lit(None).alias("not_found_cards"))
    created = results.select(
        "request_id", F.lit(R.CREATED).alias("code"), F.lit(R.STATUS_CREATED).alias("status"),
        F.lit(None).cast("string").alias("error"), "session_id", "saved_events", "not_found_cards")
    outcomes = session_outcome_columns(rejected).unionByName(session_outcome_columns(created))
    return SessionLoad(outcomes=outcomes, sessions=sessions, results=results, last_session_id=last_session)


def session_events(load: SessionLoad, event_start: int, now: Column) -> tuple[DataFrame, int]:
    """New attendance_event rows, one per matched scan, and the last event id.

    Event ids follow (request_id, scan_pos) order: the accepted uploads are
    already in request order, and each keeps its matched scans in scan order.
    """
    matched = load.results.select("request_id", "session_id", F.explode("matched").alias("m"))
    numbered, last_event = number_rows(matched, event_start, "id")
    events = numbered.select(
        "id", "session_id",
        F.col("m.student_id").alias("student_id"),
        F.col("m.card_uid").alias("card_uid"),
        F.col("m.scanned_at").alias("scanned_at"),
        now.alias("created_at"))
    return events, last_event


# ---------------------------------------------------------------- students


@dataclass
class StudentLoad:
    """What one load of registrations produces."""

    outcomes: DataFrame  # request_id, code, status, error
    students: DataFrame  # new student rows
    decided: DataFrame  # every request with code, error and normalized fields
    last_student_id: int


def decide_students(prepared: DataFrame, students: DataFrame) -> DataFrame:
    """Add ``code`` and the final ``error``, card conflicts (409) included."""
    valid = prepared.where(F.col("error").isNull()).select("request_id", "card_uid")
    conflicts = card_conflicts(valid, students).select(
        "request_id", F.lit(True).alias("_taken"))
    return (
        prepared.join(conflicts, "request_id", "left")
        .withColumn("code", F.when(F.col("error").isNotNull(), F.lit(R.INVALID))
                    .when(F.col("_taken"), F.lit(R.CONFLICT)).otherwise(F.lit(R.CREATED)))
        .withColumn("error", F.when(F.col("_taken") & F.col("error").isNull(), F.lit(R.CARD_TAKEN))
                    .otherwise(F.col("error")))
        .drop("_taken")
    )


def student_outcome_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "request_id", F.col("code").cast("int").alias("code"),
        F.when(F.col("code") == R.CREATED, F.lit(R.STATUS_CREATED))
        .otherwise(F.lit(R.STATUS_ERROR)).alias("status"),
        "error")


def load_students(prepared: DataFrame, students: DataFrame, student_start: int,
                  now: Column) -> StudentLoad:
    """Turn prepared registrations into outcomes and new roster rows.

    Ids follow request_id order of created registrations. ``created_at`` is
    kept as sent, or ``now`` when missing or the zero time.
    """
    decided = decide_students(prepared, students)
    created = decided.where(F.col("code") == R.CREATED).select(
        "request_id", "full_name", "course", "group_name", "card_uid", "created_at")
    numbered, last = assign_ids(created, ["request_id"], student_start)
    new_rows = default_created_at(numbered, now).select(
        "id", "full_name", F.col("course").cast("smallint").alias("course"), "group_name", "card_uid",
        "created_at", "request_id")
    return StudentLoad(outcomes=student_outcome_columns(decided), students=new_rows, decided=decided,
                       last_student_id=last)


# ---------------------------------------------------------------- replay


def replay_holders(students: DataFrame, registered: DataFrame) -> DataFrame:
    """Stored cards match every upload; a card registered in the replay only later ones.

    ``registered`` are created registrations (request_id, id, card_uid). A
    created registration never reuses a stored card, so each card has one holder.
    """
    return stored_holders(students).unionByName(registered.select(
        "card_uid", F.col("id").alias("student_id"), F.col("request_id").alias("valid_after")))


@dataclass
class ReplayLoad:
    outcomes: DataFrame  # request_id, kind, code, status, error, session_id, saved_events, not_found_cards
    students: DataFrame
    sessions: DataFrame
    events: DataFrame
    registered: DataFrame  # card_uid, student_id and request_id of every created registration
    last_ids: dict[str, int]


def load_replay(prepared_sessions: DataFrame, prepared_students: DataFrame, students: DataFrame,
                student_start: int, session_start: int, event_start: int, now: Column) -> ReplayLoad:
    """Both logs in request order: a registration reaches only later uploads.

    Registrations do not depend on uploads, so they are decided first as one
    set; uploads then match the stored roster plus every registration created
    with a smaller request_id.
    """
    st = load_students(prepared_students, students, student_start, now)
    holders = replay_holders(students, st.students)
    bound = students.select("card_uid").unionByName(st.students.select("card_uid"))
    se = load_sessions(prepared_sessions, holders, session_start, now, holders_bound=bound)
    events, last_event = session_events(se, event_start, now)
    student_rows = st.outcomes.select(
        "request_id", F.lit("student").alias("kind"), "code", "status", "error",
        F.lit(None).cast("bigint").alias("session_id"), F.lit(None).cast("bigint").alias("saved_events"),
        F.lit(None).cast("array<string>").alias("not_found_cards"))
    session_rows = se.outcomes.select(
        "request_id", F.lit("session").alias("kind"), "code", "status", "error",
        "session_id", "saved_events", "not_found_cards")
    return ReplayLoad(outcomes=session_rows.unionByName(student_rows),
                      students=st.students.drop("request_id"),
                      sessions=se.sessions, events=events,
                      registered=st.students.select("card_uid", F.col("id").alias("student_id"), "request_id"),
                      last_ids={"student": st.last_student_id, "attendance_session": se.last_session_id,
                                "attendance_event": last_event})
