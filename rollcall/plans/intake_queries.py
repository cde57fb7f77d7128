"""Intake queries over a data root: each takes ``(spark, root)``.

``root`` holds the intake logs and stored tables as ``<name>.parquet``. Queries
that must write tables take an output folder; without one they use a fresh
folder under the shared scratch root (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.functions import rules as R
from rollcall.functions.text import html_safe_json, json_string
from rollcall.functions.times import utc_date
from rollcall.operators import roster as roster_ops
from rollcall.operators.keys import materialize
from rollcall.operators.receipts import HEADER
from rollcall.operators.receipts import session_receipts as receipts_of
from rollcall.plans import intake
from rollcall.plans.loads import (
    new_rows, open_store, run_replay_load, run_session_load, run_student_load,
)
from rollcall.session import configure, new_scratch_folder
from rollcall.sources import requests as decoders
from rollcall.sources import tables

# Load time of the packaged queries: the close of the intake logs they read,
# fixed so that every run gives identical tables.
LOAD_TIME = "2026-06-27T00:00:00Z"


def _prepared_sessions(spark: SparkSession, root: str) -> DataFrame:
    configure(spark)
    return intake.prepare_sessions(tables.session_requests(spark, root))


def _prepared_students(spark: SparkSession, root: str) -> DataFrame:
    configure(spark)
    return intake.prepare_students(tables.student_requests(spark, root))


def _write_and_read(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# ---------------------------------------------------------------- decoding


DECODED_SESSION_COLUMNS = ("request_id", "decoded", "room", "source", "started_at", "finished_at", "scans")
DECODED_STUDENT_COLUMNS = ("request_id", "decoded", "full_name", "course", "group_name", "card_uid",
                           "created_at")


def _decode_job(spark: SparkSession, decoded: DataFrame, columns: tuple[str, ...], label: str,
                out: str | None) -> DataFrame:
    out = out or new_scratch_folder(spark, label)
    rows = materialize(decoded.dropDuplicates(["request_id"]))
    rows.where(~F.col("decoded")).select("request_id", "received_at", "body").write.mode(
        "errorifexists").parquet(f"{out}/quarantine")
    return _write_and_read(rows.select(*columns), f"{out}/typed")


def decode_sessions(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Typed session uploads, one per request_id; undecodable bodies quarantined."""
    configure(spark)
    return _decode_job(spark, decoders.decode_sessions(tables.session_requests(spark, root)),
                       DECODED_SESSION_COLUMNS, "decoded-sessions", out)


def decode_students(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Typed registrations, one per request_id; undecodable bodies quarantined."""
    configure(spark)
    return _decode_job(spark, decoders.decode_students(tables.student_requests(spark, root)),
                       DECODED_STUDENT_COLUMNS, "decoded-students", out)


# ---------------------------------------------------------------- checking


def validate_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Dry run: the first rule each upload breaks, or null."""
    return _prepared_sessions(spark, root).select("request_id", "error")


def validate_students(spark: SparkSession, root: str) -> DataFrame:
    """Dry run: the first rule each registration breaks, or null (no roster check)."""
    return _prepared_students(spark, root).select("request_id", "error")


def explode_scans(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """One typed row per scan of every accepted upload, written as a flat table."""
    scans = intake.accepted_scans(_prepared_sessions(spark, root), "room", "source").select(
        "request_id", "scan_pos", "card_uid", "scanned_at", "room", "source")
    return _write_and_read(scans, f"{out or new_scratch_folder(spark, 'scans')}/scans")


def lookup_cards(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct scanned card with its roster holder (or nulls) and scan count."""
    scans = intake.accepted_scans(_prepared_sessions(spark, root))
    return roster_ops.lookup_cards(scans, tables.students(spark, root))


def _looked_up(spark: SparkSession, root: str, *keep: str) -> DataFrame:
    scans = intake.accepted_scans(_prepared_sessions(spark, root), *keep)
    roster = tables.students(spark, root)
    return intake.lookup_scans(scans, intake.stored_holders(roster), roster)


def session_receipts(spark: SparkSession, root: str) -> DataFrame:
    """Per accepted upload: saved scans and unknown cards in scan order."""
    return receipts_of(_looked_up(spark, root, *HEADER))


def unknown_scans(spark: SparkSession, root: str) -> DataFrame:
    """Every scan of an accepted upload whose card is on no roster row."""
    scans = intake.accepted_scans(_prepared_sessions(spark, root), "source")
    return roster_ops.unknown_scans(scans, tables.students(spark, root)).select(
        "request_id", "scan_pos", "card_uid", "scanned_at", "source")


def card_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Valid registrations refused because their card is already taken."""
    valid = _prepared_students(spark, root).where(F.col("error").isNull()).select("request_id", "card_uid")
    return roster_ops.card_conflicts(valid, tables.students(spark, root))


# ---------------------------------------------------------------- loading


def ingest_sessions(spark: SparkSession, root: str, store: str | None = None,
                    now: str = LOAD_TIME, batch_id: str | None = None) -> DataFrame:
    """Load uploads into sessions and events; one outcome per request."""
    configure(spark)
    st = open_store(spark, root, store or new_scratch_folder(spark, "ingest-sessions"))
    return run_session_load(tables.session_requests(spark, root), st, now, batch_id)


def register_students(spark: SparkSession, root: str, store: str | None = None,
                      now: str = LOAD_TIME, batch_id: str | None = None) -> DataFrame:
    """Register students into the roster; one outcome per request."""
    configure(spark)
    st = open_store(spark, root, store or new_scratch_folder(spark, "register-students"))
    return run_student_load(tables.student_requests(spark, root), st, now, batch_id)


def replay_intake(spark: SparkSession, root: str, store: str | None = None,
                  now: str = LOAD_TIME, batch_id: str | None = None) -> DataFrame:
    """Both logs in request order, as a one-request-at-a-time intake would run them."""
    configure(spark)
    st = open_store(spark, root, store or new_scratch_folder(spark, "replay-intake"))
    return run_replay_load(tables.session_requests(spark, root), tables.student_requests(spark, root),
                           st, now, batch_id)


def roster_after_registration(spark: SparkSession, root: str, store: str | None = None,
                              now: str = LOAD_TIME) -> DataFrame:
    """The roster as register_students leaves it: stored rows plus created ones."""
    st = open_store(spark, root, store or new_scratch_folder(spark, "register-students"))
    run_student_load(tables.student_requests(spark, root), st, now)
    return st.table("student")


def sessions_after_ingest(spark: SparkSession, root: str, store: str | None = None,
                          now: str = LOAD_TIME) -> DataFrame:
    """The sessions ingest_sessions adds, one per accepted upload."""
    st = open_store(spark, root, store or new_scratch_folder(spark, "ingest-sessions"))
    run_session_load(tables.session_requests(spark, root), st, now)
    return new_rows(st, "attendance_session")


def events_after_ingest(spark: SparkSession, root: str, store: str | None = None,
                        now: str = LOAD_TIME) -> DataFrame:
    """The scan events ingest_sessions adds, one per matched scan."""
    st = open_store(spark, root, store or new_scratch_folder(spark, "ingest-sessions"))
    run_session_load(tables.session_requests(spark, root), st, now)
    return new_rows(st, "attendance_event")


# ---------------------------------------------------------------- responses


def _session_outcomes_with_ids(spark: SparkSession, root: str, prepared: DataFrame) -> DataFrame:
    """Session outcomes with ids as a load would assign them, without writing."""
    students = tables.students(spark, root)
    start = tables.sessions(spark, root).agg(F.max("id")).first()[0] or 0
    load = intake.load_sessions(prepared, intake.stored_holders(students), int(start),
                                intake.timestamp(LOAD_TIME), holders_bound=students)
    return load.outcomes


def render_body(code, error, session_id, saved_events, not_found_cards):
    """The service's JSON response body: outer keys sorted, one trailing newline."""
    data = html_safe_json(F.to_json(F.struct(
        session_id.alias("session_id"), saved_events.alias("saved_events"),
        F.coalesce(not_found_cards, F.array().cast("array<string>")).alias("not_found_cards"))))
    created_session = F.concat(F.lit('{"data":'), data, F.lit(',"status":"created"}\n'))
    created_student = F.lit('{"status":"created"}\n')
    rejected = F.concat(F.lit('{"error":'), json_string(error), F.lit(',"status":"error"}\n'))
    return (F.when(code != R.CREATED, rejected)
            .when(session_id.isNotNull(), created_session)
            .otherwise(created_student))


def response_bodies(spark: SparkSession, root: str) -> DataFrame:
    """Status code and exact JSON body the service would send for every request."""
    prepared = materialize(_prepared_sessions(spark, root).drop("body"))
    sessions = _session_outcomes_with_ids(spark, root, prepared)
    students = intake.decide_students(_prepared_students(spark, root), tables.students(spark, root))
    rows = sessions.select("request_id", "code", "error", "session_id", "saved_events",
                           "not_found_cards").unionByName(
        students.select("request_id", F.col("code").cast("int"), "error",
                        F.lit(None).cast("bigint").alias("session_id"),
                        F.lit(None).cast("bigint").alias("saved_events"),
                        F.lit(None).cast("array<string>").alias("not_found_cards")))
    return rows.select("request_id", "code", render_body(
        F.col("code"), F.col("error"), F.col("session_id"), F.col("saved_events"),
        F.col("not_found_cards")).alias("body"))


# ---------------------------------------------------------------- intake health


def _decided_logs(spark: SparkSession, root: str) -> DataFrame:
    """Every request of both logs: kind, request_id, received_at, code, error, body."""
    sessions = _prepared_sessions(spark, root).select(
        F.lit("session").alias("kind"), "request_id", "received_at",
        F.when(F.col("error").isNull(), F.lit(R.CREATED)).otherwise(F.lit(R.INVALID)).alias("code"),
        "error", "body")
    students = intake.decide_students(_prepared_students(spark, root), tables.students(spark, root)).select(
        F.lit("student").alias("kind"), "request_id", "received_at", F.col("code").cast("int"),
        "error", "body")
    return sessions.unionByName(students)


def quarantine_rejects(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every rejected request of both logs with its reason and untouched body."""
    rejected = _decided_logs(spark, root).where(F.col("code") != R.CREATED).select(
        "request_id", "kind", "received_at", "code", "error", "body")
    return _write_and_read(rejected, f"{out or new_scratch_folder(spark, 'quarantine')}/quarantine")


def intake_summary(spark: SparkSession, root: str) -> DataFrame:
    """Requests per log, UTC day, outcome code and message."""
    return (
        _decided_logs(spark, root)
        .groupBy("kind", utc_date(F.col("received_at")).alias("day"), "code", "error")
        .agg(F.count(F.lit(1)).alias("requests"))
    )


def redelivered_requests(spark: SparkSession, root: str) -> DataFrame:
    """Requests delivered more than once under the same request id, per log."""
    configure(spark)

    def copies(name: str, kind: str) -> DataFrame:
        return (
            tables.read_table(spark, root, name)
            .groupBy("request_id").agg(F.count(F.lit(1)).alias("copies"),
                                       F.min("received_at").alias("received_at"))
            .where(F.col("copies") > 1)
            .select(F.lit(kind).alias("kind"), "request_id", "copies", "received_at")
        )

    return copies("session_requests", "session").unionByName(copies("student_requests", "student"))
