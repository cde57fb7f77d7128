"""Attendance put right after the intake: late registrations credited, repeated uploads counted once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.operators import uploads
from rollcall.operators.joins import bounded_broadcast
from rollcall.operators.keys import assign_ids, materialize
from rollcall.plans.intake import ReplayLoad, accepted_scans, load_replay, prepare_sessions, prepare_students, timestamp
from rollcall.plans.intake_queries import LOAD_TIME
from rollcall.session import configure, new_scratch_folder
from rollcall.sources import tables


def late_events(prepared: DataFrame, load: ReplayLoad, staying: DataFrame, now: str) -> DataFrame:
    """Events for scans of ``staying`` sessions whose card was registered only after the upload.

    ``staying`` has ``request_id`` and ``session_id``. A card created in the replay has one holder, and it matched
    just the later uploads, so the other scans of the card are the ones to credit. Ids follow those of the replay.
    """
    scans = accepted_scans(prepared).alias("s")
    cards = bounded_broadcast(materialize(load.registered)).alias("r")
    missed = scans.join(cards, (F.col("s.card_uid") == F.col("r.card_uid")) & (F.col("r.request_id") >= F.col("s.request_id")))
    missed = missed.select("s.request_id", "s.scan_pos", "s.card_uid", "s.scanned_at", "r.student_id").join(staying, "request_id")
    numbered, _ = assign_ids(missed, ["request_id", "scan_pos"], load.last_ids["attendance_event"])
    return numbered.select("id", "session_id", "student_id", "card_uid", "scanned_at", timestamp(now).alias("created_at"))


def correct_attendance(spark: SparkSession, root: str, out: str | None = None, now: str = LOAD_TIME) -> DataFrame:
    """Replay both logs, then count repeated uploads once and credit cards that were registered too late.

    Of sessions created from uploads of equal content, the one requested first stays; the others go with their
    events. Scans of the staying ones that found no student get an event if their card is on the roster in the end.
    The corrected tables are written to ``out``; sessions stored before stay as they are. Returns one row for each
    session the replay creates: ``repeat_of`` names the staying session, null for one that stays itself.
    """
    configure(spark)
    stored = {"student": tables.students(spark, root), "attendance_session": tables.sessions(spark, root),
              "attendance_event": tables.events(spark, root)}
    starts = (df.agg(F.max("id")).first()[0] or 0 for df in stored.values())
    prepared = materialize(prepare_sessions(tables.session_requests(spark, root)).drop("body"))
    registrations = materialize(prepare_students(tables.student_requests(spark, root)).drop("body"))
    load = load_replay(prepared, registrations, stored["student"], *starts, timestamp(now))

    created = load.outcomes.where(F.col("session_id").isNotNull()).select("request_id", "session_id", "saved_events")
    first = created.select(F.col("request_id").alias("first_request_id"), F.col("session_id").alias("repeat_of"))
    repeats = uploads.repeated_uploads(prepared).join(first, "first_request_id").drop("first_request_id")
    judged = materialize(created.join(repeats, "request_id", "left"))
    added = late_events(prepared, load, judged.where("repeat_of is null").select("request_id", "session_id"), now)

    removed = bounded_broadcast(judged.where("repeat_of is not null").select("session_id"))
    new = {"student": load.students,
           "attendance_session": load.sessions.join(removed, F.col("id") == removed["session_id"], "left_anti"),
           "attendance_event": load.events.join(removed, "session_id", "left_anti").unionByName(added)}
    out = out or new_scratch_folder(spark, "corrected")
    for name, df in stored.items():
        df.unionByName(new[name]).write.mode("errorifexists").parquet(f"{out}/{name}")

    credited = added.groupBy("session_id").agg(F.count(F.lit(1)).alias("credited"))
    after = F.when(F.col("repeat_of").isNull(), F.col("saved_events") + F.coalesce("credited", F.lit(0))).otherwise(F.lit(0))
    return judged.join(credited, "session_id", "left").select(
        "session_id", "request_id", "repeat_of", F.col("saved_events").alias("events_before"), after.cast("long").alias("events_after"))
