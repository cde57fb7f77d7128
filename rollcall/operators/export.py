"""Turn stored rows back into the request bodies that would create them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.functions.json_fields import MAX_BODY_BYTES
from rollcall.functions.text import json_string
from rollcall.functions.times import rfc3339
from rollcall.operators import clean
from rollcall.operators.keys import materialize
from rollcall.operators.reports import distinct_events

# The shortest scan a body can list; it bounds how many scans fit in a body.
SHORTEST_SCAN = '{"card_uid":"0000","scanned_at":"0001-01-01T00:00:00Z"},'


def _object(**fields: Column) -> Column:
    """Compact JSON object text of fields already rendered as JSON."""
    parts = [F.concat(F.lit(f'"{name}":'), value) for name, value in fields.items()]
    return F.concat(F.lit("{"), F.concat_ws(",", *parts), F.lit("}"))


def _time(c: Column) -> Column:
    return F.concat(F.lit('"'), rfc3339(c), F.lit('"'))


def _accepted(df: DataFrame, kind: str, body: Column) -> DataFrame:
    """Bodies of the rows the intake would accept: valid, and within its size limit."""
    return df.where(F.col("error").isNull()).select(
        F.lit(kind).alias("kind"), F.col("id").alias("row_id"), body.alias("body")
    ).where(F.octet_length("body") <= MAX_BODY_BYTES)


def student_bodies(students: DataFrame) -> DataFrame:
    """``kind``, ``row_id`` and registration ``body`` of every roster row that would be accepted."""
    # Normalizing serves the checks only: bodies carry the values as stored.
    stored = students.withColumns({"decoded": F.lit(True), "_group": F.col("group_name"), "_card": F.col("card_uid")})
    checked = clean.validate_students(clean.normalize_students(stored))
    return _accepted(checked, "student", _object(
        full_name=json_string(F.col("full_name")), course=F.col("course").cast("string"),
        group_name=json_string(F.col("_group")), card_uid=json_string(F.col("_card")), created_at=_time(F.col("created_at"))))


def session_bodies(sessions: DataFrame, events: DataFrame) -> DataFrame:
    """``kind``, ``row_id`` and upload ``body`` of every session that would be accepted, scans by event id.

    Scans are gathered only for sessions with few enough of them to fit in a
    body, so no task holds more than the size limit for one session.
    """
    scans = materialize(distinct_events(events.select("id", "session_id", "card_uid", "scanned_at")))
    fitting = scans.groupBy("session_id").agg(F.count(F.lit(1)).alias("n")).where(
        F.col("n") <= MAX_BODY_BYTES // len(SHORTEST_SCAN))
    lists = scans.join(materialize(fitting.select("session_id")), "session_id", "left_semi").groupBy("session_id").agg(
        F.sort_array(F.collect_list(F.struct("id", "card_uid", "scanned_at"))).alias("scans"))
    stored = sessions.join(lists.withColumnRenamed("session_id", "id"), "id").withColumns(
        {"decoded": F.lit(True), "_room": F.col("room"), "_source": F.col("source"), "_scans": F.col("scans")})
    checked = clean.validate_sessions(clean.normalize_sessions(stored))
    listed = F.transform("_scans", lambda s: _object(card_uid=json_string(s["card_uid"]), scanned_at=_time(s["scanned_at"])))
    return _accepted(checked, "session", _object(
        room=json_string(F.col("_room")), source=json_string(F.col("_source")), started_at=_time(F.col("started_at")),
        finished_at=_time(F.col("finished_at")), scans=F.concat(F.lit("["), F.array_join(listed, ","), F.lit("]"))))
