"""Attendance reports over the stored tables.

Stored events may repeat a whole row (same id) and may point at sessions or
students that do not exist. Reports count an event once and, where they say
so, only when its session (and student) exists. Aggregations are partial
(map-side) so a hot key such as the service card adds no straggler task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollcall.functions.times import (
    MICROS_PER_DAY, floor_div, iso_week_start, is_zero_time, month_start, seconds_between, utc_date,
)
from rollcall.operators import joins
from rollcall.operators.joins import bounded_broadcast, has_at_most, tasks_for
from rollcall.operators.keys import materialize


def distinct_events(events: DataFrame, tasks: int | None = None) -> DataFrame:
    """One row per event id; repeated rows of an id are copies.

    Copies share their session, so they meet by session where it is given: what follows can then group by session
    without moving the rows again. A session is one upload of limited size, so none is too large for a task, and the number
    of tasks follows the number of events.
    """
    keys = [c for c in ("session_id", "id") if c in events.columns]
    return events.repartition(tasks or tasks_for(events), keys[0]).dropDuplicates(keys)


def join_sessions(rows: DataFrame, sessions: DataFrame, tasks: int, *session_cols: str) -> DataFrame:
    """Keep rows whose session exists, adding the named session columns.

    Session ids are unique in the stored table, so the join adds no rows; the
    session side is broadcast only when its size is proven small. Otherwise both
    sides are dealt to ``tasks`` by session, which moves no rows that already are.
    """
    s = sessions.where(F.col("id").isNotNull()).select(F.col("id").alias("session_id"), *session_cols)
    if has_at_most(sessions, joins.BROADCAST_ROW_LIMIT):
        return rows.join(F.broadcast(s), "session_id")
    return rows.repartition(tasks, "session_id").join(s.repartition(tasks, "session_id"), "session_id")


def events_with_sessions(events: DataFrame, sessions: DataFrame, *session_cols: str) -> DataFrame:
    """Distinct events whose session exists, with the named session columns."""
    tasks = tasks_for(events)
    return join_sessions(distinct_events(events, tasks), sessions, tasks, *session_cols)


def existing_students(events: DataFrame, students: DataFrame, *student_cols: str) -> DataFrame:
    """Keep events whose student exists, adding the named student columns (ids are unique)."""
    st = students.where(F.col("id").isNotNull()).select(F.col("id").alias("student_id"), *student_cols)
    return events.join(bounded_broadcast(st, upper_bound=students), "student_id", "inner")


def without_unknown_students(events: DataFrame, students: DataFrame, tasks: int) -> DataFrame:
    """Keep events whose student exists.

    A roster too large to broadcast is compared once with the distinct students scanned. Usually few of them are unknown, and
    only those are looked up, so the events stay where they are and a card with very many scans is not gathered in one task.
    """
    roster = students.select(F.col("id").alias("student_id"))
    if has_at_most(students, joins.BROADCAST_ROW_LIMIT):
        return events.join(F.broadcast(roster), "student_id", "left_semi")
    scanned = events.select("session_id", "student_id").repartition(tasks, "session_id").select("student_id").distinct()
    unknown = materialize(scanned.join(roster, "student_id", "left_anti"))
    return events.where(F.col("student_id").isNotNull()).join(bounded_broadcast(unknown), "student_id", "left_anti")


def _with_students(totals: DataFrame, scans: DataFrame, tasks: int, *keys: str) -> DataFrame:
    """Add the distinct ``students`` of ``scans`` per ``keys`` to ``totals``, which has one row for the same keys."""
    people = scans.select(*keys, "student_id").repartition(tasks, *keys, "student_id").distinct().groupBy(*keys).agg(
        F.count("student_id").alias("students"))
    both = totals.unionByName(people, allowMissingColumns=True)
    return both.groupBy(*keys).agg(*(F.sum(c).alias(c) for c in ["students", *totals.drop(*keys).columns]))


def _non_zero(c):
    return F.when(~is_zero_time(c), c)


# ---------------------------------------------------------------- sessions and students


def sessions_without_events(sessions: DataFrame, events: DataFrame) -> DataFrame:
    return sessions.join(events.select(F.col("session_id").alias("id")).distinct(), "id", "left_anti") \
        .select(F.col("id").alias("session_id"), "room", "source", "started_at", "finished_at")


def students_never_scanned(students: DataFrame, events: DataFrame) -> DataFrame:
    return students.join(events.select(F.col("student_id").alias("id")).distinct(), "id", "left_anti") \
        .select(F.col("id").alias("student_id"), "card_uid", "group_name", "course", "created_at")


def roster_by_group_course(students: DataFrame) -> DataFrame:
    return students.groupBy("group_name", "course").agg(
        F.count(F.lit(1)).alias("students"),
        F.min("created_at").alias("first_registered"),
        F.max("created_at").alias("last_registered"))


def _per_student(events: DataFrame, sessions: DataFrame) -> DataFrame:
    return events_with_sessions(events, sessions).groupBy("student_id").agg(
        F.countDistinct("session_id").alias("sessions"),
        F.count(F.lit(1)).alias("events"),
        F.min(_non_zero(F.col("scanned_at"))).alias("first_seen"),
        F.max(_non_zero(F.col("scanned_at"))).alias("last_seen"))


def course_attendance_summary(students: DataFrame, events: DataFrame, sessions: DataFrame) -> DataFrame:
    per = _per_student(events, sessions)
    joined = students.select(F.col("id").alias("student_id"), "course").join(per, "student_id", "left")
    return joined.groupBy("course").agg(
        F.count(F.lit(1)).alias("students"),
        F.count(F.when(F.col("events") > 0, True)).alias("seen"),
        F.coalesce(F.sum("events"), F.lit(0)).cast("bigint").alias("events"),
        F.avg(F.coalesce(F.col("sessions"), F.lit(0))).cast("double").alias("avg_sessions"))


def student_attendance(students: DataFrame, events: DataFrame, sessions: DataFrame) -> DataFrame:
    per = _per_student(events, sessions)
    return students.select(F.col("id").alias("student_id")) \
        .join(per, "student_id", "left").select(
            "student_id",
            F.coalesce("sessions", F.lit(0)).cast("bigint").alias("sessions"),
            F.coalesce("events", F.lit(0)).cast("bigint").alias("events"),
            "first_seen", "last_seen")


def weekly_student_sessions(events: DataFrame, sessions: DataFrame) -> DataFrame:
    ev = events_with_sessions(events, sessions, "started_at")
    return ev.groupBy("student_id", iso_week_start(utc_date(F.col("started_at"))).alias("week_start")).agg(
        F.countDistinct("session_id").alias("sessions"), F.count(F.lit(1)).alias("scans"))


def session_attendance(sessions: DataFrame, events: DataFrame) -> DataFrame:
    per = distinct_events(events).groupBy("session_id").agg(
        F.count(F.lit(1)).alias("events"), F.countDistinct("student_id").alias("students"))
    return sessions.select(F.col("id").alias("session_id"), "room", "source", "started_at", "finished_at") \
        .join(per, "session_id", "left").select(
            "session_id", "room", "source", "started_at", "finished_at",
            F.coalesce("events", F.lit(0)).cast("bigint").alias("events"),
            F.coalesce("students", F.lit(0)).cast("bigint").alias("students"),
            (F.coalesce("events", F.lit(0)) - F.coalesce("students", F.lit(0))).cast("bigint")
            .alias("repeated_scans"))


def presence_per_session(events: DataFrame, sessions: DataFrame) -> DataFrame:
    """One row per (session, student): scans, first and last real scan, first event."""
    ev = events_with_sessions(events, sessions)
    zero = is_zero_time(F.col("scanned_at"))
    first = F.min(F.struct(zero.cast("int").alias("z"), F.col("scanned_at").alias("t"), F.col("id").alias("i")))
    return ev.groupBy("session_id", "student_id").agg(
        F.count(F.lit(1)).alias("scans"),
        F.min(_non_zero(F.col("scanned_at"))).alias("first_scan"),
        F.max(_non_zero(F.col("scanned_at"))).alias("last_scan"),
        first["i"].alias("first_event_id"))


def daily_active_students(events: DataFrame, sessions: DataFrame, students: DataFrame) -> DataFrame:
    """Events are counted per session before they meet the sessions; only students need all scans of a day together."""
    tasks, day = tasks_for(events), utc_date(F.col("started_at")).alias("day")
    known = without_unknown_students(events, students, tasks)
    per_session = distinct_events(known, tasks).groupBy("session_id").agg(F.count(F.lit(1)).alias("events"))
    totals = join_sessions(per_session, sessions, tasks, "started_at", "room").groupBy(day).agg(
        F.countDistinct("session_id").alias("sessions"), F.countDistinct("room").alias("rooms"), F.sum("events").alias("events"))
    scans = join_sessions(known.select("session_id", "student_id"), sessions, tasks, "started_at")
    return _with_students(totals, scans.select(day, "student_id"), tasks, "day")


def group_daily_attendance(students: DataFrame, events: DataFrame, sessions: DataFrame) -> DataFrame:
    ev = existing_students(events_with_sessions(events, sessions, "started_at"), students, "group_name")
    return ev.groupBy("group_name", utc_date(F.col("started_at")).alias("day")).agg(
        F.countDistinct("student_id").alias("students"),
        F.countDistinct("session_id").alias("sessions"),
        F.count(F.lit(1)).alias("events"))


def source_daily_activity(events: DataFrame, sessions: DataFrame) -> DataFrame:
    """Events are counted per session and day before they meet the sessions, as in :func:`daily_active_students`."""
    tasks, day = tasks_for(events), utc_date(F.col("scanned_at")).alias("day")
    real = events.where(~is_zero_time(F.col("scanned_at")))
    per_session = distinct_events(real, tasks).groupBy("session_id", day).agg(F.count(F.lit(1)).alias("events"))
    totals = join_sessions(per_session, sessions, tasks, "source").groupBy("source", "day").agg(
        F.sum("events").alias("events"), F.countDistinct("session_id").alias("sessions"))
    scans = join_sessions(real.select("session_id", "student_id", day), sessions, tasks, "source")
    return _with_students(totals, scans, tasks, "source", "day").select("source", "day", "events", "students", "sessions")


def distinct_estimate(c: str, lg_k: int = 14):
    """Estimated distinct count from a mergeable HLL sketch.

    The sketch keeps exact hashes while a group is small and switches to
    2**lg_k registers when it grows (about 0.8% relative error at lg_k=14),
    so small groups stay exact and large ones cost a fixed few kilobytes.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_k)).cast("double")


def approx_distinct_students_per_room(events: DataFrame, sessions: DataFrame) -> DataFrame:
    ev = events_with_sessions(events, sessions, "room", "started_at")
    return ev.groupBy("room", month_start(utc_date(F.col("started_at"))).alias("month")).agg(
        F.count(F.lit(1)).alias("events"), distinct_estimate("student_id").alias("students_est"))


def card_history(students: DataFrame, events: DataFrame, sessions: DataFrame) -> DataFrame:
    """Every roster holder of each card held by two or more roster rows.

    One row per (card, holder): registration time, and the events stored for
    that holder under that card (distinct, of existing sessions) with their
    first and last real scan. ``credited`` says whether the holder is the one
    scans are credited to (the lowest id holding the card).
    """
    shared = students.where(F.col("card_uid").isNotNull()).groupBy("card_uid").agg(
        F.count(F.lit(1)).alias("_holders"), F.min("id").alias("_credited")).where(F.col("_holders") > 1)
    holders = students.join(shared, "card_uid", "left_semi").select(
        "card_uid", F.col("id").alias("student_id"), F.col("created_at").alias("registered_at"))
    scanned = events_with_sessions(events, sessions).groupBy("card_uid", "student_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.min(_non_zero(F.col("scanned_at"))).alias("first_scan"),
        F.max(_non_zero(F.col("scanned_at"))).alias("last_scan"))
    return (
        holders.join(scanned, ["card_uid", "student_id"], "left")
        .join(shared.select("card_uid", "_credited"), "card_uid")
        .select("card_uid", "student_id", "registered_at",
                F.coalesce("events", F.lit(0)).cast("bigint").alias("events"), "first_scan", "last_scan",
                (F.col("student_id") == F.col("_credited")).alias("credited"))
    )


# ---------------------------------------------------------------- scan times


def _scan_flags(ev: DataFrame) -> DataFrame:
    """Flag real (non-zero) scans before the start and after a known end.

    A scan of a session that ends before it starts can be both.
    """
    real = ~is_zero_time(F.col("scanned_at"))
    return ev.withColumns({
        "_before": real & (F.col("scanned_at") < F.col("started_at")),
        "_after": real & F.col("finished_at").isNotNull() & (F.col("scanned_at") > F.col("finished_at")),
    })


def scans_outside_bounds(events: DataFrame, sessions: DataFrame) -> DataFrame:
    """Real scans outside their session; minutes to the nearer broken bound."""
    ev = _scan_flags(events_with_sessions(events, sessions, "started_at", "finished_at"))
    early = F.when(F.col("_before"), seconds_between(F.col("started_at"), F.col("scanned_at")))
    late = F.when(F.col("_after"), seconds_between(F.col("scanned_at"), F.col("finished_at")))
    return ev.where(F.col("_before") | F.col("_after")).select(
        F.col("id").alias("event_id"), "session_id", "student_id", "scanned_at", "started_at",
        "finished_at", F.when(F.col("_before"), F.lit("before")).otherwise(F.lit("after")).alias("side"),
        (F.least(early, late) / F.lit(60.0)).alias("minutes_outside"))


def scan_time_quality(events: DataFrame, sessions: DataFrame) -> DataFrame:
    ev = _scan_flags(events_with_sessions(events, sessions, "source", "started_at", "finished_at"))
    agg = ev.groupBy("source").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(is_zero_time(F.col("scanned_at"))).alias("zero_time"),
        F.count_if(F.col("_before")).alias("before_start"),
        F.count_if(F.col("_after")).alias("after_end"))
    return agg.withColumn(
        "bad_share", (F.col("zero_time") + F.col("before_start") + F.col("after_end")) / F.col("events"))


# ---------------------------------------------------------------- rooms


def room_daily_usage(sessions: DataFrame) -> DataFrame:
    booked = F.col("finished_at").isNotNull() & (F.col("finished_at") >= F.col("started_at"))
    minutes = F.when(booked, seconds_between(F.col("finished_at"), F.col("started_at")) / F.lit(60.0))
    return sessions.groupBy("room", utc_date(F.col("started_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.coalesce(F.sum(minutes), F.lit(0.0)).alias("minutes"),
        F.min("started_at").alias("first_start"),
        F.max("finished_at").alias("last_end"))


def _day_pieces(sessions: DataFrame, key: str) -> DataFrame:
    """Cut each positive-length session into one piece per UTC day it covers.

    Columns: ``key``, id, d (epoch day), s and e (piece bounds, epoch micros).
    """
    s = sessions.where(F.col("finished_at").isNotNull() & (F.col("finished_at") > F.col("started_at")))
    start_us, end_us = F.unix_micros("started_at"), F.unix_micros("finished_at")
    days = s.select(key, "id", start_us.alias("s"), end_us.alias("e"),
                    F.explode(F.sequence(floor_div(start_us, MICROS_PER_DAY),
                                         floor_div(end_us - F.lit(1), MICROS_PER_DAY))).alias("d"))
    day0 = F.col("d") * F.lit(MICROS_PER_DAY)
    return days.select(key, "id", "d", F.greatest(F.col("s"), day0).alias("s"),
                       F.least(F.col("e"), day0 + F.lit(MICROS_PER_DAY)).alias("e"))


def reader_overlaps(sessions: DataFrame) -> DataFrame:
    """Stored sessions whose reader was in another session at the same time.

    Sessions are half-open [started_at, finished_at); empty, open-ended and
    reversed ones cannot overlap. Per (reader, UTC day), pieces ordered by
    start overlap a neighbour when an earlier piece ends after this start or
    the next piece starts before this end, so no pairs are formed and a busy
    reader is split by day.
    """
    pieces = _day_pieces(sessions, "source")
    w = Window.partitionBy("source", "d").orderBy("s", "id")
    earlier_end = F.max("e").over(w.rowsBetween(Window.unboundedPreceding, -1))
    hits = (pieces.withColumn("_hit", (earlier_end > F.col("s")) | (F.lead("s").over(w) < F.col("e")))
            .where("_hit").select("id").distinct())
    return sessions.join(hits, "id", "left_semi").select(
        F.col("id").alias("session_id"), "source", "room", "started_at", "finished_at")


def room_peak_concurrency(sessions: DataFrame) -> DataFrame:
    """Per room and UTC day, the most sessions in progress at one instant.

    Each session is cut into one piece per UTC day it covers; each piece adds
    +1 at its start and -1 at its end, and a running sum per (room, day),
    with ends before starts at the same instant, gives the count in progress.
    Windows are per (room, day), so a busy room is split by day.
    """
    pieces = _day_pieces(sessions, "room")
    marks = pieces.select("room", "d", F.explode(F.array(
        F.struct(F.col("s").alias("t"), F.lit(1).alias("delta")),
        F.struct(F.col("e").alias("t"), F.lit(-1).alias("delta")))).alias("m")
    ).select("room", "d", "m.t", "m.delta")
    w = Window.partitionBy("room", "d").orderBy("t", "delta").rowsBetween(Window.unboundedPreceding, 0)
    running = marks.withColumn("open", F.sum("delta").over(w))
    return running.groupBy("room", "d").agg(F.max("open").cast("bigint").alias("peak")).select(
        "room", F.date_from_unix_date(F.col("d").cast("int")).alias("day"), "peak")
