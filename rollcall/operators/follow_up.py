"""Reports that name students to follow up: missed lessons, mistyped cards, cards used in two places."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollcall.functions.times import (
    MICROS_PER_HOUR, floor_div, is_zero_time, iso_week_start, seconds_between, utc_date,
)
from rollcall.operators.joins import WIDE_BROADCAST_ROW_LIMIT, bounded_broadcast
from rollcall.operators.keys import materialize
from rollcall.operators.reports import distinct_events, events_with_sessions

MICROS_PER_MINUTE = 60_000_000


def cards_in_two_rooms(events: DataFrame, sessions: DataFrame, seconds: int = 60) -> DataFrame:
    """Scans less than ``seconds`` after the same student's previous scan in another room.

    Only a student's directly preceding scan counts (by time, then id). Each
    student's scans are cut into UTC hours, and an hour also sees the scans of
    the last ``seconds`` before it, so a busy card spreads over many tasks.
    """
    if not 0 < seconds <= 3600:
        raise ValueError("seconds must be between 1 and 3600: an hour looks back into one hour only")
    real = events_with_sessions(events, sessions, "room").where(~is_zero_time(F.col("scanned_at")))
    micros = F.unix_micros("scanned_at")
    hour = floor_div(micros, MICROS_PER_HOUR)
    reaches_next = floor_div(micros + F.lit(seconds * 1_000_000), MICROS_PER_HOUR)
    seen = real.select("id", "student_id", "room", "scanned_at", hour.alias("own_hour"),
                       F.explode(F.sequence(hour, reaches_next)).alias("hour"))
    order = Window.partitionBy("student_id", "hour").orderBy("scanned_at", "id")
    before = F.lag(F.struct("id", "room", "scanned_at")).over(order)
    apart = seconds_between(F.col("scanned_at"), F.col("before.scanned_at"))
    return (
        seen.withColumn("before", before)
        .where((F.col("hour") == F.col("own_hour")) & (F.col("before.room") != F.col("room")) & (apart < seconds))
        .select(F.col("id").alias("event_id"), "student_id", "room", "scanned_at",
                F.col("before.id").alias("previous_event_id"), F.col("before.room").alias("previous_room"),
                F.col("before.scanned_at").alias("previous_scanned_at"), apart.alias("seconds_apart"))
    )


def group_sessions(sessions: DataFrame, timetable: DataFrame) -> DataFrame:
    """``session_id``, ``group_name`` and ``week_start`` of every session held in a booking of the group.

    The session starts in the booked room, on its weekday, within its days and
    its minutes (UTC). Several bookings of one group count once.
    """
    day = utc_date(F.col("started_at"))
    started = sessions.select(
        F.col("id").alias("session_id"), "room", day.alias("day"),
        (F.weekday(day) + 1).alias("weekday"), iso_week_start(day).alias("week_start"),
        F.pmod(floor_div(F.unix_micros("started_at"), MICROS_PER_MINUTE), F.lit(24 * 60)).alias("minute"))
    bookings = timetable.select("group_name", "room", "weekday", "start_time", "end_time", "first_day", "last_day")
    held = started.join(bounded_broadcast(bookings, WIDE_BROADCAST_ROW_LIMIT), ["room", "weekday"]).where(
        F.col("day").between(F.col("first_day"), F.col("last_day"))
        & (F.col("start_time") <= F.col("minute")) & (F.col("minute") < F.col("end_time")))
    return held.select("session_id", "group_name", "week_start").distinct()


def student_absences(students: DataFrame, sessions: DataFrame, events: DataFrame, timetable: DataFrame) -> DataFrame:
    """Per student and ISO week: sessions of the student's group, and those without a scan of the student.

    Sessions are counted per group and attended ones per student, so students
    are never paired with single sessions.
    """
    held = group_sessions(sessions, timetable)
    members = students.select(F.col("id").alias("student_id"), "group_name")
    planned = members.join(held.groupBy("group_name", "week_start").agg(F.count(F.lit(1)).alias("sessions")), "group_name")
    scanned = events.select("session_id", "student_id").distinct()
    attended = (
        scanned.join(bounded_broadcast(members, WIDE_BROADCAST_ROW_LIMIT), "student_id")
        .join(held, ["session_id", "group_name"])
        .groupBy("student_id", "week_start").agg(F.count(F.lit(1)).alias("attended")))
    return planned.join(attended, ["student_id", "week_start"], "left").select(
        "student_id", "week_start", "sessions",
        (F.col("sessions") - F.coalesce("attended", F.lit(0))).alias("missed"))


def unrecorded_lessons(sessions: DataFrame, timetable: DataFrame) -> DataFrame:
    """Lessons of the timetable that no stored session recorded: ``day``, ``room``, ``start_time`` and their ``groups``.

    Only days from the first to the last session's count. Bookings of one room, day and start are one lesson, and a
    session records it by starting (UTC) in the room before the last of them ends. Bookings without a room are left out.
    """
    day = utc_date(F.col("started_at"))
    first, last = sessions.agg(F.min(day), F.max(day)).first()
    begin, end = F.greatest("first_day", F.lit(first).cast("date")), F.least("last_day", F.lit(last).cast("date"))
    begin = F.date_add(begin, F.pmod(F.col("weekday") - 1 - F.weekday(begin), F.lit(7)).cast("int"))
    held = timetable.where(F.col("room").isNotNull() & F.lit(first is not None) & (begin <= end)).withColumn(
        "day", F.explode(F.sequence(begin, end, F.expr("interval 7 days"))))
    lessons = held.groupBy("day", "room", "start_time").agg(
        F.sort_array(F.collect_set("group_name")).alias("groups"), F.max("end_time").alias("end_time"))
    started = sessions.select("room", day.alias("day"), F.pmod(
        floor_div(F.unix_micros("started_at"), MICROS_PER_MINUTE), F.lit(24 * 60)).alias("minute"))
    recorded = ((lessons["day"] == started["day"]) & (lessons["room"] == started["room"])
                & (lessons["start_time"] <= started["minute"]) & (started["minute"] < lessons["end_time"]))
    return lessons.join(started, recorded, "left_anti").select("day", "room", "start_time", "groups")


def scanned_together(events: DataFrame, sessions: DataFrame, seconds: int = 10, least_sessions: int = 3) -> DataFrame:
    """Pairs of students scanned at most ``seconds`` apart in at least ``least_sessions`` sessions.

    ``shared_sessions`` counts the sessions in which both were scanned at all. A student's scans are reduced to the first and
    last in every stretch of ``seconds``, so students are only paired within a stretch and with the one after it,
    however often they are scanned. Copies of an event change neither, so they need not be dropped first.
    """
    known = sessions.select(F.col("id").alias("session_id")).where(F.col("session_id").isNotNull())
    real = events.where(~is_zero_time(F.col("scanned_at")) & F.col("student_id").isNotNull()).join(
        bounded_broadcast(known, upper_bound=sessions), "session_id", "left_semi")
    width = seconds * 1_000_000
    micros = F.unix_micros("scanned_at")
    scans = materialize(real.groupBy("session_id", "student_id", floor_div(micros, width).alias("stretch")).agg(
        F.min(micros).alias("first"), F.max(micros).alias("last")))
    same = scans.select("session_id", "stretch", F.col("student_id").alias("one"), F.col("last").alias("one_last"), F.lit(True).alias("same"))
    earlier = same.withColumns({"stretch": F.col("stretch") + 1, "same": F.lit(False)})
    met = scans.join(same.union(earlier), ["session_id", "stretch"]).where(F.when(
        F.col("same"), F.col("one") < F.col("student_id")).otherwise(
        (F.col("one") != F.col("student_id")) & (F.col("first") - F.col("one_last") <= width)))
    close = met.select("session_id", F.least("one", "student_id").alias("student_a"), F.greatest("one", "student_id").alias("student_b"))
    pairs = materialize(close.distinct().groupBy("student_a", "student_b").agg(
        F.count(F.lit(1)).alias("close_sessions")).where(F.col("close_sessions") >= least_sessions))
    either = materialize(pairs.select(F.explode(F.array("student_a", "student_b")).alias("student_id")).distinct())
    visits = materialize(scans.join(bounded_broadcast(either), "student_id", "left_semi").select("student_id", "session_id").distinct())
    return _shared_sessions(pairs, visits)


def _shared_sessions(pairs: DataFrame, visits: DataFrame) -> DataFrame:
    """Add ``shared_sessions`` to each pair: the sessions that both students visited.

    Only the sessions of the student with fewer of them are looked up among the other's, so a card scanned in almost
    every session costs no more than its partners' sessions.
    """
    visited = visits.groupBy("student_id").agg(F.count(F.lit(1)).alias("n"))
    sized = pairs.join(visited.select(F.col("student_id").alias("student_a"), F.col("n").alias("n_a")), "student_a").join(
        visited.select(F.col("student_id").alias("student_b"), F.col("n").alias("n_b")), "student_b")
    fewer = F.col("n_a") <= F.col("n_b")
    looked_up = sized.select(
        "student_a", "student_b", "close_sessions", F.when(fewer, F.col("student_a")).otherwise(F.col("student_b")).alias("student_id"),
        F.when(fewer, F.col("student_b")).otherwise(F.col("student_a")).alias("other")).join(visits, "student_id").drop("student_id")
    shared = looked_up.join(visits.withColumnRenamed("student_id", "other"), ["other", "session_id"])
    return shared.groupBy("student_a", "student_b", "close_sessions").agg(F.count(F.lit(1)).alias("shared_sessions"))


def _with_gap(card: Column, mark: str) -> Column:
    """The card once per position, with the character there replaced by ``mark``."""
    return F.transform(F.sequence(F.lit(1), F.length(card)), lambda i: F.concat(
        card.substr(F.lit(1), i - 1), F.lit(mark), card.substr(i + 1, F.length(card))))


def suggest_card_owners(unknown: DataFrame, students: DataFrame, events: DataFrame) -> DataFrame:
    """Roster students whose card becomes an unknown scanned card by changing, adding or removing one character.

    Cards meet on short keys instead of being compared with each other: with
    one character masked (a change), or one left out on either side (an added
    or removed one). ``scans`` counts the unknown card's scans and
    ``student_events`` the stored events of the student.
    """
    def keys(cards: DataFrame, name: str, longer: str, shorter: str) -> DataFrame:
        card = F.col("card_uid")
        removed = F.transform(_with_gap(card, ""), lambda c: F.concat(F.lit(longer), c))
        every = F.concat(_with_gap(card, "?"), removed, F.array(F.concat(F.lit(shorter), card)))
        keyed = cards.where(F.length(card) > 0).withColumn("key", F.explode(F.array_distinct(every)))
        return keyed.select(card.alias(name), "key")

    scanned = materialize(unknown.groupBy("card_uid").agg(F.count(F.lit(1)).alias("scans")))
    roster = students.select("card_uid").distinct()
    pairs = keys(scanned, "card_uid", "-", "+").join(
        keys(roster, "student_card", "+", "-"), "key").select("card_uid", "student_card").distinct()
    used = distinct_events(events.select("id", "student_id")).groupBy("student_id").agg(
        F.count(F.lit(1)).alias("student_events"))
    owners = students.select(F.col("id").alias("student_id"), F.col("card_uid").alias("student_card"))
    return (
        pairs.join(scanned, "card_uid").join(owners, "student_card").join(used, "student_id", "left")
        .select("card_uid", "student_id", "student_card", "scans",
                F.coalesce("student_events", F.lit(0)).cast("long").alias("student_events")))
