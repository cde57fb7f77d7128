"""Match cards against the roster and find registration conflicts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.operators.joins import WIDE_BROADCAST_ROW_LIMIT, bounded_broadcast
from rollcall.operators.keys import materialize


def roster_cards(students: DataFrame) -> DataFrame:
    """One row per roster card: the holder with the lowest id wins.

    Columns: card_uid, student_id, full_name, course, group_name. A partial
    aggregation, so a card held by many rows costs no more than any other.
    """
    best = F.min(F.struct("id", "full_name", "course", "group_name")).alias("holder")
    return (
        students.where(F.col("card_uid").isNotNull())
        .groupBy("card_uid").agg(best)
        .select("card_uid",
                F.col("holder.id").alias("student_id"),
                F.col("holder.full_name").alias("full_name"),
                F.col("holder.course").alias("course"),
                F.col("holder.group_name").alias("group_name"))
    )


def card_holders(students: DataFrame) -> DataFrame:
    """card_uid -> lowest student id, broadcast when the roster is proven small."""
    return bounded_broadcast(roster_cards(students).select("card_uid", "student_id"), upper_bound=students)


def lookup_students(scans: DataFrame, students: DataFrame) -> DataFrame:
    """Attach the holder of each scan's exact card, or nulls for an unknown card.

    Adds student_id (lowest id holding the card), full_name, course and
    group_name; the per-card table is broadcast when proven small.
    """
    return scans.join(bounded_broadcast(roster_cards(students), WIDE_BROADCAST_ROW_LIMIT, upper_bound=students),
                      "card_uid", "left")


def match_scans(scans: DataFrame, students: DataFrame) -> DataFrame:
    """Scans whose card is on the roster, with the holder's ``student_id``."""
    return scans.join(card_holders(students), "card_uid", "inner")


def unknown_scans(scans: DataFrame, students: DataFrame) -> DataFrame:
    """Scans whose card is on no roster row, repeats included."""
    return scans.join(card_holders(students).select("card_uid"), "card_uid", "left_anti")


def lookup_cards(scans: DataFrame, students: DataFrame) -> DataFrame:
    """Per distinct scanned card: its holder (or nulls) and how often it was scanned.

    Both sides are aggregated by card first, so the join is between two
    card-partitioned inputs and no scan row crosses the network.
    """
    counts = scans.groupBy("card_uid").agg(F.count(F.lit(1)).alias("scans"))
    return counts.join(roster_cards(students), "card_uid", "left").select(
        "card_uid", "student_id", "full_name", "course", "group_name", "scans")


def card_conflicts(candidates: DataFrame, students: DataFrame) -> DataFrame:
    """Valid registrations refused because their card is already taken.

    ``candidates`` are valid, distinct registrations (request_id, card_uid).
    A card on the roster is taken by its lowest-id holder; otherwise the
    lowest request_id among candidates claims it and every later candidate
    conflicts with that one. The per-card tables are written before they are
    joined, so AQE can split a card sent by many requests.
    """
    first_claim = candidates.groupBy("card_uid").agg(F.min("request_id").alias("first_request_id"))
    holders = card_holders(students).withColumnRenamed("student_id", "taken_by_student_id")
    decided = (
        candidates.join(materialize(first_claim), "card_uid", "left")
        .join(holders, "card_uid", "left")
        .withColumn(
            "taken_by_request_id",
            F.when(F.col("taken_by_student_id").isNull()
                   & (F.col("first_request_id") < F.col("request_id")), F.col("first_request_id")),
        )
    )
    return decided.where(
        F.col("taken_by_student_id").isNotNull() | F.col("taken_by_request_id").isNotNull()
    ).select("request_id", "card_uid", "taken_by_student_id", "taken_by_request_id")
