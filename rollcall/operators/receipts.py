"""Per-upload results: saved scans, unknown cards in scan order, matched scans."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HEADER = ("received_at", "room", "source", "started_at", "finished_at")


def session_results(looked_up: DataFrame) -> DataFrame:
    """Aggregate looked-up scans back to one row per upload.

    ``looked_up`` has one row per scan (request_id, scan_pos, card_uid,
    scanned_at, student_id or null, plus the header columns). Output columns:
    the header, ``saved_events`` (matched scans, repeats counted),
    ``not_found_cards`` (unmatched cards in scan order, ``[]`` when none) and
    ``matched`` (the matched scans in scan order). Each group is one upload,
    bounded by the body size limit, and grouping by ``request_id`` reuses the
    partitioning of the de-duplicated requests.
    """
    missing = F.when(F.col("student_id").isNull(), F.struct("scan_pos", "card_uid"))
    hit = F.when(F.col("student_id").isNotNull(),
                 F.struct("scan_pos", "student_id", "card_uid", "scanned_at"))
    grouped = looked_up.groupBy("request_id").agg(
        *[F.first(c).alias(c) for c in HEADER],
        F.count("student_id").alias("saved_events"),
        F.array_sort(F.collect_list(missing)).alias("_missing"),
        F.array_sort(F.collect_list(hit)).alias("matched"),
    )
    return grouped.withColumn(
        "not_found_cards", F.transform("_missing", lambda m: m["card_uid"])
    ).drop("_missing")


def session_receipts(looked_up: DataFrame) -> DataFrame:
    """request_id, saved_events, not_found_cards for every accepted upload."""
    return session_results(looked_up).select("request_id", "saved_events", "not_found_cards")
