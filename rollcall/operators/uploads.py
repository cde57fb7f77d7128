"""Reports over the session upload log itself (before anything is stored).

Inputs are prepared uploads (decoded, normalized, validated, one row per
request_id) and their scans as :func:`rollcall.plans.intake.accepted_scans`
gives them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollcall.functions.text import trim_space
from rollcall.functions.times import is_zero_time, seconds_between, utc_date, utc_hour
from rollcall.operators.joins import bounded_broadcast
from rollcall.operators.keys import materialize
from rollcall.operators.reports import distinct_estimate
from rollcall.operators.roster import roster_cards

def accepted(prepared: DataFrame) -> DataFrame:
    return prepared.where(F.col("error").isNull())


def duplicate_session_uploads(prepared: DataFrame) -> DataFrame:
    """Sets of accepted uploads with identical normalized content.

    Content is room, source, both bounds and the ordered list of
    (card, scanned_at). A 64-bit content hash first finds the hashes shared
    by two or more uploads (only ids and hashes move); just those uploads
    are then grouped by their whole content, so equality is decided exactly
    and the full scan lists of unique uploads never cross the network.
    """
    content = accepted(prepared).select(
        "request_id", "room", "source", "started_at", "finished_at",
        F.transform("scans", lambda s: F.struct(s["card_uid"], s["scanned_at"])).alias("scans"))
    hashed = content.withColumn("_h", F.xxhash64("room", "source", "started_at", "finished_at", "scans"))
    shared = hashed.groupBy("_h").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).select("_h")
    suspects = hashed.join(shared, "_h", "left_semi")
    return (
        suspects.groupBy("_h", "room", "source", "started_at", "finished_at", "scans")
        .agg(F.count(F.lit(1)).alias("copies"), F.array_sort(F.collect_list("request_id")).alias("request_ids"))
        .where(F.col("copies") >= 2)
        .select(F.col("request_ids")[0].alias("first_request_id"), "copies", "request_ids")
    )


def repeated_uploads(prepared: DataFrame) -> DataFrame:
    """Accepted uploads whose content an upload with a lower ``first_request_id`` already had.

    Content is compared as in :func:`duplicate_session_uploads`, by its SHA-256. Only digests and ids move, and the
    lowest id of a content is a partial aggregation, so one sent by very many requests costs no more than others.
    """
    content = F.to_json(F.struct(
        "room", "source", F.unix_micros("started_at").alias("start"), F.unix_micros("finished_at").alias("end"),
        F.transform("scans", lambda s: F.struct(s["card_uid"], F.unix_micros(s["scanned_at"]))).alias("scans")))
    digests = materialize(accepted(prepared).select("request_id", F.sha2(content, 256).alias("digest")))
    shared = digests.groupBy("digest").agg(F.min("request_id").alias("first_request_id"), F.count(F.lit(1)).alias("copies"))
    first = materialize(shared.where("copies > 1").drop("copies"))
    return digests.join(bounded_broadcast(first), "digest").where("request_id > first_request_id").drop("digest")


def upload_delays(prepared: DataFrame) -> DataFrame:
    """Accepted uploads with delay_s = received_at - finished_at in seconds."""
    return accepted(prepared).select(
        "request_id", "source", "finished_at", "received_at",
        seconds_between(F.col("received_at"), F.col("finished_at")).alias("delay_s"))


def late_uploads(prepared: DataFrame, hours: float = 24.0) -> DataFrame:
    d = upload_delays(prepared)
    return d.where(F.col("delay_s") > F.lit(hours * 3600.0)).select(
        "request_id", "source", "finished_at", "received_at",
        (F.col("delay_s") / F.lit(3600.0)).alias("delay_hours"))


def upload_delay_by_source(prepared: DataFrame) -> DataFrame:
    return upload_delays(prepared).groupBy("source").agg(
        F.count(F.lit(1)).alias("uploads"),
        F.avg("delay_s").alias("avg_delay_s"),
        F.max("delay_s").alias("max_delay_s"),
        F.min("delay_s").alias("min_delay_s"))


def upload_delay_quantiles(prepared: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th percentile of upload delay per reader.

    ``percentile_approx`` keeps a bounded sketch per reader and merges partial
    sketches, so no reader's delays are gathered in one place.
    """
    q = F.percentile_approx("delay_s", [0.5, 0.95], accuracy)
    return upload_delays(prepared).groupBy("source").agg(
        F.count(F.lit(1)).alias("uploads"), q.alias("_q")).select(
        "source", "uploads", F.col("_q")[0].alias("p50_s"), F.col("_q")[1].alias("p95_s"))


def reject_rate_by_source(prepared: DataFrame) -> DataFrame:
    """Per reader and outcome (null for accepted): uploads and share of the reader's uploads."""
    named = prepared.where(F.col("decoded") & (trim_space(F.col("source")) != F.lit("")))
    per = named.groupBy("source", "error").agg(F.count(F.lit(1)).alias("uploads"))
    total = F.sum("uploads").over(Window.partitionBy("source"))
    return per.withColumn("share", F.col("uploads") / total)


def match_rate_by_source(looked_up: DataFrame) -> DataFrame:
    """Per reader: uploads, scans, matched scans and their share."""
    return looked_up.groupBy("source").agg(
        F.countDistinct("request_id").alias("uploads"),
        F.count(F.lit(1)).alias("scans"),
        F.count("student_id").alias("matched"),
    ).withColumn("match_rate", F.col("matched") / F.col("scans"))


def top_cards_by_scans(scans: DataFrame, students: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most scanned cards, known or not; ties by card ascending.

    Counting is a partial aggregation and the ordering a per-partition top-k
    merged at the end, so only ``k`` rows per partition move.
    """
    top = scans.groupBy("card_uid").agg(F.count(F.lit(1)).alias("scans")) \
        .orderBy(F.col("scans").desc(), F.col("card_uid").asc()).limit(k)
    known = roster_cards(students).select("card_uid", F.lit(True).alias("known"))
    ranked = top.join(known, "card_uid", "left").withColumn("known", F.coalesce("known", F.lit(False)))
    w = Window.orderBy(F.col("scans").desc(), F.col("card_uid").asc())
    return ranked.select(F.row_number().over(w).cast("int").alias("rank"), "card_uid", "scans", "known")


def unknown_card_report(unknown: DataFrame, students: DataFrame) -> DataFrame:
    """Per unknown card: scans, uploads, readers, first and last real scan, padded_match.

    ``padded_match`` says whether dropping one or more leading zeros gives a
    roster card; each card yields one candidate per leading zero.
    """
    real = F.when(~is_zero_time(F.col("scanned_at")), F.col("scanned_at"))
    per = unknown.groupBy("card_uid").agg(
        F.count(F.lit(1)).alias("scans"),
        F.countDistinct("request_id").alias("uploads"),
        F.countDistinct("source").alias("sources"),
        F.min(real).alias("first_seen"),
        F.max(real).alias("last_seen"))
    zeros = F.length("card_uid") - F.length(F.ltrim(F.col("card_uid"), F.lit("0")))
    candidates = per.where(zeros > 0).select(
        "card_uid", F.explode(F.sequence(F.lit(1), zeros)).alias("k")
    ).select("card_uid", F.substring(F.col("card_uid"), F.col("k") + 1, 1 << 20).alias("candidate"))
    roster = roster_cards(students).select(F.col("card_uid").alias("candidate"))
    padded = candidates.join(roster, "candidate", "left_semi").select("card_uid").distinct() \
        .withColumn("padded_match", F.lit(True))
    return per.join(padded, "card_uid", "left").withColumn(
        "padded_match", F.coalesce("padded_match", F.lit(False)))


def recoverable_unknown_scans(unknown: DataFrame, registered: DataFrame) -> DataFrame:
    """Unknown scans whose card a created registration holds.

    ``registered`` has request_id and the normalized card of created
    registrations (each card is created at most once).
    """
    reg = registered.select(F.col("request_id").alias("registration_request_id"), "card_uid")
    return unknown.join(reg, "card_uid", "inner").select(
        "request_id", "scan_pos", "card_uid", "scanned_at", "registration_request_id",
        (F.col("registration_request_id") < F.col("request_id")).alias("registered_before"))


def approx_distinct_cards_per_source_day(scans: DataFrame) -> DataFrame:
    real = scans.where(~is_zero_time(F.col("scanned_at")))
    return real.groupBy("source", utc_date(F.col("scanned_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("scans"), distinct_estimate("card_uid").alias("cards_est"))


def scan_counts_by_hour(looked_up: DataFrame) -> DataFrame:
    """Per UTC hour of real scan time: scans, matched and unknown."""
    real = looked_up.where(~is_zero_time(F.col("scanned_at")))
    return real.groupBy(utc_hour(F.col("scanned_at")).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("scans"), F.count("student_id").alias("matched")
    ).withColumn("unknown", F.col("scans") - F.col("matched"))
