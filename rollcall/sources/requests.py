"""Decode raw JSON request bodies into typed rows.

Both decoders are narrow (one output row per input row, no shuffle) and keep
``request_id``, ``received_at`` and the raw ``body`` next to the typed fields,
so later stages can quarantine a rejected body byte for byte.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.functions import json_fields as J

SCAN_TYPE = "array<struct<card_uid:string,scanned_at:timestamp>>"


def decode_sessions(raw: DataFrame) -> DataFrame:
    """Typed session uploads: room, source, started_at, finished_at, scans.

    ``decoded`` is false for a body that is too large, malformed, not an
    object or null, or holds a value of the wrong JSON type; its typed columns
    are then null. Missing or null fields take their zero values: ``''`` for
    text, the zero time for times and null for ``scans``.
    """
    parsed = raw.select(
        "request_id", "received_at", "body",
        F.when(F.octet_length("body") <= F.lit(J.MAX_BODY_BYTES),
               J.object_entries(F.col("body"))).alias("_entries"),
    )
    fields = parsed.select(
        "request_id", "received_at", "body",
        J.body_decodes(F.col("body"), F.col("_entries")).alias("_fits"),
        J.field_values(F.col("_entries"), "room").alias("_room"),
        J.field_values(F.col("_entries"), "source").alias("_source"),
        J.field_values(F.col("_entries"), "started_at").alias("_started"),
        J.field_values(F.col("_entries"), "finished_at").alias("_finished"),
        J.scans_items(F.col("body"), J.field_values(F.col("_entries"), "scans")).alias("_scan_items"),
    ).withColumn("_scans", J.scans_resolved(F.col("_scan_items"))).drop("_scan_items")
    decoded = (
        F.col("_fits")
        & J.text_ok(F.col("_room")) & J.text_ok(F.col("_source"))
        & J.time_ok(F.col("_started")) & J.time_ok(F.col("_finished"))
        & J.scans_ok(F.col("_scans"))
    )
    typed = fields.withColumn("decoded", decoded)

    def keep(c):
        return F.when(F.col("decoded"), c)

    return typed.select(
        "request_id", "received_at", "body", "decoded",
        keep(J.text_value(F.col("_room"))).alias("room"),
        keep(J.text_value(F.col("_source"))).alias("source"),
        keep(J.time_value(F.col("_started"))).alias("started_at"),
        keep(J.time_value(F.col("_finished"))).alias("finished_at"),
        keep(J.scans_value(F.col("_scans"))).cast(SCAN_TYPE).alias("scans"),
    )


def decode_students(raw: DataFrame) -> DataFrame:
    """Typed registrations: full_name, course, group_name, card_uid, created_at.

    ``course`` must be a JSON integer literal within 64-bit range; text, a
    fraction or an exponent fails the body. Missing or null fields take their
    zero values (``''``, ``0``, the zero time).
    """
    parsed = raw.select(
        "request_id", "received_at", "body",
        F.when(F.octet_length("body") <= F.lit(J.MAX_BODY_BYTES),
               J.object_entries(F.col("body"))).alias("_entries"),
    )
    fields = parsed.select(
        "request_id", "received_at", "body",
        J.body_decodes(F.col("body"), F.col("_entries")).alias("_fits"),
        J.field_values(F.col("_entries"), "full_name").alias("_name"),
        J.field_values(F.col("_entries"), "course").alias("_course"),
        J.field_values(F.col("_entries"), "group_name").alias("_group"),
        J.field_values(F.col("_entries"), "card_uid").alias("_card"),
        J.field_values(F.col("_entries"), "created_at").alias("_created"),
    )
    decoded = (
        F.col("_fits")
        & J.text_ok(F.col("_name")) & J.integer_ok(F.col("_course"))
        & J.text_ok(F.col("_group")) & J.text_ok(F.col("_card"))
        & J.time_ok(F.col("_created"))
    )
    typed = fields.withColumn("decoded", decoded)

    def keep(c):
        return F.when(F.col("decoded"), c)

    return typed.select(
        "request_id", "received_at", "body", "decoded",
        keep(J.text_value(F.col("_name"))).alias("full_name"),
        keep(J.integer_value(F.col("_course"))).alias("course"),
        keep(J.text_value(F.col("_group"))).alias("group_name"),
        keep(J.text_value(F.col("_card"))).alias("card_uid"),
        keep(J.time_value(F.col("_created"))).alias("created_at"),
    )
