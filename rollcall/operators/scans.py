"""Flatten accepted uploads into one row per scan."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def explode_scans(accepted: DataFrame, *keep: str) -> DataFrame:
    """One row per scan: request_id, scan_pos (zero-based), card_uid, scanned_at.

    ``keep`` names request columns (such as room and source) to carry along.
    A narrow operator: it keeps the input's partitioning.
    """
    return accepted.select(
        "request_id", *keep, F.posexplode("scans").alias("scan_pos", "scan"),
    ).select(
        "request_id",
        F.col("scan_pos").cast("int").alias("scan_pos"),
        F.col("scan.card_uid").alias("card_uid"),
        F.col("scan.scanned_at").alias("scanned_at"),
        *keep,
    )
