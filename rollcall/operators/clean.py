"""Normalize and validate decoded requests.

Normalizing comes first, then the rules run in a fixed order and only the
first failing rule is reported. Both steps are narrow projections.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.functions import rules as R
from rollcall.functions.text import is_card, lower_name, normalize_card, trim_space
from rollcall.functions.times import is_zero_time


def normalize_sessions(df: DataFrame) -> DataFrame:
    """Trim and lower-case room and source; trim and upper-case every card."""
    return df.withColumns({
        "room": lower_name(trim_space(F.col("room"))),
        "source": lower_name(trim_space(F.col("source"))),
        "scans": F.transform("scans", lambda s: s.withField("card_uid", normalize_card(s["card_uid"]))),
    })


def normalize_students(df: DataFrame) -> DataFrame:
    """Trim and upper-case the card, trim the group; the name is kept as sent."""
    return df.withColumns({
        "card_uid": normalize_card(F.col("card_uid")),
        "group_name": trim_space(F.col("group_name")),
    })


def _first_error(checks: list[tuple[Column, str]]) -> Column:
    expr = None
    for failed, message in checks:
        expr = F.when(failed, F.lit(message)) if expr is None else expr.when(failed, F.lit(message))
    return expr


def session_error(df: DataFrame) -> Column:
    """The first broken session rule, or null for an acceptable upload."""
    scans = F.coalesce(F.col("scans"), F.array())
    bad_card = F.exists(scans, lambda s: ~is_card(s["card_uid"]))
    return _first_error([
        (~F.col("decoded"), R.INVALID_BODY),
        (F.coalesce(F.col("room"), F.lit("")) == "", R.ROOM_EMPTY),
        (F.coalesce(F.col("source"), F.lit("")) == "", R.SOURCE_EMPTY),
        (is_zero_time(F.col("finished_at")), R.FINISHED_ZERO),
        (is_zero_time(F.col("started_at")), R.STARTED_ZERO),
        (F.col("finished_at") < F.col("started_at"), R.ENDS_BEFORE_START),
        (F.size(scans) == 0, R.SCANS_EMPTY),
        (bad_card, R.BAD_SCAN_CARD),
    ])


def student_error(df: DataFrame) -> Column:
    """The first broken registration rule, or null; card conflicts come later."""
    return _first_error([
        (~F.col("decoded"), R.INVALID_BODY),
        (~is_card(F.col("card_uid")), R.BAD_STUDENT_CARD),
        (F.coalesce(F.col("group_name"), F.lit("")) == "", R.GROUP_EMPTY),
        (~F.coalesce(F.col("course"), F.lit(0)).between(1, 4), R.BAD_COURSE),
        (F.coalesce(F.col("full_name"), F.lit("")) == "", R.NAME_EMPTY),
    ])


def validate_sessions(df: DataFrame) -> DataFrame:
    """Label each normalized upload with ``error`` (first broken rule or null)."""
    return df.withColumn("error", session_error(df))


def validate_students(df: DataFrame) -> DataFrame:
    """Label each normalized registration with ``error`` (first broken rule or null)."""
    return df.withColumn("error", student_error(df))


def default_created_at(df: DataFrame, now: Column) -> DataFrame:
    """Keep a registration's ``created_at``; a missing or zero time becomes ``now``."""
    return df.withColumn("created_at", F.when(is_zero_time(F.col("created_at")), now)
                         .otherwise(F.col("created_at")))


def distinct_requests(df: DataFrame) -> DataFrame:
    """One row per request_id: redelivered copies are identical rows.

    Hash-partitions by ``request_id``; later per-request aggregations reuse
    that partitioning instead of shuffling again.
    """
    return df.dropDuplicates(["request_id"])
