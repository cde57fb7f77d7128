"""Schemas and readers of the stored tables and intake logs.

Each table is Parquet under ``<root>/<name>.parquet`` (a file or a folder).
Readers pass an explicit schema so nothing is inferred and column pruning and
filter push-down reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

STUDENT = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("full_name", T.StringType()),
    T.StructField("course", T.ShortType()),
    T.StructField("group_name", T.StringType()),
    T.StructField("card_uid", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
])

ATTENDANCE_SESSION = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("room", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("finished_at", T.TimestampType()),
    T.StructField("created_at", T.TimestampType()),
])

ATTENDANCE_EVENT = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("session_id", T.LongType()),
    T.StructField("student_id", T.LongType()),
    T.StructField("card_uid", T.StringType()),
    T.StructField("scanned_at", T.TimestampType()),
    T.StructField("created_at", T.TimestampType()),
])

RAW_REQUEST = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

DELETION_REQUEST = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("session_id", T.LongType()),
    T.StructField("student_id", T.LongType()),
    T.StructField("requested_by", T.StringType()),
])

TIMETABLE = T.StructType([
    T.StructField("lesson_id", T.LongType()),
    T.StructField("group_name", T.StringType()),
    T.StructField("room", T.StringType()),
    T.StructField("weekday", T.IntegerType()),
    T.StructField("start_time", T.IntegerType()),
    T.StructField("end_time", T.IntegerType()),
    T.StructField("term", T.StringType()),
    T.StructField("first_day", T.DateType()),
    T.StructField("last_day", T.DateType()),
])

SCHEMAS = {
    "student": STUDENT,
    "attendance_session": ATTENDANCE_SESSION,
    "attendance_event": ATTENDANCE_EVENT,
    "session_requests": RAW_REQUEST,
    "student_requests": RAW_REQUEST,
    "deletion_requests": DELETION_REQUEST,
    "timetable": TIMETABLE,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table of a data root with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def students(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "student")


def sessions(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "attendance_session")


def events(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "attendance_event")


def session_requests(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "session_requests")


def student_requests(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "student_requests")


def deletion_requests(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "deletion_requests")


def timetable(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "timetable")


def read_stream(spark: SparkSession, root: str, name: str, files_per_trigger: int | None = None) -> DataFrame:
    """Read a table as a file stream, new files becoming new micro-batches.

    A table stored as a folder is streamed from that folder; a table stored as
    one file is streamed from its parent folder, filtered to that file name.
    """
    from rollcall.session import is_directory

    path = table_path(root, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root.rstrip("/"))
