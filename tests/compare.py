"""Turn Spark and DuckDB results into plain, comparable rows.

Instants become epoch microseconds, dates epoch days, doubles are rounded and
nested values become JSON text, so both engines' rows compare exactly.
"""

from __future__ import annotations

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TABLES = ("student", "attendance_session", "attendance_event", "session_requests",
          "student_requests", "deletion_requests", "timetable")


def _key(row):
    return tuple((0, "") if v is None else (1, v) for v in row)


def spark_rows(df: DataFrame, digits: int = 6) -> list[tuple]:
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        t = f.dataType
        if isinstance(t, T.TimestampType):
            c = F.unix_micros(c)
        elif isinstance(t, T.DateType):
            c = F.unix_date(c).cast("bigint")
        elif isinstance(t, (T.DoubleType, T.FloatType, T.DecimalType)):
            c = F.round(c.cast("double"), digits)
        elif isinstance(t, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
            c = c.cast("bigint")
        elif isinstance(t, (T.ArrayType, T.StructType, T.MapType)):
            c = F.to_json(c)
        cols.append(c.alias(f.name))
    return sorted((tuple(r) for r in df.select(cols).collect()), key=_key)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def duck_rows(con: duckdb.DuckDBPyConnection, sql: str, digits: int = 6) -> list[tuple]:
    rel = con.sql(sql)
    exprs = []
    for name, typ in zip(rel.columns, rel.types):
        t = str(typ).upper()
        q = f'"{name}"'
        if t.endswith("[]"):
            exprs.append(f"CAST(to_json({q}) AS VARCHAR)")
        elif t.startswith("TIMESTAMP"):
            exprs.append(f"epoch_us({q})")
        elif t == "DATE":
            exprs.append(f"CAST({q} - DATE '1970-01-01' AS BIGINT)")
        elif t in ("DOUBLE", "FLOAT") or t.startswith("DECIMAL"):
            exprs.append(f"round(CAST({q} AS DOUBLE), {digits})")
        elif "INT" in t:
            exprs.append(f"CAST({q} AS BIGINT)")
        else:
            exprs.append(q)
    return sorted(con.sql(f"SELECT {', '.join(exprs)} FROM ({sql}) AS q").fetchall(), key=_key)
