"""The batch store: many small batches are folded into few runs, and nothing is lost whenever a fold fails."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rollcall.operators.keys import assign_ids

RESULT = T.StructType([T.StructField("request_id", T.LongType()), T.StructField("code", T.IntegerType())])


def write(spark, store, n, kind="session"):
    """Batch ``n`` adds session ``n`` and replaces the carried state."""
    start = store.next_start("attendance_session")
    rows = spark.createDataFrame([(start + 1, f"room {n}")], "id long, room string")
    store.write_batch(kind, str(n), {"attendance_session": rows}, spark.createDataFrame([(n, 201)], RESULT),
                      {"attendance_session": start + 1}, state={"waiting": rows})


def test_the_plan_of_new_ids_is_the_same_for_any_number_of_partitions(spark):
    plans = []
    for partitions in (2, 150):
        spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
        try:
            numbered, last = assign_ids(spark.range(1000).withColumn("key", F.hash("id")), ["key", "id"], 5, "number")
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "4")
        rows = numbered.orderBy("key", "id").collect()
        assert [row.number for row in rows] == list(range(6, 1006)) and last == 1005
        plans.append(len(numbered._jdf.queryExecution().optimizedPlan().toString()))
    assert abs(plans[0] - plans[1]) < 100
