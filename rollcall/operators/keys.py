"""Dense, ordered ids without a single-task global sort.

A table's new rows get ids ``start + 1, start + 2, ...`` in a given order. A
global ``row_number`` would pull every row into one task, and
``monotonically_increasing_id`` alone leaves gaps. Instead the rows are
range-partitioned and sorted on the order columns and checkpointed, which fixes
each row's partition and position; a tiny table of per-partition counts then
gives every partition its offset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.session import scratch_root

# monotonically_increasing_id puts the partition index above bit 33.
_PARTITION_SHIFT = 33
_POSITION_MASK = (1 << _PARTITION_SHIFT) - 1


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared scratch folder and cut its lineage.

    Used after an expensive step that feeds several jobs: when ``df`` ends in
    a shuffle, the step runs once and every later job reads the checkpoint.
    """
    scratch_root(df.sparkSession)
    return df.checkpoint(eager=True)


def in_order(df: DataFrame, *order: str, partitions: int | None = None) -> DataFrame:
    """Range-partition and sort ``df`` by ``order`` and checkpoint the result.

    The checkpoint lives in the shared folder named by ``spark.checkpoint.dir``
    and cuts the lineage, so every later read sees the same partitions in the
    same order, also after a lost executor.
    """
    spark = df.sparkSession
    scratch_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionByRange(n, *order).sortWithinPartitions(*order).checkpoint(eager=True)


def number_rows(ordered: DataFrame, start: int, name: str) -> tuple[DataFrame, int]:
    """Add ``name`` = start + 1, start + 2, ... in partition-then-row order.

    ``ordered`` must come from :func:`in_order` through narrow, deterministic
    steps only (select, filter, explode), so positions are stable. One small
    job counts rows per partition. Their offsets form a table with one row per partition,
    which is broadcast, so the plan is the same for any number of them.
    Returns the numbered rows and the last id issued.
    """
    spark = ordered.sparkSession
    tagged = ordered.withColumn("_row", F.monotonically_increasing_id()).withColumn(
        "_part", F.shiftright("_row", _PARTITION_SHIFT))
    offsets, last = [], start
    for part, count in sorted(tagged.groupBy("_part").count().collect()):
        offsets.append((part, last + 1))
        last += count
    table = spark.createDataFrame(offsets, "_part bigint, _first bigint")
    number = F.col("_first") + F.col("_row").bitwiseAND(F.lit(_POSITION_MASK))
    numbered = tagged.join(F.broadcast(table), "_part").withColumn(name, number)
    return numbered.select(*ordered.columns, name), last


def assign_ids(df: DataFrame, order: list[str], start: int, name: str = "id") -> tuple[DataFrame, int]:
    """Number new rows ``start + 1, start + 2, ...`` in ``order``; returns the last id too."""
    return number_rows(in_order(df, *order), start, name)
