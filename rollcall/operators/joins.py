"""Join helpers: broadcast a side only when its size is proven small, and deal large tables to enough tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.operators.keys import materialize

# Rows a lookup side may have to be broadcast to every executor. The sides
# broadcast here are narrow (a card, an id and a few short fields), so this
# bounds the broadcast to tens of megabytes. Larger sides fall back to a
# shuffle join, where AQE splits skewed keys.
BROADCAST_ROW_LIMIT = 1_000_000

# The same bound for sides that carry free text such as names.
WIDE_BROADCAST_ROW_LIMIT = 200_000

# Rows that one task should group or sort at once: about 100 MB of narrow rows.
ROWS_PER_TASK = 500_000


def tasks_for(df: DataFrame) -> int:
    """How many tasks ``df`` needs for each to hold about ``ROWS_PER_TASK`` rows; at least one per core.

    The count is cheap for a stored table, whose files know their row counts.
    """
    return max(df.sparkSession.sparkContext.defaultParallelism, -(-df.count() // ROWS_PER_TASK))


def has_at_most(df: DataFrame, rows: int) -> bool:
    """True when ``df`` has at most ``rows`` rows; reads at most ``rows + 1``."""
    return df.limit(rows + 1).count() <= rows


def bounded_broadcast(small: DataFrame, rows: int = BROADCAST_ROW_LIMIT,
                      upper_bound: DataFrame | None = None) -> DataFrame:
    """``broadcast(small)`` when its row count is checked to be within ``rows``.

    ``upper_bound``, when given, is a cheaper DataFrame with at least as many
    rows as ``small`` (say, the raw table ``small`` aggregates), counted in
    its place. Otherwise both sides are shuffled. An aggregate is then written
    and read back first, because AQE splits the hot keys of a join only where no
    aggregation sits directly below it.
    """
    probe = small if upper_bound is None else upper_bound
    if has_at_most(probe, rows):
        return F.broadcast(small)
    return small if upper_bound is None else materialize(small)
