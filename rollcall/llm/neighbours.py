"""Approximate nearest neighbours by a forest of hash prefixes.

Each tree gives every vector a long string of hash bits, one for each random
hyperplane, and keeps the strings sorted. A query descends to its longest
matching prefix in all trees and then ascends in all of them at once, a bit at a time,
until the vectors below hold enough candidates, whose inner products are computed.

Every task indexes the rows it reads, an Arrow batch at a time, and answers all
queries of a block from them; the best answers of all tasks are merged.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollcall.llm.common import read_table

NEIGHBOURS = 20
TREES = 32
BITS = 32
# Entries of all trees to look at before a query stops ascending, as a share of the rows in one tree.
# Vectors without clusters need this many for nine in ten true neighbours.
SHARE = 1.0
# Queries that every executor holds at once.
QUERY_BLOCK = 20_000
SEED = 7


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` as doubles, without vectors that are null, zero, or hold null or non-finite values."""
    values = F.col("embedding").cast("array<double>")
    finite = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    found = vectors.select(F.col("vec_id").cast("long"), values.alias("embedding")).where("vec_id is not null")
    return found.where(finite & F.exists("embedding", lambda x: x != 0))


class Forest:
    """Sorted hash strings of some vectors, for every tree."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, trees: int = TREES) -> None:
        self.ids, self.vectors = ids, vectors
        planes = np.random.default_rng(SEED).standard_normal((trees, vectors.shape[1], BITS))
        self.planes = planes
        self.order, self.sorted = [], []
        for strings in self.strings(vectors):
            order = np.argsort(strings, kind="stable")
            self.order.append(order)
            self.sorted.append(strings[order])

    def strings(self, vectors: np.ndarray) -> Iterator[np.ndarray]:
        for planes in self.planes:
            yield (vectors @ planes > 0) @ (1 << np.arange(BITS - 1, -1, -1, dtype=np.int64))

    def ranges(self, queries: np.ndarray, enough: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each tree and query, the part of the sorted strings below the prefix where the ascent stops.

        ``enough`` has the entries each query must find in all trees together.
        """
        strings = np.array(list(self.strings(queries)))
        low, high = np.zeros(strings.shape, np.int64), np.full(strings.shape, len(self.ids))
        open_ = np.arange(len(queries))
        for length in range(BITS, -1, -1):
            first = strings[:, open_] >> (BITS - length) << (BITS - length)
            for tree, keys in enumerate(self.sorted):
                low[tree, open_] = np.searchsorted(keys, first[tree])
                high[tree, open_] = np.searchsorted(keys, first[tree] + (1 << (BITS - length)))
            open_ = open_[(high - low)[:, open_].sum(0) < enough[open_]]
            if not len(open_):
                break
        return low, high

    def search(self, query_ids: np.ndarray, queries: np.ndarray, most: int, share: float) -> Iterator[tuple]:
        """For each query the ids and inner products of its best candidates, best first, ties by id."""
        # A row has one entry in each tree, so this many entries hold enough different rows besides the query's own.
        ids = np.sort(self.ids)
        own = np.searchsorted(ids, query_ids, "right") - np.searchsorted(ids, query_ids)
        low, high = self.ranges(queries, np.maximum(share * len(self.ids), len(self.order) * (most + own)))
        for row, (query_id, query) in enumerate(zip(query_ids, queries)):
            seen = np.zeros(len(self.ids), bool)
            for order, start, end in zip(self.order, low[:, row], high[:, row]):
                seen[order[start:end]] = True
            found = np.flatnonzero(seen & (self.ids != query_id))
            yield best(self.ids[found], (self.vectors[found] * query).sum(1), most)


def best(ids: np.ndarray, scores: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    if len(ids) > most:
        kept = scores >= np.partition(scores, -most)[-most]
        ids, scores = ids[kept], scores[kept]
    order = np.lexsort((ids, -scores))[:most]
    return ids[order], scores[order]


def _by_width(ids: np.ndarray, vectors: list) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Vectors of one length at a time: only those have an inner product."""
    widths = np.fromiter(map(len, vectors), np.int64, len(vectors))
    for width in np.unique(widths):
        own = np.flatnonzero(widths == width)
        yield int(width), ids[own], np.array([vectors[i] for i in own], float)


def nearest(vectors: DataFrame, queries: DataFrame, most: int = NEIGHBOURS, share: float = SHARE,
            query_block: int = QUERY_BLOCK) -> DataFrame:
    """The ``most`` nearest ``vectors`` found for each of ``queries``, by largest inner product.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; ties go to the smaller id. Both tables have ``vec_id``
    and ``embedding``; see ``usable`` for what takes part. A query's own id is never among its neighbours. All
    queries meet all rows, block by block.
    """
    vectors, queries = usable(vectors), usable(queries)
    blocks = 1 + queries.count() // query_block
    found = None
    for block in range(blocks):
        own = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toArrow()
        shared = vectors.sparkSession.sparkContext.broadcast(
            list(_by_width(own["vec_id"].to_numpy(), own["embedding"].to_pylist())))

        def each(batches: Iterable[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            top: dict[int, tuple[np.ndarray, np.ndarray]] = {}
            asked = {width: (ids, rows) for width, ids, rows in shared.value}
            for batch in batches:
                for width, ids, rows in _by_width(batch["vec_id"].to_numpy(), batch["embedding"].to_pylist()):
                    if width not in asked:
                        continue
                    for query, (near, scores) in zip(asked[width][0], Forest(ids, rows).search(*asked[width], most, share)):
                        if query in top:
                            near, scores = (np.concatenate(both) for both in zip(top[query], (near, scores)))
                        top[query] = best(near, scores, most)
            for query, (near, scores) in top.items():
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(near), query)), pa.array(near), pa.array(scores)], ["query_id", "vec_id", "score"])

        part = vectors.mapInArrow(each, "query_id long, vec_id long, score double")
        found = part if found is None else found.union(part)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= most)


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors found for every twentieth embedding."""
    vectors = read_table(spark, root, "embeddings")
    return nearest(vectors, vectors.where("vec_id % 20 = 0"))
