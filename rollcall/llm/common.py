"""Helpers the corpus operators share: tables, scratch tables, bounded text chunks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollcall.operators.joins import bounded_broadcast
from rollcall.session import new_scratch_folder

# Text handed to one step of a Python worker, so that its word lists stay small
# however long an Arrow batch is. A single longer text forms a step of its own.
CHUNK_BYTES = 1 << 20


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def materialize(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once to the shared scratch folder and read back.

    Later jobs reuse the rows, read only the columns they need, and survive
    lost executors, since every node can read the files.
    """
    path = new_scratch_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fold(doc_id: str | Column, folds: int) -> Column:
    """The fold of a document: CRC-32 of its id as text, modulo ``folds``.

    A null id counts as the empty text.
    """
    column = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.crc32(F.coalesce(column.cast("string"), F.lit("")).cast("binary")) % folds


def chunks(batches: Iterable[pa.RecordBatch], column: str, size: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of the batches whose ``column`` holds about ``size`` bytes each."""
    for batch in batches:
        lengths = pa.compute.fill_null(pa.compute.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
        start = total = 0
        for row, length in enumerate(lengths):
            if total and total + length > size:
                yield batch.slice(start, row - start)
                start, total = row, 0
            total += length
        if start < batch.num_rows:
            yield batch.slice(start)


def text_bytes(batch: pa.RecordBatch, column: str) -> list[bytes]:
    """The texts as UTF-8 bytes; null is empty."""
    return [text or b"" for text in batch[column].cast(pa.binary()).to_pylist()]


# Holds the number of a row while documents are filtered; long, so that no column of the documents has this name.
ROW = "_number_of_the_document_row"


def number_rows(docs: DataFrame) -> DataFrame:
    """``docs`` with a number for each row as ``ROW``, written once, since ids can be missing or repeat."""
    return materialize(docs.withColumn(ROW, F.monotonically_increasing_id()), "numbered")


def by_row(numbered: DataFrame) -> DataFrame:
    """The texts of numbered rows, with the row number as their ``doc_id``."""
    return numbered.select(F.col(ROW).alias("doc_id"), "text")


def drop_rows(numbered: DataFrame, rows: DataFrame) -> DataFrame:
    """Documents whose row number is not in ``rows``, which is computed once; without the numbers."""
    return numbered.join(bounded_broadcast(materialize(rows.toDF(ROW), "dropped")), ROW, "left_anti").drop(ROW)


# Bytes of a table that every executor may hold.
BROADCAST_BYTES = 32 << 20


def light_broadcast(table: DataFrame, row_bytes: Column) -> DataFrame:
    """``table``, which is cheap to read, for a join: broadcast if its rows, of about ``row_bytes`` each, are few and small enough."""
    size = table.agg(F.sum(row_bytes.cast("long"))).first()[0] or 0
    return F.broadcast(table) if size <= BROADCAST_BYTES else table


# Rows of equal size that are ranked in one task, about.
RANKED_TOGETHER = 5_000


def rank_sizes(pieces: DataFrame, total: int) -> DataFrame:
    """``pieces``, about ``total`` rows, with their ``rank`` (from 0) among those of equal ``size``.

    ``pieces`` has ``doc_id`` and ``start``, too, which make the order. A frequent size is ranked in several salted
    groups, each offset by the sizes of those before it.
    """
    salts = F.lit(1 + total // RANKED_TOGETHER)
    salted = pieces.withColumn("salt", F.pmod(F.xxhash64("doc_id", "start"), salts))
    group = Window.partitionBy("size", "salt").orderBy("doc_id", "start")
    before = Window.partitionBy("size").orderBy("salt").rowsBetween(Window.unboundedPreceding, -1)
    groups = salted.groupBy("size", "salt").count().select(
        "size", "salt", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    ranked = salted.withColumn("rank", F.row_number().over(group) - 1).join(groups, ["size", "salt"])
    return ranked.withColumn("rank", F.col("rank") + F.col("before")).drop("salt", "before")


def squeeze(numbers: np.ndarray) -> bytes:
    """Unsigned 64-bit numbers in few bytes, most of all small ones: compressed one byte plane after the other."""
    planes = np.ascontiguousarray(numbers.astype("<u8").view(np.uint8).reshape(-1, 8).T)
    planes = planes[:max((row + 1 for row in range(8) if planes[row].any()), default=1)]
    return bytes([len(planes)]) + zstandard.ZstdCompressor(level=1).compress(planes.tobytes())


def unsqueeze(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data[1:]), np.uint8).reshape(data[0], -1)
    numbers = np.zeros((planes.shape[1], 8), np.uint8)
    numbers[:, :data[0]] = planes.T
    return numbers.view("<u8").ravel()
