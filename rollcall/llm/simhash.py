"""Near-duplicate documents by SimHash fingerprints and meet-in-the-middle ball hashing.

A fingerprint has 64 bits: bit i is set when more than half of the text's word
shingles hash to a value with bit i set. Two fingerprints at most ``radius``
bits apart share a value within ``radius / 2`` bits of both. So every distinct
fingerprint emits all values in that small ball, equal values meet in one
shuffle, and all fingerprints that meet are linked. A meeting holds at most as
many fingerprints as a ball has values, however many documents are alike.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollcall.llm.common import chunks, materialize, read_table, text_bytes
from rollcall.llm.components import connected_components

SHINGLE_WORDS = 3
RADIUS = 2
HASH_SEED = 42
BITS = 64
HASHES_AT_ONCE = 1 << 16


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The unsigned 64-bit fingerprint of a UTF-8 text.

    Words are split at ASCII white space and A-Z lower-cased. A text with fewer
    words than a shingle is one shingle; a text without words gives zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        words, shingle_words = [b" ".join(words)], 1
    total = len(words) - shingle_words + 1
    ones = np.zeros(BITS, np.int64)
    for start in range(0, total, HASHES_AT_ONCE):
        part = words[start:start + HASHES_AT_ONCE + shingle_words - 1]
        shingles = map(b" ".join, zip(*(part[i:] for i in range(shingle_words))))
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > total, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and signed 64-bit ``fingerprint`` of every document; a null text is empty."""

    def each(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            found = [fingerprint(text, shingle_words) for text in text_bytes(batch, "text")]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(np.array(found, np.uint64).view(np.int64))], ["doc_id", "fingerprint"])

    docs = docs.select(F.col("doc_id").cast("long"), "text")
    return docs.mapInArrow(each, "doc_id long, fingerprint long")


def ball(radius: int) -> list[int]:
    """Every signed 64-bit mask with at most ``radius`` bits set."""
    masks = [sum(1 << bit for bit in bits) for n in range(radius + 1) for bits in combinations(range(BITS), n)]
    return [mask - (1 << BITS) if mask >> (BITS - 1) else mask for mask in masks]


def near_fingerprints(distinct: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints at most ``radius`` bits apart.

    Fingerprints that meet in a ball are chained in order instead of paired, so
    there are no more links than emitted values.
    """
    if radius % 2:
        raise ValueError("the radius must be even: both sides of a link search half of it")
    meeting = distinct.select(
        "fingerprint", F.explode(F.array(*(F.col("fingerprint").bitwiseXOR(F.lit(mask)) for mask in ball(radius // 2)))
                                 ).alias("value"))
    before = F.lag("fingerprint").over(Window.partitionBy("value").orderBy("fingerprint"))
    links = meeting.select(F.col("fingerprint").alias("a"), before.alias("b")).where("b is not null")
    return links.where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= radius).distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """``doc_id``, ``fingerprint`` (signed) and ``component_id`` of every document.

    Documents are in one component when a chain of fingerprints leads from one
    to the other, each at most ``radius`` bits from the next; its id is the
    smallest ``doc_id`` in it. Texts without words all have fingerprint zero and
    are linked like any other. Repeated rows are returned as often as they occur.
    """
    prints = materialize(fingerprints(docs, shingle_words), "fingerprints")
    distinct = materialize(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    roots = connected_components(near_fingerprints(distinct, radius))
    rooted = distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    component = materialize(rooted.join(smallest, "root").select("fingerprint", "component_id"), "components")
    return prints.join(component, "fingerprint").select("doc_id", "fingerprint", "component_id")


def simhash_components(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint (16 hexadecimal digits) and component of every document."""
    found = near_duplicates(read_table(spark, root, "documents"))
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))
