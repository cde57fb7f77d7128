"""Benchmark decontamination: find test passages in training documents.

The n-grams of the benchmark form a hash set that every executor holds. Each
document is scanned once: all its windows are hashed and looked up, and a hit is
verified word by word. A benchmark too large for one set is searched block by
block.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.llm.common import chunks, materialize, read_table, text_bytes

WINDOW_WORDS = 10
# Benchmark text held by each executor at once.
BLOCK_BYTES = 16 << 20
MIX = np.uint64(0x9E3779B97F4A7C15)

# Lower-cases A-Z and turns every ASCII byte that is no letter or digit into a space.
WORD_BYTES = bytes(
    byte + 32 if 65 <= byte <= 90 else byte if byte >= 128 or 48 <= byte <= 57 or 97 <= byte <= 122 else 32
    for byte in range(256))


def words_of(text: bytes) -> list[bytes]:
    """Lower-case runs of ASCII letters, digits and non-ASCII characters."""
    return text.translate(WORD_BYTES).split()


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of every ``size`` words in a row, from the hashes of the words."""
    found = np.zeros(len(words) - size + 1, np.uint64)
    for shift in range(size):
        found = found * MIX + words[shift:shift + len(found)]
    return found


def _word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, words), "<u8", len(words))


class WindowSet:
    """Word windows of benchmark items, for lookup in documents.

    Held are the items' words as text and, for each window, a hash and its place: some 40 bytes for a word.
    """

    def __init__(self, items: list[tuple[object, bytes]], window: int) -> None:
        texts, hashes, lengths, self.items = [], [], [], []
        for item, text in items:
            words = words_of(text)
            if words:
                texts.append(b" ".join(words))
                hashes.append(_word_hashes(words))
                lengths.append(np.fromiter(map(len, words), np.uint32, len(words)) + np.uint32(1))
                self.items.append(item)
        self.text = b" ".join(texts)
        del texts
        self.first_words = np.cumsum([0, *map(len, hashes)])
        self.at = np.zeros(self.first_words[-1] + 1, np.uint32 if len(self.text) < 1 << 31 else np.int64)
        np.cumsum(np.concatenate(lengths) if lengths else [], out=self.at[1:])
        places = defaultdict(list)
        for number, own in enumerate(hashes):
            size = min(window, len(own))
            places[size].append(np.arange(len(own) - size + 1, dtype=np.uint32) + np.uint32(self.first_words[number]))
        words = np.concatenate(hashes) if hashes else np.zeros(0, np.uint64)
        del hashes, lengths
        self.windows = {}
        for size, own in places.items():
            place = np.concatenate(own)
            keys = window_hashes(words, size)[place]
            order = np.argsort(keys)
            # A bit for each hash rules out nearly all other windows at once.
            bits = np.uint64((1 << (4 * len(keys)).bit_length()) - 1)
            maybe = np.zeros(int(bits) + 1, bool)
            maybe[keys & bits] = True
            self.windows[size] = keys[order], place[order], bits, maybe
        self.known: dict[tuple[int, int], dict[bytes, set]] = {}

    def _passages(self, size: int, first: int, last: int) -> dict[bytes, set]:
        """The passages with one hash, and the items that hold them."""
        if (size, first) not in self.known:
            found = defaultdict(set)
            for place in self.windows[size][1][first:last].tolist():
                item = self.items[int(np.searchsorted(self.first_words, place, "right")) - 1]
                found[self.text[int(self.at[place]):int(self.at[place + size]) - 1]].add(item)
            self.known[size, first] = found
        return self.known[size, first]

    def search(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set]:
        """Word spans ``(start, end)`` covered by windows, joined where they touch, and the items hit."""
        hashes, hits, items = _word_hashes(words), [], set()
        for size, (keys, _, bits, maybe) in self.windows.items():
            if len(words) < size:
                continue
            own = window_hashes(hashes, size)
            starts = np.flatnonzero(maybe[own & bits])
            first, last = np.searchsorted(keys, own[starts]), np.searchsorted(keys, own[starts], "right")
            for start, low, high in zip(starts.tolist(), first.tolist(), last.tolist()):
                if low < high:
                    found = self._passages(size, low, high).get(b" ".join(words[start:start + size]))
                    if found:
                        hits.append((start, start + size))
                        items |= found
        return join_spans(hits), items


def join_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sorted spans, joined where they overlap or touch."""
    joined: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if joined and start <= joined[-1][1]:
            joined[-1] = joined[-1][0], max(end, joined[-1][1])
        else:
            joined.append((start, end))
    return joined


RESULT = "row long, doc_id long, n_words long, spans array<struct<start:int,end:int>>, items array<string>"


def _blocks(benchmark: DataFrame, limit: int) -> Iterator[list[tuple[object, bytes]]]:
    """Benchmark items in lists of about ``limit`` bytes; one empty list if there are none."""
    block, size = [], 0
    for item, text in benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("binary")).toLocalIterator():
        if text:
            if block and size + len(text) > limit:
                yield block
                block, size = [], 0
            block.append((item, bytes(text)))
            size += len(text)
    yield block


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS,
                       block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Per document: ``doc_id``, ``n_words``, word ``spans`` that repeat benchmark windows, ``items`` hit.

    An item with fewer words than ``window`` is one window; an item without
    words matches nothing. A null text has no words. Spans are half-open, in
    order and apart from each other; items are sorted ids as text, each once.
    """
    found, blocks = [], _blocks(benchmark, block_bytes)
    first, second = next(blocks), next(blocks, None)
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    if second is None:
        docs = docs.withColumn("row", F.lit(0).cast("long"))
    else:  # ids can be missing or repeat, so the results of the blocks are merged by a written row number
        docs = materialize(docs.withColumn("row", F.monotonically_increasing_id()), "numbered-documents")
        blocks = chain([second], blocks)
    for block in chain([first], blocks):
        shared = docs.sparkSession.sparkContext.broadcast(block)

        def each(batches: Iterable[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            windows = WindowSet(shared.value, window)
            schema = pa.schema([("row", pa.int64()), ("doc_id", pa.int64()), ("n_words", pa.int64()), (
                "spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))), (
                "items", pa.list_(pa.string()))])
            for batch in chunks(batches, "text"):
                rows = []
                for row, doc_id, text in zip(batch["row"].to_pylist(), batch["doc_id"].to_pylist(), text_bytes(batch, "text")):
                    words = words_of(text)
                    spans, items = windows.search(words)
                    rows.append({"row": row, "doc_id": doc_id, "n_words": len(words), "items": sorted(map(str, items)),
                                 "spans": [{"start": start, "end": end} for start, end in spans]})
                yield pa.RecordBatch.from_pylist(rows, schema)

        found.append(docs.mapInArrow(each, RESULT))
    return (found[0] if len(found) == 1 else _merge_blocks(found)).drop("row")


def _merge_blocks(found: list[DataFrame]) -> DataFrame:
    """One row per document from the results of several benchmark blocks."""
    rows = found[0]
    for more in found[1:]:
        rows = rows.union(more.where(F.size("items") > 0))
    merged = rows.groupBy("row").agg(
        F.max("doc_id").alias("doc_id"), F.max("n_words").alias("n_words"), F.array_sort(F.flatten(F.collect_list("spans"))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"))
    joined = F.expr("""
        aggregate(spans, cast(array() as array<struct<start:int,end:int>>), (done, next) ->
          if(size(done) > 0 and next.start <= element_at(done, -1).end,
             concat(slice(done, 1, size(done) - 1), array(named_struct(
               'start', element_at(done, -1).start, 'end', greatest(element_at(done, -1).end, next.end)))),
             concat(done, array(next))))""")
    return merged.withColumn("spans", joined)


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Per document, how many words repeat benchmark passages and a digest of the items they come from."""
    found = find_contamination(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    hit = F.expr("aggregate(spans, 0L, (sum, span) -> sum + span.end - span.start)")
    return found.select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("items") > 0).alias("contaminated"))
