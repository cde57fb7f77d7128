"""Packing of tokenized documents into as few sequences as possible, cutting only those longer than a sequence.

Before anything is searched, the instance is reduced by dominance (Martello and Toth): for a large piece there is often one
set of companions that is at least as good as every other set that fits beside it, such as a piece that fills the
sequence exactly. Such sets are fixed for good. What remains is packed by best fit, largest pieces first.

All this works on the number of pieces of each length, so its size depends on the sequence length and not on
the corpus. Spark then ranks the pieces of each length and deals them out to their places by rank.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rollcall.llm.common import chunks, materialize, rank_sizes, read_table

SEQUENCE_TOKENS = 2048
END_ID = 0
# One vocabulary in the files of two libraries that give the same ids.
TOKENIZER_FILE, RANKS_FILE = "byte_bpe_50k.json", "byte_bpe_50k.tiktoken"
# How this vocabulary splits a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

Bins = list[tuple[dict[int, int], int]]


class ByteTokenizer:
    """Token ids of whole texts, by tiktoken, which is several times faster than tokenizers."""

    def __init__(self, definition: str, ranks: str) -> None:
        self.exact = Tokenizer.from_str(definition)
        special = {token.content: number for number, token in self.exact.get_added_tokens_decoder().items()}
        pairs = (line.split() for line in ranks.splitlines())
        self.fast = tiktoken.Encoding(
            "bytes", pat_str=SPLIT, special_tokens=special,
            mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs})

    def encode(self, text: str) -> np.ndarray:
        try:
            return self.fast.encode_to_numpy(text, allowed_special="all")
        except ValueError:  # it can't split very long white space
            return np.array(self.exact.encode(text, add_special_tokens=False).ids, np.uint32)


def token_pieces(docs: DataFrame, tokenizer_dir: str, sequence: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """Each document's ids and an end id; only if longer than ``sequence``, cut into full sequences after a first rest.

    Returns ``doc_id``, ``piece`` (from 0), ``start``, ``length`` and ``ids_crc32``. A null or empty text is the end id alone.
    """
    files = []
    for name in (TOKENIZER_FILE, RANKS_FILE):
        with open(os.path.join(tokenizer_dir, name), encoding="utf-8") as file:
            files.append(file.read())
    shared = docs.sparkSession.sparkContext.broadcast(files)

    def each(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = ByteTokenizer(*shared.value)
        for batch in chunks(batches, "text"):
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                ids = np.append(encoder.encode(text or ""), end_id).astype("<u4")
                edges = [0, *range(len(ids) % sequence or sequence, len(ids) + 1, sequence)] if len(ids) > sequence else [0, len(ids)]
                rows += [(doc_id, piece, start, end - start, zlib.crc32(ids[start:end]))
                         for piece, (start, end) in enumerate(zip(edges, edges[1:]))]
            columns = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [pa.array(next(columns), kind) for kind in (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())],
                ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        each, "doc_id long, piece int, start long, length long, ids_crc32 long")


def dominating_set(counts: np.ndarray, size: int) -> tuple[int, ...] | None:
    """Companions of a piece of ``size`` that are at least as good as any others that fit beside it, if that is proven.

    ``counts`` has the number of pieces of each size. A set is at least as good as another if the other's pieces can be
    shared out to its pieces so that none gets more than its own size.
    """
    room = len(counts) - 1 - size
    left = counts[:room + 1].copy()
    if size <= room:
        left[size] -= 1
    sizes = np.flatnonzero(left)
    if not len(sizes):
        return ()
    largest = int(sizes[-1])
    smallest = np.repeat(sizes[:3], np.minimum(left[sizes[:3]], 3))[:3]
    if largest == room or len(smallest) < 2 or smallest[:2].sum() > room:
        return largest,
    if len(smallest) == 3 and smallest.sum() <= room:
        return None
    # At most two pieces fit. Each possible lesser one of a pair, and the largest piece that fits with it.
    partner = sizes[np.maximum(np.searchsorted(sizes, room - sizes, "right") - 1, 0)]
    fits = (partner + sizes <= room) & ((partner > sizes) | (partner == sizes) & (left[sizes] > 1))
    lesser, pairs = sizes[fits], (sizes + partner)[fits]
    if not (pairs > largest).any():
        return largest,
    left[largest] -= 1
    second = np.flatnonzero(left[:room - largest + 1])
    if len(second) and not ((lesser > second[-1]) & (pairs > largest)).any():
        return largest, int(second[-1])
    return None


def reduce_by_dominance(counts: np.ndarray) -> tuple[Bins, np.ndarray]:
    """Sets of pieces that some best packing holds, with how often, and the number of pieces of each size that are left."""
    counts, fixed = counts.copy(), []
    for size in range(len(counts) - 1, 0, -1):
        while counts[size]:
            companions = dominating_set(counts, size)
            if companions is None:
                break
            pattern = Counter((size, *companions))
            # The proof holds until one of these sizes runs out, since fewer pieces leave fewer other sets.
            times = min(int(counts[part]) // n for part, n in pattern.items())
            for part, n in pattern.items():
                counts[part] -= n * times
            fixed.append((dict(pattern), times))
    return fixed, counts


def best_fit(counts: np.ndarray) -> Bins:
    """Largest pieces first, each into the fullest sequence that still has room for it.

    Equal sequences are kept as one pattern with a number, and pieces of one size are placed together.
    """
    capacity = len(counts) - 1
    open_: dict[int, list[tuple[dict[int, int], int]]] = defaultdict(list)
    for size in range(capacity, 0, -1):
        left = int(counts[size])
        while left:
            room = min((room for room, bins in open_.items() if bins and room >= size), default=capacity)
            pattern, times = open_[room].pop() if open_[room] else ({}, left)
            each = min(room // size, left)
            used = min(times, left // each)
            left -= used * each
            open_[room - each * size].append(({**pattern, size: each}, used))
            if pattern and times > used:
                open_[room].append((pattern, times - used))
    return [bins for same in open_.values() for bins in same]


def places(bins: Bins) -> np.ndarray:
    """Where the pieces of each size go by rank, one row for each size of each pattern.

    Rows are sorted: size, first rank, pieces in each sequence, first sequence, offset of the first piece.
    """
    ranked, rows, sequence = Counter(), [], 0
    for pattern, times in bins:
        offset = 0
        for size, items in pattern.items():
            rows.append((size, ranked[size], items, sequence, offset))
            ranked[size] += items * times
            offset += size * items
        sequence += times
    return np.array(sorted(rows) or [(0, 0, 1, 0, 0)], np.int64)


def pack(pieces: DataFrame, sequence: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` with ``sequence_id`` and their ``offset`` in it, gapless from 0; no sequence holds more than ``sequence``.

    ``pieces`` has ``doc_id``, ``start`` and ``length`` (1 to ``sequence``); other columns are kept. The driver sees
    one count for each length, and the table of places it broadcasts has some thousand rows for any corpus.
    """
    counts = np.zeros(sequence + 1, np.int64)
    for row in pieces.groupBy("length").count().collect():
        counts[row["length"]] = row["count"]
    fixed, rest = reduce_by_dominance(counts)
    shared = pieces.sparkSession.sparkContext.broadcast(places(fixed + best_fit(rest)))
    ranked = rank_sizes(pieces.withColumn("size", F.col("length")), int(counts.sum())).select(*pieces.columns, "rank")

    def each(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared.value
        # Size and first rank as one number: ranks stay far below 2**50.
        keys = (table[:, 0] << 50) + table[:, 1]
        for batch in batches:
            size, rank = (batch[name].to_numpy() for name in ("length", "rank"))
            _, first, items, sequences, offset = table[np.searchsorted(keys, (size << 50) + rank, "right") - 1].T
            number, inside = np.divmod(rank - first, items)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(sequences + number), pa.array(offset + inside * size)],
                                             [*batch.schema.names[:-1], "sequence_id", "offset"])

    schema = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in pieces.schema)
    return ranked.mapInArrow(each, f"{schema}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's pieces with their places in sequences; the tokenizers' folder defaults to TOKENIZER_DIR.

    Rows that repeat an id, or have none, are packed each on their own. No documents make no sequences.
    """
    return pack(materialize(token_pieces(docs, tokenizer_dir or os.environ["TOKENIZER_DIR"]), "whole-pieces"))


def best_fit_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents in as few sequences of at most 2048 tokens as can be found."""
    return pack_documents(read_table(spark, root, "documents"))
