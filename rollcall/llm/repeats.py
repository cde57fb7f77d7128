"""Removal of passages that repeat anywhere in a corpus, exact to the byte.

A byte goes if a string of WINDOW bytes around it also starts earlier in the corpus. All
such strings cannot be compared at once, so they are first gathered: each window is known by the
smallest hash among the short grams in it, and neighbouring windows with the same smallest
hash form a stretch. Equal windows always share that hash. Stretches whose hash occurs nowhere else are unique,
and later copies of a whole stretch go at once. Only stretches that share a hash but differ, at
the edges of repeated passages, are compared by their text: their windows are named by prefix
doubling, as in the construction of a suffix array, and all but the first of a name are repeats.

A passage that very many texts hold has edges that differ in each of them and share one hash. Their windows
are sent on singly, by a hash of the whole window, after each block has kept only the first of equal ones. So
no task receives more of a passage because more texts hold it, but for a few rows from each block.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.llm.common import chunks, materialize, read_table, text_bytes

WINDOW = 100
GRAM = 32
# Text in one block, about.
BLOCK_BYTES = 4 << 20
# Text whose stretches are compared in one group, about.
GROUP_BYTES = 10 << 20
# Differing stretches of one hash that a block compares by their text; if it holds more, their windows are sent on singly,
# as they are if the stretches of one hash hold more than GROUP_BYTES / 8 in all blocks.
HASH_STRETCHES = 16
BASE = 0x9E3779B97F4A7C15 | 1
SECOND_BASE = 0xD1342543DE82EF95 | 1
NO_ID = -(1 << 63)


def _packed(numbers: np.ndarray) -> bytes:
    """64-bit integers in few bytes, one byte plane after the other."""
    planes = np.ascontiguousarray(numbers.astype("<i8").view(np.uint8).reshape(-1, 8).T)
    return zstandard.ZstdCompressor(level=1).compress(planes.tobytes())


def _unpacked(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).view("<i8").ravel()


@lru_cache(maxsize=2)
def _powers(base: int, size: int) -> np.ndarray:
    powers = np.full(size, base, np.uint64)
    powers[0] = 1
    return np.cumprod(powers, dtype=np.uint64)


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(29))


def _sums(data: np.ndarray, base: int) -> tuple[np.ndarray, np.ndarray]:
    """Sums of the bytes times powers of ``base``, and the inverse powers that make differences of sums hashes."""
    size = 1 << int(len(data)).bit_length()  # so that few tables of powers are made
    sums = np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers(base, size)[:len(data)], dtype=np.uint64)
    return np.concatenate([np.zeros(1, np.uint64), sums]), _powers(pow(base, -1, 1 << 64), size)


def _firsts(*keys: np.ndarray) -> np.ndarray:
    """Whether each row is the first with its keys."""
    order = np.lexsort(keys)
    new = np.ones(len(order), bool)
    new[1:] = np.any([key[order][1:] != key[order][:-1] for key in keys], 0)
    first = np.zeros(len(order), bool)
    first[order[new]] = True  # the sort is stable
    return first


def _slide(pick: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """The smallest or largest (``pick``) of every ``width`` values in a row."""
    span = 1
    while span * 2 <= width:
        values = pick(values[:-span], values[span:])
        span *= 2
    return pick(values[:span - width], values[width - span:]) if span < width else values


def stretches(data: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, ...]:
    """The stretches of texts that stand one after the other.

    Returns the smallest hash, hash of the text, first window, number of windows, and whether a stretch may repeat
    windows in itself. It can only do so if its smallest gram stands at two positions.
    """
    ends = np.cumsum(lengths)
    inside = np.zeros(max(len(data) - WINDOW + 1, 0), bool)
    for start, end in zip(ends - lengths, ends):
        inside[start:max(end - WINDOW + 1, start)] = True
    if not inside.any():
        return tuple(np.zeros(0, kind) for kind in (np.uint64, np.uint64, np.int64, np.int64, bool))
    sums, inverse = _sums(data, BASE)
    grams, width = _mixed((sums[GRAM:] - sums[:-GRAM]) * inverse[:len(data) - GRAM + 1]), WINDOW - GRAM + 1
    least = _slide(np.minimum, grams, width)
    change = np.ones(len(least) + 1, bool)
    change[1:-1] = (least[1:] != least[:-1]) | (inside[1:] != inside[:-1])
    change[ends[ends < len(least)]] = True
    edges = np.flatnonzero(change)
    start, count = edges[:-1], np.diff(edges)
    start, count = start[inside[start]], count[inside[start]]
    text = (sums[start + count + WINDOW - 1] - sums[start]) * inverse[start]
    # Grams that are the smallest of some window. Equal ones in one stretch follow each other among them.
    around = np.zeros(len(least) + 2 * (width - 1), np.uint64)
    around[width - 1:len(least) + width - 1] = np.where(inside, least, 0)
    smallest = np.flatnonzero(grams == _slide(np.maximum, around, width))
    equal = np.r_[0, np.cumsum(grams[smallest[1:]] == grams[smallest[:-1]])]
    first, last = np.searchsorted(smallest, start), np.searchsorted(smallest, start + count + width - 1) - 1
    return least[start], _mixed(text + count.astype(np.uint64)), start, count, equal[last] > equal[first]


def repeated_windows(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Windows of ``texts`` that also start earlier, in the same text or one before it: text number and offset."""
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    data = np.frombuffer(b"".join(texts) + bytes(WINDOW), np.uint8)
    names = np.lib.stride_tricks.sliding_window_view(data, 8).copy().view("<u8").ravel()
    _, names = np.unique(names, return_inverse=True)
    for shift in (8, 16, 32, WINDOW - 64):  # windows of 16, 32, 64 and then WINDOW bytes
        _, names = np.unique(names[:-shift] * len(data) + names[shift:], return_inverse=True)
    starts = np.cumsum(lengths) - lengths
    text = np.repeat(np.arange(len(texts)), np.maximum(lengths - WINDOW + 1, 0))
    counts = np.bincount(text, minlength=len(texts))
    offset = np.arange(len(text)) - (np.cumsum(counts) - counts)[text]
    names = names[starts[text] + offset]
    again = np.ones(len(names), bool)
    again[np.unique(names, return_index=True)[1]] = False
    return text[again], offset[again]


BLOCK = "block string, doc_ids array<long>, lengths array<long>, text binary"
RUNS = "block string, group int, kind string, at binary, windows binary"


def _data(row: object) -> np.ndarray:
    return np.frombuffer(zstandard.ZstdDecompressor().decompress(row.text), np.uint8)


def _order(row: object) -> np.ndarray:
    return np.array([NO_ID if pd.isna(doc_id) else int(doc_id) for doc_id in row.doc_ids], np.int64)


def pack_blocks(docs: DataFrame) -> DataFrame:
    """Whole texts as UTF-8, some megabytes to a row; a null text is empty."""

    def each(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text", BLOCK_BYTES):
            texts = text_bytes(batch, "text")
            yield pa.RecordBatch.from_pydict({
                "block": [uuid.uuid4().hex], "doc_ids": [batch["doc_id"].to_pylist()], "lengths": [list(map(len, texts))],
                "text": [zstandard.ZstdCompressor().compress(b"".join(texts))]}, pa.schema([
                    ("block", pa.string()), ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())),
                    ("text", pa.binary())]))

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(each, BLOCK)


def judge_stretches(blocks: DataFrame, groups: int, hash_stretches: int = HASH_STRETCHES) -> DataFrame:
    """Runs of windows that are copies (``kind`` copy) or share a hash with others and must be compared.

    They are compared by the text of the stretches (compare) or, where one hash has very many, window by window (single).
    """

    def ask(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples():
                lengths = np.asarray(row.lengths)
                least, text, start, count, periodic = stretches(_data(row), lengths)
                doc = _order(row)[np.searchsorted(np.cumsum(lengths), start, side="right")]
                order = np.lexsort((start, doc))
                least, text, start, count, periodic, doc = (part[order] for part in (least, text, start, count, periodic, doc))
                group = (_mixed(least) >> np.uint64(40)).astype(np.int64) * groups >> 24
                first = _firsts(text, least)
                _, number, texts = np.unique(least[first], return_inverse=True, return_counts=True)
                many = np.zeros(len(least), bool)
                many[first] = texts[number] > hash_stretches
                # Of a hash with many stretches, one tells the other blocks; it has no windows.
                told = np.flatnonzero(many)[_firsts(least[many])]
                rows, spread = [], int(row.block[:8], 16) % groups
                for kind, chosen in (("copy", ~first), ("single", many)):
                    if chosen.any():
                        rows.append((row.block, spread, kind, b"", b"", b"", _packed(start[chosen]), _packed(count[chosen]), b""))
                count[told] = 0
                sent = np.r_[np.flatnonzero(first & ~many), told]
                sent = sent[np.argsort(group[sent], kind="stable")]
                for own in np.split(sent, np.flatnonzero(np.diff(group[sent])) + 1):
                    if len(own):
                        rows.append((row.block, int(group[own[0]]), "", least[own].tobytes(), text[own].tobytes(),
                                     _packed(doc[own]), _packed(start[own]), _packed(count[own]), periodic[own].tobytes()))
                yield pd.DataFrame(rows, columns=["block", "group", "kind", "least", "text", "doc", "at", "windows", "periodic"])

    def judge(frame: pd.DataFrame) -> pd.DataFrame:
        done = frame[frame["kind"] != ""]
        rows = list(done[["block", "group", "kind", "at", "windows"]].itertuples(index=False, name=None))
        # Rows that share an id are in the order of their blocks, in every group.
        frame = frame[frame["kind"] == ""].sort_values("block")
        if len(frame):
            least = np.frombuffer(b"".join(frame["least"]), "<u8")
            text = np.frombuffer(b"".join(frame["text"]), "<u8")
            periodic = np.frombuffer(b"".join(frame["periodic"]), bool)
            doc, at, windows = (np.concatenate([_unpacked(part) for part in frame[name]]) for name in ("doc", "at", "windows"))
            sizes = [len(part) // 8 for part in frame["text"]]
            source = np.repeat(np.arange(len(frame)), sizes)
            order = np.lexsort((at, source, doc, windows > 0, text, least))
            new_hash = np.r_[True, least[order][1:] != least[order][:-1]]
            number = np.cumsum(new_hash) - 1
            told = windows[order] == 0
            new_text = ~told & (new_hash | np.r_[True, (text[order][1:] != text[order][:-1]) | told[:-1]])
            many = np.bincount(number, told)[number] > 0
            several = many | (np.bincount(number, new_text)[number] > 1)
            many |= np.bincount(number, new_text * (windows[order] + WINDOW - 1))[number] > GROUP_BYTES // 8
            chosen = {kind: np.zeros(len(order), bool) for kind in ("copy", "compare", "single")}
            chosen["copy"][order] = ~new_text & ~told
            chosen["compare"][order] = new_text & ~many & (several | periodic[order])
            chosen["single"][order] = new_text & many
            ends = np.cumsum(sizes)
            for block, group, start, end in zip(frame["block"], frame["group"], ends - sizes, ends):
                for kind, which in chosen.items():
                    own = start + np.flatnonzero(which[start:end])
                    if len(own):
                        rows.append((block, group, kind, _packed(at[own]), _packed(windows[own])))
        return pd.DataFrame(rows, columns=["block", "group", "kind", "at", "windows"])

    return blocks.mapInPandas(
        ask, "block string, group int, kind string, least binary, text binary, doc binary, at binary, windows binary, "
        "periodic binary").groupBy("group").applyInPandas(judge, RUNS)


def compare_windows(blocks: DataFrame, runs: DataFrame, groups: int) -> DataFrame:
    """Runs of repeated windows among those that are sent on singly."""

    def cut(frame: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        rows = []
        if len(frame) and len(wanted):
            row = next(frame.itertuples())
            data = _data(row)
            start, count = (np.concatenate([_unpacked(part) for part in wanted[name]]) for name in ("at", "windows"))
            at = np.repeat(start - np.cumsum(count) + count, count) + np.arange(count.sum())
            doc = _order(row)[np.searchsorted(np.cumsum(row.lengths), at, side="right")]
            order = np.lexsort((at, doc))
            at, doc = at[order], doc[order]
            keys = []
            for base in (BASE, SECOND_BASE):
                sums, inverse = _sums(data, base)
                keys.append(_mixed((sums[at + WINDOW] - sums[at]) * inverse[at]))
            first = _firsts(*keys)
            spread = int(row.block[:8], 16) % groups
            if not first.all():
                again = np.sort(at[~first])
                rows.append((row.block, spread, b"", b"", b"", _packed(again)))
            group = (keys[0] >> np.uint64(40)).astype(np.int64) * groups >> 24
            sent = np.flatnonzero(first)
            sent = sent[np.lexsort((at[sent], group[sent]))]
            for own in np.split(sent, np.flatnonzero(np.diff(group[sent])) + 1):
                if len(own):
                    rows.append((row.block, int(group[own[0]]), keys[0][own].tobytes(), keys[1][own].tobytes(),
                                 _packed(doc[own]), _packed(at[own])))
        return pd.DataFrame(rows, columns=["block", "group", "key", "second", "doc", "at"])

    def find(frame: pd.DataFrame) -> pd.DataFrame:
        done = frame[frame["key"].map(len) == 0]
        found = [(row.block, row.group, _unpacked(row.at)) for row in done.itertuples()]
        frame = frame[frame["key"].map(len) > 0].sort_values("block")
        if len(frame):
            keys = [np.frombuffer(b"".join(frame[name]), "<u8") for name in ("key", "second")]
            doc, at = (np.concatenate([_unpacked(part) for part in frame[name]]) for name in ("doc", "at"))
            sizes = [len(part) // 8 for part in frame["key"]]
            order = np.lexsort((np.repeat(np.arange(len(frame)), sizes), doc))
            again = np.zeros(len(order), bool)
            again[order] = ~_firsts(*(key[order] for key in keys))
            ends = np.cumsum(sizes)
            found += [(block, group, at[start:end][again[start:end]])
                      for block, group, start, end in zip(frame["block"], frame["group"], ends - sizes, ends)]
        return pd.DataFrame([_runs(*row) for row in found if len(row[2])], columns=["block", "group", "kind", "at", "windows"])

    return blocks.groupBy("block").cogroup(runs.where("kind = 'single'").groupBy("block")).applyInPandas(
        cut, "block string, group int, key binary, second binary, doc binary, at binary").groupBy("group").applyInPandas(find, RUNS)


def _runs(block: str, group: int, at: np.ndarray) -> tuple:
    """A row for repeated windows, given in order, with neighbouring ones as one run."""
    first = np.flatnonzero(np.r_[True, np.diff(at) != 1])
    return block, group, "copy", _packed(at[first]), _packed(np.diff(np.r_[first, len(at)]))


def compare_stretches(blocks: DataFrame, runs: DataFrame) -> DataFrame:
    """Runs of repeated windows among the stretches that must be compared."""

    def cut(frame: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        rows = []
        if len(wanted):
            row = next(frame.itertuples())
            data, ends, order = _data(row).tobytes(), np.cumsum(row.lengths), _order(row)
            for want in wanted.itertuples():
                at, windows = _unpacked(want.at), _unpacked(want.windows)
                text = b"".join(data[start:start + count + WINDOW - 1] for start, count in zip(at.tolist(), windows.tolist()))
                rows.append((row.block, want.group, _packed(order[np.searchsorted(ends, at, side="right")]), want.at,
                             want.windows, zstandard.ZstdCompressor().compress(text)))
        return pd.DataFrame(rows, columns=["block", "group", "doc", "at", "windows", "text"])

    def compare(frame: pd.DataFrame) -> pd.DataFrame:
        found, frame = [], frame.sort_values("block")
        for source, row in enumerate(frame.itertuples()):
            text, start = zstandard.ZstdDecompressor().decompress(row.text), 0
            for doc, at, count in zip(*(_unpacked(part).tolist() for part in (row.doc, row.at, row.windows))):
                found.append((doc, source, at, text[start:start + count + WINDOW - 1]))
                start += count + WINDOW - 1
        found.sort(key=lambda stretch: stretch[:3])
        text, offset = repeated_windows([stretch[3] for stretch in found])
        source = np.array([stretch[1] for stretch in found])[text]
        at = np.array([stretch[2] for stretch in found])[text] + offset
        rows = []
        for number in np.unique(source):
            rows.append(_runs(frame["block"].iloc[number], int(frame["group"].iloc[0]), np.sort(at[source == number])))
        return pd.DataFrame(rows, columns=["block", "group", "kind", "at", "windows"])

    texts = blocks.groupBy("block").cogroup(runs.where("kind = 'compare'").groupBy("block")).applyInPandas(
        cut, "block string, group int, doc binary, at binary, windows binary, text binary")
    return texts.groupBy("group").applyInPandas(compare, RUNS)


def remove_repeats(docs: DataFrame, keep_text: bool = True, hash_stretches: int = HASH_STRETCHES) -> DataFrame:
    """Every document without the bytes that repeat earlier ones.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (runs of removed bytes), ``kept_sha256`` and, with
    ``keep_text``, the bytes that are left as ``kept``. Earlier means a smaller ``doc_id``, or the same text further left; rows
    without an id come first, and rows that repeat an id follow each other in any order. Matches never cross texts.
    """
    blocks = materialize(pack_blocks(docs), "text-blocks")
    size = blocks.agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b))).first()[0] or 0
    groups = 8 + size // GROUP_BYTES
    runs = materialize(judge_stretches(blocks, groups, hash_stretches), "text-runs")
    repeats = runs.where("kind = 'copy'").union(compare_stretches(blocks, runs)).union(compare_windows(blocks, runs, groups))
    columns = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"] + ["kept"] * keep_text

    def remove(frame: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        row, rows = next(frame.itertuples()), []
        data = _data(row)
        cover = np.zeros(len(data) + 1, np.int32)
        for run in found.itertuples():
            at, windows = _unpacked(run.at), _unpacked(run.windows)
            np.add.at(cover, at, 1)
            np.add.at(cover, at + windows + WINDOW - 1, -1)
        gone, start = np.cumsum(cover[:-1]) > 0, 0
        for doc_id, length in zip(row.doc_ids, row.lengths):
            own = gone[start:start + length]
            kept = data[start:start + length][~own].tobytes()
            spans = int(np.count_nonzero(own[1:] & ~own[:-1]) + (length > 0 and own[0]))
            rows.append((None if pd.isna(doc_id) else int(doc_id), length, int(own.sum()), spans,
                         hashlib.sha256(kept).hexdigest(), kept)[:len(columns)])
            start += length
        return pd.DataFrame(rows, columns=columns).astype({"doc_id": "Int64"})

    return blocks.groupBy("block").cogroup(repeats.groupBy("block")).applyInPandas(
        remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string" + ", kept binary" * keep_text)


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Per document, how many bytes repeat earlier text, and a digest of those that are left."""
    return remove_repeats(read_table(spark, root, "documents"), keep_text=False)
