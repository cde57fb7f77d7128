"""Packing without needless cuts: ids as the tokenizers library gives them, and small instances against an exact search."""

from __future__ import annotations

import os
import random
import zlib
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

from rollcall.llm import best_fit


def fewest_bins(sizes: tuple[int, ...], capacity: int) -> int:
    """The optimum by trying every bin for every piece."""
    @lru_cache(None)
    def search(left: tuple[int, ...], rooms: tuple[int, ...]) -> int:
        if not left:
            return len(rooms)
        tries = [search(left[1:], tuple(sorted((*rooms[:i], room - left[0], *rooms[i + 1:]))))
                 for i, room in enumerate(rooms) if room >= left[0] and room not in rooms[:i]]
        return min([*tries, search(left[1:], tuple(sorted((*rooms, capacity - left[0]))))])

    return search(tuple(sorted(sizes, reverse=True)), ())


def test_fixed_sets_lie_in_some_best_packing():
    rng, fixed_any = random.Random(2), 0
    for _ in range(150):
        capacity = rng.randint(8, 30)
        sizes = [rng.randint(max(1, capacity // rng.choice((3, 4, 8))), capacity) for _ in range(rng.randint(1, 8))]
        fixed, rest = best_fit.reduce_by_dominance(np.bincount(sizes, minlength=capacity + 1))
        left = tuple(np.repeat(np.arange(capacity + 1), rest).tolist())
        n = sum(times for _, times in fixed)
        fixed_any += bool(n)
        assert n + fewest_bins(left, capacity) == fewest_bins(tuple(sizes), capacity), (sizes, fixed)
    assert fixed_any > 100


def test_bins_hold_every_piece_once():
    counts = np.zeros(2049, np.int64)
    counts[1:] = np.random.default_rng(4).integers(0, 5, 2048) * np.arange(2048, 0, -1) ** 2 // 1000
    fixed, rest = best_fit.reduce_by_dominance(counts)
    bins = fixed + best_fit.best_fit(rest)
    held = np.zeros_like(counts)
    for pattern, times in bins:
        assert sum(size * n for size, n in pattern.items()) <= 2048 and times > 0
        for size, n in pattern.items():
            held[size] += n * times
    assert (held == counts).all()
    least = -(-int((counts * np.arange(2049)).sum()) // 2048)
    assert sum(times for _, times in bins) <= least * 1.001 + 1 and len(best_fit.places(bins)) < 20_000


def test_documents_are_packed_whole(spark):
    folder = os.environ["TOKENIZER_DIR"]
    rows = [(i, f"Word{i}, naïve WORD.\n\n  x" * (i % 130)) for i in range(150)]
    rows += [(None, "no id"), (None, "no id"), (900, None), (901, ""), (902, " " * 400_000), (903, "a\x1cb <|endoftext|> ½ <|ENDOFTEXT|>"),
             (904, "x y " * 20_000), (905, "same row"), (905, "same row")]
    docs = spark.createDataFrame([(*row, 1) for row in rows], "doc_id long, text string, size int")
    placed = best_fit.pack_documents(docs, folder).toPandas().sort_values(["sequence_id", "offset"])
    sequences = placed.groupby("sequence_id")
    assert (sequences.length.cumsum() - placed.length == placed.offset).all() and sequences.length.sum().max() <= 2048
    assert sequences.ngroups <= placed.length.sum() / 2048 * 1.02 + 1
    encoder, want = Tokenizer.from_file(f"{folder}/{best_fit.TOKENIZER_FILE}"), []
    for doc_id, text in rows:
        ids = np.array([*encoder.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        first = len(ids) % 2048 or 2048
        parts = [ids] if len(ids) <= 2048 else [ids[:first], *(ids[at:at + 2048] for at in range(first, len(ids), 2048))]
        start = 0
        for piece, part in enumerate(parts):
            want.append((-1 if doc_id is None else doc_id, piece, start, len(part), zlib.crc32(part.tobytes())))
            start += len(part)
    got = placed.fillna({"doc_id": -1})[["doc_id", "piece", "start", "length", "ids_crc32"]].astype(int)
    assert sorted(got.itertuples(index=False, name=None)) == sorted(want)
    assert best_fit.pack_documents(docs.where("false"), folder).count() == 0
