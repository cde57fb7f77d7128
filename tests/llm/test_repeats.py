"""Repeated passages on small made-up texts, compared with a search of every window."""

from __future__ import annotations

import hashlib
import random

import pytest

from rollcall.llm.repeats import HASH_STRETCHES, WINDOW, _unpacked, judge_stretches, pack_blocks, remove_repeats


@pytest.mark.parametrize("hash_stretches", [HASH_STRETCHES, 1, 0])
def test_removed_bytes_match_brute_force(spark, hash_stretches):
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 7)))
    passages = [" ".join(word() for _ in range(rng.randint(15, 60))) for _ in range(12)]
    rows = [(i, " ".join(rng.choice(passages)[rng.randint(0, 9):] if rng.random() < 0.4 else word() for _ in range(12)))
            for i in range(120)]
    rows += [(200, "ab " * 300), (201, "ab " * 200 + "x"), (202, None), (203, ""), (204, "x" * 99), (205, "x" * 100), (206, "x" * 101),
             (207, rows[3][1]), (208, rows[3][1])]
    # Periodic passages that occur in one text only.
    rows += [(300, "y" * 120), (301, "ozfg" * 35), (302, "hello wide world " * 9), (303, word() + "z" * 130 + word()),
             (304, "".join(map(chr, range(48, 108))) * 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    found = {row.doc_id: row for row in remove_repeats(docs, hash_stretches=hash_stretches).collect()}
    seen = set()
    for doc_id, text in rows:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for start in range(len(data) - WINDOW + 1):
            window = data[start:start + WINDOW]
            if window in seen:
                gone[start:start + WINDOW] = b"\1" * WINDOW
            seen.add(window)
        kept = bytes(byte for byte, out in zip(data, gone) if not out)
        spans = len(bytes(gone).replace(b"\0", b" ").split())
        row = found[doc_id]
        assert (row.n_bytes, row.n_removed, row.n_spans) == (len(data), sum(gone), spans), doc_id
        assert bytes(row.kept) == kept and row.kept_sha256 == hashlib.sha256(kept).hexdigest()


def test_no_documents(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_edges_of_a_common_passage_are_not_gathered_by_one_hash(spark):
    rng = random.Random(8)
    letters = lambda n: "".join(rng.choices("abcdefghij ", k=n))
    passage = letters(300)
    docs = spark.createDataFrame([(i, letters(150) + passage + letters(150)) for i in range(400)], "doc_id long, text string")
    runs = judge_stretches(pack_blocks(docs.repartition(2)), 8).collect()
    windows = {kind: sum(int(_unpacked(run.windows).sum()) for run in runs if run.kind == kind) for kind in ("compare", "single")}
    # A few texts happen to have another smallest gram at an edge.
    assert windows["single"] > 400 * 10 and windows["compare"] < windows["single"] / 10
    assert sum(row.n_removed for row in remove_repeats(docs).collect()) >= 399 * 300
