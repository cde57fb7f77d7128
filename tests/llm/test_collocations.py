"""Phrases on small made-up texts, against counts of every word sequence."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from rollcall.llm import collocations

DOCUMENTS = "doc_id long, text string, lang string, phrase string"


def brute_force(rows, least, most, longest):
    counts, spoken = Counter(), Counter()
    for _, text, lang in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            spoken[lang] += len(words)
            for size in range(1, longest + 1):
                for start in range(len(words) - size + 1):
                    counts[lang, tuple(words[start:start + size])] += 1
    found = {}
    often = {key: n for key, n in counts.items() if n >= least and len(key[1]) > 1}
    inner = {(lang, words[start:start + size], n) for (lang, words), n in often.items() for size in range(2, len(words))
             for start in range(len(words) - size + 1)}
    for (lang, words), a in often.items():
        if (lang, words, a) not in inner:
            cuts = [(1000 * a * spoken[lang] // (counts[lang, words[:k]] * counts[lang, words[k:]]), k) for k in range(1, len(words))]
            score, k = min(cuts)
            row = (-score, -a, " ".join(words).encode(), counts[lang, words[:k]], counts[lang, words[k:]], spoken[lang])
            found.setdefault(lang, []).append(row)
    return sorted((lang, rank, phrase.decode(), -a, left, right, n, -score) for lang, rows in found.items()
                  for rank, (score, a, phrase, left, right, n) in enumerate(sorted(rows)[:most], 1))


@pytest.mark.parametrize("block_bytes", [8 << 20, 3_000])
def test_phrases_match_brute_force(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(collocations, "BLOCK_BYTES", block_bytes)
    rng = random.Random(block_bytes)
    words = ["New", "york", "the", "of", "é", "\xa0", "a\x1cb", "x-y", "\x00", *"abcdefgh"]
    pick = lambda: rng.choices(words, weights=range(len(words), 0, -1), k=rng.randint(0, 12))
    texts = [" ".join(pick() + ["one", "big", "old", "red", "house"][:rng.randint(0, 5)]) + rng.choice(". ,\t\n!\r ") + " ".join(pick())
             for _ in range(500)]
    rows = [(i, text, rng.choice(["en", "en", "de", None])) for i, text in enumerate(texts)]
    rows += [(None, None, "en"), (700, "", "fr"), (701, "a a a a a a " * 40, "de"), (702, "only rare words here", "es"), (702, "a b", "und")]
    docs = spark.createDataFrame([(*row, "") for row in rows], DOCUMENTS).repartition(3)
    for least, most, longest in ((7, 30, 5), (2, 2000, 3)):
        found = sorted(map(tuple, collocations.collocations(docs, least, most, longest).collect()))
        assert found == brute_force(rows, least, most, longest)
    assert collocations.collocations(docs).where("lang = 'es'").count() == 0
    assert collocations.collocations(docs.where("false")).count() == 0


@pytest.mark.parametrize("bits", [1, 2, 7, 33, 64])
def test_filters_give_back_every_key_and_count(bits):
    rng = np.random.default_rng(bits)
    keys = np.unique(rng.integers(0, (1 << bits) - 1, 3_000, np.uint64, endpoint=True))
    mixed = collocations.permute(keys, bits)
    assert len(np.unique(mixed)) == len(keys) and int(mixed.max()) < 1 << bits
    assert (collocations.permute(mixed, bits, back=True) == keys).all()
    counts, found = rng.integers(1, 1 << 40, len(keys), np.uint64), {}
    shard_bits = min(bits, 3)
    for shard, quotient_bits, runs, remainders, own in collocations.filter_parts(mixed, counts, bits, shard_bits):
        part = collocations.filter_keys(quotient_bits, runs, remainders, bits - shard_bits) | np.uint64(shard << (bits - shard_bits))
        found |= zip(part.tolist(), collocations.unsqueeze(own).tolist())
    assert found == dict(zip(mixed.tolist(), counts.tolist()))
