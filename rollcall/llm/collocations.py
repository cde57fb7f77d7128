"""Phrases whose words occur together far more often than apart, for each language.

Word sequences are counted in counting quotient filters. A sequence is packed into one integer, the number of the sequence
without its last word next to the number of that word, and permuted invertibly. The upper part of the result, the
quotient, is only a place in the filter; the lower part, the remainder, is stored whole. So filters are small, counts are exact
and every key can be read back. Blocks of text send the parts of their filters to shards, which merge them.

A phrase is never more frequent than a part of it. So sequences of three words are only counted where both pairs in them
are frequent, and so on; nothing that could count is left out.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollcall.llm.common import chunks, materialize, read_table, squeeze, unsqueeze

LONGEST = 5
LEAST_COUNT = 100
PHRASES = 2_000
NO_LANGUAGE = "und"
BLOCK_BYTES = 8 << 20
# Keys and words merged in one shard, about.
SHARD_KEYS, SHARD_WORDS = 1 << 21, 1 << 19

# Ends a piece of text. This byte never occurs in UTF-8.
BREAK = b"\xff"
PIECES = bytes(
    byte + 32 if 65 <= byte <= 90 else 32 if byte == 9 else 255 if byte in b".,;:!?\n\v\f\r" else byte for byte in range(256))
ODD = (0x9E3779B97F4A7C15, 0xD1342543DE82EF95)


def permute(keys: np.ndarray, bits: int, back: bool = False) -> np.ndarray:
    """An invertible mix of unsigned numbers below ``2**bits``, and its inverse."""
    mask, half = np.uint64((1 << bits) - 1), np.uint64((bits + 1) // 2)
    first, second = (np.uint64(pow(odd, -1, 1 << 64)) for odd in reversed(ODD)) if back else map(np.uint64, ODD)
    keys = keys * first & mask
    return (keys ^ keys >> half) * second & mask


def filter_parts(keys: np.ndarray, counts: np.ndarray, bits: int, shard_bits: int) -> Iterator[tuple[int, int, bytes, bytes, bytes]]:
    """A counting quotient filter of distinct permuted keys, cut into shards by the upper bits.

    Gives the shard, the bits of the quotients, the number of keys for each quotient, the remainders and the counts. Only shards
    with keys are there.
    """
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    shard = (keys >> np.uint64(bits - shard_bits)).astype(np.int64) if shard_bits else np.zeros(len(keys), np.int64)
    starts = np.flatnonzero(np.diff(shard, prepend=-1))
    below = bits - shard_bits
    for start, end in zip(starts, [*starts[1:], len(keys)]):
        quotient_bits = min(int(end - start).bit_length(), below)
        own = keys[start:end] & np.uint64((1 << below) - 1)
        rest = np.uint64(below - quotient_bits)
        runs = np.bincount((own >> rest).astype(np.int64), minlength=1 << quotient_bits)
        yield (int(shard[start]), quotient_bits, squeeze(runs), squeeze(own & np.uint64((1 << int(rest)) - 1)),
               squeeze(counts[start:end]))


def filter_keys(quotient_bits: int, runs: bytes, remainders: bytes, below: int) -> np.ndarray:
    """The keys of one shard of a filter, in order, without the bits that name the shard."""
    quotients = np.repeat(np.arange(1 << quotient_bits, dtype=np.uint64), unsqueeze(runs).astype(np.int64))
    return quotients << np.uint64(below - quotient_bits) | unsqueeze(remainders)


def pack_blocks(docs: DataFrame) -> DataFrame:
    """Texts as arrays of word numbers, some megabytes to a row, with the number of words in each language.

    Number 0 ends a piece of text. The others are places in the ``vocabulary``: language and word, with a space between.
    """
    schema = pa.schema([("block", pa.string()), ("languages", pa.list_(pa.string())), ("spoken", pa.list_(pa.int64())),
                        ("vocabulary", pa.binary()), ("tokens", pa.binary()), ("size", pa.int64())])

    def each(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text", BLOCK_BYTES):
            texts = sorted(zip(batch["lang"].to_pylist(), range(batch.num_rows)))
            data, vocabulary, tokens, spoken = batch["text"].cast(pa.binary()), [b""], [], {}
            for lang, rows in groupby(texts, itemgetter(0)):
                numbers, prefix, spoken[lang] = {BREAK: 0}, lang.encode() + b" ", 0
                for _, row in rows:
                    words = (data[row].as_py() or b"").translate(PIECES).replace(BREAK, b" \xff ").split()
                    new = set(words).difference(numbers)
                    numbers.update(zip(new, range(len(vocabulary), len(vocabulary) + len(new))))
                    vocabulary += map(prefix.__add__, new)
                    words.append(BREAK)
                    tokens.append(np.fromiter(map(numbers.__getitem__, words), "<u4", len(words)))
                    spoken[lang] += int(np.count_nonzero(tokens[-1]))
            yield pa.RecordBatch.from_pydict({
                "block": [uuid.uuid4().hex], "languages": [list(spoken)], "spoken": [list(spoken.values())],
                "vocabulary": [_pack_words(vocabulary)], "tokens": [squeeze(np.concatenate(tokens))],
                "size": [len(vocabulary)]}, schema)

    return docs.select(F.coalesce(F.col("lang").cast("string"), F.lit(NO_LANGUAGE)).alias("lang"), "text").mapInArrow(
        each, "block string, languages array<string>, spoken array<long>, vocabulary binary, tokens binary, size long")


def _pack_words(words: Iterable[bytes]) -> bytes:
    return zstandard.ZstdCompressor(level=1).compress(BREAK.join(words))


def _unpack_words(data: bytes) -> list[bytes]:
    return zstandard.ZstdDecompressor().decompress(data).split(BREAK)


def merge_words(blocks: DataFrame, shards: int, least: int) -> DataFrame:
    """Words that occur ``least`` times or more, by the blocks that hold them.

    ``numbers`` are those of the block, ``names`` the words' new numbers, from 1 with few gaps. Rows without a block have
    the ``words`` themselves and the ``counts`` of all of a shard.
    """

    def ask(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples():
                words = _unpack_words(row.vocabulary)
                counts = np.bincount(unsqueeze(row.tokens).astype(np.int64), minlength=len(words))
                shard = np.fromiter(map(xxhash.xxh64_intdigest, words), "<u8", len(words)) % np.uint64(shards)
                order = 1 + np.argsort(shard[1:], kind="stable")
                parts = np.split(order, np.flatnonzero(np.diff(shard[order])) + 1) if len(order) else []
                yield pd.DataFrame([(row.block, int(shard[own[0]]), _pack_words(words[i] for i in own), squeeze(own), squeeze(counts[own]))
                                    for own in parts], columns=["block", "shard", "words", "numbers", "counts"])

    def merge(frame: pd.DataFrame) -> pd.DataFrame:
        shard, parts = int(frame["shard"].iloc[0]), [_unpack_words(part) for part in frame["words"]]
        index, words = pd.factorize(np.array([word for part in parts for word in part], object))
        totals = np.zeros(len(words), np.uint64)
        np.add.at(totals, index, np.concatenate([unsqueeze(part) for part in frame["counts"]]))
        often = totals >= least
        names = np.where(often, (np.cumsum(often) - 1) * shards + shard + 1, 0)
        rows = [("", shard, _pack_words(words[often]), b"", squeeze(names[often]), squeeze(totals[often]))] if often.any() else []
        for row, own in zip(frame.itertuples(), np.split(index, np.cumsum([len(part) for part in parts])[:-1])):
            known = often[own]
            if known.any():
                rows.append((row.block, shard, b"", squeeze(unsqueeze(row.numbers)[known]), squeeze(names[own[known]]), b""))
        return pd.DataFrame(rows, columns=["block", "shard", "words", "numbers", "names", "counts"])

    return blocks.select("block", "vocabulary", "tokens").mapInPandas(
        ask, "block string, shard long, words binary, numbers binary, counts binary").groupBy("shard").applyInPandas(
        merge, "block string, shard long, words binary, numbers binary, names binary, counts binary")


def read_words(found: DataFrame) -> DataFrame:
    """``name``, ``lang``, ``word`` and ``f`` of frequent words."""

    def each(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples():
                parts = [word.decode().rpartition(" ") for word in _unpack_words(row.words)]
                yield pd.DataFrame({"name": unsqueeze(row.names), "lang": [part[0] for part in parts],
                                    "word": [part[2] for part in parts], "f": unsqueeze(row.counts)})

    return found.where("block = ''").mapInPandas(each, "name long, lang string, word string, f long")


def _compact(words: np.ndarray, names: np.ndarray, size: int) -> tuple[bytes, bytes, int]:
    """Word numbers and the names of the sequences of ``size`` words starting there, where there are any.

    What lies between is reduced to a single zero.
    """
    covered = np.zeros(len(names) + size, bool)
    for shift in range(size):
        covered[shift:shift + len(names)] |= names > 0
    covered = covered[:len(names)]
    kept = covered | np.r_[False, covered[:-1]]
    return squeeze(np.where(covered, words, 0)[kept]), squeeze(names[kept]), int(np.count_nonzero(names))


NAMED = "block string, words binary, names binary, size long"


def name_words(blocks: DataFrame, found: DataFrame) -> DataFrame:
    """Blocks with the names of frequent words instead of their own numbers, without those that have none."""

    def attach(frame: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        rows = []
        if len(frame) and len(answers):
            tokens = unsqueeze(frame["tokens"].iloc[0]).astype(np.int64)
            table = np.zeros(int(tokens.max()) + 1, np.uint64)
            for row in answers.itertuples():
                table[unsqueeze(row.numbers).astype(np.int64)] = unsqueeze(row.names)
            rows.append((frame["block"].iloc[0], *_compact(table[tokens], table[tokens], 1)))
        return pd.DataFrame(rows, columns=["block", "words", "names", "size"])

    return blocks.select("block", "tokens").groupBy("block").cogroup(
        found.where("block != ''").select("block", "numbers", "names").groupBy("block")).applyInPandas(attach, NAMED)


def longer_keys(words: np.ndarray, names: np.ndarray, size: int, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Where sequences of ``size`` + 1 words start that can be frequent, and their keys."""
    at = np.flatnonzero((names[:-size] > 0) & (names[1:len(names) - size + 1] > 0) & (words[size:] > 0))
    return at, names[at] * np.uint64(width) + words[at + size]


def merge_filters(blocks: DataFrame, size: int, width: int, bits: int, shard_bits: int, least: int) -> DataFrame:
    """Sequences of ``size`` + 1 words that occur ``least`` times or more, by the blocks that hold them.

    ``keys`` are permuted and in order, ``names`` their new numbers. Rows without a block have the ``counts`` of all of a shard.
    """

    def ask(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples():
                _, keys = longer_keys(unsqueeze(row.words), unsqueeze(row.names), size, width)
                keys, counts = np.unique(permute(keys, bits), return_counts=True)
                yield pd.DataFrame([(row.block, *part) for part in filter_parts(keys, counts, bits, shard_bits)],
                                   columns=["block", "shard", "quotient_bits", "runs", "remainders", "counts"])

    below = bits - shard_bits

    def merge(frame: pd.DataFrame) -> pd.DataFrame:
        shard = int(frame["shard"].iloc[0])
        parts = [filter_keys(row.quotient_bits, row.runs, row.remainders, below) for row in frame.itertuples()]
        keys, index = np.unique(np.concatenate(parts), return_inverse=True)
        totals = np.zeros(len(keys), np.uint64)
        np.add.at(totals, index, np.concatenate([unsqueeze(part) for part in frame["counts"]]))
        often = totals >= least
        names = np.where(often, (np.cumsum(often) - 1 << shard_bits) + shard + 1, 0).astype(np.uint64)
        keys |= np.uint64(shard << below)
        rows = [("", shard, squeeze(keys[often]), squeeze(names[often]), squeeze(totals[often]))] if often.any() else []
        for block, own in zip(frame["block"], np.split(index, np.cumsum([len(part) for part in parts])[:-1])):
            own = own[often[own]]
            if len(own):
                rows.append((block, shard, squeeze(keys[own]), squeeze(names[own]), b""))
        return pd.DataFrame(rows, columns=["block", "shard", "keys", "names", "counts"])

    return blocks.mapInPandas(
        ask, "block string, shard long, quotient_bits int, runs binary, remainders binary, counts binary").groupBy(
        "shard").applyInPandas(merge, "block string, shard long, keys binary, names binary, counts binary")


def name_longer(blocks: DataFrame, found: DataFrame, size: int, width: int, bits: int) -> DataFrame:
    """Blocks with the names of frequent sequences of ``size`` + 1 words, without those that have none."""

    def attach(frame: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        rows = []
        if len(frame) and len(answers):
            row, answers = next(frame.itertuples()), answers.sort_values("shard")
            words, names = unsqueeze(row.words), unsqueeze(row.names)
            known, new = (np.concatenate([unsqueeze(part) for part in answers[column]]) for column in ("keys", "names"))
            at, keys = longer_keys(words, names, size, width)
            keys = permute(keys, bits)
            place = np.minimum(np.searchsorted(known, keys), len(known) - 1)
            names = np.zeros_like(names)
            names[at] = np.where(known[place] == keys, new[place], 0)
            rows.append((row.block, *_compact(words, names, size + 1)))
        return pd.DataFrame(rows, columns=["block", "words", "names", "size"])

    return blocks.groupBy("block").cogroup(found.groupBy("block")).applyInPandas(attach, NAMED)


def read_filters(found: DataFrame, width: int, bits: int) -> DataFrame:
    """``name``, ``before`` (the name without the last word), ``last`` (that word's name) and ``f`` of frequent sequences."""

    def each(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples():
                before, last = np.divmod(permute(unsqueeze(row.keys), bits, back=True), np.uint64(width))
                yield pd.DataFrame({"name": unsqueeze(row.names), "before": before, "last": last, "f": unsqueeze(row.counts)})

    return found.where("block = ''").mapInPandas(each, "name long, before long, last long, f long")


def frequent_phrases(docs: DataFrame, least: int = LEAST_COUNT, longest: int = LONGEST) -> tuple[DataFrame, DataFrame]:
    """``lang``, ``phrase``, ``words`` (how many) and ``f`` of word sequences that occur ``least`` times or more; all words by ``lang``."""
    blocks = materialize(pack_blocks(docs), "phrase-blocks")
    spoken = blocks.select(F.explode(F.arrays_zip("languages", "spoken")).alias("part")).groupBy(
        F.col("part.languages").alias("lang")).agg(F.sum("part.spoken").alias("n"))
    shards = 8 + (blocks.agg(F.sum("size")).first()[0] or 0) // SHARD_WORDS
    found = materialize(merge_words(blocks, shards, least), "merged-words")
    words = materialize(read_words(found), "frequent-words")
    width = (words.agg(F.max("name")).first()[0] or 0) + 1
    named = materialize(name_words(blocks, found), "named-words")
    phrases = [words.select("name", "lang", F.col("word").alias("phrase"), "f")]
    last_words, names = words.select(F.col("name").alias("last"), "word"), width
    for size in range(1, longest):
        places = named.agg(F.sum("size")).first()[0] or 0
        bits = (names * width).bit_length()
        if bits > 64:
            raise OverflowError("too many frequent phrases and words to number their pairs in 64 bits")
        shard_bits = min((places // SHARD_KEYS).bit_length() + 3, bits)
        found = materialize(merge_filters(named, size, width, bits, shard_bits, least), "merged-filters")
        longer = read_filters(found, width, bits).join(
            phrases[-1].select(F.col("name").alias("before"), "lang", "phrase"), "before").join(last_words, "last")
        phrases.append(materialize(longer.select("name", "lang", F.concat_ws(" ", "phrase", "word").alias("phrase"), "f"), "phrases"))
        names = (phrases[-1].agg(F.max("name")).first()[0] or 0) + 1
        if size + 1 < longest:
            named = materialize(name_longer(named, found.where("block != ''"), size, width, bits), "named-phrases")
    rows = [part.select("lang", "phrase", F.lit(size).alias("words"), "f") for size, part in enumerate(phrases, 1)]
    return materialize(reduce(DataFrame.union, rows), "frequent-phrases"), materialize(spoken, "language-sizes")


def collocations(docs: DataFrame, least: int = LEAST_COUNT, most: int = PHRASES, longest: int = LONGEST) -> DataFrame:
    """Each language's ``most`` strongest phrases of 2 to ``longest`` words, strongest first.

    Returns ``lang``, ``rank`` (from 1), ``phrase``, its count ``a``, the counts ``l`` and ``r`` of the two parts that say least for it,
    the language's words ``n`` and ``score``, 1000 times the count over the one to expect if the parts were independent. Ties go to
    the more frequent phrase, then to the first in byte order. A phrase that only occurs within one longer phrase is left
    out. ``docs`` has ``lang`` (null: "und") and ``text`` (null: empty); rows that repeat count as often as they occur.
    """
    phrases, spoken = frequent_phrases(docs, least, longest)
    parts = F.split("phrase", " ")
    cut = lambda start, length: F.array_join(F.slice(parts, start, length), " ")
    candidates = phrases.where("words > 1")
    # A longer phrase as frequent as a part of it makes every step between them as frequent, so one word more is enough.
    within = candidates.where("words > 2").select("lang", "f", F.explode(F.array(
        cut(F.lit(1), F.col("words") - 1), cut(F.lit(2), F.col("words") - 1))).alias("phrase"))
    cuts = candidates.join(within, ["lang", "phrase", "f"], "left_anti").withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
    cuts = materialize(cuts.select("lang", "phrase", F.col("f").alias("a"), "k", cut(F.lit(1), F.col("k")).alias("left"),
                                   cut(F.col("k") + 1, F.col("words") - F.col("k")).alias("right")), "cuts")
    counted = cuts.join(spoken, "lang").join(phrases.select("lang", F.col("phrase").alias("left"), F.col("f").alias("l")), ["lang", "left"])
    counted = counted.join(phrases.select("lang", F.col("phrase").alias("right"), F.col("f").alias("r")), ["lang", "right"])
    # Decimals keep products beyond 64 bits exact.
    score = F.expr("""cast(1000 as decimal(4,0)) * cast(a as decimal(16,0)) * cast(n as decimal(16,0))
        div (cast(l as decimal(16,0)) * cast(r as decimal(16,0)))""")
    worst = counted.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    return worst.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score").withColumn("rank", rank.cast("long")).where(
        F.col("rank") <= most).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2000 strongest phrases of every language of the documents."""
    return collocations(read_table(spark, root, "documents"))
