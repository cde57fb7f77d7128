"""Scoring of texts by a word bigram model with deleted interpolation.

The probability of a word after another mixes three estimates: the share of
that pair among the pairs of its context, the share of the word among all
words, and a uniform one. The weights depend on how frequent the context is.
They are learned by expectation-maximisation on held-out counts: each training
word is predicted from counts from which its own occurrence is deleted.

Counts cover the whole training corpus and grow with it, so no task holds them
all. Documents are packed into blocks; each block asks, for its distinct words and
word pairs, the groups of keys that count them, and gets the totals back.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.llm.common import chunks, fold, materialize, read_table, squeeze, text_bytes, unsqueeze

BLOCK_BYTES = 12 << 20
# Keys counted in one group, about.
GROUP_KEYS = 1 << 20
# Tokens whose estimates are worked out at once.
STEP_TOKENS = 1 << 18
# Bytes sent of the hashes of words and of pairs. The group, which stands for the upper bits, tells pairs apart, too.
KEY_BYTES = (8, 5)
SMOOTHING = 0.5
# The end of a text; a space keeps it apart from every word.
END = b" end"
# Estimates are pooled in half powers of two to learn the weights.
STEPS = 2
LEVELS = 128
ROUNDS = 100
TEST_FOLDS, TEST_FOLD = 5, 1

BLOCK = """block string, doc_ids array<long>, held_out array<boolean>, lengths array<int>, vocabulary binary, tokens binary,
    train_tokens long"""


def pack_blocks(docs: DataFrame, held_out: Column) -> DataFrame:
    """Documents as arrays of word numbers, some megabytes of text to a row.

    ``tokens`` number the words of the block's ``vocabulary``; every text closes with an end.
    """

    def each(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text", BLOCK_BYTES):
            numbers, texts = {END: 0}, []
            for text in text_bytes(batch, "text"):
                words = text.lower().split()
                for word in set(words).difference(numbers):
                    numbers[word] = len(numbers)
                words.append(END)
                texts.append(np.fromiter(map(numbers.__getitem__, words), "<u4", len(words)))
            lengths, held = [len(text) for text in texts], batch["held_out"].to_pylist()
            yield pa.RecordBatch.from_pydict({
                "block": [uuid.uuid4().hex], "doc_ids": [batch["doc_id"].to_pylist()], "held_out": [held],
                "lengths": [lengths], "tokens": [squeeze(np.concatenate(texts))],
                "vocabulary": [zstandard.ZstdCompressor(level=1).compress(b"\n".join(numbers))],
                "train_tokens": [sum(length for length, out in zip(lengths, held) if not out)]},
                pa.schema([("block", pa.string()), ("doc_ids", pa.list_(pa.int64())), ("held_out", pa.list_(pa.bool_())),
                           ("lengths", pa.list_(pa.int32())), ("vocabulary", pa.binary()), ("tokens", pa.binary()),
                           ("train_tokens", pa.int64())]))

    return docs.select(F.col("doc_id").cast("long"), "text", held_out.alias("held_out")).mapInArrow(each, BLOCK)


def number_distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values in order, and for each value its place among them; in about half the memory ``np.unique`` takes."""
    order = np.argsort(values)
    values = values[order]
    first = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=first[1:])
    places = np.empty(len(values), "<u4")
    places[order] = np.cumsum(first, dtype="<u4") - np.uint32(1)
    return values[first], places


class Keys:
    """A block's distinct words and word pairs with the groups that count them, always in the same order."""

    def __init__(self, vocabulary: bytes, tokens: bytes, lengths: np.ndarray, held_out: np.ndarray, groups: int) -> None:
        vocabulary = zstandard.ZstdDecompressor().decompress(vocabulary).split(b"\n")
        words = np.fromiter(map(xxhash.xxh64_intdigest, vocabulary), "<u8", len(vocabulary))
        tokens = unsqueeze(tokens).astype("<u4")
        # The first word of a text follows an end, as if the texts stood in a row.
        pairs = np.zeros(len(tokens), "<u8")
        pairs[1:] = tokens[:-1]
        pairs *= np.uint64(len(words))
        pairs += tokens
        pairs, self.pair_of = number_distinct(pairs)
        self.word_of = tokens
        trained = np.repeat(~held_out, lengths)
        left = words[pairs // np.uint64(len(words))]
        pairs %= np.uint64(len(words))
        mixed = words[pairs]
        del pairs
        mixed += left >> np.uint64(29)
        left *= np.uint64(0x9E3779B97F4A7C15)
        mixed ^= left
        del left
        mixed *= np.uint64(0xBF58476D1CE4E5B9)
        self.parts = []
        for kind, keys, index in ((0, words, tokens), (1, mixed ^ (mixed >> np.uint64(32)), self.pair_of)):
            group = ((keys >> np.uint64(32)) * np.uint64(groups) >> np.uint64(32)).astype("<u4")
            order = np.argsort(group, kind="stable")
            self.parts.append((kind, keys, np.bincount(index[trained], minlength=len(keys)), order, group))

    def requests(self) -> Iterator[tuple[int, int, bytes, bytes]]:
        """Kind, group, keys and training counts, for groups of which the block has keys."""
        for kind, keys, counts, order, group in self.parts:
            for own in np.split(order, np.flatnonzero(np.diff(group[order])) + 1):
                if len(own):
                    yield (kind, int(group[own[0]]), keys[own].view(np.uint8).reshape(-1, 8)[:, :KEY_BYTES[kind]].tobytes(),
                           squeeze(counts[own]))

    def totals(self, answers: dict[tuple[int, int], bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The corpus counts of each word and of each pair with the word before it, in text order."""
        found = []
        for kind, keys, _, order, _ in self.parts:
            counts = np.empty(len(keys), "<u8")
            counts[order] = np.concatenate([unsqueeze(answers[key]) for key in sorted(answers) if key[0] == kind])
            found.append(counts)
        return found[0][self.word_of], found[1][self.pair_of]


def _keys_of(row: object, groups: int) -> Keys:
    return Keys(row.vocabulary, row.tokens, np.asarray(row.lengths), np.asarray(row.held_out, bool), groups)


def merge_counts(frame: pd.DataFrame) -> pd.DataFrame:
    """The total of every key of one group, for each block that asks; and how many words of the group occur at all."""
    width = KEY_BYTES[int(frame["kind"].iloc[0])]
    sizes = [len(keys) // width for keys in frame["keys"]]
    keys = np.zeros((sum(sizes), 8), np.uint8)
    keys[:, :width] = np.frombuffer(b"".join(frame["keys"]), np.uint8).reshape(-1, width)
    _, index = np.unique(keys.view("<u8").ravel(), return_inverse=True)
    totals = np.zeros(int(index.max()) + 1, "<u8")
    np.add.at(totals, index, np.concatenate([unsqueeze(counts) for counts in frame["counts"]]))
    kind, group = int(frame["kind"].iloc[0]), int(frame["group"].iloc[0])
    rows = [(block, kind, group, squeeze(totals[own]), 0)
            for block, own in zip(frame["block"], np.split(index, np.cumsum(sizes)[:-1]))]
    if kind == 0:
        rows.append(("", kind, group, b"", int(np.count_nonzero(totals))))
    return pd.DataFrame(rows, columns=["block", "kind", "group", "totals", "types"])


def corpus_counts(blocks: DataFrame, groups: int) -> DataFrame:
    """``blocks`` with the counts of their words and pairs in all training texts, in text order.

    A last row without documents has the number of distinct training words in ``types``.
    """

    def ask(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples():
                rows = [(row.block, *request) for request in _keys_of(row, groups).requests()]
                yield pd.DataFrame(rows, columns=["block", "kind", "group", "keys", "counts"])

    def attach(frame: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        columns = ["doc_ids", "held_out", "lengths", "words", "pairs", "types"]
        if not len(frame):
            return pd.DataFrame([([], [], [], b"", b"", int(answers["types"].sum()))], columns=columns)
        row = next(frame.itertuples())
        words, pairs = _keys_of(row, groups).totals(dict(zip(zip(answers["kind"], answers["group"]), answers["totals"])))
        return pd.DataFrame([(row.doc_ids, row.held_out, row.lengths, squeeze(words), squeeze(pairs), 0)], columns=columns)

    asked = blocks.mapInPandas(ask, "block string, kind int, group int, keys binary, counts binary")
    answers = asked.groupBy("kind", "group").applyInPandas(
        merge_counts, "block string, kind int, group int, totals binary, types long")
    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInPandas(
        attach, "doc_ids array<long>, held_out array<boolean>, lengths array<int>, words binary, pairs binary, types long")


class Estimates:
    """The counts of a block's tokens, and of the word before each."""

    def __init__(self, row: object, end_count: int) -> None:
        self.lengths, self.held_out = np.asarray(row.lengths), np.asarray(row.held_out, bool)
        self.words = unsqueeze(row.words).astype(float)
        self.pairs = unsqueeze(row.pairs).astype(float)
        self.contexts = np.concatenate([[end_count], self.words[:-1]]).astype(float)


def frequency_bucket(contexts: np.ndarray) -> np.ndarray:
    """Contexts by the power of two of their count; 0 for unseen ones."""
    return np.ceil(np.log2(contexts + 1)).astype(np.int64)


def _level(share: np.ndarray) -> np.ndarray:
    """Positive shares in steps of half a power of two from 1; zero for a share of zero."""
    logs = np.log2(share, out=np.full(len(share), -np.inf), where=share > 0)
    return np.where(share > 0, np.clip(LEVELS - 1 + np.round(STEPS * logs), 1, LEVELS - 1), 0).astype(np.int64)


def held_out_cells(counted: DataFrame, tokens: int, end_count: int) -> DataFrame:
    """How many training tokens have each bucket, pair share and word share once they are deleted from the counts."""

    def each(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples():
                block = Estimates(row, end_count)
                trained = np.flatnonzero(np.repeat(~block.held_out, block.lengths))
                for start in range(0, len(trained), STEP_TOKENS):
                    own = trained[start:start + STEP_TOKENS]
                    context = block.contexts[own] - 1
                    pair = (block.pairs[own] - 1) / np.maximum(context, 1)
                    word = (block.words[own] - 1) / max(tokens - 1, 1)
                    cells = (frequency_bucket(context) * LEVELS + _level(pair)) * LEVELS + _level(word)
                    found, n = np.unique(cells, return_counts=True)
                    yield pd.DataFrame({"cell": found, "n": n})

    return counted.mapInPandas(each, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n"))


def learn_weights(cells: np.ndarray, n: np.ndarray, types: int) -> np.ndarray:
    """For each bucket the weights of pair, word and uniform estimate, by expectation-maximisation."""
    buckets, rest = np.divmod(cells, LEVELS * LEVELS)
    shares = np.stack([*np.divmod(rest, LEVELS)], 1).astype(float)
    shares = np.where(shares > 0, 2.0 ** ((shares - LEVELS + 1) / STEPS), 0)
    shares = np.concatenate([shares, np.full((len(cells), 1), 1 / (types + 1))], 1)
    weights = np.full((64, 3), 1 / 3)
    for bucket in np.unique(buckets):
        own, count = shares[buckets == bucket], n[buckets == bucket]
        for _ in range(ROUNDS):
            parts = own * weights[bucket]
            expected = (parts / parts.sum(1, keepdims=True) * count[:, None]).sum(0) + 1e-3
            weights[bucket] = expected / expected.sum()
    # After an unseen word only the other two estimates say anything.
    weights[0] = np.array([0, *weights[0, 1:]]) / weights[0, 1:].sum()
    return weights


def score_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    """Score every text by a model of the texts that are not ``held_out``.

    Returns ``doc_id``, ``held_out``, ``n_tokens`` (words and one end), ``n_known``, ``train_tokens``, ``base_score`` (smoothed
    single words) and ``score`` (the interpolated model), both log10 probabilities of the whole text. A null text is
    its end alone. With no training text, all tokens are equally likely.
    """
    blocks = materialize(pack_blocks(docs, held_out), "word-blocks")
    size = blocks.agg(F.sum("train_tokens"), F.sum(F.size(F.filter("held_out", lambda out: ~out))),
                      F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b))).first()
    tokens, end_count, all_tokens = (value or 0 for value in size)
    counted = materialize(corpus_counts(blocks, 8 + all_tokens // GROUP_KEYS), "counted-words")
    types = counted.agg(F.sum("types")).first()[0] or 0
    counted = counted.where(F.size("lengths") > 0)
    cells = held_out_cells(counted, tokens, end_count).toArrow()
    weights = learn_weights(cells["cell"].to_numpy(), cells["n"].to_numpy(), types)

    def each(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples():
                block = Estimates(row, end_count)
                likely = np.empty(len(block.words))
                for start in range(0, len(likely), STEP_TOKENS):
                    own = slice(start, start + STEP_TOKENS)
                    mix = weights[frequency_bucket(block.contexts[own])]
                    likely[own] = (mix[:, 0] * block.pairs[own] / np.maximum(block.contexts[own], 1)
                                   + mix[:, 1] * block.words[own] / max(tokens, 1) + mix[:, 2] / (types + 1))
                base = (block.words + SMOOTHING) / (tokens + SMOOTHING * (types + 1))
                starts = np.cumsum(block.lengths) - block.lengths
                yield pd.DataFrame({
                    "doc_id": pd.array(row.doc_ids, "Int64"), "held_out": block.held_out, "n_tokens": block.lengths,
                    "n_known": np.add.reduceat(block.words > 0, starts, dtype=np.int64), "train_tokens": tokens,
                    "base_score": np.add.reduceat(np.log10(base), starts),
                    "score": np.add.reduceat(np.log10(likely), starts)})

    return counted.mapInPandas(each, """doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long,
        base_score double, score double""")


def document_likelihoods(spark: SparkSession, root: str) -> DataFrame:
    """Every document's log10 probability, by a model that never saw the held-out fold."""
    return score_texts(read_table(spark, root, "documents"), fold("doc_id", TEST_FOLDS) == TEST_FOLD)
