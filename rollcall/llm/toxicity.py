"""Toxicity of texts by a support vector machine with a subsequence string kernel.

The kernel compares words by the letter sequences they share, gaps allowed at a price, so an
insult is recognised with inserted characters, spelled out with spaces, or with an ending that was never seen.
Landmarks come from labelled toxic texts; by the Nyström method they turn the kernel into
features. Landmarks are whole words or stems, since endings vary. A text's features are the closest matches
among all its words, and how many of its words match: a word that is harmless once can mark a toxic text when it comes often.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.llm.common import chunks, fold, read_table

# Labelled texts the model is fitted on, about.
SAMPLE_DOCUMENTS = 12_000
LANDMARKS = 64
# Words that are tried as landmarks, and toxic texts each must occur in.
CANDIDATES, LEAST_TEXTS = 1_500, 3
# A candidate this close to a landmark adds nothing new.
ALIKE = 0.7
ORDER, DECAY = 3, 0.5
# Weaker matches than this count as none.
FLOOR = 0.4
STEMS = (4, 5, 6, 8)
# A word is compared with a landmark if it has this share of its letters.
COMMON_LETTERS = 0.75
LONGEST = 24
CACHED_WORDS = 300_000
EDGES = ".,;:!?\"'()[]{}|<>«»¿¡…“”„*-_"
# It starts with the character before the first letter, which makes the search several times faster.
SPELLED_OUT = re.compile(r"\W\w(?:[\W_]\w(?!\w)){3,}")
TEST_FOLDS, TEST_FOLD = 5, 0


def words_of(text: str) -> list[str]:
    """Lower-case words at white space, and words spelled out letter by letter joined to one."""
    text = text.lower()
    return text.split() + [re.sub(r"[\W_]", "", found) for found in SPELLED_OUT.findall(" " + text)]


def _letters(words: list[str]) -> np.ndarray:
    """One row of code points for each word, zero after its end."""
    return np.array(words, f"U{LONGEST}").reshape(-1, 1).view("<u4").reshape(len(words), LONGEST)


def _subsequences(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The gap-weighted count of common subsequences of ORDER letters, row by row."""
    steps = np.arange(right.shape[1])
    gaps = steps - steps[:, None]
    decay = np.where(gaps > 0, DECAY ** np.maximum(gaps - 1, 0), 0).astype(np.float32)
    # prefix[p][r, j]: common subsequences of p letters before column j, weighted by their span so far.
    prefix = [np.zeros(right.shape, np.float32) for _ in range(ORDER - 1)]
    total = np.zeros(len(left), np.float32)
    for column in range(int((left > 0).sum(1).max(initial=0))):
        same = (left[:, column:column + 1] == right) & (right > 0)
        ends = [DECAY ** 2 * same, *(DECAY ** 2 * same * before for before in prefix)]
        total += ends[-1].sum(1)
        for p in range(ORDER - 1):
            prefix[p] = DECAY * prefix[p] + ends[p] @ decay
    return total


class Landmarks:
    """The kernel between any word and a few landmark words."""

    def __init__(self, words: list[str]) -> None:
        self.words = words
        self.letters = _letters(words)[:, :max(map(len, words), default=1)]
        self.norms = _subsequences(self.letters, self.letters)
        self.masks, self.least = self._masks(self.letters), None
        self.least = np.ceil(COMMON_LETTERS * np.bitwise_count(self.masks))

    @staticmethod
    def _masks(letters: np.ndarray) -> np.ndarray:
        """One bit for each letter of a word; the digits and a to z have bits of their own."""
        masks = np.zeros(len(letters), np.uint64)
        for column in letters.T:
            masks |= np.where(column > 0, np.uint64(1) << ((column + (column >> 6) * 26) % 64).astype(np.uint64), np.uint64(0))
        return masks

    def compare(self, words: list[str]) -> np.ndarray:
        """How much of each landmark (columns) the words hold, from 0 to 1; a long word counts by its closest stretch."""
        parts, owner = [word.strip(EDGES) for word in words], list(range(len(words)))
        for row, word in enumerate(parts[:]):
            if len(word) > LONGEST:
                starts = range(LONGEST // 2, len(word) - LONGEST // 2, LONGEST // 2)
                parts += [word[start:start + LONGEST] for start in starts]
                owner += [row] * len(starts)
        found = np.zeros((len(words), len(self.words)), np.float32)
        if not parts or not self.words:
            return found
        letters, owner = _letters(parts), np.array(owner)
        masks = self._masks(letters)
        lengths = np.fromiter(map(len, parts), np.int64, len(parts))
        # Words of like length are compared together, in blocks that fit a processor's cache.
        order = np.argsort(lengths, kind="stable")
        for block in np.array_split(order[lengths[order] >= ORDER], 1 + len(order) // 20_000):
            own_masks, own_letters = masks[block], letters[block, :lengths[block].max(initial=0)]
            for mark, (mask, least) in enumerate(zip(self.masks, self.least)):
                near = np.flatnonzero(np.bitwise_count(own_masks & mask) >= least)
                if len(near):
                    # The kernel is symmetric, and a step for each letter of the landmark is the shorter way.
                    left = np.broadcast_to(self.letters[mark, :len(self.words[mark])], (len(near), len(self.words[mark])))
                    held = np.minimum(_subsequences(left, own_letters[near]) / self.norms[mark], 1)
                    near = near[held > FLOOR]
                    np.maximum.at(found, (owner[block[near]], mark), (held[held > FLOOR] - FLOOR) / (1 - FLOOR))
        return found


class TextFeatures:
    """The closest match of any word of a text to each landmark, then the logarithm of how much all its words match.

    Words are compared once and remembered, up to a bound.
    """

    def __init__(self, landmarks: Landmarks) -> None:
        self.landmarks, self.rows = landmarks, {}
        # Row 0 stands for all words without a match.
        self.values = np.zeros((1, len(landmarks.words)), np.float32)

    def of(self, texts: list[str]) -> np.ndarray:
        if len(self.rows) > CACHED_WORDS:
            self.rows, self.values = {}, self.values[:1]
        words = [Counter(words_of(text)) for text in texts]
        new = list(set().union(*words).difference(self.rows))
        values = self.landmarks.compare(new)
        matched = values.any(1)
        rows = np.zeros(len(new), np.int64)
        rows[matched] = len(self.values) + np.arange(matched.sum())
        self.values = np.concatenate([self.values, values[matched]])
        self.rows.update(zip(new, rows.tolist()))
        width = self.values.shape[1]
        found = np.zeros((len(texts), 2 * width), np.float32)
        for row, own in enumerate(words):
            matches = [(self.rows[word], n) for word, n in own.items() if self.rows[word]]
            if matches:
                at, counts = zip(*matches)
                values = self.values[list(at)]
                found[row, :width] = values.max(0)
                found[row, width:] = np.log1p(np.array(counts, np.float32) @ values)
        return found


class ToxicityModel:
    """A linear machine on the Nyström features, with a logistic curve that turns its margin into a probability."""

    def __init__(self, landmarks: Landmarks, features: np.ndarray, toxic: np.ndarray) -> None:
        self.landmarks = landmarks
        kernel = landmarks.compare(landmarks.words).astype(float)
        values, vectors = np.linalg.eigh((kernel + kernel.T) / 2) if len(kernel) else (np.zeros(0), np.zeros((0, 0)))
        self.map = np.kron(np.eye(2), vectors / np.sqrt(np.maximum(values, 1e-2)) @ vectors.T)
        self.weights, self.scale = np.zeros(len(self.map) + 1), (1.0, 0.0)
        if toxic.any() and not toxic.all():
            self._fit(features, np.where(toxic, 1.0, -1.0))
        else:
            self.scale = (0.0, 4.0 if toxic.any() else -4.0)

    def margins(self, features: np.ndarray) -> np.ndarray:
        return features @ self.map @ self.weights[:-1] + self.weights[-1]

    def scores(self, features: np.ndarray) -> np.ndarray:
        slope, shift = self.scale
        return 1 / (1 + np.exp(-np.clip(slope * self.margins(features) + shift, -30, 30)))

    def _fit(self, features: np.ndarray, label: np.ndarray, strength: float = 1e-4, rounds: int = 3000) -> None:
        """Squared hinge loss by accelerated gradient steps, both classes weighted alike; then the logistic curve."""
        rows = np.concatenate([features @ self.map, np.ones((len(label), 1))], 1)
        share = np.where(label > 0, 0.5 / (label > 0).mean(), 0.5 / (label < 0).mean()) / len(label)
        step = 1 / (2 * np.linalg.norm(rows.T * share @ rows, 2) + strength)
        weights = ahead = np.zeros(rows.shape[1])
        for turn in range(rounds):
            slack = np.maximum(1 - label * (rows @ ahead), 0)
            moved = ahead - step * (strength * ahead - 2 * rows.T @ (share * label * slack))
            ahead = moved + turn / (turn + 3) * (moved - weights)
            weights = moved
        self.weights = weights
        margin, slope, shift = rows @ weights, 1.0, 0.0
        for _ in range(500):
            error = 1 / (1 + np.exp(-np.clip(slope * margin + shift, -30, 30))) - (label > 0)
            slope -= 2 * (error * margin).mean()
            shift -= 2 * error.mean()
        self.scale = (slope, shift)


def choose_landmarks(counts: list[tuple[str, int, int]], toxic: int, clean: int) -> Landmarks:
    """Words much more common in toxic texts, each unlike those chosen before; ``counts`` has texts of either kind by word."""
    def lead(row: tuple[str, int, int]) -> float:
        a, b = row[1] / max(toxic, 1), row[2] / max(clean, 1)
        return (a - b) / np.sqrt(a + b)

    ranked = [word for word, *_ in sorted(filter(lambda row: lead(row) > 0, counts), key=lambda row: (-lead(row), row[0]))]
    kernel = Landmarks(ranked).compare(ranked) if ranked else np.zeros((0, 0))
    chosen: list[int] = []
    for row in range(len(ranked)):
        if len(chosen) < LANDMARKS and not (chosen and max(kernel[row, chosen].max(), kernel[chosen, row].max()) > ALIKE):
            chosen.append(row)
    return Landmarks([ranked[row] for row in chosen])


def fit(docs: DataFrame, labels: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS) -> ToxicityModel:
    """Fit on the texts with a label ``toxic`` of 0 or 1, or on about ``sample_documents`` of them if there are more."""
    labels = labels.select(F.col("doc_id").alias("labelled"), (F.col("toxic") == 1).alias("toxic")).where(
        "labelled is not null and toxic is not null")
    rows = labels.count()
    if rows > sample_documents:
        labels = labels.where(F.pmod(F.xxhash64("labelled"), F.lit(1_000_000)) < 1_000_000 * sample_documents // rows)
    # The sample bounds the labels that are broadcast.
    texts = docs.select("doc_id", "text").join(F.broadcast(labels), F.col("doc_id") == F.col("labelled")).select("text", "toxic")

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            found = {True: Counter({"": 0}), False: Counter({"": 0})}
            for text, toxic in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist()):
                words = {word.strip(EDGES)[:LONGEST] for word in words_of(text or "")}
                found[toxic].update(words.union({""}, *({word[:size] for word in words} for size in STEMS)))
            words = list(found[True].keys() | found[False].keys())
            yield pa.RecordBatch.from_arrays(
                [pa.array(words), *(pa.array([found[kind][word] for word in words], pa.int64()) for kind in (True, False))],
                ["word", "toxic", "clean"])

    counts = texts.mapInArrow(count, "word string, toxic long, clean long").groupBy("word").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).where(f"toxic >= {LEAST_TEXTS} or word = ''")
    lead = F.expr("word = ''"), F.col("toxic") / (F.col("clean") + 10)
    kept = [tuple(row) for row in counts.orderBy(*(F.desc(key) for key in lead), "word").limit(CANDIDATES).collect()]
    all_texts = next((row for row in kept if not row[0]), ("", 0, 0))
    landmarks = choose_landmarks([row for row in kept if len(row[0]) > ORDER], *all_texts[1:])

    def each(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features = TextFeatures(landmarks)
        for batch in chunks(batches, "text"):
            found = features.of([text or "" for text in batch["text"].to_pylist()])
            yield pa.RecordBatch.from_arrays([batch["toxic"], pa.array(list(found), pa.list_(pa.float32()))], ["toxic", "features"])

    table = texts.mapInArrow(each, "toxic boolean, features array<float>").toArrow()
    features = np.array(table["features"].to_pylist(), float).reshape(table.num_rows, 2 * len(landmarks.words))
    return ToxicityModel(landmarks, features, np.array(table["toxic"].to_pylist(), bool))


def score_texts(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score``, the probability that a text is toxic; a null text counts as an empty one."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def each(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features = TextFeatures(shared.value.landmarks)
        for batch in chunks(batches, "text"):
            scores = shared.value.scores(features.of([text or "" for text in batch["text"].to_pylist()]))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(scores, pa.float64())], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(each, "doc_id long, score double")


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, by a model that never saw the labels of the held-out fold."""
    docs = read_table(spark, root, "documents")
    labels = read_table(spark, root, "labels")
    model = fit(docs, labels.where(fold("doc_id", TEST_FOLDS) != TEST_FOLD))
    return score_texts(docs, model).select(
        "doc_id", (fold("doc_id", TEST_FOLDS) == TEST_FOLD).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))
