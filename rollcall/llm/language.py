"""Language identification that looks up whole words first and backs off to character n-grams.

Known words are scored by their log frequency in each language. An unseen word
is scored by its longest character n-grams that are known, then by shorter
ones. A text's language is the one with the largest sum over its words.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.llm.common import chunks, fold, materialize, read_table

# Labelled documents the model is fitted on, about. They bound the words and n-grams it holds.
SAMPLE_DOCUMENTS = 3_000
# Of these, each language has this many at least, or all it has.
LEAST_DOCUMENTS = 200
LONGEST_GRAM = 4
SMOOTHING = 0.5
CACHED_WORDS = 250_000
UNDETERMINED = "und"
TEST_FOLDS, TEST_FOLD = 4, 2

WORD = re.compile(r"[^\W\d_]+")


def grams(word: str, size: int) -> list[str]:
    """Character n-grams of a word with its borders marked; single characters have none."""
    padded = f" {word} " if size > 1 else word
    return [padded[i:i + size] for i in range(len(padded) - size + 1)]


class LanguageModel:
    """Per-language log frequencies of words and of character n-grams of each length."""

    def __init__(self, languages: list[str], words: dict[str, int], word_counts: np.ndarray,
                 parts: dict[str, int], part_counts: np.ndarray) -> None:
        """``words`` and ``parts`` give each entry's row in the counts by language."""
        self.languages = languages
        self.words, self.parts = words, parts
        sizes = np.fromiter(map(len, parts), np.int64, len(parts))
        self.part_scores = np.zeros((len(parts), len(languages)))
        for size in np.unique(sizes):
            self.part_scores[sizes == size] = self._logs(part_counts[sizes == size])
        self.word_scores = self._logs(word_counts)
        self.rows, self.scores = dict(words), self.word_scores

    @staticmethod
    def _logs(counts: np.ndarray) -> np.ndarray:
        """Smoothed log frequencies, relative to the mean language so that entries of any length can be mixed."""
        if not counts.size:
            return counts
        smooth = counts + SMOOTHING
        logs = np.log(smooth / smooth.sum(0))
        return logs - logs.mean(1, keepdims=True)

    def _back_off(self, words: list[str]) -> np.ndarray:
        """Unseen words: the mean score of their longest known n-grams, zero if none is known."""
        found, starts = [], np.zeros(len(words) + 1, np.int64)
        for row, word in enumerate(words):
            for size in range(LONGEST_GRAM, 0, -1):
                known = [self.parts[part] for part in grams(word, size) if part in self.parts]
                if known:
                    found += known
                    break
            starts[row + 1] = len(found)
        sums = np.concatenate([np.zeros((1, len(self.languages))), np.cumsum(self.part_scores[found], 0)])
        return (sums[starts[1:]] - sums[starts[:-1]]) / np.maximum(np.diff(starts), 1)[:, None]

    def text_scores(self, texts: list[list[str]]) -> Iterator[np.ndarray]:
        """The summed score of each list of words; scores of unseen words are remembered, up to a bound."""
        if len(self.rows) > CACHED_WORDS:
            self.rows, self.scores = dict(self.words), self.word_scores
        new = list(set().union(*texts).difference(self.rows))
        if new:
            self.rows.update(zip(new, range(len(self.rows), len(self.rows) + len(new))))
            self.scores = np.concatenate([self.scores, self._back_off(new)])
        for words in texts:
            yield self.scores[np.fromiter(map(self.rows.__getitem__, words), np.int64, len(words))].sum(0)


def fit(labelled: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS) -> LanguageModel:
    """Fit on the rows with a text and a ``lang``, or on about ``sample_documents`` of them if there are more.

    The sample is drawn by language, so that a rare one keeps about ``LEAST_DOCUMENTS`` rows.
    Their words and n-grams are counted in Spark, and all of them make the model.
    """
    labelled = labelled.select("doc_id", F.col("lang").cast("string"), "text").where("lang is not null and text is not null")
    by_lang = {row["lang"]: row["count"] for row in labelled.groupBy("lang").count().collect()}
    languages, rows = sorted(by_lang), sum(by_lang.values())
    if rows > sample_documents:
        shares = {lang: max(sample_documents / rows, LEAST_DOCUMENTS / n) for lang, n in by_lang.items()}
        share = F.create_map(*(F.lit(part) for row in shares.items() for part in row))[F.col("lang")]
        # The text counts too, as ids can be missing.
        labelled = labelled.where(F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 40)) < share * (1 << 40))

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            words, parts = Counter(), Counter()
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
                words.update((lang, word) for word in WORD.findall(text.lower()))
            for (lang, word), n in words.items():
                for size in range(1, LONGEST_GRAM + 1):
                    for part in grams(word, size):
                        parts[lang, part] += n
            for whole, counts in ((True, words), (False, parts)):
                yield pa.RecordBatch.from_arrays([
                    pa.array([whole] * len(counts), pa.bool_()), pa.array([key[0] for key in counts], pa.string()),
                    pa.array([key[1] for key in counts], pa.string()), pa.array(counts.values(), pa.int64())],
                    ["whole", "lang", "part", "n"])

    counts = labelled.select("lang", "text").mapInArrow(count, "whole boolean, lang string, part string, n long")
    counts = materialize(counts.groupBy("whole", "part").agg(F.sum("n").alias("total"), *(
        F.sum(F.when(F.col("lang") == lang, F.col("n")).otherwise(0)).alias(f"n{i}") for i, lang in enumerate(languages)
    )), "language-counts")
    tables = []
    for whole in (True, False):
        kept = counts.where(F.col("whole") == whole).toArrow()
        columns = [kept[f"n{i}"].to_numpy() for i in range(len(languages))]
        tables += [{part: row for row, part in enumerate(kept["part"].to_pylist())},
                   np.array(columns, float).T.reshape(kept.num_rows, len(languages))]
    return LanguageModel(languages, *tables)


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (0 to 1, the share of the best language) of every document.

    A null text, a text without letters and any text under a model without
    languages is ``und`` with score 0. Ties go to the first language by name.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def each(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in chunks(batches, "text"):
            texts = [WORD.findall((text or "").lower()) for text in batch["text"].to_pylist()]
            found, sure = [], []
            for words, scores in zip(texts, model.text_scores(texts)):
                # WORD also takes numerals such as a half sign for letters.
                if words and model.languages and any(map(str.isalpha, chain.from_iterable(words))):
                    best = int(scores.argmax())
                    found.append(model.languages[best])
                    sure.append(float(1 / np.exp(scores - scores[best]).sum()))
                else:
                    found.append(UNDETERMINED)
                    sure.append(0.0)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(found, pa.string()), pa.array(sure, pa.float64())],
                ["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        each, "doc_id long, lang_pred string, score double")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, by a model that never saw the held-out fold."""
    docs = read_table(spark, root, "documents")
    model = fit(docs.where(fold("doc_id", TEST_FOLDS) != TEST_FOLD))
    return identify(docs, model).select(
        "doc_id", (fold("doc_id", TEST_FOLDS) == TEST_FOLD).alias("held_out"), "lang_pred", "score")
