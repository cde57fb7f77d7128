"""Packing of tokenized documents into sequences of a fixed length with little padding.

Documents longer than a sequence are cut into full sequences and a rest; no
other document is cut. The lengths of all pieces form a histogram, from which
cutting stock patterns are computed (see ``cutting_stock``). Spark then ranks the
pieces of each length class and deals them out to the patterns by their rank.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from array import array
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rollcall.llm.common import chunks, materialize, rank_sizes, read_table
from rollcall.llm.cutting_stock import cut

SEQUENCE_TOKENS = 2048
# Lengths are rounded up to this many tokens in the histogram.
CLASS_TOKENS = 8
END_ID = 1
TOKENIZER_FILE = "word_bpe_49k.json"
# Characters encoded in one step; a longer text is cut at white space.
STEP_CHARACTERS = 1 << 20

# \s takes these for white space; tokenizers do not.
CONTROL_SPACE = "\x1c\x1d\x1e\x1f"
WORD = re.compile(rf"(?:\S|[{CONTROL_SPACE}])+")
SPACE = re.compile(r"[ \n]")
# Texts of ASCII, the common accented letters and quotes lose nothing if they are first lower-cased and then split.
PLAIN = re.compile("[\t-\r -~À-ÖØ-öø-ÿ«»¡¿‘’‚“”„–—…]*")
PARTS = re.compile(r"'(?:s|t|re|ve|m|ll|d)|[a-zß-öø-ÿ]+|[0-9]|[^\sa-zß-öø-ÿ0-9]+")
SAMPLE = "It's (Été-12), don't!? <naïve>"
WORD_END = "</w>"


def _byte_letters() -> dict[str, int]:
    """The letters that byte-level vocabularies write for bytes: printable ones for themselves, the others from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {chr(256 + i): byte for i, byte in enumerate(others)}


class WordTokenizer:
    """Token ids of whole texts for a tokenizer that ignores case and merges the bytes of each part of a word.

    tiktoken merges bytes several times faster than tokenizers. It knows no tokens that end a word, so each part gets a line feed
    as its last byte, which joins the byte before it first. Words with rare characters or special tokens, and all words if the
    tokenizer is of another kind, are left to tokenizers.
    """

    def __init__(self, definition: str) -> None:
        self.exact = Tokenizer.from_str(definition)
        self.exact.no_padding()
        self.exact.no_truncation()
        special = {token.content for token in self.exact.get_added_tokens_decoder().values()}
        self.special = re.compile("|".join(map(re.escape, special)) or "(?!)", re.I)
        model, letters = json.loads(definition)["model"], _byte_letters()
        merged = ["".join(pair if isinstance(pair, list) else pair.split(" ")) for pair in model.get("merges", ())]
        tokens = [letter + WORD_END for letter in letters] + merged + list(letters)
        known = [token for token in dict.fromkeys(tokens) if token in model["vocab"]]
        order = {bytes(letters[letter] for letter in token.removesuffix(WORD_END)) + b"\n" * token.endswith(WORD_END): rank
                 for rank, token in enumerate(known)} if letters.keys() >= set("".join(known).replace(WORD_END, "")) else {}
        order.setdefault(b"\n", len(order))
        self.ids = np.array([*(model["vocab"][token] for token in known), 0], "<u4")
        self.merges = tiktoken.Encoding("words", pat_str=r"[^\n]*\n", mergeable_ranks=order, special_tokens={})
        self.known_kind = len(order) > 256 and self._fast(SAMPLE) == self._exact(SAMPLE)

    def _exact(self, text: str) -> bytes:
        return array("I", self.exact.encode(text, add_special_tokens=False).ids).tobytes()

    def _fast(self, text: str) -> bytes:
        parts = PARTS.findall(text.lower())
        return self.ids[self.merges.encode_to_numpy("\n".join([*parts, ""]))].tobytes()

    def _is_plain(self, text: str) -> bool:
        return self.known_kind and PLAIN.fullmatch(text) is not None and not self.special.search(text)

    def encode(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit integers."""
        parts, start = [], 0
        while start < len(text):
            space = SPACE.search(text, start + STEP_CHARACTERS) if len(text) - start > STEP_CHARACTERS else None
            step, start = text[start:space.start() if space else None], space.start() if space else len(text)
            if self._is_plain(step):
                parts.append(self._fast(step))
            else:
                parts += [(self._fast if plain else self._exact)(" ".join(words))
                          for plain, words in groupby(WORD.findall(step), self._is_plain)]
        return b"".join(parts)


def token_pieces(docs: DataFrame, tokenizer: str, sequence: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """Each document's ids and an end id, cut into full sequences and a rest.

    Returns ``doc_id``, ``start``, ``length``, ``ids_crc32`` and ``doc_tokens``. A null or empty text is the end id
    alone. ``tokenizer`` is the path of the tokenizer's file on the Spark driver.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    end = np.array([end_id], "<u4").tobytes()

    def each(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = WordTokenizer(definition.value)
        for batch in chunks(batches, "text"):
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = encoder.encode(text.as_py() or "") + end
                for start in range(0, len(ids), 4 * sequence):
                    piece = ids[start:start + 4 * sequence]
                    rows.append((doc_id, start // 4, len(piece) // 4, zlib.crc32(piece), len(ids) // 4))
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, pa.int64()) for column in zip(*rows)],
                ["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        each, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long")


def _slots(histogram: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Which ranks of each class go where: class, first rank, rank after the last, items per sequence, first sequence."""
    ranked, slots, sequence = defaultdict(int), [], 0
    for pattern, times in cut(histogram, capacity):
        for size, items in pattern.items():
            slots.append((size, ranked[size], ranked[size] + items * times, items, sequence))
            ranked[size] += items * times
        sequence += times
    return slots


def pack(pieces: DataFrame, sequence: int = SEQUENCE_TOKENS, class_tokens: int = CLASS_TOKENS) -> DataFrame:
    """``pieces`` with ``sequence_id`` and their ``offset`` in it; no sequence holds more than ``sequence`` tokens.

    ``pieces`` has ``doc_id``, ``start`` and ``length`` (1 to ``sequence``); other columns are kept. The
    driver sees one count for each length class.
    """
    size = F.ceil(F.col("length") / class_tokens).cast("int")
    histogram = {row["size"]: row["count"] for row in pieces.groupBy(size.alias("size")).count().collect()}
    slots = pieces.sparkSession.createDataFrame(
        _slots(histogram, sequence // class_tokens) or [(0, 0, 0, 1, 0)],
        "size int, first long, after long, items long, first_sequence long")

    ranked = rank_sizes(pieces.withColumn("size", size), sum(histogram.values()))

    # One slot for each length class of a pattern: no more rows than classes times patterns.
    placed = ranked.join(F.broadcast(slots), "size").where("rank >= first and rank < after")
    placed = placed.withColumn("sequence_id", F.expr("first_sequence + (rank - first) div items"))
    inside = Window.partitionBy("sequence_id").orderBy(F.desc("length"), "doc_id", "start", "rank")
    offset = F.sum("length").over(inside.rowsBetween(Window.unboundedPreceding, 0)) - F.col("length")
    return placed.select(*pieces.columns, "sequence_id", offset.alias("offset"))


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's pieces with their places in sequences; the tokenizers' folder defaults to TOKENIZER_DIR."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return pack(materialize(token_pieces(docs, path), "pieces"))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into training sequences of at most 2048 tokens."""
    return pack_documents(read_table(spark, root, "documents"))
