"""From raw documents to packed training sequences, one corpus operator per stage.

Every stage takes ``(spark, docs, root)``: the documents its predecessor kept and the folder of tables. All
but the last return documents with the columns they came with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.llm import decontamination, language, packing, secrets, simhash
from rollcall.llm.common import ROW, by_row, drop_rows, materialize, number_rows, read_table
from rollcall.operators.joins import bounded_broadcast


def known_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents whose language cannot be told: those without text or without a letter.

    The model is fitted on the documents that state a language. Where none does, all documents stay.
    """
    model = language.fit(docs)
    if not model.languages:
        return docs
    docs = number_rows(docs)
    found = language.identify(by_row(docs), model)
    return drop_rows(docs, found.where(F.col("lang_pred") == language.UNDETERMINED).select("doc_id"))


def one_of_each(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates.

    Of rows that repeat the smallest id one stays; rows without an id stay only if no other row of the group has one.
    """
    docs = number_rows(docs)
    found = materialize(
        simhash.near_duplicates(by_row(docs)).select(F.col("doc_id").alias(ROW), "component_id"), "row-groups")
    groups = materialize(found.where(F.col(ROW) != F.col("component_id")).select("component_id").distinct(), "groups")
    members = materialize(found.join(bounded_broadcast(groups), "component_id").join(docs.select(ROW, "doc_id"), ROW), "group-members")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", ROW)
    first = materialize(members.groupBy("component_id").agg(F.min(order)[ROW].alias("kept")), "first-members")
    return drop_rows(docs, members.join(bounded_broadcast(first), "component_id").where(F.col(ROW) != F.col("kept")).select(ROW))


def without_benchmarks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that repeat a passage of the benchmark."""
    docs = number_rows(docs)
    found = decontamination.find_contamination(by_row(docs), read_table(spark, root, "benchmark"))
    return drop_rows(docs, found.where(F.size("items") > 0).select("doc_id"))


def without_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Mask secrets in the texts; every document stays."""
    return secrets.redact(docs)


def packed(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pack the documents into training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("language_id", known_language),
    ("near_duplicates", one_of_each),
    ("decontamination", without_benchmarks),
    ("secrets", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the ``documents`` of ``root``, each written once before the next reads it."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, root), name)
    return STAGES[-1][1](spark, docs, root)
