"""Secret scanning with linking of multipart credentials, in DataFrame operations only.

Strong findings stand alone: labelled assignments, access key ids and long
hexadecimal strings. Weak parts mean nothing alone: user names, endpoints,
short assigned values and random-looking strings. They are reported only where
complementary parts occur close together, such as a user name and a short
password next to an address.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollcall.llm.common import light_broadcast, materialize, read_table

# Code points between two parts of one credential, at most.
SCOPE = 160

LABEL = r"""["']?\x20*[:=]\x20*["']?"""
ASSIGN = rf"(?i)(password|passwd|secret|token|api_?key){LABEL}([A-Za-z0-9+/_.=-]+)"
LONG_VALUE, SHORT_VALUE = 12, 6

# Kind, pattern (the whole match is the span), in the order that breaks ties between spans.
STRONG = {"assign": ASSIGN, "access": r"AKIA[A-Z0-9]{14,}", "hex": r"[0-9a-f]{16,}"}
IDENTIFIERS = {
    "user": rf"(?i)\b(user|user_?name|login|account|client_?id){LABEL}[A-Za-z0-9@_.+-]{{3,}}",
    "endpoint": r"(?i)\b(https?|ftp|jdbc:[a-z]+|postgres|mysql|mongodb|redis|amqp|ssh)://[A-Za-z0-9.-]+(:[0-9]{1,5})?",
}
# A random-looking string: 20 or more characters with a digit, an upper-case and a lower-case letter.
# It starts where no such character stands before, so that each string is tried once, however long.
RANDOM = (r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])(?=[0-9a-z+/_-]*+[A-Z])(?=[0-9A-Z+/_-]*+[a-z])"
          r"[A-Za-z0-9+/_-]{20,}+")
KINDS = ["assign", "access", "hex", "short", "random", "user", "endpoint"]
SECRETS = ["assign", "access", "hex", "short", "random"]


def _matches(text: Column, pattern: str, value: Column | None = None) -> Column:
    """For each match, left to right: characters since the last match, its own length, its value's length.

    Splitting a text at the matches gives what lies between them.
    """
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = whole if value is None else value
    gaps = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(whole))
    found = F.transform(F.arrays_zip(gaps.alias("gap"), whole.alias("whole"), values.alias("value")), lambda m: F.struct(
        F.length(m["gap"]).alias("gap"), F.length(m["whole"]).alias("size"), F.length(m["value"]).alias("value")))
    return F.when(text.rlike(pattern), found)


def _located(matches: DataFrame) -> DataFrame:
    """Rows ``row``, ``kind``, ``start``, ``end`` of all matches, from the running sum of gaps and lengths."""
    order = Window.partitionBy("row", "pattern").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("match.gap") + F.col("match.size")).over(order)
    kind = F.when(F.col("pattern") != "assign", F.col("pattern")).when(
        F.col("match.value") >= LONG_VALUE, "assign").when(F.col("match.value") >= SHORT_VALUE, "short")
    return matches.select("row", kind.alias("kind"), (end - F.col("match.size")).cast("long").alias("start"),
                          end.cast("long").alias("end")).where("kind is not null")


def _near(parts: DataFrame, others: DataFrame, scope: int) -> DataFrame:
    """The ``parts`` that have one of ``others`` within ``scope`` characters in the same row; -1 if they must overlap.

    Both sides meet in short stretches of text, so no task sees more than a text's stretch at once.
    """
    width = max(scope, SCOPE)
    reach = others.select(F.col("row"), F.explode(F.sequence(
        F.floor(F.col("start") / width) - 1, F.floor(F.col("end") / width) + 1)).alias("stretch"),
        F.col("start").alias("other_start"), F.col("end").alias("other_end"))
    parts = parts.withColumn("stretch", F.explode(F.sequence(F.floor(F.col("start") / width), F.floor(F.col("end") / width))))
    close = (F.col("other_start") <= F.col("end") + scope) & (F.col("start") <= F.col("other_end") + scope)
    same = (parts["row"] == reach["row"]) & (parts["stretch"] == reach["stretch"])
    return parts.join(reach, same & close, "left_semi").drop("stretch").distinct()


def find_secrets(docs: DataFrame, scope: int = SCOPE) -> DataFrame:
    """``doc_id``, ``text_hash`` and ``spans`` of every document.

    A span is a struct of ``start``, ``end`` (code points, the end exclusive) and ``kind``; spans come in
    order of start and then of ``KINDS``. A null text is empty and has none. Repeated rows are judged each on its own.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    patterns = {**STRONG, "random": RANDOM, **IDENTIFIERS}
    found = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"),
        *(_matches(text, pattern, F.regexp_extract_all(text, F.lit(pattern), F.lit(2)) if kind == "assign" else None)
          .alias(kind) for kind, pattern in patterns.items()))
    found = materialize(found, "secret-matches")
    matches = reduce(DataFrame.unionByName, (
        found.where(F.col(kind).isNotNull()).select("row", F.lit(kind).alias("pattern"), F.posexplode(kind).alias("at", "match"))
        for kind in patterns))
    parts = materialize(_located(matches), "secret-parts")

    strong = parts.where(F.col("kind").isin(list(STRONG)))
    secrets = parts.where(F.col("kind").isin(SECRETS))
    identifiers = parts.where(~F.col("kind").isin(SECRETS) | (F.col("kind") == "access"))
    # A weak string that lies in a strong finding is part of it and not reported again.
    random = parts.where(F.col("kind") == "random")
    random = random.join(_near(random, strong, -1).select("row", "start"), ["row", "start"], "left_anti").select(*parts.columns)
    weak = _near(random.union(parts.where(F.col("kind") == "short")), identifiers, scope)
    linked = _near(parts.where(F.col("kind").isin(list(IDENTIFIERS))), secrets.where("kind != 'random'").union(random), scope)

    rank = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    spans = strong.union(weak).union(linked).groupBy("row").agg(
        F.sort_array(F.collect_list(F.struct("start", rank.alias("rank"), "end", "kind"))).alias("spans"))
    spans = spans.select("row", F.transform("spans", lambda s: F.struct(s["start"], s["end"], s["kind"])).alias("spans"))
    none = F.expr("cast(array() as array<struct<start:bigint,end:bigint,kind:string>>)")
    return found.select("row", "doc_id", "text_hash").join(spans, "row", "left").select(
        "doc_id", "text_hash", F.coalesce("spans", none).alias("spans"))


def redact(docs: DataFrame, mask: str = "[secret]") -> DataFrame:
    """``docs`` with each found span (joined where they overlap) replaced by ``mask``; other texts stay as they are.

    ``n_chars``, if there is such a column, follows the new text.
    """
    found = find_secrets(docs).where(F.size("spans") > 0).dropDuplicates(["doc_id", "text_hash"])
    # What stands between the spans: where it begins, and where the next span does. A last, empty span closes the text.
    between = F.expr("""
        aggregate(concat(found.spans, array(named_struct('start', length(docs.text) + 0L, 'end', length(docs.text) + 0L, 'kind', ''))),
          named_struct('kept', cast(array() as array<struct<start:bigint,end:bigint>>), 'at', 0L), (done, span) -> named_struct(
            'kept', if(span.start < done.at, done.kept, concat(done.kept, array(named_struct('start', done.at, 'end', span.start)))),
            'at', greatest(done.at, span.end)), done -> done.kept)""")
    cleaned = F.array_join(F.transform(between, lambda part: F.substring(
        F.col("docs.text"), (part["start"] + 1).cast("int"), (part["end"] - part["start"]).cast("int"))), mask)
    found = light_broadcast(materialize(found, "secrets"), 64 + 48 * F.size("spans"))
    same = F.expr("docs.doc_id <=> found.doc_id and xxhash64(docs.text) = found.text_hash")
    has_secrets = F.col("found.spans").isNotNull()
    columns = {name: F.col(f"docs.`{name}`") for name in docs.columns}
    columns["text"] = F.when(has_secrets, cleaned).otherwise(columns["text"])
    if "n_chars" in columns:
        columns["n_chars"] = F.when(has_secrets, F.length(cleaned)).otherwise(columns["n_chars"]).cast(docs.schema["n_chars"].dataType)
    return docs.alias("docs").join(found.alias("found"), same, "left").select(
        *(column.alias(name) for name, column in columns.items()))


def _listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Strong findings per document, counted and digested, and the list of all reported spans."""
    strong = F.filter("spans", lambda s: s["kind"].isin(list(STRONG)))
    counts = [F.expr(f"cast(size(filter(spans, span -> span.kind = '{kind}')) as long)").alias(f"n_{kind}") for kind in STRONG]
    return find_secrets(read_table(spark, root, "documents")).select(
        "doc_id", *counts, F.sha2(_listed(strong), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))
