"""Strict, order-aware reading of JSON request bodies.

The intake service reads a body with a lenient object decoder: keys match
fields in any case, unknown keys are ignored, a repeated key is applied again
(so the later value wins), a JSON ``null`` leaves text, numbers and times
unchanged, and any value of the wrong JSON type fails the whole body.

Spark's ``from_json`` into a struct cannot express that (it matches keys by
exact case and silently converts numbers to text), so a body is parsed once into
an ordered list of ``(key, VARIANT)`` entries and each field is resolved from
the entries whose folded key names it. Everything stays in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rollcall.functions.times import parse_rfc3339, zero_time

# Largest body the service accepts, in UTF-8 bytes.
MAX_BODY_BYTES = 1_048_576

# Jackson would accept single quotes and NaN, which the service refuses.
JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Variant types the decoder accepts for an integer field.
INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def object_entries(body: Column) -> Column:
    """The first JSON value of ``body`` as ordered ``(key, value)`` entries.

    Null when the first value is not an object (or is malformed). Text after
    the first value is ignored, and repeated keys are all kept, in order.
    """
    return F.map_entries(F.from_json(body, "MAP<STRING, VARIANT>", JSON_OPTIONS))


def is_null_document(body: Column) -> Column:
    """True when the first JSON value of ``body`` is the literal ``null``."""
    return body.rlike(r"\A[ \t\n\r]*null")


def body_decodes(body: Column, entries: Column) -> Column:
    """A body decodes if it fits the size limit and starts with an object or null."""
    return (
        body.isNotNull()
        & (F.octet_length(body) <= F.lit(MAX_BODY_BYTES))
        & (entries.isNotNull() | is_null_document(body))
    )


def fold_key(key: Column) -> Column:
    """Case-fold a JSON key the way field names are matched.

    Besides ASCII case, U+017F (long s) folds to ``s`` and U+212A (Kelvin sign)
    to ``k``; no other character folds into a field name's letters.
    """
    return F.lower(F.translate(key, "ſK", "sk"))


def field_values(entries: Column, name: str) -> Column:
    """Values of every entry whose folded key is ``name``, in document order."""
    return F.transform(
        F.filter(F.coalesce(entries, F.array()), lambda e: fold_key(e["key"]) == F.lit(name)),
        lambda e: e["value"],
    )


def _last_given(values: Column) -> Column:
    """The last value that is not JSON null, or SQL null if none."""
    return F.try_element_at(F.filter(values, lambda v: ~F.is_variant_null(v)), F.lit(-1))


def text_ok(values: Column) -> Column:
    return F.forall(values, lambda v: F.schema_of_variant(v).isin("STRING", "VOID"))


def text_value(values: Column) -> Column:
    """The field's text, ``''`` when missing or only null."""
    return F.coalesce(F.try_variant_get(_last_given(values), "$", "string"), F.lit(""))


def integer_ok(values: Column) -> Column:
    """Every value is null or a JSON integer literal within 64-bit range."""
    return F.forall(values, lambda v: F.schema_of_variant(v).isin("VOID", *INTEGER_TYPES))


def integer_value(values: Column) -> Column:
    return F.coalesce(F.try_variant_get(_last_given(values), "$", "bigint"), F.lit(0).cast("bigint"))


def _times(values: Column) -> Column:
    """Each value as ``(is_null, instant)``; instant is null for a bad value."""
    return F.transform(
        values,
        lambda v: F.struct(
            F.is_variant_null(v).alias("is_null"),
            F.when(F.schema_of_variant(v) == F.lit("STRING"),
                   parse_rfc3339(F.try_variant_get(v, "$", "string"))).alias("at"),
        ),
    )


def time_ok(values: Column) -> Column:
    """Every value is null or RFC 3339 text with a zone."""
    return F.forall(_times(values), lambda t: t["is_null"] | t["at"].isNotNull())


def time_value(values: Column) -> Column:
    """The field's instant, the zero time when missing or only null."""
    last = F.try_element_at(F.filter(_times(values), lambda t: ~t["is_null"]), F.lit(-1))
    return F.coalesce(last["at"], zero_time())


def _general_scan(item: Column) -> Column:
    """One scans element as ``(ok, card_uid, scanned_at)``, any key case.

    ``item`` holds the ``element`` and, for an object, its ``fields`` in
    document order. A null element is a scan with an empty card and the zero
    time.
    """
    def values(name: str) -> Column:
        return F.transform(F.filter(item["fields"], lambda e: fold_key(e["key"]) == F.lit(name)), lambda e: e["value"])

    cards, times = values("card_uid"), values("scanned_at")
    ok = F.is_variant_null(item["element"]) | (item["fields"].isNotNull() & text_ok(cards) & time_ok(times))
    return F.struct(F.coalesce(ok, F.lit(False)).alias("ok"), F.coalesce(text_value(cards), F.lit("")).alias("card_uid"),
                    F.coalesce(time_value(times), zero_time()).alias("scanned_at"))


def _plain_schemas() -> list[str]:
    """Element shapes that one typed read covers: only exact lower-case keys.

    Each of card_uid and scanned_at is absent, text or null; anything else
    (other key case, other keys, other types) takes the general path.
    """
    shapes = ["VOID", "OBJECT<>"]
    for card in ("STRING", "VOID"):
        shapes.append(f"OBJECT<card_uid: {card}>")
        shapes.append(f"OBJECT<scanned_at: {card}>")
        for at in ("STRING", "VOID"):
            shapes.append(f"OBJECT<card_uid: {card}, scanned_at: {at}>")
    return shapes


PLAIN_SCAN_SCHEMAS = _plain_schemas()


# Whole scan lists whose merged element shape is plain: one typed read covers them.
PLAIN_LIST_SCHEMAS = [f"ARRAY<{shape}>" for shape in PLAIN_SCAN_SCHEMAS]
PLAIN_LIST_TYPE = "array<struct<card_uid:string,scanned_at:string>>"


def _given_once(body: Column, typed: Column) -> Column:
    """No scan of a list read into ``typed`` repeats a key or gives it as null.

    Then each mention of a key in the body belongs to one value. A key may also
    hide behind an escaped character, so bodies with those are not vouched for.
    """
    def balanced(name: str) -> Column:
        mentions = F.length(body) - F.length(F.replace(body, F.lit(f'"{name}"'), F.lit("")))
        return mentions == F.size(F.filter(typed, lambda e: e[name].isNotNull())) * (len(name) + 2)

    return balanced("card_uid") & balanced("scanned_at") & ~F.contains(body, F.lit("\\u00"))


def _ordered_items(body: Column, value: Column, position: Column) -> Column:
    """The elements of the ``position``-th ``scans`` value, objects with their ``fields`` in document order.

    A VARIANT object keeps neither the order of its keys nor repeated ones, so
    they are read from the value's own text. Null unless the value is an array.
    """
    members = F.map_entries(F.from_json(body, "MAP<STRING, STRING>", JSON_OPTIONS))
    text = F.get(F.filter(members, lambda e: fold_key(e["key"]) == F.lit("scans")), position)["value"]
    objects = F.from_json(text, "ARRAY<MAP<STRING, VARIANT>>", JSON_OPTIONS)
    return F.zip_with(F.try_variant_get(value, "$", "array<variant>"), objects, lambda element, fields: F.struct(
        element.alias("element"), F.map_entries(fields).alias("fields")))


def scans_items(body: Column, values: Column) -> Column:
    """Each ``scans`` value as ``(is_null, plain, typed, items)``.

    One ``schema_of_variant`` per value (native, one pass) decides whether
    every element is null or an object with only lower-case text or null
    ``card_uid``/``scanned_at``; such a list is read in one typed step into
    ``typed`` and is plain if no key repeats. Any other array keeps its
    elements in ``items``.
    """
    typed = F.transform(values, lambda v: F.struct(v.alias("v"), F.when(
        F.schema_of_variant(v).isin(*PLAIN_LIST_SCHEMAS), F.try_variant_get(v, "$", PLAIN_LIST_TYPE)).alias("typed")))
    judged = F.transform(typed, lambda x: F.struct(
        x["v"].alias("v"), x["typed"].alias("typed"),
        F.coalesce(_given_once(body, x["typed"]), F.lit(False)).alias("plain")))
    return F.transform(judged, lambda x, i: F.struct(
        F.is_variant_null(x["v"]).alias("is_null"), x["plain"].alias("plain"), x["typed"].alias("typed"),
        F.when(~x["plain"] & ~F.is_variant_null(x["v"]), _ordered_items(body, x["v"], i)).alias("items")))


def _typed_scans(typed: Column) -> Column:
    """``(ok, card_uid, scanned_at)`` for a plain list, parsing each time once."""
    parsed = F.transform(typed, lambda e: F.struct(
        F.coalesce(e["card_uid"], F.lit("")).alias("card_uid"),
        e["scanned_at"].alias("text"),
        parse_rfc3339(e["scanned_at"]).alias("at")))
    return F.transform(parsed, lambda p: F.struct(
        (p["text"].isNull() | p["at"].isNotNull()).alias("ok"),
        p["card_uid"].alias("card_uid"),
        F.coalesce(p["at"], zero_time()).alias("scanned_at")))


def scans_resolved(items: Column) -> Column:
    """Decode every element of every ``scans`` value, each exactly once.

    Higher-order functions get no common-subexpression elimination, so the
    work is staged through nested ``transform`` calls, each materializing
    its result for the next.
    """
    return F.transform(items, lambda x: F.struct(
        x["is_null"].alias("is_null"),
        (x["plain"] | x["items"].isNotNull()).alias("is_array"),
        F.when(x["plain"], _typed_scans(x["typed"])).otherwise(
            F.transform(x["items"], _general_scan))
        .alias("scans")))


def scans_ok(resolved: Column) -> Column:
    """Every ``scans`` value is null, or an array whose elements all decode."""
    return F.forall(resolved, lambda s: s["is_null"] | (s["is_array"] & F.forall(s["scans"], lambda e: e["ok"])))


def scans_value(resolved: Column) -> Column:
    """The last ``scans`` value wins; JSON null gives null scans."""
    last = F.try_element_at(resolved, F.lit(-1))
    return F.when(~last["is_null"], F.transform(last["scans"], lambda e: F.struct(
        e["card_uid"].alias("card_uid"), e["scanned_at"].alias("scanned_at"))))
