"""Text normalization with the exact semantics the intake service uses.

Spark's ``trim``/``upper``/``lower`` differ from the service's rules in a few
corners (white space beyond ASCII, ligatures that expand when upper-cased, the
dotted capital I and the final sigma), so these helpers pin them down.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space removed from both ends of a value: U+0009-000D, U+0020,
# U+0085, U+00A0, U+1680, U+2000-200A, U+2028, U+2029, U+202F, U+205F, U+3000.
WHITE_SPACE = (
    "\u0009\u000a\u000b\u000c\u000d\u0020\u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# A card is 4 to 7 hexadecimal characters, anchored at both ends of the text
# (\z, because Java's $ would also match before a final newline).
CARD_PATTERN = r"\A[0-9A-Fa-f]{4,7}\z"


def trim_space(c: Column) -> Column:
    """Strip leading and trailing Unicode white space."""
    return F.btrim(c, F.lit(WHITE_SPACE))


def upper_card(c: Column) -> Column:
    """Upper-case the hexadecimal letters of a card.

    Only ``a-f`` can occur in a card that passes the format rule, and mapping
    them alone keeps characters such as U+FB00 from expanding into valid
    letters the way ``upper`` would.
    """
    return F.translate(c, "abcdef", "ABCDEF")


def lower_name(c: Column) -> Column:
    """Lower-case one character at a time: İ becomes i and Σ always σ."""
    return F.lower(F.translate(c, "İΣ", "iσ"))


def normalize_card(c: Column) -> Column:
    """Trimmed, upper-case card as stored and matched."""
    return upper_card(trim_space(c))


def is_card(c: Column) -> Column:
    """True when the (already trimmed) value is 4 to 7 hexadecimal characters."""
    return F.coalesce(c.rlike(CARD_PATTERN), F.lit(False))


def html_safe_json(json_text: Column) -> Column:
    """Escape <, > and & as the service's JSON encoder does (\\u003c, \\u003e, \\u0026)."""
    out = F.replace(json_text, F.lit("&"), F.lit("\\u0026"))
    out = F.replace(out, F.lit("<"), F.lit("\\u003c"))
    return F.replace(out, F.lit(">"), F.lit("\\u003e"))


def json_string(text: Column) -> Column:
    """A JSON string literal for ``text``, escaped as the service escapes it."""
    return html_safe_json(F.regexp_extract(F.to_json(F.array(text)), r"(?s)^\[(.*)\]$", 1))
