"""Main text of web pages, with each site's templates removed.

Every block element of a page is hashed with all that it holds. Subtrees that recur on
many different pages of one host are its template: menus, notices, footers. Parts whose text
varies, such as adverts drawn from a pool, are found by their slot: elements of one structure
in one place, whose texts keep coming back. Templates are deleted, as are parts that HTML itself
names as something else than the article.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import accumulate

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.llm.common import chunks, light_broadcast, materialize, read_table

# A subtree is a template on this many different pages of a host, and this share of them.
RECURRING_PAGES = 10
RECURRING_SHARE = 0.001
# A slot is a template if it is filled on RECURRING_PAGES, and if this share of its fillings also stands on another page.
REFILLED_SHARE = 0.1

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
RAW = frozenset("script style title textarea noscript iframe".split())
BLOCKS = frozenset("""address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hgroup hr li main menu nav ol p pre section summary table tbody td tfoot th thead tr
    ul""".split())
# Elements that never hold article text.
BOILERPLATE = frozenset("nav footer aside menu dialog button select svg object template head canvas".split())
# Words in a class, id or role that name something else than the article.
NAMES = frozenset("""ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments complementary
    consent contentinfo cookie cookies disqus footer menu modal nav navbar navigation newsletter notice popup promo
    related respond share sharing sidebar social sponsor sponsored subscribe""".split())
ARTICLE = frozenset(("article", "main"))
# Text elements, which an article may share with other articles: a licence, a quotation.
PROSE = frozenset("p h1 h2 h3 h4 h5 h6 li blockquote pre dd dt td th tr tbody figcaption".split())

# A comment, a declaration, or a tag. A quote only counts after an equals sign, as in browsers. Nothing is tried twice.
MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+>|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"'=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+|["'])*+)>""", re.S)
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
HIDDEN = re.compile(r"(?:^|\s)hidden(?=[\s=]|$)", re.I)


class Element:
    """An open element: what it holds so far, and whether its text belongs to the page's main text.

    ``shape`` is its structure without text: its place, its tag and names, and the different shapes it holds, in order.
    ``wrappers`` counts the elements around it, outside any article, that look like something else than the article but may
    wrap it: a form, or a class like "has-sidebar".
    """

    __slots__ = ("tag", "parts", "place", "shape", "dropped", "wrappers", "article", "first_block")

    def __init__(self, tag: str, place: int, dropped: bool, wrappers: int, article: bool, first_block: int) -> None:
        self.tag, self.parts, self.dropped, self.wrappers = tag, [tag], dropped, wrappers
        self.place, self.shape = place, {place: None}
        self.article, self.first_block = article, first_block


def _hash(*parts: object) -> int:
    return xxhash.xxh64_intdigest("\0".join(map(str, parts))) - (1 << 63)


def _names(attributes: str) -> list[str]:
    """The words in an element's class, id and role, without numbers."""
    names = " ".join("".join(found) for found in NAMED.findall(attributes)).lower() if attributes else ""
    return re.findall("[a-z]+", names)


def _marks(tag: str, attributes: str, names: list[str]) -> tuple[bool, bool]:
    """Whether an element never holds the article, and whether it only looks so."""
    if tag in ARTICLE or tag in ("html", "body"):
        return False, False
    return tag in BOILERPLATE or bool(HIDDEN.search(attributes)), tag == "form" or not NAMES.isdisjoint(names)


class Page:
    """Blocks of text of an HTML page, and the hashes of its subtrees."""

    def __init__(self, source: str) -> None:
        # Text, whether it lies in an article, whether the page itself marks it as something else, doubtful wrappers.
        self.blocks: list[tuple[str, bool, bool, int]] = []
        # Hash of each subtree with text that a template may delete, its slot if it has one, and the blocks it covers.
        self.subtrees: list[tuple[int, int | None, int, int]] = []
        self.text: list[str] = []
        self.open = [Element("", 0, False, 0, False, 0)]
        self.open_tags: Counter[str] = Counter()
        # Behind the last ">" only a comment that never ends is markup.
        source, last, rest = source.rpartition(">")
        source, at = source + last, 0
        while found := MARKUP.search(source, at):
            if found.start() > at:
                self.text.append(source[at:found.start()])
            at = found.end()
            tag = (found[2] or "").lower()
            if not tag:
                if found[0].startswith("<!--") and not found[0].endswith("-->"):
                    rest = ""
                continue
            if found[1]:
                self._end(tag)
            elif tag in RAW:
                close = re.compile(rf"</{tag}\s*+>", re.I).search(source, at)
                at = close.end() if close else len(source)
                rest = rest if close else ""
            else:
                self._start(tag, found[3])
        self.text.append(source[at:] + rest.partition("<!--")[0])
        while len(self.open) > 1:
            self._close()
        self._flush()
        # The longest block is most likely the article's, so what holds it fills no slot.
        longest = max((row for row, (_, _, dropped, _) in enumerate(self.blocks) if not dropped),
                      key=lambda row: len(self.blocks[row][0]), default=-1)
        self.subtrees = [(digest, None if start <= longest < end else slot, start, end)
                         for digest, slot, start, end in self.subtrees]

    def _flush(self) -> None:
        """End the current block of text."""
        if self.text:
            text = " ".join(html.unescape("".join(self.text)).split())
            self.text = []
            if text:
                element = self.open[-1]
                element.parts.append(text)
                self.blocks.append((text, element.article, element.dropped, element.wrappers))

    def _start(self, tag: str, attributes: str) -> None:
        if tag in VOID:
            if tag == "hr":
                self._flush()
            elif tag == "br":
                self.text.append(" ")
            return
        names = _names(attributes)
        never, doubtful = _marks(tag, attributes, names)
        if tag in BLOCKS or never or doubtful:
            self._flush()
            if tag in BLOCKS and any(element.tag == "p" for element in self.open[-3:]):
                self._end("p")
            outer = self.open[-1]
            dropped = never or outer.dropped or (doubtful if outer.article else tag == "header")
            wrappers = outer.wrappers + (doubtful and not outer.article)
            self.open_tags[tag] += 1
            self.open.append(Element(tag, _hash(outer.place, tag, *names), dropped, wrappers, outer.article or tag in ARTICLE,
                                     len(self.blocks)))

    def _end(self, tag: str) -> None:
        if self.open_tags[tag]:
            while self.open[-1].tag != tag:
                self._close()
            self._close()

    def _close(self) -> None:
        self._flush()
        element = self.open.pop()
        self.open_tags[element.tag] -= 1
        if len(self.blocks) > element.first_block:
            digest, slot = _hash(*element.parts), _hash(*element.shape)
            self.open[-1].parts.append(str(digest))
            self.open[-1].shape[slot] = None
            if element.tag not in ("html", "body", *ARTICLE) and not (element.article and element.tag in PROSE):
                free = not element.article and not element.dropped and element.tag not in PROSE
                self.subtrees.append((digest, slot if free else None, element.first_block, len(self.blocks)))

    def main_text(self, templates: Iterable[int] = ()) -> str:
        """The article's blocks, one to a line; without an article, all blocks that are left.

        An article in a doubtful wrapper counts if none stands outside one, and if it is longer than the text outside.
        """
        templates, edges = set(templates), [0] * (len(self.blocks) + 1)
        for digest, _, start, end in self.subtrees:
            if digest in templates:
                edges[start] += 1
                edges[end] -= 1
        gone = list(accumulate(edges))
        left = [(text, article, wrappers) for row, (text, article, dropped, wrappers) in enumerate(self.blocks)
                if not dropped and not gone[row]]
        least = min((wrappers for _, article, wrappers in left if article), default=0)
        chosen = "\n".join(text for text, article, wrappers in left if article and wrappers == least)
        if chosen and not least:
            return chosen
        return max("\n".join(text for text, article, wrappers in left if not article and not wrappers), chosen, key=len)


def site_templates(pages: DataFrame) -> DataFrame:
    """``host``, ``page`` (a hash of its HTML) and the ``templates`` it holds, for pages that have any.

    ``pages`` has ``host``, ``page`` and ``html``. A template is a subtree that recurs on the host's pages, or any that fills
    a slot whose texts keep coming back. Copies of a page count once, so an article does not become a template by being copied.
    """

    def each(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "html"):
            rows = [(host, page, digest, slot)
                    for host, page, source in zip(*(batch[name].to_pylist() for name in ("host", "page", "html")))
                    for digest, slot in {(digest, slot) for digest, slot, *_ in Page(source).subtrees}]
            columns = zip(*rows) if rows else ((), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array(values, kind) for values, kind in zip(columns, (pa.string(), pa.int64(), pa.int64(), pa.int64()))],
                ["host", "page", "subtree", "slot"])

    found = materialize(pages.select("host", "page", "html").mapInArrow(
        each, "host string, page long, subtree long, slot long"), "subtrees")
    sizes = found.groupBy("host").agg(F.count_distinct("page").alias("pages"))
    recurring = found.groupBy("host", "subtree").agg(F.count_distinct("page").alias("n")).where(F.col("n") >= RECURRING_PAGES)
    recurring = recurring.join(sizes, "host").where(F.col("n") >= RECURRING_SHARE * F.col("pages")).select("host", "subtree")
    refilled = F.sum(F.when(F.col("n") > 1, F.col("n")).otherwise(0))
    fillings = found.where("slot is not null").groupBy("host", "slot", "subtree").agg(F.count_distinct("page").alias("n"))
    slots = fillings.groupBy("host", "slot").agg(F.sum("n").alias("filled"), refilled.alias("refilled"))
    slots = slots.where((F.col("filled") >= RECURRING_PAGES) & (F.col("refilled") >= REFILLED_SHARE * F.col("filled")))
    templates = found.join(recurring, ["host", "subtree"]).select("host", "page", "subtree").union(
        found.join(slots, ["host", "slot"]).select("host", "page", "subtree"))
    return templates.groupBy("host", "page").agg(F.collect_set("subtree").alias("templates"))


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and the main ``text`` of every page; empty if there is none. Null HTML is empty.

    Pages without a URL or host form a site of their own.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)", 1)), F.lit(""))
    pages = pages.select(F.col("page_id").cast("long"), "url", F.coalesce("html", F.lit("")).alias("html")).withColumns(
        {"host": host, "page": F.xxhash64("html")})
    templates = light_broadcast(materialize(site_templates(pages), "templates"), 64 + F.length("host") + 16 * F.size("templates"))

    def each(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "html"):
            texts = [Page(source).main_text(own or ())
                     for source, own in zip(batch["html"].to_pylist(), batch["templates"].to_pylist())]
            yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(texts, pa.string())],
                                             ["page_id", "url", "text"])

    return pages.join(templates, ["host", "page"], "left").select("page_id", "url", "html", "templates").mapInArrow(
        each, "page_id long, url string, text string")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    return extract_text(read_table(spark, root, "pages")).withColumn("n_chars", F.length("text").cast("long"))
