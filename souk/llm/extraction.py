"""Main text of web pages by two-pass block rules.

The first pass labels each block from the part of the page it stands in, its length, its share of
linked text and its share of stop words. The second gives short or otherwise ambiguous blocks the
label of the nearest decided neighbour.
"""

from __future__ import annotations

import re
from bisect import bisect
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from souk.llm.arrow import strings, with_arrow_columns

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset(
    """
    a an and are as at be by for from has have he in is it its not of on or she that the their they
    this to was were which will with you
    auf aus bei das dem den der des die ein eine einer er es für ist im mit nicht sich sie sind und
    von wie wird zu zum zur
    au aux avec ce cette dans de des du elle en est et il la le les leur ne on ou par pas pour qui que
    sa se ses son sont sur un une
    al como con del el ella ese esta este la las lo los más no para pero por que se sin son su sus una
    uno y
    """.split()
)

#: Elements whose whole content is no text of the page.
SKIPPED = frozenset("noscript template svg title iframe object select textarea button canvas".split())
#: Elements that hold no article text, and those that do unless they stand inside one of the former.
BOILERPLATE_TAGS = {"nav", "menu", "aside", "footer", "header", "form", "dialog"}
ARTICLE_TAGS = {"article", "main"}
CONTAINERS = BOILERPLATE_TAGS | ARTICLE_TAGS | {"div", "section", "ul", "ol", "dl", "table", "figure", "details"}
BLOCK_TAGS = CONTAINERS | set(
    "address blockquote body caption center dd dt fieldset figcaption h1 h2 h3 h4 h5 h6 head hr html li "
    "option p pre summary tbody td tfoot th thead tr".split()
)
#: Classes, ids and roles of containers, by the part of the page that they open. In ``boilerplate`` nothing is
#: article text, in an ``insert`` only an article tag is, and in a ``marked`` container also a rich block.
PART_NAMES = {
    "boilerplate": """
        breadcrumb breadcrumbs comment comments complementary contentinfo disqus footer login menu modal nav navbar
        navigation pagination replies respond sidebar
    """,
    "insert": """
        ad ads advert advertisement advertising alert consent cookie cookies gdpr newsletter notice notification popup
        promo promotion related signup sponsor sponsored subscribe
    """,
    "marked": "banner masthead search share sharing social toolbar widget",
}
PARTS = {name: part for part, names in PART_NAMES.items() for name in names.split()}
#: What compound names such as ``comments-area`` may add to a name without changing what it marks.
STRUCTURE = frozenset(
    """
    area article bar block body bottom box column container content entry footer form group header inner item items
    left links list main message outer page post reader right section site text thread title top user wrap wrapper
    """.split()
)

#: Comments, scripts and styles, whose content is no markup.
RAW = r"<!--.*?(?:-->|\Z)|<(script|style)\b[^>]*>.*?(?:</\1\s*>|\Z)"
SKIPPED_TAG = re.compile(rf"{RAW}|<(/?)({'|'.join(sorted(SKIPPED))})\b([^>]*)>", re.S | re.I)
MARKUP = re.compile(
    RAW +
    r"""|<(/?)([a-z][a-z0-9:-]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>|<(/?)([a-z][a-z0-9:-]*)([^>]*)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)""",
    re.S | re.I,
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

LONG_CHARS = 70
#: Length from which a block with many stop words counts as article text even in a marked container.
RICH_CHARS = 200
MANY_LINKS = 0.5
MANY_STOP_WORDS = 0.25


def _part(tag: str, attributes: str, around: str) -> str:
    """The part of the page that a container opens within the part ``around``."""
    if around == "boilerplate" or tag in BOILERPLATE_TAGS and not (tag == "header" and around == "article"):
        return "boilerplate"
    if tag != "main" and attributes:
        for name in " ".join("".join(x) for x in NAMES.findall(attributes)).lower().split():
            words = [w for w in re.split(r"[-_\d]+", name) if w]
            marks = [PARTS[w] for w in words if w in PARTS]
            if marks and all(w in PARTS or w in STRUCTURE for w in words):
                return marks[0]
    return "article" if tag in ARTICLE_TAGS else around


def skipped_ends(html: str) -> dict[int, int]:
    """Where each element of ``SKIPPED`` ends, by its start; those never closed are left out."""
    ends: dict[int, int] = {}
    started: dict[str, list[int]] = {}
    for found in SKIPPED_TAG.finditer(html):
        tag = (found[3] or "").lower()
        if tag == "svg" and not found[2] and found[4].endswith("/"):
            ends[found.start()] = found.end()
        elif tag and not found[2]:
            started.setdefault(tag, []).append(found.start())
        elif started.get(tag):
            ends[started[tag].pop()] = found.end()
    return ends


class Block(NamedTuple):
    part: str  # ``article``, ``open``, or one of ``PART_NAMES``
    article: int  # number of the innermost article element, 0 outside of any
    text: str  # with single spaces
    linked: int  # characters in links


def page_blocks(html: str) -> list[Block]:
    """The blocks of a page in order. Unclosed and stray tags are tolerated."""
    blocks: list[Block] = []
    inside: list[tuple[str, str, int]] = []
    articles = 0
    pieces: list[str] = []
    linked, in_link, at = 0, False, 0
    ends, skipping = skipped_ends(html), False

    def part() -> str:
        return inside[-1][1] if inside else "open"

    def take(text: str) -> None:
        nonlocal linked
        if text and not skipping:
            text = unescape(text) if "&" in text else text
            pieces.append(text)
            linked += len(text) * in_link

    def close_block() -> None:
        nonlocal linked
        text = " ".join("".join(pieces).split())
        if text:
            blocks.append(Block(part(), inside[-1][2] if inside else 0, text, linked))
        pieces.clear()
        linked = 0

    while found := MARKUP.search(html, at):
        take(html[at : found.start()])
        at = found.end()
        tag = (found[3] or found[6] or "").lower()
        closing, attributes = found[2] or found[5], found[4] or found[7] or ""
        if tag in SKIPPED:
            if not closing:
                # One that is never closed ends at the next block.
                at = ends.get(found.start(), at)
                skipping = skipping or found.start() not in ends
        elif tag == "a":
            in_link = not closing
        elif tag == "br":
            pieces.append(" ")
        elif tag in BLOCK_TAGS and not (skipping and tag == "option"):
            skipping = False
            close_block()
            if tag not in CONTAINERS:
                continue
            if not closing:
                if tag in ARTICLE_TAGS:
                    # An article never stands in a menu, header or form, so that one was left open.
                    while inside and inside[-1][0] in ("nav", "menu", "header", "form"):
                        inside.pop()
                articles += tag in ARTICLE_TAGS
                number = articles if tag in ARTICLE_TAGS else inside[-1][2] if inside else 0
                inside.append((tag, _part(tag, attributes, part()), number))
            elif any(t == tag for t, *_ in inside):
                while inside.pop()[0] != tag:
                    pass
    take(html[at:])
    close_block()
    return blocks


def main_blocks(blocks: list[Block]) -> list[str]:
    """The texts of the blocks that belong to the article.

    Linked text is a menu or teaser, but for lists of sources and the like: in an article element that surely
    holds article text, it is judged by its neighbours.
    """
    labels: list[bool | None] = []
    for part, _, text, linked in blocks:
        words = text.lower().split()
        stops = sum(w.strip(".,;:!?\"'()") in STOP_WORDS for w in words) / len(words)
        if part in ("boilerplate", "insert") or linked > MANY_LINKS * len(text):
            labels.append(False)
        elif part == "marked":
            labels.append(len(text) >= RICH_CHARS and stops >= MANY_STOP_WORDS)
        else:
            # Standing in an article counts as much as length or stop words; two of the three decide.
            signs = (part == "article") + (len(text) >= LONG_CHARS) + (stops >= MANY_STOP_WORDS)
            labels.append(True if signs >= 2 else None)
    sure = {b.article for b, label in zip(blocks, labels, strict=True) if label and b.part == "article"}
    decided: dict[int, list[int]] = {0: []}
    for i, block in enumerate(blocks):
        if block.part == "article" and block.article in sure and not labels[i]:
            labels[i] = None
        elif block.part in ("open", "article") and labels[i] is not None:
            for article in {0, block.article}:
                decided.setdefault(article, []).append(i)
    kept = []
    for i, block in enumerate(blocks):
        label = labels[i]
        if label is None:
            # The neighbours are those in the same article element, if it has any.
            others = decided.get(block.article) or decided[0]
            after = bisect(others, i)
            near = others[max(after - 1, 0) : after + 1]
            # Of two neighbours equally near, one that belongs to the article wins; with none, the block stays.
            label = labels[min(near, key=lambda j: (abs(j - i), not labels[j]))] if near else True
        if label:
            kept.append(block.text)
    return kept


def extract_text(df: DataFrame, html: str = "html") -> DataFrame:
    """Add ``text``, the main text of each page, and ``n_chars``, its length in code points.

    Character references are decoded, white space inside a block becomes one space, and the blocks
    are joined by line feeds in page order. A NULL or empty page has an empty text. Other columns
    stay; one named like a result gives way to it.
    """
    fields = [T.StructField("text", T.StringType()), T.StructField("n_chars", T.LongType())]

    def compute(batch: pa.RecordBatch) -> list:
        texts = ["\n".join(main_blocks(page_blocks(h))) for h in strings(batch, html)]
        return [texts, [len(t) for t in texts]]

    return with_arrow_columns(df, html, fields, compute)


def page_texts(spark: SparkSession, base_path: str) -> DataFrame:
    """Extract the main text of every page."""
    pages = spark.read.parquet(f"{base_path}/pages.parquet").select("page_id", "url", "html")
    return extract_text(pages).select("page_id", "url", "text", "n_chars")
