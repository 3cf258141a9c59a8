"""The main text of web pages, by two passes over their text blocks.

A page is cut into blocks at block-level tags. The first pass decides what it can:
blocks in menus, footers, forms, adverts and the like are boilerplate, and so are
blocks made of links; long blocks with many function words are text. Short or unusual
blocks stay open. In the second pass they take the label of the nearest decided
block of the same part of the page, so a heading or a one-line answer stays with its
article. Inside an article nothing is boilerplate for being short or odd.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierhouse.llm.quality_rules import COMMON_WORDS
from tierhouse.llm.tables import ship_package
from tierhouse.llm.words import slices

#: Comments, declarations and tags. A quote delimits a value only behind an equals sign.
TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*"[^"]*"|=\s*'[^']*'|[^>=]++|=)*+)>""", re.S)
ATTRIBUTE = re.compile(r"""\b(class|id|role|style|hidden|aria-hidden|aria-label)\b(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""", re.I)

#: Elements whose content is not markup and never text of the page.
RAW = {"script", "style", "template", "noscript", "textarea", "iframe", "title", "svg", "select", "object"}
#: Elements that break the flow of text.
BLOCKS = set("address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
             "head header hr html legend li main menu nav ol option p pre section summary table tbody td tfoot th thead title tr ul".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that hold no main text, wherever they stand.
ASIDE = {"nav", "footer", "aside", "form", "button", "menu", "dialog", "head", "header"}
#: Words in a class, id or role that say the same of any element.
CUES = set("ad ads advert advertisement adverts advertising banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies "
           "disqus footer menu modal nav navbar navigation newsletter notice notices popup promo promoted promotion related replies reply search share sharing "
           "sidebar signup social sponsor sponsored subscribe toolbar widget".split())
#: A class name that begins so tells what is elsewhere on the page, as "has-sidebar" does.
LAYOUT = {"has", "with", "no", "without", "is"}
ARTICLE = {"article", "main"}
#: Of these, the ones that often hold small articles of their own.
OTHERS = set("comment comments disqus related replies reply".split())
#: How sure it is that an element holds no main text: its name or class may only speak of
#: the layout, as in "has-sidebar"; it may hold other articles; or it is certain.
SUSPECTED, OTHER_ARTICLES, CERTAIN = 1, 2, 3

STOP_WORDS = frozenset(COMMON_WORDS)
LONG_WORDS, MOST_LINKS, LEAST_STOP_WORDS = 15, 0.5, 0.15
#: So many letters are long too, where no spaces part the words.
LONG_CHARS = 100


@dataclass
class Block:
    section: int  #: the article it is part of, 0 outside of any
    aside: bool
    parts: list[str] = field(default_factory=list)
    linked: int = 0


def _cues(value: str) -> set[str]:
    """Cue words in a class, id or role. "widget" says something only at a name's head: page
    builders also name the containers of any text so."""
    out = set()
    for name in value.split():
        words = [w for w in re.split(r"[^a-z]+", name) if w]
        if words and words[0] not in LAYOUT:
            out |= CUES.intersection(words[:1] if "widget" in words[1:] else words)
    return out


def _aside(tag: str, attributes: str, in_article: bool) -> int:
    """0 for an element that may hold main text, or how sure it is that it does not."""
    sure = SUSPECTED if tag == "form" else 0
    if tag in ASIDE and tag != "form" and not (tag == "header" and in_article):
        return CERTAIN
    if attributes and tag not in ("html", "body"):
        for name, value in ATTRIBUTE.findall(attributes):
            name, value = name.lower(), value.strip("\"'").lower()
            if name == "hidden" or name == "aria-hidden" and value == "true" or name == "style" and re.search(r"display\s*:\s*none", value):
                return CERTAIN
            if name in ("class", "id", "role") and tag not in ARTICLE and (cues := _cues(value)):
                sure = max(sure, SUSPECTED if cues.isdisjoint(OTHERS) else OTHER_ARTICLES)
    return sure


def blocks(page: str, lifted: int = 0) -> list[Block]:
    """The text blocks of a page in order. Missing end tags close with their parent.

    An article starts as text again inside elements that are no surer than ``lifted``.
    """
    out = [Block(0, False)]
    stack: list[tuple[str, int, int]] = []  # open elements that matter: tag, section, aside
    open_tags: Counter[str] = Counter()
    section, aside, sections, links, at = 0, 0, 0, 0, 0
    last = page.rfind(">") + 1  # no tag ends behind it

    def text(upto: int) -> None:
        if upto > at:
            piece = page[at:upto]
            out[-1].parts.append(piece)
            if links:
                out[-1].linked += len(piece)

    while m := TOKEN.search(page, at, last):
        text(m.start())
        at = len(page) if m[0].startswith("<!--") and not m[0].endswith("-->") else m.end()
        tag = (m[2] or "").lower()
        if not tag:
            continue
        if tag in RAW and not m[1] and not m[3].endswith("/"):
            end = re.compile(f"</{re.escape(tag)}\\b[^>]*>", re.I).search(page, at)
            at = end.end() if end else len(page)
            continue
        if tag == "a":
            links = 0 if m[1] else 1
        if m[1]:
            while open_tags[tag]:
                closed = stack.pop()[0]
                open_tags[closed] -= 1
                if closed == tag:
                    break
        elif tag not in VOID:
            outer = 0 if tag in ARTICLE and not section and aside <= lifted else aside
            inner = max(outer, _aside(tag, m[3], section > 0))
            starts = tag in ARTICLE and not section
            sections += starts
            # Some are often left open, and no containers here unless they are boilerplate.
            if starts or tag not in ("p", "li", "b", "i", "a") or inner and not aside:
                stack.append((tag, sections if starts else section, inner))
                open_tags[tag] += 1
        section, aside = stack[-1][1:] if stack else (0, 0)
        if tag in BLOCKS:
            links = 0 if tag != "br" else links
            out.append(Block(section, aside > 0))
        elif out[-1].aside != (aside > 0):
            out.append(Block(section, aside > 0))
    text(len(page))
    return out


def first_pass(block: Block, text: str) -> bool | None:
    """True for text, False for boilerplate, None where the block alone can't tell."""
    if block.aside or block.linked > MOST_LINKS * sum(map(len, block.parts)):
        return False
    words = text.lower().split()
    if len(words) < LONG_WORDS:
        return None
    if sum(w in STOP_WORDS for w in words) >= LEAST_STOP_WORDS * len(words):
        return True
    return None


def second_pass(found: list[tuple[int, bool | None]]) -> list[bool]:
    """Open blocks follow the nearest decided block of their section, the one after on a tie,
    since headings lead what follows them.

    ``found``: section and first label per block. In an article, only text counts as
    a neighbour and an article without any is text; elsewhere such blocks are boilerplate.
    """
    def nearest(order: Iterator[int]) -> dict[int, tuple[int, bool]]:
        last: dict[int, tuple[int, bool]] = {}
        out = {}
        for i in order:
            section, label = found[i]
            if label is None:
                if section in last:
                    out[i] = last[section]
            elif label or not section:
                last[section] = (i, label)
        return out

    before, after = nearest(range(len(found))), nearest(range(len(found) - 1, -1, -1))
    out = []
    for i, (section, label) in enumerate(found):
        if label is None:
            near = [x for x in (after.get(i), before.get(i)) if x]
            label = min(near, key=lambda x: abs(x[0] - i))[1] if near else section > 0
        out.append(label)
    return out


def main_text(page: str) -> str:
    """Main text with character references decoded and white space joined; '' if there is none.

    Where no article stands free, the page may lie in a wrapper that only looks like
    boilerplate, so articles inside suspected elements count, the likeliest first.
    """
    for lifted in (0, SUSPECTED, OTHER_ARTICLES):
        found = [(b, t) for b in blocks(page, lifted) if (t := " ".join(html.unescape("".join(b.parts)).split()))]
        labels = [first_pass(b, t) for b, t in found]
        if True not in labels:  # a language without known function words: long blocks are text
            labels = [True if x is None and (len(t.split()) >= LONG_WORDS or sum(map(str.isalpha, t)) >= LONG_CHARS) else x for x, (_, t) in zip(labels, found)]
        keep = second_pass([(b.section, x) for (b, _), x in zip(found, labels)])
        text = " ".join(t for (_, t), k in zip(found, keep) if k)
        if text and (lifted or any(b.section and k for (b, _), k in zip(found, keep))):
            break
    return text


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, column=2):
        texts = [main_text(t) for t in pc.fill_null(batch.column(2), "").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                                         ["page_id", "url", "text", "n_chars"])


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Per page: ``page_id, url, text, n_chars`` (code points). Null and empty pages have
    an empty text; repeated rows are each extracted; other columns are ignored."""
    ship_package(pages.sparkSession)
    return (pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).cast("string").alias("url"), F.col(html_col).cast("string").alias("html"))
            .mapInArrow(_extract, "page_id long, url string, text string, n_chars long"))
