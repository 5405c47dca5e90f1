"""Main text of web pages as the maximum-scoring contiguous region.

A page is read as a sequence of tags and words. Words score positive and tags negative; one
linear scan finds the contiguous run with the greatest sum, and the words in it that stand in
unwanted elements are left out.

Where a page has an ``article`` or ``main`` element, only its words score positive and its
tags cost nothing, so the run covers all of it, links, lists and tables included. Elsewhere
words score by the elements they stand in, with weights learned from the pages that have one.

Elements are unwanted by their kind (a form, a menu) or by a class, id or role that names such
a part as a whole. A name that only contains such a word, like ``search-algorithms``, counts
if most words of the element are links. Elements that contain the main element, and that
element itself, rule nothing out: their class often names the page's layout or topic.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SAMPLE_PAGES = 4000
TAG_SCORE = -0.2
# Unwanted words are left out of the text in any case, so they weigh little against a region that goes on behind them.
UNWANTED_SCORE = -0.05
# A tag ends at the first > outside a quoted value. Quotes within an unquoted value are part of it.
ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>]*+))*+"""
TOKEN = re.compile(rf"""<!--.*?(?:-->|\Z)|<(?P<raw>script|style|noscript|template|textarea|iframe|title)\b{ATTRIBUTES}>.*?(?:</(?P=raw)\s*>|\Z)"""
                   rf"""|<(?P<name>/?[a-z][a-z0-9:-]*)(?P<rest>{ATTRIBUTES})>|<[!?][^>]*>""", re.I | re.S)
MARKS = re.compile(r"""(?:^|\s)(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
MAIN = {"article", "main"}
# Elements that stand inside a line of text; every other element begins a new block.
INLINE = set("a abbr b bdi bdo cite code data del dfn em font i img ins kbd label mark q s samp small span strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose end tag may be left out: what ends them, and the elements around which they begin anew.
ENDS = {name: (set(ends.split()), set(within.split())) for names, ends, within in [
    ("li", "li", "ul ol menu"), ("dt dd", "dt dd", "dl"), ("option optgroup", "option", "select datalist"),
    ("td th", "td th", "tr table"), ("tr", "tr td th", "table"), ("thead tbody tfoot", "thead tbody tfoot tr td th caption colgroup", "table"),
] for name in names.split()}
# Elements that hold no main text by their kind.
UNWANTED_KINDS = set("nav footer aside form button select dialog menu svg object canvas".split())
# Names of class, id or role for parts that hold no main text.
UNWANTED = set("""nav navigation navbar menu menubar masthead footer sidebar aside complementary contentinfo form search breadcrumb breadcrumbs
    pager pagination ad ads advert adverts advertisement advertising banner promo promoted promotion sponsor sponsored
    comment comments replies reply respond share sharing social related newsletter subscribe signup login
    cookie cookies consent notice notices disclaimer copyright popup modal overlay toolbar widget""".split())
# Words that say how such a part is laid out; with one of the names above they name the part as a whole.
LAYOUT = set("""area bar block body bottom box button buttons container content form group header icons inner item items left links list
    main media one page panel post posts right row section site slot text title top two unit wrap wrapper""".split())
# Elements whose id usually names their topic, for links to that place.
TOPICS = set("section h1 h2 h3 h4 h5 h6 p a li td th figure table blockquote dt dd".split())
# Elements that only divide a page, of which no weight is learned.
DIVISIONS = set("html body div span section table thead tbody tr".split())
PRIOR = 200
# What each unwanted element around it leaves of an element's claim to be the main one.
DOUBT = 0.25


class Element(NamedTuple):
    """An element with its kind, its names (attribute, name), and the number of the element around it."""

    kind: str
    names: tuple[tuple[str, str], ...]
    parent: int


def _names(rest: str) -> tuple[tuple[str, str], ...]:
    found = ((m[1].lower(), name) for m in MARKS.finditer(rest) for name in (m[2] or m[3] or m[4] or "").split()) if "=" in rest else ()
    return tuple(dict.fromkeys(found))


def read_page(html: str) -> tuple[list[Element], list[tuple[str | None, int, str]]]:
    """The elements of a page, and in page order (text, element, kind); text is None for a tag, which stands in its own element."""
    elements, tokens = [Element("", (), 0)], []
    open_: list[int] = [0]
    blocks: list[int] = [0]  # where in ``open_`` the elements are that begin a block
    where: dict[str, list[int]] = {}  # and those of each kind

    def close(depth: int) -> None:
        for at in range(len(open_) - 1, depth - 1, -1):
            where[elements[open_.pop()].kind].pop()
            if blocks[-1] == at:
                blocks.pop()

    def last(kinds: set[str]) -> int:
        return max((where[k][-1] for k in kinds if where.get(k)), default=-1)

    end = 0
    for token in TOKEN.finditer(html):
        if token.start() > end:
            tokens.append((html[end:token.start()], open_[-1], ""))
        end = token.end()
        kind = (token["name"] or "").lower()
        if not kind:
            continue
        if kind[0] == "/":
            kind, at = kind[1:], open_[-1]
            depth = last({kind})
            # The end of an inline element does not reach out of the block it stands in.
            if depth >= 0 and (kind not in INLINE or depth > blocks[-1]):
                at = open_[depth]
                close(depth)
            tokens.append((None, at, kind))
            continue
        if kind not in INLINE and kind not in VOID:
            if elements[open_[blocks[-1]]].kind == "p":
                close(blocks[-1])
            if kind in ENDS:
                ends, within = ENDS[kind]
                while (depth := last(ends)) > last(within):
                    close(depth)
        elements.append(Element(kind, _names(token["rest"]), open_[-1]))
        tokens.append((None, len(elements) - 1, kind))
        if kind not in VOID and not token["rest"].endswith("/"):
            where.setdefault(kind, []).append(len(open_))
            if kind not in INLINE:
                blocks.append(len(open_))
            open_.append(len(elements) - 1)
    if end < len(html):
        tokens.append((html[end:], open_[-1], ""))
    return elements, tokens


def link_shares(elements: list[Element], words: list[int]) -> list[float]:
    """The share of each element's words, those of the elements in it included, that are links."""
    total, linked = list(words), [n if e.kind == "a" else 0 for e, n in zip(elements, words, strict=True)]
    for i in range(len(elements) - 1, 0, -1):
        if elements[i].kind == "a":
            linked[i] = total[i]
        total[elements[i].parent] += total[i]
        linked[elements[i].parent] += linked[i]
    return [part / max(whole, 1) for part, whole in zip(linked, total, strict=True)]


def is_unwanted(element: Element, link_share: float) -> bool:
    """Whether the element is of a kind or has a name that rules out the words in it."""
    if element.kind in UNWANTED_KINDS:
        return True
    for attribute, name in element.names:
        parts = {part.lower() for part in re.split(r"[\W_]+|(?<=[a-z])(?=[A-Z])", name) if part}
        if parts & UNWANTED:
            topic = attribute == "id" and element.kind in TOPICS and not parts & {"comments", "respond"}
            if link_share > 0.5 or (not topic and all(p in UNWANTED or p in LAYOUT or p.isdigit() for p in parts)):
                return True
    return False


def main_element(elements: list[Element], words: list[int], unwanted: list[bool]) -> int:
    """The ``article`` or ``main`` element with the most words of its own; 0 if more promising words stand outside any."""
    inner, ruled_out, doubts = [0] * len(elements), [False] * len(elements), [0] * len(elements)
    claims: dict[int, float] = {0: 0.0}
    for i, element in enumerate(elements):
        if i:
            up = element.parent
            inner[i], ruled_out[i], doubts[i] = inner[up], ruled_out[up] or unwanted[i], doubts[up] + unwanted[i]
            if element.kind in MAIN:
                inner[i], ruled_out[i] = i, False
        if words[i] and not ruled_out[i]:
            claims[inner[i]] = claims.get(inner[i], 0.0) + words[i] * DOUBT ** doubts[inner[i]]
    return max(claims, key=claims.get)


class RegionModel:
    """Weights of element kinds and class names for words on pages without a main element."""

    def __init__(self, weights: dict[str, float]):
        self.weights = weights

    def scores(self, elements: list[Element], shares: list[float], main: int, unwanted: list[bool]) -> tuple[list[float], list[bool]]:
        """The score of a word in each element, and whether the text leaves the words in it out."""
        around = {0}
        up = main
        while up:
            around.add(up)
            up = elements[up].parent
        named, scores, within, out = [1.0], [-1.0 if main else 1.0], [not main], [False]
        for i, element in enumerate(elements[1:], 1):
            up = element.parent
            within.append(i == main or within[up])
            out.append(i not in around and (unwanted[i] or out[up] or (element.kind == "header" and not main)))
            # A name holds for all elements in it, a kind only for the words that stand in the element itself.
            named.append(min([named[up], *(self.weights.get(name, 1.0) for _, name in element.names)]))
            # A link or a bold word in running text counts like the text around it.
            own = scores[up] if element.kind in INLINE and shares[up] <= 0.5 else self.weights.get(element.kind, 1.0)
            scores.append((1.0 if within[i] else -1.0) if main else max(-1.0, min(named[i], own)))
        return [UNWANTED_SCORE if gone and inside else score for score, gone, inside in zip(scores, out, within, strict=True)], \
            [gone or not inside for gone, inside in zip(out, within, strict=True)]

    def extract(self, html: str | None) -> str:
        """The main text: white space inside a block is one space, blocks are joined by one space."""
        elements, tokens = read_page(html or "")
        sizes = [len(text.split()) if text else 0 for text, *_ in tokens]
        words = [0] * len(elements)
        for (_, i, _), n in zip(tokens, sizes, strict=True):
            words[i] += n
        shares = link_shares(elements, words)
        unwanted = [is_unwanted(*x) for x in zip(elements, shares, strict=True)]
        main = main_element(elements, words, unwanted)
        scores, out = self.scores(elements, shares, main, unwanted)
        best, total, start, region = 0.0, 0.0, 0, (0, 0)
        for i, ((text, element, _), n) in enumerate(zip(tokens, sizes, strict=True)):
            if total <= 0:
                total, start = 0.0, i
            free = scores[element] == UNWANTED_SCORE or (main and not out[element])
            total += scores[element] * n if text is not None else 0.0 if free else TAG_SCORE
            if total > best:
                best, region = total, (start, i + 1)
        pieces = [("" if kind in INLINE else " ") if text is None else "" if out[element] else text for text, element, kind in tokens[slice(*region)]]
        return " ".join(unescape("".join(pieces)).split())


def fit_region_model(pages: DataFrame, sample_pages: int = SAMPLE_PAGES) -> RegionModel:
    """Learns from pages (page_id, html) that have an ``article`` or ``main`` element.

    With more than ``sample_pages`` pages, a hash of page_id picks about that many. An element
    kind or class name weighs by how many words it holds within the main element and beside it;
    elements around the main one do not count. Names on fewer than one in a hundred pages weigh nothing.
    """
    rows = pages.count()
    sample = pages.select("page_id", "html").where("html is not null")
    if rows > sample_pages:
        sample = sample.where(F.pmod(F.xxhash64("page_id"), F.lit(rows)) < F.lit(sample_pages))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            seen, inside, beside = Counter(), Counter(), Counter()
            for html in batch["html"]:
                elements, tokens = read_page(html)
                mains = [i for i, e in enumerate(elements) if e.kind in MAIN]
                if not mains:
                    continue
                up, around = mains[0], set()
                while up:
                    around.add(up)
                    up = elements[up].parent
                words = Counter()
                for text, i, _ in tokens:
                    words[i] += len(text.split()) if text else 0
                within, names = [False], [frozenset()]
                for i, element in enumerate(elements[1:], 1):
                    within.append(i == mains[0] or within[element.parent])
                    own = () if i in around else {element.kind, *(n for _, n in element.names)} - DIVISIONS
                    names.append(names[element.parent].union(own))
                    (inside if within[i] else beside).update(dict.fromkeys(names[i], words[i]))
                seen.update({"", *frozenset().union(*names)})
            yield pd.DataFrame([(n, seen[n], inside[n], beside[n]) for n in seen], columns=["name", "pages", "inside", "beside"])

    sums = (sample.select("html").mapInPandas(count, "name string, pages long, inside long, beside long")
            .groupBy("name").agg(*[F.sum(c).alias(c) for c in ("pages", "inside", "beside")]))
    labelled = sums.where("name = ''").agg(F.max("pages")).first()[0] or 0
    known = sums.where((F.col("pages") * 100 >= labelled) & (F.col("name") != "")).collect()
    return RegionModel({name: math.log((inside + PRIOR) / (beside + PRIOR)) for name, _, inside, beside in known})


def extract_main_text(pages: DataFrame, model: RegionModel) -> DataFrame:
    """``pages`` with ``text``, the main text of the whole ``html``; empty for null or empty pages."""
    shared = pages.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("string")
    def extract(html: pd.Series) -> pd.Series:
        return html.map(shared.value.extract)

    return pages.drop("text").withColumn("text", extract(F.coalesce("html", F.lit(""))))
