"""Main text of web pages: the maximum-scoring run of words and tags.

Every page is read as one sequence: words score positive and tags negative, by weights learned from
pages that mark their article up, and one linear scan finds the contiguous
region with the highest total. On a page that marks an article up itself, words beside it score
negative as well. Menus, forms, notices and
other blocks that never hold main text score nothing and are left out wherever
they lie.
"""

from __future__ import annotations

import re
from bisect import bisect
from collections import Counter
from collections.abc import Iterable, Iterator
from html import unescape
from math import log
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from helixframe.llm.storage import row_slices

#: The rest of a tag after its name. A quote counts only after an equals sign, and outside quotes the next tag ends this one.
#: Nothing is tried twice, and a tag has a limited number of parts, so broken markup takes no longer than other text.
_REST = r"""(?>=\s*"[^"]*"|=\s*'[^']*'|=|[^<>=]+){0,400}+"""
#: Comments, elements whose content is no text, tags, and text.
PARTS = re.compile(
    rf"<!--.*?(?:-->|$)|<(?P<raw>script|style|template|noscript|textarea|svg|iframe)\b{_REST}>.*?(?:</(?P=raw)\s*>|$)"
    rf"|<(?P<tag>/?[a-z][a-z0-9]*)(?P<more>{_REST})>|<[!?][^<>]*>|(?P<text>[^<]+|<)",
    re.S | re.I,
)
#: Elements that never hold main text.
OUTSIDE = frozenset("head nav footer aside form dialog menu button select".split())
#: Words in a class, id or role that mark such blocks.
OUTSIDE_NAMES = frozenset(
    "ad ads adv advert adverts advertisement advertising banner sponsor sponsored promo promotion cookie cookies consent gdpr notice notices alert"
    " newsletter subscribe subscription signup popup modal overlay sidebar side menu nav navbar navigation breadcrumb breadcrumbs footer comment"
    " comments respond replies disqus share sharing social related recommended widget toolbar login search pagination pager".split()
)
#: Words that go with those in the name of a block; inside an article a name with any other word, such as ``share-price``, marks none.
BLOCK_WORDS = frozenset(
    "area articles bar block box btn button buttons card container content form group icons inner item items left link links list media mobile news post posts"
    " right row section slot stories text top bottom unit widget wrap wrapper".split()
)
#: Words of names that tell what an element has, as in ``with-sidebar`` or ``comments-open``, not what it is.
STATES = frozenset("with without has have no open opened closed enabled disabled".split())
#: Of these, only blocks outside an article are page furniture.
HEADERS = frozenset(["header", "masthead", "topbar"])
ARTICLE = frozenset(["article", "main"])
#: Never page furniture, whatever their class says.
WHOLE = ARTICLE | {"html", "body"}
#: Class of article elements that hold one reader's comment each.
COMMENT = re.compile(r"\bcomment-body\b", re.I)
#: Tags that do not end a block of text.
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
NAMES = re.compile(r"(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
#: What a tag costs at least, so that markup alone never lengthens a region.
LEAST_COST = 0.001
#: What a tag costs at most, in words, so that a few tags never cut a title off.
MOST_COST = 0.2

Weights = dict[str, float]


class Part(NamedTuple):
    """A tag, or text whose tag is empty, and the number of the outermost article that it lies in; 0 outside."""

    tag: str
    text: str
    inside: int


def _furniture(tag: str, more: str, in_article: bool) -> bool:
    if tag in OUTSIDE:
        return True
    names = set()
    for name in " ".join("".join(found) for found in NAMES.findall(more)).lower().split() if more else ():
        words = re.split(r"[^a-z0-9]+", name)
        if STATES.isdisjoint(words) and (not in_article or OUTSIDE_NAMES | BLOCK_WORDS >= {word for word in words if word and not word.isdigit()}):
            names.update(words)
    return bool(names & OUTSIDE_NAMES) or (not in_article and (tag in HEADERS or bool(names & HEADERS)))


def page_parts(html: str) -> list[Part]:
    """Every tag and text outside page furniture; a block of furniture is one part.

    An element around an article is no furniture, except that asides, menus and
    the like may hold teasers of other articles. Nor is one that holds a top heading and most of the text of the article or page that it lies in.
    """
    found = [(m["tag"].lower(), m["more"], "") if m["tag"] else ("", "", m["text"]) for m in PARTS.finditer(html) if m["tag"] or m["text"]]
    closed_at, waiting, articles, headings, length = {}, {}, [], [], [0]
    for at, (tag, more, text) in enumerate(found):
        length.append(length[-1] + len(text.strip()))
        if tag[:1] == "/":
            if waiting.get(tag[1:]):
                closed_at[waiting[tag[1:]].pop()] = at
        elif tag and tag not in VOID:
            waiting.setdefault(tag, []).append(at)
            if tag in ARTICLE and not COMMENT.search(more):
                articles.append(at)
            elif tag == "h1":
                headings.append(at)

    def frame(at: int) -> bool:
        """Whether the element lies around the page's content."""
        end = closed_at[at]
        held = bisect(articles, end) - bisect(articles, at)
        if held:
            return held == len(articles) or found[at][0] not in OUTSIDE or found[at][0] == "form"
        around = length[article_end] - length[article_start] if at < article_end else length[-1]
        return bisect(headings, end) > bisect(headings, at) and 2 * (length[end] - length[at]) > around

    parts, at, article_start, article_end, articles_before = [], 0, 0, 0, 0
    own = set(articles)
    while at < len(found):
        tag, more, text = found[at]
        if at in closed_at and (tag not in WHOLE or (tag in ARTICLE and at not in own)) and _furniture(tag, more, at < article_end) and not frame(at):
            parts.append(Part("furniture", "", articles_before * (at < article_end)))
            at = closed_at[at] + 1
            continue
        if at in own:
            articles_before += at >= article_end
            article_start = article_start if at < article_end else at
            article_end = max(article_end, closed_at.get(at, article_end if at < article_end else len(found)))
        parts.append(Part(tag.strip("/"), text, articles_before * (at < article_end)))
        at += 1
    return parts


def main_text(html: str | None, weights: Weights) -> str:
    """Blocks of the best region's text, one a line."""
    blocks, block = [], []
    for tag, text, _ in best_region(page_parts(html or ""), weights):
        if text:
            block.append(text)
        elif tag == "br":
            block.append(" ")
        elif tag not in INLINE:
            blocks.append(block)
            block = []
    lines = (" ".join(unescape("".join(block)).split()) for block in [*blocks, block])
    return "\n".join(line for line in lines if line)


def has_article(parts: list[Part]) -> bool:
    return any(part.inside and part.text.strip() for part in parts)


def best_region(parts: list[Part], weights: Weights) -> list[Part]:
    """The run of parts with the highest total, where a word scores one.

    If the page marks an article up, words outside score minus one, tags inside cost next to
    nothing, and no run goes on from one article to another, such as a teaser.
    """
    marked = has_article(parts)
    score = best = 0.0
    start, region, article = 0, (0, 0), 0
    for at, (tag, text, inside) in enumerate(parts):
        if inside and inside != article:
            score, start, article = 0.0, at, inside
        if text:
            score += len(unescape(text).split()) * (1 if inside or not marked else -1)
        else:
            score += -LEAST_COST if inside else weights.get(tag, -LEAST_COST)
        if score <= 0:
            score, start = 0.0, at + 1
        elif score > best:
            best, region = score, (start, at + 1)
    return parts[slice(*region)]


def fit_weights(pages: DataFrame, html_col: str = "html") -> Weights:
    """Weights of tags from all pages that mark an article up: the log odds of a tag to lie in it.

    The odds compare the tag's share of all words and tags in articles with its
    share beside them, so they do not depend on the number of pages. Tags that are
    as frequent in articles, or seen in no such page, cost next to nothing. Counts are
    added up in the tasks, and one row per known element comes to the driver.
    """
    def count(rows: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        inside, outside = Counter(), Counter()
        for batch in row_slices(rows):
            for html in batch.column(0).to_pylist():
                parts = page_parts(html)
                for tag, text, within in parts if has_article(parts) else ():
                    (inside if within else outside)[tag if len(tag) <= 10 else "other"] += len(text.split()) if text else 1
        names = sorted(inside.keys() | outside.keys())
        yield pa.RecordBatch.from_arrays(
            [pa.array(names, pa.string()), *(pa.array([side[n] for n in names], pa.int64()) for side in (inside, outside))], names=["tag", "inside", "outside"]
        )

    marked = pages.select(F.col(html_col).alias("html")).filter(F.lower("html").rlike(r"<(article|main)[\s>]"))
    counts = marked.mapInArrow(count, "tag string, inside long, outside long").groupBy("tag").agg(F.sum("inside"), F.sum("outside")).collect()
    all_inside, all_outside = (sum(row[side] for row in counts) for side in (1, 2))
    weights = {}
    for tag, inside, outside in counts:
        if tag and tag != "furniture":
            odds = log(inside / all_inside * all_outside / outside) if inside and outside else 0.0 if inside else -MOST_COST
            weights[tag] = -LEAST_COST if tag in INLINE else max(-MOST_COST, min(odds, -LEAST_COST))
    return weights


def extract_main_text(pages: DataFrame, weights: Weights, html_col: str = "html", out_col: str = "text") -> DataFrame:
    """``pages`` with the main text of ``html_col`` as ``out_col`` (replacing a column of that name); empty if there is none.

    A null page is empty. Character references are decoded, white space within a
    block becomes one space, and blocks are joined by line ends.
    """
    @F.pandas_udf("string")
    def texts(html):
        return html.map(lambda page: main_text(page, weights))

    return pages.withColumn(out_col, texts(F.coalesce(html_col, F.lit(""))))
