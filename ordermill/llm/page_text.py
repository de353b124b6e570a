"""Main text of web pages by wrappers inferred per host.

A page becomes a stream of block tags and text slots. Neighbouring repeats in a
stream are folded into repeated groups, so pages of one template give few
different streams. The streams of a host are aligned one after another; what is
missing on one side becomes optional. The outcome is a union-free regular
expression over tokens, the host's wrapper. It shows where the pages of the host
keep their article, one place for each of their templates, and matching a page
against it yields the article's slots.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from difflib import SequenceMatcher
from functools import lru_cache
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.llm.spread import broadcast_if_small
from ordermill.sources.shared import saved

TAG = re.compile(
    r"""<!--.*?(?:-->|\Z) | <(?P<raw>script|style|noscript|template|svg|iframe)\b.*?(?:</(?P=raw)\s*>|\Z)
    | <(?P<end>/?)(?P<name>[a-z][^\s/>]*)(?P<rest>(?:"[^"]*"|'[^']*'|[^>"'])*+|[^>]*)> | <[!?/][^>]*>
    | <(?:[a-z/!][^<>]*)\Z""", re.S | re.I | re.X)
NAMES = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q rp rt "
             "ruby s samp small span strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track".split())
ENDLESS = set("p li dt dd tr td th thead tbody tfoot option".split())  # closed by what follows
BESIDE = set("nav header footer aside form button select textarea menu dialog head title".split())
BESIDE_NAMES = set("ad ads adbox advert advertisement banner breadcrumb breadcrumbs comment comments cookie "
                   "cookies consent footer form header masthead menu nav navbar navigation newsletter notice "
                   "popup promo related replies reply share sharing sidebar social sponsor sponsored "
                   "subscribe toolbar widget".split())
#: Words that say where or how an element stands, not what it is: "site-header", "comment-list".
LAYOUT = set("area bar block body bottom box button buttons column container content desktop global inner item "
             "items left link links list main mobile page panel post posts primary right row secondary section "
             "site slot text top wrap wrapper".split())
MAIN_NAMES = set("article content entry main post story".split())
SLOT, UNIT = "#", 8  # UNIT: tokens in a repeated group at most, groups in it counting as one
LONGEST = 400        # items of a host's wrapper at most
SPREAD = 64          # tasks that align the streams of one host at first


def names(element: str, attributes: str) -> list[str]:
    """The element's classes, roles and id, each as its words joined by hyphens.

    The id of a heading is an anchor made from its text, so it doesn't count.
    """
    found = set()
    for kind, *values in NAMES.findall(attributes):
        if kind.lower() != "id" or not re.fullmatch("h[1-6]", element):
            found |= {"-".join(re.findall("[a-z]+", name)) for name in "".join(values).lower().split()}
    return sorted(found - {""})


def stream(html: str | None) -> list[tuple[str, str]]:
    """(token, text) of the page: opening tags with their names, closing tags, text slots."""
    html, tokens, parts, at = html or "", [], [], 0

    def flush():
        text = " ".join(unescape("".join(parts)).split())
        parts.clear()
        if text:
            tokens.append((SLOT, text))

    for tag in TAG.finditer(html):
        parts.append(html[at:tag.start()])
        at = tag.end()
        name = (tag["name"] or "").lower()
        if name in ("br", "hr", "img"):
            parts.append(" ")
        if not name or name in VOID or name in INLINE:
            continue
        flush()
        if tag["end"]:
            if name not in ENDLESS:
                tokens.append((f"/{name}", ""))
            continue
        tokens.append((".".join([name, *names(name, tag["rest"])]), ""))
    parts.append(html[at:])
    flush()
    return tokens


def folded(items: list) -> list:
    """The items with each run of equal neighbours, or groups of them, as ["+", group]."""
    for size in range(1, UNIT + 1):
        out, at = [], 0
        while at < len(items):
            unit, many = items[at:at + size], 1
            while len(unit) == size and items[at + many * size:at + (many + 1) * size] == unit:
                many += 1
            open_ended = size == 2 and unit[1:] == [SLOT] and isinstance(unit[0], str) and \
                unit[0].split(".")[0] in ENDLESS
            if many > 1 or open_ended:
                out.append(unit[0] if size == 1 and isinstance(unit[0], list) else ["+", unit])
                at += many * size
            else:
                out.append(items[at])
                at += 1
        items = out
    return items


def aligned(wrapper: list, other: list) -> list:
    """The wrapper that fits both; wrappers are lists of [item, optional]."""
    names = [[json.dumps(item) for item, _ in side] for side in (wrapper, other)]
    out = []
    for kind, a, b, c, d in SequenceMatcher(None, *names, autojunk=False).get_opcodes():
        if kind == "equal":
            out += [[x[0], x[1] or y[1]] for x, y in zip(wrapper[a:b], other[c:d], strict=True)]
        else:
            out += [[item, True] for item, _ in wrapper[a:b] + other[c:d]]
    return out


def article_places(wrapper: list) -> list[tuple[int, int]]:
    """Items of the wrapper that may begin an article, with their ranks, the most telling first.

    Pages of other templates keep theirs at other items, so all of them count.
    """
    found = []
    for i, (item, _) in enumerate(wrapper):
        ranks = [rank for rank in map(article_rank, opened(item)) if rank is not None]
        found += [(min(ranks), i)] if ranks else []
    return sorted(found)


def opened(item) -> Iterator[str]:
    """The tokens of an item, those of its repeated groups too."""
    if isinstance(item, str):
        yield item
    else:
        for part in item[1]:
            yield from opened(part)


def element_end(tokens: list[str], start: int) -> int:
    """The place after the element that opens at ``start``; the page's end if nothing closes it."""
    name, depth = tokens[start].split(".")[0], 0
    for at in range(start, len(tokens)):
        depth += (tokens[at].split(".")[0] == name) - (tokens[at] == f"/{name}")
        if depth == 0:
            return at + 1
    return len(tokens)


def made_of(name: str, telling: set[str]) -> bool:
    """Whether the whole name says one of ``telling``: beyond it, only words of layout."""
    words = set(name.split("-"))
    return not words.isdisjoint(telling) and words <= telling | LAYOUT


@lru_cache(1 << 16)
def beside(token: str) -> bool:
    """Whether the element that opens here is no part of an article."""
    name, *names = token.split(".")
    if name in BESIDE:
        return True
    return name not in ("body", "main") and MAIN_NAMES.isdisjoint(names) and any(
        made_of(n, BESIDE_NAMES) for n in names)


@lru_cache(1 << 16)
def article_rank(token: str) -> int | None:
    """How telling the element that opens here is as an article's, 0 being the most; None if it is none."""
    name, *names = token.split(".")
    if beside(token):
        return None
    if name in ("article", "main", "body"):
        return {"article": 0, "main": 1, "body": 3}[name]
    return 2 if any(made_of(n, MAIN_NAMES) for n in names) else None


@lru_cache(4096)
def laid_out(wrapper: str) -> tuple[list, list[tuple[int, int]]]:
    """The wrapper's items and the places of articles among them."""
    items = json.loads(wrapper)
    return items, article_places(items)


def passed(item, tokens: list[str], places: set[int], step: int = 1) -> set[int]:
    """Where matches of ``item`` end that begin at any of ``places``; backwards if ``step`` is -1."""
    if isinstance(item, str):
        ahead = min(step, 0)
        return {at + step for at in places if 0 <= at + ahead < len(tokens) and tokens[at + ahead] == item}
    found: set[int] = set()
    while places:
        for part in item[1][::step]:
            places = passed(part, tokens, places, step)
        places = places - found
        found |= places
    return found


def article_spans(tokens: list[str], wrapper: str) -> list[tuple[int, int]]:
    """First token of each article and the one after its last; none if the wrapper doesn't fit.

    Articles begin at the most telling of the wrapper's places that the page has, and end
    where the page closes them. Without any, the whole page is one.
    Each item takes as many tokens as it can. Only if that leads nowhere are the
    places worked out, from the end, from which the rest still fits. Both take
    time in proportion to items times tokens, however ambiguous the wrapper is.
    """
    items, places = laid_out(wrapper)

    def walk(fitting: list[set[int]] | None) -> list[int] | None:
        bounds = [0]
        for i, (item, optional) in enumerate(items):
            at = bounds[-1]
            after = passed(item, tokens, {at})
            after = after & fitting[i + 1] if fitting else after
            if not after and not optional:
                return None
            bounds.append(max(after, default=at))
        return bounds if bounds[-1] == len(tokens) else None

    bounds = walk(None)
    if bounds is None:
        fitting = [{len(tokens)}]
        for item, optional in reversed(items):
            before = passed(item, tokens, fitting[-1], -1)
            fitting.append(before | fitting[-1] if optional else before)
        fitting.reverse()
        bounds = walk(fitting) if 0 in fitting[0] else None
    if bounds is None:
        return []
    best, spans = None, []
    for rank, i in places:
        start, end = bounds[i:i + 2]
        if start < end and best in (None, rank) and (not spans or start >= spans[-1][1]):
            best = rank
            spans.append((start, element_end(tokens, start) if isinstance(items[i][0], str) else end))
    return spans or [(0, len(tokens))]


def left_out(tokens: list[tuple[str, str]], start: int, end: int) -> Iterator[tuple[int, int]]:
    """The parts from ``start`` to ``end`` that belong to no article: menus, forms and the like.

    An article keeps its own header, which holds its title. A form that holds most of the
    text is the page's frame.
    """
    names, at = [t for t, _ in tokens], start
    size = lambda a, b: sum(len(text) for _, text in tokens[a:b])
    while at < end:
        name = names[at].split(".")[0]
        titled = name == "header" and names[start].split(".")[0] == "article"
        if names[at] != SLOT and beside(names[at]) and not titled:
            after = at + 1 if name in ENDLESS else min(element_end(names, at), end)
            if name in ENDLESS:  # what follows closes it; its text comes first
                after += after < end and names[after] == SLOT
            if name != "form" or 2 * size(at, after) <= size(start, end):
                yield at, after
                at = after
                continue
        at += 1


def wrapper_of(tokens: list[tuple[str, str]]) -> str:
    return json.dumps([[item, False] for item in folded([t for t, _ in tokens])])


def article(html: str | None, wrapper: str | None) -> str:
    """The text of the page's article; a page that its host's wrapper doesn't fit is its own wrapper."""
    tokens = stream(html)
    names = [t for t, _ in tokens]
    spans = (wrapper and article_spans(names, wrapper)) or article_spans(names, wrapper_of(tokens))
    if len(spans) > 1:  # one in a sidebar or the like is a teaser, unless all of them are
        hidden = [part for part in left_out(tokens, 0, len(tokens))]
        spans = [s for s in spans if not any(a <= s[0] < b for a, b in hidden)] or spans
    blocks = []
    for start, end in spans:
        kept, parts = start, [*left_out(tokens, start, end), (end, end)]
        for out, after in parts:
            blocks += [text for token, text in tokens[kept:out] if token == SLOT]
            kept = after
    return "\n".join(blocks)


def page_texts(pages: DataFrame, key: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """One row per page: ``key``, ``url`` and ``text``, the blocks of its article joined by newlines.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and
    reader comments are left out. Pages with a null url count as one host; null
    and empty pages have an empty text.
    """
    host = F.coalesce(F.lower(F.regexp_extract(F.col(url), r"^(?:[A-Za-z][\w+.-]*:)?//([^/?#]*)", 1)), F.lit(""))
    rows = pages.select(F.col(key).alias("_key"), F.col(url).alias("url"), F.col(html).alias("html"), host.alias("host"))

    @F.pandas_udf("string")
    def shape(htmls: pd.Series) -> pd.Series:
        return htmls.map(lambda h: wrapper_of(stream(h)))

    def merged(group: pd.DataFrame) -> pd.DataFrame:
        wrappers = sorted(set(group["wrapper"]), key=lambda w: (len(w), w))
        total = json.loads(wrappers[0])
        for other in wrappers[1:]:
            longer = aligned(total, json.loads(other))
            # Pages of a shape that isn't taken in are their own wrappers.
            total = longer if len(longer) <= LONGEST else total
        return pd.DataFrame({"host": group["host"].iloc[:1], "wrapper": [json.dumps(total)]})

    shapes = rows.select("host", shape("html").alias("wrapper")).distinct()
    partly = (shapes.groupBy("host", F.pmod(F.xxhash64("wrapper"), F.lit(SPREAD)))
              .applyInPandas(merged, "host string, wrapper string"))
    wrappers = saved(partly.groupBy("host").applyInPandas(merged, "host string, wrapper string"))

    @F.pandas_udf("string")
    def text(htmls: pd.Series, wrappers: pd.Series) -> pd.Series:
        return pd.Series([article(*pair) for pair in zip(htmls, wrappers, strict=True)], dtype=object)

    return rows.join(broadcast_if_small(wrappers, "length(host) + length(wrapper)"), "host", "left").select(
        F.col("_key").alias(key), "url", text("html", "wrapper").alias("text"))


def page_articles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extract the article of every row of ``pages``, with its number of characters."""
    return page_texts(spark.read.parquet(f"{source_dir}/pages.parquet")).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
