"""Main text of web pages by wrappers inferred for each template of a host.

A page is a stream of tags and texts. Repeats in it fold into repeated groups, and the streams of a
template are aligned one after another: tags that some pages lack become optional groups, and texts that
differ become slots. The result is a regular expression without unions, the wrapper. Its text
slots tell which places of these pages hold the article.
"""

from __future__ import annotations

import html
import json
import re
from collections import Counter
from collections.abc import Iterator
from difflib import SequenceMatcher

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.storage import cut_lineage

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|select|svg|iframe|title)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>", re.S | re.I)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
# Elements that hold other blocks and so tell where a text stands.
CONTAINERS = {"body", "main", "article", "section", "div", "nav", "header", "footer", "aside", "form", "ul", "ol", "dl",
              "table", "figure", "blockquote", "dialog"}
# Elements within a line of text; all others begin a new block.
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "del", "dfn", "em", "font", "i", "img", "ins", "kbd",
          "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
# Elements and words of class names that mark what is not the article.
ASIDE = {"nav", "footer", "aside", "form", "dialog", "button"}
ASIDE_WORDS = {"ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "complementary",
               "contentinfo", "cookie", "cookies", "disqus", "footer", "menu", "nav", "navbar", "navigation", "newsletter",
               "notice", "popup", "promo", "related", "replies", "respond", "share", "sidebar", "social", "sponsored", "subscribe", "widget"}
LONGEST_UNIT = 8


def page_blocks(page: str | None) -> Iterator[tuple[str, str]]:
    """The place and the text of each block that has text. A place names the open containers with their classes."""
    places, pieces, end, page = [], [], 0, page or ""

    def block() -> Iterator[tuple[str, str]]:
        text = " ".join(html.unescape("".join(pieces)).split())
        pieces.clear()
        if text:
            yield "/".join(places), text

    for tag in MARKUP.finditer(page):
        pieces.append(page[end:tag.start()])
        end = tag.end()
        name = (tag[3] or "").lower()
        if name == "br":
            pieces.append(" ")
        if not name or name in INLINE:
            continue
        yield from block()
        if name in CONTAINERS and not tag[2]:
            words = " ".join("".join(n) for n in NAMES.findall(tag[4])).lower()
            places.append(".".join([name, *re.findall(r"[a-z]+", words)]))
        elif name in CONTAINERS:
            open_ones = [p.split(".")[0] for p in places]
            if name in open_ones:
                del places[len(places) - 1 - open_ones[::-1].index(name):]
    pieces.append(page[end:])
    yield from block()


def fold_repeats(items: list) -> list:
    """Stretches that occur twice or more in a row become one repeated group."""
    for unit in range(1, LONGEST_UNIT + 1):
        folded, at = [], 0
        while at < len(items):
            group, following = items[at:at + unit], at + unit
            while items[following:following + unit] == group and len(group) == unit:
                following += unit
            if following > at + unit:
                folded.append(group[0] if unit == 1 and group[0][0] == "+" else ["+", group])
                at = following
            else:
                folded.append(items[at])
                at += 1
        items = folded
    return items


def page_pattern(page: str | None) -> list:
    """The page as a wrapper of its own: texts as ``["#", place, text]`` and repeated groups as ``["+", items]``."""
    return blocks_pattern(list(page_blocks(page)))


def blocks_pattern(blocks: list[tuple[str, str]]) -> list:
    """``page_pattern`` of a page that is cut into blocks already."""
    places = [place for place, _ in blocks]
    several = {p for p, q in zip(places, places[1:]) if p == q}
    return fold_repeats([["#", place, None if place in several else text] for place, text in blocks])


def _shape(item: list) -> str:
    return item[1] if item[0] == "#" else json.dumps(_shapes(item))


def _shapes(item: list) -> list:
    return [item[0], item[1] if item[0] == "#" else [_shapes(i) for i in item[1]]]


def align(wrapper: list, other: list) -> list:
    """The wrapper widened to match what the other one matches: differing texts become slots, missing parts optional."""
    plain, others = ([i[1][0] if i[0] == "?" and len(i[1]) == 1 else i for i in w] for w in (wrapper, other))
    merged = []
    for kind, a, b, c, d in SequenceMatcher(None, [*map(_shape, plain)], [*map(_shape, others)], autojunk=False).get_opcodes():
        if kind == "equal":
            for i, j in zip(range(a, b), range(c, d)):
                one = plain[i]
                if one[0] == "#" and one[2] != others[j][2]:
                    one = ["#", one[1], None]
                merged.append(["?", [one]] if "?" in (wrapper[i][0], other[j][0]) else one)
        else:
            merged += [i if i[0] == "?" else ["?", [i]] for i in wrapper[a:b] + other[c:d]]
    return merged


def slots(wrapper: list) -> Iterator[tuple[str, bool]]:
    """The place of each text, and whether the text varies."""
    for item in wrapper:
        if item[0] == "#":
            yield item[1], item[2] is None
        else:
            yield from slots(item[1])


def _is_aside(place: str, holders: set[str]) -> bool:
    """Whether a container of the place is marked as an aside. Class words of the body and of ``holders`` do not count."""
    steps = place.split("/")
    for depth, step in enumerate(steps, 1):
        name, *words = step.split(".")
        if name in ASIDE or (name != "body" and not ASIDE_WORDS.isdisjoint(words) and "/".join(steps[:depth]) not in holders):
            return True
    return False


def _in_header(place: str) -> bool:
    return re.search(r"(^|/)header\b", place) is not None


def page_template(blocks: list[tuple[str, str]], known_host: bool) -> str:
    """Pages of a host with the same template are aligned with each other.

    Pages with an ``article`` or ``main`` element that holds text are told from those without. Pages of unknown hosts
    have the same template only if their outer containers are the same.
    """
    places = {place for place, _ in blocks}
    kind = next((e for e in ("article", "main") if any(re.search(rf"(^|/){e}\b", p) and not _is_aside(p, set()) for p in places)), "")
    return kind if known_host else " ".join([kind, *sorted({"/".join(p.split("/")[:2]) for p in places})])


def article_places(wrapper: list, pages: int) -> set[str]:
    """The places that hold the article.

    These are the texts inside ``article`` or ``main`` elements if there are any. Otherwise they are all outside page headers
    that vary from page to page; with a single page nothing is known to vary, and all of them count. If all texts are in
    marked containers, those around most of the page are its layout, such as a ``div`` of class ``with-sidebar``.
    """
    every = list(slots(wrapper))
    found = [(place, varies) for place, varies in every if not _is_aside(place, set())]
    if all(_in_header(place) for place, _ in found):
        held = Counter("/".join(p.split("/")[:depth]) for p, _ in every for depth in range(1, p.count("/") + 2))
        holders = {container for container, texts in held.items() if 2 * texts > len(every)}
        found = [(place, varies) for place, varies in every if not _is_aside(place, holders)]
    for element in ("article", "main"):
        if inside := {p for p, _ in found if re.search(rf"(^|/){element}\b", p)}:
            return inside
    found = [(p, varies) for p, varies in found if not _in_header(p)]
    return {p for p, varies in found if varies or pages == 1} or {p for p, _ in found}


def _merge(rows: Iterator[tuple[str, int, str]]) -> tuple[list, int]:
    wrapper, pages = None, 0
    for pattern, count, _ in rows:
        wrapper = json.loads(pattern) if wrapper is None else align(wrapper, json.loads(pattern))
        pages += count
    return wrapper or [], pages


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """``host``, ``template`` and ``places``, a JSON list, from all pages; every task sends one wrapper for each template."""
    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        wrappers: dict[tuple[str, str], list] = {}
        counts: dict[tuple[str, str], int] = {}
        for batch in batches:
            for host, page in zip(batch["host"], batch["html"]):
                blocks = list(page_blocks(page))
                own, key = blocks_pattern(blocks), (host, page_template(blocks, bool(host)))
                known = wrappers.get(key)
                wrappers[key] = own if known is None else known if known == own else align(known, own)
                counts[key] = counts.get(key, 0) + 1
        if wrappers:
            yield pd.DataFrame({"host": [h for h, _ in wrappers], "template": [t for _, t in wrappers], "wrapper": [json.dumps(w) for w in wrappers.values()],
                                "pages": list(counts.values())})

    def whole(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("wrapper")
        wrapper, count = _merge(zip(group["wrapper"], group["pages"], group["host"]))
        return pd.DataFrame({"host": [key[0]], "template": [key[1]], "places": [json.dumps(sorted(article_places(wrapper, count)))]})

    return (pages.select("host", "html").mapInPandas(partial, "host string, template string, wrapper string, pages long")
            .groupBy("host", "template").applyInPandas(whole, "host string, template string, places string"))


def extract_articles(pages: DataFrame, broadcast_hosts: int = 10_000) -> DataFrame:
    """``page_id``, ``url`` and the main ``text`` of each page, its blocks in order joined by line ends.

    Character references are decoded and white space within a block is one space. Null and
    empty pages and pages without an article have an empty text. Pages without a URL form a host of their own.
    A page with no text in the places of its template is judged by itself.
    Repeated rows stay; other columns are ignored.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[a-zA-Z][\w+.-]*://([^/?#]*)", 1)), F.lit(""))
    pages = pages.select("page_id", "url", "html", host.alias("host"))
    wrappers = cut_lineage(infer_wrappers(pages))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            blocks = [list(page_blocks(page)) for page in batch["html"]]
            yield batch[["page_id", "url", "host"]].assign(
                template=[page_template(b, bool(host)) for b, host in zip(blocks, batch["host"])], blocks=[json.dumps(b) for b in blocks])

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known: dict[str, set[str]] = {}
        for batch in batches:
            texts = []
            for blocks, places in zip(map(json.loads, batch["blocks"]), batch["places"]):
                if places not in known:
                    known[places] = set(json.loads(places))
                wanted = known[places]
                if blocks and not any(place in wanted for place, _ in blocks):
                    wanted = article_places(blocks_pattern(blocks), 1)
                texts.append("\n".join(text for place, text in blocks if place in wanted))
            yield batch[["page_id", "url"]].assign(text=texts)

    few = wrappers.count() <= broadcast_hosts
    return (pages.mapInPandas(cut, "page_id long, url string, host string, template string, blocks string")
            .join(F.broadcast(wrappers) if few else wrappers, ["host", "template"]).select("page_id", "url", "blocks", "places")
            .mapInPandas(extract, "page_id long, url string, text string"))
