"""Main text of web pages by wrappers: one regular expression without unions per host.

A page is read as a stream of text blocks, each with the path of elements
around it. The streams of a host are aligned one after another. Where they
agree, the wrapper has an item; blocks that only some pages have become
optional, blocks in a row become a repeated group, and texts that differ become
slots. The slots show where a host puts its articles; that part of each page,
without menus, notices and the like inside it, is the main text.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from difflib import SequenceMatcher
from html import unescape
from zlib import crc32

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lessonbook.sources.sinks import publish

#: Elements whose content is no markup: a ``<`` in them starts no tag, and only their own end tag ends them.
RAW = {name: re.compile(rf"</{name}(?=[\s/>])[^>]*>", re.IGNORECASE) for name in ("script", "style", "textarea", "title")}
TAG = re.compile(r"</?([A-Za-z][^\s/>]*)")
#: The rest of a tag, in which a quoted ``>`` does not end it.
REST = re.compile(r"""(?:[^>"']++|"[^"]*+"|'[^']*+')*+>""")
ATTRIBUTE = re.compile(r"""(class|id|role|hidden|aria-hidden)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""", re.I)
#: Elements whose content is not text for readers.
UNREAD = {"script", "style", "noscript", "template", "textarea", "select", "option", "button", "iframe", "svg", "object",
          "title"}
#: Elements that part a page, elements that only end a block of text, and those of them without an end tag.
PARTS = {"html", "body", "article", "main", "section", "div", "nav", "aside", "header", "footer", "form", "ul", "ol",
         "dl", "table", "figure", "blockquote", "dialog", "menu", "details", "fieldset"}
BLOCKS = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "dt", "dd", "tr", "td", "th", "caption", "figcaption", "pre",
          "hr", "summary", "address", "legend", "head"}
#: Elements that lay out a page; all others, lists and tables too, belong to the text beside them.
LAYOUT = {"html", "body", "div"}
#: Elements that hold a whole page or article, whose names only tell what else is there.
WHOLE = {"html", "body", "main", "article"}
#: Elements and names (of a class, id or role) that never hold main text.
ASIDE = {"nav", "aside", "footer", "form", "dialog", "menu"}
NAMES = {"ad", "ads", "advert", "adverts", "advertisement", "advertising", "banner", "sponsor", "sponsored", "promo",
         "nav", "navbar", "navigation", "menu", "breadcrumb", "breadcrumbs", "pagination", "sidebar", "complementary",
         "footer", "contentinfo", "masthead", "cookie", "cookies", "consent", "gdpr", "notice", "alert", "popup", "modal",
         "newsletter", "subscribe", "signup", "login", "search", "form", "share", "sharing", "social", "related",
         "recommended", "comment", "comments", "disqus", "replies", "respond", "widget", "toolbar", "hidden"}


def _name(tag: str, attributes: str) -> str:
    """The element as it stands in a path: its tag, and ``~`` first when it holds no main text."""
    words = {tag} & ASIDE
    for name, *values in ATTRIBUTE.findall(attributes) if attributes else ():
        value = "".join(values).lower()
        words |= {"hidden"} if name.lower() in ("hidden", "aria-hidden") and value in ("", "true", "hidden") else set()
        if tag not in WHOLE and name.lower() in ("class", "id", "role"):
            words |= NAMES & set(re.split(r"[^a-z0-9]+", value))
    return f"~{tag}" if words else tag


def read_tags(html: str) -> Iterator[tuple[str, str, str]]:
    """(text before it, tag in lower case, rest of the tag) for every tag in order; end tags start with ``/``.

    Comments and raw elements are passed over. Each part of the page is read
    once: after the last ``>`` all is text, and once a tag's quotes stay open, tags
    end at the next ``>``.
    """
    start, at, last, quotes, text = 0, html.find("<"), html.rfind(">"), True, []
    while 0 <= at:
        tag = TAG.match(html, at)
        if html.startswith("<!--", at):
            end = html.find("-->", at + 4)
            end = len(html) if end < 0 else end + 3
        elif at > last:
            break
        elif html.startswith(("<!", "<?"), at):
            end = html.find(">", at) + 1
        elif not tag:
            at = html.find("<", at + 1)
            continue
        else:
            rest = REST.match(html, tag.end()) if quotes else None
            quotes = rest is not None
            end = rest.end() if rest else html.find(">", at) + 1
        text.append(html[start:at])
        start = end
        if tag and not html.startswith("<!", at):
            name, attributes = tag[1].lower(), html[tag.end():end - 1]
            if html[at + 1] == "/":
                name = f"/{name}"
            elif name in RAW and not attributes.endswith("/"):
                close = RAW[name].search(html, end)
                start, name = close.end() if close else len(html), ""
            if name:
                yield "".join(text), name, attributes
                text = []
        at = html.find("<", start)
    yield "".join([*text, html[start:]]), "", ""


def read_blocks(html: str | None) -> list[tuple[str, str]]:
    """(path, text) of every text block in page order; a header outside an article counts as aside."""
    blocks: list[tuple[str, str]] = []
    inside: list[str] = []
    text: list[str] = []
    unread = ""

    def end() -> None:
        if words := " ".join("".join(text).split()):
            blocks.append(("/".join(inside), words))
        text.clear()

    for before, name, attributes in read_tags(html or ""):
        if not unread:
            text.append(unescape(before))
        closing, tag = name.startswith("/"), name.lstrip("/")
        if unread:
            unread = "" if closing and tag == unread else unread
        elif tag in UNREAD:
            unread = "" if closing or attributes.endswith("/") else tag
        elif tag in PARTS:
            end()
            if not closing:
                name = _name(tag, attributes)
                inside.append("~header" if tag == "header" and not {"article", "main"} & set(inside) else name)
            elif tag in (names := [x.lstrip("~") for x in inside]):
                del inside[len(names) - 1 - names[::-1].index(tag):]
        elif tag in BLOCKS:
            end()
        elif tag == "br":
            text.append(" ")
    end()
    return blocks


def fold(items: list[list]) -> list[list]:
    """Join runs of up to four items that repeat at once into one repeated group."""
    done: list[list] = []
    for item in items:
        done.append(item)
        for size in range(1, 5):
            one, two = done[-2 * size:-size], done[-size:]
            if len(one) == size and [x[0] for x in one] == [x[0] for x in two]:
                done[-2 * size:] = [[a[0], None, a[2] and b[2], True, a[4] + b[4]] for a, b in zip(one, two)]
                break
    return done


def wrapper_of(blocks: list[tuple[str, str]]) -> list[list]:
    """A page as a wrapper: items of path, fixed text (a checksum, or null for a slot), optional, repeated, characters."""
    return fold([[path, crc32(text.encode()), False, False, len(text)] for path, text in blocks])


def align(one: list[list], other: list[list]) -> list[list]:
    """The wrapper that matches all that either matches."""
    joined = []
    for what, a, b, c, d in SequenceMatcher(None, [x[0] for x in one], [x[0] for x in other], False).get_opcodes():
        if what == "equal":
            joined += [[x[0], x[1] if x[1] == y[1] else None, x[2] or y[2], x[3] or y[3], x[4] + y[4]]
                       for x, y in zip(one[a:b], other[c:d])]
        else:
            joined += [[x[0], x[1], True, x[3], x[4]] for x in (*one[a:b], *other[c:d])]
    return fold(joined)


def text_regions(wrapper: list[list]) -> list[str]:
    """Paths that hold the main text: articles with slots, else the part of the layout with most of the slots' text.

    A part with text of its own is not narrowed further, as what it holds belongs together.
    """
    items = [x for x in wrapper if "~" not in x[0]]
    items = [x for x in items if x[1] is None] or items
    regions = set()
    for path, *_ in items:
        parts = path.split("/")
        if marks := [k for k, part in enumerate(parts) if part in ("article", "main")]:
            regions.add("/".join(parts[:marks[-1] + 1]))
    if regions or not items:
        return sorted(regions)
    total, region = sum(x[4] for x in items), ""
    while all(path != region for path, *_ in items):
        weights: dict[str, int] = {}
        for path, _, _, _, size in items:
            if not region or path.startswith(region + "/"):
                below = "/".join(path.split("/")[:region.count("/") + 2 if region else 1])
                weights[below] = weights.get(below, 0) + size
        best = max(weights, key=weights.get)
        if 2 * weights[best] <= total or best.split("/")[-1] not in LAYOUT:
            break
        region = best
    return [region]


def main_text(html: str | None, regions: list[str] | None) -> str:
    """Blocks in the host's regions, or in the page's own where it has none of those, a line each."""
    blocks = read_blocks(html)

    def within(places: list[str]) -> list[str]:
        return [text for path, text in blocks if "~" not in path
                and any(not place or path == place or path.startswith(place + "/") for place in places)]

    return "\n".join(within(list(regions or ())) or within(text_regions(wrapper_of(blocks))))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``pages`` with ``text``, the main text of each page's whole html; empty if there is none.

    Every task first makes one wrapper per host from its own pages; these are
    aligned in two steps, so the largest host is never in one task. Pages
    without a valid url share one wrapper. Null html gives an empty text, and
    repeated rows stay.
    """
    spark = pages.sparkSession
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[A-Za-z][\w+.-]*://([^/?#]*)", 1))

    def learn(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known: dict[str, list[list]] = {}
        for frame in frames:
            for name, html in zip(frame["host"], frame["html"]):
                page = wrapper_of(read_blocks(html))
                known[name] = align(known[name], page) if name in known else page
        if known:
            yield pd.DataFrame({"host": list(known), "wrapper": [json.dumps(w) for w in known.values()]})

    def join(rows: pd.DataFrame) -> pd.DataFrame:
        wrappers = sorted(rows["wrapper"])
        joined = json.loads(wrappers[0])
        for wrapper in wrappers[1:]:
            joined = align(joined, json.loads(wrapper))
        return pd.DataFrame({"host": [rows["host"].iloc[0]], "wrapper": [json.dumps(joined)]})

    kept = "host string, wrapper string"
    learnt = pages.select(host.alias("host"), "html").mapInPandas(learn, kept)
    spread = F.pmod(F.xxhash64("wrapper"), F.lit(32)).alias("spread")
    joined = learnt.groupBy("host", spread).applyInPandas(join, kept).groupBy("host").applyInPandas(join, kept)
    regions = F.udf(lambda wrapper: text_regions(json.loads(wrapper)), "array<string>", useArrow=True)
    hosts = publish(spark, joined.select(F.col("host").alias("_host"), regions("wrapper").alias("_regions")),
                    "wrappers", "hosts")
    read = F.udf(main_text, "string", useArrow=True)
    return pages.withColumn("_host", host).join(hosts, "_host", "left").withColumn(
        "text", read("html", "_regions")).drop("_host", "_regions")
