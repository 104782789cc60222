"""Extract the main text of web pages by the container that the pages of a host agree on.

Each page's containers are scored by their text, less the text of links. The smallest one with nearly all of it, and with the
headline or introduction around it, votes with its score for its path: the tags and classes from the top, with digits taken out so that numbered classes of one template
agree. The path with most votes wins its host. A second pass over the pages extracts the text in the host's container, or in
the page's own best one where the page has no such path.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricecast.llm.chunks import column
from pricecast.llm.words import plain_texts
from pricecast.session import new_output_path, ship_package
from pricecast.sources.sinks import write_table

#: A comment, a declaration, an element without text of the page, a tag with its name and attributes, or a broken tag.
MARKUP = re.compile(
    r"<!--.*?(?:-->|$)|<[!?][^>]*>|<(script|style|title|noscript|template|textarea|svg|iframe|object|annotation|annotation-xml)\b[^>]*>.*?(?:</\1\s*>|$)"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']++|\"[^\"]*\"|'[^']*')*+)>|</?[a-zA-Z][^>]*(?:>|$)", re.S | re.I)
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+))""", re.I)
CLASS = re.compile(r"""\bclass\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+))""", re.I)
#: Elements without content.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements that don't end a block of text.
INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q s samp small span strong sub sup time tt u var wbr img"
                   " math semantics mrow mi mn mo ms mtext mstyle msup msub msubsup mfrac msqrt mroot munder mover munderover mspace".split())
#: Elements that hold text around an article, not the article.
AROUND = frozenset("nav footer aside form button select menu dialog".split())
#: Class names, ids and roles of such elements.
AROUND_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|nav\w*|menu\w*|breadcrumbs?|sidebar|footer|masthead|site-?header|cookies?|consent|notices?"
    r"|newsletter|subscri\w*|share|sharing|social|related|recommend\w*|comments?|replies|disqus|popup|modal|widget|search|login)(?:$|[\s_-])", re.I)
#: Names that say what stands beside or isn't there, as themes put them on the element around a whole page.
LAYOUT_NAMES = re.compile(r"(?<!\S)(?:has|no|with|without)[_-]\S+", re.I)
#: Names of elements that hold no article, however long their text is.
NEVER_ARTICLE = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|nav\w*|menu\w*|footer|cookies?|consent|comments?|replies|disqus|popup|modal)(?:$|[\s_-])", re.I)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: An element with so many times the text of the page around it holds the article, whatever its name.
MOST_TEXT = 5
#: Elements that can hold an article.
CONTAINERS = frozenset("article main section div td body".split())
#: A container gives way to one inside it that holds at least this share of its text.
NEARLY_ALL = 0.8
#: An open element that ends when one of these starts.
ENDED_BY = {"p": frozenset("p div ul ol table section article h1 h2 h3 h4 h5 h6 pre blockquote footer header nav aside form main dl hr".split()),
            "li": frozenset(["li"]), "td": frozenset(["td", "th", "tr"]), "th": frozenset(["td", "th", "tr"]), "tr": frozenset(["tr"]),
            "dt": frozenset(["dt", "dd"]), "dd": frozenset(["dt", "dd"]), "option": frozenset(["option"])}


class Aside:
    """An element left out of the text, the one around it, and the size of its own text without links.

    ``sure`` is whether it can't hold the article. ``at`` is where its tag starts.
    """

    __slots__ = ("at", "outer", "size", "sure")

    def __init__(self, at: int, outer: Aside | None, sure: bool):
        self.at, self.outer, self.size, self.sure = at, outer, 0, sure or bool(outer and outer.sure)


class Element:
    """An open or closed element. ``holder`` is what its text counts for: the article around it, else the main part, else the next container.

    ``score`` is the text that counts for it, ``total`` also has that of the containers inside. ``headed`` is whether a headline is among it.
    ``around`` is the innermost ``Aside`` that it is part of, if any.
    """

    __slots__ = ("above", "around", "end", "headed", "holder", "linked", "path", "score", "start", "tag", "total")

    def __init__(self, tag: str, path: str, around: Aside | None, linked: bool, start: int, parent: Element | None):
        self.tag, self.path, self.around, self.linked, self.start = tag, path, around, linked, start
        self.score, self.total, self.end, self.headed = 0, 0, -1, False
        above = parent.holder if parent else self
        self.above = above if parent else None
        inside = above.tag == "article" or (above.tag == "main" and tag != "article")
        self.holder = above if inside or tag not in CONTAINERS else self


def step_of(tag: str, attributes: str) -> str:
    """The tag with its first class, digits taken out."""
    found = CLASS.search(attributes) if attributes else None
    names = (found[1] or found[2] or found[3] or "").split() if found else []
    return f"{tag}.{re.sub(r'[0-9]+', '', names[0])}" if names else tag


def parsed(page: str, kept: frozenset[int] = frozenset()) -> tuple[list[str], list[Element]]:
    """The page's text as pieces, with None where a block ends, and its containers with the pieces that each spans.

    Pieces outside of any article, such as menus, are left out. If that leaves next to nothing of a page, as where one form or an
    element named for its sidebar is around everything, the page is read again with the element that holds its text. ``kept`` has
    where the tags of such elements start.
    """
    asides: list[Aside] = []
    pieces: list[str | None] = []
    top = Element("", "", None, False, 0, None)
    open_, found, at = [top], [top], 0

    def close(n: int) -> None:
        while len(open_) > n:
            open_.pop().end = len(pieces)

    def add(text: str) -> None:
        inner = open_[-1]
        if inner.around:
            inner.around.size += 0 if inner.linked else len(text.strip())
        elif text:
            pieces.append(text)
            if size := len(text.strip()):
                inner.holder.score += -size if inner.linked else size

    for mark in MARKUP.finditer(page):
        if mark.start() > at:
            add(page[at:mark.start()])
        at = mark.end()
        if mark[3] is None:
            continue
        tag = mark[3].lower()
        if tag not in INLINE:
            pieces.append(None)
        if tag in VOID:
            continue
        if mark[2]:
            for k in range(len(open_) - 1, 0, -1):
                if open_[k].tag == tag:
                    close(k)
                    break
                if open_[k].tag in CONTAINERS and tag not in CONTAINERS and tag not in AROUND:
                    break
            continue
        if tag not in INLINE:
            for k in range(len(open_) - 1, 0, -1):
                if tag in ENDED_BY.get(open_[k].tag, ()):
                    close(k)
                    break
                if open_[k].tag not in INLINE:
                    break
        parent, attributes = open_[-1], mark[4]
        names = " ".join(a or b or c for a, b, c in NAMED.findall(attributes)) if "=" in attributes else ""
        headed = tag == "header" and not any(e.tag == "article" for e in open_)
        names = LAYOUT_NAMES.sub("", names) if tag not in HEADINGS and tag not in ("html", "body", "article", "main") else ""
        named = bool(names and AROUND_NAMES.search(names))
        sure = headed or (tag in AROUND and tag != "form") or (named and bool(NEVER_ARTICLE.search(names)))
        around = parent.around
        if sure or ((named or tag == "form") and mark.start() not in kept):
            around = Aside(mark.start(), parent.around, sure)
            asides.append(around)
        path = f"{parent.path}/{step_of(tag, attributes)}" if tag in CONTAINERS else parent.path
        element = Element(tag, path, around, parent.linked or tag == "a", len(pieces), parent)
        open_.append(element)
        if tag == "h1" and not around:
            element.holder.headed = True
        if tag in CONTAINERS and not around:
            found.append(element)
    if at < len(page):
        add(page[at:])
    close(0)
    if asides and not kept:
        most = max(asides, key=lambda a: 0 if a.sure else a.size)
        left = sum(max(e.score, 0) for e in found)
        if not most.sure and most.size > MOST_TEXT * left and not any(e.score > 0 and e.tag in ("article", "main") for e in found):
            around, starts = most, []
            while around:
                starts.append(around.at)
                around = around.outer
            return parsed(page, frozenset(starts))
    for element in reversed(found):
        element.total += element.score
        if element.above and element.holder is element:
            element.above.total += max(element.total, 0)
            element.above.headed |= element.headed
    return pieces, found


def best_container(found: list[Element], path: str | None = None) -> Element:
    """The container with the most text among those with this path, if there are any, else the one that holds the page's article.

    That is an article or main part with more text than any other container has itself. On other pages it is the smallest container with nearly
    all text, or the one around it if that adds text of its own or the headline.
    """
    if same := [e for e in found if e.path == path and e.total > 0]:
        return max(same, key=lambda e: e.total)
    best = max(found, key=lambda e: e.score)
    if best.tag in ("article", "main"):
        return best
    best = found[0]
    for element in found:  # in page order, so a container comes before those inside it
        if element.above is best and element.holder is element and element.total >= NEARLY_ALL * best.total > 0:
            best = element
    while best.above and best.above.tag not in ("", "body") and (best.above.score > 0 or best.above.headed > best.headed):
        best = best.above
    return best


def text_between(pieces: list[str | None], start: int, end: int) -> str:
    """Blocks joined by one space, with character references decoded and each run of white space made one space."""
    return " ".join(html.unescape("".join([" " if p is None else p for p in pieces[start:end]])).split())


def host_paths(pages: DataFrame) -> DataFrame:
    """For each host of (host, html) rows the path with the most votes; of equal ones, the last in order."""

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            votes: dict[tuple[str, str], int] = {}
            for host, page in zip(batch["host"].to_pylist(), plain_texts(batch["html"]).to_pylist()):
                best = best_container(parsed(page)[1])
                if best.total > 0:
                    votes[host, best.path] = votes.get((host, best.path), 0) + best.total
            yield pa.RecordBatch.from_pydict({
                "host": pa.array([h for h, _ in votes], pa.string()), "path": pa.array([p for _, p in votes], pa.string()),
                "votes": pa.array(list(votes.values()), pa.int64())})

    votes = pages.mapInArrow(vote, "host string, path string, votes long").groupBy("host", "path").agg(F.sum("votes").alias("votes"))
    return votes.groupBy("host").agg(F.max_by("path", F.struct("votes", "path")).alias("path"))


def extract_pages(pages: DataFrame, key: str = "page_id", url: str = "url", page: str = "html") -> DataFrame:
    """(key, url, text) of each page: its main text, without menus, headers, footers, adverts, forms, scripts and comments.

    Blocks are joined by one space in page order; character references are decoded; each run of white space is one space.
    Null and empty pages, and pages without text, have an empty text. Pages whose address is null or has no host vote as one
    host. Repeated rows each give a row. An empty table gives an empty table. No other column is read.
    """
    spark = pages.sparkSession
    ship_package(spark)
    host = F.coalesce(F.regexp_extract(F.lower(column(url)), r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#]*)", 1), F.lit(""))
    rows = pages.select(column(key).alias("key"), column(url).alias("url"), host.alias("host"), column(page).alias("html"))
    paths = write_table(host_paths(rows.select("host", "html")), new_output_path(spark, "host-paths"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for source, path in zip(plain_texts(batch["html"]).to_pylist(), batch["path"].to_pylist()):
                pieces, found = parsed(source)
                best = best_container(found, path)
                texts.append(text_between(pieces, best.start, best.end))
            yield pa.RecordBatch.from_arrays([batch["key"], batch["url"], pa.array(texts, pa.string())], names=["key", "url", "text"])

    joined = rows.join(paths, "host", "left").select("key", "url", "html", "path")
    kind = joined.schema["key"].dataType.simpleString()
    return joined.mapInArrow(extract, f"key {kind}, url string, text string").withColumnsRenamed({"key": key, "url": url})
