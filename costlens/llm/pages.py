"""Main text of web pages by consensus of the pages of a host.

The article of a page is the container around all its larger stretches of text
outside links and page furniture, headline included. Pages vote for the
generalised path (tags with their classes, digits removed) of that container;
votes are counted per host, and each page is extracted again from the path that
won on its host. A path is kept as a short digest, and a page is read in one
pass, so the time for a page grows with its length however deep its tags nest.
"""

from __future__ import annotations

import html
import re
import uuid
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from costlens.llm.storage import shared_folder

# Text of a container over that of the largest one from which on it is a part of the article.
LEAST_SHARE = 0.05
# Winning paths kept for a host, tried in order.
PATHS_PER_HOST = 8

# A quote that no white space or end of tag follows is not closed; its tag ends at the next one.
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|textarea|svg|iframe|title|select|option)\b[^>]*+(?:>|\Z).*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][\w:-]*)(?P<rest>(?:\"[^\"]*+\"(?=[\s/>])|'[^']*+'(?=[\s/>])|[^<>])*+)(?:>|(?=<))"
    r"|<[!?/][^>]*+(?:>|\Z)",
    re.S | re.I,
)
_ATTRIBUTE = re.compile(r"([^\s\"'<>/=]+)(?:\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+))?")
# Elements that are never part of an article.
_FURNITURE = frozenset("nav footer aside button menu dialog head".split())
# Elements that are furniture unless they hold the article or its headline.
_MAYBE_FURNITURE = frozenset("header form".split())
# The same, told by words in class, id or role.
_FURNITURE_NAME = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|nav\w*|menu|breadcrumbs?|sidebar|footer|header|masthead"
    r"|comments?|respond|disqus|cookies?|consent|notices?|alert|popup|modal|newsletter|subscribe|signup|share|sharing|social"
    r"|related|recommend\w*|widget|toolbar|login|search|navigation|complementary|contentinfo)(?:$|[\s_-])",
    re.I,
)
# Names that tell how a wrapper is laid out or what state it is in, not what it is.
_LAYOUT_NAME = re.compile(r"(?:has|have|no|not|with|without|is)[_-].*|.*[_-](?:open|opened|closed|enabled|disabled)", re.I)
# Furniture that can hold more text than the article.
_REMARKS_NAME = re.compile(r"(?:^|[\s_-])(?:comments?|respond|disqus|related|recommend\w*)(?:$|[\s_-])", re.I)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split())
_CLOSES_P = frozenset("p div article section ul ol dl table h1 h2 h3 h4 h5 h6 blockquote pre main hr form header footer nav aside".split())
_CONTAINERS = frozenset("body main article section div td blockquote".split())


@dataclass
class _Open:
    tag: str
    path: str
    skip: bool
    link: bool
    box: int  # number of the box that takes its text
    edge: int  # place of the innermost container on the stack, itself included
    p: int  # place of the paragraph open in that container, or 0


@dataclass
class _Box:
    """A container, or another element that may turn out to be furniture; those have no path."""

    path: str | None
    parent: int | None
    tag: str = ""
    doubt: str | None = None  # the names that make it look like furniture
    text: int = 0
    blocks: int = 0
    headline: bool = False
    inside: bool = False  # whether it is an article or main, or lies in one
    parts: list[str] = field(default_factory=list)


def _boxes(page: str) -> list[_Box]:
    """The boxes of a page in order, each with the text it directly holds; furniture is empty."""
    boxes: list[_Box] = [_Box("", None)]
    stack = [_Open("", "", False, False, 0, 0, 0)]
    places: dict[str, list[int]] = defaultdict(list)  # where each tag is on the stack
    at = 0

    def close(depth: int) -> None:
        while len(stack) > depth:
            places[stack.pop().tag].pop()

    def text(piece: str) -> None:
        top = stack[-1]
        if not piece or top.skip:
            return
        piece = html.unescape(piece)
        box = boxes[top.box]
        box.parts.append(piece)
        if not top.link and (n := len(piece.strip())):
            box.text += n
            box.headline = box.headline or any(o.tag == "h1" for o in stack[-3:])

    def line() -> None:
        """A block ends: what follows is set apart from what came before."""
        if not stack[-1].skip:
            boxes[stack[-1].box].parts.append("\n")

    for m in _TOKEN.finditer(page):
        text(page[at : m.start()])
        at = m.end()
        tag = (m["tag"] or "").lower()
        if not tag:
            continue
        if tag not in _INLINE:
            line()
        if m["end"]:
            depth = places[tag][-1] if places[tag] else 0
            if depth and (depth >= stack[-1].edge or tag not in _INLINE and tag not in ("p", "li")):
                close(depth)
            continue
        if tag in _CLOSES_P and stack[-1].p:
            close(stack[-1].p)
        if tag in _VOID or m["rest"].endswith("/") and tag not in _CONTAINERS:
            continue
        named = {k.lower(): v.strip("\"'") for k, v in reversed(_ATTRIBUTE.findall(m["rest"]))} if m["rest"] else {}
        above = stack[-1]
        skip = above.skip or tag in _FURNITURE or "hidden" in named or named.get("aria-hidden", "").lower() == "true"
        words = " ".join(w for k in ("class", "id", "role") for w in named.get(k, "").split() if not _LAYOUT_NAME.fullmatch(w))
        doubt = None
        if tag in _MAYBE_FURNITURE or tag not in ("html", "body", "article", "main") and _FURNITURE_NAME.search(words):
            doubt = words
        box, path = above.box, above.path
        if tag in _CONTAINERS:
            kind = ".".join([tag, *sorted(re.sub(r"\d+", "", named.get("class", "")).lower().split())])
            path = xxhash.xxh3_128_hexdigest(f"{above.path}/{kind}")
        if not skip and (tag in _CONTAINERS or doubt is not None):
            box = len(boxes)
            remark = tag == "article" and _REMARKS_NAME.search(words)
            own = "" if remark else tag
            inside = own in ("article", "main") or boxes[above.box].inside
            boxes.append(_Box(path if tag in _CONTAINERS else None, above.box, own, doubt, inside=inside))
            boxes[above.box].parts.append(f"\0{box}\0")  # its text belongs here
        if tag == "p" and not skip:
            boxes[box].blocks += 1
        place = len(stack)
        edge = place if tag in _CONTAINERS else above.edge
        p = place if tag == "p" else 0 if edge == place else above.p
        stack.append(_Open(tag, path, skip, above.link or tag == "a", box, edge, p))
        places[tag].append(place)
    text(page[at:])
    if any(b.doubt is not None for b in boxes):
        _clear_furniture(boxes)
    return boxes


def _summed(boxes: list[_Box], own: list[int]) -> list[int]:
    """For every box, the sum of ``own`` over it and the boxes in it."""
    total = list(own)
    for i in range(len(boxes) - 1, 0, -1):
        total[boxes[i].parent] += total[i]
    return total


def _clear_furniture(boxes: list[_Box]) -> None:
    """Empty the boxes that look like furniture, but for those around an article or most of the page's paragraphs.

    A header with a headline belongs to the article if it lies in one, or if the page has no other headline.
    """
    text, blocks, headlines = (_summed(boxes, [int(getattr(b, k)) for b in boxes]) for k in ("text", "blocks", "headline"))
    longest = max((text[i] for i, b in enumerate(boxes) if b.tag == "article"), default=0)
    holds = _summed(boxes, [int(b.tag == "main" or b.tag == "article" and 2 * text[i] >= longest) for i, b in enumerate(boxes)])
    gone = [False] * len(boxes)
    for i, b in enumerate(boxes[1:], 1):
        most = 2 * blocks[i] > blocks[0] and not _REMARKS_NAME.search(b.doubt or "")
        titles = b.tag == "header" and headlines[i] and (b.inside or headlines[i] == headlines[0])
        gone[i] = gone[b.parent] or not (b.doubt is None or holds[i] or most or titles)
        if gone[i]:
            b.text, b.blocks, b.headline, b.parts = 0, 0, False, []


def _main_article(boxes: list[_Box], among: list[int]) -> int | None:
    """Of the boxes ``among``, the article with over half of the text in articles and every headline of the page."""
    text, headlines = (_summed(boxes, [int(getattr(b, k)) for b in boxes]) for k in ("text", "headline"))
    outer = [i for i in among if boxes[i].tag == "article"]
    whole = sum(b.text for b in boxes if b.inside)
    return next((i for i in outer if 2 * text[i] > whole and headlines[i] == headlines[0]), None)


def _article(boxes: list[_Box]) -> int:
    """The container around the headline and every stretch of text of some length, out to the enclosing article or main.

    Beside one article with most of the text, others are teasers.
    """
    inside, every = sum(b.text for b in boxes if b.inside), sum(b.text for b in boxes)
    own = [i for i, b in enumerate(boxes) if b.text and (b.inside or 2 * inside < every)]
    if not own:
        return 0
    if 2 * inside >= every and (one := _main_article(boxes, range(len(boxes)))) is not None:
        return one
    least = max(boxes[i].text for i in own) * LEAST_SHARE
    large = [0] * len(boxes)
    for i in own:
        large[i] = int(boxes[i].text >= least or boxes[i].headline)
    held = _summed(boxes, large)
    around = [i for i, n in enumerate(held) if n == held[0]]  # outermost first
    for tag in ("article", "main"):
        if found := [i for i in around if boxes[i].tag == tag]:
            return found[0]
    return next(i for i in reversed(around) if boxes[i].path is not None)


def _text(boxes: list[_Box], at: int) -> str:
    """All text of a container, white space made single spaces."""
    out: list[str] = []
    todo = [at]
    while todo:
        now = todo.pop()
        if isinstance(now, str):
            out.append(now)
            continue
        for part in reversed(boxes[now].parts):
            todo.append(int(part[1:-1]) if part[:1] == "\0" else part)
    return " ".join("".join(out).split())


def vote(page: str | None) -> str | None:
    """The path of a page's article; NULL without text in a container."""
    boxes = _boxes(page.replace("\0", "") if page else "")
    return boxes[_article(boxes)].path or None


def extract(page: str | None, paths: list[str]) -> str:
    """The text under the first of ``paths`` that the page has, else of its own article."""
    if not page:
        return ""
    boxes = _boxes(page.replace("\0", ""))
    for path in paths:
        same = [i for i, b in enumerate(boxes) if b.path == path]
        if len(same) > 1 and (one := _main_article(boxes, same)) is not None:
            same = [one]
        if any(own := [_text(boxes, i) for i in same]):
            return " ".join(filter(None, own))
    return _text(boxes, _article(boxes))


def main_text(pages: DataFrame, paths_per_host: int = PATHS_PER_HOST) -> DataFrame:
    """``page_id``, ``url`` and ``text`` for every row of ``pages``.

    ``pages`` needs ``page_id``, ``url`` and ``html``; other columns are
    ignored. A NULL or empty page gives an empty text. Pages without a
    readable host share one vote. Ties between paths go to the first in order.
    A page with none of its host's ``paths_per_host`` best paths is extracted
    from the container it voted for. Repeated rows are extracted alike, and an
    empty table gives an empty one.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1)), F.lit(""))

    def votes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"host": batch["host"], "path": [vote(page) for page in batch["html"]]}).dropna()

    cast = pages.select(host.alias("host"), "html").mapInPandas(votes, "host string, path string")
    summed = cast.groupBy("host", "path").agg(F.count("*").alias("votes"))
    place = F.row_number().over(Window.partitionBy("host").orderBy(F.desc("votes"), "path"))
    won = (
        summed.withColumn("place", place)
        .where(F.col("place") <= paths_per_host)
        .groupBy(F.col("host").alias("on"))
        .agg(F.sort_array(F.collect_list(F.struct("place", "path"))).getField("path").alias("paths"))
    )
    # Read back from files, whose size tells Spark how to join them.
    folder = f"{shared_folder(pages.sparkSession)}/host-paths-{uuid.uuid4().hex}"
    won.write.parquet(folder)
    won = pages.sparkSession.read.parquet(folder)
    rows = pages.select("page_id", "url", "html", host.alias("host"))
    matched = rows.join(won, F.col("host") == F.col("on"), "left")

    @F.pandas_udf("string")
    def text_of(page: pd.Series, paths: pd.Series) -> pd.Series:
        return pd.Series([extract(h, [] if p is None else list(p)) for h, p in zip(page, paths, strict=True)], dtype=object)

    return matched.select("page_id", "url", text_of("html", "paths").alias("text"))
