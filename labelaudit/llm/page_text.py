"""Main text of web pages by consensus host paths.

Pages of one host share a layout. Each page's containers are scored by the
text they hold outside links and boilerplate, under a generalised path of tags
and classes; the scores are added up per host in Spark, and the deepest path
that still holds most of the host's text wins. Every page is then read again:
the container on its host's path tells where the article is, and the page gives
the text of the whole article around it.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labelaudit.llm.storage import run_folder, saved
from labelaudit.llm.urls import url_host

#: Share of the best path's text that a deeper path must hold to be preferred.
MOST = 0.8

#: Elements with a box of their own; the path names these.
CONTAINERS = frozenset(
    "html body main article section div table tbody tr td ul ol dl figure details center".split()
)
#: Elements that start and end a block of text.
BLOCKS = CONTAINERS | frozenset(
    "p h1 h2 h3 h4 h5 h6 li dt dd pre blockquote hr figcaption address th caption summary thead tfoot".split()
)
#: Elements whose own text, outside paragraphs and the like, may be anything.
LOOSE = frozenset(["", *"html body main article section div center".split()])
#: Elements that never belong to an article. Forms do not either, unless most of the
#: page's text is in them: some sites wrap every page in one.
LEFT_OUT = frozenset(
    "head nav header footer aside form button select template noscript iframe svg object dialog menu".split()
)
#: Elements that end where one of these starts; their end tags may be left out.
ENDS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
    "tbody": ("td", "th", "tr", "thead", "tbody", "tfoot"),
    "tfoot": ("td", "th", "tr", "thead", "tbody"),
}
#: Elements whose content is no markup.
RAW = frozenset("script style textarea title".split())
#: Words that mark a container as no part of an article, where its class or id
#: consists of nothing but them and ``FILLERS``: "cookie-banner" and
#: "site-footer" do, "has-sidebar" and "social-security" do not.
BOILERPLATE = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments commentlist consent cookie "
    "cookies footer header menu modal nav navbar navigation newsletter notice popup promo related share sharing "
    "sidebar social sponsored subscribe".split()
)
FILLERS = frozenset(
    "area articles bar block bottom box button buttons column container desktop fixed form global group icons inner item "
    "items left links list main mobile outer overlay panel posts primary reader right row secondary section site slot "
    "sticky stories thread top unit user users widget wrap wrapper".split()
)
#: Elements that no class or id hides.
NEVER_HIDDEN = frozenset("html body main article".split())

# A tag's attributes up to its end; a quote counts only behind an equals sign.
_REST = re.compile(r"(?:=\s*\"[^\"]*\"|=\s*'[^']*'|[^>])*+>")
_TAG = re.compile(r"<(/?)([a-z][a-z0-9:-]*)", re.IGNORECASE)
_NAMES = re.compile(r"\b(class|id)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)


def names_boilerplate(name: str) -> bool:
    words = set(re.findall(r"[^\W\d_]+", name.lower()))
    return bool(words & BOILERPLATE) and words <= BOILERPLATE | FILLERS


def tags(source: str) -> Iterator[tuple[int, int, str, bool, str]]:
    """``(start, end, name, closes, attributes)`` of all markup in page order; comments
    and the like have no name, and ``script`` and its kind include their content.

    Reads any text once: what follows a tag without an end is looked at no more.
    """
    at, quotes = source.find("<"), True
    while at >= 0:
        end, name, closes, rest = at, "", False, ""
        if source.startswith("<!--", at):
            end = source.find("-->", at + 4)
            end = len(source) if end < 0 else end + 3
        elif source.startswith(("<!", "<?"), at):
            end = source.find(">", at) + 1
            if not end:
                return
        elif tag := _TAG.match(source, at):
            whole = _REST.match(source, tag.end()) if quotes else None
            quotes = whole is not None  # an open quote at the end of the page hides no tag
            end = whole.end() if whole else source.find(">", at) + 1
            if not end:
                return
            closes, name, rest = bool(tag[1]), tag[2].lower(), source[tag.end() : end - 1]
            if name in RAW and not closes:
                close = re.compile(rf"</{name}\s*+>", re.IGNORECASE).search(source, end)
                end = close.end() if close else len(source)
        if end > at:
            yield at, end, name, closes, rest
        at = source.find("<", max(end, at + 1))


@dataclass
class Container:
    #: Digest of the tags and classes from the page's root to here.
    path: str
    depth: int
    hidden: bool
    in_form: bool
    tag: str
    #: Places in the page's list of blocks where the container starts and ends.
    start: int
    end: int = -1
    parent: Container | None = None
    #: The outermost article element around it, or else main element.
    article: Container | None = None
    #: What ``whole_article`` found from here.
    whole: Container | None = None


@dataclass
class Page:
    """Blocks of visible text in page order, and the containers around them."""

    blocks: list[str] = field(default_factory=list)
    #: Characters of each block outside links.
    plain: list[int] = field(default_factory=list)
    #: How many of the blocks before each place are loose text or mostly links.
    odd: list[int] = field(default_factory=lambda: [0])
    containers: list[Container] = field(default_factory=list)
    #: Characters left out only because they are in a form.
    in_forms: int = 0


def read_page(source: str) -> Page:
    page = _read(source, keep_forms=False)
    if page.in_forms > sum(map(len, page.blocks)):
        page = _read(source, keep_forms=True)
    return page


def _read(source: str, keep_forms: bool) -> Page:
    page = Page()
    root = Container("", 0, False, False, "", 0)
    page.containers.append(root)
    stack = [root]
    open_tags: Counter[str] = Counter()
    parts: list[str] = []
    linked = [0, 0]  # open links, characters inside them
    element = ""  # the one whose text is being read

    def flush() -> None:
        if parts:
            text = " ".join(html.unescape("".join(parts)).split())
            if text and stack[-1].in_form and not stack[-1].hidden:
                page.in_forms += len(text)
            elif text and not stack[-1].hidden:
                page.blocks.append(text)
                page.plain.append(max(0, len(text) - linked[1]))
                page.odd.append(page.odd[-1] + (element in LOOSE or 2 * linked[1] > len(text)))
            parts.clear()
        linked[1] = 0

    def leave(count: int) -> None:
        while len(stack) > count:
            inner = stack.pop()
            inner.end = len(page.blocks)
            open_tags[inner.tag] -= 1

    def enter(tag: str, rest: str) -> None:
        names = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in _NAMES.finditer(rest)}
        named = tag not in NEVER_HIDDEN and any(map(names_boilerplate, " ".join(names.values()).split()))
        if not (named or tag in CONTAINERS or tag in LEFT_OUT):
            return
        kind = re.sub(r"[\d_-]+", "", names.get("class", "").lower())
        above = stack[-1]
        step = f"{above.path}/{tag}" + "".join(f".{c}" for c in sorted(set(kind.split())))
        form = tag == "form"
        inner = Container(
            xxhash.xxh3_128_hexdigest(step),
            above.depth + 1,
            above.hidden or named or (tag in LEFT_OUT and not form),
            above.in_form or (form and not keep_forms),
            tag,
            len(page.blocks),
            parent=above,
            article=above.article,
        )
        if tag == "article" and (above.article is None or above.article.tag == "main") or tag == "main" and not above.article:
            inner.article = inner
        page.containers.append(inner)
        stack.append(inner)
        open_tags[tag] += 1

    at = 0
    for start, end, tag, closes, rest in tags(source):
        if start > at:
            text = source[at:start]
            parts.append(text)
            if linked[0]:
                linked[1] += len(text)
        at = end
        if tag == "br":
            parts.append(" ")
        elif tag == "a":
            linked[0] = 0 if closes else 1
        elif tag in BLOCKS or tag in LEFT_OUT:
            flush()
            if closes:
                if open_tags[tag]:
                    leave(next(i for i in range(len(stack) - 1, 0, -1) if stack[i].tag == tag))
                element = stack[-1].tag
                continue
            if tag == "body":  # a head left open ends here
                leave(2 if len(stack) > 1 and stack[1].tag == "html" else 1)
            while stack[-1].tag == "p" or stack[-1].tag in ENDS.get(tag, ()):
                leave(len(stack) - 1)
            if tag != "hr":
                enter(tag, rest)
                element = tag
    parts.append(source[at:])
    flush()
    leave(0)
    return page


def container_scores(page: Page) -> dict[str, tuple[int, int]]:
    """Depth and score of each path; of several containers the best counts."""
    sums = [0]
    for n in page.plain:
        sums.append(sums[-1] + n)
    out: dict[str, tuple[int, int]] = {}
    for c in page.containers:
        if not (c.hidden or c.in_form):
            score = sums[c.end] - sums[c.start]
            if score > out.get(c.path, (0, 0))[1]:
                out[c.path] = (c.depth, score)
    return out


def whole_article(page: Page, inside: Container) -> Container:
    """The article that ``inside`` is a part of: at least the outermost article
    element around it, or else the main element, and from there on every
    container that adds only headings, paragraphs, lists, tables and the like."""
    odd = lambda c: page.odd[c.end] - page.odd[c.start]
    found = inside.article or inside
    passed = []
    while found.whole is None and found.parent and odd(found.parent) == odd(found):
        passed.append(found)
        found = found.parent
    whole = found.whole or found
    for c in (*passed, found):
        c.whole = whole
    return whole


def main_text(page: Page, path: str | None) -> str:
    """Text of the articles around the containers on ``path``, or, where the page
    has none, around the page's own best one."""
    chosen = [c for c in page.containers if c.path == path and not (c.hidden or c.in_form)]
    if not chosen:
        scores = container_scores(page)
        if not scores:
            return ""
        enough = MOST * max(s for _, s in scores.values())
        best = max((d, s, p) for p, (d, s) in scores.items() if s >= enough)[2]
        chosen = [c for c in page.containers if c.path == best and not (c.hidden or c.in_form)]
    texts, end = [], 0
    for c in sorted((whole_article(page, c) for c in chosen), key=lambda c: (c.start, -c.end)):
        texts += page.blocks[max(c.start, end) : c.end]
        end = max(end, c.end)
    return "\n".join(texts)


def _score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sums: dict[tuple[str, str, int], int] = {}
        for host, source in zip(batch.column(0).to_pylist(), batch.column(1)):
            for path, (depth, score) in container_scores(read_page(source.as_py() or "")).items():
                sums[host, path, depth] = sums.get((host, path, depth), 0) + score
        hosts, paths, depths = zip(*sums) if sums else ((), (), ())
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(hosts, pa.string()),
                pa.array(paths, pa.string()),
                pa.array(depths, pa.int32()),
                pa.array(sums.values(), pa.int64()),
            ],
            names=["host", "path", "depth", "score"],
        )


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(read_page(s.as_py() or ""), p.as_py()) for s, p in zip(batch.column(2), batch.column(3))]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(texts, pa.string())], names=["page_id", "url", "text"]
        )


def host_paths(pages: DataFrame) -> DataFrame:
    """``(host, path)``: where each host keeps its articles."""
    scores = (
        pages.select(url_host(F.col("url")).alias("host"), "html")
        .mapInArrow(_score, "host string, path string, depth int, score long")
        .groupBy("host", "path", "depth")
        .agg(F.sum("score").alias("score"))
    )
    best = F.max("score").over(Window.partitionBy("host"))
    deep = scores.withColumn("best", best).where(F.col("score") >= MOST * F.col("best"))
    return deep.groupBy("host").agg(F.max(F.struct("depth", "score", "path"))["path"].alias("path"))


def extract_text(pages: DataFrame) -> DataFrame:
    """``(page_id, url, text)`` for every row of ``pages (page_id, url, html)``.

    White space inside a block becomes one space, blocks are joined by a line
    break. Null and empty pages, and pages without an article, give an empty
    text; pages without a host vote together.

    The hosts' paths are written first, so the planner knows their size: it
    broadcasts them while they are small and the pages then need no shuffle;
    beyond that adaptive execution splits the pages of a hot host.
    """
    own = pages.select("page_id", "url", "html", url_host(F.col("url")).alias("host"))
    paths = saved(host_paths(pages), run_folder(pages.sparkSession, "page_text"), "host_paths")
    return (
        own.join(paths, "host", "left")
        .select("page_id", "url", "html", "path")
        .mapInArrow(_extract, "page_id long, url string, text string")
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of the whole ``pages`` table and its length."""
    texts = extract_text(spark.read.parquet(f"{folder}/pages.parquet"))
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))
