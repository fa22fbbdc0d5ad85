"""Main text of web pages, with the help of other pages of the same host.

Pages of a host share templates.  On every page the containers are scored by
the running text they hold; each votes with its score for its path, the tags
and classes from the root down with numbers left out.  Votes are added up per
host, and the text is then taken from the container with the host's best path.
So a short article, where a single page says little, is found where its
neighbours have theirs.

Menus, adverts and the like are left out by their tags and names.  A form, or a
block whose name only mentions such a thing (``content-sidebar-wrap``), may as well
wrap the whole page: it is left out only if most running text lies outside it.
"""

from __future__ import annotations

import html as entities
import re
from hashlib import blake2b
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spacetile.llm.texts import batch_of
from spacetile.sources.shared import stage_table

# A path must win this share of its host's votes to be used.
LEAST_SHARE = 0.05
# A doubtful block is a wrapper if it holds this share of the running text around it,
WRAPPER_SHARE = 0.8
# and at least this many characters of it, or menus and footers of its own.
WRAPPER_TEXT = 200
# Characters of running text from which a block beside the story is a part of it.
PART_TEXT = 100

TAG = re.compile(
    r"<(?:!--.*?(?:-->|\Z)|(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+>|[^>]*(?:>|\Z))|[!?][^>]*(?:>|\Z))", re.S)
ATTRIBUTE = re.compile(r"""([a-zA-Z-]+)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""")
HIDDEN = re.compile(r"\shidden(?=[\s>=/])|display\s*:\s*none|aria-hidden\s*=\s*[\"']?true", re.I)
NUMBERS = re.compile(r"\d+")

CONTAINERS = {"html", "body", "main", "article", "section", "div", "td", "center", "dd", "blockquote"}
BLOCKS = CONTAINERS | {
    "address", "aside", "caption", "details", "dialog", "dl", "dt", "fieldset", "figcaption", "figure", "footer",
    "form", "h1", "h2", "h3", "h4", "h5", "h6", "head", "header", "hr", "li", "menu", "nav", "ol", "p", "pre", "search",
    "summary", "table", "tbody", "tfoot", "th", "thead", "tr", "ul"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
RAW = {"script", "style", "textarea", "title", "xmp", "iframe", "noembed", "noframes"}
NOISE_TAGS = {
    "head", "nav", "footer", "aside", "noscript", "template", "svg", "math", "button", "select", "menu", "dialog",
    "object", "canvas", "audio", "video", "search"}
NOISE_ROLES = {"navigation", "banner", "complementary", "contentinfo", "search", "dialog", "alert", "menu", "form"}
NOISE_NAMES = {
    "ad", "ads", "adbox", "adslot", "advert", "adverts", "advertisement", "advertising", "sponsor", "sponsored", "promo",
    "promoted", "promotion", "banner", "nav", "navbar", "navigation", "menu", "breadcrumb", "breadcrumbs", "pagination",
    "pager", "sidebar", "aside", "widget", "widgets", "footer", "masthead", "topbar", "toolbar", "comment", "comments",
    "disqus", "respond", "replies", "cookie", "cookies", "consent", "gdpr", "notice", "notices", "notification", "popup",
    "modal", "overlay", "newsletter", "subscribe", "signup", "login", "share", "sharing", "social", "related",
    "recommended", "recommendations", "disclaimer", "skip"}
CONTENT_NAMES = {"article", "content", "post", "entry", "story", "main", "body", "text"}
COMMENT_NAMES = {"comment", "comments", "replies"}
# A name that starts like this tells what a block has, not what it is.
TELLING_STARTS = {"has", "with", "no", "without"}
# An end tag that may be left out: what closes an open element, and where the search for it stops.
CLOSED_BY = {"li": {"ul", "ol", "menu"}, "dt": {"dl"}, "dd": {"dl"}, "tr": {"table"}, "td": {"table"}, "th": {"table"}}


@dataclass
class Container:
    path: str
    parent: int
    weight: float
    score: float = 0.0


@dataclass
class Element:
    """An open element: ``doubt`` is the innermost doubtful block that it lies in, 0 for none."""

    tag: str
    noise: bool
    header: bool
    comments: bool
    doubt: int
    container: int


@dataclass
class Block:
    container: int
    doubt: int
    text: str
    running: float


@dataclass
class Page:
    """Containers in page order, each after its parent, and the blocks of text that lie in them."""

    containers: list[Container] = field(default_factory=list)
    blocks: list[Block] = field(default_factory=list)

    def nearest(self, marked: set[int]) -> list[int]:
        """For every container, itself or the next one outwards that is ``marked``, or -1."""
        found: list[int] = []
        for i, c in enumerate(self.containers):
            found.append(i if i in marked else found[c.parent] if c.parent >= 0 else -1)
        return found

    def text_in(self, chosen: set[int]) -> str:
        inside = self.nearest(chosen)
        return "\n\n".join([b.text for b in self.blocks if inside[b.container] >= 0])


@dataclass
class Doubts:
    """Blocks that are noise or wrap the page: the doubtful block around each, and whether it has a menu or footer."""

    outer: list[int] = field(default_factory=lambda: [0])
    furnished: list[bool] = field(default_factory=lambda: [True])

    def add(self, outer: int) -> int:
        self.outer.append(outer)
        self.furnished.append(False)
        return len(self.outer) - 1

    def wrappers(self, blocks: list[Block]) -> list[bool]:
        held = [0.0] * len(self.outer)
        for block in blocks:
            held[block.doubt] += block.running
        for i in range(len(held) - 1, 0, -1):
            held[self.outer[i]] += held[i]
            self.furnished[self.outer[i]] |= self.furnished[i]
        kept = [True]
        for i in range(1, len(held)):
            enough = held[i] >= WRAPPER_TEXT or self.furnished[i] and held[i] > 0
            kept.append(kept[self.outer[i]] and enough and held[i] >= WRAPPER_SHARE * held[self.outer[i]])
        return kept


def read_page(html: str) -> Page:
    """Split a page into blocks of text, leaving out menus, forms, adverts and the like."""
    page = Page([Container("", -1, 0.5)])
    doubts = Doubts()
    stack = [Element("", False, False, False, 0, 0)]
    pieces: list[str] = []
    linked = 0

    def end_block() -> None:
        nonlocal linked
        if pieces:
            text = " ".join("".join(pieces).split())
            if text:
                page.blocks.append(Block(stack[-1].container, stack[-1].doubt, text, max(0.0, len(text) - 1.5 * linked)))
            pieces.clear()
        linked = 0

    def text(start: int, end: int) -> None:
        nonlocal linked
        top = stack[-1]
        if end > start and not top.noise and (not top.header or any(e.tag in HEADINGS for e in stack)):
            piece = entities.unescape(html[start:end])
            pieces.append(piece)
            if any(e.tag == "a" for e in stack[-4:]):
                linked += len(piece)

    at, size = 0, len(html)
    while at < size:
        found = TAG.search(html, at)
        if found is None:
            text(at, size)
            break
        text(at, found.start())
        at = found.end()
        closing, tag, rest = found.groups()
        if tag is None:
            continue
        tag = tag.lower()
        if tag == "br":
            pieces.append(" ")
            continue
        if tag in BLOCKS:
            end_block()
        if closing:
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth].tag == tag:
                    del stack[depth:]
                    break
                if stack[depth].tag in CONTAINERS and tag not in BLOCKS:
                    break  # a stray inline end tag closes nothing outside its container
            continue
        if tag in RAW:
            end = re.compile(f"</{tag}\\b[^>]*>?", re.I).search(html, at)
            at = end.end() if end else size
            continue
        if tag in VOID:
            continue
        if tag in BLOCKS:
            close_open(stack, tag)
        stack.append(open_element(page, doubts, stack[-1], tag, rest))
    end_block()
    wrappers = doubts.wrappers(page.blocks)
    page.blocks = [b for b in page.blocks if wrappers[b.doubt]]
    score_containers(page)
    return page


def score_containers(page: Page) -> None:
    """Give every container the running text in it, less for each container between."""
    for block in page.blocks:
        at, score = block.container, block.running
        while at >= 0 and score > 0.01:
            own = page.containers[at]
            own.score += score * own.weight
            at = own.parent
            # An article of several sections counts nearly all of their text, a mere wrapper half.
            score *= 0.9 if at >= 0 and page.containers[at].weight == 1.5 else 0.5


def close_open(stack: list[Element], tag: str) -> None:
    """Close what the start of a block ends by itself: a paragraph, a head, the previous item."""
    stop = CLOSED_BY.get(tag)
    same = {"dt", "dd"} if tag in ("dt", "dd") else {"td", "th"} if tag in ("td", "th") else {tag}
    for depth in range(len(stack) - 1, 0, -1):
        own = stack[depth].tag
        if own == "p" or own == "head" or own in HEADINGS and tag in HEADINGS | {"p"} or stop and own in same:
            del stack[depth:]
            return
        if own in CONTAINERS and not stop or stop and own in stop:
            return


def open_element(page: Page, doubts: Doubts, outer: Element, tag: str, rest: str) -> Element:
    """An element with what it inherits; containers are added to the page."""
    names: list[str] = []
    words: set[str] = set()
    noise, header, comments, doubt = outer.noise or tag in NOISE_TAGS, outer.header or tag == "header", outer.comments, outer.doubt
    doubtful = tag == "form"
    if tag in ("nav", "footer"):
        doubts.furnished[doubt] = True
    if "=" in rest or " hidden" in rest:
        attributes = {m[0].lower(): entities.unescape(m[1] or m[2] or m[3]) for m in ATTRIBUTE.findall(rest)}
        names = f"{attributes.get('id', '')} {attributes.get('class', '')}".lower().split()
        split = [[w for w in re.split(r"[-_\d]+", n) if w] for n in names]
        split = [own for own in split if own and own[0] not in TELLING_STARTS]
        words = {w for own in split for w in own}
        if tag not in ("html", "body", "main"):
            role = attributes.get("role", "").lower()
            comments = comments or bool(words & COMMENT_NAMES)
            noise = noise or bool(words & COMMENT_NAMES) or any(NOISE_NAMES.issuperset(own) for own in split) \
                or role in NOISE_ROLES and tag != "form" or bool(HIDDEN.search(rest))
            doubtful = doubtful or bool(words & NOISE_NAMES)
            header = header or "header" in words and tag in BLOCKS
    if tag in ("body", "main") or tag == "article" and not words & NOISE_NAMES and not comments:
        # The article starts anew after a menu or banner that was never closed.
        noise = header = doubtful = False
        doubt = 0
    if doubtful and not noise:
        doubt = doubts.add(doubt)
    if tag not in CONTAINERS:
        return Element(tag, noise, header, comments, doubt, outer.container)
    general = ".".join([tag, *sorted({NUMBERS.sub("#", n) for n in names})])
    weight = 1.5 if tag in ("article", "main") else 0.5 if tag in ("html", "body") else 1.0
    if weight == 1.0 and words & CONTENT_NAMES:
        weight = 1.25
    # Paths are told apart by a digest, so that deep pages take no more memory than flat ones.
    path = blake2b(f"{page.containers[outer.container].path}/{general}".encode(errors="replace"), digest_size=12).hexdigest()
    page.containers.append(Container(path, outer.container, weight))
    return Element(tag, noise, header, comments, doubt, len(page.containers) - 1)


def page_votes(page: Page) -> dict[str, float]:
    """Each path's best score on the page, relative to the page's best, from a third upwards."""
    best = max([c.score for c in page.containers])
    votes: dict[str, float] = {}
    for c in page.containers:
        if best > 0 and c.score >= best / 3:
            votes[c.path] = max(votes.get(c.path, 0), c.score / best)
    return votes


def main_text(page: Page, paths: list[str]) -> str:
    """Text of the containers with the first of ``paths`` that holds a fair part of the page's text."""
    best = max(range(len(page.containers)), key=lambda i: page.containers[i].score)
    chosen = {best}
    for path in paths:
        same = {i for i, c in enumerate(page.containers) if c.path == path}
        if same and max([page.containers[i].score for i in same]) >= page.containers[best].score / 3:
            chosen = same
            break
    return page.text_in(chosen | parts_beside(page, chosen))


def parts_beside(page: Page, chosen: set[int]) -> set[int]:
    """Containers next to the chosen ones that hold running text without links, such as a lead.

    An ``article`` or ``main`` is whole by itself.
    """
    parents = {page.containers[i].parent for i in chosen if i and page.containers[i].weight < 1.5}
    beside = {i for i, c in enumerate(page.containers) if c.parent in parents and i not in chosen}
    if not beside:
        return beside
    part_of = page.nearest(beside)
    lengths, running = dict.fromkeys(beside, 0), dict.fromkeys(beside, 0.0)
    for block in page.blocks:
        if (part := part_of[block.container]) >= 0:
            lengths[part] += len(block.text)
            running[part] += block.running
    return {i for i in beside if running[i] >= PART_TEXT and running[i] == lengths[i]}


def with_host(pages: DataFrame) -> DataFrame:
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[a-zA-Z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    return pages.select("page_id", "url", "html", host.alias("host"))


def host_paths(pages: DataFrame) -> DataFrame:
    """``host`` and its ``paths``, best first: those with at least ``LEAST_SHARE`` of the host's votes."""
    schema = pa.schema([("host", pa.string()), ("path", pa.string()), ("votes", pa.float64())])

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            votes: dict[tuple[str, str], float] = {}
            for host, html in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                for path, score in page_votes(read_page(html or "")).items():
                    votes[host, path] = votes.get((host, path), 0) + score
            if votes:
                hosts, paths = zip(*votes, strict=True)
                yield batch_of(schema, [hosts, paths, list(votes.values())])

    votes = with_host(pages).select("host", "html").mapInArrow(vote, "host string, path string, votes double")
    # Whole thousandths add up to the same sum in any order.
    summed = stage_table(
        votes.groupBy("host", "path").agg(F.sum(F.round(F.col("votes") * 1000).cast("long")).alias("votes")), "votes")
    # A host may have a path for nearly every page; totals are summed before they meet the paths.
    totals = summed.groupBy("host").agg(F.sum("votes").alias("all_votes"))
    strong = summed.join(totals, "host").where(F.col("votes") >= LEAST_SHARE * F.col("all_votes"))
    ranked = F.sort_array(F.collect_list(F.struct((-F.col("votes")).alias("v"), "path")))
    return strong.groupBy("host").agg(F.transform(ranked, lambda x: x["path"]).alias("paths"))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` for every row of ``pages(page_id, url, html)``.

    ``text`` holds the article's blocks, joined by an empty line; character
    references are decoded and white space inside a block becomes one space.
    Null or empty pages and pages without an article have an empty text.  Pages
    whose URL is missing or names no host vote together.  Repeated rows are each
    returned, and other columns are ignored.
    """
    # The winning paths are a table of known size: Spark sends it to every task only if it is small.
    winners = stage_table(host_paths(pages), "paths")
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("text", pa.string()), ("n_chars", pa.int64())])

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(read_page(html or ""), paths or []) for html, paths in
                     zip(batch.column(2).to_pylist(), batch.column(3).to_pylist(), strict=True)]
            yield batch_of(schema, [batch.column(0), batch.column(1), texts, [len(t) for t in texts]])

    return (with_host(pages).join(winners, "host", "left").select("page_id", "url", "html", "paths")
            .mapInArrow(extract, "page_id long, url string, text string, n_chars long"))
