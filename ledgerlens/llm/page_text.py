"""Extract the main text of web pages.

The pages of a host are aligned into a wrapper, the template they were made from.
Elements with the same path stand at the same place of it; those that recur side
by side form a repeated group, whose members are aligned one by one, and a place
that only some pages have is optional. A place whose text never changes belongs
to the template, all others are slots. A page's text is what fills its slots,
less text that is named as standing around an article; where the page marks its
article, the mark says which slots are the article's. Places are counted by sums,
minima and maxima, so a host of any size never meets in one task.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.llm.tables import saved
from ledgerlens.llm.url_filter import split_url

# A text belongs to the template if at least so many different pages of the host have it, and this share of them.
FIXED_PAGES = 3
FIXED_SHARE = 0.5
# A marked article with less than one part in so many of the page's other text is a teaser for something else.
TEASER = 3
# Texts that one task gathers before it hands them on.
TEXTS_PER_BATCH = 10_000
# Up to so many fixed places of all wrappers go to every task; more of them meet the pages by host.
SMALL_WRAPPERS = 500_000
# Parts that each host's pages are dealt in to meet their wrapper, so that a large host is no single task.
HOST_PARTS = 32

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|textarea|svg|iframe|title)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<attributes>(?:[^'\">]|\"[^\"]*\"|'[^']*')*+)>"
    r"|<[/!?a-zA-Z][^>]*(?:>|\Z)",
    re.DOTALL | re.IGNORECASE,
)
NAMES = re.compile(r"""(?<![\w-])(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)

# Elements that stay inside a line of text; all others end a block, or hold one.
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# A new one of these ends the open one of the same kind.
SIBLINGS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr",), "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}
LISTS = frozenset("ul ol dl table select".split())

# Elements, and whole names in class, id and role, that mark text around an article. A name may say where the part
# is ("top-menu") or what it lists ("related-posts"); one that only mentions such a part ("has-sidebar") doesn't count.
OTHER_ELEMENTS = frozenset("head nav footer aside form button select menu dialog".split())
COMMENTS = r"comments?|disqus|repl(?:y|ies)|responses|respond"
OTHER = (
    r"ads?|advert[a-z]*|sponsor[a-z]*|promo[a-z]*|banner|cookies?|consent|notices?|alert|popup|modal|newsletter|subscribe|subscription|nav|navbar|navigation|menus?"
    r"|breadcrumbs?|sidebar|side|widgets?|related|recommend[a-z]*|share|sharing|social|footer|masthead|toolbar|login|signup|search"
    r"|pagination|pager|copyright|complementary|contentinfo|dialog"
)
NAME = r"(?:(?:top|bottom|main|site|page|post|entry|primary|secondary|{0})[-_]+)*(?:{1})\d*(?:[-_]+(?:\d+|area|bar|box|buttons?|form|icons|items?|links?|lists?|posts|articles|stories|section|thread|wrapper|container))*"
COMMENT_NAME = re.compile(NAME.format(f"{OTHER}|{COMMENTS}", COMMENTS))
OTHER_NAME = re.compile(NAME.format(f"{OTHER}|{COMMENTS}", OTHER))
ADVERT_NAME = re.compile(NAME.format("ads?", r"ads?|advert[a-z]*|sponsor[a-z]*|promo[a-z]*"))
MAIN_PARTS = frozenset(("article", "main"))
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())


class Element:
    """An open element: its tag, its path, the marked parts it is in, and why it may be left out.

    A path is a digest of the names from the page down, so deep pages cost no more
    per element; ``groups`` counts the elements of each name inside, to tell the
    members of a repeated group apart. ``commented`` says that the element is in a part named as
    comments, ``holds`` that it holds an article.
    """

    __slots__ = ("tag", "path", "marks", "named", "out", "parent", "commented", "holds", "groups")

    def __init__(self, tag: str, path: int, marks: frozenset[str], named: str, out: bool, parent: Element | None) -> None:
        self.tag, self.path, self.marks, self.named, self.out, self.parent = tag, path, marks, named, out, parent
        self.commented = named == "comments" or (parent is not None and parent.commented)
        self.holds = False
        self.groups: dict[str, int] | None = None

    def place(self, key: str) -> int:
        """Path of the next element with the name ``key`` inside this one."""
        self.groups = self.groups or {}
        self.groups[key] = at = self.groups.get(key, 0) + 1
        return _digest(f"{self.path} {at} {key}")


def _key(tag: str, names: list[tuple[str, str]]) -> str:
    """An element's name in a path: its tag and names, with numbers made alike."""
    return tag + re.sub(r"\d+", "0", "".join(f" {name}" for _, name in names).replace("/", "_"))


def _names(attributes: str) -> list[tuple[str, str]]:
    """Lower-case names in class, id and role, each with its attribute."""
    if "=" not in attributes:
        return []
    return [(kind.lower(), name) for kind, a, b, c in NAMES.findall(attributes) for name in (a or b or c).lower().split()]


def _named(tag: str, names: list[tuple[str, str]], inside_main: bool) -> str:
    """What an element's names say it is: ``comments``, ``other`` text around an article, or nothing.

    Ids of headings, and of sections inside an article, are link targets that say what the text is about.
    """
    if tag in ("html", "body"):
        return ""
    target = tag in HEADINGS or (tag == "section" and inside_main)
    said = [name for kind, name in names if not (target and kind == "id")]
    if any(COMMENT_NAME.fullmatch(name) for name in said):
        return "comments"
    return "other" if any(OTHER_NAME.fullmatch(name) for name in said) else ""


def page_texts(html: str) -> list[tuple[Element, str]]:
    """Pieces of text of a page in order, each with its element.

    A path names the open elements that aren't inline. Pieces of text around
    the article, scripts and styles are left out. A break between blocks comes
    as a space. Names never leave out an article or what holds one, except
    comments that follow an article and are marked as articles themselves.
    """
    root = Element("", 0, frozenset(), "", False, None)
    stack, elements, pieces = [root], [root], []
    open_tags: Counter[str] = Counter()
    at, articles = 0, False

    def close(depth: int) -> None:
        open_tags.subtract(element.tag for element in stack[depth:])
        del stack[depth:]

    def innermost(tags: tuple[str, ...], stop: frozenset[str] = frozenset()) -> int:
        """Depth of the innermost open element with one of the tags, 0 if none is open before one of ``stop``."""
        depth = len(stack) - 1 if any(open_tags[tag] for tag in tags) else 0
        while depth and stack[depth].tag not in tags:
            depth = 0 if stack[depth].tag in stop else depth - 1
        return depth

    for token in TOKEN.finditer(html):
        top = stack[-1]
        if token.start() > at and not top.out:
            pieces.append((top, html[at : token.start()]))
        at = token.end()
        tag = (token["tag"] or "").lower()
        if not tag:
            continue
        if tag in INLINE:
            # Only adverts matter, and what is nested in them.
            if token["end"]:
                if depth := innermost((tag,)):
                    close(depth)
            elif tag not in VOID and (open_tags[tag] or ("=" in token["attributes"] and any(ADVERT_NAME.fullmatch(name) for kind, name in _names(token["attributes"]) if kind != "id"))):
                element = Element(tag, top.path, top.marks, "" if open_tags[tag] else "other", top.out, top)
                stack.append(element)
                elements.append(element)
                open_tags[tag] += 1
            continue
        if not top.out:
            pieces.append((top, " "))
        if tag in VOID:
            continue
        if token["end"]:
            if depth := innermost((tag,)):
                close(depth)
                if not stack[-1].out:
                    pieces.append((stack[-1], " "))
            continue
        if top.tag == "p":
            close(len(stack) - 1)
        if tag in SIBLINGS and (depth := innermost(SIBLINGS[tag], LISTS)):
            close(depth)
        top = stack[-1]
        names = _names(token["attributes"])
        out = top.out or tag in OTHER_ELEMENTS or (tag == "header" and not top.marks)
        marks = top.marks | {tag} if tag in MAIN_PARTS else top.marks
        element = Element(tag, top.place(_key(tag, names)), marks, _named(tag, names, bool(top.marks)), out, top)
        stack.append(element)
        elements.append(element)
        open_tags[tag] += 1
        if tag in MAIN_PARTS and not out and not (articles and element.commented):
            depth = len(stack) - 1
            while depth >= 0 and not stack[depth].holds:
                stack[depth].named, stack[depth].commented, stack[depth].holds = "", False, True
                depth -= 1
            articles = articles or tag == "article"
    if at < len(html) and not stack[-1].out:
        pieces.append((stack[-1], html[at:]))
    for element in elements[1:]:
        element.out = element.out or element.named != "" or element.parent.out
    return [(element, unescape(text)) for element, text in pieces if not element.out]


TEXTS = T.StructType([T.StructField("host", T.StringType()), T.StructField("page", T.LongType()), T.StructField("path", T.LongType()), T.StructField("mark", T.LongType())])


def _digest(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode("utf-8", "replace")) >> 1


def path_marks(html: str) -> list[tuple[int, int]]:
    """Each path of a page that has text, with a digest of that text; first the page itself, with path 0."""
    texts: dict[int, list[str]] = {}
    for element, text in page_texts(html):
        texts.setdefault(element.path, []).append(text)
    whole = {path: " ".join("".join(pieces).split()) for path, pieces in texts.items() if path}
    return [(0, 0), *((path, _digest(text)) for path, text in whole.items() if text)]


def host_texts(pages: DataFrame) -> DataFrame:
    """Texts of each host's paths, from rows of ``host`` and ``html``.

    ``pages`` counts different pages with the path, so copies of a page count
    once; ``low`` and ``high`` are the lowest and highest digest of its text,
    equal when it never changes. Path 0 stands for the page itself.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple[str, int, int, int]] = []
        for batch in batches:
            for host, html in zip(batch.column("host").to_pylist(), batch.column("html"), strict=True):
                page = html.as_py()
                digest = _digest(page)
                rows += [(host, digest, path, mark) for path, mark in path_marks(page)]
                if len(rows) >= TEXTS_PER_BATCH:
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows, strict=True)], TEXTS.names)
                    rows.clear()
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows, strict=True)], TEXTS.names)

    texts = pages.select("host", "html").where("html is not null").mapInArrow(run, TEXTS).distinct()
    return texts.groupBy("host", "path").agg(F.count("*").alias("pages"), F.min("mark").alias("low"), F.max("mark").alias("high"))


def host_wrappers(texts: DataFrame) -> DataFrame:
    """``host`` and ``fixed``: places of the host's wrapper that hold template text; all others are slots.

    Template text never changes, and enough of the host's different pages have
    it; what fewer have is an optional part of the article. A host whose pages
    are all alike has no slots and tells nothing, so it has no wrapper.
    """
    changes = F.col("low") != F.col("high")
    same = F.collect_list(F.when(~changes & (F.col("path") != 0) & (F.col("pages") >= FIXED_PAGES), F.struct("path", "pages")))
    hosts = texts.groupBy("host").agg(same.alias("same"), F.max(changes).alias("slots"), F.max(F.when(F.col("path") == 0, F.col("pages"))).alias("all"))
    fixed = F.transform(F.filter("same", lambda x: x["pages"] >= F.col("all") * FIXED_SHARE), lambda x: x["path"])
    return hosts.where("slots").select("host", fixed.alias("fixed")).where("size(fixed) > 0")


def _joined(pieces: list[tuple[Element, str]], fixed: frozenset[int] | set[int] = frozenset()) -> str:
    return " ".join("".join(text if element.path not in fixed else " " for element, text in pieces).split())


def main_text(html: str | None, fixed: frozenset[int] | set[int] = frozenset()) -> str:
    """The article's text of a whole page, given the places that its host's wrapper fixes.

    The text is what fills the slots, all other places. Where the page marks its
    article, those slots are the article's that ``article`` elements hold, with
    all of ``main`` if that holds one, or else those in ``main``. A marked article
    is whole, even where versions of a page repeat a headline. The mark is no
    article's if the other slots have more than ``TEASER`` times as much text, or
    just more if the marked part fills no slot. White space becomes single spaces.
    """
    pieces = page_texts(html or "")
    parts = {part: [piece for piece in pieces if part in piece[0].marks] for part in ("article", "main")}
    has_article = any(text.strip() for _, text in parts["article"])
    within = has_article and any("main" in element.marks for element, _ in parts["article"])
    marked = [piece for piece in pieces if piece[0].marks] if within else parts["article"] if has_article else parts["main"]
    text = _joined(marked)
    chosen = set(map(id, (element for element, _ in marked)))
    others = _joined([piece for piece in pieces if id(piece[0]) not in chosen], fixed)
    if text and len(others) <= len(text) * (TEASER if _joined(marked, fixed) else 1):
        return text
    return _joined(pieces, fixed)


def extract_pages(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Main text of every page, from its whole HTML.

    Returns ``page_id``, ``url`` and ``text``, one row per row of ``pages``.
    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles
    and comments are left out; character references are decoded. Null or empty
    HTML, and pages without an article, give an empty text; an empty table gives
    no rows, and repeated rows each give the same text. Every page meets the
    wrapper of its host, learnt from all the host's pages; pages without a host
    share one. Other columns are ignored.
    """
    rows = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"), split_url(F.col(url_col))[0].alias("host"))
    rows = rows.withColumn("host", F.coalesce("host", F.lit("")))
    result = T.StructType([rows.schema["page_id"], rows.schema["url"], T.StructField("text", T.StringType())])

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py(), set(fixed.as_py() or ())) for html, fixed in zip(batch.column("html"), batch.column("fixed"), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], result.names)

    wrappers = saved(host_wrappers(host_texts(rows)))
    if (wrappers.agg(F.sum(F.size("fixed"))).first()[0] or 0) <= SMALL_WRAPPERS:
        met = rows.join(F.broadcast(wrappers), "host", "left")
    else:
        parts = wrappers.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(HOST_PARTS - 1))))
        met = rows.withColumn("part", F.pmod(F.xxhash64("page_id", "url"), F.lit(HOST_PARTS)).cast("int")).join(parts, ["host", "part"], "left")
    return met.select("page_id", "url", "html", "fixed").mapInArrow(fill, result)
