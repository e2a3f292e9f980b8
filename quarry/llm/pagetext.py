"""Extract the main text of web pages with a style tree per site.

The elements of all pages of a host are merged by their path of tags and classes. A place
where pages keep showing the same text in the same arrangement has low entropy and is part
of the site's frame; such branches are removed wherever they stand, within an article too,
besides those that their tag or class names already mark as menus, adverts and the like.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.common import broadcast_if_small
from quarry.session import cut_lineage
from quarry.sources.tables import read_table

# Elements whose content is never read as markup, and what is never main text.
RAW = "script style noscript template textarea title xmp iframe".split()
FRAME = {*RAW, *"head nav footer aside button select option svg canvas object dialog menu".split()}
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Any other element ends a head that is still open.
IN_HEAD = {*RAW, *"head title meta link base basefont bgsound noscript template".split()}
BLOCKS = set(
    "address article aside blockquote body caption center dd details div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html legend li main nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
# An opening tag of the key also closes the nearest open one of these.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
# Words in a class, id or role that mark parts of the frame.
FRAME_WORDS = set(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus "
    "gdpr login masthead menu modal nav navbar navigation newsletter notice popup promo promoted recommended related replies reply "
    "share sharing sidebar social sponsor sponsored subscribe subscription widget".split()
)

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*+>"
    rf"|<({'|'.join(RAW)})(?=[\s/>])(?:[^>\"']|\"[^\"]*+\"|'[^']*+')*+>.*?(?:</\1\s*+>|\Z)"
    r"|<(/?)([a-zA-Z][\w:-]*+)((?:[^>\"']|\"[^\"]*+\"|'[^']*+')*+)>",
    re.S | re.I,
)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)

# Places below this importance are part of the frame, if enough pages show them.
MIN_IMPORTANCE = 0.3
MIN_PAGES = 5

# Text within article or main weighs more when the parts of a page are compared.
ARTICLE_WEIGHT = 4
# A name marks a larger part than this (in weighted characters) as frame only if it holds
# little of the page, or if its importance is below the second figure.
SMALL_PART = 200
MARKED_IMPORTANCE = 0.7


class _Element:
    __slots__ = ("tag", "path", "up", "frame", "marked", "main", "text", "weight", "shape")

    def __init__(self, tag: str, path: int, up: _Element | None, frame: bool, marked: bool, main: bool, text: int, weight: int):
        self.tag, self.path, self.up, self.frame, self.marked, self.main = tag, path, up, frame, marked, main
        self.text, self.weight, self.shape = text, weight, 0


@lru_cache(maxsize=4096)
def _style(tag: str, names: str) -> tuple[str, int, bool]:
    """An element's tag with the words of its names, the hash of that, and whether a word marks it as frame."""
    words = {w for found in NAMES.findall(names) for w in re.split(r"[^a-z]+", "".join(found).lower()) if w}
    style = f"{tag}.{'.'.join(sorted(words))}"
    return style, xxhash.xxh64_intdigest(style), bool(words & FRAME_WORDS)


def _drop_marked(elements: list[_Element], removed: frozenset[int]) -> None:
    """Make those elements frame whose names say so, unless they hold the page's main text."""
    holders = set()
    articles = [e for e in elements if e.tag in ("article", "main") and e.weight and not (e.frame or e.marked)]
    for tag in ("article", "main"):
        up = max((e for e in articles if e.tag == tag), key=lambda e: e.weight, default=None)
        while up:
            holders.add(up)
            up = up.up
    total = elements[0].weight
    for e in elements:
        if e.tag == "form":
            # Some sites put the whole page into a form.
            e.frame = e.frame or (e not in holders and 2 * e.weight <= total)
            continue
        if not e.marked or e.frame or e.tag in ("html", "body") or e in holders:
            continue
        if e.weight <= SMALL_PART:
            # Of two short texts, the one in an article is the story.
            e.frame = bool(articles) or 2 * e.weight <= total
        else:
            e.frame = 4 * e.weight <= total or (2 * e.weight <= total and ~e.path in removed)


def read_page(page: str | None, removed: frozenset[int] = frozenset()) -> tuple[list[str], list[tuple[int, int, int]]]:
    """The text blocks of a page, and its elements outside the frame as (path, text, arrangement).

    ``removed`` names what the site repeats and is left out: a path stands for all its
    elements, a path combined with a text (by exclusive or) for those with that text,
    and the complement of a path confirms that names may mark it as frame. The page itself
    is the element with path 0.
    """
    root = _Element("", 0, None, False, False, False, 0, 0)
    stack, elements, blocks = [root], [root], []
    current: list[str] = []
    seen = weight = 0  # sums of text hashes and lengths, so that those of an element are differences

    def flush() -> None:
        text = " ".join("".join(current).split())
        current.clear()
        if text and not stack[-1].frame:
            blocks.append((text, stack[-1]))

    def close() -> None:
        element = stack.pop()
        element.text = (seen - element.text) & 0x7FFFFFFFFFFFFFFF
        element.weight = weight - element.weight

    def take(text: str) -> None:
        nonlocal seen, weight
        if text and not stack[-1].frame:
            current.append(html.unescape(text))
            if not text.isspace():
                seen += xxhash.xxh64_intdigest(text.strip())
                weight += len(text) * (ARTICLE_WEIGHT if stack[-1].main else 1)

    at, page = 0, page or ""
    for token in TOKEN.finditer(page):
        take(page[at : token.start()])
        at = token.end()
        end, tag, names = token[2], token[3], token[4]
        if not tag:
            continue
        tag = tag.lower()
        if tag in BLOCKS or tag == "br":
            if tag == "br":
                current.append(" ")
            else:
                flush()
        if end:
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth].tag == tag:
                    flush() if tag in BLOCKS else None
                    while len(stack) > depth:
                        close()
                    break
            continue
        if tag in VOID or (tag in ("svg", "math") and names.endswith("/")):
            continue
        if tag not in IN_HEAD:
            for depth in (1, 2):
                if len(stack) > depth and stack[depth].tag == "head":
                    flush()
                    while len(stack) > depth:
                        close()
        closes = CLOSES.get(tag) or ({"p"} if tag in BLOCKS else None)
        if closes:
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth].tag in closes:
                    while len(stack) > depth:
                        close()
                    break
                if stack[depth].tag in BLOCKS:
                    break
        up = stack[-1]
        style, style_hash, marked = _style(tag, names)
        path = xxhash.xxh64_intdigest(style, up.path) >> 1
        up.shape = (up.shape * 31 + style_hash) & 0x7FFFFFFFFFFFFFFF
        main = up.main or tag in ("article", "main")
        # A header within an article holds its heading; elsewhere it belongs to the site.
        frame = up.frame or tag in FRAME or (tag == "header" and not main)
        stack.append(_Element(tag, path, up, frame, marked, main, seen, weight))
        elements.append(stack[-1])
    take(page[at:])
    flush()
    while stack:
        close()
    places = [(e.path, e.text, e.shape) for e in elements if not e.frame]
    _drop_marked(elements, removed)
    for e in elements[1:]:
        e.frame = e.frame or e.up.frame or e.path in removed or e.path ^ e.text in removed
    return [text for text, e in blocks if not e.frame], places


def _places(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for host, page in zip(batch["host"], batch["html"]):
            # A text that one page repeats at a place is still one page's text.
            once = {(path, text): shape for path, text, shape in read_page(page)[1]}
            rows.extend((host, path, text, shape) for (path, text), shape in once.items())
        yield pd.DataFrame(rows, columns=["host", "path", "text", "shape"])


def _entropy(places: DataFrame, what: str) -> DataFrame:
    """Per host and path the entropy of ``what``, from 0 (always the same) to 1 (always new)."""
    counts = places.groupBy("host", "path", what).agg(F.count("*").alias("n"))
    sums = counts.groupBy("host", "path").agg(F.sum("n").alias("total"), F.sum(F.col("n") * F.log("n")).alias("nlogn"))
    entropy = 1 - F.col("nlogn") / (F.col("total") * F.log("total"))
    return sums.select("host", "path", "total", F.when(F.col("total") > 1, entropy).otherwise(1.0).alias(f"{what}_entropy"))


def site_frames(pages: DataFrame, min_importance: float = MIN_IMPORTANCE, min_pages: int = MIN_PAGES) -> DataFrame:
    """Per ``host`` of ``pages`` (``host``, ``html``) what is ``removed``, as ``read_page`` takes it.

    A place's importance is the mean entropy of its texts and of the arrangement of its
    children; a place without children has only its texts. Unimportant places go, and so
    do elements whose text most pages show at the same place, such as a notice among the
    paragraphs of every article. Identical pages count once.
    """
    distinct = pages.where("host is not null and html is not null").distinct()
    places = cut_lineage(distinct.mapInPandas(_places, "host string, path long, text long, shape long"), "places")
    both = _entropy(places, "text").join(_entropy(places, "shape").drop("total"), ["host", "path"])
    leaves = places.groupBy("host", "path").agg((F.max("shape") == 0).alias("leaf"))
    importance = F.when(F.col("leaf"), F.col("text_entropy")).otherwise((F.col("text_entropy") + F.col("shape_entropy")) / 2)
    judged = both.join(leaves, ["host", "path"]).where((F.col("total") >= min_pages) & (F.col("path") != 0))
    key = F.when(importance < min_importance, F.col("path")).when(importance < MARKED_IMPORTANCE, F.bitwise_not("path"))
    low = judged.select("host", key.alias("path")).where("path is not null")
    shown = places.where("text != 0 and path != 0").groupBy("host", "path", "text").agg(F.count("*").alias("shown"))
    n_pages = places.where("path = 0").groupBy("host").agg(F.count("*").alias("n_pages"))
    often = shown.where(F.col("shown") >= min_pages).join(n_pages, "host").where("2 * shown > n_pages")
    removed = low.union(often.select("host", F.col("path").bitwiseXOR(F.col("text"))))
    return removed.groupBy("host").agg(F.collect_set("path").alias("removed"))


def _texts():
    @F.pandas_udf("string")
    def texts(pages: pd.Series, removed: pd.Series) -> pd.Series:
        known: dict[bytes, frozenset[int]] = {}

        def paths(found) -> frozenset[int]:
            if found is None:
                return frozenset()
            key = np.asarray(found, np.int64).tobytes()
            if key not in known:
                known[key] = frozenset(np.asarray(found).tolist())
            return known[key]

        return pd.Series(["\n\n".join(read_page(p, paths(r))[0]) for p, r in zip(pages, removed)], dtype=object)

    return texts


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Per row of ``pages`` its id, url, main ``text`` and ``n_chars``.

    Character references are decoded, white space within a block becomes one space, and
    blocks are joined in page order by an empty line.

    Defined cases: null or empty pages, and pages that are all frame, have an empty text;
    a page without a host in its url is judged by its own markup; repeated rows each get
    their text; an empty table gives an empty result; further columns play no part.
    """
    host = F.lower(F.regexp_extract(F.col(f"`{url_col}`"), r"^[^/]*//([^/?#]+)", 1))
    rows = pages.select(
        F.col(f"`{id_col}`").alias("id"), F.col(f"`{url_col}`").alias("url"),
        F.when(host != "", host).alias("host"), F.col(f"`{html_col}`").alias("html"),
    )
    frames = cut_lineage(site_frames(rows.select("host", "html")), "site-frames")
    found = rows.join(broadcast_if_small(frames), "host", "left").select("id", "url", _texts()("html", "removed").alias("text"))
    return found.select(F.col("id").alias(id_col), F.col("url").alias(url_col), "text", F.char_length("text").cast("long").alias("n_chars"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return extract_main_text(read_table(spark, folder, "pages"))
