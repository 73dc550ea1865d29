"""Main text of web pages, cleaned with a style tree per site.

The element trees of all pages of a host are merged into one tree of styles
(tag and class names from the root down). Each style has two sides. Its
presentation tells what it is for: menus, headers, footers, sidebars, forms
and the like never hold main text. Its content is rated by entropy: a branch
that repeats the same few texts on page after page matters little, whatever
it is called. Branches of low importance are removed from every page. This does
not hold inside an article element: what articles repeat there, such as standing
subheadings, is their own text.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from html import unescape
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwise.llm.url_filter import host_and_path
from clickwise.llm.words import pieces
from clickwise.session import fresh_path, ship_package

#: Elements without main text.
FURNITURE = frozenset("""nav header footer aside form menu dialog button select option textarea datalist
    script style noscript template head title iframe object svg canvas audio video""".split())
#: Elements whose content is not markup.
RAW = frozenset("script style textarea title noscript iframe template".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements within a line of text; all others start a new block.
INLINE = frozenset("""a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp
    small span strike strong sub sup time tt u var wbr img""".split())
#: Names that mark what readers add or other articles; an article element inside does not hold the page's text.
FOREIGN = re.compile(r"(?<![a-z])(comments?|disqus|discussion|repl(y|ies)|respond|related|recommend\w*|teasers?|sidebar|widgets?)(?![a-z])")
#: Names of other page furniture.
NAMED = re.compile(r"(?<![a-z])(ads?|advert\w*|banner|breadcrumbs?|cookies?|consent|footer|masthead|menu|modal|nav|navbar|navigation|"
                   r"newsletter|notices?|notification|popup|promo\w*|search|shar(e|ing)|signup|skip|social|sponsor\w*|subscribe|toolbar|"
                   r"topbar|contentinfo|complementary|dialog|alert)(?![a-z])")
#: Names that tell how a page is laid out or whether comments are open, not what an element holds.
STATES = re.compile(r"(?<!\S)(?:(?:no|has|with|without)-\S+|\S+-(?:open|closed|enabled|disabled))(?!\S)")
TAG = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|</?[!?a-zA-Z][^>]*>", re.S)
NAMES = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
HIDDEN = re.compile(r"(?:^|\s)hidden(?:\s|=|$)|display\s*:\s*none|aria-hidden\s*=\s*[\"']?true", re.I)
LEAST_PAGES = 8
LEAST_IMPORTANCE = 0.25


def branches(html: str) -> list[tuple[int, int, str]]:
    """Text pieces outside page furniture: (style, kind of container, text).

    The container is 2 inside an article, 1 inside the main element, else 0.
    A piece that starts a new block begins with a space.
    """
    # Open elements: tag, style, container, excluded (2 where even an article inside is foreign).
    stack, out, at, gap = [("", 0, 0, 0)], [], 0, ""
    size, low = len(html), None

    def text(a: int, b: int) -> None:
        nonlocal gap
        _, style, container, excluded = stack[-1]
        if b > a and not excluded:
            out.append((style, container, gap + unescape(html[a:b])))
            gap = ""

    while at < size:
        found = TAG.search(html, at)
        if not found:
            text(at, size)
            break
        text(at, found.start())
        at = found.end()
        if not found[2]:
            continue
        tag = found[2].lower()
        if tag not in INLINE:
            gap = " "
        if found[1]:
            for i in range(len(stack) - 1, 0, -1):
                if stack[i][0] == tag:
                    del stack[i:]
                    break
            continue
        if tag in VOID:
            continue
        if tag not in INLINE and any(x[0] == "p" for x in stack[-4:]):  # a new block ends an open paragraph
            i = max(i for i, x in enumerate(stack) if x[0] == "p")
            if all(x[0] in INLINE for x in stack[i + 1:]):
                del stack[i:]
        _, style, container, excluded = stack[-1]
        names = " ".join(filter(None, (x for m in NAMES.findall(found[3]) for x in m[1:]))).lower() if found[3] else ""
        if tag in ("article", "main") or "articlebody" in names:
            excluded = excluded if excluded == 2 else 0
            container = max(container, 1 if tag == "main" else 2)
        told = "" if tag in ("html", "body") else STATES.sub("", names)
        if told and FOREIGN.search(told) or tag == "aside":
            excluded = 2
        elif not excluded and (tag in FURNITURE and not (tag == "header" and container == 2)
                               or told and tag not in ("article", "main") and NAMED.search(told)
                               or found[3] and HIDDEN.search(found[3])):
            excluded = 1
        if tag in RAW:
            low = html.lower() if low is None else low
            end = low.find(f"</{tag}", at)
            at = size if end < 0 else end
            stack.append((tag, style, container, excluded or 1))
            continue
        stack.append((tag, crc32(f"{tag}.{re.sub(r'[0-9]+', '0', names)}".encode(), style), container, excluded))
    return out


def main_branches(html: str) -> list[tuple[int, str]]:
    """(style, text) of the page's innermost kind of main container, or of the whole page without one.

    The text of an article has style 0, which is never removed.
    """
    found = branches(html)
    inner = max((container for _, container, text in found if text.strip()), default=0)
    return [(0 if container == 2 else style, text) for style, container, text in found if container == inner]


def joined(texts: list[str]) -> str:
    return " ".join("".join(texts).split())


def style_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many pages of a host show which text in which style; style 0 is the whole main text."""
    for batch in pieces(batches, "html"):
        seen: Counter = Counter()
        for host, html in zip(batch.column("host").to_pylist(), batch.column("html").to_pylist(), strict=True):
            by_style = defaultdict(list)
            for style, text in main_branches(html or ""):
                for part in {style, 0}:
                    by_style[part].append(text)
            seen.update((host, style, crc32(joined(texts).encode())) for style, texts in by_style.items())
        rows = [(*k, n) for k, n in seen.items()]
        yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(
            [pa.string(), pa.int64(), pa.int64(), pa.int64()])], ["host", "style", "content", "pages"])


def low_importance(counts: DataFrame) -> DataFrame:
    """host and its unimportant styles: on many pages, with far less varied content than the pages themselves."""
    content = counts.groupBy("host", "style", "content").agg(F.sum("pages").alias("n"))
    trees = content.groupBy("host", "style").agg(F.sum("n").alias("pages"), (
        F.log(F.sum("n")) - F.sum(F.col("n") * F.log("n")) / F.sum("n")).alias("entropy"))
    trees = trees.withColumn("importance", F.col("entropy") / F.log(F.greatest("pages", F.lit(2))))
    whole = trees.filter("style = 0").select("host", F.col("importance").alias("usual"))
    return (trees.filter((F.col("style") != 0) & (F.col("pages") >= LEAST_PAGES)).join(whole, "host")
            .filter(F.col("importance") < LEAST_IMPORTANCE * F.col("usual")).groupBy("host").agg(F.collect_set("style").alias("removed")))


def main_text(pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html") -> DataFrame:
    """One row per page: page_id, url, text (empty if there is none) and n_chars.

    Character references are decoded, white space becomes one space, and
    blocks are joined in page order by one space. A null page is empty. Pages
    without a host form one site. Repeated rows give equal results. An empty
    table gives no rows. Other columns are not read.
    """
    spark = pages.sparkSession
    ship_package(spark)
    root = fresh_path(spark, "style-trees")
    rows = pages.select(F.col(id_column).cast("long").alias("page_id"), F.col(url_column).alias("url"),
                        host_and_path(F.col(url_column))[0].alias("host"), F.col(html_column).alias("html"))
    low_importance(rows.select("host", "html").mapInArrow(style_counts, "host string, style long, content long, pages long")).write.parquet(root)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "html"):
            texts = []
            for html, removed in zip(batch.column("html").to_pylist(), batch.column("removed").to_pylist(), strict=True):
                removed = set(removed or ())
                texts.append(joined([text if style not in removed else " " for style, text in main_branches(html or "")]))
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()),
                                              pa.array(list(map(len, texts)), pa.int64())], ["page_id", "url", "text", "n_chars"])

    return rows.join(spark.read.parquet(root), "host", "left").select("page_id", "url", "html", "removed").mapInArrow(
        extract, "page_id long, url string, text string, n_chars long")
