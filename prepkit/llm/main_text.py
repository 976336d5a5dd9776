"""Main text of web pages, cleaned with site style trees.

Pages of a site share templates.  Merging their element trees by path gives a site
style tree (Yi, Liu and Li, 2003): per node, how many pages have it, in how many
presentations (sequences of child elements) and with which contents.  A node that
looks and reads the same from page to page has low entropy-based importance: it is
furniture, and its text is removed from every page.

What a page says about itself comes first: elements that are navigation, notices,
forms and the like by name or class are left out, and if a page marks its article,
only that is read.  The style tree finds what the markup doesn't tell.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from prepkit.session import table_path

#: Pages of a site that must have a node before it can be judged, and the importance below which it goes.
LEAST_PAGES, LEAST_IMPORTANCE = 8, 0.2
#: Part of a node's importance that comes from its contents; the rest is that of its presentation.
CONTENT_WEIGHT = 0.9

_TOKENS = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|textarea|title|svg|iframe|noscript|template|select)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<[!?][^>]*(?:>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:[^>\"']++|\"[^\"]*\"|'[^']*')*+)(?:>|\Z)"
    r"|</?[a-z][^>]*(?:>|\Z)|([^<]+|<)", re.S | re.I)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_NUMBER = re.compile(r"\d\d").search
_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
_BLOCKS = set("address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
              "footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol p pre section summary table "
              "tbody td tfoot th thead tr ul".split())
#: Elements that end where the next of the same kind begins.
_SIBLINGS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th")}
_FURNITURE_TAGS = set("head nav footer aside form button menu dialog".split())
_FURNITURE_NAMES = set(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "copyright disqus footer login masthead menu modal nav navbar navigation newsletter notice notices pagination pager popup "
    "promo promotion recommended related replies share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split())
#: Words that begin a name which tells what a page has or lacks, as in "has-sidebar".
_STATES = set("has have hide is no not show with without".split())
#: Elements whose names speak of the whole page, and those in which names speak of program code.
_PAGE_TAGS, _CODE_TAGS = {"html", "body"}, {"pre", "code"}
_ARTICLE_TAGS = {"article", "main"}
#: A site's pages are dealt out in parts of SITE_PAGES pages, or of one SITE_SHARES-th of all pages if that is more.
SITE_PAGES = 1_000
SITE_SHARES = 10_000


class _Element:
    """An open element: its path in the style tree, and whether its text counts."""

    __slots__ = ("tag", "path", "furniture", "article", "code", "children")

    def __init__(self, tag: str, attributes: str, parent: "_Element | None"):
        named = " ".join(a or b or c for a, b, c in _NAMES.findall(attributes)) if attributes else ""
        self.code = bool(parent and parent.code) or tag in _CODE_TAGS
        parts: set[str] = set()
        if named and not self.code and tag not in _PAGE_TAGS:
            for name in named.split():
                words = [p.lower() for p in _NAME_PARTS.findall(name)]
                if words and words[0] not in _STATES:
                    parts.update(words)
        self.tag = tag
        # Names with long numbers tell single pages and elements apart, not kinds of them.
        kind = " ".join(n for n in named.split() if not _NUMBER(n))
        self.path = f"{parent.path if parent else ''}/{tag}.{kind}"
        self.article = bool(parent and parent.article) or tag in _ARTICLE_TAGS or "role=\"main\"" in attributes
        self.furniture = bool(parent and parent.furniture) or tag in _FURNITURE_TAGS or bool(parts & _FURNITURE_NAMES) \
            or (not self.article and (tag == "header" or "header" in parts))
        self.children: list[str] = []


def text_blocks(page: str | None) -> tuple[list[tuple[str, bool, str]], dict[str, str]]:
    """Blocks of a page's text outside its declared furniture, and how its elements are presented.

    A block is (path, whether it belongs to an article, text with character references decoded and white space
    made single spaces).  Presentations are per path the tags of the child elements.
    """
    top = _Element("", "", None)
    stack, blocks, looks, parts = [top], [], {}, []

    def finish() -> None:
        if parts:
            text = " ".join("".join(parts).split())
            parts.clear()
            if text and not stack[-1].furniture:
                holder = next(e for e in reversed(stack) if e.tag in _BLOCKS or e is top)
                blocks.append((holder.path, holder.article, text))

    def close(depth: int) -> None:
        while len(stack) > depth:
            element = stack.pop()
            looks[element.path] = " ".join(element.children)

    for match in _TOKENS.finditer(page or ""):
        raw, ending, tag, attributes, text = match.groups()
        if text is not None:
            if not stack[-1].furniture:
                parts.append(html.unescape(text))
            continue
        if tag is None:
            continue
        tag = tag.lower()
        if tag == "br":
            parts.append(" ")
            continue
        if tag in _BLOCKS:
            finish()
        if ending:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].tag == tag), None)
            if depth:
                close(depth)
            continue
        if tag in _VOID:
            continue
        ends = _SIBLINGS.get(tag, ()) + (("p",) if tag in _BLOCKS else ())
        for i in range(len(stack) - 1, 0, -1):
            if stack[i].tag in ends:
                close(i)
                break
            if stack[i].tag in _BLOCKS:
                break
        stack[-1].children.append(tag)
        stack.append(_Element(tag, attributes, stack[-1]))
    finish()
    close(1)
    if any(article for _, article, _ in blocks):
        blocks = [b for b in blocks if b[1]]
    return blocks, looks


def _number(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode("utf-8", "surrogatepass")) - (1 << 63)


def _style_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(site, node, look, content) of each page: one row per node's look, and one per different content."""
    for batch in batches:
        rows = []
        for site, page in zip(batch.column("site").to_pylist(), batch.column("html")):
            blocks, looks = text_blocks(page.as_py())
            nodes = {path: _number(path) for path, _, _ in blocks}
            rows += [(site, node, _number(looks.get(path, "")), None) for path, node in nodes.items()]
            rows += [(site, node, None, content) for node, content in {(nodes[p], _number(t)) for p, _, t in blocks}]
        columns = list(zip(*rows)) or [()] * 4
        yield pa.record_batch([pa.array(columns[0], pa.string()), *[pa.array(c, pa.int64()) for c in columns[1:]]],
                              names=["site", "node", "look", "content"])


def furniture_nodes(pages: DataFrame) -> DataFrame:
    """(site, nodes): per site the style-tree nodes of low importance, from ``pages`` (site, html).

    With m pages having a node, its presentation counts -sum(p log_m p) over the shares p of its looks, and its
    contents 1 - mean(log_m n) over the numbers n of pages with each content.
    """
    seen = pages.mapInArrow(_style_nodes, "site string, node long, look long, content long") \
        .groupBy("site", "node", "look", "content").agg(F.count("*").alias("n"))
    pages_with = F.sum(F.when(F.col("look").isNotNull(), F.col("n")))
    n_log_n = F.sum(F.when(F.col("look").isNotNull(), F.col("n") * F.log("n")))
    contents = F.avg(F.when(F.col("content").isNotNull(), F.log("n")))
    nodes = seen.groupBy("site", "node").agg(pages_with.alias("m"), n_log_n.alias("looks"), contents.alias("contents")) \
        .where(F.col("m") >= LEAST_PAGES)
    presentation = 1 - F.col("looks") / (F.col("m") * F.log("m"))
    importance = (1 - CONTENT_WEIGHT) * presentation + CONTENT_WEIGHT * (1 - F.col("contents") / F.log("m"))
    return nodes.where(importance < LEAST_IMPORTANCE).groupBy("site").agg(F.collect_set("node").alias("nodes"))


def _main_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = []
        for page, nodes in zip(batch.column("html"), batch.column("nodes").to_pylist()):
            blocks, _ = text_blocks(page.as_py())
            furniture = set(nodes or ())
            # A page without anything of its own is a copy of other pages, not furniture.
            own = [b for b in blocks if _number(b[0]) not in furniture] if furniture else blocks
            texts.append("\n".join(text for _, _, text in own or blocks))
        yield pa.record_batch([batch.column("id"), batch.column("url"), pa.array(texts, pa.string())], names=["id", "url", "text"])


def site_of(url: Column) -> Column:
    """Host of a URL, lower-case; empty for NULL and for what has none."""
    return F.regexp_extract(F.lower(F.coalesce(url, F.lit(""))), r"^[a-z][a-z0-9+.-]*://([^/?#]*)", 1)


def large_sites(pages: DataFrame) -> DataFrame:
    """(site, parts): sites whose pages are too many for one task, at most SITE_SHARES of them."""
    part = max(pages.count() / SITE_SHARES, SITE_PAGES)
    return pages.groupBy("site").agg(F.ceil(F.count("*") / part).cast("int").alias("parts")).where(F.col("parts") > 1)


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``id_col``, ``url_col`` and ``text`` of every page: its article's blocks, one per line.

    NULL and empty pages, and pages of furniture only, have an empty text.  Unclosed and cut-off markup is read as
    browsers do.  Other columns are ignored.
    """
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), site_of(F.col(url_col)).alias("site"),
                        F.col(html_col).alias("html"))
    id_type = rows.schema["id"].dataType.simpleString()
    large = large_sites(rows)
    parts = F.coalesce("parts", F.lit(1))
    furniture = furniture_nodes(rows.select("site", "html")).join(F.broadcast(large), "site", "left") \
        .select("site", "nodes", F.explode(F.sequence(F.lit(0), parts - 1)).alias("part"))
    dealt = rows.join(F.broadcast(large), "site", "left").withColumn("part", F.pmod(F.hash("id", "url"), parts))
    return dealt.join(furniture, ["site", "part"], "left").select("id", "url", "html", "nodes") \
        .mapInArrow(_main_texts, f"id {id_type}, url string, text string") \
        .withColumnsRenamed({"id": id_col, "url": url_col})


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of all ``pages`` and its length in characters."""
    texts = extract_main_text(spark.read.parquet(table_path(tables_dir, "pages")))
    return texts.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
