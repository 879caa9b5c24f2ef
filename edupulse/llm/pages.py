"""Main text of web pages: templates are found by counting element subtrees per site."""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from edupulse.llm.tables import saved

#: A comment or declaration, or a tag with its attributes; the last may be cut off at the end of the page.
TAG = re.compile(r"""<(?:!--.*?(?:-->|\Z)|[!?][^>]*(?:>|\Z)|(/?)([a-zA-Z][^\s/>]*)((?:[^>"']+|"[^"]*(?:"|\Z)|'[^']*(?:'|\Z))*)(?:>|\Z))""", re.S)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is no markup.
RAW = frozenset("script style textarea title noscript iframe template xmp noembed noframes".split())
#: Elements that never hold the text of an article.
ASIDE = frozenset("nav footer aside form button select dialog menu svg math object canvas audio video head".split()) | RAW
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark meter output picture q rp rt ruby s samp small span strike strong sub sup time tt u var wbr br".split())
#: Words in a class, id or role that name something beside the article.
BESIDE = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner navigation nav navbar menu breadcrumb breadcrumbs sidebar complementary "
    "contentinfo footer masthead cookie cookies consent gdpr notice notices alert popup modal overlay newsletter subscribe signup login search share sharing social related "
    "comment comments disqus replies respond".split()
)
#: Words that such a name may hold besides; any other word (`has-sidebar`, `how-to-search`) makes it tell something else.
PLAIN = frozenset(
    "area bar block bottom box button buttons card col column container content entry fixed form global group header holder icons inner item items "
    "left link links list main media menu mobile outer page panel placeholder post posts primary right row secondary section site slot sticky strip text title toolbar top unit widget widgets wrap wrapper".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: An open element of the first kind ends where one of the second begins.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "option": {"option"}}


@dataclass(slots=True)
class Element:
    """An open or closed element; `hash` covers its tag, its text and its children. One `around` a marked article is no template.

    `article` is the number of the innermost marked article (`article`, `main`) that holds the element or is it, or 0.
    """

    tag: str
    parent: int
    beside: bool
    article: int
    parts: list = field(default_factory=list)
    hash: int = 0
    around: bool = False


def is_beside(name: str) -> bool:
    """Whether a class, id or role as a whole names something beside the article, like `site-footer` or `ad box`."""
    words = {w for w in re.split(r"[^a-z]+", name.lower()) if len(w) > 1}
    return not BESIDE.isdisjoint(words) and words <= BESIDE | PLAIN


def parse(page: str) -> tuple[list[Element], list[tuple[int, str]]]:
    """All elements of a page, and its blocks of text in order, each with the element it began in."""
    elements = [Element("", -1, False, 0)]
    stack, blocks, text, owner = [0], [], [], 0

    def flush() -> None:
        if text and (block := " ".join(html.unescape("".join(text)).split())):
            blocks.append((owner, block))
        text.clear()

    def close(depth: int) -> None:
        while len(stack) > depth:
            done = elements[stack.pop()]
            done.hash = xxh3_64_intdigest("\x1f".join([done.tag, *done.parts])) >> 1
            elements[done.parent].parts.append(str(done.hash))

    def add(piece: str) -> None:
        nonlocal owner
        if not text:
            owner = stack[-1]
        text.append(piece)
        if piece := piece.strip():
            elements[stack[-1]].parts.append(piece)

    at = 0
    while found := TAG.search(page, at):
        if found.start() > at:
            add(page[at : found.start()])
        at = found.end()
        ends, tag, attributes = found.groups()
        if tag is None:
            continue
        tag = tag.lower()
        if tag == "br":
            add(" ")
            continue
        if tag not in INLINE:
            flush()
        if ends:
            for depth in range(len(stack) - 1, 0, -1):
                if elements[stack[depth]].tag == tag:
                    close(depth)
                    break
            continue
        if tag in VOID:
            continue
        parent = elements[stack[-1]]
        if tag in CLOSES.get(parent.tag, ()) or parent.tag == "p" and tag not in INLINE:
            close(len(stack) - 1)
            parent = elements[stack[-1]]
        beside = parent.beside or tag in ASIDE or tag == "header" and not parent.article
        if attributes and not beside and tag not in ("html", "body") and tag not in HEADINGS:
            beside = any(is_beside(name) for names in NAMES.findall(attributes) for name in names.split())
        elements.append(Element(tag, stack[-1], beside, len(elements) if tag in ("article", "main") else parent.article))
        if tag in ("article", "main") and not beside:
            for k in stack:
                elements[k].around = True
        stack.append(len(elements) - 1)
        if tag in RAW and not attributes.endswith("/"):
            stop = re.compile(rf"</{re.escape(tag)}\b", re.I).search(page, at)
            at = stop.start() if stop else len(page)
    if at < len(page):
        add(page[at:])
    flush()
    close(1)
    return elements, blocks


def site_subtrees(elements: list[Element], blocks: list[tuple[int, str]]) -> dict[int, int]:
    """Hashes of the elements that may be part of a template, each with a hash of the text it counts once for.

    That is the text of the article around it, or of the page outside articles. Only the
    nearest block element of each block of text is listed: where a larger subtree recurs, so
    do those in it. Marked articles and what is around them are left out.
    """
    inside: dict[int, list[str]] = {0: [text for _, text in blocks]}
    for k, text in blocks:
        article = 0 if elements[k].beside else elements[k].article
        while article:
            inside.setdefault(article, []).append(text)
            article = elements[elements[article].parent].article
    counted = {article: xxh3_64_intdigest("\n".join(texts)) >> 1 for article, texts in inside.items()}
    found: dict[int, int] = {}
    for k, _ in blocks:
        while elements[k].tag in INLINE:
            k = elements[k].parent
        e = elements[k]
        if not e.around and e.tag not in ("", "html", "body", "article", "main"):
            once = counted.get(e.article, counted[0])
            found[e.hash] = min(found.get(e.hash, once), once)
    return found


def main_text(elements: list[Element], blocks: list[tuple[int, str]], templates: frozenset[int]) -> str:
    """The blocks under no template subtree and beside no article, one on a line.

    Within marked articles, templates go from the beginning and the end only, where site notices stand: what recurs
    between, like the headings of a recipe, belongs to the article, and so does a heading at either end. Where
    template subtrees make up half of it or more, it is one of many near copies and stays whole.
    """
    repeated = [False] * len(elements)
    for k, e in enumerate(elements[1:], 1):
        repeated[k] = repeated[e.parent] or not e.around and e.hash in templates
    left = [(k, text) for k, text in blocks if not elements[k].beside]
    if not any(e.article and not e.beside for e in elements):
        return "\n".join(text for k, text in left if not repeated[k])
    left = [(k, text) for k, text in left if elements[k].article]
    if 2 * sum(len(text) for k, text in left if repeated[k]) < sum(len(text) for _, text in left):
        own = [n for n, (k, _) in enumerate(left) if not repeated[k] or elements[k].tag in HEADINGS and not repeated[elements[k].parent]]
        left = left[own[0] : own[-1] + 1]
    return "\n".join(text for _, text in left)


def _subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each page's subtrees, combined with its site, and the texts they count for; the site alone stands for all its pages."""
    for batch in batches:
        pages, keys, once = [], [], []
        for k, (page, site) in enumerate(zip(batch.column("html").to_pylist(), batch.column("site").to_pylist(), strict=True)):
            elements, blocks = parse(page or "")
            found = {0: xxh3_64_intdigest("\n".join(t for _, t in blocks)) >> 1} | site_subtrees(elements, blocks)
            pages += [k] * len(found)
            keys += [subtree ^ site for subtree in found]
            once += found.values()
        yield pa.RecordBatch.from_arrays([batch.column("page").take(pa.array(pages, pa.int64())), pa.array(keys, pa.int64()), pa.array(once, pa.int64())], ["page", "subtree", "once"])


def _extract(share: float):
    """A function that makes the text of each page, given how many pages of its site have each of its subtrees."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for page, site, found in zip(*(batch.column(c).to_pylist() for c in ("html", "site", "found")), strict=True):
                count = {f["subtree"] ^ site: f["count"] for f in found or ()}
                least = share * count.pop(0, 0)
                texts.append(main_text(*parse(page or ""), frozenset(s for s, n in count.items() if n >= least)))
            yield pa.RecordBatch.from_arrays([batch.column("page"), batch.column("url"), pa.array(texts, pa.string())], ["page", "url", "text"])

    return run


def extract_articles(pages: DataFrame, key: str = "page_id", url: str = "url", html: str = "html", min_pages: int = 10, min_share: float = 0.25) -> DataFrame:
    """Main text of every page: (page_id, url, text), with an empty text where there is none.

    1. Each page's element subtrees are hashed by tag, text and children, inside marked
       articles (`article`, `main`) as well as outside.
    2. A subtree found on `min_pages` different pages of a host, and on `min_share` of all its
       different pages, is part of its template: on a large host, paragraphs and headings of
       articles recur on many pages, but on a small share of them. Pages with equal text count
       once, and so do marked articles with equal text, so copies are no template.
    3. Template subtrees are deleted, as are elements that by tag, class, id or role hold
       menus, headers, footers, sidebars, notices, adverts, forms, scripts or comments.
       Where a page marks its article, the article alone is kept. One that is half template or
       more stays whole: it is a near copy of many others.

    White space within a block becomes one space; blocks stand on lines of their own. Null
    html is an empty page; pages without a readable host are counted together. Keys should
    be unique; other columns are not read.
    """
    site = F.xxhash64(F.lower(F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"^[^/?#]*//([^/?#]*)", 1)))
    rows = pages.select(F.col(key).alias("page"), F.col(url).alias("url"), site.alias("site"), F.col(html).alias("html"))
    kind = dict(rows.dtypes)["page"]
    each = rows.select("page", "site", "html").mapInArrow(_subtrees, f"page {kind}, subtree long, once long")
    # kept as a table, whose size tells whether the pages' subtrees must be dealt out to look them up
    frequent = saved(each.groupBy("subtree", "once").agg(F.lit(1)).groupBy("subtree").count().where(F.col("count") >= min_pages))
    own = each.join(frequent, "subtree").groupBy("page").agg(F.collect_set(F.struct("subtree", "count")).alias("found"))
    return rows.join(own, "page", "left").select("page", "url", "site", "html", "found").mapInArrow(_extract(min_share), f"page {kind}, url string, text string").withColumnRenamed("page", key)


def page_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page and its length in code points."""
    return extract_articles(spark.read.parquet(f"{folder}/pages.parquet")).withColumn("n_chars", F.length("text").cast("long"))
