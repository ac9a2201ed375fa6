"""Main text of web pages by wrapper induction.

Pages of one host come from one template. Each page is reduced to the tree of
its layout elements; the trees of same-host pages are aligned by simple tree
matching with the tree of one of them. Text blocks that are the same at one
aligned place of nearly all pages are template; any other text is content.
Elements that name themselves as menus, footers, adverts and the like are
never content, even where their text varies.

Null and empty pages have an empty text, an empty table gives no rows, and
further columns of the table are not read.
"""

from __future__ import annotations

import html as entities
import json
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property, lru_cache

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.common import corpus_table, saved
from ledgerline.llm.url_filter import host_of

# A text is template if it fills one place on so large a share of a host's different pages ...
TEMPLATE_SHARE = 0.9
# ... and these are at least so many. Inside an article, which is content by its tag, it takes more of them.
TEMPLATE_PAGES = 2
TEMPLATE_PAGES_IN_ARTICLE = 10
# Elements nested deeper become siblings at this depth, which keeps their text and bounds the tree.
MAX_DEPTH = 60

CONTAINERS = frozenset(
    "html head body main article section div nav header footer aside form ul ol dl table tbody thead tr figure details dialog"
    " button label select".split()
)
BLOCKS = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd td th pre blockquote address figcaption caption summary title hr".split())
ARTICLE_TAGS = frozenset(["article", "main"])
NOT_CONTENT_TAGS = frozenset(
    "head nav header footer aside form dialog script style noscript template svg iframe button label select textarea object".split()
)
# Words in a class, id or role that tell what an element holds ...
NOT_CONTENT_WORDS = frozenset(
    "ad ads advert adverts advertisement sponsor sponsored promo banner cookie cookies consent notice popup modal newsletter subscribe"
    " menu nav navbar navigation breadcrumb breadcrumbs header masthead footer sidebar related share social comment comments disqus"
    " replies respond complementary contentinfo search".split()
)
# ... unless the same name only describes the layout around it, as in "no-sidebar".
LAYOUT_WORDS = frozenset("no not has with without hide show layout free".split())
# Elements around the whole text: their names describe the page.
PAGE_TAGS = frozenset(["html", "body", *ARTICLE_TAGS])

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|svg|iframe|textarea|object|title)(?=[\s/>]).*?(?:</(?P=raw)\s*+>|\Z)"
    r"|<[!?][^>]*+(?:>|\Z)"
    r"""|<(?P<close>/?)(?P<tag>[a-zA-Z][^\s/>]*+)(?P<rest>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)(?P<end>>|\Z)""",
    re.S | re.I,
)
NAMES = re.compile(r"""(?<![^\s"'/])(?:class|id|role)\s*+=\s*+(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)


@dataclass
class Node:
    """A layout element with the text blocks it holds itself, or a run of sibling elements with one label."""

    tag: str
    names: str = ""
    content: bool = True
    in_article: bool = False
    children: list[Node] = field(default_factory=list)
    blocks: list[tuple[int, str]] = field(default_factory=list)

    @cached_property
    def shape(self) -> tuple:
        """Labels of this tree. Read it once the tree is whole."""
        return (f"{self.tag}.{self.names}" if self.names else self.tag, tuple(child.shape for child in self.children))

    def inner(self, found: Node) -> Node:
        """Add a child; one like the last child joins it, so that lists of any length have one shape."""
        last = self.children[-1] if self.children else None
        same = last and (last.tag, last.names, last.content, last.in_article) == (found.tag, found.names, found.content, found.in_article)
        if not same:
            self.children.append(found)
        return last if same else found


def names_other_content(names: str) -> bool:
    """Whether one of an element's names says that it holds something other than the article."""
    for name in names.lower().split():
        words = set(re.split(r"[_-]+", name))
        if words & NOT_CONTENT_WORDS and not words & LAYOUT_WORDS:
            return True
    return False


def parse(page: str | None) -> Node:
    """Layout tree of a page. Unclosed elements end with the element around them."""
    page = page or ""
    root = Node("page")
    stack, text, at, order = [root], [], 0, 0
    opened: Counter[str] = Counter()

    def end_block() -> None:
        nonlocal order
        block = " ".join(entities.unescape("".join(text)).split())
        text.clear()
        if block:
            stack[-1].blocks.append((order, block))
            order += 1

    for token in TOKEN.finditer(page):
        if token["tag"] and not token["end"]:
            # A tag that never ends is text.
            break
        text.append(page[at : token.start()])
        at = token.end()
        tag = (token["tag"] or "").lower()
        if tag in BLOCKS:
            end_block()
        elif tag in CONTAINERS:
            end_block()
            if not token["close"]:
                around = stack[-1]
                names = " ".join("".join(found) for found in NAMES.findall(token["rest"]))
                other = tag in NOT_CONTENT_TAGS or (tag not in PAGE_TAGS and names_other_content(names))
                node = Node(tag, names, around.content and not other, around.in_article or tag in ARTICLE_TAGS)
                stack.append(stack[min(len(stack), MAX_DEPTH) - 1].inner(node))
                opened[tag] += 1
            elif opened[tag]:
                closed = ""
                while closed != tag:
                    closed = stack.pop().tag
                    opened[closed] -= 1
        elif tag in ("br", "img", "input"):
            text.append(" ")
    text.append(page[at:])
    end_block()
    return root


def slots(node: Node, path: tuple[int, ...] = ()) -> Iterator[tuple[tuple[int, ...], Node]]:
    """Every node with its place in the tree of :attr:`Node.shape`."""
    yield path, node
    for place, child in enumerate(node.children):
        yield from slots(child, (*path, place))


@lru_cache(maxsize=4096)
def tree_match(a: tuple, b: tuple) -> tuple[int, tuple[tuple[tuple[int, ...], tuple[int, ...]], ...]]:
    """Simple tree matching: the largest order-keeping match of equally labelled nodes.

    Returns its size and the pairs of matched places.
    """
    if a[0] != b[0]:
        return 0, ()
    # Equal first and last children match each other in some largest match.
    first, last, shorter = 0, 0, min(len(a[1]), len(b[1]))
    while first < shorter and a[1][first] == b[1][first]:
        first += 1
    while last < shorter - first and a[1][-1 - last] == b[1][-1 - last]:
        last += 1
    left, right = a[1][first : len(a[1]) - last], b[1][first : len(b[1]) - last]
    rows, columns = len(left), len(right)
    best = [[0] * (columns + 1) for _ in range(rows + 1)]
    for i in range(1, rows + 1):
        for j in range(1, columns + 1):
            both = best[i - 1][j - 1] + tree_match(left[i - 1], right[j - 1])[0]
            best[i][j] = max(best[i - 1][j], best[i][j - 1], both)
    matched = [(i, i) for i in range(first)] + [(len(a[1]) - i, len(b[1]) - i) for i in range(1, last + 1)]
    i, j = rows, columns
    while i and j:
        if best[i][j] == best[i - 1][j]:
            i -= 1
        elif best[i][j] == best[i][j - 1]:
            j -= 1
        else:
            i, j = i - 1, j - 1
            matched.append((first + i, first + j))
    size, pairs = 1, [((), ())]
    for i, j in matched:
        inner, places = tree_match(a[1][i], b[1][j])
        size += inner
        pairs += [((i, *x), (j, *y)) for x, y in places]
    return size, tuple(pairs)


def written(shape: tuple) -> str:
    """A shape as JSON text."""
    return json.dumps(shape)


@lru_cache(maxsize=4096)
def read(shape: str) -> tuple:
    def tree(node: list) -> tuple:
        return (node[0], tuple(map(tree, node[1])))

    return tree(json.loads(shape))


def text_hash(text: str) -> int:
    return zlib.crc32(text.encode("utf-8", "replace"))


def filled_place(place: tuple[int, ...] | None, text: int) -> str:
    """A place in the host's tree with the hash of a text block found there."""
    return f"{place}={text}"


def main_text(page: str | None, reference: str | None = None, template: set[str] = frozenset(), pages: int = 0) -> str:
    """Blocks of the content elements in page order, one per line.

    ``reference`` is the host's tree, ``template`` names the constant texts in
    it (see :func:`filled_place`) and ``pages`` is the number of pages that they come from. A
    page's own text in such a place stays. If nothing but template is left, as on a host that
    serves one page under many addresses, it is kept.
    """
    root = parse(page)
    placed = [(path, node) for path, node in slots(root) if node.content and node.blocks]
    placed = [(path, node) for path, node in placed if node.in_article] or placed
    blocks = [(path, node, block) for path, node in placed for block in node.blocks]
    if reference and template:
        place = dict(tree_match(root.shape, read(reference))[1])
        blocks = [
            (path, node, block)
            for path, node, block in blocks
            if pages < (TEMPLATE_PAGES_IN_ARTICLE if node.in_article else TEMPLATE_PAGES)
            or filled_place(place.get(path), text_hash(block[1])) not in template
        ] or blocks
    return "\n".join(text for _, text in sorted(block for _, _, block in blocks))


def induce_wrappers(pages: DataFrame) -> DataFrame:
    """One row per host of ``pages (host, html)``: its reference tree and constant texts.

    The reference is the host's most frequent tree (ties: the greatest). All pages take part;
    pages with equal texts count as one, so that copies do not make an article look
    constant. Only counts per place and text are shuffled, after each
    task has added up its own, so a host with a third of all pages is no burden.
    """

    def outlined(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for host, page in zip(batch["host"], batch["html"]):
                root = parse(page)
                found = {(str(path), text_hash(text)) for path, node in slots(root) if node.content for _, text in node.blocks}
                places, texts = zip(*sorted(found)) if found else ((), ())
                rows.append((host, written(root.shape), list(places), list(texts)))
            yield pd.DataFrame(rows, columns=["host", "shape", "places", "texts"])

    outline = pages.select("host", "html").mapInPandas(
        outlined, "host string, shape string, places array<string>, texts array<long>"
    )
    outline = saved(outline.withColumn("tree", F.xxhash64("shape")).dropDuplicates(["host", "tree", "places", "texts"]), "page-outlines")
    shapes = outline.groupBy("host", "tree", "shape").agg(F.count("*").alias("n"))
    reference = shapes.groupBy("host").agg(
        F.max_by("shape", F.struct("n", "shape")).alias("reference"), F.sum("n").alias("pages")
    )

    @F.pandas_udf("map<string,string>")
    def aligned(shape: pd.Series, reference: pd.Series) -> pd.Series:
        return pd.Series(
            [{str(x): str(y) for x, y in tree_match(read(s), read(r))[1]} for s, r in zip(shape, reference)]
        )

    # Alignments are made once per host and distinct tree, not once per page.
    places = shapes.join(reference, "host").select("host", "tree", aligned("shape", "reference").alias("place"))
    constant = (
        outline.select("host", "tree", F.explode(F.arrays_zip("places", "texts")).alias("slot"))
        .groupBy("host", "tree", F.col("slot.places").alias("at"), F.col("slot.texts").alias("text"))
        .agg(F.count("*").alias("n"))
        .join(places, ["host", "tree"])
        .select("host", F.col("place")[F.col("at")].alias("slot"), "text", "n")
        .where("slot IS NOT NULL")
        .groupBy("host", "slot", "text")
        .agg(F.sum("n").alias("n"))
        .join(reference.select("host", "pages"), "host")
        .where((F.col("pages") >= TEMPLATE_PAGES) & (F.col("n") >= TEMPLATE_SHARE * F.col("pages")))
        .groupBy("host")
        .agg(F.collect_set(F.concat_ws("=", "slot", F.col("text").cast("string"))).alias("template"))
    )
    return saved(constant.join(reference, "host"), "page-wrappers")


def extract(pages: DataFrame, wrappers: DataFrame, *keep: str) -> DataFrame:
    """Add ``text``, the main text of each page, to the columns ``keep``."""

    @F.pandas_udf("string")
    def of_page(page: pd.Series, reference: pd.Series, template: pd.Series, pages: pd.Series) -> pd.Series:
        rows = zip(page, reference, template, pages)
        return pd.Series([main_text(p, r) if t is None else main_text(p, r, set(t), n) for p, r, t, n in rows], dtype=object)

    joined = pages.select(*keep, "host", "html").join(wrappers, "host", "left")
    return joined.select(*keep, of_page("html", "reference", "template", "pages").alias("text"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page; a null or empty page has an empty text."""
    pages = corpus_table(spark, tables_dir, "pages", "page_id", "url", "html").withColumn("host", host_of(F.col("url")))
    texts = extract(pages, induce_wrappers(pages), "page_id", "url")
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))
