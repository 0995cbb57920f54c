"""Main text of web pages by wrapper induction.

Every page lists its blocks outside articles by path and text. A block that recurs on
pages of its host with different articles is template; copies of one article count once, and no page
votes on the block that holds its own longest text. The slot with most other text is
the content. Navigation, notices, forms and the like are left out by their tags, roles and class names,
also on hosts with a single page.
"""

from __future__ import annotations

import html
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cashcast.operators.joins import join_small
from cashcast.storage import cut_lineage

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
RAW = frozenset("script style textarea title noscript iframe".split())
INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i ins kbd mark q s samp small span strong sub sup time tt u var wbr".split())
SKIPPED = RAW | frozenset("nav footer aside form button select template svg canvas dialog menu object head".split())
#: Elements whose start ends an open element of the tags given.
CLOSES = {
    **dict.fromkeys("p div ul ol dl table section article header footer nav aside h1 h2 h3 h4 h5 h6 pre form blockquote figure main hr".split(), {"p"}),
    "li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th", "p"},
    "td": {"td", "th", "p"}, "th": {"td", "th", "p"}, "option": {"option"},
}
#: Elements past which an implied or stray end tag does not reach.
SCOPE = frozenset("article section div main aside nav header footer ul ol dl table body html form blockquote".split())
#: Words that name a part that is not the article, in a class, an id or a role.
BOILERPLATE = frozenset(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies disqus footer "
    "masthead menu modal nav navbar navigation newsletter notice popup promo promotion related replies respond search share sharing sidebar social sponsor "
    "sponsored subscribe toolbar widget".split()
)
#: Words that may stand beside them. A name with any other word, such as "no-comments" or "notice-period", names something else.
BESIDE = frozenset(
    "area articles bar block bottom box buttons container content form global header icons inner item items left links list main page panel posts primary "
    "right section secondary site top wrap wrapper".split()
)
#: Elements that are never left out for their names, which tell about parts of them.
NEVER_SKIPPED = frozenset("html body main article".split())
TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)|<[!?][^>]*(?:>|\Z)", re.S)
#: What follows a tag's name, up to its end. Quotes count only where a value starts; a tag that never ends takes the rest of the page.
ATTRIBUTES = re.compile(r"((?:[^>=]|=\s*(?:\"[^\"]*(?:\"|\Z)|'[^']*(?:'|\Z)|[^\s>\"'][^\s>]*|))*+)(?:>|\Z)")
NAMED = re.compile(r"(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
#: Elements nested deeper become siblings, as in browsers. It bounds the recursion over a page's tree.
DEEPEST = 200
HOST = r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//([^/?#]*)"
TEMPLATE_ROWS = 20_000
#: A block is template if at least this share of its host's different articles, and two, stand beside it.
RECURS = 0.2
#: An inner element is the content if it holds this share of the outer one's own text.
MOST = 0.7


@lru_cache(1 << 14)
def names_boilerplate(names: str) -> bool:
    """Whether one of the names, parted by spaces, stands for a part that is not the article."""
    for name in names.split():
        words = set(re.split("[_-]+", name)) - {""}
        if words & BOILERPLATE and words <= BOILERPLATE | BESIDE:
            return True
    return False


class Node:
    """An element or, with tag None, a run of text."""

    __slots__ = ("block", "children", "mark", "skipped", "tag", "text")

    def __init__(self, tag: str | None, text: str = "", skipped: bool = False):
        self.tag, self.text, self.skipped, self.children, self.mark, self.block = tag, text, skipped, [], 0, 0


def parse(page: str) -> Node:
    """The page's tree. Tags left open end with their parent; stray end tags are ignored."""
    root = Node("html")
    stack, too_deep = [root], Counter()
    at, end = 0, len(page)
    while at < end:
        token = TOKEN.search(page, at)
        stop = token.start() if token else end
        if stop > at:
            stack[-1].children.append(Node(None, html.unescape(page[at:stop])))
        if not token:
            break
        at = token.end()
        closing, tag = token.group(1), (token.group(2) or "").lower()
        if not tag:
            continue
        ended = ATTRIBUTES.match(page, at)
        at, attributes = ended.end(), ended.group(1)
        if closing:
            if too_deep[tag]:
                too_deep[tag] -= 1
                continue
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth].tag == tag:
                    del stack[depth:]
                    break
                if stack[depth].tag in SCOPE and tag not in SCOPE:
                    break
            continue
        if tag in CLOSES:
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth].tag in CLOSES[tag]:
                    del stack[depth:]
                    break
                if stack[depth].tag in SCOPE:
                    break
        names = " ".join(filter(None, (x for found in NAMED.findall(attributes) for x in found))) if attributes else ""
        node = Node(tag, skipped=tag in SKIPPED or tag not in NEVER_SKIPPED and names_boilerplate(names.lower()))
        stack[-1].children.append(node)
        if tag in RAW:
            close = re.compile(rf"</{tag}\s*>", re.I).search(page, at)
            at = close.end() if close else end
        elif tag not in VOID and not attributes.endswith("/"):
            if len(stack) < DEEPEST:
                stack.append(node)
            else:
                too_deep[tag] += 1
    return root


def checksum(text: str, start: int = 0) -> int:
    return zlib.crc32(text.encode("utf-8", "surrogatepass"), start)


def number_blocks(node: Node, path: int | None = 0) -> int:
    """Checksum of all text under a node; gives every block outside articles its number, made of path and text."""
    if node.tag is None:
        return checksum(" ".join(node.text.split()))
    if path is not None:
        path = None if node.tag == "article" or node.skipped else checksum(f"/{node.tag}", path)
    text = checksum(",".join([f"{c.tag}{number_blocks(c, path)}" for c in node.children if c.tag is not None or c.text.strip()]))
    if path is not None and node.tag != "main" and node.tag not in INLINE and node.tag not in VOID:
        node.block = (path << 31 | text >> 1) + 1
    return text


def _under(node: Node, tags: tuple[str, ...] = ()) -> Iterator[Node]:
    """The nodes under a node that are not skipped, or those with one of ``tags``."""
    for child in node.children:
        if not child.skipped:
            if not tags or child.tag in tags:
                yield child
            yield from _under(child, tags)


def page_blocks(page: str | None) -> tuple[int, list[int]]:
    """Checksum of the longest text of the page's article, and the numbers of the blocks that don't hold it."""
    root = parse(page or "")
    number_blocks(root)
    inside = list(_under(root, ("article",))) or list(_under(root, ("main",))) or [root]
    longest = max((n for top in inside for n in _under(top) if n.tag is None), key=lambda n: len(n.text.strip()), default=None)
    found = set()

    def collect(node: Node) -> bool:
        if node.tag is None:
            return node is longest
        if node.skipped:
            return False
        holds = any([collect(c) for c in node.children])
        if node.block and not holds:
            found.add(node.block)
        return holds

    collect(root)
    return checksum(" ".join(longest.text.split())) if longest else 0, sorted(found)


def _outermost(node: Node, tag: str) -> Iterator[Node]:
    """The elements with a tag under a node that are in no other one with it."""
    for child in node.children:
        if not child.skipped:
            if child.tag == tag:
                yield child
            else:
                yield from _outermost(child, tag)


def _blocks(node: Node) -> Iterator[str]:
    """The text under a node, with a space for every edge of a block."""
    if node.tag is None:
        yield node.text
    elif not node.skipped:
        edge = "" if node.tag in INLINE else " "
        yield edge
        for child in node.children:
            yield from _blocks(child)
        yield edge


def main_text(page: str | None, template: frozenset[int] = frozenset()) -> str:
    """The page's article as one line; ``template`` has the numbers of blocks that recur on its host."""
    root = parse(page or "")
    if template:
        number_blocks(root)

    def weigh(node: Node) -> int:
        """Length of the page's own text; marks it on every node and skips template blocks."""
        if node.tag is None:
            return len(node.text.strip())
        node.skipped = node.skipped or node.block in template
        node.mark = 0 if node.skipped else sum(map(weigh, node.children))
        return node.mark

    total = weigh(root)
    content = max(_under(root, ("article", "main")), key=lambda n: n.mark, default=None)
    if content is None or not content.mark:
        content = root
        while total and (inner := next((c for c in content.children if c.tag in SCOPE and c.mark >= MOST * total), None)):
            content = inner
        for child in content.children:
            child.skipped = child.skipped or child.tag == "header"
    elif content.tag == "main":
        article = max(_under(content, ("article",)), key=lambda n: n.mark, default=content)
        content = article if article.mark >= MOST * content.mark else content
    else:
        return " ".join("".join(text for article in _outermost(root, "article") for text in _blocks(article)).split())
    return " ".join("".join(_blocks(content)).split())


def host_templates(pages: DataFrame) -> DataFrame:
    """Numbers of the blocks that recur beside different articles of each host, joined by commas: host, template.

    Block 0 stands for the whole page, so it counts the host's different articles. A block has to recur beside a
    share of them, which bounds the template by the length of a few pages.
    """

    def listed(batches):
        for batch in batches:
            found = [page_blocks(h) for h in batch.column("html").to_pylist()]
            columns = [batch.column("host"), pa.array([f[0] for f in found], pa.int64()), pa.array([[0, *f[1]] for f in found], pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["host", "article", "blocks"])

    blocks = pages.filter("host is not null").select("host", "html").mapInArrow(listed, "host string, article long, blocks array<long>")
    beside = blocks.select("host", "article", F.explode("blocks").alias("block")).distinct()
    counts = cut_lineage(beside.groupBy("host", "block").agg(F.count("*").alias("articles")).filter("articles > 1"), "page-blocks")
    totals = counts.filter("block = 0").select("host", F.col("articles").alias("total"))
    recurring = join_small(counts.filter("block != 0"), totals, "host", "inner").filter(F.col("articles") >= RECURS * F.col("total"))
    return recurring.groupBy("host").agg(F.array_join(F.array_sort(F.collect_list("block")), ",").alias("template"))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """One row for each row of ``pages`` (page_id, url, html): page_id, url, text, n_chars.

    ``text`` is one line and empty if the page is null, empty or all template.
    Pages without a host, or on a host with a single article, are judged without a template. A page may be of any
    length, repeated rows each get their text, other columns are ignored, and an empty table gives an empty result.
    """
    hosted = pages.select("page_id", "url", "html", F.nullif(F.lower(F.regexp_extract("url", HOST, 1)), F.lit("")).alias("host"))
    templates = cut_lineage(host_templates(hosted), "page-templates")
    joined = join_small(hosted, templates, "host", "left", TEMPLATE_ROWS)

    def texts(batches):
        known: dict[str | None, frozenset[int]] = {None: frozenset()}
        for batch in batches:
            found = []
            for page, template in zip(batch.column("html").to_pylist(), batch.column("template").to_pylist()):
                if template not in known:
                    if len(known) > 1000:
                        known = {None: frozenset()}
                    known[template] = frozenset(map(int, template.split(",")))
                found.append(main_text(page, known[template]))
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(found, pa.string())], ["page_id", "url", "text"])

    kind = pages.schema["page_id"].dataType.simpleString()
    ready = joined.select("page_id", "url", "html", "template")
    return ready.mapInArrow(texts, f"page_id {kind}, url string, text string").withColumn("n_chars", F.char_length("text").cast("long"))
