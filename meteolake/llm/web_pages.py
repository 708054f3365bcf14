"""Main text of web pages, by templates induced from pages of the same host.

Pages of one host are filled into the same template. Their trees of elements
and texts are aligned by simple tree matching (the largest order-preserving
match of equal nodes). Texts that nearly all of its pages have are constant; the
page with most of them gives the order of the host's template. A page's text is
what fills the varying slots: every text that is not aligned to one of the
template, with the headings above it and without the parts that are marked up as
menus, adverts, forms or other furniture.
"""

import html
import json
import re
from collections.abc import Iterator
from functools import lru_cache
from math import isqrt

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meteolake.llm.common import stored

TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)"""
    r"""|<(?P<raw>script|style|noscript|template|textarea|title|iframe|svg|select)\b(?:[^>"']++|"[^"]*+"|'[^']*+')*+>.*?(?:</(?P=raw)\s*+>|\Z)"""
    r"""|<(?P<close>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>"']++|"[^"]*+"|'[^']*+')*+)>"""
    r"""|</?[a-z!?][^>]*+>""",
    re.S | re.I,
)
ATTRIBUTE = re.compile(r"""([^\s/>=]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|([^\s>]++)))?""")

#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that stand within a line of text.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small "
    "span strike strong sub sup time tt u var wbr".split()
)
#: Elements that hold other blocks rather than a text of their own.
CONTAINERS = frozenset("html body main article section div table tbody tr td center".split())
FURNITURE = frozenset("head nav header footer aside form button menu dialog object video audio canvas".split())
#: Words in class, id or role that mark furniture.
FURNITURE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising adsense sponsored sponsor promo banner menu navbar nav navigation "
    "breadcrumb breadcrumbs header masthead footer sidebar cookie cookies consent notice notices popup modal overlay "
    "newsletter subscribe subscription signup login share sharing social comment comments disqus related recommended "
    "widget toolbar pagination search complementary contentinfo form alert".split()
)
#: A start tag of the key ends an open element of the value.
CLOSES = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}
DEEPEST = 60
#: A text is constant if this share of a host's different pages has it.
SUPPORT = 0.8
#: Names of elements that head the text after them; such a text may be the same on every page.
HEADING = re.compile(r"(h[1-6]|dt|th|caption)\b")

Block = tuple[tuple[str, ...], str]
#: An element's name and what is in it, or a text's digest and an empty list.
Node = list


def _furniture(tag: str, attributes: str) -> tuple[bool, str]:
    """Whether an element is furniture, and its name with its first class."""
    if tag in FURNITURE:
        return True, tag
    name = tag
    for attribute, *values in ATTRIBUTE.findall(attributes) if attributes else ():
        attribute, words = attribute.lower(), "".join(values).lower().split()
        if attribute == "hidden" or attribute == "aria-hidden" and words == ["true"]:
            return True, tag
        if attribute in ("class", "id", "role") and not FURNITURE_WORDS.isdisjoint(words):
            return True, tag
        if attribute == "class" and words:
            name = f"{tag}.{words[0]}"
    return False, name


def blocks(page: str) -> list[Block]:
    """The text blocks outside furniture: the path of elements around each, and its text."""
    found: list[Block] = []
    stack: list[tuple[str, str, bool]] = []
    path: tuple[str, ...] = ()
    parts: list[str] = []
    hidden = at = 0

    def flush() -> None:
        if parts:
            text = " ".join("".join(parts).split())
            parts.clear()
            if text:
                found.append((path, text))

    def close(depth: int) -> None:
        nonlocal hidden, path
        hidden -= sum(skipped for _, _, skipped in stack[depth:])
        del stack[depth:]
        path = tuple(name for _, name, _ in stack[:DEEPEST])

    for token in TOKEN.finditer(page):
        if not hidden and token.start() > at:
            parts.append(html.unescape(page[at : token.start()]))
        at = token.end()
        tag = token["tag"]
        if not tag:
            continue
        tag = tag.lower()
        if tag in INLINE:
            skipped, _ = _furniture(tag, token["attributes"]) if token["attributes"] and tag not in VOID else (False, tag)
            if tag == "br":
                parts.append(" ")
            elif skipped and not token["close"]:
                stack.append((tag, tag, True))
                hidden += 1
            elif token["close"] and stack and stack[-1][0] == tag:
                close(len(stack) - 1)
            continue
        flush()
        if token["close"]:
            depth = next((k for k in range(len(stack) - 1, -1, -1) if stack[k][0] == tag), None)
            if depth is not None:
                close(depth)
            continue
        if tag in VOID:
            continue
        ended = CLOSES.get(tag, ())
        for k in range(len(stack) - 1, -1, -1):
            if stack[k][0] == "p" or stack[k][0] in ended:
                close(k)
                break
            if stack[k][0] in CONTAINERS or stack[k][0] in ("ul", "ol", "dl", "select") or stack[k][0] in FURNITURE:
                break
        skipped, name = _furniture(tag, token["attributes"])
        stack.append((tag, name, skipped))
        hidden += skipped
        if len(stack) <= DEEPEST:
            path = (*path, name)
    if not hidden:
        parts.append(html.unescape(page[at:]))
    flush()
    return found


def tree(found: list[Block]) -> Node:
    """A page's blocks in the elements around them; the root is named by a digest of the page.

    Equal neighbouring elements are folded into one, but every text is a node of its own.
    """
    kids: list[Node] = []
    for path, text in found:
        inside = kids
        for name in path:
            if not inside or inside[-1][0] != name:
                inside.append([name, []])
            inside = inside[-1][1]
        inside.append(["#" + xxhash.xxh64_hexdigest(text.encode("utf-8", "surrogatepass")), []])
    return [xxhash.xxh3_128_hexdigest(json.dumps(kids)), kids]


def leaves(nodes: list[Node]) -> list[Node]:
    """The text nodes in document order."""
    return [leaf for node in nodes for leaf in ([node] if node[0][0] == "#" else leaves(node[1]))]


def _only(nodes: list[Node], texts: set[str]) -> list[Node]:
    """The nodes that are one of ``texts`` or hold one."""
    kept = []
    for node in nodes:
        if node[0][0] == "#":
            if node[0] in texts:
                kept.append(node)
        elif inside := _only(node[1], texts):
            kept.append([node[0], inside])
    return kept


def _between_ends(a: list[Node], b: list[Node]) -> tuple[list[Node], list[Node], list[Node], list[Node]]:
    """Two lists of subtrees cut where they differ: the equal head, what is left of each, and the equal tail."""
    head, least = 0, min(len(a), len(b))
    while head < least and a[head] == b[head]:
        head += 1
    tail = 0
    while tail < least - head and a[-1 - tail] == b[-1 - tail]:
        tail += 1
    return a[:head], a[head : len(a) - tail], b[head : len(b) - tail], a[len(a) - tail :]


def _weights(a: list[Node], b: list[Node]) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each node of ``a``, the places in ``b`` that can be matched with it and how many texts each pair shares."""
    places: dict[tuple[str, str], list[int]] = {}
    for j, y in enumerate(b):
        for text in {leaf[0] for leaf in leaves([y])}:
            places.setdefault((y[0], text), []).append(j)
    known: dict[str, tuple[np.ndarray, np.ndarray]] = {}
    found = []
    for x in a:
        key = x[0] if x[0][0] == "#" else json.dumps(x)
        if key not in known:
            at = sorted({j for text in {leaf[0] for leaf in leaves([x])} for j in places.get((x[0], text), ())})
            sizes = [1 if x[0][0] == "#" else _shared(x[1], b[j][1]) for j in at]
            known[key] = np.array(at, np.int64), np.array(sizes, np.int32)
        found.append(known[key])
    return found


def _with_node(row: np.ndarray, at: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The most texts shared with each beginning of the other list, once one more node may be matched."""
    if not at.size:
        return row
    totals = row[at] + sizes
    changed = slice(at[0] + 1, np.searchsorted(row, totals.max()))  # rows never fall, so the rest has as many already
    grown = row.copy()
    grown[at + 1] = np.maximum(grown[at + 1], totals)
    grown[changed] = np.maximum.accumulate(grown[changed])
    return grown


def _shared(a: list[Node], b: list[Node]) -> int:
    """How many texts ``_match`` finds."""
    head, a, b, tail = _between_ends(a, b)
    row = np.zeros(len(b) + 1, np.int32)
    if a and b:
        for weights in _weights(a, b):
            row = _with_node(row, *weights)
    return int(row[-1]) + len(leaves(head)) + len(leaves(tail))


def _match(a: list[Node], b: list[Node]) -> list[Node]:
    """Simple tree matching: the nodes of ``a`` with the most texts that two lists of subtrees share in order.

    Of the table of all pairs only every ``step``-th row is kept, and the rows
    between are made again on the way back, so long pages need little memory.
    """
    head, a, b, tail = _between_ends(a, b)
    if not a or not b:
        return [*head, *tail]
    if len(a) == len(b) == 1:
        (x,), (y,) = a, b
        inside = _match(x[1], y[1]) if x[0] == y[0] else []
        return [*head, *([[x[0], inside]] if inside else []), *tail]
    weights, step = _weights(a, b), isqrt(len(a)) + 1
    row, kept = np.zeros(len(b) + 1, np.int32), []
    for i, pairs in enumerate(weights):
        if i % step == 0:
            kept.append(row)
        row = _with_node(row, *pairs)
    found, j = [], len(b)
    while kept:
        rows = [kept.pop()]
        start = len(kept) * step
        for pairs in weights[start : start + step]:
            rows.append(_with_node(rows[-1], *pairs))
        for i in range(len(rows) - 1, 0, -1):
            if rows[i][j] > rows[i - 1][j]:
                j = int(np.searchsorted(rows[i], rows[i][j])) - 1
                x = a[start + i - 1]
                found.append(x if x[0][0] == "#" else [x[0], _match(x[1], b[j][1])])
    return [*head, *found[::-1], *tail]


def common(a: list[Node], b: list[Node]) -> list[Node]:
    """What two aligned pages or templates share, made of the text nodes of ``a``."""
    both = {leaf[0] for leaf in leaves(a)} & {leaf[0] for leaf in leaves(b)}
    return _match(_only(a, both), _only(b, both)) if both else []


@lru_cache(64)
def _unpacked(template: str) -> list[Node]:
    return json.loads(template)


def main_text(page: str | None, template: str | None) -> str:
    """Blocks of the page that are not aligned to a text of its host's template, and headings right above one."""
    found = blocks(page or "")
    fixed = _unpacked(template) if template else []
    if fixed:
        nodes = tree(found)[1]
        constant = {id(leaf) for leaf in leaves(common(nodes, fixed))}
        kept: list[Block] = []
        last = False  # whether the block after this one stays
        for block, leaf in zip(reversed(found), reversed(leaves(nodes))):
            last = id(leaf) not in constant or last and bool(block[0]) and HEADING.match(block[0][-1]) is not None
            kept += [block] * last
        found = kept[::-1]
    return "\n".join(text for _, text in found)


def host_templates(pages: DataFrame) -> DataFrame:
    """``host`` and ``template`` for a table of ``host`` and ``html``.

    Copies of a page count once, so a host whose pages are all the same shows
    no difference between template and content and has no template. Pages of
    another layout, such as error pages, don't count against a text as long as
    ``SUPPORT`` of the pages have it. What is grouped by host is a count for
    each text, the constant texts (about as many as a page has) and one page.
    """

    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grown = [tree(blocks(page or "")) for page in batch.column(1).to_pylist()]
            texts = [list({leaf[0] for leaf in leaves(nodes)}) for _, nodes in grown]
            columns = [[name for name, _ in grown], texts, [json.dumps(nodes) for _, nodes in grown]]
            types = [pa.string(), pa.list_(pa.string()), pa.string()]
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, columns, types)], ["host", "page", "texts", "tree"])

    grown = pages.mapInArrow(grow, "host string, page string, texts array<string>, tree string")
    trees = stored(grown.filter(F.size("texts") > 0).dropDuplicates(["host", "page"]), "page-trees")
    counts = trees.select("host", F.explode("texts").alias("text")).groupBy("host", "text").agg(F.count("*").alias("n")).filter("n > 1")
    sizes = trees.groupBy("host").agg(F.count("*").alias("pages"))
    frequent = counts.join(sizes, "host").filter(F.col("n") >= SUPPORT * F.col("pages"))
    # Stored, so that Spark knows its size: while it is small it is broadcast and no host's pages have to meet in one task.
    constant = stored(frequent.groupBy("host").agg(F.collect_set("text").alias("constant")), "constant-texts")
    fitting = F.struct(F.size(F.array_intersect("texts", "constant")), "page")
    best = trees.join(constant, "host").groupBy("host").agg(F.max_by(F.struct("tree", "constant"), fitting).alias("best"))

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = [json.dumps(_only(json.loads(row["tree"]), set(row["constant"]))) for row in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(kept, pa.string())], ["host", "template"])

    return best.mapInArrow(reduce, "host string, template string")


def extract_main_text(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``pages`` with ``text``, the main text of each page.

    Character references are decoded, white space within a block becomes one
    space, and blocks are joined by line feeds. Null or empty pages have an
    empty text. Pages without a host form one group. Repeated pages get equal
    texts. A column named ``text`` is replaced, all others stay.
    """
    host = F.lower(F.coalesce(F.regexp_extract(url_col, r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1), F.lit("")))
    templates = stored(host_templates(pages.select(host.alias("host"), F.col(html_col).alias("html"))), "templates")
    others = [c for c in pages.columns if c != "text"]
    source = pages.select(F.struct(*others).alias("page"), F.col(html_col).alias("html"), host.alias("host"))
    joined = source.join(templates, "host", "left").select("page", "html", "template")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(*row) for row in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["page", "text"])

    schema = T.StructType([joined.schema["page"], T.StructField("text", T.StringType())])
    return joined.mapInArrow(run, schema).select("page.*", "text")
