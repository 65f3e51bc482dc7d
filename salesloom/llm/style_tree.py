"""Main text of web pages by a site style tree.

Pages of one host share templates. Their element trees are merged into one
style tree per host, keyed by the path of containers with their classes. A
node whose content hardly varies over the host's pages has low entropy and is
part of the template; it is cut from every page. Outside articles, a box named
like a menu, a notice and the like, whose content may vary, is cut unless its
presentation varies over the pages as that of text does. Adverts, share
buttons, links to other stories and readers' comments vary as text does, so a
box whose whole name says that it holds these is always cut.
"""

from __future__ import annotations

import html as markup
import re
from hashlib import blake2b
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesloom.llm.text import map_texts
from salesloom.session import materialize

#: A node whose content has less entropy is part of the template; a box whose presentation has more is text.
NOISE_ENTROPY, TEXT_ENTROPY = 1 / 3, 2 / 3
#: Inside articles, only a host with so many differing pages tells template from text that articles share.
FEW_PAGES = 8
#: Weight of text found on all of a host's pages, against text of one page, in telling what a page is about.
COPY = 0.1

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^'\">]++|\"[^\"]*+\"|'[^']*+')*+)>|<[!?][^>]*+>", re.S
)
_ATTRIBUTE = re.compile(r"([a-zA-Z-]+)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))")
_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+|[0-9]+")
_DIGITS = re.compile("[0-9]+")

#: Elements whose text is never shown or isn't part of an article.
SKIPPED = set("head script style noscript template nav aside footer form button select textarea iframe svg canvas object dialog menu".split())
#: Elements whose content is text up to their own end tag.
RAW = set("script style textarea title noscript iframe template".split())
VOID = set("area base br col embed hr img input link meta source track wbr".split())
#: Elements that begin and end a block of text.
BLOCKS = set(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hr html legend li main menu nav ol p pre section summary table tbody tfoot thead tr ul".split()
)
#: Blocks that hold text, not other blocks; the rest are nodes of the style tree.
LEAVES = set("p h1 h2 h3 h4 h5 h6 pre li dt dd tr caption figcaption legend summary address hr".split())
#: Roles that stand for elements whose text isn't part of an article.
SKIPPED_ROLES = set("navigation banner contentinfo complementary search menu menubar toolbar dialog alertdialog".split())
#: Words in a class or id that hint, outside an article, at an element that is no part of the text.
HINTS = set(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner nav navbar navigation menu breadcrumb breadcrumbs "
    "sidebar header footer contentinfo complementary cookie cookies consent gdpr notice notices alert popup modal overlay newsletter subscribe signup "
    "login share sharing social comment comments disqus respond replies related recommended widget pagination pager search toolbar skip".split()
)
#: Words that name, also inside an article, what is never part of it.
ADDED = set(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion share sharing social comment comments disqus respond replies "
    "related recommended newsletter cookie cookies consent gdpr".split()
)
#: Words that may stand beside those without a meaning of their own.
FILLERS = set(
    "area bar block body bottom box button buttons card column container content element form group icons inline inner item items left link links list "
    "module more outer posts reader readers right row section side slot stories thread top unit user wrap wrapper zone".split()
)


def _is_skipped(tag: str, attributes: dict[str, str], inside: bool) -> bool:
    """Whether an element is never shown or declares itself no part of the article; a header inside one is."""
    if tag in SKIPPED or (tag == "header" and not inside) or attributes.get("role", "").lower() in SKIPPED_ROLES:
        return True
    return "hidden" in attributes or attributes.get("aria-hidden") == "true" or "display:none" in attributes.get("style", "").replace(" ", "")


def _words(text: str) -> set[str]:
    return {w.lower() for w in _WORDS.findall(text)}


def _hint(tag: str, attributes: dict[str, str], inside: bool) -> str:
    """``added`` or ``box`` if a block's name hints at no text, else nothing.

    An id counts only outside articles and if it has no other words, since
    headings and sections get ids made of their titles.
    """
    if tag not in BLOCKS or tag in LEAVES or tag in ("html", "body", "main", "article") and not inside:
        return ""
    classes = [{w for w in _words(name) if not w.isdigit()} for name in attributes.get("class", "").split()]
    anchor = {w for w in _words(attributes.get("id", "")) if not w.isdigit()}
    if any(name & ADDED and name <= ADDED | FILLERS | HINTS for name in [*classes, *([] if inside else [anchor])]):
        return "added"
    return "box" if not inside and (any(name & HINTS for name in classes) or (anchor and anchor <= HINTS)) else ""


class Block(NamedTuple):
    """A block of text, its element, its node in the style tree and what the node's name hints at."""

    node: str
    tag: str
    hint: str
    text: str


def blocks(html: str) -> list[Block]:
    """The page's blocks of text in page order, without elements that declare themselves no text.

    If the page has an ``article`` or ``main`` element with text, only blocks
    inside such elements count. An element whose name hints at a box is one
    node with all in it, but for an article. Tags left open are closed by the next block or by
    their parent's end.
    """
    found: list[tuple[bool, Block]] = []
    stack: list[tuple[str, str, bool, bool, bool, str]] = []  # tag, path, noise, inside a frame, inside an article, hint
    outside = ("", False, False, False, "")
    path, noise, framed, inside, hint = outside
    parts: list[str] = []

    def flush() -> None:
        if parts:
            text = " ".join(markup.unescape("".join(parts)).split())
            if text:
                found.append((framed, Block(path, next((t[0] for t in reversed(stack) if t[0] in BLOCKS), ""), hint, text)))
            parts.clear()

    at, end = 0, len(html)
    while at < end:
        m = _TOKEN.search(html, at)
        if not noise:
            parts.append(html[at : m.start() if m else end])
        if not m:
            break
        at = m.end()
        if not m[2]:
            continue
        tag = m[2].lower()
        if tag in BLOCKS:
            flush()
        elif tag in ("br", "td", "th") and not noise:
            parts.append(" ")
        if m[1]:
            for i in range(len(stack) - 1, -1, -1):
                if stack[i][0] == tag:
                    del stack[i:]
                    path, noise, framed, inside, hint = stack[-1][1:] if stack else outside
                    break
            continue
        if tag in VOID:
            continue
        if tag in RAW:
            close = re.compile(f"</{tag}", re.I).search(html, at)
            at = close.start() if close else end
            if close:
                at = html.find(">", at) + 1 or end
            continue
        if tag in BLOCKS:
            while stack and (stack[-1][0] not in BLOCKS or (stack[-1][0] in LEAVES and (tag in LEAVES or stack[-1][0] == "p"))):
                if stack[-1][0] == "li" and tag != "li":
                    break
                stack.pop()
            path, noise, framed, inside, hint = stack[-1][1:] if stack else outside
        given = {k.lower(): a or b or c for k, a, b, c in _ATTRIBUTE.findall(m[3])} if m[3] else {}
        if m[3] and re.search(r"\shidden(?:\s|$|=|/)", m[3]):
            given["hidden"] = ""
        noise = noise or _is_skipped(tag, given, framed)
        own = _hint(tag, given, inside)
        inside = inside or tag == "article"
        framed = framed or tag in ("article", "main") or given.get("role") == "main"
        if tag == "article" and hint == "box":
            hint = ""
        if not hint:
            hint = own
            if hint or (tag in BLOCKS and tag not in LEAVES):
                # pages and articles often have classes of their own, such as their number
                named = () if tag in ("html", "body", "main", "article") else sorted(_DIGITS.sub("0", given.get("class", "")).split())
                path = f"{path}/{tag}" + "".join(f".{c}" for c in named)
        elif own == "added":
            hint = own
        stack.append((tag, path, noise, framed, inside, hint))
    flush()
    found = [(i, b) for i, b in found if b.hint != "added"]
    plain = [i for i, b in found if not b.hint]
    if any(plain) or (not plain and any(i for i, _ in found)):
        found = [(i, b) for i, b in found if i]
    if not plain:  # a name that covers all of the page's text, such as that of a frame around it, hints at nothing
        return [b._replace(hint="") if i else b for i, b in found]
    return [b for _, b in found]


def _digest(texts: list[str]) -> int:
    return int.from_bytes(blake2b("\n".join(texts).encode("utf-8", "replace"), digest_size=8).digest(), "big", signed=True)


def template_nodes(pages: DataFrame, host: str, html_col: str) -> DataFrame:
    """What the pages of each ``host`` tell about its style tree.

    ``noise`` are the nodes whose content hardly varies over the host's pages,
    ``varied`` the boxes whose presentation -- the elements in them -- varies
    as that of text does, and ``pages`` is the number of pages compared. The
    entropy of a node is the mean of -log(share of all the host's pages that
    look the same there), from 0 for one look on all pages to 1.

    Copies of an article that differ in a date or a counter count as one page:
    a page is known by its longest content, weighed by how rare it is.
    """

    def rows(batch: pa.RecordBatch) -> dict:
        out = {"host": [], "page": [], "node": [], "box": [], "look": [], "content": [], "size": []}
        for name, page in zip(batch.column(host).to_pylist(), batch.column(html_col).to_pylist()):
            nodes: dict[tuple[str, bool], list[Block]] = {}
            found = blocks(page or "")
            for block in found:
                nodes.setdefault((block.node, block.hint == "box"), []).append(block)
            whole = _digest([b.text for b in found])
            for (node, box), held in nodes.items():
                texts = [b.text for b in held]
                for column, value in zip(out.values(), (name, whole, node, box, _digest([b.tag for b in held]), _digest(texts), sum(map(len, texts)))):
                    column.append(value)
        return out

    columns = "host string, page bigint, node string, box boolean, look bigint, content bigint, size bigint"
    nodes = materialize(map_texts(pages.select(host, html_col), html_col, rows, columns).distinct(), "style-nodes")
    count, log = F.count(F.lit(1)), F.log
    hosts = nodes.select("host", "page").distinct().groupBy("host").agg(count.alias("all"))
    shared = nodes.groupBy("host", "node", "content").agg(count.alias("n")).where("n > 1").join(hosts, "host")
    rarity = shared.select("host", "node", "content", (1 - log("n") / log("all")).alias("rarity"))
    weight = F.col("size") * (F.coalesce("rarity", F.lit(1.0)) + COPY)
    known = nodes.join(rarity, ["host", "node", "content"], "left").groupBy("host", "page").agg(F.max(F.struct(weight, "content"))["content"].alias("main"))
    chosen = materialize(known.groupBy("host", "main").agg(F.min("page").alias("page")), "differing-pages")
    compared = nodes.join(chosen.select("host", "page"), ["host", "page"], "left_semi")
    hosts = chosen.groupBy("host").agg(count.alias("pages"))

    def entropy(column: str) -> DataFrame:
        same = compared.groupBy("host", "node", "box", column).agg(count.alias("n")).groupBy("host", "node", "box")
        sums = same.agg(F.sum("n").alias("on"), F.sum(F.col("n") * log("n")).alias("within")).where("on > 1").join(hosts, "host")
        return sums.withColumn("entropy", 1 - F.col("within") / F.col("on") / log("pages"))

    shown = ~F.col("node").rlike("/(article|main)") | (F.col("pages") >= FEW_PAGES)
    noise = entropy("content").where((F.col("entropy") < NOISE_ENTROPY) & shown).select("host", F.col("node").alias("noise"), F.lit(None).cast("string").alias("varied"))
    varied = entropy("look").where(F.col("box") & (F.col("entropy") >= TEXT_ENTROPY)).select("host", F.lit(None).cast("string").alias("noise"), F.col("node").alias("varied"))
    told = noise.unionByName(varied).groupBy("host").agg(F.collect_set("noise").alias("noise"), F.collect_set("varied").alias("varied"))
    return hosts.join(told, "host", "left")


def main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``id_col``, ``url_col`` and ``text``: the main text of every page.

    Blocks keep their order and are joined by an empty line; character
    references are decoded and white space inside a block becomes one blank.
    A NULL or empty page, or one with only template parts, has the empty
    text. Pages without a url form one host. Repeated rows appear once each
    and count as one page of their host.
    """
    hosted = pages.select(
        id_col, url_col, html_col, F.lower(F.coalesce(F.regexp_extract(url_col, "^[^/]*//([^/?#]*)", 1), F.lit(""))).alias("_host")
    )
    noise = materialize(template_nodes(hosted, "_host", html_col), "template-nodes")

    def rows(batch: pa.RecordBatch) -> dict:
        texts = []
        for page, *told in zip(*(batch.column(c).to_pylist() for c in (html_col, "noise", "varied"))):
            noise, varied = set(told[0] or ()), set(told[1] or ())
            texts.append("\n\n".join(b.text for b in blocks(page or "") if b.node not in noise and (not b.hint or b.node in varied)))
        return {id_col: batch.column(id_col), url_col: batch.column(url_col), "text": texts}

    kind = pages.schema[id_col].dataType.simpleString()
    joined = hosted.join(noise, hosted["_host"] == noise["host"], "left").select(id_col, url_col, html_col, "noise", "varied")
    return map_texts(joined, html_col, rows, f"`{id_col}` {kind}, `{url_col}` string, text string")
