"""Main text of web pages by wrapper induction.

Pages of one host come from few templates. Their DOM trees, with runs of alike siblings
folded into one node, are aligned by simple tree matching and merged into one wrapper per
host. Text that stays the same on all aligned pages belongs to the template; the region
that holds all other text is the content slot. Every page is then aligned with its host's
wrapper, and the text of its slot is extracted.
"""

import json
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import lru_cache, reduce
from html import unescape
from math import inf
from zlib import crc32

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowmart.llm.common import read_table, saved, whole_text

#: A comment, an svg that ends at its own tag, an element whose content is no markup, a tag,
#: or a declaration.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<svg(?=[\s/])(?:[^>\"']|\"[^\"]*\"|'[^']*')*/>"
    r"|<(script|style|noscript|template|textarea|svg|title|iframe)(?=[\s/>]|\Z).*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>", re.DOTALL | re.IGNORECASE)
CLASS = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
#: Elements that start a new block of text. All others, such as links, run inside a block.
BLOCKS = set("""address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure
footer form h1 h2 h3 h4 h5 h6 header hr html li main nav ol p pre section summary table tbody td tfoot th thead tr ul
head button select""".split())
#: Elements that may hold the content slot; the others hold text of their own.
CONTAINERS = set("html body div section article main center table tbody tr td".split())
#: Elements that never hold main text.
ASIDE = set("head nav footer aside header button select dialog".split())
#: Words in a class, id or role that mark reader comments, and those that mark menus, notices
#: and adverts. An element that holds most of the text has them for another reason, such as
#: "has-sidebar".
COMMENTS = set("comment comments disqus respond".split())
ASIDE_WORDS = COMMENTS | set("""ad ads advert adverts advertisement banner breadcrumb breadcrumbs cookie cookies footer
masthead menu modal nav navbar navigation newsletter notice notices popup promo promoted related share sharing sidebar
social sponsor sponsored subscribe toolbar widget""".split())
#: Comments are often longer than the text, so only an element with this share of all text
#: is more than comments.
NEARLY_ALL = 0.9
#: An element that a new one of the same kind closes, with where its search ends.
CLOSED_BY = {"p": BLOCKS, "li": {"li"}, "dd": {"dd", "dt"}, "dt": {"dd", "dt"}, "td": {"td", "th", "tr"},
             "th": {"td", "th", "tr"}, "tr": {"tr", "tbody", "tfoot"}}
VOID = {"hr"}
HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
#: Elements that are menus or notices if they stay the same, even amid main text.
GROUPS = set("div section article main center table ul ol dl details fieldset figure".split())
OUTERMOST = {"page", "html", "body"}
#: Text amid main text is template if at least this number of pages share it.
SURE = 3
#: Pages that are merged before elements seen on only one of them are dropped.
TOGETHER = 500
#: Elements nested deeper than this are read as text of their parent.
DEEPEST = 150
#: Wrappers are broadcast up to this number of hosts, about 1 KB each. Beyond it, pages are
#: joined to so many copies of each wrapper that those of a large host spread over tasks.
BROADCAST_HOSTS, SALTS = 20_000, 64


class Node:
    """An element with its blocks of text and its child elements, in page order."""

    __slots__ = ("name", "parts", "linked")

    def __init__(self, name: str):
        self.name, self.parts, self.linked = name, [], 0

    @property
    def tag(self) -> str:
        return self.name.partition(".")[0]

    def children(self) -> list["Node"]:
        return [p for p in self.parts if isinstance(p, Node)]


def parse(html: str) -> Node:
    """The tree of block elements. Unclosed elements end with their parent."""
    root = Node("page")
    stack, text, at, link = [root], [], 0, 0
    deeper = Counter()  # open elements in the last one of the stack that are too deep for it

    def end_block():
        if text and (block := " ".join(unescape("".join(text)).split())):
            stack[-1].parts.append(block)
        text.clear()

    for found in MARKUP.finditer(html):
        if found.start() > at:
            piece = html[at:found.start()]
            text.append(piece)
            if link:
                stack[-1].linked += len(piece)
        at = found.end()
        if not found[3]:
            continue
        tag, closing = found[3].lower(), found[2]
        if tag == "a":
            link = not closing
        elif tag == "br":
            text.append(" ")
        if tag not in BLOCKS:
            continue
        end_block()
        if closing:
            if deeper.get(tag):
                deeper[tag] -= 1
                continue
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth].tag == tag:
                    del stack[depth:]
                    deeper.clear()
                    break
            continue
        while len(stack) > 1 and tag in CLOSED_BY.get(stack[-1].tag, ()) and not deeper.total():
            stack.pop()
        words = [w.lower() for m in CLASS.finditer(found[4]) for w in re.split(r"[\s_-]+", m[1] or m[2] or m[3] or "") if w.isalpha()]
        node = Node(".".join([tag, *words]))
        stack[-1].parts.append(node)
        if tag in VOID:
            continue
        if len(stack) < DEEPEST:
            stack.append(node)
        else:
            deeper[tag] += 1
    text.append(html[at:])
    end_block()
    return root


def skeleton(node: Node) -> list:
    """``[name, pages, digest of its own text, 1 if that varies, its length, children,
    nodes]``, with neighbouring children of one name folded into one."""
    own = [p for p in node.parts if isinstance(p, str)]
    length = max(0, sum(map(len, own)) - node.linked)
    out = [node.name, 1, crc32("\n".join(own).encode("utf-8", "replace")), 0, length, [], [node]]
    for child in map(skeleton, node.children()):
        if out[5] and out[5][-1][0] == child[0]:
            out[5][-1] = folded(out[5][-1], child)
        else:
            out[5].append(child)
    return out


def aligned(a: list[list], b: list[list], join) -> list[list]:
    """Two lists of subtrees as one: matched ones joined, the others in order."""
    out, i, j = [], 0, 0
    for x, y in matches(a, b)[1]:
        out += [*a[i:x], *b[j:y], join(a[x], b[y])]
        i, j = x + 1, y + 1
    return out + a[i:] + b[j:]


def folded(a: list, b: list) -> list:
    """Two siblings of one page as one node."""
    return [a[0], 1, crc32(b"%d %d" % (a[2], b[2])), 0, a[4] + b[4], aligned(a[5], b[5], folded), a[6] + b[6]]


def merged(a: list, b: list) -> list:
    """The wrapper of two pages or wrappers, with all elements of both."""
    children = [c[:6] for c in aligned(a[5], b[5], merged)]
    return [a[0], a[1] + b[1], a[2], int(a[3] or b[3] or a[2] != b[2]), a[4] + b[4], children]


def recurring(node: list) -> list:
    """A wrapper without elements that only one page has."""
    return [*node[:5], [recurring(c) for c in node[5] if c[1] > 1]]


class Wrapper:
    """The wrapper of pages or wrappers that come one by one.

    Each ``TOGETHER`` pages are merged apart from those before. So a layout counts however
    late it appears, while elements with a name of their own on every page do not pile up."""

    def __init__(self):
        self.settled = self.recent = None

    def add(self, tree: list) -> None:
        self.recent = merged(self.recent, tree) if self.recent else tree
        if self.recent[1] >= TOGETHER:
            self.settled, self.recent = self.whole(recurring(self.recent)), None

    def whole(self, recent: list | None = None) -> list:
        parts = [p for p in (self.settled, recent or self.recent) if p]
        return reduce(merged, parts)


def matches(a: list[list], b: list[list]) -> tuple[int, list[tuple[int, int]]]:
    """Simple tree matching of two lists of subtrees: the most nodes that can be paired in
    order, by name, and the pairs of places in the lists."""
    best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    size = [[1 + matches(x[5], y[5])[0] if x[0] == y[0] else 0 for y in b] for x in a]
    for i in range(len(a)):
        for j in range(len(b)):
            best[i + 1][j + 1] = max(best[i][j + 1], best[i + 1][j], best[i][j] + size[i][j])
    pairs, i, j = [], len(a), len(b)
    while i and j:
        if best[i][j] == best[i - 1][j]:
            i -= 1
        elif best[i][j] == best[i][j - 1]:
            j -= 1
        else:
            i, j = i - 1, j - 1
            pairs.append((i, j))
    return best[-1][-1], pairs[::-1]


def template(page: list) -> list:
    """A page's tree without its nodes."""
    return [*page[:5], [template(c) for c in page[5]]]


def varying(node: list, comments: bool) -> int:
    """Length of the text below a node that is not known to recur, with or without comments."""
    tag, *words = node[0].split(".")
    if tag in ASIDE or not comments and not COMMENTS.isdisjoint(words):
        return 0
    return (node[4] if node[3] or node[1] == 1 else 0) + sum(varying(c, comments) for c in node[5])


def is_aside(node: list, text: int, with_comments: int) -> bool:
    """Whether a node holds no main text, given the length of the text around it."""
    tag, *words = node[0].split(".")
    if tag in ASIDE or tag in OUTERMOST or tag == "main":
        return tag in ASIDE
    if tag != "form" and ASIDE_WORDS.isdisjoint(words):
        return False
    if not node[5] and tag not in ("form", "article"):
        if ASIDE_WORDS.issuperset(words):
            return True  # a lone block, such as the advert on a page without text
        if tag in HEADINGS:
            return False  # the title of a page may be called a banner title
    if not COMMENTS.isdisjoint(words):
        return varying(node, True) <= NEARLY_ALL * with_comments
    return varying(node, False) <= text / 2


def judged(node: list, text: int | None = None, with_comments: int = 0) -> list:
    """A tree for ``main_text``: ``[name, 1 if its own text is not known to recur, 1 if it is
    aside, number of pages that share all text below it, length, children, nodes]``."""
    aside = text is not None and is_aside(node, text, with_comments)
    own = int(node[3] or node[1] == 1)
    if text is None or not aside and not COMMENTS.isdisjoint(node[0].split(".")[1:]):
        text, with_comments = (own * node[4] + sum(varying(c, comments) for c in node[5]) for comments in (False, True))
    children = [judged(c, text, with_comments) for c in node[5]]
    same = inf if aside else min([0 if own else node[1], *(c[3] for c in children)])
    return [node[0], own, int(aside), same, node[4], children, *node[6:]]


def paired(here: list, wrapper: list) -> list[tuple[list, list]]:
    """The page's children with those of the wrapper. One that the wrapper lacks stands for
    itself, so nothing below it counts as template."""
    if wrapper is here:
        return [(c, c) for c in here[5]]
    known = {j: wrapper[5][i] for i, j in matches(wrapper[5], here[5])[1]}
    return [(c, known.get(j, c)) for j, c in enumerate(here[5])]


def unlinked(node: list) -> int:
    return node[4] + sum(map(unlinked, node[5]))


def beside(here: list, wrapper: list) -> bool:
    """Whether an element holds no main text: it is aside, template, empty or only links."""
    return wrapper[3] > 1 or not unlinked(here) and (here[0].partition(".")[0] in GROUPS or not any(
        next(text_blocks(n, set()), None) for n in here[6]))


def left_out(here: list, wrapper: list) -> Iterator[Node]:
    """Elements in the content slot that are aside or template. Headings and paragraphs that
    recur, such as "Summary", are left out only outside all other elements."""
    outermost = here[0].partition(".")[0] in OUTERMOST
    for child, known in paired(here, wrapper):
        if known[2] or known[3] >= SURE and (outermost or child[0].partition(".")[0] in GROUPS):
            yield from child[6]
        else:
            yield from left_out(child, known)


def text_blocks(node: Node, without: set[Node]) -> Iterator[str]:
    for part in node.parts:
        if isinstance(part, str):
            yield part
        elif part not in without:
            yield from text_blocks(part, without)


def main_text(html: str, wrapper: list | None) -> str:
    """The blocks of text in the page's content slot, two line ends between them. ``wrapper``
    is a judged one.

    The slot is the innermost container with all text that is neither aside nor template."""
    here = judged(skeleton(parse(html)))
    if wrapper is None or wrapper[3]:
        wrapper = here  # no other page, or only equal ones, to tell the template from
    while here[0].partition(".")[0] != "article" and not (here[4] and wrapper[1]):
        inside = [pair for pair in paired(here, wrapper) if not beside(*pair)]
        if len(inside) != 1 or inside[0][0][0].partition(".")[0] not in CONTAINERS:
            break
        here, wrapper = inside[0]
    without = set(left_out(here, wrapper))
    return "\n\n".join(block for node in here[6] for block in text_blocks(node, without))


def host_wrappers(pages: DataFrame) -> DataFrame:
    """One ``wrapper`` for each ``host``, from all its pages' ``html``. Every task first
    merges its own pages, so a large host needs no more than one row from each."""

    def own(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: defaultdict[str, Wrapper] = defaultdict(Wrapper)
        for batch in batches:
            for host, html in zip(batch["host"], batch["html"], strict=True):
                found[host].add(skeleton(parse(html)))
        yield pd.DataFrame({"host": list(found), "wrapper": [json.dumps(template(w.whole())) for w in found.values()]}, dtype=object)

    def common(rows: pd.DataFrame) -> pd.DataFrame:
        wrapper = Wrapper()
        for part in sorted(rows["wrapper"]):
            wrapper.add(json.loads(part))
        return pd.DataFrame({"host": rows["host"][:1], "wrapper": json.dumps(wrapper.whole())})

    kind = "host string, wrapper string"
    return pages.select("host", "html").mapInPandas(own, kind).groupBy("host").applyInPandas(common, kind)


def extract_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``id``, ``url`` and main ``text`` of every row; empty for null or empty pages and
    those without main text. Pages without a host share one wrapper; repeated rows stay."""
    host = F.coalesce(F.lower(F.regexp_extract(F.col(f"`{url_col}`"), r"^[A-Za-z][\w+.-]*://([^/?#]+)", 1)), F.lit(""))
    rows = pages.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{url_col}`").alias("url"),
                        host.alias("host"), whole_text(html_col).alias("html"))
    wrappers = saved(host_wrappers(rows.where("html <> ''")))
    if wrappers.count() <= BROADCAST_HOSTS:
        joined = rows.join(F.broadcast(wrappers), "host", "left")
    else:
        copies = wrappers.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
        joined = rows.withColumn("salt", F.pmod(F.hash("id"), F.lit(SALTS))).join(copies, ["host", "salt"], "left")

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = lru_cache(maxsize=1_000)(lambda wrapper: judged(json.loads(wrapper)))
        for batch in batches:
            texts = [main_text(html, known(w) if isinstance(w, str) else None)
                     for html, w in zip(batch["html"], batch["wrapper"], strict=True)]
            yield pd.DataFrame({"id": batch["id"], "url": batch["url"], "text": texts})

    return (joined.select("id", "url", "html", "wrapper")
            .mapInPandas(extract, f"id {rows.schema['id'].dataType.simpleString()}, url string, text string"))


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main text of every page, with its length in characters."""
    found = extract_text(read_table(spark, source_dir, "pages"))
    return found.select(F.col("id").alias("page_id"), "url", "text", F.length("text").cast("long").alias("n_chars"))
