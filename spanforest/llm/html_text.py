"""Main text of web pages by minimum-cut labelling.

A page is read as a sequence of text blocks.  Neighbouring blocks of the same
kind in the same container form a group.  A small classifier prices both labels
of each group: these costs are the capacities from the content terminal and to
the boilerplate terminal.  Groups that follow each other, or that share much of
their path in the page's tree, are linked by smoothness edges.  The minimum cut
is the labelling of least total cost; blocks on the content side are the text.

A class word such as "sidebar", or a form, marks a section as boilerplate.  Some
pages have one around everything, where it says nothing; see ``wrappers``.
"""

from __future__ import annotations

import re
from collections import Counter, deque
from collections.abc import Iterator
from html import unescape
from itertools import chain
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from spanforest.llm.common import read_table

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)"
    r"|<(?P<close>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<rest>(?:[^'\">]|\"[^\"]*\"|'[^']*')*+>|[^>]*(?:>|\Z))",
    re.DOTALL,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?:[\s=>/]|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.IGNORECASE)

# Elements whose content is never page text; it ends only with their own end tag.
RAW = frozenset("script style noscript template textarea title svg math iframe object select".split())
# Elements that do not break a line of text.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img input ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# A start tag that ends an open element of these kinds.
ENDS = {"li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th", "p"}, "td": {"td", "th", "p"}, "th": {"td", "th", "p"}}
FURNITURE = frozenset("nav aside footer button menu dialog head".split())
MAIN = frozenset("article main".split())

_WORD_START = r"(?:^|[\s_-])"
BOILERPLATE_NAMES = re.compile(
    _WORD_START + r"(?:ads?|advert\w*|banner|breadcrumbs?|comments?|comment\w*|consent|cookies?|copyright|disqus|footer|gdpr|header|legal|login|masthead|menu|modal|nav\w*|"
    r"newsletter|notices?|pagination|popup|promo\w*|recommend\w*|related|replies|share|sharing|sidebar|signup|social|sponsor\w*|subscribe|tags?|toolbar|widget\w*|"
    r"navigation|complementary|contentinfo|search|alert|dialog)(?=$|[\s_-])",
    re.IGNORECASE,
)
CONTENT_NAMES = re.compile(_WORD_START + r"(?:article\w*|body|content|entry|main|post|story|text)(?=$|[\s_-])", re.IGNORECASE)


class Block(NamedTuple):
    text: str
    linked: int  # characters inside links
    path: tuple[int, ...]  # numbers of the open elements
    furniture: bool  # inside navigation, a footer and the like
    main: bool  # inside the page's article
    named: bool  # the nearest telling class or id word speaks for content
    signs: tuple[int, ...]  # open elements that are forms or have boilerplate words
    forms: tuple[int, ...]  # those of them that are forms without such words
    holder: int  # innermost open element that is an article or named like one, or 0


class _Element(NamedTuple):
    tag: str
    number: int
    furniture: bool
    main: bool
    named: bool
    signs: tuple[int, ...]
    forms: tuple[int, ...]
    holder: int


def _element(tag: str, rest: str, number: int, parent: _Element) -> _Element:
    names = " ".join("".join(found) for found in _NAMES.findall(rest)) if "=" in rest else ""
    boilerplate = bool(names and BOILERPLATE_NAMES.search(names)) and tag not in ("html", "body", *MAIN)
    content = not boilerplate and bool(names and CONTENT_NAMES.search(names))
    furniture = parent.furniture or tag in FURNITURE or tag == "header" and not parent.main or bool(rest and _HIDDEN.search(rest))
    signs = (*parent.signs, number) if boilerplate or tag == "form" else parent.signs
    forms = (*parent.forms, number) if tag == "form" and not boilerplate else parent.forms
    holder = number if tag in MAIN or content and tag not in ("html", "body", "form") else parent.holder
    main = (parent.main or tag in MAIN) and not furniture
    return _Element(tag, number, furniture, main, content or parent.named and not boilerplate, signs, forms, holder)


def blocks_of(html: str) -> list[Block]:
    """Text blocks in page order, white space inside each turned into one space."""
    stack = [_Element("", 0, False, False, False, (), (), 0)]
    out: list[Block] = []
    parts: list[str] = []
    linked, in_link, number, at = 0, 0, 0, 0

    def end_block() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(parts)).split()) if parts else ""
        if text:
            top = stack[-1]
            out.append(Block(text, linked, tuple([e.number for e in stack]), *top[2:]))
        parts.clear()
        linked = 0

    while match := _MARKUP.search(html, at):
        if match.start() > at:
            parts.append(html[at : match.start()])
            linked += in_link and match.start() - at
        at = match.end()
        if match["tag"] is None:
            continue
        tag, closing, rest = match["tag"].lower(), bool(match["close"]), match["rest"]
        if tag in RAW and not closing:
            if not rest.endswith("/>"):
                end = re.compile(f"</{re.escape(tag)}\\b[^>]*(?:>|\\Z)", re.IGNORECASE).search(html, at)
                at = end.end() if end else len(html)
        elif tag == "br":
            parts.append(" ")
        elif tag in INLINE:
            if tag == "a":
                in_link = int(not closing)
            elif not closing and rest and _HIDDEN.search(rest) and tag not in VOID:
                end = html.find(f"</{match['tag']}", at)
                at = end if end >= 0 else at
        else:
            end_block()
            in_link = 0
            if closing:
                open_tags = [e.tag for e in stack]
                if tag in open_tags:
                    del stack[len(open_tags) - 1 - open_tags[::-1].index(tag) :]
            elif tag not in VOID:
                while stack[-1].tag in ENDS.get(tag, {"p"}):
                    stack.pop()
                number += 1
                stack.append(_element(tag, rest, number, stack[-1]))
    parts.append(html[at:])
    end_block()
    return out


def wrappers(blocks: list[Block]) -> set[int]:
    """Signs of boilerplate that stand around the page's text instead of beside it.

    The text is what the article with most unlinked text holds outside of signs
    of its own, or the whole page if no element is an article or named like one.
    A sign around over half of it is a wrapper, unless more text stands free of
    signs; so is a form around over half of the page.
    """
    held: Counter[int] = Counter()
    around: dict[int, Counter[int]] = {}
    for block in blocks:
        if block.furniture:
            continue
        size = max(0, len(block.text) - block.linked)
        for holder in {0, block.holder}:
            if not holder or not block.signs or block.signs[-1] <= holder:
                held[holder] += size
                around.setdefault(holder, Counter()).update(dict.fromkeys(block.signs, size))
    text = max((x for x in held if x and held[x]), key=held.__getitem__, default=0)
    forms = {form for block in blocks for form in block.forms}
    found = {sign for sign, size in around.get(0, {}).items() if sign in forms and 2 * size > held[0]}
    free = sum(max(0, len(b.text) - b.linked) for b in blocks if not b.furniture and found.issuperset(b.signs))
    if held[text] > free:
        found |= {sign for sign, size in around[text].items() if 2 * size > held[text]}
    return found


def has_article(blocks: list[Block]) -> bool:
    """Whether elements marked as the page's article hold over half of its unlinked text."""
    sizes = [(block.main, max(0, len(block.text) - block.linked)) for block in blocks if not block.furniture]
    return 2 * sum(size for main, size in sizes if main) > sum(size for _, size in sizes)


def label_costs(group: list[Block], article: bool = False) -> tuple[float, float]:
    """What it costs to call a group boilerplate, and what to call it content.

    On a page with an ``article``, text beside it has to be long to count.
    """
    first, length = group[0], sum(len(b.text) for b in group)
    links = sum(b.linked for b in group) / length
    sentences = sum(b.text[-1] in ".!?…:\"'»”。！？" for b in group) / len(group)
    content = min(length, 2000) / 400 * (1 - links) + sentences + 6 * first.main + 2 * first.named
    boilerplate = 0.5 + 4 * links + 3 * (article and not first.main) + 1000 * first.furniture
    return content, boilerplate


def minimum_cut(costs: list[tuple[float, float]], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Which nodes stay on the content side of a minimum cut.

    Each round finds every node's distance from the source and then fills all paths
    that get one step further with each edge (E. Dinitz, 1970), so a long page takes
    few rounds.
    """
    n = len(costs)
    source, sink = n, n + 1
    room: list[dict[int, float]] = [{} for _ in range(n + 2)]
    for i, (content, boilerplate) in enumerate(costs):
        direct = min(content, boilerplate)  # this much flows straight through the node
        room[source][i], room[i][sink] = content - direct, boilerplate - direct
        room[i][source] = room[sink][i] = 0.0
    for i, j, weight in edges:
        room[i][j] = room[i].get(j, 0) + weight
        room[j][i] = room[j].get(i, 0) + weight
    while True:
        steps, queue = {source: 0}, deque([source])
        while queue:
            i = queue.popleft()
            for j, left in room[i].items():
                if left > 1e-9 and j not in steps:
                    steps[j] = steps[i] + 1
                    queue.append(j)
        if sink not in steps:
            return [i in steps for i in range(n)]
        untried = {i: iter(list(room[i])) for i in steps}
        path = [source]
        while path:
            i = path[-1]
            if i == sink:
                pairs = list(zip(path, path[1:]))
                flow = min(room[a][b] for a, b in pairs)
                for a, b in pairs:
                    room[a][b] -= flow
                    room[b][a] += flow
                full = next(k for k, (a, b) in enumerate(pairs) if room[a][b] <= 1e-9)
                del path[full + 1 :]
                continue
            for j in untried[i]:
                if room[i][j] > 1e-9 and steps.get(j) == steps[i] + 1:
                    untried[i] = chain([j], untried[i])  # it may carry more later
                    path.append(j)
                    break
            else:
                path.pop()
                if path:
                    next(untried[path[-1]])  # nothing gets through this neighbour any more


def main_text(html: str | None) -> str:
    """The article's blocks in page order, joined by line breaks; empty if there are none."""
    groups: list[list[Block]] = []
    blocks = blocks_of(html or "")
    around = wrappers(blocks) if any(block.signs for block in blocks) else set()
    article = has_article(blocks)
    for block in blocks:
        if not around.issuperset(block.signs):
            block = block._replace(furniture=True)
        last = groups[-1][-1] if groups else None
        if last and last.path[:-1] == block.path[:-1] and last[3:] == block[3:]:
            groups[-1].append(block)
        else:
            groups.append([block])
    edges = []
    for i in range(len(groups) - 1):
        one, two = groups[i][-1].path, groups[i + 1][0].path
        shared = sum(a == b for a, b in zip(one, two))
        edges.append((i, i + 1, 0.3 + 1.5 * shared / max(len(one), len(two))))
    latest: dict[tuple[int, ...], int] = {}
    for i, group in enumerate(groups):  # groups of one container, apart in the text
        container = group[0].path[:-1]
        if container in latest and latest[container] < i - 1:
            edges.append((latest[container], i, 0.5))
        latest[container] = i
    kept = minimum_cut([label_costs(group, article) for group in groups], edges)
    return "\n".join(block.text for group, keep in zip(groups, kept) if keep for block in group)


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` of every page, from its whole ``html``.

    A null or empty page has an empty text.  Repeated rows give repeated
    results, a null ``page_id`` or ``url`` stays null, an empty table gives none.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [main_text(html.as_py()) for html in batch.column("html")]
            columns = [batch.column("page_id"), batch.column("url"), pa.array(found, pa.string()), pa.array(map(len, found), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["page_id", "url", "text", "n_chars"])

    return pages.select("page_id", "url", "html").mapInArrow(scan, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    return extract_text(read_table(spark, data_dir, "pages"))
