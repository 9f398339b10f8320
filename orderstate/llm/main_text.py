"""Main text of web pages by a minimum cut.

Each block of text gets evidence for being content or boilerplate from its
wording, its links and the elements around it; that is its capacity to the
source or the sink. Neighbours on the page and in the document tree are joined
by edges, so that cutting between them costs the more the closer they stand.
An element that looks like boilerplate is a node too: keeping anything inside
costs the more, the more good text there is around it, so that a name such as
"has-sidebar" on the wrapper of a whole page does not cost the article.
The minimum cut is the labelling with the least total cost.
"""

from __future__ import annotations

import html
import re
from collections import Counter, deque
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from orderstate.llm.batches import small

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|title|noscript|template|svg|textarea|select|iframe|button)\b.*?(?:</\1\s*>|\Z)"
    # A tag that never ends takes the rest of the page, as in browsers, so no part is read twice.
    r"""|<(/?)([a-zA-Z][\w:-]*)((?:[^>"']|"[^"]*"|'[^']*'|["'])*+)(?:>|\Z)|<[!?][^>]*(?:>|\Z)""",
    re.S | re.I,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_CLIPPED = re.compile(r"overflow(?:-[xy])?\s*[:-]\s*hidden", re.I)
_HIDDEN = re.compile(r"""\bhidden\b(?!\s*=\s*["']?false)|display\s*:\s*none""", re.I)
_INLINE = set("a abbr b bdi bdo big cite code del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr img input".split())
_VOID = set("br hr img input meta link wbr source track area base col embed param".split())
#: Elements and name parts that hold boilerplate or the article.
BOILERPLATE_TAGS = set("nav footer aside form menu dialog".split())
BOILERPLATE_NAMES = set(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies disclaimer "
    "footer form header login menu modal nav navbar navigation newsletter notice pagination popup promo promotion related reply replies "
    "respond share sharing sidebar signup social sponsor sponsored subscribe subscription tags teaser toolbar widget".split()
)
CONTENT_TAGS = {"article", "main"}
#: Elements around the whole page or its head, whose names say nothing about a part of it.
PAGE_TAGS = {"html", "head", "body"}
CONTENT_NAMES = set("article body content entry main post story text".split())
_BETWEEN_NAMES = re.compile(r"[^a-z]+")
#: Boilerplate elements inside so many others count as part of the innermost of these.
DEEPEST = 64
#: Evidence is in units of about one sure sentence.
INSIDE, AROUND, NEAR = 8.0, 2.0, 0.5
#: Evidence of hidden and side elements, which no element inside raises again.
NEVER = -1000.0
#: Cost of keeping text of a boilerplate element, per unit of good evidence around the element.
OUTWEIGHS = 4.0


def _evidence(tag: str, names: str, above: float) -> tuple[float, bool]:
    """Evidence that an element lends to the blocks inside, given that of its parent, and whether it looks like boilerplate."""
    if above == NEVER or tag in PAGE_TAGS:
        return above, False
    if tag in CONTENT_TAGS:
        return INSIDE / 2, False
    if tag == "form" or (tag == "header" and above < AROUND):
        # A form may hold the whole page.
        return -INSIDE, True
    if tag in BOILERPLATE_TAGS:
        return NEVER, False
    parts = set(_BETWEEN_NAMES.split(names)) if names else set()
    if parts & BOILERPLATE_NAMES:
        return min(above, 0.0), True
    return (max(above, AROUND) if parts & CONTENT_NAMES and above > -INSIDE else above), False


def blocks(page: str) -> list[tuple[str, float, int, tuple[int, ...]]]:
    """Text, evidence, number of the innermost element and those of the boilerplate elements around each block, in page order."""
    found, stack = [], [("", 0.0, 0, ())]
    text, links, linked, at, made = [], 0, 0, 0, 0
    opened: Counter[str] = Counter()

    def close() -> None:
        nonlocal text, linked
        words = " ".join(html.unescape("".join(text)).split())
        if words:
            _, score, element, within = stack[-1]
            score += -2.0 if 2 * linked > len(words) else min(len(words) / 80, 2.0) - 0.4
            found.append((words, score, element, within))
        text, linked = [], 0

    for m in _TOKEN.finditer(page):
        if m.start() > at:
            part = page[at : m.start()]
            text.append(part)
            linked += len(part) if links else 0
        at = m.end()
        tag = (m[3] or "").lower()
        if not tag:
            continue
        if tag == "br":
            text.append(" ")
        elif tag in _INLINE:
            if tag == "a":
                links = 0 if m[2] else 1
        elif m[2]:
            close()
            while opened[tag]:
                gone = stack.pop()[0]
                opened[gone] -= 1
                if gone == tag:
                    break
        else:
            close()
            if stack[-1][0] == tag and tag in ("p", "li", "td", "tr", "dt", "dd", "option"):
                opened[stack.pop()[0]] -= 1
            if tag not in _VOID:
                made += 1
                names = " ".join("".join(n) for n in _NAMES.findall(m[4])).lower() if m[4] else ""
                _, above, element, within = stack[-1]
                hidden = m[4] and tag not in PAGE_TAGS and _HIDDEN.search(_CLIPPED.sub("", m[4]))
                score, boilerplate = (NEVER, False) if hidden else _evidence(tag, names, above)
                # Blocks of one container share its number.
                element = element if tag in ("p", "li", "h1", "h2", "h3", "h4", "h5", "h6") else made
                stack.append((tag, score, element, (*within, made) if boilerplate and len(within) < DEEPEST else within))
                opened[tag] += 1
    if at < len(page):
        text.append(page[at:])
    close()
    return found


def minimum_cut(evidence: list[float], edges: dict[tuple[int, int], float], needs: Iterable[tuple[int, int]] = ()) -> list[bool]:
    """Which nodes stay with the source; positive evidence ties a node to it, negative to the sink.

    For each pair of ``needs``, the first node stays only if the second does.
    """
    n = len(evidence)
    source, sink = n, n + 1
    room: list[dict[int, float]] = [{} for _ in range(n + 2)]
    for i, e in enumerate(evidence):
        a, b = (source, i) if e > 0 else (i, sink)
        room[a][b], room[b][a] = abs(e), 0.0
    for (i, j), weight in edges.items():
        room[i][j] = room[j][i] = weight
    for i, j in needs:
        room[i][j], room[j][i] = float("inf"), 0.0
    while True:
        came = {source: source}
        queue = deque([source])
        while queue and sink not in came:
            i = queue.popleft()
            for j, free in room[i].items():
                if free > 1e-9 and j not in came:
                    came[j] = i
                    queue.append(j)
        if sink not in came:
            return [i in came for i in range(n)]
        path, j = [], sink
        while j != source:
            path.append((came[j], j))
            j = came[j]
        flow = min(room[i][j] for i, j in path)
        for i, j in path:
            room[i][j] -= flow
            room[j][i] += flow


def _costs(evidence: list[float], within: list[tuple[int, ...]]) -> dict[tuple[int, ...], float]:
    """What it costs to keep text of each boilerplate element, given by the elements from the outermost to itself.

    Good text counts that stands outside the element but in no other boilerplate.
    """
    good: dict[tuple[int, ...], float] = {}
    for score, around in zip(evidence, within, strict=True):
        good[around] = good.get(around, 0.0) + max(score, 0.0)
    elements = {around[:n] for around in good for n in range(1, len(around) + 1)}
    return {e: AROUND + OUTWEIGHS * sum(good.get(e[:n], 0.0) for n in range(len(e))) for e in elements}


def main_text(page: str | None) -> str:
    """The article of a page: its blocks in page order, separated by an empty line; null has none."""
    found = blocks(page or "")
    # Neighbours in one container whose evidence agrees are one node.
    nodes, evidence, containers, within = [], [], [], []
    for i, (_, score, element, around) in enumerate(found):
        if nodes and containers[-1] == element and within[-1] == around and (score > 0) == (evidence[-1] > 0):
            evidence[-1] += score
        else:
            evidence.append(score)
            containers.append(element)
            within.append(around)
            nodes.append([])
        nodes[-1].append(i)
    edges, last = {}, {}
    for i, element in enumerate(containers):
        if i:
            edges[i - 1, i] = NEAR
        if element in last:
            edges[last[element], i] = edges.get((last[element], i), 0.0) + AROUND
        last[element] = i
    costs = _costs(evidence, within)
    place = {e: len(nodes) + k for k, e in enumerate(costs)}
    needs = [(i, place[around]) for i, around in enumerate(within) if around] + [(place[e], place[e[:-1]]) for e in costs if len(e) > 1]
    kept = minimum_cut(evidence + [-c for c in costs.values()], edges, needs)
    return "\n\n".join(found[i][0] for node, keep in zip(nodes, kept[: len(nodes)], strict=True) if keep for i in node)


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small(batches, "html"):
        text = [main_text(page.as_py()) for page in batch["html"]]
        yield pa.record_batch({
            "page_id": batch["page_id"], "url": batch["url"],
            "text": pa.array(text, pa.string()), "n_chars": pa.array([len(t) for t in text], pa.int64()),
        })


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every page (``page_id``, ``url``, ``html``)."""
    typed = pages.selectExpr("cast(page_id as long) page_id", "url", "html")
    return typed.mapInArrow(_extract, "page_id long, url string, text string, n_chars long")
