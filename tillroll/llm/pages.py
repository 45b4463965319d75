"""Main text of web pages, from a graphical model over the page's tree.

Every block element and every run of text is a node that either belongs to the
article or does not.  Evidence at a node (its tag, the words of its class and id,
length and links of its text) gives a first guess; potentials between parent and
child say how often both are of a kind.  Messages sent up the tree and down again
(sum-product) combine all of it exactly, as the graph has no loops, and leave each
run of text with its probability.  Both kinds of potentials are learned from
labelled pages.
"""

from __future__ import annotations

import html
import re
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.common import with_columns_from_text

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^'\">]+)*+)>|<[!?][^>]*>|[^<]+|<", re.S
)
ATTRIBUTE = re.compile(r"""(?:^|\s)(?:class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
#: Elements that start a new line of text.
BLOCKS = frozenset(
    "address article aside blockquote body button caption center dd details dialog dir div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html label legend li main menu nav ol option p "
    "pre search section select summary table tbody td tfoot th thead tr ul".split()
)
#: Elements whose content is never text of the page.  All that a head may hold is among
#: them or empty, so the head itself, whose tags can be left out, needs no rule.
HIDDEN = frozenset("script style title template noscript textarea iframe object svg canvas math".split())
#: Hidden elements that end at the first end tag, whatever start tags stand before it.
RAW = frozenset({"script", "style"})
#: Open elements that the start of another one ends, up to the given limits.
ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"table", "tr"}), "th": ({"td", "th"}, {"table", "tr"}),
    "option": ({"option"}, {"select"}),
}
HIDDEN_TAG = re.compile(rf"<(/?)({'|'.join(sorted(HIDDEN))})(?=[\s/>])(?![^<>]*/>)", re.I)
#: Where a hidden element without an end tag ends.
NEXT_ELEMENT = re.compile(rf"<(?:/?(?:head|{'|'.join(sorted(BLOCKS))})|{'|'.join(sorted(HIDDEN))})(?=[\s/>])|\Z", re.I)


@dataclass
class Tree:
    """Nodes in page order: parents, evidence, and the text of those that have some."""

    parents: list[int] = field(default_factory=list)
    evidence: list[list[str]] = field(default_factory=list)
    texts: list[str | None] = field(default_factory=list)

    def add(self, parent: int, evidence: list[str], text: str | None = None) -> int:
        self.parents.append(parent)
        self.evidence.append(evidence)
        self.texts.append(text)
        return len(self.parents) - 1


def text_evidence(text: str, linked: int, tag: str) -> list[str]:
    size = len(text)
    return [
        f"in:{tag}",
        f"length:{min(size.bit_length(), 10)}",
        f"links:{min(3, 4 * linked // size)}",
        f"end:{'stop' if text[-1] in '.!?…:;。' else 'other'}",
        f"mark:{'©' in text}",
    ]


def ends_of_hidden(page: str) -> dict[int, int]:
    """Where the hidden elements that have an end tag end, by the place of their start tag."""
    ends: dict[int, int] = {}
    begun: dict[str, list[int]] = {tag: [] for tag in HIDDEN}
    for token in HIDDEN_TAG.finditer(page):
        tag = token[2].lower()
        if not token[1]:
            begun[tag].append(token.start())
        elif begun[tag]:
            end = page.find(">", token.end()) + 1 or len(page)
            ends.update((begun[tag].pop(), end) for _ in range(len(begun[tag]) if tag in RAW else 1))
    return ends


def parse(page: str) -> Tree:
    """Tree of a page's block elements and runs of text, however broken its markup."""
    tree = Tree()
    stack = [(tree.add(-1, ["tag:root"]), "root")]
    pieces, linked, links, at, match = [], 0, 0, 0, MARKUP.match
    ends = ends_of_hidden(page)

    def end_run() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(pieces)).split())
        if text:
            tree.add(stack[-1][0], text_evidence(text, min(linked, len(text)), stack[-1][1]), text)
        pieces.clear()
        linked = 0

    while at < len(page):
        token = match(page, at)
        start, at = at, token.end()
        tag = token[2]
        if tag is None:
            if page[start] != "<" or at == start + 1:
                pieces.append(page[start:at])
                linked += (at - start) if links else 0
            continue
        tag, closing = tag.lower(), token[1] == "/"
        if tag in HIDDEN:
            if not closing and not token[3].endswith("/"):
                at = ends.get(start) or NEXT_ELEMENT.search(page, at).start()
        elif tag == "a":
            links = 0 if closing else 1
        elif tag == "br":
            pieces.append(" ")
        elif tag in BLOCKS:
            end_run()
            links = 0
            if closing:
                depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][1] == tag), 0)
                if depth:
                    del stack[depth:]
                continue
            if stack[-1][1] == "p":
                stack.pop()
            ended, limits = ENDS.get(tag, ((), ()))
            for i in range(len(stack) - 1, 0, -1) if ended else ():
                if stack[i][1] in ended:
                    del stack[i:]
                    break
                if stack[i][1] in limits:
                    break
            names = NAME_PARTS.findall(" ".join(ATTRIBUTE.findall(token[3]))) if token[3] else []
            node = tree.add(stack[-1][0], [f"tag:{tag}", *{f"name:{n.lower()}" for n in names}])
            if tag != "hr":
                stack.append((node, tag))
    end_run()
    return tree


@dataclass(frozen=True)
class PageModel:
    """Log odds of each piece of evidence, and how kinds of parent and child go together."""

    evidence: dict[str, float]
    together: tuple[tuple[float, float], tuple[float, float]]

    def marginals(self, tree: Tree) -> list[float]:
        """Odds that each node belongs to the article, given the whole tree."""
        (oo, oi), (io, ii) = self.together
        get, parents = self.evidence.get, tree.parents
        odds = [float(np.exp(min(30.0, max(-30.0, sum(get(e, 0.0) for e in found))))) for found in tree.evidence]
        upward = [1.0] * len(odds)
        for node in range(len(odds) - 1, 0, -1):
            upward[node] = (io + ii * odds[node]) / (oo + oi * odds[node])
            odds[parents[node]] = min(1e100, max(1e-100, odds[parents[node]] * upward[node]))
        for node in range(1, len(odds)):
            others = odds[parents[node]] / upward[node]
            odds[node] = min(1e100, max(1e-100, odds[node] * (oi + ii * others) / (oo + io * others)))
        return odds

    def loss(self, tree: Tree, kind: np.ndarray) -> float:
        """How unlikely the model finds the true kinds of a page's runs of text."""
        odds = self.marginals(tree)
        runs = [i for i, text in enumerate(tree.texts) if text is not None]
        return sum(np.log1p(min(1e9, 1 / odds[i] if kind[i] else odds[i])) for i in runs)

    def extract(self, page: str | None) -> str:
        """Article text of a page: its blocks, divided by empty lines."""
        tree = parse(page or "")
        return "\n\n".join(t for t, odds in zip(tree.texts, self.marginals(tree)) if t is not None and odds > 1)


def labels(tree: Tree, article: str) -> np.ndarray:
    """1 for runs of text that the article has and for elements that hold hardly any
    other text, else 0; -1 for elements without text."""
    wanted = {t for t in parse(article).texts if t is not None}
    inside, total = np.zeros(len(tree.parents)), np.zeros(len(tree.parents))
    for node in range(len(tree.parents) - 1, -1, -1):
        text = tree.texts[node]
        if text is not None:
            total[node], inside[node] = len(text), len(text) * (text in wanted)
        if node:
            total[tree.parents[node]] += total[node]
            inside[tree.parents[node]] += inside[node]
    return np.where(total > 0, inside > 0.9 * total, -1).astype(int)


def fit_pages(labelled: DataFrame, sample: int = 2_000, steps: int = 400) -> PageModel:
    """Learn from ``(html, article)`` rows; ``article`` is the markup of the main part.

    At most about ``sample`` pages take part, chosen by a hash, which bounds what
    the driver gets.  Rows with a null are left out.
    """
    known = labelled.where("html is not null and article is not null").select("html", "article")
    share = int(1_000_000 * min(1.0, sample / max(1, known.count())))
    pages = known.where(F.pmod(F.xxhash64("html"), F.lit(1_000_000)) < share).collect()
    number: dict[str, int] = {}
    nodes, features, kinds, pairs = [], [], [], np.ones((2, 2))
    for page, article in pages:
        tree = parse(page)
        kind = labels(tree, article)
        for node in np.flatnonzero(kind >= 0).tolist():
            for name in tree.evidence[node]:
                nodes.append(len(kinds))
                features.append(number.setdefault(name, len(number)))
            kinds.append(kind[node])
            if node and kind[tree.parents[node]] >= 0:
                pairs[kind[tree.parents[node]], kind[node]] += 1
    rows, columns, aim = np.array(nodes, int), np.array(features, int), np.array(kinds, float)
    weights, speed = np.zeros(len(number)), np.full(len(number), 1e-8)
    for _ in range(steps if len(aim) else 0):
        guess = 1 / (1 + np.exp(-np.clip(np.bincount(rows, weights[columns], len(aim)), -30, 30)))
        slope = np.bincount(columns, (guess - aim)[rows], len(number)) / len(aim) + 1e-5 * weights
        speed += slope**2
        weights -= 0.5 * slope / np.sqrt(speed)
    joint = pairs / pairs.sum()
    ratio = joint / np.outer(joint.sum(1), joint.sum(0))

    def model(own: float, shared: float) -> PageModel:
        scaled = dict(zip(number, (own * weights).tolist()))
        return PageModel(scaled, tuple(map(tuple, (ratio**shared).tolist())))

    # Evidence at a node and its ties were learned apart; their strengths are set together.
    trees = [(tree := parse(page), labels(tree, article)) for page, article in pages[:400]]
    choices = [model(own, shared) for own in (1.0, 0.5, 0.25) for shared in (1.0, 2.0, 3.0)]
    return min(choices, key=lambda m: sum(m.loss(tree, kind) for tree, kind in trees))


def extract_articles(pages: DataFrame, model: PageModel) -> DataFrame:
    """``row`` (the columns of ``pages`` without ``html``), ``text`` and ``n_chars``.

    ``text`` is the page's main text: character references decoded, white space
    inside a block turned into one space, blocks in page order with an empty line
    between them.  A null or empty page, or one without an article, gives an empty
    text; repeated rows give equal texts.
    """
    shared = pages.sparkSession.sparkContext.broadcast(model)

    def run(sources: list[str | None]) -> list[pa.Array]:
        texts = [shared.value.extract(s) for s in sources]
        return [pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())]

    others = [F.col(f"`{c}`") for c in pages.columns if c != "html"]
    source = pages.select(F.struct(*others).alias("page"), F.col("html").alias("text"))
    found = with_columns_from_text(source, run, "text string, n_chars bigint")
    return found.select(F.col("row.page").alias("row"), "text", "n_chars")
