"""The main text of web pages, read off a graphical model over the tree of page elements.

Every block of a page and every run of text in it is a node that either belongs to the
content (or holds some of it) or does not. A node's tag, its class names and the form of
its text speak for one or the other, and so do its parent and its children: what stands in
a menu is menu. Sum-product messages, first from the leaves up and then from the root
down, give each node its exact probability. The weights are those under which labelled
pages are most likely.

Pages to learn from can be given with marks; without any, ``training_pages`` dresses text of
the pages at hand in common page layouts, whose parts are known.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalake.llm.words import map_texts

#: Marks a region of a labelled page: 1 for content, 0 for anything else.
MARK = "data-content"

_MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*"[^"]*(?:"|\Z)|=\s*'[^']*(?:'|\Z)|[^>])*+)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)""", re.S)
_ATTRIBUTE = re.compile(r"""\b(class|id|role|%s)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""" % MARK, re.I)
_NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
#: Elements whose content is not text of the page.
SILENT = frozenset("script style title textarea iframe noscript noembed template svg object select".split())
#: Elements that stand inside a line of text; all others begin and end a block.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
EMPTY = frozenset("area base basefont br col embed frame hr img input link meta param source track wbr".split())
#: An element ends one of these that is still open, up to the named holder.
CLOSES = {"li": ("li", "ul ol menu"), "dt": ("dt dd", "dl"), "dd": ("dt dd", "dl"), "tr": ("tr", "table"), "td": ("td th", "tr table"), "th": ("td th", "tr table"), "option": ("option", "select")}


@lru_cache(maxsize=4096)
def _signs(name: str, attributes: str) -> tuple[tuple[str, ...], int | None]:
    """What a start tag says of its element, and its mark."""
    signs, mark = {f"<{name}>"}, None
    for key, *value in _ATTRIBUTE.findall(attributes):
        if key.lower() == MARK:
            mark = int("".join(value) == "1")
        else:
            signs.update(word.lower() for word in _NAME.findall("".join(value)))
    return tuple(sorted(signs)), mark


@dataclass
class Forest:
    """The trees of some pages. Texts are leaves; every page has a root without signs."""

    parents: list[int] = field(default_factory=list)
    depths: list[int] = field(default_factory=list)
    signs: list[tuple[str, ...]] = field(default_factory=list)
    marks: list[int | None] = field(default_factory=list)
    texts: list[tuple[int, str]] = field(default_factory=list)
    roots: list[int] = field(default_factory=list)

    def _add(self, parent: int, signs: tuple[str, ...], mark: int | None) -> int:
        self.parents.append(parent)
        self.depths.append(self.depths[parent] + 1 if parent >= 0 else 0)
        self.signs.append(signs)
        self.marks.append(self.marks[parent] if mark is None and parent >= 0 else mark)
        return len(self.parents) - 1

    def _say(self, parent: int, words: list[str], linked: int) -> None:
        text = " ".join("".join(words).split())
        if text:
            share = 100 * linked // max(1, sum(map(len, words)))
            form = (f"length {min(len(text).bit_length(), 9)}", f"linked {(share > 0) + (share > 40) + (share > 80)}")
            self.texts.append((self._add(parent, form, None), text))

    def read(self, html: str) -> None:
        """Add the tree of a page. Elements left open end with those around them, as in a browser."""
        here = self._add(-1, (), None)
        self.roots.append(here)
        path, opened = [("", here)], Counter()
        words, linked, link, at = [], 0, False, 0

        def leave(names: tuple[str, ...]) -> None:
            while path[-1][0] not in names:
                opened[path.pop()[0]] -= 1
            opened[path.pop()[0]] -= 1

        while at < len(html):
            found = _MARKUP.search(html, at)
            said = unescape(html[at : found.start() if found else len(html)])
            words.append(said)
            linked += len(said) if link else 0
            if not found:
                break
            at = found.end()
            name = (found[2] or "").lower()
            if name in SILENT and not found[1]:
                end = _end_of(name).search(html, at)
                at = end.end() if end else len(html)
            elif name == "br":
                words.append(" ")
            elif name in INLINE:
                link = link if name != "a" else not found[1]
            elif name:
                self._say(path[-1][1], words, linked)
                words, linked = [], 0
                if found[1]:
                    if opened[name]:
                        leave((name,))
                    continue
                if path[-1][0] == "p":
                    leave(("p",))
                ends, holders = (x.split() for x in CLOSES.get(name, ("", "")))
                if any(opened[x] for x in ends):
                    inner = next((x for x, _ in reversed(path) if x in ends or x in holders), "")
                    if inner in ends:
                        leave((inner,))
                if name not in EMPTY:
                    path.append((name, self._add(path[-1][1], *_signs(name, found[3]))))
                    opened[name] += 1
        self._say(path[-1][1], words, linked)


@lru_cache(maxsize=64)
def _end_of(name: str) -> re.Pattern:
    return re.compile(rf"</{name}[^>]*(?:>|\Z)", re.I)


def pass_messages(parents: np.ndarray, depths: np.ndarray, own: np.ndarray, pairs: np.ndarray, kinds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of both states of each node, and of the states of its parent and itself together.

    ``own`` is how much speaks for each node to be content; ``pairs[kind, parent, child]``
    how well two states go together. Messages go up level by level and come back down.
    """
    up, sent, down = np.stack((np.zeros(len(own)), own), axis=1), np.zeros((len(own), 2)), np.zeros((len(own), 2))
    order = np.argsort(depths, kind="stable")
    levels = np.split(order, np.flatnonzero(np.diff(depths[order])) + 1)[1:] if len(own) else []
    for nodes in reversed(levels):
        together = pairs[kinds[nodes]] + up[nodes, None, :]
        sent[nodes] = np.logaddexp(together[:, :, 0], together[:, :, 1])
        np.add.at(up, parents[nodes], sent[nodes])
    both = np.zeros((len(own), 2, 2))
    for nodes in levels:
        above = up[parents[nodes]] + down[parents[nodes]] - sent[nodes]
        together = pairs[kinds[nodes]] + above[:, :, None]
        down[nodes] = np.logaddexp(together[:, 0], together[:, 1])
        both[nodes] = together + up[nodes, None, :]
    total = up + down
    whole = np.logaddexp(total[:, 0], total[:, 1])
    return np.exp(total - whole[:, None]), np.exp(both - whole[:, None, None])


@dataclass(frozen=True)
class ContentModel:
    """Weights of the signs of a node, and of its state beside that of its parent, for elements and texts."""

    signs: dict[str, float]
    pairs: np.ndarray

    def content(self, forest: Forest) -> list[list[str]]:
        """The text blocks of each page that are more likely content than not."""
        weights = {signs: sum(self.signs.get(s, 0.0) for s in signs) for signs in set(forest.signs)}
        kinds = np.zeros(len(forest.parents), int)
        kinds[[node for node, _ in forest.texts]] = 1
        states, _ = pass_messages(np.array(forest.parents), np.array(forest.depths), np.array([weights[s] for s in forest.signs]), self.pairs, kinds)
        pages = [[] for _ in forest.roots]
        at = np.searchsorted(forest.roots, [node for node, _ in forest.texts], side="right") - 1
        for page, (node, text) in zip(at, forest.texts, strict=True):
            if states[node, 1] >= 0.5:
                pages[page].append(text)
        return pages


def fit_content(pages: list[str], steps: int = 100, prior: float = 0.1) -> ContentModel:
    """Learn from pages in which every text stands in a region marked ``data-content`` 1 or 0.

    The slope of the likelihood is what the labelled pages have of every sign and pair of
    states more than the model expects; Adam steps follow it. Without pages all weights are zero.
    """
    forest = Forest()
    for page in pages:
        forest.read(page)
    n = len(forest.parents)
    parents, depths, kinds, truth = np.array(forest.parents, int), np.array(forest.depths, int), np.zeros(n, int), np.zeros(n, int)
    for node, _ in forest.texts:
        kinds[node] = 1
        node = node if forest.marks[node] else -1
        while node >= 0 and not truth[node]:
            truth[node] = 1
            node = forest.parents[node]
    known = Counter(s for signs in forest.signs for s in signs)
    number = {s: i for i, s in enumerate(sorted(known))}
    nodes = np.repeat(np.arange(n), [len(s) for s in forest.signs]) if n else np.zeros(0, int)
    signs = np.array([number[s] for some in forest.signs for s in some], int)
    weights, pairs = np.zeros(len(number)), np.zeros((2, 2, 2))
    moments = [(np.zeros(w.shape), np.zeros(w.shape)) for w in (weights, pairs)]
    child = np.flatnonzero(parents >= 0)
    has = np.zeros((2, 2, 2))
    np.add.at(has, (kinds[child], truth[parents[child]], truth[child]), 1)
    for step in range(1, steps + 1 if n else 0):
        states, both = pass_messages(parents, depths, np.bincount(nodes, weights[signs], n), pairs, kinds)
        expected = np.stack([both[child[kinds[child] == k]].sum(axis=0) for k in (0, 1)])
        slopes = np.bincount(signs, (truth - states[:, 1])[nodes], len(number)) - prior * weights, has - expected - prior * pairs
        for value, slope, (mean, square) in zip((weights, pairs), slopes, moments, strict=True):
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope * slope - square)
            value += 0.2 * mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.99**step)) + 1e-6)
    return ContentModel({s: float(weights[i]) for s, i in number.items()}, pairs)


#: How pages mark up their content, tag and class.
CONTENT = """article; main; section story; div post-content; div entry-content; div article-body; div content; div text; div blog-post; div story-body; section article;
    div main-content; div page-content; article post; article entry; div body-text""".replace("\n", " ").split(";")
#: How pages mark up everything else, by what it holds: links, or text.
LINKS = """nav; ul menu; div navbar; div navigation; nav breadcrumb; div header; header; header site-header; div footer; footer; footer site-footer; aside; div sidebar; div widget; div related-posts;
    div recommended; div share; div social; ul tags; div pagination; div toc; div top-bar; div links; div toolbar; div legal""".replace("\n", " ").split(";")
TEXTS = """div ad; div ads; div advert; div advertisement; div sponsored; div promo; div banner; aside; div sidebar; footer; div footer; div copyright; div cookie-banner; div cookie-consent; div notice; div alert;
    div newsletter; div subscribe; div popup; div modal; form; form login; form search; section comments; div comments; div comment; ol comment-list; div disqus-thread; div replies; div reply;
    div reviews; div privacy; div disclaimer; header; div header""".replace("\n", " ").split(";")
#: Elements around the parts of a page that tell nothing.
PLAIN = "div; div container; div wrapper; div row; div page; div inner; section; div col; div block; div box".split(";")


def training_pages(texts: list[str], pages: int = 600, seed: int = 7) -> list[str]:
    """Labelled pages: the texts, dealt to content and to the other parts of common layouts."""
    rng = np.random.default_rng(seed)
    words = " ".join(texts).replace("<", " ").replace("&", " ").split() or ["text"]

    def say(most: int) -> str:
        start = int(rng.integers(len(words)))
        return " ".join(words[start : start + int(rng.integers(1, most))])

    def wrap(kind: str, inside: str, mark: int | None = None) -> str:
        tag, *name = kind.split()
        how = f' {rng.choice(["class", "id"])}="{name[0]}"' if name else ""
        return f"<{tag}{how}{'' if mark is None else f' {MARK}={mark}'}>{inside}</{tag}>"

    def links() -> str:
        return "<ul>" + "".join(f'<li><a href="#">{say(4)}</a></li>' for _ in range(rng.integers(1, 8))) + "</ul>"

    def other() -> str:
        if rng.random() < 0.5:
            return wrap(str(rng.choice(LINKS)), links() if rng.random() < 0.8 else say(12), 0)
        parts = [rng.choice(["<p>{}</p>", "{}", "<div>{}</div>", "<h3>{}</h3>", "<label>{}</label><input>", "<li>{}</li>"]).format(say(30)) for _ in range(rng.integers(1, 5))]
        return wrap(str(rng.choice(TEXTS)), "".join(parts), 0)

    def content() -> str:
        parts = [f"<{h}>{say(12)}</{h}>" for h in ["h1", "h2"][: rng.integers(0, 3)]]
        for _ in range(rng.integers(1, 12)):
            form = rng.choice(["<p>{}</p>", "{}<br>", "<div>{}</div>", "<h2>{}</h2>", "<ul><li>{}</li></ul>", "<blockquote><p>{}</p></blockquote>", '<p><a href="#">{}</a></p>',
                               "<table><tr><td>{}</td></tr></table>", "<pre>{}</pre>", "<figure><figcaption>{}</figcaption></figure>"], p=[0.64] + [0.04] * 9)
            parts.append(form.format(say(int(rng.choice([4, 20, 100])))))
            if rng.random() < 0.06:
                parts.append(other())
        return "".join(parts)

    made = []
    for _ in range(pages):
        kind = str(rng.choice(CONTENT)) if rng.random() < 0.8 else str(rng.choice(PLAIN))
        parts = [other() for _ in range(rng.integers(0, 5))] + [wrap(kind, content(), 1)] + [other() for _ in range(rng.integers(0, 5))]
        body = "".join(wrap(str(rng.choice(PLAIN)), p) if rng.random() < 0.3 else p for p in parts)
        made.append(f"<html><head></head><body>{wrap(str(rng.choice(PLAIN)), body) if rng.random() < 0.5 else body}</body></html>")
    return made


def fit_pages(pages: DataFrame, html: str = "html", key: str = "page_id", sample: int = 200) -> ContentModel:
    """A model from labelled pages made with text of the ``sample`` pages whose key has the smallest hash.

    Of each only the first 20,000 characters serve, as a supply of words.
    """
    full = pages.where(F.length(F.col(f"`{html}`")) > 0).withColumn("draw", F.xxhash64(F.col(f"`{key}`")))
    # The draws alone say which pages to take, so that no task sends pages that are not needed.
    last = full.select("draw").orderBy("draw").limit(sample).agg(F.max("draw")).first()[0]
    forest = Forest()
    for row in full.where(F.col("draw") <= F.lit(last)).select(F.substring(F.col(f"`{html}`"), 1, 20_000).alias("html")).limit(sample).collect():
        forest.read(row["html"])
    return fit_content(training_pages([text for _, text in forest.texts]))


def extract_text(pages: DataFrame, model: ContentModel, keep: list[str] | None = None, html: str = "html") -> DataFrame:
    """The main text of each page: its columns ``keep`` (all but ``html``), then ``text`` and ``n_chars``.

    White space within a block counts as one space, and so does the gap between blocks.
    Null and empty pages, and pages without content, have an empty text. Repeated rows are
    each answered; columns named ``text`` or ``n_chars`` give way.
    """

    def run(texts: pa.Array) -> list[pa.Array]:
        forest = Forest()
        for page in texts.to_pylist():
            forest.read(page or "")
        found = [" ".join(blocks) for blocks in model.content(forest)]
        return [pa.array(found, pa.string()), pa.array([len(t) for t in found], pa.int64())]

    return map_texts(pages, html, run, "text string, n_chars long", keep or [c for c in pages.columns if c != html])
