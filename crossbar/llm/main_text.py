"""Main text of web pages from a graphical model over the document tree.

Every element is content or not. Its tag, class names, amount of text and links speak for one
or the other, and so do its parent and children. Sum-product messages up and down the tree
give each element's marginal probability of being content. The weights are trained from labelled pages.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements that never hold text to read; their source is skipped.
SKIPPED = ("script", "style", "noscript", "template", "iframe", "svg", "textarea", "select", "title", "head")
VOID = ("area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr")
INLINE = ("a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr", "img")
TAGS = ("article", "main", "section", "div", "p", "h1", "h2", "h3", "h4", "ul", "ol", "li", "a", "nav", "header", "footer", "aside", "form", "button", "label", "table", "tr", "td", "th", "blockquote", "pre", "figure", "figcaption", "b", "span", "body", "html")
SECTIONS = ("article", "main", "section", "div", "nav", "header", "footer", "aside", "form", "button", "body", "html")
#: Parts of class names, ids and roles that tell what an element is for.
PURPOSES = (
    r"article|post|story|entry|content|main|body|text",
    r"nav|menu|breadcrumb|toc",
    r"header|masthead|topbar|logo",
    r"footer|copyright|bottom",
    r"side|aside|widget|rail",
    r"(^|[-_ ])(ad|ads|advert\w*|sponsor\w*|promo\w*|banner)($|[-_ ])",
    r"cookie|consent|notice|alert|popup|modal|gdpr",
    r"comment|reply|replies|disqus|discussion",
    r"form|login|signup|subscribe|newsletter|search",
    r"share|social|related|recommend|tags|author-box",
)
_PURPOSES = [re.compile(p) for p in PURPOSES]
# Attributes end as browsers end them: a quote counts only at the start of a value, and one that is never closed is part of it.
_ATTRIBUTES = r"""(?>(?:[\s/]+|[^\s/>][^\s/>=]*(?:\s*=\s*(?:"[^"]*"|'[^']*'|[^\s>]*))?)*)"""
_MARKUP = re.compile(rf"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)({_ATTRIBUTES})(?:>|\Z)", re.S)
_NAMES = re.compile(r"""(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_LABEL = re.compile(r'data-content="([01])"')
_ENDS_P = frozenset({"p", "div", "ul", "ol", "li", "h1", "h2", "h3", "h4", "h5", "h6", "table", "blockquote", "section", "article", "aside", "header", "footer", "nav", "form", "pre", "hr", "figure", "main"})
_SKIPPED, _VOID, _INLINE = frozenset(SKIPPED), frozenset(VOID), frozenset(INLINE)
_TAG_NUMBER = {t: i for i, t in enumerate(TAGS)}
N_FEATURES = len(TAGS) + 1 + len(PURPOSES) + 8
_purpose_cache: dict[str, tuple[int, ...]] = {}


def _purposes(names: str) -> tuple[int, ...]:
    """The purposes that an element's names speak of, as feature numbers."""
    found = _purpose_cache.get(names)
    if found is None:
        found = tuple(len(TAGS) + 1 + i for i, p in enumerate(_PURPOSES) if p.search(names.lower()))
        if len(_purpose_cache) < 10_000:
            _purpose_cache[names] = found
    return found


@dataclass
class Elements:
    """The elements of some pages, parents before children, and their pieces of text in page order.

    A piece is (element, text); text None marks a break between blocks.
    """

    parent: list[int] = field(default_factory=list)
    depth: list[int] = field(default_factory=list)
    tag: list[int] = field(default_factory=list)
    purposes: list[tuple[int, ...]] = field(default_factory=list)
    label: list[int] = field(default_factory=list)
    in_link: list[bool] = field(default_factory=list)
    pieces: list[tuple[int, str | None]] = field(default_factory=list)

    def add(self, parent: int, tag: str, attributes: str) -> int:
        names = " ".join(next(filter(None, m), "") for m in _NAMES.findall(attributes)) if attributes else ""
        marked = _LABEL.search(attributes) if attributes else None
        self.parent.append(parent)
        self.depth.append(self.depth[parent] + 1 if parent >= 0 else 0)
        self.tag.append(_TAG_NUMBER.get(tag, len(TAGS)))
        self.purposes.append(_purposes(names) if names else ())
        self.label.append(int(marked[1]) if marked else self.label[parent] if parent >= 0 else 0)
        self.in_link.append(tag == "a" or (parent >= 0 and self.in_link[parent]))
        return len(self.parent) - 1

    def parse(self, page: str) -> None:
        """Add one page. Elements left open end with their parent; text outside all elements belongs to the root."""
        root = self.add(-1, "html", "")
        stack = [("html", root)]
        at = 0
        while at < len(page):
            found = _MARKUP.search(page, at)
            text = page[at : found.start() if found else len(page)]
            if text:
                self.pieces.append((stack[-1][1], text))
            if not found:
                break
            at = found.end()
            closing, tag, attributes = found[1], (found[2] or "").lower(), found[3]
            if not tag:
                continue
            if tag not in _INLINE:
                self.pieces.append((-1, None))
            if closing:
                for i in range(len(stack) - 1, 0, -1):
                    if stack[i][0] == tag:
                        del stack[i:]
                        break
            elif tag in _SKIPPED and not attributes.endswith("/"):
                end = re.compile(rf"</{re.escape(tag)}\b[^>]*>", re.I).search(page, at)
                start_body = re.compile(r"<body\b", re.I).search(page, at) if tag == "head" else None
                at = end.end() if end else start_body.start() if start_body else len(page)
            elif tag not in _VOID:
                if tag in _ENDS_P or tag == "li":
                    closes = "li" if tag == "li" else "p"
                    for i in range(len(stack) - 1, 0, -1):
                        if stack[i][0] == closes:
                            del stack[i:]
                            break
                        if stack[i][0] not in _INLINE:
                            break
                stack.append((tag, self.add(stack[-1][1], tag, attributes)))
        self.pieces.append((-1, None))

    def kinds(self) -> np.ndarray:
        """0 for plain elements, 1 for those with a telling name or a sectioning tag."""
        return np.array([bool(p) or TAGS[t] in SECTIONS if t < len(TAGS) else bool(p) for p, t in zip(self.purposes, self.tag, strict=True)], dtype=np.int64)

    def levels(self) -> list[np.ndarray]:
        depth = np.array(self.depth)
        order = np.argsort(depth, kind="stable")
        return np.split(order, np.cumsum(np.bincount(depth))[:-1])

    def features(self, levels: list[np.ndarray]) -> np.ndarray:
        n, parent = len(self.parent), np.array(self.parent)
        own, linked = np.zeros(n), np.zeros(n)
        for element, text in self.pieces:
            if text is not None:
                own[element] += len(text)
                if self.in_link[element]:
                    linked[element] += len(text)
        total = own.copy()
        for level in reversed(levels[1:]):
            np.add.at(total, parent[level], total[level])
            np.add.at(linked, parent[level], linked[level])
        x = np.zeros((n, N_FEATURES), dtype=np.float32)
        x[np.arange(n), self.tag] = 1
        rows = [i for i, p in enumerate(self.purposes) for _ in p]
        x[rows, [k for p in self.purposes for k in p]] = 1
        base = len(TAGS) + 1 + len(PURPOSES)
        share = linked / np.maximum(total, 1)
        x[:, base] = 1
        x[:, base + 1] = share
        for i, least in enumerate((1, 40, 160, 640)):
            x[:, base + 2 + i] = total >= least
        x[:, base + 6] = own >= 80
        x[:, base + 7] = share > 0.5
        return x


@dataclass
class ContentModel:
    """Weights of an element being content, and the parent-child potentials.

    Plain elements, such as paragraphs without a class name, follow their parent more closely than
    sections and named ones, so each kind of child has its own potentials: kind, parent's state, child's state.
    """

    weights: np.ndarray
    potentials: np.ndarray

    def marginals(self, elements: Elements, levels: list[np.ndarray], x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each element's probability of being content, and the expected counts of parent-child state pairs."""
        parent = np.array(elements.parent)
        own, potentials = np.zeros((len(parent), 2)), self.potentials[elements.kinds()]
        own[:, 1] = x @ self.weights
        below, sent = own.copy(), np.zeros_like(own)
        for level in reversed(levels[1:]):
            sent[level] = np.logaddexp(*(below[level, s, None] + potentials[level, :, s] for s in (0, 1)))
            np.add.at(below, parent[level], sent[level])
        belief, pairs, kinds = below.copy(), np.zeros((2, 2, 2)), elements.kinds()
        for level in levels[1:]:
            rest = belief[parent[level]] - sent[level]
            belief[level] += np.logaddexp(*(rest[:, s, None] + potentials[level, s, :] for s in (0, 1)))
            joint = rest[:, :, None] + potentials[level] + below[level][:, None, :]
            joint = np.exp(joint - joint.max(axis=(1, 2), keepdims=True))
            np.add.at(pairs, kinds[level], joint / joint.sum(axis=(1, 2), keepdims=True))
        return 1 / (1 + np.exp(np.clip(belief[:, 0] - belief[:, 1], -50, 50))), pairs


def labelled_pages(n: int = 250, seed: int = 5) -> list[str]:
    """Pages to train from when a team has labelled none: random layouts of common parts with made-up words.

    ``data-content`` marks an element, and all below it that aren't marked, as content (1) or not (0).
    """
    random = np.random.default_rng(seed)

    def pick(*options: str) -> str:
        return str(random.choice(options))

    def prose(low: int, high: int) -> str:
        return " ".join("x" * int(k) for k in random.integers(2, 10, random.integers(low, high + 1)))

    def part(tag: str, names: tuple[str, ...], inside: str, content: int = 0) -> str:
        kind = random.random()
        named = f' {pick("class", "id")}="{pick(*names)}"' if kind < 0.7 or tag == "div" else ""
        return f'<{tag if kind > 0.3 or not named else "div"}{named} data-content="{content}">{inside}</{tag}>'.replace(f"</{tag}>", f"</{tag if kind > 0.3 or not named else 'div'}>")

    def links(k: int) -> str:
        return "<ul>" + "".join(f'<li><a href="#">{prose(1, 3)}</a></li>' for _ in range(k)) + "</ul>"

    def paragraphs(low: int, high: int) -> str:
        kinds = ("<p>{}</p>", "<p>{}</p>", "<p>{}</p>", "<p><b>{}</b></p>", "<h2>{}</h2>", "<ul><li>{}</li></ul>", "<blockquote>{}</blockquote>", "<div>{}</div>", "<pre>{}</pre>")
        return "".join(pick(*kinds).format(prose(1, 90) + pick("", "", f' <a href="#">{prose(1, 2)}</a>')) for _ in range(random.integers(low, high)))

    comments = ('<div class="comment"><p>{}</p></div>', '<div class="reply">{}</div>', "<p>{}</p>", "<ul><li>{}</li></ul>")
    pages = []
    for _ in range(n):
        before = [
            part("nav", ("nav", "menu", "main-menu", "breadcrumbs"), links(random.integers(2, 9))),
            part("header", ("header", "masthead", "site-header"), pick(f"<h2>{prose(1, 4)}</h2>", f"<div>{prose(1, 12)}</div>")),
            part("div", ("ad", "ads", "advert", "sponsored", "promo-box"), pick(prose(1, 40), f"<p>{prose(3, 40)}</p>")),
            part("div", ("cookie-notice", "consent", "alert", "notice"), f"<p>{prose(5, 40)}</p><button>{prose(1, 2)}</button>"),
            part("form", ("search-form", "login", "newsletter"), f"<label>{prose(1, 4)}</label><input><button>{prose(1, 2)}</button>"),
        ]
        after = [
            part("aside", ("sidebar", "widget", "side-column"), pick(links(5), f"<h3>{prose(1, 4)}</h3><p>{prose(5, 60)}</p>")),
            part("section", ("comments", "comment-list", "replies", "discussion"), "".join(pick(*comments).format(prose(1, 60)) for _ in range(random.integers(1, 6)))),
            part("div", ("related", "share", "social-links"), links(4)),
            part("footer", ("footer", "site-footer", "copyright"), pick(prose(3, 40), f"<p>{prose(3, 40)}</p>")),
        ]
        body = (f"<h1>{prose(1, 12)}</h1>" if random.random() < 0.85 else "") + paragraphs(1, 9)
        if random.random() < 0.25:
            body = f"<p>{prose(1, 5)}</p>"
        if random.random() < 0.06:
            body += "".join(f"<p>{prose(1, 4)}</p>" for _ in range(random.integers(40, 200)))
        if random.random() < 0.5:
            body += str(random.choice([after[1], *after[1:3], *before[2:5]]))
        story = part(pick("article", "article", "main", "div", "section"), ("article", "post", "content", "main-content", "entry-content", "story-body"), body, 1)
        chosen = [b for b in before if random.random() < 0.5] + [story] + [a for a in after if random.random() < 0.5]
        pages.append(f"<html><head><title>{prose(1, 5)}</title></head><body>{''.join(chosen)}</body></html>")
    return pages


def train_content_model(pages: list[str] | None = None, steps: int = 250, rate: float = 0.1, penalty: float = 0.0005) -> ContentModel:
    """Fit the model to labelled pages (see ``labelled_pages``) by gradient ascent on their likelihood."""
    elements = Elements()
    for page in labelled_pages() if pages is None else pages:
        elements.parse(page)
    levels = elements.levels()
    x, y, parent = elements.features(levels), np.array(elements.label), np.array(elements.parent)
    child = np.flatnonzero(parent >= 0)
    seen = np.zeros((2, 2, 2))
    np.add.at(seen, (elements.kinds()[child], y[parent[child]], y[child]), 1)
    model = ContentModel(np.zeros(N_FEATURES), np.zeros((2, 2, 2)))
    size, squares, pair_squares = len(y), np.full(N_FEATURES, 1e-8), np.full((2, 2, 2), 1e-8)
    for _ in range(steps):
        chance, pairs = model.marginals(elements, levels, x)
        up, pair_up = x.T @ (y - chance) / size - penalty * model.weights, (seen - pairs) / size - penalty * model.potentials
        squares, pair_squares = 0.9 * squares + 0.1 * up**2, 0.9 * pair_squares + 0.1 * pair_up**2
        model.weights = model.weights + rate * up / np.sqrt(squares)
        model.potentials = model.potentials + rate * pair_up / np.sqrt(pair_squares)
        rate *= 0.99
    return model


def main_texts(model: ContentModel, pages: list[str | None], at_once: int = 200) -> list[str]:
    """The main text of each page, empty if there is none."""
    texts = []
    for low in range(0, len(pages), at_once):
        elements, cuts = Elements(), [0]
        for page in pages[low : low + at_once]:
            elements.parse(page or "")
            cuts.append(len(elements.pieces))
        levels = elements.levels()
        chance, _ = model.marginals(elements, levels, elements.features(levels))
        content = (chance >= 0.5).tolist()
        for begin, end in zip(cuts, cuts[1:], strict=False):
            kept = [" " if text is None else text for element, text in elements.pieces[begin:end] if text is None or content[element]]
            texts.append(" ".join(html.unescape("".join(kept)).split()))
    return texts


def extract_main_text(pages: DataFrame, model: ContentModel, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """One row per page: ``page_id``, ``url``, ``text`` and ``n_chars``.

    Null and empty pages, and pages without main text, give an empty text. Broken markup is read as far as
    it goes. Repeated rows each give a row; other columns are not read.
    """
    shared = pages.sparkSession.sparkContext.broadcast(model)
    rows = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, 1000):
                part = batch.slice(low, 1000)
                texts = main_texts(shared.value, part.column(2).to_pylist())
                sizes = pa.array([len(t) for t in texts], pa.int64())
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(texts, pa.string()), sizes], names=["page_id", "url", "text", "n_chars"])

    return rows.mapInArrow(run, f"page_id {rows.schema['page_id'].dataType.simpleString()}, url string, text string, n_chars long")
