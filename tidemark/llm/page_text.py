"""Extract the main text of web pages with a conditional random field over their blocks.

A page is a sequence of blocks of text. Features of the elements around a block and of its
text, and the labels of neighbouring blocks, tell content from navigation and other parts. The model is
fitted on labelled pages in the layouts of this module and decoded by Viterbi.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from functools import lru_cache
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

_BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol option p pre section select summary table tbody td tfoot th
thead tr ul""".split())
_HIDDEN = frozenset("script style head template noscript svg iframe object textarea title button select".split())
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
_NAME = re.compile(r"[a-z]+")


class _Blocks(HTMLParser):
    """Collects (text, characters inside links, tag and names of the elements around) per block."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open, self.names, self.found, self.parts = [], [frozenset()], [], []
        self.hidden = self.links = self.linked = self.paragraphs = 0

    def updatepos(self, i: int, j: int) -> int:
        return j  # line numbers are not needed

    def _end_block(self) -> None:
        if self.parts:
            text = " ".join("".join(self.parts).split())
            if text:
                tag = next((t for t in reversed(self.open) if t in _BLOCKS), "body")
                self.found.append((text, self.linked, tag, self.names[-1]))
            self.parts, self.linked = [], 0

    def _close(self, tag: str) -> None:
        while self.open:
            last = self.open.pop()
            self.names.pop()
            self.hidden -= last in _HIDDEN
            self.links -= last == "a"
            self.paragraphs -= last == "p"
            if last == tag:
                return

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in _BLOCKS:
            self._end_block()
            if self.paragraphs and tag not in ("html", "body"):
                self._close("p")  # a paragraph ends where the next block starts
            if self.open and self.open[-1] in _CLOSES.get(tag, ()):
                self._close(self.open[-1])
        elif tag == "br":
            self.parts.append(" ")
        elif tag == "body":
            self.hidden = 0
        if tag not in _VOID:
            # Names on the whole page say what it has, not what a block is.
            names = [w for k, v in attrs if k in ("class", "id", "role") and v and tag not in ("html", "body") for w in _NAME.findall(v.lower())]
            self.open.append(tag)
            around, own = self.names[-1], {tag, *names} if tag in _BLOCKS or names else set()
            self.names.append(around if own <= around else around | own)  # deep pages share their sets
            self.hidden += tag in _HIDDEN
            self.links += tag == "a"
            self.paragraphs += tag == "p"

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCKS:
            self._end_block()
        if tag in self.open:
            self._close(tag)

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.parts.append(data)
            self.linked += len(data) if self.links else 0


def page_blocks(html: str | None) -> list[tuple[str, int, str, frozenset[str]]]:
    """Blocks of visible text in page order. NULL, empty and broken pages give what can be read."""
    parser = _Blocks()
    parser.feed(html or "")
    parser.close()
    parser._end_block()
    return parser.found


def _features(block: tuple[str, int, str, frozenset[str]]) -> list[str]:
    text, linked, tag, names = block
    words = text.count(" ") + 1
    return ["any", f"tag {tag}", *{f"in {n}" for n in names}, f"words {min(6, words.bit_length())}",
            f"links {min(3, 4 * linked // (len(text) + 1))}", f"stop {text[-1] in '.!?:;'}",
            f"sign {any(c in text for c in '©|»·')}"]


#: Names that layouts give to the parts of a page that are not the article.
_ASIDES = {
    "nav": ["nav", "div class=menu", "div class='nav navbar'", "ul id=navigation", "div role=navigation", "div class=breadcrumb", "div class=pagination"],
    "header": ["header", "div id=header", "div class='site header'", "div class=masthead", "div role=banner"],
    "aside": ["aside", "div class=sidebar", "div id=sidebar", "div class='widget related'", "section class=related", "div class=recommended"],
    "notice": ["div class='cookie notice'", "div id=consent", "div class=banner", "div class=alert", "section class=notice", "div class=popup", "div role=dialog", "div class=gdpr"],
    "ad": ["div class=ad", "div class=ads", "div class=advert", "div class='sponsored promo'", "div id=advertisement", "aside class=ad", "div class=adsbygoogle"],
    "form": ["form", "form class=newsletter", "div class=subscribe", "form class=search", "form id=login"],
    "comments": ["section class=comments", "div id=comments", "ol class=commentlist", "div class=comment", "ul class='replies discussion'",
                 "div id=disqus_thread"],
    "footer": ["footer", "div id=footer", "div class='site footer'", "div class=copyright", "div role=contentinfo"],
}
_ARTICLES = ["article", "main", "div class=content", "div id=content", "div class='post entry'", "section class=article", "div class='article body'",
             "div class=story", "div class=text", "div role=main", "div", "section"]


def labelled_pages(count: int, seed: int = 3) -> Iterator[list[tuple[list[str], int]]]:
    """Pages in many layouts, as the features and the label (1 for article text) of their blocks."""
    rng = random.Random(seed)

    def text(low: int, high: int) -> str:
        return " ".join("word" for _ in range(rng.randint(low, high)))

    def wrap(element: str, inner: str) -> str:
        return f"<{element}>{inner}</{element.split()[0]}>"

    def aside(kind: str) -> str:
        if kind in ("nav", "header") or rng.random() < 0.3:
            inner = "".join(wrap(rng.choice(["li", "span", "div"]), f"<a href=x>{text(1, 4)}</a>") for _ in range(rng.randint(1, 6)))
        else:
            inner = "".join(wrap(rng.choice(["p", "div", "p", "h3", "li"]), text(1, 40) + rng.choice([".", "", "!"])) for _ in range(rng.randint(1, 4)))
            inner = inner if rng.random() < 0.5 else text(2, 40) + "."
        return wrap(rng.choice(_ASIDES[kind]), ("&copy; " if kind == "footer" and rng.random() < 0.7 else "") + inner)

    for _ in range(count):
        body = [aside(k) for k in ("notice", "header", "nav", "ad", "aside") if rng.random() < 0.5]
        story = [wrap("h1", text(2, 12))] if rng.random() < 0.8 else []
        for _ in range(rng.randint(1, 12)):
            words = text(*rng.choice([(1, 4), (10, 60), (40, 200)])) + rng.choice([".", ".", ".", "", " |"])
            story.append(wrap(rng.choice(["p"] * 8 + ["h2", "li", "blockquote", "pre", "td", "div"]), words))
            if rng.random() < 0.05:
                story += [wrap("li", f"<a href=x>{text(1, 6)}</a>") for _ in range(rng.randint(1, 5))]
        marked = "\x01".join(["", *story]).replace("\x01<", "<").replace(">word", ">\x02word")
        inside = [aside(k) for k in ("ad", "aside", "form", "notice", "comments") if rng.random() < 0.4]
        for part in inside:
            at = marked.find("</p><", rng.randrange(len(marked)))
            marked = marked[:at + 4] + part + marked[at + 4:] if at > 0 else marked + part
        article = wrap(rng.choice(_ARTICLES), marked)
        end = [aside(k) for k in ("comments", "aside", "form", "ad", "nav", "notice", "footer") if rng.random() < 0.5]
        inner = "".join([*body, article, *end])
        inner = wrap(rng.choice(["div class=wrapper", "div id=page", "main"]), inner) if rng.random() < 0.3 else inner
        yield [(_features((t.replace("\x02", ""), *rest)), int("\x02" in t)) for t, *rest in page_blocks(f"<html><body>{inner}</body></html>")]


@lru_cache(maxsize=1)
def fit_model(pages: int = 600, rounds: int = 160) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Weights per feature and label, and per pair of neighbouring labels, by maximum likelihood."""
    data = [p for p in labelled_pages(pages) if p]
    names = {f: i for i, f in enumerate(sorted({f for page in data for fs, _ in page for f in fs}))}
    longest = max(map(len, data))
    here = np.array([[i < len(p) for i in range(longest)] for p in data])
    gold = np.array([[p[i][1] if i < len(p) else 0 for i in range(longest)] for p in data])
    rows, cols = zip(*((n * longest + i, names[f]) for n, p in enumerate(data) for i, (fs, _) in enumerate(p) for f in fs), strict=True)
    rows, cols = np.array(rows), np.array(cols)
    weights = np.zeros(2 * len(names) + 4)
    mean, spread = np.zeros_like(weights), np.zeros_like(weights)
    both = here[:, 1:]
    truth = np.stack([gold == 0, gold == 1], -1) * here[..., None]
    pairs = np.array([[(both & (gold[:, :-1] == a) & (gold[:, 1:] == b)).sum() for b in (0, 1)] for a in (0, 1)])
    for turn in range(1, rounds + 1):
        unary, step = weights[:-4].reshape(-1, 2), weights[-4:].reshape(2, 2)
        score = np.stack([np.bincount(rows, unary[cols, k], here.size) for k in (0, 1)], -1).reshape(*here.shape, 2)
        ahead, back = score.copy(), np.zeros_like(score)
        for i in range(1, longest):
            onward = np.logaddexp.reduce(ahead[:, i - 1, :, None] + step, axis=1) + score[:, i]
            ahead[:, i] = np.where(here[:, i, None], onward, ahead[:, i - 1])
        for i in range(longest - 2, -1, -1):
            behind = np.logaddexp.reduce(step + (score + back)[:, i + 1, None, :], axis=2)
            back[:, i] = np.where(here[:, i + 1, None], behind, 0)
        total = np.logaddexp.reduce(ahead[:, -1], axis=1)
        likely = np.exp(ahead + back - total[:, None, None]) * here[..., None]
        joint = np.exp(ahead[:, :-1, :, None] + step + (score + back)[:, 1:, None, :] - total[:, None, None, None]) * both[..., None, None]
        off = (truth - likely).reshape(-1, 2)
        slope = np.concatenate([np.stack([np.bincount(cols, off[rows, k], len(names)) for k in (0, 1)], -1).ravel(), (pairs - joint.sum((0, 1))).ravel()])
        slope = slope / len(data) - 1e-4 * weights
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope ** 2
        weights += 0.2 * (mean / (1 - 0.9 ** turn)) / (np.sqrt(spread / (1 - 0.99 ** turn)) + 1e-8)
    return {f: weights[2 * i:2 * i + 2] for f, i in names.items()}, weights[-4:].reshape(2, 2)


def decode(features: list[list[str]], model: tuple[dict[str, np.ndarray], np.ndarray]) -> list[int]:
    """The likeliest labels of a page's blocks (Viterbi)."""
    unary, step = model
    (s00, s01), (s10, s11) = step.tolist()
    best, came = (0.0, 0.0), []
    for at, own in enumerate(features):
        known = [unary[f] for f in own if f in unary]
        a, b = sum(w[0] for w in known), sum(w[1] for w in known)
        if at:
            from0, from1 = best[1] + s10 > best[0] + s00, best[1] + s11 > best[0] + s01
            a += max(best[0] + s00, best[1] + s10)
            b += max(best[0] + s01, best[1] + s11)
            came.append((int(from0), int(from1)))
        best = (a, b)
    labels = [int(best[1] > best[0])] if features else []
    for back in reversed(came):
        labels.append(back[labels[-1]])
    return labels[::-1]


def main_text(pages: DataFrame) -> DataFrame:
    """One row per row of ``pages`` (``page_id``, ``url``, ``html``) with its article as ``text`` and ``n_chars``.

    Blocks keep the order of the page, one per line, with white space inside made single spaces. Pages
    without an article, empty and NULL ones included, have an empty text.
    """
    model = fit_model()
    # Plain numbers are added faster than small arrays.
    model = ({f: w.tolist() for f, w in model[0].items()}, model[1])

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for html in batch.column("html").to_pylist():
                blocks = page_blocks(html)
                labels = decode([_features(b) for b in blocks], model)
                texts.append("\n".join(b[0] for b, keep in zip(blocks, labels, strict=True) if keep))
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
                ["page_id", "url", "text", "n_chars"])

    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html").mapInArrow(extract, f"page_id {kind}, url string, text string, n_chars long")
