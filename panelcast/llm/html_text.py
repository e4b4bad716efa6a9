"""Main text of web pages: a recurrent network reads a page's blocks in order and labels each one.

A block is a run of text between block-level tags. The network sees, for each block, the tags and class names above it,
its words (both hashed into vectors) and a few proportions, and passes over the page in both directions, so that a
block is judged by what stands before and after it as well.

The network is trained on page layouts that :func:`layout_page` draws at random, in which every block's role is
known. Training takes about half a minute and always gives the same weights; the weights go to the tasks with the function.
"""

from __future__ import annotations

import functools
import math
import random
import re
import zlib
from html import unescape
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.llm.tokenizer import text_slices

INLINE = frozenset((
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark q rp rt ruby s samp small span "
    "strike strong sub sup time tt u var wbr").split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Text in these is never shown as text of the page.
UNSEEN = frozenset("script style title template noscript svg math iframe object canvas audio video".split())
# Of these, only the foreign elements may close themselves: "<svg/>" is whole, "<script/>" is open.
DRAWN = frozenset(("svg", "math"))
# An open tag of these ends when the same tag opens again.
SELF_ENDING = frozenset("p li dt dd tr td th option thead tbody tfoot".split())
HOLDERS = frozenset("ul ol dl table article section div main body blockquote aside nav form".split())
# Elements that hold a piece of a part rather than a part of the page.
LEAVES = frozenset(("p h1 h2 h3 h4 h5 h6 li dt dd thead tbody tfoot tr td th blockquote pre figure figcaption label "
                    "button option select fieldset legend caption address details summary").split())

PATH_SIZE, WORD_SIZE, MEASURES = 320, 64, 6
HIDDEN = 16
# Blocks in one run of the network, pages filled up to the longest one.
BLOCKS_AT_ONCE = 16_384
TRAINING_PAGES = 3_200
SEED = 5


# A comment, a declaration (both end with the page if they are not closed), or a tag. A quoted value may hold ">" but ends before the next "<" at the latest.
TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"'<]++|"[^"<]*+"|'[^'<]*+'|["'])*+)>""", re.S)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)


class Block(NamedTuple):
    """A run of text: the tags above it, how many of its characters are links, and the element that it is a part of."""

    text: str
    path: tuple[str, ...]
    linked: int
    part: int


def page_blocks(html: str) -> list[Block]:
    """The visible blocks of a page in order, with character references decoded and white space made single spaces."""
    found: list[Block] = []
    above: list[tuple[str, str, int]] = []
    pieces: list[str] = []
    at = linked = links = 0

    def end_block() -> None:
        nonlocal linked
        if text := " ".join("".join(pieces).split()):
            part = next((n for tag, _, n in reversed(above) if tag not in LEAVES), 0)
            found.append(Block(text, tuple([mark for _, mark, _ in above]), linked, part))
        pieces.clear()
        linked = 0

    while at < len(html):
        match = TAG.search(html, at)
        piece = html[at:match.start() if match else len(html)]
        if piece:
            piece = unescape(piece) if "&" in piece else piece
            pieces.append(piece)
            linked += len(piece) if links else 0
        if not match:
            break
        at = match.end()
        closing, tag, attributes = match.groups()
        if tag is None:
            continue
        tag = tag.lower()
        if tag in INLINE:
            if tag == "a":
                links = max(0, links + (-1 if closing else 1))
            elif tag == "br":
                pieces.append(" ")
            continue
        end_block()
        if closing:
            links = 0
            for i in range(len(above) - 1, -1, -1):
                if above[i][0] == tag:
                    del above[i:]
                    break
        elif tag in DRAWN and attributes.endswith("/"):
            continue
        elif tag in UNSEEN:
            end = re.compile(f"</{tag}\\b[^>]*>", re.I).search(html, at)
            at = end.end() if end else len(html)
        elif tag not in VOID:
            if tag in SELF_ENDING:
                for i in range(len(above) - 1, -1, -1):
                    if above[i][0] == tag:
                        del above[i:]
                        break
                    if above[i][0] in HOLDERS:
                        break
            names = " ".join("".join(value) for value in NAMES.findall(attributes)) if "=" in attributes else ""
            above.append((tag, f"{tag} {names.lower()}", match.start() + 1))
    end_block()
    return found


@functools.lru_cache(maxsize=200_000)
def _slot(token: str, size: int) -> int:
    return zlib.crc32(token.encode("utf-8", "surrogatepass")) % size


@functools.lru_cache(maxsize=50_000)
def _path_vector(path: tuple[str, ...]) -> np.ndarray:
    """Tag names and class words anywhere above the block, and once more those right above it."""
    vector = np.zeros(PATH_SIZE, np.float32)
    for depth, mark in enumerate(reversed(path)):
        for word in re.findall(r"[a-z]+\d?", mark):
            vector[_slot(word, PATH_SIZE)] = 1
            if depth == 0:
                vector[_slot(f"{word}/", PATH_SIZE)] = 1
    return vector


def block_features(blocks: list[Block]) -> np.ndarray:
    """One row per block: path vector, word vector, and proportions."""
    rows = np.zeros((len(blocks), PATH_SIZE + WORD_SIZE + MEASURES), np.float32)
    if not blocks:
        return rows
    slots: list[int] = []
    for i, (text, path, linked, _) in enumerate(blocks):
        words = text.lower().split(" ")
        slots += [_slot(w, WORD_SIZE) + i * WORD_SIZE for w in words]
        rows[i, :PATH_SIZE] = _path_vector(path)
        rows[i, -MEASURES:] = (len(words), min(1.0, linked / len(text)), (text.count(".") + text.count(",")) / len(words),
                               i / len(blocks), len(path) / 10, len(words) < 4)
    counts = np.bincount(slots, minlength=len(blocks) * WORD_SIZE).reshape(-1, WORD_SIZE)
    rows[:, PATH_SIZE:-MEASURES] = counts / np.sqrt((counts * counts).sum(axis=1, keepdims=True))
    rows[:, -MEASURES] = np.log1p(rows[:, -MEASURES]) / 4
    return rows


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class _Direction:
    """One LSTM over padded sequences, steps by pages by values, with its gradient."""

    def __init__(self, weights: dict[str, np.ndarray], name: str):
        self.inputs, self.inner, self.bias = (weights[f"{name}_{k}"] for k in ("inputs", "inner", "bias"))
        self.name = name

    def forward(self, x: np.ndarray, keep: bool = False) -> np.ndarray:
        steps, pages, _ = x.shape
        h = c = np.zeros((pages, HIDDEN), np.float32)
        out = np.empty((steps, pages, HIDDEN), np.float32)
        self.trace = []
        for t in range(steps):
            gates = x[t] @ self.inputs + h @ self.inner + self.bias
            i, f, o = np.split(_sigmoid(gates[:, :3 * HIDDEN]), 3, axis=1)
            g = np.tanh(gates[:, 3 * HIDDEN:])
            before, held = h, c
            c = f * c + i * g
            h = o * np.tanh(c)
            out[t] = h
            if keep:
                self.trace.append((before, held, i, f, o, g, c))
        return out

    def backward(self, x: np.ndarray, d_out: np.ndarray) -> dict[str, np.ndarray]:
        d_inputs, d_inner, d_bias = map(np.zeros_like, (self.inputs, self.inner, self.bias))
        d_h = d_c = np.zeros(d_out.shape[1:], np.float32)
        for t in range(len(x) - 1, -1, -1):
            before, held, i, f, o, g, c = self.trace[t]
            d_h = d_h + d_out[t]
            squashed = np.tanh(c)
            d_c = d_c + d_h * o * (1 - squashed * squashed)
            gates = np.concatenate([d_c * g * i * (1 - i), d_c * held * f * (1 - f), d_h * squashed * o * (1 - o),
                                    d_c * i * (1 - g * g)], axis=1)
            d_inputs += x[t].T @ gates
            d_inner += before.T @ gates
            d_bias += gates.sum(axis=0)
            d_h, d_c = gates @ self.inner.T, d_c * f
        return {f"{self.name}_inputs": d_inputs, f"{self.name}_inner": d_inner, f"{self.name}_bias": d_bias}


class BlockLabeller:
    """Bidirectional LSTM that gives each block of a page its chance of being main text."""

    def __init__(self, weights: dict[str, np.ndarray] | None = None):
        draw = np.random.default_rng(SEED)
        size = PATH_SIZE + WORD_SIZE + MEASURES

        def small(*shape):
            return (draw.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)

        self.weights = weights or {
            **{f"{d}_{k}": v for d in ("ahead", "back") for k, v in (
                ("inputs", small(size, 4 * HIDDEN)), ("inner", small(HIDDEN, 4 * HIDDEN)),
                ("bias", np.repeat(np.float32([0, 1, 0, 0]), HIDDEN)))},
            "out": small(2 * HIDDEN, 1), "out_bias": np.zeros(1, np.float32)}

    @staticmethod
    def _padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Pages side by side, an index that reverses each within its length, and which steps are real."""
        lengths = np.array([len(p) for p in pages])
        x = np.zeros((lengths.max(), len(pages), pages[0].shape[1]), np.float32)
        for i, page in enumerate(pages):
            x[:len(page), i] = page
        step = np.arange(len(x))[:, None]
        return x, np.where(step < lengths, lengths - 1 - step, step), step < lengths

    def _scores(self, x: np.ndarray, turned: np.ndarray, keep: bool = False):
        column = np.arange(x.shape[1])[None]
        ahead, back = _Direction(self.weights, "ahead"), _Direction(self.weights, "back")
        reverse = x[turned, column]
        state = np.concatenate([ahead.forward(x, keep), back.forward(reverse, keep)[turned, column]], axis=2)
        return _sigmoid(state @ self.weights["out"] + self.weights["out_bias"])[..., 0], state, ahead, back, reverse

    def predict(self, pages: list[np.ndarray]) -> list[np.ndarray]:
        """Chances for every block of every page; pages of similar length are run together."""
        out: list[np.ndarray] = [np.zeros(0)] * len(pages)
        order = [i for i in np.argsort([len(p) for p in pages], kind="stable") if len(pages[i])]
        while order:
            # From the longest page down, so that a run's size is known from its first page.
            run = order[-max(1, BLOCKS_AT_ONCE // len(pages[order[-1]])):]
            del order[-len(run):]
            x, turned, _ = self._padded([pages[i] for i in run])
            scores = self._scores(x, turned)[0]
            for j, i in enumerate(run):
                out[i] = scores[:len(pages[i]), j]
        return out

    def train(self, pages: list[np.ndarray], labels: list[np.ndarray], rate: float = 0.02, at_once: int = 16,
              epochs: int = 3) -> BlockLabeller:
        """Fit by Adam on the cross entropy of all blocks."""
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        draw, step, steps = np.random.default_rng(SEED), 0, epochs * len(pages) / at_once
        for _ in range(epochs):
            order = draw.permutation(len(pages))
            for low in range(0, len(order), at_once):
                run, step = order[low:low + at_once], step + 1
                x, turned, real = self._padded([pages[i] for i in run])
                truth = np.zeros(real.shape, np.float32)
                for j, i in enumerate(run):
                    truth[:len(labels[i]), j] = labels[i]
                scores, state, ahead, back, reverse = self._scores(x, turned, keep=True)
                error = ((scores - truth) * real / real.sum()).astype(np.float32)[..., None]
                d_state = error @ self.weights["out"].T
                column = np.arange(x.shape[1])[None]
                slope = {"out": np.einsum("tbh,tbo->ho", state, error), "out_bias": error.sum(axis=(0, 1)),
                         **ahead.backward(x, d_state[..., :HIDDEN]),
                         **back.backward(reverse, d_state[..., HIDDEN:][turned, column])}
                for k, d in slope.items():
                    mean[k] += 0.1 * (d - mean[k])
                    square[k] += 0.01 * (d * d - square[k])
                    self.weights[k] = (self.weights[k] - rate * max(0.05, 1 - step / steps) * (mean[k] / (1 - 0.9**step)) / (
                        np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8)).astype(np.float32)
        return self


# Roles of page parts besides the main text: tags that hold them, class names, and words that they use.
PARTS = {
    "menu": ("nav div ul", "nav menu navbar navigation breadcrumb breadcrumbs tabs mainmenu links",
             "home about contact products news blog shop start über kontakt accueil inicio archive next previous"),
    "header": ("header div", "header masthead topbar banner branding logo sitetitle site-header page-header",
               "welcome to the official site of your daily magazine willkommen bienvenue bienvenido"),
    "footer": ("footer div", "footer colophon copyright bottom legal site-footer imprint",
               "copyright all rights reserved privacy policy terms impressum datenschutz mentions légales aviso"),
    "sidebar": ("aside div section", "sidebar widget related trending popular recommended aside rail more-stories",
                "related most read popular articles more stories you may also like mehr lesen aussi más"),
    "notice": ("div section aside", "cookie cookies consent notice gdpr alert popup modal overlay warning newsletter",
               "we use cookies accept this site continue agree your browser settings zustimmen accepter aceptar"),
    "advert": ("div aside section ins", "ad ads advert advertisement sponsored promo adsbygoogle banner-ad commercial",
               "buy now save sponsored offer free shipping discount today only jetzt kaufen acheter comprar"),
    "form": ("form div", "form search login signup subscribe contact-form register",
             "email name password submit search subscribe send login remember me your message"),
    "comments": ("div section ol", "comments comment discussion replies responses disqus comment-list thread reader",
                 "reply says ago thanks great post i agree like report comment antworten répondre responder"),
    "share": ("div ul", "share social sharing follow buttons tags meta byline",
              "share tweet facebook email print follow us on teilen partager compartir"),
}
TEXT_HOLDERS = ("article main div section", "content post entry article story text body-text main post-content "
                "entry-content article-body story-body prose")
SYLLABLES = "an be co de er fi ga he in jo ka le mi no or pa que re sa ti un vo wi xe ya zu ción ment ung schen eau".split()
COMMON_WORDS = ("the of and to in is that for it was on with as by der die und das ist nicht von le la les des et que "
                "dans pour el los en una por con").split()


def layout_page(draw: random.Random) -> tuple[str, list[int]]:
    """A page of a random layout, and for each of its blocks 1 for main text or 0.

    Words carry little, as in any language; layouts differ in tags, in class names, which may be missing, in the
    order of parts, and in parts that stand inside the main text.
    """
    html: list[str] = []
    labels: list[int] = []

    def pick(items):
        return draw.choice(items.split() if isinstance(items, str) else items)

    def words(count: int, own: str = "") -> str:
        own = own.split()
        out = [pick(own) if own and draw.random() < 0.5 else pick(COMMON_WORDS) if draw.random() < 0.4 else
               pick(SYLLABLES) + pick(SYLLABLES) for _ in range(count)]
        for i in range(draw.randrange(2, 15), count, draw.randrange(3, 15)):
            out[i] += draw.choice(".,")
        return " ".join(out).capitalize() + "." * (count >= 5)

    def block(tag: str, text: str, label: int, link: float = 0.0) -> None:
        html.append(f"<{tag}><a href='/x'>{text}</a></{tag}>" if draw.random() < link else f"<{tag}>{text}</{tag}>")
        labels.append(label)

    def opened(tags: str, names: str, plain: float = 0.1) -> str:
        tag = pick(tags)
        plain = plain if tag in ("div", "section", "ul", "ol") else 6 * plain
        shown = "" if draw.random() < plain else f" {pick(('class', 'class', 'id'))}=\"{pick(names)}\""
        html.append(f"<{tag}{shown}>")
        return tag

    def part(kind: str) -> None:
        tags, names, own = PARTS[kind]
        tag = opened(tags, names)
        if kind in ("menu", "share") or kind in ("sidebar", "footer") and draw.random() < 0.5:
            if kind == "sidebar":
                block(pick("h2 h3 h4 p"), words(draw.randrange(1, 4), own), 0)
            inner = "" if tag in ("ul", "ol") else "ul"
            html.append(f"<{inner}>" if inner else "")
            for _ in range(draw.randrange(2, 9)):
                block("li", words(draw.randrange(1, 9 if kind == "sidebar" else 4), own), 0, 0.95)
            html.append(f"</{inner}>" if inner else "")
        elif kind == "comments":
            if draw.random() < 0.6:
                block(pick("h2 h3 h4"), words(draw.randrange(1, 3), own), 0)
            for _ in range(draw.randrange(1, 6)):
                item = opened("li" if tag == "ol" else "div div section", names, 0.0)
                if draw.random() < 0.5:
                    block(pick("span p h5 cite").replace("span", "div").replace("cite", "div"), words(2), 0, 0.3)
                block("p", words(int(math.exp(draw.uniform(1, 5))), own if draw.random() < 0.5 else ""), 0)
                html.append(f"</{item}>")
        else:
            for _ in range(draw.randrange(1, 4)):
                block(pick("label button p div" if kind == "form" else "p p div h1 h2" if kind == "header" else "p div"),
                      words(draw.randrange(1, 25), own if draw.random() < 0.6 else ""), 0, 0.15)
        html.append(f"</{tag}>")

    for kind in ("notice", "header", "menu", "advert", "sidebar", "notice"):
        if draw.random() < (0.8 if kind == "menu" else 0.4):
            part(kind)
    around = opened("div main", "wrapper page container layout site") if draw.random() < 0.4 else ""
    held = opened(*TEXT_HOLDERS)
    if draw.random() < 0.8:
        block(pick("h1 h1 h2"), words(draw.randrange(1, 12)), 1)
    # Some articles shout, some are full of signs, and some say things again and again.
    style, again, text = pick(("plain", "plain", "plain", "plain", "upper", "signs")), draw.random() < 0.1, ""
    for _ in range(draw.randrange(1, 5) ** 2):
        if draw.random() < 0.06:
            part(pick("advert share sidebar form notice"))
        if not (again and text and draw.random() < 0.7):
            text = words(int(math.exp(draw.uniform(0, 6))))
            if style == "upper" and draw.random() < 0.7:
                text = text.upper()
            elif style == "signs":
                text = re.sub(r" (?=[a-m])", pick((" # ", "!!! ", " * ", " | ", "... ", " $ ")), text)
        tag = pick("p p p p p p p h2 h3 li blockquote pre td div")
        wrap = {"li": "ul", "td": "table"}.get(tag, "")
        html.append(f"<{wrap}>" if wrap else "")
        block(tag, text, 1, 0.03)
        html.append(f"</{wrap}>" if wrap else "")
    inside = draw.random() < 0.25
    if inside:
        part(pick("comments share sidebar"))
    html.append(f"</{held}>")
    for kind in ("share", "comments", "form", "sidebar", "advert"):
        if draw.random() < 0.4:
            part(kind)
    html.append(f"</{around}>" if around else "")
    for kind in ("menu", "footer", "notice"):
        if draw.random() < (0.8 if kind == "footer" else 0.15):
            part(kind)
    return f"<html><body>{''.join(html)}</body></html>", labels


@functools.lru_cache(maxsize=1)
def trained_labeller(pages: int = TRAINING_PAGES) -> BlockLabeller:
    """A labeller trained on ``pages`` random layouts."""
    draw = random.Random(SEED)
    drawn = [layout_page(draw) for _ in range(pages)]
    return BlockLabeller().train([block_features(page_blocks(html)) for html, _ in drawn],
                                 [np.array(labels) for _, labels in drawn])


def settled(blocks: list[Block], chances: np.ndarray) -> np.ndarray:
    """Whether each block is main text. The blocks right inside one part of a page, other than its body, decide together.

    Equal blocks of a part count once.
    """
    odds = np.log(np.clip(chances, 1e-6, 1 - 1e-6) / np.clip(1 - chances, 1e-6, 1))
    part = np.array([b.part if b.path and any(not m.startswith(("html", "body")) and m.split(" ")[0] not in LEAVES
                                              for m in b.path) else -i - 1 for i, b in enumerate(blocks)])
    _, place = np.unique(part, return_inverse=True)
    seen: set[tuple[int, str]] = set()
    fresh = np.array([(key := (p, b.text)) not in seen and not seen.add(key) for p, b in zip(place.tolist(), blocks)])
    return np.bincount(place, odds * fresh)[place] >= 0


def main_texts(htmls: list[str], labeller: BlockLabeller) -> list[str]:
    """The blocks of each page that are main text, one per line."""
    blocks = [page_blocks(html) for html in htmls]
    chances = labeller.predict([block_features(b) for b in blocks])
    return ["\n".join(block.text for block, main in zip(b, settled(b, c)) if main) if b else ""
            for b, c in zip(blocks, chances)]


def extract_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                 labeller: BlockLabeller | None = None) -> DataFrame:
    """One row per page: id, url, ``text`` and ``n_chars`` (code points).

    Blocks of the main text are joined by line breaks; white space within one is a single space. The text is empty for a
    page that is null, empty or without main text. Repeated rows get equal results; an empty table gives an empty one.
    """
    weights = (labeller or trained_labeller()).weights
    rows = pages.select(F.col(id_col), F.col(url_col), F.col(html_col).alias("_html"))

    def extract(batches):
        model = BlockLabeller(weights)
        for batch in batches:
            texts = [t for run in text_slices(batch.column(2)) for t in main_texts(run, model)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                [id_col, url_col, "text", "n_chars"])

    return rows.mapInArrow(extract, T.StructType([
        *rows.schema.fields[:2], T.StructField("text", T.StringType()), T.StructField("n_chars", T.LongType())]))
