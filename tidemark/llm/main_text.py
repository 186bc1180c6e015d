"""Extract the main text of web pages with a recurrent block labeller.

A page is cut into blocks: stretches of text between block-level tags.  Each
block is described by the tags and class names above it, its hashed words and
its length.  A bidirectional LSTM reads the blocks of a page in order and
decides for each whether it belongs to the article, so a block is judged in
the context of the whole document.  The network is trained on generated
layouts, in which the place of every block is known.
"""

from __future__ import annotations

import html
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.words import short_batches, text_slices, word_hashes

BLOCK_TAGS = frozenset(
    "address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption "
    "figure footer form h1 h2 h3 h4 h5 h6 head header hgroup html label legend li main menu nav ol option p pre "
    "search section select summary table tbody td tfoot th thead title tr ul".split())
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is never text of the page.
SILENT_TAGS = frozenset("canvas iframe math noscript object script style svg template textarea".split())
#: Tags that end an open element of the same kind.
SIBLINGS = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
            "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
_MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*)(>|\Z)", re.S)
_NAMES = re.compile(r"(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_NAME_PARTS = re.compile(r"[a-z]+")
PATH_BUCKETS, WORD_BUCKETS, HIDDEN = 256, 64, 16
INPUTS = PATH_BUCKETS + WORD_BUCKETS + 3


def page_blocks(page: str) -> list[tuple[tuple[str, ...], str]]:
    """Blocks of a page in order: (names of the tags and classes above the block, text)."""
    blocks, stack, text, at = [], [], [], 0

    def end_block():
        if text and (words := " ".join("".join(text).split())):
            blocks.append((tuple(dict.fromkeys(name for _, names in stack for name in names)), words))
        text.clear()

    while found := _MARKUP.search(page, at):
        if found.start() > at:
            text.append(html.unescape(page[at:found.start()]))
        at = found.end()
        if not found[2]:
            continue
        tag = found[2].lower()
        if found[1]:
            depth = next((k for k in range(len(stack) - 1, -1, -1) if stack[k][0] == tag), None)
            if depth is not None:
                if any(t in BLOCK_TAGS for t, _ in stack[depth:]):
                    end_block()
                del stack[depth:]
            elif tag in BLOCK_TAGS:
                end_block()
        elif tag in SILENT_TAGS:
            if not found[3].endswith("/"):
                close = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(page, at)
                at = close.end() if close else len(page)
        elif tag in VOID_TAGS:
            if tag in ("br", "hr"):  # others, like wbr and img, may stand inside a word
                text.append(" ")
        else:
            if tag in BLOCK_TAGS:
                end_block()
                if tag in SIBLINGS:
                    for k in range(len(stack) - 1, -1, -1):
                        if stack[k][0] in SIBLINGS[tag]:
                            del stack[k:]
                            break
                        if stack[k][0] in BLOCK_TAGS:
                            break
            given = " ".join(a or b or c for a, b, c in _NAMES.findall(found[3])).lower() if found[3] else ""
            stack.append((tag, [tag, *("." + part for part in _NAME_PARTS.findall(given))]))
    text.append(html.unescape(page[at:]))
    end_block()
    return blocks


def block_inputs(blocks: list[tuple[tuple[str, ...], str]]) -> np.ndarray:
    """One input row per block: hashed path names, hashed words, and its length, links and end of sentence."""
    x = np.zeros((len(blocks), INPUTS), np.float32)
    if not blocks:
        return x
    paths = [[zlib.crc32(name.encode()) % PATH_BUCKETS for name in path] for path, _ in blocks]
    x[np.repeat(np.arange(len(blocks)), [len(p) for p in paths]), np.concatenate(paths).astype(int)] = 1
    words, first = word_hashes(pa.array([text for _, text in blocks]))
    counts = np.diff(first)
    rows = np.repeat(np.arange(len(blocks)), counts)
    few = counts[rows] <= 12  # words tell short blocks apart; long ones would set every bucket
    x[rows[few], PATH_BUCKETS + (words[few] % np.uint64(WORD_BUCKETS)).astype(int)] = 0.5
    x[:, -3] = np.log1p(counts) / 4
    x[:, -2] = ["a" in path for path, _ in blocks]
    x[:, -1] = [text[-1] in ".!?" for _, text in blocks]
    return x


@dataclass
class Labeller:
    """Weights of the bidirectional network: per direction (inputs, recurrent, bias), then the output layer."""

    cells: list[list[np.ndarray]]
    out: np.ndarray
    bias: np.ndarray


def _sigmoid(z):
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def _run(cell, x, mask, keep=False):
    """States of one direction over x (steps, pages, inputs); with `keep`, also what the backward pass needs."""
    inputs, recurrent, bias = cell
    z_in = (x.reshape(-1, x.shape[2]) @ inputs + bias).reshape(*x.shape[:2], -1)
    h = c = np.zeros((x.shape[1], HIDDEN), np.float32)
    states, saved = np.empty((*x.shape[:2], HIDDEN), np.float32), []
    for t in range(len(x)):
        z = z_in[t] + h @ recurrent
        i, f, o = np.split(_sigmoid(z[:, :3 * HIDDEN]), 3, axis=1)
        g, m = np.tanh(z[:, 3 * HIDDEN:]), mask[t][:, None]
        c_new = f * c + i * g
        wave = np.tanh(c_new)
        if keep:
            saved.append((h, c, i, f, o, g, wave, m))
        c, h = np.where(m, c_new, 0), np.where(m, o * wave, 0)
        states[t] = h
    return states, saved


def _learn(cell, x, saved, d_states):
    """Gradients of one direction's weights."""
    inputs, recurrent, bias = cell
    dz_all, d_recurrent = np.empty((*x.shape[:2], 4 * HIDDEN), np.float32), np.zeros_like(recurrent)
    dh = dc = np.zeros_like(saved[0][0])
    for t in range(len(x) - 1, -1, -1):
        h, c, i, f, o, g, wave, m = saved[t]
        dh = (dh + d_states[t]) * m
        dc = dc * m + dh * o * (1 - wave ** 2)
        dz = np.concatenate([dc * g * i * (1 - i), dc * c * f * (1 - f), dh * wave * o * (1 - o), dc * i * (1 - g ** 2)], 1)
        dz_all[t], d_recurrent = dz, d_recurrent + h.T @ dz
        dh, dc = dz @ recurrent.T, dc * f
    flat = dz_all.reshape(-1, 4 * HIDDEN)
    return [x.reshape(-1, x.shape[2]).T @ flat, d_recurrent, flat.sum(0)]


def _pad(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    steps = max(map(len, pages))
    x = np.zeros((steps, len(pages), INPUTS), np.float32)
    for k, page in enumerate(pages):
        x[:len(page), k] = page
    return x, np.arange(steps)[:, None] < np.array([len(p) for p in pages])


def _odds(model: Labeller, x, mask):
    ahead, back = _run(model.cells[0], x, mask)[0], _run(model.cells[1], x[::-1], mask[::-1])[0][::-1]
    return np.concatenate([ahead, back], 2) @ model.out + model.bias


def label_pages(model: Labeller, pages: list[np.ndarray]) -> list[np.ndarray]:
    """Whether each block of each page belongs to the article; pages of similar length run together."""
    labels: list[np.ndarray] = [np.zeros(0, bool)] * len(pages)
    order = [k for k in sorted(range(len(pages)), key=lambda k: len(pages[k])) if len(pages[k])]
    for at in range(0, len(order), 64):
        part = order[at:at + 64]
        odds = _odds(model, *_pad([pages[k] for k in part]))
        for column, k in enumerate(part):
            labels[k] = odds[:len(pages[k]), column] > 0
    return labels


#: Names that pages commonly give to the parts around an article, and to the article.
AROUND = {
    "menu": "nav|ul.menu|div.navbar|div.breadcrumbs|div.navigation|div.toc|nav.pagination",
    "header": "header|div.header|div.masthead|div.topbar|div.banner|header.site-header",
    "footer": "footer|div.footer|footer.site-footer|div.copyright|div.bottom",
    "sidebar": "aside|aside.sidebar|div.sidebar|div.widget|div.related|section.recommended|div.trending",
    "notice": "div.notice|div.cookie|div.cookie-notice|div.alert|div.consent|div.popup|p.notice|div.disclaimer|div.newsletter|div.paywall",
    "advert": "div.ad|div.ads|div.advert|div.sponsored|div.promo|aside.advertisement|p.ad|section.ad-slot",
    "form": "form|form.search|form.login|div.subscribe|form.contact|fieldset",
    "comments": "div.comments|section.comments|div.comment|ol.comment-list|section.discussion|div.replies|div.responses|ul.reader-comments",
    "share": "div.share|div.social|ul.share-links|div.tags|div.meta",
}
ARTICLE = "article|main|div.content|div.article|div.post|div.entry-content|div.story|section.article-body|div.main|article.post|main.content|div.text"
#: Generated pages, training steps and pages per step.
LAYOUTS, STEPS, STEP_PAGES = 900, 260, 48


def _layout(random: np.random.RandomState) -> tuple[str, list[bool]]:
    """A generated page and, for each of its blocks, whether it belongs to the article."""
    page, labels = [], []
    pick = lambda options: options[random.randint(len(options))]
    word = lambda: "".join(pick("bcdfghlmnprst") + pick("aeiou") for _ in range(random.randint(1, 4)))

    def say(n, good, tag=None, link=False):
        text = " ".join(word() for _ in range(n)).capitalize() + pick(["", ".", ".", "."] if good else ["", "", "."])
        text = f'<a href="/{word()}">{text}</a>' if link else text
        page.append(f"<{tag}>{text}</{tag}>" if tag else text)
        labels.append(good)

    def wrap(names, fill):
        tag, _, name = pick(names.split("|")).partition(".")
        page.append(f'<{tag} {pick(["class", "class", "id"])}="{name}">' if name else f"<{tag}>")
        fill()
        page.append(f"</{tag}>")

    def around(kind):
        def fill():
            for _ in range(1 if kind in ("advert", "notice") else random.randint(1, 7)):
                if kind in ("menu", "share"):
                    say(random.randint(1, 4), False, "li", random.rand() < 0.8)
                else:
                    size = random.randint(1, pick([6, 15, 60]))
                    say(size, False, pick(["p", "div", "li", "h3", "label" if kind == "form" else "p"]), random.rand() < 0.2)
        if random.rand() < 0.3 and kind in ("advert", "notice", "footer"):
            wrap(AROUND[kind], lambda: say(random.randint(1, 40), False))
        else:
            wrap(AROUND[kind], fill)

    def article():
        if random.rand() < 0.85:
            say(random.randint(1, 12), True, pick(["h1", "h1", "h2"]))
        for _ in range(random.randint(0, 14)):
            say(random.randint(1, pick([3, 12, 60, 150])), True, pick(["p"] * 12 + ["h2", "h3", "li", "blockquote", "td", "pre", "div", "figcaption"]),
                random.rand() < 0.03)
            if random.rand() < 0.07:
                around(pick(["advert", "notice", "sidebar", "form", "share"]))
        if random.rand() < 0.2:
            around("comments")

    say(random.randint(1, 10), False, "title")
    page.append("<body>")
    for kind in ("header", "menu", "notice", "advert", "sidebar", "form"):
        if random.rand() < (0.7 if kind == "menu" else 0.3):
            around(kind)
    if random.rand() < 0.95:
        wrap("article" if random.rand() < 0.4 else ARTICLE, article)
    for kind in ("share", "comments", "sidebar", "advert", "form", "notice", "footer"):
        if random.rand() < (0.7 if kind == "footer" else 0.3):
            around(kind)
    return "".join(page), labels


def train_labeller(seed: int = 5) -> Labeller:
    """Train the network on generated layouts with Adam; the same seed gives the same weights."""
    random = np.random.RandomState(seed)
    pages = []
    while len(pages) < LAYOUTS:
        page, labels = _layout(random)
        blocks = page_blocks(page)
        if len(blocks) == len(labels) and len(blocks) <= 80:
            pages.append((block_inputs(blocks), np.array(labels, np.float32)))
    draw = lambda *shape: (random.randn(*shape) * 0.15).astype(np.float32)
    model = Labeller([[draw(INPUTS, 4 * HIDDEN), draw(HIDDEN, 4 * HIDDEN), np.zeros(4 * HIDDEN, np.float32)] for _ in range(2)],
                     draw(2 * HIDDEN), np.zeros(1, np.float32))
    weights = [*model.cells[0], *model.cells[1], model.out, model.bias]
    means, squares = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, STEPS + 1):
        chosen = [pages[k] for k in random.randint(len(pages), size=STEP_PAGES)]
        x, mask = _pad([p for p, _ in chosen])
        x *= random.rand(1, STEP_PAGES, INPUTS) > 0.1  # some names and words are missing, so none is relied on alone
        wanted = np.zeros(mask.shape, np.float32)
        for k, (_, labels) in enumerate(chosen):
            wanted[:len(labels), k] = labels
        (ahead, saved), (back, saved_back) = _run(model.cells[0], x, mask, True), _run(model.cells[1], x[::-1], mask[::-1], True)
        states = np.concatenate([ahead, back[::-1]], 2)
        error = (_sigmoid(states @ model.out + model.bias) - wanted) * mask / mask.sum()
        d_states = error[:, :, None] * model.out
        gradients = [*_learn(model.cells[0], x, saved, d_states[:, :, :HIDDEN]),
                     *_learn(model.cells[1], x[::-1], saved_back, d_states[::-1, :, HIDDEN:]),
                     (states * error[:, :, None]).sum((0, 1)), error.sum(keepdims=True).ravel()[:1]]
        rate = 0.02 * (1 - step / (STEPS + 20))
        for w, g, mean, square in zip(weights, gradients, means, squares):
            mean += 0.1 * (g - mean)
            square += 0.01 * (g * g - square)
            w -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return model


def _train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            model = train_labeller()
            arrays = [*model.cells[0], *model.cells[1], model.out, model.bias]
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(len(arrays))), pa.array([a.tobytes() for a in arrays], pa.binary()),
                 pa.array([list(a.shape) for a in arrays], pa.list_(pa.int64()))], ["place", "weights", "shape"])


def _extract(model):
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, 1):
            pages = [page_blocks(page or "") for page in batch.column(1).to_pylist()]
            sizes = np.cumsum([0, *map(len, pages)])
            x = block_inputs([block for page in pages for block in page])
            labels = label_pages(model.value, [x[a:b] for a, b in zip(sizes, sizes[1:])])
            texts = [" ".join(text for (_, text), good in zip(page, own) if good) for page, own in zip(pages, labels)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    return extract


def extract_main_text(pages: DataFrame, id_col: str = "page_id", html_col: str = "html",
                      keep_col: str = "url") -> DataFrame:
    """Main text of every page: (page_id, url, text), url being the column `keep_col` as it is.

    White space inside a block becomes one space, and blocks are joined by
    one.  Null and empty pages, and pages without an article, give an empty
    text.  The network is trained first, in one task, in a few seconds.
    """
    spark = pages.sparkSession
    short_batches(spark)
    rows = spark.range(1, numPartitions=1).mapInArrow(_train, "place long, weights binary, shape array<bigint>").collect()
    arrays = [np.frombuffer(bytes(r["weights"]), np.float32).reshape(r["shape"]) for r in sorted(rows, key=lambda r: r["place"])]
    model = spark.sparkContext.broadcast(Labeller([arrays[:3], arrays[3:6]], arrays[6], arrays[7]))
    return pages.select(F.col(id_col).alias("page_id"), F.col(html_col).alias("html"),
                        F.col(keep_col).cast("string").alias("url")).mapInArrow(
        _extract(model), "page_id long, url string, text string")
