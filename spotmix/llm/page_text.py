"""Main text of web pages: a bidirectional LSTM reads the page's blocks in
order and labels each one content or not, with the whole page as context.

A block is the text between two block-level tags. The network sees its tag
path with class and id words, its hashed words, and simple figures. It is
trained here, in numpy, on pages that :func:`practice_page` makes up.
"""

from __future__ import annotations

import html
import random
import re
import sys
import zlib

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spotmix.llm.corpus import per_process

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>"
                     r"|<(/?)([a-zA-Z][^\s/>]*)([^>]*)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)", re.S)
_NAMES = re.compile(r"(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_WORD = re.compile(r"[a-z]+")
# Elements whose text is never shown as text, and elements without an end tag.
_SILENT = frozenset("script style template noscript svg iframe object textarea select title head".split())
_HOLDS = ("ul", "ol", "table", "dl", "div", "article", "section")  # what lies outside these is not ended from inside
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span "
                    "strike strong sub sup time tt u var".split())
# A new one of these ends an open one of the same group.
_ENDS = {**dict.fromkeys(["li"], ("li",)), **dict.fromkeys(["dt", "dd"], ("dt", "dd")),
         **dict.fromkeys(["td", "th"], ("td", "th")), "tr": ("tr",), "option": ("option",)}

WORDS, FIGURES, HIDDEN = 256, 6, 16
UNKNOWN = 24  # places shared by the class and id words that the network has never been taught


def _place(name: str) -> int:
    """The bit of a tag (``<p>``) or of a class or id word."""
    known = _KNOWN.get(name)
    return 1 << (zlib.crc32(name.encode()) % UNKNOWN if known is None else UNKNOWN + known)


class _Open:
    """The open elements at one point of a page. Looking one up, opening and
    closing it take the same time at any depth."""

    def __init__(self):
        self.names: list[str] = []
        self.paths = [0]  # the bits of all tags and words from the root to each element
        self.spots: dict[str, list[int]] = {}

    def last(self, names: tuple[str, ...]) -> int:
        return max((self.spots[n][-1] for n in names if self.spots.get(n)), default=-1)

    def add(self, name: str, rest: str) -> None:
        path = self.paths[-1] | _place(f"<{name}>")
        for found in _NAMES.findall(rest) if rest else ():
            for word in _WORD.findall(" ".join(found).lower()):
                path |= _place(word)
        self.spots.setdefault(name, []).append(len(self.names))
        self.names.append(name)
        self.paths.append(path)

    def cut(self, spot: int) -> None:
        while len(self.names) > spot:
            self.spots[self.names.pop()].pop()
            self.paths.pop()


def blocks(page: str | None) -> list[tuple[str, int, float]]:
    """(text, path, share of the text in links) of each non-empty block; the
    path is a number with one bit for each tag and each class or id word on it."""
    found, parts, linked, stack, at = [], [], 0, _Open(), 0
    page = page or ""

    def close() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            found.append((text, stack.paths[-1], min(1.0, linked / len(text))))
        parts.clear()
        linked = 0

    while at < len(page):
        match = _MARKUP.search(page, at)
        text = page[at:match.start() if match else len(page)]
        if text:
            parts.append(text)
            if stack.last(("a",)) >= 0:
                linked += len(text)
        if not match:
            break
        at = match.end()
        name = (match[2] or match[5] or "").lower()
        if not name:
            continue
        ending, rest = match[1] or match[4], match[3] or match[6] or ""
        if name == "br":
            parts.append(" ")
        if name not in _INLINE and name != "br":
            close()
        if ending:
            if (spot := stack.last((name,))) >= 0:
                stack.cut(spot)
            continue
        if name in _SILENT and name != "head" and not rest.endswith("/"):
            end = re.compile(rf"</{re.escape(name)}\s*>", re.I).search(page, at)
            at = end.end() if end else len(page)
            continue
        if name not in _INLINE:
            # A block-level tag ends an open paragraph; list items and cells end their like.
            spot = stack.last(_ENDS.get(name, ()) + ("p",))
            if spot > stack.last(_HOLDS):
                stack.cut(spot)
        if name not in _VOID and not rest.endswith("/"):
            stack.add(name, rest)
    close()
    return found


def block_vectors(page: list[tuple[str, int, float]]) -> np.ndarray:
    """One input row per block."""
    words = per_process("pages", "words", dict)
    out = np.zeros((len(page), PATH + WORDS + FIGURES), np.float32)
    size = -(-PATH // 8)
    bits = np.frombuffer(b"".join(path.to_bytes(size, "little") for _, path, _ in page), np.uint8).reshape(-1, size)
    out[:, :PATH] = np.unpackbits(bits, axis=1, bitorder="little")[:, :PATH]
    for i, (text, _, linked) in enumerate(page):
        found = text.lower().split()
        codes = []
        for word in found:
            code = words.get(word)
            if code is None:
                code = zlib.crc32(word.encode()) % WORDS
                if len(words) < 200_000:
                    words[word] = code
            codes.append(code)
        out[i, PATH:PATH + WORDS] = np.sqrt(np.bincount(codes, minlength=WORDS) / len(found))
        out[i, PATH + WORDS:] = (1, min(1, len(found) / 50), linked, text[-1] in ".!?:;", i == 0,
                                 min(1, len(text) / len(found) / 12))
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def run_lstm(x: np.ndarray, w: np.ndarray, u: np.ndarray, keep: list | None = None) -> np.ndarray:
    """Hidden states (time, batch, HIDDEN) of one direction; gates are input,
    forget, output and candidate. ``keep`` collects what training needs."""
    gates_in = x @ w
    h = c = np.zeros((x.shape[1], HIDDEN), x.dtype)
    out = np.empty((*x.shape[:2], HIDDEN), x.dtype)
    for t in range(len(x)):
        z = gates_in[t] + h @ u
        gate, new = _sigmoid(z[:, :3 * HIDDEN]), np.tanh(z[:, 3 * HIDDEN:])
        i, f, o = gate[:, :HIDDEN], gate[:, HIDDEN:2 * HIDDEN], gate[:, 2 * HIDDEN:]
        before, held = c, h
        c = f * c + i * new
        shown = np.tanh(c)
        h = o * shown
        out[t] = h
        if keep is not None:
            keep.append((i, f, o, new, before, shown, held))
    return out


def _lstm_gradients(x, u, keep, d_out):
    dw, du = np.zeros((x.shape[2], 4 * HIDDEN), x.dtype), np.zeros_like(u)
    dh = dc = np.zeros((x.shape[1], HIDDEN), x.dtype)
    for t in range(len(x) - 1, -1, -1):
        i, f, o, new, before, shown, held = keep[t]
        dh = dh + d_out[t]
        dc = dc + dh * o * (1 - shown ** 2)
        dz = np.concatenate([dc * new * i * (1 - i), dc * before * f * (1 - f), dh * shown * o * (1 - o),
                             dc * i * (1 - new ** 2)], 1)
        dw += x[t].T @ dz
        du += held.T @ dz
        dh, dc = dz @ u.T, dc * f
    return dw, du


def _padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """(time, batch, features), with each page also reversed within its length."""
    size = max(map(len, pages))
    ahead = np.zeros((size, len(pages), pages[0].shape[1]), np.float32)
    back = np.zeros_like(ahead)
    for i, p in enumerate(pages):
        ahead[:len(p), i], back[:len(p), i] = p, p[::-1]
    return ahead, back


def _joined(ahead: np.ndarray, back: np.ndarray, sizes: list[int]) -> np.ndarray:
    states = np.concatenate([ahead, np.zeros_like(back)], 2)
    for i, n in enumerate(sizes):
        states[:n, i, HIDDEN:] = back[:n, i][::-1]
    return states


def label_blocks(pages: list[np.ndarray], model: dict) -> list[np.ndarray]:
    """Per page, how far each block is content (above 0) rather than not."""
    out: list = [np.zeros(0)] * len(pages)
    order = sorted((i for i, p in enumerate(pages) if len(p)), key=lambda i: len(pages[i]))
    while order:
        size = max(1, min(256, 20_000 // len(pages[order[-1]])))
        some, order = order[-size:], order[:-size]
        ahead, back = _padded([pages[i] for i in some])
        states = _joined(run_lstm(ahead, model["w0"], model["u0"]), run_lstm(back, model["w1"], model["u1"]),
                         [len(pages[i]) for i in some])
        score = states @ model["v"] + ahead @ model["s"]
        for k, i in enumerate(some):
            out[i] = score[:len(pages[i]), k] + model["b"][0]
    return out


_MARK = "⁂"  # starts every content block of a practice page
_OTHER = {  # what surrounds an article: (tags, class or id words, phrases)
    "menu": ("nav ul div", "menu nav navbar navigation links breadcrumb toc main-menu", "home about contact news products blog login"),
    "header": ("header div", "header site-header masthead top branding topbar", "welcome to our site search logo"),
    "footer": ("footer div", "footer site-footer bottom copyright legal colophon", "all rights reserved privacy policy terms imprint ©"),
    "sidebar": ("aside div section", "sidebar side related recommended widget trending popular aside", "related articles most read popular now see also"),
    "notice": ("div section p", "notice cookie consent banner alert gdpr message popup modal warning", "we use cookies to improve your experience accept"),
    "advert": ("div section aside", "ad ads advert advertisement sponsored promo sponsor banner commercial", "buy now special offer sponsored save today"),
    "form": ("form div", "form newsletter subscribe signup search-form contact-form", "subscribe to our newsletter enter your email submit"),
    "comments": ("div section ol", "comments comment comment-list discussion replies reply responses disqus", "reply posted by great post thanks for sharing i agree"),
    "share": ("div ul", "share social tags buttons follow meta pagination", "share this tweet print next previous"),
}
_BODY = ("article main div section", "content post entry article main-content story text entry-content article-body body")
_TAGS = ("html body nav header footer aside article main section div form p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table tbody tr td "
         "th blockquote pre figure figcaption details center a b i em strong span small code font").split()
# Places of the tags and words that practice pages teach; all other words share a few.
_KNOWN = {name: i for i, name in enumerate(dict.fromkeys(
    [f"<{t}>" for t in _TAGS] + [w for _, words, _ in _OTHER.values() for w in _WORD.findall(words)] + _WORD.findall(_BODY[1])))}
PATH = UNKNOWN + len(_KNOWN)


# Frequent English words, which articles and what surrounds them share.
_COMMON = ("the of and to in a is that for it was on are as with they at be this from have or by one had not but what all were "
           "when we there can an your which their said if do will each about how up out them then many some so these would "
           "other into has more two like see time could no make than first been its who now people my made over did down only "
           "way find use may long little very after where most know our new").split()


def practice_page(rng: random.Random) -> str:
    """A made-up page: an article in any markup, telling or not, with some of
    the things that surround articles before and after it. Those always have a
    telling tag or name, as nothing else parts them from an article."""
    syllables = rng.choice(["th er on an re he in ed nd ha at en es of or", "de la que el ción os ar do as ra",
                            "sch en ein ung der ich keit ver ge zu", "le eau ou ment tion é ai la des re"]).split()

    common = rng.choice([0, 0.3, 0.6])
    shared = _COMMON + [w for _, _, phrases in _OTHER.values() for w in phrases.split()]

    def prose(low: int, high: int) -> str:
        words = [rng.choice(shared) if rng.random() < common else "".join(rng.choices(syllables, k=rng.randint(1, 4)))
                 for _ in range(rng.randint(low, high))]
        if rng.random() < 0.1:  # text full of signs
            signs = [rng.choice("*#$%~=+|") * rng.randint(1, 4) for _ in range(3)] + ["&amp;", "&lt;", "&quot;"]
            words = [w + rng.choice(signs) for w in words]
        return " ".join(words).capitalize() + rng.choice([".", ".", ".", "", "!", "?"])

    def named(tag: str, words: str, chance: float = 0.85) -> str:
        return f"<{tag} {rng.choice(['class', 'class', 'id'])}=\"{rng.choice(words.split())}\">" \
            if rng.random() < chance else f"<{tag}>"

    def wrapped(inner: str, deepest: int) -> str:
        """``inner`` in elements whose names tell nothing: grids, themes, numbers."""
        for _ in range(rng.randint(0, deepest)):
            name = "-".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(1, 9)))
                            for _ in range(rng.randint(1, 3))) + rng.choice(["", "-8", "_4711", " row", " x1 y2"])
            inner = rng.choice([f'<div class="{name}">{inner}</div>', f'<div id="{name}">{inner}</div>', f"<div>{inner}</div>", f"<div>{inner}</div>",
                                f'<section class="{name}">{inner}</section>', f"<center>{inner}</center>"])
        return inner

    def other(kind: str) -> str:
        tags, words, phrases = _OTHER[kind]
        tag, phrases = rng.choice(tags.split()), phrases.split()
        telling = tag in ("nav", "header", "footer", "aside", "form")  # such tags often have no class
        lines = [prose(1, 25) if rng.random() < 0.7 else " ".join(rng.choices(phrases, k=rng.randint(1, 6)))
                 for _ in range(rng.randint(1, 6))]
        if kind in ("menu", "share") or rng.random() < 0.2:
            inner = "<ul>" + "".join(f'<li><a href="/x">{x}</a></li>' for x in lines) + "</ul>"
        elif rng.random() < 0.4:
            inner = " ".join(lines)
        else:
            inner = "".join(f"<{t}>{x}</{t}>" for x in lines for t in [rng.choice(["p", "div", "p", "h3"])])
        return wrapped(f"{named(tag, words, 0.4 if telling else 1.0)}{inner}</{tag}>", 2)

    def body() -> str:
        out = [f"<h1>{_MARK}{prose(2, 10)}</h1>"] if rng.random() < 0.85 else []
        for _ in range(rng.choice([1, 2, 3, 5, 8, 14, 30])):
            kind = rng.random()
            if kind < 0.72:
                inner = prose(1, 70)
                tag = rng.choice(["b", "i", "em", "strong", "span", "font"])  # not always closed
                inner = f"<{tag}>{_MARK}{inner}" + rng.choice(["", "<br>", f"</{tag}>"]) if rng.random() < 0.2 else _MARK + inner
                shape = rng.random()
                out.append(f"<div>{inner}</div>" if shape < 0.1 else f"<p>{inner}" + ("</p>" if shape < 0.87 else ""))
            elif kind < 0.8:
                out.append(f"<h2>{_MARK}{prose(1, 7)}</h2>")
            elif kind < 0.88:
                out.append("<ul>" + "".join(f"<li>{_MARK}{prose(1, 12)}</li>" for _ in range(3)) + "</ul>")
            elif kind < 0.92:
                out.append(f"<blockquote>{_MARK}{prose(5, 30)}</blockquote>")
            elif kind < 0.95:
                out.append("<table><tr>" + "".join(f"<td>{_MARK}{prose(1, 3)}</td>" for _ in range(3)) + "</tr></table>")
            else:
                out.append(other(rng.choice(["advert", "share", "sidebar", "form", "notice"])))
        if rng.random() < 0.05:
            out += rng.choices(out, k=20) if out else []
        tags, words = _BODY
        tag, inner = rng.choice(tags.split()), "".join(out)
        if rng.random() < 0.5:
            inner = f"{named(tag, words, 0.3 if tag in ('article', 'main') else 0.9)}{inner}</{tag}>"
        return wrapped(inner, 3)

    kinds = list(_OTHER)
    before = [other(k) for k in rng.sample(["menu", "header", "notice", "advert", "sidebar", "form"], rng.randint(0, 4))]
    after = [other(k) for k in rng.sample(kinds, rng.randint(0, 5))]
    if rng.random() < 0.2:
        before, after = [], []
    page = wrapped("".join([*before, body() if rng.random() < 0.97 else "", *after]), 2)
    return f"<html><head><title>{prose(1, 8)}</title></head><body>{page}</body></html>" if rng.random() < 0.6 else page


def train(pages: int = 4_000, epochs: int = 8, seed: int = 5) -> dict:
    """Weights fitted on practice pages by backpropagation through time."""
    source, rng = random.Random(seed), np.random.default_rng(seed)
    inputs, truth = [], []
    while len(inputs) < pages:
        found = blocks(practice_page(source))
        if found:
            inputs.append(block_vectors([(t.replace(_MARK, "") or "-", p, linked) for t, p, linked in found]))
            truth.append(np.array([_MARK in t for t, _, _ in found], np.float32))
    size = PATH + WORDS + FIGURES
    # Besides its states the network weighs a block's own inputs.
    model = {"v": rng.normal(0, 0.3, 2 * HIDDEN), "s": np.zeros(size), "b": np.zeros(1)}
    for k in "01":
        model[f"w{k}"], model[f"u{k}"] = rng.normal(0, 0.15, (size, 4 * HIDDEN)), rng.normal(0, 0.2, (HIDDEN, 4 * HIDDEN))
    model = {k: v.astype(np.float32) for k, v in model.items()}
    speed, scale = ({k: np.zeros_like(v) for k, v in model.items()} for _ in range(2))
    step, last = 0, epochs * -(-pages // 16)
    for _ in range(epochs):
        order = sorted(range(pages), key=lambda i: len(inputs[i]) + rng.random() * 6)
        batches = [order[i:i + 16] for i in range(0, pages, 16)]
        for b in rng.permutation(len(batches)):
            some = batches[b]
            # The words of some pages and a few steps of all paths are hidden, so that neither counts alone.
            seen = [inputs[i] * np.concatenate([rng.random(PATH) > 0.03, np.full(WORDS, rng.random() > 0.4),
                                                np.ones(FIGURES)]).astype(np.float32) for i in some]
            sizes = [len(x) for x in seen]
            ahead, back = _padded(seen)
            kept: tuple[list, list] = ([], [])
            states = _joined(run_lstm(ahead, model["w0"], model["u0"], kept[0]),
                             run_lstm(back, model["w1"], model["u1"], kept[1]), sizes)
            error = _sigmoid(states @ model["v"] + ahead @ model["s"] + model["b"])
            for k, i in enumerate(some):
                error[:sizes[k], k] -= truth[i]
                error[sizes[k]:, k] = 0
            error /= sum(sizes)
            d_states = error[..., None] * model["v"]
            d_back = np.zeros_like(d_states[..., HIDDEN:])
            for k, n in enumerate(sizes):
                d_back[:n, k] = d_states[:n, k, HIDDEN:][::-1]
            gradients = {"v": np.einsum("tb,tbh->h", error, states), "s": np.tensordot(error, ahead, 2), "b": error.sum(keepdims=True)[0]}
            gradients["w0"], gradients["u0"] = _lstm_gradients(ahead, model["u0"], kept[0], d_states[..., :HIDDEN])
            gradients["w1"], gradients["u1"] = _lstm_gradients(back, model["u1"], kept[1], d_back)
            step += 1
            for k, g in gradients.items():
                speed[k] = 0.9 * speed[k] + 0.1 * g
                scale[k] = 0.99 * scale[k] + 0.01 * g * g
                model[k] = model[k] - np.float32(0.012 * (1 - step / last) + 1e-4) * (speed[k] / (1 - 0.9 ** step)) / (
                    np.sqrt(scale[k] / (1 - 0.99 ** step)) + np.float32(1e-8))
    return model


def main_texts(pages: list[str | None], model: dict) -> list[str]:
    """The content blocks of each page, joined by line ends. Copies of a block
    in one place of a page are judged together, by their mean score."""
    found, out = [blocks(p) for p in pages], []
    for page, scores in zip(found, label_blocks([block_vectors(f) for f in found], model)):
        total: dict = {}
        for (text, path, _), score in zip(page, scores.tolist()):
            total[text, path] = total.get((text, path), 0.0) + score
        out.append("\n".join(text for text, path, _ in page if total[text, path] > 0))
    return out


def extract_text(pages: DataFrame, html_col: str = "html", model: dict | None = None) -> DataFrame:
    """``pages`` with ``html_col`` replaced by ``text``, the page's main text,
    and ``n_chars``, its code points. A null or empty page, and one without
    content, gives an empty text. Existing columns of these names are replaced."""
    model = model or per_process("pages", "model", train)
    rest = [c for c in pages.columns if c not in (html_col, "text", "n_chars")]

    def extract(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                texts = main_texts(part.column(html_col).to_pylist(), model)
                yield pa.RecordBatch.from_arrays(
                    [part.column(c) for c in rest] + [pa.array(texts, pa.string()),
                                                      pa.array([len(t) for t in texts], pa.int64())],
                    [*rest, "text", "n_chars"])

    schema = pages.select(*rest).withColumn("text", F.lit("")).withColumn("n_chars", F.lit(0).cast("long")).schema
    return pages.select(*rest, html_col).mapInArrow(extract, schema)
