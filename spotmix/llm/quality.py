"""Document quality from line labels: a linear-chain conditional random field
marks every line as content or boilerplate, and the share of words in content
lines decides whether a document stays."""

from __future__ import annotations

import sys
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SAMPLE_DOCS = 1_000   # labelled documents per class that the line model is fitted on
SAMPLE_LINES = 300    # lines used of each of them
MIN_CONTENT = 0.5     # share of words in content lines that a document needs

_SYMBOLS = b"#*$%&|<>"
_UPPER = bytes(range(65, 91))
_DIGITS = b"0123456789"
_MARKS = b"!?"
N_FEATURES = 8


def measure(text: str | None) -> tuple[dict[str, int], np.ndarray, np.ndarray]:
    """Counts of a text, and per line that has a word its features and words.

    ``n_repeat_words`` counts the words inside three-word windows that occur
    twice or more; ``n_dup_lines`` the lines equal to an earlier one.
    """
    text = text or ""
    lines = [(line, words) for line in text.encode().split(b"\n") if (words := line.split())]
    sizes = np.array([len(words) for _, words in lines], np.int64)
    n = int(sizes.sum())
    codes = np.fromiter(map(hash, chain.from_iterable(words for _, words in lines)), np.int64, n)
    repeated = np.zeros(n, bool)
    if n >= 3:
        with np.errstate(over="ignore"):
            windows = (codes[:-2] * 1_000_003 ^ codes[1:-1]) * 998_244_353 ^ codes[2:]
        _, spot, count = np.unique(windows, return_inverse=True, return_counts=True)
        again = count[spot] > 1
        for shift in range(3):
            repeated[shift:n - 2 + shift] |= again
    counts = {
        "n_words": n,
        "word_chars": len(text) - sum(map(text.count, " \t\n\x0b\x0c\r")),
        "n_symbols": sum(map(text.count, _SYMBOLS.decode())),
        "n_dup_lines": len(lines) - len({line for line, _ in lines}),
        "n_repeat_words": int(repeated.sum()),
    }
    features = np.zeros((len(lines), N_FEATURES))
    if lines:
        starts = np.cumsum(sizes) - sizes
        length = np.array([len(line) for line, _ in lines], float)
        for k, marks in enumerate((_UPPER, _SYMBOLS, _DIGITS, _MARKS)):
            features[:, k] = 1 - np.array([len(line.translate(None, marks)) for line, _ in lines]) / length
        features[:, 1] = np.minimum(1, features[:, 1] * 4)
        features[:, 3] = np.minimum(1, features[:, 3] * 4)
        features[:, 4] = np.add.reduceat(np.diff(codes, prepend=codes[0] + 1) == 0, starts, dtype=np.int64) / sizes
        features[:, 5] = sizes < 4
        features[:, 6] = np.minimum(1, length / sizes / 20)
        features[:, 7] = 1
    return counts, features, sizes


def fit_lines(sequences: list[np.ndarray], labels: list[int], steps: int = 150) -> np.ndarray:
    """Maximum-likelihood weights of the two-state field: N_FEATURES weights
    for content against boilerplate, then one for staying in a state.

    With two states the field depends on score differences alone. The
    gradient comes from forward and backward sums over all sequences at once.
    """
    parts = [(s[i:i + 32], y) for s, y in zip(sequences, labels) for i in range(0, len(s), 32)]
    width = max(len(s) for s, _ in parts)
    x, real = np.zeros((len(parts), width, N_FEATURES)), np.zeros((len(parts), width), bool)
    for row, (s, _) in enumerate(parts):
        x[row, :len(s)], real[row, :len(s)] = s, True
    y = np.array([label for _, label in parts])
    # Each class weighs the same, whatever its share of the lines.
    weight = np.where(y == 1, 1 / max(1, real[y == 1].sum()), 1 / max(1, real[y == 0].sum()))
    w, speed, scale = np.zeros(N_FEATURES + 1), np.zeros(N_FEATURES + 1), np.zeros(N_FEATURES + 1)
    pairs = real[:, 1:]
    for step in range(1, steps + 1):
        unary, stay = x @ w[:-1] / 2, w[-1] / 2
        forward, backward = np.zeros((len(parts), width, 2)), np.zeros((len(parts), width, 2))
        emit = np.stack([-unary, unary], -1)
        forward[:, 0] = emit[:, 0]
        for t in range(1, width):
            before = forward[:, t - 1]
            moved = np.stack([np.logaddexp(before[:, k] + stay, before[:, 1 - k] - stay) for k in (0, 1)], -1)
            forward[:, t] = emit[:, t] + moved
        for t in range(width - 2, -1, -1):
            after = backward[:, t + 1] + emit[:, t + 1]
            moved = np.stack([np.logaddexp(after[:, k] + stay, after[:, 1 - k] - stay) for k in (0, 1)], -1)
            backward[:, t] = np.where(real[:, t + 1, None], moved, 0)
        both = forward + backward
        total = np.logaddexp(both[..., 0], both[..., 1])
        content = np.exp(both[..., 1] - total)
        after = backward[:, 1:] + emit[:, 1:]
        same = sum(np.exp(forward[:, :-1, k] + stay + after[..., k] - total[:, 1:]) for k in (0, 1))
        gradient = np.append(np.einsum("st,stf->f", weight[:, None] * real * (y[:, None] - content), x),
                             (weight[:, None] * pairs * (1 - same)).sum()) - 1e-4 * w
        speed = 0.9 * speed + 0.1 * gradient
        scale = 0.99 * scale + 0.01 * gradient ** 2
        w += 0.3 * speed / (1 - 0.9 ** step) / (np.sqrt(scale / (1 - 0.99 ** step)) + 1e-9)
    w[-1] = min(w[-1], 1.0)  # labels of whole documents never change within one, so they overstate this weight
    return w


def content_lines(features: np.ndarray, model: np.ndarray) -> np.ndarray:
    """The most probable labelling of a text's lines (Viterbi): True is content."""
    gain, stay = features @ model[:-1], float(model[-1])
    lead, came = 0.0, []  # how far content leads boilerplate, and where each state came from
    for t, g in enumerate(gain.tolist()):
        if t:
            came.append((int(lead > stay), int(lead > -stay)))
            lead = max(-stay, min(stay, lead))
        lead += g
    state, out = int(lead > 0), []
    for back in [*reversed(came), None]:
        out.append(state)
        state = back[state] if back else state
    return np.array(out[::-1] if len(gain) else [], bool)


def fit_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                label_col: str = "quality") -> np.ndarray | None:
    """The line model from documents labelled good (1) or bad (0): all lines
    of a document take its label. At most SAMPLE_DOCS documents per class are
    used, those whose ids hash lowest. None when a class has no lines."""
    labels = labels.select(F.col(id_col).alias("id"), F.col(label_col).alias("label")).filter("id IS NOT NULL")
    chosen = None
    for label in (0, 1):
        some = labels.filter(F.col("label") == label).orderBy(F.xxhash64("id"), "id").limit(SAMPLE_DOCS)
        chosen = some if chosen is None else chosen.union(some)

    def lines(batches):
        for batch in batches:
            found = [measure(t)[1][:SAMPLE_LINES].astype("<f4").tobytes() for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("label").cast(pa.int32()),
                                              pa.array(found, pa.binary())], ["id", "label", "lines"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")) \
        .join(F.broadcast(chosen), "id").select("id", "label", "text")  # at most 2 * SAMPLE_DOCS rows
    id_type = rows.schema["id"].dataType.simpleString()
    found = sorted(rows.mapInArrow(lines, f"id {id_type}, label int, lines binary").collect())
    found = [(r.label, np.frombuffer(r.lines, "<f4").reshape(-1, N_FEATURES).astype(float)) for r in found if r.lines]
    if len({label for label, _ in found}) < 2:
        return None
    return fit_lines([x for _, x in found], [label for label, _ in found])


def quality_rules(docs: DataFrame, model: np.ndarray | None, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``id``, its counts (see :func:`measure`),
    ``base_failed``, ``content_share`` and ``kept``.

    A document fails at once with fewer than 50 words or with more than half
    of its words in repeated windows; otherwise MIN_CONTENT of its words must
    lie in lines that the model labels content. A null text has no words.
    Without a model every line is content.
    """
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    def judge(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                rows, shares = [], []
                for text in part.column("text").to_pylist():
                    counts, features, sizes = measure(text)
                    good = content_lines(features, model) if model is not None else np.ones(len(sizes), bool)
                    rows.append([counts[n] for n in names])
                    shares.append(float(sizes[good].sum() / max(1, sizes.sum())))
                table, share = np.array(rows, np.int64), np.array(shares)
                failed = (table[:, 0] < 50) | (100 * table[:, 4] > 50 * table[:, 0])
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), *map(pa.array, table.T), pa.array(failed), pa.array(share),
                     pa.array(~failed & (share >= MIN_CONTENT))],
                    ["id", *names, "base_failed", "content_share", "kept"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        judge, f"id {id_type}, " + "".join(f"{n} long, " for n in names)
        + "base_failed boolean, content_share double, kept boolean")


def good_documents(docs: DataFrame, model: np.ndarray | None, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that :func:`quality_rules` keeps, unchanged."""
    def keep(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part, good = batch.slice(start, 1000), []
                for text in part.column(text_col):
                    counts, features, sizes = measure(text.as_py())
                    bad = counts["n_words"] < 50 or 2 * counts["n_repeat_words"] > counts["n_words"]
                    good.append(not bad and (model is None or bool(
                        sizes[content_lines(features, model)].sum() >= MIN_CONTENT * sizes.sum())))
                yield part.filter(pa.array(good, pa.bool_()))
    return docs.mapInArrow(keep, docs.schema)
