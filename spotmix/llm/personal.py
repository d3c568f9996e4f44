"""Personal data in texts: patterns plus a skip-chain conditional random field.

Patterns find addresses, IPs, card numbers and telephone numbers. The field
then labels every other number or address in the document by how it is written
and by the words before it. Neighbouring mentions and, however far apart,
mentions with the same digits or the same address share potentials, and loopy
message passing settles their labels together: "555 0134 77" is a telephone
number where "+49 555 0134 77" is one.
"""

from __future__ import annotations

import hashlib
import re
import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

KINDS = ("email", "ip", "card", "phone")
LABELS = ("other", *KINDS)
SAMPLE_DOCS = 5_000  # documents whose pattern matches the label weights are fitted on

_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# A match can only begin where a run of digits begins, which keeps these linear.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
_NOT_DIGITS = re.compile(r"[^0-9]+")
_AT_WORD = re.compile(r"(?<![^\s@])[^\s@]*+@[^\s@]*")
_NUMBERS = re.compile(r"[+(]?[0-9][0-9().+ -]*[0-9]")
# Where numbers follow each other, a card or a telephone number stands for itself.
_WHOLE = re.compile(r"(?<![0-9])(?:[0-9]{14,19}|[0-9]{4}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{4}|"
                    r"(?:(?:\+[0-9]{1,3}|1)[ .-])?(?:\([0-9]{3}\) ?|[2-9][0-9]{2}[ .-])[0-9]{3}[ .-][0-9]{4})(?![0-9])")
# Telephone numbers as written within a country: 3-3-4 digits, or groups after a 0.
_NATIONAL = re.compile(r"(?:\+?[0-9]{1,3}[ .-])?(?:\([2-9][0-9]{2}\) ?|[2-9][0-9]{2}[ .-])[0-9]{3}[ .-][0-9]{4}|"
                       r"(?=(?:[^0-9]*[0-9]){9,12}$)\(?0[1-9][0-9]{0,3}\)?(?:[ -][0-9]{2,8}){1,4}")
_DATE = re.compile(r"(?:1[5-9]|20)[0-9]{2}[-. ]+(?:[0-9]{1,2}[-. ]+[0-9]{1,2}\b|(?:1[5-9]|20)[0-9]{2}$)|"
                   r"[0-9]{1,2}[-. ]+[0-9]{1,2}[-. ]+(?:1[5-9]|20)[0-9]{2}\b")
_ADDRESS = re.compile(r"[^@]*\w@\w[^@]*\.[^\W\d_]{2,}[^\w@]*")
_CALL = re.compile(r"\b(?:tel|tele?fono?|tel[eé]fono|t[eé]l[eé]phone|telephone|phone|call|calling|dial|fax|mobile?|m[oó]vil|cell|"
                   r"handy|whatsapp|sms|hotline|rufnummer|anrufen|llam[ae]r?|appele[rz])\b", re.I)
_COUNTED = re.compile(r"\b(?:isbn|issn|doi|orders?|invoice|serial|part|version|tracking|ticket|case|patent|sku|account|article|"
                      r"token|password|key|id|ref|reference|model|bestellnummer|rechnung|artikel|pedido|factura|commande)\b", re.I)


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    values = [int(d) for d in digits[::-1]]
    return (sum(values[::2]) + sum(v * 2 - 9 * (v > 4) for v in values[1::2])) % 10 == 0


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of pattern matches, by start, then kind."""
    found, at, taken = [], text.find("@"), 0
    while at >= 0:
        domain, start = _DOMAIN.match(text, at + 1), at
        while start > taken and text[start - 1] in _LOCAL:
            start -= 1
        if domain and start < at:
            taken = domain.end()
            found.append((start, 0, taken))
        else:
            taken = at + 1  # nothing before this sign can belong to a later address
        at = text.find("@", taken)
    if _DIGIT.search(text):
        for match in _IP.finditer(text):
            if all(len(p := part.lstrip("0")) < 4 and int(p or 0) < 256 for part in match[0].split(".")):
                found.append((match.start(), 1, match.end()))
        for kind, pattern, low, high in ((2, _CARD, 14, 19), (3, _PHONE, 10, 15)):
            for match in pattern.finditer(text):
                digits = _NOT_DIGITS.sub("", match[0])
                if low <= len(digits) <= high and (kind == 3 or luhn(digits)):
                    found.append((match.start(), kind, match.end()))
    return sorted(found)


def mentions(text: str, spans: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """(start, kind or -1, end) of the pattern spans and of all other numbers
    of seven digits or more and words with an @ that overlap none of them."""
    others = [match.span() for match in _AT_WORD.finditer(text)] if "@" in text else []
    for run in _NUMBERS.finditer(text):
        if run.end() - run.start() < 7:
            continue
        at = run.start()
        for start, end in [*(m.span() for m in _WHOLE.finditer(text, *run.span())), (run.end(), run.end())]:
            for low, high in ((at, start), (start, end)):
                piece = text[low:high]
                if len(_NOT_DIGITS.sub("", piece)) >= 7:
                    low += len(piece) - len(piece.lstrip(" .-)"))
                    others.append((low, low + len(piece.strip(" .-)")) if piece[-1] != ")" else high))
            at = end
    covered, out, k, taken = sorted((s, e) for s, _, e in spans), [(s, kind, e) for s, kind, e in spans], 0, 0
    for start, end in sorted(others):
        while k < len(covered) and covered[k][1] <= start:
            k += 1
        if start >= taken and (k == len(covered) or covered[k][0] >= end):
            out.append((start, -1, end))
            taken = end
    return sorted(out)


def shape(text: str, start: int, end: int) -> np.ndarray:
    """What a mention looks like, without the sign that a pattern demands, and
    what the words before it say."""
    word, before = text[start:end], text[max(0, start - 30):start]
    n = len(digits := _NOT_DIGITS.sub("", word))
    at, local = "@" in word, word.lstrip("+")
    glued = not at and (before[-1:].isalnum() or text[end:end + 1].isalnum())
    return np.array([1, at, word.count(".") == 3, 10 <= n <= 13, 14 <= n <= 19, n < 10,
                     "(" in word or "-" in word or " " in word, word.isdigit(),
                     glued, at and _ADDRESS.fullmatch(word) is not None, 14 <= n <= 19 and luhn(digits),
                     not at and not glued and _NATIONAL.fullmatch(local) is not None,
                     not at and _DATE.match(word) is not None,
                     not at and 7 <= n <= 13 and _CALL.search(before) is not None,
                     not at and _COUNTED.search(before) is not None], float)


# Ways to write numbers and addresses, with the words before them, by label.
# They teach what no pattern can: numbers that lack a country code.
_LOCAL_NUMBERS = ("(202) 555-0134", "202 555 0134", "202-555-0134", "202.555.0134", "030 5550134", "0171 555 01 34",
                  "01 55 50 13 44")
_OTHER_NUMBERS = ("2025550134", "5550134", "20255501345", "2021-03-04 12", "04.03.2021", "1990-1995", "12 345 678",
                  "1234567.89", "978-3-16-148410-0", "0-306-40615-2", "1 2 3 4 5 6 7 8 9 10", "4111111111111112")
EXAMPLES = [
    *((before, number, "phone") for number in _LOCAL_NUMBERS for before in ("", "or ", "call ", "tel: ")),
    *((before, number, "phone") for number in ("2025550134", "555-0134", "555 0134", "03055501345") for before in ("call ", "phone: ")),
    *((before, number, "other") for number in _OTHER_NUMBERS for before in ("", "the ", "in ")),
    *((before, number, "other") for number in (*_LOCAL_NUMBERS, *_OTHER_NUMBERS) for before in ("order ", "ISBN ")),
    *(("call ", number, "other") for number in ("2021-03-04 12", "04.03.2021", "1990-1995")),
    *((before, "4111111111111111", "card") for before in ("", "card ", "the ")),
    *((before, "info@b\u00fccher.example", "email") for before in ("", "mail ", "the ")),
    *((before, word, "other") for word in ("@name", "root@localhost", "5@3") for before in ("", "mail ", "the "))]


def identity(word: str) -> str:
    """What repeated mentions share: an address in lower case, or the last nine
    digits, which a number keeps without its country code."""
    return word.lower().strip(".,;:<>()") if "@" in word else _NOT_DIGITS.sub("", word)[-9:]


def skip_edges(words: list[str]) -> list[tuple[int, int]]:
    """Each mention and the next one of the same identity: a chain per
    identity, so that many repetitions cost no more than as many edges."""
    last, edges = {}, []
    for i, word in enumerate(words):
        key = identity(word)
        if key in last:
            edges.append((last[key], i))
        last[key] = i
    return edges


def label_mentions(unary: np.ndarray, chain: float, skip: float, edges: list[tuple[int, int]],
                   rounds: int = 12) -> np.ndarray:
    """The most probable label of each mention after loopy message passing;
    ``chain`` and ``skip`` reward equal labels of neighbours and of repeats."""
    n = len(unary)
    a = np.array([*range(n - 1), *(i for i, _ in edges)], np.int64)
    b = np.array([*range(1, n), *(j for _, j in edges)], np.int64)
    reward = np.array([chain] * (n - 1) + [skip] * len(edges))[:, None]
    source, target, reward = np.concatenate([a, b]), np.concatenate([b, a]), np.concatenate([reward, reward])
    back = np.concatenate([np.arange(len(a)) + len(a), np.arange(len(a))])
    messages = np.zeros((len(source), unary.shape[1]))
    for _ in range(rounds):
        belief = unary.copy()
        np.add.at(belief, target, messages)
        out = belief[source] - messages[back]
        top = out.max(axis=1, keepdims=True)
        out = np.exp(out - top)
        # Sum over the sender's labels: equal ones count exp(reward) times.
        new = np.log(out.sum(axis=1, keepdims=True) + out * np.expm1(reward))
        messages = 0.5 * messages + 0.5 * (new - new.max(axis=1, keepdims=True))
    belief = unary.copy()
    np.add.at(belief, target, messages)
    return belief.argmax(axis=1)


def fit_personal(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> dict:
    """Label weights from EXAMPLES and, with equal weight, the pattern matches
    of at most SAMPLE_DOCS documents that hold a digit or an @ (those whose ids
    hash lowest): a softmax regression on :func:`shape`, and how much more often
    equal labels meet than different ones among repeats and among neighbours."""
    def examples(batches):
        for batch in batches:
            rows = []
            for text in batch.column("text").to_pylist():
                found = mentions(text, pattern_spans(text))
                words = [text[s:e] for s, _, e in found]
                labels = [kind + 1 for _, kind, _ in found]
                # No match does not make a number harmless if it repeats one or looks personal.
                known = {identity(w) for w, label in zip(words, labels) if label}
                shapes = [shape(text, s, e) for s, _, e in found]
                rows += [(*x, label) for x, w, label in zip(shapes, words, labels)
                         if label or identity(w) not in known and not x[PERSONAL].any()]
                # Pairs are counted in rows of their own, marked by a label of -1 or -2.
                for mark, pairs in ((-1, skip_edges(words)), (-2, [(i, i + 1) for i in range(len(words) - 1)])):
                    rows += [(float(labels[i] == labels[j]), *[0.0] * (N_SHAPE - 1), mark)
                             for i, j in pairs if mark == -2 or labels[i] and labels[j]]
            table = np.array(rows, float).reshape(-1, N_SHAPE + 1)
            kinds, counts = np.unique(table, axis=0, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array([k.tobytes() for k in kinds], pa.binary()),
                                              pa.array(counts, pa.int64())], ["example", "n"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    chosen = rows.filter(F.col("text").rlike("[0-9@]")).select("id") \
        .orderBy(F.xxhash64("id"), "id").limit(SAMPLE_DOCS)
    sample = rows.join(F.broadcast(chosen), "id", "left_semi")  # at most SAMPLE_DOCS ids
    # Shapes are yes-or-no answers, so there are few different examples.
    found = sample.select("text").mapInArrow(examples, "example binary, n long") \
        .groupBy("example").agg(F.sum("n").alias("n")).orderBy("example").collect()
    table = np.array([np.frombuffer(r.example) for r in found]).reshape(-1, N_SHAPE + 1)
    n, label = np.array([r.n for r in found], float), table[:, -1]

    def agreement(mark: int) -> float:
        pairs = label == mark
        same = (n[pairs] * table[pairs, 0]).sum()
        return float(np.clip(np.log((same + 50) / (n[pairs].sum() - same + 1)), 0, 6))

    x, y, weight = table[label >= 0, :-1], label[label >= 0].astype(int), n[label >= 0]
    given = np.array([shape(before + word, len(before), len(before + word)) for before, word, _ in EXAMPLES])
    x, y = np.concatenate([x, given]), np.concatenate([y, [LABELS.index(name) for *_, name in EXAMPLES]])
    weight = np.concatenate([weight / max(weight.sum(), 1), np.full(len(given), 1 / len(given))])
    w = np.zeros((N_SHAPE, len(LABELS)))
    for _ in range(3_000):
        p = np.exp(x @ w - (x @ w).max(axis=1, keepdims=True))
        p /= p.sum(axis=1, keepdims=True)
        p[np.arange(len(y)), y] -= 1
        w -= 2.0 * (x.T @ (p * weight[:, None]) / weight.sum() + 1e-3 * w)
    return {"shape": w, "skip": agreement(-1), "chain": min(0.3, agreement(-2))}


N_SHAPE = len(shape("0", 0, 1))
PERSONAL = [9, 10, 11, 13]  # the answers of shape() that speak for personal data


def personal_spans(text: str | None, model: dict) -> tuple[list, list]:
    """Pattern spans, and all spans: those plus what the field adds."""
    if not text:
        return [], []
    base = pattern_spans(text)
    found = mentions(text, base)
    if len(found) == len(base):
        return base, base
    words = [text[s:e] for s, _, e in found]
    unary = np.array([shape(text, s, e) for s, _, e in found]) @ model["shape"]
    for i, (_, kind, _) in enumerate(found):
        if kind >= 0:
            unary[i] = np.where(np.arange(len(LABELS)) == kind + 1, 50.0, 0.0)
    labels = label_mentions(unary, model["chain"], model["skip"], skip_edges(words))
    added = [(s, int(labels[i]) - 1, e) for i, (s, kind, e) in enumerate(found) if kind < 0 and labels[i] > 0]
    return base, sorted(base + added)


def _written(spans: list) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def find_personal_data(docs: DataFrame, model: dict, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``id``, pattern matches per kind,
    ``base_sha256`` of the pattern spans and ``spans``, all of them, written
    ``kind:start:end`` in code points. A null or empty text has none."""
    def find(batches):
        for batch in batches:
            counts, hashes, spans = [], [], []
            for text in batch.column("text").to_pylist():
                base, every = personal_spans(text, model)
                counts.append([sum(kind == k for _, kind, _ in base) for k in range(len(KINDS))])
                hashes.append(hashlib.sha256(_written(base).encode()).hexdigest())
                spans.append(_written(every))
            table = np.array(counts, np.int64).reshape(-1, len(KINDS))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), *map(pa.array, table.T), pa.array(hashes, pa.string()),
                 pa.array(spans, pa.string())],
                ["id", *(f"n_{k}" for k in KINDS), "base_sha256", "spans"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        find, f"id {id_type}, " + "".join(f"n_{k} long, " for k in KINDS) + "base_sha256 string, spans string")


def redacted(docs: DataFrame, model: dict, text_col: str = "text") -> DataFrame:
    """``docs`` with every span replaced by its kind in brackets, such as
    ``[EMAIL]``; overlapping spans are replaced as one, by the first."""
    def clean(text: str | None) -> str | None:
        out, at = [], 0
        for start, kind, end in personal_spans(text, model)[1]:
            if start >= at:
                out += [text[at:start], f"[{KINDS[kind].upper()}]"]
            at = max(at, end)
        return "".join(out) + text[at:] if out else text

    def replace(batches):
        for batch in batches:
            spot = batch.schema.get_field_index(text_col)
            texts = pa.array([clean(t) for t in batch.column(spot).to_pylist()], batch.schema.field(spot).type)
            yield batch.set_column(spot, batch.schema.field(spot), texts)

    return docs.mapInArrow(replace, docs.schema)
