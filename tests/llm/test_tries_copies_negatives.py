"""Prefix tries, exact duplicates and hard negatives on small made-up rows,
against plain Python versions."""

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F


def trie(turns, listed=()):
    """The trie's nodes from a plain dictionary of prefixes."""
    talks = {c: [] for c in listed}
    for conv, turn, role, text in turns:
        talks.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    talks = {c: tuple(t[2:] for t in sorted(v)) for c, v in talks.items()}
    members, children, leaves, saved = defaultdict(list), defaultdict(list), {}, {}
    for conv, talk in talks.items():
        for depth in range(len(talk) + 1):
            members[talk[:depth]].append(conv)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    for node in sorted(members, key=len, reverse=True):
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = sum(saved[c] for c in children[node]) + (len(members[node]) - 1) * words
    ends = {n: ",".join(str(c) for c in sorted(m) if talks[c] == n) for n, m in members.items()}
    return sorted((min(m), len(n), str(min(members[n[:-1]]) if n else None), len(m), len(children[n]), leaves[n],
                   saved[n], hashlib.sha256(ends[n].encode()).hexdigest()) for n, m in members.items())


SCHEMA = "conv_id long, turn long, role string, text string, conv string, pos array<int>"


def talks(spark, rows):
    """Turns with further columns named like those inside the operator."""
    return spark.createDataFrame([(*r, "x", [1]) for r in rows], SCHEMA).repartition(3)


@pytest.mark.parametrize("longest", [1, 4, 9])
def test_trie_matches_plain_version(spark, longest):
    from spotmix.llm.prefix_trie import prefix_trie

    rng = random.Random(longest)
    rows = [(c, t, rng.choice(["user", None]), rng.choice(["yes", "no \t no", ""]))
            for c in range(60) for t in range(rng.randint(0, longest))]
    rows += [(70, None, "user", "yes"), (70, 0, None, None), (71, 2, "a", "b"), (71, 2, "a", "b"), (-3, 1, "user", "yes")]
    rng.shuffle(rows)
    got = prefix_trie(talks(spark, rows), spark.createDataFrame([(99,), (70,)], "id int")).collect()
    assert sorted((*r[:2], str(r[2]), *r[3:]) for r in got) == trie(rows, [99, 70])


def test_trie_of_a_long_and_of_no_conversation(spark):
    from spotmix.llm.prefix_trie import prefix_trie

    rows = [(c, t, "user", f"turn {min(t, 699)}") for c in (1, 2) for t in range(700 + c)] + [(None, 1, "user", "lost")]
    got = prefix_trie(talks(spark, rows)).collect()
    assert sorted((*r[:2], str(r[2]), *r[3:]) for r in got) == trie(rows[:-1])
    assert prefix_trie(talks(spark, rows).limit(0)).count() == 0


DOCS = "doc_id long, text string, id string, hash array<int>, line string, possible int"


def test_exact_duplicates_match_plain_version(spark):
    from spotmix.llm.exact_duplicates import exact_duplicates, without_exact_duplicates

    rng = random.Random(3)
    texts = [None, "", "", " ", "Äbc", "äbc", "ABC", "abc", "aBc ", "word " * 50_000, "WORD " * 50_000]
    texts += [f"text {rng.randint(0, 400)}" for _ in range(600)] + ["the same"] * 700
    docs = spark.createDataFrame([(i, t, "x", [1], "y", 2) for i, t in enumerate(texts)], DOCS).repartition(5)
    alike = defaultdict(list)
    for i, t in enumerate(texts):
        alike["".join(c.lower() if c < "\x7f" else c for c in t or "")].append(i)
    want = sorted((i, max(g), len(g), i == max(g), hashlib.sha256(t.encode()).hexdigest())
                  for t, g in alike.items() for i in g)
    assert sorted(map(tuple, exact_duplicates(docs).collect())) == want
    stay = without_exact_duplicates(docs)
    assert stay.columns == docs.columns
    assert sorted(r.doc_id for r in stay.collect()) == sorted(max(g) for g in alike.values())


def test_exact_duplicates_of_repeated_null_and_no_rows(spark):
    from spotmix.llm.exact_duplicates import exact_duplicates, without_exact_duplicates

    rows = [(None, "a"), (None, "A"), (5, "b"), (5, "b"), (7, "c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = exact_duplicates(docs).collect()
    assert sorted((r.keep_id or 0, r.group_size, r.kept) for r in got) == [
        (0, 2, False), (0, 2, True), (5, 2, False), (5, 2, True), (7, 1, True)]
    assert sorted((r.doc_id or 0, r.text.lower()) for r in without_exact_duplicates(docs).collect()) == [
        (0, "a"), (5, "b"), (7, "c")]
    assert exact_duplicates(docs.limit(0)).count() == without_exact_duplicates(docs.limit(0)).count() == 0


def test_full_filter_changes_no_result(spark, monkeypatch):
    from spotmix.llm import exact_duplicates as module

    monkeypatch.setattr(module, "BITS_PER_ROW", 0)
    monkeypatch.setattr(module, "BLOCK_BITS", 8)  # nearly every bit is set twice, so every row is looked at
    docs = spark.createDataFrame([(i, str(i % 90)) for i in range(100)], "doc_id long, text string")
    assert sorted(r.id for r in module.exact_duplicates(docs).collect() if not r.kept) == list(range(10))


@pytest.mark.parametrize("size", [1, 200, 10 ** 5, 10 ** 9])
def test_packed_products_are_exact(size):
    from spotmix.llm.hard_negatives import packed_scores

    rng = np.random.default_rng(size)
    a, b = rng.integers(-size, size + 1, (9, 6)), rng.integers(-size, size + 1, (17, 6))
    assert (packed_scores(a, b) == a.astype(object) @ b.T.astype(object)).all()
    assert (packed_scores(a, 0 * b) == 0).all() and packed_scores(a, b[:0]).shape == (9, 0)


VECTORS = "vec_id long, embedding array<double>, label string, id string, number int, anchor string"


def test_hard_negatives_match_brute_force(spark, monkeypatch):
    from spotmix.llm import hard_negatives as module

    monkeypatch.setattr(module, "STRIP_ROWS", 7)
    rng = np.random.default_rng(4)
    x = np.round(rng.normal(size=(400, 5)), 1)
    x[50:120] = x[50]  # ties
    rows = [(i, v.tolist(), "abc"[i % 3]) for i, v in enumerate(x)]
    odd = [(400, None, "a"), (410, [1.0, None, 1.0, 1.0, 1.0], "a"), (420, [float("nan")] * 5, "a"), (430, [1.0] * 5, None),
           (440, [9.0], "a"), (450, [], "b"), (460, [float("inf")] * 5, "b")]
    df = spark.createDataFrame([(*r, "x", 1, "y") for r in rows + odd], VECTORS).repartition(4)
    got = module.hard_negatives(df, F.col("vec_id") % 10 == 0, positives=3, negatives=4)
    v, label, want = np.floor(256 * x).astype(int), np.arange(400) % 3, []
    for a in range(0, 400, 10):
        score = v @ v[a]
        order = np.lexsort((np.arange(400), -score))
        for p in [j for j in order if label[j] == label[a] and j != a][:3]:
            hard = [j for j in order if label[j] != label[a] and 30 * score[p] <= 100 * score[j] <= 90 * score[p]][:4]
            want += [(a, p, k + 1, j, score[p], score[j]) for k, j in enumerate(hard)]
    assert sorted(map(tuple, got.collect())) == sorted(want)
    assert module.hard_negatives(df.limit(0), F.col("vec_id") % 10 == 0).count() == 0
