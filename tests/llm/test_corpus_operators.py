"""The corpus operators on small made-up rows, against plain Python versions,
exact round trips or held-out accuracy."""

import itertools
import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

DOCS = "doc_id long, text string, source string, extra array<int>, id string, _mix string"


def docs(spark, texts, sources=None):
    """Rows with columns whose names clash with those used inside the operators."""
    rows = [(i, t, (sources or ["a"])[i % len(sources or ["a"])], [i], "x", "y") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS).repartition(3)


def words(rng, n):
    return " ".join("".join(rng.choices("abcdefgh", k=4)) for _ in range(n))


def components(n, links):
    label = list(range(n))
    for _ in range(n):
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    return label


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    out = [None, "", " \n\t", "One two", "one TWO", "a b c d e"]
    for _ in range(12):
        base = words(rng, rng.randint(20, 120)).split(" ")
        out.append(" ".join(base))
        for _ in range(rng.randint(0, 6)):
            copy = list(base)
            for _ in range(rng.randint(0, 4)):
                copy[rng.randrange(len(copy))] = "changed"
            out.append(" ".join(copy))
    return out + [words(rng, 30_000)]


def test_near_duplicates_match_brute_force(spark, texts):
    from spotmix.llm.near_documents import near_duplicates, without_near_duplicates

    sets = []
    for text in texts:
        w = (text or "").lower().split()
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    links = [(i, j) for i, j in itertools.combinations(range(len(texts)), 2)
             if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j])]
    want = components(len(texts), links)
    got = {r.id: r for r in near_duplicates(docs(spark, texts), percent=85).collect()}
    assert [got[i].component_id for i in range(len(texts))] == want
    assert [got[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]
    repeated = docs(spark, texts).unionByName(docs(spark, texts))
    kept = without_near_duplicates(repeated, percent=85)
    assert kept.columns == repeated.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(want))
    assert near_duplicates(docs(spark, texts).limit(0)).count() == 0


@pytest.mark.parametrize("percent", [80, 85])
def test_near_duplicates_in_a_crowded_bucket_are_all_found(percent):
    import pyarrow as pa

    from spotmix.llm.near_documents import _neighbours, fewest_matches

    # Unrelated signatures, and two near copies of one that sort far apart.
    sigs = np.random.default_rng(4).integers(0, 256, (3_000, 150), dtype=np.uint8)
    sigs[0], sigs[1], sigs[2] = sigs[7], sigs[7], sigs[8]
    sigs[[0, 1, 7], 0] = 0, 255, 128
    order = np.lexsort(sigs.T[::-1])
    rows = pa.table({"bucket": np.full(3_000, 5), "class": order, "signature": [sigs[i].tobytes() for i in order]})
    links = [row for batch in _neighbours(fewest_matches(percent, 1e-6))(rows.to_batches(700))
             for row in zip(*(column.to_pylist() for column in batch.columns))]
    group = components(10, links)
    assert {max(link) for link in links} <= {0, 1, 2, 7, 8}
    assert group[0] == group[1] == group[7] != group[2] == group[8]


def test_near_duplicates_in_buckets_of_many_blocks(spark, monkeypatch):
    from spotmix.llm import near_documents

    monkeypatch.setattr(near_documents, "BUCKET", 4)
    monkeypatch.setattr(near_documents, "DIRECT", 3)
    rng = random.Random(6)
    base = words(rng, 100).split(" ")
    # Each text differs from the next in its last words only; all share most bands.
    made = [" ".join(base[:100 - 3 * i] + words(rng, 3 * i + 1).split(" ")) for i in range(25)]
    sets = [{tuple(t.split()[i:i + 5]) for i in range(len(t.split()) - 4)} for t in made]
    links = [(i, j) for i, j in itertools.combinations(range(len(made)), 2)
             if 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j])]
    found = near_documents.near_duplicates(docs(spark, made), 85).collect()
    assert {r.id: r.component_id for r in found} == dict(enumerate(components(len(made), links)))


def test_near_vectors_match_brute_force(spark):
    from spotmix.llm.near_vectors import near_vectors

    rng = np.random.default_rng(2)
    centres = rng.normal(size=(20, 16))
    rows = [(i, [float(x) for x in centres[i % 20] + rng.normal(scale=0.25, size=16)], i % 3) for i in range(300)]
    rows += [(300, None, 0), (301, [0.0] * 16, 0), (302, [float("nan")] * 16, 0), (303, [None] * 16, 0),
             (304, rows[0][1], 0), (305, rows[0][1], None), (306, [1.0], 0)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    x = np.array([r[1] for r in rows[:300]] + [rows[0][1]])
    x /= np.linalg.norm(x, axis=1)[:, None]
    ids, labels = [*range(300), 304], np.array([r[2] for r in rows[:300]] + [0])
    near = (x @ x.T >= 0.93) & (labels[:, None] == labels) & ~np.eye(301, dtype=bool)
    want = components(301, list(zip(*np.nonzero(near))))
    got = {r.id: r for r in near_vectors(df, cosine=0.93).collect()}
    assert [got[i].n_links for i in ids] == near.sum(1).tolist()
    assert [got[i].component_id for i in ids] == [ids[c] for c in want]
    assert all(got[i].n_links == 0 and got[i].component_id == i for i in (300, 301, 302, 303, 305, 306))


def test_forest_of_many_splits_matches_brute_force(spark, monkeypatch):
    from spotmix.llm import near_vectors as module

    monkeypatch.setattr(module, "LEAF_ROWS", 40)
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(1500, 24))
    x = np.concatenate([centres, centres[:1000] + rng.normal(scale=0.3, size=(1000, 24)), centres[:1].repeat(200, 0)])
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    near = (unit @ unit.T >= 0.93) & ~np.eye(len(x), dtype=bool)
    forest = module.grow_forest(unit, len(x), 0.93, np.random.default_rng(7))
    assert min(leaves for _, leaves in forest) > 16 and len(forest) > 4  # split several times over
    df = spark.createDataFrame([(i, v.tolist(), 1, "x") for i, v in enumerate(x)],
                               "vec_id long, embedding array<double>, label int, leaf string")
    got = {r.id: r for r in module.near_vectors(df, cosine=0.93).collect()}
    assert [got[i].n_links for i in range(len(x))] == near.sum(1).tolist()
    least = np.arange(len(x))
    while (after := np.minimum(least, np.where(near, least, len(x)).min(1))).tolist() != least.tolist():
        least = after
    assert [got[i].component_id for i in range(len(x))] == least.tolist()
    assert module.near_vectors(df.limit(0)).count() == 0


def test_language_model_counts_and_gain(spark):
    from spotmix.llm.language_model import score_texts

    rng = random.Random(3)  # two made-up languages, so that a context tells something
    texts = [" ".join(rng.choice(["ab", "ba", "cd"] if i % 2 else ["xy", "yx", "zz"]) + rng.choice("ghij")
                      for _ in range(60)) for i in range(200)] + [None, "", "never seen before"]
    got = {r.id: r for r in score_texts(docs(spark, texts), F.col("doc_id") % 5 != 0).collect()}
    tokens = [(t or "").split() + ["</end>"] for t in texts]
    counts = Counter(w for i, t in enumerate(tokens) if i % 5 for w in t)
    total, distinct = sum(counts.values()), len(counts)
    for i, t in enumerate(tokens):
        want = sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in t)
        assert got[i].base_score == pytest.approx(want) and got[i].train_tokens == total
        assert (got[i].n_tokens, got[i].n_known) == (len(t), sum(counts[w] > 0 for w in t))
    held = [i for i in range(200) if i % 5 == 0]
    assert sum(got[i].score for i in held) > sum(got[i].base_score for i in held) + 10 * len(held)


def test_language_model_probabilities_sum_to_one():
    from spotmix.llm.language_model import START, Trainer, prediction_tables, started

    rng = np.random.default_rng(1)
    unigram = rng.random(90)
    trainer = Trainer(started(unigram / unigram.sum()), unigram / unigram.sum(), rate=0.1)
    for _ in range(50):
        trainer.learn(*rng.integers(0, 90, (3, 400)))
    far, near, total = prediction_tables(trainer.p)
    every = np.exp(far[:, None] + near[None] - total[..., None])
    assert np.allclose(every.sum(-1), 1, atol=1e-4) and not every[..., START].any()


def test_language_model_knows_words_of_one_ending(spark):
    from spotmix.llm.language_model import score_texts

    # Made-up words with equal last letters; each is always followed by its own partner.
    rng = random.Random(4)
    pairs = [("raxing", "molted"), ("hobing", "tinted"), ("lusing", "parted")]
    texts = [" ".join(w for _ in range(60) for w in rng.choice(pairs)) for _ in range(300)]
    texts += ["raxing molted hobing tinted lusing parted", "raxing tinted hobing parted lusing molted"]
    got = {r.id: r for r in score_texts(docs(spark, texts), F.col("doc_id") < 300).collect()}
    assert got[300].base_score == pytest.approx(got[301].base_score)
    assert got[300].score > got[301].score + 1


def test_token_files_and_packing_round_trip(spark, texts, tmp_path):
    from tokenizers import Tokenizer

    from spotmix.llm.packing import pack_documents, packed_sequences
    from spotmix.llm.token_files import read_token_files, token_summary, write_token_files
    from spotmix.llm.tokens import tokenizer_text

    odd = [*texts, "  two  spaces ", "tab\there\r\n\n x", "don't stop, it's 12ab é́ ", "ΑΣ İx 日本 語"]
    table = docs(spark, odd)

    def plain(name, end):
        tokenizer = Tokenizer.from_str(tokenizer_text(None, name))
        return [tokenizer.encode(t or "", add_special_tokens=False).ids + [end] for t in odd]

    want = plain("word_bpe_49k.json", 1)
    write_token_files(table, str(tmp_path / "tokens"))
    back = read_token_files(spark, str(tmp_path / "tokens"))
    assert {r.doc_id: r.ids for r in back.collect()} == dict(enumerate(want))
    starts = np.cumsum([0, *map(len, want)])
    for r in token_summary(back).collect():
        ids = np.array(want[r.doc_id], "<u4").tobytes()
        assert (r.start, r.n_tokens, r.ids_crc32) == (starts[r.doc_id], len(ids) // 4, zlib.crc32(ids))
    one = back.filter("doc_id = 3")
    physical = one._jdf.queryExecution().executedPlan().toString()
    assert one.count() == 1 and "EqualTo(doc_id,3)" in physical and "Aggregate" not in physical

    want = plain("byte_bpe_50k.json", 0)
    pieces = pack_documents(table, size=64, with_ids=True).checkpoint()
    whole, used = defaultdict(list), 0
    for r in sorted(pieces.collect(), key=lambda r: r.start):
        assert r.start == len(whole[r.doc_id]) and len(r.ids) == r.length
        whole[r.doc_id] += r.ids
    assert whole == dict(enumerate(want))
    for r in packed_sequences(pieces).collect():
        assert len(r.ids) <= 64
        used += 1
    assert used * 64 < 1.1 * sum(map(len, want)) + 64


def test_personal_data_patterns_repeats_and_redaction(spark):
    from spotmix.llm.personal import find_personal_data, fit_personal, redacted

    # Numbers and addresses made up for the test.
    table = docs(spark, ["Call +1 (202) 555-0134 or 202 555 0134, card 4111 1111 1111 1111.", None, "",
                         "mail a.b@mail.example.com from 10.0.0.1, not 999.1.1.1 or 1234567890", "nothing here"])
    model = fit_personal(table)
    got = {r.id: r for r in find_personal_data(table, model).collect()}
    assert (got[0].n_phone, got[0].n_card) == (1, 1) and got[0].spans == "phone:5:22,phone:26:38,card:45:64"
    assert got[3].spans == "email:5:25,ip:31:39" and got[1].spans == got[2].spans == got[4].spans == ""
    clean = {r.doc_id: r.text for r in redacted(table, model).collect()}
    assert clean[0] == "Call [PHONE] or [PHONE], card [CARD]." and clean[1] is None


def test_personal_data_without_any_pattern_match(spark):
    from spotmix.llm.personal import find_personal_data, fit_personal, redacted

    # Numbers and addresses made up for the test.
    texts = ["Our office: (202) 555-0134 and later 202 555 0134.", "Call 2025550134 or 030 5550199 today",
             "Order 202-555-0134 of 2021-03-04, ISBN 978-3-16-148410-0, 12 345 678 people, 2025550134 grains",
             "Tel. +1 (269) 555-3296 4111111111111111 x", 'token = "11a5550134772b" from 1990-1995, ask @name',
             "write to info@b\u00fccher.example", "+49 555 0134 77 is 555 0134 77 here, not 555 0177 34"]
    table = docs(spark, texts)
    for learned in (table, table.limit(0)):
        model = fit_personal(learned)
        clean = {r.doc_id: r.text for r in redacted(table, model).collect()}
        assert clean[0] == "Our office: [PHONE] and later [PHONE]."
        assert clean[1] == "Call [PHONE] or [PHONE] today"
        assert clean[2] == texts[2] and clean[4] == texts[4]
        assert clean[3] == "Tel. [PHONE] [CARD] x" and clean[5] == "write to [EMAIL]"
        assert clean[6] == "[PHONE] is [PHONE] here, not 555 0177 34"
    got = {r.id: r for r in find_personal_data(table, model).collect()}
    assert got[0].spans == "phone:12:26,phone:37:49" and got[0].n_phone == 0


def test_licenses(spark):
    from spotmix.llm.licenses import find_licenses

    table = docs(spark, ["Text.\nReleased under the MIT License.", "Licensed under the Apache License, Version 2.0.\nx",
                         "GNU General Public License, version 3", "Licensed under CC BY-NC 4.0.", None, "",
                         "You need a driving license to rent a car.", "Ich gehe mit dir."])
    got = {r.id: r for r in find_licenses(table).collect()}
    assert [got[i].licenses for i in range(8)] == [["MIT"], ["Apache-2.0"], ["GPL"], ["CC-BY-NC"], [], [], [], []]
    assert got[6].n_unknown == 1 and got[7].n_unknown == 0


def test_licenses_inside_long_lines(spark):
    from spotmix.llm.licenses import find_licenses

    prose = ("The house stood at the end of the road, and in the evening the light of the harbour fell on the wall "
             "while people from the village walked with their dogs to the water and talked about the weather. ") * 4
    table = docs(spark, [f"{prose}This text is licensed under CC BY 4.0. {prose}",
                         f"{prose}The pictures are licensed under CC BY-SA 4.0. {prose}The code is under the MIT License.",
                         prose.replace(".", ",") + "and all of it is licensed under CC BY 4.0 " + prose, prose])
    got = {r.id: r for r in find_licenses(table).collect()}
    assert [got[i].licenses for i in range(4)] == [["CC-BY"], ["CC-BY-SA", "MIT"], ["CC-BY"], []]
    assert [got[i].n_statements for i in range(4)] == [1, 1, 1, 0] and not any(r.n_unknown for r in got.values())


def test_licenses_without_the_word_license(spark):
    from spotmix.llm.licenses import find_licenses

    stated = {"CC BY-SA 4.0": "CC-BY-SA", "Distributed under the GPL, version 3.": "GPL", "GPL-3.0-or-later": "GPL",
              "Dedicated to the public under CC0 1.0": "public domain", "Lizenziert unter CC BY-SA 4.0": "CC-BY-SA",
              "Publicado bajo licencia CC BY 4.0": "CC-BY", "LGPL-2.1-only": "LGPL", "SPDX-License-Identifier: MIT": "MIT",
              "Apache-2.0": "Apache-2.0"}
    others = ["Sie kommt mit dem Hund.", "The Apache people lived here.", "Lizenziert unter eigenen Regeln.", "Er wohnt mit Freunden", "MIT"]
    got = {r.id: r for r in find_licenses(docs(spark, [*stated, *others])).collect()}
    assert [got[i].licenses for i in range(len(got))] == [*([f] for f in stated.values()), *[[]] * len(others)]
    assert [got[len(stated) + i].n_unknown for i in range(len(others))] == [0, 0, 1, 0, 0]


def test_mix_meets_targets(spark):
    from spotmix.llm.mixing import mix_sources, mixed_documents

    rng = random.Random(4)
    texts = [words(rng, rng.randint(1, 40)) for _ in range(900)] + [None, ""]
    table = docs(spark, texts, ["a", "a", "a", "b", "c", None])
    rows = mix_sources(table).select("doc_id", "source", F.col("_mix.*")).collect()
    size, taken, target = Counter(), Counter(), {}
    for r in rows:
        assert r.size == len((texts[r.doc_id] or "").split()) and 0 <= r.copies <= 2
        size[r.source] += r.size
        taken[r.source] += r.size * r.copies
        target[r.source] = r.target
    assert sum(target.values()) == pytest.approx(1.5 * sum(size.values()))
    assert all(target[s] <= 2 * size[s] + 1e-6 and abs(taken[s] - target[s]) <= 20 for s in size)
    again = mixed_documents(table).groupBy("doc_id").count().collect()
    assert {r.doc_id: r["count"] for r in again} == {r.doc_id: r.copies for r in rows if r.copies}
    assert mix_sources(table.limit(0)).count() == 0


def test_quality_counts_and_held_out_lines(spark):
    from spotmix.llm.quality import fit_quality, good_documents, quality_rules

    rng = random.Random(5)
    good = ["\n".join(words(rng, 30).capitalize() + "." for _ in range(4)) for _ in range(60)]
    bad = ["\n".join(" | ".join(words(rng, 20).split()).upper() for _ in range(4)) for _ in range(60)]
    table = docs(spark, [t for pair in zip(good, bad) for t in pair] + [None, "", "same same same\nsame same same\n#1"])
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(60)], "doc_id long, quality int")
    model = fit_quality(table, labels)
    got = {r.id: r for r in quality_rules(table, model).collect()}
    assert all(got[i].kept == (i % 2 == 0) for i in range(120))
    assert (got[120].n_words, got[121].kept) == (0, False)
    last = got[122]
    assert (last.n_words, last.word_chars, last.n_symbols, last.n_dup_lines, last.n_repeat_words) == (7, 26, 1, 1, 6)
    assert {r.doc_id for r in good_documents(table, model).collect()} == {i for i in got if got[i].kept}
    assert fit_quality(table, labels.limit(0)) is None


def test_page_text(spark):
    from spotmix.llm.page_text import extract_text

    page = ("<html><head><title>T</title><script>var a='</p>'</script></head><body><nav><ul><li><a href='/'>Home</a>"
            "</ul></nav><div class='ad'>Buy now.</div><article><h1>A &amp; b</h1><p>One\n  <b>two</b>.<p>Three.</article>"
            "<div class='comments'><p>Great post.</p></div><footer>All rights reserved</footer>")
    df = spark.createDataFrame([(1, page), (2, None), (3, "")], "page_id long, html string")
    got = {r.page_id: r for r in extract_text(df).collect()}
    assert got[1].text == "A & b\nOne two.\nThree." and got[1].n_chars == len(got[1].text)
    assert got[2].text == got[3].text == ""


def test_page_text_in_many_layouts(spark):
    """Made-up pages: the same article, with and without telling markup."""
    from spotmix.llm.page_text import extract_text

    article = ["The council met on Tuesday evening to discuss the new bridge over the river.",
               "Several residents spoke against the plan, saying that traffic would double within a year.",
               "A decision is expected in the spring, once the engineers have finished their report."]
    p = "".join(f"<p>{x}</p>" for x in article)
    menu = "<header><a href=/>Logo</a></header><nav><ul><li><a href=/>Home</a></ul></nav>"
    layouts = [
        f"<article class='post-4711'>{p}</article>", f"<body>{p}</body>", f"<div>{p}</div>", f"<div class='col-md-8'>{p}</div>",
        f"<div class='mw-parser-output'>{p}</div>", p, f"<table><tr><td>{p}</td></tr></table>", f"<center>{p}</center>",
        "<div>" * 12 + p + "</div>" * 12, f"{menu}<main>{p}</main><form class=newsletter>Subscribe to our newsletter</form>",
        f"<div class='row'><div class='col-md-8'>{p}</div><div class='col-md-4 sidebar'><h3>Popular</h3><ul><li><a href=x>One"
        "</a><li><a href=y>Other</a></ul></div></div>",
        f"{menu}<div id=x91>{p}</div><div class=comments><p>Great post, thanks.</p></div><footer>All rights reserved</footer>"]
    df = spark.createDataFrame([(i, x, "t", 3) for i, x in enumerate(layouts)], "page_id long, html string, text string, n_chars int")
    got = {r.page_id: r.text.split("\n") for r in extract_text(df).collect()}
    assert [i for i in got if not set(article) <= set(got[i])] == []
    assert sum(len(text) - len(article) for text in got.values()) <= 1  # at most one stray menu item in all
    assert extract_text(df.limit(0)).count() == 0


def test_nested_markup_is_read_in_linear_time():
    import time

    from spotmix.llm.page_text import blocks

    start = time.time()
    found = blocks("<div class=x>a" * 80_000) + blocks("<p><div>" + "<b>" * 100_000 + "<hr>x" * 80_000)
    assert len(found) == 160_000 and time.time() - start < 30


def test_licenses_named_together_and_never_taught(spark):
    from spotmix.llm.licenses import find_licenses

    both = {"Licensed under MIT or Apache-2.0, at your option.": ["Apache-2.0", "MIT"],
            "See the MIT License and the GNU General Public License version 2": ["GPL", "MIT"],
            "Code: Apache-2.0; text: CC BY-SA 4.0": ["Apache-2.0", "CC-BY-SA"]}
    # The quokka licence is made up for the test; the others are in no training text.
    unheard = ["Licensed under the Quokka Public License 2.0", "Common Development and Distribution License 1.0",
               "Released under the Quokka License.", "Python Software Foundation License Version 2", "SIL Open Font License 1.1"]
    rows = sorted(find_licenses(docs(spark, [*both, "Eclipse Public License 2.0", *unheard])).collect())
    assert [r.licenses for r in rows] == [*both.values(), *[[]] * (1 + len(unheard))]
    assert [r.n_unknown for r in rows] == [0] * len(both) + [1] * (1 + len(unheard))


def test_full_license_text_is_known_by_each_paragraph(spark):
    from spotmix.llm.licenses import find_licenses

    text = """MIT License

Copyright (c) 2024 Jane Doe

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software."""
    row = find_licenses(docs(spark, [text])).first()
    assert (row.licenses, row.n_statements, row.n_unknown) == (["MIT"], 3, 0)
