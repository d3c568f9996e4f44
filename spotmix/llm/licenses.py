"""Licence statements in documents, found with DataFrame functions alone.

A logistic regression on one- to three-word runs, fitted here on the wording
of common licences, names the family of a passage or calls it unknown. The
passage must then share its wording with that family's texts. Passages are the
surroundings of words that speak for a family, wherever they stand in a paragraph,
so the prose around a statement does not count against it. Whole sentences with a
licence word, and the clauses of each passage, are judged on their own too: a full
licence text is known by its sentences, and "MIT or Apache-2.0" names both.
"""

from __future__ import annotations

import json
import random
import re
from collections import Counter
from functools import lru_cache
from itertools import groupby

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spotmix.llm.corpus import staged

# Usual wording of each family's notices: {v} is a version, {n} a licence's name.
TEMPLATES = {
    "MIT": ["released under the mit license", "licensed under the mit license", "mit license", "spdx license identifier mit",
            "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
            "documentation files the software to deal in the software without restriction including without limitation the "
            "rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit "
            "persons to whom the software is furnished to do so subject to the following conditions",
            "the above copyright notice and this permission notice shall be included in all copies or substantial portions of "
            "the software",
            "the software is provided as is without warranty of any kind express or implied including but not limited to the "
            "warranties of merchantability fitness for a particular purpose and noninfringement in no event shall the authors or "
            "copyright holders be liable for any claim damages or other liability whether in an action of contract tort or "
            "otherwise arising from out of or in connection with the software or the use or other dealings in the software"],
    "Apache-2.0": ["licensed under the apache license version 2.0", "apache license version 2.0", "apache 2.0 license",
                   "spdx license identifier apache-2.0", "you may not use this file except in compliance with the license",
                   "unless required by applicable law or agreed to in writing software distributed under the license is "
                   "distributed on an as is basis without warranties or conditions of any kind"],
    "GPL": ["licensed under the gnu general public license version 3", "gnu general public license version 2",
            "gnu general public license version 3", "gnu general public license",
            "this work is licensed under the gnu general public license", "released under the gpl license",
            "spdx license identifier gpl-3.0", "you can redistribute it and or modify it under the terms of the gnu general "
            "public license as published by the free software foundation either version 3 of the license",
            "this program is distributed in the hope that it will be useful but without any warranty without even the implied "
            "warranty of merchantability or fitness for a particular purpose see the gnu general public license for more details",
            "you should have received a copy of the gnu general public license along with this program"],
    "LGPL": ["gnu lesser general public license version 3", "licensed under the gnu lesser general public license",
             "gnu library general public license", "spdx license identifier lgpl-2.1", "released under the lgpl license",
             "you can redistribute it and or modify it under the terms of the gnu lesser general public license as published by "
             "the free software foundation either version 2.1 of the license"],
    "AGPL": ["gnu affero general public license version 3", "licensed under the gnu affero general public license",
             "spdx license identifier agpl-3.0", "released under the agpl license",
             "you can redistribute it and or modify it under the terms of the gnu affero general public license as published by "
             "the free software foundation either version 3 of the license"],
    "BSD": ["licensed under the bsd license", "bsd 3-clause license", "bsd 2-clause license", "spdx license identifier bsd-3-clause",
            "redistribution and use in source and binary forms with or without modification are permitted provided that the "
            "following conditions are met", "redistributions of source code must retain the above copyright notice",
            "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following "
            "disclaimer in the documentation and or other materials provided with the distribution",
            "neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
            "products derived from this software without specific prior written permission",
            "this software is provided by the copyright holders and contributors as is and any express or implied warranties are "
            "disclaimed in no event shall the copyright holder or contributors be liable for any direct indirect incidental "
            "special exemplary or consequential damages"],
    "MPL": ["mozilla public license version 2.0", "subject to the terms of the mozilla public license",
            "spdx license identifier mpl-2.0", "licensed under the mozilla public license"],
    "CC-BY": ["licensed under cc by 4.0", "licensed under a creative commons attribution 4.0 international license",
              "creative commons attribution license", "licensed under cc by 3.0"],
    "CC-BY-SA": ["licensed under cc by-sa 4.0", "licensed under a creative commons attribution-sharealike 4.0 international license",
                 "creative commons attribution sharealike license", "licensed under cc by-sa 3.0"],
    "CC-BY-NC": ["licensed under cc by-nc 4.0", "licensed under a creative commons attribution-noncommercial 4.0 international license",
                 "creative commons attribution noncommercial license", "licensed under cc by-nc-sa 4.0", "licensed under cc by-nc-nd 4.0"],
    "public domain": ["released into the public domain", "dedicated to the public domain under the cc0 license",
                      "this is free and unencumbered software released into the public domain", "spdx license identifier cc0-1.0"],
}
# Short names, which stand alone or after words such as those in FRAMES.
NAMES = {
    "MIT": ["mit license", "mit licence", "mit lizenz", "licencia mit", "expat license", "license mit",
            "licensed under mit", "dual licensed mit", "released under mit", "available under mit"],
    "Apache-2.0": ["apache 2.0", "apache license 2.0", "apache lizenz 2.0", "licencia apache 2.0", "apache license"],
    "GPL": ["gpl", "gpl version 3", "gpl 3.0 or later", "gpl 2.0 only", "gplv3", "gplv2", "gnu gpl", "licencia gpl", "gpl lizenz"],
    "LGPL": ["lgpl", "lgpl version 3", "lgpl 2.1 or later", "lgpl 3.0 only", "lgplv3", "gnu lgpl"],
    "AGPL": ["agpl", "agpl version 3", "agpl 3.0 or later", "agpl 3.0 only", "agplv3", "gnu agpl"],
    "BSD": ["bsd 3 clause", "bsd 2 clause", "bsd license", "bsd lizenz", "licencia bsd"],
    "MPL": ["mpl 2.0", "mpl", "mozilla public license", "mozilla public license 2.0"],
    "CC-BY": ["cc by 4.0", "cc by", "cc by 3.0", "creative commons namensnennung 4.0", "creative commons atribución 4.0"],
    "CC-BY-SA": ["cc by sa 4.0", "cc by sa", "cc by sa 3.0", "creative commons attribution share alike",
                 "creative commons namensnennung weitergabe unter gleichen bedingungen", "creative commons atribución compartirigual"],
    "CC-BY-NC": ["cc by nc 4.0", "cc by nc", "cc by nc sa 4.0", "cc by nc nd 4.0", "creative commons attribution non commercial",
                 "creative commons namensnennung nicht kommerziell", "creative commons atribución nocomercial"],
    "public domain": ["cc0", "cc0 1.0", "cc0 1.0 universal", "creative commons zero"],
}
FRAMES = ["", "licensed under", "distributed under the", "dedicated to the public under", "lizenziert unter", "publicado bajo licencia"]
# Sentences with the same key words that state none of these licences.
OTHERS = ["all rights reserved copyright by the author", "copyright notice", "you need a driving license to rent a car",
          "the license plate was found near the road", "no part may be reproduced without permission of the publisher",
          "with kind permission of the museum", "this product comes with a two year warranty", "the shop lost its license last year",
          "he asked for permission to leave the room", "licensed professionals work under the supervision of the state",
          "a software license agreement between the buyer and the vendor", "commercial license terms and fees apply",
          "the fishing license costs ten dollars and is valid for a year", "copyright law protects authors and their work",
          "the park lies in the public domain of the city", "see the license file for details", "redistribution of wealth",
          # Names that are everyday words say nothing on their own.
          *["mit", "cc", "bsd", "apache", "mozilla", "gnu", "license", "creative", "commons"] * 3,
          "bsd is an operating system", "mit researchers found", "ich gehe mit dir", "sie kommt mit der bahn und mit dem rad", "he studied physics at mit", "the apache helicopter",
          "an engine of 50 cc by honda", "250 cc by yamaha", "version 2.0 was released", "distributed under the trees", "published under the name",
          "lizenziert unter eigenen bedingungen", "publicado bajo licencia de la editorial", "licensed under a patent",
          "dedicated to the public", "open to the general public", "software distributed by the vendor",
          # Licences of no family here.
          "eclipse public license 2.0", "licensed under the eclipse public license version 2.0", "european union public licence",
          "boost software license version 1.0", "artistic license 2.0", "licensed under the zlib license", "isc license",
          "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted",
          "this software is provided as is without any express or implied warranty in no event will the authors be held liable "
          "for any damages arising from the use of this software"]
# With an invented word in place of one of these, a wording names a licence nobody
# taught: it counts as unknown, however much the rest of it sounds like the family's.
OWN_NAMES = frozenset(["mit", "expat", "apache", "mozilla", "mpl", "bsd"])
UNKNOWN = "unknown"
FAMILIES = [*TEMPLATES, UNKNOWN]
# A paragraph with one of these words that states no family counts as unknown.
KEY_WORDS = (r"(?i)licen[sc]e|copyright|permission|redistribut|public domain|creative commons|spdx|warranties|"
             r"lizen[sz]|licencia|urheberrecht|derechos de autor|\b[al]?gpl|\bcc[ -]by[ -](?:sa|nc|nd|[0-9])|\bcc0\b")
# "Copyright (c) 2024 Jane Doe" names an owner, not a licence.
OWNER_LINE = r"(?i)^\W*copyright\W+(?:c\W+)?[12][0-9]{3}[^.\n]*[.]?\s*$"
# What separates the licences of a list.
BETWEEN = r"\s*[,;/&|+]\s*|\s+(?:and|or|und|oder|sowie|y|o|et|ou)(?:/or)?\s+"
LETTER = "a-zß-öø-ÿ"
WORD = f"cc0|[{LETTER}]+|[0-9]+(?:[.][0-9]+)*"
FILLER = frozenset("the of and a to in is for on with this work text file project de la der die und le et by under or it "
                   "an any as at be from are that you may not no unter bajo".split())


def _grams(words: list[str]) -> set[str]:
    return {" ".join(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)}


def _runs(n: int) -> Column:
    """All runs of ``n`` of the column ``words``."""
    starts = F.sequence(F.lit(1), F.size("words") - n + 1)
    return F.when(F.size("words") >= n, F.transform(starts, lambda i: F.array_join(F.slice("words", i, n), " "))) \
        .otherwise(F.array().cast("array<string>"))


@lru_cache(maxsize=1)
def license_model() -> list[dict]:
    """Per word run its weight in each of FAMILIES, the families whose texts
    have it and whether it is more than FILLER. Fitted on excerpts of the templates inside other words and
    scaled so that probabilities match the share of right answers on further
    excerpts."""
    rng = random.Random(11)
    filler = sorted(FILLER)
    wording = {family: [*texts, *(f"{frame} {name}".strip() for name in NAMES[family] for frame in FRAMES)]
               for family, texts in TEMPLATES.items()}

    def excerpt(text: str) -> list[str]:
        words = re.findall(WORD, text)
        size = len(words) if len(words) < 9 else rng.randint(8, len(words))
        at = rng.randint(0, len(words) - size)
        return rng.choices(filler, k=rng.randint(0, 4)) + words[at:at + size] + rng.choices(filler, k=rng.randint(0, 4))

    def examples(each: int) -> list[tuple[set[str], int]]:
        texts = [(t, y) for y, family in enumerate(wording) for t in wording[family]]
        named = len(texts)
        texts += [(t, len(TEMPLATES)) for t in OTHERS for _ in range(4)]
        texts += [(" ".join("".join(rng.choices("abdefghiklmnoprstu", k=8)) if word in OWN_NAMES else word for word in t.split()),
                   len(TEMPLATES)) for t, _ in texts[:named] if not OWN_NAMES.isdisjoint(t.split())]
        return [(_grams(excerpt(t)), y) for t, y in texts for _ in range(each)]

    training, held = examples(5), examples(2)
    seen = Counter(g for grams, _ in training for g in grams)
    index = {g: i for i, g in enumerate(sorted(g for g, n in seen.items() if n > 3))}

    def matrix(rows):
        x = np.zeros((len(rows), len(index) + 1), np.float32)
        x[:, -1] = 1
        for i, (grams, _) in enumerate(rows):
            found = [index[g] for g in grams if g in index]
            x[i, found] = 1
        return x, np.array([y for _, y in rows])

    x, y = matrix(training)
    w = np.zeros((x.shape[1], len(FAMILIES)), np.float32)
    step = np.zeros_like(w)
    for _ in range(300):
        p = np.exp(x @ w)
        p /= p.sum(1, keepdims=True)
        p[np.arange(len(y)), y] -= 1
        step = 0.9 * step - (x.T @ p / len(y) + 5e-5 * w)
        w += step
    x, y = matrix(held)
    logits = x @ w

    def loss(scale: float) -> float:
        z = logits * scale
        return float((np.log(np.exp(z).sum(1)) - z[np.arange(len(y)), y]).mean())

    w *= min(np.arange(0.5, 4, 0.25), key=loss)
    own = [set().union(*(_grams(re.findall(WORD, t)) for t in texts)) for texts in wording.values()]
    table = [{"gram": g, "weights": [round(float(v), 3) for v in w[i]], "families": [int(g in o) for o in own] + [0],
              "telling": int(not FILLER.issuperset(g.split()))}
             for g, i in index.items()]
    return table + [{"gram": "", "weights": [round(float(v), 3) for v in w[-1]], "families": [0] * len(FAMILIES), "telling": 0}]


def family_words(notable: float = 1.0) -> list[str]:
    """Words that weigh at least ``notable`` more for some family than for
    UNKNOWN, alone or as the weightiest word of a run that does."""
    gain = {r["gram"]: max(r["weights"][:-1]) - r["weights"][-1] for r in license_model() if r["telling"]}
    words = {max((w for w in gram.split() if w in gain and not w[0].isdigit()), key=gain.get, default="")
             for gram, value in gain.items() if value >= notable}
    return sorted(words - {""})


def family_pattern() -> str:
    """Matches a family word; words are grouped by their first letter, so that
    other words are told at once."""
    groups = [f"{first}(?:{'|'.join(word[1:] for word in words)})"
              for first, words in groupby(family_words(), key=lambda word: word[0])]
    return f"(?<![{LETTER}0-9])(?:{'|'.join(groups)})(?![{LETTER}])"


def passage_pattern() -> str:
    """Matches family words at most five words apart, with up to three words
    before and after them."""
    word, gap = f"[{LETTER}0-9.]++", f"[^{LETTER}0-9.]++"
    family = family_pattern() + "[0-9.]*+"
    return f"(?<![{LETTER}0-9.])(?:{word}{gap}){{0,3}}{family}(?:(?:{gap}{word}){{0,4}}{gap}{family}){{0,40}}(?:{gap}{word}){{0,3}}"


def find_licenses(docs: DataFrame, min_probability: float = 0.5, min_shared: float = 0.5,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``id, licenses`` (sorted families),
    ``n_statements`` (paragraphs that state one) and ``n_unknown`` (paragraphs
    with licence words that state none of the families).

    Paragraphs end at blank lines, or at every line's end in a text without blank
    lines. A family is accepted with a probability of
    ``min_probability`` when ``min_shared`` of the passage's telling words that
    the model knows stand in that family's texts. A null text states nothing.
    """
    spark, count = docs.sparkSession, len(FAMILIES)
    anchor, passage = family_pattern(), F.lit(passage_pattern())
    sentences = lambda line: F.filter(F.split(line, r"(?<=[.!?])\s+"), lambda s: s.rlike(anchor) | s.rlike(KEY_WORDS))
    clauses = lambda p: F.filter(F.split(p, BETWEEN), lambda c: c.rlike(anchor))
    passages = lambda line: F.flatten(F.transform(
        F.flatten(F.transform(sentences(line), lambda s: F.concat(
            F.when(s.rlike(KEY_WORDS), F.array(s)).otherwise(F.array().cast("array<string>")),
            F.regexp_extract_all(s, passage, F.lit(0))))),
        lambda p: F.array_union(F.array(p), clauses(p))))
    text, blank = F.lower(F.coalesce(text_col, F.lit(""))), r"\n[ \t\r]*\n"
    has_key = lambda line: line.rlike(KEY_WORDS) & ~line.rlike(OWNER_LINE)
    lines = F.filter(F.when(text.rlike(blank), F.split(text, blank)).otherwise(F.split(text, "\n")),
                     lambda line: has_key(line) | line.rlike(anchor))
    rows = staged(docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"),
        F.transform(lines, lambda line: F.struct(has_key(line).alias("key"), passages(line).alias("passages")))
        .alias("lines")), "license-passages")
    parts = rows.select("row", F.posexplode("lines").alias("line", "found")) \
        .select("row", "line", "found.key", F.posexplode("found.passages").alias("part", "text"))

    words = F.regexp_extract_all("text", F.lit(WORD), F.lit(0))
    runs = F.array_distinct(F.concat(F.array(F.lit("")), F.col("words"), _runs(2), _runs(3)))
    model = spark.range(1).select(F.inline(F.from_json(F.lit(json.dumps(license_model())), "array<struct<gram: string, "
                                           "weights: array<double>, families: array<int>, telling: int>>")))
    found = parts.withColumn("words", words).select("row", "line", "key", "part", F.explode(runs).alias("gram")) \
        .join(F.broadcast(model), "gram")  # as many rows as the templates have word runs
    known = F.greatest(F.sum("telling"), F.lit(1))
    sums = found.groupBy("row", "line", "key", "part").agg(
        F.array(*[F.sum(F.col("weights")[k]) for k in range(count)]).alias("scores"),
        F.array(*[F.sum(F.col("families")[k] * F.col("telling")) / known for k in range(count)]).alias("shared"))
    best = F.array_max("scores")
    place = F.array_position("scores", best).cast("int")
    total: Column = F.aggregate("scores", F.lit(0.0), lambda sum_, s: sum_ + F.exp(s - best))
    stated = sums.filter((place < count) & (1 / total >= min_probability) & (F.element_at("shared", place) >= min_shared)) \
        .groupBy("row", "line", "key").agg(F.collect_set(F.element_at(F.array(*map(F.lit, FAMILIES)), place)).alias("families")) \
        .groupBy("row").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("families")))).alias("licenses"),
                            F.count(F.lit(1)).alias("n_statements"), F.count_if("key").alias("n_key"))
    keys = F.size(F.filter("lines", lambda line: line["key"])).cast("long")
    return rows.select("row", "id", keys.alias("keys")).join(stated, "row", "left").select(
        "id", F.coalesce("licenses", F.array().cast("array<string>")).alias("licenses"),
        F.coalesce("n_statements", F.lit(0)).alias("n_statements"),
        (F.col("keys") - F.coalesce("n_key", F.lit(0))).alias("n_unknown"))
