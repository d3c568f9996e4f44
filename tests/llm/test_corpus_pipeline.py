"""The whole corpus pipeline on small made-up documents."""

import random
from collections import Counter

DOCS = "doc_id long, text string, lang string, source string, n_chars long, id string"


def write_tables(spark, folder, rows, labels):
    spark.createDataFrame(rows, DOCS).repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return str(folder)


def test_pipeline_from_documents_to_sequences(spark, tmp_path):
    import corpus_pipeline

    rng = random.Random(8)

    def prose(n):
        return " ".join("".join(rng.choices("abcdefghij", k=5)) for _ in range(n)).capitalize() + "."

    texts = ["\n".join(prose(25) for _ in range(4)) for _ in range(40)]
    bad = ["\n".join(prose(25).upper().replace(" ", " | ") for _ in range(4)) for _ in range(40)]
    odd = [None, "", " \n", "too short", texts[0], texts[0], texts[1] + " Call +1 (269) 555-3296."]
    rows = [(i, t, "en", "ab"[i % 2] if i % 9 else None, len(t or ""), "x") for i, t in enumerate([*texts, *bad, *odd])]
    rows += rows[:3]  # repeated rows
    tables = write_tables(spark, tmp_path / "some", rows, [(i, int(i < 40), 0) for i in range(0, 80, 2)])
    pieces = corpus_pipeline.run(spark, tables).collect()
    packed = {r.doc_id for r in pieces}
    assert packed and packed <= set(range(40))  # neither rejected documents nor copies
    assert max(Counter((r.doc_id, r.start) for r in pieces).values()) <= 2  # no more than twice each
    used = Counter()
    for r in sorted(pieces, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == used[r.sequence_id]
        used[r.sequence_id] += r.length
    assert max(used.values()) <= 1024


def test_pipeline_of_no_documents(spark, tmp_path):
    import corpus_pipeline

    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path / "none", [], [])).count() == 0


def test_pipeline_keeps_one_of_near_copies_in_crowded_buckets(spark, monkeypatch):
    import corpus_pipeline
    from spotmix.llm import near_documents

    monkeypatch.setattr(near_documents, "BUCKET", 4)  # the copies of one text fill several blocks
    monkeypatch.setattr(near_documents, "DIRECT", 3)
    rng = random.Random(6)

    def words(n):
        return ["".join(rng.choices("abcdefgh", k=4)) for _ in range(n)]

    bases = [words(100), words(100)]
    rows = [(i, " ".join(bases[i % 2][:97] + words(3)), "en", "a", 0, "x") for i in range(24)]
    kept = corpus_pipeline.near_duplicates(spark, spark.createDataFrame(rows, DOCS), "").collect()
    assert sorted(r.doc_id for r in kept) == [0, 1]
