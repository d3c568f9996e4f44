"""The distributed ranking and the guarded broadcast, against plain Python."""

import random

from pyspark.sql import functions as F

from spotmix.operators.ranking import row_number_by_sort, top_k_per_group


def _rows(spark):
    # Made-up rows: one group holds most of them, costs repeat to force ties.
    rnd = random.Random(7)
    data = [("hot" if rnd.random() < 0.7 else f"g{rnd.randint(1, 5)}", i, rnd.randint(0, 20))
            for i in range(3000)]
    return data, spark.createDataFrame(data, "grp string, key long, cost long")


def _expected(data):
    want = {}
    for grp in {g for g, _, _ in data}:
        ordered = sorted((r for r in data if r[0] == grp), key=lambda r: (-r[2], r[1]))
        for rank, (_, key, _) in enumerate(ordered, start=1):
            want[key] = rank
    return want


def test_row_number_by_sort_matches_python(spark):
    data, df = _rows(spark)
    ranked = row_number_by_sort(df, "grp", [F.col("cost").desc(), F.col("key")], num_partitions=7)
    got = {r.key: r.rank for r in ranked.collect()}
    assert got == _expected(data)


def test_top_k_matches_python(spark):
    data, df = _rows(spark)
    got = {(r.key, r.rank) for r in top_k_per_group(df, ["grp"], [F.col("cost").desc(), F.col("key")], 3).collect()}
    want = {(k, v) for k, v in _expected(data).items() if v <= 3}
    assert got == want
