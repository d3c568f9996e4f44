"""Laws the jobs promise: partition independence, batch-merge equivalence,
restart after a stop, idempotent merges and invariants of the feature table."""

import datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from spotmix.plans import exports, features
from spotmix.session import shared_dir
from spotmix.sources.store import AIRING_BUCKET, BRAND_BUCKET, BucketTable, SnapshotTable
from spotmix.sources.tables import read_airings, read_kpi, read_media
from spotmix.streaming.incremental import IncrementalFeatures, load_prints, loaded_in, merge_current, merge_new_loads


def rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def inputs(spark, sf001):
    return read_airings(spark, sf001), read_kpi(spark, sf001), read_media(spark, sf001)


@pytest.fixture(scope="module")
def dense(inputs):
    return features.features_dense(*inputs).cache()


def test_partitioning_does_not_change_results(inputs, dense):
    air, kpi, media = inputs
    shuffled = features.features_dense(air.repartition(7, "airing_id"), kpi.repartition(3),
                                       media.repartition(5, "date"))
    assert rows(shuffled) == rows(dense)


def test_repeats_do_not_change_results(inputs, dense):
    air, kpi, media = inputs
    assert rows(features.features_dense(air.unionByName(air), kpi, media)) == rows(dense)


def test_batch_merges_equal_one_merge(spark, inputs):
    air = inputs[0]
    stored = None
    for period in sorted(load_prints(air), key=int):
        stored = merge_current(stored, loaded_in(air, [period])).checkpoint()
    whole = merge_current(None, air)
    assert rows(stored) == rows(whole)
    assert whole.count() == air.select("airing_id").distinct().count()


def test_incremental_restart_equals_full_rebuild(spark, inputs, dense):
    air, kpi, media = inputs
    root = shared_dir(spark, "incremental_test")
    stopped = IncrementalFeatures(spark, root, kpi, media)
    assert stopped.run(air, periods=12, stop_after=2) == 2
    assert stopped.last_batch() == 1
    again = IncrementalFeatures(spark, root, kpi, media)
    again.run(air, periods=12)
    assert rows(again.table().select(*features.DENSE_COLUMNS)) == rows(dense)
    assert again.run(air, periods=12) == 0


def test_incremental_features_follow_late_loads_and_changed_uploads(spark, inputs):
    """Loads missing from the middle of recorded periods arrive later, then the
    KPI changes without any new load: each time the table equals a rebuild."""
    air, kpi, media = inputs
    root = shared_dir(spark, "late_loads_test")
    IncrementalFeatures(spark, root, kpi, media).run(air.filter("pmod(airing_id, 3) <> 0"), periods=100)
    job = IncrementalFeatures(spark, root, kpi, media)
    assert job.run(air, periods=100) == 1
    assert rows(job.table().select(*features.DENSE_COLUMNS)) == rows(features.features_dense(air, kpi, media))
    doubled = kpi.withColumn("sales", (F.col("sales") * 2).cast("decimal(18,2)"))
    job = IncrementalFeatures(spark, root, doubled, media)
    assert job.run(air, periods=100) == 0
    assert rows(job.table().select(*features.DENSE_COLUMNS)) == rows(features.features_dense(air, doubled, media))


def test_feature_upsert_replaces_only_given_brands(spark, inputs, dense):
    table = BucketTable(spark, shared_dir(spark, "upsert_test"), BRAND_BUCKET)
    exports.upsert_features(table, dense, dense.select("brand_id"))
    brands = [r.brand_id for r in dense.select("brand_id").distinct().orderBy("brand_id").collect()]
    target, other = brands[0], brands[1]
    trimmed = dense.filter((F.col("brand_id") == target) & (F.col("day_index") != 1))
    after = exports.upsert_features(table, trimmed, trimmed.select("brand_id"))
    assert rows(after.filter(F.col("brand_id") == other)) == rows(dense.filter(F.col("brand_id") == other))
    assert rows(after.filter(F.col("brand_id") == target)) == rows(trimmed)
    again = exports.upsert_features(table, trimmed, trimmed.select("brand_id"))
    assert rows(again) == rows(after)


def test_csv_export_files(spark, dense, tmp_path):
    out = str(tmp_path / "csv")
    summary = {r.brand_id: r for r in exports.export_features_csv(spark, dense, out).collect()}
    folder = Path(SnapshotTable(spark, out).latest_path())
    for brand, r in summary.items():
        files = list((folder / f"brand_id={brand}").glob("part-*"))
        assert len(files) == 1
        lines = files[0].read_text().splitlines()
        header = lines[0].split(",")
        assert header[:3] == ['""', "date", "day_index"] and header[-1] == "kpi_log"
        assert len(lines) - 1 == r.data_rows and len(header) == r.columns
        dates = [line.split(",")[1] for line in lines[1:]]
        assert dates == sorted(dates)
        assert [line.split(",")[0] for line in lines[1:]] == [str(i) for i in range(1, len(dates) + 1)]
    gone = min(summary)
    again = exports.export_features_csv(spark, dense.filter(F.col("brand_id") != gone), out)
    assert {r.brand_id for r in again.collect()} == set(summary) - {gone}


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Tokyo"])
def test_current_airings_take_loads_in_any_order(spark, inputs, zone):
    """Later loads first, then a third of the log from inside the same
    periods, then the older ones; versions and rows equal one merge."""
    air = inputs[0]
    root = shared_dir(spark, "new_loads_test")
    cut = air.agg(F.percentile_approx(F.unix_micros("loaded_at"), 0.5)).collect()[0][0]
    late = F.unix_micros("loaded_at") > cut
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        merge_new_loads(spark, air.filter(late & (F.pmod("airing_id", F.lit(3)) > 0)), root)
        merge_new_loads(spark, air.filter(late), root)
        full = merge_new_loads(spark, air, root)
        assert rows(full) == rows(merge_current(None, air))
        assert rows(merge_new_loads(spark, air, root)) == rows(full)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_single_brand_leaves_out_airings_moved_to_another(spark, inputs):
    air, kpi, media = inputs
    brand = air.groupBy("brand_id").count().orderBy(F.desc("count")).first()[0]
    some = air.filter((F.col("brand_id") == brand) & F.col("airing_date").isNotNull()).limit(20)
    moved = some.withColumn("brand_id", F.lit(-5).cast("long")) \
        .withColumn("loaded_at", F.expr("loaded_at + interval 900 days"))
    log = air.unionByName(moved).checkpoint()
    got = exports.features_single_brand(spark, log, kpi, media, brand, shared_dir(spark, "moved_test"))
    assert rows(got) == rows(features.features_dense(log, kpi, media).filter(F.col("brand_id") == brand))


def test_a_batch_writes_only_the_buckets_it_touches(spark, sf001):
    root = shared_dir(spark, "bucket_test")
    airings = read_airings(spark, sf001)
    merge_new_loads(spark, airings, root)
    table = BucketTable(spark, root, AIRING_BUCKET)
    before = table.meta()["layout"]["folders"]
    # One made-up airing, loaded after all others.
    row = airings.filter("airing_date IS NOT NULL").first().asDict()
    new = spark.createDataFrame([row | {"airing_id": -5, "loaded_at": datetime.datetime(2027, 1, 1)}], airings.schema)
    got = merge_new_loads(spark, airings.unionByName(new), root)
    after = BucketTable(spark, root, AIRING_BUCKET).meta()["layout"]["folders"]
    assert [b for b in after if after[b] != before.get(b)] == table.buckets(new)
    assert got.count() == airings.select("airing_id").distinct().count() + 1
