"""What jobs read and merge follows the loads and the uploads, not the number of their files."""

import datetime
import gzip
import random

from spotmix.session import shared_dir
from spotmix.sources.csv import file_headers
from spotmix.sources.store import AIRING_BUCKET, BucketTable
from spotmix.sources.tables import AIRINGS_SCHEMA
from spotmix.streaming import streams
from spotmix.streaming.incremental import IncrementalFeatures


def airings(spark, ids, loaded_at):
    made = {"brand_id": 1, "network_id": 1, "airing_date": datetime.date(2024, 1, 1), "loaded_at": loaded_at}
    return spark.createDataFrame([tuple({**made, "airing_id": i}.get(f.name) for f in AIRINGS_SCHEMA.fields)
                                  for i in ids], AIRINGS_SCHEMA)


def test_a_load_in_many_files_is_one_micro_batch(spark):
    landing, root = shared_dir(spark, "landing_of_many_files"), shared_dir(spark, "stream_of_many_files")
    for load in range(2):
        airings(spark, range(12), datetime.datetime(2024, 2 + load, 1)).repartition(4, "airing_id") \
            .write.option("maxRecordsPerFile", 1).parquet(f"{landing}/load={load}")
    stream = streams.read_airing_stream(spark, landing)
    found = streams.current_airings_stream(spark, stream, root, shared_dir(spark, "checkpoint_of_many_files")).collect()
    assert {(r.airing_id, r.loaded_at.month, r.versions) for r in found} == {(i, 3, 2) for i in range(12)}
    assert BucketTable(spark, f"{root}/current", AIRING_BUCKET).meta()["epoch"] == 1


def test_new_loads_are_merged_without_the_log(spark, monkeypatch):
    logs = []
    monkeypatch.setattr(IncrementalFeatures, "apply", lambda self, batch, number, log=None, loads=None: logs.append(log))
    job = IncrementalFeatures(spark, shared_dir(spark, "new_loads"), None, None)
    log = airings(spark, [1], datetime.datetime(2024, 1, 1)).union(airings(spark, [2], datetime.datetime(2024, 6, 1)))
    assert job.run(log, periods=1) == 2
    assert logs == [None, None]


def test_headers_are_read_from_the_start_of_files_only(spark, tmp_path):
    # Made up for the test: a compressed upload that is cut off far behind its header.
    rng = random.Random(2)
    text = "Date,Sales\n" + "".join(f"2024-01-01,{rng.random()}\n" for _ in range(200_000))
    whole = gzip.compress(text.encode())
    (tmp_path / "kpi.csv.gz").write_bytes(whole[:len(whole) // 2])
    assert list(file_headers(spark, str(tmp_path)).values()) == ["Date,Sales"]


def test_headers_of_many_small_files_take_no_job_each(spark, tmp_path):
    for i in range(30):  # uploads made up for the test
        (tmp_path / f"kpi {i}.csv").write_bytes(b"Date,Sales %d\r\n2024-01-01,1\r\n" % i)
    (tmp_path / "empty.csv").write_text("")
    tracker = spark.sparkContext.statusTracker()
    spark.range(1).count()
    before = max(tracker.getJobIdsForGroup())
    found = file_headers(spark, str(tmp_path))
    spark.range(1).count()
    assert sorted(found.values()) == sorted(f"Date,Sales {i}" for i in range(30))
    assert max(tracker.getJobIdsForGroup()) - before < 10
