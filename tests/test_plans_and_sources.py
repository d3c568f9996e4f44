"""Plan shape checks, the header-bound CSV reader and the approximate profiles."""

from urllib.parse import unquote

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from spotmix import jobs
from spotmix.plans.cuts import features_by_cut
from spotmix.plans.features import features_dense
from spotmix.operators.config import config_audit
from spotmix.operators.airings import current_airings
from spotmix.sources.csv import file_headers, read_airings_csv, read_brand_airings_csv, read_kpi_csv, read_media_csv
from spotmix.sources.tables import read_airings, read_kpi, read_media


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_dense_plan_reads_airings_once_without_python(spark, sf001):
    df = features_dense(read_airings(spark, sf001), read_kpi(spark, sf001), read_media(spark, sf001))
    physical = plan_text(df)
    assert physical.count("tv_airings.parquet") == 1
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF"):
        assert node not in physical


def test_category_sums_never_sort_the_log(spark, sf001):
    physical = plan_text(jobs.daily_category_cost(spark, sf001))
    assert "HashAggregate" in physical and "SortAggregate" not in physical


def test_single_brand_filter_reaches_scan(spark, sf001):
    air = read_airings(spark, sf001).filter(F.col("brand_id") == 1)
    assert "EqualTo(brand_id,1)" in plan_text(air.select("airing_id"))


def test_scan_reads_only_needed_columns(spark, sf001):
    physical = plan_text(jobs.daily_category_cost(spark, sf001))
    schema = physical[physical.index("ReadSchema"):].split("\n")[0]
    for unused in ("program_title", "daypart", "creative_id", "aired_at"):
        assert unused not in schema


# Made-up client files for the test: two header spellings, shuffled columns,
# an extra Notes column and both null spellings.
CSV_A = """Notes,Date,Brand ID,VOD Spend,VOD Impressions,OTT Spend,OTT Impressions,Hulu Spend,Hulu Impressions,Other TV Spend,Other TV Impressions
"made up, test",2024-01-02,7,1.50,10,NA,,0,0,2.25,5
"""
CSV_B = """other_tv_impressions,Other.TV.Spend,hulu_impressions,Hulu_Spend,ott_impressions,OTT_Spend,vod_impressions,VOD_Spend,Brand_ID,DATE
1,2.00,3,4.00,5,6.00,7,8.00,9,2024-02-03
"""


def test_csv_reader_binds_by_name(spark, tmp_path):
    (tmp_path / "a.csv").write_text(CSV_A)
    (tmp_path / "b.csv").write_text(CSV_B)
    got = sorted(tuple(r) for r in read_media_csv(spark, str(tmp_path)).collect())
    assert len(got) == 2
    b, a = sorted(got, key=lambda r: r[0], reverse=True)
    assert a[0] == 7 and str(a[1]) == "2024-01-02" and float(a[2]) == 1.5 and a[3] == 10
    assert a[4] is None and a[5] is None and float(a[8]) == 2.25 and a[9] == 5
    assert b[0] == 9 and float(b[2]) == 8.0 and b[3] == 7 and b[9] == 1


def test_csv_reader_fails_on_missing_column(spark, tmp_path):
    (tmp_path / "c.csv").write_text("Brand ID,Date,VOD Spend\n1,2024-01-01,3\n")
    with pytest.raises(ValueError):
        read_media_csv(spark, str(tmp_path))


def test_csv_header_is_the_first_line_whatever_it_says(spark, tmp_path):
    wide = ",".join(f"extra {i}" for i in range(90))
    (tmp_path / "wide.csv").write_text(
        f"{wide},{CSV_B.splitlines()[0]}\n" + "x," * 90 + "1,2.00,3,4.00,5,6.00,7,8.00,9,2024-02-03\n")
    # Made up for the test: a note that repeats two column names.
    (tmp_path / "note.csv").write_text(CSV_A.replace("made up, test", "Date, Brand ID"))
    assert sorted(r.brand_id for r in read_media_csv(spark, str(tmp_path)).collect()) == [7, 9]


def test_agency_airing_file_needs_no_brand_or_ids(spark, tmp_path):
    (tmp_path / "log.csv").write_text(
        "Airing Date,Airing Cost,Airing Estimated Value,Impressions,Local Cover Up,Program Analysis,Placement Type\n"
        "2024-01-05,0,12.50,100,0,0,Satellite\n2024-01-05,0,12.50,100,0,0,Satellite\n")
    got = read_brand_airings_csv(spark, str(tmp_path), 7).collect()
    assert len({r.airing_id for r in got}) == 2 and all(r.loaded_at and r.brand_id == 7 for r in got)


AGENCY_HEADERS = [
    "Airing Date,Airing Cost,Airing Estimated Value,Impressions,Local Cover Up,Program Analysis,Placement Type",
    "Placement_Type,Notes,Impressions,Airing_Date,Airing_Cost,Airing_Estimated_Value,Local_Cover_Up,Program_Analysis"]


def test_agency_files_with_other_column_orders_keep_every_line(spark, tmp_path):
    (tmp_path / "a.csv").write_text(f"{AGENCY_HEADERS[0]}\n" + "2024-01-05,3,12.50,100,0,0,Satellite\n" * 2)
    (tmp_path / "b.csv").write_text(f"{AGENCY_HEADERS[1]}\n" + "Satellite,x,100,2024-01-05,3,12.50,0,0\n" * 2)
    got = read_brand_airings_csv(spark, str(tmp_path), 7)
    assert current_airings(got).filter("airing_cost = 3 AND placement_type = 'Satellite'").count() == 4


def test_client_files_without_a_brand(spark, tmp_path):
    (tmp_path / "kpi.csv").write_text("Date,Sales,Order Count,Site Visits,New Accounts\n1/2/2024,5.5,1,2,3\n")
    (tmp_path / "media.csv").write_text(CSV_B.replace("Brand_ID", "Notes"))
    assert [(r.brand_id, r.date_text, r.order_count) for r in read_kpi_csv(spark, str(tmp_path / "kpi.csv"), 7).collect()] \
        == [(7, "1/2/2024", 1)]
    assert [(r.brand_id, r.vod_impressions) for r in read_media_csv(spark, str(tmp_path / "media.csv"), 8).collect()] == [(8, 7)]


def test_headers_are_read_from_the_start_of_every_file(spark, tmp_path):
    for i in range(5):
        (tmp_path / f"file {i}.csv").write_text(f"head {i},b\n" + "1,2\n" * 50_000 * (i % 2))
    (tmp_path / "empty.csv").write_text("")
    want = {f"file {i}.csv": f"head {i},b" for i in range(5)}

    def names(found):
        return {unquote(f).rsplit("/", 1)[1]: header for f, header in found.items()}
    assert names(file_headers(spark, str(tmp_path))) == want
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    assert names(file_headers(spark, str(tmp_path), pathGlobFilter="*1.csv")) == {"file 1.csv": "head 1,b"}
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == before


def test_settings_with_text_after_the_object_are_bad(spark):
    rows = [(1, 1, '{"a":"b"} x'), (2, 1, "{}"), (3, 1, "{},{}"), (4, 1, "[1]")]  # made-up uploads
    df = spark.createDataFrame(rows, "config_id long, brand_id long, config_json string") \
        .withColumn("updated_at", F.current_timestamp())
    assert {r.config_id: r.status for r in config_audit(df).collect()} == {
        1: "bad_json", 2: "ok", 3: "bad_json", 4: "bad_json"}


def _exact(sf001, sql):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW tv_airings AS SELECT * FROM read_parquet('{sf001}/tv_airings.parquet')")
    return con.execute(sql).df()


CURRENT = """WITH c AS (SELECT * FROM tv_airings QUALIFY row_number() OVER (PARTITION BY airing_id
             ORDER BY loaded_at DESC) = 1) SELECT *, CASE WHEN airing_cost = 0 THEN airing_estimated_value
             ELSE airing_cost END AS m FROM c WHERE airing_date IS NOT NULL"""


def test_cost_quantiles_meet_rank_bounds(spark, sf001):
    got = jobs.approx_cost_quantiles(spark, sf001).toPandas()
    exact = _exact(sf001, CURRENT)
    for _, r in got.iterrows():
        m = exact[(exact.placement_type == r.placement_type) & exact.m.notna()].m.astype(float).to_numpy()
        assert r.n == len(m)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            v = float(v)
            assert (m <= v).sum() >= (q - 0.01) * len(m)
            assert (m >= v).sum() >= (1 - q - 0.01) * len(m)
            assert np.isin(v, m)


def test_distinct_programs_within_bounds(spark, sf001):
    got = jobs.approx_distinct_programs(spark, sf001).toPandas()
    exact = _exact(sf001, f"""SELECT brand_id, date_trunc('month', airing_date)::DATE AS month,
        count(DISTINCT program_title) AS n FROM ({CURRENT}) t GROUP BY 1, 2""")
    got["month"] = got["month"].astype(str)
    exact["month"] = exact["month"].astype(str).str[:10]
    merged = got.merge(exact, on=["brand_id", "month"])
    assert len(merged) == len(got) == len(exact)
    small = merged[merged.n <= 100]
    assert (small.programs == small.n).all()
    assert (abs(merged.programs - merged.n) <= 0.05 * merged.n).all()


def _write_csv(df, path):
    (df.write.option("header", True).option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False)
     .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").csv(path))


def test_airing_and_kpi_csv_round_trip(spark, data_dir, tmp_path):
    root = f"{data_dir}/sf0.001"
    airings = read_airings(spark, root)
    spaced = airings.select(*[airings[c].alias(c.replace("_", " ").title()) for c in airings.columns])
    _write_csv(spaced, str(tmp_path / "airings"))
    back = read_airings_csv(spark, str(tmp_path / "airings"))
    assert back.exceptAll(airings).count() == 0 and airings.exceptAll(back).count() == 0
    kpi = read_kpi(spark, root)
    _write_csv(kpi.withColumnRenamed("date_text", "Date"), str(tmp_path / "kpi"))
    back = read_kpi_csv(spark, str(tmp_path / "kpi"))
    assert back.exceptAll(kpi).count() == 0 and kpi.exceptAll(back).count() == 0


@pytest.mark.parametrize("cut", ["ad_length", "daypart"])
def test_segments_of_a_cut_add_up_and_match_the_cut_tables(spark, sf001, cut):
    """Every brand is given the cut here; brands on cost must equal the tables cut for all."""
    airings = read_airings(spark, sf001)
    by_settings = jobs.features_by_brand_config(spark, sf001)
    cuts = by_settings.select("brand_id").distinct().withColumn("cut", F.lit(cut))
    got = features_by_cut(airings, by_settings, cuts).toPandas()
    total, parts = got[got.cut == "total"], got[got.cut == cut]
    assert len(total) == by_settings.count() and set(parts.brand_id) == set(total.brand_id)
    raws = ["local_cover_up_raw", "program_raw", "satellite_variable_raw", "national_raw"]
    added = parts.groupby(["brand_id", "date"])[raws].sum().sort_index()
    assert np.allclose(added, total.set_index(["brand_id", "date"])[raws].sort_index(), atol=1e-6)
    on_cost = parts[parts.measure == "cost"].fillna({"segment": "none"}).set_index(["brand_id", "date", "segment"]).sort_index()
    if cut == "daypart":
        want = jobs.daypart_features(spark, sf001).toPandas().fillna({"daypart": "none"}) \
            .set_index(["brand_id", "date", "daypart"]).national_raw
    else:
        wide = jobs.ad_length_features(spark, sf001).toPandas().set_index(["brand_id", "date"])
        want = wide[[f"national_{x}_raw" for x in ("15", "30", "60", "other")]].rename(columns=lambda c: c.split("_")[1]).stack()
    assert len(on_cost) and np.allclose(on_cost.national_raw, want.loc[list(on_cost.index)])
