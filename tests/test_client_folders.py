"""Folders of made-up client uploads: features of the good ones, reports of the others."""

import glob

from spotmix.plans.exports import client_folder_features
from spotmix.sources.store import SnapshotTable

AIRINGS = ("Airing Date,Airing Cost,Airing Estimated Value,Impressions,Local Cover Up,Program Analysis,Placement Type\n"
           "2024-01-01,0,12.50,100,0,0,Satellite\n2024-01-01,0,12.50,100,0,0,Satellite\n2024-01-03,4,0,7,0,0,\n")
KPI = "Sales,Date\n10,1/1/2024\n20,1/2/2024\n30,2024-01-03\n"
MEDIA = ("Date,VOD Spend,VOD Impressions,OTT Spend,OTT Impressions,Hulu Spend,Hulu Impressions,Other TV Spend,"
         "Other TV Impressions\n2024-01-02,5,6,,,0,0,0,0\n")


def folder(root, name, airings=AIRINGS, kpi=KPI, settings="{}"):
    (root / name).mkdir()
    for file, text in (("TVadDATA.csv", airings), ("KPIDATA.csv", kpi), ("media.csv", MEDIA), ("configs.txt", settings)):
        if text is not None:
            (root / name / file).write_text(text)


def test_bad_folders_are_reported_and_stop_no_other(spark, tmp_path):
    root, out = tmp_path / "my clients", str(tmp_path / "out")
    root.mkdir()
    folder(root, "7")
    folder(root, "brand=8", settings='{"mediaCategoryIndependentVariable": "impressions", "includeDayOfWeekVariable": false}')
    folder(root, "9", airings=AIRINGS.replace("Airing Cost", "Price"))
    folder(root, "10", settings='{"cut"')
    folder(root, "11", settings=None)
    folder(root, "12", settings='{"dependentVariable": "Order Count"}')
    (root / "notes.csv").write_text("not an upload")
    got = {(r.brand_id, r.date.day): r for r in client_folder_features(spark, str(root), out).collect()}
    assert sorted(got) == [(7, 1), (7, 2), (7, 3), (8, 1), (8, 2), (8, 3)]
    assert [got[7, d].satellite_variable_raw for d in (1, 2, 3)] == [25, 0, 0]  # equal lines are airings of their own
    assert [got[8, d].national_raw for d in (1, 2, 3)] == [0, 0, 7] and got[8, 1].monday is None
    assert (got[7, 2].vod_raw, got[8, 2].vod_raw, got[7, 2].kpi_raw) == (5, 6, 20)
    problems = {(r.brand_id, r.problem) for r in SnapshotTable(spark, f"{out}/problems").read().collect()}
    assert problems == {(9, "no column airing_cost"), (10, "settings: bad_json"), (11, "no settings"),
                        (12, "no column order_count")}
    heads = {f.split("brand_id=")[1].split("/")[0]: open(f).readline() for f in glob.glob(f"{out}/csv/*/brand_id=*/*.txt")}
    assert sorted(heads) == ["7", "8"] and "monday" in heads["7"] and "monday" not in heads["8"]
