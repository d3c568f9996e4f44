"""Client folders: one folder of uploads per brand, as clients deliver them.

Each folder below the root is named by its brand id (``7`` or ``brand=7``) and
holds CSV files of airings, KPIs and media, and one of settings as JSON. What a
file is, its own name or that of the folder it lies in says: it contains
``airing`` or ``tvad``, ``kpi``, ``media``, and ``config`` or ``setting``. The
files name no brand, airing id or load time. Headers may come in any order and
spelling that :mod:`spotmix.sources.csv` reads.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spotmix.functions import KPI_COLUMNS
from spotmix.operators.config import config_in_force
from spotmix.operators.media import MEDIA_MEASURES
from spotmix.sources.csv import (
    AIRING_NEEDS,
    KPI_ALIASES,
    agency_defaults,
    file_headers,
    header_names,
    read_csv_files,
)
from spotmix.sources.tables import AIRINGS_SCHEMA, KPI_SCHEMA, MEDIA_SCHEMA

# The folder of a brand, and the words that tell its files apart.
BRAND_FOLDER = r"^(?:[^/=]+=)?([0-9]+)/"
UPLOADS = {"airings": "airing|tvad", "kpi": "kpi", "media": "media", "settings": "config|setting"}
# Columns each upload must have. Of a KPI file that is the day; the KPI that the settings name is checked apart.
NEEDED = {"airings": AIRING_NEEDS, "kpi": ["date_text"], "media": ["date", *MEDIA_MEASURES]}


@dataclass
class ClientUploads:
    """The typed rows of all client folders."""

    airings: DataFrame   # one row per airing; ids are null, as each line is an airing of its own
    kpi: DataFrame
    media: DataFrame
    settings: DataFrame  # settings in force of every brand with a settings file, checked
    problems: DataFrame  # (brand_id, file, problem): why a folder gives no features


def _below(root: str) -> str:
    """The end of ``root`` in the names of its files, as Spark writes them."""
    return quote(re.sub(r"^\w+:(//[^/]*)?", "", root).rstrip("/"), safe="/:@!$&'()*+,;=~") + "/"


def _placed(file: str, root: str) -> tuple[int | None, str | None]:
    """The brand and kind of a file; Nones for one outside the folders' layout."""
    below = unquote(file.rsplit(_below(root), 1)[-1])
    brand = re.match(BRAND_FOLDER, below)
    kinds = [kind for kind, words in UPLOADS.items() if brand and re.search(words, below[brand.end():], re.IGNORECASE)]
    return (int(brand[1]), kinds[0]) if kinds else (None, None)


def read_client_folders(spark: SparkSession, root: str) -> ClientUploads:
    """Read every client folder under ``root``.

    A folder is left out of ``settings``, and so of all features, when its
    settings are missing or invalid, when a file lacks a needed column or when
    no KPI file has the KPI that the settings name; ``problems`` says so. The
    others are not affected. A missing airings, KPI or media file is an upload
    without rows. All files of a kind are read in one scan."""
    headers: dict[str, dict[str, str]] = {kind: {} for kind in NEEDED}
    bad, kpi_names, brands = [], [], set()
    for file, header in file_headers(spark, root, pathGlobFilter="*.csv").items():
        brand, kind = _placed(file, root)
        if kind not in NEEDED:
            continue
        brands.add(brand)
        names = header_names(header, KPI_ALIASES if kind == "kpi" else None)
        missing = [c for c in NEEDED[kind] if c not in names]
        bad += [(brand, unquote(file), f"no column {c}") for c in missing]
        if not missing:
            headers[kind][file] = header
        if kind == "kpi":
            kpi_names.append((brand, [c for c in KPI_COLUMNS if c in names]))

    brand_id = F.regexp_extract(F.substring_index("_metadata.file_path", _below(root), -1), BRAND_FOLDER, 1).try_cast("long")

    def rows(kind: str, schema, defaults: dict, aliases: dict | None = None) -> DataFrame:
        return read_csv_files(spark, headers[kind], schema, aliases=aliases, defaults=defaults | {"brand_id": brand_id})

    texts = spark.read.option("recursiveFileLookup", True).option("pathGlobFilter", "*.{json,txt}") \
        .text(root, wholetext=True).select(
            brand_id.alias("brand_id"), F.col("value").alias("config_json"), F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_modification_time").alias("updated_at")) \
        .filter(F.col("brand_id").isNotNull() & F.lower("file").rlike(UPLOADS["settings"]))
    settings = config_in_force(texts.withColumn("config_id", F.xxhash64("file")))

    # At most a few rows per file, as in the file list.
    faults = spark.createDataFrame(bad, "brand_id long, file string, problem string")
    kpis = spark.createDataFrame(kpi_names, "brand_id long, names array<string>") \
        .groupBy("brand_id").agg(F.flatten(F.collect_list("names")).alias("names"))
    checked = settings.join(kpis, "brand_id", "left")
    unknown = checked.filter((F.col("status") == "ok") & F.col("names").isNotNull() &
                             ~F.array_contains("names", F.col("kpi_column")))
    folders = spark.createDataFrame([(b,) for b in sorted(brands)], "brand_id long")
    no_file = F.lit(None).cast("string").alias("file")
    problems = faults.unionByName(settings.filter("status <> 'ok'").select(
        "brand_id", no_file, F.concat(F.lit("settings: "), "status").alias("problem"))) \
        .unionByName(unknown.select("brand_id", no_file, F.concat(F.lit("no column "), "kpi_column").alias("problem"))) \
        .unionByName(folders.join(settings, "brand_id", "left_anti").select(
            "brand_id", no_file, F.lit("no settings").alias("problem")))
    return ClientUploads(
        rows("airings", AIRINGS_SCHEMA, agency_defaults()), rows("kpi", KPI_SCHEMA, {c: F.lit(None) for c in KPI_COLUMNS},
                                                                  KPI_ALIASES),
        rows("media", MEDIA_SCHEMA, {}), settings.join(problems.select("brand_id"), "brand_id", "left_anti"), problems)
