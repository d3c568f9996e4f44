"""Read client CSV uploads by header name.

Spark's CSV reader binds columns by position, but client files list their
columns in any order, spell headers in two ways and carry extra columns. So the
first line of each file is read first, and then all files in one scan, which
looks every column up at its place in the row's own file.
"""

from __future__ import annotations

import csv
import re
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spotmix.sources.tables import AIRINGS_SCHEMA, KPI_SCHEMA, MEDIA_SCHEMA

# Marks a quoted empty field ("") so it stays an empty string, apart from an
# unquoted empty field, which is null.
_EMPTY = "\u0001"
SMALL_FILE = 8 << 20  # bytes


def normalize_header(name: str) -> str:
    """Trimmed, lower-cased, spaces and dots made '_'."""
    return re.sub(r"[ .]", "_", name.strip().lower())


def file_headers(spark: SparkSession, path: str | list[str], **options: str) -> dict[str, str]:
    """The first line of each file under ``path``, by the file's name as Spark's
    ``_metadata.file_path`` writes it; empty files have none.

    Plain files below SMALL_FILE are read whole in one job, so that thousands of
    them take no job each. Every other file is asked for one row, for which Spark
    reads only its start, some files at a time. ``options`` are those of Spark's
    text reader."""
    def first_line(file: str):
        return spark.read.text(unquote(file)).select("value", F.col("_metadata.file_path").alias("file")) \
            .filter("_metadata.file_block_start = 0").head()

    def same(file: str) -> str:
        return unquote(file).replace(":///", ":/", 1)  # Spark writes local names both ways

    reader = spark.read.options(recursiveFileLookup=True, **options)
    files, name = reader.text(path).inputFiles(), F.lower("_metadata.file_name")
    small = reader.text(path, wholetext=True) \
        .filter((F.col("_metadata.file_size") < SMALL_FILE) & (name.endswith(".csv") | name.endswith(".txt"))) \
        .select(F.col("_metadata.file_path").alias("file"), F.length("value").alias("length"),
                F.regexp_extract("value", r"^[^\r\n]*", 0).alias("value")).collect()
    headers = {row["file"]: row["value"] for row in small if row["length"]}
    seen = {same(row["file"]) for row in small}
    with ThreadPoolExecutor(16) as pool:
        rest = pool.map(first_line, [file for file in files if same(file) not in seen])
        return headers | {row["file"]: row["value"] for row in rest if row}


def header_names(header: str, aliases: dict[str, str] | None = None) -> list[str]:
    """The normalised column names of a header line. ``aliases`` maps a name
    to the one it stands for, unless the header has that too."""
    names, aliases = [normalize_header(n) for n in next(csv.reader([header.lstrip("\ufeff")]), [])], aliases or {}
    return [aliases.get(n, n) if aliases.get(n, n) not in names else n for n in names]


def read_csv_by_header(spark: SparkSession, path: str, schema: T.StructType,
                       null_values: tuple[str, ...] = ("", "NA"),
                       aliases: dict[str, str] | None = None,
                       defaults: dict[str, Column] | None = None, multi_line: bool = False) -> DataFrame:
    """Rows of every CSV file under ``path``, columns matched by header name
    and cast to ``schema``.

    The first line of each file is its header, whatever it says. Unknown
    columns are ignored. A file that lacks a column takes it from ``defaults``
    (which may use the file's ``_metadata``) or fails the read. ``aliases`` maps
    a normalised header to the schema column it fills (for instance ``date`` to
    ``date_text``). ``multi_line`` allows line breaks inside quotes, at the
    price of one task per file."""
    return read_csv_files(spark, file_headers(spark, path), schema, null_values, aliases, defaults, multi_line)


def read_csv_files(spark: SparkSession, headers: dict[str, str], schema: T.StructType,
                   null_values: tuple[str, ...] = ("", "NA"), aliases: dict[str, str] | None = None,
                   defaults: dict[str, Column] | None = None, multi_line: bool = False) -> DataFrame:
    """:func:`read_csv_by_header` for files whose first lines are known."""
    defaults, layouts = defaults or {}, {}
    for file, header in headers.items():
        layouts.setdefault(tuple(header_names(header, aliases)), []).append(file)
    for names, files in layouts.items():
        missing = [f.name for f in schema.fields if f.name not in names and f.name not in defaults]
        if missing:
            raise ValueError(f"CSV files lack required columns {missing}: {sorted(files)[:5]}")
    if not layouts:
        return spark.createDataFrame([], schema)
    slots = T.StructType([T.StructField(f"f{i}", T.StringType()) for i in range(max(map(len, layouts)))])
    rows = (spark.read.schema(slots).option("header", True).option("enforceSchema", True)
            .option("emptyValue", _EMPTY).option("multiLine", multi_line).csv([unquote(f) for f in sorted(headers)]))

    def place(names: tuple[str, ...], name: str) -> int | None:
        return names.index(name) if name in names else None

    if len(layouts) == 1:
        names = next(iter(layouts))
        cells = {f.name: F.col(f"f{names.index(f.name)}") for f in schema.fields if f.name in names}
        known = {name: F.lit(True) for name in cells}
    else:
        places = spark.createDataFrame(
            [(file, [place(names, f.name) for f in schema.fields]) for names, files in layouts.items() for file in files],
            "file string, places array<int>")
        rows = rows.select("_metadata", F.col("_metadata.file_path").alias("file"), F.array(*slots.names).alias("cells")) \
            .join(F.broadcast(places), "file")  # one small row per file
        cells = {f.name: F.expr(f"get(cells, places[{i}])") for i, f in enumerate(schema.fields)}
        known = {f.name: F.expr(f"places[{i}] IS NOT NULL") for i, f in enumerate(schema.fields)}

    def value(field: T.StructField) -> Column:
        default = defaults.get(field.name, F.lit(None)).cast(field.dataType)
        if field.name not in cells:
            return default
        return F.when(known[field.name], _typed(cells[field.name], field.dataType, null_values)).otherwise(default)
    return rows.select(*[value(f).alias(f.name) for f in schema.fields])


def _typed(raw: Column, kind: T.DataType, null_values: tuple[str, ...]) -> Column:
    if isinstance(kind, T.StringType):
        # Text is kept exactly as written (spaces included); only an unquoted
        # empty field is null.
        return F.when(raw == _EMPTY, F.lit("")).otherwise(raw)
    value = F.when(~F.trim(raw).isin(*null_values, _EMPTY), F.trim(raw))
    return F.to_date(value, "yyyy-MM-dd") if isinstance(kind, T.DateType) else value.cast(kind)


def _brand(brand_id: int | None) -> dict[str, Column]:
    return {} if brand_id is None else {"brand_id": F.lit(brand_id)}


def read_media_csv(spark: SparkSession, path: str, brand_id: int | None = None) -> DataFrame:
    """Client media uploads as typed media rows. ``brand_id`` is the brand of
    files that don't name one."""
    return read_csv_by_header(spark, path, MEDIA_SCHEMA, defaults=_brand(brand_id))


def read_airings_csv(spark: SparkSession, path: str) -> DataFrame:
    """Airing-log CSV files (headers such as 'Airing Date' or 'Airing_Cost')."""
    return read_csv_by_header(spark, path, AIRINGS_SCHEMA)


# What the features need of an airing; agencies' files may leave out the rest.
AIRING_NEEDS = ["airing_date", "airing_cost", "airing_estimated_value", "impressions", "local_cover_up",
                "program_analysis", "placement_type"]


def agency_defaults() -> dict[str, Column]:
    """Nulls for what agencies leave out, and the time their file was written
    as the time of loading."""
    return {f.name: F.lit(None) for f in AIRINGS_SCHEMA.fields if f.name not in AIRING_NEEDS} | {
        "loaded_at": F.col("_metadata.file_modification_time")}


def read_brand_airings_csv(spark: SparkSession, path: str, brand_id: int) -> DataFrame:
    """One brand's airing log as its agency exports it: without brand, ids or
    load times, and perhaps without columns that no feature uses. Each line is
    an airing of its own, loaded when its file was written. Ids number the lines
    of all files together, whatever their headers."""
    rows = read_csv_by_header(spark, path, AIRINGS_SCHEMA, defaults=agency_defaults() | _brand(brand_id))
    return rows.withColumn("airing_id", F.coalesce("airing_id", F.monotonically_increasing_id()))


def read_kpi_csv(spark: SparkSession, path: str, brand_id: int | None = None) -> DataFrame:
    """KPI upload CSV files; the day column may be headed 'Date' and is kept
    as text for :func:`spotmix.operators.kpi.parse_kpi_dates`. ``brand_id`` is
    the brand of files that don't name one."""
    return read_csv_by_header(spark, path, KPI_SCHEMA, aliases=KPI_ALIASES, defaults=_brand(brand_id))


KPI_ALIASES = {"date": "date_text"}
