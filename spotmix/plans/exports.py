"""Jobs that write tables and files: ingestion with quarantine, the feature
table merge, per-brand CSV export and the single-brand refresh.

Every table is written as a new snapshot (see :mod:`spotmix.sources.store`)
and what a job returns is read back from what it wrote, so callers see the
stored result and the lineage is cut.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spotmix.functions import CHANNELS, WEEKDAYS
from spotmix.operators.airings import AIRING_COLUMNS, validate_airings
from spotmix.operators.kpi import kpi_days, kpi_quarantine
from spotmix.operators.media import media_days, media_quarantine
from spotmix.plans.features import DENSE_COLUMNS, features_dense
from spotmix.sources.store import BRAND_BUCKET, BucketTable, SnapshotTable


def ingest_airings(spark: SparkSession, airings: DataFrame, root: str) -> DataFrame:
    """Check every airing row and write them in one pass over the log as the
    table at ``root/airings``, split into the partitions table=clean (valid
    rows) and table=quarantine (invalid rows with their reason). Returns every
    row with is_valid and reason."""
    checked = validate_airings(airings).withColumn(
        "table", F.when(F.col("is_valid"), F.lit("clean")).otherwise(F.lit("quarantine")))
    table = SnapshotTable(spark, f"{root}/airings")
    table.commit(checked, partition_by=["table"])
    return table.read().select(*AIRING_COLUMNS, "is_valid", "reason")


def write_table(spark: SparkSession, df: DataFrame, root: str) -> DataFrame:
    """Publish ``df`` as the newest snapshot of the table at ``root``."""
    table = SnapshotTable(spark, root)
    table.commit(df)
    return table.read().select(*df.columns)


def features_by_settings_job(spark: SparkSession, airings: DataFrame, kpi: DataFrame,
                             media: DataFrame, settings_in_force: DataFrame, root: str) -> DataFrame:
    """Feature table of every brand whose settings in force pass the checks;
    brands whose settings fail are written with their status to ``rejected``."""
    from spotmix.plans.features import features_by_settings
    ok = settings_in_force.filter(F.col("status") == "ok")
    SnapshotTable(spark, f"{root}/rejected").commit(
        settings_in_force.filter(F.col("status") != "ok").select("brand_id", "config_id", "status"))
    return write_table(spark, features_by_settings(airings, kpi, media, ok), f"{root}/features")


def client_folder_features(spark: SparkSession, folders: str, root: str) -> DataFrame:
    """Features of every client folder under ``folders`` (see
    :mod:`spotmix.sources.clients`) under the settings in it.

    Writes under ``root`` the table ``features``, which is returned, one CSV
    file with header per brand in ``csv``, and the table ``problems`` of folders
    that gave none and why."""
    from spotmix.plans.features import features_by_settings
    from spotmix.sources.clients import read_client_folders
    uploads = read_client_folders(spark, folders)
    write_table(spark, uploads.problems, f"{root}/problems")
    features = write_table(spark, features_by_settings(
        uploads.airings, uploads.kpi, uploads.media, uploads.settings, current=True), f"{root}/features")
    export_features_csv(spark, features, f"{root}/csv")
    return features


def ingest_kpi(spark: SparkSession, kpi: DataFrame, root: str) -> DataFrame:
    """Write the clean KPI days and the quarantined rows; return the days."""
    days, bad = SnapshotTable(spark, f"{root}/kpi_days"), SnapshotTable(spark, f"{root}/kpi_quarantine")
    days.commit(kpi_days(kpi))
    bad.commit(kpi_quarantine(kpi))
    return days.read()


def ingest_media(spark: SparkSession, media: DataFrame, root: str) -> DataFrame:
    """Write the clean media days and the conflicting rows; return the days."""
    days, bad = SnapshotTable(spark, f"{root}/media_days"), SnapshotTable(spark, f"{root}/media_quarantine")
    days.commit(media_days(media))
    bad.commit(media_quarantine(media))
    return days.read()


def upsert_features(table: BucketTable, fresh: DataFrame, brands: DataFrame) -> DataFrame:
    """Replace the stored rows of ``brands`` with ``fresh``: changed days are
    updated, new days inserted, days no longer produced deleted; other brands
    are untouched. Merging the same rows again gives the same table."""
    table.replace(brands.select("brand_id").distinct(), fresh)
    return table.read()


def features_table_upsert(spark: SparkSession, airings: DataFrame, kpi: DataFrame,
                          media: DataFrame, root: str) -> DataFrame:
    """Compute the dense features for every brand with airings and merge them
    into the stored feature table; returns the stored table."""
    table = BucketTable(spark, f"{root}/features", BRAND_BUCKET)
    fresh = features_dense(airings, kpi, media)
    brands = airings.select("brand_id").union(kpi.select("brand_id")).union(media.select("brand_id"))
    return upsert_features(table, fresh, brands).select(*DENSE_COLUMNS)


def features_single_brand(spark: SparkSession, airings: DataFrame, kpi: DataFrame,
                          media: DataFrame, brand_id: int, root: str) -> DataFrame:
    """Dense features of one brand; its stored output is replaced. All
    versions of an airing that was ever the brand's are read, since a later
    one may have moved it to another brand."""
    one = F.col("brand_id") == F.lit(brand_id).cast("bigint")
    own = airings.join(airings.filter(one).select("airing_id").distinct(), "airing_id", "left_semi")
    fresh = features_dense(own, kpi.filter(one), media.filter(one)).filter(one)
    table = SnapshotTable(spark, f"{root}/brand_id={int(brand_id)}")
    table.commit(fresh)
    return table.read().select(*DENSE_COLUMNS)


def _text(c: str) -> F.Column:
    return F.coalesce(F.col(c).cast("string"), F.lit(""))


def export_features_csv(spark: SparkSession, dense: DataFrame, out: str) -> DataFrame:
    """Write one CSV per brand to ``brand_id=<id>/`` in a new folder under
    ``out``, published once complete in place of the earlier one: a header, an
    unnamed row label 1..n, then date, day_index, weekdays if in use, category raws,
    the raws of the brand's active channels, kpi_raw and the matching logs,
    in date order. Brands that have left are not carried over. Returns, per brand
    file, its data line count and header field count, read from the files."""
    activity = dense.groupBy("brand_id").agg(
        (F.count(WEEKDAYS[0]) > 0).alias("_weekdays"),
        *[(F.count(f"{ch}_raw") > 0).alias(f"_on_{ch}") for ch in CHANNELS])
    rows = dense.join(activity, "brand_id")
    fixed_raws = ["local_cover_up_raw", "program_raw", "satellite_variable_raw", "national_raw"]

    def fields(raw_text, log_text):
        out_cols = [raw_text(c) for c in ("date", "day_index")]
        out_cols += [F.when(F.col("_weekdays"), raw_text(c)) for c in WEEKDAYS]
        out_cols += [raw_text(c) for c in fixed_raws]
        out_cols += [F.when(F.col(f"_on_{ch}"), raw_text(f"{ch}_raw")) for ch in CHANNELS]
        out_cols.append(raw_text("kpi_raw"))
        out_cols += [log_text(c[:-4] + "_log") for c in fixed_raws]
        out_cols += [F.when(F.col(f"_on_{ch}"), log_text(f"{ch}_log")) for ch in CHANNELS]
        out_cols.append(log_text("kpi_log"))
        return out_cols

    label = F.row_number().over(Window.partitionBy("brand_id").orderBy("date"))
    lines = rows.select("brand_id", "date", F.concat_ws(
        ",", label.cast("string"), *fields(_text, _text)).alias("line"))
    header_fields = [F.lit('""')] + fields(lambda c: F.lit(c), lambda c: F.lit(c))
    headers = activity.select("brand_id", F.concat_ws(",", *header_fields).alias("header"))
    # One row per brand holding its whole file; a brand has one row per
    # calendar day, so the text stays small.
    files = lines.groupBy("brand_id").agg(
        F.array_sort(F.collect_list(F.struct("date", "line"))).alias("_lines"))
    files = files.join(headers, "brand_id").select(
        "brand_id", F.concat_ws("\n", F.col("header"), F.col("_lines.line")).alias("value"))
    table = SnapshotTable(spark, out)
    folder = table.new_path()
    files.repartition("brand_id").write.partitionBy("brand_id").text(folder)
    table.publish(folder)
    written = spark.read.schema("value string, brand_id long").text(folder)
    return written.groupBy("brand_id").agg(
        (F.count(F.lit(1)) - 1).alias("data_rows"),
        F.max(F.when(F.col("value").startswith('""'), F.size(F.split("value", ",")))).alias("columns"),
    ).select(F.col("brand_id").cast("bigint"), "data_rows", F.col("columns").cast("int"))
