"""Incremental maintenance of current airings and of the feature table.

New airing loads arrive in batches of ``loaded_at``. Each batch is merged into
the stored current-airings table (a newer ``loaded_at`` replaces the stored
row, an older or equal one is ignored, ``versions`` counts every record seen),
and only brands whose inputs changed are recomputed in the feature table.

Progress is durable: the current-airings snapshot records the last merged
batch and is committed last, so a run that stops at any point continues
after the last recorded batch. A batch that is re-done starts again from the
previous current-airings snapshot, so no record is counted twice, and the
feature rows of a brand are recomputed from the complete current state, never
patched, so writing them twice gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spotmix.operators.airings import AIRING_COLUMNS
from spotmix.session import shared_dir
from spotmix.sources.store import AIRING_BUCKET, BRAND_BUCKET, BucketTable, SnapshotTable

CURRENT_COLUMNS = AIRING_COLUMNS + ["versions"]


def merge_current(stored: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Merge delivered airing rows into a current-airings table.

    The row with the greatest loaded_at wins per airing_id; versions adds up
    the records seen. A record already merged (same airing_id and loaded_at)
    must not be merged again, which the batch bookkeeping guarantees.
    """
    incoming = batch.select(*AIRING_COLUMNS, F.lit(1).cast("bigint").alias("versions"))
    rows = incoming if stored is None else stored.select(*CURRENT_COLUMNS).unionByName(incoming)
    others = [c for c in AIRING_COLUMNS if c != "airing_id"]
    merged = rows.groupBy("airing_id").agg(
        F.max_by(F.struct(*others), F.col("loaded_at")).alias("_cur"),
        F.sum("versions").alias("versions"))
    return merged.select("airing_id", "_cur.*", "versions")


def changed_airing_keys(stored: DataFrame | None, batch: DataFrame, keys: list[str]) -> DataFrame:
    """Distinct ``keys`` (from brand_id, airing_date) touched by a batch: those
    of its rows and of the stored versions they replace."""
    touched = batch.select(*keys)
    if stored is not None:
        old = stored.join(batch.select("airing_id").distinct(), "airing_id", "left_semi").select(*keys)
        touched = touched.unionByName(old)
    return touched.distinct()


def stage_batch(table: BucketTable, batch: DataFrame, log: DataFrame | None = None) -> tuple[dict, DataFrame]:
    """Stage the current airings with ``batch`` merged in, rewriting only the
    buckets it touches. With ``log`` its airings are computed anew from there.
    Also returns the distinct (brand_id, airing_date) that the batch changes."""
    stored = table.read() if table.exists() else None
    # One row per brand and day, read several times; a lost block is recomputed.
    keys = changed_airing_keys(stored, batch, ["brand_id", "airing_date"]).cache()
    touched = None if stored is None else table.buckets(keys)
    if stored is not None:
        stored = table.read(touched)
    return table.stage(merge_current(stored, batch) if log is None else replace_airings(stored, log, batch), touched), keys


PERIOD = 30 * 24 * 3600 * 1_000_000  # microseconds; loads are compared period by period


def load_period() -> F.Column:
    """The period a record was loaded in: whole numbers of elapsed time, so the
    session's time zone plays no part."""
    return F.floor(F.unix_micros("loaded_at") / F.lit(PERIOD))


def load_prints(airings: DataFrame) -> dict[str, list]:
    """Per load period the number of records and an order-free hash of their
    keys: one small row per month of loads."""
    record = F.xxhash64("airing_id", "loaded_at").cast("decimal(38,0)")
    rows = airings.groupBy(load_period().alias("period")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(record).cast("string").alias("print"))
    return {str(r["period"]): [r["n"], r["print"]] for r in rows.collect()}


def loaded_in(airings: DataFrame, periods: list[str]) -> DataFrame:
    return airings.filter(load_period().isin([int(p) for p in periods]))


def replace_airings(stored: DataFrame | None, log: DataFrame, changed: DataFrame) -> DataFrame:
    """``stored`` with the airings of ``changed`` computed anew from ``log``.

    Rows of a period can arrive at any time and in any order, and doing them
    twice gives the same table."""
    if stored is None:
        return merge_current(None, log)
    ids = changed.select("airing_id").distinct()
    return stored.select(*CURRENT_COLUMNS).join(ids, "airing_id", "left_anti") \
        .unionByName(merge_current(None, log.join(ids, "airing_id", "left_semi")))


def merge_new_loads(spark: SparkSession, airings: DataFrame, root: str) -> DataFrame:
    """Bring the persistent current-airings table under ``root`` up to the
    whole log and return it.

    The table records what it has seen of every load period. Periods that are
    new or hold other records than before are merged, however old they are."""
    table = BucketTable(spark, root, AIRING_BUCKET)
    seen, now = table.meta().get("loads", {}), load_prints(airings)
    changed = [p for p in now if seen.get(p) != now[p]]
    if changed or not table.exists():
        table.publish(stage_batch(table, loaded_in(airings, changed), airings)[0], {"loads": now})
    return table.read().select(*CURRENT_COLUMNS)


def brand_fingerprints(kpi: DataFrame, media: DataFrame) -> DataFrame:
    """(brand_id, kpi_print, media_print): order-independent hashes of each
    brand's uploads, to find brands whose KPI or media rows changed."""
    def prints(df: DataFrame, name: str) -> DataFrame:
        row_hash = F.xxhash64(*[F.col(c) for c in df.columns])
        return df.groupBy("brand_id").agg(
            F.sum(row_hash.cast("decimal(38,0)")).cast("string").alias(name))
    return prints(kpi, "kpi_print").join(prints(media, "media_print"), "brand_id", "full")


class IncrementalFeatures:
    """The dense feature table kept current batch by batch; a stopped run can be continued.

    State under ``root``: ``current`` (current airings plus the last merged
    batch), ``prints`` (upload fingerprints per brand) and ``features``.
    """

    def __init__(self, spark: SparkSession, root: str, kpi: DataFrame, media: DataFrame):
        from spotmix.plans.features import features_dense
        self.spark = spark
        self.kpi, self.media = kpi, media
        self.current = BucketTable(spark, f"{root}/current", AIRING_BUCKET)
        self.prints = SnapshotTable(spark, f"{root}/prints")
        self.features = BucketTable(spark, f"{root}/features", BRAND_BUCKET)
        self._dense = features_dense
        self._uploads_checked = False

    def last_batch(self) -> int:
        return self.current.meta().get("batch", -1)

    def _upload_changes(self, now: DataFrame) -> DataFrame:
        """Brands whose KPI or media uploads (fingerprints ``now``) differ
        from the recorded ones."""
        if not self.prints.exists():
            return now.select("brand_id")
        before = self.prints.read()
        joined = now.alias("n").join(before.alias("b"), "brand_id", "full")
        same = (F.col("n.kpi_print").eqNullSafe(F.col("b.kpi_print"))
                & F.col("n.media_print").eqNullSafe(F.col("b.media_print")))
        return joined.filter(~same).select("brand_id")

    def apply(self, batch: DataFrame, batch_id: int, log: DataFrame | None = None,
              loads: dict | None = None) -> None:
        """Merge one batch and refresh the brands it (or the uploads) changed.

        Without ``log`` the batch holds only records never merged before. With
        it, the batch's airings are computed anew from ``log``. The merged
        current airings are staged first and published last, as the record
        that the batch is done."""
        staged, keys = stage_batch(self.current, batch, log)
        self._refresh(self.current.read(staged=staged), keys.select("brand_id"), batch_id)
        self.current.publish(staged, {"batch": batch_id, "loads": loads or {}})

    def _refresh(self, current: DataFrame, brands: DataFrame, batch_id: int) -> None:
        """Recompute the features of ``brands`` and of brands with new uploads."""
        prints = None
        if not self._uploads_checked:
            prints = brand_fingerprints(self.kpi, self.media).cache()
            brands = brands.unionByName(self._upload_changes(prints))
        # Small (one row per changed brand) and used four times below; a lost
        # cached block is recomputed from its lineage.
        brands = brands.distinct().cache()
        if not self.features.exists() or not brands.isEmpty():
            scoped = current.join(brands, "brand_id", "left_semi")
            fresh = self._dense(scoped, self.kpi.join(brands, "brand_id", "left_semi"),
                                self.media.join(brands, "brand_id", "left_semi"), current=True)
            self.features.replace(brands, fresh, {"batch": batch_id})
            if prints is not None:
                self.prints.commit(prints, {"batch": batch_id})
        if prints is not None:
            # The uploads are read whole once per run, so one check per run suffices.
            prints.unpersist()
            self._uploads_checked = True
        brands.unpersist()

    def run(self, airings: DataFrame, periods: int = 12, stop_after: int | None = None) -> int:
        """Apply all loads that are new or changed, ``periods`` load periods to
        a batch, then any changed uploads; returns the batches applied.
        ``stop_after`` ends the run early after that many batches."""
        seen, now = self.current.meta().get("loads", {}), load_prints(airings)
        changed = sorted((p for p in now if seen.get(p) != now[p]), key=int)
        batches = [changed[i:i + periods] for i in range(0, len(changed), periods)]
        for batch in batches[:stop_after]:
            # Periods never seen hold only new records; the log is read again for changed ones.
            known = any(p in seen for p in batch)
            seen = {**seen, **{p: now[p] for p in batch}}
            self.apply(loaded_in(airings, batch), self.last_batch() + 1,
                       loaded_in(airings, list(seen)) if known else None, seen)
        if not batches and self.current.exists():
            current = self.current.read()
            self._refresh(current, current.select("brand_id").limit(0), self.last_batch())
        return len(batches[:stop_after])

    def table(self) -> DataFrame:
        return self.features.read()


def features_incremental(spark: SparkSession, airings: DataFrame, kpi: DataFrame, media: DataFrame,
                         root: str | None = None, periods: int = 12) -> DataFrame:
    """Run the incremental feature job, or continue it, to the end of the log."""
    job = IncrementalFeatures(spark, root or shared_dir(spark, "features_incremental"), kpi, media)
    job.run(airings, periods)
    from spotmix.plans.features import DENSE_COLUMNS
    return job.table().select(*DENSE_COLUMNS)
