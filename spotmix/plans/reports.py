"""Review reports over the airing log and the uploads.

Each report is one or two aggregations over current airings (or the
uploads), with partial aggregation before every shuffle. Groups that could
grow without bound (all brands of a month, all titles of a month) are never
gathered into one task: ranks use a distributed sort or a pre-shuffle group
limit, shares join small per-group totals back.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spotmix.functions import (
    CATEGORIES,
    CHANNELS,
    KPI_COLUMNS,
    STANDARD_PLACEMENTS,
    category_flags,
    effective_cost,
    fold_placement,
)
from spotmix.functions.columns import category_flags_sql, effective_cost_sql
from spotmix.operators.airings import dated_current_airings, daily_category_sums
from spotmix.operators.kpi import kpi_days, parse_kpi_dates
from spotmix.operators.media import MEDIA_MEASURES, channel_activity, media_days
from spotmix.operators.ranking import row_number_by_sort, top_k_per_group

MONEY_SUM = "decimal(28,2)"
FLAGS = [flag for _, flag in CATEGORIES]


def _m0() -> Column:
    """The priced value with null counted as 0."""
    return F.coalesce(effective_cost(), F.lit(0).cast("decimal(18,2)"))


def _money_sum(c: Column) -> Column:
    return F.sum(c).cast(MONEY_SUM)


def _month(c: str | Column) -> Column:
    return F.trunc(F.col(c) if isinstance(c, str) else c, "month")


def _share(part: Column, total: Column) -> Column:
    return F.when(total != 0, part.cast("double") / total.cast("double"))


def priced_current(airings: DataFrame, extra: list[str] = ()) -> DataFrame:
    """Current dated airings with m0 (priced value, null as 0), the four
    flags and the raw columns named in ``extra``. m0 and the flags depend on
    the row alone, so they are computed before de-duplication and the shuffle
    carries them instead of the raw text and money columns."""
    flags = category_flags_sql()
    rows = airings.select(
        "airing_id", "loaded_at", "brand_id", "airing_date",
        F.expr(f"COALESCE({effective_cost_sql()}, CAST(0 AS DECIMAL(18,2)))").alias("m0"),
        *[F.expr(flags[f]).alias(f) for f in FLAGS], *extra)
    cols = ["brand_id", "airing_date", "loaded_at", "m0", *FLAGS, *extra]
    return dated_current_airings(rows, list(dict.fromkeys(cols)))


def _any_flag() -> Column:
    return reduce(lambda a, b: a | b, [F.col(f) for f in FLAGS])


def category_overlap_counts(airings: DataFrame) -> DataFrame:
    rows = priced_current(airings, ["impressions"])
    return rows.groupBy("brand_id", *FLAGS).agg(
        F.count(F.lit(1)).alias("airings"),
        _money_sum(F.col("m0")).alias("cost"),
        F.sum(F.coalesce(F.col("impressions"), F.lit(0))).cast("bigint").alias("impressions"),
    )


def uncategorized_airings(airings: DataFrame) -> DataFrame:
    rows = priced_current(airings, ["placement_type"])
    none = ~_any_flag()
    per_placement = rows.groupBy("brand_id", "placement_type").agg(
        F.sum(none.cast("long")).alias("airings"),
        _money_sum(F.when(none, F.col("m0")).otherwise(F.lit(0))).alias("cost"),
        _money_sum(F.col("m0")).alias("_all"),
    )
    totals = per_placement.groupBy("brand_id").agg(F.sum("_all").alias("_brand_total"))
    return per_placement.filter(F.col("airings") > 0).join(totals, "brand_id").select(
        "brand_id", "placement_type", "airings", "cost",
        _share(F.col("cost"), F.col("_brand_total")).alias("share"))


def placement_type_profile(airings: DataFrame) -> DataFrame:
    rows = priced_current(airings, ["placement_type"])
    return rows.groupBy("placement_type").agg(
        F.count(F.lit(1)).alias("airings"),
        _money_sum(F.col("m0")).alias("cost"),
        F.sum(F.col("is_satellite").cast("long")).alias("satellite_airings"),
        F.sum(F.col("is_national").cast("long")).alias("national_airings"),
        F.count_distinct("brand_id").alias("brands"),
    )


def placement_text_variants(airings: DataFrame) -> DataFrame:
    rows = priced_current(airings, ["placement_type", "local_cover_up", "program_analysis"])
    # The standard values are already clean, so their folded form is lower case.
    folded = F.create_map(*[x for s in STANDARD_PLACEMENTS for x in (F.lit(s.lower()), F.lit(s))])
    rows = rows.withColumn("standard", folded[fold_placement("placement_type")])
    rows = rows.filter(F.col("standard").isNotNull() & (F.col("placement_type") != F.col("standard")))
    as_standard = category_flags("standard")
    moved = reduce(lambda a, b: a | b, [F.col(f) != as_standard[f] for f in FLAGS])
    return rows.groupBy("placement_type", "standard").agg(
        F.count(F.lit(1)).alias("airings"),
        _money_sum(F.col("m0")).alias("cost"),
        _money_sum(F.when(moved, F.col("m0")).otherwise(F.lit(0))).alias("moved_cost"),
    )



def cost_fallback_share(airings: DataFrame) -> DataFrame:
    rows = priced_current(airings, ["airing_cost", "airing_estimated_value"])
    fallback = F.coalesce(F.col("airing_cost") == 0, F.lit(False))
    agg = rows.groupBy("brand_id", _month("airing_date").alias("month")).agg(
        F.count(F.lit(1)).alias("airings"),
        F.sum(fallback.cast("long")).alias("fallback_airings"),
        _money_sum(F.when(fallback, F.coalesce(F.col("airing_estimated_value"), F.lit(0)))
                   .otherwise(F.lit(0))).alias("fallback_value"),
        F.sum((F.col("m0") == 0).cast("long")).alias("true_zero_airings"),
        _money_sum(F.col("m0")).alias("_total"),
    )
    return agg.select("brand_id", "month", "airings", "fallback_airings", "fallback_value",
                      "true_zero_airings",
                      _share(F.col("fallback_value"), F.col("_total")).alias("fallback_share"))


def negative_cost_airings(airings: DataFrame) -> DataFrame:
    rows = priced_current(airings, ["network_id", "airing_cost"])
    negatives = rows.filter(F.col("airing_cost") < 0).select(
        "airing_id", "brand_id", "airing_date", "network_id", "airing_cost")
    daily = daily_category_sums(rows.withColumn("value_cost", F.col("m0")), "cost")
    negative_day = reduce(lambda a, b: a | b, [F.col(f"{c}_raw") < 0 for c, _ in CATEGORIES])
    days = daily.select("brand_id", F.col("date").alias("airing_date"),
                        negative_day.alias("negative_day"))
    return negatives.join(days, ["brand_id", "airing_date"], "left").select(
        "airing_id", "brand_id", "airing_date", "network_id", "airing_cost",
        F.coalesce(F.col("negative_day"), F.lit(False)).alias("negative_day"))


def weekly_category_rollup(daily: DataFrame) -> DataFrame:
    raws = [f"{c}_raw" for c, _ in CATEGORIES]
    return daily.groupBy("brand_id", F.date_trunc("week", "date").cast("date").alias("week_start")) \
        .agg(*[_money_sum(F.col(r)).alias(r) for r in raws],
             F.count(F.lit(1)).cast("int").alias("active_days"))


def monthly_brand_media_mix(daily: DataFrame, media: DataFrame) -> DataFrame:
    tv = daily.groupBy("brand_id", _month("date").alias("month")).agg(
        _money_sum(F.col("local_cover_up_raw")).alias("local_cover_up_cost"),
        _money_sum(F.col("program_raw")).alias("program_cost"),
        _money_sum(F.col("satellite_variable_raw")).alias("satellite_cost"),
        _money_sum(F.col("national_raw")).alias("national_cost"),
    )
    mm = media_days(media).groupBy("brand_id", _month("date").alias("month")).agg(
        *[_money_sum(F.coalesce(F.col(f"{ch}_spend"), F.lit(0))).alias(f"{ch}_spend")
          for ch in CHANNELS])
    out = tv.join(mm, ["brand_id", "month"], "full")
    zero = F.lit(0).cast(MONEY_SUM)
    cols = ["local_cover_up_cost", "program_cost", "satellite_cost", "national_cost",
            *[f"{ch}_spend" for ch in CHANNELS]]
    return out.select("brand_id", "month", *[F.coalesce(F.col(c), zero).alias(c) for c in cols])


def network_daily_spend(airings: DataFrame, networks: DataFrame) -> DataFrame:
    rows = dated_current_airings(
        airings, ["brand_id", "network_id", "airing_date", "loaded_at", "airing_cost",
                  "airing_estimated_value", "impressions"])
    agg = rows.groupBy("network_id", F.col("airing_date").alias("date")).agg(
        F.count(F.lit(1)).alias("airings"),
        _money_sum(_m0()).alias("cost"),
        F.sum(F.coalesce(F.col("impressions"), F.lit(0))).cast("bigint").alias("impressions"),
        F.count_distinct("brand_id").alias("brands"),
    )
    names = networks.select("network_id", "network_name")
    return agg.join(names, "network_id", "left").select(
        "network_id", "date", "network_name", "airings", "cost", "impressions", "brands")


def top_networks_by_brand(airings: DataFrame, k: int = 5) -> DataFrame:
    rows = dated_current_airings(
        airings, ["brand_id", "network_id", "airing_date", "loaded_at", "airing_cost",
                  "airing_estimated_value"])
    per = rows.groupBy("brand_id", "network_id").agg(
        _money_sum(_m0()).alias("cost"), F.count(F.lit(1)).alias("airings"))
    ranked = top_k_per_group(per, ["brand_id"], [F.col("cost").desc(), F.col("network_id")], k)
    return ranked.select("brand_id", "rank", "network_id", "cost", "airings")


def _delay_rows(airings: DataFrame) -> DataFrame:
    rows = airings.filter(F.col("airing_date").isNotNull())
    # The UTC day, whatever the session's time zone.
    load_day = F.date_from_unix_date(F.floor(F.unix_micros("loaded_at") / F.lit(86_400_000_000)).cast("int"))
    return rows.withColumns({"load_day": load_day,
                             "delay": F.datediff(load_day, F.col("airing_date"))})


def late_airings_report(airings: DataFrame, late_days: int = 14) -> DataFrame:
    late = _delay_rows(airings).filter(F.col("delay") > late_days)
    return late.groupBy("brand_id", _month("load_day").alias("load_month")).agg(
        F.count(F.lit(1)).alias("late_records"),
        F.max("delay").cast("int").alias("max_delay_days"),
        _money_sum(F.coalesce(F.col("airing_cost"), F.lit(0))).alias("late_cost"),
    )


def late_airing_counts(airings: DataFrame, late_days: int = 14) -> DataFrame:
    """Per (brand_id, load_day): records, late records and the largest delay."""
    rows = _delay_rows(airings)
    return rows.groupBy("brand_id", "load_day").agg(
        F.count(F.lit(1)).alias("records"),
        F.sum((F.col("delay") > late_days).cast("long")).alias("late_records"),
        F.max("delay").cast("int").alias("max_delay"),
    )


def tv_spend_completeness(airings: DataFrame) -> DataFrame:
    """Per brand and airing month, the airings and spend known at the end of
    each load month (UTC), and their share of what is known now.

    An airing's latest version of a load month counts until the next load month
    that brings another, so each version adds at its own month and takes away
    at its successor's; running sums of these changes give every month's state.
    """
    load_day = F.date_from_unix_date(F.floor(F.unix_micros("loaded_at") / F.lit(86_400_000_000)).cast("int"))
    rows = airings.select(
        "airing_id", "loaded_at", _month(load_day).alias("as_of_month"), "brand_id",
        _month("airing_date").alias("month"), F.coalesce(effective_cost(), F.lit(0)).alias("cost"))
    last = F.lit(rows.agg(F.max("as_of_month")).first()[0]).cast("date")
    versions = rows.groupBy("airing_id", "as_of_month").agg(
        F.max_by(F.struct("brand_id", "month", "cost"), "loaded_at").alias("v"))
    replaced = F.lead("as_of_month").over(Window.partitionBy("airing_id").orderBy("as_of_month"))
    changes = versions.withColumn("replaced", replaced).filter("v.month IS NOT NULL").select(
        "v.*", F.inline(F.array(F.struct(F.col("as_of_month"), F.lit(1).alias("sign")),
                                F.struct(F.col("replaced").alias("as_of_month"), F.lit(-1).alias("sign"))))).filter("as_of_month IS NOT NULL")
    monthly = changes.groupBy("brand_id", "month", "as_of_month").agg(
        F.sum("sign").alias("airings"), F.sum(F.col("cost") * F.col("sign")).alias("cost"))
    group = Window.partitionBy("brand_id", "month")
    so_far = group.orderBy("as_of_month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = monthly.select(
        "brand_id", "month", "as_of_month",
        F.coalesce(F.lead("as_of_month").over(group.orderBy("as_of_month")), F.add_months(last, 1)).alias("until"),
        F.sum("airings").over(so_far).alias("known_airings"),
        F.sum("cost").over(so_far).cast("decimal(28,2)").alias("known_cost"),
        F.sum("cost").over(group).cast("double").alias("final"))
    return known.select(
        "brand_id", "month",
        F.explode(F.expr("sequence(as_of_month, add_months(until, -1), INTERVAL 1 MONTH)")).alias("as_of_month"),
        "known_airings", "known_cost",
        F.when(F.col("final") != 0, F.col("known_cost").cast("double") / F.col("final")).alias("completeness"))


def airings_redelivery_report(airings: DataFrame) -> DataFrame:
    per_id = airings.groupBy("airing_id").agg(
        F.count(F.lit(1)).alias("rows"),
        (F.min("loaded_at") != F.max("loaded_at")).alias("reloaded"),
        F.max_by(F.struct("brand_id", "airing_cost"), F.col("loaded_at")).alias("_cur"),
        F.min_by(F.col("airing_cost"), F.col("loaded_at")).alias("_first_cost"),
    ).filter(F.col("rows") >= 2)
    restated = F.col("reloaded")
    change = F.coalesce(F.col("_cur.airing_cost"), F.lit(0)) - F.coalesce(F.col("_first_cost"), F.lit(0))
    return per_id.groupBy(F.col("_cur.brand_id").alias("brand_id")).agg(
        F.count(F.lit(1)).alias("redelivered_ids"),
        F.sum(restated.cast("long")).alias("restated_ids"),
        F.sum(F.col("rows") - 1).cast("bigint").alias("extra_rows"),
        _money_sum(F.when(restated, change).otherwise(F.lit(0))).alias("cost_change"),
    )


def orphan_brand_airings(airings: DataFrame, brands: DataFrame) -> DataFrame:
    rows = priced_current(airings)
    per = rows.groupBy("brand_id").agg(
        F.count(F.lit(1)).alias("airings"), _money_sum(F.col("m0")).alias("cost"),
        F.min("airing_date").alias("first_date"), F.max("airing_date").alias("last_date"))
    return per.join(brands.select("brand_id"), "brand_id", "left_anti")


def cpm_by_placement(airings: DataFrame) -> DataFrame:
    rows = priced_current(airings, ["impressions", "placement_type"]).filter(F.col("impressions").isNotNull())
    agg = rows.groupBy("placement_type", _month("airing_date").alias("month")).agg(
        _money_sum(F.col("m0")).alias("cost"), F.sum("impressions").cast("bigint").alias("impressions"))
    return agg.withColumn("cpm", F.when(F.col("impressions") != 0,
                                        F.col("cost").cast("double") * 1000 / F.col("impressions")))


def ad_length_daily_counts(airings: DataFrame) -> DataFrame:
    rows = priced_current(airings, ["impressions", "ad_length_sec"])
    return rows.groupBy("brand_id", F.col("airing_date").alias("date"), "ad_length_sec").agg(
        F.count(F.lit(1)).alias("airings"), _money_sum(F.col("m0")).alias("cost"),
        F.sum(F.coalesce(F.col("impressions"), F.lit(0))).cast("bigint").alias("impressions"))


def daypart_mix(airings: DataFrame) -> DataFrame:
    rows = priced_current(airings, ["daypart"])
    per = rows.groupBy("brand_id", _month("airing_date").alias("month"), "daypart").agg(
        F.count(F.lit(1)).alias("airings"), _money_sum(F.col("m0")).alias("cost"))
    totals = per.groupBy("brand_id", "month").agg(F.sum("cost").alias("_total"))
    return per.join(totals, ["brand_id", "month"]).select(
        "brand_id", "month", "daypart", "airings", "cost",
        _share(F.col("cost"), F.col("_total")).alias("share"))


def brand_spend_reconciliation(airings: DataFrame) -> DataFrame:
    rows = priced_current(airings)
    n_flags = reduce(lambda a, b: a + b, [F.col(f).cast("int") for f in FLAGS])
    agg = rows.groupBy("brand_id").agg(
        _money_sum(F.col("m0")).alias("total_cost"),
        _money_sum(F.when(_any_flag(), F.col("m0")).otherwise(F.lit(0))).alias("categorized_cost"),
        _money_sum(F.col("m0") * n_flags).alias("category_sum"))
    return agg.select(
        "brand_id", "total_cost", "categorized_cost", "category_sum",
        (F.col("category_sum") - F.col("categorized_cost")).cast(MONEY_SUM).alias("double_counted"),
        (F.col("total_cost") - F.col("categorized_cost")).cast(MONEY_SUM).alias("uncategorized_cost"))


def share_of_tv_spend(airings: DataFrame) -> DataFrame:
    rows = priced_current(airings)
    per = rows.groupBy(_month("airing_date").alias("month"), "brand_id").agg(
        _money_sum(F.col("m0")).alias("cost"))
    totals = per.groupBy("month").agg(F.sum("cost").alias("_total"))
    shared = per.join(totals, "month").withColumn(
        "share", _share(F.col("cost"), F.col("_total"))).drop("_total")
    ranked = row_number_by_sort(shared, "month", [F.col("cost").desc(), F.col("brand_id")])
    return ranked.select("month", "brand_id", "cost", "share", "rank")


def network_placement_mismatch(airings: DataFrame, networks: DataFrame) -> DataFrame:
    rows = dated_current_airings(
        airings, ["network_id", "airing_date", "loaded_at", "airing_cost", "airing_estimated_value",
                  "placement_type"])
    # Airings are summed per network and placement before they meet the networks.
    sums = rows.groupBy("network_id", "placement_type").agg(
        F.count(F.lit(1)).alias("airings"), _money_sum(_m0()).alias("cost"))
    joined = sums.join(networks.select("network_id", "default_placement"), "network_id")
    mismatch = F.coalesce(F.col("placement_type") != F.col("default_placement"), F.lit(True))
    agg = joined.groupBy("network_id", "default_placement").agg(
        F.sum("airings").alias("airings"),
        F.sum(F.when(mismatch, F.col("airings")).otherwise(F.lit(0))).alias("mismatched"),
        _money_sum(F.when(mismatch, F.col("cost")).otherwise(F.lit(0))).alias("mismatched_cost"))
    return agg.withColumn("mismatch_share", F.col("mismatched") / F.col("airings"))


def daily_input_duplicates(kpi: DataFrame, media: DataFrame) -> DataFrame:
    def report(rows: DataFrame, source: str, values: list[str]) -> DataFrame:
        agg = rows.groupBy("brand_id", "date").agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct(F.struct(*values)).alias("versions"))
        return agg.filter(F.col("rows") >= 2).select(
            F.lit(source).alias("source"), "brand_id", "date", "rows", "versions",
            (F.col("versions") > 1).alias("conflict"))
    kpi_rows = parse_kpi_dates(kpi).filter("parsed")
    return report(kpi_rows, "kpi", KPI_COLUMNS).unionByName(report(media, "media", MEDIA_MEASURES))


def airings_without_kpi_day(airings: DataFrame, kpi: DataFrame) -> DataFrame:
    rows = priced_current(airings)
    per = rows.groupBy("brand_id", F.col("airing_date").alias("date")).agg(
        F.count(F.lit(1)).alias("airings"), _money_sum(F.col("m0")).alias("cost"))
    return per.join(kpi_days(kpi).select("brand_id", "date"), ["brand_id", "date"], "left_anti")


def channel_cpm_monthly(media: DataFrame) -> DataFrame:
    days = media_days(media).join(channel_activity(media, "cost"), "brand_id")
    per_channel = F.explode(F.array(*[
        F.struct(F.lit(ch).alias("channel"), F.col(f"active_{ch}").alias("active"),
                 F.col(f"{ch}_spend").alias("spend"), F.col(f"{ch}_impressions").alias("impressions"))
        for ch in CHANNELS]))
    long = days.select("brand_id", "date", per_channel.alias("c")).select("brand_id", "date", "c.*")
    agg = long.filter("active").groupBy("brand_id", "channel", _month("date").alias("month")).agg(
        _money_sum(F.coalesce(F.col("spend"), F.lit(0))).alias("spend"),
        F.sum(F.coalesce(F.col("impressions"), F.lit(0))).cast("bigint").alias("impressions"))
    return agg.withColumn("cpm", F.when(F.col("impressions") != 0,
                                        F.col("spend").cast("double") * 1000 / F.col("impressions")))
