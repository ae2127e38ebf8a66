"""Traffic reports over the typed ad log.

Every report is one declarative aggregation; Spark prunes the scan to the
columns it reads and combines partial aggregates on the map side, so a hot
group (one province holding a third of the rows) costs one partial row per
task, not a skewed shuffle. Group values are compared exactly as stored:
no trimming, case matters, and NULL is a group apart from ''.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adlens.functions.identity import user_key
from adlens.functions.measures import measure_aggregates, merged_measures
from adlens.operators.dictionaries import fill_app_name, filter_has_app
from adlens.operators.geo import with_cell_area, with_geohash
from adlens.operators.ranking import top_k, with_row_number

REGION = ("provincename", "cityname")


def kpi_report(log: DataFrame, by=REGION, rules: str = "independent", measures: list[str] | None = None) -> DataFrame:
    """The ad-serving measures per group of `by` columns (or expressions)."""
    return log.groupBy(*by).agg(*measure_aggregates(rules, measures))


def region_kpis(log: DataFrame, by=REGION) -> DataFrame:
    """Requests, bids, wins, impressions, clicks, spend and cost per region."""
    return kpi_report(log, by, "independent")


def region_kpis_first_match(log: DataFrame, by=REGION) -> DataFrame:
    """The same measures under the legacy first-match rules."""
    return kpi_report(log, by, "first_match")


def kpis_by_app(log: DataFrame, apps: DataFrame, rules: str = "independent",
                measures: list[str] | None = None) -> DataFrame:
    """The measures per app name, empty names filled from the dictionary, else 不明确.

    Events are summed by their own ID and name first, so only one row per app
    meets the dictionary, however large it or an app is.
    """
    apps_seen = kpi_report(log, ["appid", "appname"], rules, measures)
    return fill_app_name(apps_seen, apps).groupBy("appname").agg(*merged_measures(measures))


def kpis_by_business_area(log: DataFrame, areas: DataFrame) -> DataFrame:
    """The measures per business area, summed by cell before the areas are looked up."""
    cells = kpi_report(with_geohash(log), ["geohash"])
    return with_cell_area(cells, areas).groupBy("business").agg(*merged_measures())


def app_request_funnel(log: DataFrame, apps: DataFrame, rules: str = "first_match") -> DataFrame:
    """Request counts (raw, valid, ad) per app name for events with an app ID,
    empty names filled from the dictionary, else 不明确."""
    return kpis_by_app(filter_has_app(log), apps, rules, ["ysqq", "yxqq", "ggqq"])


def city_counts(log: DataFrame, count_col: str = "pccount") -> DataFrame:
    """Events per (province, city)."""
    return log.groupBy(*REGION).agg(F.count(F.lit(1)).alias(count_col))


def count_provinces(log: DataFrame) -> DataFrame:
    """Number of distinct non-NULL provinces, exactly."""
    return log.agg(F.count_distinct("provincename").alias("provinces"))


def rank_provinces(log: DataFrame, n: int = 20) -> DataFrame:
    """The `n` provinces with the most events, largest first; ties by name."""
    counts = log.groupBy("provincename").agg(F.count(F.lit(1)).alias("pccount"))
    return top_k(counts, [F.desc("pccount"), F.asc_nulls_first("provincename")], n)


def rank_cities_by_province(log: DataFrame, n: int = 20) -> DataFrame:
    """First `n` city counts ordered by province, then count descending."""
    order = [F.asc_nulls_first("provincename"), F.desc("pccount"), F.asc_nulls_first("cityname")]
    return top_k(city_counts(log), order, n)


def rank_cities(log: DataFrame) -> DataFrame:
    """Every (province, city) with its position by count across provinces."""
    order = [F.desc("pccount"), F.asc_nulls_first("provincename"), F.asc_nulls_first("cityname")]
    return with_row_number(city_counts(log), order)


def city_lists(counts: DataFrame) -> DataFrame:
    """Per province, its (cityname, pccount) pairs, largest count first and
    ties by city name. Each list is bounded by the cities of one province."""
    pair = F.struct(F.col("pccount"), F.col("cityname"))
    # Sort on (-count, city) so the comparator is the natural struct order.
    keyed = F.struct((-F.col("pccount")).alias("k"), F.col("cityname").alias("c"), pair.alias("p"))
    ordered = F.sort_array(F.collect_list(keyed))
    cities = F.transform(ordered, lambda e: F.struct(e["p"]["cityname"].alias("cityname"),
                                                     e["p"]["pccount"].alias("pccount")))
    return counts.groupBy("provincename").agg(cities.alias("cities"))


def province_city_lists(log: DataFrame) -> DataFrame:
    """Per province, the list of its cities with event counts, largest first."""
    return city_lists(city_counts(log))


def top_per_group(df: DataFrame, group: list[str], order: list, k: int, rank_col: str = "rank") -> DataFrame:
    """The first `k` rows of each group under `order`, numbered from 1.

    Spark plans a per-task group limit before the shuffle, so each task
    sends at most `k` rows per group.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def reach_and_frequency(events: DataFrame) -> DataFrame:
    """Per advertiser and number of impressions: users who saw that many, and those of them who clicked.

    Impressions and clicks are effective ones of events with a user key. They are
    counted per user first, so a placeholder identifier shuffles one row per task.
    """
    shown, clicked = (F.count_if(F.col("requestmode") == mode) for mode in (2, 3))
    users = (events.where((F.col("iseffective") == 1) & F.col("requestmode").isin(2, 3))
             .select("advertisersid", "requestmode", user_key().alias("user_key")).where(F.col("user_key").isNotNull())
             .groupBy("advertisersid", "user_key").agg(shown.alias("frequency"), clicked.alias("clicks")))
    return (users.where(F.col("frequency") > 0).groupBy("advertisersid", "frequency")
            .agg(F.count(F.lit(1)).alias("users"), F.count_if(F.col("clicks") > 0).alias("clicking_users")))
