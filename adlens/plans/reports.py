"""Report jobs over the typed event table of a data directory.

Each function takes a session and a data directory and returns the report
as a lazy DataFrame. The measures are those of `adlens.functions.measures`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.functions import tags as T
from adlens.operators import reports as R
from adlens.operators.attribution import attribute_clicks
from adlens.operators.bidding import win_probability
from adlens.operators.ranking import top_k
from adlens.plans.catalog import Catalog


def region_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests, bids, wins, impressions, clicks, spend and cost per province and city."""
    return R.region_kpis(Catalog(spark, data_dir).events())


def region_kpis_first_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """The regional measures under the legacy first-match rules."""
    return R.region_kpis_first_match(Catalog(spark, data_dir).events())


def region_kpis_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.kpi_report(Catalog(spark, data_dir).events(), ["provincename"])


def kpis_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.kpi_report(Catalog(spark, data_dir).events(), ["adplatformproviderid"])


def kpis_by_advertiser(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.kpi_report(Catalog(spark, data_dir).events(), ["advertisersid"])


def kpis_by_ad_slot(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.kpi_report(Catalog(spark, data_dir).events(), ["adspacetype", "adspacetypename"])


def hourly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures per hour of request time, the hour taken as text (`yyyy-MM-dd HH`)."""
    hour = F.substring("requestdate", 1, 13).alias("hour")
    return R.kpi_report(Catalog(spark, data_dir).events(), [hour])


def daily_region_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    day = F.substring("requestdate", 1, 10).alias("day")
    return R.kpi_report(Catalog(spark, data_dir).events(), [day, "provincename", "cityname"])


def kpis_by_device_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    by = [T.os_code().alias("os_code"), T.network_code().alias("net_code"), T.carrier_code().alias("isp_code")]
    return R.kpi_report(Catalog(spark, data_dir).events(), by)


def kpis_by_app(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures per app name, empty names filled from the dictionary."""
    cat = Catalog(spark, data_dir)
    return R.kpis_by_app(cat.events(), cat.apps())


def kpis_by_business_area(spark: SparkSession, data_dir: str) -> DataFrame:
    cat = Catalog(spark, data_dir)
    return R.kpis_by_business_area(cat.events(), cat.areas())


def top_apps_by_requests(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    cat = Catalog(spark, data_dir)
    per_app = R.kpis_by_app(cat.events(), cat.apps(), measures=["ysqq"])
    return top_k(per_app, [F.desc("ysqq"), F.asc("appname")], n)


def city_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.city_counts(Catalog(spark, data_dir).events())


def count_provinces(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.count_provinces(Catalog(spark, data_dir).events())


def province_ranking_top(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.rank_provinces(Catalog(spark, data_dir).events(), 20)


def city_ranking_top(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.rank_cities_by_province(Catalog(spark, data_dir).events(), 20)


def city_ranking_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.rank_cities(Catalog(spark, data_dir).events())


def province_city_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.province_city_lists(Catalog(spark, data_dir).events())


def advertiser_reach_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many users saw each advertiser's ads once, twice and so on, and how many of them clicked."""
    return R.reach_and_frequency(Catalog(spark, data_dir).events())


def click_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each click with the impression that led to it."""
    return attribute_clicks(Catalog(spark, data_dir).events())


def win_probability_by_bid(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely a bid at each price is to win, per ad channel."""
    return win_probability(Catalog(spark, data_dir).events())
